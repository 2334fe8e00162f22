"""Phone-number privacy over the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.phones import has_unmasked_phone, mask_phone


def mask_behavior_phones(events: DataFrame) -> DataFrame:
    """The same rows with every 11-digit run in `phone` masked; idempotent."""
    return events.withColumn("phone", mask_phone("phone"))


def unmasked_phone_audit(events: DataFrame) -> DataFrame:
    """Per day with unmasked phones: such rows (repeats count) and distinct users among them."""
    unmasked = events.where(has_unmasked_phone("phone"))
    per_user = unmasked.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy("dt").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("users"))
