"""How late events reach the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.records import FIELD_COUNT, field, with_fields

_PARTITION = ["topic", "part_id"]
# Delays have at most 12 digits; each step of the search narrows them down a thousandfold.
_WIDTHS = (10**9, 10**6, 10**3, 1)


def exact_percentiles(counts: DataFrame, keys: list[str], percents: list[int]) -> DataFrame:
    """For each key and percent, the smallest value that at least so many percent of the values don't exceed.

    `counts` has a row for each key and `value` with its number `n`; there are few keys, and
    values have at most 12 digits.  The value is found by its leading digits first: each step
    sums up the counts in ranges of values and goes on within one range, so no task ever
    holds more than some two thousand rows of a key, and a large key is spread like any other.
    """
    total = F.sum("n")
    sought = counts.groupBy(*keys).agg(total.alias("total")).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    sought = sought.select(*keys, "percent", F.expr("(total * percent + 99) div 100").alias("rank"), F.lit(0).cast("bigint").alias("range"))
    wider = None
    for width in _WIDTHS:
        inside = counts.join(F.broadcast(sought), keys)  # one row for each key and percent
        if wider:
            inside = inside.where(F.floor(F.col("value") / wider) == F.col("range"))
        ranges = inside.groupBy(*keys, "percent", "rank", F.floor(F.col("value") / width).alias("next")).agg(F.sum("n").alias("n"))
        so_far = Window.partitionBy(*keys, "percent").orderBy("next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = ranges.withColumn("upto", F.sum("n").over(so_far)).where(F.col("rank").between(F.col("upto") - F.col("n") + 1, F.col("upto")))
        sought = reached.select(*keys, "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("next").alias("range"))
        wider = width
    return sought.select(*keys, "percent", F.col("range").alias("value"))


def event_delay_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, those without a usable time, those dated after their arrival, and delays in seconds."""
    fields = F.col("_fields")
    text = F.when(F.size(fields) == FIELD_COUNT, field(fields, "event_time"))
    event_time = F.when(text.rlike(r"^[+-]?[0-9]{1,12}\z"), text.try_cast("bigint"))
    delay = F.unix_seconds("broker_time") - event_time
    delays = with_fields(messages, "value", [*_PARTITION, "broker_time"]).select(*_PARTITION, delay.alias("value"))
    counts = delays.groupBy(*_PARTITION, "value").agg(F.count(F.lit(1)).alias("n")).persist()
    dated = counts.where("value IS NOT NULL")
    percentiles = exact_percentiles(dated, _PARTITION, [50, 99]).groupBy(*_PARTITION).agg(
        F.max(F.when(F.col("percent") == 50, F.col("value"))).alias("median_delay"), F.max(F.when(F.col("percent") == 99, F.col("value"))).alias("p99_delay")
    )

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    report = counts.groupBy(*_PARTITION).agg(
        F.sum("n").alias("messages"), total(F.col("value").isNull()).alias("undated"), total(F.col("value") < 0).alias("ahead"), F.max("value").alias("max_delay")
    )
    return report.join(percentiles, _PARTITION, "left").select(*_PARTITION, "messages", "undated", "ahead", "median_delay", "p99_delay", "max_delay")
