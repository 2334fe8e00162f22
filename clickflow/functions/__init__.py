"""Column expressions built only from pyspark.sql.functions (JVM-side, codegen-friendly)."""

from clickflow.functions.days import local_day, days_old, local_today
from clickflow.functions.records import (
    split_fields,
    strict_integer,
    record_columns,
    record_is_valid,
    field,
    with_fields,
)

__all__ = [
    "local_day", "days_old", "local_today",
    "split_fields", "strict_integer", "record_columns", "record_is_valid", "field", "with_fields",
]
