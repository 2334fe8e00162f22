"""Reading the project's tables with their declared schemas.

Schemas are always passed explicitly: an inferred `dt` partition column would
come back as an integer, and a declared schema lets Parquet skip inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickflow.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as `<tables_dir>/<name>.parquet`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from `<tables_dir>/<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
