"""Raw log files as lines.

Log files are plain text with one tab-separated event per line.  They are
read with Spark's line reader, not the CSV reader, whose quoting and
whitespace handling would change which lines are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under `path` (a file, folder or glob) as `file_name, line_no, line`.

    Spark's line reader splits files across tasks and does not number lines,
    so `line_no` is NULL here; cleaning and the reports built on it do not
    need it, while the quarantine report uses the table form that carries it.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
