"""Nightly loads of collected log files into the warehouse, and the reports made after each.

Log files are collected in one folder a day, `YYYY-MM-DD`.  They also hold late events of
earlier days, which join the days already stored.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import cleaning, reports
from clickflow.plans import sql_fragments
from clickflow.session import new_database, new_run_dir
from clickflow.sinks.warehouse import create_warehouse_table, merge_day_partitions
from clickflow.sources.tables import read_table

_DATE_FOLDER = "/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def load_nightly(spark: SparkSession, lines: DataFrame, table: str) -> Iterator[str]:
    """Merge each date folder's lines into the catalog table `table`, in date order; yields the date after its load."""
    folder = F.regexp_extract("file_name", _DATE_FOLDER, 1)
    dates = sorted(r["date"] for r in lines.select(folder.alias("date")).distinct().collect())  # one a night
    for date in dates:
        merge_day_partitions(spark, cleaning.clean_events(lines.where(folder == date)), table)
        yield date


def _warehouse_copy(spark: SparkSession, tables_dir: str) -> str:
    table = f"{new_database(spark, 'warehouse')}.user_behavior"
    create_warehouse_table(read_table(spark, tables_dir, "user_behavior"), table)
    return table


def merge_daily_logs(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load all log lines, one date folder a run, into `table` (by default a copy of `user_behavior`); returns it."""
    table = table or _warehouse_copy(spark, tables_dir)
    for _ in load_nightly(spark, read_table(spark, tables_dir, "log_lines"), table):
        pass
    return spark.table(table)


def nightly_reports(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load each date folder and report its date from `table` as it stands that night; one row a run."""
    table = table or _warehouse_copy(spark, tables_dir)
    path = new_run_dir(spark, "nightly_reports")
    for date in load_nightly(spark, read_table(spark, tables_dir, "log_lines"), table):
        reports.nightly_report(spark.table(table), date.replace("-", "")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Expected results as DuckDB SQL over the same tables (registered as views), used by the tests.

_MERGED = f"""{sql_fragments.PARSED_LOG_LINES},
new AS (
  SELECT {sql_fragments.RECORD_COLUMNS.replace('phone', sql_fragments.mask('phone') + ' AS phone')}, {sql_fragments.local_day('event_time')} AS dt,
         replace(regexp_extract(file_name, '([0-9-]+)/[^/]*$', 1), '-', '') AS loaded
  FROM valid
)"""

MERGE_DAILY_LOGS_SQL = sql_fragments.merged_into_warehouse("log_lines")

# Which of an event's rows is kept can change whether its video counts as completed, so each
# night ranks the rows that it has.
NIGHTLY_REPORTS_SQL = f"""
WITH {_MERGED},
nights AS (SELECT DISTINCT loaded AS night FROM new),
present AS (
  SELECT night, true AS is_new, * EXCLUDE (loaded, night) FROM new JOIN nights ON loaded <= night
  UNION ALL
  SELECT night, false, s.* FROM user_behavior s, nights
),
ranked AS (
  SELECT *, bool_or(is_new) OVER event AS is_touched,
         row_number() OVER (event ORDER BY {sql_fragments.OTHER_COLUMNS_IN_ORDER}) AS rn
  FROM present WINDOW event AS (PARTITION BY night, dt, uid, event_key, event_time)
),
stored AS (SELECT * FROM ranked WHERE rn = 1 OR NOT is_touched),
known AS (SELECT night, uid, min(dt) AS first_dt FROM stored GROUP BY night, uid)
SELECT n.night AS dt,
       count(DISTINCT CASE WHEN event_key = 'startVideo' THEN s.uid END) AS watch_video_count,
       count(DISTINCT CASE WHEN event_key = 'endVideo' AND end_video_time - start_video_time >= video_length THEN s.uid END) AS complete_video_count,
       count(DISTINCT s.uid) AS active_users,
       count(DISTINCT CASE WHEN first_dt = n.night THEN s.uid END) AS new_users
FROM nights n LEFT JOIN stored s ON s.night = n.night AND s.dt = n.night LEFT JOIN known k ON k.night = n.night AND k.uid = s.uid
GROUP BY n.night
"""
