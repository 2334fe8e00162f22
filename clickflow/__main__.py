"""Command line: run the jobs with spark-submit or `python -m clickflow`.

    clean    INPUT OUTPUT [--files-per-day N] [--strict]   raw log files -> day files
    load     DAY_FILES WAREHOUSE [--replace]               merge cleaned days into the warehouse
    report   NAME EVENTS --day yyyyMMdd                    print a daily report
    orders   TABLES_DIR CHECKPOINT (--kafka SERVERS --topics T,.. | --landing DIR)
    pages    TABLES_DIR CHECKPOINT (--kafka SERVERS --topics T,.. | --landing DIR)
    publish  (orders | pages) CHECKPOINT DATABASE          a monitor's tables -> catalog tables

`orders` and `pages` run the two monitors until stopped; TABLES_DIR holds
`ip_ranges`, `vip_users` and the tables that seed a new sink, which lives
next to the checkpoint.  Without a checkpoint yet, Kafka is read from the earliest
offsets, since totals that start from nothing need every message.  EVENTS is a catalog
table, the warehouse's path or a folder holding `user_behavior.parquet`.

`publish` may run beside the monitor, again and again.  It makes the current content of each
of the monitor's tables that of the plain Parquet table of its name in DATABASE, in one step.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from clickflow.operators import reports
from clickflow.operators.geo import RegionLookup
from clickflow.plans import log_cleaning
from clickflow.sinks.day_files import read_day_files
from clickflow.sinks.published import publish_table
from clickflow.sinks.warehouse import find_events, merge_day_partitions, replace_day_partitions, warehouse_exists
from clickflow.sources.tables import read_table
from clickflow.sources.topics import kafka_messages, landed_messages
from clickflow.streaming import order_page, order_totals
from clickflow.streaming.lifecycle import run_until_terminated

STORES = {"orders": order_totals.totals_store, "pages": order_page.flagged_store}
REPORTS = {
    "study_feedback": reports.study_feedback,
    "users_by_version": reports.users_by_version,
    "new_users_by_channel": reports.new_users_by_channel,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean raw log files into day files")
    clean.add_argument("input")
    clean.add_argument("output")
    clean.add_argument(
        "--files-per-day", type=int, default=0, help="files per day; 0 (default) sizes them automatically"
    )
    clean.add_argument("--strict", action="store_true", help="fail on any malformed number")
    load = sub.add_parser("load", help="merge cleaned day files into the warehouse")
    load.add_argument("day_files")
    load.add_argument("warehouse")
    load.add_argument("--replace", action="store_true", help="drop what the loaded days held before")
    report = sub.add_parser("report", help="print a daily report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("events")
    report.add_argument("--day", required=True)
    for name in ("orders", "pages"):
        monitor = sub.add_parser(name, help=f"run the {name} monitor")
        monitor.add_argument("tables_dir")
        monitor.add_argument("checkpoint")
        monitor.add_argument("--kafka", help="bootstrap servers")
        monitor.add_argument("--topics", default="app_events,app_events_late")
        monitor.add_argument("--landing", help="folder of landed message files")
    publish = sub.add_parser("publish", help="publish a monitor's tables in a database")
    publish.add_argument("monitor", choices=sorted(STORES))
    publish.add_argument("checkpoint")
    publish.add_argument("database")
    return parser


def _messages(spark: SparkSession, args) -> object:
    if args.landing:
        return landed_messages(spark, args.landing)
    if not args.kafka:
        raise SystemExit("give --kafka or --landing")
    # Spark applies start positions only to a new checkpoint; a restart continues from it.
    return kafka_messages(spark, args.kafka, topics=args.topics.split(","), starting_offsets="earliest")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"clickflow-{args.command}").getOrCreate()
    if args.command == "clean":
        rows = log_cleaning.clean_log_files(
            spark, args.input, args.output, files_per_day=args.files_per_day,
            on_error="fail" if args.strict else "drop",
        )
        print(f"wrote {rows.count()} events under {args.output}")
    elif args.command == "load":
        cleaned = read_day_files(spark, args.day_files)
        if not args.replace and warehouse_exists(spark, args.warehouse):
            merge_day_partitions(spark, cleaned, args.warehouse)
        else:
            replace_day_partitions(cleaned, args.warehouse)
    elif args.command == "report":
        REPORTS[args.name](find_events(spark, args.events), args.day).show(truncate=False)
    elif args.command == "publish":
        store = STORES[args.monitor](spark, os.path.join(args.checkpoint, "sink"))
        for name, table in store.tables.items():
            if table.key:
                publish_table(store.read(name), f"{args.database}.{name}")
    else:
        sink = os.path.join(args.checkpoint, "sink")
        checkpoint = os.path.join(args.checkpoint, "checkpoint")
        messages = _messages(spark, args)
        if args.command == "orders":
            store = order_totals.totals_store(spark, sink)
            if not store.exists():
                store.create({
                    order_totals.TOTALS: read_table(spark, args.tables_dir, "vip_increment_analysis"),
                    order_totals.PROGRESS: read_table(spark, args.tables_dir, "topic_offset"),
                })
            lookup = RegionLookup.build(read_table(spark, args.tables_dir, "ip_ranges"))
            query = order_totals.start_order_monitor(messages, lookup, store, checkpoint, query_name="order_totals")
        else:
            store = order_page.flagged_store(spark, sink)
            if not store.exists():
                store.create({
                    order_page.FLAGGED: read_table(spark, args.tables_dir, "unpayment_record"),
                    order_page.PROGRESS: read_table(spark, args.tables_dir, "topic_offset"),
                })
            query = order_page.start_order_page_monitor(
                messages, lambda: read_table(spark, args.tables_dir, "vip_users"), store, checkpoint,
                query_name="order_page_bursts",
            )
        run_until_terminated(query)


if __name__ == "__main__":
    main(sys.argv[1:])
