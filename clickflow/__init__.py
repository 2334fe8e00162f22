"""clickflow: Spark jobs for the clickstream of a video-learning app.

The package cleans raw event logs into a day-partitioned warehouse table,
computes daily usage reports from that table, and runs two streaming
monitors over the event topic (order totals per province and day, and
non-members who keep opening the order page).  Everything is expressed with
DataFrame operations and built-in Spark functions so that Catalyst can prune,
push down and plan the work; no Python runs per row.

Jobs live in `clickflow.plans`; `python -m clickflow --help` lists the
command-line entry points.
"""

__version__ = "0.1.0"
