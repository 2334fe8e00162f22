"""Runnable jobs: each reads the project's tables from a folder and returns its result.

Every job takes `(spark, tables_dir)` plus keyword parameters.  Jobs that
write (day files, the warehouse table, monitor sinks) put their output in a
fresh folder under the session's `spark.checkpoint.dir` unless a location is
given, and return what they wrote, read back.
"""
