"""A live ranking of each day's most-watched videos.

The state store keeps which user started which video on which day, so a repeated message
passes only once.  What passes is added to the viewers counted so far, one row for each day
and video, which each batch hands to the next in the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.days import local_day
from clickflow.functions.records import FIELD_COUNT, field, strict_integer, with_fields
from clickflow.schema import APP_TIME_ZONE, START_VIDEO
from clickflow.sinks.batches import BatchStore, TableSpec
from clickflow.streaming.lifecycle import query_id

TOP_VIDEOS = "top_videos"
VIEWERS = "viewers_so_far"
VIEWERS_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("viewers", T.LongType()),
])
TOP_VIDEOS_SCHEMA = T.StructType([VIEWERS_SCHEMA["dt"], T.StructField("rank", T.IntegerType()), VIEWERS_SCHEMA["video_id"], VIEWERS_SCHEMA["viewers"]])


def top_videos_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, {TOP_VIDEOS: TableSpec(TOP_VIDEOS_SCHEMA, ("dt", "rank")), VIEWERS: TableSpec(VIEWERS_SCHEMA, ())})


def started_videos(messages: DataFrame, tz: str = APP_TIME_ZONE) -> DataFrame:
    """The day, video and user of every message that starts a video: exactly 17 fields and a well-formed time."""
    fields = F.col("_fields")
    event_time = strict_integer(field(fields, "event_time"), "bigint")
    is_start = (F.size(fields) == FIELD_COUNT) & (field(fields, "event_key") == START_VIDEO) & event_time.isNotNull()
    return with_fields(messages, "value", []).where(is_start).select(
        local_day(event_time, tz).alias("dt"), field(fields, "video_id").alias("video_id"), field(fields, "uid").alias("uid")
    )


def start_top_videos(
    messages: DataFrame, store: BatchStore, checkpoint: str, *, k: int = 10, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Keep the `k` videos with the most distinct users of each day; equal ones go by the smaller id.

    A late message counts for its own day and can change that day's ranking.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch)
        new = batch.groupBy("dt", "video_id").agg(F.count(F.lit(1)).alias("viewers")).persist()
        viewers = new.unionByName(store.previous(VIEWERS, batch_id, query)).groupBy("dt", "video_id").agg(F.sum("viewers").alias("viewers")).persist()
        order = Window.partitionBy("dt").orderBy(F.desc("viewers"), "video_id")
        changed = viewers.join(new.select("dt").distinct(), "dt", "left_semi")
        ranked = changed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        store.commit(batch_id, {TOP_VIDEOS: ranked, VIEWERS: viewers}, query)
        viewers.unpersist()
        new.unpersist()

    writer = (
        started_videos(messages).dropDuplicates(["dt", "video_id", "uid"])
        .writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit).trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
