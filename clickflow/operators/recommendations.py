"""Recommending videos that users haven't started yet, learned from what all users started.

Implicit-feedback matrix factorization gives every user and video a few factors; the product
of both is the preference.  The best videos of each user are then searched in blocks of
videos whose size is fixed, so what a task holds doesn't grow with the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.schema import START_VIDEO
from clickflow.session import new_run_dir

BLOCK_VIDEOS = 50_000


def video_starts(events: DataFrame) -> DataFrame:
    """How often each user started each video: `uid, video_id, n`."""
    rows = events.where((F.col("event_key") == START_VIDEO) & F.col("video_id").isNotNull())
    return rows.groupBy("uid", "video_id").agg(F.count(F.lit(1)).alias("n"))


def _numbered(spark: SparkSession, starts: DataFrame, name: str) -> DataFrame:
    """Each distinct value of a column with a number from 0; the trainer needs numbers for ids."""
    path = new_run_dir(spark, "recommendations")
    first_bits = (1 << 33) - 1
    rows = starts.select(name).distinct().select(name, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(first_bits).alias("_row"))
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    firsts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(firsts), "_part").select(name, (F.col("_first") + F.col("_row")).cast("int").alias(f"{name}_number"))


def recommend_videos(spark: SparkSession, starts: DataFrame, k: int = 10, factors: int = 16, confidence: float = 1.0, damping: float = 1.0) -> DataFrame:
    """The `k` videos each user is likely to prefer among those not started yet: `uid, rank, video_id, score`.

    Equal scores go by the smaller video.  A user gets fewer only if fewer videos are left;
    without any starts there are no rows.  `hit_rates` shows how settings do on hidden videos.
    """
    path = new_run_dir(spark, "recommendations")
    users, videos = _numbered(spark, starts, "uid"), _numbered(spark, starts, "video_id")
    starts.join(users, "uid").join(videos, "video_id").write.parquet(path)
    ratings = spark.read.parquet(path)
    result = "uid string, rank int, video_id string, score double"
    if ratings.isEmpty():
        return spark.createDataFrame([], result)
    trainer = ALS(
        rank=factors, maxIter=8, regParam=damping, alpha=confidence, implicitPrefs=True, seed=1, userCol="uid_number", itemCol="video_id_number", ratingCol="rating"
    )
    # Starting a video again says less each time.
    model = trainer.fit(ratings.select("uid_number", "video_id_number", F.log1p("n").cast("float").alias("rating")))
    path = new_run_dir(spark, "recommendations")
    block = F.expr(f"video_id_number div {BLOCK_VIDEOS}").cast("int")
    seen = ratings.groupBy("uid", "uid_number", block.alias("block")).agg(F.collect_set("video_id_number").alias("seen"))
    seen.write.parquet(path)
    seen = spark.read.parquet(path)  # at most BLOCK_VIDEOS numbers a row
    tastes = seen.select("uid", "uid_number").distinct().join(model.userFactors.withColumnRenamed("id", "uid_number"), "uid_number")
    catalog = model.itemFactors.withColumnRenamed("id", "video_id_number").join(videos, "video_id_number").withColumn("block", block)
    found = None
    for number in range(-(-videos.count() // BLOCK_VIDEOS)):
        best = _best_of_block(tastes.join(seen.where(F.col("block") == number).select("uid", "seen"), "uid", "left"), catalog.where(F.col("block") == number).toPandas(), k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("uid").orderBy(F.desc("score"), "video_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("uid", "rank", "video_id", "score")


def _best_of_block(users: DataFrame, videos: pd.DataFrame, k: int) -> DataFrame:
    """Each user's `k` best videos of one block, which has at most `BLOCK_VIDEOS`."""
    videos = videos.sort_values("video_id")  # so that equal scores keep the smaller one first
    names, factors = videos["video_id"].to_numpy(), np.stack(videos["features"].to_numpy()).astype(np.float64)
    place = dict(zip(videos["video_id_number"], range(len(names))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):  # bounds the scores held at once
                rows = batch.iloc[start : start + 100]
                scores = np.stack(rows["features"].to_numpy()).astype(np.float64) @ factors.T
                for uid, own, seen in zip(rows["uid"], scores, rows["seen"]):
                    if seen is not None:
                        own[[place[n] for n in seen]] = -np.inf
                    best = np.argsort(-own, kind="stable")[:k]
                    best = best[own[best] > -np.inf]
                    yield pd.DataFrame({"uid": uid, "video_id": names[best], "score": own[best]})

    return users.select("uid", "features", "seen").mapInPandas(search, "uid string, video_id string, score double")


def hit_rates(spark: SparkSession, starts: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """How often one hidden video of each user is among `k` recommended ones, and among the `k` most-started new ones.

    Columns: users (those who started at least two videos), recommended, most_started.
    """
    order = Window.partitionBy("uid").orderBy(F.xxhash64("uid", "video_id", F.lit(seed)))
    path = new_run_dir(spark, "recommendations")
    started = Window.partitionBy("uid")
    starts.withColumns({"_at": F.row_number().over(order), "_of": F.count(F.lit(1)).over(started)}).write.parquet(path)
    split = spark.read.parquet(path)
    is_hidden = (F.col("_at") == 1) & (F.col("_of") > 1)
    hidden, rest = split.where(is_hidden).select("uid", "video_id"), split.where(~is_hidden).select("uid", "video_id", "n")
    recommended = recommend_videos(spark, rest, k).select("uid", "video_id", F.lit(1).alias("recommended"))
    # The hidden video is among the most-started new ones if fewer than k videos that the user hasn't started are ahead of it.
    popular = rest.groupBy("video_id").agg(F.count(F.lit(1)).alias("users")).withColumn("place", F.row_number().over(Window.orderBy(F.desc("users"), "video_id")))
    ahead = hidden.join(popular, "video_id").select("uid", F.col("place").alias("hidden_place"))
    passed = rest.join(popular, "video_id").join(ahead, "uid", "right").groupBy("uid").agg(
        (F.first("hidden_place") - F.count(F.when(F.col("place") < F.col("hidden_place"), 1)) <= k).cast("int").alias("most_started")
    )
    rated = hidden.join(recommended, ["uid", "video_id"], "left").join(passed, "uid", "left")
    return rated.agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.coalesce("recommended", F.lit(0))).alias("recommended"), F.avg(F.coalesce("most_started", F.lit(0))).alias("most_started")
    )
