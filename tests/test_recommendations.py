"""Recommended videos: new ones only, in order, and about as good as the most-started ones."""

import os

from clickflow.operators import recommendations
from clickflow.sources.tables import read_table

SCHEMA = "uid string, video_id string, n long"


def test_users_get_new_videos_of_their_own_taste(spark, monkeypatch):
    # Two made-up groups of users who never start each other's videos.
    starts = [(f"{g}{u}", f"{g}-{v}", 1) for g in "ab" for u in range(30) for v in range(12) if (u + v) % 4]
    rows = spark.createDataFrame(starts, SCHEMA)
    found = {}
    for size in (50_000, 5):  # whatever the blocks, the result is the same
        monkeypatch.setattr(recommendations, "BLOCK_VIDEOS", size)
        ranked = recommendations.recommend_videos(spark, rows, k=3, damping=0.05).orderBy("uid", "rank").collect()
        found[size] = [(r.uid, r.rank, r.video_id) for r in ranked]
        scores = {(r.uid, r.rank): r.score for r in ranked}
        assert all(scores[u, n] >= scores[u, n + 1] for u, n in scores if n < 3)
    assert len(found[5]) == 180 and sorted(found[5]) == sorted(found[50_000])
    assert not {(u, v) for u, _, v in found[5]} & {(u, v) for u, v, _ in starts}
    assert all(video[0] == uid[0] for uid, _, video in found[5])


def test_fewer_rows_when_few_videos_are_left(spark):
    rows = spark.createDataFrame([("a", "v1", 1), ("a", "v2", 1), ("b", "v1", 3)], SCHEMA)
    assert [tuple(r)[:3] for r in recommendations.recommend_videos(spark, rows).collect()] == [("b", 1, "v2")]
    assert recommendations.recommend_videos(spark, rows.limit(0)).collect() == []


def test_hidden_videos_are_found_at_least_half_as_often_as_by_popularity(spark, data_root):
    starts = recommendations.video_starts(read_table(spark, os.path.join(data_root, "sf0.1"), "user_behavior"))
    rates = recommendations.hit_rates(spark, starts, seed=2).first()
    assert rates.users >= 1000 and rates.recommended >= 0.5 * rates.most_started > 0
