"""Approximate reports against exact counts and ranks computed from the same snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendstate import queries
from trendstate.operators import trends


@pytest.mark.parametrize("root", ["sf0.01", "sf0.1", "odd"])
def test_distinct_videos_estimate(spark, data_dir, root):
    path = os.path.join(data_dir, root)
    items = queries.video_items(spark, path).where(F.col("song_id").isNotNull())
    exact = items.groupBy("region", F.to_date("ingestion_time").alias("day")).agg(F.count_distinct("song_id").alias("n"))
    est = queries.approx_distinct_videos(spark, path)
    rows = exact.join(est, ["region", "day"], "full_outer").collect()
    assert rows and all(r.n is not None and r.distinct_videos is not None for r in rows)
    good = 0
    for r in rows:
        if r.n < 100:
            assert abs(r.distinct_videos - r.n) <= 1
        good += abs(r.distinct_videos - r.n) <= 0.05 * r.n
    assert good >= 0.95 * len(rows)


@pytest.mark.parametrize("root", ["sf0.01", "sf0.1", "odd"])
def test_view_quantiles_lie_within_one_percent_of_the_exact_rank(spark, data_dir, root):
    path = os.path.join(data_dir, root)
    snaps = trends.snapshots(queries.video_items(spark, path)).where(F.col("song_view_count").isNotNull())
    views = {}
    for r in snaps.select("region", "song_view_count").collect():
        views.setdefault(r.region, []).append(r.song_view_count)
    for r in queries.approx_view_quantiles(spark, path).collect():
        values = sorted(views[r.region])
        n = len(values)
        assert r.snapshots == n
        for q, got in ((0.5, r.p50_views), (0.9, r.p90_views)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (r.region, q, got)
            target = q * n
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n) + 1
