"""Stamped payloads and bronze rows against a plain-Python statement of the same rule."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from trendstate import queries, schemas
from trendstate.operators import ingest


def expected(root: str) -> dict[tuple, dict]:
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT run_ts, feed, region, status, raw_json FROM read_parquet('{os.path.join(root, 'landed_fetches.parquet')}')"
    ).fetchall()
    out = {}
    for run_ts, feed, region, status, raw in rows:
        if status != "success" or raw is None:
            continue
        try:
            doc = json.loads(raw)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        meta = {"ingestion_id": run_ts.strftime("%Y%m%d_%H%M%S"), "region": region,
                "ingestion_timestamp": run_ts.strftime("%Y-%m-%dT%H:%M:%S.%f")}
        items = doc.get("items")
        count = len(items) if isinstance(items, list) else 0
        if feed == "trending":
            meta["video_count"] = count
        meta["source"] = schemas.DEFAULT_SOURCE
        doc["_pipeline_metadata"] = meta
        out[(feed, meta["ingestion_id"], region)] = {"doc": doc, "count": count if feed == "trending" else None}
    return out


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_stamped_payloads(spark, data_dir, root):
    path = os.path.join(data_dir, root)
    want = expected(path)
    got = {(r.feed, r.ingestion_id, r.region): r for r in queries.stamped_payloads(spark, path).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        assert json.loads(row.raw_json) == want[key]["doc"], key
        assert row.video_count == want[key]["count"]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_bronze_rows_of_one_ingest(spark, data_dir, root):
    path = os.path.join(data_dir, root)
    want = expected(path)
    trending = queries.trending_bronze_rows(spark, path).collect()
    cats = queries.category_bronze_rows(spark, path).collect()
    assert len(trending) == sum(1 for k in want if k[0] == "trending")
    assert len(cats) == sum(1 for k in want if k[0] == "categories")
    for r in trending:
        w = want[("trending", r.ingestion_id, r.region)]
        assert json.loads(r.raw_json) == w["doc"] and r.video_count == w["count"] and r.source == schemas.DEFAULT_SOURCE
    for r in cats:
        assert json.loads(r.raw_json) == want[("categories", r.ingestion_id, r.region)]["doc"]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_landed_stream_rows(spark, data_dir, root):
    path = os.path.join(data_dir, root)
    want = expected(path)
    rows = queries.landed_ingest_stream(spark, path).collect()
    assert sorted((r.feed, r.ingestion_id, r.region) for r in rows) == sorted(want)
    for r in rows:
        w = want[(r.feed, r.ingestion_id, r.region)]
        assert json.loads(r.raw_json) == w["doc"] and r.video_count == w["count"] and r.source == schemas.DEFAULT_SOURCE


def test_scheduled_merge_reaches_the_batch_merge_state(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = queries.silver_videos_continuous(spark, path).collect()
    want = queries.merge_videos(spark, path).collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_judging_bodies_leaves_the_session_as_it_was(spark):
    # Made-up bodies, one with a repeated key.
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    rows = [(None, "trending", "US", "success", body, None) for body in ('{"a": 1, "a": 2}', '{"a": 1} x')]
    judged = ingest.classify(spark.createDataFrame(rows, schemas.LANDED))
    assert spark.conf.get(key) == before and [r.ok for r in judged.collect()] == [True, False]
