"""Request table, executor-side fetches and landing saved response files."""

from __future__ import annotations

import datetime as dt
import json
import os

from trendstate.operators import ingest
from trendstate.plans import ingest as ingest_job
from trendstate.sources import fetch as fetching
from trendstate.sources.warehouse import Warehouse

RUN = dt.datetime(2024, 6, 1, 0, 0, 0)


def fake_fetch(feed: str, region: str) -> str:
    # A made-up client: fails for RU with an invented key in the message.
    if region == "RU":
        raise RuntimeError("HTTP 403 for https://api.example/videos?regionCode=RU&key=not-a-real-key")
    return json.dumps({"kind": feed, "etag": f"{feed}-{region}", "items": [{"id": f"{region}1"}]})


def test_requests_drop_blank_and_repeated_regions(spark):
    rows = fetching.region_requests(spark, " us,gb,,US", feeds=("trending",)).collect()
    assert [(r.feed, r.region) for r in rows] == [("trending", "US"), ("trending", "GB")]


def test_fetch_lands_outcomes_once_and_masks_keys(spark, scratch_dir):
    requests = fetching.region_requests(spark, "US,RU")
    landed_path = os.path.join(scratch_dir, "landed_fetches.parquet")
    fetching.land(fetching.fetch_outcomes(requests, fake_fetch, RUN), landed_path)
    landed = spark.read.parquet(landed_path).drop("run_date")
    rows = {(r.feed, r.region): r for r in landed.collect()}
    assert len(rows) == 4
    assert rows[("trending", "RU")].status == "failed" and "key=***" in rows[("trending", "RU")].error
    assert "not-a-real-key" not in rows[("trending", "RU")].error
    counts = {(r.feed): (r.regions_processed, r.regions_successful) for r in ingest.fetch_counts(ingest.classify(landed)).collect()}
    assert counts == {"trending": (2, 1), "categories": (2, 1)}
    result = ingest_job.run_ingest(spark, landed, Warehouse(os.path.join(scratch_dir, "wh")), load_ts=RUN)
    assert result.trending_rows.count() == 1 and result.category_rows.count() == 1


def test_saved_response_files_become_successful_outcomes(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "responses")
    os.makedirs(folder)
    for region in ("us", "gb"):
        with open(os.path.join(folder, f"{region}.json"), "w") as f:
            f.write(fake_fetch("categories", region.upper()) + "\n")
    rows = fetching.response_files(spark, os.path.join(folder, "*.json"), "categories", RUN).collect()
    assert sorted(r.region for r in rows) == ["GB", "US"]
    assert all(r.status == "success" and json.loads(r.raw_json)["kind"] == "categories" for r in rows)
