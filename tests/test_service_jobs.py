"""Changed videos, payload drift, repeated fetches and catalog tables.

All rows, responses and keys are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import T0, categories, category, response, trending, video
from trendstate import queries, schemas
from trendstate.operators import drift, flatten, latest
from trendstate.plans import refetch
from trendstate.plans.ingest import read_bronze
from trendstate.sources import catalog
from trendstate.sources.warehouse import Warehouse
from trendstate.streaming import changed

HOUR = dt.timedelta(hours=1)


def test_each_batch_sends_only_changed_videos(spark, scratch_dir):
    bronze, sent, checkpoint = (os.path.join(scratch_dir, name) for name in ("bronze", "sent", "checkpoint"))
    no_id = video(None, title="no id")
    batches = [
        [("US", T0 + HOUR, response([video("a", views=1), video("b"), no_id], T0 + HOUR))],
        [("US", T0 + HOUR, response([video("a", views=1), video("b"), no_id], T0 + HOUR))],  # repeated
        [("US", T0, response([video("a", views=0), video("c")], T0))],  # late: older for a, the first for c
        [("GB", T0 + HOUR, response([video("b", title="B")], T0 + HOUR, "GB")), ("US", T0 + 2 * HOUR, response([video("a", views=5)], T0 + 2 * HOUR))],
    ]
    expected = [{"a", "b", None}, set(), {"c"}, {"a", "b"}]
    for docs in batches:
        trending(spark, docs).coalesce(1).write.mode("append").parquet(bronze)
        changed.run_changed_videos(spark, bronze, checkpoint, changed.append_to(sent))
    rows = spark.read.parquet(sent).select(changed.BATCH, "song_id").collect()
    got = Counter((r.batch_id, r.song_id) for r in rows)
    of_batch = [{song for batch, song in got if batch == at} for at in sorted({batch for batch, _ in got})]
    assert of_batch == [songs for songs in expected if songs] and set(got.values()) == {1}
    whole = latest.latest_state(flatten.video_items(spark.read.parquet(bronze)), schemas.VIDEOS)
    last = changed.last_sent(spark.read.parquet(sent))
    assert last.columns == whole.columns and last.exceptAll(whole).isEmpty() and last.count() == whole.count() == 4


READ = {
    "trending": {
        "": "object", "etag": "string", "kind": "string", "items": "array", "items[]": "object", "items[].id": "string", "items[].etag": "string",
        "items[].kind": "string", "items[].snippet": "object", "items[].snippet.tags": "array", "items[].snippet.thumbnails": "object",
        **{f"items[].snippet.{n}": "string" for n in ("title", "channelId", "categoryId", "description", "publishedAt", "channelTitle", "defaultAudioLanguage")},
        "items[].statistics": "object", **{f"items[].statistics.{n}Count": "string number" for n in ("like", "view", "comment", "favorite")},
        "items[].contentDetails": "object", **{f"items[].contentDetails.{n}": "string" for n in ("duration", "dimension", "definition")},
    },
    "categories": {
        "": "object", "etag": "string", "kind": "string", "items": "array", "items[]": "object", "items[].id": "string number", "items[].etag": "string",
        "items[].kind": "string", "items[].snippet": "object", "items[].snippet.title": "string", "items[].snippet.channelId": "string",
        "items[].snippet.assignable": "boolean",
    },
}
NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def walk(read, value, path=""):
    if value is None or path == "_pipeline_metadata":
        return
    kind = NAMES[type(value)]
    if path not in read:
        yield path, kind, "unread"
    elif kind not in read[path].split():
        yield path, kind, "type"
    elif path.endswith((".tags", ".thumbnails")):
        return
    elif kind == "array":
        for element in value:
            yield from walk(read, element, f"{path}[]")
    elif kind == "object":
        for name, inner in value.items():
            yield from walk(read, inner, f"{path}.{name}" if path else name)


def plain_drift(bronze, feed):
    found = Counter()
    for row in bronze.select("ingestion_id", "raw_json").collect():
        found.update((feed, row.ingestion_id, *finding) for finding in walk(READ[feed], json.loads(row.raw_json)))
    return found


def test_drift_equals_a_plain_walk(spark, data_dir):
    for root in ("sf0.001", "odd"):
        path = os.path.join(data_dir, root)
        want = plain_drift(spark.read.parquet(f"{path}/trending_responses.parquet"), "trending")
        want += plain_drift(spark.read.parquet(f"{path}/category_responses.parquet"), "categories")
        assert {tuple(r)[:5]: r.occurrences for r in queries.payload_drift(spark, path).collect()} == want


def test_drift_of_changed_payloads(spark):
    odd = video("v", views=[1], Id="x", localizations={"de": {"title": 1}})
    odd["snippet"] |= {"tags": "one", "title": None, "thumbnails": {"new": {"size": 1}}, "a.b": 1.5, "description": {"text": "x"}}
    docs = [response([odd, odd, "text", None]) | {"visitorId": None, "etag": 7, "pageInfo": {"total": 1}}, response([]) | {"items": {"0": 1}}]
    bronze = trending(spark, [("US", T0, doc) for doc in docs])
    want = plain_drift(bronze, "trending")
    assert {tuple(r)[:5]: r.occurrences for r in drift.payload_drift(bronze, schemas.VIDEOS).collect()} == want
    run = "20240301_000000"
    assert want["trending", run, "items[].statistics.viewCount", "array", "type"] == 2 and want["trending", run, "items", "object", "type"] == 1
    assigned = categories(spark, [("US", T0, response([category(7, assignable="yes"), category("8")]))])
    assert [tuple(r)[2:] for r in drift.payload_drift(assigned, schemas.CATEGORIES).collect()] == [("items[].snippet.assignable", "string", "type", 1)]
    with pytest.raises(Exception, match="not valid JSON"):
        drift.payload_drift(bronze.withColumn("raw_json", F.lit('{"a": 1} x')), schemas.VIDEOS).collect()


def test_only_failed_fetches_are_made_again(spark, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    os.mkdir(calls)

    def service(feed, region):
        """Notes each call as a file; CA answers at the second call, DE never, and FR with a cut body at first."""
        before = sum(name.startswith(f"{feed}-{region}-") for name in os.listdir(calls))
        with open(os.path.join(calls, f"{feed}-{region}-{before + 1}"), "x"):
            pass
        if region == "DE" or region == "CA" and not before:
            raise RuntimeError(f"refused: https://service.example/?key=made-up-{before}&r={region}")
        return '{"items": [' if region == "FR" and not before else '{"items": [1, 2]}' if region != "GB" else "{}"

    body = '{"items": [1]}'
    landed = [
        (T0, "trending", "US", "success", body, None), (T0, "trending", "CA", "failed", None, "key=x"), (T0, "trending", "DE", "failed", None, None),
        (T0, "trending", "FR", "success", "[1]", None), (T0, "categories", "GB", "success", None, None), (T0, "categories", "US", "success", "{}", None),
    ]
    house = Warehouse(scratch_dir)
    report = refetch.refetch_failed(spark, spark.createDataFrame(landed, schemas.LANDED), refetch.from_client(service), house, "again")
    assert {tuple(r)[1:] for r in report.collect()} == {
        ("trending", "US", 0, "success", 1, None), ("trending", "CA", 2, "success", 2, None),
        ("trending", "DE", 2, "failed", None, "refused: https://service.example/?key=***&r=DE"),
        ("trending", "FR", 2, "success", 2, None), ("categories", "GB", 1, "success", 0, None), ("categories", "US", 0, "success", 0, None),
    }
    assert sorted(os.listdir(calls)) == ["categories-GB-1", *(f"trending-{r}-{n}" for r in ("CA", "DE", "FR") for n in (1, 2))]
    added = read_bronze(spark, house.trending, schemas.VIDEOS).collect()
    assert {(r.region, r.ingestion_id, r.ingestion_timestamp, r.video_count) for r in added} == {(r, "20240301_000000", T0, 2) for r in ("CA", "FR")}
    assert json.loads(added[0].raw_json)["_pipeline_metadata"]["ingestion_id"] == "20240301_000000"
    assert read_bronze(spark, house.categories, schemas.CATEGORIES).count() == 1


def test_catalog_tables_fill_defaults_and_stay(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE made_for_test LOCATION '{scratch_dir}/db'")
    catalog.create_tables(spark, "made_for_test")
    rows = trending(spark, [("US", T0, response([video("a")]))])
    # Another column order, without the commit time.
    catalog.insert(rows.select("source", "raw_json", "region", "ingestion_timestamp", "ingestion_id"), "made_for_test", schemas.TRENDING_TABLE)
    catalog.create_tables(spark, "made_for_test")
    held = spark.table(f"made_for_test.{schemas.TRENDING_TABLE}")
    (row,) = held.collect()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert held.columns == schemas.BRONZE_TRENDING.names and row.region == "US" and row.video_count is None
    assert abs(now - row.created_at) < dt.timedelta(minutes=5)
    with pytest.raises(Exception, match="NULL value in required column region"):
        catalog.insert(rows.withColumn("region", F.lit(None).cast("string")), "made_for_test", schemas.TRENDING_TABLE)
    assert held.count() == 1 and {t.name for t in spark.catalog.listTables("made_for_test")} == set(catalog.TABLES)
    assert all(c.description for c in spark.catalog.listColumns("made_for_test.video_state"))
    assert spark.catalog.getTable("made_for_test.process_log").description
