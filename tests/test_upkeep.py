"""Repairing replicas, storing parsed payloads, refreshing gold facts, consuming by row identity and copying in commit order.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import T0, response, trending, video
from trendstate import schemas
from trendstate.operators import flatten, latest, ranking, sync
from trendstate.plans import consumed, gold, parsed, repair
from trendstate.plans import sync as sync_job
from trendstate.sources.tables import read_table
from trendstate.sources.warehouse import Warehouse

DAY = dt.timedelta(days=1)


def test_a_null_envelope_etag_wins_a_tie(spark):
    rows = [("i", "US", 0, T0, tag) for tag in ("a", None, "b")]
    items = spark.createDataFrame(rows, "ingestion_id string, region string, item_pos int, ingestion_time timestamp_ntz, search_etag string")
    assert [r.search_etag for r in latest.latest_per_key(items, ["region"]).collect()] == [None]


def test_a_second_repair_changes_nothing(spark, scratch_dir):
    docs = [("US", T0 + i * DAY, response([video(f"v{i}")], T0 + i * DAY)) for i in range(6)]
    rows = trending(spark, docs)
    undated = rows.where("ingestion_id like '20240302%'").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    bronze = rows.unionByName(undated).unionByName(undated)
    mark = T0 + 3 * DAY + dt.timedelta(hours=1)
    text = sync.stringify(rows)
    crashed = text.where("ingestion_id like '20240301%'")
    # Right once, copied three times, missing, never in bronze, and one row that the next sync had already taken.
    stray = crashed.withColumn("source", F.lit(None).cast("string"))
    parts = [text.where("ingestion_id <= '20240302~'"), crashed, crashed, stray, text.where("ingestion_id like '20240305%'")]
    replica = os.path.join(scratch_dir, "replica")
    for part in parts:
        part.write.mode("append").parquet(replica)
    first = repair.repair_replica(spark, bronze, replica, os.path.join(scratch_dir, "repaired"), mark)
    got = sorted((r.ingestion_id, r.created_at or "", r.action, r.copies) for r in first.report.collect())
    assert got == [
        ("20240301_000000", "2024-03-01 00:01:00", "remove", 1), ("20240301_000000", "2024-03-01 00:01:00", "remove", 2),
        ("20240302_000000", "", "append", 2),
        ("20240303_000000", "2024-03-03 00:01:00", "append", 1), ("20240304_000000", "2024-03-04 00:01:00", "append", 1),
    ]
    held = spark.read.parquet(first.path)
    assert held.exceptAll(sync.stringify(bronze.where("ingestion_id < '20240306'"))).count() == 0 and held.count() == 7
    second = repair.repair_replica(spark, bronze, first.path, os.path.join(scratch_dir, "again"), mark)
    assert second.report.isEmpty() and second.path == first.path and not os.path.exists(os.path.join(scratch_dir, "again"))
    assert repair.repair_replica(spark, bronze, first.path, "unused", None).report.isEmpty()


def test_a_late_row_rewrites_its_day_and_the_next_gain_only(spark, scratch_dir):
    def seen(day, vid, views, hour=0):
        at = T0 + day * DAY + dt.timedelta(hours=hour)
        return "US", at, response([video(vid, views=views)], at)

    house = Warehouse(scratch_dir)
    old = trending(spark, [seen(0, "a", 10), seen(2, "a", 50), seen(4, "a", 60), seen(1, "b", 5), seen(4, "b", 9), seen(5, "c", 1)])
    assert len(gold.refresh_facts(spark, house, old)) == 5

    def files():
        return {p: sorted(os.listdir(os.path.join(house.path(gold.FACTS), p))) for p in os.listdir(house.path(gold.FACTS)) if p.startswith("day=")}

    before = files()
    late = trending(spark, [seen(1, "a", 30, hour=5)])
    both = old.unionByName(late)
    assert gold.refresh_facts(spark, house, both, late) == [(T0 + i * DAY).date() for i in (1, 2)]
    after = files()
    assert {p for p in after if after[p] != before.get(p)} == {"day=2024-03-02", "day=2024-03-03"}
    got = {(r.day.day, r.song_id): (r.end_views, r.gained_views) for r in spark.read.parquet(house.path(gold.FACTS)).collect()}
    assert got == {(1, "a"): (10, None), (2, "a"): (30, 20), (3, "a"): (50, 20), (5, "a"): (60, 10), (2, "b"): (5, None), (5, "b"): (9, 4), (6, "c"): (1, None)}
    assert gold.refresh_facts(spark, house, both, both.limit(0)) == []
    whole = Warehouse(os.path.join(scratch_dir, "whole"))
    gold.refresh_facts(spark, whole, both)
    columns = ["region", "song_id", "day", "runs", "best_position", "end_views", "gained_views"]
    facts = [sorted(map(tuple, spark.read.parquet(w.path(gold.FACTS)).select(columns).collect())) for w in (house, whole)]
    assert [[r[:6] for r in x] for x in facts][0] == [r[:6] for r in facts[1]]


def test_consuming_by_identity_finds_late_rows_and_failures_consume_nothing(spark, scratch_dir):
    table, log = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "log")
    rows = trending(spark, [("US", T0 + i * DAY, response([], T0 + i * DAY)) for i in range(4)])
    pending = lambda: sorted(r.ingestion_id[:8] for r in consumed.unconsumed(spark, table, log, schemas.BRONZE_TRENDING).collect())
    assert pending() == []
    rows.where("ingestion_id > '20240302'").write.parquet(table)

    def fails(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        consumed.consume(spark, table, log, schemas.BRONZE_TRENDING, fails, "m1")
    assert len(pending()) == 3
    seen = []
    consumed.consume(spark, table, log, schemas.BRONZE_TRENDING, lambda df: seen.append(df.count()), "m2")
    assert seen == [3] and pending() == []
    # An older row and a copy of one that was consumed.
    rows.where("ingestion_id < '20240303'").write.mode("append").parquet(table)
    assert pending() == ["20240301", "20240302"]
    assert consumed.consume(spark, table, log, schemas.BRONZE_TRENDING, lambda df: None, "m3") > 0
    assert consumed.consume(spark, table, log, schemas.BRONZE_TRENDING, fails, "m4") == 0


def test_opened_sources_are_copied_in_commit_order(spark, scratch_dir):
    times = [T0 + dt.timedelta(seconds=i % 7, microseconds=i % 3) for i in range(400)] + [T0] * 300 + [None] * 5
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "ingestion_id string, created_at timestamp_ntz").repartition(8)
    before = {r.created_at: r.before for r in ranking.rows_before(rows, "created_at").collect()}
    dated = [t for t in times if t]
    assert before == {t: sum(x < t for x in dated) for t in set(dated)} | {None: len(dated)}
    house = Warehouse(scratch_dir)
    result = sync_job.run_sync(spark, {"opened": rows}, house, tables="opened,missing", now=T0 + DAY, in_order=True)
    assert {r.table_name: r.status for r in result.outcomes.collect()} == {"opened": "SUCCESS", "missing": "FAILED"}
    files = sorted(f for f in os.listdir(house.replica("opened")) if f.endswith(".parquet"))
    copied = [r.created_at for f in files for r in spark.read.parquet(os.path.join(house.replica("opened"), f)).collect()]
    assert len(copied) == len(times) and copied == sorted(copied, key=lambda t: (t is None, t or ""))


def test_parsed_payloads_give_the_same_rows_without_parsing(spark, data_dir, scratch_dir):
    root, store = os.path.join(data_dir, "odd"), os.path.join(scratch_dir, "parsed")
    setting = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    tables = [read_table(spark, root, name, feed.bronze_schema) for name, feed in ((schemas.TRENDING_TABLE, schemas.VIDEOS), (schemas.CATEGORY_TABLE, schemas.CATEGORIES))]
    parsed.append_parsed(spark, store, *tables)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == setting
    for table, feed in zip(tables, (schemas.VIDEOS, schemas.CATEGORIES)):
        items = flatten.typed_items(parsed.read_parsed(spark, store, feed), feed)
        want = flatten.typed_items(table, feed)
        assert sorted(map(repr, items.collect())) == sorted(map(repr, want.collect()))
        assert "parse_json" not in items._jdf.queryExecution().toString().lower()
    got = sorted(json.dumps(json.loads(r.raw_json), sort_keys=True) for r in parsed.as_text(spark, store).where("feed = 'trending'").collect())
    assert got == sorted(json.dumps(json.loads(r.raw_json), sort_keys=True) for r in tables[0].collect())


def test_stored_payloads_can_be_read_a_few_rows_at_a_time(spark, scratch_dir):
    store, batch = os.path.join(scratch_dir, "parsed"), spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    rows = trending(spark, [("US", T0, response([video("a")]))] * 300).coalesce(1)
    parsed.append_parsed(spark, store, rows, spark.createDataFrame([], schemas.BRONZE_CATEGORIES))
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{store}/*/*.parquet")]
    sizes = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(sizes) == 300 and max(sizes) <= parsed.ROWS_AT_ONCE
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == batch


def test_an_invalid_payload_leaves_the_parsed_store_as_it_was(spark, scratch_dir):
    store = os.path.join(scratch_dir, "parsed")
    good = trending(spark, [("US", T0, response([video("a")]))])
    none = spark.createDataFrame([], schemas.BRONZE_CATEGORIES)
    parsed.append_parsed(spark, store, good.withColumn("raw_json", F.lit('{"a": 1, "a": 2}')), none)
    for bad in ('{"a": 1', '{"a": 1} x', ""):
        with pytest.raises(Exception, match="not valid JSON"):
            parsed.append_parsed(spark, store, good.unionByName(good.withColumn("raw_json", F.lit(bad))), none)
    assert [r.raw_json for r in parsed.as_text(spark, store).collect()] in (['{"a":1}'], ['{"a":2}'])
