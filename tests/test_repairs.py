"""Cases in which a job once lost rows or misreported, on literal rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests.builders import T0
from trendstate import schemas
from trendstate.functions import time as Tm
from trendstate.operators import changes, ingest
from trendstate.plans import ingest as ingest_job
from trendstate.plans import sync as sync_job
from trendstate.sources.warehouse import Warehouse, ensure_table
from trendstate.streaming import silver

HOUR = dt.timedelta(hours=1)


def test_syncs_with_a_cutoff_lose_no_row(spark, scratch_dir):
    source = spark.createDataFrame([(1, T0), (2, T0 + 2 * HOUR), (3, None)], "id int, created_at timestamp_ntz")
    later = source.union(spark.createDataFrame([(4, T0 + 3 * HOUR), (5, T0 + 5 * HOUR)], source.schema))
    wh = Warehouse(scratch_dir)
    for rows, now, cutoff in ((source, 2, 2), (later, 6, 4), (later, 7, None)):
        end = None if cutoff is None else T0 + cutoff * HOUR
        result = sync_job.run_sync(spark, {"t": rows}, wh, tables="t", now=T0 + now * HOUR, cutoff=end, in_order=True)
        assert [r.status for r in result.outcomes.collect()] == ["SUCCESS"]
    copied = spark.read.parquet(wh.replica("t"))
    assert sorted(r.id for r in copied.collect()) == ["1", "2", "3", "4", "5"]


def test_a_source_that_lost_a_column_fails(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "x", T0)], "id int, note string, created_at timestamp_ntz")
    wh = Warehouse(scratch_dir)
    run = lambda df, now: sync_job.run_sync(spark, {"t": df}, wh, tables="t", now=now).outcomes.first().status
    assert run(rows, T0 - HOUR) == "SUCCESS" and run(rows.drop("note"), T0 + HOUR) == "FAILED"


@pytest.mark.parametrize(
    "body,good",
    # Deliberately damaged response bodies, made up for the test.
    [('{"items":[]} cut', False), ('{"a":1}{"b":2}', False), ('{"a":1}] x', False), ('{"a":1}} x', False), ('{"a":1,"a":2}', True), (' {"a":1} ', True), ("[1]", False), (None, False)],
)
def test_only_whole_objects_count_as_bodies(spark, body, good):
    landed = spark.createDataFrame([(T0, "trending", "US", "success", body, None)], schemas.LANDED)
    assert ingest.classify(landed).first().ok is good


def test_ingest_survives_a_feed_without_success(spark, scratch_dir):
    rows = [(T0, "trending", "US", "success", '{"items":[]}', None), (T0, "categories", "US", "failed", None, "gone")]
    wh = Warehouse(scratch_dir)
    result = ingest_job.run_ingest(spark, spark.createDataFrame(rows, schemas.LANDED), wh, load_ts=T0 + HOUR)
    assert result.audit.count() == 1
    sources = {schemas.TRENDING_TABLE: wh.trending, schemas.CATEGORY_TABLE: wh.categories}
    outcomes = {r.table_name: (r.status, r.records_synced) for r in sync_job.run_sync(spark, sources, wh, now=T0 + 2 * HOUR).outcomes.collect()}
    assert outcomes == {schemas.TRENDING_TABLE: ("SUCCESS", 1), schemas.CATEGORY_TABLE: ("SUCCESS", 0)}
    assert spark.read.parquet(wh.replica(schemas.TRENDING_TABLE)).columns == schemas.BRONZE_TRENDING.fieldNames()


def _category_rows(spark, title: str):
    body = '{"items":[{"id":"1","snippet":{"title":"%s"}}],"_pipeline_metadata":{"ingestion_timestamp":"2024-03-01T06:00:00"}}' % title
    row = {"ingestion_id": "a", "region": "US", "ingestion_timestamp": T0, "raw_json": body, "source": "s", "created_at": T0}
    return spark.createDataFrame([tuple(row[c] for c in schemas.BRONZE_CATEGORIES.fieldNames())], schemas.BRONZE_CATEGORIES)


def _merge(spark, root: str, bronze: str, checkpoint: str, **kw):
    return silver.run_merge_stream(spark, bronze, schemas.CATEGORIES, f"{root}/state", f"{root}/{checkpoint}", f"{root}/log", **kw)


def test_a_merge_under_a_new_checkpoint_changes_the_state(spark, scratch_dir):
    for title in ("Old", "New"):
        _category_rows(spark, title).write.parquet(f"{scratch_dir}/{title}")
        run = _merge(spark, scratch_dir, f"{scratch_dir}/{title}", f"checkpoint-{title}")
        assert run.message == "SUCCESS: Merged 1 rows from stream."
    assert [r.category_title for r in run.state.collect()] == ["New"]


def test_a_stream_that_dies_outside_its_batches_is_reported(spark, scratch_dir):
    bronze = f"{scratch_dir}/bronze"
    _category_rows(spark, "One").write.parquet(bronze)
    _merge(spark, scratch_dir, bronze, "checkpoint")
    with open(f"{scratch_dir}/checkpoint/offsets/1", "w") as f:  # damaged on purpose
        f.write("not an offset")
    run = _merge(spark, scratch_dir, bronze, "checkpoint", run_for=silver.wait_until_caught_up, trigger={"processingTime": "1 second"})
    assert run.message.startswith("FAILED: ")


def test_both_merges_run_side_by_side(spark, scratch_dir):
    bronze = f"{scratch_dir}/categories"
    _category_rows(spark, "One").write.parquet(bronze)
    ensure_table(spark, f"{scratch_dir}/videos", schemas.BRONZE_TRENDING)
    place = lambda name: {"bronze_path": f"{scratch_dir}/{name}", "state_root": f"{scratch_dir}/{name}-state", "checkpoint": f"{scratch_dir}/{name}-cp"}
    runs = silver.run_merges({schemas.VIDEOS: place("videos"), schemas.CATEGORIES: place("categories")}, spark, f"{scratch_dir}/log", after=40)
    assert [r.message for r in runs.values()] == [silver.SKIP_MESSAGE, "SUCCESS: Merged 1 rows from stream."]
    ids = [i for r in runs.values() for i in r.log_ids]
    assert len(set(ids)) == 2 and min(ids) > 40


def test_time_texts_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York.
        df = spark.range(1).select(Tm.ntz(dt.datetime(2024, 3, 10, 2, 30, 5, 120000)).alias("t"))
        got = df.select(Tm.batch_id("t"), Tm.iso_micros("t"), Tm.whole_seconds("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == ("20240310_023005", "2024-03-10T02:30:05.120000", "2024-03-10 02:30:05")


def test_turnover_counts_new_kept_returning_and_dropped(spark):
    lists = [("US", 0, "ab"), ("US", 1, "bc"), ("US", 2, "acd"), ("GB", 5, "a")]
    rows = [(region, T0 + n * HOUR, v) for region, n, ids in lists for v in [*ids, ids[0], None]]
    got = changes.trending_turnover(spark.createDataFrame(rows, "region string, ingestion_timestamp timestamp_ntz, song_id string"))
    counts = {(r.region, (r.ingestion_timestamp - T0) // HOUR): tuple(r)[3:] for r in got.collect()}
    assert counts == {("US", 0): (2, 2, 0, 0, 0), ("US", 1): (2, 1, 1, 0, 1), ("US", 2): (3, 1, 1, 1, 1), ("GB", 5): (1, 1, 0, 0, 0)}


def test_titles_follow_the_most_regions(spark):
    rows = [(1, T0, "US", "Pets"), (1, T0, "GB", "Pets"), (1, T0, "DE", "Animals"), (1, T0 + HOUR, "US", "Pets"), (1, T0 + 2 * HOUR, "US", "Zoo"), (1, T0 + 2 * HOUR, "GB", "Farm")]
    got = changes.category_title_changes(spark.createDataFrame(rows, "category_id bigint, ingestion_time timestamp_ntz, region string, category_title string"))
    assert [tuple(r)[2:] for r in got.orderBy("changed_at").collect()] == [(None, "Pets", 2), ("Pets", "Farm", 1)]


def test_reconciliation_counts_missing_repeated_and_unknown_rows(spark):
    bronze = spark.createDataFrame([("a", T0), ("a", T0), ("b", T0), ("c", T0 + HOUR), ("d", None)], "id string, created_at timestamp_ntz")
    text = "2024-03-01 06:00:00" if T0 == dt.datetime(2024, 3, 1, 6) else str(T0)[:19]
    replica = spark.createDataFrame([("a", text)] * 3 + [("x", text), ("d", None), ("d", None)], "id string, created_at string")
    row = changes.reconciliation(bronze, replica, "t", T0).first()
    assert tuple(row)[2:] == (3, 6, 1, 2, 1)
