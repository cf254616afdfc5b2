"""Ingest, sync and streaming-merge jobs on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.builders import T0, empty_state, response, trending, video
from trendstate import schemas
from trendstate.functions import text as Tx
from trendstate.operators import ingest, ledgers, sync
from trendstate.plans import ingest as ingest_job
from trendstate.plans import sync as sync_job
from trendstate.plans.process_log import ProcessLog
from trendstate.sources.warehouse import Warehouse
from trendstate.streaming import landed as landed_stream
from trendstate.streaming import replica
from trendstate.streaming import silver as silver_stream

RUN = dt.datetime(2024, 5, 27, 6, 0, 0, 123456)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED)


def body(items=1):
    return json.dumps({"kind": "k", "etag": "e", "items": [video(f"v{i}") for i in range(items)], "extra": {"x": 1},
                       "_pipeline_metadata": {"ingestion_id": "stale"}})


def test_region_and_table_lists_drop_blanks_and_repeats():
    assert Tx.name_list(" us,gb,,US", upper=True) == ["US", "GB"]
    assert Tx.name_list(" trending_responses , ,trending_responses,x") == ["trending_responses", "x"]


def test_api_keys_are_masked(spark):
    # Invented error text with an invented key.
    df = landed(spark, [(RUN, "trending", "RU", "failed", None, "GET https://api.example/v?key=abc123&part=x failed key=zz")])
    assert ingest.failed_fetches(df).first().error == "GET https://api.example/v?key=***&part=x failed key=***"


def test_stamp_replaces_stale_metadata_and_keeps_other_fields(spark):
    df = landed(spark, [(RUN, "trending", "US", "success", "  " + body(2) + " ", None)])
    row = ingest.stamp(ingest.classify(df)).first()
    doc = json.loads(row.raw_json)
    assert doc["extra"] == {"x": 1} and len(doc["items"]) == 2
    assert doc["_pipeline_metadata"] == {
        "ingestion_id": "20240527_060000", "region": "US", "ingestion_timestamp": "2024-05-27T06:00:00.123456",
        "video_count": 2, "source": schemas.DEFAULT_SOURCE,
    }


def test_ingest_loads_good_outcomes_quarantines_bad_ones_and_audits(spark, scratch_dir):
    rows = [
        (RUN, "trending", "US", "success", body(2), None),
        (RUN, "trending", "GB", "success", '{"kind": "k", "items": [', None),
        (RUN, "trending", "RU", "failed", None, "quota key=secret"),
        (RUN, "categories", "US", "success", json.dumps({"kind": "c", "items": []}), None),
    ]
    wh = Warehouse(scratch_dir)
    history = spark.createDataFrame([(41, "old", T0, T0, 1, 1, 0, "SUCCESS", "{}", T0)], schemas.INGESTION_AUDIT)
    result = ingest_job.run_ingest(spark, landed(spark, rows), wh, audit_history=history, load_ts=RUN)
    report = ingest_job.audit_report(result.audit).first()
    assert (report.total_regions, report.success_count, report.failed_count, report.status) == (3, 1, 2, "PARTIAL_SUCCESS")
    assert (report.trending_loaded, report.categories_loaded) == (1, 1)
    assert result.audit.first().id == 42
    assert json.loads(result.audit.first().error_details) == {"trending_loaded": 1, "categories_loaded": 1, "failed_regions": 2}
    assert result.trending_rows.count() == 1 and result.trending_rows.first().video_count == 2
    q = spark.read.parquet(wh.path(ingest_job.QUARANTINE)).collect()
    assert [(r.region, r.reason, r.raw_json) for r in q] == [("GB", "invalid_json", '{"kind": "k", "items": [')]


def test_every_trending_region_failing_is_still_partial_success(spark):
    rows = [(RUN, "trending", "US", "failed", None, "e"), (RUN, "categories", "US", "success", body(0), None)]
    summary = ingest.run_summary(ingest.classify(landed(spark, rows))).first()
    assert summary.status == "PARTIAL_SUCCESS" and summary.success_count == 0


def test_null_required_field_fails_the_load(spark, scratch_dir):
    rows = trending(spark, [("US", T0, response([video("a")]))]).withColumn("region", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="region"):
        ingest_job.append_bronze(rows, f"{scratch_dir}/bronze.parquet", "l1")


def test_extract_window_excludes_the_mark_and_includes_the_cutoff(spark):
    mark, cutoff = T0, T0 + dt.timedelta(hours=1)
    df = spark.createDataFrame([(mark,), (cutoff,), (cutoff + dt.timedelta(seconds=1),), (None,)], "created_at timestamp_ntz")
    assert [r.created_at for r in sync.extract(df, mark, cutoff).collect()] == [cutoff]
    assert sync.extract(df, None).count() == 4


def test_stringify_truncates_timestamps_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 1, 2, 3, 999999), None, 50, float("nan"), 'say "hi"\n😀')],
        "ts timestamp_ntz, missing timestamp_ntz, n int, x double, s string",
    )
    r = sync.stringify(df).first()
    assert (r.ts, r.missing, r.n, r.x, r.s) == ("2024-01-01 01:02:03", None, "50", None, 'say "hi"\n😀')


def test_ledger_marks_ignore_failures(spark):
    ledger = spark.createDataFrame(
        [(1, "t", None, T0, 5, "SUCCESS", None, T0, T0), (2, "t", T0, T0 + dt.timedelta(hours=12), 0, "FAILED", "x", T0, T0)],
        schemas.SYNC_LEDGER,
    )
    marks = ledgers.marks_by_table(ledger, ledgers.table_list(spark, ["t", "u"]))
    assert marks == {"t": T0, "u": None}
    streak = ledgers.failed_sync_streaks(ledger).first()
    assert (streak.failed_streak, streak.last_error, streak.never_succeeded) == (1, "x", False)


def test_sync_full_then_incremental_then_missing_and_changed_tables(spark, scratch_dir):
    wh = Warehouse(f"{scratch_dir}/wh")
    src = f"{scratch_dir}/src.parquet"
    base = trending(spark, [("US", T0, response([video("a")])), ("GB", T0, response([video("b")], region="GB"))])
    base.write.parquet(src)
    now1 = T0 + dt.timedelta(days=1)
    first = sync_job.run_sync(spark, {"src": src}, wh, tables="src,missing", now=now1).outcomes.collect()
    assert [(r.table_name, r.records_synced, r.status) for r in first] == [("src", 2, "SUCCESS"), ("missing", 0, "FAILED")]
    again = sync_job.run_sync(spark, {"src": src}, wh, tables="src", now=now1 + dt.timedelta(hours=12)).outcomes.first()
    assert (again.last_sync_time, again.records_synced, again.status) == (now1, 0, "SUCCESS")
    changed = f"{scratch_dir}/src2.parquet"
    base.withColumn("extra", F.lit(1)).withColumn("created_at", F.lit(now1 + dt.timedelta(days=2))).write.parquet(changed)
    bad = sync_job.run_sync(spark, {"src": changed}, wh, tables="src", now=now1 + dt.timedelta(days=3)).outcomes.first()
    assert bad.status == "FAILED" and "extra" in bad.error_message
    replica = spark.read.parquet(wh.replica("src"))
    assert replica.count() == 2 and dict(replica.dtypes)["created_at"] == "string"
    ledger = spark.read.parquet(wh.path(sync_job.LEDGER))
    assert sorted(r.id for r in ledger.collect()) == [1, 2, 3, 4]


def _stream_args(spark, scratch_dir, bronze_path):
    return dict(
        spark=spark, bronze_path=bronze_path, feed=schemas.VIDEOS, state_root=f"{scratch_dir}/state",
        checkpoint=f"{scratch_dir}/ckpt", log_path=f"{scratch_dir}/log.parquet", initial=empty_state(spark),
    )


def test_stream_merge_replays_a_failed_batch_and_logs_each_call(spark, scratch_dir):
    bronze = f"{scratch_dir}/bronze.parquet"
    args = _stream_args(spark, scratch_dir, bronze)
    trending(spark, [("US", T0, response([video("a", title="a0"), video("b")]))]).write.parquet(f"{bronze}/a")
    first = silver_stream.run_merge_stream(**args)
    assert first.message == "SUCCESS: Merged 2 rows from stream."
    skipped = silver_stream.run_merge_stream(**args)
    assert skipped.message == silver_stream.SKIP_MESSAGE

    t1 = T0 + dt.timedelta(hours=6)
    trending(spark, [("US", t1, response([video("a", title="a1"), video("c")], run_ts=t1))]).write.parquet(f"{bronze}/b")

    def boom(batch_id):
        raise RuntimeError("made-up outage")

    failed = silver_stream.run_merge_stream(**args, before_commit=boom)
    assert failed.message.startswith("FAILED: ") and "made-up outage" in failed.message
    assert {r.song_id: r.title for r in failed.state.collect()} == {"a": "a0", "b": "t"}
    replayed = silver_stream.run_merge_stream(**args)
    assert replayed.message == "SUCCESS: Merged 2 rows from stream."
    assert {r.song_id: r.title for r in replayed.state.collect()} == {"a": "a1", "b": "t", "c": "t"}
    calls = ProcessLog(spark, args["log_path"]).view().orderBy("log_id").collect()
    assert [c.status for c in calls] == ["SUCCESS", "SUCCESS", "FAILED", "SUCCESS"]
    assert calls[1].error_message == silver_stream.SKIP_LOG
    assert (calls[3].rows_inserted, calls[3].rows_updated) == (1, 1)


def test_stream_merge_with_a_bad_counter_fails_and_keeps_the_state(spark, scratch_dir):
    bronze = f"{scratch_dir}/bronze.parquet"
    args = _stream_args(spark, scratch_dir, bronze)
    trending(spark, [("US", T0, response([video("a", views="x")]))]).write.parquet(f"{bronze}/a")
    run = silver_stream.run_merge_stream(**args)
    assert run.message.startswith("FAILED") and run.state.count() == 0


def test_landed_stream_restart_lands_each_outcome_once(spark, scratch_dir):
    src = f"{scratch_dir}/landed.parquet"
    rows = [(RUN, "trending", "US", "success", body(1), None), (RUN, "categories", "US", "success", body(0), None),
            (RUN, "trending", "GB", "success", "{cut short", None)]
    landed(spark, rows).write.parquet(f"{src}/a")
    wh = Warehouse(f"{scratch_dir}/wh")
    landed_stream.run_landed_stream(spark, src, wh)
    landed_stream.run_landed_stream(spark, src, wh)
    assert landed_stream.bronze_by_feed(spark, wh).count() == 2
    landed(spark, [(RUN, "trending", "DE", "success", body(2), None)]).write.parquet(f"{src}/b")
    landed_stream.run_landed_stream(spark, src, wh)
    out = landed_stream.bronze_by_feed(spark, wh).collect()
    assert sorted((r.feed, r.region, r.video_count) for r in out) == [
        ("categories", "US", None), ("trending", "DE", 2), ("trending", "US", 1)
    ]
    assert spark.read.parquet(wh.path(f"streamed_{ingest_job.QUARANTINE}")).count() == 1


def test_replica_stream_restart_copies_nothing_twice(spark, scratch_dir):
    src = f"{scratch_dir}/bronze.parquet"
    trending(spark, [("US", T0, response([video("a")]))]).write.parquet(f"{src}/a")
    out, ckpt = f"{scratch_dir}/replica.parquet", f"{scratch_dir}/ckpt"
    replica.run_replica_stream(spark, src, schemas.BRONZE_TRENDING, out, ckpt)
    replica.run_replica_stream(spark, src, schemas.BRONZE_TRENDING, out, ckpt)
    trending(spark, [("GB", T0, response([video("b")], region="GB"))]).write.parquet(f"{src}/b")
    replica.run_replica_stream(spark, src, schemas.BRONZE_TRENDING, out, ckpt)
    rows = replica.read_replica(spark, out, schemas.BRONZE_TRENDING).collect()
    assert sorted(r.region for r in rows) == ["GB", "US"]
    assert rows[0].created_at == "2024-03-01 00:01:00"
