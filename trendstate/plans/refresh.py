"""End-to-end refresh: ingest landed fetches, replicate bronze, merge the video state.

The three steps run in order against one warehouse whose bronze tables
already hold the earlier history: ingest appends the new responses and audits
the runs, the sync copies what is new to the replicas and records the ledger,
and the change-stream merge consumes every pending trending row into the
current state and logs the call.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendstate import schemas
from trendstate.plans import ingest as ingest_job
from trendstate.plans import sync as sync_job
from trendstate.sources.warehouse import Warehouse
from trendstate.streaming import silver as silver_stream


@dataclass
class RefreshResult:
    ingest: ingest_job.IngestResult
    sync: sync_job.SyncResult
    merge: silver_stream.MergeRun


def run_refresh(
    spark: SparkSession,
    landed: DataFrame,
    warehouse: Warehouse,
    initial_state: DataFrame | None = None,
    audit_history: DataFrame | None = None,
    ledger_history: DataFrame | None = None,
    now: dt.datetime | None = None,
) -> RefreshResult:
    ingested = ingest_job.run_ingest(spark, landed, warehouse, audit_history=audit_history, load_ts=now)
    sources = {schemas.TRENDING_TABLE: warehouse.trending, schemas.CATEGORY_TABLE: warehouse.categories}
    synced = sync_job.run_sync(spark, sources, warehouse, ledger_history, now=now)
    merged = silver_stream.run_merge_stream(
        spark,
        warehouse.trending,
        schemas.VIDEOS,
        f"{warehouse.root}/video_state",
        warehouse.checkpoint("video_state"),
        warehouse.path("process_log"),
        initial=initial_state,
    )
    return RefreshResult(ingested, synced, merged)
