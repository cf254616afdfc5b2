"""Continuous ingest: landed fetch outcomes as a file stream into both bronze tables.

Three streaming queries share the landed source, each with its own
checkpoint: stamped trending rows, stamped category rows and quarantined
bodies. Each writes through the streaming Parquet sink, whose commit log
makes every outcome land exactly once across restarts and replays. The
tables it writes are read through that log, so they are kept apart from the
bronze tables that batch loads append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J
from trendstate.functions import time as Tm
from trendstate.operators import ingest
from trendstate.plans.ingest import QUARANTINE, bronze_frame, quarantined
from trendstate.sources.tables import read_stream
from trendstate.sources.warehouse import Warehouse, read_or_empty


def _start(df: DataFrame, path: str, checkpoint: str, partitions: list[str], trigger: dict):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partitions)
        .trigger(**trigger)
        .start(path)
    )


def run_landed_stream(
    spark: SparkSession,
    landed_path: str,
    warehouse: Warehouse,
    source: str = schemas.DEFAULT_SOURCE,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> None:
    trigger = trigger or {"availableNow": True}
    landed = read_stream(spark, landed_path, schemas.LANDED, max_files=max_files)
    stamped = ingest.stamp(ingest.classify(landed), source)
    queries = []
    # A stream plans its batches with the settings of its start.
    with J.repeated_keys_allowed(spark):
        for feed in (schemas.VIDEOS, schemas.CATEGORIES):
            rows = bronze_frame(ingest.bronze_rows(stamped, feed, source, Tm.utc_now_column()))
            queries.append(_start(rows, warehouse.streamed(feed), warehouse.checkpoint(f"landed_{feed.name}"), ["ingest_date"], trigger))
        bad = quarantined(landed).withColumn("load_date", F.to_date("run_ts"))
        queries.append(_start(bad, warehouse.path(f"streamed_{QUARANTINE}"), warehouse.checkpoint("landed_quarantine"), ["load_date"], trigger))
    for q in queries:
        q.awaitTermination()


def bronze_by_feed(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Both streamed bronze tables as one frame with a ``feed`` column."""
    t = read_or_empty(spark, warehouse.streamed(schemas.VIDEOS), schemas.BRONZE_TRENDING).select(F.lit("trending").alias("feed"), "*")
    c = read_or_empty(spark, warehouse.streamed(schemas.CATEGORIES), schemas.BRONZE_CATEGORIES).select(
        F.lit("categories").alias("feed"), "*", F.lit(None).cast("int").alias("video_count")
    )
    return t.unionByName(c)
