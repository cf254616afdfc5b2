"""Replaying bronze history run by run through the video upsert, as one set-based job.

Applying ``merge`` once per ingest run, in run order, leaves for each video id
the latest row of the last run that listed it, because every match
overwrites. That is one ordered pick per key: order a video's rows by run
(``ingestion_timestamp`` of the run, then ``ingestion_id``, newest first),
then by the usual latest-row rule inside the run. Items without an id are
never matched, so each run that has some adds its own NULL-key row. The
whole history is processed in one shuffle instead of one job per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.operators import flatten, upsert
from trendstate.operators.latest import latest_order, latest_per_key
from trendstate.session import materialize


def sequential_merge(target: DataFrame, bronze: DataFrame, feed: schemas.Feed = schemas.VIDEOS) -> DataFrame:
    runs = bronze.groupBy("ingestion_id").agg(F.min("ingestion_timestamp").alias("_run_ts"))
    items = flatten.typed_items(bronze, feed).join(runs, "ingestion_id")
    key = F.col(feed.key)
    per_run_null = F.when(key.isNull(), F.col("ingestion_id"))
    order = (F.col("_run_ts").desc_nulls_last(), F.col("ingestion_id").desc_nulls_last(), *latest_order())
    last = latest_per_key(items, [feed.key, per_run_null], order).select(*feed.columns)
    return upsert.merge(target, materialize(last), feed.key)
