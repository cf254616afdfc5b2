"""Keep the latest row per key.

The kept row has the newest ``ingestion_time`` (NULL counts as newest), then
the smaller region, then the smaller item position. ``row_number() = 1`` is
planned as a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most one row per key: a video that trends in every region and run
does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate import schemas

def latest_order() -> tuple[Column, ...]:
    """Newest ``ingestion_time`` first (NULL first), then smaller region, then smaller position.

    Copies of a response loaded under another run id can still tie; the
    smaller ``ingestion_id`` and then envelope etag (NULL first) settle those, so the pick
    never depends on how the rows were partitioned.
    """
    return (
        F.col("ingestion_time").desc_nulls_first(),
        F.col("region").asc_nulls_last(),
        F.col("item_pos").asc_nulls_last(),
        F.col("ingestion_id").asc_nulls_last(),
        F.col("search_etag").asc_nulls_first(),
    )


def latest_per_key(items: DataFrame, keys: Sequence[str | Column], order: Sequence[Column] | None = None) -> DataFrame:
    """First row per ``keys`` under ``order`` (default ``latest_order``); NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*(order or latest_order()))
    return items.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_state(items: DataFrame, feed: schemas.Feed, by_region: bool = False) -> DataFrame:
    """Items -> one state row per key (per key and region with ``by_region``)."""
    keys = [feed.key, "region"] if by_region else [feed.key]
    return latest_per_key(items, keys).select(*feed.columns)
