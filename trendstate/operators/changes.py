"""How lists, titles and copies change: turnover of trending lists, category titles over time, replicas against bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.functions import time as Tm
from trendstate.operators import sync


def trending_turnover(listed: DataFrame) -> DataFrame:
    """Per region and run: the list's size, and how many videos are new, kept, returning or dropped.

    ``listed`` has ``region``, ``ingestion_timestamp`` and ``song_id``. A video's
    earlier appearance is found by a window over its own rows, so no two lists
    are joined.
    """
    ids = listed.where(F.col("song_id").isNotNull()).distinct()
    by_time = Window.partitionBy("region").orderBy("ingestion_timestamp")
    lists = ids.groupBy("region", "ingestion_timestamp").agg(F.count(F.lit(1)).alias("videos"))
    lists = lists.withColumns(
        {"previous_timestamp": F.lag("ingestion_timestamp").over(by_time), "previous_videos": F.lag("videos").over(by_time)}
    )
    before = F.lag("ingestion_timestamp").over(Window.partitionBy("region", "song_id").orderBy("ingestion_timestamp"))
    seen = ids.withColumn("before", before).groupBy("region", "ingestion_timestamp", "before").agg(F.count(F.lit(1)).alias("n"))
    joined = lists.join(seen, ["region", "ingestion_timestamp"])

    def total(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    counts = joined.groupBy("region", "ingestion_timestamp", "previous_timestamp", "videos", "previous_videos").agg(
        total(F.col("before").isNull()).alias("new_videos"),
        total(F.col("before") == F.col("previous_timestamp")).alias("kept_videos"),
        total(F.col("before") < F.col("previous_timestamp")).alias("returned_videos"),
    )
    dropped = F.coalesce(F.col("previous_videos") - F.col("kept_videos"), F.lit(0)).cast("bigint")
    names = ("region", "ingestion_timestamp", "previous_timestamp", "videos", "new_videos", "kept_videos", "returned_videos")
    return counts.select(*names, dropped.alias("dropped_videos"))


def category_title_changes(items: DataFrame) -> DataFrame:
    """Each category's titles over time; at any time it has the title that most regions show (ties: the smaller one)."""
    known = items.where("category_id is not null and category_title is not null and ingestion_time is not null")
    shown = known.groupBy("category_id", "ingestion_time", "category_title").agg(F.count_distinct("region").alias("regions"))
    best = F.min(F.struct((-F.col("regions")).alias("fewest"), F.col("category_title").alias("title"))).alias("best")
    titles = shown.groupBy("category_id", F.col("ingestion_time").alias("changed_at")).agg(best)
    old = F.lag("best.title").over(Window.partitionBy("category_id").orderBy("changed_at"))
    changes = titles.withColumn("old_title", old).where(F.col("old_title").isNull() | (F.col("old_title") != F.col("best.title")))
    return changes.select(
        "category_id", "changed_at", "old_title", F.col("best.title").alias("new_title"), (-F.col("best.fewest")).alias("regions")
    )


def reconciliation(bronze: DataFrame, replica: DataFrame, table_name: str, mark: dt.datetime | None) -> DataFrame:
    """One row: rows missing from a replica, repeated in it, or unknown to bronze, judged by whole rows as text.

    Rows are compared through a digest, so the shuffle carries no payloads and
    copies are added up before it.
    """
    columns = [c.lower() for c in bronze.columns]
    digest = F.sha2(F.to_json(F.struct(*columns)), 256).alias("digest")
    due = F.coalesce(F.col("created_at") <= Tm.ntz(mark), F.lit(False)).cast("bigint")
    stored = sync.stringify(bronze.withColumn("_due", due)).select(digest, F.col("_due").cast("bigint").alias("due"), F.lit(1).alias("all"), F.lit(0).alias("held"))
    copied = replica.select(digest, F.lit(0).cast("bigint").alias("due"), F.lit(0).alias("all"), F.lit(1).alias("held"))
    rows = stored.unionByName(copied).groupBy("digest").agg(*[F.sum(c).alias(c) for c in ("due", "all", "held")])

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return rows.agg(
        total(F.col("due")).alias("due_rows"),
        total(F.col("held")).alias("replica_rows"),
        total(F.greatest(F.col("due") - F.col("held"), F.lit(0))).alias("missing_rows"),
        total(F.when(F.col("all") > 0, F.greatest(F.col("held") - F.col("all"), F.lit(0)))).alias("repeated_rows"),
        total(F.when(F.col("all") == 0, F.col("held"))).alias("unknown_rows"),
    ).select(F.lit(table_name).alias("table_name"), Tm.ntz(mark).alias("last_sync_time"), "*")


def region_lead_times(items: DataFrame) -> DataFrame:
    """Per ordered pair of regions: videos listed in both, those that start earlier in ``leader``, and the median hours of their lead.

    Rows are first reduced to one start per video and region, so a video gives
    at most one row per pair of regions, however often it was listed.
    """
    known = items.where(F.col("song_id").isNotNull() & F.col("ingestion_time").isNotNull())
    starts = known.groupBy("song_id", "region").agg(F.min("ingestion_time").alias("start"))
    later = starts.select("song_id", F.col("region").alias("follower"), F.col("start").alias("follows"))
    pairs = starts.withColumnRenamed("region", "leader").join(later, "song_id").where("leader != follower")
    led = F.col("start") < F.col("follows")
    return pairs.groupBy("leader", "follower").agg(
        F.count(F.lit(1)).alias("shared_videos"),
        F.count_if(led).alias("led_videos"),
        F.median(F.when(led, Tm.hours_between(F.col("follows"), F.col("start")))).alias("median_hours"),
    )
