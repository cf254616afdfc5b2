"""The gold layer's daily facts: each video's standing in each region per day.

The table is partitioned by day. New responses change the days that they
belong to, and the views gained on the next day that each of their videos has
in the region. Only those days are written again. Category titles can change
for all days of a video, so they are kept in a small table of their own and
joined when the facts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.operators import flatten, latest
from trendstate.session import materialize
from trendstate.sources.warehouse import Warehouse, try_read

FACTS = "gold_video_days"
TITLES = "gold_video_categories"
KEY = ["region", "song_id"]


def day_facts(items: DataFrame) -> DataFrame:
    """``runs``, ``best_position`` and ``end_views`` per region, day and video; repeated responses change nothing."""
    dated = items.where(F.col("song_id").isNotNull() & F.col("ingestion_time").isNotNull())
    return dated.groupBy("region", F.to_date("ingestion_time").alias("day"), "song_id").agg(
        F.count_distinct("ingestion_time").alias("runs"),
        (F.min("item_pos") + 1).cast("int").alias("best_position"),
        F.max("song_view_count").alias("end_views"),
    )


def with_gains(facts: DataFrame) -> DataFrame:
    """Adds ``gained_views`` since the video's last earlier day in the region, and that day as ``previous_day``."""
    order = Window.partitionBy(*KEY).orderBy("day")
    return facts.withColumn("gained_views", F.col("end_views") - F.lag("end_views").over(order)).withColumn("previous_day", F.lag("day").over(order))


def category_titles(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """``song_id`` and ``category_title`` of the latest state of each video, ``unknown`` without a match."""
    number = F.when(F.col("category_id").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.expr("try_cast(category_id AS bigint)"))
    known = categories.where("category_id is not null").select(F.col("category_id").alias("number"), "category_title")
    joined = videos.where("song_id is not null").select("song_id", number.alias("number")).join(known, "number", "left")
    return joined.select("song_id", F.coalesce("category_title", F.lit("unknown")).alias("category_title"))


def refresh_facts(spark: SparkSession, warehouse: Warehouse, bronze: DataFrame, arrived: DataFrame | None = None) -> list:
    """Brings the facts up to date with ``bronze`` and returns the days written.

    ``arrived`` holds the responses that came since the last refresh and are
    part of ``bronze``; without it, or without facts, all days are written.
    Running it again gives the same facts.
    """
    path = warehouse.path(FACTS)
    held = try_read(spark, path)
    items = flatten.video_items(bronze)
    if held is None or arrived is None:
        fresh = materialize(with_gains(day_facts(items)).drop("previous_day"))
    else:
        new = materialize(day_facts(flatten.video_items(arrived)).select(*KEY, "day"))
        touched = [r.day for r in new.select("day").distinct().collect()]
        on_touched = F.col("day").isin(touched) if touched else F.lit(False)
        # Days as a video has them after the refresh, for the videos that arrived.
        recounted = day_facts(items.where(F.to_date("ingestion_time").isin(touched) if touched else F.lit(False)))
        moved = new.select(*KEY).distinct()
        columns = recounted.columns
        chains = held.where(~on_touched).join(moved, KEY, "left_semi").select(columns).unionByName(recounted.join(moved, KEY, "left_semi"))
        changed = materialize(with_gains(chains))
        days = changed.where(on_touched | F.col("previous_day").isin(touched) if touched else F.lit(False)).select("day").distinct()
        written = [r.day for r in days.collect()]
        on_written = F.col("day").isin(written) if written else F.lit(False)
        others = held.where(on_written).join(moved, KEY, "left_anti")
        fresh = materialize(changed.drop("previous_day").where(on_written).unionByName(others.select(*columns, "gained_views")))
    # One shuffle by day and region gives each day few files; the option leaves all other days alone.
    dealt = fresh.repartition("day", "region")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return sorted(r.day for r in fresh.select("day").distinct().collect())


def video_days(spark: SparkSession, warehouse: Warehouse, titles: DataFrame) -> DataFrame:
    """The daily facts with the present category title of each video."""
    facts = spark.read.parquet(warehouse.path(FACTS)).join(titles, "song_id", "left")
    columns = ["region", "day", "song_id", "runs", "best_position", "end_views", "gained_views"]
    return facts.select(*columns, F.coalesce("category_title", F.lit("unknown")).alias("category_title"))


def build(spark: SparkSession, warehouse: Warehouse, trending: DataFrame, categories: DataFrame) -> DataFrame:
    """Writes facts and titles from all responses and returns the joined table."""
    refresh_facts(spark, warehouse, trending)
    videos = latest.latest_state(flatten.video_items(trending), schemas.VIDEOS)
    newest = latest.latest_state(flatten.category_items(categories), schemas.CATEGORIES)
    category_titles(videos, newest).write.mode("overwrite").parquet(warehouse.path(TITLES))
    return video_days(spark, warehouse, spark.read.parquet(warehouse.path(TITLES)))
