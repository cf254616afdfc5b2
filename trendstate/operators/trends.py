"""Reports over trending snapshots.

A snapshot is one video in one region's response of one run: the items of all
trending responses with a non-NULL id, one per ``(song_id, region,
ingestion_id)``, so retried loads of a run add nothing. Everything here is a
partially aggregated ``groupBy`` or a top-k window with a partial group limit,
so a video that trends everywhere is combined on the map side before its key
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.functions import time as Tm
from trendstate.operators.latest import latest_per_key

def snapshots(items: DataFrame) -> DataFrame:
    """Video items -> one row per (song_id, region, ingestion_id), the first listed."""
    order = (F.col("item_pos").asc(), F.col("ingestion_time").desc_nulls_first())
    return latest_per_key(items.where(F.col("song_id").isNotNull()), ["song_id", "region", "ingestion_id"], order)


def _newest_first_key(*tie: Column) -> Column:
    """Ordering struct for ``min_by``: newest ``ingestion_time`` first (NULL last), then ``tie``."""
    newest = F.coalesce(-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingestion_time")), F.lit(2**62))
    return F.struct(newest.alias("t"), *tie)


def trending_spans(snaps: DataFrame) -> DataFrame:
    """Per (song_id, region): first and last run seen, runs, best position, trending days."""
    return snaps.groupBy("song_id", "region").agg(
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
        F.count(F.lit(1)).alias("runs"),
        (F.min("item_pos") + 1).cast("int").alias("best_position"),
        F.count_distinct(F.to_date("ingestion_time")).alias("trending_days"),
    )


def daily_top(snaps: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` videos per region and day by their highest view count that day."""
    per_day = (
        snaps.withColumn("day", F.to_date("ingestion_time"))
        .groupBy("region", "day", "song_id")
        .agg(
            F.max("song_view_count").alias("max_views"),
            F.min_by("title", _newest_first_key(F.col("item_pos"))).alias("title"),
        )
        .where(F.col("max_views").isNotNull())
    )
    w = Window.partitionBy("region", "day").orderBy(F.col("max_views").desc(), F.col("song_id").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region", "day", F.col("rank").cast("int"), "song_id", "title", "max_views")


def channel_leaderboard(snaps: DataFrame) -> DataFrame:
    """Per channel: distinct videos and regions, snapshots, best views, latest title."""
    return (
        snaps.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(
            F.min_by("channel_title", _newest_first_key(F.col("region"), F.col("item_pos"))).alias("channel_title"),
            F.count_distinct("song_id").alias("videos"),
            F.count_distinct("region").alias("regions"),
            F.count(F.lit(1)).alias("snapshots"),
            F.max("song_view_count").alias("max_views"),
        )
    )


def category_mix(snaps: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of snapshots per region and category title, titles from the latest categories."""
    names = categories.select("category_id", "category_title")
    tagged = snaps.select("region", "song_id", F.col("category_id").try_cast("bigint").alias("_cid"))
    joined = tagged.join(names, tagged["_cid"] == names["category_id"], "left").select(
        "region", "song_id", F.coalesce(F.col("category_title"), F.lit("unknown")).alias("category_title")
    )
    counts = joined.groupBy("region", "category_title").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("song_id").alias("videos")
    )
    total = F.sum("snapshots").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("snapshots") / total)


def view_growth(snaps: DataFrame) -> DataFrame:
    """Per video: views at its first and last snapshot time, gain and gain per hour."""
    per_time = (
        snaps.where(F.col("song_view_count").isNotNull())
        .groupBy("song_id", "ingestion_time")
        .agg(F.max("song_view_count").alias("views"))
    )
    g = per_time.groupBy("song_id").agg(
        F.min("ingestion_time").alias("first_time"),
        F.max("ingestion_time").alias("last_time"),
        F.min_by("views", "ingestion_time").alias("first_views"),
        F.max_by("views", "ingestion_time").alias("last_views"),
    )
    hours = Tm.hours_between(F.col("last_time"), F.col("first_time"))
    return g.select(
        "song_id",
        "first_time",
        "last_time",
        "first_views",
        "last_views",
        (F.col("last_views") - F.col("first_views")).alias("gain"),
        F.when(F.col("last_time") != F.col("first_time"), (F.col("last_views") - F.col("first_views")) / hours).alias(
            "views_per_hour"
        ),
    )


def cross_region_overlap(snaps: DataFrame) -> DataFrame:
    """Per day and region pair: shared videos and Jaccard similarity of the trending sets.

    Videos are first grouped by the set of regions they trended in that day,
    so region pairs are expanded once per distinct region set, not once per
    video: the work is bounded by days x distinct sets x regions squared.
    """
    daily = snaps.select(F.to_date("ingestion_time").alias("day"), "region", "song_id").distinct()
    sizes = daily.groupBy("day", "region").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        daily.groupBy("day", "song_id")
        .agg(F.array_sort(F.collect_set("region")).alias("regions"))
        .groupBy("day", "regions")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    pairs = sets.select(
        "day",
        "videos",
        F.explode(
            F.flatten(
                F.transform(
                    "regions",
                    lambda a, i: F.transform(
                        F.slice("regions", i + 2, F.greatest(F.size("regions") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("region_a"), b.alias("region_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    shared = pairs.groupBy("day", F.col("p.region_a").alias("region_a"), F.col("p.region_b").alias("region_b")).agg(
        F.sum("videos").alias("shared")
    )
    a = sizes.select("day", F.col("region").alias("region_a"), F.col("n").alias("n_a"))
    b = sizes.select("day", F.col("region").alias("region_b"), F.col("n").alias("n_b"))
    out = shared.join(a, ["day", "region_a"]).join(b, ["day", "region_b"])
    return out.select(
        "day",
        "region_a",
        "region_b",
        F.col("shared").cast("bigint").alias("shared"),
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
    )


def tag_counts(latest_by_region: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` tags per region by distinct videos, tags trimmed and lower-cased."""
    tags = latest_by_region.where(F.col("song_id").isNotNull()).select(
        "region", "song_id", F.explode(F.from_json("song_tags", "array<string>")).alias("tag")
    )
    norm = tags.select("region", "song_id", F.lower(F.regexp_replace("tag", r"^\s+|\s+$", "")).alias("tag"))
    counts = (
        norm.where(F.col("tag") != "")
        .groupBy("region", "tag")
        .agg(F.count_distinct("song_id").alias("videos"))
    )
    w = Window.partitionBy("region").orderBy(F.col("videos").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int"), "tag", "videos")


def language_mix(latest_by_region: DataFrame) -> DataFrame:
    """Share of videos per region and normalised default audio language."""
    lang = F.lower(F.trim("song_default_language"))
    rows = latest_by_region.where(F.col("song_id").isNotNull()).select(
        "region", F.when(lang.isNull() | (lang == ""), F.lit("none")).otherwise(lang).alias("language")
    )
    counts = rows.groupBy("region", "language").agg(F.count(F.lit(1)).alias("videos"))
    return counts.withColumn("share", F.col("videos") / F.sum("videos").over(Window.partitionBy("region")))


def approx_distinct_videos(items: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct videos per region and day from a DataSketches HLL sketch.

    The sketch keeps exact hash lists while a group is small, so counts under a
    few hundred are exact barring 26-bit hash collisions, and switches to HLL
    (about 1.6% standard error at ``lg_k`` 12) beyond that. Sketches are
    mergeable, so daily sketches can be kept and rolled up with
    ``hll_union_agg`` instead of rescanning history.
    """
    return (
        items.where(F.col("song_id").isNotNull())
        .groupBy("region", F.to_date("ingestion_time").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("song_id", lg_k)).alias("distinct_videos"))
    )


def approx_view_quantiles(snaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of snapshot view counts per region."""
    g = (
        snaps.where(F.col("song_view_count").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.percentile_approx("song_view_count", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return g.select("region", "snapshots", F.col("_q")[0].alias("p50_views"), F.col("_q")[1].alias("p90_views"))


def item_field_coverage(items: DataFrame) -> DataFrame:
    """Per region and column: items, non-NULL values and their share."""
    cols = [c for c in items.columns if c not in ("ingestion_id", "region", "item_pos")]
    agg = items.groupBy("region").agg(
        F.count(F.lit(1)).alias("items"), *[F.count(F.col(c)).alias(c) for c in cols]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = agg.selectExpr("region", "items", f"stack({len(cols)}, {pairs}) as (column_name, present)")
    return long.select(
        "region", "column_name", "items", F.col("present").cast("bigint"), (F.col("present") / F.col("items")).alias("coverage")
    )


def category_renames(cat_items: DataFrame) -> DataFrame:
    """Per region, category id and (title, assignable) version: first and last run seen."""
    return cat_items.groupBy("region", "category_id", "category_title", "category_assignable").agg(
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
        F.count_distinct("ingestion_id").alias("responses"),
    )


def enrich_with_categories(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Current video rows with the title and assignability of their current category.

    ``category_id`` is text on videos and an integer on categories; text that
    is not an integer, or an id with no category row, gives NULL titles. Of
    several rows for one category the newest counts.
    """
    version = F.struct("category_title", "category_assignable")
    cats = categories.where(F.col("category_id").isNotNull()).groupBy(F.col("category_id").alias("_cid"))
    cats = cats.agg(F.max_by(version, F.struct("ingestion_time", version)).alias("_c")).select("_cid", "_c.*")
    v = videos.withColumn("_vcid", F.col("category_id").try_cast("bigint"))
    return v.join(cats, v["_vcid"] == cats["_cid"], "left").drop("_vcid", "_cid")
