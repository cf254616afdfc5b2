"""Data-quality reports over the bronze tables and the ingest audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J
from trendstate.functions import time as Tm

# Fields the strict projections cast, with the reader that tells whether a
# present value is readable.
TRENDING_CASTS = (
    ("statistics.viewCount", "long"),
    ("statistics.likeCount", "long"),
    ("statistics.commentCount", "long"),
    ("statistics.favoriteCount", "long"),
    ("snippet.publishedAt", "timestamp"),
)
CATEGORY_CASTS = (("id", "long"), ("snippet.assignable", "boolean"))


def _readable(item: str, path: str, kind: str):
    if kind == "long":
        return J.long_ok(item, path)
    if kind == "timestamp":
        return ~J.present(item, path) | J.try_timestamp(item, path).isNotNull()
    return ~J.present(item, path) | J.try_boolean(item, path).isNotNull()


def _cast_problems(bronze: DataFrame, feed: str, casts) -> DataFrame:
    docs = bronze.select("ingestion_id", "region", "raw_json").select(
        "ingestion_id", "region", F.try_parse_json("raw_json").alias("_doc")
    )
    items = docs.select(
        "ingestion_id",
        "region",
        F.posexplode_outer(F.try_variant_get("_doc", "$.items", "array<variant>")).alias("item_pos", "_item"),
    ).where(F.col("item_pos").isNotNull())
    checks = F.array(
        *[
            F.struct(
                F.lit(path).alias("field"),
                _readable("_item", f"$.{path}", kind).alias("ok"),
                J.raw("_item", f"$.{path}").alias("raw_value"),
            )
            for path, kind in casts
        ]
    )
    flagged = items.select("ingestion_id", "region", "item_pos", F.explode(F.filter(checks, lambda c: ~c["ok"])).alias("c"))
    return flagged.select(
        F.lit(feed).alias("feed"), "ingestion_id", "region", "item_pos", F.col("c.field").alias("field"), F.col("c.raw_value").alias("raw_value")
    )


def cast_failures(trending: DataFrame, categories: DataFrame) -> DataFrame:
    """Item values that would make the strict typed projection of either feed fail."""
    return _cast_problems(trending, "trending", TRENDING_CASTS).unionByName(
        _cast_problems(categories, "categories", CATEGORY_CASTS)
    )


def required_nulls(tables: dict[str, DataFrame], columns=schemas.BRONZE_REQUIRED) -> DataFrame:
    """Per table and required column: rows where it is NULL."""
    out = None
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        long = agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)").select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )
        out = long if out is None else out.unionByName(long)
    return out


def feed_gaps(trending: DataFrame, categories: DataFrame) -> DataFrame:
    """(ingestion_id, region) pairs present in exactly one of the two bronze tables."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("ingestion_id", "region").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.max("ingestion_timestamp").alias(f"{tag}_ts")
        )

    j = side(trending, "t").join(side(categories, "c"), ["ingestion_id", "region"], "full_outer")
    j = j.where(F.col("t_rows").isNull() | F.col("c_rows").isNull())
    in_t = F.col("t_rows").isNotNull()
    return j.select(
        "ingestion_id",
        "region",
        F.when(in_t, F.lit("trending")).otherwise(F.lit("categories")).alias("present_feed"),
        F.when(in_t, F.col("t_rows")).otherwise(F.col("c_rows")).alias("rows"),
        F.when(in_t, F.col("t_ts")).otherwise(F.col("c_ts")).alias("ingestion_timestamp"),
    )


def duplicate_responses(trending: DataFrame) -> DataFrame:
    """Responses stored more than once for the same run and region.

    Payload text is grouped through a SHA-256 digest and its length, so the
    shuffles carry fixed-size keys instead of whole responses.
    """
    digest = [F.sha2("raw_json", 256).alias("_h"), F.length("raw_json").alias("_n")]
    other = [c for c in trending.columns if c not in ("ingestion_id", "region", "raw_json")]
    full = trending.select("ingestion_id", "region", *digest, *other)
    per_row = full.groupBy("ingestion_id", "region", "_h", "_n", *other).agg(F.count(F.lit(1)).alias("_c"))
    groups = per_row.groupBy("ingestion_id", "region", "_h", "_n").agg(
        F.sum("_c").alias("copies"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return groups.where(F.col("copies") > 1).select(
        "ingestion_id",
        "region",
        F.col("copies").cast("bigint"),
        (F.col("copies") - F.col("_distinct")).cast("bigint").alias("exact_copies"),
        "first_created_at",
        "last_created_at",
    )


def late_commit_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Bronze rows with no commit time, or committed before their own run time."""
    out = None
    for name, df in tables.items():
        rows = df.where(F.col("created_at").isNull() | (F.col("created_at") < F.col("ingestion_timestamp"))).select(
            F.lit(name).alias("table_name"),
            "ingestion_id",
            "region",
            "created_at",
            F.when(F.col("created_at").isNull(), F.lit("no_commit_time")).otherwise(F.lit("before_run")).alias("reason"),
            Tm.hours_between(F.col("ingestion_timestamp"), F.col("created_at")).alias("lag_hours"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def audit_reconciliation(audit: DataFrame, trending: DataFrame, categories: DataFrame) -> DataFrame:
    """Audited load counts against the bronze rows stored per ingestion id."""
    a = audit.groupBy("ingestion_id").agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.max_by(
            F.struct(
                F.try_variant_get(F.try_parse_json("error_details"), "$.trending_loaded", "bigint").alias("t"),
                F.try_variant_get(F.try_parse_json("error_details"), "$.categories_loaded", "bigint").alias("c"),
            ),
            "id",
        ).alias("_d"),
    )
    t = trending.groupBy("ingestion_id").agg(
        F.count(F.lit(1)).alias("trending_rows"), F.count_distinct("region").alias("distinct_trending_regions")
    )
    c = categories.groupBy("ingestion_id").agg(
        F.count(F.lit(1)).alias("category_rows"), F.count_distinct("region").alias("_cat_regions")
    )
    j = a.join(t, "ingestion_id", "full_outer").join(c, "ingestion_id", "full_outer")

    def z(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    audited_t = F.col("_d.t")
    audited_c = F.col("_d.c")
    matches = (
        (z("audit_rows") >= 1)
        & F.coalesce(audited_t == z("distinct_trending_regions"), F.lit(False))
        & F.coalesce(audited_c == z("_cat_regions"), F.lit(False))
    )
    return j.select(
        "ingestion_id",
        z("audit_rows").alias("audit_rows"),
        audited_t.alias("audited_trending"),
        audited_c.alias("audited_categories"),
        z("trending_rows").alias("trending_rows"),
        z("category_rows").alias("category_rows"),
        z("distinct_trending_regions").alias("distinct_trending_regions"),
        matches.alias("matches"),
    )


def ingest_latency(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and run: regions loaded and hours from the run time to their first commit.

    A region's first commit is its earliest non-NULL ``created_at`` for the
    run; retried loads and late copies therefore do not stretch the figure.
    Regions with no commit time count in ``regions`` but not in the delays.
    """
    out = None
    for name, df in tables.items():
        first = df.groupBy("ingestion_id", "region").agg(
            F.min("ingestion_timestamp").alias("_run"), F.min("created_at").alias("_first")
        )
        hours = Tm.hours_between(F.col("_first"), F.col("_run"))
        per_run = first.groupBy("ingestion_id").agg(
            F.count(F.lit(1)).alias("regions"),
            F.min("_run").alias("ingestion_timestamp"),
            F.min(hours).alias("min_hours"),
            F.max(hours).alias("max_hours"),
            F.avg(hours).alias("avg_hours"),
        )
        per_run = per_run.select(F.lit(name).alias("table_name"), "*")
        out = per_run if out is None else out.unionByName(per_run)
    return out
