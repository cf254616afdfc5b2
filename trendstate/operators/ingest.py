"""From landed fetch outcomes to bronze rows and the ingest audit.

A landed outcome is one fetch of one feed for one region in one run. It is
successful when its status is ``success`` and its body parses as a JSON
object; a truncated body counts as failed and is quarantined. Successful
bodies are stamped with the batch metadata and appended to bronze whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J
from trendstate.functions import text as Tx
from trendstate.functions import time as Tm
from trendstate.operators.ranking import number_rows

METADATA_KEY = "_pipeline_metadata"


def classify(landed: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed body or NULL) and ``ok`` (successful outcome). Of repeated keys the last one counts."""
    with J.repeated_keys_allowed(landed.sparkSession):
        return landed.withColumn("_doc", J.document("raw_json")).withColumn(
            "ok", F.coalesce((F.col("status") == "success") & J.is_object(F.col("_doc")), F.lit(False))
        )


def payload_problems(landed: DataFrame) -> DataFrame:
    """Successful outcomes whose body is missing or not a JSON object, with the body as landed.

    ``landed`` may have been classified before.
    """
    c = landed if "ok" in landed.columns else classify(landed)
    bad = c.where((F.col("status") == "success") & ~F.col("ok"))
    return bad.select(
        "run_ts",
        "feed",
        "region",
        F.when(F.col("raw_json").isNull(), F.lit("missing_body")).otherwise(F.lit("invalid_json")).alias("reason"),
        "raw_json",
        "error",
    )


def failed_fetches(landed: DataFrame) -> DataFrame:
    """Failed outcomes with API keys masked in the error text."""
    return landed.where(F.col("status") == "failed").select(
        "run_ts", "feed", "region", Tx.mask_api_keys("error").alias("error")
    )


def _metadata(feed: str, source: str) -> Column:
    fields = [
        Tm.batch_id("run_ts").alias("ingestion_id"),
        F.col("region").alias("region"),
        Tm.iso_micros("run_ts").alias("ingestion_timestamp"),
    ]
    if feed == schemas.VIDEOS.name:
        fields.append(J.item_count("_doc").cast("int").alias("video_count"))
    fields.append(F.lit(source).alias("source"))
    return F.to_variant_object(F.struct(*fields))


def stamp(classified: DataFrame, source: str = schemas.DEFAULT_SOURCE) -> DataFrame:
    """Successful outcomes with ``_pipeline_metadata`` replaced by this batch's stamp.

    Every other field of the body, known or not, is kept. Output:
    ``feed, region, run_ts, ingestion_id, video_count, raw_json``.
    """
    ok = classified.where(F.col("ok"))
    body = F.try_variant_get("_doc", "$", "map<string,variant>")
    kept = F.map_filter(body, lambda k, v: k != F.lit(METADATA_KEY))
    is_trending = F.col("feed") == schemas.VIDEOS.name

    def stamped(feed: str) -> Column:
        return F.to_json(F.map_concat(kept, F.create_map(F.lit(METADATA_KEY), _metadata(feed, source))))

    return ok.select(
        "feed",
        "region",
        "run_ts",
        Tm.batch_id("run_ts").alias("ingestion_id"),
        F.when(is_trending, J.item_count("_doc").cast("int")).alias("video_count"),
        F.when(is_trending, stamped(schemas.VIDEOS.name)).otherwise(stamped(schemas.CATEGORIES.name)).alias("raw_json"),
    )


def require(df: DataFrame, columns=schemas.BRONZE_REQUIRED) -> DataFrame:
    """Fails the job on a row with a NULL required column (a NOT NULL constraint)."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in required column {c}"))).otherwise(F.col(c)).alias(c)
        for c in columns
    }
    return df.select(*[checked.get(c, F.col(c)) for c in df.columns])


def bronze_rows(stamped: DataFrame, feed: schemas.Feed, source: str = schemas.DEFAULT_SOURCE, created_at: Column | None = None) -> DataFrame:
    """Stamped outcomes of one feed -> bronze rows (``created_at`` is the load time)."""
    rows = stamped.where(F.col("feed") == feed.name).select(
        F.col("ingestion_id"),
        F.col("region"),
        F.col("run_ts").alias("ingestion_timestamp"),
        F.col("raw_json"),
        F.col("video_count"),
        F.lit(source).alias("source"),
        (created_at if created_at is not None else Tm.utc_now_column()).cast("timestamp_ntz").alias("created_at"),
    )
    return rows.select(*feed.bronze_schema.fieldNames())


def fetch_counts(classified: DataFrame) -> DataFrame:
    """Per run and feed: regions processed, successful and failed, and bronze rows loaded."""
    g = classified.groupBy("run_ts", "feed").agg(
        F.count_distinct("region").alias("regions_processed"),
        F.count_distinct(F.when(F.col("ok"), F.col("region"))).alias("regions_successful"),
        F.count_if("ok").alias("records_loaded"),
    )
    return g.select(
        "run_ts",
        "feed",
        "regions_processed",
        "regions_successful",
        (F.col("regions_processed") - F.col("regions_successful")).alias("regions_failed"),
        "records_loaded",
    )


def run_summary(classified: DataFrame) -> DataFrame:
    """Per run: trending regions requested and successful, rows loaded per feed, status.

    The status looks at the trending feed only: ``PARTIAL_SUCCESS`` when any
    trending region failed, else ``SUCCESS``.
    """
    trending = F.col("feed") == schemas.VIDEOS.name
    g = classified.groupBy("run_ts").agg(
        F.count_distinct(F.when(trending, F.col("region"))).alias("total_regions"),
        F.count_distinct(F.when(trending & F.col("ok"), F.col("region"))).alias("success_count"),
        F.count_if(trending & F.col("ok")).alias("trending_loaded"),
        F.count_if((F.col("feed") == schemas.CATEGORIES.name) & F.col("ok")).alias("categories_loaded"),
    )
    failed = F.col("total_regions") - F.col("success_count")
    return g.select(
        Tm.batch_id("run_ts").alias("ingestion_id"),
        F.col("run_ts").alias("started_at"),
        F.col("total_regions").cast("int"),
        F.col("success_count").cast("int"),
        failed.cast("int").alias("failed_count"),
        F.when(failed > 0, F.lit("PARTIAL_SUCCESS")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.col("trending_loaded").cast("bigint"),
        F.col("categories_loaded").cast("bigint"),
    )


def max_id(df: DataFrame, column: str = "id") -> int:
    """Greatest id in a ledger, 0 when empty."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def audit_ids(landed: DataFrame, audit: DataFrame) -> DataFrame:
    """Surrogate audit ids for the runs of ``landed``, after the greatest id in ``audit``."""
    runs = landed.select("run_ts").distinct()
    numbered = number_rows(runs, [F.col("run_ts").asc()], max_id(audit), "id")
    return numbered.select(Tm.batch_id("run_ts").alias("ingestion_id"), "id")


def audit_rows(summary: DataFrame, first_id: int, completed_at: Column) -> DataFrame:
    """Run summaries -> ingest audit rows with ids from ``first_id`` + 1 and count details."""
    numbered = number_rows(summary, [F.col("started_at").asc()], first_id, "id")
    details = F.to_json(
        F.struct(
            F.col("trending_loaded"), F.col("categories_loaded"), F.col("failed_count").alias("failed_regions")
        )
    )
    return numbered.select(
        "id",
        "ingestion_id",
        "started_at",
        completed_at.cast("timestamp_ntz").alias("completed_at"),
        "total_regions",
        "success_count",
        "failed_count",
        "status",
        details.alias("error_details"),
        completed_at.cast("timestamp_ntz").alias("created_at"),
    )


def region_fetch_reliability(classified: DataFrame) -> DataFrame:
    """Per region and feed over all landed runs: attempts, failures and failure share.

    A failure is any outcome that is not successful, including bodies that
    arrived cut short.
    """
    g = classified.groupBy("region", "feed").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.count_if((F.col("status") == "success") & ~F.col("ok")).alias("bad_bodies"),
    )
    return g.withColumn("failure_share", F.col("failures") / F.col("attempts"))
