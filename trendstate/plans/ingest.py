"""Ingest job: landed fetch outcomes -> both bronze tables -> one audit row per run.

Each feed is appended in one write; bodies that are not JSON objects are
written aside to a quarantine table as landed. Loads are at least once: a
retried ingest of the same outcomes appends them again under a new load id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate import schemas
from trendstate.functions import text as Tx
from trendstate.functions import time as Tm
from trendstate.operators import ingest
from trendstate.session import materialize
from trendstate.sources.warehouse import BRONZE_PARTITIONS, Warehouse, ensure_table, read_or_empty, union_all

AUDIT = "ingestion_audit"
QUARANTINE = "landed_quarantine"


@dataclass
class IngestResult:
    load_id: str
    audit: DataFrame
    trending_rows: DataFrame
    category_rows: DataFrame


def bronze_frame(rows: DataFrame, load_id: str | None = None) -> DataFrame:
    """Bronze rows checked for required columns, with their partition columns."""
    out = ingest.require(rows).withColumn("ingest_date", F.to_date("created_at"))
    return out.withColumn("load_id", F.lit(load_id)) if load_id is not None else out


def append_bronze(rows: DataFrame, path: str, load_id: str) -> None:
    """Appends bronze rows under ``ingest_date=<date of created_at>/load_id=<load_id>``."""
    bronze_frame(rows, load_id).write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(path)


def read_bronze(spark: SparkSession, path: str, feed: schemas.Feed) -> DataFrame:
    return read_or_empty(spark, path, feed.bronze_schema)


def quarantined(landed: DataFrame) -> DataFrame:
    """Successful outcomes whose body is not a JSON object, body unmodified, keys masked in errors."""
    return ingest.payload_problems(landed).withColumn("error", Tx.mask_api_keys("error"))


def quarantine(landed: DataFrame, path: str, load_id: str) -> None:
    """Appends the quarantined outcomes of one load."""
    quarantined(landed).withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(path)


def _with(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(n, t, True) for n, t in extra])


def ensure_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Creates the bronze and audit tables if absent; existing tables are left as they are."""
    parts = (("ingest_date", T.DateType()), ("load_id", T.StringType()))
    ensure_table(spark, warehouse.trending, _with(schemas.BRONZE_TRENDING, *parts), BRONZE_PARTITIONS)
    ensure_table(spark, warehouse.categories, _with(schemas.BRONZE_CATEGORIES, *parts), BRONZE_PARTITIONS)
    ensure_table(spark, warehouse.path(AUDIT), _with(schemas.INGESTION_AUDIT, ("load_id", T.StringType())), ("load_id",))


def run_ingest(
    spark: SparkSession,
    landed: DataFrame,
    warehouse: Warehouse,
    audit_history: DataFrame | None = None,
    load_ts: dt.datetime | None = None,
    source: str = schemas.DEFAULT_SOURCE,
    load_id: str | None = None,
) -> IngestResult:
    """Stamps and appends one batch of landed outcomes and audits each run in it."""
    load_ts = load_ts or Tm.now_utc()
    load_id = load_id or f"{load_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    landed = landed.select(*schemas.LANDED.fieldNames())
    # Each body is parsed here once, for the quarantine, both feeds and the audit.
    classified = materialize(ingest.classify(landed))
    stamped = ingest.stamp(classified, source)
    created = Tm.ntz(load_ts)

    ensure_tables(spark, warehouse)
    quarantine(classified, warehouse.path(QUARANTINE), load_id)
    for feed in (schemas.VIDEOS, schemas.CATEGORIES):
        rows = ingest.bronze_rows(stamped, feed, source, created)
        append_bronze(rows, warehouse.bronze(feed), load_id)

    audit_path = warehouse.path(AUDIT)
    existing = union_all([audit_history, read_or_empty(spark, audit_path, schemas.INGESTION_AUDIT)], schemas.INGESTION_AUDIT)
    first_id = ingest.max_id(existing)
    summary = ingest.run_summary(classified)
    audit_rows = ingest.audit_rows(summary, first_id, created)
    audit_rows.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(audit_path)

    written = spark.read.parquet(audit_path).where(F.col("load_id") == load_id).drop("load_id")
    bronze_t = spark.read.parquet(warehouse.trending).where(F.col("load_id") == load_id)
    bronze_c = spark.read.parquet(warehouse.categories).where(F.col("load_id") == load_id)
    return IngestResult(load_id, written, bronze_t, bronze_c)


def audit_report(audit: DataFrame) -> DataFrame:
    """Audit rows as run results, with the loaded counts decoded from ``error_details``."""
    d = F.parse_json("error_details")
    return audit.select(
        "ingestion_id",
        "started_at",
        "total_regions",
        "success_count",
        "failed_count",
        "status",
        F.variant_get(d, "$.trending_loaded", "bigint").alias("trending_loaded"),
        F.variant_get(d, "$.categories_loaded", "bigint").alias("categories_loaded"),
    )
