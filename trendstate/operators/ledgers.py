"""Views over the run ledgers: sync watermarks, the merge process log and the ingest audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstate.functions import time as Tm
from trendstate.operators.ranking import number_rows

MERGE_VIDEOS = "merge_trending_videos"


# Sync ledger ---------------------------------------------------------------------


def table_list(spark: SparkSession, tables: list[str]) -> DataFrame:
    """The configured tables as a one-column DataFrame."""
    return spark.createDataFrame([(t,) for t in tables], "table_name string")


def last_watermarks(ledger: DataFrame, tables: DataFrame) -> DataFrame:
    """Per listed table: the greatest ``current_sync_time`` of its SUCCESS rows, else NULL."""
    marks = (
        ledger.where(F.col("status") == "SUCCESS")
        .groupBy("table_name")
        .agg(F.max("current_sync_time").alias("last_sync_time"))
    )
    return tables.join(marks, "table_name", "left").select("table_name", "last_sync_time")


def sync_plan(ledger: DataFrame, tables: DataFrame, now: dt.datetime) -> DataFrame:
    """Per listed table: last mark, new mark and ``full`` or ``incremental`` copy."""
    marks = last_watermarks(ledger, tables)
    return marks.select(
        "table_name",
        "last_sync_time",
        Tm.ntz(now).alias("current_sync_time"),
        F.when(F.col("last_sync_time").isNull(), F.lit("full")).otherwise(F.lit("incremental")).alias("mode"),
    )


def recent_syncs(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently updated ledger rows, NULL ``updated_at`` last."""
    order = [F.col("updated_at").desc_nulls_last(), F.col("table_name").asc_nulls_last(), F.col("id").asc_nulls_last()]
    top = ledger.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "table_name", "last_sync_time", "current_sync_time", "records_synced", "status")


def failed_sync_streaks(ledger: DataFrame) -> DataFrame:
    """Per table: attempts, trailing failures after the last success, last error."""
    key = F.struct(F.col("current_sync_time"), F.col("id"))
    per_table = ledger.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("status") == "SUCCESS", key)).alias("_last_ok"),
        F.max_by(F.struct("status", "error_message"), key).alias("_latest"),
    )
    after = ledger.join(per_table.select("table_name", "_last_ok"), "table_name").where(
        F.col("_last_ok").isNull() | ((F.col("status") == "FAILED") & (key > F.col("_last_ok")))
    )
    streaks = after.groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_streak"))
    j = per_table.join(streaks, "table_name", "left")
    return j.select(
        "table_name",
        "attempts",
        F.coalesce(F.col("failed_streak"), F.lit(0)).cast("bigint").alias("failed_streak"),
        F.when(F.col("_latest.status") == "FAILED", F.col("_latest.error_message")).alias("last_error"),
        F.col("_last_ok").isNull().alias("never_succeeded"),
    )


def marks_by_table(ledger: DataFrame, tables: DataFrame) -> dict[str, dt.datetime | None]:
    """Last successful mark per listed table, collected (one value per table)."""
    return {r["table_name"]: r["last_sync_time"] for r in last_watermarks(ledger, tables).collect()}


def watermark_lag(ledger: DataFrame, bronze: dict[str, DataFrame], tables: DataFrame) -> DataFrame:
    """Per bronze table: last mark, newest commit, rows behind and undated rows."""
    marks = marks_by_table(ledger, tables)
    out = None
    for name, df in bronze.items():
        mark = Tm.ntz(marks.get(name))
        behind = F.col("created_at").isNotNull() & (mark.isNull() | (F.col("created_at") > mark))
        row = df.agg(
            F.max("created_at").alias("newest_created_at"),
            F.count_if(behind).alias("rows_behind"),
            F.count_if(F.col("created_at").isNull()).alias("undated_rows"),
        ).select(F.lit(name).alias("table_name"), mark.alias("last_sync_time"), "*")
        out = row if out is None else out.unionByName(row)
    return out.select(
        "table_name",
        "last_sync_time",
        "newest_created_at",
        "rows_behind",
        "undated_rows",
        Tm.hours_between(F.col("newest_created_at"), F.col("last_sync_time")).alias("lag_hours"),
    )


# Process log ---------------------------------------------------------------------


def consumed_until(log: DataFrame, procedure: str = MERGE_VIDEOS) -> dt.datetime | None:
    """Completion time of the last successful call of ``procedure``."""
    return (
        log.where((F.col("procedure_name") == procedure) & (F.col("status") == "SUCCESS"))
        .agg(F.max("completed_at"))
        .first()[0]
    )


def pending_rows(bronze: DataFrame, until: dt.datetime | None) -> DataFrame:
    """Bronze rows committed after ``until`` or with no commit time (all rows if ``until`` is NULL).

    On a table partitioned by ``ingest_date`` the implied date bound prunes
    older partitions; undated rows live in the NULL partition and stay.
    """
    if until is None:
        return bronze
    rows = bronze.where(F.col("created_at").isNull() | (F.col("created_at") > Tm.ntz(until)))
    if "ingest_date" in bronze.columns:
        rows = rows.where(F.col("ingest_date").isNull() | (F.col("ingest_date") >= F.lit(until.date())))
    return rows


def has_pending(pending: DataFrame) -> DataFrame:
    """One row: ``has_data, pending_rows``."""
    return pending.agg(F.count(F.lit(1)).alias("pending_rows")).select(
        (F.col("pending_rows") > 0).alias("has_data"), "pending_rows"
    )


def preview_pending(pending: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` pending rows by commit time (NULL first), numbered from 1."""
    order = [
        F.col("created_at").asc_nulls_first(),
        F.col("ingestion_id").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("raw_json").asc_nulls_first(),
    ]
    top = pending.orderBy(*order).limit(k)
    cols = pending.columns
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *cols)


def process_log_status(log: DataFrame) -> DataFrame:
    """Per procedure: its latest call, last successful completion, calls and failures."""
    key = F.struct(F.col("started_at"), F.col("log_id"))
    g = log.where(F.col("procedure_name").isNotNull()).groupBy("procedure_name").agg(
        F.max_by(F.struct("status", "started_at", "completed_at", "error_message"), key).alias("_l"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("completed_at"))).alias("last_success_at"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "FAILED").alias("failed_calls"),
    )
    return g.select(
        "procedure_name",
        F.col("_l.status").alias("last_status"),
        F.col("_l.started_at").alias("last_started_at"),
        F.col("_l.completed_at").alias("last_completed_at"),
        F.col("_l.error_message").alias("last_error"),
        "last_success_at",
        "calls",
        "failed_calls",
    )


def process_history(log: DataFrame) -> DataFrame:
    """All log rows, numbered newest call first (NULL start last, ties by greater id)."""
    order = [F.col("started_at").desc_nulls_last(), F.col("log_id").desc_nulls_last()]
    cols = ["log_id", "procedure_name", "status", "rows_inserted", "rows_updated", "error_message", "started_at", "completed_at"]
    return number_rows(log, order).select(F.col("rank").cast("int"), *cols)


def stuck_merges(log: DataFrame, now: dt.datetime) -> DataFrame:
    """Calls still RUNNING with no completion, started at least an hour before ``now``."""
    now_c = Tm.ntz(now)
    hours = Tm.hours_between(now_c, F.col("started_at"))
    return log.where(
        (F.col("status") == "RUNNING") & F.col("completed_at").isNull() & (hours >= 1)
    ).select("log_id", "procedure_name", "started_at", hours.alias("hours_running"))


def silver_run_summary(log: DataFrame) -> DataFrame:
    """Per 12-hour schedule slot: procedures, calls, all succeeded, completion, rows merged."""
    day = F.to_date("started_at").cast("timestamp_ntz")
    slot = F.when(F.hour("started_at") < 12, day).otherwise(day + F.expr("INTERVAL 12 HOURS"))
    merged = F.coalesce(F.col("rows_inserted"), F.lit(0)) + F.coalesce(F.col("rows_updated"), F.lit(0))
    g = log.where(F.col("started_at").isNotNull()).groupBy(slot.alias("run_start")).agg(
        F.array_sort(F.collect_set("procedure_name")).alias("procedures"),
        F.count(F.lit(1)).alias("calls"),
        F.bool_and(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("all_succeeded"),
        F.max("completed_at").alias("completed_at"),
        F.sum(merged).cast("bigint").alias("rows_merged"),
    )
    return g


# Ingest audit --------------------------------------------------------------------


def ingest_health_daily(audit: DataFrame) -> DataFrame:
    """Per day of ``started_at``: runs, partial and unfinished runs, region success rate."""
    cols = ["started_at", "completed_at", "total_regions", "failed_count", "status"]
    last = audit.groupBy("ingestion_id").agg(F.max_by(F.struct(*cols), "id").alias("a")).select("a.*")
    g = last.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "PARTIAL_SUCCESS").alias("partial_runs"),
        F.count_if(F.col("completed_at").isNull()).alias("unfinished_runs"),
        F.sum(F.coalesce(F.col("total_regions"), F.lit(0))).cast("bigint").alias("regions_requested"),
        F.sum(F.coalesce(F.col("failed_count"), F.lit(0))).cast("bigint").alias("regions_failed"),
    )
    return g.withColumn(
        "success_rate",
        F.when(F.col("regions_requested") != 0, 1 - F.col("regions_failed") / F.col("regions_requested")),
    )
