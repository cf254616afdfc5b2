"""Sync job: replicate tables incrementally into all-string replicas and record a ledger row each.

Per table: read the last successful mark, copy the rows committed after it (up
to an optional cutoff) to the replica, then, after all data writes, append one
ledger row per table. A failing table is recorded as FAILED with its error and
does not stop the others or move its mark. With a cutoff the new mark is the cutoff,
so the next sync takes the rows after it. Replication is at least once: a
crash between the data write and the ledger append copies the rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import text as Tx
from trendstate.functions import time as Tm
from trendstate.operators import ingest, ledgers, sync
from trendstate.sources.warehouse import BRONZE_PARTITIONS, Warehouse, read_or_empty, try_read, union_all

LEDGER = "sync_watermark"
DEFAULT_TABLES = "trending_responses,category_responses"
ERROR_LIMIT = 1000

OUTCOME_SCHEMA = (
    "table_name string, last_sync_time timestamp_ntz, current_sync_time timestamp_ntz, "
    "records_synced bigint, status string, error_message string"
)


@dataclass
class SyncResult:
    outcomes: DataFrame
    summary: DataFrame


def _copy_one(
    spark: SparkSession,
    name: str,
    source: str | DataFrame,
    replica_path: str,
    last: dt.datetime | None,
    cutoff: dt.datetime | None,
    in_order: bool,
) -> int:
    src = spark.read.parquet(source) if isinstance(source, str) else source
    # Folder columns belong to the layout of a stored table, not to its rows.
    rows = sync.extract(src, last, cutoff).drop(*BRONZE_PARTITIONS)
    rows = sync.stringify(sync.ordered(rows) if in_order else rows)
    existing = try_read(spark, replica_path)
    sync.check_columns(rows, existing.columns if existing is not None else None)
    if existing is not None:
        rows = rows.select(*existing.columns)
    if rows.isEmpty():
        return 0
    obs = Observation(f"sync_{name}")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(replica_path)
    return int(obs.get["n"])


def copy_tables(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    warehouse: Warehouse,
    ledger_history: DataFrame | None = None,
    tables: str = DEFAULT_TABLES,
    now: dt.datetime | None = None,
    cutoff: dt.datetime | None = None,
    in_order: bool = False,
) -> list[tuple]:
    """Copies each listed table to its replica; returns the per-table outcomes.

    ``sources`` maps table names to their paths, or to DataFrames such as
    opened database tables; a name without a source, or whose path does not
    exist, fails. ``in_order`` writes the rows in commit order. No ledger row is
    written here.
    """
    now = now or Tm.now_utc()
    mark = min(now, cutoff) if cutoff else now
    names = Tx.name_list(tables)
    ledger = current_ledger(spark, warehouse, ledger_history)
    marks = ledgers.marks_by_table(ledger, ledgers.table_list(spark, names)) if names else {}
    outcomes = []
    for name in names:
        last = marks.get(name)
        try:
            if name not in sources:
                raise FileNotFoundError(f"table {name} does not exist")
            n = _copy_one(spark, name, sources[name], warehouse.replica(name), last, cutoff, in_order)
            outcomes.append((name, last, mark, n, "SUCCESS", None))
        except Exception as e:
            message = str(e).strip() or type(e).__name__
            outcomes.append((name, last, mark, 0, "FAILED", message[:ERROR_LIMIT]))
    return outcomes


def current_ledger(spark: SparkSession, warehouse: Warehouse, history: DataFrame | None) -> DataFrame:
    own = read_or_empty(spark, warehouse.path(LEDGER), schemas.SYNC_LEDGER)
    return union_all([history, own], schemas.SYNC_LEDGER)


def record_ledger(
    spark: SparkSession,
    outcomes: list[tuple],
    warehouse: Warehouse,
    ledger_history: DataFrame | None = None,
    now: dt.datetime | None = None,
) -> None:
    """Appends one ledger row per outcome, with ids after the greatest existing id."""
    if not outcomes:
        return
    now = now or Tm.now_utc()
    first = ingest.max_id(current_ledger(spark, warehouse, ledger_history))
    numbered = [(first + i, *outcome) for i, outcome in enumerate(outcomes, 1)]
    rows = spark.createDataFrame(numbered, "id bigint, " + OUTCOME_SCHEMA).select(
        "id",
        "table_name",
        "last_sync_time",
        "current_sync_time",
        "records_synced",
        "status",
        "error_message",
        Tm.ntz(now).alias("created_at"),
        Tm.ntz(now).alias("updated_at"),
    )
    rows.write.mode("append").parquet(warehouse.path(LEDGER))


def run_sync(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    warehouse: Warehouse,
    ledger_history: DataFrame | None = None,
    tables: str = DEFAULT_TABLES,
    now: dt.datetime | None = None,
    cutoff: dt.datetime | None = None,
    in_order: bool = False,
) -> SyncResult:
    """Copies, then records the ledger; returns per-table outcomes and the totals."""
    now = now or Tm.now_utc()
    outcomes = copy_tables(spark, sources, warehouse, ledger_history, tables, now, cutoff, in_order)
    record_ledger(spark, outcomes, warehouse, ledger_history, now)
    df = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    return SyncResult(df, sync.summary(df))
