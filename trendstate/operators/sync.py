"""Incremental replication by high-water mark.

A table's mark is the last ``current_sync_time`` of its successful syncs. A
copy takes the rows with ``created_at`` after the mark and, when a cutoff is
given, at or before it; without a mark it takes the whole table, whatever the
cutoff, because no later copy takes undated rows. Rows are copied to an all-string replica, appended by column name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate.functions import time as Tm


def extract(source: DataFrame, last_sync_time: dt.datetime | None, cutoff: dt.datetime | None = None) -> DataFrame:
    """Rows in ``(last_sync_time, cutoff]`` by ``created_at``; all rows, undated ones included, without a mark.

    The bounds are literals, so they reach the Parquet scan as pushed filters.
    A table partitioned by ``ingest_date`` (the date of ``created_at``) also
    gets the implied date bounds, so only partitions that can hold new rows
    are listed and read.
    """
    if last_sync_time is None:
        return source
    partitioned = "ingest_date" in source.columns
    rows = source.where(F.col("created_at") > Tm.ntz(last_sync_time))
    if partitioned:
        rows = rows.where(F.col("ingest_date") >= F.lit(last_sync_time.date()))
    if cutoff is not None:
        rows = rows.where(F.col("created_at") <= Tm.ntz(cutoff))
        if partitioned:
            rows = rows.where(F.col("ingest_date") <= F.lit(cutoff.date()))
    return rows


def ordered(rows: DataFrame) -> DataFrame:
    """Rows in commit order, undated ones last, for callers that ask for it."""
    return rows.orderBy(F.col("created_at").asc_nulls_last())


def as_text(c: str, dtype: T.DataType) -> Column:
    """One column as replica text: whole-second timestamps, decimal integers, NULL kept."""
    col = F.col(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return Tm.whole_seconds(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(col), col.cast("string"))
    if isinstance(dtype, T.BinaryType):
        return F.regexp_replace(F.make_valid_utf8(col.cast("string")), "\ufffd", "")
    if isinstance(dtype, (T.StringType,)):
        return col
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(col)
    return col.cast("string")


def stringify(rows: DataFrame) -> DataFrame:
    """Every column as text under its lower-case name."""
    return rows.select(*[as_text(f.name, f.dataType).alias(f.name.lower()) for f in rows.schema.fields])


def check_columns(rows: DataFrame, replica_columns: list[str] | None) -> None:
    """Raises when the copied columns are not those of an existing replica."""
    if replica_columns is None or set(rows.columns) == set(replica_columns):
        return
    new = sorted(set(rows.columns) - set(replica_columns))
    gone = sorted(set(replica_columns) - set(rows.columns))
    raise ValueError(f"replica lacks columns {new}; source lacks columns {gone}")


def summary(outcomes: DataFrame) -> DataFrame:
    """Totals over one sync; zeros for no tables."""
    g = outcomes.agg(
        F.count(F.lit(1)).alias("total_tables"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful_tables"),
        F.coalesce(F.sum("records_synced"), F.lit(0)).cast("bigint").alias("total_records"),
    )
    return g.select(
        "total_tables",
        "successful_tables",
        (F.col("total_tables") - F.col("successful_tables")).alias("failed_tables"),
        "total_records",
    )
