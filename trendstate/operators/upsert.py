"""Type 1 upserts of a deduplicated batch into a current-state table.

``merge`` keeps every target row whose key is NULL or absent from the source
and adds every source row: a match is overwritten whole, a miss is inserted,
nothing is deleted. Keys compare with ``=``, so NULL keys never match and a
batch's NULL-key row is always added.

The plan is one anti join on the key plus a union; the source side is the
output of the latest-per-key window, whose shuffle on the key is reused by the
join, so the payloads are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kept(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is NULL or absent from ``keys``.

    NULL-key rows can never match, so they bypass the join instead of all
    hashing to one join partition.
    """
    cols = target.columns
    keyed = target.where(F.col(key).isNotNull())
    kept = keyed.join(keys, on=keyed[key] == keys[key], how="left_anti").select(*cols)
    return target.where(F.col(key).isNull()).select(*cols).unionByName(kept)


def merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``; columns of ``target`` order the result."""
    cols = target.columns
    src = source.select(*cols)
    src_keys = src.select(key).where(F.col(key).isNotNull())
    return _kept(target, src_keys, key).unionByName(src)


def merge_if_newer(target: DataFrame, source: DataFrame, key: str, time_col: str = "ingestion_time") -> DataFrame:
    """Upsert where a match is overwritten only by a strictly newer source row.

    A matched source row wins when both times are non-NULL and the source's is
    later than every target row with that key; otherwise the target rows stay.
    """
    cols = target.columns
    src = source.select(*cols)
    tgt_times = (
        target.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(time_col).alias("_t_max"),
            F.count_if(F.col(time_col).isNull()).alias("_t_nulls"),
        )
    )
    judged = src.join(tgt_times, on=key, how="left")
    unmatched = F.col("_t_max").isNull() & F.col("_t_nulls").isNull()
    newer = (F.col("_t_nulls") == 0) & F.col(time_col).isNotNull() & (F.col(time_col) > F.col("_t_max"))
    wins = judged.where(unmatched | newer).select(*cols)
    win_keys = wins.select(key).where(F.col(key).isNotNull())
    return _kept(target, win_keys, key).unionByName(wins)


def merge_counts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """One row: ``rows_inserted, rows_updated, rows_untouched, rows_merged``.

    Inserted are source rows whose key is NULL or absent from the target,
    updated those whose key matches, untouched the target rows left as they
    were (NULL-key rows included). Only key columns are read. The state's keys
    are joined against the batch's key counts, the small side, which adaptive
    execution broadcasts when it fits; only matched keys are then shuffled, so
    the cost of a merge count follows the batch, not the size of the state.
    ``source`` is read three times, so pass a materialized or persisted batch.
    """
    spark = target.sparkSession
    src_counts = source.groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
    tgt_keys = target.select(key).where(F.col(key).isNotNull())
    hits = tgt_keys.join(src_counts.where(F.col(key).isNotNull()).select(key), key).groupBy(key).agg(
        F.count(F.lit(1)).alias("_t")
    )
    totals = (
        src_counts.join(hits, src_counts[key] == hits[key], "left")
        .agg(
            F.coalesce(F.sum("_s"), F.lit(0)).alias("source_rows"),
            F.coalesce(F.sum(F.when(F.col("_t").isNotNull(), F.col("_s"))), F.lit(0)).alias("updated"),
            F.coalesce(F.sum("_t"), F.lit(0)).alias("hit_rows"),
        )
        .first()
    )
    target_rows = target.count()
    source_rows, updated, hit_rows = int(totals["source_rows"]), int(totals["updated"]), int(totals["hit_rows"])
    row = (source_rows - updated, updated, target_rows - hit_rows, source_rows)
    return spark.createDataFrame(
        [row], "rows_inserted bigint, rows_updated bigint, rows_untouched bigint, rows_merged bigint"
    )
