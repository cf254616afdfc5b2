"""Numbering rows in a global order without moving them into one task.

The rows are range-partitioned on the order, written once so every later
read sees the same partitions, and counted per partition; each row's number
is its partition's offset plus its position inside the partition. Only one
count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.session import materialize


def number_rows(df: DataFrame, order: Sequence[Column], start: int = 0, name: str = "rank") -> DataFrame:
    """Adds ``name`` = ``start`` + 1-based position of the row under ``order`` (ties in ``order`` must not occur)."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    sizes = {r["_part"]: r["count"] for r in ranged.groupBy("_part").count().collect()}
    offsets, total = {}, start
    for part in sorted(sizes):
        offsets[part] = total
        total += sizes[part]
    offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]), F.col("_part"))
    if not offsets:
        offset = F.lit(start)
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.withColumn(name, (offset + inside).cast("bigint")).drop("_part")


def rows_before(df: DataFrame, column: str, name: str = "before") -> DataFrame:
    """Each distinct value of ``column`` with the number of rows that have a smaller one; NULL comes last.

    Rows are counted per value first, so a value that many rows share costs no
    more than another. Only one total per range of values reaches the driver.
    """
    order = F.col(column).asc_nulls_last()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(counts.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()))
    totals = {r["_part"]: r["rows"] for r in ranged.groupBy("_part").agg(F.sum("_rows").alias("rows")).collect()}
    offsets = {part: sum(n for p, n in totals.items() if p < part) for part in totals}
    offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])[F.col("_part")] if offsets else F.lit(0)
    upto = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.select(column, (offset + F.coalesce(F.sum("_rows").over(upto), F.lit(0))).cast("bigint").alias(name))
