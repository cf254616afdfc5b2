"""Consuming an append-only table by the identity of its rows.

A mark in time skips rows that commit late with an old time. Here a merge
records the files it has read: files of an append-only table never change and
are always consumed whole, so a row's file tells whether it was consumed. The
next merge lists and reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate.sources.warehouse import read_or_empty, try_read

LOG_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("merge_id", T.StringType())])


def unconsumed(spark: SparkSession, table_path: str, log_path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table whose files no merge has recorded, each as often as it occurs."""
    table = try_read(spark, table_path)
    done = {r.file for r in read_or_empty(spark, log_path, LOG_SCHEMA).select("file").distinct().collect()}
    new = sorted(set(table.inputFiles()) - done) if table is not None else []
    return spark.read.schema(schema).parquet(*new) if new else spark.createDataFrame([], schema)


def consume(
    spark: SparkSession, table_path: str, log_path: str, schema: T.StructType, merge: Callable[[DataFrame], None], merge_id: str
) -> int:
    """Gives the unconsumed rows to ``merge`` and records their files once it has succeeded; returns how many files.

    A merge that fails consumes nothing. One that succeeds but stops before it
    is recorded gets the same rows again, so it must bear repeats. Rows that
    arrive meanwhile are left for the next merge.
    """
    rows = unconsumed(spark, table_path, log_path, schema)
    files = rows.inputFiles()
    if files:
        merge(rows)
        log = spark.createDataFrame([(f,) for f in files], "file string").withColumn("merge_id", F.lit(merge_id))
        log.coalesce(1).write.mode("append").parquet(log_path)
    return len(files)
