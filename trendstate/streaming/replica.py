"""Continuous replication of a bronze table into its all-string replica.

The bronze table is read as a file stream (its first run includes the rows
already there), every column is converted to text and the rows are written by
the streaming Parquet sink, whose commit log makes each row land exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendstate.operators import sync
from trendstate.sources.tables import read_stream


def text_schema(schema: T.StructType) -> T.StructType:
    """The replica schema: the same names in lower case, all strings."""
    return T.StructType([T.StructField(f.name.lower(), T.StringType(), True) for f in schema.fields])


def run_replica_stream(
    spark: SparkSession,
    bronze_path: str,
    schema: T.StructType,
    replica_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> None:
    stream = read_stream(spark, bronze_path, schema)
    q = (
        sync.stringify(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(replica_path)
    )
    q.awaitTermination()


def read_replica(spark: SparkSession, replica_path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(text_schema(schema)).parquet(replica_path)
