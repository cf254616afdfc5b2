"""Folder layout of a writable warehouse and helpers to read its tables.

All tables are Parquet folders named ``<table>.parquet`` under one root, so a
warehouse can also serve as the input root of the reports. Bronze tables are
partitioned by ``ingest_date`` (the date of ``created_at``) and ``load_id``
(one value per load), so a replayed load rewrites only its own partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendstate import schemas
from trendstate.sources.tables import table_path

BRONZE_PARTITIONS = ("ingest_date", "load_id")


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    @property
    def trending(self) -> str:
        return self.path(schemas.TRENDING_TABLE)

    @property
    def categories(self) -> str:
        return self.path(schemas.CATEGORY_TABLE)

    def bronze(self, feed: schemas.Feed) -> str:
        return self.trending if feed is schemas.VIDEOS else self.categories

    def streamed(self, feed: schemas.Feed) -> str:
        """The bronze table of the landed stream, which keeps its own commit log."""
        return self.path(f"streamed_{schemas.TRENDING_TABLE if feed is schemas.VIDEOS else schemas.CATEGORY_TABLE}")

    def replica(self, name: str) -> str:
        return self.path(f"replica_{name}")


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Batch read of a Parquet table, or None when the path does not exist."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...] = ()) -> None:
    """Creates an empty table with ``schema`` at ``path`` if none is there; never touches existing data."""
    if try_read(spark, path, schema) is not None:
        return
    # A partitioned write of no rows leaves no file, so the one empty file goes to a folder of its own.
    first = {T.DateType(): "1970-01-01", T.StringType(): "created"}
    folders = "".join(f"/{p}={first[schema[p].dataType]}" for p in partitions)
    spark.createDataFrame([], schema).drop(*partitions).coalesce(1).write.mode("append").parquet(path + folders)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = try_read(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def union_all(frames: list[DataFrame | None], schema: T.StructType) -> DataFrame | None:
    out = None
    for df in frames:
        if df is None:
            continue
        df = df.select(*schema.fieldNames())
        out = df if out is None else out.unionByName(df)
    return out
