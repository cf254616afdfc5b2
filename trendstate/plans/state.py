"""Current-state tables stored as numbered snapshots.

Parquet has no in-place MERGE, and overwriting a path from a DataFrame that
reads it destroys the data. Each merge attempt therefore writes a new folder
``batch=<n>-<attempt>`` computed from the newest committed snapshot below
``n`` (or the initial table), and then appends ``n`` and that folder to a
small commit log. The store numbers the commits itself; each also names its
origin, a batch of one stream checkpoint. A snapshot that was written but not
committed is ignored, and a replay of an origin takes its old number and so
starts from the same base. Nothing is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate.functions import time as Tm
from trendstate.sources.warehouse import read_or_empty, try_read

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("origin", T.StringType()),
    ]
)


@dataclass(frozen=True)
class StateStore:
    root: str
    schema: T.StructType

    def snapshot_path(self, batch: int) -> str:
        """A fresh folder for one attempt at ``batch``."""
        return f"{self.root.rstrip('/')}/batch={batch}-{uuid.uuid4().hex[:12]}"

    @property
    def commits_path(self) -> str:
        return f"{self.root.rstrip('/')}/_commits.parquet"

    def last_commit(self, spark: SparkSession, below: int | None = None) -> tuple[int, str] | None:
        commits = try_read(spark, self.commits_path, COMMITS_SCHEMA)
        if commits is None:
            return None
        if below is not None:
            commits = commits.where(F.col("batch") < below)
        row = commits.orderBy(F.col("batch").desc(), F.col("committed_at").desc()).select("batch", "path").first()
        return (int(row["batch"]), row["path"]) if row else None

    def number_for(self, spark: SparkSession, origin: str) -> int:
        """The number of an origin's earlier commit, else the next free one."""
        commits = read_or_empty(spark, self.commits_path, COMMITS_SCHEMA)
        own, last = commits.agg(F.max(F.when(F.col("origin") == origin, F.col("batch"))), F.max("batch")).first()
        return own if own is not None else 0 if last is None else last + 1

    def read(self, spark: SparkSession, initial: DataFrame | None, below: int | None = None) -> DataFrame:
        """The newest committed snapshot (below ``below``), else ``initial``, else empty."""
        last = self.last_commit(spark, below)
        if last is not None:
            return spark.read.schema(self.schema).parquet(last[1])
        if initial is not None:
            return initial.select(*[initial[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        return spark.createDataFrame([], self.schema)

    def write(self, state: DataFrame, batch: int) -> str:
        path = self.snapshot_path(batch)
        state.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, spark: SparkSession, batch: int, path: str, origin: str | None = None, at: dt.datetime | None = None) -> None:
        row = spark.createDataFrame([(batch, path, at or Tm.now_utc(), origin)], COMMITS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)
