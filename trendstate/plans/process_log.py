"""The merge process log, kept as appended status events.

Each merge call appends a ``RUNNING`` event and then a ``SUCCESS`` or
``FAILED`` event with the same ``log_id``; the log view keeps the last event
per call, so a call that never finished still shows as ``RUNNING``. Merges that
run side by side use different ``lane`` numbers. They never take one id, and
each appends to a folder of its own, because two Spark writes into one folder
can delete each other's unfinished files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate import schemas
from trendstate.functions import time as Tm
from trendstate.sources.warehouse import read_or_empty

EVENTS_SCHEMA = T.StructType(
    schemas.PROCESS_LOG.fields
    + [T.StructField("run_id", T.StringType()), T.StructField("event_seq", T.IntegerType())]
)


class ProcessLog:
    def __init__(self, spark: SparkSession, path: str, lane: int = 0, lanes: int = 1, after: int = 0):
        """Ids are above ``after`` and leave ``lane`` when divided by ``lanes``."""
        self.spark, self.path, self.lane, self.lanes, self.after = spark, path, lane, lanes, after

    def events(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, EVENTS_SCHEMA)

    def view(self) -> DataFrame:
        """One row per call: its latest event."""
        w = Window.partitionBy("run_id", "log_id").orderBy(F.col("event_seq").desc())
        latest = self.events().withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        return latest.select(*schemas.PROCESS_LOG.fieldNames())

    def next_id(self) -> int:
        value = self.events().agg(F.max("log_id")).first()[0]
        first = max(int(value or 0), self.after) + 1
        return first + (self.lane - first) % self.lanes

    def _append(self, row: tuple) -> None:
        self.spark.createDataFrame([row], EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/lane={self.lane}")

    def start(self, procedure: str, run_id: str, started_at: dt.datetime) -> int:
        log_id = self.next_id()
        self._append((log_id, procedure, "RUNNING", 0, 0, None, started_at, None, run_id, 0))
        return log_id

    def finish(
        self,
        log_id: int,
        procedure: str,
        run_id: str,
        started_at: dt.datetime,
        status: str,
        inserted: int = 0,
        updated: int = 0,
        error: str | None = None,
    ) -> None:
        self._append((log_id, procedure, status, inserted, updated, error, started_at, Tm.now_utc(), run_id, 1))
