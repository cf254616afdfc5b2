"""Bringing a text replica back in line with its bronze table.

Replication is at least once: a sync that crashed before its ledger row copies
its rows again, and rows that commit late, behind the mark, are never copied.
The repair counts equal rows on both sides by a digest, so the payloads of
sound rows are read but never shuffled. Only the rows in question are fetched
again, and each gets the number of copies that it should have.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate.functions import time as Tm
from trendstate.operators import sync
from trendstate.session import materialize


@dataclass
class Repair:
    report: DataFrame  # ingestion_id, region, created_at, action, copies
    path: str  # the folder that holds the sound replica


def _digest(columns: list[str]) -> Column:
    """Identifies a text row: NULL equals NULL and differs from an empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(columns)])), 256).alias("row_key")


def differences(bronze: DataFrame, replica: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Distinct text rows with too few or too many copies in ``replica``.

    Due are the bronze rows up to ``mark`` and undated ones; without a mark
    none is. Copies beyond all bronze rows are surplus. Rows after the mark
    belong to the next sync and count neither way. ``wanted`` is the number of copies afterwards.
    """
    due = (F.col("created_at").isNull() | (F.col("created_at") <= Tm.ntz(mark))) if mark else F.lit(False)
    text = bronze.select(*[sync.as_text(f.name, f.dataType).alias(f.name.lower()) for f in bronze.schema], due.cast("int").alias("_due"))
    columns = [c for c in text.columns if c != "_due"]
    short = ["ingestion_id", "region", "created_at"]
    sides = text.select(_digest(columns), *short, "_due", F.lit(1).alias("_all"), F.lit(0).alias("_held")).unionByName(
        replica.select(_digest(columns), *short, F.lit(0).alias("_due"), F.lit(0).alias("_all"), F.lit(1).alias("_held"))
    )
    counts = sides.groupBy("row_key", *short).agg(*[F.sum(f"_{c}").alias(c) for c in ("due", "all", "held")])
    short_of, beyond = F.col("held") < F.col("due"), F.col("held") > F.col("all")
    return counts.where(short_of | beyond).select(
        "row_key", *short,
        F.when(short_of, "append").otherwise("remove").alias("action"),
        F.when(short_of, F.col("due") - F.col("held")).otherwise(F.col("held") - F.col("all")).alias("copies"),
        F.when(short_of, F.col("due")).otherwise(F.col("all")).alias("wanted"),
    )


def repair_replica(spark: SparkSession, bronze: DataFrame, replica_path: str, target_path: str, mark: dt.datetime | None) -> Repair:
    """Writes the sound replica to ``target_path``, a new folder, and reports each distinct row changed.

    Nothing is written when the replica is sound; ``path`` then names it as it
    is. The old replica, bronze and the ledger stay untouched, so a failed
    repair can simply run again.
    """
    replica = spark.read.parquet(replica_path)
    sync.check_columns(sync.stringify(bronze.limit(0)), replica.columns)
    found = materialize(differences(bronze, replica, mark))
    report = found.select("ingestion_id", "region", "created_at", "action", "copies")
    if found.isEmpty():
        return Repair(report, replica_path)
    keyed = replica.withColumn("row_key", _digest(replica.columns))
    sound = keyed.join(found, "row_key", "left_anti").select(replica.columns)
    # Every wanted row is in bronze. All its copies are made from one, however many there are.
    again = sync.stringify(bronze).withColumn("row_key", _digest(replica.columns)).join(found.where("wanted > 0").select("row_key", "wanted"), "row_key")
    single = again.dropDuplicates(["row_key"])
    copies = single.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("wanted")))).select(replica.columns)
    sound.unionByName(copies).write.parquet(target_path)
    return Repair(report, target_path)
