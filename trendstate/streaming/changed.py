"""A feed of changed videos: each batch of responses sends the videos whose newest state it changed.

Spark's own state store keeps, per video, the newest row so far and the time of
the batch that brought it. A row that equals the stored one loses to it, so the
stored row carries the time of the current batch only if that batch changed the
video. State grows with the number of videos, not with the responses read; for
many millions of them set Spark's RocksDB state store in the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.operators import flatten
from trendstate.sources.tables import read_stream

BATCH = "batch_id"


def newest_changed(items: DataFrame) -> DataFrame:
    """The state rows that the current batch of a stream of video items changed (update mode)."""
    columns = schemas.VIDEOS.columns
    # Ascending order that puts the row of ``latest.latest_order`` first: NULLs come first in a struct's order.
    rank = [
        (-F.unix_micros(F.col("ingestion_time").cast("timestamp"))).alias("age"),
        F.col("region").isNull().alias("no_region"), "region",
        F.col("item_pos").isNull().alias("no_pos"), "item_pos",
        F.col("ingestion_id").isNull().alias("no_id"), "ingestion_id",
        "search_etag",
    ]
    row = F.struct(*rank, F.struct(*columns).alias("row"), "since")
    newest = items.withColumn("since", F.current_timestamp()).groupBy("song_id").agg(F.min(row).alias("newest"))
    return newest.where(F.col("newest.since") == F.current_timestamp()).select("newest.row.*")


def append_to(path: str) -> Callable[[DataFrame, int], None]:
    """Sends by appending to a Parquet table with the batch's number; a batch that is replayed is sent again."""

    def send(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return send


def run_changed_videos(
    spark: SparkSession,
    bronze_path: str,
    checkpoint: str,
    send: Callable[[DataFrame, int], None],
    max_files: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Reads the trending responses not read yet and calls ``send`` with the changed videos of each batch.

    What was read and the state of every video are kept in ``checkpoint``, so a
    later run goes on from there.
    """
    stream = read_stream(spark, bronze_path, schemas.BRONZE_TRENDING, max_files)
    query = (
        newest_changed(flatten.video_items(stream))
        .writeStream.outputMode("update")
        .foreachBatch(send)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def last_sent(sent: DataFrame) -> DataFrame:
    """The last row sent for each video, from the table that ``append_to`` writes."""
    order = Window.partitionBy("song_id").orderBy(F.col(BATCH).desc())
    return sent.withColumn("_n", F.row_number().over(order)).where("_n = 1").select(*schemas.VIDEOS.columns)
