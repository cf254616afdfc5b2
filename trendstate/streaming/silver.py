"""Current-state merge driven by a change stream over a bronze table.

The bronze table is read as a file stream with its own checkpoint; its first
run sees every row already there. With ``availableNow`` all pending rows form
one micro-batch, which ``foreachBatch`` flattens, deduplicates and upserts
into a new state snapshot. The snapshot is committed before the stream offset,
and a failing batch logs ``FAILED`` and re-raises so its offset holds and the
next run replays it. When nothing is pending no batch runs, and the job logs a
skip itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from trendstate import schemas
from trendstate.functions import time as Tm
from trendstate.operators import flatten, latest, upsert
from trendstate.plans.process_log import ProcessLog
from trendstate.plans.state import StateStore
from trendstate.sources.tables import read_stream

SKIP_MESSAGE = "SUCCESS: No new data in stream. Skipped."
SKIP_LOG = "No new data in stream"


@dataclass
class MergeRun:
    message: str
    state: DataFrame
    batches: list[int] = field(default_factory=list)
    inserted: int = 0
    updated: int = 0
    log_ids: list[int] = field(default_factory=list)


def wait_until_caught_up(query, poll_seconds: float = 0.5) -> None:
    """Returns once a batch has run and the query is idle until its next trigger.

    One trigger takes every file present when it starts, so at that point the
    rows that were pending at start are merged. Unlike ``processAllAvailable``,
    this does not sit out the trigger interval to confirm nothing new arrived.
    """
    while True:
        if query.exception() is not None or not query.isActive:
            return
        status = query.status
        if query.lastProgress is not None and not status["isTriggerActive"] and status["message"] == "Waiting for next trigger":
            return
        time.sleep(poll_seconds)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    feed: schemas.Feed,
    store: StateStore,
    initial: DataFrame | None,
    number: int,
) -> tuple[int, int, str]:
    """Upserts one batch of bronze rows into a new snapshot; returns (inserted, updated, path)."""
    base = store.read(spark, initial, below=number)
    source = latest.latest_state(flatten.typed_items(batch, feed), feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = upsert.merge_counts(base, source, feed.key).first()
        path = store.write(upsert.merge(base, source, feed.key), number)
    finally:
        source.unpersist()
    return int(counts["rows_inserted"]), int(counts["rows_updated"]), path


def run_merge_stream(
    spark: SparkSession,
    bronze_path: str,
    feed: schemas.Feed,
    state_root: str,
    checkpoint: str,
    log_path: str,
    initial: DataFrame | None = None,
    trigger: dict | None = None,
    before_commit: Callable[[int], None] | None = None,
    bronze_schema=None,
    glob: bool = True,
    run_for: Callable | None = None,
    log: ProcessLog | None = None,
) -> MergeRun:
    """Consumes pending bronze rows into the current state and logs the call.

    ``trigger`` defaults to ``{"availableNow": True}``; ``{"processingTime":
    "5 minutes"}`` gives the scheduled variant, stopped by ``run_for(query)``.
    ``before_commit(batch_id)`` runs after a snapshot is written and before it
    is committed.
    """
    store = StateStore(state_root, feed.state_schema)
    log = log or ProcessLog(spark, log_path)
    run_id = uuid.uuid4().hex
    done = MergeRun(message="", state=None)
    errors: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        started = Tm.now_utc()
        log_id = log.start(feed.procedure, run_id, started)
        done.log_ids.append(log_id)
        origin = f"{checkpoint}#{batch_id}"
        try:
            number = store.number_for(spark, origin)
            inserted, updated, path = merge_batch(spark, batch, feed, store, initial, number)
            if before_commit is not None:
                before_commit(batch_id)
            store.commit(spark, number, path, origin)
        except Exception as e:
            message = str(e).strip() or type(e).__name__
            errors.append(message)
            log.finish(log_id, feed.procedure, run_id, started, "FAILED", error=message)
            raise
        log.finish(log_id, feed.procedure, run_id, started, "SUCCESS", inserted, updated)
        done.batches.append(batch_id)
        done.inserted += inserted
        done.updated += updated

    stream = read_stream(spark, bronze_path, bronze_schema or feed.bronze_schema, glob=glob)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    try:
        if run_for is not None:
            run_for(query)
        else:
            query.awaitTermination()
    except StreamingQueryException:
        pass  # reported below
    finally:
        died = query.exception()
        query.stop()
    if died is not None and not errors:
        errors.append(str(died))
        started = Tm.now_utc()
        log_id = log.start(feed.procedure, run_id, started)
        log.finish(log_id, feed.procedure, run_id, started, "FAILED", error=errors[-1])
        done.log_ids.append(log_id)
    if errors:
        done.message = f"FAILED: {errors[-1]}"
    elif not done.batches:
        started = Tm.now_utc()
        log_id = log.start(feed.procedure, run_id, started)
        log.finish(log_id, feed.procedure, run_id, started, "SUCCESS", error=SKIP_LOG)
        done.log_ids.append(log_id)
        done.message = SKIP_MESSAGE
    else:
        done.message = f"SUCCESS: Merged {done.inserted + done.updated} rows from stream."
    done.state = store.read(spark, initial)
    return done


def run_merges(jobs: Mapping[schemas.Feed, dict], spark: SparkSession, log_path: str, after: int = 0) -> dict[schemas.Feed, MergeRun]:
    """Runs one merge per feed side by side; ``jobs`` holds the other arguments of ``run_merge_stream`` for each.

    Neither waits for the other, and a failure of one is its message only. The
    log ids differ and are above ``after``.
    """

    def run(lane: int, feed: schemas.Feed) -> MergeRun:
        log = ProcessLog(spark, log_path, lane, len(jobs), after)
        return run_merge_stream(spark, feed=feed, log_path=log_path, log=log, **jobs[feed])

    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = {feed: pool.submit(run, lane, feed) for lane, feed in enumerate(jobs)}
        return {feed: job.result() for feed, job in started.items()}
