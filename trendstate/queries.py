"""Reports and jobs as ``(spark, root) -> DataFrame`` functions.

``root`` is a warehouse folder holding the input tables as ``<name>.parquet``
(see ``sources.tables``). Jobs that write keep their outputs in a fresh folder
below ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import text as Tx
from trendstate.operators import changes, drift, flatten, ingest, latest, ledgers, quality, ranking, replay, sync, trends, upsert
from trendstate.plans import gold, parsed, refetch, repair
from trendstate.plans import ingest as ingest_job
from trendstate.plans import sync as sync_job
from trendstate.session import materialize, new_run_dir
from trendstate.sources import catalog
from trendstate.sources.tables import read_table, table_path
from trendstate.sources.warehouse import Warehouse
from trendstate.streaming import changed as changed_stream
from trendstate.streaming import landed as landed_stream
from trendstate.streaming import replica as replica_stream_job
from trendstate.streaming import silver as silver_stream

# Fixed report clock: ledger reports and sync runs measure against this time.
REPORT_NOW = dt.datetime(2024, 5, 31, 0, 0, 0)


def _trending(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.TRENDING_TABLE, schemas.BRONZE_TRENDING)


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.CATEGORY_TABLE, schemas.BRONZE_CATEGORIES)


def _video_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_state", schemas.VIDEO_STATE)


def _category_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_state", schemas.CATEGORY_STATE)


# Flatten, latest state and upserts -------------------------------------------------


def video_items(spark: SparkSession, root: str) -> DataFrame:
    """Every trending response flattened to one typed row per listed video."""
    return flatten.video_items(_trending(spark, root))


def category_items(spark: SparkSession, root: str) -> DataFrame:
    """Every category response flattened to one typed row per listed category."""
    return flatten.category_items(_categories(spark, root))


def latest_videos(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of each video id over all trending responses."""
    return latest.latest_state(flatten.video_items(_trending(spark, root)), schemas.VIDEOS)


def latest_videos_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of each video per region."""
    return latest.latest_state(flatten.video_items(_trending(spark, root)), schemas.VIDEOS, by_region=True)


def latest_categories(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of each integer category id over all category responses."""
    return latest.latest_state(flatten.category_items(_categories(spark, root)), schemas.CATEGORIES)


def merge_videos(spark: SparkSession, root: str) -> DataFrame:
    """The video state after upserting the latest state of every trending video."""
    return upsert.merge(_video_state(spark, root), materialize(latest_videos(spark, root)), "song_id")


def merge_videos_if_newer(spark: SparkSession, root: str) -> DataFrame:
    """As ``merge_videos``, overwriting a match only with a strictly newer row."""
    return upsert.merge_if_newer(_video_state(spark, root), materialize(latest_videos(spark, root)), "song_id")


def merge_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category state after upserting the latest state of every category."""
    return upsert.merge(_category_state(spark, root), materialize(latest_categories(spark, root)), "category_id")


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and untouched by the two upserts."""
    # The latest states hold one row per key, so the distinct keys give their counts.
    video_ids = materialize(video_items(spark, root).select("song_id").distinct())
    category_ids = materialize(category_items(spark, root).select("category_id").distinct())
    videos = upsert.merge_counts(_video_state(spark, root), video_ids, "song_id")
    cats = upsert.merge_counts(_category_state(spark, root), category_ids, "category_id")
    return videos.select(F.lit("videos").alias("target"), "*").unionByName(
        cats.select(F.lit("categories").alias("target"), "*")
    )


# Trend reports -----------------------------------------------------------------


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return trends.snapshots(video_items(spark, root))


def video_trending_spans(spark: SparkSession, root: str) -> DataFrame:
    """How long and how often each video trended in each region."""
    return trends.trending_spans(_snapshots(spark, root))


def daily_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Top ten videos per region and day by their highest view count that day."""
    return trends.daily_top(_snapshots(spark, root))


def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Channels by distinct trending videos, with their reach across regions."""
    return trends.channel_leaderboard(_snapshots(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of trending snapshots per category title in each region."""
    return trends.category_mix(_snapshots(spark, root), latest_categories(spark, root))


def view_growth(spark: SparkSession, root: str) -> DataFrame:
    """View growth of each video between its first and last snapshot."""
    return trends.view_growth(_snapshots(spark, root))


def cross_region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how similar the trending sets of two regions are."""
    return trends.cross_region_overlap(_snapshots(spark, root))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Most used tags per region, case-insensitive."""
    return trends.tag_counts(latest_videos_by_region(spark, root))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Normalised default audio languages of trending videos per region."""
    return trends.language_mix(latest_videos_by_region(spark, root))


def approx_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trending videos per region and day."""
    return trends.approx_distinct_videos(video_items(spark, root))


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile snapshot view counts per region."""
    return trends.approx_view_quantiles(_snapshots(spark, root))


def item_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of trending items carrying each typed field, per region."""
    return trends.item_field_coverage(video_items(spark, root))


def category_renames(spark: SparkSession, root: str) -> DataFrame:
    """History of category titles and assignability per region."""
    return trends.category_renames(category_items(spark, root))


# Data quality ------------------------------------------------------------------


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Payload values that would make either strict projection fail."""
    return quality.cast_failures(_trending(spark, root), _categories(spark, root))


def bronze_required_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required bronze columns."""
    return quality.required_nulls(
        {schemas.TRENDING_TABLE: _trending(spark, root), schemas.CATEGORY_TABLE: _categories(spark, root)}
    )


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs and regions where only one of the two feeds landed in bronze."""
    return quality.feed_gaps(_trending(spark, root), _categories(spark, root))


def duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Trending responses stored more than once."""
    return quality.duplicate_responses(_trending(spark, root))


def late_commit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows an incremental copy by commit time can miss or misplace."""
    return quality.late_commit_rows(
        {schemas.TRENDING_TABLE: _trending(spark, root), schemas.CATEGORY_TABLE: _categories(spark, root)}
    )


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingestion_audit", schemas.INGESTION_AUDIT)


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Audited ingest runs against the bronze rows stored for them."""
    return quality.audit_reconciliation(_audit(spark, root), _trending(spark, root), _categories(spark, root))


def ingest_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of the ingest runs from the audit ledger."""
    return ledgers.ingest_health_daily(_audit(spark, root))


# Landed fetches and ingest -------------------------------------------------------


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_fetches", schemas.LANDED)


def landed_payload_check(spark: SparkSession, root: str) -> DataFrame:
    """Successful landed outcomes whose body is not a JSON object."""
    return ingest.payload_problems(_landed(spark, root)).select("run_ts", "feed", "region", "reason")


def failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Failed landed outcomes with API keys masked."""
    return ingest.failed_fetches(_landed(spark, root))


def stamped_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Successful landed bodies with this batch's metadata stamped in."""
    st = ingest.stamp(ingest.classify(_landed(spark, root)))
    return st.select("feed", "region", "ingestion_id", "video_count", "raw_json")


def fetch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Regions processed and successful per run and feed."""
    return ingest.fetch_counts(ingest.classify(_landed(spark, root)))


def audit_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Audit ids for the landed runs, continuing after the ids already used."""
    return ingest.audit_ids(_landed(spark, root), _audit(spark, root))


def _ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> ingest_job.IngestResult:
    warehouse = warehouse or Warehouse(new_run_dir(spark, "ingest"))
    return ingest_job.run_ingest(spark, _landed(spark, root), warehouse, audit_history=_audit(spark, root))


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed outcomes into both bronze tables and audit each run."""
    return ingest_job.audit_report(_ingest(spark, root).audit)


def trending_bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trending bronze rows appended by one ingest of the landed outcomes."""
    rows = _ingest(spark, root).trending_rows
    return rows.select(*[c for c in schemas.BRONZE_TRENDING.fieldNames() if c != "created_at"])


def category_bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Category bronze rows appended by one ingest of the landed outcomes."""
    rows = _ingest(spark, root).category_rows
    return rows.select(*[c for c in schemas.BRONZE_CATEGORIES.fieldNames() if c != "created_at"])


def ingest_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The ingest retried on the same landed batch: every load appears twice."""
    warehouse = Warehouse(new_run_dir(spark, "ingest-rerun"))
    first = _ingest(spark, root, warehouse)
    second = _ingest(spark, root, warehouse)
    loads = [first.load_id, second.load_id]
    rows = (
        spark.read.parquet(warehouse.trending).where(F.col("load_id").isin(loads)).select(F.lit("trending").alias("feed"), "ingestion_id", "region")
        .unionByName(
            spark.read.parquet(warehouse.categories).where(F.col("load_id").isin(loads)).select(F.lit("categories").alias("feed"), "ingestion_id", "region")
        )
    )
    per = rows.groupBy("feed", "ingestion_id", "region").agg(F.count(F.lit(1)).alias("bronze_rows"))
    audit = spark.read.parquet(warehouse.path(ingest_job.AUDIT)).where(F.col("load_id").isin(loads))
    audits = audit.groupBy("ingestion_id").agg(F.count(F.lit(1)).alias("audit_rows"))
    return per.join(audits, "ingestion_id", "left").select(
        "feed", "ingestion_id", "region", "bronze_rows", F.coalesce("audit_rows", F.lit(0)).alias("audit_rows")
    )


def landed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed outcomes ingested as a file stream into both bronze tables."""
    warehouse = Warehouse(new_run_dir(spark, "landed-stream"))
    landed_stream.run_landed_stream(spark, table_path(root, "landed_fetches"), warehouse)
    out = landed_stream.bronze_by_feed(spark, warehouse)
    return out.select("feed", "ingestion_id", "region", "ingestion_timestamp", "video_count", "source", "raw_json")


# Sync ledger and replication -------------------------------------------------------


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sync_ledger", schemas.SYNC_LEDGER)


def _tables(spark: SparkSession, csv: str = sync_job.DEFAULT_TABLES) -> DataFrame:
    return ledgers.table_list(spark, Tx.name_list(csv))


def last_watermarks(spark: SparkSession, root: str, tables: str = sync_job.DEFAULT_TABLES) -> DataFrame:
    """Last successful high-water mark of each table to replicate."""
    return ledgers.last_watermarks(_ledger(spark, root), _tables(spark, tables)).select("table_name", "last_sync_time")


def sync_plan(
    spark: SparkSession, root: str, tables: str = sync_job.DEFAULT_TABLES, now: dt.datetime = REPORT_NOW
) -> DataFrame:
    """Each table to replicate with its last mark, the new mark and the copy mode."""
    plan = ledgers.sync_plan(_ledger(spark, root), _tables(spark, tables), now)
    return plan.select("table_name", "last_sync_time", "current_sync_time", "mode")


def full_extract(spark: SparkSession, root: str) -> DataFrame:
    """The whole trending bronze table, for a first copy."""
    return sync.extract(_trending(spark, root), None)


def _trending_mark(spark: SparkSession, root: str):
    return ledgers.marks_by_table(_ledger(spark, root), _tables(spark, schemas.TRENDING_TABLE)).get(schemas.TRENDING_TABLE)


def incremental_extract(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Trending bronze rows committed after the last successful mark (up to ``cutoff``)."""
    return sync.extract(_trending(spark, root), _trending_mark(spark, root), cutoff)


def replica_rows(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Rows one incremental copy writes to the all-string trending replica."""
    return sync.stringify(incremental_extract(spark, root, cutoff))


def _sync(spark: SparkSession, root: str, tables: str, now: dt.datetime, cutoff: dt.datetime | None) -> sync_job.SyncResult:
    warehouse = Warehouse(new_run_dir(spark, "sync"))
    sources = {t: table_path(root, t) for t in Tx.name_list(tables)}
    return sync_job.run_sync(spark, sources, warehouse, _ledger(spark, root), tables, now, cutoff)


def sync_run(
    spark: SparkSession,
    root: str,
    tables: str = sync_job.DEFAULT_TABLES,
    now: dt.datetime = REPORT_NOW,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Replicate the bronze tables by high-water mark and record the ledger."""
    return _sync(spark, root, tables, now, cutoff).outcomes.select(
        "table_name", "last_sync_time", "current_sync_time", "records_synced", "status"
    )


OUTCOME_TABLES = "trending_responses,category_responses,channel_snapshots"


def sync_outcomes(
    spark: SparkSession,
    root: str,
    tables: str = OUTCOME_TABLES,
    now: dt.datetime = REPORT_NOW,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Per-table results of one sync, including a table that does not exist."""
    out = _sync(spark, root, tables, now, cutoff).outcomes
    return out.select("table_name", "records_synced", "status", (F.col("status") == "FAILED").alias("failed"))


def sync_summary(
    spark: SparkSession,
    root: str,
    tables: str = OUTCOME_TABLES,
    now: dt.datetime = REPORT_NOW,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Totals over one sync."""
    return _sync(spark, root, tables, now, cutoff).summary


def recent_syncs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently updated ledger rows."""
    return ledgers.recent_syncs(_ledger(spark, root))


def watermark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far replication lags behind each bronze table."""
    bronze = {schemas.TRENDING_TABLE: _trending(spark, root), schemas.CATEGORY_TABLE: _categories(spark, root)}
    return ledgers.watermark_lag(_ledger(spark, root), bronze, _tables(spark))


def failed_sync_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current run of consecutive failed syncs per table."""
    return ledgers.failed_sync_streaks(_ledger(spark, root))


def replica_stream(spark: SparkSession, root: str) -> DataFrame:
    """The trending table replicated as a stream into its all-string replica."""
    run = new_run_dir(spark, "replica-stream")
    replica = f"{run}/replica_{schemas.TRENDING_TABLE}.parquet"
    replica_stream_job.run_replica_stream(
        spark, table_path(root, schemas.TRENDING_TABLE), schemas.BRONZE_TRENDING, replica, f"{run}/_checkpoints/replica"
    )
    return replica_stream_job.read_replica(spark, replica, schemas.BRONZE_TRENDING)


# Process log and current-state merges -----------------------------------------------


def _process_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "process_log", schemas.PROCESS_LOG)


_LOGGED = object()


def _pending(spark: SparkSession, root: str, consumed_until) -> DataFrame:
    if consumed_until is _LOGGED:
        consumed_until = ledgers.consumed_until(_process_log(spark, root))
    return ledgers.pending_rows(_trending(spark, root), consumed_until)


def pending_trending(spark: SparkSession, root: str, consumed_until=_LOGGED) -> DataFrame:
    """Trending bronze rows not yet consumed by the video merge.

    ``consumed_until`` defaults to the last successful completion of the video
    merge in the process log; ``None`` takes every row.
    """
    return _pending(spark, root, consumed_until)


def has_pending(spark: SparkSession, root: str, consumed_until=_LOGGED) -> DataFrame:
    """Whether the video merge has anything to consume."""
    return ledgers.has_pending(_pending(spark, root, consumed_until))


def preview_pending(spark: SparkSession, root: str, consumed_until=_LOGGED) -> DataFrame:
    """Ten pending trending rows, without consuming them."""
    return ledgers.preview_pending(_pending(spark, root, consumed_until))


def process_log_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest call and last success of each merge procedure."""
    return ledgers.process_log_status(_process_log(spark, root))


def silver_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each 12-hour current-state run."""
    return ledgers.silver_run_summary(_process_log(spark, root))


def process_history(spark: SparkSession, root: str) -> DataFrame:
    """The process log, newest call first."""
    return ledgers.process_history(_process_log(spark, root))


def stuck_merges(spark: SparkSession, root: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Merge calls left running with no completion, started at least an hour before ``now``."""
    return ledgers.stuck_merges(_process_log(spark, root), now)


def sequential_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """The video state after replaying bronze history one ingest run at a time."""
    return replay.sequential_merge(_video_state(spark, root), _trending(spark, root))


def _merge_stream(spark: SparkSession, root: str, feed: schemas.Feed, **kw) -> silver_stream.MergeRun:
    run = new_run_dir(spark, f"silver-{feed.name}")
    table = schemas.TRENDING_TABLE if feed is schemas.VIDEOS else schemas.CATEGORY_TABLE
    state = "video_state" if feed is schemas.VIDEOS else "category_state"
    return silver_stream.run_merge_stream(
        spark,
        table_path(root, table),
        feed,
        f"{run}/{state}",
        f"{run}/_checkpoints/{state}",
        f"{run}/process_log.parquet",
        initial=read_table(spark, root, state, feed.state_schema),
        **kw,
    )


def silver_videos_run(spark: SparkSession, root: str) -> DataFrame:
    """Consume all pending trending rows as a stream into the video state."""
    return _merge_stream(spark, root, schemas.VIDEOS).state


def silver_categories_run(spark: SparkSession, root: str) -> DataFrame:
    """Consume all pending category rows as a stream into the category state."""
    return _merge_stream(spark, root, schemas.CATEGORIES).state


def silver_videos_continuous(spark: SparkSession, root: str) -> DataFrame:
    """The video merge on a five-minute processing-time trigger, run until caught up."""
    run = _merge_stream(
        spark, root, schemas.VIDEOS, trigger={"processingTime": "5 minutes"}, run_for=silver_stream.wait_until_caught_up
    )
    return run.state


def replica_to_silver_videos(spark: SparkSession, root: str) -> DataFrame:
    """The video state built from the all-string replica, read as a stream."""
    run = new_run_dir(spark, "replica-silver")
    replica = f"{run}/replica_{schemas.TRENDING_TABLE}.parquet"
    replica_stream_job.run_replica_stream(
        spark, table_path(root, schemas.TRENDING_TABLE), schemas.BRONZE_TRENDING, replica, f"{run}/_checkpoints/replica"
    )
    merged = silver_stream.run_merge_stream(
        spark,
        replica,
        schemas.VIDEOS,
        f"{run}/video_state",
        f"{run}/_checkpoints/video_state",
        f"{run}/process_log.parquet",
        initial=_video_state(spark, root),
        bronze_schema=replica_stream_job.text_schema(schemas.BRONZE_TRENDING),
        glob=False,
    )
    return merged.state


# Additional reports ----------------------------------------------------------------


def video_state_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The merged video state with category titles from the merged category state."""
    return trends.enrich_with_categories(merge_videos(spark, root), merge_categories(spark, root))


def region_fetch_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts, failures and failure share per region and feed."""
    return ingest.region_fetch_reliability(ingest.classify(_landed(spark, root)))


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each run to the first bronze commit of its regions, per bronze table."""
    return quality.ingest_latency(
        {schemas.TRENDING_TABLE: _trending(spark, root), schemas.CATEGORY_TABLE: _categories(spark, root)}
    )


def silver_merges_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the video merge and the category merge side by side, log both, and report each merge's outcome."""
    run = new_run_dir(spark, "silver-merges")
    inputs = {
        schemas.VIDEOS: (schemas.TRENDING_TABLE, _video_state(spark, root)),
        schemas.CATEGORIES: (schemas.CATEGORY_TABLE, _category_state(spark, root)),
    }
    jobs = {
        feed: {
            "bronze_path": table_path(root, table),
            "state_root": f"{run}/{feed.name}_state",
            "checkpoint": f"{run}/_checkpoints/{feed.name}",
            "initial": state,
        }
        for feed, (table, state) in inputs.items()
    }
    after = ingest.max_id(read_table(spark, root, "process_log").select(F.col("log_id").alias("id")))
    merged = silver_stream.run_merges(jobs, spark, f"{run}/process_log.parquet", after)
    failed = {feed: m.message.startswith("FAILED") for feed, m in merged.items()}
    rows = [
        (feed.procedure, m.log_ids[-1], "FAILED" if failed[feed] else "SUCCESS", *((0, 0) if failed[feed] else (m.inserted, m.updated)), not any(failed.values()))
        for feed, m in merged.items()
    ]
    return spark.createDataFrame(
        rows, "procedure_name string, log_id bigint, status string, rows_inserted bigint, rows_updated bigint, run_succeeded boolean"
    )


def trending_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How each run changed a region's trending list: new, kept, returning and dropped videos."""
    items = flatten.video_items(_trending(spark, root), ("ingestion_timestamp",))
    return changes.trending_turnover(items.select("region", "ingestion_timestamp", "song_id"))


def region_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """In which regions trending videos appear first, and how long they take to reach others."""
    return changes.region_lead_times(flatten.video_items(_trending(spark, root)).select("song_id", "region", "ingestion_time"))


def category_title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each category's titles over time, all regions and runs merged into one timeline."""
    return changes.category_title_changes(category_items(spark, root))


def replica_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated and unknown rows of each stored replica, measured against bronze up to the last mark."""
    pairs = {schemas.TRENDING_TABLE: (_trending(spark, root), "trending_replica"), schemas.CATEGORY_TABLE: (_categories(spark, root), "category_replica")}
    marks = ledgers.marks_by_table(_ledger(spark, root), _tables(spark, sync_job.DEFAULT_TABLES))
    first, second = [
        changes.reconciliation(bronze, read_table(spark, root, replica), name, marks.get(name)) for name, (bronze, replica) in pairs.items()
    ]
    return first.unionByName(second)


def replica_repair(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to and removed from each stored replica to bring it in line with bronze."""
    marks = ledgers.marks_by_table(_ledger(spark, root), _tables(spark))
    out = Warehouse(new_run_dir(spark, "repair"))
    tables = {schemas.TRENDING_TABLE: (_trending(spark, root), "trending_replica"), schemas.CATEGORY_TABLE: (_categories(spark, root), "category_replica")}
    first, second = [
        repair.repair_replica(spark, bronze, table_path(root, replica), out.replica(name), marks.get(name)).report.select(F.lit(name).alias("table_name"), "*")
        for name, (bronze, replica) in tables.items()
    ]
    return first.unionByName(second)


def gold_video_days(spark: SparkSession, root: str) -> DataFrame:
    """Each video's standing per region and day, the views it gained, and its category."""
    return gold.build(spark, Warehouse(new_run_dir(spark, "gold")), _trending(spark, root), _categories(spark, root))


OPENED_TABLES = "trending_responses,category_responses,ingestion_audit"


def opened_source_sync(spark: SparkSession, root: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Replicates opened tables in commit order and tells each copied row's place in it."""
    opened = {name: read_table(spark, root, name) for name in Tx.name_list(OPENED_TABLES)}
    marks = ledgers.marks_by_table(_ledger(spark, root), _tables(spark, OPENED_TABLES))
    warehouse = Warehouse(new_run_dir(spark, "opened-sync"))
    sync_job.run_sync(spark, opened, warehouse, _ledger(spark, root), OPENED_TABLES, now, in_order=True)
    out = None
    for name, source in opened.items():
        rows = sync.extract(source, marks.get(name)).select("ingestion_id", "created_at")
        before = ranking.rows_before(rows, "created_at").withColumnRenamed("created_at", "at")
        placed = rows.join(before, F.col("created_at").eqNullSafe(F.col("at")))
        text = sync.as_text("created_at", rows.schema["created_at"].dataType).alias("created_at")
        one = placed.select(F.lit(name).alias("table_name"), "ingestion_id", text, (F.col("before") + 1).alias("commit_order"))
        out = one if out is None else out.unionByName(one)
    return out


def bronze_variant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both bronze tables stored with parsed payloads, read back as text."""
    store = Warehouse(new_run_dir(spark, "parsed")).path("bronze_parsed")
    parsed.append_parsed(spark, store, _trending(spark, root), _categories(spark, root))
    return parsed.as_text(spark, store)


def changed_videos_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sends each video's newest state while responses arrive, and returns the last row sent for each."""
    run = new_run_dir(spark, "changed-videos")
    sent = f"{run}/sent.parquet"
    changed_stream.run_changed_videos(spark, table_path(root, schemas.TRENDING_TABLE), f"{run}/_checkpoints", changed_stream.append_to(sent))
    return changed_stream.last_sent(spark.read.parquet(sent))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields per run that the typed projections do not read, or expect with another type."""
    videos = drift.payload_drift(_trending(spark, root), schemas.VIDEOS)
    return videos.unionByName(drift.payload_drift(_categories(spark, root), schemas.CATEGORIES))


def refetch_failed(spark: SparkSession, root: str) -> DataFrame:
    """Makes every failed landed fetch again, answered by the recorded pages, and adds what is recovered to bronze."""
    answers = refetch.from_recorded(read_table(spark, root, "service_pages"))
    warehouse = Warehouse(new_run_dir(spark, "refetch"))
    return refetch.refetch_failed(spark, read_table(spark, root, "landed_fetches", schemas.LANDED), answers, warehouse, "refetched")


def bronze_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads landed responses into catalog tables by column name, and reports how each column is filled."""
    folder = new_run_dir(spark, "catalog")
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    catalog.create_tables(spark, database)
    loads = {schemas.TRENDING_TABLE: trending_bronze_rows(spark, root), schemas.CATEGORY_TABLE: category_bronze_rows(spark, root)}
    for table, rows in loads.items():
        catalog.insert(rows.drop("created_at"), database, table)
    catalog.create_tables(spark, database)
    first, second = [catalog.column_report(spark, database, table) for table in loads]
    return first.unionByName(second)
