"""Table schemas and feed descriptions.

Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall time. Integer counters are
``BIGINT`` because view counts exceed 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Bronze: one row per API response, the payload kept whole as JSON text.
BRONZE_TRENDING = _schema(
    ("ingestion_id", S), ("region", S), ("ingestion_timestamp", TS), ("raw_json", S),
    ("video_count", I), ("source", S), ("created_at", TS),
)
BRONZE_CATEGORIES = _schema(
    ("ingestion_id", S), ("region", S), ("ingestion_timestamp", TS), ("raw_json", S),
    ("source", S), ("created_at", TS),
)
BRONZE_REQUIRED = ("ingestion_id", "region", "ingestion_timestamp", "raw_json")

# Raw fetch outcomes, one per run, feed and region.
LANDED = _schema(
    ("run_ts", TS), ("feed", S), ("region", S), ("status", S), ("raw_json", S), ("error", S),
)

INGESTION_AUDIT = _schema(
    ("id", L), ("ingestion_id", S), ("started_at", TS), ("completed_at", TS),
    ("total_regions", I), ("success_count", I), ("failed_count", I), ("status", S),
    ("error_details", S), ("created_at", TS),
)

SYNC_LEDGER = _schema(
    ("id", L), ("table_name", S), ("last_sync_time", TS), ("current_sync_time", TS),
    ("records_synced", L), ("status", S), ("error_message", S), ("created_at", TS),
    ("updated_at", TS),
)

PROCESS_LOG = _schema(
    ("log_id", L), ("procedure_name", S), ("status", S), ("rows_inserted", L),
    ("rows_updated", L), ("error_message", S), ("started_at", TS), ("completed_at", TS),
)

VIDEO_STATE = _schema(
    ("ingestion_id", S), ("region", S), ("song_id", S), ("song_etag", S), ("song_kind", S),
    ("song_tags", S), ("title", S), ("channel_id", S), ("category_id", S),
    ("thumbnail_details", S), ("song_desc", S), ("song_published_dt", TS),
    ("channel_title", S), ("song_default_language", S), ("song_like_count", L),
    ("song_view_count", L), ("song_comment_count", L), ("song_favourite_count", L),
    ("song_duration", S), ("song_dimension", S), ("song_definition", S), ("search_etag", S),
    ("response_type", S), ("ingestion_time", TS),
)

CATEGORY_STATE = _schema(
    ("ingestion_id", S), ("region", S), ("category_id", L), ("category_etag", S),
    ("category_kind", S), ("category_title", S), ("category_channel_id", S),
    ("category_assignable", B), ("search_etag", S), ("response_type", S),
    ("ingestion_time", TS),
)


@dataclass(frozen=True)
class Field:
    """One typed column read from an item of a response.

    ``kind`` is one of ``text`` (JSON string), ``json`` (compact JSON text with
    sorted keys), ``long``, ``timestamp`` or ``boolean``.
    """

    name: str
    path: str
    kind: str


@dataclass(frozen=True)
class Feed:
    """Description of one response feed and its current-state table."""

    name: str
    procedure: str
    bronze_schema: T.StructType
    state_schema: T.StructType
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return self.state_schema.fieldNames()


# Item fields of the trending feed, in current-state column order.
VIDEO_FIELDS = (
    Field("song_id", "$.id", "text"),
    Field("song_etag", "$.etag", "text"),
    Field("song_kind", "$.kind", "text"),
    Field("song_tags", "$.snippet.tags", "json"),
    Field("title", "$.snippet.title", "text"),
    Field("channel_id", "$.snippet.channelId", "text"),
    Field("category_id", "$.snippet.categoryId", "text"),
    Field("thumbnail_details", "$.snippet.thumbnails", "json"),
    Field("song_desc", "$.snippet.description", "text"),
    Field("song_published_dt", "$.snippet.publishedAt", "timestamp"),
    Field("channel_title", "$.snippet.channelTitle", "text"),
    Field("song_default_language", "$.snippet.defaultAudioLanguage", "text"),
    Field("song_like_count", "$.statistics.likeCount", "long"),
    Field("song_view_count", "$.statistics.viewCount", "long"),
    Field("song_comment_count", "$.statistics.commentCount", "long"),
    Field("song_favourite_count", "$.statistics.favoriteCount", "long"),
    Field("song_duration", "$.contentDetails.duration", "text"),
    Field("song_dimension", "$.contentDetails.dimension", "text"),
    Field("song_definition", "$.contentDetails.definition", "text"),
)

# Item fields of the category feed, in current-state column order.
CATEGORY_FIELDS = (
    Field("category_id", "$.id", "long"),
    Field("category_etag", "$.etag", "text"),
    Field("category_kind", "$.kind", "text"),
    Field("category_title", "$.snippet.title", "text"),
    Field("category_channel_id", "$.snippet.channelId", "text"),
    Field("category_assignable", "$.snippet.assignable", "boolean"),
)

VIDEOS = Feed(
    name="trending",
    procedure="merge_trending_videos",
    bronze_schema=BRONZE_TRENDING,
    state_schema=VIDEO_STATE,
    key="song_id",
    fields=VIDEO_FIELDS,
)

CATEGORIES = Feed(
    name="categories",
    procedure="merge_categories",
    bronze_schema=BRONZE_CATEGORIES,
    state_schema=CATEGORY_STATE,
    key="category_id",
    fields=CATEGORY_FIELDS,
)

FEEDS = {VIDEOS.name: VIDEOS, CATEGORIES.name: CATEGORIES}

# Value of the ``source`` column and of ``_pipeline_metadata.source``.
DEFAULT_SOURCE = "video_data_api_v3"

# Names of the bronze tables in a warehouse root.
TRENDING_TABLE = "trending_responses"
CATEGORY_TABLE = "category_responses"
BRONZE_TABLES = (TRENDING_TABLE, CATEGORY_TABLE)
