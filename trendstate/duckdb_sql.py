"""DuckDB statements that state what the reports and jobs return.

Each constant is one query over the input tables registered as views under
their own names (``trending_responses``, ``video_state``, ...). They work
straight from the JSON text with DuckDB's own JSON functions, so they are an
independent statement of the Spark results and the tests compare the two.
"""

from __future__ import annotations

# Responses of trending_responses with the run time their payload carries.
TRENDING_DOCS = """SELECT ingestion_id, region, raw_json::JSON AS doc,
       CAST(json_extract_string(raw_json::JSON, '$._pipeline_metadata.ingestion_timestamp') AS TIMESTAMP) AS ingestion_time
FROM trending_responses"""


def trending_items(docs: str = TRENDING_DOCS, name: str = "video_items") -> str:
    """CTEs ending in ``name``: one typed row per item of the responses in ``docs``.

    ``docs`` yields ``ingestion_id, region, doc, ingestion_time``.
    """
    cte = f"""
trending_docs AS ({docs}),
trending_raw AS (
  SELECT d.ingestion_id, d.region, p.pos::INTEGER AS item_pos,
         json_extract(d.doc, '$.items[' || p.pos || ']') AS item,
         json_extract_string(d.doc, '$.etag') AS search_etag,
         json_extract_string(d.doc, '$.kind') AS response_type,
         d.ingestion_time
  FROM trending_docs d,
       LATERAL (SELECT unnest(range(coalesce(json_array_length(d.doc, '$.items'), 0)::BIGINT)) AS pos) p
),
trending_th AS (
  SELECT *, json_extract(item, '$.snippet.thumbnails') AS th FROM trending_raw
),
video_items AS (
  SELECT ingestion_id, region, item_pos,
    json_extract_string(item, '$.id') AS song_id,
    json_extract_string(item, '$.etag') AS song_etag,
    json_extract_string(item, '$.kind') AS song_kind,
    nullif(json_extract(item, '$.snippet.tags')::VARCHAR, 'null') AS song_tags,
    json_extract_string(item, '$.snippet.title') AS title,
    json_extract_string(item, '$.snippet.channelId') AS channel_id,
    json_extract_string(item, '$.snippet.categoryId') AS category_id,
    (SELECT '{{' || string_agg(to_json(k)::VARCHAR || ':' || (
        CASE WHEN json_type(th, '$."' || k || '"') = 'OBJECT' THEN
          (SELECT '{{' || string_agg(to_json(k2)::VARCHAR || ':' ||
                   json_extract(th, '$."' || k || '"."' || k2 || '"')::VARCHAR, ',' ORDER BY k2) || '}}'
           FROM unnest(json_keys(th, '$."' || k || '"')) t2(k2))
        ELSE json_extract(th, '$."' || k || '"')::VARCHAR END), ',' ORDER BY k) || '}}'
     FROM unnest(json_keys(th)) t(k)) AS thumbnail_details,
    json_extract_string(item, '$.snippet.description') AS song_desc,
    CAST(regexp_replace(json_extract_string(item, '$.snippet.publishedAt'), '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS song_published_dt,
    json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
    json_extract_string(item, '$.snippet.defaultAudioLanguage') AS song_default_language,
    CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT) AS song_like_count,
    CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT) AS song_view_count,
    CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT) AS song_comment_count,
    CAST(json_extract_string(item, '$.statistics.favoriteCount') AS BIGINT) AS song_favourite_count,
    json_extract_string(item, '$.contentDetails.duration') AS song_duration,
    json_extract_string(item, '$.contentDetails.dimension') AS song_dimension,
    json_extract_string(item, '$.contentDetails.definition') AS song_definition,
    search_etag, response_type, ingestion_time
  FROM trending_th
)"""
    if name == "video_items":
        return cte
    for part in ("trending_docs", "trending_raw", "trending_th", "video_items"):
        cte = cte.replace(part, f"{name}_{part}")
    return cte.replace(f"{name}_video_items AS", f"{name} AS").replace(f"FROM {name}_video_items", f"FROM {name}")


_TRENDING_ITEMS = trending_items()

VIDEO_COLS = _VIDEO_COLS = (
    "ingestion_id, region, song_id, song_etag, song_kind, song_tags, title, channel_id, category_id, "
    "thumbnail_details, song_desc, song_published_dt, channel_title, song_default_language, song_like_count, "
    "song_view_count, song_comment_count, song_favourite_count, song_duration, song_dimension, song_definition, "
    "search_etag, response_type, ingestion_time"
)

LATEST_VIDEOS_CTE = _LATEST_VIDEOS = f"""
latest_videos AS (
  SELECT {_VIDEO_COLS} FROM video_items
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ingestion_time DESC NULLS FIRST, region, item_pos, ingestion_id, search_etag NULLS FIRST) = 1
)"""

_LATEST_BY_REGION = f"""
latest_by_region AS (
  SELECT {_VIDEO_COLS} FROM video_items
  QUALIFY row_number() OVER (PARTITION BY song_id, region ORDER BY ingestion_time DESC NULLS FIRST, item_pos, ingestion_id, search_etag NULLS FIRST) = 1
)"""

_SNAPSHOTS = """
snapshots AS (
  SELECT * FROM video_items WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id, region, ingestion_id ORDER BY item_pos, ingestion_time DESC NULLS FIRST) = 1
)"""

CATEGORY_DOCS = "SELECT ingestion_id, region, raw_json::JSON AS doc FROM category_responses"

_CATEGORY_ITEMS = """
category_docs AS (
  {docs}
),
category_items AS (
  SELECT d.ingestion_id, d.region, p.pos::INTEGER AS item_pos,
    CAST(json_extract_string(d.doc, '$.items[' || p.pos || '].id') AS BIGINT) AS category_id,
    json_extract_string(d.doc, '$.items[' || p.pos || '].etag') AS category_etag,
    json_extract_string(d.doc, '$.items[' || p.pos || '].kind') AS category_kind,
    json_extract_string(d.doc, '$.items[' || p.pos || '].snippet.title') AS category_title,
    json_extract_string(d.doc, '$.items[' || p.pos || '].snippet.channelId') AS category_channel_id,
    CAST(json_extract_string(d.doc, '$.items[' || p.pos || '].snippet.assignable') AS BOOLEAN) AS category_assignable,
    json_extract_string(d.doc, '$.etag') AS search_etag,
    json_extract_string(d.doc, '$.kind') AS response_type,
    CAST(json_extract_string(d.doc, '$._pipeline_metadata.ingestion_timestamp') AS TIMESTAMP) AS ingestion_time
  FROM category_docs d,
       LATERAL (SELECT unnest(range(coalesce(json_array_length(d.doc, '$.items'), 0)::BIGINT)) AS pos) p
)"""


def category_items(docs: str = CATEGORY_DOCS) -> str:
    """CTEs ending in ``category_items`` over the responses in ``docs`` (``ingestion_id, region, doc``)."""
    return _CATEGORY_ITEMS.replace("{docs}", docs)


_CATEGORY_ITEMS = category_items()

CATEGORY_COLS = _CATEGORY_COLS = (
    "ingestion_id, region, category_id, category_etag, category_kind, category_title, category_channel_id, "
    "category_assignable, search_etag, response_type, ingestion_time"
)

LATEST_CATEGORIES_CTE = _LATEST_CATEGORIES = f"""
latest_categories AS (
  SELECT {_CATEGORY_COLS} FROM category_items
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY ingestion_time DESC NULLS FIRST, region, item_pos, ingestion_id, search_etag NULLS FIRST) = 1
)"""

VIDEO_ITEMS = f"WITH {_TRENDING_ITEMS} SELECT * FROM video_items"

LATEST_VIDEOS = f"WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS} SELECT * FROM latest_videos"

LATEST_VIDEOS_BY_REGION = f"WITH {_TRENDING_ITEMS}, {_LATEST_BY_REGION} SELECT * FROM latest_by_region"

CATEGORY_ITEMS = f"WITH {_CATEGORY_ITEMS} SELECT * FROM category_items"

LATEST_CATEGORIES = f"WITH {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES} SELECT * FROM latest_categories"

MERGE_VIDEOS = f"""WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS}
SELECT {_VIDEO_COLS} FROM video_state t
WHERE t.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_videos s WHERE s.song_id = t.song_id)
UNION ALL SELECT * FROM latest_videos"""

MERGE_VIDEOS_IF_NEWER = f"""WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS},
tgt AS (
  SELECT song_id, max(ingestion_time) AS t_max, count(*) FILTER (WHERE ingestion_time IS NULL) AS t_nulls
  FROM video_state WHERE song_id IS NOT NULL GROUP BY song_id
),
wins AS (
  SELECT s.* FROM latest_videos s LEFT JOIN tgt ON s.song_id = tgt.song_id
  WHERE tgt.song_id IS NULL
     OR (tgt.t_nulls = 0 AND s.ingestion_time IS NOT NULL AND s.ingestion_time > tgt.t_max)
)
SELECT {_VIDEO_COLS} FROM video_state t
WHERE t.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM wins s WHERE s.song_id = t.song_id)
UNION ALL SELECT * FROM wins"""

MERGE_CATEGORIES = f"""WITH {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES}
SELECT {_CATEGORY_COLS} FROM category_state t
WHERE t.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_categories s WHERE s.category_id = t.category_id)
UNION ALL SELECT * FROM latest_categories"""

MERGE_COUNTS = f"""WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS}, {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES}
SELECT 'videos' AS target,
  (SELECT count(*) FROM latest_videos s WHERE s.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM video_state t WHERE t.song_id = s.song_id))::BIGINT AS rows_inserted,
  (SELECT count(*) FROM latest_videos s WHERE EXISTS (SELECT 1 FROM video_state t WHERE t.song_id = s.song_id))::BIGINT AS rows_updated,
  (SELECT count(*) FROM video_state t WHERE t.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_videos s WHERE s.song_id = t.song_id))::BIGINT AS rows_untouched,
  (SELECT count(*) FROM latest_videos)::BIGINT AS rows_merged
UNION ALL
SELECT 'categories',
  (SELECT count(*) FROM latest_categories s WHERE s.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM category_state t WHERE t.category_id = s.category_id))::BIGINT,
  (SELECT count(*) FROM latest_categories s WHERE EXISTS (SELECT 1 FROM category_state t WHERE t.category_id = s.category_id))::BIGINT,
  (SELECT count(*) FROM category_state t WHERE t.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_categories s WHERE s.category_id = t.category_id))::BIGINT,
  (SELECT count(*) FROM latest_categories)::BIGINT"""

VIDEO_TRENDING_SPANS = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS}
SELECT song_id, region, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
       count(*)::BIGINT AS runs, (min(item_pos) + 1)::INTEGER AS best_position,
       count(DISTINCT CAST(ingestion_time AS DATE))::BIGINT AS trending_days
FROM snapshots GROUP BY song_id, region"""

DAILY_TOP_VIDEOS = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS},
per_day AS (
  SELECT region, CAST(ingestion_time AS DATE) AS day, song_id, max(song_view_count) AS max_views,
         first(title ORDER BY ingestion_time DESC NULLS LAST, item_pos) AS title
  FROM snapshots GROUP BY ALL HAVING max(song_view_count) IS NOT NULL
)
SELECT region, day, rank::INTEGER AS rank, song_id, title, max_views FROM (
  SELECT *, row_number() OVER (PARTITION BY region, day ORDER BY max_views DESC, song_id) AS rank FROM per_day
) WHERE rank <= 10"""

CHANNEL_LEADERBOARD = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS}
SELECT channel_id, first(channel_title ORDER BY ingestion_time DESC NULLS LAST, region, item_pos) AS channel_title,
       count(DISTINCT song_id)::BIGINT AS videos, count(DISTINCT region)::BIGINT AS regions,
       count(*)::BIGINT AS snapshots, max(song_view_count) AS max_views
FROM snapshots WHERE channel_id IS NOT NULL GROUP BY channel_id"""

CATEGORY_MIX = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS}, {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES},
named AS (
  SELECT s.region, s.song_id, coalesce(c.category_title, 'unknown') AS category_title
  FROM snapshots s LEFT JOIN latest_categories c ON TRY_CAST(s.category_id AS BIGINT) = c.category_id
)
SELECT region, category_title, count(*)::BIGINT AS snapshots, count(DISTINCT song_id)::BIGINT AS videos,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM named GROUP BY region, category_title"""

VIEW_GROWTH = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS},
per_time AS (
  SELECT song_id, ingestion_time, max(song_view_count) AS views FROM snapshots
  WHERE song_view_count IS NOT NULL GROUP BY song_id, ingestion_time
),
g AS (
  SELECT song_id, min(ingestion_time) AS first_time, max(ingestion_time) AS last_time,
         arg_min(views, ingestion_time) FILTER (WHERE ingestion_time IS NOT NULL) AS first_views,
         arg_max(views, ingestion_time) FILTER (WHERE ingestion_time IS NOT NULL) AS last_views
  FROM per_time GROUP BY song_id
)
SELECT song_id, first_time, last_time, first_views, last_views, last_views - first_views AS gain,
       CASE WHEN last_time <> first_time THEN (last_views - first_views) /
            ((epoch_us(last_time) - epoch_us(first_time)) / 3600000000.0) END AS views_per_hour
FROM g"""

CROSS_REGION_OVERLAP = f"""WITH {_TRENDING_ITEMS}, {_SNAPSHOTS},
daily AS (SELECT DISTINCT CAST(ingestion_time AS DATE) AS day, region, song_id FROM snapshots),
sizes AS (SELECT day, region, count(*) AS n FROM daily GROUP BY day, region),
shared AS (
  SELECT a.day, a.region AS region_a, b.region AS region_b, count(*) AS shared
  FROM daily a JOIN daily b ON a.day = b.day AND a.song_id = b.song_id AND a.region < b.region
  GROUP BY ALL
)
SELECT s.day, s.region_a, s.region_b, s.shared::BIGINT AS shared, s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN sizes x ON x.day = s.day AND x.region = s.region_a
              JOIN sizes y ON y.day = s.day AND y.region = s.region_b"""

TAG_COUNTS = f"""WITH {_TRENDING_ITEMS}, {_LATEST_BY_REGION},
tags AS (
  SELECT region, song_id, lower(regexp_replace(unnest(from_json(song_tags, '["VARCHAR"]')), '^\\s+|\\s+$', '', 'g')) AS tag
  FROM latest_by_region WHERE song_id IS NOT NULL
),
counts AS (SELECT region, tag, count(DISTINCT song_id)::BIGINT AS videos FROM tags WHERE tag <> '' GROUP BY region, tag)
SELECT region, rank::INTEGER AS rank, tag, videos FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY videos DESC, tag COLLATE "C") AS rank FROM counts
) WHERE rank <= 20"""

LANGUAGE_MIX = f"""WITH {_TRENDING_ITEMS}, {_LATEST_BY_REGION},
l AS (
  SELECT region, CASE WHEN song_default_language IS NULL OR trim(song_default_language) = '' THEN 'none'
                      ELSE lower(trim(song_default_language)) END AS language
  FROM latest_by_region WHERE song_id IS NOT NULL
)
SELECT region, language, count(*)::BIGINT AS videos, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM l GROUP BY region, language"""

_COVERAGE_COLS = (
    "song_id", "song_etag", "song_kind", "song_tags", "title", "channel_id", "category_id", "thumbnail_details",
    "song_desc", "song_published_dt", "channel_title", "song_default_language", "song_like_count",
    "song_view_count", "song_comment_count", "song_favourite_count", "song_duration", "song_dimension",
    "song_definition", "search_etag", "response_type", "ingestion_time",
)

ITEM_FIELD_COVERAGE = f"""WITH {_TRENDING_ITEMS}
""" + "\nUNION ALL\n".join(
    f"SELECT region, '{c}' AS column_name, count(*)::BIGINT AS items, count({c})::BIGINT AS present, "
    f"count({c}) / count(*) AS coverage FROM video_items GROUP BY region"
    for c in _COVERAGE_COLS
)

CATEGORY_RENAMES = f"""WITH {_CATEGORY_ITEMS}
SELECT region, category_id, category_title, category_assignable, min(ingestion_time) AS first_seen,
       max(ingestion_time) AS last_seen, count(DISTINCT ingestion_id)::BIGINT AS responses
FROM category_items GROUP BY ALL"""

BRONZE_REQUIRED_CHECK = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {t}"
    for t in ("trending_responses", "category_responses")
    for c in ("ingestion_id", "region", "ingestion_timestamp", "raw_json")
)

FEED_GAPS = """WITH t AS (SELECT ingestion_id, region, count(*) AS n, max(ingestion_timestamp) AS ts FROM trending_responses GROUP BY ALL),
c AS (SELECT ingestion_id, region, count(*) AS n, max(ingestion_timestamp) AS ts FROM category_responses GROUP BY ALL)
SELECT t.ingestion_id, t.region, 'trending' AS present_feed, t.n::BIGINT AS rows, t.ts AS ingestion_timestamp
FROM t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ingestion_id = t.ingestion_id AND c.region = t.region)
UNION ALL
SELECT c.ingestion_id, c.region, 'categories', c.n::BIGINT, c.ts
FROM c WHERE NOT EXISTS (SELECT 1 FROM t WHERE c.ingestion_id = t.ingestion_id AND c.region = t.region)"""

DUPLICATE_RESPONSES = """WITH full_rows AS (
  SELECT ingestion_id, region, raw_json, count(*) AS c FROM trending_responses
  GROUP BY ingestion_id, region, ingestion_timestamp, raw_json, video_count, source, created_at
),
g AS (SELECT ingestion_id, region, raw_json, sum(c) AS copies, count(*) AS distinct_rows FROM full_rows GROUP BY ALL),
ts AS (SELECT ingestion_id, region, raw_json, min(created_at) AS first_created_at, max(created_at) AS last_created_at
       FROM trending_responses GROUP BY ALL)
SELECT g.ingestion_id, g.region, g.copies::BIGINT AS copies, (g.copies - g.distinct_rows)::BIGINT AS exact_copies,
       ts.first_created_at, ts.last_created_at
FROM g JOIN ts ON g.ingestion_id = ts.ingestion_id AND g.region = ts.region AND g.raw_json = ts.raw_json
WHERE g.copies > 1"""

LATE_COMMIT_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ingestion_id, region, created_at,
  CASE WHEN created_at IS NULL THEN 'no_commit_time' ELSE 'before_run' END AS reason,
  (epoch_us(ingestion_timestamp) - epoch_us(created_at)) / 3600000000.0 AS lag_hours
FROM {t} WHERE created_at IS NULL OR created_at < ingestion_timestamp"""
    for t in ("trending_responses", "category_responses")
)

AUDIT_RECONCILIATION = """WITH ids AS (
  SELECT ingestion_id FROM ingestion_audit UNION SELECT ingestion_id FROM trending_responses
  UNION SELECT ingestion_id FROM category_responses
),
a AS (
  SELECT ingestion_id, count(*) AS audit_rows,
         TRY_CAST(json_extract(arg_max_null(error_details, id), '$.trending_loaded') AS BIGINT) AS audited_trending,
         TRY_CAST(json_extract(arg_max_null(error_details, id), '$.categories_loaded') AS BIGINT) AS audited_categories
  FROM ingestion_audit GROUP BY ingestion_id
),
t AS (SELECT ingestion_id, count(*) AS n, count(DISTINCT region) AS r FROM trending_responses GROUP BY ALL),
c AS (SELECT ingestion_id, count(*) AS n, count(DISTINCT region) AS r FROM category_responses GROUP BY ALL)
SELECT ids.ingestion_id, coalesce(a.audit_rows, 0)::BIGINT AS audit_rows, a.audited_trending, a.audited_categories,
       coalesce(t.n, 0)::BIGINT AS trending_rows, coalesce(c.n, 0)::BIGINT AS category_rows,
       coalesce(t.r, 0)::BIGINT AS distinct_trending_regions,
       coalesce(a.audit_rows, 0) >= 1 AND coalesce(a.audited_trending = coalesce(t.r, 0), false)
         AND coalesce(a.audited_categories = coalesce(c.r, 0), false) AS matches
FROM ids LEFT JOIN a USING (ingestion_id) LEFT JOIN t USING (ingestion_id) LEFT JOIN c USING (ingestion_id)"""

INGEST_HEALTH_DAILY = """WITH last AS (
  SELECT * FROM ingestion_audit QUALIFY row_number() OVER (PARTITION BY ingestion_id ORDER BY id DESC) = 1
)
SELECT CAST(started_at AS DATE) AS day, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'PARTIAL_SUCCESS')::BIGINT AS partial_runs,
       count(*) FILTER (WHERE completed_at IS NULL)::BIGINT AS unfinished_runs,
       sum(coalesce(total_regions, 0))::BIGINT AS regions_requested,
       sum(coalesce(failed_count, 0))::BIGINT AS regions_failed,
       CASE WHEN sum(coalesce(total_regions, 0)) <> 0
            THEN 1 - sum(coalesce(failed_count, 0)) / sum(coalesce(total_regions, 0)) END AS success_rate
FROM last GROUP BY ALL"""

LANDED_PAYLOAD_CHECK = """SELECT run_ts, feed, region, CASE WHEN raw_json IS NULL THEN 'missing_body' ELSE 'invalid_json' END AS reason
FROM landed_fetches
WHERE status = 'success' AND (raw_json IS NULL OR NOT json_valid(raw_json) OR json_type(raw_json::JSON) <> 'OBJECT')"""

FAILED_FETCHES = """SELECT run_ts, feed, region, regexp_replace(error, 'key=[^&\\s]*', 'key=***', 'g') AS error
FROM landed_fetches WHERE status = 'failed'"""

_LANDED_OK = """landed_ok AS (
  SELECT *, coalesce(status = 'success' AND raw_json IS NOT NULL AND json_valid(raw_json)
                     AND json_type(raw_json::JSON) = 'OBJECT', false) AS ok
  FROM landed_fetches
)"""

FETCH_COUNTS = f"""WITH {_LANDED_OK}
SELECT run_ts, feed, count(DISTINCT region)::BIGINT AS regions_processed,
       count(DISTINCT region) FILTER (WHERE ok)::BIGINT AS regions_successful,
       (count(DISTINCT region) - count(DISTINCT region) FILTER (WHERE ok))::BIGINT AS regions_failed,
       count(*) FILTER (WHERE ok)::BIGINT AS records_loaded
FROM landed_ok GROUP BY run_ts, feed"""

AUDIT_ID_ASSIGNMENT = """SELECT strftime(run_ts, '%Y%m%d_%H%M%S') AS ingestion_id,
       ((SELECT coalesce(max(id), 0) FROM ingestion_audit) + row_number() OVER (ORDER BY run_ts))::BIGINT AS id
FROM (SELECT DISTINCT run_ts FROM landed_fetches)"""

INGEST_RUN = f"""WITH {_LANDED_OK},
g AS (
  SELECT run_ts,
    count(DISTINCT region) FILTER (WHERE feed = 'trending') AS total_regions,
    count(DISTINCT region) FILTER (WHERE feed = 'trending' AND ok) AS success_count,
    count(*) FILTER (WHERE feed = 'trending' AND ok) AS trending_loaded,
    count(*) FILTER (WHERE feed = 'categories' AND ok) AS categories_loaded
  FROM landed_ok GROUP BY run_ts
)
SELECT strftime(run_ts, '%Y%m%d_%H%M%S') AS ingestion_id, run_ts AS started_at,
       total_regions::INTEGER AS total_regions, success_count::INTEGER AS success_count,
       (total_regions - success_count)::INTEGER AS failed_count,
       CASE WHEN total_regions - success_count > 0 THEN 'PARTIAL_SUCCESS' ELSE 'SUCCESS' END AS status,
       trending_loaded::BIGINT AS trending_loaded, categories_loaded::BIGINT AS categories_loaded
FROM g"""

_TABLES = """tables AS (SELECT * FROM (VALUES ('trending_responses'), ('category_responses')) v(table_name))"""

_MARKS = f"""{_TABLES},
marks AS (
  SELECT tables.table_name, (SELECT max(current_sync_time) FROM sync_ledger l
                             WHERE l.table_name = tables.table_name AND l.status = 'SUCCESS') AS last_sync_time
  FROM tables
)"""

LAST_WATERMARKS = f"WITH {_MARKS} SELECT table_name, last_sync_time FROM marks"

SYNC_PLAN = f"""WITH {_MARKS}
SELECT table_name, last_sync_time, TIMESTAMP '2024-05-31 00:00:00' AS current_sync_time,
       CASE WHEN last_sync_time IS NULL THEN 'full' ELSE 'incremental' END AS mode FROM marks"""

FULL_EXTRACT = "SELECT * FROM trending_responses"

_TRENDING_MARK = """(SELECT max(current_sync_time) FROM sync_ledger
  WHERE table_name = 'trending_responses' AND status = 'SUCCESS')"""

INCREMENTAL_EXTRACT = f"""SELECT * FROM trending_responses
WHERE {_TRENDING_MARK} IS NULL OR created_at > {_TRENDING_MARK}"""

REPLICA_ROWS = f"""SELECT ingestion_id, region, strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S') AS ingestion_timestamp,
       raw_json, CAST(video_count AS VARCHAR) AS video_count, source,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM trending_responses WHERE {_TRENDING_MARK} IS NULL OR created_at > {_TRENDING_MARK}"""

_SYNC_COUNTS = f"""{_MARKS},
counts AS (
  SELECT 'trending_responses' AS table_name, count(*) AS n FROM trending_responses, marks
  WHERE marks.table_name = 'trending_responses' AND (marks.last_sync_time IS NULL OR created_at > marks.last_sync_time)
  UNION ALL
  SELECT 'category_responses', count(*) FROM category_responses, marks
  WHERE marks.table_name = 'category_responses' AND (marks.last_sync_time IS NULL OR created_at > marks.last_sync_time)
)"""

SYNC_RUN = f"""WITH {_SYNC_COUNTS}
SELECT m.table_name, m.last_sync_time, TIMESTAMP '2024-05-31 00:00:00' AS current_sync_time,
       c.n::BIGINT AS records_synced, 'SUCCESS' AS status
FROM marks m JOIN counts c USING (table_name)"""

SYNC_OUTCOMES = f"""WITH {_SYNC_COUNTS}
SELECT table_name, c.n::BIGINT AS records_synced, 'SUCCESS' AS status, false AS failed FROM counts c
UNION ALL SELECT 'channel_snapshots', 0::BIGINT, 'FAILED', true"""

SYNC_SUMMARY = f"""WITH o AS ({SYNC_OUTCOMES})
SELECT count(*)::BIGINT AS total_tables, count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successful_tables,
       count(*) FILTER (WHERE status <> 'SUCCESS')::BIGINT AS failed_tables,
       coalesce(sum(records_synced), 0)::BIGINT AS total_records FROM o"""

RECENT_SYNCS = """SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, table_name, id)::INTEGER AS rank,
       table_name, last_sync_time, current_sync_time, records_synced, status
FROM sync_ledger ORDER BY updated_at DESC NULLS LAST, table_name, id LIMIT 10"""

WATERMARK_LAG = f"""WITH {_MARKS},
stats AS (
  SELECT 'trending_responses' AS table_name, max(created_at) AS newest_created_at,
         count(*) FILTER (WHERE created_at IS NOT NULL AND ((SELECT last_sync_time FROM marks WHERE table_name = 'trending_responses') IS NULL
                          OR created_at > (SELECT last_sync_time FROM marks WHERE table_name = 'trending_responses'))) AS rows_behind,
         count(*) FILTER (WHERE created_at IS NULL) AS undated_rows
  FROM trending_responses
  UNION ALL
  SELECT 'category_responses', max(created_at),
         count(*) FILTER (WHERE created_at IS NOT NULL AND ((SELECT last_sync_time FROM marks WHERE table_name = 'category_responses') IS NULL
                          OR created_at > (SELECT last_sync_time FROM marks WHERE table_name = 'category_responses'))),
         count(*) FILTER (WHERE created_at IS NULL)
  FROM category_responses
)
SELECT s.table_name, m.last_sync_time, s.newest_created_at, s.rows_behind::BIGINT AS rows_behind,
       s.undated_rows::BIGINT AS undated_rows,
       (epoch_us(s.newest_created_at) - epoch_us(m.last_sync_time)) / 3600000000.0 AS lag_hours
FROM stats s JOIN marks m USING (table_name)"""

FAILED_SYNC_STREAKS = """WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY current_sync_time, id) AS seq FROM sync_ledger
),
last_ok AS (SELECT table_name, max(seq) FILTER (WHERE status = 'SUCCESS') AS ok_seq, max(seq) AS last_seq, count(*) AS attempts
            FROM o GROUP BY table_name)
SELECT l.table_name, l.attempts::BIGINT AS attempts,
       (SELECT count(*) FROM o WHERE o.table_name = l.table_name 
              AND (l.ok_seq IS NULL OR (o.status = 'FAILED' AND o.seq > l.ok_seq)))::BIGINT AS failed_streak,
       (SELECT CASE WHEN o.status = 'FAILED' THEN o.error_message END FROM o
              WHERE o.table_name = l.table_name AND o.seq = l.last_seq) AS last_error,
       l.ok_seq IS NULL AS never_succeeded
FROM last_ok l"""

_CONSUMED = """(SELECT max(completed_at) FROM process_log WHERE procedure_name = 'merge_trending_videos' AND status = 'SUCCESS')"""

PENDING_TRENDING = f"""SELECT * FROM trending_responses
WHERE {_CONSUMED} IS NULL OR created_at IS NULL OR created_at > {_CONSUMED}"""

HAS_PENDING = f"""SELECT count(*) > 0 AS has_data, count(*)::BIGINT AS pending_rows FROM ({PENDING_TRENDING})"""

PREVIEW_PENDING = f"""SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, ingestion_id, region, raw_json)::INTEGER AS rank, *
FROM ({PENDING_TRENDING}) ORDER BY created_at NULLS FIRST, ingestion_id, region, raw_json LIMIT 10"""

PROCESS_LOG_STATUS = """SELECT procedure_name,
  arg_max_null(status, (coalesce(started_at, TIMESTAMP '0001-01-01'), log_id)) AS last_status,
  arg_max_null(started_at, (coalesce(started_at, TIMESTAMP '0001-01-01'), log_id)) AS last_started_at,
  arg_max_null(completed_at, (coalesce(started_at, TIMESTAMP '0001-01-01'), log_id)) AS last_completed_at,
  arg_max_null(error_message, (coalesce(started_at, TIMESTAMP '0001-01-01'), log_id)) AS last_error,
  max(completed_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
  count(*)::BIGINT AS calls, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_calls
FROM process_log WHERE procedure_name IS NOT NULL GROUP BY procedure_name"""

SILVER_RUN_SUMMARY = """SELECT date_trunc('day', started_at) + CASE WHEN hour(started_at) < 12 THEN INTERVAL 0 HOUR ELSE INTERVAL 12 HOUR END AS run_start,
  list_sort(list_distinct(list(procedure_name))) AS procedures, count(*)::BIGINT AS calls,
  bool_and(coalesce(status = 'SUCCESS', false)) AS all_succeeded, max(completed_at) AS completed_at,
  sum(coalesce(rows_inserted, 0) + coalesce(rows_updated, 0))::BIGINT AS rows_merged
FROM process_log WHERE started_at IS NOT NULL GROUP BY 1"""

PROCESS_HISTORY = """SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, log_id DESC)::INTEGER AS rank,
  log_id, procedure_name, status, rows_inserted, rows_updated, error_message, started_at, completed_at
FROM process_log"""

STUCK_MERGES = """SELECT log_id, procedure_name, started_at,
  (epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(started_at)) / 3600000000.0 AS hours_running
FROM process_log WHERE status = 'RUNNING' AND completed_at IS NULL
  AND (epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(started_at)) >= 3600000000"""

REGION_FETCH_RELIABILITY = f"""WITH {_LANDED_OK}
SELECT region, feed, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE NOT ok)::BIGINT AS failures,
       count(*) FILTER (WHERE status = 'success' AND NOT ok)::BIGINT AS bad_bodies,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_share
FROM landed_ok GROUP BY region, feed"""

VIDEO_STATE_ENRICHED = f"""WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS}, {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES},
videos AS (
  SELECT {_VIDEO_COLS} FROM video_state t
  WHERE t.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_videos s WHERE s.song_id = t.song_id)
  UNION ALL SELECT * FROM latest_videos
),
cats AS (
  SELECT {_CATEGORY_COLS} FROM category_state t
  WHERE t.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest_categories s WHERE s.category_id = t.category_id)
  UNION ALL SELECT * FROM latest_categories
)
SELECT v.*, c.category_title, c.category_assignable
FROM videos v LEFT JOIN cats c ON TRY_CAST(v.category_id AS BIGINT) = c.category_id"""

INGEST_RERUN = f"""WITH {_LANDED_OK},
ok AS (SELECT DISTINCT run_ts, feed, region FROM landed_ok WHERE ok),
per AS (SELECT feed, strftime(run_ts, '%Y%m%d_%H%M%S') AS ingestion_id, region, 2 * count(*) AS bronze_rows
        FROM landed_ok WHERE ok GROUP BY ALL)
SELECT feed, ingestion_id, region, bronze_rows::BIGINT AS bronze_rows, 2::BIGINT AS audit_rows FROM per"""

REPLICA_STREAM = """SELECT ingestion_id, region, strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S') AS ingestion_timestamp,
       raw_json, CAST(video_count AS VARCHAR) AS video_count, source,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM trending_responses"""

SEQUENTIAL_BATCH_MERGE = f"""WITH {_TRENDING_ITEMS},
runs AS (SELECT ingestion_id, min(ingestion_timestamp) AS run_ts FROM trending_responses GROUP BY ingestion_id),
ranked AS (
  SELECT v.*, r.run_ts FROM video_items v JOIN runs r USING (ingestion_id)
),
last_rows AS (
  SELECT {_VIDEO_COLS} FROM ranked
  QUALIFY row_number() OVER (
    PARTITION BY song_id, CASE WHEN song_id IS NULL THEN ingestion_id END
    ORDER BY run_ts DESC, ingestion_id DESC, ingestion_time DESC NULLS FIRST, region, item_pos, ingestion_id, search_etag NULLS FIRST) = 1
)
SELECT {_VIDEO_COLS} FROM video_state t
WHERE t.song_id IS NULL OR NOT EXISTS (SELECT 1 FROM last_rows s WHERE s.song_id = t.song_id)
UNION ALL SELECT * FROM last_rows"""

_CAST_ITEMS = """SELECT '{feed}' AS feed, d.ingestion_id, d.region, p.pos::INTEGER AS item_pos,
       json_extract(d.doc, '$.items[' || p.pos || ']') AS item
FROM (SELECT ingestion_id, region, raw_json::JSON AS doc FROM {table} WHERE json_valid(raw_json)) d,
     LATERAL (SELECT unnest(range(coalesce(json_array_length(d.doc, '$.items'), 0)::BIGINT)) AS pos) p"""


def _cast_check(field: str, ok: str) -> str:
    value = f"json_extract(item, '$.{field}')"
    return f"""SELECT feed, ingestion_id, region, item_pos, '{field}' AS field, {value}::VARCHAR AS raw_value
FROM items WHERE {value} IS NOT NULL AND json_type({value}) <> 'NULL' AND NOT ({ok})"""


def _is_integer(field: str) -> str:
    v = f"json_extract(item, '$.{field}')"
    return (
        f"(json_type({v}) IN ('BIGINT', 'UBIGINT') OR (json_type({v}) = 'VARCHAR' AND "
        f"regexp_full_match(json_extract_string(item, '$.{field}'), '-?[0-9]+') AND "
        f"TRY_CAST(json_extract_string(item, '$.{field}') AS BIGINT) IS NOT NULL))"
    )


CAST_FAILURES = "WITH items AS (" + _CAST_ITEMS.format(feed="trending", table="trending_responses") + " UNION ALL " + \
    _CAST_ITEMS.format(feed="categories", table="category_responses") + ")\n" + "\nUNION ALL\n".join(
    [_cast_check(f, _is_integer(f)) + " AND feed = 'trending'" for f in
     ("statistics.viewCount", "statistics.likeCount", "statistics.commentCount", "statistics.favoriteCount")]
    + [_cast_check("snippet.publishedAt",
                   "TRY_CAST(regexp_replace(json_extract_string(item, '$.snippet.publishedAt'), '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) IS NOT NULL")
       + " AND feed = 'trending'"]
    + [_cast_check("id", _is_integer("id")) + " AND feed = 'categories'",
       _cast_check("snippet.assignable", "TRY_CAST(json_extract_string(item, '$.snippet.assignable') AS BOOLEAN) IS NOT NULL")
       + " AND feed = 'categories'"]
)

INGEST_LATENCY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ingestion_id, count(*)::BIGINT AS regions, min(run) AS ingestion_timestamp,
       min(h) AS min_hours, max(h) AS max_hours, avg(h) AS avg_hours
FROM (SELECT ingestion_id, region, min(ingestion_timestamp) AS run,
             (epoch_us(min(created_at)) - epoch_us(min(ingestion_timestamp))) / 3600000000.0 AS h
      FROM {t} GROUP BY ingestion_id, region)
GROUP BY ingestion_id"""
    for t in ("trending_responses", "category_responses")
)

# Query name -> statement, for the queries whose result SQL can state exactly.
_SYNC_MARKS = "marks AS (SELECT table_name, max(current_sync_time) AS mark FROM sync_ledger WHERE status = 'SUCCESS' GROUP BY table_name)"


def _replica_repair(table: str, replica: str, count: str) -> str:
    """Distinct text rows whose copies in the replica are too few or too many."""
    seconds = "strftime({0}, '%Y-%m-%d %H:%M:%S') AS {0}".format
    mark = f"(SELECT max(mark) FROM marks WHERE table_name = '{table}')"
    return f"""
  SELECT '{table}' AS table_name, ingestion_id, region, created_at,
    CASE WHEN held < due THEN 'append' ELSE 'remove' END AS action,
    (CASE WHEN held < due THEN due - held ELSE held - present END)::BIGINT AS copies
  FROM (
    SELECT ingestion_id, region, created_at, sum(due) AS due, sum(present) AS present, sum(held) AS held FROM (
      SELECT ingestion_id, region, {seconds("ingestion_timestamp")}, raw_json, {count}::VARCHAR AS video_count, source,
        {seconds("created_at")}, (coalesce(b.created_at <= {mark}, b.created_at IS NULL AND {mark} IS NOT NULL))::INT AS due, 1 AS present, 0 AS held
      FROM {table} b
      UNION ALL
      SELECT ingestion_id, region, ingestion_timestamp, raw_json, {count}::VARCHAR, source, created_at, 0, 0, 1 FROM {replica}
    ) GROUP BY ingestion_id, region, ingestion_timestamp, raw_json, video_count, source, created_at
  ) WHERE held < due OR held > present"""


REPLICA_REPAIR = f"""WITH {_SYNC_MARKS}
{_replica_repair("trending_responses", "trending_replica", "video_count")}
UNION ALL {_replica_repair("category_responses", "category_replica", "NULL")}"""

GOLD_VIDEO_DAYS = f"""WITH {_TRENDING_ITEMS}, {_LATEST_VIDEOS}, {_CATEGORY_ITEMS}, {_LATEST_CATEGORIES},
facts AS (
  SELECT region, ingestion_time::DATE AS day, song_id, count(DISTINCT ingestion_time) AS runs,
    (min(item_pos) + 1)::INTEGER AS best_position, max(song_view_count) AS end_views
  FROM video_items WHERE song_id IS NOT NULL AND ingestion_time IS NOT NULL GROUP BY ALL
)
SELECT f.*, (end_views - lag(end_views) OVER (PARTITION BY f.region, f.song_id ORDER BY day))::BIGINT AS gained_views,
  coalesce(c.category_title, 'unknown') AS category_title
FROM facts f LEFT JOIN latest_videos v ON v.song_id = f.song_id
LEFT JOIN latest_categories c ON c.category_id = TRY_CAST(v.category_id AS BIGINT)"""

OPENED_SOURCE_SYNC = f"WITH {_SYNC_MARKS} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, ingestion_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
  rank() OVER (ORDER BY t.created_at NULLS LAST) AS commit_order
FROM {table} t, (SELECT max(mark) AS mark FROM marks WHERE table_name = '{table}') WHERE mark IS NULL OR t.created_at > mark"""
    for table in ("trending_responses", "category_responses", "ingestion_audit")
)

REGION_LEAD_TIMES = f"""WITH {_TRENDING_ITEMS},
starts AS (SELECT song_id, region, min(ingestion_time) AS start FROM video_items WHERE song_id IS NOT NULL AND ingestion_time IS NOT NULL GROUP BY ALL)
SELECT a.region, b.region, count(*), count(*) FILTER (a.start < b.start),
  median(date_diff('microsecond', a.start, b.start) / 3600000000.0) FILTER (a.start < b.start)
FROM starts a JOIN starts b ON a.song_id = b.song_id AND a.region <> b.region GROUP BY ALL"""

BY_QUERY = {
    "region_lead_times": REGION_LEAD_TIMES,
    "replica_repair": REPLICA_REPAIR,
    "gold_video_days": GOLD_VIDEO_DAYS,
    "opened_source_sync": OPENED_SOURCE_SYNC,
    "video_items": VIDEO_ITEMS,
    "category_items": CATEGORY_ITEMS,
    "latest_videos": LATEST_VIDEOS,
    "changed_videos_stream": LATEST_VIDEOS,
    "latest_videos_by_region": LATEST_VIDEOS_BY_REGION,
    "latest_categories": LATEST_CATEGORIES,
    "merge_videos": MERGE_VIDEOS,
    "merge_videos_if_newer": MERGE_VIDEOS_IF_NEWER,
    "merge_categories": MERGE_CATEGORIES,
    "merge_counts": MERGE_COUNTS,
    "video_trending_spans": VIDEO_TRENDING_SPANS,
    "daily_top_videos": DAILY_TOP_VIDEOS,
    "channel_leaderboard": CHANNEL_LEADERBOARD,
    "category_mix": CATEGORY_MIX,
    "view_growth": VIEW_GROWTH,
    "cross_region_overlap": CROSS_REGION_OVERLAP,
    "tag_counts": TAG_COUNTS,
    "language_mix": LANGUAGE_MIX,
    "item_field_coverage": ITEM_FIELD_COVERAGE,
    "category_renames": CATEGORY_RENAMES,
    "bronze_required_check": BRONZE_REQUIRED_CHECK,
    "feed_gaps": FEED_GAPS,
    "duplicate_responses": DUPLICATE_RESPONSES,
    "late_commit_rows": LATE_COMMIT_ROWS,
    "audit_reconciliation": AUDIT_RECONCILIATION,
    "ingest_health_daily": INGEST_HEALTH_DAILY,
    "landed_payload_check": LANDED_PAYLOAD_CHECK,
    "failed_fetches": FAILED_FETCHES,
    "fetch_counts": FETCH_COUNTS,
    "audit_id_assignment": AUDIT_ID_ASSIGNMENT,
    "ingest_run": INGEST_RUN,
    "last_watermarks": LAST_WATERMARKS,
    "sync_plan": SYNC_PLAN,
    "full_extract": FULL_EXTRACT,
    "incremental_extract": INCREMENTAL_EXTRACT,
    "replica_rows": REPLICA_ROWS,
    "sync_run": SYNC_RUN,
    "sync_outcomes": SYNC_OUTCOMES,
    "sync_summary": SYNC_SUMMARY,
    "recent_syncs": RECENT_SYNCS,
    "watermark_lag": WATERMARK_LAG,
    "failed_sync_streaks": FAILED_SYNC_STREAKS,
    "pending_trending": PENDING_TRENDING,
    "has_pending": HAS_PENDING,
    "preview_pending": PREVIEW_PENDING,
    "process_log_status": PROCESS_LOG_STATUS,
    "silver_run_summary": SILVER_RUN_SUMMARY,
    "process_history": PROCESS_HISTORY,
    "stuck_merges": STUCK_MERGES,
    "sequential_batch_merge": SEQUENTIAL_BATCH_MERGE,
    "ingest_rerun": INGEST_RERUN,
    "replica_stream": REPLICA_STREAM,
    "cast_failures": CAST_FAILURES,
    "region_fetch_reliability": REGION_FETCH_RELIABILITY,
    "video_state_enriched": VIDEO_STATE_ENRICHED,
    "ingest_latency": INGEST_LATENCY,
    "silver_videos_run": MERGE_VIDEOS,
    "silver_categories_run": MERGE_CATEGORIES,
    "replica_to_silver_videos": MERGE_VIDEOS,
}
