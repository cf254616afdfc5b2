"""Builders of small bronze, state and ledger tables for literal test cases.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from trendstate import schemas

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def video(vid, title="t", views="10", **extra):
    item = {
        "kind": "platform#video",
        "etag": f"e-{vid}",
        "snippet": {"title": title, "channelId": "ch1", "channelTitle": "Channel", "categoryId": "7",
                    "publishedAt": "2024-01-01T03:04:05Z", "tags": ["a", "b c"],
                    "thumbnails": {"default": {"url": "u", "width": 1, "height": 2}}},
        "statistics": {"viewCount": views, "likeCount": "1", "commentCount": "2", "favoriteCount": "0"},
        "contentDetails": {"duration": "PT1M", "dimension": "2d", "definition": "hd"},
    }
    if vid is not None:
        item["id"] = vid
    for k, v in extra.items():
        item[k] = v
    return item


def response(items, run_ts=T0, region="US", etag="env", kind="platform#videoListResponse", meta_ts="iso"):
    doc = {"kind": kind, "etag": etag, "items": items}
    stamp = run_ts.isoformat(timespec="microseconds") if meta_ts == "iso" else meta_ts
    doc["_pipeline_metadata"] = {"ingestion_id": run_ts.strftime("%Y%m%d_%H%M%S"), "region": region,
                                 "ingestion_timestamp": stamp, "source": schemas.DEFAULT_SOURCE}
    return doc


def trending(spark, docs, created_at=None):
    """docs: list of (region, run_ts, doc) -> trending bronze rows."""
    rows = []
    for region, run_ts, doc in docs:
        rows.append((run_ts.strftime("%Y%m%d_%H%M%S"), region, run_ts, json.dumps(doc), len(doc.get("items") or []),
                     schemas.DEFAULT_SOURCE, created_at or run_ts + dt.timedelta(minutes=1)))
    return spark.createDataFrame(rows, schemas.BRONZE_TRENDING)


def categories(spark, docs):
    rows = []
    for region, run_ts, doc in docs:
        rows.append((run_ts.strftime("%Y%m%d_%H%M%S"), region, run_ts, json.dumps(doc), schemas.DEFAULT_SOURCE,
                     run_ts + dt.timedelta(minutes=1)))
    return spark.createDataFrame(rows, schemas.BRONZE_CATEGORIES)


def category(cid, title="Cooking", assignable=True):
    return {"id": cid, "etag": f"c{cid}", "kind": "platform#videoCategory",
            "snippet": {"title": title, "channelId": "ch0", "assignable": assignable}}


def empty_state(spark, schema=schemas.VIDEO_STATE):
    return spark.createDataFrame([], schema)
