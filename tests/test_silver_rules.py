"""Flattening, latest-row and upsert rules on literal rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import T0, categories, category, empty_state, response, trending, video
from trendstate import schemas
from trendstate.operators import flatten, latest, quality, replay, upsert

T1 = T0 + dt.timedelta(hours=6)


def latest_videos(df):
    return latest.latest_state(flatten.video_items(df), schemas.VIDEOS)


def test_items_are_typed_and_json_text_is_compact_and_sorted(spark):
    doc = response([video("v1", title="  Quote \"é😀\"  ", views=3000000000)])
    row = flatten.video_items(trending(spark, [("US", T0, doc)])).first()
    assert row.song_id == "v1" and row.item_pos == 0
    assert row.title == '  Quote "é😀"  '
    assert row.song_tags == '["a","b c"]'
    assert row.thumbnail_details == '{"default":{"height":2,"url":"u","width":1}}'
    assert row.song_view_count == 3000000000
    assert row.song_published_dt == dt.datetime(2024, 1, 1, 3, 4, 5)
    assert row.ingestion_time == T0


def test_offset_is_dropped_without_shifting(spark):
    item = video("v1")
    item["snippet"]["publishedAt"] = "2024-01-01T03:04:05.123+05:30"
    row = flatten.video_items(trending(spark, [("US", T0, response([item]))])).first()
    assert row.song_published_dt == dt.datetime(2024, 1, 1, 3, 4, 5, 123000)


def test_missing_statistics_give_null_counters_and_empty_items_give_no_rows(spark):
    item = video("v1")
    del item["statistics"]
    df = trending(spark, [("US", T0, response([item])), ("GB", T0, response([])), ("CA", T0, {"kind": "k"})])
    rows = flatten.video_items(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.song_like_count, r.song_view_count, r.song_comment_count, r.song_favourite_count) == (None,) * 4


def test_text_counter_that_is_not_an_integer_fails(spark):
    df = trending(spark, [("US", T0, response([video("v1", views="x")]))])
    with pytest.raises(Exception, match="viewCount"):
        flatten.video_items(df).collect()


def test_fractional_number_counter_fails(spark):
    df = trending(spark, [("US", T0, response([video("v1", views=1.5)]))])
    with pytest.raises(Exception):
        flatten.video_items(df).collect()


def test_cast_failures_lists_the_bad_values_and_leaves_good_rows(spark):
    bad = video("v1", views="x")
    df = trending(spark, [("US", T0, response([video("v0"), bad]))])
    cats = categories(spark, [("US", T0, response([category("7"), category("x")]))])
    rows = quality.cast_failures(df, cats).collect()
    got = sorted((r.feed, r.item_pos, r.field, r.raw_value) for r in rows)
    assert got == [("categories", 1, "id", '"x"'), ("trending", 1, "statistics.viewCount", '"x"')]


def test_same_timestamp_in_two_regions_keeps_the_smaller_region(spark):
    df = trending(spark, [("US", T0, response([video("v1", title="us")], region="US")),
                          ("GB", T0, response([video("v1", title="gb")], region="GB"))])
    rows = latest_videos(df).collect()
    assert [(r.song_id, r.region, r.title) for r in rows] == [("v1", "GB", "gb")]


def test_null_ingestion_time_counts_as_newest(spark):
    df = trending(spark, [("US", T1, response([video("v1", title="late")], run_ts=T1)),
                          ("US", T0, response([video("v1", title="null ts")], meta_ts=None))])
    assert latest_videos(df).first().title == "null ts"


def test_null_ids_form_one_group_and_never_match(spark):
    batch1 = trending(spark, [("US", T0, response([video(None), video(None)]))])
    batch2 = trending(spark, [("US", T1, response([video(None), video(None)], run_ts=T1))])
    state = upsert.merge(empty_state(spark), latest_videos(batch1), "song_id")
    state = upsert.merge(state, latest_videos(batch2), "song_id")
    assert state.where(F.col("song_id").isNull()).count() == 2


def test_merge_counts_and_overwrite(spark):
    target = latest_videos(trending(spark, [("US", T0, response([video("a", title="old"), video("b"), video("c")]))]))
    source = latest_videos(trending(spark, [("US", T1, response([video("a", title=None), video("b"), video("n")], run_ts=T1))]))
    counts = upsert.merge_counts(target, source, "song_id").first()
    assert (counts.rows_inserted, counts.rows_updated, counts.rows_untouched, counts.rows_merged) == (1, 2, 1, 3)
    merged = {r.song_id: r for r in upsert.merge(target, source, "song_id").collect()}
    assert set(merged) == {"a", "b", "c", "n"}
    assert merged["a"].title is None


def test_only_if_newer_keeps_a_newer_target_row(spark):
    newer = latest_videos(trending(spark, [("US", T1, response([video("a", title="newer")], run_ts=T1))]))
    older = latest_videos(trending(spark, [("US", T0, response([video("a", title="older")]))]))
    assert upsert.merge(newer, older, "song_id").first().title == "older"
    assert upsert.merge_if_newer(newer, older, "song_id").first().title == "newer"
    assert upsert.merge_if_newer(older, newer, "song_id").first().title == "newer"


def test_category_ids_are_read_as_integers(spark):
    df = categories(spark, [("US", T0, response([category("7"), category("07", title="seven")]))])
    rows = latest.latest_state(flatten.category_items(df), schemas.CATEGORIES).collect()
    assert [(r.category_id, r.category_title) for r in rows] == [(7, "Cooking")]


def test_merging_a_batch_twice_changes_nothing(spark):
    source = latest_videos(trending(spark, [("US", T0, response([video("a"), video("b")]))]))
    once = upsert.merge(empty_state(spark), source, "song_id")
    twice = upsert.merge(once, source, "song_id")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_sequential_replay_equals_a_loop_of_merges(spark):
    runs = [T0, T1, T1 + dt.timedelta(hours=6)]
    docs = [
        ("US", runs[0], response([video("a", title="a0"), video("b", title="b0"), video(None)], run_ts=runs[0])),
        ("GB", runs[1], response([video("a", title="a1"), video(None)], run_ts=runs[1], region="GB")),
        ("US", runs[2], response([video("b", title="b2")], run_ts=runs[2])),
        ("CA", runs[2], response([video("b", title="b2ca")], run_ts=runs[2], region="CA")),
    ]
    bronze = trending(spark, docs)
    target = latest_videos(trending(spark, [("US", T0, response([video("z", title="kept"), video("a", title="start")]))]))
    looped = target
    for ingestion_id in sorted({d[1].strftime("%Y%m%d_%H%M%S") for d in docs}):
        batch = bronze.where(F.col("ingestion_id") == ingestion_id)
        looped = upsert.merge(looped, latest_videos(batch), "song_id")
    replayed = replay.sequential_merge(target, bronze)
    assert sorted(looped.collect(), key=str) == sorted(replayed.collect(), key=str)
    assert replayed.where(F.col("song_id").isNull()).count() == 2



@settings(max_examples=8, deadline=None)
@given(
    runs=st.lists(
        st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["US", "GB"])), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    split=st.integers(min_value=0, max_value=4),
)
def test_time_ordered_batches_equal_one_load(spark, runs, split):
    docs = []
    for i, items in enumerate(runs):
        ts = T0 + dt.timedelta(hours=6 * i)
        for region in ("US", "GB"):
            listed = [video(v, title=f"{v}-{i}-{region}") for v, r in items if r == region]
            if listed:
                docs.append((region, ts, response(listed, run_ts=ts, region=region)))
    if not docs:
        return
    bronze = trending(spark, docs)
    cut = T0 + dt.timedelta(hours=6 * split)
    early = bronze.where(F.col("ingestion_timestamp") < F.lit(cut).cast("timestamp_ntz"))
    late = bronze.where(F.col("ingestion_timestamp") >= F.lit(cut).cast("timestamp_ntz"))
    once = upsert.merge(empty_state(spark), latest_videos(bronze), "song_id").where(F.col("song_id").isNotNull())
    stepped = upsert.merge(upsert.merge(empty_state(spark), latest_videos(early), "song_id"), latest_videos(late), "song_id")
    stepped = stepped.where(F.col("song_id").isNotNull())
    assert sorted(once.collect(), key=str) == sorted(stepped.collect(), key=str)
