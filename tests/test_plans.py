"""Physical plans: one JSON parse, pushed watermark filters, no Python on the data path."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from trendstate import queries, schemas
from trendstate.operators import sync
from trendstate.operators.ranking import number_rows
from trendstate.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", ["latest_videos", "latest_categories", "daily_top_videos", "view_growth"])
def test_one_parse_and_no_python(spark, root, name):
    p = plan(getattr(queries, name)(spark, root))
    assert p.count("parseJson") == 1, p
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_latest_row_is_limited_before_the_shuffle(spark, root):
    p = plan(queries.latest_videos(spark, root))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_watermark_reaches_the_scan(spark, root):
    df = sync.extract(read_table(spark, root, schemas.TRENDING_TABLE), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 20))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in p, p
    assert "LessThanOrEqual(created_at," in p


def test_reports_read_only_the_columns_they_need(spark, root):
    p = plan(queries.late_commit_rows(spark, root))
    assert "raw_json" not in p


@settings(max_examples=25, deadline=None)
@given(
    marks=st.lists(st.integers(min_value=0, max_value=100), min_size=1, max_size=5, unique=True),
    stamps=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=100)), min_size=1, max_size=30),
)
def test_consecutive_windows_take_each_dated_row_once(spark, marks, stamps):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, None if s is None else base + dt.timedelta(hours=s)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "id int, created_at timestamp_ntz").cache()
    bounds = [base - dt.timedelta(hours=1)] + [base + dt.timedelta(hours=m) for m in sorted(marks)] + [None]
    taken = []
    for last, cutoff in zip(bounds[:-1], bounds[1:]):
        taken += [r.id for r in sync.extract(df, last, cutoff).collect()]
    assert sorted(taken) == sorted(i for i, s in rows if s is not None)
    assert sync.extract(df, None, bounds[1]).count() == len(rows)


def test_incremental_copy_prunes_bronze_partitions(spark, scratch_dir):
    from tests.builders import response, trending, video
    from trendstate.plans.ingest import append_bronze

    path = os.path.join(scratch_dir, "bronze.parquet")
    for day in (1, 2, 3):
        ts = dt.datetime(2024, 3, day, 6)
        append_bronze(trending(spark, [("US", ts, response([video(f"v{day}")], run_ts=ts))]), path, f"load{day}")
    src = spark.read.parquet(path)
    rows = sync.extract(src, dt.datetime(2024, 3, 2, 12), None)
    p = plan(rows)
    assert "PartitionFilters: [isnotnull(ingest_date" in p and "ingest_date" in p.split("PartitionFilters")[1][:200]
    assert [r.ingestion_id for r in rows.collect()] == ["20240303_060000"]


@settings(max_examples=10, deadline=None)
@given(keys=st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=60, unique=True),
       start=st.integers(min_value=0, max_value=50))
def test_distributed_numbering_matches_sorted_positions(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: r.rank for r in number_rows(df, [F.col("k").desc()], start).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys, reverse=True))}
