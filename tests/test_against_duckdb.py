"""Every query with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from trendstate import duckdb_sql, queries
from tests.compare import assert_same, duck

ROOTS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_query_matches_sql(spark, data_dir, root, name):
    path = os.path.join(data_dir, root)
    df = getattr(queries, name)(spark, path)
    assert_same(df, duck(path), duckdb_sql.BY_QUERY[name])


def test_cast_failures_on_bad_values(spark, scratch_dir):
    # Invented rows with deliberately malformed values.
    from tests.builders import T0, categories, category, response, trending, video

    bad_views = video("v1", views="12x")
    bad_likes = video("v2")
    bad_likes["statistics"]["likeCount"] = 1.5
    bad_date = video("v3")
    bad_date["snippet"]["publishedAt"] = "yesterday"
    ok = video("v4", views=7)
    trending(spark, [("US", T0, response([ok, bad_views, bad_likes, bad_date]))]).write.parquet(
        os.path.join(scratch_dir, "trending_responses.parquet")
    )
    cats = [category("7"), category("x"), category("8", assignable="maybe")]
    categories(spark, [("US", T0, response(cats))]).write.parquet(os.path.join(scratch_dir, "category_responses.parquet"))
    con = duckdb.connect()
    for t in ("trending_responses", "category_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(scratch_dir, t)}.parquet/*.parquet')")
    df = queries.cast_failures(spark, scratch_dir)
    assert df.count() == 5
    assert_same(df, con, duckdb_sql.CAST_FAILURES)
