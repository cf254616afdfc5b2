"""Rows that share an id are documents of their own in every operation that removes text. All texts are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, prose
from trendstate.llm import chunks, lines, repeats

PASSAGE, CLEAN, LONG = prose(50, 400), prose(51, 30), prose(52, 500)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, PASSAGE), (2, CLEAN), (2, PASSAGE), (3, LONG), (3, LONG), (None, CLEAN), (None, ""), (4, None)]
    return spark.createDataFrame([(i, t, *[None] * 7) for i, t in texts], SCHEMA)


def test_lines(docs):
    got = lines.deduplicated(docs)
    assert set(got.columns) == set(docs.columns)
    rows = Counter((r.doc_id, r.text, tuple(r.copied.sources) if r.copied else None) for r in got.collect())
    assert rows == Counter([(1, PASSAGE, None), (2, CLEAN, None), (2, "", (1,)), (3, LONG, None), (3, "", (3,)), (None, CLEAN, None), (None, "", None), (4, None, None)])


def test_chunks(docs):
    got = chunks.deduplicated(docs)
    assert set(got.columns) == set(docs.columns)
    rows = Counter((r.doc_id, r.text) for r in got.collect())
    assert rows == Counter([(1, PASSAGE), (2, CLEAN), (2, ""), (3, LONG), (3, ""), (None, CLEAN), (None, ""), (4, None)])


def test_repeats(docs):
    got = Counter((r.doc_id, bytes(r.kept).decode()) for r in repeats.without_repeats(docs).collect())
    assert got == Counter([(1, PASSAGE), (2, CLEAN), (2, ""), (3, LONG), (3, ""), (None, CLEAN), (None, ""), (4, "")])
