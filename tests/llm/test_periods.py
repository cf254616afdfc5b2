"""Periodic runs of words against a plain search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, by_id, documents
from trendstate.llm import periods


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(2)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(1, 20)):
            words: list[bytes] = []
            for _ in range(rng.randint(0, 6)):
                letters = rng.choice([1, 2, 3, 20])
                words += [bytes([97 + rng.randrange(letters)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
                del words[len(words) - rng.randint(0, min(3, len(words))) :]
            texts.append(words)
        assert [[tuple(r) for r in runs.tolist()] for runs in periods.find_runs(texts)] == [plain_runs(w) for w in texts]


def test_repetitions_collapse_and_odd_texts_have_no_runs(spark, monkeypatch):
    monkeypatch.setattr(periods, "BATCH_WORDS", 500)
    monkeypatch.setattr(periods, "QUERIES", 5000)
    docs, texts = documents(spark, {30: "a b c " * 5 + "end", 31: "x " + "la " * 900, 32: "one\x1ctwo " * 6})
    got = by_id(docs.select("doc_id", periods.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*"))
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = text.encode().split()
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert got[30].collapsed == "a b c end" and got[31].collapsed == "x la" and not got[6].runs and got[6].collapsed == ""
    assert spark.createDataFrame([], SCHEMA).select(periods.periodic_runs(F.col("text"))).count() == 0
