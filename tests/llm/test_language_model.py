"""The language model against a plain recursive one, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, by_id, documents, prose
from trendstate.llm import language_model

LARGE = language_model.LARGE


def words_of(text):
    return [*(text or "").encode().lower().split(), "end"]


class Plain:
    """Katz backoff by recursion over tuples of words."""

    def __init__(self, texts, order):
        self.grams = [Counter() for _ in range(order + 1)]
        for text in texts:
            words = ["start"] * (order - 1) + words_of(text)
            for i in range(order - 1, len(words)):
                for k in range(1, order + 1):
                    self.grams[k][tuple(words[i - k + 1 : i + 1])] += 1
        self.total, self.order = sum(self.grams[1].values()), order
        self.factors = [None, *(self.good_turing(Counter(g.values())) for g in self.grams[1:])]
        after = defaultdict(list)
        for k in range(1, order + 1):
            for gram in self.grams[k]:
                after[gram[:-1]].append(gram)
        self.after, self.backoff, self.all = after, {}, {}
        for history in sorted(after, key=len):
            seen, k = after[history], len(history) + 1
            kept = sum(self.kept(g) for g in seen)
            self.all[history] = sum(self.grams[k][g] for g in seen)
            if kept >= self.all[history] - 1e-6:
                self.all[history] += 1
            free = 1 - kept / self.all[history]
            self.backoff[history] = free / (1 - sum(self.p(g[1:]) for g in seen)) if history else free

    @staticmethod
    def good_turing(having):
        once, many = having[1], (LARGE + 1) * having[LARGE + 1]
        factors = {}
        for n in range(1, LARGE + 1):
            factors[n] = 1.0
            if once > many and having[n] and having[n + 1]:
                estimate = (n + 1) * having[n + 1] / (n * having[n])
                factor = (estimate - many / once) / (1 - many / once)
                factors[n] = factor if 0 < factor < 1 else 1.0
        return factors

    def kept(self, gram):
        n = self.grams[len(gram)][gram]
        return n * self.factors[len(gram)].get(n, 1.0)

    def p(self, gram):
        if gram in self.grams[len(gram)]:
            return self.kept(gram) / self.all[gram[:-1]]
        if len(gram) == 1:
            return self.backoff[()]  # all unknown words are one event
        return self.backoff.get(gram[:-1], 1.0) * self.p(gram[1:])

    def score(self, text):
        words = ["start"] * (self.order - 1) + words_of(text)
        return sum(math.log10(self.p(tuple(words[i - self.order + 1 : i + 1]))) for i in range(self.order - 1, len(words)))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_every_column_equals_a_plain_model(spark, order):
    docs, texts = documents(spark, {100 + i: prose(i, 60) + "the end of it " * 5 for i in range(40)})
    del texts[None]
    got = by_id(language_model.scored(docs.where("doc_id is not null"), F.col("doc_id") % 3 != 0, order=order))
    model = Plain([t for i, t in texts.items() if i % 3], order)
    for history, seen in model.after.items():
        rest = 1 - sum(model.p(g[1:]) for g in seen) if history else 1
        assert math.isclose(sum(map(model.p, seen)) + model.backoff[history] * rest, 1, rel_tol=1e-9)
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        counts = [model.grams[1][(w,)] for w in words_of(text)]
        base = sum(math.log10((c + 1) / (model.total + len(model.grams[1]) + 1)) for c in counts)
        r = got[i]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 != 0, len(counts), sum(c > 0 for c in counts), model.total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, model.score(text), rel_tol=1e-6)


def test_held_out_texts_are_likelier_with_longer_histories(spark):
    def text(seed):
        """Made-up words of which each mostly follows from the two before it."""
        rng, numbers = random.Random(seed), [1, 2]
        for _ in range(200):
            numbers.append(rng.randrange(12) if rng.random() < 0.2 else (3 * numbers[-1] + 5 * numbers[-2] + 1) % 12)
        return " ".join(f"w{n}" for n in numbers)

    docs = spark.createDataFrame([(i, text(i), *[None] * 7) for i in range(60)], SCHEMA)
    totals = []
    for order in (1, 2, 3):
        held = language_model.scored(docs, F.col("doc_id") % 3 != 0, order=order).where("not training")
        totals.append(held.agg(F.sum("score"), F.sum("base_score")).first())
    assert totals[0][0] < totals[1][0] < totals[2][0] and totals[2][0] > totals[2][1]
