"""An n-gram language model with Katz backoff, of three words unless told otherwise.

Counts up to ``LARGE`` are discounted by Good and Turing's estimate, per order,
and larger ones are kept. What a history's discounts free goes to the words
never seen after it, in proportion to their probability after the history
without its first word, through a backoff weight that makes each history's
probabilities sum to one. Words never seen at all are one event with the mass
that the discounts free among single words.

The recursion of a token, from the longest history to none, is a sum of
logarithms: that of its word, that of the backoff weight of each of its
histories, and for each of its n-grams that was seen the difference which
replaces backing off by the n-gram's own probability. So every n-gram has one
number, and a text's score is the sum over its n-grams: one join by n-gram. The
tables are written and joined in partitions; only totals and counts of counts
reach Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate.llm.common import stored, text_of

LARGE = 5
ORDER = 3
END = np.uint64(1)  # the event after the last word
BEFORE = 0  # ``k`` of the rows that stand for the histories of a text's first token


def _joined(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit keys of words after histories."""
    x = history * np.uint64(0x9E3779B97F4A7C15) + word * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _start(k: int) -> np.uint64:
    """The history of a text's first word, for n-grams of ``k`` words."""
    return np.uint64(k)


def _grams(words: np.ndarray, starts: np.ndarray, order: int):
    """``k``, keys, histories and shorter n-grams (without the first word) for each order up to ``order``."""
    key = words
    yield 1, key, np.zeros_like(key), np.zeros_like(key)
    for k in range(2, order + 1):
        history, shorter = np.roll(key, 1), key
        history[starts] = _start(k)
        key = _joined(history, words)
        yield k, key, history, shorter


def ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """The n-grams of each text and how often it has them.

    ``docs`` has ``doc_id``, ``training`` and ``text``. Tokens are the words of a
    text, A-Z lower-cased, then an end. Columns: ``doc_id``, ``training``, ``k``
    (words in the n-gram), ``gram``, ``history``, ``shorter`` (keys) and ``n``.
    """

    def split(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = [text.encode().lower().split() for text in part.column(2).to_pylist()]
                sizes = np.array([len(w) + 1 for w in words])
                word = np.concatenate([np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w)), END) for w in words])
                row, starts = np.repeat(np.arange(len(part)), sizes), np.cumsum(sizes) - sizes
                every = np.arange(len(part))
                for k in range(2, order + 1):
                    zero = np.zeros(len(part), np.uint64)
                    yield rows(part, every, BEFORE, zero + _start(k), zero, zero, np.ones(len(part), np.int64))
                for k, gram, history, shorter in _grams(word, starts, order):
                    by = np.lexsort((gram, row))
                    new = np.append(True, (np.diff(gram[by]) != 0) | (np.diff(row[by]) != 0))
                    first = by[new]
                    n = np.diff(np.append(np.flatnonzero(new), len(by)))
                    yield rows(part, row[first], k, gram[first], history[first], shorter[first], n)

    def rows(part, row, k, gram, history, shorter, n):
        ids = pa.array(row)
        keys = [pa.array(x.view(np.int64)) for x in (gram, history, shorter)]
        columns = [part.column(0).take(ids), part.column(1).take(ids), pa.array(np.full(len(row), k, np.int32)), *keys, pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "training", "k", "gram", "history", "shorter", "n"])

    return docs.mapInArrow(split, "doc_id bigint, training boolean, k int, gram bigint, history bigint, shorter bigint, n bigint")


def good_turing(table: DataFrame) -> list[float]:
    """Factors for counts 1 to ``LARGE``; 1 where too few items have a count to estimate it."""
    having = {r["n"]: r["count"] for r in table.where(F.col("n") <= LARGE + 1).groupBy("n").count().collect()}
    once, many = having.get(1, 0), (LARGE + 1) * having.get(LARGE + 1, 0)
    factors = []
    for n in range(1, LARGE + 1):
        if once <= many or not having.get(n) or not having.get(n + 1):
            factors.append(1.0)
            continue
        estimate = (n + 1) * having[n + 1] / (n * having[n])
        factor = (estimate - many / once) / (1 - many / once)
        factors.append(factor if 0 < factor < 1 else 1.0)
    return factors


def _discounted(n: Column, factors: list[float]) -> Column:
    return n * F.when(n <= LARGE, F.element_at(F.array(*map(F.lit, factors)), F.least(n, F.lit(LARGE)).cast("int"))).otherwise(1.0)


@dataclass(frozen=True)
class Model:
    weights: DataFrame  # gram, weight (log10), n (of single words)
    total: int
    distinct: int
    unknown: float


def learned(training: DataFrame, order: int = ORDER) -> Model:
    """The model of a table of ``ngrams``."""
    grouped = training.where(F.col("k") > BEFORE).groupBy("k", "gram")
    every = stored(grouped.agg(F.min("history").alias("history"), F.min("shorter").alias("shorter"), F.sum("n").alias("n")), "ngram-counts")
    counts = every.where("k = 1").select("gram", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    p = _discounted(F.col("n"), good_turing(counts)) / F.lit(float(max(total, 1)))
    # One more token than there are keeps some mass for unknown words when nothing was discounted.
    mass = counts.agg(F.sum(p)).first()[0] or 0.0
    scale = 1.0 if mass < 1 - 1e-9 or not total else total / (total + 1)
    known = counts.withColumn("p", p * scale)
    tables = [known.select("gram", F.log10("p").alias("weight"), "n")]
    for k in range(2, order + 1):
        table = every.where(F.col("k") == k).select("gram", "history", "shorter", "n")
        kept = _discounted(F.col("n"), good_turing(table)).alias("kept")
        # Whatever was seen after a history was seen after the shorter one too.
        seen = table.select("gram", "history", "shorter", "n", kept).join(known.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p")), "shorter")
        seen = stored(seen, "ngrams-seen")
        sums = seen.groupBy("history").agg(F.sum("n").alias("all"), F.sum("kept").alias("kept"), F.sum("shorter_p").alias("covered"))
        sums = sums.withColumn("all", F.when(F.col("kept") < F.col("all") - 1e-6, F.col("all")).otherwise(F.col("all") + 1))
        backoff = (1 - F.col("kept") / F.col("all")) / F.greatest(1 - F.col("covered"), F.lit(1e-12))
        histories = stored(sums.select("history", "all", backoff.alias("backoff")), "histories")
        known = seen.join(histories, "history").withColumn("p", F.col("kept") / F.col("all"))
        known = stored(known.select("gram", "p", F.log10(F.col("p") / F.col("backoff") / F.col("shorter_p")).alias("weight")), "ngram-weights")
        none = F.lit(None).cast("bigint").alias("n")
        tables += [known.select("gram", "weight", none), histories.select(F.col("history").alias("gram"), F.log10("backoff").alias("weight"), none)]
    # An n-gram that is also the history of the next token has both numbers.
    weights = reduce(DataFrame.union, tables).groupBy("gram").agg(F.sum("weight").alias("weight"), F.max("n").alias("known"))
    return Model(weights, total, distinct, 1 - mass * scale)


def scored(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Scores every text by a model of those for which ``training`` is true.

    Columns: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens found
    in training), ``train_tokens``, ``base_score`` (log10 probability with
    add-one smoothed word counts) and ``score`` (the model's). Null and empty
    texts are a single end. Rows that share an id, or have none, are scored as
    one text.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), text_of(text).alias("text"))
    table = ngrams(rows, order)
    model = learned(table.where("training"), order)
    found = table.select("doc_id", "training", "k", "gram", "n").join(model.weights, "gram", "left")
    is_word, known = F.col("k") == 1, F.coalesce("known", F.lit(0))
    unseen = F.when(is_word, F.lit(model.unknown)).otherwise(1.0)
    spread = float(model.total + model.distinct + 1)
    return found.groupBy("doc_id", "training").agg(
        F.sum(F.when(is_word, F.col("n")).otherwise(0)).alias("n_tokens"),
        F.sum(F.when(is_word & (known > 0), F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        F.sum(F.when(is_word, F.col("n") * F.log10((known + 1) / F.lit(spread))).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("n") * F.coalesce("weight", F.log10(unseen))).alias("score"),
    )
