"""Quality rules as a short-circuit cascade.

Every rule is a Boolean column that is true for a text to reject. A sample
tells how long each rule takes and how much it rejects; the rules then run in
the order of rejections per second, and a rejected text skips the rest. The
order affects the time only: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate.llm.common import BLANK_RUN, BLANKS, WORD, let, stored, text_of

SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""

    def window_hashes(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def starts(o: Column) -> Column:
            same = lambda x, j: (F.get(o, j)["h"] == x["h"]) & (j >= 0)
            found = F.filter(o, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
            return F.sort_array(F.transform(found, lambda x: x["at"]))

        # Windows overlap, so each adds only the words up to the next one's start.
        added = lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3))))
        return let(let(ordered, starts), lambda s: F.aggregate(added(s), F.lit(0), lambda a, b: a + b))

    return F.when(
        F.size(words) > 3,
        let(window_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)),
    ).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; ``text`` must not be null.

    * ``n_words``, ``word_chars``: words, and the code points in them
    * ``n_symbols``: characters of ``SYMBOLS``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in three-word windows found twice or more
    """
    words = F.filter(F.split(text, BLANK_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    by_words = let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    return {
        "_by_words": by_words,
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``measures`` added (columns of these names are replaced); a null text has no words."""
    with_counts = docs.withColumns(measures(text_of(text)))
    return with_counts.withColumns(
        {
            "n_words": F.col("_by_words.n").cast("bigint"),
            "n_repeat_words": F.col("_by_words.repeated").cast("bigint"),
        }
    ).drop("_by_words")


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rules on a measured table, each true for a text to reject."""
    t, words = text_of(text), F.col("n_words")
    n_lines = F.regexp_count(t, F.lit(r"(?m)^.*[^\x20\x09-\x0D].*$"))
    return {
        "many_symbols": F.col("n_symbols") > 0.1 * words,
        "odd_word_length": ~F.col("word_chars").between(3 * words, 12 * words),
        "repeated_lines": F.col("n_dup_lines") > 0.3 * n_lines,
        "shouting": F.regexp_count(t, F.lit(r"\p{Lu}")) > 0.3 * F.col("word_chars"),
        "few_letters": F.regexp_count(t, F.lit(r"\p{L}[^\x20\x09-\x0D]*")) < 0.8 * words,
        "cut_lines": F.regexp_count(t, F.lit(r"(?m)(\.\.\.|…)[\x20\t]*$")) > 0.3 * n_lines,
        "bullet_lines": F.regexp_count(t, F.lit(r"(?m)^[\x20\t]*[-*•]")) > 0.9 * n_lines,
    }


def cascade_order(docs: DataFrame, text: str, rules: Mapping[str, Column], sample_rows: int = 2000, seed: int = 7) -> list[str]:
    """Rule names by rejections per second on about ``sample_rows`` random rows of ``docs``."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = stored(measured(docs.select(text).sample(min(1.0, sample_rows / total), seed), text), "rule-sample")

    def run(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, found

    run(F.lit(False))
    idle = run(F.lit(False))[0]
    worth = {}
    for name, rejects in rules.items():
        seconds, found = run(rejects)
        worth[name] = found / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def passes(rules: Mapping[str, Column], order: list[str]) -> Column:
    """True when no rule rejects the row; later rules are not evaluated for a rejected row."""
    chain = F.when(F.lit(False), F.lit(False))
    for name in order:
        chain = chain.when(rules[name], F.lit(False))
    return chain.otherwise(F.lit(True))


def judged(docs: DataFrame, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail; repeated rows are judged
    alike; an empty table stays empty. Columns of ``docs`` that bear one of the
    added names are replaced.
    """
    rules = default_rules(text)
    order = cascade_order(docs, text, rules, sample_rows)
    return (
        measured(docs, text)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(rules, order)))
    )
