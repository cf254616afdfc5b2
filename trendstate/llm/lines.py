"""Line deduplication by aligning overlapping documents.

Documents that share a passage are compared in pairs. Each worded line starts a
run of consecutive lines, just long enough to count as copied, and ends another.
A later document is paired with the first holder of each of its runs, so a run
found in a third of all documents gives one pair per document, and a passage of
short lines finds its source also when each line is older. A patience diff on the line hashes
aligns the pair, and blocks of aligned lines are deleted from the later
document. An alignment reaches each line once and in order. Passages that either
document repeats, or that changed places, are found with a suffix automaton of
the earlier document. The first document to hold a passage always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate.llm.common import OWN_ID, WORD, stored, text_of, with_own_ids


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The longest rising sequence of lines that occur once in ``a`` and once in ``b``."""
    in_a, in_b = Counter(a), Counter(b)
    place = {x: i for i, x in enumerate(a) if in_a[x] == 1 and in_b[x] == 1}
    tops: list[int] = []
    piles: list[tuple[int, int, int]] = []  # place in a, place in b, previous entry
    ends: list[int] = []
    for j, x in enumerate(b):
        if x in place:
            pile = bisect_left(tops, place[x])
            piles.append((place[x], j, ends[pile - 1] if pile else -1))
            tops[pile : pile + 1] = [place[x]]
            ends[pile : pile + 1] = [len(piles) - 1]
    found, at = [], ends[-1] if ends else -1
    while at >= 0:
        i, j, at = piles[at]
        found.append((i, j))
    return found[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal lines in ``a`` and ``b``, rising in both."""
    found, open_ranges = [], [(0, len(a), 0, len(b))]
    while open_ranges:
        i, i_end, j, j_end = open_ranges.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i < i_end and j < j_end and (anchors := _anchors(a[i:i_end], b[j:j_end])):
            edges = [(i + x, j + y) for x, y in anchors]
            for (x, y), (x_end, y_end) in zip([(i, j), *edges], [*edges, (i_end, j_end)]):
                open_ranges.append((x, x_end, y, y_end))
    return sorted(found)


def longest_runs(a: list[int], b: list[int]) -> list[int]:
    """For each place in ``b``, the length of the longest run of lines that ends there and that ``a`` holds too."""
    steps: list[dict[int, int]] = [{}]
    links, sizes, last = [-1], [0], 0
    for x in a:
        at, new = last, len(steps)
        steps.append({})
        links.append(0)
        sizes.append(sizes[last] + 1)
        while at >= 0 and x not in steps[at]:
            steps[at][x] = new
            at = links[at]
        if at >= 0:
            to = steps[at][x]
            if sizes[to] > sizes[at] + 1:
                steps.append(dict(steps[to]))
                links.append(links[to])
                sizes.append(sizes[at] + 1)
                old, to = to, len(steps) - 1
                links[old] = to
                while at >= 0 and steps[at].get(x) == old:
                    steps[at][x] = to
                    at = links[at]
            links[new] = to
        last = new
    out, at, length = [], 0, 0
    for x in b:
        while at and x not in steps[at]:
            at = links[at]
            length = sizes[at]
        if x in steps[at]:
            at, length = steps[at][x], length + 1
        out.append(length)
    return out


def _copied(a: list[int], b: list[int], sizes: list[int], least: int) -> list[int]:
    """Places in ``b`` of blocks of lines that ``a`` holds too, with at least ``least`` characters."""
    upto = [0, *accumulate(sizes)]
    out: set[int] = set()
    start, last = 0, (-2, -2)
    for i, j in [*patience_matches(a, b), (-2, -2)]:
        if last != (i - 1, j - 1):
            if last[1] >= 0 and upto[last[1] + 1] - upto[start] >= least:
                out.update(range(start, last[1] + 1))
            start = j
        last = (i, j)
    # Only runs of shared lines that are long enough can hold a block the alignment did not reach.
    held, start = set(a), 0
    for end in range(len(b) + 1):
        if end == len(b) or b[end] not in held:
            if upto[end] - upto[start] >= least and any(sizes[j] and j not in out for j in range(start, end)):
                runs, low = longest_runs(a, b), len(b)
                for j in range(len(b), 0, -1):
                    if upto[j] - upto[j - runs[j - 1]] >= least:
                        low = min(low, j - runs[j - 1])
                    if low < j:
                        out.add(j - 1)
                break
            start = end + 1
    return sorted(out)


def _run_keys(hashes: Column, sizes: Column, least: int) -> Column:
    """Hashes of the shortest runs of lines with ``least`` characters that start or end at each worded line."""
    factor = 0x9E3779B97F4A7C15
    inverse = pow(factor, -1, 1 << 64)

    @F.arrow_udf("array<bigint>")
    def keys(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        counts = pc.list_value_length(hashes).to_numpy(zero_copy_only=False).astype(np.int64)
        values, chars = hashes.flatten().to_numpy().view(np.uint64), sizes.flatten().to_numpy().astype(np.int64)
        n, ends = len(values), np.cumsum(counts)
        powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64)), dtype=np.uint64) for x in (factor, inverse))
        sums = np.append(np.uint64(0), np.cumsum(values * powers[:n], dtype=np.uint64))
        upto = np.append(0, np.cumsum(chars))
        row, worded = np.repeat(np.arange(len(counts)), counts), np.flatnonzero(chars)
        # A run from line x ends before the first place with enough characters; a run to line x starts at the last such place.
        after = np.searchsorted(upto, upto[worded] + least)
        before = np.searchsorted(upto, upto[worded + 1] - least, side="right") - 1
        fits, reaches = after <= ends[row[worded]], before >= (ends - counts)[row[worded]]
        start = np.concatenate([worded[fits], before[reaches]])
        end = np.concatenate([after[fits], worded[reaches] + 1])
        run, holder = ((sums[end] - sums[start]) * inverses[start]).view(np.int64), row[start]
        order = np.lexsort((run, holder))
        run, holder = run[order], holder[order]
        new = (np.diff(run, prepend=0) != 0) | (np.diff(holder, prepend=-1) != 0)
        offsets = np.searchsorted(holder[new], np.arange(len(counts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, run[new])

    return keys(hashes, sizes)


def copied_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 40) -> DataFrame:
    """``doc_id``, ``lines`` (places from 0) that repeat earlier documents, and ``sources``, the documents they repeat.

    "Earlier" means a smaller id. Only documents with such lines are listed.
    Rows with a null id are not compared, and rows that share an id not with
    each other.
    """
    split = F.split(text_of(text), "\n")
    held = stored(
        docs.where(F.col(doc_id).isNotNull()).select(
            F.col(doc_id).alias("doc_id"),
            F.transform(split, lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform(split, lambda x: F.when(x.rlike(WORD), F.length(x)).otherwise(0)).alias("sizes"),
        ),
        "lines",
    )
    runs = held.select("doc_id", F.explode(_run_keys(F.col("hashes"), F.col("sizes"), max(least_chars, 1))).alias("run"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("last > source")
    pairs = runs.join(first.drop("last"), "run").where("doc_id > source").select("doc_id", "source").distinct()

    @F.arrow_udf("array<int>")
    def align(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(a, b, sizes)
        return pa.array([_copied(x.as_py(), y.as_py(), z.as_py(), least_chars) for x, y, z in rows], pa.list_(pa.int32()))

    earlier = held.select(F.col("doc_id").alias("source"), F.col("hashes").alias("source_hashes"))
    aligned = pairs.join(held, "doc_id").join(earlier, "source").select("doc_id", "source", align("source_hashes", "hashes", "sizes").alias("lines"))
    return (
        aligned.where(F.size("lines") > 0)
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"), F.sort_array(F.collect_set("source")).alias("sources"))
    )


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``; unchanged where ``places`` is null."""
    lines = F.split(text, "\n")

    def rest(x: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), places)
        return F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n")

    return F.when(places.isNull(), text).otherwise(F.element_at(F.transform(F.array(lines), rest), 1))


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = 40) -> DataFrame:
    """``docs`` with repeated lines deleted from ``text``, and a struct ``copied`` of their places and sources (else null).

    Null and empty texts stay as they are; an empty table stays empty. Rows that
    share an id are documents of their own. A column ``copied`` of ``docs`` is
    replaced.
    """
    rows, key = with_own_ids(docs, doc_id, text)
    found = copied_lines(rows, key, text, least_chars)
    if key != doc_id:
        named = rows.select(F.col(key).alias("source"), F.col(doc_id).alias("id"))
        sources = found.select("doc_id", F.explode("sources").alias("source")).join(named, "source").groupBy("doc_id")
        found = found.drop("sources").join(sources.agg(F.sort_array(F.collect_set("id")).alias("sources")), "doc_id")
    found = found.select(F.col("doc_id").alias("_copied_id"), F.struct("lines", "sources").alias("copied"))
    joined = rows.drop("copied").join(found, F.col(key) == F.col("_copied_id"), "left").drop("_copied_id", OWN_ID)
    return joined.withColumn(text, without_lines(F.col(text), F.col("copied.lines")))
