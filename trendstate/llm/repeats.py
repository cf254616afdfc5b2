"""Removal of exact repeats with an enhanced suffix array.

Every string of ``LEAST`` bytes has an anchor: the place of the lowest rolling
hash inside it. Consecutive strings with one anchor form a cell. Equal strings
have equal anchors, so strings need comparing only between cells whose anchors
hold the same bytes.

* A cell whose anchor is unique repeats nothing.
* A cell equal to an earlier one repeats it whole.
* The other cells of an anchor differ somewhere. Their suffixes are sorted, and
  a stack scan over the common prefixes of neighbours walks the tree of prefix
  intervals. Each interval that cannot be extended to the left is a maximal
  repeat with all its occurrences; all but the first are removed.
* An anchor with more than ``HOT`` such cells is too much for one task. Its
  strings of ``LEAST`` bytes are compared by digest, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.llm.common import stored, text_of, with_own_ids

LEAST = 100
ANCHOR = 32
HOT = 1000
_GEAR = np.random.default_rng(2).integers(0, 1 << 32, 256, np.uint32)


def cells(raw: bytes) -> np.ndarray:
    """A row per cell of one text: its start, its end, and the end of its anchor."""
    strings = len(raw) - LEAST + 1
    if strings < 1:
        return np.empty((0, 3), np.int64)
    gear = _GEAR[np.frombuffer(raw, np.uint8)]
    for reach in (1, 2, 4, 8, 16):
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint32(reach))
    # With its place in the low bits, the lowest hash is also the leftmost of equals.
    lowest = gear[ANCHOR - 1 :].astype(np.uint64) << np.uint64(32) | np.arange(ANCHOR, len(raw) + 1, dtype=np.uint64)
    size, width = 1, LEAST - ANCHOR + 1
    while 2 * size <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    if size < width:
        lowest = np.minimum(lowest[: size - width], lowest[width - size :])
    anchors = (lowest & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return np.stack([first, np.append(first[1:], strings) - 1 + LEAST, anchors[first]], axis=1)


def _digests(raw: bytes, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the cells' anchors and of their whole bytes."""
    digest, rows = xxhash.xxh3_64_intdigest, found.tolist()
    anchors = np.fromiter((digest(raw[a - ANCHOR : a]) for _, _, a in rows), np.uint64, len(rows))
    return anchors.view(np.int64), np.fromiter((digest(raw[s:e]) for s, e, _ in rows), np.uint64, len(rows)).view(np.int64)


def _cell_table(docs: DataFrame) -> DataFrame:
    """The distinct cells of each document, with their number in it."""

    def split(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, columns = batch.slice(at, 500), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    raw = text.as_py().encode()
                    anchors, whole = _digests(raw, cells(raw))
                    place = np.unique(whole, return_index=True)[1]
                    columns.append((np.full(len(place), doc_id, np.int64), anchors[place], whole[place], place.astype(np.int32)))
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], ["doc_id", "anchor", "whole", "place"])

    return docs.mapInArrow(split, "doc_id bigint, anchor bigint, whole bigint, place int")


def maximal_repeats(suffixes: list[tuple[bytes, int, object]], least: int) -> Iterator[tuple[int, int, int, list]]:
    """Maximal repeats among sorted suffixes, each given as its bytes, the byte before it (-1: unknown) and its place.

    Yields length, the first and last number of the suffixes that begin with
    the repeat (all its occurrences), and the first place under each branch of
    the interval. The branches' firsts of all intervals are linear in number.
    """

    def common(a: bytes, b: bytes) -> int:
        if a[:least] != b[:least]:
            return 0
        return next((i for i in range(least, min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))

    # An open interval: length, first suffix, firsts of its branches, byte before all of them (None: they differ).
    stack: list[list] = []
    for n in range(len(suffixes)):
        _, before, place = suffixes[n]
        length = common(suffixes[n][0], suffixes[n + 1][0]) if n + 1 < len(suffixes) else 0
        left, branch = n, (place, before if before >= 0 else None)
        if not stack and not length:
            continue
        while True:
            if stack and stack[-1][0] >= length:
                top = stack[-1]
                top[2].append(branch[0])
                top[3] = top[3] if top[3] == branch[1] else None
                if top[0] == length and length:
                    break
                stack.pop()
                if top[3] is None:
                    yield top[0], top[1], n, top[2]
                left, branch = top[1], (min(top[2]), top[3])
                if not stack and not length:
                    break
            else:
                stack.append([length, left, [branch[0]], branch[1]])
                break


def _repeats_of_anchor(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of what the cells of one anchor repeat from earlier places."""
    suffixes = []
    for _, doc_id, start, raw in group:
        for i in range(len(raw) - LEAST + 1):
            suffixes.append((raw[i:], raw[i - 1] if i else -1, (doc_id, start + i)))
    suffixes.sort()
    for length, _, _, firsts in maximal_repeats(suffixes, LEAST):
        earliest = min(firsts)
        for doc_id, start in firsts:
            if (doc_id, start) != earliest:
                yield doc_id, start, start + length


def repeated_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of repeats between cells that share an anchor and differ.

    ``found`` lists each document's open cells as ``open``.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                where = cells(raw)[numbers]
                rows += [(xxhash.xxh3_64_intdigest(raw[a - ANCHOR : a]) - (1 << 63), doc_id, s, raw[s:e]) for s, e, a in where.tolist()]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "doc_id", "start", "raw"])

    def compare(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        spans = []
        for _, group in groupby(rows(), key=lambda row: row[0]):
            spans += _repeats_of_anchor(list(group))
            if len(spans) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*spans)], ["doc_id", "start", "end"])
                spans = []
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*spans)], ["doc_id", "start", "end"])

    texts = docs.join(found.where(F.size("open") > 0).select("doc_id", "open"), "doc_id").select("doc_id", "text", "open")
    by_anchor = texts.mapInArrow(cut, "anchor bigint, doc_id bigint, start int, raw binary").repartition("anchor").sortWithinPartitions("anchor")
    spans = by_anchor.mapInArrow(compare, "doc_id bigint, start bigint, end bigint")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def repeated_strings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of strings of ``LEAST`` bytes that start earlier in another of the cells listed as ``hot``."""

    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                digests, ids, starts = [], [], []
                for doc_id, text, numbers in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    raw = text.encode()
                    for start, end, _ in cells(raw)[numbers].tolist():
                        places = range(start, end - LEAST + 1)
                        digests += [xxhash.xxh3_64_intdigest(raw[i : i + LEAST]) - (1 << 63) for i in places]
                        ids += [doc_id] * len(places)
                        starts += places
                columns = [pa.array(c, pa.int64()) for c in (digests, ids, starts)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "start"])

    texts = docs.join(found.where(F.size("hot") > 0).select("doc_id", "hot"), "doc_id").select("doc_id", "text", "hot")
    strings = stored(texts.mapInArrow(cut, "digest bigint, doc_id bigint, start bigint"), "strings")
    place = F.struct("doc_id", "start")
    repeated = strings.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    copies = strings.join(repeated.drop("last"), "digest").where(place != F.col("first"))
    return copies.groupBy("doc_id").agg(F.collect_list(F.struct("start", (F.col("start") + LEAST).alias("end"))).alias("spans"))


def _without(text: Column, copied: Column, spans: Column) -> Column:
    """Removed byte spans and remaining bytes of a text."""

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def remove(texts: pa.Array, copied: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, numbers, more in zip(texts, copied, spans):
            raw = t.as_py().encode()
            found = cells(raw)
            known = np.zeros(len(found), bool)
            known[np.array(numbers.as_py() or [], np.int64)] = True
            _, first, which = np.unique(_digests(raw, found)[1], return_index=True, return_inverse=True)
            edges = found[known[first][which] | (first[which] != np.arange(len(found))), :2]
            if listed := more.as_py():
                edges = np.concatenate([edges, [(s["start"], s["end"]) for s in listed]])
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, edges[:, 0], 1)
            np.subtract.at(depth, edges[:, 1], 1)
            gone = np.cumsum(depth)[:-1] > 0
            bounds = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            out.append({"removed": [{"start": a, "end": b} for a, b in bounds.tolist()], "kept": kept})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return remove(text, copied, spans)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``removed`` (byte spans) and ``kept`` (the remaining bytes) for every row.

    A byte is removed when a string of ``LEAST`` bytes covers it that also
    starts earlier: in a document with a smaller id, or in the same one. Null
    texts count as empty. Rows with a null id are not compared with others. Rows
    that share an id are documents of their own.
    """
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_of(text).alias("text"))
    keyed, key = with_own_ids(narrow, "doc_id", "text")
    if key != "doc_id":
        own = keyed.select(F.col(key).alias("doc_id"), "text", F.col("doc_id").alias("id"))
        names = own.select("doc_id", "id").where("id is not null")
        return without_repeats(own).join(names, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "removed", "kept")
    rows = narrow
    # One scan of the table with these columns serves both joins below, so the texts are shuffled once.
    table = _cell_table(rows.where("doc_id is not null"))
    # Both windows work on the one partitioning and sort order.
    by_anchor, by_cell = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    held = table.repartition("anchor").withColumn("first", F.min(F.struct("doc_id", "place")).over(by_cell))
    shared = held.withColumns({"low": F.min("whole").over(by_anchor), "high": F.max("whole").over(by_anchor)})
    marked = shared.withColumn("copied", F.struct("doc_id", "place") != F.col("first")).where("copied or low < high")
    marked = marked.withColumn("hot", F.count(F.when(~F.col("copied"), 1)).over(by_anchor) > HOT)
    found = stored(
        marked.groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("copied"), F.col("place"))).alias("copied"),
            F.collect_list(F.when(~F.col("copied") & ~F.col("hot"), F.col("place"))).alias("open"),
            F.collect_list(F.when(~F.col("copied") & F.col("hot"), F.col("place"))).alias("hot"),
        ),
        "repeated-cells",
    )
    spans = repeated_spans(rows, found)
    if not found.where(F.size("hot") > 0).isEmpty():
        spans = spans.union(repeated_strings(rows, found)).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    joined = rows.join(found.select("doc_id", "copied"), "doc_id", "left").join(spans, "doc_id", "left")
    return joined.select("doc_id", "text", _without(F.col("text"), F.col("copied"), F.col("spans")).alias("r")).select("doc_id", "text", "r.*")
