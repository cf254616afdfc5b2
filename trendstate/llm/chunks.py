"""Substring deduplication with content-defined chunks.

A gear hash rolls over each text's bytes. A chunk ends where the hash is
lowest among its neighbours, so the ends follow the content and return to the
same places soon after an insertion. Chunks are compared by 128-bit digest, and
runs of chunks that occurred earlier are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate.llm.common import OWN_ID, with_own_ids

REACH = 24  # neighbours on either side; chunks have about twice as many bytes
LONGEST = 1024
LEAST_RUN = 100
_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(raw: bytes) -> np.ndarray:
    """Ends (exclusive) of the chunks of one text; each is the start of a UTF-8 character or the text's end."""
    data = np.frombuffer(raw, np.uint8)
    if len(data) <= REACH:
        return np.array([len(data)] if raw else [], np.int64)
    gear = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):  # the hash of 32 bytes from the hashes of its halves
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint32(reach))
    starts = np.append(data[1:] & 0xC0 != 0x80, True)
    top = np.uint32(2**32 - 1)
    gear = np.where(starts, gear, top)
    lowest, size = np.concatenate([np.full(REACH, top), gear, np.full(REACH, top)]), 1
    while 2 * size <= REACH:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    lowest = np.minimum(lowest[: len(lowest) - REACH + size], lowest[REACH - size :])
    ends = np.flatnonzero((gear < lowest[: len(gear)]) & (gear <= lowest[REACH + 1 : REACH + 1 + len(gear)])) + 1
    ends = np.union1d(ends, [len(data)])
    if (gaps := np.diff(ends, prepend=0)).max() > LONGEST:
        # Uniform text has no lowest place; it is cut at even steps instead.
        steps = np.concatenate([np.arange(e - g + LONGEST, e, LONGEST) for e, g in zip(ends, gaps) if g > LONGEST])
        places = np.flatnonzero(starts) + 1
        ends = np.union1d(ends, places[np.searchsorted(places, steps)])
    return ends


def chunk_digests(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks and a row of two longs with each one's digest."""
    ends = chunk_ends(raw)
    spans = zip([0, *ends[:-1].tolist()], ends.tolist())
    return ends, np.frombuffer(b"".join(xxhash.xxh3_128_digest(raw[a:b]) for a, b in spans), np.int64).reshape(-1, 2)


def _distinct_chunks(docs: DataFrame) -> DataFrame:
    """A row for each distinct chunk of each document: its digest and its number in the text."""

    def split(batches):
        for batch in batches:
            ids, digests, places = [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                _, found = chunk_digests((text.as_py() or "").encode())
                place = np.sort(np.unique(found[:, 0], return_index=True)[1])
                ids.append(np.full(len(place), doc_id.as_py(), np.int64))
                digests.append(found[place])
                places.append(place.astype(np.int32))
            if ids:
                both = np.concatenate(digests)
                columns = [np.concatenate(ids), both[:, 0].copy(), both[:, 1].copy(), np.concatenate(places)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "high", "low", "place"])

    return docs.mapInArrow(split, "doc_id bigint, high bigint, low bigint, place int")


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``chunks``, the numbers of its chunks that documents with smaller ids hold as well."""
    narrow = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint"), text)
    chunks = _distinct_chunks(narrow)
    first = chunks.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    later = chunks.join(first.drop("last"), ["high", "low"]).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("place").alias("chunks"))


def repeated_spans(text: Column, chunks: Column, least: int = LEAST_RUN) -> Column:
    """Byte spans of ``text`` to remove: runs of at least ``least`` bytes of listed chunks and of chunks that repeat in the text itself."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def find(texts: pa.Array, listed: pa.Array) -> pa.Array:
        out = []
        for t, known in zip(texts, listed):
            ends, digests = chunk_digests((t.as_py() or "").encode())
            values, first, which = np.unique(digests[:, 0], return_index=True, return_inverse=True)
            in_list = np.zeros(len(values), bool)
            in_list[which[np.array(known.as_py() or [], np.int64)]] = True
            repeated = in_list[which] | (first[which] != np.arange(len(which)))
            edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
            bounds = np.concatenate([[0], ends])[edge].reshape(-1, 2).tolist()
            out.append([{"start": a, "end": b} for a, b in bounds if b - a >= least])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return find(text, chunks)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given byte spans, which are sorted and do not overlap."""
    raw = F.encode(text, "utf-8")
    ends = F.transform(spans, lambda s: s["end"])
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    kept = F.transform(starts, lambda start, i: F.struct(F.when(i > 0, F.get(ends, i - 1)).otherwise(0).alias("from"), start.alias("to")))
    parts = F.transform(kept, lambda k: F.substring(raw, k["from"] + 1, k["to"] - k["from"]).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_RUN) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and the removed byte spans as ``removed``.

    The first holder of a passage, by id and then by place, keeps it. Null and
    empty texts stay as they are. Rows with a null id lose only what they
    repeat themselves. Rows that share an id are documents of their own. A
    column ``removed`` of ``docs`` is replaced.
    """
    rows, key = with_own_ids(docs, doc_id, text)
    found = repeated_chunks(rows, key, text).select(F.col("doc_id").alias("_chunk_id"), F.col("chunks").alias("_chunks"))
    joined = rows.drop("removed").join(found, F.col(key) == F.col("_chunk_id"), "left")
    marked = joined.withColumn("removed", repeated_spans(F.col(text), F.col("_chunks"), least)).drop("_chunk_id", "_chunks", OWN_ID)
    return marked.withColumn(text, without_spans(F.col(text), F.col("removed")))
