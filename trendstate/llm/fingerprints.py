"""SimHash fingerprints of texts, and a search for near ones.

A text's terms are its runs of three words. Each distinct term's hash votes on
every bit of the fingerprint with a weight that grows with the logarithm of
its count. The bits are dealt into blocks. Two fingerprints within ``radius``
bits differ in at most ``radius // blocks`` bits of some block, so looking up
every such variant of each block by equality finds every near fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
TERM_WORDS = 3
RADIUS = 14  # holds 98% of texts of 50 words or more with one word replaced, and 94% with a hundredth of the words replaced
BLOCKS = 5
_MIX = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


def _fingerprint(text: str) -> np.ndarray:
    """Two 64-bit halves; zero for a text without words."""
    words = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > TERM_WORDS:
        parts = [hashes[i : len(hashes) - TERM_WORDS + 1 + i] for i in range(TERM_WORDS)]
        terms = (parts[0] * _MIX[0] + parts[1]) * _MIX[1] + parts[2]
    else:
        terms = np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    terms, counts = np.unique(terms, return_counts=True)
    weights = (1 + np.log2(counts)).astype(np.float32)
    votes = np.zeros(BITS, np.float64)
    for i in range(0, len(terms), 1 << 14):
        mixed = terms[i : i + (1 << 14)] * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[::-1]
        bits = np.unpackbits((mixed ^ (mixed >> np.uint64(32))).T.copy().view(np.uint8), axis=1)
        votes += weights[i : i + (1 << 14)] @ (bits.astype(np.float32) * 2 - 1)
    return np.packbits(votes > 0).view(np.int64)


def fingerprint(text: Column) -> Column:
    """The fingerprint as a struct of two longs. Equal texts have equal ones; null and empty texts have zero."""

    @F.arrow_udf("struct<high:bigint,low:bigint>")
    def simhash(texts: pa.Array) -> pa.Array:
        halves = np.array([_fingerprint(t.as_py() or "") for t in texts], np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(h) for h in halves.T], ["high", "low"])

    return simhash(text)


def as_hex(value: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(value[half]), 16, "0") for half in ("high", "low")]))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _masks(blocks: int) -> list[int]:
    """The bits of each block, the same in both halves of a fingerprint."""
    return [sum(1 << i for i in range(64) if i * blocks // 64 == n) for n in range(blocks)]


def _block_keys(value: Column, blocks: int, differing: int) -> Column:
    """Keys of all variants of each block with up to ``differing`` other bits. The low four bits are the block's number."""
    masks, flips = [], []
    for n, mask in enumerate(_masks(blocks)):
        bits = [(half, 1 << i) for half in (0, 1) for i in range(64) if mask >> i & 1]
        for size in range(differing + 1):
            for chosen in combinations(bits, size):
                flips.append([sum(bit for half, bit in chosen if half == side) for side in (0, 1)])
                masks.append((mask, n))
    mask, number = np.array(masks, np.uint64).T
    flip = np.array(flips, np.uint64).T

    @F.arrow_udf("array<bigint>")
    def keys(values: pa.Array) -> pa.Array:
        high, low = (half.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)[:, None] for half in values.flatten())
        mixed = ((high ^ flip[0]) & mask) * _MIX[0]
        mixed = ((mixed ^ (mixed >> np.uint64(32))) + ((low ^ flip[1]) & mask)) * _MIX[1]
        out = ((mixed ^ (mixed >> np.uint64(32))) << np.uint64(4) | number).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, len(mask), dtype=np.int32), out.ravel())

    return keys(value)


def near(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (``query``, ``found``) of different fingerprints within ``radius`` bits.

    Both tables have a ``fingerprint`` column; equal values count once.
    ``blocks`` is 2 to 16. Fewer blocks make the keys more selective for a
    wide radius, and add keys per query.
    """
    differing = radius // blocks
    keyed = [
        t.select("fingerprint").where("fingerprint is not null").distinct()
        .select(F.col("fingerprint").alias(name), F.explode(_block_keys(F.col("fingerprint"), blocks, bits)).alias("key"))
        for t, name, bits in ((queries, "query", differing), (fingerprints, "found", 0))
    ]
    query, found = F.col("query"), F.col("found")

    def within(n: int, mask: int) -> Column:
        bits = F.lit(mask - (mask >> 63 << 64))
        apart = [F.bit_count(query[half].bitwiseXOR(found[half]).bitwiseAND(bits)) for half in ("high", "low")]
        return F.when(apart[0] + apart[1] <= differing, n)

    # A pair may meet in several blocks; the first of them reports it.
    first = F.coalesce(*[within(n, mask) for n, mask in enumerate(_masks(blocks))])
    pairs = keyed[0].join(keyed[1], "key").where(distance(query, found).between(1, radius))
    return pairs.where(first == F.col("key").bitwiseAND(F.lit(15))).select("query", "found")


def neighbours(rows: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """What lies within ``radius`` bits of the fingerprints of rows that are ``asked``.

    ``near`` lists the other fingerprints, and ``n_near`` counts the other rows
    that have one of these or the same.
    """
    values = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.max("asked").alias("asked"))
    asked = values.where("asked")
    found = near(values, asked, radius, blocks).join(values.select(F.col("fingerprint").alias("found"), "n"), "found")
    same = asked.select("fingerprint", F.lit(None).alias("found"), F.col("n") - 1)
    others = found.select(F.col("query").alias("fingerprint"), "found", "n").union(same)
    return others.groupBy("fingerprint").agg(F.sum("n").alias("n_near"), F.collect_list("found").alias("near"))
