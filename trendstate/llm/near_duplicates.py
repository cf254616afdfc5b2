"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document's set holds its distinct runs of five words. Documents with equal
sets form a class, represented by its smallest id. MinHash samples of the
representatives are banded: representatives that agree on a whole band share a
bucket and are candidates. Each also has an odd sketch. It folds up to 4,096
more samples, the smallest value in each part of the hash range, into the parity
of the samples per bit; the XOR of two sketches has few ones when the sets are
alike. Candidates whose sketches are close are compared on their full sets.
Members of a bucket with up to 2,048 runs also bring 32 bits of each, which tell
pairs just under the threshold from linked ones where sketches cannot.

Members of a bucket are compared with its smallest id first. That joins most of
a large group of near copies. Members that are then still in different
components are compared in rounds, by their sketches and in blocks. In each
round a component proposes only its closest pairs with others. Confirmed ones
join components, refused ones are not proposed again, and the rounds end when
no close pair is left between components. So the pairs grow with the members
of a group and not with their square.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.llm.common import stored, text_of
from trendstate.llm.components import components

SHINGLE_WORDS = 5
BAND_ROWS = 4
BANDS = 32  # misses a pair of similarity 0.75 with a chance of 5 in a million
PARTS = 4096  # of the hash range, with one sample each for the sketch
SKETCH_BITS = 2048
MARGIN = 0.06  # over four standard deviations of the estimate from two sketches of sets that are not very large
DEVIATIONS = 4.5  # of the number of differing bits that sets of any size may have above its mean
SHORT = 2048  # runs of a set that is also compared by 32 bits of each
BLOCK = 500  # members of a bucket that one task compares with as many others
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _RANDOM.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words, A-Z lower-cased; a shorter text is one run."""
    words = text.encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = hashes[: len(words) - SHINGLE_WORDS + 1]
    for i in range(1, SHINGLE_WORDS):
        runs = _mix(runs) + hashes[i : len(words) - SHINGLE_WORDS + 1 + i]
    return np.unique(_mix(runs))


def _samples(runs: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    lowest = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(runs), 2048):
        np.minimum(lowest, np.multiply.outer(_FACTORS, runs[i : i + 2048]).min(axis=1), out=lowest)
    return _mix((lowest >> np.uint64(16)) + _SALTS)


def _odd_sketch(runs: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of filled parts of the hash range, and the parity of their smallest values per bit; ``runs`` is sorted."""
    parts = runs // np.uint64(2**64 // PARTS)
    lowest = runs[np.flatnonzero(np.diff(parts, prepend=np.uint64(PARTS)))]
    counts = np.bincount((_mix(lowest) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return len(lowest), np.packbits(counts & 1).view(np.int64)


def _short(sets: list[np.ndarray]) -> pa.Array:
    """The upper 32 bits of every run of each set, in their order; empty for sets with more than ``SHORT``."""
    kept = [runs if len(runs) <= SHORT else runs[:0] for runs in sets]
    ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, (np.concatenate([np.empty(0, np.uint64), *kept]) >> np.uint64(32)).astype(np.uint32).view(np.int32))


def short_runs(text: Column) -> Column:
    """The field ``short`` of ``signature`` alone."""

    @F.arrow_udf("array<int>")
    def short(texts: pa.Array) -> pa.Array:
        return _short([shingles(text.as_py() or "") for text in texts])

    return short(text)


def signature(text: Column, with_runs: bool = True) -> Column:
    """Size and digest of the set, its band keys, its odd sketch and the number of samples in that.

    ``short`` has the upper 32 bits of every run, in their order, unless there are more than ``SHORT``.
    It takes more room than all the rest, and is left out without ``with_runs``.
    """
    fields = "size:bigint,high:bigint,low:bigint,samples:bigint,bands:array<bigint>,sketch:array<bigint>"

    @F.arrow_udf(f"struct<{fields}{',short:array<int>' if with_runs else ''}>")
    def sign(texts: pa.Array) -> pa.Array:
        rows, bands, sketches, short = [], [], [], []
        for text in texts:
            runs = shingles(text.as_py() or "")
            digest = np.frombuffer(xxhash.xxh3_128_digest(runs.tobytes()), np.int64)
            sampled, sketch = _odd_sketch(runs)
            rows.append((len(runs), *digest.tolist(), sampled))
            samples = _samples(runs)
            keys = np.zeros(BANDS, np.uint64)
            for column in samples.reshape(BANDS, BAND_ROWS).T:
                keys = _mix(keys) + column
            bands.append(keys.view(np.int64))
            sketches.append(sketch)
            if with_runs:
                short.append(runs)
        lists = [
            pa.ListArray.from_arrays(np.arange(0, (len(rows) + 1) * n, n, np.int32), np.concatenate([np.empty(0, np.int64), *values]))
            for n, values in ((BANDS, bands), (SKETCH_BITS // 64, sketches))
        ]
        names = ["size", "high", "low", "samples", "bands", "sketch"]
        if with_runs:
            lists.append(_short(short))
            names.append("short")
        plain = [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T]
        return pa.StructArray.from_arrays(plain + lists, names)

    return sign(text)


def estimated_similarity(differing: np.ndarray, samples: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Jaccard similarity from the number of bits in which two odd sketches differ.

    ``samples`` and ``sizes`` are sums over the two sets. The estimate is
    right on average at ``percent`` hundredths, and too high below. One more match
    than seen is assumed, since in small sets a value may hide a shared one.
    """
    unshared = -SKETCH_BITS / 2 * np.log(1 - np.minimum(2 * differing / SKETCH_BITS, 0.999))
    parts_filled = PARTS * -np.expm1(-sizes / (1 + percent / 100) / PARTS)
    return ((samples - unshared) / 2 + 1) / parts_filled


def most_differing(samples: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits in which the sketches of sets alike to ``percent`` hundredths differ at most, by ``DEVIATIONS``."""
    alike, union = percent / 100, sizes / (1 + percent / 100)
    filled = PARTS * -np.expm1(-union / PARTS)
    unshared = np.maximum(samples - 2 * alike * filled, 0)
    even = np.exp(-2 * unshared / SKETCH_BITS)
    of_bits = SKETCH_BITS / 4 * (1 - even**2) - even**2 * unshared
    of_samples = 4 * even**2 * filled * alike * (1 - alike) * (1 - filled / np.maximum(union, 1))
    return SKETCH_BITS / 2 * (1 - even) + DEVIATIONS * np.sqrt(np.maximum(of_bits + of_samples, 0))


def _rows_of(structs: pa.Array) -> dict[str, np.ndarray]:
    """The fields of ``structs`` as arrays with one row for each struct, without lists of varying length."""
    columns = {field.name: column for field, column in zip(structs.type, structs.flatten()) if field.name not in ("refused", "short")}
    return {n: c.flatten().to_numpy().reshape(len(c), -1) if pa.types.is_list(c.type) else c.to_numpy() for n, c in columns.items()}


def _differing(x: dict[str, np.ndarray], y: dict[str, np.ndarray]) -> np.ndarray:
    """Bits in which the sketches of rows of ``x`` and ``y`` differ."""
    ones = np.bitwise_count((x["sketch"] ^ y["sketch"]).view(np.uint64))  # signed numbers would count the bits of their absolute value
    return ones.sum(axis=-1, dtype=np.int64)


def _close(x: dict[str, np.ndarray], y: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Whether sketches may belong to linked sets, for rows of ``x`` and ``y`` that numpy broadcasts against each other."""
    differing = _differing(x, y)
    samples, sizes = x["samples"] + y["samples"], x["size"] + y["size"]
    likeness = estimated_similarity(differing, samples, sizes, percent)
    return (likeness >= percent / 100 - MARGIN) | (differing <= most_differing(samples, sizes, percent))


class _Runs:
    """The ``short`` runs of a block's members, sorted, so that those shared with a set are found at once."""

    def __init__(self, members: pa.Array):
        lists = members.field("short")
        self.sizes = pc.list_value_length(lists).to_numpy()
        self.ends = np.append(0, np.cumsum(self.sizes))
        self.values = lists.flatten().to_numpy().view(np.uint32)
        order = np.argsort(self.values, kind="stable")
        self.ordered, self.owners = self.values[order], np.repeat(np.arange(len(lists)), self.sizes)[order]

    def of(self, at: int) -> np.ndarray:
        return self.values[self.ends[at] : self.ends[at + 1]]

    def shared(self, runs: np.ndarray) -> np.ndarray:
        """How many of ``runs`` each member has: never too few, and too many only where 32 bits agree by chance."""
        first, last = (np.searchsorted(self.ordered, runs, side) for side in ("left", "right"))
        n = last - first
        places = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.bincount(self.owners[places], minlength=len(self.sizes))


def _close_spokes(percent: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("boolean")
    def close(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(_close(_rows_of(x), _rows_of(y), percent), pa.bool_())

    return close


def _closest_pairs(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs (``a``, ``b``) of members of one bucket that are in different components and have close sketches.

    Pairs of members with ``short`` runs are left out if they share too few to be linked; without
    that column, sketches alone decide.
    Of the other pairs of each component, only the ``most`` closest that ``refused`` does not name are
    returned. A bucket is dealt into blocks of about ``BLOCK`` members, and each pair of blocks is one row.
    """
    columns = ["component", "differing", "a", "b"]

    @F.arrow_udf("array<struct<component:bigint,differing:bigint,a:bigint,b:bigint>>")
    def compare(xs: pa.Array, ys: pa.Array, same: pa.Array) -> pa.Array:
        out = []
        for i, one_block in enumerate(same.to_pylist()):
            refused = xs.slice(i, 1).flatten().field("refused").to_pylist()
            x, y = (_rows_of(side.slice(i, 1).flatten()) for side in (xs, ys))
            runs, other_runs = (_Runs(side.slice(i, 1).flatten()) for side in (xs, ys))
            found = [np.empty((4, 0), np.int64)]
            for at in range(len(x["doc_id"])):
                others = np.flatnonzero(y["component"] != x["component"][at])
                others = others[others > at] if one_block else others
                if refused[at]:
                    others = others[~np.isin(y["doc_id"][others], refused[at])]
                mine = {n: c[at] for n, c in x.items()}
                others = others[_close(mine, {n: c[others] for n, c in y.items()}, percent)]
                if len(own := runs.of(at)) and len(others):
                    common, size = other_runs.shared(own)[others], y["size"][others]
                    others = others[(other_runs.sizes[others] == 0) | (100 * common >= percent * (mine["size"] + size - common))]
                differing = _differing(mine, {"sketch": y["sketch"][others]})
                ids = np.full(len(others), mine["doc_id"]), y["doc_id"][others]
                found += [np.stack([np.full(len(others), mine["component"]), differing, *ids]), np.stack([y["component"][others], differing, *ids])]
            pairs = np.concatenate(found, axis=1)
            pairs = pairs[:, np.lexsort(pairs[::-1])]
            first = np.searchsorted(pairs[0], pairs[0])
            out.append([dict(zip(columns, p)) for p in pairs[:, np.arange(len(first)) - first < most].T.tolist()])
        return pa.array(out, pa.list_(pa.struct({c: pa.int64() for c in columns})))

    if "short" not in members.columns:
        members = members.withColumn("short", F.array().cast("array<int>"))
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    member = F.struct("doc_id", "component", "size", "samples", "sketch", "short", "refused")
    blocks = stored(dealt.groupBy("bucket", "block").agg(F.collect_list(member).alias("members")), "blocks")
    x, y = blocks.alias("x"), blocks.alias("y")
    both = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.block") <= F.col("y.block")))
    found = compare(F.col("x.members"), F.col("y.members"), F.col("x.block") == F.col("y.block"))
    # Members may share several buckets, and so give a pair more than once.
    ranked = both.select(F.inline(found)).distinct().withColumn("rank", F.row_number().over(Window.partitionBy("component").orderBy("differing", "a", "b")))
    return ranked.where(F.col("rank") <= most).select("a", "b").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have at least ``percent`` hundredths of their union in common."""

    @F.arrow_udf("boolean")
    def alike(x: pa.Array, y: pa.Array) -> pa.Array:
        out, known = [], lru_cache(100)(shingles)
        for s, t in zip(x, y):
            one, other = known(s.as_py()), known(t.as_py())
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * common >= percent * (len(one) + len(other) - common))
        return pa.array(out, pa.bool_())

    def of(table: DataFrame, side: str, value: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}"))

    both = pairs.join(of(texts, "a", "text"), "a").join(of(texts, "b", "text"), "b")
    return stored(both.where(alike("text_a", "text_b")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets are alike to ``percent`` hundredths.
    ``component_id`` is the smallest id reachable over links, and the document
    of that id is kept. Null, empty and blank texts are linked with nothing.
    Rows with a null id have a null ``component_id`` and are kept.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    signed = stored(narrow.select("doc_id", signature(F.col("text"), with_runs=False).alias("s")).select("doc_id", "s.*"), "signatures")
    worded = signed.where("size > 0 and doc_id is not null")
    classes = stored(worded.groupBy("high", "low").agg(F.min("doc_id").alias("first")), "classes")
    own = worded.join(classes.select(F.col("first").alias("doc_id"), "high", "low"), ["doc_id", "high", "low"], "left_semi")
    banded = own.select("doc_id", F.posexplode("bands").alias("band", "value")).select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("last > a").drop("last")
    shared = stored(banded.join(hubs, "bucket"), "buckets")

    candidates = shared.select("doc_id").distinct()
    sketches = stored(own.join(candidates, "doc_id", "left_semi").select("doc_id", "size", "samples", "sketch"), "sketches")
    texts = stored(narrow.join(candidates, "doc_id", "left_semi"), "candidate-texts")
    spokes = shared.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.struct("size", "samples", "sketch").alias(f"sketch_{side}"))
    close = spokes.join(of("a"), "a").join(of("b"), "b").where(_close_spokes(percent)("sketch_a", "sketch_b"))
    links = _linked(stored(close.select("a", "b"), "candidates"), texts, percent)

    found, refused, most, runs = components(links), stored(links.limit(0), "refused"), 4, None
    while True:
        labelled = shared.join(found, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", "a", F.coalesce("component", "doc_id").alias("component"))
        split = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
        # The smallest id of a bucket was compared with all others above.
        open_buckets = labelled.join(split, "bucket", "left_semi").where("doc_id > a").drop("a")
        if runs is None:  # components only grow, so later rounds have no other members
            compared = texts.join(open_buckets.select("doc_id").distinct(), "doc_id", "left_semi")
            runs = stored(compared.select("doc_id", short_runs(F.col("text")).alias("short")).distinct(), "runs")
        not_again = refused.union(refused.select("b", "a")).groupBy("a").agg(F.collect_list("b").alias("refused"))
        members = open_buckets.join(sketches, "doc_id").join(runs, "doc_id").join(not_again.withColumnRenamed("a", "doc_id"), "doc_id", "left")
        proposed = stored(_closest_pairs(members, percent, most), "candidates")
        if proposed.isEmpty():
            break
        confirmed = _linked(proposed, texts, percent)
        refused = stored(refused.union(proposed.join(confirmed, ["a", "b"], "left_anti")), "refused")
        found = components(found.toDF("a", "b").union(confirmed))
        # Components that stay apart have ever more pairs compared at a time, so the rounds stay few.
        most *= 32

    grouped = classes.join(found, F.col("first") == F.col("node"), "left").select("high", "low", F.coalesce("component", "first").alias("component_id"))
    out = signed.select("doc_id", "size", "high", "low").join(grouped, ["high", "low"], "left")
    component = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
