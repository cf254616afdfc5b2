"""Periodic runs of words, found by recompression.

The word sequences of many texts form one symbol sequence. Blocks of equal
symbols and then pairs of neighbours are replaced by new symbols, in turns,
until all symbols differ. The levels are a run-length grammar in which equal
passages have equal symbols, apart from a few at their edges. So the longest
common extension of two places takes a walk up and down the levels. A run with
period ``q`` and four or more repetitions covers a multiple of ``3 * q`` whose
word comes again ``q`` words later; each such place is extended both ways.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REPETITIONS = 4
LEAST_WORDS = 6
BATCH_WORDS = 1 << 17  # texts are searched together up to this many words
QUERIES = 1 << 20  # places extended at a time


class Grammar:
    """Levels of a symbol sequence, and common extensions on it."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]] = []
        symbols = np.unique(symbols, return_inverse=True)[1]
        for turn in count():
            n = len(symbols)
            if n == 0 or symbols.max() == n - 1:  # symbols count from 0, so all differ
                return
            if turn % 2 == 0:
                right, begins = None, np.diff(symbols, prepend=-1) != 0
            else:
                mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
                right = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
                begins = np.append(True, ~(right[1:] & ~right[:-1]))
            starts = np.flatnonzero(begins)
            if len(starts) == n:
                continue
            sizes = np.diff(np.append(starts, n))
            others = sizes if right is None else np.where(sizes == 2, symbols[np.minimum(starts + 1, n - 1)] + 1, 0)
            parents = np.append(np.cumsum(begins) - 1, len(starts)).astype(np.int32)
            # Behind the last symbol stands an end that equals none.
            self.levels.append((np.append(symbols, -1).astype(np.int32), right, parents, np.append(starts, [n, n]).astype(np.int32)))
            symbols = np.unique(symbols[starts] * np.int64(n + 2) + others, return_inverse=True)[1]

    def extension(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The length of the longest common sequence that starts at both places, for each pair of different places."""
        query, a, b = np.arange(len(x)), x, y
        stopped = []
        for symbols, right, parents, firsts in self.levels:
            same = symbols[a] == symbols[b]
            if right is None:
                left_a, left_b = firsts[parents[a] + 1] - a, firsts[parents[b] + 1] - b
                step, ends = np.where(same, np.minimum(left_a, left_b), 0), ~same | (left_a != left_b)
            else:
                # A symbol of the right half ends a pair or stands alone; one of the left half starts its group.
                step, ends = same & right[np.minimum(a, len(right) - 1)], ~same
            a, b = a + step, b + step
            stopped.append((query[ends], a[ends]))
            stopped[-1] += (b[ends],)
            query, a, b = query[~ends], parents[a[~ends]], parents[b[~ends]]
        for (symbols, right, _, firsts), found in zip(self.levels[::-1], stopped[::-1]):
            size = np.minimum(firsts[np.minimum(a + 1, len(firsts) - 1)] - firsts[a], firsts[np.minimum(b + 1, len(firsts) - 1)] - firsts[b])
            a, b = firsts[a], firsts[b]
            step = np.where(symbols[a] == symbols[b], size if right is None else 1, 0)
            query, a, b = (np.concatenate(z) for z in zip((query, a + step, b + step), found))
        out = np.empty(len(x), np.int64)
        out[query] = a
        return out - x


def _candidates(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grids of all periods whose word comes again a period later, with the periods."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    places, periods, held = [], [], 0
    for period in range(1, int(sizes[0]) // REPETITIONS + 1):
        alive = np.searchsorted(-sizes, -REPETITIONS * period, side="right")
        grid = (sizes[:alive] - period - 1) // (3 * period) + 1
        ends = np.cumsum(grid)
        step = np.arange(ends[-1]) - np.repeat(ends - grid, grid)
        at = np.repeat(starts[:alive], grid) + 3 * period * step
        at = at[symbols[at] == symbols[at + period]]
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held > QUERIES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words, rows of start, length and smallest period of its runs, by start and then period."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    known: defaultdict[bytes, int] = defaultdict(count(len(texts)).__next__)
    # A symbol of its own follows each text, so nothing common extends over its end.
    symbols = np.concatenate([np.append(np.fromiter(map(known.__getitem__, w), np.int64, len(w)), i) for i, w in enumerate(texts)])
    found = [np.empty((0, 3), np.int64)]
    if sizes.max() >= LEAST_WORDS:
        forward, backward, n = Grammar(symbols), Grammar(symbols[::-1]), len(symbols)
        for at, period in _candidates(symbols, starts, sizes):
            before = backward.extension(n - at, n - at - period)
            length = before + period + forward.extension(at, at + period)
            long = length >= np.maximum(REPETITIONS * period, LEAST_WORDS)
            found.append(np.stack([at - before, length, period], axis=1)[long])
    runs = np.concatenate(found)
    # A run also has the multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(symbols)))
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def without_repetitions(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of each run only the first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)) if len(runs) else b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (``start``, ``length`` and ``period`` in words, from 0) and ``collapsed``, the text without their repetitions.

    A run is a stretch of words with a smallest period, at least four periods
    and six words long, that cannot be extended. Words are separated by ASCII
    white space. Null, empty and blank texts have no runs and collapse to an
    empty text.
    """
    run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed, group, held = [], [], [], 0
        for i, text in enumerate(texts):
            group.append((text.as_py() or "").encode().split())
            held += len(group[-1])
            if held > BATCH_WORDS or i == len(texts) - 1:
                found = find_runs(group)
                runs += found
                collapsed += map(without_repetitions, group, found)
                group, held = [], 0
        flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
        rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(run))
        offsets = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, rows)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search(text)
