"""Byte-level BPE: encoding texts to token ids and back.

A text is cut by the split pattern, and each piece is encoded on its own. A
segment tree over the piece's byte positions holds the rank of the pair that
starts at each position. Its root names the lowest rank, and a walk down finds
the leftmost pair of that rank. A merge changes the pair at the merged
position, at its right neighbour and at its left neighbour, so it costs three
updates of logarithmic length. Short pieces are encoded many at a time, with
one row of a matrix as the tree of each.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 128
CACHED_BYTES = 80 << 20
PART = 1 << 19  # bytes of text to encode, or ids to decode, at a time


def read_vocabulary(path: str | None = None) -> bytes:
    """The contents of a rank file; by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


class Codec:
    """Encodes and decodes with one vocabulary: lines of a base64 token and its rank, which is also its id."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in vocabulary.splitlines() if line)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        keys = np.fromiter(self.pairs, np.int64, len(self.pairs))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.int64(2**63 - 1))
        self.pair_ranks = np.append(np.fromiter(self.pairs.values(), np.int32, len(keys))[order], NO_PAIR)
        # Ids are kept as the bytes of int32 arrays: compact, and joined quickly.
        self.pieces: dict[str, bytes] = {}
        self.cached = 0
        self.last: tuple[pa.Array, pa.ListArray] | None = None

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def _merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encodes pieces of at most ``width`` bytes, a power of two."""
        n, sizes = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        # Position ``width`` stands for "no neighbour"; its id forms no pair.
        ids = np.full((n, width + 1), -1, np.int32)
        ids[:, :width] = np.where(place < sizes[:, None], self.byte_ids[raw], -1)
        after = np.minimum(np.arange(1, width + 2), width) + np.zeros((n, 1), np.int64)
        before = np.arange(-1, width) + np.zeros((n, 1), np.int64)
        before[:, 0] = width
        tree = np.full((n, 2 * width), NO_PAIR, np.int32)
        tree[:, width:-1] = np.where(ids[:, 1:width] >= 0, self._pair_ranks(ids[:, : width - 1], ids[:, 1:width]), NO_PAIR)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        # From here on, places are counted through all pieces: flat arrays are read and written faster.
        flat, ids, after, before, levels = tree.ravel(), ids.ravel(), after.ravel(), before.ravel(), range(width.bit_length() - 1)

        def update(trees: np.ndarray, at: np.ndarray, rank: np.ndarray | np.int32) -> None:
            node = at + width
            flat[trees + node] = rank
            for _ in levels:
                node = node >> 1
                left = trees + 2 * node
                flat[trees + node] = np.minimum(flat[left], flat[left + 1])

        trees = np.flatnonzero(tree[:, 1] != NO_PAIR) * 2 * width
        while len(trees):
            best, node = flat[trees + 1], np.ones(len(trees), np.int64)
            for _ in levels:
                node *= 2
                node += flat[trees + node] != best
            at, row = node - width, trees // (2 * width) * (width + 1)
            gone = after[row + at]
            follows, precedes = after[row + gone], before[row + at]
            ids[row + at], ids[row + gone] = best, -1
            after[row + at], before[row + follows] = follows, at
            update(trees, gone, NO_PAIR)
            update(trees, at, np.where(follows < width, self._pair_ranks(best, ids[row + follows]), NO_PAIR))
            has = precedes < width
            update(trees[has], precedes[has], self._pair_ranks(ids[(row + precedes)[has]], best[has]))
            trees = trees[flat[trees + 1] != NO_PAIR]
        found = ids.reshape(n, width + 1)[:, :width]
        counts = np.cumsum((found >= 0).sum(axis=1))
        values = found[found >= 0].tobytes()
        return [values[4 * a : 4 * b] for a, b in zip([0, *counts[:-1].tolist()], counts.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, with lists."""
        n, none = len(piece), int(NO_PAIR)
        width = 1 << (n - 1).bit_length()
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before, rank = list(range(1, n + 1)), list(range(-1, n)), self.pairs.get
        tree = [none] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = rank(ids[i] << 32 | ids[i + 1], none)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                lowest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while (best := tree[1]) != none:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != best)
            at = node - width
            gone = after[at]
            follows, precedes = after[gone], before[at]
            ids[at], ids[gone], after[at], before[follows] = best, -1, follows, at
            update(gone, none)
            update(at, rank(best << 32 | ids[follows], none) if follows < n else none)
            if precedes >= 0:
                update(precedes, rank(ids[precedes] << 32 | best, none))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _learn_pieces(self, pieces: set[str]) -> None:
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces - self.pieces.keys():
            raw = piece.encode()
            self.cached += 4 * len(raw) + 150
            if len(raw) > LONG_PIECE:
                self.pieces[piece] = self._merge_long(raw)
            else:
                names, group = by_width.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), ([], []))
                names.append(piece)
                group.append(raw)
        for width, (names, group) in by_width.items():
            step = (1 << 19) // width
            for i in range(0, len(group), step):
                self.pieces.update(zip(names[i : i + step], self._merge_many(group[i : i + step], width)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text. Encodings of pieces are kept for later calls, up to ``CACHED_BYTES``.

        Pieces take many times the memory of their text, so texts are cut some ``PART`` bytes at a time.
        """
        ids, ends = bytearray(), [0]
        read = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.unique(read // PART, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            rows = [SPLIT.findall(text or "") for text in texts[start:end].to_pylist()]
            if self.cached > CACHED_BYTES:
                self.pieces.clear()
                self.cached = 0
            self._learn_pieces(set().union(*rows))
            for row in rows:
                ids += b"".join(map(self.pieces.__getitem__, row))
                ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(np.frombuffer(ids, np.int32)))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes that the ranges of ``ids`` between consecutive ``ends`` stand for."""
        data, offsets = bytearray(), np.zeros(len(ends), np.int32)
        for start in range(0, len(ids), PART):
            # The data of the taken tokens lies joined in one buffer, so only its offsets are new.
            taken = self.tokens.take(pa.array(ids[start : start + PART], pa.int32()))
            at = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1]
            here = slice(*np.searchsorted(ends, [start + 1, start + len(taken) + 1]))
            offsets[here] = len(data) + at[ends[here] - start]
            data += memoryview(taken.buffers()[2])[: at[-1]]
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@cache
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text as an array; a null or empty text has none. Special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        # Spark asks for the ids again to decode them, so those of the last batch are kept until then.
        codec = _codec(vocabulary)
        last, codec.last = codec.last, None
        if last and last[0].equals(texts):
            return last[1]
        del last
        encoded = codec.encode(texts)
        codec.last = texts, encoded
        return encoded

    return ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The UTF-8 bytes that an array of token ids stands for; a null array gives no bytes."""

    @F.arrow_udf("binary")
    def raw(rows: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)))
        return _codec(vocabulary).decode(rows.flatten().to_numpy(), ends)

    return raw(ids)
