"""SentencePiece BPE: encoding texts to token ids and back.

Words are encoded once each and many at a time, as one flat array of symbols.
Each round finds the best pair of every word and merges all its places, the
leftmost first where they overlap. Finished words leave the array, and the
rounds end when no pair is left. Where a merge could give a pair that comes
before the next place of the same pair, the word is finished by a heap, one
merge at a time.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
LATIN = "A-Za-zÀ-ɏ"
# Words cut where Latin letters meet other characters, for models without pieces across such places.
WORD_PART = re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+")
ACROSS = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file
NO_PAIR = np.int64(2**63 - 1)
CACHED_BYTES = 64 << 20
SLOT_BITS = 19


def read_model(path: str | None = None) -> bytes:
    """The contents of a model file; by default the 32,000-piece one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


class Codec:
    """Encodes and decodes with one model: BPE with byte fallback, a blank put first, and no other normalisation."""

    def __init__(self, model: bytes):
        parts = list(_fields(model))
        trainer, normalizer = (dict(_fields(dict(parts).get(n, b""))) for n in (2, 3))
        listed = [dict(_fields(value)) for number, value in parts if number == 1]
        kinds = [piece.get(3, NORMAL) for piece in listed]
        texts = [piece[1].decode() for piece in listed]
        plain = trainer.get(3) == 2 and trainer.get(35) and normalizer.get(3, 1) and not normalizer.get(2) and normalizer.get(4) == 0
        if not plain or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or any(re.search(f"[^{SPACE}]{SPACE}", t) for t in texts):
            raise ValueError("only BPE models with byte fallback, plain white space and no user-defined pieces are supported")
        self.size = len(texts)
        self.ids = {text: i for i, (text, kind) in enumerate(zip(texts, kinds)) if kind == NORMAL}
        self.byte_ids = [i for i, kind in enumerate(kinds) if kind == BYTE]
        # A character that is no piece is a symbol after all pieces.
        self.symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        scores = np.array([struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in listed])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self.pairs: dict[tuple[int, int], int] = {}
        self.cascades = np.zeros(self.size, bool)  # merging this piece can give a pair that is not after it
        for text, i in self.ids.items():
            for cut in range(1, len(text)):
                left, right = self._symbol(text[:cut]), self._symbol(text[cut:])
                if left is not None and right is not None:
                    self.pairs[left, right] = ranks[i] << 32 | i
                    for half in (left, right):
                        if half < self.size and ranks[i] <= ranks[half]:
                            self.cascades[half] = True
        self.part = WORD if any(map(ACROSS.search, self.ids)) else WORD_PART
        keys = np.array([left << 32 | right for left, right in self.pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NO_PAIR)
        self.pair_values = np.append(np.array(list(self.pairs.values()), np.int64)[order], NO_PAIR)
        # Most pairs are found, or found missing, at their slot. Where pairs share one, the sorted keys decide.
        slots = _slots(self.pair_keys[:-1])
        self.slots = np.full(1 << SLOT_BITS, len(keys), np.int32)
        self.slots[slots] = np.arange(len(keys))
        self.shared = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        raw = [t.replace(SPACE, " ").encode() if k == NORMAL else b"" for t, k in zip(texts, kinds)]
        for byte, i in enumerate(self.byte_ids):
            raw[i] = bytes([byte])
        for i, kind in enumerate(kinds):
            if kind == UNKNOWN:
                raw[i] = trainer.get(44, " ⁇ ".encode())
        self.raw = pa.array(raw, pa.binary())
        self.words: dict[str, bytes] = {}
        self.cached = 0

    def _symbol(self, text: str) -> int | None:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _values(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id (in the lower half) of the piece that each pair merges to."""
        key = left.astype(np.int64) << 32 | right
        slots = _slots(key)
        at = self.slots[slots]
        unsure = np.flatnonzero(self.shared[slots])
        at[unsure] = np.searchsorted(self.pair_keys, key[unsure])
        return np.where(self.pair_keys[at] == key, self.pair_values[at], NO_PAIR)

    def _one_by_one(self, symbols: list[int]) -> list[int]:
        """Merges a word's best pair, the leftmost of equals, until none is left; merged symbols become -1."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (value := self.pairs.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(heap, (value >> 32, left, value & 0xFFFFFFFF, symbols[left], symbols[right]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, left, piece, x, y = heapq.heappop(heap)
            right = after[left]
            if symbols[left] == x and right < len(symbols) and symbols[right] == y:
                symbols[left], symbols[right], after[left] = piece, -1, after[right]
                if after[left] < len(symbols):
                    before[after[left]] = left
                offer(before[left], left)
                offer(left, after[left])
        return symbols

    def _merged(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as the bytes of an int32 array."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word, place = np.repeat(np.arange(len(words)), sizes), np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def pair_values(at: np.ndarray) -> np.ndarray:
            """Values of the pairs that start at ``at``; the last symbol of a word starts none."""
            following = np.minimum(at + 1, len(symbols) - 1)
            inside = (word[at] == word[following]) & (at < following)
            return np.where(inside, self._values(symbols[at], symbols[following]), NO_PAIR)

        values = pair_values(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(values, starts)
            hits = (values >> 32 == np.repeat(best >> 32, lengths)) & (values != NO_PAIR)
            risky = np.logical_or.reduceat(hits & self.cascades[np.where(hits, values & 0xFFFFFFFF, 0)], starts)
            risky &= np.add.reduceat(hits, starts, dtype=np.int64) > 1
            for i in np.flatnonzero(risky):
                part = slice(starts[i], starts[i] + lengths[i])
                symbols[part] = self._one_by_one(symbols[part].tolist())
            ended = np.repeat(risky | (best == NO_PAIR), lengths)
            done.append((place[ended], symbols[ended]))
            # Of overlapping places, every second one counts, from the left.
            at = np.flatnonzero(hits & ~ended)
            new_run = np.diff(at, prepend=-2) > 1
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = values[at] & 0xFFFFFFFF
            kept = ~ended
            kept[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, place, values, changed = symbols[kept], word[kept], place[kept], values[kept], changed[kept]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            values[again] = pair_values(again)
        places, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(places[ids >= 0])
        places, ids = places[ids >= 0][order], ids[ids >= 0][order]
        cuts = np.searchsorted(places, np.append(0, np.cumsum(sizes))).tolist()
        raw, strange = ids.tobytes(), ids >= self.size
        out = [raw[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
        for i in set((np.searchsorted(cuts, np.flatnonzero(strange), side="right") - 1).tolist()):
            spelt: list[int] = []
            for x in ids[cuts[i] : cuts[i + 1]].tolist():
                spelt += [x] if x < self.size else [self.byte_ids[b] for b in chr(x - self.size).encode()]
            out[i] = np.array(spelt, np.int32).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Encodings of words are kept for later calls, up to ``CACHED_BYTES``."""
        rows = [self.part.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.cached > CACHED_BYTES:
            self.words.clear()
            self.cached = 0
        new = list(set().union(*rows) - self.words.keys())
        if new:
            self.words.update(zip(new, self._merged(new)))
            self.cached += sum(map(len, new)) * 6 + 150 * len(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, row)), np.int32) for row in rows]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of the ranges of ``ids`` between consecutive ``ends``."""
        taken = self.raw.take(pa.array(ids))
        if not len(ids):
            return [""] * (len(ends) - 1)
        offsets, data = np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1], taken.buffers()[2].to_pybytes()
        cuts = offsets[ends].tolist()
        parts = (data[a + (data[a : min(a + 1, b)] == b" ") : b] for a, b in zip(cuts, cuts[1:]))
        return [part.decode("utf-8", "replace") for part in parts]


@cache
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text as an array, without marks for begin and end; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec, out = _codec(model), [np.empty(0, np.int32)]
        for i in range(0, len(texts), 1024):
            out += codec.encode([t or "" for t in texts[i : i + 1024].to_pylist()])
        return pa.ListArray.from_arrays(np.cumsum([len(x) for x in out]).astype(np.int32), np.concatenate(out))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that an array of token ids stands for; a null array gives an empty text."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)))
        return pa.array(_codec(model).decode(rows.flatten().to_numpy(), ends), pa.string())

    return text(ids)
