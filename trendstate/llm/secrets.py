"""Secret scans through a trigram index.

Every rule's regular expression yields a Boolean query over the trigrams that
any match must contain. Texts are indexed in segments: for each trigram that a
query names, a bitmap of the segment's texts that hold it. Combining bitmaps
gives each rule's candidates, and only those are searched with the expression.
A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_BYTES = 4 << 20
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``least`` is the shortest length of ``group`` that counts as a secret."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Public formats of keys and tokens.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("repo_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[A-Za-z0-9+.-]++://[^\s/:@]+:[^\s/:@]+@"),  # each run is tried once, at its start
)


# A query is True (any text may match), a trigram, or ("and" | "or", queries).
def _all_of(parts: list) -> object:
    parts = [p for p in parts if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any_of(parts: list) -> object:
    return True if True in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _holds(text: str) -> object:
    raw = text.encode().lower()
    return _all_of([raw[i : i + 3] for i in range(len(raw) - 2)])


def _expand(op: str, arg, limit: int = 64) -> set[str] | None:
    """All strings that one parsed item matches, or None if they are too many to list."""
    if op == "LITERAL":
        return {chr(arg)}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c) for _, c in arg}
    if op == "SUBPATTERN":
        return _strings(arg[-1], limit)
    if op == "BRANCH":
        found = [_strings(branch, limit) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if op == "MAX_REPEAT" and arg[1] <= 8:
        one = _strings(arg[2], limit)
        if one is not None and len(one) ** arg[1] <= limit:
            return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(one, repeat=n)}
    return None


def _strings(items, limit: int) -> set[str] | None:
    out = {""}
    for op, arg in items:
        more = _expand(str(op), arg, limit)
        if more is None or len(out) * len(more) > limit:
            return None
        out = {a + b for a in out for b in more}
    return out


def _query(items) -> object:
    needed, known = [], {""}
    for op, arg in items:
        more = _expand(str(op), arg)
        if more is not None and len(known) * len(more) <= 64:
            known = {a + b for a in known for b in more}
            continue
        needed.append(_any_of([_holds(s) for s in known]))
        known = more or {""}
        if more is None and str(op) == "SUBPATTERN":
            needed.append(_query(arg[-1]))
        elif more is None and str(op) == "BRANCH":
            needed.append(_any_of([_query(branch) for branch in arg[1]]))
        elif more is None and str(op) in ("MAX_REPEAT", "MIN_REPEAT") and arg[0]:
            needed.append(_query(arg[2]))
    return _all_of([*needed, _any_of([_holds(s) for s in known])])


@cache
def trigram_query(pattern: str) -> object:
    """The trigrams (lower-cased UTF-8) that every match of ``pattern`` contains."""
    return _query(re._parser.parse(pattern))


def _trigrams(query: object) -> Iterator[bytes]:
    if isinstance(query, bytes):
        yield query
    elif query is not True:
        for part in query[1]:
            yield from _trigrams(part)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.rows = {t: i for i, t in enumerate(sorted({t for *_, q in self.rules for t in _trigrams(q)}), 1)}
        self.row_of = np.zeros(1 << 24, np.uint16)
        for t, i in self.rows.items():
            self.row_of[int.from_bytes(t)] = i

    def index(self, texts: list[bytes]) -> np.ndarray:
        """One row per indexed trigram, one column per text; row 0 is unused."""
        # Newlines between texts only form trigrams with a newline, which no rule asks for.
        joined = np.frombuffer(b"\n\n".join(texts).lower() + b"\n\n", np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        code = joined[:-2].astype(np.uint32)
        for shifted in (joined[1:-1], joined[2:]):
            code <<= 8
            code |= shifted
        row = self.row_of[code]
        at = np.flatnonzero(row)
        postings = np.zeros((len(self.rows) + 1, len(texts)), bool)
        postings[row[at], np.searchsorted(ends, at, "right")] = True
        return postings

    def candidates(self, query: object, postings: np.ndarray) -> np.ndarray:
        if query is True:
            return np.ones(postings.shape[1], bool)
        if isinstance(query, bytes):
            return postings[self.rows[query]]
        combine = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([self.candidates(part, postings) for part in query[1]])

    def scan(self, texts: list[str]) -> list[list[dict]]:
        postings = self.index([t.encode() for t in texts])
        found: list[list[dict]] = [[] for _ in texts]
        for rule, regex, query in self.rules:
            for i in np.flatnonzero(self.candidates(query, postings)):
                for m in regex.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append({"kind": rule.kind, "start": m.start(), "end": m.end()})
        for spans in found:
            spans.sort(key=lambda s: s["start"])  # stable: ties stay in the order of the rules
        return found


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets in a text as an array of kind, start and end (code points, end exclusive).

    Spans are ordered by start, then by the order of ``rules``, and do not
    overlap within a kind. Null and empty texts give an empty array.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        scanner, found, segment, held = _scanner(rules), [], [], 0
        for text in texts:
            segment.append(text.as_py() or "")
            held += len(segment[-1])
            if held >= SEGMENT_BYTES:
                found += scanner.scan(segment)
                segment, held = [], 0
        if segment:
            found += scanner.scan(segment)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return find(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
