"""Repairing the structure of chat conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs. Edits keep a turn (``K``), give it another role (``R``), delete
it (``D``) or insert an empty one (``I``). The places between turns, each with
what may follow there, form a lattice. Bidirectional Dijkstra finds the
cheapest way through it; among equally cheap ways the least string of edits
counts.

Conversations of any length are cut into stretches of ``STRETCH`` turns. A
stretch is solved for every state in which it can begin and end, and neighbours
are then joined over their common state, some at a time, so no task holds the
turns of a long conversation. Equally cheap edits of a stretch between the same
states never continue each other, so the least parts give the least whole.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate.llm.common import stored
from trendstate.operators.ranking import number_rows

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
STRETCH = 200
JOINED = 32  # stretches joined at a time
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
ORDERLY = {"su", "ua", "au"}

Ways = dict[tuple[int, int], tuple[int, str, list[tuple[int, str]]]]


def _steps(rows: str, at: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits from a place of the lattice: letter, cost, next place and state. ``rows`` has a role and a fault for each turn."""
    turn = FOLLOWS[state].get("u") and "u" or "a"
    out = [("I", INSERT, at, FOLLOWS[state][turn])]
    if 2 * at < len(rows):
        role, fault = rows[2 * at], rows[2 * at + 1]
        out.append(("D", DELETE, at + 1, state))
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            out.append(("R", RELABEL + extra, at + 1, FOLLOWS[state][turn]))
            if role in FOLLOWS[state]:
                out.append(("K", extra, at + 1, FOLLOWS[state][role]))
    return out


@lru_cache(100_000)
def cheapest_edits(rows: str, begin: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the least cheapest edits of ``rows`` from state ``begin`` to one of ``ends``."""
    n = len(rows) // 2
    into: dict[tuple[int, int], list[tuple[str, int, int, int]]] = {}
    for at in range(n + 1):
        for state in FOLLOWS:
            for letter, cost, *to in _steps(rows, at, state):
                into.setdefault(tuple(to), []).append((letter, cost, at, state))
    # Keys: cost, turns passed (edits without cost always pass one), letters, place, state.
    heaps = [[(0, 0, "", 0, begin)], [(0, 0, "", n, end) for end in ends]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    # Crossings as cheap as the best one are all finished, so that the least letters win.
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = heaps[1][0][0] < heaps[0][0][0]
        cost, passed, letters, *node = heapq.heappop(heaps[side])
        node = tuple(node)
        if node in settled[side]:
            continue
        settled[side][node] = cost, letters
        for letter, more, at, state in [("", 0, *node), *(into.get(node, []) if side else _steps(rows, *node))]:
            longer = letter + letters if side else letters + letter
            if (at, state) in settled[not side]:
                other = settled[not side][at, state]
                whole = cost + more + other[0], other[1] + longer if side else longer + other[1]
                best = min(best or whole, whole)
            if letter and (at, state) not in settled[side]:
                heapq.heappush(heaps[side], (cost + more, n - at if side else at, longer, at, state))
    return best


def _ways(rows: str, first: bool, last: bool) -> Ways:
    """The least cheapest edits of a stretch between all states that matter, 4 being the end of a conversation."""
    goals = {4: COMPLETE} if last else {state: (state,) for state in FOLLOWS}
    found = {(b, goal): cheapest_edits(rows, b, ends) for b in ((0,) if first else FOLLOWS) for goal, ends in goals.items()}
    return {ends: (*way, [(ends[0], way[1])]) for ends, way in found.items() if way}


def _joined(left: Ways, right: Ways) -> Ways:
    """The least cheapest edits of two neighbouring stretches."""
    out: Ways = {}
    for (begin, middle), (cost, letters, parts) in left.items():
        for (start, end), (more, others, rest) in right.items():
            if start == middle:
                way = cost + more, letters + others, parts + rest
                out[begin, end] = min(out.get((begin, end), way), way)
    return out


PART = T.StructType().add("begin", T.IntegerType()).add("edits", T.StringType())
WAY = T.StructType().add("begin", T.IntegerType()).add("end", T.IntegerType()).add("cost", T.LongType()).add("edits", T.StringType())
WAYS = T.ArrayType(WAY.add("parts", T.ArrayType(PART)))
TURNS = T.ArrayType(T.StructType().add("role", T.StringType()).add("text", T.StringType()))


@F.udf(WAYS)
def _solved(rows, first, last):
    return [(*ends, *way) for ends, way in _ways(rows, first, last).items()]


@F.udf(WAYS)
def _all_joined(stretches):
    whole, *others = ({(w.begin, w.end): (w.cost, w.edits, [tuple(p) for p in w.parts]) for w in s.ways} for s in stretches)
    for other in others:
        whole = _joined(whole, other)
    return [(*ends, *way) for ends, way in whole.items()]


@F.udf(TURNS)
def _edited(turns, begin, edits):
    """The turns of a stretch after its edits."""
    state, left, out = begin, iter([t for t in turns for _ in range(t.copies)]), []
    for letter in edits:
        turn = next(left) if letter != "I" else None
        if letter == "D":
            continue
        new = "u" if "u" in FOLLOWS[state] else "a"
        role = turn.role if letter == "K" else {"u": "user", "a": "assistant"}[new]
        state = FOLLOWS[state][role[0]]
        out.append((role, turn.text if turn else ""))
    return out


@F.udf(T.LongType())
def _disorderly(roles):
    return sum(x + y not in ORDERLY for x, y in pairwise(roles))


def _faults(rows: DataFrame) -> DataFrame:
    """The distinct rows with their number of ``copies``, and the first ``fault`` of the first copy and of the others."""
    turn = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "role")
    distinct = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", F.md5("text"))
    again = distinct.groupBy("conv_id", "role", "digest").agg(F.min(turn).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    key = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("conv_id", "role", "digest")]
    joined = distinct.alias("r").join(again.alias("a"), key, "left").select("r.*", "first")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "b").when(F.col("first") < turn, "d").when(~last.isin(".", "!", "?"), "t").otherwise(".")
    return joined.withColumn("fault", fault).withColumn("later", F.when(last == "", "b").otherwise("d")).drop("digest", "first")


def repaired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by ``turn``, nulls first, then by role and text. Null roles
    and texts count as one blank. A turn is faulty when it is blank, or repeats
    the role and text of an earlier one, or does not end with a sentence; its
    first fault counts. Blank and repeated turns are always deleted, and one
    without an end costs 1 to keep. A null ``conv_id`` is a conversation too.

    Returns a row per conversation (``gaps`` in the turn numbers, numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours,
    ``cost`` and ``audit``, the letters of the edits), and the repaired turns as
    ``conv_id``, ``place``, a sortable struct, ``role`` and ``text``. Other columns of ``rows``
    are not used; an empty table gives two empty ones.
    """
    blank = lambda c: F.when(F.coalesce(c, F.lit("")) == "", " ").otherwise(F.col(c))
    narrow = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role").alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = number_rows(_faults(narrow), order, name="n").withColumn("stretch", F.floor(F.col("n") / STRETCH))
    initial = F.substring("role", 1, 1)
    code = F.concat(initial, "fault", F.repeat(F.concat(initial, "later"), (F.col("copies") - 1).cast("int")))
    turn = F.struct("n", "role", "text", "copies", code.alias("code"))
    stretches = stored(numbered.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(turn)).alias("turns")), "stretches")

    ends = stretches.groupBy("conv_id").agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"))
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    placed = stretches.alias("s").join(ends.alias("e"), same("s", "e")).select("s.*", "first", "last")
    codes = F.array_join("turns.code", "")
    ways = placed.select(
        "conv_id", (F.col("stretch") - F.col("first")).alias("at"),
        _solved(codes, F.col("stretch") == F.col("first"), F.col("stretch") == F.col("last")).alias("ways"),
    )
    longest = ends.agg(F.max(F.col("last") - F.col("first"))).first()[0] or 0
    while longest > 0:
        part = F.struct("at", "ways")
        grouped = ways.groupBy("conv_id", F.floor(F.col("at") / JOINED).alias("to")).agg(F.sort_array(F.collect_list(part)).alias("parts"))
        ways = stored(grouped.select("conv_id", F.col("to").alias("at"), _all_joined("parts").alias("ways")), "ways")
        longest //= JOINED
    edits = stored(ways.select("conv_id", F.explode("ways").alias("way")).select("conv_id", "way.cost", "way.edits", "way.parts"), "edits")

    parts = edits.select("conv_id", F.posexplode("parts").alias("at", "part"))
    matched = placed.alias("s").join(parts.alias("p"), same("s", "p") & (F.col("s.stretch") - F.col("s.first") == F.col("p.at")))
    turns = matched.select("s.conv_id", "at", F.posexplode(_edited("turns", "part.begin", "part.edits")).alias("i", "turn"))
    report = _report(numbered, stretches, initial).alias("r").join(edits.alias("e"), same("r", "e")).select("r.*", "e.cost", F.col("e.edits").alias("audit"))
    return report, turns.select("conv_id", F.struct("at", "i").alias("place"), "turn.role", "turn.text")


def _report(numbered: DataFrame, stretches: DataFrame, initial: Column) -> DataFrame:
    """Gaps, faults and illegal neighbours of each conversation."""
    later = F.col("copies") - 1
    having = lambda fault, more: F.sum(F.when(F.col("fault") == fault, 1).otherwise(0) + more).cast("bigint")
    counts = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        having("b", F.when(F.col("later") == "b", later).otherwise(0)).alias("blank"),
        having("d", F.when(F.col("later") == "d", later).otherwise(0)).alias("duplicate"),
        having("t", F.lit(0)).alias("truncated"),
    )
    roles = F.array_join(F.transform("turns", lambda t: F.repeat(F.substring(t["role"], 1, 1), t["copies"].cast("int"))), "")
    inside = stretches.select("conv_id", "stretch", roles.alias("roles"))
    edge = F.struct("stretch", F.substring("roles", 1, 1).alias("first"), F.substring("roles", -1, 1).alias("last"))
    joints = inside.groupBy("conv_id").agg(F.sum(_disorderly("roles")).alias("inside"), F.sort_array(F.collect_list(edge)).alias("edges"))
    between = F.size(F.filter("edges", lambda e, i: (i > 0) & ~F.concat(F.get("edges", i - 1)["last"], e["first"]).isin(*ORDERLY)))
    illegal = joints.select("conv_id", (F.col("inside") + between).alias("illegal"))
    return counts.alias("c").join(illegal.alias("i"), F.col("c.conv_id").eqNullSafe(F.col("i.conv_id"))).select("c.*", "illegal")
