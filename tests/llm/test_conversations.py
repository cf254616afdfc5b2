"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from trendstate.llm import conversations


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and result of the cheapest edits, by trying edits in the order of their cost."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, best, done = [(0, "", 0, ())], None, set()
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        roles = "".join(role[0] for role, _ in out)
        if best and cost > best[0]:
            return best
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:], len(roles) > 0, letters) in done:
            continue
        done.add((at, roles[-1:], len(roles) > 0, letters))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters, list(out)), (cost, letters, list(out)))
        if letters.count("I") < 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2, letters + "I", at, (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, out))
            if faults[at] not in ("b", "d"):
                role, text = turns[at]
                more = faults[at] == "t"
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 2, letters + "R", at + 1, (*out, (new, text))))
    return best


@pytest.mark.parametrize("stretch", [2, 200])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "JOINED", 2)
    rng, given = random.Random(5), {}
    for conv in [None, *range(60)]:
        size = rng.choice([1, 2, 3, 4, 5, 6])
        turns = [(i, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["A.", "B!", "C", " ", "D?", "é "])) for i in range(size)]
        given[conv] = turns + turns[:1] * rng.choice([0, 0, 2])
    rows = [(conv, turn, role, text, "x") for conv, turns in given.items() for turn, role, text in turns]
    rng.shuffle(rows)
    report, repaired = conversations.repaired(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string"))
    got = {r.conv_id: r for r in report.collect()}
    texts: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == set(given)
    for conv, turns in given.items():
        ordered = [(role, text) for _, role, text in sorted(turns)]
        cost, audit, want = plain_repair(ordered)
        assert (got[conv].cost, got[conv].audit, texts.get(conv, [])) == (cost, audit, want)
        initials = [role[0] for role, _ in ordered]
        assert got[conv].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_faults_are_counted_and_gaps_found(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "cut off"), (1, 5, "assistant", " \n"),
        (2, None, "user", "A?"), (2, None, "assistant", "B."),
    ]
    report, repaired = conversations.repaired(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in report.collect()}
    # Turns are sorted by text too: the blank assistant turn comes before the one cut off.
    assert got == {1: (3, 2, 2, 1, 13, "DKDDDK"), 2: (0, 0, 0, 0, 4, "IKKI")}
    assert sorted((r.conv_id, r.place.i, r.role, r.text) for r in repaired.collect())[:2] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "cut off")]


def test_no_rows(spark):
    report, repaired = conversations.repaired(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert report.count() == repaired.count() == 0
