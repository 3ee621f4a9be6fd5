"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from starling.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def faults(rows: list[tuple]) -> list[str]:
    out, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        if not visible:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple], found: list[str]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair, by a search that tries cheaper and then smaller audits first."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        # What may follow depends on the last role alone.
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        moves = []
        for role in ("user", "assistant"):
            moves.append((3, "I", i, role, ""))
        if i < len(rows):
            _, role, text = rows[i]
            moves.append((4, "D", i + 1, None, None))
            if found[i] not in ("blank", "duplicate"):
                extra = 3 * (found[i] == "truncated")
                moves.append((extra, "K", i + 1, role, text))
                moves += [(3 + extra, "R", i + 1, r, text) for r in ("user", "assistant")]
        for more, edit, to, role, text in moves:
            if role is None:
                heapq.heappush(heap, (cost + more, audit + edit, to, roles, lines))
            elif re.fullmatch("s?(ua)*u?", roles + (role[:1] or "-")):
                heapq.heappush(heap, (cost + more, audit + edit, to, roles + role[:1], (*lines, f"{role}:{text}")))
    raise AssertionError("no repair")


def expected(rows: list[tuple]) -> tuple:
    found = faults(rows)
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(rows, found)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


@pytest.fixture(scope="module")
def turns() -> dict[int | None, list[tuple]]:
    rng = np.random.default_rng(4)
    texts = ["Yes.", "No", "Why?", " \t", "", "Go on! \n", "é…", None, *[f"Text {i}." for i in range(30)]]
    made: dict[int | None, list[tuple]] = {}
    for conv_id in [None, *range(150)]:
        n = int(rng.integers(1, 14))
        roles = ["user", "assistant"] * n if rng.random() < 0.6 else rng.choice(["user", "assistant", "system", "tool", ""], n)
        numbers = sorted(rng.integers(0, 16, n).tolist())
        made[conv_id] = [(t, str(r), texts[rng.integers(len(texts))]) for t, r in zip(numbers, roles)]
    made[200] = [(None, "user", "Hi."), (None, None, "x."), (3, "assistant", "Hello."), (3, "assistant", "Hello.")]
    made[201] = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(60) if i not in (20, 41)]
    made[202] = [(0, "system", "Be kind."), *[(i, "user", " ") for i in range(1, 40)], (40, "user", "Well?")]
    return made


@pytest.mark.parametrize("rows_in_a_chunk", [2, 4096])
def test_repair_equals_a_search_through_all_edits(spark, turns, rows_in_a_chunk):
    rows = [(c, *r, "clash") for c, conversation in turns.items() for r in conversation]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = conversations.repair_conversations(df, rows_in_a_chunk).collect()
    assert len(got) == len(turns)
    for row in got:
        ordered = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns[row["conv_id"]]]
        ordered.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        assert tuple(row)[1:] == expected(ordered), row["conv_id"]


def test_no_turns(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
