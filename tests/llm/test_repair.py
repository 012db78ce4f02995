"""Cheapest repairs of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tillroll.llm import repair

VALID_START = re.compile(r"s?(ua)*u?")


def search(turns: list[tuple[str, str]]):
    """Least cost, its least audit and the repaired turns, by trying edits in the order of their cost."""
    heap, best = [(0, "", 0, ())], None
    seen: set[tuple] = set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] or "?" for r, _ in out)
        if best and cost > best[0]:
            break
        if not VALID_START.fullmatch(roles) or (audit, out) in seen:
            continue
        seen.add((audit, out))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit, out), (cost, audit, out))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, out + ((role, ""),)))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, out))
            if text.strip(" \t\n\v\f\r") and turns[at] not in turns[:at]:
                more = 0 if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else 5
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, out + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, out + ((new, text),)))
    return best


def test_repairs_equal_a_full_search(spark):
    draw = random.Random(4)
    # made-up turns: sound, blank, cut short and with unknown roles
    texts = ["Yes.", "No!  ", "Why?\n", "cut short", " \t", "", "é", "One. more"]
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", " "]
    conversations = {i: [(draw.choice(roles), draw.choice(texts[:3] * 3 + texts)) for _ in range(draw.randint(1, 5))] for i in range(150)}
    conversations |= {150: [("user", "a."), ("assistant", "b.")] * 1, 151: conversations[3], 152: [("user", "a."), ("assistant", "b.")]}
    rows = [(i, place * 2 + 5, role, text, "x") for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(table, ids).collect()}
    assert found.keys() == {*conversations, 999}
    assert tuple(found[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for i, turns in conversations.items():
        cost, audit, out = search(turns)
        row = found[i]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(), turns
        blank = sum(not t.strip(" \t\n") for _, t in turns)
        again = sum(bool(t.strip(" \t\n")) and turn in turns[:k] for k, turn in enumerate(turns) for t in [turn[1]])
        short = sum(bool(t.strip(" \t\n")) and turn not in turns[:k] and t.rstrip()[-1] not in ".!?" for k, turn in enumerate(turns) for t in [turn[1]])
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (len(turns) - 1, blank, again, short, illegal)


def test_nulls_and_a_long_conversation(spark):
    long = [(1, n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 30_001)]
    rows = long + [(2, None, "user", "First."), (2, None, None, None), (2, 3, "assistant", "Last."), (None, 1, "user", "Alone.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.repair_report(table, table).collect()}
    assert (found[1].cost, found[1].audit) == (0, "K" * 30_000)
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "DKK")
    assert (found[None].cost, found[None].audit) == (2, "D")
    assert repair.repair_report(table.limit(0), table.limit(0)).collect() == []
