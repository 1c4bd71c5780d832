import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from crumbline.llm import chat_repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows):
    """Searches all edits in order of cost, then letters: ``cost, audit, roles and texts``."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, k, state, said = heapq.heappop(queue)
        if k == len(rows) and state in ("", "a"):
            return cost, audit, [f"{role}:{text}" for role, text in said]
        if (k, state) in done:
            continue
        done.add((k, state))
        for new in "ua":
            if (state, new) in NEXT:
                heapq.heappush(queue, (cost + 5, audit + "I", k, new, (*said, (ROLES[new], ""))))
        if k < len(rows):
            role, text, fault = rows[k]
            heapq.heappush(queue, (cost + 2, audit + "D", k + 1, state, said))
            if fault in (None, "truncated"):
                for new in "ua":
                    if (state, new) in NEXT:
                        heapq.heappush(queue, (cost + 1 + 5 * (fault is not None), audit + "R", k + 1, new, (*said, (ROLES[new], text))))
                if (state, role[:1]) in NEXT:
                    heapq.heappush(queue, (cost + 5 * (fault is not None), audit + "K", k + 1, role[:1], (*said, (role, text))))


def brute_force(messages):
    chats = defaultdict(list)
    for conv, turn, role, text in messages:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, said in chats.items():
        rows, seen = [], set()
        for _, _, role, text in sorted(said):
            mark = text.strip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not mark else "duplicate" if (role, text) in seen else "truncated" if mark not in ".!?" else None
            seen.add((role, text))
            rows.append((role, text, fault))
        turns = {t for known, t, _, _ in said if known}
        faults = [f for _, _, f in rows]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit, lines = cheapest(rows)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("bits", [12, 1])
def test_repair_equals_full_search(spark, monkeypatch, bits):
    monkeypatch.setattr(chat_repair, "PIECE_BITS", bits)
    rng = random.Random(bits)
    # Made-up messages, a turn of its own for each so that their order is fixed.
    text = lambda: rng.choice(["Yes.", "No!", "Why?", "cut", "", " \n", None, f"Text {rng.random()}.", f"Text {rng.random()}. \t", "é."])
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
    rows = [(c, t, role(), text()) for c in [None, *range(150)] for t in rng.sample([None, *range(14)], rng.randrange(1, 12))]
    rows += [(999, t, "user", "Same.") for t in range(40)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    report, repaired = chat_repair.repair(frame)
    got = {r[0]: tuple(r[1:]) for r in chat_repair.digests(report, repaired).collect()}
    assert got == brute_force(rows)


def test_repair_of_nothing(spark):
    report, repaired = chat_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
