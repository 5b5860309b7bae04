import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from placepulse.llm import conversation_repair as repair

SPACE = "[^\x20\x09-\x0D]"


def faults(rows):
    """First fault of each turn, from plain comparisons with those before."""
    out = []
    for i, (_, role, text) in enumerate(rows):
        seen = re.findall(SPACE, text)
        out.append("blank" if not seen else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                   else "truncated" if seen[-1] not in ".!?" else "")
    return out


def cheapest(roles, found):
    """(cost, letters, repaired turns as places and roles) by trying all edits, shortest paths aside."""
    best = {(0, ""): (0, "", ())}  # by turns read and roles so far, reduced to the last one
    frontier = {(0, "")}
    while frontier:
        new = set()
        for i, last in frontier:
            cost, letters, kept = best[i, last]
            moves = [(3, "I", r, None, i) for r in ("user", "assistant")]
            if i < len(roles):
                moves.append((4, "D", None, None, i + 1))
                if found[i] not in ("blank", "duplicate"):
                    more = 3 * (found[i] == "truncated")
                    moves += [(more, "K", roles[i], i, i + 1), *[(3 + more, "R", r, i, i + 1) for r in ("user", "assistant")]]
            for price, letter, role, source, to in moves:
                now = last if role is None else role[:1]
                if role is not None and (not now or last + now not in ("s", "u", "su", "ua", "au")):
                    continue
                step = cost + price, letters + letter, kept if role is None else (*kept, (source, role))
                if (to, now) not in best or step[:2] < best[to, now][:2]:
                    best[to, now] = step
                    new.add((to, now))
        frontier = new
    return min((best[len(roles), last] for last in ("", "a") if (len(roles), last) in best), key=lambda b: b[:2])


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    found = faults(rows)
    cost, letters, kept = cheapest([r[1] for r in rows], found)
    turns = {r[0] for r in rows} - {None}
    lines = "\n".join(f"{role}:{'' if i is None else rows[i][2]}" for i, role in kept)
    initials = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[found.count(n) for n in repair.FAULTS],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, letters,
            hashlib.sha256(lines.encode()).hexdigest())


def test_report_equals_trying_all_edits(spark):
    # Made-up turns, many of them damaged.
    rng, rows = random.Random(4), []
    for conv in [None, *range(-3, 250)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice([f"Turn {rng.random()}.", "Yes.", "Yes.", "No end", " \n", "", None, "Wait! \t", "Ünd so fort…"])
            rows += [(conv, rng.choice([turn, turn, turn + 2, None]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    rows += [(900, t, "tool", f"Note {t}.") for t in range(300)] + [(901, 5, "user", "Yes.")] * 200
    data = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in repair.report(data.repartition(5)).collect()}
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    assert found == {conv: expected(turns) for conv, turns in by_conv.items()}


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_chunks_side_by_side_equal_one_run(width):
    rng = np.random.default_rng(width)
    for kinds in (rng.integers(0, 10, 5000), np.full(700, 3), np.tile([1, 2], 400), np.full(500, repair.GONE)):
        kinds = np.append(kinds, repair.END)
        one, cost = repair.edits(kinds, len(kinds))
        many, same = repair.edits(kinds, width)
        assert (one == many).all() and (cost == same).all()


def test_long_conversations_pass_from_batch_to_batch(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(25_000)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair.report(data).collect()
    text = "\n".join(f"{r[2]}:{r[3]}" for r in rows)
    assert [(r.cost, r.audit, r.repaired_sha256) for r in found] == [(0, "K" * 25_000, hashlib.sha256(text.encode()).hexdigest())]
    assert repair.report(data.limit(0)).count() == 0
