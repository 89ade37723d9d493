"""Repair of conversations against a search through all sequences of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tablekit.llm import conversations
from tablekit.llm.conversations import plan_repair, repair_conversations, report_repairs


def slow(rows):
    """Faults and the cheapest repair of one conversation, by trying all edits with up to as many insertions as needed."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        ending = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    # States: (roles so far, row, cost, audit, repaired); roles must stay a prefix of a legal order.
    ways = [("", 0, 0, "", ())]
    while ways:
        grown = []
        for roles, at, cost, audit, lines in ways:
            if best and (cost, audit) > best[:2]:
                continue
            if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
                best = min(x for x in (best, (cost, audit, lines)) if x)
            options = [(0, "I", r, "", 3) for r in ("user", "assistant")]
            if at < len(rows):
                _, _, role, text = rows[at]
                options.append((1, "D", None, None, 4))
                if faults[at] in ("", "truncated"):
                    more = 3 * (faults[at] == "truncated")
                    options += [(1, "K", role, text, more), *((1, "R", r, text, 3 + more) for r in ("user", "assistant"))]
            for ahead, edit, role, text, more in options:
                new = roles if role is None else roles + (role[:1] or "-")
                if cost + more <= 4 * len(rows) and re.fullmatch("(s?(ua)*u?)?", new):
                    grown.append((new, at + ahead, cost + more, audit + edit, lines if role is None else (*lines, f"{role}:{text}")))
        ways = grown
    turns = {t for known, t, _, _ in rows if known}
    pairs = ["".join(p) for p in itertools.pairwise(r[2][:1] or "-" for r in rows)]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(best[2]).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1], digest)


@pytest.mark.parametrize("stretch", [2, 256])
def test_equals_trying_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "_STRETCH", stretch)
    rng = random.Random(2)
    talks = {}
    for number in range(150):
        roles = rng.choices(["user", "assistant", "system", "", "tool", None], [6, 6, 2, 1, 1, 1], k=rng.randint(1, 5))
        talks[number] = [(rng.choice([None, n, n, n, n + 2]), role, rng.choice(["Yes.", "Yes.", "No!", f"Is it {n}?", "Well", " \n", None])) for n, role in enumerate(roles)]
    talks[None] = [(1, "user", "Hello."), (2, "assistant", "Hello."), (2, "assistant", "Hello.")]
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    assert {r["conv_id"]: tuple(r)[1:] for r in report_repairs(frame).collect()} == {i: slow(turns) for i, turns in talks.items()}
    assert report_repairs(frame.limit(0)).isEmpty() and repair_conversations(frame.limit(0)).isEmpty()


def test_stretches_give_the_repair_of_the_whole():
    rng = random.Random(4)
    for _ in range(200):
        turns = "".join(rng.choices("uasoUASOd", [9, 9, 1, 1, 2, 2, 1, 1, 2], k=rng.randint(2, 40)))
        cuts = sorted(rng.sample(range(1, len(turns)), k=min(3, len(turns) - 1)))
        parts = tuple(turns[a:b] for a, b in itertools.pairwise([0, *cuts, len(turns)]))
        join = lambda plan: (plan[0], "".join(e for e, _ in plan[1]), "".join(r for _, r in plan[1]))
        assert join(plan_repair(parts)) == join(plan_repair((turns,)))


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello."), (1, 3, "user", "Bye."), (1, 3, "user", "Bye."), (2, 5, "user", " ")]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("conv_id", "stretch", "step").collect()
    # Deleting the second copy is needed; an insertion comes before a change of role where both cost the same.
    assert [(r["edit"], r["turn"], r["role"], r["text"]) for r in got] == [
        ("K", 0, "system", "Be kind."),
        ("K", 1, "user", "Hello?"),
        ("I", None, "assistant", ""),
        ("K", 2, "user", "Hello."),
        ("R", 3, "assistant", "Bye."),
    ]
