"""Repair of conversations: the cheapest edits after which roles alternate.

A repaired conversation has no turns, or an optional system turn and then pairs of a user's and an assistant's
turn. Finding the edits is a deduction: from "the first i turns are repaired and end in state p" and "turn i + 1 is
edited so that p becomes q" follows "the first i + 1 turns are repaired and end in q". Each deduction adds cost and
appends its edit, so a conclusion never weighs less than what it follows from. Taken from the agenda in order of
weight, every item is final the first time, and the search ends with the goal.

Long conversations are cut into stretches of turns. These are deduced one by one for every state they may start in,
and take the place of single turns in the deduction for the whole.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize

_STRETCH = 256  # turns
_SPACE = " \t\n\x0b\x0c\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the last turn was
_REROLE, _DELETE, _INSERT, _CUT_OFF = 3, 4, 3, 3  # costs; the last is that of a cut-off turn that stays

#: An edit or a run of edits: states before and after, cost, initials of the edits, initials of the new roles.
Step = tuple[int, int, int, str, str]


def _next(state: int) -> tuple[int, str]:
    """The state after the turn that may always follow, and its role's initial."""
    return (_ASSISTANT, "a") if state == _USER else (_USER, "u")


def _edits(turn: str) -> list[Step]:
    """All ways to edit a turn: s, u, a or o for its role, as a capital if it is cut off; d must be deleted."""
    steps = [(state, state, _DELETE, "D", "-") for state in range(4)]
    if turn == "d":
        return steps
    extra = _CUT_OFF if turn.isupper() else 0
    for state in range(4):
        after, role = _next(state)
        steps.append((state, after, _REROLE + extra, "R", role))
        if turn.lower() == role:
            steps.append((state, after, extra, "K", role))
    return [*steps, (_START, _SYSTEM, extra, "K", "s")] if turn.lower() == "s" else steps


_INSERTS: list[Step] = [(state, _next(state)[0], _INSERT, "I", _next(state)[1]) for state in range(4)]


def lightest(places: list[list[Step]], inserts: list[Step], start: int, goals: set[int]) -> dict[int, tuple]:
    """For each goal state the lightest way there through all places: cost, edits, and (edits, roles) of each step.

    Ways are compared by cost, then by their edits as text.
    """
    follow = [{state: [s for s in steps if s[0] == state] for state in range(4)} for steps in (*places, [])]
    agenda: list[tuple] = [(0, "", 0, start, None)]
    final: set[tuple[int, int]] = set()
    found: dict[int, tuple] = {}
    while agenda and not goals <= found.keys():
        cost, audit, at, state, trail = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(places) and state in goals:
            steps, back = [], trail
            while back:
                back, step = back
                steps.append(step)
            found[state] = (cost, audit, steps[::-1])
        for ahead, steps in ((1, follow[at][state]), (0, inserts)):
            for before, after, more, edits, roles in steps:
                if before == state and (at + ahead, after) not in final:
                    heapq.heappush(agenda, (cost + more, audit + edits, at + ahead, after, (trail, (edits, roles))))
    return found


@lru_cache(maxsize=1 << 14)
def _stretch(turns: str) -> list[Step]:
    """The lightest ways through a stretch of turns, between any two states."""
    places, ways = [_edits(turn) for turn in turns], []
    for start in range(4):
        for state, (cost, audit, steps) in lightest(places, _INSERTS, start, set(range(4))).items():
            ways.append((start, state, cost, audit, "".join(roles for _, roles in steps)))
    return ways


@lru_cache(maxsize=1 << 14)
def plan_repair(stretches: tuple[str, ...]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the cheapest repair, and the edits and new roles of each stretch of turns."""
    ends = lightest([_stretch(turns) for turns in stretches], [], _START, {_START, _ASSISTANT})
    cost, _, steps = min(ends.values(), key=lambda way: way[:2])
    return cost, steps


def _plan(stretches: pd.Series) -> pd.DataFrame:
    plans = [plan_repair(tuple(s)) for s in stretches]
    return pd.DataFrame({"cost": [c for c, _ in plans], "steps": [[{"edits": e, "roles": r} for e, r in steps] for _, steps in plans]})


def _edited(edits: pd.Series) -> pd.Series:
    """For each edit, which turn of the stretch it edits; -1 for inserted turns."""

    def places(text: str) -> list[int]:
        turn = -1
        return [-1 if e == "I" else (turn := turn + 1) for e in text]

    return edits.map(places)


def place_turns(turns: DataFrame) -> DataFrame:
    """Store turns in order: ``conv_id``, ``place``, ``turn``, ``role``, ``text``, and ``ending``, the last character.

    Turns are ordered by ``turn`` (NULL first), role and text. Places grow, but not by one. NULL as role or text counts
    as empty text. ``ending`` is empty for blank texts.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "came"]
    rows = turns.select("conv_id", "turn", filled("role"), filled("text"), F.monotonically_increasing_id().alias("came"))
    # Sorted over all tasks, so that a conversation with very many turns is spread too.
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("came")
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    return materialize(placed.withColumns({"place": F.monotonically_increasing_id(), "ending": ending}))


def inspect_turns(placed: DataFrame) -> DataFrame:
    """The ``fault`` of every turn: blank, duplicate, truncated or NULL, beside ``conv_id``, ``place``, ``turn`` and ``role``.

    A duplicate repeats role and text of an earlier turn. A truncated turn does not end in a full stop, exclamation
    or question mark.
    """
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated")
    return placed.select("conv_id", "place", "turn", "role", "ending").join(first, "place", "left").select("conv_id", "place", "turn", "role", fault.alias("fault"))


def plan_conversations(inspected: DataFrame) -> DataFrame:
    """Per conversation: ``cost`` and ``audit`` of the cheapest repair, ``illegal`` and the ``stretches`` it is made of.

    Blank and duplicate turns are deleted (4). Others stay as they are, get another role (3), or are deleted; truncated ones
    that stay cost 3 more. Empty turns can be inserted (3). ``audit`` has the initials of keep, rerole, delete and insert
    in order. ``illegal`` counts neighbouring turns whose roles do not follow one another. An array holds eight bytes a turn,
    so a conversation can have some hundred million turns.
    """
    role = F.left("role", F.lit(1))
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    joined = lambda name: F.array_join(F.col(f"turns.{name}"), "")
    return (
        inspected.select("conv_id", F.expr(f"place div {_STRETCH}").alias("stretch"), F.struct("place", code.alias("code"), role.alias("role")).alias("t"))
        .groupBy("conv_id", "stretch")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", F.struct("stretch", joined("code").alias("codes"), joined("role").alias("roles"), F.col("turns.place").alias("places")).alias("s"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("s")).alias("s"))
        .withColumn("plan", F.pandas_udf(_plan, "cost long, steps array<struct<edits:string,roles:string>>")("s.codes"))
        .withColumn("roles", F.array_join("s.roles", ""))
        .select(
            "conv_id",
            F.col("plan.cost").alias("cost"),
            F.array_join("plan.steps.edits", "").alias("audit"),
            (F.length("roles") - 1 - F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long").alias("illegal"),
            F.arrays_zip(F.col("s.places").alias("places"), F.col("plan.steps").alias("steps")).alias("stretches"),
        )
    )


def repair_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of repaired conversations: ``conv_id``, ``stretch`` and ``step`` (their order), ``edit``, ``turn``, ``role``, ``text``.

    Deleted turns are left out; inserted ones have an empty text and no number.
    """
    names = F.create_map(*map(F.lit, ("u", "user", "a", "assistant")))
    edits = (
        plans.select("conv_id", F.posexplode("stretches").alias("stretch", "s"))
        .withColumn("edited", F.pandas_udf(_edited, "array<int>")("s.steps.edits"))
        .select("conv_id", "stretch", "s", F.posexplode("edited").alias("step", "nth"))
        .select(
            "conv_id", "stretch", "step",
            F.substring("s.steps.edits", F.col("step") + 1, F.lit(1)).alias("edit"),
            names[F.substring("s.steps.roles", F.col("step") + 1, F.lit(1))].alias("new_role"),
            F.when(F.col("nth") >= 0, F.get("s.places", "nth")).alias("place"),
        )
        .where("edit != 'D'")
    )
    kept = placed.select("place", "turn", "role", "text")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return edits.join(kept, "place", "left").select("conv_id", "stretch", "step", "edit", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of all conversations, as ``repair_turns`` gives them.

    Repeated rows are repeated turns. Other columns than ``conv_id``, ``turn``, ``role`` and ``text`` are left out. Turns
    without a ``conv_id`` make one conversation.
    """
    placed = place_turns(turns)
    return repair_turns(placed, plan_conversations(inspect_turns(placed)))


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by fault; ``illegal``, ``cost``
    and ``audit`` are those of ``plan_conversations``. ``repaired_sha256`` is the SHA-256 of the repaired turns as
    ``role:text``, joined by line feeds.
    """
    placed = place_turns(turns)
    inspected = materialize(inspect_turns(placed))
    plans = materialize(plan_conversations(inspected))
    faults = inspected.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
    )
    line = F.struct("stretch", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = (
        repair_turns(placed, plans)
        .groupBy(F.col("conv_id").alias("id"))
        .agg(F.sha2(F.array_join(F.sort_array(F.collect_list(line))["line"], "\n"), 256).alias("digest"))
    )
    same = lambda c: F.col("conv_id").eqNullSafe(F.col(c))
    return plans.join(faults, same("of")).join(digests, same("id"), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
