"""Repair the turn order of conversations with the cheapest edits.

A whole conversation has an optional system turn, then one or more pairs of a
user and an assistant turn, or no turn at all.  Edits go through the turns in
order: keep a turn (K), give it the role that is due (R), delete it (D), or
insert an empty turn of that role before it (I).  Blank and repeated turns must
go; a truncated one may stay at a cost.

The search is iterative-deepening A*: a depth-first search that tries edits in
the order of their letters, under a cost bound that grows until a path is
found.  States that failed with some budget aren't entered again with no more
than that, in later rounds either.  So the first path found is the cheapest,
and the first by its letters among the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
_SPACE = " \t\n\v\f\r"
_ENDS = (".", "!", "?")
#: By state, the initial that is due next and the state behind it; a system turn may only come first.
_DUE = {"start": ("u", "asked"), "system": ("u", "asked"), "asked": ("a", "answered"), "answered": ("u", "asked")}
_WHOLE = ("start", "answered")
_FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}
_ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        said = turn[1].rstrip(_SPACE)
        out.append("blank" if not said else "duplicate" if turn in seen else "" if said.endswith(_ENDS) else "truncated")
        seen.add(turn)
    return out


def _least_costs(initials: str, faults: list[str]) -> list[int]:
    """A lower bound of the cost from each turn on.

    Turns that must go and truncated ones cost something each; so does each of
    a set of separate pairs of neighbours whose roles may not follow each other.
    """
    n = len(initials)
    forced, pairs = [0] * (n + 1), [0] * (n + 1)
    after, behind = n, n  # the next turn that may stay, and the one after it
    for i in range(n - 1, -1, -1):
        if faults[i] in ("blank", "duplicate"):
            forced[i], pairs[i] = forced[i + 1] + COSTS["D"], pairs[i + 1]
            continue
        forced[i] = forced[i + 1] + (TRUNCATED_COST if faults[i] else 0)
        clash = after < n and (initials[i], initials[after]) not in _FOLLOWS
        pairs[i] = max(pairs[i + 1], pairs[behind] + 1 if clash else 0)
        after, behind = i, after
    return [a + 2 * b for a, b in zip(forced, pairs)]


def cheapest_edits(initials: str, faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make turns with these role initials and faults a whole conversation."""
    n, least = len(initials), _least_costs(initials, faults)
    failed: dict[tuple[int, str], int] = {}

    def steps(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """The edits possible at turn i, by letter: letter, cost, next turn and state."""
        due, then = _DUE[state]
        if i < n:
            yield "D", COSTS["D"], i + 1, state
        yield "I", COSTS["I"], i, then
        if i < n and faults[i] not in ("blank", "duplicate"):
            flaw = TRUNCATED_COST if faults[i] else 0
            if initials[i] == due:
                yield "K", COSTS["K"] + flaw, i + 1, then
            elif initials[i] == "s" and state == "start":
                yield "K", COSTS["K"] + flaw, i + 1, "system"
            yield "R", COSTS["R"] + flaw, i + 1, then

    bound = least[0]
    while True:
        path = [(0, "start", bound, "", steps(0, "start"))]
        above = None
        while path:
            i, state, budget, _, edits = path[-1]
            if i == n and state in _WHOLE:
                return bound - budget, "".join(step[3] for step in path)
            for letter, cost, j, then in edits:
                left = budget - cost
                if left < least[j]:
                    above = min(least[j] - left, above or least[j] - left)
                elif left > failed.get((j, then), -1):
                    path.append((j, then, left, letter, steps(j, then)))
                    break
            else:
                failed[i, state] = max(budget, failed.get((i, state), -1))
                path.pop()
        bound += above or 1


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    out, at, state = [], 0, "start"
    for edit in edits:
        due, then = _DUE[state]
        if edit == "I":
            out.append((_ROLES[due], ""))
        elif edit != "D":
            role, text = turns[at]
            if edit == "K" and role[:1] == "s":
                then = "system"
            out.append((role if edit == "K" else _ROLES[due], text))
        state = state if edit == "D" else then
        at += edit != "I"
    return out


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, tuple[int, str]] = {}
    for batch in batches:
        rows = []
        for turns in batch.column("turns"):
            turns = [(t["role"], t["text"]) for t in turns.as_py()]
            faults = faults_of(turns)
            initials = "".join(role[:1] or " " for role, _ in turns)
            shape = (initials, *faults)
            if shape not in known:
                if len(known) >= 10_000:
                    known.clear()
                known[shape] = cheapest_edits(initials, faults)
            cost, audit = known[shape]
            rows.append({"blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
                         "illegal": sum(pair not in _FOLLOWS for pair in zip(initials, initials[1:])), "cost": cost, "audit": audit,
                         "turns": [{"role": role, "text": text} for role, text in edited(turns, audit)]})
        kind = pa.struct([*[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                          ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *pa.array(rows, kind).flatten()],
                                         names=["conv_id", "gaps", *[f.name for f in kind]])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the repaired turns.

    Columns: conv_id; gaps (turn numbers missing between the first and the
    last); blank, duplicate and truncated (turns by their first fault); illegal
    (neighbours whose roles may not follow each other); cost; audit (letters of
    the edits); turns (role, text).  A turn is blank without a character other
    than white space, a duplicate if its role and text came earlier, and
    truncated if its last such character isn't one of ``.!?``.

    Turns are ordered by turn (null first), then role and text; repeated rows
    are turns of their own, and a null role or text is empty.  Roles are told by
    their first letter.  Rows with a null conv_id form one conversation.  Other
    columns are ignored.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    kind = talks.schema["conv_id"].dataType.simpleString()
    return talks.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(
        _repaired, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "audit string, turns array<struct<role: string, text: string>>")


def conversation_repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repairs with a digest of the repaired text, for every conv_id of ``conversations``.

    A conversation without turns has no fault, no edit and an empty text.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repaired = repair_conversations(turns).withColumn("said", said).withColumnRenamed("conv_id", "_conv")
    every = conversations.select("conv_id").distinct()
    return every.join(repaired, every["conv_id"].eqNullSafe(repaired["_conv"]), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("said", F.lit("")), 256).alias("repaired_sha256"))
