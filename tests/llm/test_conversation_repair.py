"""Conversations here are made up for the tests."""

import hashlib
import heapq
import random

from sightline.llm.conversation_repair import (cheapest_edits, conversation_repair_digests, edited, faults_of,
                                               repair_conversations)

TURNS = "conv_id long, turn long, role string, text string"


def plain_edits(initials, faults):
    """Cost and letters of the cheapest edits, by trying partial ones in order of cost and letters."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(waiting)
        if i == len(initials) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        waits = [(2, "I", i, due[last])]
        if i < len(initials):
            waits.append((3, "D", i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                flaw = int(faults[i] == "truncated")
                waits.append((2 + flaw, "R", i + 1, due[last]))
                if initials[i] == due[last] or (initials[i], last) == ("s", ""):
                    waits.append((flaw, "K", i + 1, initials[i]))
        for more, letter, j, then in waits:
            heapq.heappush(waiting, (cost + more, letters + letter, j, then))


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(2)
    for _ in range(3000):
        initials = "".join(draw.choice("uuaasx") for _ in range(draw.randint(0, 9)))
        faults = [draw.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in initials]
        assert cheapest_edits(initials, faults) == plain_edits(initials, faults)


def test_long_conversations_are_repaired_quickly():
    initials = "".join(random.Random(4).choices("ua", k=20_000))
    cost, edits = cheapest_edits(initials, [""] * len(initials))
    roles = "".join(role[0] for role, _ in edited([({"u": "user", "a": "assistant"}[i], "x.") for i in initials], edits))
    assert cost > 0 and roles == "ua" * (len(roles) // 2)


def test_faults():
    assert faults_of([("user", " \n"), ("user", "Hi"), ("user", "Hi"), ("assistant", "Hi.\n"), ("user", " ")]) == \
        ["blank", "truncated", "duplicate", "", "truncated"]


def test_repairs_odd_conversations(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "user", "Bye."),
        (2, None, None, None), (2, None, "assistant", "So."), (None, 3, "user", "Lost."), (None, 4, "assistant", "Found.")], TURNS)
    got = {r.conv_id: r for r in repair_conversations(turns.selectExpr("*", "1 AS gaps", "'x' AS turns")).collect()}
    one = got[1]
    assert (one.gaps, one.duplicate, one.illegal, one.cost, one.audit) == (2, 1, 2, 5, "KKDR")
    assert [tuple(t) for t in one.turns][1:] == [("user", "Hello?"), ("assistant", "Bye.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].cost) == (0, 1, "DIK", 5)
    assert (got[None].cost, got[None].audit) == (0, "KK")


def test_conversations_without_turns_are_reported(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi!"), (2, 0, "user", "Hi!")], TURNS)
    rows = conversation_repair_digests(turns.where("conv_id = 1"), turns).orderBy("conv_id").collect()
    assert rows[0].audit == "KI" and rows[0].repaired_sha256 == hashlib.sha256(b"user:Hi!\nassistant:").hexdigest()
    assert rows[1].asDict() == {"conv_id": 2, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                                "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert conversation_repair_digests(turns.limit(0), turns.limit(0)).count() == 0
