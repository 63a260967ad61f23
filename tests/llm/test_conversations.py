"""Conversation repair against exhaustive search; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cinecrawl.llm import conversations
from cinecrawl.llm.conversations import TRUNCATED, UNUSABLE, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, fault int"
ROLES = " sua"


def _every_repair(kinds):
    """``(cost, audit)`` of all repairs with up to three inserts, straight from the rules."""
    found = []
    for edits in itertools.product("DKR", repeat=len(kinds)):
        cost, ways = 0, [""]
        for kind, edit in zip(kinds, edits):
            own, fault = ROLES[kind % 4], kind - kind % 4
            if edit == "D":
                cost += 4
                continue
            if fault == UNUSABLE or (edit == "K" and own == " "):
                break
            cost += 3 * (edit == "R") + 3 * (fault == TRUNCATED)
        else:
            for inserts in range(4):
                slots = itertools.combinations_with_replacement(range(len(kinds) + 1), inserts)
                for slot in slots:
                    audit = "".join("I" * slot.count(k) + e for k, e in enumerate(edits)) + "I" * slot.count(len(kinds))
                    if _can_be_sound(audit, kinds):
                        found.append((cost + 3 * inserts, audit))
    return found


def _can_be_sound(audit, kinds):
    rows, choices = iter(kinds), []
    for edit in audit:
        kind = None if edit == "I" else next(rows)
        if edit != "D":
            choices.append(ROLES[kind % 4] if edit == "K" else "ua")
    return any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*choices))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    cases = [[kind] for kind in range(12)] + [[rng.randrange(12) for _ in range(rng.randrange(2, 6))] for _ in range(150)]
    for kinds in cases:
        assert cheapest_edits(bytes(kinds)) == min(_every_repair(kinds)), kinds


def test_long_conversation_needs_no_table():
    kinds = bytes([2, 3] * 20_000)
    assert cheapest_edits(kinds) == (0, "K" * 40_000)


def test_faults_and_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hi?", 1), (1, 4, "assistant", "Hello", 1),
        (2, None, "user", "  ", 1), (2, 3, "user", "Why?", 1), (2, 3, "user", "Why?", 1),
        (3, None, None, None, 1), (None, 7, "user", "One.", 1), (None, 8, "assistant", "Two!\n", 1),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4, None)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_conversations(turns, every).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 0, 1, 0, 3, "KKK", digest("system:Be brief.\nuser:Hi?\nassistant:Hello")),
        2: (0, 1, 1, 0, 2, 11, "DKDI", digest("user:Why?\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:One.\nassistant:Two!\n")),
    }


def test_no_conversations(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_on_disk_give_the_same_digest(spark, monkeypatch):
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k} {'word ' * 500}.", 0) for k in range(40)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = "\n".join(f"{r[2]}:{r[3]}" for r in rows)
    monkeypatch.setattr(conversations, "MEMORY", 1000)
    assert conversations.repair_conversations(turns).first()["repaired_sha256"] == hashlib.sha256(
        whole.encode()
    ).hexdigest()
