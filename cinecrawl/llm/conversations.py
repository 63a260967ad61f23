"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing. What has been read of one is in one of four states: nothing
yet, after the system turn, after a user turn, after an assistant turn. Each turn is
kept, given another role or deleted, and empty turns can be inserted; every edit has a
cost.

The cheapest edits are found by Hirschberg's divide and conquer: a vector of four costs is
carried forward from the start to the middle of the conversation and another one
backward from its end; the state where their sum is least is where the two halves
meet, and each half is solved in the same way. Only the vectors are held, never a table
with a row per turn. Of equally cheap repairs the one whose audit (one letter per edit,
``D I K R``) comes first in ASCII order is taken: the forward vector also ranks the
audits that lead to its states.
"""

from __future__ import annotations

import hashlib
import tempfile
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = 1 << 60
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What an inserted turn, or one given another role, becomes after each state.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: b"user", ASSISTANT: b"assistant"}
# Edits that complete a conversation which ends in each state.
TAILS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
CHANGE, DELETE = 3, 4
WHOLE, TRUNCATED, UNUSABLE = 0, 4, 8  # added to the turn's own state to give its kind
MEMORY = 32 << 20

SPACE = b" \t\n\v\f\r"


def _arcs(kind: int, state: int) -> list[tuple[int, int, str]]:
    """``(state after, cost, edits)``: the best ways to deal with a turn of this kind in this state."""
    own, fault = kind % 4, kind - kind % 4
    found: dict[int, tuple[int, str]] = {}
    for inserts in range(3):
        ways = [(state, DELETE, "D")]
        if fault != UNUSABLE:
            extra = CHANGE if fault == TRUNCATED else 0
            ways.append((FOLLOWS[state], CHANGE + extra, "R"))
            if own == FOLLOWS[state] or (own == SYSTEM and state == START):
                ways.append((own, extra, "K"))
        for after, cost, edit in ways:
            way = CHANGE * inserts + cost, "I" * inserts + edit
            found[after] = min(way, found.get(after, (NEVER, "")))
        state = FOLLOWS[state]
    return [(after, cost, edits) for after, (cost, edits) in found.items()]


ARCS = [[_arcs(kind, state) for state in range(4)] for kind in range(12)]


def _forward(kinds: bytes, entry: int) -> list[tuple[int, int]]:
    """For each state after these turns: least cost from ``entry``, and the rank of the audit that has it."""
    reached = {entry: (0, 0)}
    for kind in kinds:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in reached.items():
            for after, more, edits in ARCS[kind][state]:
                way = cost + more, rank, edits
                if after not in best or way < best[after]:
                    best[after] = way
        # No audit is the start of another one here, since each ends with the edit of the last turn.
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return [reached.get(state, (NEVER, 0)) for state in range(4)]


def _backward(kinds: bytes, ending: list[int]) -> list[int]:
    """Least cost from each state before these turns to the end, given that of each state after them."""
    for kind in reversed(kinds):
        ending = [min(cost + ending[after] for after, cost, _ in ARCS[kind][state]) for state in range(4)]
    return ending


def _solve(kinds: bytes, entry: int, ending: list[int]) -> tuple[str, int]:
    """The edits for these turns from state ``entry``, and the state they lead to."""
    if len(kinds) == 1:
        _, edits, after = min((cost + ending[after], edits, after) for after, cost, edits in ARCS[kinds[0]][entry])
        return edits, after
    middle = len(kinds) // 2
    onward = _backward(kinds[middle:], ending)
    crossing = min(
        (cost + onward[state], rank, state) for state, (cost, rank) in enumerate(_forward(kinds[:middle], entry))
    )[2]
    left, _ = _solve(kinds[:middle], entry, [0 if state == crossing else NEVER for state in range(4)])
    right, after = _solve(kinds[middle:], crossing, ending)
    return left + right, after


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; each turn's kind is the state of its own role plus its fault."""
    if not kinds:
        return 0, ""
    ending = [CHANGE * len(TAILS[state]) for state in range(4)]
    edits, after = _solve(kinds, START, ending)
    return _backward(kinds, ending)[START], edits + TAILS[after]


_short_edits = lru_cache(maxsize=50_000)(cheapest_edits)


class Conversation:
    """The turns of one conversation in order, their texts on disk once they are many."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.kinds = bytearray()
        self.lines = tempfile.SpooledTemporaryFile(max_size=MEMORY)
        self.lengths: list[tuple[int, int]] = []
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        initial = role.decode("utf-8", "replace")[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        line = role + b":" + text
        digest = hashlib.blake2b(len(role).to_bytes(4, "big") + line, digest_size=16).digest()
        fault = WHOLE
        if not (visible := text.rstrip(SPACE)):
            self.blank, fault = self.blank + 1, UNUSABLE
        elif digest in self.seen:
            self.duplicate, fault = self.duplicate + 1, UNUSABLE
        elif visible[-1:] not in (b".", b"!", b"?"):
            self.truncated, fault = self.truncated + 1, TRUNCATED
        self.seen.add(digest)
        self.kinds.append(STATE_OF.get(initial, START) + fault)
        self.lengths.append((len(role), len(line)))
        self.lines.write(line)

    def repaired(self) -> dict:
        kinds = bytes(self.kinds)
        cost, audit = (_short_edits if len(kinds) < 50 else cheapest_edits)(kinds)
        digest, state, between, lengths = hashlib.sha256(), START, b"", iter(self.lengths)
        self.lines.seek(0)
        for edit in audit:
            line = b""
            if edit != "I":
                role, length = next(lengths)
                line = self.lines.read(length)
            if edit == "D":
                continue
            if edit == "K":
                state = STATE_OF[line[:1].decode()]
            else:
                state = FOLLOWS[state]
                line = NAMES[state] + (line[role:] if edit == "R" else b":")
            digest.update(between + line)
            between = b"\n"
        self.lines.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
            "truncated": self.truncated, "illegal": self.illegal, "cost": cost, "audit": audit,
            "repaired_sha256": digest.hexdigest(),
        }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by
    number, those without one first, and those with equal numbers by role and text. NULL
    roles and texts read as one space. Returns one row per ``conv_id`` (NULL is one like any other):

    * ``gaps``: numbers missing between the first and last turn;
    * ``blank, duplicate, truncated``: turns by their first fault: no visible character; role and
      text as in an earlier turn; no ``.``, ``!`` or ``?`` at the end;
    * ``illegal``: neighbouring turns whose roles cannot follow each other;
    * ``cost, audit``: of the cheapest repair, one letter per edit: K(eep), R(ole changed), D(elete), I(nsert);
    * ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    With ``conversations`` given, each distinct ``conv_id`` in it has a row: without turns it
    has zeros and an empty audit. A conversation is read as a stream in one task, since its
    digest can only be taken in order; its texts go to disk when they are many, so memory
    holds some hundred bytes per turn.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string"
    fields = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).cast("binary").alias(c) for c in ("role", "text")],
    )
    if conversations is not None:
        # A row without a role marks a conversation; it sorts before all turns and is none itself.
        fields = fields.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    fields = fields.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches):
        current, done, conv_ids = None, [], None
        for batch in batches:
            conv_ids = batch.schema.types[0]
            for conv_id, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.repaired())
                    current = Conversation(conv_id)
                if role is not None:
                    current.add(turn, role, text)
            if len(done) > 1000:
                yield from _rows(done, conv_ids)
                done = []
        if current is not None:
            done.append(current.repaired())
        yield from _rows(done, conv_ids)

    return fields.mapInArrow(run, schema)


def _rows(rows: list[dict], conv_ids: pa.DataType):
    """One batch of results; counts are whole numbers also when all are zero."""
    types = [("conv_id", conv_ids), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))
