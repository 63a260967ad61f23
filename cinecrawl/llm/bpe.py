"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary are compiled, one after another, into a deterministic
automaton whose arcs carry tokens and whose states are "just read token t". It
accepts a sequence of tokens exactly when that is how the merges would split the
text. A merge ``u v -> w`` adds one gadget:

* the two-arc path u, v is closed: after u, v can no longer follow;
* an arc w bridges it. It can be taken wherever u could, and leads to a state that
  starts with the exits the state after v had at that moment.

A word has one accepted path, and so has each of its endings. It is found from right to
left: a second automaton, over letters, names the longest token that ends at each
position, and that or a shorter one leads into the path from there on.
Whether an arc leaves a state is looked up in a transition table; rows of that table
fill as words need them, since a table of all pairs of tokens would hold billions of
cells. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions.batches import batch_slices

SPACE = r"\t-\r \x85\p{Z}"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# White space to str.split(), but symbols to a vocabulary.
SEPARATORS = "\x1c\x1d\x1e\x1f"
RUNS = regex.compile(rf"[^{SPACE}]+")
# Runs of up to LONGEST_CACHED characters are kept encoded: about 40 MB in a Python worker.
CACHED_RUNS = 150_000
LONGEST_CACHED = 40
MOST_CELLS = 500_000
# Closes a word in the letter automaton; no byte is written as this character.
END = "\n"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a list of merges over ``vocabulary`` (token text to id)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self.matcher = ahocorasick.Automaton()
        # Each token with its length and the next shorter one that ends in the same letters.
        arcs: dict[str, tuple] = {}
        for label, number in sorted(vocabulary.items(), key=lambda item: len(item[0].removesuffix(word_end))):
            letters = label.removesuffix(word_end) + END if word_end and label.endswith(word_end) else label
            shorter = next((arcs[letters[k:]] for k in range(1, len(letters)) if letters[k:] in arcs), None)
            arcs[letters] = number, len(letters), shorter
            self.matcher.add_word(letters, arcs[letters])
        self.matcher.make_automaton()
        self.labels = {number: label for label, number in vocabulary.items()}
        self.closed: dict[tuple[int, int], int] = {}
        self.bridges: dict[int, tuple[int, int, int]] = {}
        self.table: dict[int, bool] = {}
        for step, (left, right) in enumerate(merges):
            self.add_gadget(step, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        """Close the path left, right at this step and bridge it with an arc ``merged``."""
        self.closed.setdefault((left, right), step)
        self.bridges.setdefault(merged, (step, left, right))

    def _derive(self, state: int, arc: int) -> bool:
        """Whether ``arc`` can follow the token of ``state``.

        Goes back through the gadgets that made the state and the arc, newest first.

        A path closed before the newer of the two existed was never open to it. Of two
        equal pairs that overlap, the left one merges first, so a path closed in the very
        step that made the arc is closed to it as well.
        """
        before = len(self.closed) + 1
        while True:
            if self.closed.get((state, arc), before) < before:
                return False
            into, out = self.bridges.get(state), self.bridges.get(arc)
            if into is None and out is None:
                return True
            if out is None or (into is not None and into[0] > out[0]):
                before, state = into[0], into[2]
            else:
                before, arc = out[0] + 1, out[1]

    def encode_word(self, letters: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's byte letters."""
        closed, table = letters + END if self.word_end else letters, self.table
        longest = [None] * len(closed)  # the longest token that ends at each letter; the matcher names it first
        for last, arc in self.matcher.iter(closed):
            if longest[last] is None:
                longest[last] = arc
        at, path = len(closed) - 1, []
        arc, after = longest[at], None
        while True:
            if after is not None:
                cell = arc[0] << 20 | after
                follows = table.get(cell)
                if follows is None:
                    follows = table[cell] = self._derive(arc[0], after)
                if not follows:
                    arc = arc[2]
                    while arc is None:  # no token leads here, so the one taken last was wrong
                        _, length, arc = path.pop()
                        at += length
                    after = path[-1][0] if path else None
                    continue
            path.append(arc)
            after = arc[0]
            at -= arc[1]
            if at < 0:
                return [arc[0] for arc in reversed(path)]
            arc = longest[at]


class Tokenizer:
    """Encodes and decodes texts with a lower-casing byte-level vocabulary file with word ends."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.automaton.labels.update({number: text for text, number in self.special.items()})
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.letters = byte_letters()
        # Encoded runs: when the newer half is full it replaces the older, so runs in use stay.
        self.newer: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        plain = word.isascii() and word.isprintable()  # such characters stand for themselves
        letters = word if plain else "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
        return tuple(self.automaton.encode_word(letters))

    def _run(self, run: str) -> tuple[int, ...]:
        """Token ids of a run of characters without white space: one word, or several with their symbols."""
        ids = self.older.get(run)
        if ids is None:
            pieces = [run] if run.isascii() and run.isalpha() else PIECES.findall(run)
            ids = self._word(run) if len(pieces) == 1 else tuple(self._joined(pieces))
        if len(run) > LONGEST_CACHED:
            return ids
        if len(self.newer) >= CACHED_RUNS:
            self.older, self.newer = self.newer, {}
            if len(self.automaton.table) > MOST_CELLS:
                self.automaton.table.clear()
        self.newer[run] = ids
        return ids

    def _joined(self, runs: list[str]) -> list[int]:
        known, encoded = self.newer.get, self._run
        return list(chain.from_iterable([known(run) or encoded(run) for run in runs]))

    def _plain(self, text: str) -> list[int]:
        """Token ids of a text without special tokens."""
        if not text.isascii():
            # Letters are lowered one by one, so a final sigma is not treated apart.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return self._joined(RUNS.findall(text) if any(mark in text for mark in SEPARATORS) else text.split())

    def encode(self, text: str) -> tuple[list[int], str]:
        """Token ids of a text, and the text they decode to."""
        if self.split_special and "<" in text:
            parts = self.split_special.split(text)
            ids = [i for k, part in enumerate(parts) for i in ([self.special[part]] if k % 2 else self._plain(part))]
        else:
            ids = self._plain(text)
        return ids, self.decode(ids)

    def decode(self, ids) -> str:
        """The labels of the tokens, joined by spaces."""
        return " ".join(map(self.automaton.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> Tokenizer:
    """One tokenizer per Python worker, so that tasks after the first find common words encoded."""
    return Tokenizer(definition)


def load_definition(path: str) -> str:
    """The content of a vocabulary file (a few MB) on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


ENCODED = [
    T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType()),
]


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``: the token ids of its whole text, and their text.

    ``definition`` is the content of a vocabulary file. NULL counts as an empty text,
    which has no ids. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([docs.select("doc_id").schema[0], *ENCODED])

    def run(batches):
        tokenizer = tokenizer_for(shared.value)
        for batch in batches:
            for part in batch_slices(batch, column=1, most_bytes=1 << 20):
                encoded = [tokenizer.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([e[0] for e in encoded], pa.list_(pa.int32())),
                    pa.array([e[1] for e in encoded], pa.string()),
                ], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests of the ids (decimal, joined by a space) and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
