"""Removal of repeated passages against a direct count of all windows; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cinecrawl.llm.passages import remove_repeats

SCHEMA = "doc_id long, text string, at int, run int, text_key string"


def _expected(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = [[tuple(words[k : k + window]) for k in range(len(words) - window + 1)] for words in split]
    times = Counter(w for own in windows for w in own)
    for words, own in zip(split, windows):
        gone = {k + j for k, w in enumerate(own) if times[w] > 1 for j in range(window)}
        yield len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def _check(spark, texts, window, ids=None):
    rows = [(k, text, 1, 2, "clash") for k, text in zip(ids or range(len(texts)), texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), window).collect()
    want = [(row[0], *result) for row, result in zip(rows, _expected(texts, window))]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, want))


@pytest.mark.parametrize("seed", range(3))
def test_equals_direct_count(spark, seed):
    """Copies, edited copies, shared passages at the start, middle and end, texts that repeat themselves."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]

    def prose(length):
        return [rng.choice(words) for _ in range(length)]

    shared = [prose(n) for n in (35, 34, 36, 60, 400)]
    texts = []
    for _ in range(60):
        text = prose(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(shared)
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(text)
            for _ in range(rng.randrange(3)):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(["Changed", "x"])
            texts.append(copy)
    texts.append(shared[4] * 2)
    texts = [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
    _check(spark, texts, 35)


def test_odd_rows(spark):
    run = " ".join(f"v{k}" for k in range(50))
    texts = ["", None, " \n", "one", "la " * 40, "la " * 34, "ab cd " * 3000, run, run, run.upper(), "É\x85" + run, None]
    _check(spark, texts, 35, [1, 2, 3, 4, 5, 6, 7, 8, 8, 9, None, None])


def test_no_texts(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
