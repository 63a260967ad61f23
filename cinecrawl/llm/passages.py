"""Removing passages that repeat, word for word, anywhere in the corpus.

The texts are read as paths through a De Bruijn graph of word k-mers, thinned out to the
k-mers that are smallest (by hash) in some window of the asked length: two equal windows
always have the same one. The steps:

1. The kept k-mers of all texts are counted. Where every text that has a k-mer has the same
   words around it, up to the kept k-mers before and after, the path does not branch there.
2. Runs of repeated k-mers without a branch are joined into one path each, by doubling the
   reach of every k-mer's link in a few Spark joins. Each occurrence of such a path is a
   repeated passage as a whole and takes one row, however long it is.
3. Where paths branch or end, the texts themselves are looked up at the places found, and
   only the windows there are compared one by one.

K-mers and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.batches import batch_slices
from cinecrawl.llm.common import stored
from cinecrawl.llm.ngram_join import AS_WRITTEN, mixed, word_hashes

KMER = 7
BASE = 0x9E3779B97F4A7C15
NO_NEXT = 0


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd base and of its inverse, modulo 2**64."""
    bases = np.full((2, count), [[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1))


class Texts:
    """The words of several texts in a row, with hashes of any stretch of them."""

    def __init__(self, texts: list[bytes]):
        words, starts = word_hashes(np.frombuffer(b" ".join(texts), dtype=np.uint8), AS_WRITTEN)
        self.bounds = np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))
        up, self.down = _powers(1 << len(words).bit_length())
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * up[: len(words)], out=self.sums[1:])

    def stretch(self, first, last) -> np.ndarray:
        """Hashes of the words from ``first`` to before ``last``, wherever they stand."""
        length = (np.asarray(last) - np.asarray(first)).astype(np.uint64)
        return mixed((self.sums[last] - self.sums[first]) * self.down[first] + length)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all windows inside one text; the distinct places of their smallest k-mers; which is whose."""
        total = int(self.bounds[-1])
        value = self.stretch(np.arange(max(total - KMER + 1, 0)), np.arange(KMER, max(total + 1, KMER)))
        place, covered, width = np.arange(len(value)), 1, window - KMER + 1
        while covered < width and len(value):
            # The smaller of two overlapping stretches, the first one if they are equal.
            step = min(covered, width - covered)
            later = value[step:] < value[: len(value) - step]
            value = np.where(later, value[step:], value[: len(value) - step])
            place = np.where(later, place[step:], place[: len(place) - step])
            covered += step
        inside = [np.arange(a, b - window + 1) for a, b in zip(self.bounds[:-1], self.bounds[1:]) if b - a >= window]
        starts = np.concatenate(inside) if inside else np.zeros(0, dtype=np.int64)
        anchors, whose = np.unique(place[starts], return_inverse=True)
        return starts, anchors, whose

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor its text's number and the stretch from the anchor before to the end of the one after.

        Without an anchor before or after it, the stretch goes to the border of the text.
        """
        text = np.searchsorted(self.bounds, anchors, side="right") - 1
        same = text[1:] == text[:-1]
        first, last = self.bounds[text].copy(), self.bounds[text + 1].copy()
        first[1:][same] = anchors[:-1][same]
        last[:-1][same] = anchors[1:][same] + KMER
        return text, first, last


def _texts_of(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.to_pylist()]


def _kmers(docs: DataFrame, window: int) -> DataFrame:
    """Each text's kept k-mers: ``text_key, at, kmer, around`` and the ``next`` k-mer (0 at the end)."""

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=1, most_bytes=1 << 20):
                texts = Texts(_texts_of(part.column(1)))
                _, anchors, _ = texts.anchors(window)
                if not len(anchors):
                    continue
                text, first, last = texts.around(anchors)
                kmer = texts.stretch(anchors, anchors + KMER)
                # Where a text begins or ends is part of what is around its first and last k-mer.
                begins, ends = first == texts.bounds[text], last == texts.bounds[text + 1]
                around = texts.stretch(first, last) ^ mixed(
                    ((anchors - first) * 4 + begins * 2 + ends).astype(np.uint64)
                )
                after = np.append(kmer[1:], np.uint64(NO_NEXT))
                after[np.append(text[1:] != text[:-1], True)] = NO_NEXT
                keys = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[text]), pa.array((anchors - texts.bounds[text]).astype(np.int32)),
                    *[pa.array(hashes.view(np.int64)) for hashes in (kmer, around, after)],
                ], names=["text_key", "at", "kmer", "around", "next"])

    return docs.select("text_key", "text").mapInArrow(run, "text_key long, at int, kmer long, around long, next long")


def compact_paths(links: DataFrame) -> DataFrame:
    """``(kmer, run)``: the first k-mer of each path and how many k-mers the path has.

    ``links`` has every k-mer without a branch once, with its ``next`` k-mer, which may be none of them.
    """
    follows = links.select(F.col("kmer").alias("next"), F.lit(1).alias("known"))
    reach = stored(links.join(follows, "next", "left").select(
        "kmer", F.when(F.col("known") == 1, F.col("next")).alias("to"), F.lit(1).cast("long").alias("run")
    ), "passage-links")
    heads = stored(reach.join(reach.select(F.col("to").alias("kmer")), "kmer", "left_anti").select("kmer"), "passage-heads")
    while reach.where(F.col("to").isNotNull()).take(1):
        further = reach.select(F.col("kmer").alias("to"), F.col("to").alias("far"), F.col("run").alias("more"))
        reach = stored(reach.join(further, "to", "left").select(
            "kmer", F.col("far").alias("to"), (F.col("run") + F.coalesce("more", F.lit(0))).alias("run")
        ), "passage-links")
    return reach.join(heads, "kmer", "left_semi").select("kmer", "run")


def _marks(kmers: DataFrame) -> DataFrame:
    """``(text_key, marks)``: where repeated paths and branching k-mers start in each text that has any.

    A mark is a place and the number of k-mers in the path from there, 0 for a branching k-mer.
    """
    repeated = stored(
        kmers.groupBy("kmer").agg(
            F.count(F.lit(1)).alias("times"), F.min("around").alias("least"), F.max("around").alias("most"),
            F.min("next").alias("next"),
        ).where(F.col("times") > 1).select("kmer", (F.col("least") == F.col("most")).alias("plain"), "next"),
        "passage-kmers",
    )
    paths = compact_paths(repeated.where("plain").select("kmer", "next"))
    branches = repeated.where(~F.col("plain")).select("kmer", F.lit(0).cast("long").alias("run"))
    wanted = stored(paths.unionByName(branches), "passage-paths")
    return kmers.select("text_key", "at", "kmer").join(wanted, "kmer").groupBy("text_key").agg(
        F.collect_set(F.struct("at", "run")).alias("marks")
    )


def settle(texts: Texts, marks: list[list], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts with marks: starts of windows that lie in a repeated path, and of those still to compare."""
    starts, anchors, whose = texts.anchors(window)
    _, first, last = texts.around(anchors)
    branching = np.zeros(len(anchors), dtype=bool)
    low, high = np.full(len(anchors), -1), np.full(len(anchors), -1)
    for begin, own in zip(texts.bounds, marks):
        for mark in own:
            k = int(np.searchsorted(anchors, begin + mark["at"]))
            run = mark["run"]
            branching[k] = run == 0
            low[k : k + run], high[k : k + run] = first[k], last[k + run - 1] if run else -1
    in_path = (starts >= low[whose]) & (starts + window <= high[whose])
    return starts[in_path], starts[~in_path & (branching[whose] | (high[whose] >= 0))]


def _windows(marked: DataFrame, window: int) -> DataFrame:
    """``text_key, first, last, content``: passages known to repeat (content NULL) and single windows to compare."""

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=1, most_bytes=1 << 20):
                texts = Texts(_texts_of(part.column(1)))
                known, open_ = settle(texts, part.column(2).to_pylist(), window)
                cuts = np.flatnonzero(np.append(True, np.diff(known) != 1)) if len(known) else known
                first, last = known[cuts], known[np.append(cuts[1:], len(known)) - 1] if len(known) else known
                # A run of starts never spans two texts: the windows of one end before the other begins.
                first, last = np.concatenate([first, open_]), np.concatenate([last, open_])
                text = np.searchsorted(texts.bounds, first, side="right") - 1
                content = texts.stretch(open_, open_ + window).view(np.int64)
                keys = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[text]), pa.array((first - texts.bounds[text]).astype(np.int32)),
                    pa.array((last - texts.bounds[text] + window).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(len(cuts), dtype=np.int64), content]),
                             mask=np.arange(len(first)) < len(cuts)),
                ], names=["text_key", "first", "last", "content"])

    # All columns of the texts are passed on: their one shuffle then also serves the removal of the passages.
    return marked.select("text_key", "text", "marks", "doc_id").mapInArrow(run, "text_key long, first int, last int, content long")


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """``(text_key, passages)``: the stretches of each text covered by windows that occur elsewhere.

    ``docs`` has ``text_key``, ``text`` (binary) and ``doc_id``. Passages are ``first`` and ``last``
    word (the latter not included); they may overlap. K-mers and windows are found again where
    they are needed twice, which takes less than writing them.
    """
    windows = _windows(docs.join(_marks(_kmers(docs, window)), "text_key"), window)
    known = windows.where(F.col("content").isNull())
    single = windows.where(F.col("content").isNotNull())
    twice = single.groupBy("content").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("content")
    found = known.unionByName(single.join(twice, "content").select(*known.columns))
    return found.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("passages"))


def without_repeats(text: bytes, passages: list[dict]) -> tuple[int, int, bytes]:
    """Number of words, number of words in the passages, and the other words joined by a space."""
    words = text.split()
    kept, upto, removed = [], 0, 0
    for first, last in sorted((p["first"], p["last"]) for p in passages):
        kept += words[upto:first]
        removed += max(last - max(first, upto), 0)
        upto = max(upto, last)
    return len(words), removed, b" ".join(kept + words[upto:])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Removes each word that lies in a run of ``window`` words which starts anywhere else too,
    in the same text or another one; all copies go, the first included. Words are parted by
    ASCII white space and compared as they are; ``kept`` has the rest, joined by one space.
    NULL counts as an empty text. Rows that repeat as a whole are copies of each other, and
    each has its own result. Other columns are ignored.
    """
    keyed = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.xxhash64("doc_id", "text").alias("text_key"),
    )
    found = repeated_passages(keyed, window)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string"

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=1):
                rows = [without_repeats(t, p or []) for t, p in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                words, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_words", "n_removed", "kept"])

    return keyed.join(found, "text_key", "left").select("doc_id", "text", "passages").mapInArrow(run, schema)
