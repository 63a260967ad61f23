"""Linking documents whose word n-gram sets overlap, with a prefix-tree join.

1. Every text becomes a set of hashed n-grams; documents with equal sets become one.
2. All n-grams have one global order: a fixed part of the hash space comes first, rarest
   first, then the rest. Two sets that overlap enough share an n-gram among the first
   few of each (their prefixes), so only documents that share a prefix n-gram, and whose
   sizes allow a link, can be partners. They form families; most documents have none.
3. Inside a family the sets are stored in a prefix tree, commonest n-gram first. Each set
   walks down the tree once: sets with a common start share the count of overlaps, and a
   branch is left as soon as what remains of either side cannot reach the least
   overlap, or all its sets are known to be in the same group already.

A family too large for one task is ordered by set size and cut into blocks; pairs of
blocks whose sizes allow a link are separate tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions.batches import batch_slices
from cinecrawl.llm.common import stored
from cinecrawl.llm.groups import LocalGroups, connected_groups

BLOCK_NGRAMS = 4_000_000
BROADCAST_ROWS = 1_000_000
# Bytes of text hashed at once; hashing takes about forty times as much memory.
HASHED_BYTES = 1 << 20
# The quarter of the hash space whose n-grams come first in the global order. It is more than
# the prefixes need, so that common n-grams, which would join most documents, stay behind them.
FIRST_PART = np.uint64(1 << 62)

AS_WRITTEN = np.arange(256, dtype=np.uint8)
LOWERED = AS_WRITTEN.copy()
LOWERED[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BYTE_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the hash space."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, letters: np.ndarray = LOWERED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in UTF-8 bytes, read through ``letters``, and where each word starts."""
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    # A polynomial over each word's bytes, by their distance from the word's start.
    codes = _BYTE_CODES[letters[data[inside[1:-1]]]]
    at = np.cumsum(lengths) - lengths
    depth = np.arange(len(codes)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    return mixed(np.add.reduceat(codes * powers[depth], at) + lengths.astype(np.uint64)), starts


def ngram_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    A text with fewer words than ``size`` is one n-gram, one without words has none.
    """
    found, first = [], 0
    while first < len(texts):
        last, taken = first + 1, len(texts[first])
        while last < len(texts) and taken + len(texts[last]) <= HASHED_BYTES:
            taken += len(texts[last])
            last += 1
        found += _hashed_sets(texts[first:last], size)
        first = last
    return found


def _hashed_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    words, starts = word_hashes(np.frombuffer(b" ".join(texts), dtype=np.uint8))
    offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
    bounds = np.searchsorted(starts, offsets)
    grams = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        grams = mixed(grams * _BASE + words[k : k + len(grams)])
    found = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            own = np.sort(grams[first : last - size + 1])
            found.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            short = np.zeros(min(last - first, 1), dtype=np.uint64)
            for word in words[first:last]:
                short = mixed(short * _BASE + word)
            found.append(short)
    return found


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams must be looked at to share one with any partner of ``percent`` overlap."""
    return sizes - (sizes * percent + 99) // 100 + 1


SETS = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
    T.StructField("first", T.LongType()), T.StructField("ngrams", T.ArrayType(T.LongType(), False)),
])


def _leading_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the whole set, and the n-grams that can be in its prefix.

    These are all from the first part of the hash space (``first`` of them), and if they
    are fewer than the prefix, the next ones in order.
    """
    schema = T.StructType([docs.select("doc_id").schema[0], *SETS])

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=1, most_bytes=1 << 20):
                rows = []
                texts = part.column(1).cast(pa.large_binary()).fill_null(b"").to_pylist()
                for grams in ngram_sets(texts, size):
                    first = int(np.searchsorted(grams, FIRST_PART))
                    upto = max(first, int(prefix_length(np.int64(len(grams)), percent))) if len(grams) else 0
                    digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    rows.append((len(grams), digest, first, grams[:upto].view(np.int64)))
                sizes, digests, firsts, grams = zip(*rows)
                offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(firsts, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(grams)),
                ], names=schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)``: documents that share a prefix n-gram with one of a size that allows a link."""
    grams = sets.select("doc_id", "n_shingles", "first", F.posexplode("ngrams").alias("at", "ngram"))
    spread = F.count(F.lit(1)).over(Window.partitionBy("ngram"))
    shared = grams.withColumn("documents", spread).where(F.col("documents") > 1)
    # An n-gram that only one document has comes before all shared ones of its part, so it
    # takes up a place in the prefix without leading to a partner.
    late = (F.col("at") >= F.col("first")).cast("int")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(late, "documents", "ngram"))
    early = F.sum(1 - late).over(Window.partitionBy("doc_id"))
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    ranked = shared.withColumn("place", place).withColumn("early", early)
    position = F.when(late == 0, F.col("place") + F.col("first") - F.col("early")).otherwise(F.col("at") + 1)
    leading = ranked.where(position <= length).select("doc_id", "n_shingles", "ngram")
    # Sizes of possible partners form runs without a gap, so neighbours in size are enough.
    by_size = Window.partitionBy("ngram").orderBy("n_shingles", "doc_id")
    chained = leading.select(
        F.col("doc_id").alias("a"), F.lag("doc_id").over(by_size).alias("b"),
        (100 * F.lag("n_shingles").over(by_size) >= percent * F.col("n_shingles")).alias("near"),
    ).where("near")
    return connected_groups(chained)


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


@dataclass
class Branch:
    """A node of the prefix tree: the n-grams that lead to it and the range of sets below it."""

    run: np.ndarray
    depth: int  # n-grams from the root to here
    first: int
    last: int
    longest: int  # most n-grams in a set below
    smallest: int  # least full size of a set below
    children: list
    inner: int = 0  # sets from ``first`` to here end at this node


def prefix_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Branch:
    """Sorted sets, stored so that equal starts are stored once; ``sizes`` are their full sizes."""
    root: list[Branch] = []
    waiting = [(0, len(sets), 0, root)]
    while waiting:
        first, last, above, siblings = waiting.pop()
        depth = _common_start(sets[first], sets[last - 1])
        longest = max(len(s) for s in sets[first:last])
        node = Branch(sets[first][above:depth], depth, first, last, longest, int(sizes[first:last].min()), [])
        siblings.append(node)
        start = first
        while start < last and len(sets[start]) == depth:
            start += 1
        node.inner = start
        while start < last:
            key, low, high = sets[start][depth], start + 1, last
            while low < high:  # the sets are sorted, so those that go on alike are neighbours
                middle = (low + high) // 2
                low, high = (middle + 1, high) if sets[middle][depth] == key else (low, middle)
            waiting.append((start, low, depth, node.children))
            start = low
    return root[0]


def _shared_ngrams(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in more than one set, sorted, and the rank of each, commonest first."""
    every = np.concatenate(sets)
    every.sort()
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    counts = np.diff(starts, append=len(every))
    shared, counts = every[starts[counts > 1]], counts[counts > 1]
    rank = np.empty(len(shared), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(shared))
    return shared, rank


def _ranks(ngrams: np.ndarray, shared: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The sorted ranks of those of a set's n-grams that are in ``shared``."""
    if not len(shared):
        return rank
    at = np.minimum(np.searchsorted(shared, ngrams), len(shared) - 1)
    return np.sort(rank[at[shared[at] == ngrams]])


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """The group label of each set; sets that share ``percent`` of their union are in one group.

    With ``side`` given (0 or 1 for each set), only pairs of different sides are compared.
    """
    full = np.array([len(s) for s in sets], dtype=np.int64)
    # What only one set has cannot overlap and only counts in its size.
    shared = _shared_ngrams(sets)
    ranked = [_ranks(s, *shared) for s in sets]
    order = sorted(range(len(sets)), key=lambda k: ranked[k].astype(">u4").tobytes())
    if side is not None:
        order.sort(key=lambda k: side[k])
    in_tree = len(sets) if side is None else int((side == 0).sum())
    ranked, sizes = [ranked[k] for k in order], full[order]
    groups = LocalGroups(len(sets))
    if in_tree and len(sets) > 1:
        tree = prefix_tree(ranked[:in_tree], sizes[:in_tree])
        present = np.zeros(len(shared[0]) + 1, dtype=bool)
        for probe in range(in_tree if side is not None else 1, len(sets)):
            present[ranked[probe]] = True
            upto = min(probe, in_tree)  # a set is compared with those before it
            for partner in _partners(tree, ranked[probe], present, int(sizes[probe]), percent, sizes, groups, probe, upto):
                groups.join(probe, partner)
            present[ranked[probe]] = False
    label = np.empty(len(sets), dtype=np.int64)
    label[order] = groups.label
    return label


def _partners(tree, ngrams, present, size, percent, sizes, groups, probe, upto):
    """Stored sets before ``upto`` that overlap enough with the probe and are not in its group yet."""
    total, least_partner = len(ngrams), -(-percent * size // 100)
    waiting = [(tree, 0, 0)]
    while waiting:
        node, shared, passed = waiting.pop()
        first, last = node.first, node.last
        if first >= upto:
            continue
        label = groups.label
        if label[first] == label[probe] and (last - first == 1 or (label[first:last] == label[probe]).all()):
            continue
        run = node.run
        if len(run):
            shared += int(np.count_nonzero(present[run]))
            passed = int(ngrams.searchsorted(run[-1], "right"))
        needed = -(-percent * (size + max(node.smallest, least_partner)) // (100 + percent))
        if shared + min(total - passed, node.longest - node.depth) < needed:
            continue
        ending = first
        while ending < min(node.inner, upto):
            if 100 * shared >= percent * (size + int(sizes[ending]) - shared):
                yield ending
            ending += 1
        waiting += [(child, shared, passed) for child in node.children]


def _link_block(frame: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Groups within one block of a family, or between two; each document with its group's smallest id."""
    sets = ngram_sets([(text or "").encode("utf-8", "replace") for text in frame["text"]], size)
    ids = frame["doc_id"].to_numpy()
    across = frame["low"].iloc[0] != frame["high"].iloc[0]
    side = (frame["block"] == frame["high"]).to_numpy().astype(int) if across else None
    label = link_sets(sets, percent, side)
    smallest = pd.Series(ids).groupby(label).transform("min").to_numpy()
    return pd.DataFrame({"a": ids, "b": smallest})[ids != smallest]


def _in_blocks(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, family, low, high, block)``: the tasks that each document of a family takes part in."""
    members = families.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    running = F.sum("n_shingles").over(
        Window.partitionBy("root").orderBy("n_shingles", "node").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = stored(
        members.withColumn("block", F.floor(F.coalesce(running, F.lit(0)) / BLOCK_NGRAMS).cast("int")), "blocks"
    )
    blocks = placed.groupBy("root", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = blocks.select("root", F.col("block").alias("high"), F.col("least").alias("high_least"))
    pairs = blocks.withColumnRenamed("block", "low").join(other, "root").where(
        (F.col("low") == F.col("high"))
        | ((F.col("low") < F.col("high")) & (100 * F.col("most") >= percent * F.col("high_least")))
    )
    takes = pairs.select("root", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return placed.join(takes, ["root", "block"]).select(
        F.col("node").alias("id"), F.col("root").alias("family"), "low", "high", "block"
    )


def similar_documents(docs: DataFrame, ngram: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    A text's set holds its distinct runs of ``ngram`` words (white space apart, A-Z
    lowered); a shorter text is one run. Two documents link if their sets share at
    least ``percent`` of their union. ``component_id`` is the smallest id reachable by
    links. NULL texts and texts without words have no set and link with nothing.
    Other columns are ignored.
    """
    sets = stored(_leading_sets(docs, ngram, percent), "ngram-sets")
    filled = sets.where(F.col("n_shingles") > 0)
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "ngram-classes")
    # Joined in the same way at every size, so that what a small run moves tells what a large one will.
    chosen = filled.join(classes.select(F.col("class_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    families = _families(chosen, percent)
    tasks = stored(_in_blocks(families, chosen.select("doc_id", "n_shingles"), percent), "ngram-tasks")
    wanted = tasks if tasks.count() > BROADCAST_ROWS else F.broadcast(tasks)
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id"))
    links = texts.select("doc_id", "text", "family", "low", "high", "block").groupBy(
        "family", "low", "high"
    ).applyInPandas(lambda frame: _link_block(frame, ngram, percent), "a long, b long")
    roots = connected_groups(links)
    labelled = classes.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "class_id").alias("root")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("digest"))
    return sets.select("doc_id", "n_shingles", own.alias("set")).join(
        labelled, F.col("set") == F.col("digest"), "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group, all columns as they were."""
    dropped = similar_documents(docs, **options).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(stored(dropped, "similar-dropped"), "doc_id", "left_anti").select(*docs.columns)
