"""How far the sources of each language differ in the words they use.

Every source of a language is a row of word counts. Two rows are compared by a sum over
all words the language keeps, most of which neither source has. So the sum is taken in
two parts:

* the zero baseline: what the sum would be if no word were in both sources. It depends
  only on how many words each source has how often, not on which;
* a correction for the words that both have, by Gustavson's row accumulation: the words
  are indexed by the sources that have them, and each source in turn scatters its words
  through that index into one accumulator with a cell per other source. Pairs of entries
  are added up where they are found and never written.

The index is dealt out in blocks of words, so a frequent language is spread over many
tasks. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecrawl.llm.common import stored

# The same result stated in DuckDB SQL over a ``documents`` view.
REFERENCE_SQL = Path(__file__).with_name("source_divergence.sql")
WHOLE = 1_000_000_000
MOST_COUNTED = 300_000  # words that a task counts before it hands them on
BLOCK_ENTRIES = 100_000
CELLS = 1 << 20

# Letters are A-Z, lowered, and every byte of a character beyond ASCII; all else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes, most: int = 4 << 20):
    """The words of a text, in lists that cover about ``most`` bytes each."""
    first = 0
    while first < len(text):
        last = first + most
        while last < len(text) and _LETTERS[text[last]] != 32:
            last += 1
        yield text[first:last].translate(_LETTERS).split()
        first = last


def _count_terms(batches):
    """``lang, source, term, count, documents`` over the rows of a task, in parts of bounded size."""
    counts, spread, size = defaultdict(Counter), defaultdict(Counter), 0

    def counted():
        for (lang, source), terms in counts.items():
            names = list(terms)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()),
                pa.array(names, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                pa.array([spread[lang, source][t] for t in names], pa.int64()),
            ], names=["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
            own = Counter()
            for part in _terms(text):
                own.update(part)
            group = counts[lang, source]
            size -= len(group)
            group.update(own)
            size += len(group)
            spread[lang, source].update(own.keys())
            if size > MOST_COUNTED:
                yield from counted()
                counts, spread, size = defaultdict(Counter), defaultdict(Counter), 0
    yield from counted()


def _entries(docs: DataFrame, least_documents: int) -> DataFrame:
    """One row per kept word and source that has it, with the word's count in the whole language.

    ``lead`` marks one row of each word, ``sources`` is how many have it.
    """
    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    # One shuffle by word serves the sums per source and those over all sources.
    per_source = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    word = Window.partitionBy("lang", "term")
    return per_source.select(
        "lang", "source", "term", "count", F.sum("count").over(word).alias("lang_count"),
        F.sum("documents").over(word).alias("in_documents"), F.count(F.lit(1)).over(word).alias("sources"),
        (F.min("source").over(word) == F.col("source")).alias("lead"),
    ).where(F.col("in_documents") >= least_documents).drop("in_documents")


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A word's smoothed share of a group's words in billionths, 1 at least."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(WHOLE)
    return F.when(kept > 0, 1 + F.floor(F.call_function("div", scaled, F.greatest(total + kept, F.lit(1))))).otherwise(
        1
    ).cast("long")


def _gap(own, other):
    """The squared difference of two shares relative to the second, rounded down; columns or arrays."""
    squared = (own - other) * (own - other)
    return F.call_function("div", squared, other) if isinstance(squared, Column) else squared // other


def _baselines(frames):
    """Both sums of each pair of sources as if they had no word in common, seen from one of them."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            peers = np.array([p["source"] for p in row.peers], dtype=object)
            absent = np.array([p["absent"] for p in row.peers], dtype=np.int64)
            shares = np.array([h["share"] for h in row.shares], dtype=np.int64)
            words = np.array([h["words"] for h in row.shares], dtype=np.int64)
            onward, back = row.kept * _gap(np.int64(row.absent), absent), np.zeros_like(absent)
            step = max(CELLS // len(peers), 1)
            for k in range(0, len(shares), step):
                share, many = shares[k : k + step, None], words[k : k + step, None]
                onward += (many * (_gap(share, absent) - _gap(np.int64(row.absent), absent))).sum(axis=0)
                back += (many * (_gap(absent, share) - _gap(absent, np.int64(row.absent)))).sum(axis=0)
            yield pd.DataFrame({
                "lang": row.lang, "source": np.concatenate([np.full(len(peers), row.source, dtype=object), peers]),
                "item": np.concatenate([peers, np.full(len(peers), row.source, dtype=object)]),
                "value": np.concatenate([onward, back]),
            })


def accumulate_rows(term, source, share, absent, peers: int):
    """What the words that two sources share add to the baseline: ``(source, peer, sum)`` arrays.

    ``term`` and ``source`` number the entries' words and sources; ``share`` is the word's
    share in the source and ``absent`` that of a word the source lacks.
    """
    by_term = np.argsort(term, kind="stable")
    term, source, share, absent = term[by_term], source[by_term], share[by_term], absent[by_term]
    starts = np.searchsorted(term, np.arange(term[-1] + 2))
    by_source = np.argsort(source, kind="stable")
    rows = np.searchsorted(source[by_source], np.arange(peers + 1))
    for own in range(peers):
        cells = np.zeros(peers, dtype=np.int64)
        entries = by_source[rows[own] : rows[own + 1]]
        reach = np.cumsum(starts[term[entries] + 1] - starts[term[entries]])
        first = 0
        while first < len(entries):
            done = reach[first - 1] if first else 0
            last = max(int(np.searchsorted(reach, done + CELLS, side="right")), first + 1)
            part = entries[first:last]
            lengths = starts[term[part] + 1] - starts[term[part]]
            mine = np.repeat(part, lengths)
            theirs = np.arange(len(mine)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(
                starts[term[part]], lengths
            )
            p, q, p0, q0 = share[mine], share[theirs], absent[mine], absent[theirs]
            np.add.at(cells, source[theirs], _gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0))
            first = last
        found = np.flatnonzero(cells)
        yield np.full(len(found), own), found, cells[found]


def _correct(frame: pd.DataFrame) -> pd.DataFrame:
    source, names = pd.factorize(frame["source"])
    found = list(accumulate_rows(
        pd.factorize(frame["term"])[0], source, frame["share"].to_numpy(), frame["absent"].to_numpy(), len(names)
    ))
    own, peer, value = (np.concatenate(column) for column in zip(*found))
    names = np.asarray(names, dtype=object)
    return pd.DataFrame({"lang": frame["lang"].iloc[0], "source": names[own], "item": names[peer], "value": value})


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How each source differs from the others of its language, and by which words.

    Takes ``text, lang, source`` and ignores other columns; NULL in any of them reads as
    ''. A word is a run of letters, where every character beyond ASCII counts as one. A
    language keeps the words that at least ``least_documents`` of its documents have.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is each
    other source of the language; in part ``term`` it is a word the source uses more than
    its language does, of which the ``top_terms`` most telling are returned. Equal values
    rank by item. A language without kept words has pairs with the value 0, an empty table
    gives no rows, and a repeated row counts as often as it is there.
    """
    pair_schema = "lang string, source string, item string, value long"
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    entries = stored(_entries(named, least_documents), "divergence-entries")

    totals = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("entries"))
    of_lang = entries.groupBy("lang").agg(
        F.sum(F.col("lead").cast("long")).alias("kept"), F.sum("count").alias("lang_total"),
        F.floor(F.count(F.lit(1)) / BLOCK_ENTRIES + 1).alias("blocks"),
    )
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        of_lang, "lang", "left"
    ).fillna(0)
    groups = stored(
        groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("kept"))), "divergence-groups"
    )
    shares = entries.join(groups.drop("entries"), ["lang", "source"]).withColumn(
        "share", _share(F.col("count"), F.col("total"), F.col("kept"))
    )

    peers = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "absent")).alias("peers"))
    how_often = shares.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("words")).groupBy(
        "lang", "source"
    ).agg(F.collect_list(F.struct("share", "words")).alias("shares"))
    baselines = groups.select("lang", "source", "kept", "absent").join(peers, "lang").join(
        how_often, ["lang", "source"], "left"
    ).withColumn("shares", F.coalesce("shares", F.array())).mapInPandas(_baselines, pair_schema)
    blocks = shares.where(F.col("sources") > 1).select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "source", "share", "absent"
    )
    corrections = blocks.groupBy("lang", "block").applyInPandas(_correct, pair_schema)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = baselines.unionByName(corrections).where(F.col("source") != F.col("item")).groupBy(
        "lang", "source", "item"
    ).agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(ranked))

    usual = _share(F.col("lang_count"), F.col("lang_total"), F.col("kept"))
    terms = shares.withColumn("usual", usual).where(F.col("share") > F.col("usual")).select(
        "lang", "source", F.col("term").alias("item"), _gap(F.col("share"), F.col("usual")).alias("value")
    ).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns)
    )
