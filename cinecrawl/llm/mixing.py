"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words from its weight. Its documents queue
in a fixed shuffled order, by a hash of their id, and each gets a virtual finish time:
the words queued so far in its source, divided by the source's target. All sources'
queues are then merged in order of finish time and cut where the total budget is spent,
so at any point of the merged order the sources stand in the ratio of their targets.

The targets add up to the budget, so it is spent at finish time 1. There every source
has queued as a whole some number of times, and once more up to one hash value. That
value is found by counting words in ranges of the hash, ever finer around it. No
document has to be moved or sorted for it, and the mix is a filter on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecrawl.llm.common import stored, word_count

HASH_BITS, RANGE_BITS = 36, 12


def cycling_weights(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """``(source, weight)``: sources in code point order, NULL last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select(
        "source", F.element_at(turn, (place % len(weights) + 1).cast("int")).alias("weight")
    )


def source_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``; the targets add up to all words.

    A target above ``max_repeats`` times its source's size is cut to that, and the
    excess is shared among the others by weight until no target is above.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    row = totals.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    budget, level, capped = float(row["words"] or 0), 0.0, -1
    open_weight, spent = float(row["weight"] or 0), 0.0
    while open_weight > 0:
        level = (budget - spent) / open_weight
        full = cap <= F.col("weight") * F.lit(level)
        row = totals.agg(
            F.count(F.when(full, 1)).alias("capped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open_weight"),
        ).first()
        if row["capped"] == capped:
            break
        capped, spent, open_weight = row["capped"], row["spent"], row["open_weight"]
    return totals.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in its source's shuffled queue."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - HASH_BITS)


def _queue_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, turns, cut)``: full turns of each source's queue, and the place before which one more is taken.

    The document on the cut is in if at least half of it is, so it is as often in as out.
    """
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    cuts = stored(targets.withColumn("turns", turns).select(
        "source", "turns", (F.col("target") - F.col("turns") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("cut"),
    ), "mix-cuts")
    for bits in range(HASH_BITS - RANGE_BITS, -1, -RANGE_BITS):
        inside = F.shiftrightunsigned("place", bits + RANGE_BITS) == F.shiftrightunsigned("cut", bits + RANGE_BITS)
        own = cuts.select(F.col("source").alias("cut_source"), "cut", "left")
        words = sizes.join(own, F.col("source").eqNullSafe(F.col("cut_source"))).where(inside).groupBy(
            "source", "left", F.shiftrightunsigned("place", bits).alias("part")
        ).agg(F.sum("size").alias("words"))
        queue = Window.partitionBy("source").orderBy("part")
        before = F.sum("words").over(queue) - F.col("words")
        # Ranges that are taken as a whole; in the last pass a range is one place.
        whole = F.col("before") + (F.col("words") / 2 if bits == 0 else F.col("words")) <= F.col("left")
        taken = words.withColumn("before", before).withColumn("whole", whole).groupBy("source").agg(
            F.coalesce(F.min(F.when(~F.col("whole"), F.col("part"))), F.max("part") + 1).alias("next"),
            F.sum(F.when(F.col("whole"), F.col("words"))).alias("taken"),
        ).withColumnRenamed("source", "taken_source")
        start = F.shiftrightunsigned("cut", bits)
        cuts = stored(cuts.join(taken, F.col("source").eqNullSafe(F.col("taken_source")), "left").select(
            "source", "turns", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"),
            F.shiftleft(F.coalesce("next", start), bits).alias("cut"),
        ), "mix-cuts")
    return cuts.select("source", "turns", "cut")


def _copies(size: Column, place: Column) -> Column:
    """How often a document is taken, beside its source's ``turns`` and ``cut``."""
    return F.when(size > 0, F.col("turns") + (place < F.col("cut")).cast("int")).otherwise(0)


def _mix(docs: DataFrame, weights: DataFrame | None, max_repeats: int, seed: int):
    """``(sizes, targets, cuts)``: words and place of each document, and what each source gets."""
    sizes = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place(F.col("doc_id"), seed).alias("place")
    ), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cycling_weights(totals) if weights is None else weights
    named = weights.select(F.col("source").alias("weight_source"), F.col("weight").cast("double").alias("weight"))
    totals = stored(
        totals.join(named, F.col("source").eqNullSafe(F.col("weight_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        "mix-sources",
    )
    targets = source_targets(totals, max_repeats)
    return sizes, targets, _queue_cuts(sizes, targets)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns one row per input row: ``doc_id, source, size`` (words), ``source_size,
    target`` (its source's), ``copies`` and ``taken`` (words taken, repeats counted).
    ``weights`` is ``(source, weight)``; sources it leaves out get nothing, and by
    default sources weigh 1, 2, 3 in turn. A NULL source is a source like any other.
    Documents without words are never taken. Rows that share a ``doc_id`` and source are
    taken equally often. Other columns are ignored, and a second run takes the same documents.
    """
    sizes, targets, cuts = _mix(docs, weights, max_repeats, seed)
    own = targets.select(F.col("source").alias("own_source"), "source_size", "target").join(
        cuts.withColumnRenamed("source", "cut_source"), F.col("own_source").eqNullSafe(F.col("cut_source"))
    )
    copies = _copies(F.col("size"), F.col("place"))
    return sizes.join(own, F.col("source").eqNullSafe(F.col("own_source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns, each as often as the mix takes it."""
    _, _, cuts = _mix(docs, weights, max_repeats, seed)
    own = cuts.select(F.struct("source", "turns", "cut").alias("mix_cut"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("mix_row"))
    joined = rows.join(own, F.col("mix_row.source").eqNullSafe(F.col("mix_cut.source"))).select("mix_row", "mix_cut.*")
    copies = _copies(word_count(F.col("mix_row.text")), _place(F.col("mix_row.doc_id"), seed))
    return joined.select("mix_row", F.explode(F.array_repeat(F.lit(0), copies)).alias("turn")).select("mix_row.*")
