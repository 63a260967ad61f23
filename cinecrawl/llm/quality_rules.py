"""Document quality rules whose thresholds adapt to each language and source.

Every text is measured once (symbols, capitals, marks, repeated lines and words, word
length). The measures go into quantile sketches per language and source; sketches are
merged into one per language and one for everything, which stand in for groups too
small to judge by themselves. A document fails a rule when a measure lies far outside
what is usual in its group. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.llm.common import WORD, bound, stored, words

WINDOW = 5
# What a measure may exceed its group's median by, besides the group's own spread.
TOLERANCES = {
    "symbol_rate": 0.15, "capital_rate": 0.15, "mark_rate": 0.15, "dup_line_rate": 0.35, "word_length": 2.5,
}
SPREADS = 6.0


def repeated_words(found: Column) -> Column:
    """Words that lie in a run of WINDOW words found twice or more in the array ``found``.

    Runs are compared by 64-bit hashes. Only texts with a repeated run are sorted.
    """
    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.coalesce(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + F.least(step, F.lit(WINDOW)))

    def repeats(runs: Column) -> Column:
        return bound(F.sort_array(runs), lambda s: F.filter(
            F.transform(s, lambda run, i: F.when(
                (run["hash"] == F.get(s, i - 1)["hash"]) | (run["hash"] == F.get(s, i + 1)["hash"]), run["at"]
            )), lambda at: at.isNotNull(),
        ))

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, WINDOW)]),
        )
        return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bound(F.sort_array(repeats(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))), covered)
        ))

    return bound(found, count).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every row's whole text; NULL counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = words(text)

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return docs.select(
        "doc_id", "lang", "source",
        F.size(found).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        matches(r"[#*$%&|<>]").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(found).alias("n_repeat_words"),
        matches(r"\p{Lu}").alias("n_capitals"),
        matches(r"[!?]").alias("n_marks"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
    )


def _rates() -> dict[str, Column]:
    """The measures that rules look at, steadied so that one mark in a short text weighs little."""
    n_words = F.col("n_words") + 10
    return {
        "symbol_rate": F.col("n_symbols") / n_words,
        "capital_rate": F.col("n_capitals") / (F.col("word_chars") + 50),
        "mark_rate": F.col("n_marks") / n_words,
        "dup_line_rate": F.col("n_dup_lines") / (F.col("n_lines") + 3),
        "word_length": (F.col("word_chars") + 50) / n_words,
    }


def adaptive_limits(measured: DataFrame, least_rows: int = 200) -> DataFrame:
    """``group_lang, group_source`` and an upper limit per rate, from quantile sketches over all rows.

    A group's limit is its median plus SPREADS times the gap between its tenth and
    fiftieth percentiles plus a fixed tolerance; the lower half is used since junk
    piles up in the upper one. Groups with fewer than ``least_rows`` rows use their
    language's limit, and languages with fewer use that of all rows.
    """
    names = list(TOLERANCES)
    groups = stored(
        measured.select("lang", "source", *[c.alias(n) for n, c in _rates().items()]).groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]
        ), "quality-sketches",
    )
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(n).alias(n) for n in names]]

    def limits(sketches: DataFrame, *keys: Column, least: int = least_rows) -> DataFrame:
        def limit(name: str) -> Column:
            low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.1, 0.5))
            return middle + SPREADS * (middle - low) + TOLERANCES[name]

        return sketches.select(*keys, F.when(
            F.col("rows") >= least, F.struct(*[limit(n).alias(n) for n in names])
        ).alias("own"))

    by_language = limits(groups.groupBy("lang").agg(*merged), F.col("lang").alias("any_lang")).withColumnRenamed(
        "own", "language")
    every = limits(groups.agg(*merged), F.lit(1).alias("one"), least=1)
    overall = every.first()["own"]
    fallback = F.struct(*[F.lit(overall[n] if overall else None).cast("double").alias(n) for n in names])
    own = limits(groups, F.col("lang").alias("group_lang"), F.col("source").alias("group_source"))
    return own.join(by_language, F.col("group_lang").eqNullSafe(F.col("any_lang")), "left").select(
        "group_lang", "group_source", F.coalesce("own", "language", fallback).alias("limits")
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, lang, source, text``) with its counts and verdict.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated runs.
    ``failed_rules`` names the rates over the limit of the document's language and
    source (NULL being a value like any other). ``kept``: neither. Other columns are
    ignored; an empty table gives an empty result.
    """
    measured = stored(measures(docs), "quality-measures")
    limits = stored(adaptive_limits(measured), "quality-limits")
    judged = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left"
    )
    over = F.array_compact(F.array(*[
        F.when(rate > F.col("limits")[name], F.lit(name)) for name, rate in _rates().items()
    ]))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(over) == 0)).alias("kept"), over.alias("failed_rules"),
    )
