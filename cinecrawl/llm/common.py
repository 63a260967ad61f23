"""Column rules, stored intermediate tables and samples that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.session import fresh_dir

# A word is a longest run of anything but ASCII white space.
WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it,
    and joins are planned from its real size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int, seed: int = 7) -> list:
    """About ``per_class`` rows of each label, never more, picked by a hash of the key.

    Only used to fit classifiers: what reaches the driver is bounded by
    ``per_class`` times the number of labels, whatever the size of ``rows``. Rows
    without a label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / count)).otherwise(share)
    picked = labelled.where(unit_hash(F.col(key), seed) < share).collect()
    taken: dict = {}
    kept = []
    for row in sorted(picked, key=lambda r: r[key]):
        taken[row[label]] = taken.get(row[label], 0) + 1
        if taken[row[label]] <= per_class:
            kept.append(row)
    return kept
