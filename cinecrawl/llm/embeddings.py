"""Exact near-duplicate search over embeddings: a metric range join around pivots.

Vectors are compared only within their label. On unit vectors a least cosine is a
greatest distance r, so the search is a range join in a metric space:

* vectors that are equal become one row with a count;
* each is assigned to the nearest of its label's pivots, and that makes a cell;
* a pair can span two cells only if, for one of its vectors, the distances to the two
  pivots differ by at most 2r (triangle inequality), so such vectors also visit the
  other cell, always the one with the lower number;
* cells are joined independently; a large cell is cut into chunks, and each pair of
  chunks is one task's work.

A unit of work returns, per vector, how many others it links to and one link that
keeps its group together, never the list of all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.llm.common import stored, unit_hash
from cinecrawl.llm.groups import LocalGroups, connected_groups

CELL_ROWS = 2000
CHUNK_ROWS = 4000
MOST_PIVOTS = 2000


def _is_comparable() -> Column:
    """Whether a row has a label and a vector that is finite, without nulls and not zero."""
    return F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)


def _choose_pivots(classes: DataFrame, seed: int = 3) -> dict:
    """Unit pivot vectors by (label, dimensions), about one for CELL_ROWS vectors and at most MOST_PIVOTS in all.

    Groups small enough for one cell have none.
    """
    sizes = classes.groupBy("label", F.size("embedding").alias("size")).count().where(F.col("count") > CELL_ROWS)
    total = sizes.agg(F.sum("count")).first()[0] or 0
    share = min(1 / CELL_ROWS, MOST_PIVOTS / 2 / max(total, 1))
    picked = classes.where(unit_hash(F.col("vec_id"), seed) < share).limit(MOST_PIVOTS).collect()
    pivots: dict = {}
    for row in sorted(picked, key=lambda r: r["vec_id"]):
        pivots.setdefault((row["label"], len(row["embedding"])), []).append(row["embedding"])
    return {key: _unit(np.array(rows, dtype=np.float64)) for key, rows in pivots.items()}


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of tiny or huge components stay in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visits(classes: DataFrame, pivots: dict, radius: float) -> DataFrame:
    """Each vector once for its own cell (``home``) and once for each lower cell it may have partners in."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(frames):
        for frame in frames:
            cells = []
            sizes = frame["embedding"].map(len)
            for (label, size), rows in frame.groupby([frame["label"], sizes]).indices.items():
                own = shared.value.get((label, size))
                if own is None or len(own) < 2:
                    cells += [(i, 0, True) for i in rows]
                    continue
                vectors = _unit(np.array(frame["embedding"].iloc[rows].tolist(), dtype=np.float64))
                far = np.sqrt(np.maximum(2 - 2 * vectors @ own.T, 0))
                home = far.argmin(axis=1)
                near = far - far[np.arange(len(rows)), home][:, None] <= 2 * radius + 1e-6
                near &= np.arange(len(own)) <= home[:, None]
                cells += [(rows[i], int(cell), bool(cell == home[i])) for i, cell in zip(*near.nonzero())]
            at, cell, is_home = (np.array(c) for c in zip(*cells)) if cells else (np.zeros(0, int),) * 3
            yield frame.iloc[at].assign(cell=cell.astype(np.int32), home=is_home.astype(bool))

    columns = classes.select("vec_id", "label", "embedding", "copies")
    added = [T.StructField("cell", T.IntegerType()), T.StructField("home", T.BooleanType())]
    schema = T.StructType([*columns.schema.fields, *added])
    return columns.mapInPandas(run, schema)


def _join_unit(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links inside one cell, or between two chunks of it, at a cosine of ``least`` or more."""
    vectors = _unit(np.array(frame["embedding"].tolist(), dtype=np.float64))
    home, copies = frame["home"].to_numpy(), frame["copies"].to_numpy()
    chunk, first = frame["chunk"].to_numpy(), frame["first"].iloc[0]
    across = frame["first"].iloc[0] != frame["second"].iloc[0]
    links, groups = np.zeros(len(frame), dtype=np.int64), LocalGroups(len(frame))
    for start in range(0, len(frame), 500):
        rows = np.arange(start, min(start + 500, len(frame)))
        close = vectors[rows] @ vectors.T >= least
        close &= home[rows][:, None] | home[None, :]
        if across:
            close &= (chunk[rows] == first)[:, None] != (chunk == first)[None, :]
        close[np.arange(len(rows)), rows] = False
        links[rows] = close @ copies
        for i in np.flatnonzero(close.any(axis=1)):
            for label in np.unique(groups.label[close[i]]):
                groups.join(rows[i], label)
    ids = frame["vec_id"].to_numpy()
    linked = np.flatnonzero(links)
    smallest = pd.Series(ids).groupby(groups.label).transform("min").to_numpy()
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "partner": smallest[linked]})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and their cosine is at least
    ``least_cosine``. ``n_links`` counts the others linked directly, ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks the rows with that id.
    Vectors with a NULL label, of different length, NULL, empty, zero or with a NULL or
    non-finite component link with nothing. Rows that repeat an id each give a row and
    count as vectors of their own. Other columns are ignored.
    """
    usable = stored(vectors.select("vec_id", "label", "embedding").where(_is_comparable()), "vectors")
    classes = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    radius = float(np.sqrt(2 - 2 * least_cosine))
    visits = stored(_visits(classes, _choose_pivots(classes), radius), "vector-cells")
    cell = ["label", "cell", F.size("embedding").alias("size")]
    chunks = visits.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias("chunks"))
    placed = visits.withColumn("size", F.size("embedding")).join(chunks, ["label", "cell", "size"]).withColumn(
        "chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")
    )
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "vec_id", "embedding", "copies", "home", "chunk", "label", "cell", "size",
        F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"),
    )
    found = stored(
        units.groupBy("label", "cell", "size", "first", "second").applyInPandas(
            lambda frame: _join_unit(frame, least_cosine), "vec_id long, links long, partner long"
        ), "vector-links",
    )
    roots = connected_groups(found.select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    judged = classes.join(links, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
    )
    # Every row keeps its own place: ids may repeat, so rows are never matched by them.
    component = F.coalesce("component_id", "vec_id")
    alone = vectors.where(~F.coalesce(_is_comparable(), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id")
    )
    linked = usable.join(judged, ["label", "embedding"]).select("vec_id", F.col("n_links").cast("long"), "component_id")
    return linked.unionByName(alone).select(
        "vec_id", "n_links", component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
