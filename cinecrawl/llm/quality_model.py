"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (length, word length,
symbols, capitals, repeated words, lines and so on), computed with built-in functions.
Good and bad documents each get a Gaussian whose covariance is shrunk towards a
multiple of the identity; the score is the posterior probability of the good class,
from the difference of the two log densities. The inverse Cholesky factors are
computed once when the model is fitted, so scoring is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.llm.common import bound, sample_per_class, words

STATISTICS = (
    "length", "word_length", "symbols", "capitals", "marks", "distinct_words", "short_words", "lines", "digits",
)


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian in standardised statistics; ``whiten`` is the inverse Cholesky factor of its covariance."""

    mean: tuple[float, ...]
    whiten: tuple[tuple[float, ...], ...]
    log_scale: float


@dataclass(frozen=True)
class QualityModel:
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    bad: ClassDensity
    good: ClassDensity


def document_statistics(text: Column) -> Column:
    """The transformed statistics of a whole text, in the order of STATISTICS; NULL counts as empty.

    Counts are taken per word or character and put on a logarithmic scale. Some words
    and characters are added below the line, so that one mark in a text of three words
    weighs little.
    """
    text = F.coalesce(text, F.lit(""))
    n_chars = F.length(text)

    def rate(pattern: str, of: Column, added: int) -> Column:
        return F.log(F.lit(0.01) + F.regexp_count(text, F.lit(pattern)) / (of + added))

    def measure(found: Column) -> Column:
        n_words = F.size(found)
        return F.array(
            F.log1p(n_words),
            F.log((n_chars + 60) / (n_words + 10)),
            rate(r"[#*$%&|<>]", n_words, 10),
            rate(r"\p{Lu}", n_chars, 60),
            rate(r"[!?;:@_=\\/{}\[\]]", n_words, 10),
            (F.size(F.array_distinct(found)) + 10) / (n_words + 10) + F.log1p(n_words) / 10,
            (F.regexp_count(text, F.lit(r"\s\S{1,3}(?=\s)")) + 4) / (n_words + 10),
            rate(r"\n", n_words, 10),
            rate(r"[0-9]", n_chars, 60),
        )

    return bound(words(text), measure)


def _density(rows: np.ndarray, pooled: np.ndarray, prior: float, shrinkage: float) -> ClassDensity:
    """Shrink the class covariance towards the pooled one and a multiple of the identity."""
    size = rows.shape[1]
    own = np.cov(rows, rowvar=False) if len(rows) > 1 else pooled
    weight = len(rows) / (len(rows) + 5 * size)
    covariance = weight * own + (1 - weight) * pooled
    covariance = (1 - shrinkage) * covariance + shrinkage * (np.trace(covariance) / size + 1e-6) * np.eye(size)
    factor = np.linalg.cholesky(covariance)
    log_scale = float(np.log(prior) - np.log(np.diag(factor)).sum())
    whiten = np.linalg.solve(factor, np.eye(size))
    return ClassDensity(tuple(rows.mean(axis=0).tolist()), tuple(map(tuple, whiten.tolist())), log_scale)


def fit_quality_model(rows: np.ndarray, good: np.ndarray, prior_good: float, shrinkage: float = 0.05) -> QualityModel:
    """Fit on statistics (documents x STATISTICS) and the mask of good documents.

    With only one class in the sample the other gets the pooled density, and the score
    follows the prior.
    """
    if not len(rows):
        rows, good = np.zeros((1, len(STATISTICS))), np.ones(1, dtype=bool)
    centre, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    scaled = (rows - centre) / spread
    pooled = np.cov(scaled, rowvar=False) if len(rows) > 1 else np.eye(rows.shape[1])
    prior_good = min(max(prior_good, 0.001), 0.999)
    parts = [scaled[~good] if (~good).any() else scaled, scaled[good] if good.any() else scaled]
    bad_density, good_density = (
        _density(part, pooled, prior, shrinkage) for part, prior in zip(parts, (1 - prior_good, prior_good))
    )
    return QualityModel(tuple(centre.tolist()), tuple(spread.tolist()), bad_density, good_density)


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, **options) -> QualityModel:
    """Fit on at most ``per_class`` good and bad documents of ``labels`` (``doc_id``, ``quality`` 1 or 0).

    The sample's ids go to all executors and only its statistics come back. The prior is
    the share of good rows among all labels. Other labels are ignored.
    """
    judged = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    shares = {r[0]: r[1] for r in judged.groupBy("quality").count().collect()}
    sample = {r["doc_id"]: r["quality"] for r in sample_per_class(judged, "doc_id", "quality", per_class)}
    picked = docs.sparkSession.createDataFrame([(i,) for i in sample], labels.select("doc_id").schema)
    rows = docs.join(F.broadcast(picked), "doc_id", "left_semi").select(
        "doc_id", document_statistics(F.col("text")).alias("values")
    ).collect()
    values = np.array([r["values"] for r in rows], dtype=float).reshape(-1, len(STATISTICS))
    prior = shares.get(1, 0) / max(sum(shares.values()), 1)
    return fit_quality_model(values, np.array([sample[r["doc_id"]] == 1 for r in rows], dtype=bool), prior, **options)


def _log_density(density: ClassDensity, values: Column) -> Column:
    centred = [values[k] - F.lit(m) for k, m in enumerate(density.mean)]
    total = F.lit(0.0)
    for k, row in enumerate(density.whiten):
        part = sum((centred[j] * F.lit(row[j]) for j in range(1, k + 1)), centred[0] * F.lit(row[0]))
        total = total + part * part
    return F.lit(density.log_scale) - total / 2


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, between 0 and 1; NULL counts as empty."""
    def score(values: Column) -> Column:
        scaled = [(values[k] - F.lit(c)) / F.lit(s) for k, (c, s) in enumerate(zip(model.centre, model.spread))]
        gap = bound(F.array(*scaled), lambda x: _log_density(model.bad, x) - _log_density(model.good, x))
        return 1 / (1 + F.exp(F.least(gap, F.lit(700.0))))

    return bound(document_statistics(text), score)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    Empty and NULL texts are scored by the same rule. Other columns are ignored.
    """
    return docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, least_score: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, all columns as they were."""
    return docs.where(quality_score(model, docs["text"]) >= least_score)
