"""The text-preparation operators run over a folder of tables.

Every function takes ``(spark, folder)`` and returns one row per row of the table it
works on. The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.llm import (
    bpe, divergence, embeddings, language, licenses, main_text, mixing, ngram_join, passages, quality_model,
    quality_rules, url_filter,
)
from cinecrawl.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in the given fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them (``held_out`` marks the others)."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    definition = bpe.load_definition(path)
    return bpe.token_digests(bpe.encode_texts(_table(spark, folder, "documents"), definition))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, at a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.93)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), ngram=4, percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality_model.learn_quality(docs, labels.where(~in_fold(F.col("doc_id"), 4, 2)))
    return quality_model.score_quality(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the words of its host and path."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence family that each document's surest notice names."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of 35 words or more that stand elsewhere too, as counts and a digest."""
    return passages.remove_repeats(_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from each other, and by which words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
