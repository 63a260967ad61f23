"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it
kept; its result is written as Parquet and read back for the next. The folder holds
``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.llm import bpe, jobs, language, mixing, ngram_join, quality_model
from cinecrawl.llm.common import stored
from cinecrawl.sources.tables import table_path

LEAST_QUALITY = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language the model recognises."""
    return language.keep_identified(docs, language.learn_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    model = quality_model.learn_quality(docs, labels)
    return quality_model.keep_good(docs, model, LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its runs of five words."""
    return ngram_join.keep_one_of_each(docs, ngram=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from all sources by weight; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: each text's token ids and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    encoded = bpe.encode_texts(docs, bpe.load_definition(path))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", identified_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
