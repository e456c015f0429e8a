"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a table. All but the last
return documents with the columns they came with, so stages can be run, stored and
inspected one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm import jaccard_join, line_dedup, packing, quality, sanitize
from roomwise.llm.common import read_table, training_labels
from roomwise.sources.snapshot import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars (if it is one) as long as the text is now."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality rules, learnt from ``labels``, reject."""
    labels = training_labels(read_table(spark, source, "labels"), "quality")
    return quality.keep_good(docs, quality.train(docs, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take out passages of lines that an earlier document has already."""
    return same_columns(line_dedup.drop_repeated_lines(docs).select("row.*"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    return same_columns(sanitize.mask_private(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Encode the documents and cut them into sequences without padding."""
    return packing.pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("keep_good_documents", keep_good_documents),
    ("remove_repeated_passages", remove_repeated_passages),
    ("keep_one_of_each", keep_one_of_each),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage returns is written before the next begins."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source), name)
    return STAGES[-1][1](spark, docs, source)
