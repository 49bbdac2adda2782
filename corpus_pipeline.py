"""From raw documents to training sequences, in stages that each write their result.

``run(spark, folder)`` reads ``documents`` and ``labels`` from a folder of tables.  Every stage works on the
documents that the one before it kept, read back from the shared checkpoint folder, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haltline.llm import exact_dedup, near_dedup, packing, quality, queries, repeats
from haltline.llm.tables import saved


def keep_acceptable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.acceptable_documents(docs, queries.quality_classifier(spark, folder), F.col("source"), F.col("lang"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of all documents with the same text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each class of near duplicates."""
    return near_dedup.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too; ``n_chars`` follows the text."""
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_acceptable),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
