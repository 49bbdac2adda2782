"""The corpus operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haltline.llm import (context_trees, encoding, exact_dedup, language, near_dedup, neighbours, packing, quality, repeats,
                          token_counts, url_rules)

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096
# Hosts and path starts that are decided by hand; the longest that fits wins.
URL_RULES = {"net/": url_rules.BLOCK, "example.net/en/": url_rules.ALLOW,
             "example.com/de/": url_rules.BLOCK, "org/fr/": url_rules.ALLOW}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def quality_classifier(spark: SparkSession, folder: str) -> quality.TextClassifier:
    """A classifier fitted on the labelled documents; those of good quality that aren't toxic are acceptable."""
    labels = table(spark, folder, "labels").filter(F.col("quality").isNotNull())
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    return quality.fit_classifier(table(spark, folder, "documents"), labels, good)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How acceptable every document is, given its text and its site."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality_classifier(spark, folder), F.col("source"), F.col("lang")).drop("_id", "_hash")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the one kept of each."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to, and the one kept of each."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is blocked, by given rules or by those that labelled pages show.

    A page's path names the document that it was made from, whose labels count for the page.
    """
    pages = table(spark, folder, "pages")
    labels = table(spark, folder, "labels")
    document = F.regexp_extract("url", r"/(\d{1,18})(?:\D|$)", 1)
    labelled = pages.select("url", F.when(document != "", document).cast("long").alias("doc_id")).join(labels, "doc_id")
    mined = url_rules.mine_rules(labelled, (F.col("quality") == 0) | (F.col("toxic") == 1))
    return url_rules.judge_urls(pages, URL_RULES, mined)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in an earlier one, and a digest of the rest."""
    cut = repeats.repeats_removed(table(spark, folder, "documents"))
    left = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, with a digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = encoding.decode(encoding.encode(table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("text", 256).alias("text_sha256"))


def text_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document is foretold by four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = context_trees.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")
