"""Exact duplicates by digest, with frequent digests kept out of the shuffle.

A Misra-Gries summary names every digest that more than a set share of the
rows has (and a few others).  Those candidates are counted exactly; their
winners, at most 1/share rows, go to every task, and rows with a frequent
digest are settled where they are.  All other digests are shuffled, in groups
that the share bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haltline.llm.tables import KEY, document_key, drop_documents, saved, text_or_empty

# Rows of a digest, as a share of all, beyond which it isn't shuffled.
FREQUENT_SHARE = 0.001


def normalised(text_col: str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", " ")


def _grouped(docs: DataFrame, id_col: str, text_col: str, frequent_share: float) -> DataFrame:
    """Per row its key, id and digest with the group's size and first row (smallest id, then one of its rows)."""
    rows = saved(docs.select(*document_key(id_col, text_col), F.col(id_col).alias("id"),
                             F.sha2(normalised(text_col), 256).alias("digest"),
                             F.monotonically_increasing_id().alias("_row")), "digests")
    group = {"_first": F.min(F.struct("_id", "_row", "id")), "group_size": F.count("*")}
    # freqItems is a Misra-Gries summary: it misses no item above the share.
    candidates = rows.stat.freqItems(["digest"], frequent_share).select(
        F.explode("digest_freqItems").alias("digest"))
    winners = F.broadcast(saved(rows.join(F.broadcast(candidates), "digest").groupBy("digest")
                                .agg(*(c.alias(n) for n, c in group.items())), "frequent_digests"))
    here = Window.partitionBy("digest")
    others = rows.join(winners, "digest", "left_anti").withColumns({n: c.over(here) for n, c in group.items()})
    return rows.join(winners, "digest").unionByName(others)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Rows with equal normalised text form a group; the one with the smallest id
    is kept, one row alone if rows repeat, and a null id comes after all others.
    """
    return _grouped(docs, id_col, text_col, frequent_share).select(
        F.col("id").alias(id_col), F.col("_first.id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns unchanged."""
    keys = _grouped(docs, id_col, text_col, frequent_share).groupBy(*KEY).agg(
        F.max(F.col("_row") == F.col("_first._row")).alias("kept"), F.count("*").alias("n"))
    return drop_documents(docs, keys.filter(~F.col("kept") | (F.col("n") > 1)), id_col, text_col)
