"""Steps that the corpus operators share: written intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haltline.session import scratch_path

# Rows of at most 64 bytes each that a join may send to every task.
SMALL_ROWS = 100_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and gives later joins the table's true size.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """A written table of narrow rows, marked for broadcast if it has few; else shuffled as usual."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def document_key(id_col: str, text_col: str) -> list[Column]:
    """``_id`` and ``_hash``: equal for repeated rows alone, and never null.

    A missing id counts as the largest one.
    """
    return [F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
            F.xxhash64(F.col(text_col)).alias("_hash")]


KEY = ["_id", "_hash"]


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def drop_documents(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key ``found`` has as not ``kept``.

    A key that ``found`` has as ``kept`` belongs to repeated rows, of which one stays.
    """
    found = saved(found.select(*KEY, "kept"), "dropped_documents")
    # The row as one column, as its columns may have any names.
    keyed = docs.select(*document_key(id_col, text_col), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    repeated = found.filter("kept")
    if repeated.isEmpty():
        return keyed.join(small(found), KEY, "left_anti").select("doc.*")
    once = keyed.join(small(repeated), KEY, "left_semi").dropDuplicates(KEY)
    return keyed.join(small(found), KEY, "left_anti").unionByName(once).select("doc.*")


def sample_by(df: DataFrame, group_col: str, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group_col`` (all, if it has fewer), chosen by a hash of the id.

    For columns with few distinct values, such as class labels.
    """
    counts = {r[0]: r[1] for r in df.groupBy(group_col).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(group_col).eqNullSafe(F.lit(value)), rows / n).otherwise(share)
    return df.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
