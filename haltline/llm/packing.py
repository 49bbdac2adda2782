"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing is planned on the histogram of lengths, whose size the sequence
length bounds, and not on documents.  Each document then takes the slot that
the plan has for its rank among the documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haltline.llm.pieces import byte_bpe_units, units
from haltline.llm.tables import saved
from haltline.llm.words import slices, text_bytes


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts.

    Returns rows (length, rank, sequence, each, offset), ordered: documents of
    that length from that rank on (up to the next row's) fill sequences from
    ``sequence`` on, ``each`` in every one, the first at ``offset``.
    """
    rows, room, spaces, opened = [], {}, [], 0  # room: free space -> ranges of sequences that have it
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = room[space].pop()
            else:
                space, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = min(space // length, left)
            used = min(count, left // each)
            rows.append((length, rank, first, each, capacity - space))
            rank, left = rank + used * each, left - used * each
            for rest, start, n in ((space, first + used, count - used), (space - each * length, first, used)):
                if n and rest:
                    if rest not in room:
                        room[rest] = []
                        insort(spaces, rest)
                    room[rest].append((start, n))
            if space in room and not room[space]:
                del room[space]
                spaces.remove(space)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def tokenised(docs: DataFrame, tokenizer_json: bytes, capacity: int, end_id: int, id_col: str,
              text_col: str) -> DataFrame:
    """Pieces of every row of ``docs``: id, piece, start, length, ids (little-endian unsigned 32-bit)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_bpe_units(tokenizer_json)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = units(data, offsets)
                found = table.find(data, starts, ends)
                upto = np.concatenate([[0], np.cumsum(table.sizes(found), dtype=np.int64)])[first]
                ids = np.insert(table.ids(found), upto[1:], end_id).astype("<u4")
                total = np.diff(upto) + 1
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (total - (pieces - 1) * capacity)[row]  # the first piece has what is over
                start = np.where(piece > 0, short + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, short)
                bounds = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.Array.from_buffers(pa.binary(), len(row), [
                         None, pa.py_buffer(bounds), pa.py_buffer(ids)])],
                    ["id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"id {id_type}, piece int, start long, length long, ids binary")


def pack(docs: DataFrame, tokenizer_json: bytes, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``.  Only a longer one is cut: into
    full pieces behind a first one that may be shorter.  Returns per piece id, piece, start (the
    document's ids before it), length, ids_crc32, sequence_id and offset; offsets leave no
    gap.  A null text counts as empty, and repeated rows are packed each.
    """
    pieces = saved(tokenised(docs, tokenizer_json, capacity, end_id, id_col, text_col)
                   .withColumn("ids_crc32", F.crc32("ids")).drop("ids")
                   .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # Ranks within a length: counted in shares of the rows, as one length can have most of them.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("_row"), F.lit(shares)))
    counts = saved(pieces.groupBy("length", "_share").agg(F.count("*").alias("n")), "length_counts")
    before = counts.select("length", "_share", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_share")) - F.col("n")).alias("_before"))
    ranked = pieces.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_share").orderBy("_row")) - 1).join(before, ["length", "_share"])

    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan_slots(histogram, capacity)
    keys = (slots[:, 0] << 44) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        _, first, sequence, each, offset = slots[at].T
        past = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + past // each,
                             "offset": offset + past % each * length.to_numpy()})

    return ranked.withColumn("_slot", slot("length", F.col("_rank") + F.col("_before"))).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "_slot.sequence_id", "_slot.offset")


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer_json: bytes, capacity: int = 2048,
                     end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sequences themselves: sequence_id and ids (little-endian unsigned 32-bit), from ``pack``'s result.

    The ids of ``docs`` have to be unique and not null.
    """
    ids = tokenised(docs, tokenizer_json, capacity, end_id, id_col, text_col).withColumnRenamed("id", id_col)
    parts = ids.select(id_col, "piece", "ids").join(placed, [id_col, "piece"])
    return parts.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
