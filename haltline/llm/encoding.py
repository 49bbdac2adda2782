"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

A giant text is cut into chunks anywhere, also within words.  Each chunk gives a transfer matrix from the states
possible at its start to those at its end (see ``transfer``).  The matrices of a text, combined in order, tell the one
state at every cut.  Each chunk then finds its own ids between its two states, in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.llm.pieces import UnitTable, sentencepiece_units, units
from haltline.llm.tables import saved, text_or_empty
from haltline.llm.transfer import PieceModel, best_states
from haltline.llm.words import slices, text_bytes

# Texts with more bytes are split into chunks of as many characters.
CHUNK_BYTES = 64 << 10
_STATE = "struct<start: int, end: int>"


def _split(texts: DataFrame, chunk_size: int, reach: int) -> DataFrame:
    """Chunks of every text with the ``reach`` characters before and after each; the last one takes what is left over."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, name, text in zip(batch.column("_row"), batch.column("id"), batch.column("text")):
                text = text.as_py()
                count = max(len(text) // chunk_size, 1)
                edges = [*range(0, count * chunk_size, chunk_size), len(text)]
                for first in range(0, count, 64):
                    spans = list(enumerate(zip(edges, edges[1:])))[first:first + 64]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(row, len(spans)), pa.repeat(name, len(spans)), pa.array([k for k, _ in spans], pa.int32()),
                         pa.array([text[max(i - reach, 0):i] for _, (i, _) in spans], pa.string()),
                         pa.array([text[i:j] for _, (i, j) in spans], pa.string()),
                         pa.array([text[j:j + reach] for _, (_, j) in spans], pa.string())],
                        ["_row", "id", "chunk", "before", "text", "after"])

    return texts.mapInArrow(
        split, f"_row long, id {texts.schema['id'].dataType.simpleString()}, chunk int, before string, text string, after string")


def _states(chunks: DataFrame, model: bytes) -> DataFrame:
    """The state at the start and the end of every chunk: _row, chunk, into, out."""
    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            for at in range(batch.num_rows):
                part = batch.slice(at, 1)
                matrix = pieces.transfer(*(part.column(c)[0].as_py() for c in ("before", "text", "after")))
                into, out = ([dict(zip(("start", "end"), entry[side])) for entry in matrix] for side in (0, 1))
                state = pa.struct([("start", pa.int32()), ("end", pa.int32())])
                one = part.take(pa.array([0] * len(matrix), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [one.column("_row"), one.column("chunk"), pa.array(into, state), pa.array(out, state),
                     pa.array([value for _, _, value in matrix], pa.float64())], ["_row", "chunk", "into", "out", "value"])

    def combine(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("chunk")
        matrices: dict[int, list] = {}
        for chunk, into, out, value in zip(*(entries[c].to_pylist() for c in ("chunk", "into", "out", "value"))):
            matrices.setdefault(chunk, []).append(((into["start"], into["end"]), (out["start"], out["end"]), value))
        ends = [end for _, end in best_states(matrices.values())]
        return pa.table({"_row": pa.repeat(entries["_row"][0], len(matrices)), "chunk": pa.array(matrices, pa.int32()),
                         "skipped": pa.array(ends[:-1], pa.int32()), "added": pa.array(ends[1:], pa.int32())})

    matrices = chunks.mapInArrow(transfer, f"_row long, chunk int, into {_STATE}, out {_STATE}, value double")
    # A text's matrices take far less than the text, which is one value of a row.
    return matrices.groupBy("_row").applyInArrow(combine, "_row long, chunk int, skipped int, added int")


def _with_ids(texts: DataFrame, table_of: Callable[[], UnitTable]) -> DataFrame:
    """``ids`` in place of ``text``, the last column."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of()
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = units(data, offsets, b" ")
                found = table.find(data, starts, ends)
                upto = np.concatenate([[0], np.cumsum(table.sizes(found), dtype=np.int64)])[first]
                ids = pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)),
                                               pa.array(table.ids(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in texts.schema.fields[:-1])
    return texts.mapInArrow(encode, f"{fields}ids array<int>")


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: id and ``ids``, as the library gives them for the whole text.

    ``model`` is the content of a SentencePiece model file, BPE or unigram, that keeps white space as it is,
    has byte pieces, and none that reaches from a word into the space behind it.  Of equally good splits of a giant text, a unigram model may get another than the library takes.  Null and empty texts have no ids.  Repeated rows are encoded each; other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("id"),
                       F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    giant = F.octet_length("text") > chunk_bytes
    short = _with_ids(rows.filter(~giant).select("id", "text"), lambda: sentencepiece_units(model))
    reach = PieceModel(model).reach
    chunks = saved(_split(rows.filter(giant), max(chunk_bytes, 2 * reach), reach).repartition("_row", "chunk"), "chunks")
    # What the piece across a cut covers goes to the chunk that it starts in.
    own = F.expr("substr(concat(text, after), skipped + 1, length(text) - skipped + added)")
    traced = chunks.join(_states(chunks, model), ["_row", "chunk"]).select("_row", "id", "chunk", own.alias("text"))
    whole = _with_ids(traced, lambda: PieceModel(model).units()).groupBy("_row").agg(
        F.first("id").alias("id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("chunks"))
    return short.union(whole.select("id", F.flatten("chunks.ids"))).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: id, ids and their ``text``; null ids have an empty one.

    Gives back what was encoded, but for U+2581, which the model takes for a space.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [coder.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids")).mapInArrow(
        read, f"id {id_type}, ids array<int>, text string").withColumnRenamed("id", id_col)
