"""Removal of long passages that an earlier document has too.

Seeds are winnowed anchors: of every run of ``length`` words the word group
with the smallest hash, so equal runs have equal anchors wherever they stand.
Documents are joined on anchors.  From an anchor the match is extended to both
sides, over all runs that chose it: equal surroundings match as a whole, and
where they differ, the runs themselves are compared.  The maximal repeats are
what the matched runs of a document cover together.

An anchor that most documents share is never expanded into pairs: every
occurrence is held against the smallest id that has the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haltline.llm.tables import KEY, document_key, saved
from haltline.llm.words import Sequences, hash_spans, mix, slices, starts_in_rows, text_bytes, words

REPEAT_WORDS = 50
ANCHOR_WORDS = 8


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the lowest of every ``width`` consecutive values, the last one if several are."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(values[right] <= values[left], right, left)
        span += step
    return at


def _anchors(part: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Row, place and hashes of every anchor; ``runs`` runs of ``length`` words from ``begin`` on chose it."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = words(data, offsets)
    sequences = Sequences(hash_spans(data, starts, ends))
    size = min(ANCHOR_WORDS, length)
    run, row = starts_in_rows(first, length)
    if not len(run):
        return {n: np.zeros(0, np.int64) for n in ("row", "begin", "runs", "anchor", "around")}
    group = np.arange(len(starts) - size + 1)
    value = sequences.of(group, group + size)
    chosen = _lowest(value, length - size + 1)[run]
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    runs = np.diff(new, append=len(run))
    begin, anchor = run[new], chosen[new]
    around = sequences.of(begin, begin + runs - 1 + length) + mix((anchor - begin).astype(np.uint64))
    return {"row": row[new], "begin": begin - first[row[new]], "runs": runs,
            "anchor": value[anchor].view(np.int64), "around": around.view(np.int64)}


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _anchors(part, length)
                row = pa.array(found.pop("row"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k).take(row) for k in KEY), pa.array(found["begin"], pa.int32()),
                     pa.array(found["runs"], pa.int32()), pa.array(found["anchor"]), pa.array(found["around"])],
                    [*KEY, "begin", "runs", "anchor", "around"])

    return texts.mapInArrow(find, "_id long, _hash long, begin int, runs int, anchor long, around long")


def _hash_runs(texts: DataFrame, length: int) -> DataFrame:
    """Anchor, hash and place of every run of the given anchors (``places``) of each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = words(data, offsets)
                sequences = Sequences(hash_spans(data, starts, ends))
                places = part.column("places")
                row = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                begin, runs, anchor = (x.to_numpy() for x in places.flatten().flatten())
                begin = np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
                row = np.repeat(row, runs)
                at = begin + first[row]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k).take(pa.array(row)) for k in KEY), pa.array(begin, pa.int32()),
                     pa.array(np.repeat(anchor, runs)), pa.array(sequences.of(at, at + length).view(np.int64))],
                    [*KEY, "begin", "anchor", "run"])

    return texts.mapInArrow(read, "_id long, _hash long, begin int, anchor long, run long")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length: int = REPEAT_WORDS) -> DataFrame:
    """Per document with repeats its key and ``spans``: (begin, end) in words, to be taken together.

    A span is covered by runs of ``length`` words that also stand in a document with a smaller id.
    """
    texts = docs.select(*document_key(id_col, text_col), F.col(text_col).alias("text"))
    anchors = saved(_find_anchors(texts, length), "anchors")
    shared = saved(anchors.groupBy("anchor").agg(
        F.min(F.struct("_id", "around")).alias("first"), F.max("_id").alias("_last"),
        (F.min("around") < F.max("around")).alias("differ")).filter(F.col("first._id") < F.col("_last")).drop("_last"),
        "shared_anchors")
    met = saved(anchors.join(shared, "anchor").select(
        *KEY, "begin", "runs", "anchor",
        ((F.col("around") == F.col("first.around")) & (F.col("_id") > F.col("first._id"))).alias("repeated"), "differ")
        .filter("repeated or differ"), "anchor_matches")
    whole = met.filter("repeated").select(*KEY, "begin", (F.col("begin") + F.col("runs") + (length - 1)).alias("end"))

    places = met.filter("not repeated").groupBy(*KEY).agg(F.collect_set(F.struct("begin", "runs", "anchor")).alias("places"))
    runs = saved(_hash_runs(texts.join(places, KEY), length), "runs")
    lowest = saved(runs.groupBy("anchor", "run").agg(F.min("_id").alias("_lowest"), F.max("_id").alias("_last"))
                   .filter(F.col("_lowest") < F.col("_last")).drop("_last"), "shared_runs")
    partly = runs.join(lowest, ["anchor", "run"]).filter(F.col("_lowest") < F.col("_id")).select(
        *KEY, "begin", (F.col("begin") + length).alias("end"))
    return whole.union(partly).groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _without(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, removed words and the remaining text of every row."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = words(data, offsets)
    spans = part.column("spans")
    row = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
    begin, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
    edges = (np.bincount(begin + first[row], minlength=len(starts) + 1)
             - np.bincount(end + first[row], minlength=len(starts) + 1))
    gone = np.cumsum(edges)[:-1] > 0
    # A removed word takes the white space behind it along.
    upto = np.append(starts[1:], len(data))
    last = first[1:][np.diff(first) > 0] - 1
    upto[last] = offsets[1:][np.diff(first) > 0]
    cut = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(cut, starts[gone], 1)
    np.add.at(cut, upto[gone], -1)
    keep = np.cumsum(cut[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[offsets]
    text = pa.Array.from_buffers(pa.large_string(), part.num_rows, [
        None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[keep])])
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    return np.diff(first), removed, text.cast(pa.string())


def _cut(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every row as ``doc`` with n_words, n_removed and the text that is left."""
    found = saved(find_repeats(docs, id_col, text_col, length), "repeats")
    rows = docs.select(*document_key(id_col, text_col), F.col(text_col).alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("doc"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, n_removed, text = _without(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(n_words), pa.array(n_removed), text],
                    ["doc", "n_words", "n_removed", "text"])

    joined = rows.join(found, KEY, "left").select("doc", "text", "spans")
    return joined.mapInArrow(cut, T.StructType([
        joined.schema["doc"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("text", T.StringType())]))


def repeats_removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = REPEAT_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed and the text without repeats.

    Removed is every word in a run of ``length`` words that also stands in a document with a smaller id, both
    taken as they came in.  A null text has no words, a null id counts as the largest, and repeated rows
    or rows with one id don't count as earlier than each other.
    """
    return _cut(docs, id_col, text_col, length).select(
        F.col(f"doc.`{id_col}`").alias(id_col), "n_words", "n_removed", "text")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = REPEAT_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of the text; all rows and columns stay."""
    return _cut(docs, id_col, text_col, length).select(
        *(F.col("text" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns))
