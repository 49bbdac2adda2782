"""Near duplicates by weighted-Jaccard signatures of word shingles (BagMinHash).

A text is a bag of shingles, and a shingle's weight is its number of
occurrences.  Each unit of weight owns a Poisson process whose points fall on
random signature positions, and a position keeps the earliest point.  Two
texts agree in a position with the probability of their weighted Jaccard
similarity.  Units are grouped in blocks of doubling size with one process
each, thinned to the weight at hand, so a heavy shingle costs the logarithm of
its weight, and points later than a bound for the text are never drawn.

Texts that agree in a band of positions are candidates.  Within a band's
bucket every text is compared with its most typical one, the text that meets most others in
buckets.  That joins nearly all that belongs together.  Texts of a bucket that are still apart are then compared
with each other inside tasks, in blocks of bounded size, which return links and no
pairs.  A comparison counts whole bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.llm.tables import KEY, document_key, drop_documents, saved, small, text_or_empty
from haltline.llm.words import Sequences, hash_spans, mix, slices, text_bytes, words
from haltline.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares no band with a probability of 7e-5.
BANDS, BAND_ROWS = 24, 5
# Texts of a bucket that one task compares with each other at most, and shingles of theirs.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000
_DRAWS = 4  # points drawn at once


def bags(part: pa.RecordBatch, column: str, shingle: int) -> tuple[np.ndarray, ...]:
    """Row, hash and count of every distinct shingle of each text, and two hashes of each text's words.

    A text of fewer words than a shingle has all of them as its one shingle.
    """
    data, offsets = text_bytes(part.column(column))
    starts, ends, first = words(data, offsets)
    hashes = hash_spans(data, starts, ends)
    sequences = Sequences(hashes)
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    rows = np.repeat(np.arange(len(n)), n)
    begin = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n - first[:-1], n)
    value = sequences.of(begin, np.minimum(begin + shingle, first[1:][rows]))
    both = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (value >> np.uint64(20)))
    new = np.flatnonzero(np.diff(both, prepend=~both[:1]))
    texts = [sequences.of(first[:-1], first[1:]), Sequences(mix(hashes)).of(first[:-1], first[1:])]
    return ((both[new] >> np.uint64(44)).astype(np.int64), both[new] & np.uint64((1 << 44) - 1),
            np.diff(new, append=len(both)), *texts)


def signatures(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signature of every row from its weighted shingles; infinite where a row has none."""
    blocks = [(rows, shingles, np.ones(len(rows)), np.ones(len(rows)))]  # [0, 1), [1, 2), [2, 4), [4, 8), ...
    low = 1
    while (heavy := np.flatnonzero(weights > low)).size:
        blocks.append((rows[heavy], mix(shingles[heavy] + np.uint64(low << 44)),
                       np.full(len(heavy), float(low)), np.minimum(weights[heavy] - low, low).astype(float)))
        low *= 2
    row, seed, width, taken = (np.concatenate(x) for x in zip(*blocks))
    total = np.bincount(rows, weights=weights, minlength=n_rows)
    out = np.full(n_rows * size, np.inf)
    open_, slack = total > 0, 3.0
    while open_.any():
        limit = np.where(open_, (np.log(size) + slack) / np.maximum(total, 1), -1)
        at = np.flatnonzero(open_[row])
        time, k = np.zeros(len(at)), 0
        while len(at):
            draw = mix(seed[at][:, None] + np.arange(k, k + _DRAWS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            times = time[:, None] + np.cumsum(gap, axis=1) / (width[at] * size)[:, None]
            other = mix(draw)
            inside = (other >> np.uint64(32)).astype(float) * 2.0 ** -32 * width[at][:, None] < taken[at][:, None]
            hit = (times <= limit[row[at]][:, None]) & inside
            place = row[at][:, None] * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, place[hit], times[hit])
            time, k = times[:, -1], k + _DRAWS
            more = time <= limit[row[at]]
            at, time = at[more], time[more]
        open_ &= np.isinf(out.reshape(n_rows, size)).any(axis=1)
        slack += 4
    return out.reshape(n_rows, size)


def _signed(docs: DataFrame, shingle: int, bands: int, band_rows: int) -> DataFrame:
    """Per row of (key, id, text): the hashes of its words and of each band of its signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, shingles, weights, one, two = bags(part, "text", shingle)
                values = signatures(rows, shingles, weights, part.num_rows, bands * band_rows).view(np.uint64)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (part.num_rows, bands))
                for k in range(band_rows):
                    band = mix(band * np.uint64(31) + values[:, k::band_rows])
                filled = np.bincount(rows, minlength=part.num_rows) > 0
                upto = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(upto), pa.array(band[filled].ravel().view(np.int64)))],
                    [*part.schema.names[:-1], "words_1", "words_2", "bands"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(sign, f"{fields}, words_1 long, words_2 long, bands array<long>")


def _bags_of(texts: DataFrame, shingle: int) -> DataFrame:
    """node and bag of every (node, text): a value for each occurrence of a shingle, all different."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, shingles, weights, _, _ = bags(part, "text", shingle)
                nth = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
                value = np.repeat(shingles, weights) + (nth.astype(np.uint64) << np.uint64(44))
                upto = np.concatenate([[0], np.cumsum(np.bincount(rows, weights, part.num_rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(
                    pa.array(upto), pa.array(value.view(np.int64)))], ["node", "bag"])

    return texts.select("node", "text").mapInArrow(read, "node long, bag array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose bags overlap enough."""
    wanted = saved(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node"),
                   "compared_texts")
    bag = saved(_bags_of(texts.join(small(wanted), KEY), shingle), "bags")
    both = (pairs.join(bag.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bag.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return both.filter(shared >= similarity * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b")


def _block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) that join texts of different components; as few as tell what belongs together."""
    nodes, component = block["node"].to_numpy(), block["component"].to_numpy()
    bags_ = block["bag"].combine_chunks()
    size = bags_.value_lengths().to_numpy().astype(np.float32)
    owner = np.repeat(np.arange(len(nodes)), size.astype(np.int64))
    _, value, times = np.unique(bags_.flatten().to_numpy(), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner, value = owner[times[value] > 1], column[value[times[value] > 1]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    shared = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
    width = 4096
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        i, j = np.searchsorted(value, [low, low + width])
        has = np.zeros((len(nodes), width), dtype=np.float32)
        has[owner[i:j], value[i:j] - low] = 1
        shared += has @ has.T
    near = shared >= np.float32(similarity) * (size[:, None] + size[None] - shared) - 1e-3
    joined = near | (component[:, None] == component[None])
    first = np.arange(len(nodes))
    while True:  # the smallest member that each text reaches
        lower = np.where(joined, first[None], len(nodes)).min(axis=1)
        if (lower == first).all():
            break
        first = lower[lower]
    a, b = component, component[first]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _links_in_buckets(open_: DataFrame, texts: DataFrame, nodes: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links between components of every (bucket, node, component), from comparing all texts of a bucket."""
    wanted = saved(open_.select("node").distinct().join(nodes, "node"), "open_texts")
    # 32 bits tell the shingles of two texts apart.
    bag = saved(_bags_of(texts.join(small(wanted), KEY), shingle).select("node", F.transform(
        "bag", lambda x: F.xxhash64(x).bitwiseAND(0x7FFFFFFF).cast("int")).alias("bag")), "open_bags")
    sized = saved(open_.join(bag.select("node", F.size("bag").alias("size")), "node"), "open_sizes")
    blocks = sized.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = sized.join(saved(blocks, "bucket_blocks"), "bucket").withColumn("one", F.pmod(F.hash("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter(
        (F.col("one") != F.col("other")) | (F.col("blocks") == 1))
    placed = placed.select("bucket", F.least("one", "other").alias("lo"), F.greatest("one", "other").alias("hi"), "node", "component")
    return placed.join(bag, "node").groupBy("bucket", "lo", "hi").applyInArrow(
        lambda block: _block_links(block, similarity), "a long, b long").distinct()


def _linked(texts: DataFrame, first: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """node and component of every distinct text with a near duplicate; ``first`` has node, key and bands."""
    nodes = first.select("node", *KEY)
    banded = first.select("node", F.explode("bands").alias("bucket"))
    shared = saved(banded.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1"), "buckets")
    members = saved(banded.join(shared, "bucket"), "bucket_members")
    met = saved(members.groupBy("node").agg(F.sum("texts").alias("met")), "texts_met")
    typical = saved(members.join(met, "node").groupBy("bucket").agg(
        F.max(F.struct("met", (-F.col("node")).alias("node"))).alias("most")).select(
        "bucket", (-F.col("most.node")).alias("typical")), "typical_texts")
    compared = saved(members.join(typical, "bucket").filter(F.col("typical") != F.col("node")).select(
        F.least("typical", "node").alias("a"), F.greatest("typical", "node").alias("b")).distinct(), "candidates")
    links = saved(_similar(compared, texts, nodes, shingle, similarity), "links")
    found = saved(connected_components(links, []), "linked_texts")

    apart = saved(members.join(found, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")), "bucket_components")
    # A bucket whose texts are few was compared in full already if all of its pairs have the typical one.
    mixed = saved(apart.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
                  .filter((F.col("lo") < F.col("hi")) & (F.col("n") > 2)).select("bucket"), "open_buckets")
    open_ = saved(apart.join(mixed, "bucket"), "open_members")
    if open_.isEmpty():
        return found
    more = saved(_links_in_buckets(open_, texts, nodes, shingle, similarity), "other_links")
    return found if more.isEmpty() else saved(connected_components(links.union(more), []), "all_linked_texts")


def _classed(docs: DataFrame, id_col: str, text_col: str, shingle: int, similarity: float) -> DataFrame:
    """Per row its key, id and row number with its class's size and first row (smallest id, then one of its rows)."""
    texts = docs.select(*document_key(id_col, text_col), F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = saved(_signed(texts.select(*KEY, "id", F.monotonically_increasing_id().alias("_row"), "text"),
                         shingle, BANDS, BAND_ROWS), "signatures")
    same = ["words_1", "words_2"]
    first = saved(rows.groupBy(*same).agg(F.min(F.struct("_row", *KEY, "bands")).alias("f"))
                  .select(*same, F.col("f._row").alias("node"), *(f"f.{c}" for c in [*KEY, "bands"])), "distinct_texts")
    linked = _linked(texts, first, shingle, similarity)
    labels = saved(first.select(*same, "node").join(linked, "node", "left")
                   .select(*same, F.coalesce("component", "node").alias("component")), "text_classes")
    members = saved(rows.drop("bands").join(labels, same).drop(*same), "class_members")
    classes = saved(members.groupBy("component").agg(
        F.min(F.struct("_id", "_row", "id")).alias("_first"), F.count("*").alias("class_size")), "classes")
    return members.join(classes, "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: id, class_id, class_size and kept.

    A class holds texts that links of at least ``similarity`` join, directly or through others, and all
    copies of them.  Its row with the smallest id gives ``class_id`` and is kept; a null id comes last,
    and of repeated rows one is kept.  Texts without a word equal each other and no other text.
    """
    return _classed(docs, id_col, text_col, shingle, similarity).select(
        F.col("id").alias(id_col), F.col("_first.id").alias("class_id"), "class_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the kept row of each class of near duplicates, all columns unchanged."""
    keys = _classed(docs, id_col, text_col, shingle, similarity).groupBy(*KEY).agg(
        F.max(F.col("_row") == F.col("_first._row")).alias("kept"), F.count("*").alias("n"))
    return drop_documents(docs, keys.filter(~F.col("kept") | (F.col("n") > 1)), id_col, text_col)
