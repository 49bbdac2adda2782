"""Code lengths of texts under a context-tree mixture learned from a corpus.

A text is coded as its lower-case words with a space between them and one end
sign.  Each byte is eight binary decisions, and every decision has a tree over
the bytes before it.  A node of that tree holds how often training went each
way after its context; the Krichevsky-Trofimov estimate turns those counts into
a probability.  Context-tree weighting mixes the estimates of all depths, each
by how well the shorter and the longer contexts coded the training texts.

Counts cover the whole corpus and stay distributed: the trees are tables, one
for each depth, made by grouped sums from the longest contexts up and by joins
back down.  Texts are then coded in blocks of bounded size.  A block is sent
the values of its own distinct contexts and words only, never a whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from haltline.llm.tables import saved, text_or_empty
from haltline.llm.words import slices, text_bytes, words

# Bytes of context.  A context, its next byte and a row number share 64 bits.
DEPTH = 5
BLOCK_BYTES = 20 << 20
LEAST_BLOCK_BYTES = 4 << 20
# Text that is worked on at once; its numbers take about 60 times as much memory.
SLICE_BYTES = 512 << 10
MERGE_UNITS = 500_000
_END = 10  # no word holds a line feed
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_UNITS = "block long, gram long, word string, seen long"


def _stream(data: np.ndarray, offsets: np.ndarray, depth: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The coded bytes of all rows, with ``depth`` end signs before each, and where things are in them.

    Returns the bytes, the first byte of every row behind those signs, the starts and ends of the words,
    and the first word of every row.
    """
    starts, ends, first = words(data, offsets)
    counts = np.diff(first)
    sizes = ends - starts + 1
    upto = np.concatenate([[0], np.cumsum(sizes)])
    # An empty row is one end sign; else the last word's separator is the end sign.
    row_sizes = depth + np.maximum(upto[first[1:]] - upto[first[:-1]], 1)
    row_starts = np.cumsum(row_sizes) - row_sizes + depth
    begins = upto[:-1] + np.repeat(row_starts - upto[first[:-1]], counts)
    coded = np.full(int(row_sizes.sum()), _END, dtype=np.uint8)
    separators = begins + sizes - 1
    coded[separators] = 32
    coded[separators[first[1:][counts > 0] - 1]] = _END
    inside = np.repeat(begins - (upto[:-1] - np.arange(len(starts))), sizes - 1) + np.arange(int((sizes - 1).sum()))
    source = np.repeat(starts - (upto[:-1] - np.arange(len(starts))), sizes - 1) + np.arange(len(inside))
    coded[inside] = _LOWER[data[source]]
    return coded, row_starts, begins, separators, first


def _grams(coded: np.ndarray, row_starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``depth`` bytes before it as one number, newest byte last, and its row."""
    wide = coded.astype(np.uint64)
    grams = wide[depth:].copy()
    for k in range(1, depth + 1):
        grams |= wide[depth - k:len(wide) - k] << np.uint64(8 * k)
    ends = np.append(row_starts[1:] - depth, len(coded))
    row = np.repeat(np.arange(len(row_starts), dtype=np.int32), ends - row_starts)
    at = np.arange(len(row)) + np.repeat(row_starts - (np.cumsum(ends - row_starts) - (ends - row_starts)), ends - row_starts)
    return grams[at - depth], row


def _word_array(coded: np.ndarray, begins: np.ndarray, separators: np.ndarray) -> pa.Array:
    """The words as a string array that shares the coded bytes."""
    if not len(begins):
        return pa.array([], pa.large_string())
    bounds = np.empty(2 * len(begins), dtype=np.int64)
    bounds[0::2], bounds[1::2] = begins, separators
    spans = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(coded)])
    return spans.take(pa.array(np.arange(0, len(bounds) - 1, 2)))


def _distinct(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def _parts(texts: pa.Table, depth: int) -> Iterator[pa.RecordBatch]:
    """Slices of a block with so few rows that a row number fits beside a gram."""
    rows = 1 << min(63 - 8 * (depth + 1), 20)
    for batch in texts.to_batches():
        for part in slices(batch, "text", SLICE_BYTES):
            for at in range(0, part.num_rows, rows):
                yield part.slice(at, rows)


def _vocabulary(found: list[pa.Table]) -> pa.Table:
    """Distinct words and how often they were seen."""
    seen = pa.concat_tables(found)
    numbered = seen["word"].combine_chunks().dictionary_encode()
    times = np.bincount(numbered.indices.to_numpy(), seen["seen"].to_numpy(), len(numbered.dictionary))
    return pa.table({"word": numbered.dictionary, "seen": times.astype(np.int64)})


def _count_units(depth: int):
    """Distinct grams and words of a block, and how often its training texts have them."""
    def count(texts: pa.Table) -> pa.Table:
        block = texts.column("block")[0]
        grams, times, found, held, merged = [], [], [], 0, 0
        for part in _parts(texts, depth):
            # What is held follows from the distinct ones, and each is merged few times as it waits for as many others.
            if held > max(MERGE_UNITS, merged):
                gram, seen = _distinct(np.concatenate(grams), np.concatenate(times))
                grams, times, found, held = [gram], [seen], [_vocabulary(found)], 0
                merged = len(gram) + found[0].num_rows
            data, offsets = text_bytes(part.column("text"))
            coded, row_starts, begins, separators, first = _stream(data, offsets, depth)
            learned = part.column("training").to_numpy(zero_copy_only=False).astype(np.int64)
            gram, row = _grams(coded, row_starts, depth)
            keys = np.sort((gram << np.uint64(1)) | learned.astype(np.uint64)[row])
            new = np.flatnonzero(np.append(True, keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1)))
            grams.append(keys[new] >> np.uint64(1))
            times.append(np.add.reduceat((keys & np.uint64(1)).astype(np.int64), new))
            coded_words = _word_array(coded, begins, separators).dictionary_encode()
            of_word = np.repeat(learned, np.diff(first))
            found.append(pa.table({"word": coded_words.dictionary, "seen": np.bincount(
                coded_words.indices.to_numpy(), of_word, len(coded_words.dictionary)).astype(np.int64)}))
            held += len(new) + len(coded_words.dictionary)
        gram, seen = _distinct(np.concatenate(grams), np.concatenate(times))
        vocabulary = _vocabulary(found)
        del grams, times, found
        pa.default_memory_pool().release_unused()  # idle workers would keep it
        n, m = len(gram), vocabulary.num_rows
        return pa.table({
            "block": pa.array(np.full(n + m, block.as_py())),
            "gram": pa.concat_arrays([pa.array(gram.view(np.int64)), pa.nulls(m, pa.int64())]),
            "word": pa.chunked_array([pa.nulls(n, pa.string()), *vocabulary["word"].cast(pa.string()).chunks], pa.string()),
            "seen": pa.chunked_array([pa.array(seen), *vocabulary["seen"].chunks], pa.int64())})

    return count


def _code_texts(depth: int, id_type: pa.DataType):
    """Code length and word counts of a block's texts, from the values of its grams and words."""
    def code(texts: pa.Table, units: pa.Table) -> pa.Table:
        is_gram = pc.is_valid(units["gram"])
        grams = units.select(["gram", "value"]).filter(is_gram)
        order = np.argsort(grams["gram"].to_numpy())
        known, log10 = grams["gram"].to_numpy()[order].astype(np.uint64), grams["value"].to_numpy()[order].astype(np.float64)
        vocabulary = units.select(["word", "times"]).filter(pc.invert(is_gram))
        del grams, order, is_gram
        shift = np.uint64(63 - 8 * (depth + 1))
        out, found, sizes = [], [], []
        for part in _parts(texts, depth):
            data, offsets = text_bytes(part.column("text"))
            coded, row_starts, begins, separators, first = _stream(data, offsets, depth)
            gram, row = _grams(coded, row_starts, depth)
            keys = np.sort((gram << shift) | row.astype(np.uint64))
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            distinct = keys[new]
            value = log10[np.searchsorted(known, distinct >> shift)] * np.diff(np.append(new, len(keys)))
            row = (distinct & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
            out.append((part.column("id"), np.bincount(row, value, part.num_rows), np.diff(np.append(row_starts - depth, len(coded))) - depth))
            found.append(_word_array(coded, begins, separators).dictionary_encode())
            sizes.append(np.diff(first))
        encoded = pa.chunked_array(found).unify_dictionaries()
        at = pc.index_in(encoded.chunk(0).dictionary, vocabulary["word"].combine_chunks().cast(pa.large_string()))
        # Words that training lacks aren't sent.
        times = np.append(vocabulary["times"].to_numpy(), 0)[at.fill_null(vocabulary.num_rows).to_numpy()]
        is_known, log_times = times > 0, np.log10(times + 0.5)

        def totals(values: np.ndarray) -> np.ndarray:
            return np.concatenate([np.diff(np.concatenate([[0], np.cumsum(values[c.indices.to_numpy()])])[
                np.concatenate([[0], np.cumsum(n)])]) for c, n in zip(encoded.chunks, sizes)])

        pa.default_memory_pool().release_unused()
        return pa.table({
            "id": pa.chunked_array([i for i, _, _ in out]).cast(id_type), "n_words": np.concatenate(sizes).astype(np.int64),
            "n_known": totals(is_known).astype(np.int64), "log_counts": totals(log_times),
            "n_bytes": np.concatenate([n for _, _, n in out]).astype(np.int64),
            "score": np.concatenate([s for _, s, _ in out])})

    return code


def _log_gamma_half(n: Column) -> Column:
    """ln Gamma(n + 1/2) for whole n from 0."""
    x = n + F.lit(0.5)
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
              + 1 / (1260 * x ** 5))
    table = F.array(*(F.lit(math.lgamma(k + 0.5)) for k in range(16)))
    return F.when(n < 16, F.get(table, F.least(n, F.lit(15)).cast("int"))).otherwise(series)


def _log_gamma(n: Column) -> Column:
    """ln Gamma(n) for whole n from 1."""
    series = (n - 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi) + 1 / (12 * n) - 1 / (360 * n ** 3) + 1 / (1260 * n ** 5)
    table = F.array(*(F.lit(math.lgamma(max(k, 1))) for k in range(17)))
    return F.when(n <= 16, F.get(table, F.least(n, F.lit(16)).cast("int"))).otherwise(series)


def _log_block_probability(ones: Column, total: Column) -> Column:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (_log_gamma_half(ones) + _log_gamma_half(total - ones) - _log_gamma((total + 1).cast("double"))
            - math.log(math.pi))


def _byte_values(grams: DataFrame, depth: int) -> DataFrame:
    """(gram, value): log10 probability of every gram's last byte after the others.

    ``grams`` has the training count of each as ``seen``.  A context that training never had leaves the
    decision to the longest one that it had.
    """
    node = ["context", "node"]
    prefix = lambda i: f"cast((1 << {i}) | (byte >> (8 - {i})) as int)"  # the bits before bit i, behind a 1
    bit = lambda i: f"((byte >> (7 - {i})) & 1)"
    grams = grams.select("gram", "seen", F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(255).alias("byte"))
    # Dealt by context, so that the eight decisions of each gram needn't be.
    level = grams.repartition("context").select(
        "context", "byte", "seen", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).groupBy(
        "context", F.expr(prefix("i")).alias("node")).agg(
        F.sum(F.col("seen") * F.expr(bit("i"))).alias("ones"), F.sum("seen").alias("total"),
        F.lit(None).cast("double").alias("below"))
    levels = []
    for d in range(depth, -1, -1):
        if d < depth:
            level = levels[-1].groupBy((F.col("context").bitwiseAND((1 << (8 * d)) - 1)).alias("context"), "node").agg(
                F.sum("ones").alias("ones"), F.sum("total").alias("total"), F.sum("log_mixed").alias("below"))
        own = _log_block_probability(F.col("ones"), F.col("total"))
        high, low = F.greatest("own", "below"), F.least("own", "below")
        mixed = F.when(F.col("below").isNull(), F.col("own")).otherwise(
            high + F.log1p(F.exp(low - high)) - math.log(2))
        levels.append(saved(level.withColumn("own", own).withColumn("log_mixed", mixed).select(
            *node, "ones", "total", "log_mixed",
            F.when(F.col("below").isNull(), 1.0).otherwise(F.exp(F.col("own") - math.log(2) - F.col("log_mixed"))).alias("stop")),
            "context_tree_level"))
    estimate = (F.col("ones") + 0.5) / (F.col("total") + 1)
    # ``one``: probability of a 1 if this is the longest context; ``fixed``: the part that shorter ones settled.
    above = levels.pop().select(*node, estimate.alias("one"), (F.col("stop") * estimate).alias("fixed"),
                                (1 - F.col("stop")).alias("open"))
    for d in range(1, depth + 1):
        parent = above.select(F.col("context").alias("shorter"), "node", F.col("one").alias("above"), "fixed", "open")
        shorter = F.col("context").bitwiseAND((1 << (8 * (d - 1))) - 1)
        seen = F.col("total") > 0
        above = levels.pop().withColumn("shorter", shorter).join(parent, ["shorter", "node"]).select(
            *node, F.when(seen, F.col("fixed") + F.col("open") * estimate).otherwise(F.col("above")).alias("one"),
            (F.col("fixed") + F.col("open") * F.col("stop") * estimate).alias("fixed"),
            (F.col("open") * (1 - F.col("stop"))).alias("open"))
    # At most 255 decisions follow a context.
    chances = above.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("node", "one"))).alias("ones"))
    steps = (F.expr(f"log10(if({bit(i)} = 1, ones[{prefix(i)}], 1 - ones[{prefix(i)}]))") for i in range(8))
    return grams.join(chances, "context").select("gram", sum(steps, F.lit(0.0)).alias("value"))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = DEPTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: how well its text is foretold by the rows for which ``training`` holds.

    ``n_tokens`` words and one end sign, of which training has ``n_known``; ``train_tokens``: how many it has
    in all; ``base_score``: log10 probability with each word on its own, by its smoothed frequency; ``score``:
    log10 probability under the mixture of contexts of up to ``depth`` bytes (1 to 5); ``bits_per_byte``: the
    same as a code length.  Upper-case A-Z count as lower-case, and white space only parts words.  A null or
    empty text is the end sign alone; a null ``training`` counts as false.  Repeated rows count each, and
    other columns are ignored.  Without any training text every byte has the same probability.
    """
    text = text_or_empty(text_col)
    size = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    blocks = max(size // block_bytes, min(cores, size // LEAST_BLOCK_BYTES)) + 1
    texts = docs.select(F.pmod(F.xxhash64(F.col(id_col), text), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"),
                        F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))
    units = saved(texts.select("block", "training", "text").groupBy("block").applyInArrow(_count_units(depth), _UNITS),
                  "text_units")
    in_word = F.col("word").isNotNull()
    everywhere = Window.partitionBy("word")
    vocabulary = saved(units.filter(in_word).select("block", "word", "seen", F.sum("seen").over(everywhere).alias("times"), (
        F.col("block") == F.min("block").over(everywhere)).alias("first")).filter("times > 0"), "vocabulary")
    ends = docs.filter(F.coalesce(training, F.lit(False))).count()
    seen, distinct = vocabulary.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if("first")).first()
    tokens, types = seen + ends, distinct + (ends > 0)

    grams = saved(units.filter(~in_word).groupBy("gram").agg(F.sum("seen").alias("seen")), "grams")
    values = saved(_byte_values(grams, depth), "gram_values")
    needed = units.filter(~in_word).select("block", "gram").join(values, "gram").select(
        "block", "gram", F.lit(None).cast("string").alias("word"), F.col("value").cast("float").alias("value"),
        F.lit(None).cast("long").alias("times")).unionByName(vocabulary.select("block", "word", "times"), allowMissingColumns=True)
    kind = docs.schema[id_col].dataType
    coded = texts.select("block", "id", "text").groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        _code_texts(depth, to_arrow_type(kind)),
        f"id {kind.simpleString()}, n_words long, n_known long, log_counts double, n_bytes long, score double")
    scale = math.log10(tokens + 0.5 * (types + 1))
    n_tokens = F.col("n_words") + 1
    return coded.select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + math.log10(ends + 0.5) - n_tokens * scale).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
