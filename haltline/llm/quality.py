"""Document quality: a text classifier's evidence weighed with what its site is like.

The classifier gives each text log odds of being acceptable.  The share of
acceptable texts of a host, and of each path of it, says how good the site is.  Sites with few
documents say little, so a path's rate is shrunk toward its host's and a
host's toward that of all documents, each by a weight estimated from how much
the rates differ (empirical Bayes).  The shrunken rate is the document's prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haltline.llm.tables import KEY, document_key, drop_documents, sample_by, saved, small, text_or_empty
from haltline.llm.words import BYTE_VALUES, hash_spans, mix, slices, text_bytes, words

# Labelled documents of each class that the classifier is fitted on, and features it may use.
TRAINING_DOCUMENTS = 3000
FEATURES = 1500


@dataclass
class TextClassifier:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float  # with it, the log odds if both classes were as frequent
    good_share: float  # of all labelled documents


def _features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of each row's text with repeats: lower-case words, signs at words, capitals, words said thrice."""
    data, offsets = text_bytes(part.column("text"))
    upper = (data >= 65) & (data <= 90)
    letter = upper | (data >= 97) & (data <= 122) | (data >= 0x80) | (data >= 48) & (data <= 57)
    lower = np.where(upper, data + 32, data).astype(np.uint8)
    starts, ends, first = words(data, offsets)
    rows = np.repeat(np.arange(part.num_rows), np.diff(first))
    values = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(letter, 0, BYTE_VALUES[data]), dtype=np.uint64)])
    signs = mix(values[ends] - values[starts])
    capitals = np.concatenate([[0], np.cumsum(upper)])
    shouted = (capitals[ends] - capitals[starts] > 1).astype(np.uint64)
    plain = np.where(letter, lower, 32).astype(np.uint8)
    s, e, f = words(plain, offsets)
    word_rows = np.repeat(np.arange(part.num_rows), np.diff(f))
    word = hash_spans(plain, s, e)
    same = (word[1:] == word[:-1]) & (word_rows[1:] == word_rows[:-1])
    thrice = np.flatnonzero(same[1:] & same[:-1])
    return (np.concatenate([rows, rows, word_rows, word_rows[thrice]]),
            np.concatenate([signs, mix(shouted + np.uint64(7)), word, np.full(len(thrice), 11, np.uint64)]))


def _distinct(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows * width + columns)
    return both // width, both % width


def fit_classifier(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text",
                   documents: int = TRAINING_DOCUMENTS, features: int = FEATURES) -> TextClassifier:
    """Logistic regression on the presence of the features that tell good from bad documents best.

    ``good`` is a condition on ``labels``, which has ids of documents; a row where it is null isn't used.
    The classifier is fitted on the whole texts of about ``documents`` good and as many other labelled
    ones.  With fewer than two classes it holds all texts to be equal.
    """
    labels = labels.select(F.col(id_col).alias("id"), good.alias("good")).filter(F.col("good").isNotNull())
    share = min(max(labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.5, 0.001), 0.999)
    # The labels are sampled, and not the labelled texts, so that no text is shuffled.
    examples = F.broadcast(saved(sample_by(labels, "good", "id", documents), "training_labels"))
    sample = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(examples, "id").select("text", "good")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, keys = _features(part)
                names, at = np.unique(keys, return_inverse=True)
                rows, at = _distinct(rows, at, max(1, len(names)))
                upto = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.ListArray.from_arrays(
                    pa.array(upto), pa.array(names[at].view(np.int64)))], ["good", "features"])

    found = saved(sample.mapInArrow(read, "good boolean, features array<long>"), "training_features")
    n, n_good = found.agg(F.count("*"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0))).first()
    if not 0 < n_good < n:
        return TextClassifier(np.zeros(0, np.uint64), np.zeros(0), 0.0, share)
    expected = F.count("*") * (n_good / n)
    strength = (F.sum(F.col("good").cast("long")) - expected) ** 2 / (expected * (1 - n_good / n) + 1)
    best = (found.select("good", F.explode("features").alias("feature")).groupBy("feature").agg(strength.alias("strength"))
            .orderBy(F.desc("strength"), "feature").limit(features).select("feature").toPandas())
    if best.empty:
        return TextClassifier(np.zeros(0, np.uint64), np.zeros(0), 0.0, share)
    chosen = np.sort(best["feature"].to_numpy().view(np.uint64))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)
            known = chosen[at] == values
            row = np.repeat(np.arange(batch.num_rows), batch.column("features").value_lengths().to_numpy())[known]
            upto = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.ListArray.from_arrays(
                pa.array(upto), pa.array(at[known].astype(np.int32)))], ["good", "columns"])

    rows = found.mapInArrow(columns, "good boolean, columns array<int>").toArrow().combine_chunks()
    y = rows["good"].to_numpy().astype(float)
    x = np.zeros((n, len(chosen) + 1), dtype=np.float32)
    x[:, -1] = 1
    held = rows["columns"].combine_chunks()
    x[np.repeat(np.arange(n), held.value_lengths().to_numpy()), held.flatten().to_numpy()] = 1
    return TextClassifier(chosen, *_logistic(x, y), share)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias (the last column) by accelerated gradient steps, both classes weighing the same."""
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32) / len(y)
    v = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):  # the largest eigenvalue gives the step size
        v = x.T @ (balance * (x @ v))
        size = np.linalg.norm(v)
        v /= size
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        new = ahead - (x.T @ (balance * (p - y)).astype(np.float32) + penalty * ahead) / (size / 4 + penalty)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1].astype(float), float(w[-1])


def evidence(docs: DataFrame, classifier: TextClassifier, columns: list[str], text_col: str) -> DataFrame:
    """``columns`` of every row of ``docs`` and its ``log_odds`` of being good, from the whole text."""
    features, weights, bias = classifier.features, classifier.weights, classifier.bias
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[features & np.uint64(0xFFFF)] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                total = np.full(part.num_rows, bias)
                if len(features):
                    rows, keys = _features(part.rename_columns([*part.schema.names[:-1], "text"]))
                    hit = maybe[keys & np.uint64(0xFFFF)]
                    rows, keys = rows[hit], keys[hit]
                    at = np.minimum(np.searchsorted(features, keys), len(features) - 1)
                    known = features[at] == keys
                    rows, at = _distinct(rows[known], at[known], len(features))
                    total += np.bincount(rows, weights=weights[at], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(total)], [*columns, "log_odds"])

    rows = docs.select(*columns, text_or_empty(text_col).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(score, f"{fields}, log_odds double")


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _pooled(table: DataFrame, toward: Column) -> float:
    """How many documents the rate ``toward`` counts as: the fewer, the more the groups' rates differ."""
    rate, n = F.col("good") / F.col("n"), F.col("n")
    got = table.agg(F.sum(n * (rate - toward) ** 2).alias("spread"), F.count("*").alias("groups"),
                    F.sum(toward * (1 - toward)).alias("chance"), F.sum(n * toward * (1 - toward)).alias("all")).first()
    between = max((got["spread"] or 0.0) - (got["chance"] or 0.0), 0.0)  # beyond what chance gives
    return min(1e6, max(1.0, (got["all"] or 0.0) / between)) if between else 1e6


def score_quality(docs: DataFrame, classifier: TextClassifier, host: Column, path: Column,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, host, path, log_odds, host_rate, path_rate, quality and keep.

    ``quality`` (0 to 1) is the probability of being acceptable; from 0.5 on a document is kept.
    The rates that a text is weighed with come from the other texts of its host and path, as its own evidence counts
    already.  A null host or path is a site of its own.  Repeated rows count and are judged each.
    """
    site = ["host", "path"]
    keyed = docs.select(*document_key(id_col, text_col), F.col(id_col).alias("id"),
                        *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(site, (host, path))),
                        F.col(text_col).alias("text"))
    rows = saved(evidence(keyed, classifier, [*KEY, "id", *site], "text"), "quality_evidence")
    own = _probability(F.col("log_odds") + _log_odds(F.lit(classifier.good_share)))
    paths = saved(rows.groupBy(*site).agg(F.count("*").alias("n"), F.sum(own).alias("good")), "site_rates")
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = min(max((total["good"] or 0.0) / (total["n"] or 1), 1e-6), 1 - 1e-6)

    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_weight = _pooled(hosts, F.lit(overall))
    host_rate = (F.col("good") + host_weight * overall) / (F.col("n") + host_weight)
    rates = saved(paths.join(hosts.select("host", host_rate.alias("host_rate"), F.col("n").alias("host_n"),
                                          F.col("good").alias("host_good")), "host"), "site_rates")
    path_weight = _pooled(rates, F.col("host_rate"))

    def without_own(good: str, n: str, weight: float, toward: Column) -> Column:
        return (F.greatest(F.col(good) - own, F.lit(0.0)) + weight * toward) / (F.col(n) - 1 + weight)

    quality = _probability(F.col("log_odds") + _log_odds(F.col("path_rate")))
    return rows.join(small(rates.drop("host_rate")), site).withColumn(
        "host_rate", without_own("host_good", "host_n", host_weight, F.lit(overall))).withColumn(
        "path_rate", without_own("good", "n", path_weight, F.col("host_rate"))).withColumn("quality", quality).select(
        F.col("id").alias(id_col), *site, "log_odds", "host_rate", "path_rate", "quality",
        (F.col("quality") >= 0.5).alias("keep"), *KEY)


def acceptable_documents(docs: DataFrame, classifier: TextClassifier, host: Column, path: Column,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, all columns unchanged."""
    scored = score_quality(docs, classifier, host, path, id_col, text_col)
    rejected = scored.groupBy(*KEY).agg(F.max("keep").alias("kept")).filter(~F.col("kept"))
    return drop_documents(docs, rejected, id_col, text_col)
