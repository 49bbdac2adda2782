"""Language identification by words first and character n-grams for the rest.

A word seen in training counts with its log frequency in each language.  For
any other word the longest character n-grams known from training decide; only
where none is known do shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haltline.llm.tables import sample_by, text_or_empty
from haltline.llm.words import hash_spans, mix, slices, text_bytes, words

UNKNOWN = "und"
LONGEST_GRAM = 5
# Documents of each language that a model is learned from.
TRAINING_DOCUMENTS = 600


@dataclass
class LanguageModel:
    languages: list[str]
    words: tuple[np.ndarray, np.ndarray]  # sorted hashes; log frequency by language
    grams: list[tuple[np.ndarray, np.ndarray]]  # the same for n-grams, longest first


def letters_only(text_col: str) -> Column:
    """Lower-case words of letters with one space between them; empty if null or if there are only marks."""
    text = text_or_empty(text_col)
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def _grams(found: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the given words, word ends included, and the word each is from."""
    points = np.frombuffer((" " + " ".join(found) + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 2
    counts = np.maximum(sizes - n + 1, 0)
    word = np.repeat(np.arange(len(found)), counts)
    begin = np.cumsum(sizes - 1) - (sizes - 1)
    at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts - begin, counts)
    value = np.full(len(word), n, dtype=np.uint64)
    for k in range(n):
        value = mix(value * np.uint64(31) + points[at + k])
    return value, word


def _log_frequencies(keys: np.ndarray, language: np.ndarray, counts: np.ndarray, n_languages: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    table = np.zeros((len(distinct), n_languages))
    np.add.at(table, (at, language), counts)
    total = table.sum(axis=0)
    return distinct, np.log((table + 0.1) / (total + 0.1 * max(1, len(distinct)))).astype(np.float32)


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table for the keys, and which keys it has."""
    at = np.minimum(np.searchsorted(table[0], keys), max(len(table[0]) - 1, 0))
    return at, (table[0][at] == keys if len(table[0]) else np.zeros(len(keys), dtype=bool))


def learn_languages(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model from about ``documents`` whole texts of each non-null language."""
    sample = sample_by(examples.filter(F.col(lang_col).isNotNull()), lang_col, id_col, documents)
    counted = (sample.select(F.col(lang_col).alias("lang"), F.explode(F.split(letters_only(text_col), " ")).alias("word"))
               .filter(F.col("word") != "").groupBy("lang", "word").count().toPandas())
    languages = sorted(counted["lang"].unique())
    language = np.searchsorted(languages, counted["lang"].to_numpy()) if languages else np.zeros(0, dtype=int)
    counts, found = counted["count"].to_numpy(), counted["word"].tolist()
    data, offsets = text_bytes(pa.array(found, pa.string()))
    repeated = counts > 1  # a word met once says less than its n-grams
    keys = hash_spans(data, offsets[:-1], offsets[1:])
    grams = []
    for n in range(LONGEST_GRAM, 0, -1):
        value, word = _grams(found, n) if found else (keys, language)
        grams.append(_log_frequencies(value, language[word], counts[word], len(languages)))
    return LanguageModel(languages, _log_frequencies(
        keys[repeated], language[repeated], counts[repeated], len(languages)), grams)


def _score_words(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log score of each given word in every language."""
    at, known = _lookup(model.words, hash_spans(data, starts, ends))
    scores = np.zeros((len(starts), len(model.languages)))
    scores[known] = model.words[1][at[known]]
    open_ = np.flatnonzero(~known)
    raw = data.tobytes() if len(open_) else b""
    for n, table in zip(range(LONGEST_GRAM, 0, -1), model.grams):
        if not len(open_):
            break
        value, word = _grams([raw[s:e].decode() for s, e in zip(starts[open_].tolist(), ends[open_].tolist())], n)
        at, known = _lookup(table, value)
        word, hits = word[known], np.bincount(word[known], minlength=len(open_))
        done = hits > 0
        for k in range(len(model.languages)):
            total = np.bincount(word, weights=table[1][at[known], k], minlength=len(open_))
            scores[open_[done], k] = total[done] / hits[done]
        open_ = open_[~done]
    return scores


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, lang_pred and score (0 to 1), from the whole text alone.

    ``und`` with score 0 stands for a text that is null or has no letter, and for
    all texts if the model knows no language.  Ties go to the first language by name.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = words(data, offsets)
                _, one, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
                one_of = np.sort(one)
                scores = _score_words(model, data, starts[one_of], ends[one_of])
                rank = np.searchsorted(one_of, one)[back]
                total = np.zeros((part.num_rows, len(model.languages)))
                for k in range(len(model.languages)):
                    upto = np.concatenate([[0.0], np.cumsum(scores[rank, k])])
                    total[:, k] = np.diff(upto[first])
                some = (np.diff(first) > 0) & bool(model.languages)
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                if model.languages:
                    best = np.where(some, total.argmax(axis=1), best)
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    score = np.where(some, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                    ["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), letters_only(text_col).alias("text")).mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
