"""Code lengths against context-tree weighting written out node by node, on texts made up for the test."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from haltline.llm import context_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DEPTH = 2


def coded(text):
    return " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")).encode() + b"\n"


def steps(text):
    """Context (newest byte first), bits so far and next bit of every decision."""
    data = b"\n" * DEPTH + coded(text)
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for i in range(8):
            yield data[at - DEPTH:at][::-1], bits[:i], int(bits[i])


def log_kt(zeros, ones):
    return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class Trees:
    def __init__(self, texts):
        self.counts = {}
        for text in texts:
            for context, node, bit in steps(text):
                for d in range(DEPTH + 1):
                    self.counts.setdefault((context[:d], node), [0, 0])[bit] += 1
        self.mixed_of = {}

    def mixed(self, context, node):
        """Logarithm of a node's weighted probability of all that training had after its context."""
        key = context, node
        if key not in self.counts:
            return 0.0
        if key not in self.mixed_of:
            own = log_kt(*self.counts[key])
            if len(context) < DEPTH:
                below = sum(self.mixed(context + bytes([b]), node) for b in range(256))
                own = math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))
            self.mixed_of[key] = own
        return self.mixed_of[key]

    def chance_of_one(self, context, node, d=0):
        key = context[:d], node
        if key not in self.counts:
            return 0.5
        zeros, ones = self.counts[key]
        own = (ones + .5) / (zeros + ones + 1)
        if d == DEPTH or (context[:d + 1], node) not in self.counts:
            return own
        stop = 0.5 * math.exp(log_kt(zeros, ones) - self.mixed(*key))
        return stop * own + (1 - stop) * self.chance_of_one(context, node, d + 1)

    def score(self, text):
        total = 0.0
        for context, node, bit in steps(text):
            one = self.chance_of_one(context, node)
            total += math.log10(one if bit else 1 - one)
        return total


def base_score(text, training):
    tokens = [t for x in training for t in [*WORD.findall(coded(x).decode()), None]]
    size = math.log10(len(tokens) + 0.5 * (len(set(tokens)) + 1))
    own = [*WORD.findall(coded(text).decode()), None]
    return len(own), sum(t in tokens for t in own), len(tokens), sum(math.log10(tokens.count(t) + .5) - size for t in own)


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_scores(spark, block_bytes):
    rng = random.Random(5)
    texts = [None, "", " \t", "One two ONE", "Ünï two", "x" * 40, "two  one\n"]
    texts += [" ".join(rng.choice(["ab", "abc", "ba", "c"]) for _ in range(6)) for _ in range(6)]
    training = [i % 3 != 0 for i in range(len(texts))]
    rows = [(i, t, k, "a", None, 1) for i, (t, k) in enumerate(zip(texts, training))]
    rows += [rows[-2], (None, "two one", None, "a", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, gram string, word string, block int")
    learned = [r[1] for r in rows if r[2]]
    trees = Trees(learned)
    got = context_trees.score_texts(docs, docs["learn"], depth=DEPTH, block_bytes=block_bytes).collect()
    assert sorted(r.doc_id or -1 for r in got) == sorted(r[0] or -1 for r in rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in got:
        text = text_of[r.doc_id]
        n, known, size, base = base_score(text, learned)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, size)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(trees.score(text), rel=1e-6)
        assert r.bits_per_byte == pytest.approx(-trees.score(text) / math.log10(2) / len(coded(text)), rel=1e-6)


def test_without_rows_or_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = context_trees.score_texts(docs, docs["doc_id"] > 5).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert context_trees.score_texts(docs.limit(0), docs["doc_id"] > 5).isEmpty()


def test_counting_merges_each_unit_few_times(monkeypatch):
    rng = np.random.default_rng(8)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, 7))) for _ in range(8)) for _ in range(400)]
    block = pa.table({"block": [3] * 400, "training": [i % 4 > 0 for i in range(400)], "text": texts})
    at_once = context_trees._count_units(5)(block)
    merged, distinct = [], context_trees._distinct

    def counted(keys, weights):
        merged.append(len(keys))
        return distinct(keys, weights)

    monkeypatch.setattr(context_trees, "MERGE_UNITS", 50)
    monkeypatch.setattr(context_trees, "SLICE_BYTES", 200)
    monkeypatch.setattr(context_trees, "_distinct", counted)
    in_parts = context_trees._count_units(5)(block)
    keys = [("gram", "ascending"), ("word", "ascending")]
    assert in_parts.sort_by(keys).equals(at_once.sort_by(keys))
    assert len(merged) > 2 and sum(merged) < 6 * in_parts.num_rows
