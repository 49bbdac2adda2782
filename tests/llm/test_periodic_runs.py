"""Runs against a scan of every period, on word sequences made up for the test."""

import random
import re

import numpy as np

from haltline.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.choice([0, 1, 5, 6, 7, 40, 200]))]
    if len(words) > 20 and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange((len(words) - start) // 3 + 1)
        words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
    return words


def test_find_runs():
    rng = random.Random(2)
    for _ in range(500):
        rows = [made_up(rng) for _ in range(rng.randrange(1, 6))]
        names = {w: i for i, w in enumerate(sorted({w for r in rows for w in r}))}
        tokens = np.array([names[w] for r in rows for w in r], dtype=np.int64)
        row, start, length, period = periodic_runs.find_runs(tokens, np.cumsum([0, *map(len, rows)]))
        for i, words in enumerate(rows):
            assert list(zip(start[row == i], period[row == i], length[row == i])) == runs_of(words)


def test_periodic_runs(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "a " * 6, "\ta\na  a\ra a a\n", "é b " * 4 + "é", "x" * 5000, "a " * 50_000, "A a " * 3]
    texts += [" ".join(made_up(rng)) for _ in range(60)]
    rows = [(i, t, "a", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:] + [(None, "b b b b b b", "a", None)], "doc_id long, text string, id string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = WORD.findall(texts[r.doc_id] or "") if r.doc_id is not None else ["b"] * 6
        runs = runs_of(words) if len(words) < 1000 else [(0, 1, len(words))]
        assert [(x.start, x.period, x.length) for x in r.runs] == runs and r.n_words == len(words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.limit(0)).isEmpty()
