"""The manifest against trees built in Python, on rows made up for the test."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from haltline.llm import merkle

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, digest string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(leaves):
    """Root of the leaves, and the siblings of each on its way up, from left to right."""
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    siblings = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(digest(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], siblings


def expected(rows):
    first = lambda v: (v is not None, v)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), first(r[0]) if r[0] is not None else (False, 0), leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    subtrees = {g: tree(leaves) for g, leaves in groups.items()}
    root, upper = tree([s for s, _ in subtrees.values()])
    return root, {(d, "".join(own + upper[k])): subroot
                  for k, (g, (subroot, siblings)) in enumerate(subtrees.items()) for d, own in zip(groups[g], siblings)}


def made_up(rng):
    rows = [(i, f"s{i % 40}", f"text {i}", None, 1) for i in range(0, 60)]
    rows += [(i, "large", f"Text {i}" if i % 3 else None, None, 1) for i in range(100, 400)]
    rows += [(1000, "lone", "", "x", 2), (1001, None, "é", "x", 2), (1002, None, None, "x", 2), (1003, "É", "é", "x", 2)]
    rows += [(1004, "copies", "one", "x", 2)] * 3 + [(1004, "copies", "two", "x", 2), (None, "copies", "three", "x", 2)]
    rng.shuffle(rows)
    return rows


def test_manifest(spark):
    rows = made_up(random.Random(1))
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(docs, FIELDS)
    root, proofs = expected(rows)
    assert manifest.root == root
    got = merkle.verify(docs, manifest).collect()
    assert len(got) == len(rows) and {(r.leaf, r.siblings): r.subroot for r in got} == proofs
    assert all(r.verified and r.root == r.folded_root == root for r in got)


def test_changed_rows(spark):
    rows = [(i, f"s{i % 3}", f"text {i}", None, 1) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(docs, FIELDS)
    now = docs.filter("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 9, "other").otherwise(F.col("text")))
    now = now.unionByName(spark.createDataFrame([(99, "s1", "new", None, 1)], SCHEMA))
    got = {r.doc_id: r for r in merkle.verify(now, manifest).collect()}
    assert {i for i, r in got.items() if not r.verified} == {7, 9, 99} and len(got) == 51
    assert got[7].folded_root is None and got[99].folded_root is None and got[99].leaf is None
    assert got[9].folded_root not in (None, manifest.root)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "b", None, 1)], SCHEMA)
    manifest = merkle.build_manifest(docs, FIELDS)
    (row,) = merkle.verify(docs, manifest).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "a", "b")) and row.siblings == "" and row.verified
    empty = merkle.build_manifest(docs.limit(0), FIELDS)
    assert empty.root is None and merkle.verify(docs.limit(0), empty).isEmpty()
    (row,) = merkle.verify(docs, empty).collect()
    assert not row.verified and row.root is None
