"""Approximate nearest neighbours by cosine over a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is put into one of
its leaves.  A query walks the tree best bin first: a priority queue holds the
branches met so far, and the one with the nearest centre is opened next.  How
many leaves it visits is calibrated: for some queries the true neighbours are
found by comparing them with every vector, and visits widen until the wanted
share of those neighbours lies in a visited leaf.  A query whose leaves hold too
few vectors by then goes on until they hold enough.

Equal vectors are searched once and share their result, so a vector that a
large part of the rows has costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haltline.llm.tables import saved, small

# Vectors that the tree is fitted on, the fewest of them that a node is split for, and children of a node.
# Leaves get about as many vectors as there are leaves, which balances the walk and the search.
FIT_VECTORS = 50_000
LEAST_SPLIT = 16
BRANCHES = 8
# Queries with known neighbours that the number of visits is calibrated on, and the recall wanted for them.
CALIBRATION_QUERIES = 300
RECALL = 0.97
# Queries that one task compares with a leaf at once, about; a leaf that more of them visit is searched in blocks.
BLOCK_QUERIES = 10_000
# Vectors of a leaf that one task holds at once, about; a leaf where more lie close together is searched in parts.
BLOCK_VECTORS = 50_000


@dataclass
class Tree:
    """Node 0 is the root; a leaf has no children, and at most ``leaf_vectors`` of the vectors fitted on."""

    leaf_vectors: int = LEAST_SPLIT
    centres: list[np.ndarray] = field(default_factory=list)  # of each node's children, one a row
    children: list[np.ndarray] = field(default_factory=list)

    def grow(self, unit: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(np.zeros((0, unit.shape[1])))
        self.children.append(np.zeros(0, dtype=np.int64))
        if len(unit) > self.leaf_vectors:
            centres, nearest = _k_means(unit, BRANCHES, rng)
            if len(centres) > 1:
                self.centres[node] = centres
                self.children[node] = np.array([self.grow(unit[nearest == k], rng) for k in range(len(centres))])
        return node

    def leaves_of(self, unit: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: always the nearest child."""
        leaf = np.zeros(len(unit), dtype=np.int64)
        waiting = [(0, np.arange(len(unit)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(self.children[node]):
                leaf[rows] = node
                continue
            nearest = _distances(unit[rows], self.centres[node]).argmin(axis=1)
            waiting += [(int(child), rows[nearest == k]) for k, child in enumerate(self.children[node])
                        if (nearest == k).any()]
        return leaf

    def visit(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                yield node
                continue
            for distance, child in zip(_distances(unit[None], self.centres[node])[0].tolist(),
                                       self.children[node].tolist()):
                heapq.heappush(queue, (distance, child))

    def leaves_to_search(self, unit: np.ndarray, visits: int, sizes: dict[int, int], least: int) -> list[int]:
        """The first ``visits`` leaves, and further ones until all hold ``least`` vectors or none is left."""
        leaves, held = [], 0
        for leaf in self.visit(unit):
            leaves.append(leaf)
            held += sizes.get(leaf, 0)
            if len(leaves) >= visits and held >= least:
                break
        return leaves


def _distances(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each vector's own length, which is the same for all centres."""
    return (centres ** 2).sum(axis=1) - 2 * unit @ centres.T


def _k_means(unit: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = unit[rng.choice(len(unit), k, replace=False)]
    for _ in range(steps):
        nearest = _distances(unit, centres).argmin(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        centres = np.stack([unit[nearest == j].mean(axis=0) for j in range(len(used))])
    return centres, nearest


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, ids: int) -> DataFrame:
    """Every different vector with its smallest ids, and whether a query has it."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(_usable(F.col("vector")))
    # Vectors of another length than most have no angle to the others.
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.filter(F.size("vector") == (lengths["n"] if lengths else 0))
    asked = rows.groupBy("vector").agg(F.max("is_query").alias("is_query"))
    first = (rows.select("vector", "id").distinct()
             .withColumn("_nth", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
             .filter(F.col("_nth") <= ids).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    return saved(first.join(asked, "vector").withColumn("node", F.col("ids")[0]), "vectors")


def _best(batches: Iterator[pa.RecordBatch], nodes: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest vectors of some batches for every query: query, node, leaf and score."""
    held = []
    for batch in batches:
        score = queries @ _unit(_matrix(batch.column("vector"))).T
        score[nodes[:, None] == batch.column("node").to_numpy()[None]] = -np.inf
        top = np.argpartition(-score, min(k, score.shape[1] - 1), axis=1)[:, :k]
        at = np.arange(len(nodes))[:, None]
        held.append(pd.DataFrame({
            "query": np.repeat(nodes, top.shape[1]), "node": batch.column("node").to_numpy()[top].ravel(),
            "leaf": batch.column("leaf").to_numpy()[top].ravel(), "score": score[at, top].ravel()}))
        held = [pd.concat(held).sort_values("score", ascending=False).groupby("query").head(k)]
    return held[0] if held else pd.DataFrame({"query": [], "node": [], "leaf": [], "score": []})


def _visits(indexed: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The fewest leaf visits that reach the recall for a sample of the queries."""
    asked = indexed.filter("is_query").orderBy(F.xxhash64("node"), "node").limit(CALIBRATION_QUERIES)
    asked = asked.select("node", "vector").toArrow().combine_chunks()
    if not asked.num_rows:
        return 1
    nodes, queries = asked["node"].to_numpy(), _unit(_matrix(asked["vector"].combine_chunks()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _best((b for b in batches if b.num_rows), nodes, queries, k)
        yield pa.RecordBatch.from_pandas(found.astype(
            {"query": "int64", "node": "int64", "leaf": "int64", "score": "float64"}), preserve_index=False)

    near = indexed.select("node", "leaf", "vector").mapInArrow(compare, "query long, node long, leaf long, score double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    true = near.filter(F.col("score") >= -2).withColumn("nth", nth).filter(F.col("nth") <= k).toPandas()
    order = {n: {leaf: i for i, leaf in enumerate(tree.visit(q), 1)} for n, q in zip(nodes.tolist(), queries)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def _with_leaf(vectors: DataFrame, tree: Tree) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaves_of(_unit(_matrix(batch.column("vector"))))))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(assign, f"{fields}, leaf long")


def _in_blocks(walks: DataFrame, indexed: DataFrame, block_queries: int,
               block_vectors: int = BLOCK_VECTORS) -> tuple[DataFrame, DataFrame]:
    """The queries and the vectors of every leaf, both dealt into blocks, so that each meets each block of the others once.

    ``walks`` has a query's ``leaves``.  Both results have the columns leaf, block (of queries) and part (of vectors).
    """
    steps = walks.select("query", "vector", F.explode("leaves").alias("leaf"))
    counts = steps.groupBy("leaf").agg(F.ceil(F.count("*") / block_queries).alias("blocks")).join(
        indexed.groupBy("leaf").agg(F.ceil(F.count("*") / block_vectors).alias("parts")), "leaf")
    counts = small(saved(counts, "leaf_blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = steps.join(counts, "leaf").withColumn("block", F.pmod(F.xxhash64("query"), "blocks")).withColumn("part", every("parts"))
    held = indexed.join(counts, "leaf").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("block", every("blocks"))
    return dealt.drop("blocks", "parts"), held.drop("blocks", "parts")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL,
                       block_queries: int = BLOCK_QUERIES, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and score of the ``k`` nearest vectors found for every query.

    ``is_query`` marks the rows to search for; the others of all rows are their candidates.  The score
    is the cosine in double precision, and ties go to the smaller id.  Ids are whole numbers and not null.
    Vectors that are null, zero, of another length than most, or that hold a null or
    non-finite component take no part.  Rows repeated with the same id and vector count once.
    """
    spark = vectors.sparkSession
    distinct = _distinct_vectors(vectors, id_col, vector_col, is_query, k + 1)
    n = distinct.count()
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < min(1.0, FIT_VECTORS / max(n, 1)) * (1 << 30)
    sample = distinct.filter(share).select("node", "vector").toArrow().sort_by("node").combine_chunks()
    tree = Tree(max(LEAST_SPLIT, round(sample.num_rows / max(n, 1) ** 0.5)))
    tree.grow(_unit(_matrix(sample["vector"].combine_chunks())) if sample.num_rows else np.zeros((0, 1)),
              np.random.default_rng(0))
    indexed = saved(_with_leaf(distinct, tree), "indexed_vectors")
    visits = _visits(indexed, tree, k, recall)
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # as a query can have many leaves
                part = batch.slice(start, 256)
                leaves = [tree.leaves_to_search(unit, visits, sizes, k + 1)  # one may be the query's own vector
                          for unit in _unit(_matrix(part.column("vector")))]
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("vector"), pa.array(leaves, pa.list_(pa.int64()))],
                                                 ["query", "vector", "leaves"])

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query": [], "ids": [], "score": []}
        if queries.num_rows and held.num_rows:
            units = _unit(_matrix(held["vector"].combine_chunks()))
            nodes = held["node"].to_numpy()
            ids = held["ids"].combine_chunks()
            for part in queries.to_batches(max_chunksize=512):
                score = _unit(_matrix(part.column("vector"))) @ units.T
                order = np.lexsort((np.broadcast_to(nodes, score.shape), -score), axis=1)[:, :k + 1]
                out["query"].append(np.repeat(part.column("query").to_numpy(), order.shape[1]))
                out["ids"].append(ids.take(pa.array(order.ravel())))
                out["score"].append(np.take_along_axis(score, order, axis=1).ravel())
        return pa.table({
            "query": np.concatenate([*out["query"], np.zeros(0, np.int64)]),
            "ids": pa.chunked_array(out["ids"], pa.list_(pa.int64())),
            "score": np.concatenate([*out["score"], np.zeros(0)])})

    walks = saved(indexed.filter("is_query").select("node", "vector").repartition(spark.sparkContext.defaultParallelism)
                  .mapInArrow(walk, "query long, vector array<double>, leaves array<long>"), "leaf_walks")
    steps, held = _in_blocks(walks, indexed.select(
        "leaf", "node", "vector", F.col("ids").cast("array<long>").alias("ids")), block_queries, block_vectors)
    found = steps.groupBy("leaf", "block", "part").cogroup(held.groupBy("leaf", "block", "part")).applyInArrow(
        search, "query long, ids array<long>, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = saved(found.select("query", "score", F.explode("ids").alias("id")).withColumn("_nth", F.row_number().over(order))
                  .filter(F.col("_nth") <= k + 1).drop("_nth"), "found_vectors")

    # Every query row takes what was found for its vector, without itself.
    nodes = distinct.filter("is_query").select(F.col("node").alias("query"), "vector")
    asked = (vectors.filter(is_query).select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .distinct().join(nodes, "vector").select("query_id", "query"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return asked.join(found, "query").filter(F.col("id") != F.col("query_id")).withColumn("rank", rank).filter(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
