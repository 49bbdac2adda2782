"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  Each round is a few
grouped aggregations and equi-joins on the node key, so a high-degree node
is handled by partial aggregation and adaptive skew joins, never gathered
into one task.  Lineage is cut with a reliable checkpoint every round, and
the loop raises instead of returning labels that have not converged.

Where edges have a place, most components lie in one region.  Tasks first connect
what they hold of a region; only the links between their parts are left for the rounds.
Points on a grid need no edges at all, as a task finds the neighbouring cubes of its region itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haltline.operators.joins import small_side
from haltline.session import checkpoint_root

# Edges that a task connects at once.
HELD_EDGES = 1_000_000
# Cubes across a region of the grid, and the points that a task gets on average.
REGION_CUBES = 64
TASK_POINTS = 100_000
# Odd factors that make one number of a group and a cube; a step to a neighbour always adds the same to it.
FACTORS = np.array([0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F, 0x165667B19E3779F9, 1], dtype=np.int64)

try:
    from pyspark import cloudpickle

    # Ship the local search to Python workers by value, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


class ConvergenceError(RuntimeError):
    """An iterative graph job hit its round limit."""


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    sym = edges.select(*group, F.col("hi").alias("u"), F.col("lo").alias("w")).unionByName(
        edges.select(*group, F.col("lo").alias("u"), F.col("hi").alias("w"))
    )
    mins = sym.groupBy(*group, "u").agg(F.min("w").alias("m"))
    return (
        sym.join(mins, [*group, "u"])
        .filter(F.col("w") > F.col("u"))
        .select(*group, F.col("w").alias("hi"), F.least(F.col("m"), F.col("u")).alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    mins = edges.groupBy(*group, "hi").agg(F.min("lo").alias("m"))
    leaves = (
        edges.join(mins, [*group, "hi"])
        .filter(F.col("lo") != F.col("m"))
        .select(*group, F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    centre = mins.select(*group, "hi", F.col("m").alias("lo"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame, group: list[str]) -> bool:
    parents = edges.select(*group, F.col("lo").alias("node")).distinct()
    children = edges.select(*group, F.col("hi").alias("node")).distinct()
    return parents.join(children, [*group, "node"], "left_semi").isEmpty()


def connected_components(edges: DataFrame, group: list[str], max_rounds: int = 64) -> DataFrame:
    """Component label of every node that has an edge.

    ``edges`` has columns group..., ``a``, ``b`` (orderable node keys, a != b).
    Returns group..., ``node``, ``component`` where component is the smallest
    node of the component.  Nodes without edges are not returned.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select(
        *group,
        F.greatest("a", "b").alias("hi"),
        F.least("a", "b").alias("lo"),
    ).distinct()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current, group), group).checkpoint(eager=True)
        if _is_star_forest(current, group):
            break
    else:
        raise ConvergenceError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(*group, F.col("lo").alias("node"), F.col("lo").alias("component"))
    leaves = current.select(*group, F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(roots.distinct())


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest that the edges between ``a`` and ``b`` connect it with."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label, further := label[label]):
            label = further
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label


def _stars(group: list[str], held_edges: int):
    def star(edges: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(np.concatenate([edges["a"], edges["b"]]), return_inverse=True)
        return pd.DataFrame({"node": ids, "root": ids[smallest_reached(len(ids), at[:len(edges)], at[len(edges):])]})

    def stars(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = pd.concat(held, ignore_index=True)
        for _, part in edges.groupby(group, dropna=False, sort=False) if group else [(None, edges)]:
            yield star(part).assign(**{g: part[g].iloc[0] for g in group})

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows >= held_edges:
                yield from stars(held)
                held, rows = [], 0
        if rows:
            yield from stars(held)

    return connect


def regional_components(edges: DataFrame, group: list[str], region: str, max_rounds: int = 64,
                        held_edges: int = HELD_EDGES) -> DataFrame:
    """The result of ``connected_components`` for edges between long ids that mostly stay in one ``region``.

    The column ``region`` only decides which edges meet in a task, and crowded regions are split among tasks.
    """
    checkpoint_root(edges.sparkSession)
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("root", T.LongType()),
                           *(f for f in edges.schema.fields if f.name in group)])
    connect = _stars(group, held_edges)
    of_node = Window.partitionBy(*group, "node").orderBy("root")
    stars = edges.hint("rebalance", F.col(region)).select(*group, "a", "b").mapInPandas(connect, schema).withColumns(
        {"component": F.first("root").over(of_node), "_nth": F.row_number().over(of_node)}).checkpoint(eager=True)
    nodes = stars.filter("_nth = 1").select(*group, "node", "component")
    # A node that several parts hold connects them.
    across = stars.filter("root != component").select(*group, F.col("root").alias("a"), F.col("component").alias("b")) \
        .distinct().checkpoint(eager=True)
    left = across.count()
    if not left:
        return nodes
    if left < held_edges:
        joined = across.coalesce(1).mapInPandas(connect, schema).withColumnRenamed("root", "_whole")
    else:
        joined = connected_components(across, group, max_rounds).withColumnRenamed("component", "_whole")
    return nodes.join(joined.withColumnRenamed("node", "component"), [*group, "component"], "left").select(
        *group, "node", F.coalesce("_whole", "component").alias("component"))


def _join_cubes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The points of whole regions with the number of their cube, and of the first cube that neighbours connect it with."""
    if not (held := list(frames)):
        return
    points = pd.concat(held, ignore_index=True)
    cubes, at = np.unique((points[["_group", "cx", "cy", "cz"]].to_numpy(np.int64) * FACTORS).sum(axis=1), return_inverse=True)
    ends = []
    # Half of the 26 neighbours, as the others find this cube.
    for step in [(x, y, z) for x in (0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1) if (x, y, z) > (0, 0, 0)]:
        wanted = cubes + (np.array(step) * FACTORS[1:]).sum()
        found = np.searchsorted(cubes, wanted).clip(max=len(cubes) - 1)
        a = np.flatnonzero(cubes[found] == wanted)
        ends.append((a, found[a]))
    roots = smallest_reached(len(cubes), *(np.concatenate(side) for side in zip(*ends)))
    points["cube"], points["root"] = cubes[at], cubes[roots[at]]
    yield points.drop(columns=["_group", "cx", "cy", "cz"])


def cube_components(points: DataFrame, n_points: int, max_rounds: int = 64, held_edges: int = HELD_EDGES) -> DataFrame:
    """``points`` with ``part``: equal for points of a group that a chain of neighbouring cubes connects.

    ``points`` has the numbers ``_group``, ``cx``, ``cy`` and ``cz``, which are not returned, and other columns of numbers.
    A region's task also gets the points just outside, so chains that cross regions meet in a cube.
    """
    axes = ["cx", "cy", "cz"]
    kept = [f for f in points.schema.fields if f.name not in ("_group", *axes)]
    copied = points.withColumns({"_home": F.lit(True), "_shared": F.lit(False)})
    for c in axes:
        own, other = F.floor(F.col(c) / REGION_CUBES), F.floor((F.col(c) - 1) / REGION_CUBES)
        copied = copied.withColumn(f"_{c}", F.explode(F.array_distinct(F.array(own, other)))).withColumns(
            {"_home": F.col("_home") & (F.col(f"_{c}") == own), "_shared": F.col("_shared") | (own != other)})
    tasks = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_points // TASK_POINTS)
    schema = T.StructType([*kept, T.StructField("_home", T.BooleanType()), T.StructField("_shared", T.BooleanType()),
                           T.StructField("cube", T.LongType()), T.StructField("root", T.LongType())])
    found = copied.repartition(tasks, F.xxhash64("_group", *(f"_{c}" for c in axes))).select(
        *(f.name for f in kept), "_home", "_shared", "_group", *axes).mapInPandas(_join_cubes, schema).checkpoint(eager=True)
    # A cube that several regions have connects what they found.
    roots = found.filter("_shared").groupBy("cube").agg(F.array_sort(F.collect_set("root")).alias("_roots")).filter(F.size("_roots") > 1)
    across = roots.select(F.col("_roots")[0].alias("a"), F.explode("_roots").alias("b")).filter("a != b").distinct().checkpoint(eager=True)
    own = found.filter("_home").drop("_home", "_shared", "cube")
    if not (left := across.count()):
        return own.withColumnRenamed("root", "part")
    if left < held_edges:
        whole = across.coalesce(1).mapInPandas(_stars([], held_edges), "node long, root long").withColumnsRenamed({"root": "part", "node": "root"})
    else:
        whole = connected_components(across, [], max_rounds).withColumnsRenamed({"component": "part", "node": "root"})
    return own.join(small_side(whole.checkpoint(eager=True)), "root", "left").withColumn("part", F.coalesce("part", "root")).drop("root")
