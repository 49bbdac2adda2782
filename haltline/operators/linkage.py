"""Exact complete-linkage clustering with a distance cut, distributed.

Complete linkage repeatedly merges the two clusters whose farthest cross
pair is nearest, while that distance is under the threshold.  Two facts make
it distributable without the dense all-pairs matrix:

* Clusters never span two connected components of the graph of
  under-threshold pairs (a merge needs *every* cross pair under the
  threshold), so each component is clustered on its own.
* Points at identical coordinates behave as one point (they merge first at
  distance 0 and have equal distances to everything else), so the graph is
  built over distinct sites.

Sites are first dealt to parts, which a grid of cubes as wide as the threshold tells
apart without any pair.  A part that is not too large is solved in one task, many of them in
each call of ``applyInPandas``.  Its links are found there and never written.  Clusters that
are each other's nearest merge at once, round by round (Sumengen et al., "Scaling Hierarchical
Agglomerative Clustering to Billion-sized Datasets", 2021), which is exact for complete linkage.

Clusters grow in rising radius steps.  Merges come in the order of their
distance, so those below a small radius need only the pairs below it.  In the
next step a cluster stands for its sites with just its outermost ones, as the farthest
of them is always one of those.  How many
pairs a step finds thus follows from how many clusters fit in its radius, and
not from how crowded a place is.

Larger parts take the same steps as DataFrame joins.  Their components with at most ``task_links``
links are solved in tasks, which take the links in
rising order and count how many join each two clusters.  Two clusters merge with
the link that completes their count, as that is their farthest pair.  Components with more links
are merged by rounds of joins.

Sites get dense long ids (hash-bucketed ranks, ordered by coordinates), with the
number of their group in the upper bits, so every graph step joins and groups on a
single long and neither shuffles nor broadcasts the names of groups.  The result maps every
site to its cluster's smallest-id site, so labels do not depend on input
order or partitioning, with the distance at which the site's own cluster was
taken into another: together these are the whole merge tree.  Pairs are ordered by distance and then by their sites'
ids in every solver, so equal distances have one outcome too.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haltline.config import EARTH_RADIUS_M
from haltline.functions.geo import haversine_m
from haltline.operators.components import ConvergenceError, cube_components, regional_components
from haltline.operators.joins import small_side
from haltline.operators.proximity import crowding, neighbour_cubes, site_pairs

# Links that one call of the solver gets on average, and the most that it may get of one component.
BUCKET_PAIRS = 200_000
TASK_LINKS = 5_000_000
# While a site has more others in its cube than this, on average, a step with a smaller radius comes first.
# A tenth of them are closer than the radius and on one side of it, so links stay a few times the sites.
CROWDED = 24
STEP = 0.25
# The same for the others in a cube as wide as the radius where a task finds the links itself, and how many links a site then has at most, about.
NEIGHBOURS = 12
TASK_STEP = 0.5
SITE_LINKS = 25
# Sites that one call of the solver gets on average.
BUCKET_SITES = 20_000
# Sites whose neighbours a task compares at once.
BLOCK_SITES = 5_000
# Odd factors that make one number of a group and a column of cubes.
COLUMN_FACTORS = np.array([0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.int64)
# Width in radii of the regions whose links are first connected in one task.
REGION = 250
# Radius in metres that needs no smaller one before it; coordinates have about this precision.
LEAST_RADIUS_M = 0.1
# Lower bits of an id, which number the sites of a group; the upper ones number the groups.
SITE_BITS = 40

try:
    from pyspark import cloudpickle

    # Ship the solver to Python workers by value, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def merge_tree(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Complete linkage of ``n`` points from their links in rising order of distance.

    Points without a link never share a cluster.  Returns, for every point, the smallest point of its
    cluster, and which link took the cluster that the point named into another (-1 if none did).
    """
    parent = list(range(n))  # of merged clusters
    sizes, first = [1] * n, list(range(n))
    links: list[dict[int, int]] = [{} for _ in range(n)]  # cluster -> links met so far
    absorbed = np.full(n, -1)
    # Links become Python numbers a few at a time, and only the numbers in ``parent`` are kept as keys.
    ends = (end for lo in range(0, len(a), 10_000) for end in zip(a[lo:lo + 10_000].tolist(), b[lo:lo + 10_000].tolist()))
    for link, (x, y) in enumerate(ends):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        x, y = parent[x], parent[y]
        met = links[x].get(y, 0) + 1
        if met < sizes[x] * sizes[y]:
            links[x][y] = links[y][x] = met
            continue
        if len(links[x]) < len(links[y]):
            x, y = y, x
        kept, gone = links[x], links[y]
        kept.pop(y, None)
        gone.pop(x, None)
        for other, met in gone.items():
            kept[other] = links[other][x] = kept.get(other, 0) + met
            del links[other][y]
        links[y] = {}
        parent[y] = x
        sizes[x] += sizes[y]
        absorbed[max(first[x], first[y])] = link
        first[x] = min(first[x], first[y])
    for i in range(n):
        x = i
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        parent[i] = x
    return np.array(first)[parent], absorbed


def merge_rounds_of(n: int, a: np.ndarray, b: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``merge_tree`` returns, for ``n`` clusters of which each stands for ``held`` points that have the links.

    In each round all pairs of clusters merge that are each other's nearest.
    """
    label, absorbed, link = np.arange(n), np.full(n, -1), np.arange(len(a))
    while True:
        # Clusters are close if all their points are linked; the last of these links is their distance.
        a, b = np.minimum(a, b), np.maximum(a, b)
        order = np.argsort(a.astype(np.int64) * n + b, kind="stable")
        last = np.flatnonzero(np.r_[(np.diff(a[order]) != 0) | (np.diff(b[order]) != 0), True][:len(a)])
        met = np.diff(last, prepend=-1)
        last = order[last]
        last = np.sort(last[met == held[a[last]] * held[b[last]]])
        a, b, link = a[last], b[last], link[last]
        if not len(a):
            return label, absorbed
        first = np.full((2, n), len(a))
        for side, ends in zip(first, (a, b)):
            side[ends[::-1]] = np.arange(len(a))[::-1]
        first = first.min(axis=0)
        merged = np.flatnonzero(first[a] == first[b])
        if len(merged) * 200 < len(a):
            # Long chains would take as many rounds as they have links.
            ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            to, taken = merge_tree(len(ids), at[:len(a)], at[len(a):])
            into = np.arange(n)
            into[ids] = ids[to]
            absorbed[ids[taken >= 0]] = link[taken[taken >= 0]]
            return into[label], absorbed
        into, held = np.arange(n), np.ones(n, dtype=np.int64)
        into[b[merged]], held[a[merged]] = a[merged], 2
        absorbed[b[merged]] = link[merged]
        label, a, b = into[label], into[a], into[b]
        apart = a != b
        a, b, link = a[apart], b[apart], link[apart]


class _Places:
    """Sites of a task in a grid, in the order of their ids."""

    def __init__(self, latitude: np.ndarray, longitude: np.ndarray, group: np.ndarray, radius_m: float):
        self.lat, self.lon, self.group, self.radius_m = np.radians(latitude), np.radians(longitude), group, radius_m
        self.flat = np.cos(self.lat)
        self.xyz = np.stack([self.flat * np.cos(self.lon), self.flat * np.sin(self.lon), np.sin(self.lat)])

    def _side(self, within_m: float) -> float:
        """The straight line of ``within_m``, and a little more than its rounding error."""
        return 2.0 * math.sin(min(within_m / self.radius_m, math.pi) / 2.0) * (1.0 + 1e-6) + 1e-12

    def _columns(self, of: np.ndarray, within_m: float) -> tuple[np.ndarray, np.ndarray]:
        """A number for each site's column of cubes as wide as ``within_m``, and its cube there.  Columns may share a number."""
        x, y, z = np.floor(self.xyz[:, of] / self._side(within_m)).astype(np.int64)
        return self.group[of] * COLUMN_FACTORS[0] + x * COLUMN_FACTORS[1] + y, z - z.min() + 1

    def crowding(self, within_m: float) -> float:
        """How many sites a site has in its cube, itself included, on average."""
        column, z = self._columns(np.arange(len(self.lat)), within_m)
        held = np.unique(column * COLUMN_FACTORS[2] + z, return_counts=True)[1]
        return (held * held).sum() / len(column)

    def links(self, of: np.ndarray, within_m: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of the sites ``of`` one group closer than ``within_m``: both sites and the distance, nearest first."""
        column, z = self._columns(of, within_m)
        columns, at = np.unique(column, return_inverse=True)
        deep = z.max() + 2
        order = np.argsort(at * deep + z, kind="stable")
        of, at, z = of[order], at[order], z[order]
        place, xyz, line = at * deep + z, self.xyz[:, of], self._side(within_m) ** 2
        found = []
        # The column of a site and half of those around it.
        for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)):
            wanted = columns + (np.int64(x) * COLUMN_FACTORS[1] + y)
            other = np.searchsorted(columns, wanted).clip(max=len(columns) - 1)
            there = other[at] * deep + z
            lo = np.searchsorted(place, there - 1) if x or y else np.arange(len(of)) + 1
            many = np.where((columns[other] == wanted)[at], np.searchsorted(place, there + 1, "right") - lo, 0)
            for start in range(0, len(of), BLOCK_SITES):
                some = slice(start, start + BLOCK_SITES)
                i = np.repeat(np.arange(len(of))[some], many[some])
                j = np.arange(len(i)) + np.repeat(lo[some] - np.cumsum(many[some]) + many[some], many[some])
                # The straight line between two sites is quick to compare and leaves few pairs to measure.
                near = sum((c[i] - c[j]) ** 2 for c in xyz) <= line
                i, j = of[i[near]], of[j[near]]
                i, j = np.minimum(i, j), np.maximum(i, j)
                h = np.sin((self.lat[j] - self.lat[i]) / 2) ** 2 + self.flat[i] * self.flat[j] * np.sin((self.lon[j] - self.lon[i]) / 2) ** 2
                distance = 2.0 * self.radius_m * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
                near = (distance < within_m) & (self.group[i] == self.group[j])
                found.append((i[near].astype(np.int32), j[near].astype(np.int32), distance[near]))
        i, j, distance = (np.concatenate(side) for side in zip(*found))
        del found
        order = np.argsort(distance)
        same = np.diff(distance[order]) == 0
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])[:len(order)]
        order[tied] = order[tied][np.lexsort((j[order[tied]], i[order[tied]], distance[order[tied]]))]
        return i[order], j[order], distance[order]


def _outer_sites(of: np.ndarray, cluster: np.ndarray, latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Those of the sites ``of`` that can be the farthest of their cluster, and all of small clusters."""
    order = np.argsort(cluster[of], kind="stable")
    starts = np.flatnonzero(np.diff(cluster[of][order], prepend=-1))
    sizes = np.diff(starts, append=len(of))
    kept = [of[order][np.repeat(sizes <= 4, sizes)]]
    for lo, size in zip(starts[sizes > 4].tolist(), sizes[sizes > 4].tolist()):
        sites = of[order[lo:lo + size]]
        kept.append(sites[outermost(latitude[sites], longitude[sites])])
    return np.sort(np.concatenate(kept))


def site_clusters(sid: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, thresholds: list[float], radius_m: float,
                  crowded: float = NEIGHBOURS) -> dict[float, tuple[np.ndarray, np.ndarray]]:
    """For each threshold the cluster of every site and its merge distance, as ``linkage_levels`` has them; ``sid`` rises."""
    places = _Places(latitude, longitude, sid >> SITE_BITS, radius_m)
    radii, low = set(thresholds), min(thresholds)
    while low > LEAST_RADIUS_M and places.crowding(low) > crowded:
        low *= TASK_STEP
        radii.add(low)
    n = len(sid)
    cluster, merged_m, of, levels = np.arange(n), np.full(n, np.nan), np.arange(n), {}
    for radius in sorted(radii):
        a, b, distance = places.links(of, radius)
        a, b = cluster[a], cluster[b]
        apart = a != b
        a, b, distance = a[apart], b[apart], distance[apart]
        into, absorbed = merge_rounds_of(n, a, b, np.bincount(cluster[of], minlength=n))
        merged_m = np.where(absorbed >= 0, np.append(distance, np.nan)[absorbed], merged_m)
        cluster = into[cluster]
        levels[radius] = sid[cluster], merged_m
        if radius < max(radii):
            of = _outer_sites(of, cluster, latitude, longitude)
    return {t: levels[t] for t in thresholds}


def _solve_sites(thresholds: list[float], radius_m: float, crowded: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sid")
        sid = pdf["sid"].to_numpy()
        levels = site_clusters(sid, pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy(), thresholds, radius_m, crowded)
        found = [pd.DataFrame({"threshold": t, "node": sid, "cluster": c, "merged_m": m})[c != sid] for t, (c, m) in levels.items()]
        return pd.concat(found)

    return solve


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    # One sort, then numpy slices per component: no per-component pandas objects.
    keys = pdf["component"].to_numpy()
    order = np.lexsort((pdf["far_b"], pdf["far_a"], pdf["distance_m"], keys))
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    a_all, b_all, d_all = (pdf[c].to_numpy()[order] for c in ("a", "b", "distance_m"))
    nodes, clusters, heights = [], [], []
    for lo, hi in zip(starts, np.r_[starts[1:], len(pdf)]):
        ids, at = np.unique(np.concatenate([a_all[lo:hi], b_all[lo:hi]]), return_inverse=True)
        labels, absorbed = merge_tree(len(ids), at[:hi - lo], at[hi - lo:])
        nodes.append(ids)
        clusters.append(ids[labels])
        heights.append(np.where(absorbed >= 0, d_all[lo:hi][absorbed], np.nan))
    return pd.DataFrame({"node": np.concatenate(nodes), "cluster": np.concatenate(clusters), "merged_m": np.concatenate(heights)})


def dense_ids(df: DataFrame, group: list[str], keys: list[str], name: str = "sid", buckets: int = 1024) -> DataFrame:
    """Add a long id per distinct ``keys`` value, unique in its group, without a single-task sort.

    Rows are hashed into buckets; a small table of bucket sizes gives each
    bucket an offset, and rows are ranked inside their bucket.  The ids settle ties, so they
    follow neither a setting nor what other groups hold.
    """
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    counts = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_b")
    offsets = counts.withColumn("_off", F.sum("_n").over(before) - F.col("_n")).select(*group, "_b", "_off")
    ranked = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_b", *group).orderBy(*keys)))
    return ranked.join(small_side(offsets), [*group, "_b"]).withColumn(
        name, (F.col("_off") + F.col("_rn") - 1).cast("long")
    ).drop("_b", "_off", "_rn")


def _reciprocal_rounds(pairs: DataFrame, max_rounds: int) -> DataFrame:
    """Exact complete linkage by reciprocal-nearest-neighbour merge rounds.

    ``pairs``: a, b (cluster ids, a < b), distance_m and the two sites so
    far apart, all under the threshold.  Returns node, cluster, merged_m for every
    id in ``pairs``: the smallest id that the node is merged with, and at which distance that took
    the node's own cluster away (null if it didn't).
    """
    links = pairs.select(F.col("a").alias("ca"), F.col("b").alias("cb"),
                         F.struct("distance_m", "far_a", "far_b").alias("d")).checkpoint(eager=True)
    labels = (
        links.select(F.col("ca").alias("node"))
        .unionByName(links.select(F.col("cb").alias("node")))
        .distinct()
        .withColumns({"cluster": F.col("node"), "merged_m": F.lit(None).cast("double")})
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        if links.isEmpty():
            return labels
        sym = links.select(F.col("ca").alias("c"), F.col("cb").alias("o"), "d").unionByName(
            links.select(F.col("cb").alias("c"), F.col("ca").alias("o"), "d")
        )
        nearest = sym.groupBy("c").agg(F.min(F.struct("d", "o")).alias("best")).select(
            "c", F.col("best.o").alias("o"), F.col("best.d.distance_m").alias("merged_m")
        )
        x = nearest.alias("x")
        y = nearest.alias("y")
        merges = (
            x.join(y, [F.col("x.o") == F.col("y.c"), F.col("y.o") == F.col("x.c")])
            .filter(F.col("x.c") < F.col("y.c"))
            .select(F.col("x.c").alias("keep"), F.col("y.c").alias("drop"), F.col("x.merged_m").alias("height"))
            .checkpoint(eager=True)
        )
        moves = merges.select(F.col("drop").alias("old"), F.col("keep").alias("new")) \
            .unionByName(merges.select(F.col("keep").alias("old"), F.col("keep").alias("new")))
        parts = merges.select(F.col("keep").alias("label"), F.lit(2).alias("parts"))

        def relabel(df, col):
            m = moves.withColumnRenamed("old", col).withColumnRenamed("new", f"{col}_new")
            return df.join(m, col, "left").withColumn(
                col, F.coalesce(F.col(f"{col}_new"), F.col(col))
            ).drop(f"{col}_new")

        moved = relabel(relabel(links, "ca"), "cb").filter(F.col("ca") != F.col("cb"))
        oriented = moved.select(
            F.least("ca", "cb").alias("ca"), F.greatest("ca", "cb").alias("cb"), "d"
        )
        grouped = oriented.groupBy("ca", "cb").agg(
            F.max("d").alias("d"), F.count(F.lit(1)).alias("k")
        )
        pa = parts.withColumnRenamed("label", "ca").withColumnRenamed("parts", "pa")
        pb = parts.withColumnRenamed("label", "cb").withColumnRenamed("parts", "pb")
        links = (
            grouped.join(pa, "ca", "left").join(pb, "cb", "left")
            .filter(F.col("k") == F.coalesce("pa", F.lit(1)) * F.coalesce("pb", F.lit(1)))
            .select("ca", "cb", "d")
            .checkpoint(eager=True)
        )
        drop_map = merges.select(F.col("drop").alias("cluster"), F.col("keep").alias("to"), "height")
        labels = (
            labels.join(drop_map, "cluster", "left")
            .withColumn("merged_m", F.when(F.col("node") == F.col("cluster"), F.col("height")).otherwise(F.col("merged_m")))
            .withColumn("cluster", F.coalesce("to", "cluster"))
            .drop("to", "height")
            .checkpoint(eager=True)
        )
    raise ConvergenceError(f"reciprocal merge rounds did not finish in {max_rounds} rounds")


def outermost(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Places of the points that can be the farthest of all from some point on the globe.

    Points within a distance of a place form a convex cap, so the farthest is a corner of the
    points' hull.  The hull is taken on a plane that shows great circles as straight lines; points
    on its edge, but for rounding, are kept too.
    """
    n = len(latitude)
    if n <= 3:
        return np.arange(n)
    lat, lon = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    depth = points[:, 0] @ points
    east = np.array([-np.sin(lon[0]), np.cos(lon[0]), 0.0]) @ points / depth
    north = np.cross(points[:, 0], [-np.sin(lon[0]), np.cos(lon[0]), 0.0]) @ points / depth
    slack = 1e-15 * max(np.abs(east).max(), np.abs(north).max())
    x, y, order = east.tolist(), north.tolist(), np.lexsort((north, east)).tolist()
    corners: set[int] = set()
    for side in (order, order[::-1]):
        edge: list[int] = []
        for i in side:
            while len(edge) > 1:
                o, a = edge[-2:]
                if (x[a] - x[o]) * (y[i] - y[o]) - (y[a] - y[o]) * (x[i] - x[o]) >= -slack:
                    break
                edge.pop()
            edge.append(i)
        corners.update(edge)
    return np.array(sorted(corners))


def farthest(a_sites: str, b_sites: str, radius_m: float) -> Column:
    """The farthest two of two arrays of sites: distance_m and the smaller and larger id."""
    return F.array_max(F.transform(a_sites, lambda p: F.array_max(F.transform(b_sites, lambda q: F.struct(
        haversine_m(p["latitude"], p["longitude"], q["latitude"], q["longitude"], radius_m).alias("distance_m"),
        F.least(p["sid"], q["sid"]).alias("far_a"), F.greatest(p["sid"], q["sid"]).alias("far_b"))))))


def _close_pairs(clusters: DataFrame, within_m: float, radius_m: float) -> DataFrame:
    """Pairs (a, b) of clusters whose farthest sites, ``far_a`` and ``far_b``, are closer than ``within_m``.

    ``region`` is equal for pairs in one part of the globe, some hundred times as wide as ``within_m``.
    ``clusters`` without the column ``outer`` are single sites.
    """
    grouped = clusters.withColumn("_group", F.shiftright("cluster", SITE_BITS).cast("int"))
    single = "outer" not in clusters.columns
    near = site_pairs(grouped, ["_group"], within_m, radius_m, carry=["cluster"] if single else ["cluster", "outer"])
    width = math.degrees(REGION * within_m / radius_m)
    ends = [F.least("a_cluster", "b_cluster"), F.greatest("a_cluster", "b_cluster")]
    if single:
        far = [F.col("distance_m"), ends[0].alias("far_a"), ends[1].alias("far_b")]
    else:
        # An array of one or none, so that the distances of a pair are computed once and not again to filter it.
        sites = F.struct("distance_m", ends[0].alias("far_a"), ends[1].alias("far_b"))
        far = F.when((F.size("a_outer") == 1) & (F.size("b_outer") == 1), sites).otherwise(farthest("a_outer", "b_outer", radius_m))
        far = [F.inline(F.filter(F.array(far), lambda f: f["distance_m"] < F.lit(float(within_m))))]
    return near.select(ends[0].alias("a"), ends[1].alias("b"),
                       F.xxhash64("_group", F.floor(F.col("a_lat") / width), F.floor(F.col("a_lon") / width)).alias("region"), *far)


def _merged(edges: DataFrame, n_edges: int, task_links: int, max_rounds: int, merge_rounds: int) -> DataFrame:
    """node, cluster, merged_m: what complete linkage makes of the clusters that ``edges`` names."""
    spark = edges.sparkSession
    comps = regional_components(edges, [], "region", max_rounds)
    linked = edges.drop("region").join(comps.withColumnRenamed("node", "a"), "a").checkpoint(eager=True)
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("links")) \
        .filter(F.col("links") > min(BUCKET_PAIRS, task_links)).checkpoint(eager=True)
    n_sizes, n_large = sizes.agg(F.count(F.lit(1)), F.count_if(F.col("links") > task_links)).first()
    large = sizes.filter(F.col("links") > task_links).select("component")
    small = linked.join(large, "component", "left_anti") if n_large else linked
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, n_edges // BUCKET_PAIRS)
    key = F.xxhash64("component")
    bucket = F.pmod(key, F.lit(n_buckets))
    if n_sizes:
        # A component with many links gets a call of its own, so no call holds several of them.
        small = small.join(small_side(sizes), "component", "left")
        bucket = F.when(F.col("links").isNull(), bucket).otherwise(n_buckets + F.shiftrightunsigned(key, 2))
    solved = small.withColumn("_bucket", bucket).drop("links").groupBy("_bucket") \
        .applyInPandas(_solve, "node long, cluster long, merged_m double") \
        .withColumn("merged_m", F.nanvl("merged_m", F.lit(None).cast("double")))
    if n_large:
        rest = linked.join(large, "component", "left_semi").select("a", "b", "distance_m", "far_a", "far_b")
        solved = solved.unionByName(_reciprocal_rounds(rest, merge_rounds))
    # Those that stay as they were change nothing.
    return solved.filter("node != cluster").checkpoint(eager=True)


def outlines(clusters: DataFrame, group: list[str]) -> DataFrame:
    """group..., cluster and ``outer``: the outermost of the sites that the rows of a cluster hold in ``outer``."""
    @F.pandas_udf("array<int>")
    def corners(latitude: pd.Series, longitude: pd.Series) -> pd.Series:
        return pd.Series([outermost(a, b) for a, b in zip(latitude, longitude)])

    held = clusters.groupBy(*group, "cluster").agg(F.array_sort(F.flatten(F.collect_list("outer"))).alias("outer"))
    # All of up to three sites are outermost.
    many = held.filter(F.size("outer") > 3).withColumn("_corners", corners(F.col("outer.latitude"), F.col("outer.longitude"))).select(
        *group, "cluster", F.transform("_corners", lambda i: F.get("outer", i)).alias("outer"))
    return held.filter(F.size("outer") <= 3).unionByName(many)


def _grown(clusters: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per cluster after a step, with its outermost sites and the first of them as its place."""
    into = merged.select(F.col("node").alias("cluster"), F.col("cluster").alias("_into"))
    joined = clusters.join(into, "cluster", "left").withColumn("cluster", F.coalesce("_into", "cluster"))
    if "outer" not in clusters.columns:
        joined = joined.withColumn("outer", F.array(F.struct(F.col("sid"), "latitude", "longitude")))
    return outlines(joined.select("cluster", "outer"), []).select(
        "cluster", F.col("outer")[0]["latitude"].alias("latitude"), F.col("outer")[0]["longitude"].alias("longitude"), "outer",
    ).checkpoint(eager=True)


def _close_clusters(sites: DataFrame, n_sites: int, within_m: float, radius_m: float, max_rounds: int) -> DataFrame:
    """Sites with the number of their ``part``.  Sites closer than ``within_m`` are in one part, and so are all of a cluster."""
    grouped = sites.withColumn("_group", F.shiftright("sid", SITE_BITS))
    return cube_components(neighbour_cubes(grouped, within_m, radius_m), n_sites, max_rounds)


def _merged_in_steps(sites: DataFrame, thresholds: list[float], radius_m: float, task_links: int, max_rounds: int,
                     merge_rounds: int, crowded: float) -> DataFrame:
    """What ``_solve_sites`` returns, for parts that are too large for a task."""
    radii = set(thresholds)
    low = min(radii)
    grouped = sites.withColumn("_group", F.shiftright("sid", SITE_BITS))
    while low > LEAST_RADIUS_M and crowding(grouped, ["_group"], low, radius_m) > crowded:
        low *= STEP
        radii.add(low)
    labels = sites.select("sid", F.col("sid").alias("cluster"), F.lit(None).cast("double").alias("merged_m"))
    clusters = sites.select(F.col("sid").alias("cluster"), "sid", "latitude", "longitude")
    found = None
    for radius in sorted(radii):
        edges = _close_pairs(clusters, radius, radius_m).checkpoint(eager=True)
        if n_edges := edges.count():
            merged = _merged(edges, n_edges, task_links, max_rounds, merge_rounds)
            into = merged.select(F.col("node").alias("cluster"), F.col("cluster").alias("_into"), F.col("merged_m").alias("_height"))
            labels = labels.join(into, "cluster", "left").withColumn(
                "merged_m", F.when(F.col("sid") == F.col("cluster"), F.col("_height")).otherwise(F.col("merged_m"))
            ).withColumn("cluster", F.coalesce("_into", "cluster")).drop("_into", "_height").checkpoint(eager=True)
            if radius < max(radii):
                clusters = _grown(clusters, merged)
        if radius in thresholds:
            level = labels.filter("sid != cluster").select(F.lit(radius).alias("threshold"), F.col("sid").alias("node"), "cluster", "merged_m")
            found = level if found is None else found.unionByName(level)
    return found


def _merged_sites(sites: DataFrame, n_sites: int, thresholds: list[float], radius_m: float, task_links: int, max_rounds: int,
                  merge_rounds: int, crowded: float) -> DataFrame:
    """threshold, node, cluster, merged_m of every site that is not the smallest of its cluster."""
    parts = _close_clusters(sites, n_sites, max(thresholds), radius_m, max_rounds).checkpoint(eager=True)
    large = parts.groupBy("part").agg(F.count(F.lit(1)).alias("held")).filter(
        F.col("held") > min(BUCKET_SITES, task_links // SITE_LINKS)).checkpoint(eager=True)
    n_large, n_huge = large.agg(F.count(F.lit(1)), F.count_if(F.col("held") > task_links // SITE_LINKS)).first()
    tasks = max(int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_sites // BUCKET_SITES)
    key = F.xxhash64("part")
    bucket, small = F.pmod(key, F.lit(tasks)), parts
    if n_large:
        # A part with many sites gets a call of its own, so no call holds several of them.
        small = parts.join(small_side(large), "part", "left").filter(F.coalesce("held", F.lit(0)) <= task_links // SITE_LINKS)
        bucket = F.when(F.col("held").isNull(), bucket).otherwise(tasks + F.shiftrightunsigned(key, 2))
    solved = small.select("sid", "latitude", "longitude", bucket.alias("_bucket")).repartition(tasks, "_bucket").groupBy("_bucket").applyInPandas(
        _solve_sites(thresholds, radius_m, min(crowded, NEIGHBOURS)), "threshold double, node long, cluster long, merged_m double")
    if n_huge:
        huge = parts.join(small_side(large.filter(F.col("held") > task_links // SITE_LINKS)), "part", "left_semi").drop("part")
        solved = solved.unionByName(_merged_in_steps(huge.checkpoint(eager=True), thresholds, radius_m, task_links, max_rounds, merge_rounds, crowded))
    return solved.withColumn("merged_m", F.nanvl("merged_m", F.lit(None).cast("double"))).checkpoint(eager=True)


def linkage_levels(site_df: DataFrame, group: list[str], thresholds: list[float],
                   radius_m: float = EARTH_RADIUS_M, task_links: int = TASK_LINKS, max_rounds: int = 64,
                   merge_rounds: int = 5000, crowded: float = CROWDED, carry: tuple[str, ...] = ()) -> dict[float, DataFrame]:
    """Cluster label of every site at each of ``thresholds``: group..., latitude, longitude, sid, cluster, merged_m.

    ``site_df`` holds distinct finite (group..., latitude, longitude); thresholds are in metres and far
    below a quarter of the way around the globe.  ``cluster`` is the smallest site id of the cluster, a
    long unique in its group, and ``merged_m`` the distance at which the site's own cluster was merged into
    it (null for the smallest site).  One threshold's clusters are where the next one goes on.  The columns in
    ``carry`` are returned with the labels.
    """
    groups = small_side(site_df.select(*group).distinct().withColumn(
        "_group", F.row_number().over(Window.orderBy(*group))).checkpoint(eager=True))
    numbered = dense_ids(site_df.join(groups, group).select("_group", "latitude", "longitude", *carry), ["_group"], ["latitude", "longitude"])
    sites = numbered.withColumn("sid", F.shiftleft(F.col("_group").cast("long"), SITE_BITS) + F.col("sid")).drop("_group").checkpoint(eager=True)
    merged = _merged_sites(sites.select("sid", "latitude", "longitude"), sites.count(), sorted({float(t) for t in thresholds}), radius_m,
                           task_links, max_rounds, merge_rounds, crowded)
    of_group = F.lit((1 << SITE_BITS) - 1)
    levels = {}
    for t in thresholds:
        into = merged.filter(F.col("threshold") == float(t)).select(F.col("node").alias("sid"), "cluster", "merged_m")
        levels[t] = sites.join(into, "sid", "left").withColumn("_group", F.shiftright("sid", SITE_BITS).cast("int")).join(groups, "_group").select(
            *group, "latitude", "longitude", *carry, F.col("sid").bitwiseAND(of_group).alias("sid"),
            F.coalesce("cluster", "sid").bitwiseAND(of_group).alias("cluster"), "merged_m")
    return levels


def complete_linkage_sites(site_df: DataFrame, group: list[str], threshold_m: float,
                           radius_m: float = EARTH_RADIUS_M, task_links: int = TASK_LINKS, max_rounds: int = 64,
                           merge_rounds: int = 5000, crowded: float = CROWDED, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cluster label of every site at one threshold, as ``linkage_levels`` gives it."""
    return linkage_levels(site_df, group, [threshold_m], radius_m, task_links, max_rounds, merge_rounds,
                          crowded, carry)[threshold_m]
