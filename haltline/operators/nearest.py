"""Nearest other point per point, with no distance limit, by widening radius joins.

Each level runs the grid radius join only for points still without a
neighbour, against all sites of their group, so dense areas finish at the
first (small) radius and only isolated points reach the wide levels.  A
neighbour found within radius r proves the nearest one is within r too, so
every answer is exact.  The last level spans half the Earth's circumference
and therefore resolves every group with a second site.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.config import EARTH_RADIUS_M
from haltline.functions.geo import haversine_m
from haltline.operators.joins import fits, small_side
from haltline.operators.proximity import cubes_in_reach, home_cubes

# Up to so many sites are sent to every task, so that the sites they are compared with stay where they are.
FEW_SITES = 10_000


def _cross_pairs(probe: DataFrame, home: DataFrame, group: list[str], radius: float,
                 earth: float, few: bool = False) -> DataFrame:
    """(probe site, home site, distance) for all home sites within ``radius`` of a probe; ``few`` tells that probes are few."""
    cube = [*group, "cx", "cy", "cz"]
    p = cubes_in_reach(probe, radius, earth).select(
        *cube, F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    h = home_cubes(home, radius, earth).select(
        *cube, F.col("latitude").alias("h_lat"), F.col("longitude").alias("h_lon"), "h_min_id")
    joined = h.join(F.broadcast(p), cube) if few else p.join(h, cube)
    # Sites are at least as far apart as their latitudes, which are quick to compare.
    level = F.abs(F.col("p_lat") - F.col("h_lat")) <= math.degrees(radius / earth) * (1.0 + 1e-6) + 1e-12
    return (
        joined.filter(level & ((F.col("p_lat") != F.col("h_lat")) | (F.col("p_lon") != F.col("h_lon"))))
        .withColumn("d", haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("h_lat"), F.col("h_lon"), earth))
        .filter(F.col("d") < F.lit(radius))
    )


def _shared_sites(points: DataFrame, shared: DataFrame, site: list[str], id_col: str) -> DataFrame:
    """Per site with several rows: its smallest id, how many rows hold it, and the next id."""
    id_counts = points.join(small_side(shared.select(*site), FEW_SITES), site, "left_semi").groupBy(*site, id_col).agg(
        F.count(F.lit(1)).alias("_c"))
    firsts = id_counts.groupBy(*site).agg(F.min(F.struct(F.col(id_col), F.col("_c"))).alias("_first")).select(
        *site, F.col(f"_first.{id_col}").alias("_min1"), F.col("_first._c").alias("_cnt_min"))
    seconds = (
        id_counts.join(firsts.select(*site, "_min1"), site)
        .filter(F.col(id_col) > F.col("_min1"))
        .groupBy(*site).agg(F.min(id_col).alias("_min2"))
    )
    return firsts.join(seconds, site, "left")


def nearest_other(points: DataFrame, group: list[str], id_col: str = "stop_id",
                  first_radius_m: float = 15.0, factor: float = 8.0,
                  radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Per row: nearest_id and nearest_distance_m to another row of its group.

    ``points`` must have finite latitude/longitude.  Another row at the same
    point gives distance 0.  Ties at equal distance pick the smallest id.
    """
    site = [*group, "latitude", "longitude"]
    # Every level reads the sites, so they are gathered once.  A missing id comes before all others.
    complete = F.count(id_col) == F.count(F.lit(1))
    sites = points.groupBy(*site).agg(
        F.count(F.lit(1)).alias("_n"), F.when(complete, F.min(id_col)).alias("h_min_id")).checkpoint(eager=True)
    home = sites.select(*site, "h_min_id")
    groups_with_two = sites.groupBy(*group).agg(F.count(F.lit(1)).alias("_sites")) \
        .filter(F.col("_sites") >= 2).select(*group)
    pending = sites.filter(F.col("_n") == 1).select(*site).join(groups_with_two, group, "left_semi")
    found = None
    radius = first_radius_m
    half_circle = math.pi * radius_m
    few = False
    while True:
        wide = radius >= half_circle
        r = half_circle * 1.0000001 if wide else radius
        hits = _cross_pairs(pending, home, group, r, radius_m, few).select(
            *group, F.col("p_lat").alias("latitude"), F.col("p_lon").alias("longitude"), "d", "h_min_id")
        # Sites without a hit stay in, with nothing found, and go on to the next level.
        level = pending.unionByName(hits, allowMissingColumns=True).groupBy(*site).agg(
            F.min(F.when(F.col("d").isNotNull(), F.struct("d", "h_min_id"))).alias("_b")).checkpoint(eager=True)
        best = level.filter(F.col("_b").isNotNull()).select(
            *site, F.col("_b.d").alias("nearest_distance_m"), F.col("_b.h_min_id").alias("nearest_id"))
        found = best if found is None else found.unionByName(best)
        pending = level.filter(F.col("_b").isNull()).select(*site)
        if wide or pending.isEmpty():
            break
        few = fits(pending, FEW_SITES)
        radius *= factor
    shared = _shared_sites(points, sites.filter(F.col("_n") > 1), site, id_col)
    answers = found.unionByName(shared, allowMissingColumns=True)
    out = points.dropna(subset=site).join(answers, site, "left")
    shared_id = F.when(
        (F.col(id_col) == F.col("_min1")) & (F.col("_cnt_min") == 1), F.col("_min2")
    ).otherwise(F.col("_min1"))
    return out.select(
        *points.columns,
        F.when(F.col("_cnt_min").isNotNull(), shared_id).otherwise(F.col("nearest_id")).alias("nearest_id"),
        F.when(F.col("_cnt_min").isNotNull(), F.lit(0.0)).otherwise(F.col("nearest_distance_m")).alias("nearest_distance_m"),
    )
