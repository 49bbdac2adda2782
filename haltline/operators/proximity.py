"""Radius self-join: every pair of points closer than a threshold.

Points are first collapsed to *sites*: one row per distinct (group,
latitude, longitude).  Rows at one site are always at distance 0, so they
never need a distance computation, and placeholder points such as (0, 0)
cannot explode the pair count of the clustering.

Sites are bucketed into Earth-centred cubes whose side is four times the
chord of the threshold.  Along each axis a point lies within one chord of at
most one of its cube's faces, so each point is copied to the cubes its
threshold ball reaches ("probe" side; 8 at most and mostly one to four), joined
with the one cube each other point lives in ("home" side) on a hash of (group, cube) and the group, and
the haversine distance is tested only for those candidates.  A pair is found exactly once, from its
smaller end, so no pair is lost and none is repeated.  A hot cube (a dense
hub) is a skewed join key that adaptive execution splits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haltline.config import EARTH_RADIUS_M
from haltline.functions.geo import chord_of_arc, has_finite_point, haversine_m, unit_vector
from haltline.operators.joins import small_side

# Relative widening of the cube side, far above the rounding error of the unit vectors.
_PAD = 1e-6
# Side of a cube in chords of the threshold.
_CHORDS = 4.0
# The same where crowded places are searched: more copies of a site, but fewer others to compare it with.
_CLOSE_CHORDS = 2.0
# Rows of a cube that one task holds against all of the cube's other rows.
BLOCK_ROWS = 4000


def sites(points: DataFrame, group: list[str]) -> DataFrame:
    """Distinct (group..., latitude, longitude) with finite coordinates, plus member count."""
    return (
        points.filter(has_finite_point(F.col("latitude"), F.col("longitude")))
        .groupBy(*group, "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def _cells(threshold_m: float, radius_m: float, chords: float = _CHORDS) -> tuple[float, Column, Column, Column]:
    side = chords * chord_of_arc(threshold_m, radius_m) * (1.0 + _PAD) + 1e-12
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return side, x / side, y / side, z / side


def cube_within(threshold_m: float, radius_m: float = EARTH_RADIUS_M, parts: int = 1) -> Column:
    """The cube that a site is in, of those so small that all of a cube's sites are closer than ``threshold_m / parts``."""
    _, gx, gy, gz = _cells(threshold_m, radius_m, (1.0 - 1e-3) / (math.sqrt(3.0) * parts))
    return F.struct(F.floor(gx).alias("x"), F.floor(gy).alias("y"), F.floor(gz).alias("z"))


def neighbour_cubes(site_df: DataFrame, threshold_m: float, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Each site with its cube (cx, cy, cz); sites closer than ``threshold_m`` are in one cube or in neighbouring ones."""
    return _in_cubes(site_df, threshold_m, radius_m, 1.0).drop("gx", "gy", "gz")


def crowding(site_df: DataFrame, group: list[str], threshold_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """How many sites of its group a site has in its cube for ``threshold_m``, itself included, on average."""
    _, gx, gy, gz = _cells(threshold_m, radius_m)
    cubes = site_df.groupBy(*group, F.floor(gx), F.floor(gy), F.floor(gz)).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0


def _in_cubes(site_df: DataFrame, threshold_m: float, radius_m: float, chords: float = _CHORDS) -> DataFrame:
    """Each site's place on the grid (gx, gy, gz) and its cube (cx, cy, cz)."""
    _, gx, gy, gz = _cells(threshold_m, radius_m, chords)
    return site_df.withColumns({"gx": gx, "gy": gy, "gz": gz}).withColumns(
        {"cx": F.floor("gx"), "cy": F.floor("gy"), "cz": F.floor("gz")})


def _reached(cubed: DataFrame, chords: float = _CHORDS) -> DataFrame:
    """Each site once for each of the cubes that hold all sites within its threshold, in cx, cy and cz."""
    for g, c in (("gx", "cx"), ("gy", "cy"), ("gz", "cz")):
        place = F.col(g) - F.col(c)
        steps = F.when(place < 1 / chords, F.array(F.lit(0), F.lit(-1))).when(
            place >= 1 - 1 / chords, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        cubed = cubed.withColumn("_step", F.explode(steps)).withColumn(c, F.col(c) + F.col("_step"))
    return cubed.drop("_step", "gx", "gy", "gz")


def _can_hold(place: list[Column], side: float, chords: float) -> Column:
    """Whether the cube (cx, cy, cz) can hold a site within the threshold of a place on the grid.

    The cube has to be near enough, and the Earth's surface has to pass through it.
    """
    middle = [F.col(c) + 0.5 for c in ("cx", "cy", "cz")]
    gap = sum(F.pow(F.greatest(F.abs(m - p) - 0.5, F.lit(0.0)), 2) for m, p in zip(middle, place))
    # The squared distances of its nearest and farthest corner from the Earth's centre are this far from that of its middle.
    spread = sum(F.abs(m) for m in middle)
    off_surface = F.abs(sum(m * m for m in middle) + 0.75 - 1 / side ** 2)
    return (gap <= 1 / chords ** 2) & (off_surface <= spread + 1e-9 / side ** 2)


def home_cubes(site_df: DataFrame, threshold_m: float, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Each site with the one cube (cx, cy, cz) it is in, of those that ``cubes_in_reach`` names."""
    return _in_cubes(site_df, threshold_m, radius_m, _CLOSE_CHORDS).drop("gx", "gy", "gz")


def cubes_in_reach(site_df: DataFrame, threshold_m: float, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Each site once for each cube (cx, cy, cz) that can hold a site within the threshold, with its place on the grid (ax, ay, az)."""
    side = _cells(threshold_m, radius_m, _CLOSE_CHORDS)[0]
    placed = _in_cubes(site_df, threshold_m, radius_m, _CLOSE_CHORDS).withColumns({"ax": F.col("gx"), "ay": F.col("gy"), "az": F.col("gz")})
    return _reached(placed, _CLOSE_CHORDS).filter(_can_hold([F.col("ax"), F.col("ay"), F.col("az")], side, _CLOSE_CHORDS))


def estimated_row_pairs(site_df: DataFrame, group: list[str], threshold_m: float, sample: int = 2000,
                        radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """group..., pairs and standard_error: how many row pairs are under the threshold, estimated from some sites.

    ``site_df`` comes from ``sites``.  Pairs at one site are counted.  For the rest about ``sample`` sites of each group
    look for their neighbours.  A site is taken with a chance in proportion to the rows in its reach, so crowded places are not
    missed and each taken site adds at most twice the group's rows in reach over ``sample``.  Groups of few sites are counted whole.
    """
    cubed = _in_cubes(site_df, threshold_m, radius_m, _CLOSE_CHORDS)
    cube = [*group, "cx", "cy", "cz"]
    held = cubed.groupBy(*cube).agg(F.sum("members").alias("held"))
    reach = _reached(cubed, _CLOSE_CHORDS).join(held, cube).groupBy(*group, "latitude", "longitude", "members").agg(
        (F.col("members") * F.sum("held")).cast("double").alias("weight")).checkpoint(eager=True)
    totals = reach.groupBy(*group).agg(F.sum("weight").alias("total"),
                                       F.sum(F.col("members") * (F.col("members") - 1) / 2).alias("same_site"))
    chance = F.least(F.lit(1.0), F.lit(float(sample)) * F.col("weight") / F.col("total"))
    draw = F.pmod(F.xxhash64(*group, "latitude", "longitude"), F.lit(1 << 30)) / float(1 << 30)
    taken = reach.join(F.broadcast(totals), group).withColumn("chance", chance).filter(draw < F.col("chance"))
    probes = _reached(_in_cubes(taken, threshold_m, radius_m, _CLOSE_CHORDS), _CLOSE_CHORDS).select(
        *cube, "chance", "members", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    home = cubed.select(*cube, F.col("members").alias("others"), "latitude", "longitude")
    other = (F.col("a_lat") != F.col("latitude")) | (F.col("a_lon") != F.col("longitude"))
    near = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"), radius_m) < F.lit(float(threshold_m))
    found = probes.join(home, cube).filter(other & near).groupBy(*group, "a_lat", "a_lon", "chance", "members").agg(
        (F.col("members") * F.sum("others") / 2).alias("pairs"))
    share = F.col("pairs") / F.col("chance")
    sums = found.groupBy(*group).agg(F.sum(share).alias("across"),
                                     F.sqrt(F.sum((1 - F.col("chance")) * share * share)).alias("error"))
    return totals.join(sums, group, "left").select(
        *group, (F.col("same_site") + F.coalesce("across", F.lit(0.0))).alias("pairs"),
        F.coalesce("error", F.lit(0.0)).alias("standard_error"))


def site_pairs(site_df: DataFrame, group: list[str], threshold_m: float,
               radius_m: float = EARTH_RADIUS_M, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Unordered pairs of distinct sites of one group strictly closer than ``threshold_m``.

    Output: group..., a_lat, a_lon, b_lat, b_lon, distance_m, with (a_lat, a_lon) < (b_lat, b_lon), and
    each column in ``carry`` as ``a_`` and ``b_`` followed by its name.
    """
    base = _in_cubes(site_df.select(*group, "latitude", "longitude", *carry), threshold_m, radius_m)
    # One number that tells nearly all rows apart is quick to sort by.  Cubes that share it are told apart by the distance.
    cube = F.xxhash64(*group, "cx", "cy", "cz").alias("_cube")
    probe = _reached(base).select(
        *group, F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
        *[F.col(c).alias(f"a_{c}") for c in carry], cube,
    )
    home = base.select(
        *group, F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
        *[F.col(c).alias(f"b_{c}") for c in carry], cube,
    )
    joined = probe.join(home, ["_cube", *group])
    ordered = F.struct("a_lat", "a_lon") < F.struct("b_lat", "b_lon")
    # Points are at least as far apart as their latitudes, which are quick to compare.
    level = F.col("b_lat") - F.col("a_lat") <= math.degrees(threshold_m / radius_m) * (1.0 + _PAD) + 1e-12
    dist = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), radius_m)
    return (
        joined.filter(ordered & level)
        .withColumn("distance_m", dist)
        .filter(F.col("distance_m") < F.lit(float(threshold_m)))
        .select(*group, "a_lat", "a_lon", "b_lat", "b_lon", "distance_m",
                *[f"a_{c}" for c in carry], *[f"b_{c}" for c in carry])
    )


def touching(site_df: DataFrame, group: list[str], label: str, threshold_m: float,
             radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """group..., a, b: pairs of labels, a < b, that have two sites strictly closer than ``threshold_m``.

    In each small cube one site of a label stands for the others, so how many pairs are compared does not follow
    from how crowded a place is.  Only labels whose standing sites are just too far apart have all their sites
    there compared.  ``site_df`` holds distinct sites, each with one label.
    """
    parts = 8
    placed = site_df.select(*group, label, "latitude", "longitude", cube_within(threshold_m, radius_m, parts).alias("spot"))
    spots = placed.groupBy(*group, label, "spot").agg(
        F.min(F.struct("latitude", "longitude")).alias("_first"), F.count(F.lit(1)).alias("held")).select(
        *group, label, "spot", "held", "_first.*")
    a_first = F.col(f"a_{label}") < F.col(f"b_{label}")
    ends = [F.struct(F.col(f"{s}_{label}").alias("label"), F.col(f"{s}_spot").alias("spot")) for s in "ab"]
    close = site_pairs(spots, group, threshold_m * (1.0 + 2.0 / parts), radius_m, carry=[label, "spot", "held"]).filter(
        F.col(f"a_{label}") != F.col(f"b_{label}")).select(
        *group, F.when(a_first, ends[0]).otherwise(ends[1]).alias("one"), F.when(a_first, ends[1]).otherwise(ends[0]).alias("two"),
        "distance_m", (F.col("a_held") + F.col("b_held")).alias("held")).select(
        *group, F.col("one.label").alias("a"), F.col("one.spot").alias("a_spot"),
        F.col("two.label").alias("b"), F.col("two.spot").alias("b_spot"), "distance_m", "held").checkpoint(eager=True)
    near = F.lit(float(threshold_m))
    pair = [*group, "a", "b"]
    sure = close.filter(F.col("distance_m") < near).select(*pair).distinct().checkpoint(eager=True)
    sides = [placed.select(*group, F.col(label).alias(s), F.col("spot").alias(f"{s}_spot"), F.col("latitude").alias(f"{s}_lat"),
                           F.col("longitude").alias(f"{s}_lon")) for s in "ab"]
    rest = close.filter("held > 2").join(sure, pair, "left_anti").join(sides[0], [*group, "a", "a_spot"]).join(
        sides[1], [*group, "b", "b_spot"]).filter(
        haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), radius_m) < near)
    return sure.unionByName(rest.select(*pair).distinct())


def close_rows(left: DataFrame, right: DataFrame, group: list[str], threshold_m: float,
               radius_m: float = EARTH_RADIUS_M, few: bool = False, once: bool = False) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` of its group strictly closer than ``threshold_m``.

    Both hold finite ``latitude`` and ``longitude``, returned as a_lat, a_lon, b_lat and b_lon with distance_m; the names of
    their other columns differ.  Pairs leave the join as they are found and are never shuffled, so disk follows
    the rows and not the pairs.  The rows of a crowded cube are dealt to several tasks.  With ``few``, ``left`` is known to be
    so small that every task gets all of it, and ``right`` stays where it is.  With ``once``, both hold the same rows, numbered
    from 0 on in _row_a and _row_b, and each pair of two rows comes once.
    """
    # The cube comes first, as numbers are quicker to sort by than names.
    cube = ["cx", "cy", "cz", *group]
    side = _cells(threshold_m, radius_m, _CLOSE_CHORDS)[0]
    probe = cubes_in_reach(left.withColumn("_deal", F.xxhash64(*left.columns)), threshold_m, radius_m).withColumnsRenamed(
        {"latitude": "a_lat", "longitude": "a_lon"})
    if once:
        # A pair in two cubes is found in the later one, and a pair in one cube from its lower row.
        here, own = F.struct("cx", "cy", "cz"), F.struct(F.floor("ax"), F.floor("ay"), F.floor("az"))
        probe = probe.filter(here >= own).withColumn("_row_a", F.when(here == own, F.col("_row_a")).otherwise(F.lit(-1)))
    home = _in_cubes(right, threshold_m, radius_m, _CLOSE_CHORDS).withColumnsRenamed(
        {"latitude": "b_lat", "longitude": "b_lon", "gx": "bx", "gy": "by", "gz": "bz"})
    if few:
        joined = home.join(F.broadcast(probe.drop("_deal")), cube)
    else:
        crowds = small_side(probe.groupBy(*cube).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")).filter("_blocks > 1")
                            .checkpoint(eager=True))
        blocks = F.coalesce("_blocks", F.lit(1))
        probe = probe.join(crowds, cube, "left").withColumn("_block", F.pmod("_deal", blocks)).drop("_blocks", "_deal")
        home = home.join(crowds, cube, "left").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("_blocks")
        joined = probe.join(home, [*cube, "_block"])
    # The straight line between two points is quick to compare.  It leaves few pairs whose distance has to be compared as well.
    line = sum((F.col(f"a{c}") - F.col(f"b{c}")) * (F.col(f"a{c}") - F.col(f"b{c}")) for c in "xyz")
    surely = max(chord_of_arc(threshold_m, radius_m) * (1.0 - _PAD) - 1e-12, 0.0) / side
    distance = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), radius_m)
    near = (line <= 1 / _CLOSE_CHORDS ** 2) & ((line < surely ** 2) | (distance < F.lit(float(threshold_m))))
    if once:
        near = (F.col("_row_a") < F.col("_row_b")) & near
    return joined.filter(near).withColumn("distance_m", distance).drop(
        "cx", "cy", "cz", "_block", "ax", "ay", "az", "bx", "by", "bz")


def nearby_row_pairs(points: DataFrame, group: list[str], threshold_m: float,
                     carry: list[str], radius_m: float = EARTH_RADIUS_M, repeats: bool = True) -> DataFrame:
    """Unordered pairs of distinct rows of one group closer than ``threshold_m``.

    Rows at identical coordinates pair at distance 0.  ``carry`` columns are
    returned with ``_a`` / ``_b`` suffixes.  The pair count is the output
    itself, so it is quadratic in the number of rows close together.
    Without ``repeats``, no two rows of ``points`` are equal, which saves a shuffle.
    """
    finite = points.filter(has_finite_point(F.col("latitude"), F.col("longitude")))
    rows = (finite.distinct() if repeats else finite).select(
        *group, "latitude", "longitude", *carry, F.monotonically_increasing_id().alias("_row")).checkpoint(eager=True)
    sides = [rows.withColumnsRenamed({c: f"{c}_{s}" for c in [*carry, "_row"]}) for s in "ab"]
    return close_rows(*sides, group, threshold_m, radius_m, once=True).select(
        *group, "a_lat", "a_lon", "b_lat", "b_lon", "distance_m", *[f"{c}_a" for c in carry], *[f"{c}_b" for c in carry])
