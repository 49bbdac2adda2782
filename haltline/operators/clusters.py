"""Cluster numbering and the most-used flag of the stop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haltline.config import EARTH_RADIUS_M
from haltline.functions.geo import has_finite_point
from haltline.functions.usage import usable_usage
from haltline.operators.joins import small_side
from haltline.operators.linkage import TASK_LINKS, complete_linkage_sites
from haltline.operators.proximity import sites
from haltline.operators.routing import InvalidCoordinateError


def group_sizes(rows: DataFrame, group: str = "integration") -> DataFrame:
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows"))


def bad_coordinates(rows: DataFrame, group: str = "integration") -> DataFrame:
    """Rows with a null or non-finite coordinate in groups of two or more rows."""
    sizes = small_side(group_sizes(rows, group).filter(F.col("group_rows") >= 2))
    return rows.filter(~has_finite_point(F.col("latitude"), F.col("longitude"))).join(
        sizes, group, "left_semi"
    )


def check_coordinates(rows: DataFrame, group: str = "integration") -> None:
    bad = bad_coordinates(rows, group)
    if not bad.isEmpty():
        names = [r[group] for r in bad.select(group).distinct().collect()]
        raise InvalidCoordinateError(
            "null or non-finite coordinates where clustering needs them, in: "
            + ", ".join(sorted(str(n) for n in names))
        )


def number_clusters(labels: DataFrame, group: str = "integration", key: str = "cluster",
                    buckets: int = 1024) -> DataFrame:
    """Dense cluster ids 0..k-1 per group, without sorting a whole group in one task.

    Cluster keys are hashed into buckets per group; a tiny table of bucket
    sizes gives each bucket its offset, and ids are ranked inside each
    bucket.  Returns group, key, cluster_id.
    """
    reps = labels.select(group, key).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(key), F.lit(buckets))
    )
    counts = reps.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.sum("_n").over(Window.partitionBy(group).orderBy("_b")) - F.col("_n"),
    ).select(group, "_b", "_off")
    ranked = reps.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group, "_b").orderBy(key))
    )
    return ranked.join(small_side(offsets), [group, "_b"]).select(
        group, key, (F.col("_off") + F.col("_rn") - 1).cast("long").alias("cluster_id"),
    )


def assign_clusters(rows: DataFrame, threshold_m: float, group: str = "integration",
                    radius_m: float = EARTH_RADIUS_M, task_links: int = TASK_LINKS,
                    max_rounds: int = 64, with_size: bool = False) -> DataFrame:
    """Rows plus cluster_id (and cluster_size when asked).

    A group with a single row gets cluster 0 whatever its coordinates;
    all other rows need finite coordinates (see check_coordinates).
    """
    sizes = small_side(group_sizes(rows, group))
    site_df = sites(rows, [group])
    labels = complete_linkage_sites(site_df, [group], threshold_m, radius_m, task_links,
                                    max_rounds=max_rounds)
    numbered = number_clusters(labels, group)
    site_ids = labels.join(numbered, [group, "cluster"]).select(
        group, "latitude", "longitude", "cluster_id"
    ).checkpoint(eager=True)
    out = (
        rows.join(sizes, group)
        .join(site_ids, [group, "latitude", "longitude"], "left")
        .withColumn(
            "cluster_id",
            F.when(F.col("group_rows") == 1, F.lit(0).cast("long")).otherwise(F.col("cluster_id")),
        )
    )
    if with_size:
        cs = out.groupBy(group, "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
        out = out.join(cs, [group, "cluster_id"])
    return out


def assign_and_flag(rows: DataFrame, threshold_m: float, group: str = "integration",
                    radius_m: float = EARTH_RADIUS_M, task_links: int = TASK_LINKS,
                    max_rounds: int = 64) -> DataFrame:
    """Rows plus cluster_id and keep_flag, with the rows shuffled only once.

    Equal to ``flag_most_used(assign_clusters(rows, ...))`` when every row of
    a group of two or more rows has finite coordinates (see check_coordinates).
    Each site's largest usable usage comes out of the same aggregation that
    collapses rows to sites, and the cluster maximum is taken over sites, so
    the single row-level join brings in cluster id and cluster maximum together.
    """
    usable = usable_usage(F.col("usageFactor"))
    sizes = small_side(group_sizes(rows, group))
    site_df = (
        rows.filter(has_finite_point(F.col("latitude"), F.col("longitude")))
        .groupBy(group, "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("members"), F.max(usable).alias("_site_top"))
        .checkpoint(eager=True)
    )
    labels = complete_linkage_sites(site_df, [group], threshold_m, radius_m, task_links, max_rounds=max_rounds,
                                    carry=("_site_top",))
    tops = labels.groupBy(group, "cluster").agg(F.max("_site_top").alias("_top"))
    site_info = labels.join(number_clusters(tops, group).join(tops, [group, "cluster"]), [group, "cluster"]) \
        .select(group, "latitude", "longitude", "cluster_id", "_top").checkpoint(eager=True)
    lone = F.col("group_rows") == 1
    return (
        rows.join(sizes, group)
        .join(site_info, [group, "latitude", "longitude"], "left")
        .withColumn("cluster_id", F.when(lone, F.lit(0).cast("long")).otherwise(F.col("cluster_id")))
        .withColumn("keep_flag", F.when(lone, F.lit(True)).otherwise(
            F.coalesce(usable == F.col("_top"), F.lit(False))))
        .drop("_top")
    )


def flag_most_used(clustered: DataFrame, group: str = "integration") -> DataFrame:
    """keep_flag: usage equals its cluster's largest usable usage; lone group rows are true.

    The cluster maximum is a grouped aggregate joined back, so a very large
    cluster is combined map-side instead of being buffered in one window task.
    """
    usable = usable_usage(F.col("usageFactor"))
    top = clustered.groupBy(group, "cluster_id").agg(F.max(usable).alias("_top"))
    return (
        clustered.join(top, [group, "cluster_id"])
        .withColumn(
            "keep_flag",
            F.when(F.col("group_rows") == 1, F.lit(True)).otherwise(
                F.coalesce(usable == F.col("_top"), F.lit(False))
            ),
        )
        .drop("_top")
    )
