"""One-to-one matching of today's clusters with those of an earlier feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.operators.clusters import number_clusters
from haltline.operators.components import ConvergenceError


def best_pairs(pairs: DataFrame, group: list[str], left: str, right: str, order: list[str], max_rounds: int = 1000) -> DataFrame:
    """The pairs that remain when the first of all is taken again and again, without those that share an end with it.

    ``order`` are the columns that say which pair comes first; with both ends they leave no ties.  A pair that
    comes first for both of its ends is taken whatever the others do, so each round takes all such pairs at once.
    """
    rank = F.struct(*order, left, right)
    open_ = pairs.withColumn("_rank", rank).checkpoint(eager=True)
    taken = None
    for _ in range(max_rounds):
        if open_.isEmpty():
            return (open_ if taken is None else taken).select(*pairs.columns)
        first_left = open_.groupBy(*group, left).agg(F.min("_rank").alias("_first_left"))
        first_right = open_.groupBy(*group, right).agg(F.min("_rank").alias("_first_right"))
        found = open_.join(first_left, [*group, left]).join(first_right, [*group, right]).filter(
            (F.col("_rank") == F.col("_first_left")) & (F.col("_rank") == F.col("_first_right"))
        ).select(*pairs.columns).checkpoint(eager=True)
        taken = found if taken is None else taken.unionByName(found)
        open_ = open_.join(found.select(*group, left), [*group, left], "left_anti").join(
            found.select(*group, right), [*group, right], "left_anti").checkpoint(eager=True)
    raise ConvergenceError(f"clusters were not matched in {max_rounds} rounds")


def lasting_numbers(new: DataFrame, published: DataFrame, group: str = "integration") -> DataFrame:
    """group, cluster_id, ``lasting_id`` and ``previous_cluster_id`` of every new cluster.

    Both inputs have group, cluster_id and stop_id.  Clusters that share most stop ids are matched first; on
    ties the smaller published number, then the new cluster with the smaller lowest stop id.  An unmatched
    cluster gets a number above all published ones of its group.
    """
    stops = new.select(group, "cluster_id", "stop_id").distinct()
    before = published.filter(F.col("cluster_id").isNotNull()).select(
        group, F.col("cluster_id").alias("previous_cluster_id"), "stop_id").distinct()
    lowest = stops.groupBy(group, "cluster_id").agg(F.min("stop_id").alias("lowest"))
    shared = stops.join(before, [group, "stop_id"]).groupBy(group, "cluster_id", "previous_cluster_id").agg(
        (-F.count(F.lit(1))).alias("overlap")).join(lowest, [group, "cluster_id"])
    matched = best_pairs(shared, [group], "previous_cluster_id", "cluster_id",
                         ["overlap", "previous_cluster_id", "lowest"]).select(group, "cluster_id", "previous_cluster_id")
    others = number_clusters(lowest.join(matched, [group, "cluster_id"], "left_anti").withColumnRenamed("cluster_id", "cluster"), group)
    used = before.groupBy(group).agg(F.greatest(F.max("previous_cluster_id"), F.lit(-1)).alias("_most"))
    added = others.join(used, group, "left").select(
        group, F.col("cluster").alias("cluster_id"),
        (F.coalesce("_most", F.lit(-1)) + 1 + F.col("cluster_id")).cast("long").alias("lasting_id"),
        F.lit(None).cast("long").alias("previous_cluster_id"))
    return matched.select(group, "cluster_id", F.col("previous_cluster_id").alias("lasting_id"), "previous_cluster_id").unionByName(added)
