"""Why the feed looks as it does: which rule kept a stop out, what stands in for it, and how clusters came about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haltline.config import FeedConfig
from haltline.functions.geo import haversine_m
from haltline.functions.usage import passes_usage
from haltline.operators import clusters, routing
from haltline.operators.joins import small_side
from haltline.operators.linkage import complete_linkage_sites, farthest, outlines
from haltline.operators.matching import lasting_numbers
from haltline.operators.proximity import touching
from haltline.plans.feed import stages, stop_feed_full
from haltline.schemas import CANDIDATE_COLUMNS, FEED_COLUMNS
from haltline.session import checkpoint_root
from haltline.sources.tables import Inputs

CLUSTER = ["integration", "cluster"]
PLACE = ["integration", "latitude", "longitude"]


def stop_routing_verdicts(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Every stop record with each integration of its mode, and the first rule that keeps it out, or ``in_feed``."""
    rules, stops = inputs.integration_rules, stages(inputs, cfg).extract
    # A record's providers are gathered before it meets the rules, so it is shuffled once and not for every integration.
    records = stops.groupBy(*CANDIDATE_COLUMNS).agg(F.collect_set("provider_name").alias("_providers"))
    # Few types exist, so each is held against the rules once and records join by their type.
    types = stops.select("positionType").distinct().withColumnRenamed("positionType", "_type")
    allowed = routing.permitted_providers(inputs.integration_providers).groupBy("integration").agg(
        F.collect_set("provider_name").alias("_permitted"))
    by_type = small_side(types.join(F.broadcast(rules), F.col("_type").startswith(F.col("mode"))).groupBy(
        F.col("_type").alias("positionType"), "integration").agg(
        *(F.any_value(c).alias(c) for c in ("mode", "countries", "skip_usage_filter"))).join(allowed, "integration", "left"))
    records = records.join(by_type, "positionType").withColumn(
        "permitted", F.coalesce(F.arrays_overlap("_providers", "_permitted"), F.lit(False)))
    used = passes_usage(F.col("skip_usage_filter"), F.col("mode"), F.col("country_name"), F.col("bookingCountYearly"),
                        F.col("usageFactor"), cfg.booking_override)
    in_country = F.coalesce(F.array_contains("countries", F.col("country_name")), F.lit(False))
    verdict = F.when(~in_country, "country").when(~F.col("permitted"), "provider").when(
        F.coalesce(used, F.lit(False)), "in_feed").otherwise("usage")
    return records.select(*CANDIDATE_COLUMNS, "integration", verdict.alias("verdict"))


def duplicate_stop_redirects(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """For each stop of an integration that no flagged row has, the nearest flagged stop of its clusters.

    Places are compared, not rows, and only within a cluster.
    """
    feed = stop_feed_full(inputs, cfg).checkpoint(eager=True)
    stop, place = ["integration", "stop_id"], ["integration", "cluster_id", "latitude", "longitude"]
    kept = feed.filter("keep_flag")
    left = feed.join(kept.select(*stop).distinct(), stop, "left_anti").select(*stop, "cluster_id", "latitude", "longitude").distinct()
    targets = kept.groupBy(*place).agg(F.min("stop_id").alias("target_stop_id")).select(
        "integration", "cluster_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "target_stop_id")
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"), cfg.earth_radius_m)
    nearest = left.select(*place).distinct().join(targets, ["integration", "cluster_id"]).groupBy(*place).agg(
        F.min(F.struct(distance.alias("distance_m"), "target_stop_id")).alias("_nearest"))
    return left.join(nearest, place, "left").groupBy(*stop).agg(F.min("_nearest").alias("_nearest")).select(
        *stop, "_nearest.target_stop_id", "_nearest.distance_m")


def cluster_merge_trace(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The distance of every merge, cluster by cluster, and the distances that kept close clusters apart."""
    checkpoint_root(inputs.positions.sparkSession)
    kept = stages(inputs, cfg).kept.checkpoint(eager=True)
    clusters.check_coordinates(kept)
    rows = kept.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("members"), F.min("stop_id").alias("lowest")).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).checkpoint(eager=True)
    labels = complete_linkage_sites(rows, ["integration"], cfg.threshold_m, cfg.earth_radius_m, cfg.task_links, cfg.max_rounds)
    places = labels.join(rows, PLACE).checkpoint(eager=True)
    stats = places.groupBy(*CLUSTER).agg(F.min("lowest").alias("min_stop_id"), F.sum("members").alias("size"),
                                         F.sum(F.col("members") - 1).alias("_same_place")).checkpoint(eager=True)

    # Rows at one place merge first, at 0; then places merge, in the order of their distances.
    before = Window.partitionBy(*CLUSTER).orderBy("sid").rowsBetween(Window.unboundedPreceding, -1)
    same_place = places.withColumn("_before", F.coalesce(F.sum(F.col("members") - 1).over(before), F.lit(0))).filter(
        "members > 1").select(*CLUSTER, F.explode(F.sequence(F.lit(1), F.col("members") - 1)).alias("_k"), "_before").select(
        *CLUSTER, (F.col("_before") + F.col("_k")).alias("step"), F.lit(0.0).alias("distance_m"))
    across = places.filter(F.col("merged_m").isNotNull()).select(
        *CLUSTER, F.row_number().over(Window.partitionBy(*CLUSTER).orderBy("merged_m", "sid")).alias("_k"), "merged_m").join(
        stats.select(*CLUSTER, "_same_place"), CLUSTER).select(
        *CLUSTER, (F.col("_same_place") + F.col("_k")).alias("step"), F.col("merged_m").alias("distance_m"))
    columns = ["integration", "outcome", "min_stop_id", "size", "step", "other_min_stop_id", "distance_m"]
    merged = same_place.unionByName(across).join(stats, CLUSTER).withColumns(
        {"outcome": F.lit("merged"), "other_min_stop_id": F.lit(None).cast("long")}).select(*columns)

    outer = outlines(places.withColumn("outer", F.array(F.struct("sid", "latitude", "longitude"))), ["integration"]).join(
        stats, CLUSTER).checkpoint(eager=True)
    close = touching(places, ["integration"], "cluster", cfg.threshold_m, cfg.earth_radius_m)
    sides = [outer.select("integration", F.col("cluster").alias(s), F.col("outer").alias(f"{s}_outer"),
                          F.struct("min_stop_id", "size").alias(f"{s}_stats")) for s in "ab"]
    apart = close.join(sides[0], ["integration", "a"]).join(sides[1], ["integration", "b"]).select(
        "integration", farthest("a_outer", "b_outer", cfg.earth_radius_m).alias("far"), "a_stats", "b_stats").select(
        "integration", "far.distance_m", F.explode(F.array(F.struct(F.col("a_stats").alias("own"), F.col("b_stats").alias("other")),
                                                    F.struct(F.col("b_stats").alias("own"), F.col("a_stats").alias("other")))).alias("_pair"))
    return merged.unionByName(apart.select(
        "integration", F.lit("apart").alias("outcome"), "_pair.own.min_stop_id", "_pair.own.size", F.lit(None).cast("long").alias("step"),
        F.col("_pair.other.min_stop_id").alias("other_min_stop_id"), "distance_m"))


def stable_cluster_feed(inputs: Inputs, published: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The feed with the numbers that its clusters have in ``published``, and ``previous_cluster_id``, null for new ones."""
    feed = stop_feed_full(inputs, cfg).select(*FEED_COLUMNS).checkpoint(eager=True)
    numbers = lasting_numbers(feed, published)
    return feed.join(numbers, ["integration", "cluster_id"]).withColumn("cluster_id", F.col("lasting_id")).select(
        *FEED_COLUMNS, "previous_cluster_id")
