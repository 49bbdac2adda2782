"""Reports derived from the feed and its stages.

These answer operational questions (which integration would fail, how
clusters look, which records overlap) with grouped aggregates over the same
lazy stages the feed is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haltline.config import FeedConfig
from haltline.functions.geo import has_finite_point, haversine_m
from haltline.functions.usage import passes_usage, usable_usage
from haltline.operators import clusters, routing
from haltline.operators.components import connected_components
from haltline.operators.joins import fits, small_side
from haltline.operators.linkage import farthest, linkage_levels, outlines
from haltline.operators.nearest import nearest_other
from haltline.operators.proximity import close_rows, cube_within, estimated_row_pairs, nearby_row_pairs, sites, touching
from haltline.plans.feed import clustered_feed, stages
from haltline.schemas import CANDIDATE_COLUMNS, FEED_COLUMNS
from haltline.session import checkpoint_root
from haltline.sources.tables import Inputs

# Places of stops with several, counted once for each row that lists them, up to which these rows are sent to every task.
FEW_PLACES = 50_000


def _finite(df: DataFrame) -> DataFrame:
    return df.filter(has_finite_point(F.col("latitude"), F.col("longitude")))


def empty_integration_check(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    routing.require_rules(inputs.integration_rules)
    kept = stages(inputs, cfg).kept
    return routing.channels_without_rows(kept, inputs.integration_rules)


def candidate_coordinate_check(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    kept = stages(inputs, cfg).kept
    return clusters.bad_coordinates(kept).select(
        "integration", "stop_id", "stop_name", "latitude", "longitude", "country_name"
    )


def nearby_stop_pairs(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    checkpoint_root(inputs.positions.sparkSession)
    # Candidates differ from each other, unless an integration has several rules.  The pair search materialises them.
    repeats = not inputs.integration_rules.groupBy("integration").count().filter("count > 1").isEmpty()
    pairs = nearby_row_pairs(_finite(stages(inputs, cfg).kept), ["integration"], cfg.threshold_m, ["stop_id"], cfg.earth_radius_m, repeats)
    # Orient each pair canonically: the end with the smaller (stop_id, latitude, longitude) first.
    def end(i, lat, lon):
        return F.struct(F.col(i).alias("i"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))

    a = end("stop_id_a", "a_lat", "a_lon")
    b = end("stop_id_b", "b_lat", "b_lon")
    first = F.when(a <= b, a).otherwise(b)
    second = F.when(a <= b, b).otherwise(a)
    return pairs.select(
        "integration",
        first["i"].alias("stop_id_a"), first["lat"].alias("latitude_a"), first["lon"].alias("longitude_a"),
        second["i"].alias("stop_id_b"), second["lat"].alias("latitude_b"), second["lon"].alias("longitude_b"),
        "distance_m",
    )


def proximity_components(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Connected components of the under-threshold graph, numbered per integration."""
    checkpoint_root(inputs.positions.sparkSession)
    kept = _finite(stages(inputs, cfg).kept).checkpoint(eager=True)
    # Sites in one small cube are all linked, so cubes are connected instead of sites.
    site_df = sites(kept, ["integration"]).withColumn("cube", cube_within(cfg.threshold_m, cfg.earth_radius_m)).checkpoint(eager=True)
    linked = touching(site_df, ["integration"], "cube", cfg.threshold_m, cfg.earth_radius_m).checkpoint(eager=True)
    comps = connected_components(linked, ["integration"], cfg.max_rounds).withColumnRenamed("node", "cube")
    joined = site_df.join(comps, ["integration", "cube"], "left").withColumn("component", F.coalesce("component", "cube"))
    # The first site names the component.
    names = joined.groupBy("integration", "component").agg(
        F.to_json(F.min(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))).alias("cluster"))
    labels = joined.join(names, ["integration", "component"]).select("integration", "latitude", "longitude", "cluster")
    numbered = clusters.number_clusters(labels)
    site_ids = labels.join(numbered, ["integration", "cluster"]).select(
        "integration", "latitude", "longitude", F.col("cluster_id").alias("component_id")
    )
    rows = kept.join(site_ids, ["integration", "latitude", "longitude"])
    size = rows.groupBy("integration", "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return rows.join(size, ["integration", "component_id"]).select(
        "integration", "stop_id", "stop_name", "latitude", "longitude", "usageFactor",
        "component_id", "component_size",
    )


def stop_clusters(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    kept = stages(inputs, cfg).kept
    checkpoint_root(kept.sparkSession)
    kept = kept.checkpoint(eager=True)
    clusters.check_coordinates(kept)
    out = clusters.assign_clusters(kept, cfg.threshold_m, radius_m=cfg.earth_radius_m,
                                   task_links=cfg.task_links, max_rounds=cfg.max_rounds,
                                   with_size=True)
    return out.select("integration", "stop_id", "stop_name", "latitude", "longitude",
                      "usageFactor", "cluster_id", "cluster_size")


def threshold_sensitivity(inputs: Inputs, cfg: FeedConfig = FeedConfig(),
                          thresholds=(60, 90, 120, 150)) -> DataFrame:
    """Clusters per integration at several thresholds, each going on from the clusters of the one before."""
    kept = stages(inputs, cfg).kept
    checkpoint_root(kept.sparkSession)
    kept = kept.checkpoint(eager=True)
    clusters.check_coordinates(kept)
    site_df = sites(kept, ["integration"]).checkpoint(eager=True)
    lone = clusters.group_sizes(kept).filter(F.col("group_rows") == 1).select("integration")
    levels = linkage_levels(site_df, ["integration"], list(thresholds), cfg.earth_radius_m, cfg.task_links, cfg.max_rounds)
    out = None
    for t, labels in levels.items():
        counted = labels.select("integration", "cluster").distinct() \
            .groupBy("integration").agg(F.count(F.lit(1)).alias("clusters"))
        counted = counted.join(lone, "integration", "left_anti").unionByName(
            lone.select("integration", F.lit(1).cast("long").alias("clusters"))
        )
        counted = counted.select("integration", F.lit(int(t)).alias("threshold_m"), "clusters")
        out = counted if out is None else out.unionByName(counted)
    return out


def identical_coordinate_groups(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    kept = stages(inputs, cfg).kept.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        kept.groupBy("integration", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("stop_id").alias("stop_ids"))
        .filter(F.col("row_count") >= 2)
    )


def nearest_candidate_distance(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    checkpoint_root(inputs.positions.sparkSession)
    kept = _finite(stages(inputs, cfg).kept).select(
        "integration", "stop_id", "latitude", "longitude"
    ).checkpoint(eager=True)
    out = nearest_other(kept, ["integration"], "stop_id", radius_m=cfg.earth_radius_m)
    return out.select("integration", "stop_id", "latitude", "longitude",
                      F.col("nearest_id").alias("nearest_stop_id"), "nearest_distance_m")


def cross_mode_interchanges(inputs: Inputs, cfg: FeedConfig = FeedConfig(),
                            threshold_m: float = 120.0) -> DataFrame:
    """Train and bus stop ids of the extract closer than the threshold."""
    ext = _finite(stages(inputs, cfg).extract)
    kind = F.when(F.col("positionType").startswith("train"), F.lit("train")) \
        .when(F.col("positionType").startswith("bus"), F.lit("bus"))
    checkpoint_root(inputs.positions.sparkSession)
    places = ext.select("stop_id", "latitude", "longitude", kind.alias("kind")).filter(F.col("kind").isNotNull()).groupBy(
        "kind", "stop_id").agg(F.array_sort(F.collect_set(F.struct("latitude", "longitude"))).alias("places")).checkpoint(eager=True)
    train, bus = (places.filter(F.col("kind") == k).select(
        F.col("stop_id").alias(f"{k}_stop_id"), F.col("places").alias(f"{k}_places"), F.explode("places").alias("_place")).select(
        f"{k}_stop_id", f"{k}_places", "_place.*") for k in ("train", "bus"))
    (train_one, train_more), (bus_one, bus_more) = (
        (stops.filter(F.size(of) == 1).drop(of), stops.filter(F.size(of) > 1)) for stops, of in ((train, "train_places"), (bus, "bus_places")))
    # Nearly all stops have one place.  They are joined apart, as their pairs need no further look.
    single = close_rows(train_one, bus_one, [], threshold_m, cfg.earth_radius_m)
    # Stops with several places may meet more than once; the pair stays where its nearest places meet.
    def first_meeting(found: DataFrame) -> DataFrame:
        ends = [F.struct(F.col(f"{s}_lat").alias("latitude"), F.col(f"{s}_lon").alias("longitude")) for s in "ab"]
        nearest = F.array_min(F.transform("a_places", lambda p: F.array_min(F.transform("b_places", lambda q: F.struct(
            haversine_m(p["latitude"], p["longitude"], q["latitude"], q["longitude"], cfg.earth_radius_m).alias("d"),
            p.alias("p"), q.alias("q"))))))
        return found.filter((nearest["p"] == ends[0]) & (nearest["q"] == ends[1]))

    several = [first_meeting(close_rows(
        more.withColumnRenamed(f"{a}_places", "a_places"), others.withColumnRenamed(f"{b}_places", "b_places"), [], threshold_m,
        cfg.earth_radius_m, few=fits(more.select(F.explode(f"{a}_places")), FEW_PLACES)))
        for a, more, b, others in (("train", train_more, "bus", bus), ("bus", bus_more, "train", train.filter(F.size("train_places") == 1)))]
    pair = ["train_stop_id", "bus_stop_id", "distance_m"]
    return single.select(*pair).unionByName(several[0].select(*pair)).unionByName(several[1].select(*pair))


def _feed_full(inputs: Inputs, cfg: FeedConfig, validate: bool = True) -> DataFrame:
    st = stages(inputs, cfg)
    routing.require_rules(inputs.integration_rules)
    return clustered_feed(st.kept, inputs.integration_rules, cfg, validate)


def _cluster_stats(feed: DataFrame) -> DataFrame:
    return feed.groupBy("integration", "cluster_id").agg(
        F.min("stop_id").alias("min_stop_id"),
        F.count(F.lit(1)).alias("size"),
        F.max(usable_usage(F.col("usageFactor"))).alias("max_usage"),
        F.sum(F.col("keep_flag").cast("long")).alias("kept_rows"),
    )


def cluster_summary(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    feed = _feed_full(inputs, cfg).checkpoint(eager=True)
    stats = _cluster_stats(feed)
    places = _finite(feed).select("integration", F.col("cluster_id").alias("cluster"), "latitude", "longitude").distinct()
    # The two sites farthest apart are among the outermost ones.
    outer = F.array(F.struct(F.lit(0).cast("long").alias("sid"), "latitude", "longitude"))
    inside = outlines(places.withColumn("outer", outer), ["integration"]).select(
        "integration", F.col("cluster").alias("cluster_id"), farthest("outer", "outer", cfg.earth_radius_m)["distance_m"].alias("diameter_m"))
    return stats.join(inside, ["integration", "cluster_id"], "left").select(
        "integration", "min_stop_id", "size",
        F.coalesce("diameter_m", F.lit(0.0)).alias("diameter_m"), "max_usage", "kept_rows",
    )


def largest_clusters(inputs: Inputs, cfg: FeedConfig = FeedConfig(), k: int = 5) -> DataFrame:
    """Top-k clusters by size per integration (a rank filter Spark limits per partition)."""
    stats = _cluster_stats(_feed_full(inputs, cfg))
    w = Window.partitionBy("integration").orderBy(F.col("size").desc(), F.col("min_stop_id").asc())
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("integration", "rank", "size", "min_stop_id")
    )


def kept_feed_stops(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    return _feed_full(inputs, cfg).filter(F.col("keep_flag")).select(*FEED_COLUMNS)


def integration_feed_counts(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    rules = inputs.integration_rules
    routing.require_rules(rules)
    st = stages(inputs, cfg)
    checkpoint_root(rules.sparkSession)
    # Materialise the candidates once: both counts and the clustering read them,
    # so the positions are scanned a single time.
    candidates = st.candidates.checkpoint(eager=True)
    kept = routing.usage_filtered_candidates(candidates, rules, cfg.booking_override)
    cands = candidates.groupBy("integration").agg(F.count(F.lit(1)).alias("candidates"))
    kept_n = kept.groupBy("integration").agg(F.count(F.lit(1)).alias("kept"))
    feed = clustered_feed(kept, rules, cfg.with_(fail_on_empty=False))
    fc = feed.groupBy("integration").agg(
        F.countDistinct("cluster_id").alias("clusters"),
        F.sum(F.col("keep_flag").cast("long")).alias("flagged"),
    )
    out = rules.select("ordinal", "mode", "integration")
    for part in (cands, kept_n, fc):
        out = out.join(part, "integration", "left")
    return out.select(
        "ordinal", "mode", "integration",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("candidates", "kept", "clusters", "flagged")],
    )


def country_feed_counts(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    return _feed_full(inputs, cfg).groupBy("integration", "country_name").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.countDistinct("stop_id").alias("stops"),
        F.sum(F.col("keep_flag").cast("long")).alias("flagged"),
    )


def provider_feed_coverage(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    st = stages(inputs, cfg)
    skip = small_side(inputs.integration_rules.select("integration", "skip_usage_filter"))
    passed = st.routed.join(skip, "integration", "left").filter(
        passes_usage(F.col("skip_usage_filter"), F.col("mode"), F.col("country_name"),
                     F.col("bookingCountYearly"), F.col("usageFactor"), cfg.booking_override)
    )
    return passed.groupBy("integration", "provider_name").agg(
        F.countDistinct("stop_id").alias("stops"),
        F.countDistinct(F.struct(*CANDIDATE_COLUMNS)).alias("records"),
    )


def cluster_size_distribution(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    sizes = _feed_full(inputs, cfg).groupBy("integration", "cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size")
    )
    return sizes.groupBy("integration", "cluster_size").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("cluster_size").alias("rows")
    )


def usage_tie_clusters(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    stats = _cluster_stats(_feed_full(inputs, cfg))
    return stats.filter(F.col("kept_rows") >= 2).select(
        "integration", "min_stop_id", "size", F.col("kept_rows").alias("flagged"), "max_usage"
    )


def unflagged_clusters(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    stats = _cluster_stats(_feed_full(inputs, cfg))
    return stats.filter(F.col("kept_rows") == 0).select("integration", "min_stop_id", "size")


def integration_overlap(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Records that two partner channels' filtered candidates both carry, per pair of channels.

    Equal records are grouped, nulls being equal, and every pair of a record's few channels counts it once.
    """
    carried = stages(inputs, cfg).kept.groupBy(*CANDIDATE_COLUMNS).agg(
        F.array_sort(F.collect_set("integration")).alias("_in")).filter(F.size("_in") > 1)
    pairs = carried.select("stop_id", "_in", F.explode("_in").alias("integration_a")).select(
        "stop_id", "integration_a", F.explode("_in").alias("integration_b"))
    return pairs.filter(F.col("integration_a") < F.col("integration_b")).groupBy("integration_a", "integration_b").agg(
        F.count(F.lit(1)).alias("shared"), F.countDistinct("stop_id").alias("shared_stops"))


def approx_distinct_stops_by_country(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """HyperLogLog++ estimate of distinct stops per country (mergeable, one pass)."""
    return stages(inputs, cfg).extract.groupBy("country_name").agg(
        F.approx_count_distinct("stop_id", rsd=0.01).alias("stops_estimate")
    )


def approx_usage_quantiles(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Greenwald-Khanna percentiles of the usable usage factor per integration."""
    kept = stages(inputs, cfg).kept.filter(
        F.col("usageFactor").isNotNull() & ~F.isnan("usageFactor")
    )
    q = F.percentile_approx("usageFactor", [0.5, 0.9, 0.99], 10000)
    return kept.groupBy("integration").agg(q.alias("_q")).select(
        "integration", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def nearby_pair_estimate(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Roughly how many under-threshold row pairs each integration has, and the estimate's standard error."""
    checkpoint_root(inputs.positions.sparkSession)
    kept = stages(inputs, cfg).kept.select("integration", "latitude", "longitude").checkpoint(eager=True)
    found = estimated_row_pairs(sites(kept, ["integration"]).checkpoint(eager=True), ["integration"], cfg.threshold_m,
                                radius_m=cfg.earth_radius_m)
    return kept.select("integration").distinct().join(found, "integration", "left").select(
        "integration", F.round(F.coalesce("pairs", F.lit(0.0))).cast("long").alias("pairs_estimate"),
        F.coalesce("standard_error", F.lit(0.0)).alias("standard_error"))


def feed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that only one of two feeds has, without cluster numbers, and their ``change``.

    ``added`` and ``removed`` rows belong to stops that the other feed lacks in that partner channel;
    ``before`` and ``after`` show a stop that both have.  Nulls are equal, and so are NaNs.
    """
    columns = [c for c in old.columns if c != "cluster_id"]
    sides = old.select(*columns, F.lit(1).alias("_side")).unionByName(new.select(*columns, F.lit(2).alias("_side")))
    rows = sides.groupBy(*columns).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    stop = Window.partitionBy("integration", "stop_id")
    both = F.min("_lo").over(stop) < F.max("_hi").over(stop)
    change = (F.when(both, F.when(F.col("_lo") == 1, "before").otherwise("after"))
              .otherwise(F.when(F.col("_lo") == 1, "removed").otherwise("added")))
    return rows.withColumn("change", change).filter(F.col("_lo") == F.col("_hi")).select("change", *columns)
