"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or a notebook calls.  Every job
reads the six inputs with declared schemas from ``base`` (one Parquet
dataset per table name) and returns a DataFrame; jobs that write (table,
report, streams) return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haltline.config import FeedConfig
from haltline.operators import extract, quality, routing
from haltline.plans import explain, feed, partners, reports
from haltline.schemas import EXTRACT_COLUMNS, PUBLISHED, PUBLISHED_COLUMNS
from haltline.session import scratch_path
from haltline.sinks import export_report, publish_table, read_report
from haltline.sources.tables import load_inputs, read_table, register_inputs, table_path
from haltline.streaming import jobs as streams

DEFAULT = FeedConfig()


# Extract and its parts -----------------------------------------------------

def stop_provider_extract(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Live stations, one row per partner-allowed provider name, with country and priority."""
    return feed.stages(load_inputs(spark, base), cfg).extract


def flatten_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every raw position as a flat typed row with its provider ids as a list."""
    return extract.flatten_positions(read_table(spark, base, "positions"))


def live_station_terminals(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Distinct live station records per terminal provider id, before any lookup."""
    return extract.live_station_terminals(read_table(spark, base, "positions"), cfg.station_types)


def provider_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct provider ids with lower-cased names."""
    return extract.provider_lookup(read_table(spark, base, "providers"))


def partner_allowed_providers(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Lower-cased provider names the partner's allow-lists name."""
    return extract.partner_allowed_providers(read_table(spark, base, "partner_allowlists"), cfg.partner)


def allowed_stop_providers(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Live terminal rows carrying a provider name the partner allows."""
    inp = load_inputs(spark, base)
    return extract.allowed_stop_providers(
        extract.live_station_terminals(inp.positions, cfg.station_types),
        extract.provider_lookup(inp.providers),
        extract.partner_allowed_providers(inp.partner_allowlists, cfg.partner),
    )


def all_partner_stop_extract(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The extract for every partner in one job, tagged with partner_id."""
    inp = load_inputs(spark, base)
    return extract.all_partner_stop_extract(
        inp.positions, inp.providers, inp.partner_allowlists, inp.countries, cfg.station_types
    )


# Routing --------------------------------------------------------------------

def integration_provider_list(spark: SparkSession, base: str) -> DataFrame:
    """The permission list with both names lower-cased."""
    return routing.integration_provider_list(read_table(spark, base, "integration_providers"))


def expanded_integration_rules(spark: SparkSession, base: str) -> DataFrame:
    """Routing rules as one row per integration and country."""
    return routing.expanded_integration_rules(read_table(spark, base, "integration_rules"))


def stops_by_mode(spark: SparkSession, base: str, mode: str = "train", cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Extract rows of one travel mode."""
    return routing.stops_by_mode(stop_provider_extract(spark, base, cfg), mode)


def routed_stop_providers(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Extract rows routed to every integration they qualify for."""
    return feed.stages(load_inputs(spark, base), cfg).routed


def integration_candidates(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Routed records per integration with providers collapsed."""
    return feed.stages(load_inputs(spark, base), cfg).candidates


def usage_filtered_candidates(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Candidates passing their integration's usage rule."""
    return feed.stages(load_inputs(spark, base), cfg).kept


def empty_integration_check(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Configured partner channels that would receive no rows."""
    return reports.empty_integration_check(load_inputs(spark, base), cfg)


def candidate_coordinate_check(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Candidates whose coordinates clustering could not measure."""
    return reports.candidate_coordinate_check(load_inputs(spark, base), cfg)


# The feed -------------------------------------------------------------------

def stop_feed(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The clustered, flagged per-integration stop feed."""
    return feed.stop_feed(load_inputs(spark, base), cfg)


def mode_stop_feed(spark: SparkSession, base: str, mode: str = "train",
                   names: list[str] | None = None, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The feed of one travel mode and, if ``names`` is given, of those channels alone."""
    return feed.mode_stop_feed(load_inputs(spark, base), mode, names, cfg)


def combine_mode_feeds(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Train and bus feeds built separately, assembled into the 13-column layout."""
    inp = load_inputs(spark, base)
    return feed.combine_mode_feeds(
        [feed.mode_stop_feed(inp, "train", None, cfg), feed.mode_stop_feed(inp, "bus", None, cfg)]
    )


def stop_feed_preview(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The first ten feed rows in rule, cluster and stop order."""
    return feed.stop_feed_preview(load_inputs(spark, base), cfg)


def kept_feed_stops(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Only the flagged, most-used records of each cluster."""
    return reports.kept_feed_stops(load_inputs(spark, base), cfg)


# Sinks ----------------------------------------------------------------------

def publish_stop_feed(spark: SparkSession, base: str, table: str = "stop_feed_published",
                      cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Write the feed with its mode as a typed 14-column table; return the table's rows."""
    name = publish_table(feed.published_rows(load_inputs(spark, base), cfg), table, PUBLISHED)
    return spark.table(name).select(*PUBLISHED_COLUMNS)


def refresh_published_feed(spark: SparkSession, base: str, table: str = "stop_feed_published",
                           cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Daily refresh: rebuild the feed, replace the table as one unit, return the preview.

    The feed is materialised once (checkpoint) and both the table and the
    preview are taken from it.  A failure before the swap leaves the
    previous table untouched; a rerun writes a fresh snapshot.
    """
    full = feed.stop_feed_full(load_inputs(spark, base), cfg).checkpoint(eager=True)
    publish_table(full.select(*PUBLISHED_COLUMNS), table, PUBLISHED)
    return feed.ordered(full).limit(10).select(*PUBLISHED_COLUMNS[:-1])


def scheduled_feed_refresh(spark: SparkSession, base: str, table: str = "stop_feed_published",
                           cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Run the daily refresh and return the published table's rows."""
    refresh_published_feed(spark, base, table, cfg).collect()
    return spark.table(table).select(*PUBLISHED_COLUMNS)


def export_stop_feed_report(spark: SparkSession, base: str, path: str | None = None,
                            cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Write the ordered feed as a CSV folder with a header; return its rows read back."""
    out = path or scratch_path(spark, "reports/stop_feed")
    ordered = feed.ordered(feed.stop_feed_full(load_inputs(spark, base), cfg)).select(
        *PUBLISHED_COLUMNS[:-1]
    )
    export_report(ordered, out)
    return read_report(spark, out)


PLACES_BY_CONTINENT = """
SELECT c.continentname, count(DISTINCT p.id) AS places
FROM positions p LEFT JOIN countries c ON p.countryId = c.id
WHERE p.deleted = false
GROUP BY c.continentname
"""


def input_query_result(spark: SparkSession, base: str, query: str = PLACES_BY_CONTINENT) -> DataFrame:
    """The whole result of a SQL text over the input tables, which are registered under their names."""
    register_inputs(spark, base)
    return spark.sql(query)


def feed_snapshot_diff(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """What publishing would change in the published feed, for a look before the swap."""
    new = feed.stop_feed_full(load_inputs(spark, base), cfg).select(*PUBLISHED_COLUMNS)
    return reports.feed_diff(spark.read.schema(PUBLISHED).parquet(table_path(base, "published_feed")), new)


def partner_feed_matrix(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The feeds of all partners; those channels that have no stop are in the view ``empty_partner_channels``."""
    feeds = partners.partner_feeds(load_inputs(spark, base), cfg)
    feeds.empty.createOrReplaceTempView("empty_partner_channels")
    return feeds.rows


def stable_cluster_feed(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The feed with clusters that keep their published number."""
    published = spark.read.schema(PUBLISHED).parquet(table_path(base, "published_feed"))
    return explain.stable_cluster_feed(load_inputs(spark, base), published, cfg)


# Explanations ----------------------------------------------------------------

def stop_routing_verdicts(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Whether each stop record enters each feed of its mode, or which rule keeps it out."""
    return explain.stop_routing_verdicts(load_inputs(spark, base), cfg)


def duplicate_stop_redirects(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The kept stop that stands in for each stop that isn't kept."""
    return explain.duplicate_stop_redirects(load_inputs(spark, base), cfg)


def cluster_merge_trace(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """At which distances clusters merged, and which kept neighbouring ones apart."""
    return explain.cluster_merge_trace(load_inputs(spark, base), cfg)


# Clustering and spatial reports ---------------------------------------------

def nearby_stop_pairs(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Candidate pairs of one integration closer than the threshold."""
    return reports.nearby_stop_pairs(load_inputs(spark, base), cfg)


def proximity_components(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Connected groups of candidates linked by under-threshold chains."""
    return reports.proximity_components(load_inputs(spark, base), cfg)


def stop_clusters(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Complete-linkage membership and size of each candidate's cluster."""
    return reports.stop_clusters(load_inputs(spark, base), cfg)


def threshold_sensitivity(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Cluster counts per integration at 60, 90, 120 and 150 m."""
    return reports.threshold_sensitivity(load_inputs(spark, base), cfg)


def nearest_candidate_distance(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Each candidate's nearest other candidate in its integration."""
    return reports.nearest_candidate_distance(load_inputs(spark, base), cfg)


def cross_mode_interchanges(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Train and bus stations of the extract under 120 m apart."""
    return reports.cross_mode_interchanges(load_inputs(spark, base), cfg)


def identical_coordinate_groups(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Points shared by two or more candidates of one integration."""
    return reports.identical_coordinate_groups(load_inputs(spark, base), cfg)


def cluster_summary(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Size, diameter, top usage and flagged rows of every feed cluster."""
    return reports.cluster_summary(load_inputs(spark, base), cfg)


def largest_clusters(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """The five largest clusters of each integration."""
    return reports.largest_clusters(load_inputs(spark, base), cfg)


def cluster_size_distribution(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """How many clusters have each size, per integration."""
    return reports.cluster_size_distribution(load_inputs(spark, base), cfg)


def usage_tie_clusters(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Clusters where several rows tie for the top usage."""
    return reports.usage_tie_clusters(load_inputs(spark, base), cfg)


def unflagged_clusters(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Clusters where no row has a usable usage value."""
    return reports.unflagged_clusters(load_inputs(spark, base), cfg)


# Counts ---------------------------------------------------------------------

def integration_feed_counts(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Per-integration counts through routing, filtering, clustering and flagging."""
    return reports.integration_feed_counts(load_inputs(spark, base), cfg)


def country_feed_counts(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Feed rows, stops and flagged rows per integration and country."""
    return reports.country_feed_counts(load_inputs(spark, base), cfg)


def provider_feed_coverage(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Stops and records each allowed provider brings to each integration."""
    return reports.provider_feed_coverage(load_inputs(spark, base), cfg)


def integration_overlap(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Stop records shared by each pair of partner channels."""
    return reports.integration_overlap(load_inputs(spark, base), cfg)


# Data quality ----------------------------------------------------------------

def invalid_allowlist_entries(spark: SparkSession, base: str) -> DataFrame:
    """Allow-list rows that yield no provider, with the reason."""
    return quality.invalid_allowlist_entries(read_table(spark, base, "partner_allowlists"))


def orphan_terminal_providers(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Provider ids on live terminals that the provider table does not name."""
    return quality.orphan_terminal_providers(
        extract.live_station_terminals(read_table(spark, base, "positions"), cfg.station_types),
        read_table(spark, base, "providers"),
    )


def orphan_position_countries(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Country ids of live stations that no country row names."""
    return quality.orphan_position_countries(
        read_table(spark, base, "positions"), read_table(spark, base, "countries"), cfg.station_types
    )


def conflicting_stop_records(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Stop ids reaching the extract as several distinct records."""
    return quality.conflicting_stop_records(stop_provider_extract(spark, base, cfg))


def repeated_position_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw position rows repeated with every column equal."""
    return quality.repeated_position_rows(read_table(spark, base, "positions"))


def unmatched_rule_countries(spark: SparkSession, base: str) -> DataFrame:
    """Rule countries that no country record matches."""
    return quality.unmatched_rule_countries(
        read_table(spark, base, "integration_rules"), read_table(spark, base, "countries")
    )


def integration_provider_gaps(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Permission entries that can never let a stop through."""
    inp = load_inputs(spark, base)
    return quality.integration_provider_gaps(
        inp.integration_providers, inp.integration_rules, inp.providers, inp.partner_allowlists,
        cfg.partner,
    )


def provider_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Provider ids with several lower-cased names."""
    return quality.provider_name_conflicts(read_table(spark, base, "providers"))


def position_type_variants(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Station types in another letter case, which the exact type filter drops."""
    return quality.position_type_variants(read_table(spark, base, "positions"), cfg.station_types)


def stop_drop_reasons(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Where each raw position leaves the extract, counted per reason."""
    inp = load_inputs(spark, base)
    return quality.stop_drop_reasons(
        inp.positions, inp.providers, inp.partner_allowlists, inp.countries, cfg.partner,
        cfg.station_types,
    )


def partner_provider_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per partner: allowed names, known names and their provider ids."""
    return quality.partner_provider_coverage(
        read_table(spark, base, "partner_allowlists"), read_table(spark, base, "providers")
    )


# Estimates ------------------------------------------------------------------

def approx_distinct_stops_by_country(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Estimated distinct live stops per country."""
    return reports.approx_distinct_stops_by_country(load_inputs(spark, base), cfg)


def approx_usage_quantiles(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Approximate usage-factor percentiles per integration."""
    return reports.approx_usage_quantiles(load_inputs(spark, base), cfg)


def approx_nearby_pair_count(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Estimated under-threshold candidate pairs per integration, to size the clustering."""
    return reports.nearby_pair_estimate(load_inputs(spark, base), cfg).select("integration", "pairs_estimate")


# Streams --------------------------------------------------------------------

def _positions_stream(spark: SparkSession, base: str):
    return streams.read_positions_stream(spark, table_path(base, "positions"))


def _stream_table(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    root = scratch_path(spark, f"streams/{purpose}")
    name = f"haltline_{purpose}_{root.rsplit('/', 1)[-1][:12]}"
    return name, f"{root}/checkpoint", f"{root}/table"


def streaming_stop_extract(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Run the streaming extract over all position files; return its result table."""
    inp = load_inputs(spark, base)
    name, ckpt, path = _stream_table(spark, "stop_extract")
    q = streams.start_stop_extract(_positions_stream(spark, base), inp.providers,
                                   inp.partner_allowlists, inp.countries, name, ckpt, cfg, path=path)
    q.awaitTermination()
    return spark.table(name).select(*EXTRACT_COLUMNS)


def streaming_candidate_counts(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Run the streaming candidate counts; return one row per rule, zeros included."""
    inp = load_inputs(spark, base)
    name, ckpt, _ = _stream_table(spark, "candidate_counts")
    q = streams.start_candidate_counts(_positions_stream(spark, base), inp.providers,
                                       inp.partner_allowlists, inp.countries, inp.integration_rules,
                                       inp.integration_providers, name, ckpt, cfg)
    q.awaitTermination()
    counts = spark.table(name) if spark.catalog.tableExists(name) else None
    out = inp.integration_rules.select("integration")
    if counts is not None:
        out = out.join(counts, "integration", "left")
    else:
        out = out.withColumn("candidates", F.lit(0)).withColumn("kept", F.lit(0))
    return out.select(
        "integration",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
    )


def streaming_position_quarantine(spark: SparkSession, base: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Run the streaming quarantine; return the quarantined rows."""
    name, ckpt, path = _stream_table(spark, "position_quarantine")
    q = streams.start_position_quarantine(_positions_stream(spark, base), name, ckpt, cfg, path=path)
    q.awaitTermination()
    return spark.table(name).select("id", "latitude", "longitude", "countryId", "reason")
