"""The stop feed: extract, route, filter, cluster, flag.

One plan covers every integration: the rules table is joined instead of
looped over, and each integration is clustered on its own rows because the
integration is part of every grouping and join key of the clustering.
The usage-filtered candidates are checkpointed once, since validation,
clustering and the final join all read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.config import FeedConfig
from haltline.operators import clusters, extract, routing
from haltline.schemas import FEED_COLUMNS, PUBLISHED_COLUMNS
from haltline.session import checkpoint_root
from haltline.sources.tables import Inputs


@dataclass
class FeedStages:
    """The intermediate tables of one feed build, each a lazy DataFrame."""

    extract: DataFrame
    routed: DataFrame
    candidates: DataFrame
    kept: DataFrame


def stages(inputs: Inputs, cfg: FeedConfig = FeedConfig(), rules: DataFrame | None = None) -> FeedStages:
    rules = inputs.integration_rules if rules is None else rules
    ext = extract.stop_provider_extract(
        inputs.positions, inputs.providers, inputs.partner_allowlists, inputs.countries,
        cfg.partner, cfg.station_types,
    )
    routed = routing.routed_stop_providers(ext, rules, inputs.integration_providers)
    cands = routing.integration_candidates(routed)
    kept = routing.usage_filtered_candidates(cands, rules, cfg.booking_override)
    return FeedStages(ext, routed, cands, kept)


def select_rules(rules: DataFrame, mode: str | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """The rules of one mode and, optionally, a chosen list of its partner channels.

    An unknown mode or name, or a name of another mode, raises.
    """
    if mode is None:
        return rules
    known = {(r.integration, r.mode) for r in rules.select("integration", "mode").collect()}
    modes = {m for _, m in known}
    if mode not in modes:
        raise KeyError(f"unknown travel mode: {mode!r}")
    of_mode = {i for i, m in known if m == mode}
    chosen = sorted(of_mode) if names is None else list(dict.fromkeys(names))
    wrong = [i for i in chosen if i not in of_mode]
    if wrong:
        raise KeyError(f"not configured for mode {mode!r}: {', '.join(map(str, wrong))}")
    return rules.filter((F.col("mode") == F.lit(mode)) & F.col("integration").isin(chosen))


def clustered_feed(kept: DataFrame, rules: DataFrame, cfg: FeedConfig = FeedConfig(),
                   validate: bool = True) -> DataFrame:
    """Cluster and flag usage-filtered candidates; keeps mode and ordinal for ordering."""
    checkpoint_root(kept.sparkSession)
    kept = kept.checkpoint(eager=True)
    if validate:
        routing.require_rules(rules)
        if cfg.fail_on_empty:
            routing.check_not_empty(kept, rules)
        clusters.check_coordinates(kept)
        # Coordinates are proven finite, so the cluster maximum can be taken over sites.
        return clusters.assign_and_flag(
            kept, cfg.threshold_m, radius_m=cfg.earth_radius_m, task_links=cfg.task_links,
            max_rounds=cfg.max_rounds,
        )
    clustered = clusters.assign_clusters(
        kept, cfg.threshold_m, radius_m=cfg.earth_radius_m, task_links=cfg.task_links,
        max_rounds=cfg.max_rounds,
    )
    return clusters.flag_most_used(clustered)


def stop_feed_full(inputs: Inputs, cfg: FeedConfig = FeedConfig(),
                   rules: DataFrame | None = None) -> DataFrame:
    """The feed with its 13 columns plus mode and ordinal."""
    rules = inputs.integration_rules if rules is None else rules
    routing.require_rules(rules)
    st = stages(inputs, cfg, rules)
    flagged = clustered_feed(st.kept, rules, cfg)
    return flagged.select(*FEED_COLUMNS, "mode", "ordinal")


def stop_feed(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Per-integration feed of clustered, flagged stop records (13 columns)."""
    return stop_feed_full(inputs, cfg).select(*FEED_COLUMNS)


def mode_stop_feed(inputs: Inputs, mode: str = "train", names: list[str] | None = None,
                   cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The feed of one mode and chosen partner channels; each is clustered on its own rows."""
    routing.require_rules(inputs.integration_rules)
    rules = select_rules(inputs.integration_rules, mode, names)
    return stop_feed_full(inputs, cfg, rules).select(*FEED_COLUMNS)


def ordered(feed_full: DataFrame) -> DataFrame:
    """Rule order, then cluster, then stop id (nulls last)."""
    return feed_full.orderBy(
        F.col("ordinal").asc(), F.col("cluster_id").asc(), F.col("stop_id").asc_nulls_last()
    )


def stop_feed_preview(inputs: Inputs, cfg: FeedConfig = FeedConfig(), n: int = 10) -> DataFrame:
    """The first ``n`` feed rows in rule, cluster and stop order (a top-k, not a scan cap).

    All rules and coordinates are checked as for the whole feed, but only the first integrations that
    have ``n`` rows together are clustered.  Their clusters have the same numbers as in the feed.
    """
    rules = inputs.integration_rules
    routing.require_rules(rules)
    checkpoint_root(rules.sparkSession)
    kept = stages(inputs, cfg).kept.checkpoint(eager=True)
    if cfg.fail_on_empty:
        routing.check_not_empty(kept, rules)
    clusters.check_coordinates(kept)
    wanted, rows = [], 0
    for r in kept.groupBy("ordinal").count().orderBy("ordinal").collect():
        if rows < n:
            wanted.append(r["ordinal"])
            rows += r["count"]
    first = clusters.assign_and_flag(kept.filter(F.col("ordinal").isin(wanted)), cfg.threshold_m, radius_m=cfg.earth_radius_m,
                                     task_links=cfg.task_links, max_rounds=cfg.max_rounds)
    return ordered(first).limit(n).select(*FEED_COLUMNS)


def combine_mode_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Union separately built feeds by column name into the 13-column layout.

    Extra columns (such as mode) are dropped; a missing layout column is null.
    """
    from haltline.schemas import FEED

    def conform(df: DataFrame) -> DataFrame:
        cols = []
        for f in FEED.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    out = None
    for df in feeds:
        out = conform(df) if out is None else out.unionByName(conform(df))
    if out is None:
        raise ValueError("no feeds to combine")
    return out


def published_rows(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The 14-column rows the published table holds."""
    return stop_feed_full(inputs, cfg).select(*PUBLISHED_COLUMNS)
