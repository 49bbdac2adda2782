"""The stop feeds of all partners from one run.

Partners and their channels often end up with the very same candidates.  Equal
sets of candidates are recognised by a digest and clustered once; the result
then goes to every partner and channel that has the set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.config import FeedConfig
from haltline.operators import clusters, extract, routing
from haltline.operators.joins import small_side
from haltline.schemas import CANDIDATE_COLUMNS, FEED_COLUMNS
from haltline.session import checkpoint_root
from haltline.sources.tables import Inputs

PARTNER = ("partner_id",)
PAIR = ["partner_id", "integration"]


@dataclass(frozen=True)
class PartnerFeeds:
    """``rows``: partner_id and the feed's columns; ``empty``: partner_id and integration without candidates."""

    rows: DataFrame
    empty: DataFrame


def candidate_sets(kept: DataFrame) -> DataFrame:
    """partner_id, integration and ``candidate_set``, which is equal where all candidates are.

    Three sums over two hashes of each row tell the sets apart, whatever their order.
    """
    one, two = F.xxhash64(*CANDIDATE_COLUMNS), F.xxhash64(F.lit("second"), *CANDIDATE_COLUMNS)
    digests = kept.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(one.cast("decimal(38,0)")).alias("sum"), F.bit_xor(two).alias("xor"))
    return digests.select(*PAIR, F.concat_ws(" ", "rows", "sum", "xor").alias("candidate_set"))


def partner_feeds(inputs: Inputs, cfg: FeedConfig = FeedConfig()) -> PartnerFeeds:
    """The feed of every partner id in the allow-lists, each channel clustered on its own candidates."""
    rules = inputs.integration_rules
    routing.require_rules(rules)
    checkpoint_root(rules.sparkSession)
    stops = extract.all_partner_stop_extract(inputs.positions, inputs.providers, inputs.partner_allowlists, inputs.countries,
                                             cfg.station_types)
    routed = routing.routed_stop_providers(stops, rules, inputs.integration_providers, PARTNER)
    candidates = routing.integration_candidates(routed, PARTNER)
    kept = routing.usage_filtered_candidates(candidates, rules, cfg.booking_override, PARTNER).checkpoint(eager=True)

    sets = candidate_sets(kept).checkpoint(eager=True)
    # The first pair of each set stands for all that have it.
    chosen = sets.groupBy("candidate_set").agg(F.min(F.struct(*PAIR)).alias("_pair")).select("candidate_set", "_pair.*")
    once = kept.join(small_side(chosen), PAIR).select("candidate_set", *CANDIDATE_COLUMNS).checkpoint(eager=True)
    clusters.check_coordinates(once, "candidate_set")
    flagged = clusters.assign_and_flag(once, cfg.threshold_m, "candidate_set", cfg.earth_radius_m, cfg.task_links, cfg.max_rounds)
    rows = flagged.join(small_side(sets), "candidate_set").select("partner_id", *FEED_COLUMNS)

    names = [r.integration for r in rules.select("integration").collect()]
    partners = inputs.partner_allowlists.select("partner_id").filter(F.col("partner_id").isNotNull()).distinct()
    pairs = partners.select("partner_id", F.explode(F.array(*map(F.lit, names))).alias("integration"))
    return PartnerFeeds(rows, pairs.join(sets, PAIR, "left_anti"))
