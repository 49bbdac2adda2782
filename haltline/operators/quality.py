"""Data-quality reports over the raw inputs.

Each report explains a way in which rows silently leave (or multiply in)
the feed: unknown ids, case variants, copies, malformed allow-lists.  All
are grouped aggregates or anti/semi joins against small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.config import STATION_TYPES
from haltline.operators.extract import (
    allowlist_entries,
    live_stations,
    partner_allowed_providers,
    provider_lookup,
)
from haltline.operators.joins import small_side
from haltline.operators.routing import expanded_integration_rules, integration_provider_list
from haltline.schemas import CANDIDATE_COLUMNS


def invalid_allowlist_entries(partner_allowlists: DataFrame) -> DataFrame:
    """Allow-list rows whose provider list yields nothing, with the reason."""
    return allowlist_entries(partner_allowlists).filter(F.col("reason") != "ok").select(
        "partner_id", "providers_list", "reason"
    )


def orphan_terminal_providers(terminals: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider ids on live terminals that no named provider row carries."""
    named = small_side(providers.filter(F.col("provider_name").isNotNull()).select("provider_id").distinct())
    return (
        terminals.filter(F.col("provider_id").isNotNull())
        .join(named, "provider_id", "left_anti")
        .groupBy("provider_id")
        .agg(F.countDistinct("stop_id").alias("stops"), F.count(F.lit(1)).alias("rows"))
    )


def orphan_position_countries(positions: DataFrame, countries: DataFrame,
                              station_types=STATION_TYPES) -> DataFrame:
    """Country ids of live stations (null included) that no named country row matches."""
    named = small_side(
        countries.filter(F.col("name").isNotNull()).select(F.col("id").alias("country_id")).distinct()
    )
    return (
        live_stations(positions, station_types)
        .select("id", F.col("countryId").alias("country_id"))
        .join(named, "country_id", "left_anti")
        .groupBy("country_id")
        .agg(F.countDistinct("id").alias("stops"), F.count(F.lit(1)).alias("rows"))
    )


def conflicting_stop_records(extract: DataFrame) -> DataFrame:
    """Stop ids reaching the extract as two or more distinct records."""
    records = extract.select(*CANDIDATE_COLUMNS).distinct()
    return (
        records.groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("stop_name").alias("names"),
            F.countDistinct("usageFactor").alias("usage_values"),
        )
        .filter(F.col("versions") >= 2)
    )


def repeated_position_rows(positions: DataFrame) -> DataFrame:
    """Raw rows equal in every column (nested ones included) that occur twice or more."""
    return (
        positions.groupBy(*positions.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("id", "positionType", "updatedAt", "copies")
    )


def unmatched_rule_countries(rules: DataFrame, countries: DataFrame) -> DataFrame:
    """Rule countries that equal no lower-cased country name."""
    names = small_side(
        countries.select(F.lower("name").alias("country")).filter(F.col("country").isNotNull()).distinct()
    )
    return expanded_integration_rules(rules).join(names, "country", "left_anti").select(
        "integration", "country"
    )


def integration_provider_gaps(integration_providers: DataFrame, rules: DataFrame,
                              providers: DataFrame, partner_allowlists: DataFrame,
                              partner: str) -> DataFrame:
    """Permission entries that can never let a stop through, with the first reason."""
    entries = integration_provider_list(integration_providers).distinct()
    known_int = small_side(rules.select(F.col("integration").alias("_ki")).distinct())
    known_prov = small_side(
        provider_lookup(providers).select(F.col("provider_name").alias("_kp"))
        .filter(F.col("_kp").isNotNull()).distinct()
    )
    allowed = small_side(partner_allowed_providers(partner_allowlists, partner)
                         .select(F.col("provider").alias("_ap")))
    tagged = (
        entries.join(known_int, entries.integration == known_int._ki, "left")
        .join(known_prov, entries.service_provider == known_prov._kp, "left")
        .join(allowed, entries.service_provider == allowed._ap, "left")
    )
    reason = (
        F.when(F.col("integration").isNull() | F.col("_ki").isNull(), F.lit("unknown_integration"))
        .when(F.col("service_provider").isNull() | F.col("_kp").isNull(), F.lit("unknown_provider"))
        .when(F.col("_ap").isNull(), F.lit("not_allowed"))
    )
    return tagged.select("integration", "service_provider", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def provider_name_conflicts(providers: DataFrame) -> DataFrame:
    """Provider ids with two or more distinct lower-cased names."""
    return (
        providers.select("provider_id", F.lower("provider_name").alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy("provider_id")
        .agg(F.countDistinct("n").alias("names"), F.min("n").alias("first_name"))
        .filter(F.col("names") >= 2)
    )


def position_type_variants(positions: DataFrame, station_types=STATION_TYPES) -> DataFrame:
    """Undeleted position types that are a station type in another letter case."""
    lowered = [t.lower() for t in station_types]
    return (
        positions.filter(F.col("deleted") == F.lit(False))
        .filter(F.lower("positionType").isin(lowered) & ~F.col("positionType").isin(list(station_types)))
        .groupBy("positionType")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _allowed_provider_ids(providers: DataFrame, partner_allowlists: DataFrame,
                          partner: str) -> DataFrame:
    lookup = provider_lookup(providers)
    allowed = partner_allowed_providers(partner_allowlists, partner)
    return lookup.join(small_side(allowed), lookup.provider_name == allowed.provider, "left_semi") \
        .select("provider_id").distinct()


def stop_drop_reasons(positions: DataFrame, providers: DataFrame, partner_allowlists: DataFrame,
                      countries: DataFrame, partner: str,
                      station_types=STATION_TYPES) -> DataFrame:
    """Funnel of raw positions: the first step at which each row leaves the extract."""
    terminals = F.col("relatedTerminals.list")
    pids = F.transform(terminals, lambda t: t["element"]["providerId"])
    base = positions.select(
        "id", "deleted", "positionType", "countryId",
        F.coalesce(F.exists(terminals, lambda t: t["element"].isNotNull()), F.lit(False)).alias("_has"),
        pids.alias("_pids"),
    )
    allowed_ids = small_side(_allowed_provider_ids(providers, partner_allowlists, partner).withColumn("_ok", F.lit(True)))
    # One row per terminal, looked up and folded back to its place.
    columns = ["id", "deleted", "positionType", "countryId", "_has"]
    terminals = base.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *columns, F.explode_outer("_pids").alias("provider_id"))
    tested = terminals.join(allowed_ids, "provider_id", "left").groupBy("_row", *columns).agg(
        F.coalesce(F.max("_ok"), F.lit(False)).alias("_prov"))
    named = small_side(
        countries.filter(F.col("name").isNotNull()).select(F.col("id").alias("countryId"),
                                                           F.lit(True).alias("_named"))
    )
    tested = tested.join(named, "countryId", "left")
    reason = (
        F.when(F.coalesce(F.col("deleted"), F.lit(True)), F.lit("deleted"))
        .when(~F.coalesce(F.col("positionType").isin(list(station_types)), F.lit(False)), F.lit("type"))
        .when(~F.col("_has"), F.lit("no_terminals"))
        .when(~F.col("_prov"), F.lit("provider"))
        .when(F.col("_named").isNull(), F.lit("country"))
        .otherwise(F.lit("kept"))
    )
    return tested.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )


def partner_provider_coverage(partner_allowlists: DataFrame, providers: DataFrame) -> DataFrame:
    """Per partner: allowed names, how many the provider table knows, and their ids."""
    from haltline.operators.extract import all_partner_allowed_providers

    partners = partner_allowlists.filter(F.col("partner_id").isNotNull()).select("partner_id").distinct()
    allowed = all_partner_allowed_providers(partner_allowlists)
    lookup = provider_lookup(providers).filter(F.col("provider_name").isNotNull())
    known = allowed.join(small_side(lookup), allowed.provider == lookup.provider_name, "left")
    per = known.groupBy("partner_id").agg(
        F.countDistinct("provider").alias("allowed"),
        F.countDistinct(F.when(F.col("provider_id").isNotNull(), F.col("provider"))).alias("known"),
        F.countDistinct("provider_id").alias("provider_ids"),
    )
    return partners.join(per, "partner_id", "left").select(
        "partner_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("allowed", "known", "provider_ids")],
    )
