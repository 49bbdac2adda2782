"""The partner stop extract: live stations, their providers and countries.

Pipeline (all lazy, one plan):

    positions --filter live stations--> explode terminals --distinct-->
      join provider lookup (inner) --semi join partner allow-list-->
      join country names (left) --distinct over 11 columns--> extract

Filters on ``deleted`` and ``positionType`` reach the Parquet scan, and only
the nested fields used (three usage fields, the provider ids) are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.config import SOURCE_PRIORITY, STATION_TYPES
from haltline.functions.allowlist import allowed_names, list_status
from haltline.operators.joins import small_side
from haltline.schemas import EXTRACT_COLUMNS


def flatten_positions(positions: DataFrame) -> DataFrame:
    """Every raw position as a flat, typed row; terminals become a provider-id list."""
    terminals = F.col("relatedTerminals.list")
    return positions.select(
        F.col("id").alias("stop_id"),
        F.col("defaultName").alias("stop_name"),
        F.col("positionType"),
        F.col("deleted"),
        F.round("latitude", 6).alias("latitude"),
        F.round("longitude", 6).alias("longitude"),
        F.col("usage.bookingCountYearly").alias("bookingCountYearly"),
        F.col("usage.searchCountYearly").alias("searchCountYearly"),
        F.col("usage.usageFactor").alias("usageFactor"),
        F.col("countryId").alias("country_id"),
        F.transform(terminals, lambda t: t["element"]["providerId"]).alias("provider_ids"),
    )


def live_stations(positions: DataFrame, station_types=STATION_TYPES) -> DataFrame:
    """Undeleted positions whose type is exactly one of ``station_types``."""
    return positions.filter(
        (F.col("deleted") == F.lit(False)) & F.col("positionType").isin(list(station_types))
    )


def live_station_terminals(positions: DataFrame, station_types=STATION_TYPES,
                           dedupe: bool = True) -> DataFrame:
    """Distinct live station records, one per terminal provider id.

    An empty or null terminal list yields no row; a null element or id
    yields a row with a null provider id.  ``dedupe=False`` leaves repeats
    for a caller that deduplicates later (a stream does so once, at the end).
    """
    live = live_stations(positions, station_types)
    rows = (
        live.select(
            F.col("id").alias("stop_id"),
            F.col("defaultName").alias("stop_name"),
            F.round("latitude", 6).alias("latitude"),
            F.round("longitude", 6).alias("longitude"),
            F.col("usage.bookingCountYearly").alias("bookingCountYearly"),
            F.col("usage.searchCountYearly").alias("searchCountYearly"),
            F.col("usage.usageFactor").alias("usageFactor"),
            F.col("countryId").alias("country_id"),
            F.lower("positionType").alias("positionType"),
            F.explode("relatedTerminals.list").alias("terminal"),
        )
        .withColumn("provider_id", F.col("terminal.element.providerId"))
        .withColumn("source_priority", F.lit(SOURCE_PRIORITY).cast("long"))
        .drop("terminal")
    )
    return rows.distinct() if dedupe else rows


def provider_lookup(providers: DataFrame) -> DataFrame:
    """Distinct (provider_id, lower-cased name); case variants fold together."""
    return providers.select(
        "provider_id", F.lower("provider_name").alias("provider_name")
    ).distinct()


def allowlist_entries(partner_allowlists: DataFrame) -> DataFrame:
    """Every allow-list row with the status of its provider list."""
    return partner_allowlists.withColumn("reason", list_status(F.col("providers_list")))


def partner_allowed_providers(partner_allowlists: DataFrame, partner: str) -> DataFrame:
    """Distinct lower-cased provider names that ``partner`` allows (exact id match)."""
    rows = partner_allowlists.filter(F.col("partner_id") == F.lit(partner))
    return (
        rows.select(F.explode(allowed_names(F.col("providers_list"))).alias("provider"))
        .distinct()
    )


def all_partner_allowed_providers(partner_allowlists: DataFrame) -> DataFrame:
    """(partner_id, provider) for every non-null partner id in one pass."""
    return (
        partner_allowlists.filter(F.col("partner_id").isNotNull())
        .select("partner_id", F.explode(allowed_names(F.col("providers_list"))).alias("provider"))
        .distinct()
    )


def allowed_stop_providers(terminals: DataFrame, lookup: DataFrame,
                           allowed: DataFrame) -> DataFrame:
    """Terminal rows joined to every lookup name of their provider id, kept when allowed."""
    named = small_side(lookup.join(small_side(allowed), lookup.provider_name == allowed.provider,
                                   "left_semi"))
    return terminals.join(named, "provider_id", "inner").select(
        *[c for c in terminals.columns], "provider_name"
    )


def country_names(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("id").alias("country_id"), F.lower("name").alias("country_name"))


def stop_provider_extract(positions: DataFrame, providers: DataFrame,
                          partner_allowlists: DataFrame, countries: DataFrame,
                          partner: str = "partner_a",
                          station_types=STATION_TYPES, streaming: bool = False) -> DataFrame:
    """The 11-column partner extract, distinct per record and provider name.

    With ``streaming=True`` the single deduplication is a stateful
    ``dropDuplicates`` so rows repeated in later micro-batches add nothing.
    """
    # One deduplication at the end is enough: the dimension joins are broadcast,
    # so an earlier distinct would only add a shuffle of every terminal row.
    terminals = live_station_terminals(positions, station_types, dedupe=False)
    allowed = partner_allowed_providers(partner_allowlists, partner)
    with_provider = allowed_stop_providers(terminals, provider_lookup(providers), allowed)
    rows = with_countries(with_provider, countries).select(*EXTRACT_COLUMNS)
    return rows.dropDuplicates(EXTRACT_COLUMNS) if streaming else rows.distinct()


def with_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join of lower-cased country names on country_id (unknown ids stay null)."""
    return df.join(small_side(country_names(countries)), "country_id", "left")


def all_partner_stop_extract(positions: DataFrame, providers: DataFrame,
                             partner_allowlists: DataFrame, countries: DataFrame,
                             station_types=STATION_TYPES) -> DataFrame:
    """The extract for every partner at once, tagged with partner_id.

    One scan of positions serves all partners: the allowed (partner,
    provider_id) pairs form a small table joined on provider_id.
    """
    terminals = live_station_terminals(positions, station_types)
    lookup = provider_lookup(providers)
    allowed = all_partner_allowed_providers(partner_allowlists)
    partner_ids = small_side(
        lookup.join(small_side(allowed), lookup.provider_name == allowed.provider, "inner")
        .select("partner_id", "provider_id", "provider_name")
        .distinct()
    )
    joined = terminals.join(partner_ids, "provider_id", "inner")
    return (
        with_countries(joined, countries)
        .select("partner_id", *EXTRACT_COLUMNS)
        .distinct()
    )
