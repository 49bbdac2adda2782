"""Routing extract rows to partner channels, and the usage filter.

Routing rules are data: one row per integration with its mode, countries
and exemption.  Instead of looping over channels, the rules are
expanded to (integration, country) rows and joined once, so a single plan
routes every stop to every integration it qualifies for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.functions.usage import passes_usage
from haltline.operators.joins import small_side
from haltline.schemas import CANDIDATE_COLUMNS, EXTRACT_COLUMNS


class EmptyIntegrationError(ValueError):
    """A configured integration would publish no rows."""


class EmptyRulesError(ValueError):
    """The routing rules table has no rows."""


class InvalidCoordinateError(ValueError):
    """Clustering needs coordinates that some candidates lack."""


def integration_provider_list(integration_providers: DataFrame) -> DataFrame:
    """The permission list with both names lower-cased; repeats and nulls kept."""
    return integration_providers.select(
        F.lower("integration").alias("integration"),
        F.lower("service_provider").alias("service_provider"),
    )


def expanded_integration_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct (integration, country) of the rules."""
    return (
        rules.select(
            "ordinal", "mode", "integration",
            F.explode("countries").alias("country"), "skip_usage_filter",
        )
        .dropDuplicates(["integration", "country"])
    )


def stops_by_mode(extract: DataFrame, mode: str) -> DataFrame:
    """Extract rows whose lower-cased type starts with ``mode``; null never matches."""
    return extract.filter(F.coalesce(F.col("positionType").startswith(F.lit(mode)), F.lit(False)))


def require_rules(rules: DataFrame) -> None:
    if rules.isEmpty():
        raise EmptyRulesError("integration_rules has no rows: nothing to build")


def permitted_providers(integration_providers: DataFrame) -> DataFrame:
    """Distinct (integration, provider_name) of the permission list; a null on either side permits nothing."""
    return (
        integration_provider_list(integration_providers)
        .filter(F.col("integration").isNotNull() & F.col("service_provider").isNotNull())
        .select("integration", F.col("service_provider").alias("provider_name"))
        .distinct()
    )


def routed_stop_providers(extract: DataFrame, rules: DataFrame, integration_providers: DataFrame,
                          keys: tuple[str, ...] = ()) -> DataFrame:
    """Each extract row once per integration whose mode, country and permissions it meets.

    ``keys`` names further columns of the extract to keep, such as a partner; so in the next two steps.

    Both rule sides are tiny and deduplicated before the join, so repeated
    permission rows or countries never multiply stop rows.
    """
    expanded = expanded_integration_rules(rules).select(
        "integration", "mode", "ordinal", F.col("country").alias("country_name")
    )
    permitted = permitted_providers(integration_providers)
    routes = small_side(
        expanded.join(permitted, "integration", "inner")
        .select("country_name", "provider_name", "integration", "mode", "ordinal")
    )
    joined = extract.join(routes, ["country_name", "provider_name"], "inner")
    return joined.filter(F.col("positionType").startswith(F.col("mode"))).select(
        *keys, *EXTRACT_COLUMNS, "integration", "mode", "ordinal"
    )


def integration_candidates(routed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Routed rows with the provider dropped, one per distinct record and integration."""
    return routed.select(*keys, *CANDIDATE_COLUMNS, "integration", "mode", "ordinal").distinct()


def usage_filtered_candidates(candidates: DataFrame, rules: DataFrame,
                              booking_override=(("train", "switzerland"),), keys: tuple[str, ...] = ()) -> DataFrame:
    """Candidates that pass the usage rule of their integration."""
    skip = small_side(rules.select("integration", "skip_usage_filter"))
    return (
        candidates.join(skip, "integration", "left")
        .filter(
            passes_usage(
                F.col("skip_usage_filter"), F.col("mode"), F.col("country_name"),
                F.col("bookingCountYearly"), F.col("usageFactor"), booking_override,
            )
        )
        .select(*keys, *CANDIDATE_COLUMNS, "integration", "mode", "ordinal")
    )


def channels_without_rows(kept: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose integration has no kept candidate."""
    present = kept.select("integration").distinct()
    return rules.select("ordinal", "mode", "integration").join(present, "integration", "left_anti") \
        .select("ordinal", "mode", "integration")


def check_not_empty(kept: DataFrame, rules: DataFrame) -> None:
    """Raise naming every configured integration that has no candidate."""
    empty = [r.integration for r in channels_without_rows(kept, rules).orderBy("ordinal").collect()]
    if empty:
        raise EmptyIntegrationError(
            "no candidates for: " + ", ".join(str(e) for e in empty)
        )
