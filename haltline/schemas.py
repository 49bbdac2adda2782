"""Declared schemas of the inputs and of every published shape.

Inputs are always read with these schemas (never inferred), so a drifting
warehouse export fails loudly at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

USAGE = T.StructType(
    [
        T.StructField("bookingCountYearly", T.LongType()),
        T.StructField("searchCountYearly", T.LongType()),
        T.StructField("usageFactor", T.DoubleType()),
    ]
)

TERMINALS = T.StructType(
    [
        T.StructField(
            "list",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "element",
                            T.StructType([T.StructField("providerId", T.LongType())]),
                        )
                    ]
                )
            ),
        )
    ]
)

POSITIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("defaultName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("usage", USAGE),
        T.StructField("countryId", T.LongType()),
        T.StructField("positionType", T.StringType()),
        T.StructField("relatedTerminals", TERMINALS),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("updatedAt", T.TimestampType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("continentname", T.StringType()),
    ]
)

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", T.LongType()),
        T.StructField("provider_name", T.StringType()),
    ]
)

PARTNER_ALLOWLISTS = T.StructType(
    [
        T.StructField("partner_id", T.StringType()),
        T.StructField("providers_list", T.StringType()),
    ]
)

INTEGRATION_PROVIDERS = T.StructType(
    [
        T.StructField("integration", T.StringType()),
        T.StructField("service_provider", T.StringType()),
    ]
)

INTEGRATION_RULES = T.StructType(
    [
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("integration", T.StringType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("skip_usage_filter", T.BooleanType()),
    ]
)

INPUTS = {
    "positions": POSITIONS,
    "countries": COUNTRIES,
    "providers": PROVIDERS,
    "partner_allowlists": PARTNER_ALLOWLISTS,
    "integration_providers": INTEGRATION_PROVIDERS,
    "integration_rules": INTEGRATION_RULES,
}

# The ten columns that identify one stop record (everything but provider and priority).
RECORD_COLUMNS = [
    "stop_id",
    "stop_name",
    "positionType",
    "latitude",
    "longitude",
    "country_name",
    "bookingCountYearly",
    "searchCountYearly",
    "usageFactor",
]

EXTRACT_COLUMNS = [
    "stop_id",
    "stop_name",
    "provider_name",
    "positionType",
    "latitude",
    "longitude",
    "country_name",
    "bookingCountYearly",
    "searchCountYearly",
    "usageFactor",
    "source_priority",
]

CANDIDATE_COLUMNS = [c for c in EXTRACT_COLUMNS if c != "provider_name"]

# The published feed layout, in order.
FEED = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("positionType", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("bookingCountYearly", T.LongType()),
        T.StructField("searchCountYearly", T.LongType()),
        T.StructField("usageFactor", T.DoubleType()),
        T.StructField("source_priority", T.LongType()),
        T.StructField("cluster_id", T.LongType()),
        T.StructField("keep_flag", T.BooleanType()),
        T.StructField("integration", T.StringType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED.fields]

PUBLISHED = T.StructType(FEED.fields + [T.StructField("mode", T.StringType())])

PUBLISHED_COLUMNS = [f.name for f in PUBLISHED.fields]
