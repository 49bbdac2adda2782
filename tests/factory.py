"""Build small input tables in memory for rule tests.

All names, ids and coordinates here are made up for the tests.
"""

from __future__ import annotations

import math

from haltline import schemas
from haltline.sources.tables import Inputs

R = 6_371_000.0


def east(metres: float) -> float:
    """Longitude on the equator ``metres`` east of longitude 0."""
    return math.degrees(metres / R)


def position(id, name="Stop", lat=0.0, lon=0.0, booking=1, search=1, usage=0.5, country=1,
             ptype="trainStation", providers=(1,), deleted=False, usage_null=False):
    terminals = None if providers is None else {"list": [
        None if p == "null-element" else {"element": {"providerId": p}} for p in providers
    ]}
    use = None if usage_null else {"bookingCountYearly": booking, "searchCountYearly": search,
                                   "usageFactor": usage}
    return (id, name, lat, lon, use, country, ptype, terminals, deleted, None)


DEFAULT_RULES = [
    (0, "train", "t_all", ["alpha", "switzerland", "japan"], False),
    (1, "train", "t_alpha", ["alpha"], False),
    (2, "bus", "b_all", ["alpha", "switzerland", "japan"], False),
    (3, "train", "t_exempt", ["japan"], True),
]


def inputs(spark, positions, countries=None, providers=None, allowlists=None,
           integration_providers=None, rules=None) -> Inputs:
    countries = countries or [(1, "ALPHA", "X"), (2, "Switzerland", "X"), (3, "Japan", "X")]
    providers = providers or [(1, "Carrier_1"), (1, "CARRIER_1"), (2, "Carrier_2"), (3, "Carrier_3")]
    allowlists = allowlists or [("partner_a", '["Carrier_1", "carrier_2"]'), ("partner_b", '["Carrier_3"]')]
    rules = rules or DEFAULT_RULES
    if integration_providers is None:
        integration_providers = [(r[2].upper(), p) for r in rules for p in ("CARRIER_1", "Carrier_2")]
        integration_providers += integration_providers
    return Inputs(
        positions=spark.createDataFrame(positions, schemas.POSITIONS),
        countries=spark.createDataFrame(countries, schemas.COUNTRIES),
        providers=spark.createDataFrame(providers, schemas.PROVIDERS),
        partner_allowlists=spark.createDataFrame(allowlists, schemas.PARTNER_ALLOWLISTS),
        integration_providers=spark.createDataFrame(integration_providers, schemas.INTEGRATION_PROVIDERS),
        integration_rules=spark.createDataFrame(rules, schemas.INTEGRATION_RULES),
    )
