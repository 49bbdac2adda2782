"""Parameters of a feed run.

Partner, station types, the Swiss-style usage override and the clustering
threshold are parameters rather than code, so one deployment can serve
several partners or countries without edits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6_371_000.0

# Position types that count as live stations, compared case-sensitively.
STATION_TYPES = ("busStation", "trainStation")

# Priority stamped on every record taken from the positions catalogue.
SOURCE_PRIORITY = 2


@dataclass(frozen=True)
class FeedConfig:
    """Knobs of the stop feed.

    partner            partner id whose allow-lists decide which providers count.
    threshold_m        complete-linkage cut: clusters merge only below this distance.
    station_types      raw position types kept, matched exactly.
    booking_override   (mode, country) pairs that test yearly bookings instead of
                       the usage factor.
    fail_on_empty      raise when a configured integration ends up with no rows;
                       when False the empty ones are simply absent.
    task_links         most links (pairs of close stops) of one group of stops that a task
                       clusters; groups with more are merged by distributed rounds.
    max_rounds         safety limit for iterative graph rounds; hitting it raises.
    """

    partner: str = "partner_a"
    threshold_m: float = 120.0
    station_types: tuple[str, ...] = STATION_TYPES
    booking_override: tuple[tuple[str, str], ...] = (("train", "switzerland"),)
    fail_on_empty: bool = True
    task_links: int = 5_000_000
    max_rounds: int = 64
    earth_radius_m: float = EARTH_RADIUS_M

    def with_(self, **kw) -> "FeedConfig":
        return replace(self, **kw)
