"""The usage rule that decides which routed stops stay in a feed.

Exempt channels keep every row.  Configured (mode, country) pairs test
yearly bookings; all other rows test the usage factor.  A null or NaN value
fails its test, and a null country takes the usage-factor branch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive(c: Column) -> Column:
    """c > 0 with null and NaN failing (never null itself)."""
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def passes_usage(skip: Column, mode: Column, country: Column, bookings: Column,
                 usage_factor: Column,
                 booking_override: Iterable[tuple[str, str]]) -> Column:
    override = F.lit(False)
    for m, c in booking_override:
        override = override | F.coalesce((mode == F.lit(m)) & (country == F.lit(c)), F.lit(False))
    return (
        F.when(F.coalesce(skip, F.lit(False)), F.lit(True))
        .when(override, positive(bookings))
        .otherwise(positive(usage_factor))
    )


def usable_usage(c: Column) -> Column:
    """The usage factor with NaN turned into null, so max() and equality skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))
