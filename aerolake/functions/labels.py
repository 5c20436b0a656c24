"""Rule-driven labels: part of day, pollution tier and zone.

Each label is a ``CASE WHEN`` chain compiled from the rule tuples in
:mod:`aerolake.config`, so Catalyst folds the thresholds to literals and the
first matching rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.config import (
    DEFAULT_DAY_BANDS,
    DEFAULT_NIGHT_LABEL,
    DEFAULT_TIERS,
    DEFAULT_TOP_TIER,
    DEFAULT_UNKNOWN_ZONE,
    DEFAULT_ZONES,
    DayBand,
    PollutionTier,
    Zone,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chain(cases: list[tuple[Column, str]], default: str) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def time_of_day(hour: Column | str, bands: Sequence[DayBand] = DEFAULT_DAY_BANDS,
                night: str = DEFAULT_NIGHT_LABEL) -> Column:
    """Part of the day for an hour; a NULL hour falls through to ``night``."""
    h = _col(hour)
    return _chain([((h >= b.start) & (h < b.end), b.label) for b in bands], night)


def pollution_category(co2: Column | str, noise: Column | str,
                       tiers: Sequence[PollutionTier] = DEFAULT_TIERS,
                       top: str = DEFAULT_TOP_TIER) -> Column:
    """Pollution tier from CO2 and noise together; the first tier that fits wins."""
    c, n = _col(co2), _col(noise)
    return _chain([((c < t.co2_below) & (n < t.noise_below), t.label) for t in tiers], top)


def assign_zone(lat: Column | str, lon: Column | str, zones: Sequence[Zone] = DEFAULT_ZONES,
                unknown: str = DEFAULT_UNKNOWN_ZONE) -> Column:
    """Name of the first rectangle containing the point, bounds inclusive, else ``unknown``.

    A short ordered chain suits tens of rectangles; a catalogue of thousands
    would be a range join against a zone table instead.
    """
    la, lo = _col(lat), _col(lon)
    return _chain(
        [(la.between(z.lat_min, z.lat_max) & lo.between(z.lon_min, z.lon_max), z.name) for z in zones],
        unknown,
    )
