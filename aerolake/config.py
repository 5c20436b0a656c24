"""Rules and storage settings, held as data.

Every labelling and validation rule of the pipeline is a frozen dataclass, so a
deployment can change thresholds without touching transformation code, and a
rule change is visible in one place.  The defaults are the production rules.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Range:
    """Open interval ``lo < value < hi`` that a measure must fall in."""

    column: str
    lo: float
    hi: float
    reason: str


@dataclass(frozen=True)
class DayBand:
    """Hours ``[start, end)`` of the UTC day that carry one label."""

    label: str
    start: int
    end: int


@dataclass(frozen=True)
class PollutionTier:
    """A reading is in this tier when ``co2 < co2_below`` and ``noise < noise_below``."""

    label: str
    co2_below: float
    noise_below: float


@dataclass(frozen=True)
class Zone:
    """Named latitude/longitude rectangle, bounds inclusive."""

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Columns a reading must carry (non-NULL, not NaN) to be refined.
REQUIRED_MEASURES = ("co2_ppm", "noise_db", "temperature_c", "latitude", "longitude")

# Valid measurement ranges; all four bounds are strict.
DEFAULT_RANGES = (
    Range("co2_ppm", 0.0, 10000.0, "co2_out_of_range"),
    Range("noise_db", 10.0, 150.0, "noise_out_of_range"),
)

# Parts of the day by UTC hour; the first band that matches wins.
DEFAULT_DAY_BANDS = (
    DayBand("morning", 5, 12),
    DayBand("afternoon", 12, 17),
    DayBand("evening", 17, 21),
)
DEFAULT_NIGHT_LABEL = "night"

# Pollution tiers, tested in order; a reading that fits none is high impact.
DEFAULT_TIERS = (
    PollutionTier("Clean & Quiet", 400.0, 50.0),
    PollutionTier("Moderate", 800.0, 70.0),
)
DEFAULT_TOP_TIER = "High Impact"

# Zone rectangles, tested in order, so a point on a shared edge takes the first.
DEFAULT_ZONES = (
    Zone("residential", 51.728, 51.730, 5.360, 5.364),
    Zone("industrial", 51.726, 51.728, 5.360, 5.366),
    Zone("construction", 51.729, 51.731, 5.365, 5.368),
)
DEFAULT_UNKNOWN_ZONE = "unknown"

# Topics that carry the two non-device wire shapes; every other topic is a device topic.
FLAT_TOPIC = "readings.flat.v1"
BATCH_TOPIC = "readings.batch.v1"


@dataclass(frozen=True)
class RefineRules:
    """Everything the Bronze-to-Silver refinement needs to know."""

    required: tuple[str, ...] = REQUIRED_MEASURES
    ranges: tuple[Range, ...] = DEFAULT_RANGES
    day_bands: tuple[DayBand, ...] = DEFAULT_DAY_BANDS
    night_label: str = DEFAULT_NIGHT_LABEL
    tiers: tuple[PollutionTier, ...] = DEFAULT_TIERS
    top_tier: str = DEFAULT_TOP_TIER
    zones: tuple[Zone, ...] = DEFAULT_ZONES
    unknown_zone: str = DEFAULT_UNKNOWN_ZONE

    @property
    def zone_names(self) -> tuple[str, ...]:
        return tuple(z.name for z in self.zones) + (self.unknown_zone,)


@dataclass(frozen=True)
class HealthRules:
    """Thresholds of the fleet-health operators."""

    stuck_measures: tuple[str, ...] = ("co2_ppm", "noise_db", "temperature_c", "humidity")
    stuck_min_run: int = 5
    interval_s: float = 10.0
    max_gap_s: float = 15.0
    late_threshold_s: float = 60.0
    burst_gap_s: float = 1.0
    burst_min_size: int = 2
    episode_min_len: int = 3
    # Readings on each side that a reading is held against, and how far from them it is a spike.
    spike_neighbours: int = 3
    spike_factor: float = 6.0
    spike_slack: float = 0.01
    # Longest gap that the minute series bridges.
    bridge_gap_s: float = 300.0
    # Length of the time buckets that split a per-sensor sequence for skew safety.
    bucket_seconds: int = 3600


@dataclass(frozen=True)
class StreamSettings:
    """Knobs shared by the streaming jobs."""

    max_messages_per_trigger: int = 200_000
    dedup_horizon: str = "10 minutes"
    #: Clock time without rows after which a group of de-duplication state goes.
    dedup_idle: str = "1 hour"
    window_size: str = "1 hour"
    window_lateness: str = "1 hour"


DEFAULT_RULES = RefineRules()
DEFAULT_HEALTH = HealthRules()
DEFAULT_STREAM = StreamSettings()
