"""Parameters of the pipeline, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone


@dataclass(frozen=True)
class Zone:
    """A named rectangle of the city; bounds are inclusive."""

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Neighbourhood rectangles of Mexico City, tested in this order; the first
# rectangle containing a station wins, because the rectangles overlap.
DEFAULT_ZONES: tuple[Zone, ...] = (
    Zone("Roma / Condesa", 19.400, 19.430, -99.190, -99.155),
    Zone("Reforma / Polanco", 19.420, 19.445, -99.220, -99.160),
    Zone("Centro Histórico", 19.425, 19.445, -99.145, -99.120),
    Zone("Doctores / Narvarte", 19.390, 19.420, -99.170, -99.140),
    Zone("Tlatelolco / Tepito", 19.440, 19.465, -99.145, -99.120),
)
# Zone of every station outside all rectangles, or without coordinates.
OTHER_ZONE = "Otra Zona"


def _utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class PipelineConfig:
    """Every threshold and window of the pipeline.

    ``as_of`` is the instant a build is evaluated at.  It stands in for every
    wall-clock read, so a rebuild over the same history is reproducible.
    Without ``lookback_days`` the whole history is staged.
    """

    as_of: datetime | None = None
    lookback_days: int | None = 2
    timezone: str = "America/Mexico_City"
    # Nightly closure, local seconds of day: [closed_from, closed_until).
    closed_from_s: int = 30 * 60
    closed_until_s: int = 5 * 3600
    low_stock_threshold: float = 0.10
    stale_minutes: int = 15
    max_velocity_gap_minutes: int = 30
    expected_polls_per_hour: int = 4
    min_polls_per_hour: int = 2
    min_coverage: float = 0.90
    freshness_warn_minutes: int = 30
    freshness_error_minutes: int = 60
    # Day-ago comparison window, seconds before the poll, both inclusive.
    day_ago_min_s: int = 85_500
    day_ago_max_s: int = 87_300
    dispatch_window_minutes: int = 30
    zones: tuple[Zone, ...] = field(default=DEFAULT_ZONES)
    other_zone: str = OTHER_ZONE

    def at(self, as_of: datetime) -> "PipelineConfig":
        """The same configuration evaluated at another instant."""
        return replace(self, as_of=_utc(as_of))

    @property
    def as_of_utc(self) -> datetime:
        if self.as_of is None:
            raise ValueError("PipelineConfig.as_of must be set for this operator")
        return _utc(self.as_of)
