"""Column formulas of the station-flow model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Limit a value to [lo, hi]; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def per_minute_rate(
    current: Column | str, prior: Column | str, minutes: Column | str, max_gap: int
) -> Column:
    """Change per minute since the prior poll.

    NULL without a prior value, at a zero-minute gap, or when the gap is
    longer than ``max_gap`` whole minutes; otherwise unrounded.
    """
    current, prior, minutes = _col(current), _col(prior), _col(minutes)
    usable = prior.isNotNull() & minutes.isNotNull() & (minutes > 0) & (minutes <= max_gap)
    return F.when(usable, (current - prior).cast("double") / minutes.cast("double"))


def minutes_until_empty(bikes: Column | str, velocity: Column | str, cap: float = 999.0) -> Column:
    """Minutes until a draining station is empty at its current rate.

    NULL unless the station is draining; 0 when it already has no bikes;
    otherwise ``-bikes / velocity``, at most ``cap``.
    """
    bikes, velocity = _col(bikes), _col(velocity)
    return (
        F.when(velocity.isNull() | (velocity >= 0), F.lit(None).cast("double"))
        .when(bikes <= 0, F.lit(0.0))
        .otherwise(F.least(F.lit(cap), -bikes.cast("double") / velocity))
    )
