"""Decimal rounding of doubles that stays inside whole-stage codegen.

Spark's ``round`` and other engines disagree on halves of binary doubles
(0.00145 is stored just below the half).  These forms are plain arithmetic,
so any SQL engine evaluates them identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absorbs the binary error of a decimal half, in units of the last kept place.
_HALF_EPS = 1e-7


def round_half_away(c: Column | str, places: int = 4) -> Column:
    """Round to ``places`` decimals, halves away from zero; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    mag = F.floor(F.abs(c) * scale + F.lit(0.5 + _HALF_EPS)) / scale
    # Adding 0.0 turns -0.0 into 0.0.
    return F.signum(c) * mag + F.lit(0.0)


def round_half_even(c: Column | str, places: int = 4) -> Column:
    """Round to ``places`` decimals, halves to even (as NumPy and pandas do)."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c * scale) / scale + F.lit(0.0)
