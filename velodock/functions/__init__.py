"""Column-level helpers: rounding, local time and the velocity formulas."""

from velodock.functions.rounding import round_half_away, round_half_even
from velodock.functions.timefns import (
    local_wall_clock,
    local_micros,
    local_date,
    local_hour,
    local_second_of_day,
    whole_minutes_between,
    utc_day,
    utc_stamp,
)
from velodock.functions.domain import clamp, per_minute_rate, minutes_until_empty

__all__ = [
    "round_half_away",
    "round_half_even",
    "local_wall_clock",
    "local_micros",
    "local_date",
    "local_hour",
    "local_second_of_day",
    "whole_minutes_between",
    "utc_day",
    "utc_stamp",
    "clamp",
    "per_minute_rate",
    "minutes_until_empty",
]
