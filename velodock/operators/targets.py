"""Night plans: how many bikes a station should hold when it reopens."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from velodock.config import PipelineConfig
from velodock.functions import local_micros
from velodock.operators.velocity import BIKES, DOCKS, TS
from velodock.workspace import write_once


@F.pandas_udf(ArrayType(LongType()))
def _missed_by_stock(seen: pd.Series, size: pd.Series) -> pd.Series:
    """For every opening stock from 0 to ``size``, the readings at which a day with these bikes would have been empty or full."""

    def replay(bikes: np.ndarray, size: int) -> np.ndarray:
        level = np.arange(size + 1)
        missed = np.zeros(size + 1, np.int64)
        for change in np.diff(bikes, prepend=bikes[:1]):
            level = np.clip(level + change, 0, size)
            missed += (level == 0) | (level == size)
        return missed

    return pd.Series([replay(b, n) for b, n in zip(seen, size)])


def overnight_targets(readings: DataFrame, cfg: PipelineConfig | None = None, day_starts: int = 5) -> DataFrame:
    """For each station, the opening stock that past days would have left empty or full least often.

    ``readings`` holds one row per station and poll; those with a negative or
    NULL count are left out.  A service day runs from ``day_starts`` o'clock
    local time to the same hour of the next date.  Every possible opening stock
    is replayed through every day, following the real changes in bikes within
    the limits of the station.  Of equally good ones the closest to the
    station's latest stock is taken, then the smaller.

    A day of a station is one row, replayed for all stocks at once; only one
    count for each stock leaves it.
    """
    cfg = cfg or PipelineConfig()
    day = F.floor((local_micros(TS, cfg.timezone) / 1_000_000 - day_starts * 3600) / 86400)
    usable = readings.where((F.col(BIKES) >= 0) & (F.col(DOCKS) >= 0))
    days = usable.groupBy("station_id", day.alias("day")).agg(
        F.array_sort(F.collect_list(F.struct(TS, BIKES))).alias("seen"),
        F.max(F.col(BIKES) + F.col(DOCKS)).alias("most"),
        F.count_if((F.col(BIKES) == 0) | (F.col(DOCKS) == 0)).alias("missed"),
    )
    days = write_once(days, "station-days")
    stations = days.groupBy("station_id").agg(
        F.max("most").alias("size"),
        F.count(F.lit(1)).alias("service_days"),
        F.max_by(F.element_at("seen", -1)[BIKES], "day").alias("bikes_now"),
        F.sum("missed").alias("missed_in_fact"),
    )
    replayed = days.join(stations.select("station_id", "size"), "station_id")
    outcomes = replayed.select("station_id", F.posexplode(_missed_by_stock(F.col(f"seen.{BIKES}"), "size")).alias("stock", "missed"))
    totals = outcomes.groupBy("station_id", F.col("stock").cast("long").alias("stock")).agg(F.sum("missed").alias("missed"))
    choice = F.min(F.struct("missed", F.abs(F.col("stock") - F.col("bikes_now")).alias("off"), "stock"))
    best = totals.join(stations.select("station_id", "bikes_now"), "station_id").groupBy("station_id").agg(choice.alias("best"))
    return stations.join(best, "station_id").select(
        "station_id", "size", "service_days", "bikes_now", F.col("best.stock").alias("target_bikes"), F.col("best.missed").alias("missed_at_target"), "missed_in_fact"
    )
