"""Station reliability over the whole snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import local_date, round_half_away
from velodock.operators.staging import is_stale

TS = "ingested_at_utc"


def station_reliability(snapshots: DataFrame, tz: str = "America/Mexico_City", stale_minutes: int = 15) -> DataFrame:
    """Per station and local day: readings, offline and stale readings with
    their shares, and the mean and largest count of disabled bikes.

    Offline means not installed or not renting; stale means the station's
    report is more than ``stale_minutes`` whole minutes older than the poll.
    Maintenance crews read it to find stations that drop out or stop
    reporting.  Every row of the history counts, repeated rows included.

    One hash aggregate with map-side partial combine, so a station holding a
    large share of the history reaches the shuffle as one partial row per
    task; the day key is computed in the scan stage.
    """
    offline = ~(F.col("is_installed") & F.col("is_renting"))
    stale = is_stale(stale_minutes)
    readings = F.count(F.lit(1))
    return snapshots.groupBy("station_id", local_date(TS, tz).cast("string").alias("snapshot_date")).agg(
        readings.alias("readings"),
        F.count_if(offline).alias("offline_readings"),
        F.count_if(stale).alias("stale_readings"),
        round_half_away(F.count_if(offline) / readings).alias("offline_share"),
        round_half_away(F.count_if(stale) / readings).alias("stale_share"),
        round_half_away(F.avg("num_bikes_disabled")).alias("avg_bikes_disabled"),
        F.max("num_bikes_disabled").alias("max_bikes_disabled"),
    )
