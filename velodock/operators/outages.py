"""Spells during which stations had no bikes or no free docks: how long, how far they spread and what they cost."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import local_hour, whole_minutes_between
from velodock.functions.graph import component_labels
from velodock.functions.nearby import in_space, linked_groups, near_rows
from velodock.operators.velocity import BIKES, DOCKS, TS
from velodock.workspace import write_once


def outage_readings(readings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Each reading without bikes or without free docks, with the ``outage_type`` and number of its station's spell.

    ``until`` is the station's next reading, if it comes at most
    ``max_gap_minutes`` whole minutes later.
    """
    by_time = Window.partitionBy("station_id").orderBy(TS)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    outages = {"empty": F.coalesce(F.col(BIKES) <= 0, F.lit(False)), "full": F.coalesce(F.col(DOCKS) <= 0, F.lit(False))}
    seen = readings.withColumns({**outages, "_before": F.lag(TS).over(by_time), "_after": F.lead(TS).over(by_time)})
    joined = F.coalesce(whole_minutes_between("_before", TS) <= max_gap_minutes, F.lit(False))
    # A reading outside an outage, or after a gap, starts the next spell's number.
    numbered = seen.withColumns(
        {f"_{kind}_starts": (~(F.col(kind) & joined & F.lag(kind).over(by_time))).cast("long") for kind in outages}
    ).withColumns({f"_{kind}_spell": F.sum(f"_{kind}_starts").over(so_far) for kind in outages})
    spells = F.array(*[F.when(F.col(k), F.struct(F.lit(k).alias("kind"), F.col(f"_{k}_spell").alias("spell"))) for k in outages])
    until = F.when(whole_minutes_between(TS, "_after") <= max_gap_minutes, F.col("_after"))
    return numbered.select("station_id", TS, until.alias("until"), F.explode(F.array_compact(spells)).alias("_in")).select(
        "station_id", F.col("_in.kind").alias("outage_type"), F.col("_in.spell").alias("spell"), TS, "until"
    )


def stock_outages(readings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """One row per station, outage type (``empty`` or ``full``) and spell.

    ``readings`` holds one row per station and poll (``station_readings``).  A
    spell is a longest run of readings without bikes, or without free docks,
    none more than ``max_gap_minutes`` whole minutes after the one before.  It
    ends at the station's next reading, if that comes within the same gap;
    otherwise the end is NULL and the length runs to the last reading seen.
    A NULL count is no outage.
    """
    found = (
        outage_readings(readings, max_gap_minutes)
        .groupBy("station_id", "outage_type", "spell")
        .agg(
            F.min(TS).alias("started_at_utc"),
            F.max(TS).alias("last_seen_at_utc"),
            F.max_by("until", TS).alias("ended_at_utc"),
            F.count(F.lit(1)).alias("polls"),
        )
    )
    length = whole_minutes_between("started_at_utc", F.coalesce("ended_at_utc", "last_seen_at_utc"))
    return found.drop("spell").withColumn("duration_minutes", length)


def _touching_in_hour(reach: int):
    """Names each outage reading of one type and hour after a spell (``head``) that its own is connected with."""

    def heads(rows: pd.DataFrame) -> pd.DataFrame:
        spell, names = pd.factorize(rows["name"])
        at, poll = rows[["x", "y", "z"]].to_numpy(), pd.factorize(rows["poll"])[0]
        a, b = (np.concatenate(ends) for ends in zip(*near_rows(at, at, (poll, poll), reach, every_cube=True)))
        head = linked_groups(len(names), spell[a], spell[b])[spell]
        return rows.drop(columns=["x", "y", "z"]).assign(head=np.asarray(names)[head])

    return heads


def area_outages(readings: DataFrame, places: DataFrame, reach: int = 300, max_gap_minutes: int = 30) -> DataFrame:
    """Outages that spread over neighbouring stations, where riders cannot walk to the next one.

    Two spells of the same type touch if their stations are at most ``reach``
    metres apart and were out in the same poll.  Each row is a largest set of
    spells connected by touching; a spell that touches no other is in none.
    ``peak_stations`` is the most stations out at once, first at ``peak_at_utc``.
    Stations without a row in ``places`` take no part.

    Spells are connected within each hour first, without listing the touching
    pairs, whose number grows with the square of the stations in an area.  The
    groups of different hours are then linked by the spells that they share.
    """
    by_spell = Window.partitionBy("station_id", "outage_type", "spell")
    name = F.concat_ws("|", "station_id", "outage_type", "spell")
    out = outage_readings(readings, max_gap_minutes).withColumns({"name": name, "starts": F.unix_micros(F.min(TS).over(by_spell))})
    out = out.join(places, "station_id").select("name", "station_id", "outage_type", F.unix_micros(TS).alias("poll"), "starts", *in_space("lat", "lon"))
    hour = F.floor(F.col("poll") / 3_600_000_000)
    kept = "name string, station_id string, outage_type string, poll long, starts long, head string"
    out = write_once(out.groupBy("outage_type", hour.alias("hour")).applyInPandas(_touching_in_hour(reach), kept), "outage-readings")
    out = out.select("name", "station_id", "outage_type", "head", F.timestamp_micros("poll").alias(TS), F.timestamp_micros("starts").alias("starts"))
    heads = out.groupBy("name").agg(F.array_sort(F.collect_set("head")).alias("heads")).where(F.size("heads") > 1)
    areas = component_labels(heads.select(F.col("heads")[0].alias("a"), F.explode("heads").alias("b")))
    members = out.join(areas.withColumnRenamed("node", "head"), "head", "left").withColumn("area", F.coalesce("label", "head"))
    polls = members.groupBy("area", TS).agg(F.count(F.lit(1)).alias("stations"))
    peaks = polls.groupBy("area").agg(
        F.max("stations").alias("peak_stations"), F.max_by(TS, F.struct("stations", -F.unix_micros(TS))).alias("peak_at_utc")
    )
    spells = members.groupBy("area", "outage_type", "name", "station_id", "starts").agg(F.max(TS).alias("last"))
    found = spells.groupBy("area", "outage_type").agg(
        F.min("starts").alias("started_at_utc"),
        F.min(F.struct("starts", "station_id"))["station_id"].alias("first_station_id"),
        F.max("last").alias("last_seen_at_utc"),
        F.array_sort(F.collect_set("station_id")).alias("station_ids"),
        F.count(F.lit(1)).alias("spells"),
    )
    return found.where("spells > 1").join(peaks, "area").drop("area")


def _served(reach: int):
    """Of one poll, the stations without bikes (those with a ``station_id``) that have one with bikes within reach."""

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        empty = rows["station_id"].notna().to_numpy()
        at = rows[["x", "y", "z"]].to_numpy()
        same = np.zeros(len(rows))
        found = [a for a, _ in near_rows(at[empty], at[~empty], (same[empty], same[~empty]), reach, every_cube=False)]
        return rows.loc[empty, ["station_id", "poll"]].iloc[np.concatenate(found)]

    return near


def missed_rides(readings: DataFrame, places: DataFrame, cfg: PipelineConfig | None = None, reach: int = 300) -> DataFrame:
    """Rides probably missed in each spell without bikes, and how many a station in walking distance could have served.

    A station's usual rides per minute are those it had in the same local hour
    while it had bikes; without such an hour, those of all its time with bikes.
    They are counted from the fall in bikes between readings no farther apart
    than an outage may have gaps.  ``nearby_rides`` is the part missed while
    another station within ``reach`` metres had bikes.
    """
    cfg = cfg or PipelineConfig()
    gap = cfg.max_velocity_gap_minutes
    by_time = Window.partitionBy("station_id").orderBy(TS)
    readings = write_once(readings.select("station_id", TS, BIKES), "readings")
    bikes = F.when(F.col(BIKES).isNotNull(), F.greatest(BIKES, F.lit(0)))
    hour = local_hour(TS, cfg.timezone).alias("hour")
    spans = readings.select("station_id", TS, hour, bikes.alias("bikes"), F.lead(TS).over(by_time).alias("until"), F.lead(bikes).over(by_time).alias("later"))
    spans = spans.where((whole_minutes_between(TS, "until") <= gap) & (F.col("bikes") > 0))
    minutes = (F.unix_micros("until") - F.unix_micros(TS)) / 60_000_000
    hourly = spans.groupBy("station_id", "hour").agg(F.sum(F.greatest(F.col("bikes") - F.col("later"), F.lit(0))).alias("rides"), F.sum(minutes).alias("minutes"))
    always = hourly.groupBy("station_id").agg((F.sum("rides") / F.sum("minutes")).alias("usual"))
    hourly = hourly.select("station_id", "hour", (F.col("rides") / F.col("minutes")).alias("hourly"))
    empty = write_once(outage_readings(readings.withColumn(DOCKS, F.lit(None).cast("long")), gap).drop("outage_type"), "empty-readings")
    without = F.when(F.col(BIKES) <= 0, F.col("station_id")).alias("station_id")
    placed = readings.where(F.col(BIKES).isNotNull()).join(places, "station_id").select(without, F.unix_micros(TS).alias("poll"), *in_space("lat", "lon"))
    served = placed.groupBy("poll").applyInPandas(_served(reach), "station_id string, poll long")
    served = served.select("station_id", F.timestamp_micros("poll").alias(TS), F.lit(True).alias("served"))
    missed = F.coalesce("hourly", "usual", F.lit(0.0)) * F.coalesce(minutes, F.lit(0.0))
    each = empty.withColumn("hour", hour).join(hourly, ["station_id", "hour"], "left").join(always, "station_id", "left").join(served, ["station_id", TS], "left")
    return (
        each.groupBy("station_id", "spell")
        .agg(F.min(TS).alias("started_at_utc"), F.sum(missed).alias("missed_rides"), F.sum(F.when(F.col("served"), missed).otherwise(0.0)).alias("nearby_rides"))
        .drop("spell")
    )
