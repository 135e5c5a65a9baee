"""Truck plans: which station gives bikes to which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions.geo import FARTHEST_M, cube_of, cubes_beside, metres_between
from velodock.operators.outcomes import station_readings
from velodock.operators.snapshots import availability_ratios, critical_flags
from velodock.operators.velocity import BIKES, DOCKS, TS
from velodock.workspace import write_once


def stations_to_balance(staged_poll: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """One row per station of a poll: what it can give or take to be half full, whether it runs low, and where it is.

    Readings with negative counts or without a position on the globe are left out.
    """
    places = staged_poll.groupBy("station_id", TS).agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    counts = critical_flags(availability_ratios(station_readings(staged_poll)), cfg.low_stock_threshold)
    half = F.floor((F.col(BIKES) + F.col(DOCKS)) / 2)
    return (
        counts.where((F.col(BIKES) >= 0) & (F.col(DOCKS) >= 0))
        .join(places, ["station_id", TS])
        .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        .select(
            "station_id",
            F.greatest(F.col(BIKES) - half, F.lit(0)).cast("long").alias("give"),
            F.greatest(half - F.col(BIKES), F.lit(0)).cast("long").alias("take"),
            (F.when(F.col(BIKES) > half, F.col("is_critically_low_docks")).otherwise(F.col("is_critically_low_bikes"))).alias("urgent"),
            F.radians("lat").alias("lat"),
            F.radians("lon").alias("lon"),
        )
    )


def _pairs_within(stations: DataFrame, reach: int) -> DataFrame:
    """Givers and takers at most ``reach`` metres apart that may trade."""
    givers = stations.where("give > 0").withColumn("cube", cube_of(reach)).alias("g")
    takers = stations.where("take > 0").withColumn("cube", F.explode(cubes_beside(reach))).alias("t")
    pairs = givers.join(takers, (F.col("g.cube") == F.col("t.cube")) & (F.col("g.urgent") | F.col("t.urgent")))
    return pairs.select(
        F.col("g.station_id").alias("from_station_id"), F.col("t.station_id").alias("to_station_id"), metres_between("g", "t").alias("distance_m"), "g.give", "t.take"
    ).where(F.col("distance_m") <= reach)


def _settled(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the bikes moved by those that are the closest left for both ends, and what is left after them."""
    by_giver, by_taker = Window.partitionBy("from_station_id"), Window.partitionBy("to_station_id")
    pair = F.struct("distance_m", "from_station_id", "to_station_id")
    chosen = pairs.withColumn("first", F.min(pair).over(by_giver)).withColumn("first_too", F.min(pair).over(by_taker))
    mutual = (pair == F.col("first")) & (pair == F.col("first_too"))
    moved = chosen.withColumn("bikes", F.when(mutual, F.least("give", "take")).otherwise(0)).drop("first", "first_too")
    left = moved.withColumn("take", F.col("take") - F.sum("bikes").over(by_taker))
    return left.withColumn("give", F.col("give") - F.sum("bikes").over(by_giver))


def rebalancing_moves(staged_poll: DataFrame, cfg: PipelineConfig | None = None, reach: int = 1000, pairs_at_once: int = 1_000_000) -> DataFrame:
    """Bikes to carry from station to station so that low ones get relief from the nearest others.

    ``staged_poll`` holds the staged rows of one poll.  A station above half
    full gives the excess and one below takes what it lacks; a pair may trade
    if the giver is critically low on docks or the taker on bikes.  Always the
    closest pair left (ties: smaller ids as text) moves as many bikes as both
    allow.

    Pairs are looked for within ``reach`` metres, then within four times that,
    and so on, among the stations that still have something to trade, so far
    pairs are only built for what near ones leave over.  Once the stations left
    form at most ``pairs_at_once`` pairs, all distances are taken together.  Within
    a reach, all pairs that are the closest for both their ends are settled in
    one step: no other pair could change what they move.
    """
    stations = write_once(stations_to_balance(staged_poll, cfg or PipelineConfig()).where("give > 0 OR take > 0"), "stations-to-balance")
    plan: list[DataFrame] = []
    while reach:
        sides = stations.agg(F.count_if(F.col("give") > 0), F.count_if(F.col("take") > 0)).first()
        if not sides[0] * sides[1]:
            break
        if sides[0] * sides[1] <= pairs_at_once:
            reach = FARTHEST_M
        pairs, found = write_once(_pairs_within(stations, reach), "pairs"), []
        while not pairs.isEmpty():
            step = write_once(_settled(pairs), "moves")
            found.append(step.where("bikes > 0"))
            pairs = step.where("bikes = 0 AND give > 0 AND take > 0")
        if found:
            moves = reduce(DataFrame.unionAll, found)
            plan.append(moves)
            given = moves.groupBy(F.col("from_station_id").alias("station_id")).agg(F.sum("bikes").alias("moved"))
            taken = moves.groupBy(F.col("to_station_id").alias("station_id")).agg(F.sum("bikes").alias("moved"))
            left = stations.join(given.unionAll(taken), "station_id", "left").withColumns(
                {side: F.when(F.col(side) > 0, F.col(side) - F.coalesce("moved", F.lit(0))).otherwise(0) for side in ("give", "take")}
            )
            stations = write_once(left.drop("moved").where("give > 0 OR take > 0"), "stations-to-balance")
        reach = min(4 * reach, FARTHEST_M) if reach < FARTHEST_M else 0
    columns = ["from_station_id", "to_station_id", "bikes", "distance_m"]
    if not plan:
        return stations.sparkSession.createDataFrame([], "from_station_id string, to_station_id string, bikes long, distance_m long")
    return reduce(DataFrame.unionAll, plan).select(*columns)
