"""Per-station flow: the prior poll, bike and dock velocities, time to empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.config import PipelineConfig
from velodock.functions import minutes_until_empty, per_minute_rate, round_half_away, whole_minutes_between
from velodock.schemas import VELOCITY_COLUMNS

TS = "ingested_at_utc"
BIKES, DOCKS = "num_bikes_available", "num_docks_available"
# Order of a station's rows within one poll: bikes, docks, then the other
# carried values, so that the order is total and reruns agree.
IN_POLL_ORDER = [
    BIKES,
    DOCKS,
    "availability_pct",
    "dock_pct",
    "total_operational_capacity",
    "is_critically_low_bikes",
    "is_critically_low_docks",
    "is_stale_reading",
    "short_name",
    "name",
    "lat",
    "lon",
]


# Largest number of copies of one row expanded by a single generator call;
# larger groups of copies are cut into pieces of this size and spread.
COPY_PIECE = 1024


def prior_snapshot(staged: DataFrame) -> DataFrame:
    """Attach each row's previous row of the same station.

    A station's rows are ordered by poll time, and rows of one poll by bikes,
    docks and then the other carried values (``IN_POLL_ORDER``, then the
    remaining columns), a total order.  The previous row gives
    ``prior_bikes_available``, ``prior_docks_available`` and
    ``prior_ingested_at_utc``; the gap is in whole minutes.  A station's
    first row has no prior.

    The order is resolved so that neither a station's whole history, nor all
    its rows of a poll, nor a large group of identical rows meets in one task:

    1. identical rows are collapsed to one row with a copy count, by an
       aggregate that combines copies map-side before the shuffle;
    2. of the rows of a (station, poll) with the same bikes and docks, every
       one after the first follows a row with its own counts, so its prior is
       known without a search;
    3. the first rows, one for each pair of counts, take their predecessor
       in the poll; the first of a poll takes the last of the previous poll,
       from a window over one key row per poll, bounded by the lookback;
    4. the copies are expanded again: the first copy of a distinct row takes
       the prior found above, the others follow an identical row, so their
       prior is the row's own bikes and docks in the same poll.  A group of
       more than ``COPY_PIECE`` copies is cut into pieces that are spread
       over tasks before expansion; only those piece rows are shuffled.
    """
    cols = staged.columns
    order = [c for c in IN_POLL_ORDER if c in cols] + [
        c for c in cols if c not in IN_POLL_ORDER and c not in ("station_id", TS)
    ]
    distinct = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    same_counts = Window.partitionBy("station_id", TS, BIKES, DOCKS).orderBy(*[F.col(c).asc_nulls_first() for c in order[2:]])
    # A flag, not a number: a filter on row numbers is pushed below the shuffle
    # of one branch only, which would then not be shared with the other.
    numbered = distinct.withColumn("_follows", F.lag(F.lit(True), 1, False).over(same_counts))
    in_poll = Window.partitionBy("station_id", TS).orderBy(F.col(BIKES).asc_nulls_first(), F.col(DOCKS).asc_nulls_first())
    ranked = numbered.filter(~F.col("_follows")).withColumns(
        {
            "_pos": F.row_number().over(in_poll),
            "_prev_b": F.lag(BIKES).over(in_poll),
            "_prev_d": F.lag(DOCKS).over(in_poll),
            "_is_last": F.lead(F.lit(True)).over(in_poll).isNull(),
        }
    )
    by_station = Window.partitionBy("station_id").orderBy(TS)
    # Reading the copy count keeps this branch's aggregate and window input
    # identical to the main branch's, so both shuffles are reused.
    poll_keys = (
        ranked.filter(F.col("_is_last") & (F.col("_copies") > 0))
        .select("station_id", TS, F.col(BIKES).alias("_kb"), F.col(DOCKS).alias("_kd"))
        .select(
            "station_id",
            TS,
            F.lag("_kb").over(by_station).alias("_pp_b"),
            F.lag("_kd").over(by_station).alias("_pp_d"),
            F.lag(TS).over(by_station).alias("_pp_ts"),
        )
    )
    first_in_poll = F.col("_pos") == 1
    # Null-safe keys infer no not-null filter, which would be pushed into one
    # branch only and stop the reuse of the shared shuffles.
    on = F.col("r.station_id").eqNullSafe(F.col("k.station_id")) & F.col(f"r.{TS}").eqNullSafe(F.col(f"k.{TS}"))
    firsts = ranked.alias("r").join(poll_keys.alias("k"), on, "left").select(
        *[f"r.{c}" for c in cols],
        "_copies",
        F.when(first_in_poll, F.col("_pp_b")).otherwise(F.col("_prev_b")).alias("_first_b"),
        F.when(first_in_poll, F.col("_pp_d")).otherwise(F.col("_prev_d")).alias("_first_d"),
        F.when(first_in_poll, F.col("_pp_ts")).otherwise(F.col(f"r.{TS}")).alias("_first_ts"),
    )
    followers = numbered.filter("_follows").select(
        *cols, "_copies", F.col(BIKES).alias("_first_b"), F.col(DOCKS).alias("_first_d"), F.col(TS).alias("_first_ts")
    )
    with_prior = firsts.unionByName(followers)
    # Up to COPY_PIECE copies are expanded where they are; the first copy
    # takes the prior found above, the others follow an identical row.
    hot = F.col("_copies") > COPY_PIECE
    in_place = with_prior.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), F.when(hot, 1).otherwise(F.col("_copies")).cast("int")))
    )
    first_copy = F.col("pos") == 0
    prior_ts = F.when(first_copy, F.col("_first_ts")).otherwise(F.col(TS))
    near = in_place.select(
        *cols,
        F.when(first_copy, F.col("_first_b")).otherwise(F.col(BIKES)).alias("prior_bikes_available"),
        F.when(first_copy, F.col("_first_d")).otherwise(F.col(DOCKS)).alias("prior_docks_available"),
        prior_ts.alias("prior_ingested_at_utc"),
        whole_minutes_between(prior_ts, F.col(TS)).alias("minutes_since_prior_snapshot"),
    )
    # The other copies of a larger group are cut into pieces of COPY_PIECE,
    # spread over tasks by an explicit repartition that adaptive execution
    # keeps as is, and expanded there; only the piece rows are shuffled.
    others = F.col("_copies") - 1
    pieces = distinct.filter(hot).select(
        *cols, "_copies", F.explode(F.sequence(F.lit(1), F.ceil(others / F.lit(COPY_PIECE)).cast("int"))).alias("_piece")
    )
    spread_over = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece_size = F.least(F.lit(COPY_PIECE), others - (F.col("_piece") - 1) * COPY_PIECE).cast("int")
    far = (
        pieces.repartition(spread_over, "station_id", TS, "_piece")
        .select(*cols, F.explode(F.array_repeat(F.lit(0), piece_size)).alias("_copy"))
        .select(
            *cols,
            F.col(BIKES).alias("prior_bikes_available"),
            F.col(DOCKS).alias("prior_docks_available"),
            F.col(TS).alias("prior_ingested_at_utc"),
            F.lit(0).cast("long").alias("minutes_since_prior_snapshot"),
        )
    )
    return near.unionByName(far)


def bike_rate(max_gap_minutes: int = 30) -> Column:
    return per_minute_rate(BIKES, "prior_bikes_available", "minutes_since_prior_snapshot", max_gap_minutes)


def dock_rate(max_gap_minutes: int = 30) -> Column:
    return per_minute_rate(DOCKS, "prior_docks_available", "minutes_since_prior_snapshot", max_gap_minutes)


def band_of(v: Column) -> Column:
    """Band of a bike velocity: drains, stable or refilling."""
    return (
        F.when(v.isNull(), "unknown")
        .when(v <= -0.5, "critical_drain")
        .when(v <= -0.2, "moderate_drain")
        .when(v <= -0.05, "slow_drain")
        .when(v < 0.05, "stable")
        .otherwise("refilling")
    )


def depletion_velocity(prior: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Bikes gained (positive) or lost (negative) per minute since the prior."""
    return prior.withColumn("depletion_velocity_per_min", bike_rate(max_gap_minutes))


def dock_fill_velocity(prior: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Free docks gained or lost per minute; negative means docks filling up."""
    return prior.withColumn("dock_fill_velocity_per_min", dock_rate(max_gap_minutes))


def minutes_to_empty(df: DataFrame) -> DataFrame:
    """Estimated minutes until a draining station is empty, at most 999."""
    return df.withColumn("est_minutes_to_empty", minutes_until_empty(BIKES, "depletion_velocity_per_min"))


def velocity_status(df: DataFrame) -> DataFrame:
    """Band of the bike velocity: drains, stable or refilling."""
    return df.withColumn("velocity_status", band_of(F.col("depletion_velocity_per_min")))


def station_velocity(staged: DataFrame, cfg: PipelineConfig | None = None) -> DataFrame:
    """Staged rows with their prior poll, velocities, time to empty and band,
    in one projection over the prior rows.

    Only columns that ``staged`` has are returned, so a caller that needs few
    of them moves no others.
    """
    gap = (cfg or PipelineConfig()).max_velocity_gap_minutes
    v = bike_rate(gap)
    flow = {
        "depletion_velocity_per_min": v,
        "dock_fill_velocity_per_min": dock_rate(gap),
        "est_minutes_to_empty": minutes_until_empty(F.col(BIKES), v),
        "velocity_status": band_of(v),
    }
    prior = prior_snapshot(staged)
    return prior.select(*[flow[c].alias(c) if c in flow else F.col(c) for c in VELOCITY_COLUMNS if c in flow or c in prior.columns])


#: What ``station_flow_history`` needs of a staged row.  Rows with equal counts
#: in one poll are alike to it, so their other columns need not order them.
FLOW_COLUMNS = ["station_id", TS, BIKES, DOCKS, "hour_of_day"]


def station_flow_history(velocity: DataFrame) -> DataFrame:
    """Per station and local hour of day, how the station's bikes move.

    ``polls`` counts the station's staged polls in that hour and
    ``measured_polls`` those with a velocity (a prior within the gap limit).
    The mean bike and dock velocities are over measured polls;
    ``draining_share`` is the share of measured polls in a drain band and
    ``critical_drain_polls`` counts the critical ones.  Crews read it to plan
    truck routes by time of day.

    One hash aggregate with map-side partial combine: even a station holding
    a large share of all rows reaches the shuffle as one partial row per task.
    """
    v = F.col("depletion_velocity_per_min")
    measured = F.count(v)
    return velocity.groupBy("station_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("polls"),
        measured.alias("measured_polls"),
        round_half_away(F.avg(v)).alias("avg_depletion_velocity"),
        round_half_away(F.avg("dock_fill_velocity_per_min")).alias("avg_dock_fill_velocity"),
        round_half_away(F.count_if(v <= -0.05) / F.nullif(measured, F.lit(0))).alias("draining_share"),
        F.count_if(v <= -0.5).alias("critical_drain_polls"),
    )
