"""Row rules and per-poll summaries of the snapshot history.

A snapshot row describes one station at one poll.  These operators recompute
its ratios, apply the row contract, and summarise each poll the way the
ingestion run reports it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.functions import round_half_even
from velodock.operators.staging import DAY_PARTITION
from velodock.schemas import SNAPSHOT_COLUMNS

TS = "ingested_at_utc"

# Columns that must be present on every snapshot row (all but the ratios).
REQUIRED_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("availability_pct", "dock_pct")]
# Counts that may never be negative.
NON_NEGATIVE_COLUMNS = [
    "capacity",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "total_operational_capacity",
]


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half-even to four places; NULL when whole is 0."""
    raw = F.when(whole != 0, part.cast("double") / whole.cast("double"))
    return round_half_even(F.nanvl(raw, F.lit(None).cast("double")), 4)


def availability_ratios(df: DataFrame) -> DataFrame:
    """Recompute operational capacity and both ratios from the counts.

    Capacity is bikes plus docks available; the nominal ``capacity`` is not
    used.  Negative counts are taken as they are; a capacity too large for a
    whole number is NULL, as are its ratios.
    """
    cap = F.try_add(F.col("num_bikes_available"), F.col("num_docks_available"))
    return (
        df.withColumn("total_operational_capacity", cap)
        .withColumn("availability_pct", ratio(F.col("num_bikes_available"), cap))
        .withColumn("dock_pct", ratio(F.col("num_docks_available"), cap))
    )


def critical_flags(df: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Flag rows whose stored four-place ratio is below ``threshold``.

    A NULL ratio (zero capacity) is never low.
    """
    return df.withColumn(
        "is_critically_low_bikes", F.coalesce(F.col("availability_pct") < threshold, F.lit(False))
    ).withColumn("is_critically_low_docks", F.coalesce(F.col("dock_pct") < threshold, F.lit(False)))


def _column_failures() -> list[tuple[str, Column]]:
    """(column, failed) for every rule of the row contract."""
    rules: list[tuple[str, Column]] = []
    for c in REQUIRED_COLUMNS:
        rules.append((c, F.col(c).isNull()))
    rules.append(("lat", ~F.col("lat").between(-90.0, 90.0)))
    rules.append(("lon", ~F.col("lon").between(-180.0, 180.0)))
    for c in NON_NEGATIVE_COLUMNS:
        rules.append((c, F.col(c) < 0))
    for c in ("availability_pct", "dock_pct"):
        rules.append((c, F.col(c).isNotNull() & ~F.col(c).between(0.0, 1.0)))
    return rules


def is_valid_row() -> Column:
    """True when the row meets the whole row contract."""
    ok = F.lit(True)
    for _, failed in _column_failures():
        ok = ok & ~F.coalesce(failed, F.lit(False))
    return ok


def failed_columns() -> Column:
    """Sorted, distinct names of the columns whose rule fails."""
    flagged = [F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in _column_failures()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def valid_snapshots(df: DataFrame) -> DataFrame:
    """Keep rows meeting the row contract; a bad row never fails the batch."""
    return df.filter(is_valid_row()).drop(DAY_PARTITION)


def rejected_snapshots(df: DataFrame) -> DataFrame:
    """Rows breaking the row contract, with the names of the failing columns."""
    return df.filter(~is_valid_row()).drop(DAY_PARTITION).withColumn("failed_columns", failed_columns())


def active_stations(df: DataFrame) -> DataFrame:
    """Keep stations that are installed and renting; returning is ignored."""
    return df.filter(F.col("is_installed") & F.col("is_renting")).drop(DAY_PARTITION)


def snapshot_summary(valid: DataFrame) -> DataFrame:
    """Per poll: rows polled, offline rows and rows low on bikes or docks."""
    return valid.groupBy(TS).agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(~F.col("is_installed") | ~F.col("is_renting")).alias("offline"),
        F.count_if(F.col("is_critically_low_bikes")).alias("low_bikes"),
        F.count_if(F.col("is_critically_low_docks")).alias("low_docks"),
    )


def ingestion_stats(df: DataFrame) -> DataFrame:
    """Per poll: rows fetched, valid, rejected and written, and low-stock counts."""
    valid = is_valid_row()
    out = df.groupBy(TS).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("is_critically_low_bikes")).alias("critical_bikes"),
        F.count_if(valid & F.col("is_critically_low_docks")).alias("critical_docks"),
    )
    return out.select(
        TS,
        "fetched",
        "valid",
        (F.col("fetched") - F.col("valid")).alias("rejected"),
        F.col("valid").alias("written"),
        "critical_bikes",
        "critical_docks",
    )


def critical_station_lists(valid: DataFrame, key: str = TS) -> DataFrame:
    """Per poll with any low station: ids low on bikes and ids low on docks.

    Each list holds one id per matching row, sorted as text.  Rows are first
    counted per (poll, station), combined map-side, so repeated rows of one
    station travel as one count; each poll's lists are then rebuilt from its
    sorted (station, count) pairs, one pair per station of the poll.
    """
    low_b, low_d = F.col("is_critically_low_bikes"), F.col("is_critically_low_docks")
    counts = (
        valid.filter(low_b | low_d)
        .groupBy(key, "station_id")
        .agg(F.count_if(low_b).alias("_nb"), F.count_if(low_d).alias("_nd"))
    )

    def repeated(e: Column) -> Column:
        # A NULL id is left out, as a plain list of ids would drop it.
        return F.array_repeat(e["id"], F.when(e["id"].isNotNull(), e["n"]).otherwise(0).cast("int"))

    def ids(n: str) -> Column:
        pairs = F.sort_array(F.collect_list(F.struct(F.col("station_id").alias("id"), F.col(n).alias("n"))))
        return F.flatten(F.transform(pairs, repeated))

    return counts.groupBy(key).agg(ids("_nb").alias("low_bike_ids"), ids("_nd").alias("low_dock_ids"))


def _ranked_stations(valid: DataFrame, k: int, descending: bool, key: str) -> DataFrame:
    pct = F.col("availability_pct")
    w = Window.partitionBy(key).orderBy(
        pct.desc() if descending else pct.asc(),
        F.col("station_id").asc(),
        F.col("num_bikes_available").asc(),
        F.col("total_operational_capacity").asc(),
    )
    # row_number with a rank filter lets Spark cut each poll to k rows on the
    # map side (a window group limit) before the shuffle.
    return (
        active_stations(valid)
        .filter(pct.isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            key,
            "rank",
            "station_id",
            "short_name",
            "name",
            "num_bikes_available",
            "total_operational_capacity",
            "availability_pct",
        )
    )


def emptiest_stations(valid: DataFrame, k: int = 5, key: str = TS) -> DataFrame:
    """Per poll, the k active stations with the lowest bike availability."""
    return _ranked_stations(valid, k, descending=False, key=key)


def fullest_stations(valid: DataFrame, k: int = 5, key: str = TS) -> DataFrame:
    """Per poll, the k active stations with the highest bike availability."""
    return _ranked_stations(valid, k, descending=True, key=key)
