"""Stations over time: versions of their information, and history rows repaired from it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodock.functions import utc_day
from velodock.schemas import SNAPSHOT_COLUMNS

FETCHED = "fetched_at_utc"
DESCRIBED_BY = ["name", "short_name", "lat", "lon", "capacity"]


def station_history(versions: DataFrame) -> DataFrame:
    """Validity periods of each station's name, code, position and capacity.

    A version lasts over consecutive fetches of the whole table that list the
    station with the same values (NULL equals NULL) and ends at the first fetch
    that changes or lacks it; the end is NULL while it lasts.  If a fetch lists
    a station in differing rows, the greatest counts.  Rows without a fetch
    time are left out.
    """
    listed = versions.where(F.col(FETCHED).isNotNull()).groupBy("station_id", FETCHED).agg(F.max(F.struct(*DESCRIBED_BY)).alias("is"))
    # One entry per fetch, so the timeline grows with time, never with stations.
    times = versions.agg(F.array_sort(F.collect_set(FETCHED)).alias("times"))
    fetches = times.select(F.posexplode("times").alias("nth", FETCHED), "times").select(
        "nth", FETCHED, F.get("times", F.col("nth") + 1).alias("next_fetch")
    )
    by_time = Window.partitionBy("station_id").orderBy("nth")
    goes_on = (F.lag("nth").over(by_time) == F.col("nth") - 1) & F.lag("is").over(by_time).eqNullSafe(F.col("is"))
    runs = (
        listed.join(fetches, FETCHED)
        .withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
        .withColumn("_version", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return (
        runs.groupBy("station_id", "_version")
        .agg(F.first("is").alias("is"), F.min(FETCHED).alias("valid_from_utc"), F.max_by("next_fetch", "nth").alias("valid_to_utc"))
        .select("station_id", "is.*", "valid_from_utc", "valid_to_utc")
    )


def _known_by_day(polls: DataFrame, versions: DataFrame) -> DataFrame:
    """For each station and UTC day with polls, the values that its polls of that day can take.

    Each column has a list of fetch times and values, in time order: the last
    value before the day, those fetched during it and the first one after it.
    So a list never grows with the history.
    """
    per_fetch = versions.where(F.col(FETCHED).isNotNull()).groupBy("station_id", FETCHED).agg(*[F.max(c).alias(c) for c in DESCRIBED_BY])
    fetched = {
        c: F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(F.col(FETCHED).alias("at"), F.col(c).alias("value")))))
        for c in DESCRIBED_BY
    }
    daily = per_fetch.groupBy("station_id", utc_day(FETCHED).alias("day")).agg(*[v.alias(f"_{c}") for c, v in fetched.items()])
    days = polls.select("station_id", utc_day("ingested_at_utc").alias("day")).distinct()
    by_day = Window.partitionBy("station_id").orderBy("day")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)

    def near(c: str):
        last = F.last(F.try_element_at(f"_{c}", F.lit(-1)), ignorenulls=True).over(earlier)
        following = F.first(F.get(f"_{c}", F.lit(0)), ignorenulls=True).over(later)
        during = F.coalesce(f"_{c}", F.slice(F.array(last), 1, 0))
        return F.array_compact(F.concat(F.array(last), during, F.array(following))).alias(f"_{c}")

    return days.join(daily, ["station_id", "day"], "full").select("station_id", "day", *[near(c) for c in DESCRIBED_BY])


def fill_station_information(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Fill missing station information of history rows.

    Each NULL takes the value of the latest fetch up to the poll that has one,
    else of the earliest later fetch.  Values already present stay, and only
    rows that lack some are joined to the fetches.
    """

    def filled(c: str):
        earlier = F.filter(f"_{c}", lambda fetch: fetch["at"] <= F.col("ingested_at_utc"))
        latest = F.try_element_at(earlier, F.lit(-1))["value"]
        return F.coalesce(F.col(c), latest, F.get(f"_{c}", F.lit(0))["value"])

    rows = snapshots.select(*SNAPSHOT_COLUMNS)
    lacks = reduce(or_, [F.col(c).isNull() for c in DESCRIBED_BY])
    lacking = rows.where(lacks)
    joined = lacking.withColumn("day", utc_day("ingested_at_utc")).join(_known_by_day(lacking, versions), ["station_id", "day"], "left")
    return rows.where(~lacks).union(joined.select(*[filled(c).alias(c) if c in DESCRIBED_BY else F.col(c) for c in SNAPSHOT_COLUMNS]))
