"""Landed GBFS documents to station rows.

Each landed file is one row ``(object_key, system_id, feed, ingested_at_utc,
landed_at_utc, payload)``.  Payloads are parsed with explicit schemas; every
station entry is read as a map of JSON texts, so key presence (for the
required-field check) and values come from one parse, and a malformed value
spoils only its own field, never the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.operators.snapshots import availability_ratios, critical_flags
from velodock.schemas import SNAPSHOT_COLUMNS

TS = "ingested_at_utc"
DOC_KEYS = ["object_key", "system_id", TS]

# Feed names of landed documents.
MANIFEST_FEED = "gbfs"
STATUS_FEED = "station_status"
INFORMATION_FEED = "station_information"

# Fields kept from each station entry of the status feed, all required.
STATUS_FIELDS = [
    "station_id",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
]
# Fields kept from each station entry of the information feed, all required.
INFORMATION_FIELDS = ["station_id", "name", "short_name", "lat", "lon", "capacity"]

_STATIONS_DOC = "struct<last_updated: string, data: struct<stations: array<map<string, string>>>>"
_MANIFEST_DOC = "struct<data: map<string, struct<feeds: array<struct<name: string, url: string>>>>>"


def _parsed(landed: DataFrame, feed: str) -> DataFrame:
    """Documents of one feed with their parsed station entries."""
    doc = F.from_json(F.col("payload"), _STATIONS_DOC)
    return landed.filter(F.col("feed") == feed).select(
        *DOC_KEYS,
        "landed_at_utc",
        F.col("feed"),
        doc["last_updated"].try_cast("long").alias("last_updated"),
        doc["data"]["stations"].alias("_stations"),
    )


def _absent_fields(stations: Column, required: list[str]) -> Column:
    """Required fields that appear as a key in no station entry."""
    keys = F.flatten(F.transform(stations, lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>"))))
    present = F.coalesce(keys, F.array().cast("array<string>"))
    return F.array_except(F.array(*[F.lit(f) for f in required]), present)


def _checked(landed: DataFrame, feed: str, required: list[str]) -> DataFrame:
    return _parsed(landed, feed).withColumn("_absent", _absent_fields(F.col("_stations"), required))


def _accepted(landed: DataFrame, feed: str, required: list[str]) -> DataFrame:
    return _checked(landed, feed, required).filter(F.size("_absent") == 0)


def feed_catalog(landed: DataFrame, language: str = "en") -> DataFrame:
    """One ``(name, url)`` row per feed a manifest lists in ``language``."""
    doc = F.from_json(F.col("payload"), _MANIFEST_DOC)
    feeds = F.try_element_at(doc["data"], F.lit(language))["feeds"]
    return (
        landed.filter(F.col("feed") == MANIFEST_FEED)
        .select(*DOC_KEYS, F.explode(feeds).alias("_f"))
        .select(*DOC_KEYS, F.col("_f.name").alias("name"), F.col("_f.url").alias("url"))
    )


def missing_feed_columns(landed: DataFrame) -> DataFrame:
    """Required fields carried by no station entry of a status or information
    document; each one rejects its whole document."""
    parts = [
        _checked(landed, STATUS_FEED, STATUS_FIELDS),
        _checked(landed, INFORMATION_FEED, INFORMATION_FIELDS),
    ]
    both = parts[0].unionByName(parts[1])
    return both.select("object_key", "feed", F.explode("_absent").alias("field"))


def _status_rows(docs: DataFrame) -> DataFrame:
    s = F.col("_s")
    return docs.select(*DOC_KEYS, "last_updated", F.explode("_stations").alias("_s")).select(
        *DOC_KEYS,
        "last_updated",
        s["station_id"].alias("station_id"),
        s["num_bikes_available"].try_cast("long").alias("num_bikes_available"),
        s["num_bikes_disabled"].try_cast("long").alias("num_bikes_disabled"),
        s["num_docks_available"].try_cast("long").alias("num_docks_available"),
        s["num_docks_disabled"].try_cast("long").alias("num_docks_disabled"),
        s["is_installed"].alias("is_installed"),
        s["is_renting"].alias("is_renting"),
        s["is_returning"].alias("is_returning"),
        s["last_reported"].try_cast("long").alias("last_reported"),
    )


def _information_rows(docs: DataFrame) -> DataFrame:
    s = F.col("_s")
    return docs.select(*DOC_KEYS, F.explode("_stations").alias("_s")).select(
        *DOC_KEYS,
        s["station_id"].alias("station_id"),
        s["name"].alias("name"),
        s["short_name"].alias("short_name"),
        s["lat"].try_cast("double").alias("lat"),
        s["lon"].try_cast("double").alias("lon"),
        s["capacity"].try_cast("long").alias("capacity"),
    )


def parse_station_status(landed: DataFrame) -> DataFrame:
    """One row per station entry of every status document, with its nine kept
    fields (flags as their JSON text) and the document's ``last_updated``."""
    return _status_rows(_parsed(landed, STATUS_FEED))


def parse_station_information(landed: DataFrame) -> DataFrame:
    """One row per station entry of every information document, six fields."""
    return _information_rows(_parsed(landed, INFORMATION_FEED))


def accepted_status_rows(landed: DataFrame) -> DataFrame:
    """Status entries of documents that carry every required field."""
    return _status_rows(_accepted(landed, STATUS_FEED, STATUS_FIELDS))


def information_as_of(landed: DataFrame) -> DataFrame:
    """For each status document, the information document in force at its poll.

    That is the latest accepted information document of the same system
    ingested at or before it (ties: later landing, then greater key).  An
    as-of join without pairs: status and information documents form one
    timeline, and each status row takes the greatest information row before
    it, information being ordered by (time, landing, key).  Only document
    metadata moves; payloads stay behind.

    The timeline is cut by system and UTC day, so a window group holds one
    day of one system's documents however long its history.  A day without
    an earlier information document of its own carries in the newest one of
    the system's earlier days, from a table of one row per system and day.
    """
    day = F.floor(F.unix_micros(F.col(TS)) / F.lit(86_400_000_000)).alias("_day")
    status = landed.filter(F.col("feed") == STATUS_FEED).select(
        "system_id", "object_key", TS, "landed_at_utc", day, F.lit(1).alias("_kind"), F.lit(None).alias("_info")
    )
    info = _accepted(landed, INFORMATION_FEED, INFORMATION_FIELDS).select(
        "system_id",
        "object_key",
        TS,
        "landed_at_utc",
        day,
        F.lit(0).alias("_kind"),
        F.struct(F.col(TS).alias("t"), F.col("landed_at_utc").alias("l"), F.col("object_key").alias("k")).alias(
            "_info"
        ),
    )
    merged = status.unionByName(info)
    same_day = Window.partitionBy("system_id", "_day").orderBy(TS, "_kind", "landed_at_utc", "object_key")
    timeline = merged.withColumn(
        "_same_day", F.max("_info").over(same_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    earlier_days = Window.partitionBy("system_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # Grouped on the window's own partitioning, so no second exchange and no
    # second parse of the information payloads.
    carry_in = (
        timeline.groupBy("system_id", "_day")
        .agg(F.max("_same_day").alias("_day_last"))
        .select("system_id", "_day", F.max("_day_last").over(earlier_days).alias("_carried"))
    )
    in_force = F.coalesce(F.col("_same_day"), F.col("_carried"))
    status_rows = timeline.filter(F.col("_kind") == 1).alias("s")
    # Null-safe keys infer no not-null filter, which would otherwise be
    # pushed below one side's window and stop the shared exchange's reuse.
    on = F.col("s.system_id").eqNullSafe(F.col("c.system_id")) & F.col("s._day").eqNullSafe(F.col("c._day"))
    return status_rows.join(carry_in.alias("c"), on, "left").select(
        "s.object_key",
        "s.system_id",
        f"s.{TS}",
        in_force.getField("k").alias("info_object_key"),
        in_force.getField("t").alias("info_ingested_at_utc"),
    )


def latest_information(info_versions: DataFrame) -> DataFrame:
    """Each station's rows of its newest fetch, exact repeats once."""
    newest = info_versions.groupBy("station_id").agg(F.max("fetched_at_utc").alias("fetched_at_utc"))
    return (
        info_versions.join(newest, ["station_id", "fetched_at_utc"], "left_semi")
        .select(*INFORMATION_FIELDS)
        .dropDuplicates()
    )


def enrich_status(status_rows: DataFrame, information: DataFrame) -> DataFrame:
    """Left-join status rows to station information on the exact station id.

    ``information`` is the current dimension (one row per station, or several
    when a fetch disagrees with itself).  Spark broadcasts it when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    dim = information.select(*INFORMATION_FIELDS)
    return status_rows.join(dim, "station_id", "left")


def _flag(text: Column) -> Column:
    return F.when(text.isin("1", "true"), F.lit(True)).when(text.isin("0", "false"), F.lit(False))


def _instant(epoch: str) -> Column:
    """UTC instant of epoch seconds; NULL outside the years 1 to 9999, as for an epoch in microseconds."""
    return F.timestamp_seconds(F.when(F.col(epoch).between(-62_135_596_800, 253_402_300_799), F.col(epoch)))


def conform_snapshot(rows: DataFrame, threshold: float = 0.10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 21-column snapshot rows from parsed, enriched status rows.

    Flags become booleans, epoch seconds UTC instants, ratios and critical
    flags are derived from the counts, and NaN ratios become NULL.  Columns
    named in ``keep`` ride along in front.
    """
    typed = rows.select(
        *keep,
        "station_id",
        "short_name",
        "name",
        "lat",
        "lon",
        "capacity",
        "num_bikes_available",
        "num_bikes_disabled",
        "num_docks_available",
        "num_docks_disabled",
        _flag(F.col("is_installed")).alias("is_installed"),
        _flag(F.col("is_renting")).alias("is_renting"),
        _flag(F.col("is_returning")).alias("is_returning"),
        _instant("last_reported").alias("station_last_reported_utc"),
        _instant("last_updated").alias("feed_last_updated_utc"),
        F.col(TS),
    )
    return critical_flags(availability_ratios(typed), threshold).select(*keep, *SNAPSHOT_COLUMNS)


def accepted_information_rows(landed: DataFrame) -> DataFrame:
    """Station entries of information documents carrying every required field."""
    return _information_rows(_accepted(landed, INFORMATION_FEED, INFORMATION_FIELDS))


def enriched_snapshots(landed: DataFrame, threshold: float = 0.10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows of every accepted status document, enriched with the
    information document in force at its poll.  No validation here.

    ``keep`` may name ``object_key`` and ``system_id`` to carry the source
    document of each row.
    """
    entries = accepted_status_rows(landed)
    in_force = information_as_of(landed).select("object_key", "info_object_key")
    info = accepted_information_rows(landed).select(
        F.col("object_key").alias("info_object_key"), *INFORMATION_FIELDS
    )
    joined = entries.join(in_force, "object_key", "left").join(info, ["info_object_key", "station_id"], "left")
    return conform_snapshot(joined, threshold, keep)
