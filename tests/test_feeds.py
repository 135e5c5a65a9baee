"""Landed feed documents: parsing, rejection, as-of information, enrichment."""

from __future__ import annotations

from datetime import timedelta

from tests.rows import FEED_TIME, landed_df
from velodock.sources import feeds as fe

T0 = FEED_TIME
T1 = FEED_TIME + timedelta(minutes=15)


def _status(entries, last_updated=1779144370):
    return {"last_updated": last_updated, "ttl": 60, "version": "2.3", "data": {"stations": entries}}


def _entry(sid, bikes=3, **kw):
    e = {
        "station_id": sid,
        "num_bikes_available": bikes,
        "num_bikes_disabled": 0,
        "num_docks_available": 7,
        "num_docks_disabled": 0,
        "is_installed": 1,
        "is_renting": 1,
        "is_returning": 1,
        "last_reported": 1779144300,
        "num_ebikes_available": 0,
    }
    e.update(kw)
    return e


def _info(entries):
    return {"last_updated": 1, "data": {"stations": entries}}


def _info_entry(sid, name="Plaza", lat=19.4, **kw):
    e = {"station_id": sid, "name": name, "short_name": sid.zfill(4), "lat": lat, "lon": -99.15, "capacity": 12, "address": "x"}
    e.update(kw)
    return e


def _docs(spark):
    # Made-up feed documents for the test.
    docs = [
        {"object_key": "i0", "feed": "station_information", "ingested_at_utc": T0,
         "payload": _info([_info_entry("1", "Old name"), _info_entry("2")])},
        {"object_key": "s0", "feed": "station_status", "ingested_at_utc": T0,
         "payload": _status([_entry("1"), _entry("2", is_installed=True, is_renting="true"), _entry("3")])},
        {"object_key": "i1", "feed": "station_information", "ingested_at_utc": T1,
         "payload": _info([_info_entry("1", "New name ")])},
        {"object_key": "i_bad", "feed": "station_information", "ingested_at_utc": T1,
         "landed_at_utc": T1 + timedelta(minutes=5),
         "payload": _info([{k: v for k, v in _info_entry("1", "Rejected").items() if k != "capacity"}])},
        {"object_key": "s1", "feed": "station_status", "ingested_at_utc": T1,
         "payload": _status([_entry("1", bikes=2.5), _entry("2", last_reported=None)])},
        {"object_key": "s_bad", "feed": "station_status", "ingested_at_utc": T1,
         "payload": _status([{k: v for k, v in _entry("1").items() if k != "num_docks_disabled"}])},
        {"object_key": "junk", "feed": "station_status", "ingested_at_utc": T1, "payload": "{not json"},
        {"object_key": "m_en", "feed": "gbfs", "ingested_at_utc": T0,
         "payload": {"data": {"en": {"feeds": [{"name": "station_status", "url": "https://x/en/s.json"}]}}}},
        {"object_key": "m_es", "feed": "gbfs", "ingested_at_utc": T0,
         "payload": {"data": {"es": {"feeds": [{"name": "station_status", "url": "https://x/es/s.json"}]}}}},
    ]
    return landed_df(spark, docs)


def test_status_rows_keep_json_text(spark):
    rows = fe.parse_station_status(_docs(spark)).collect()
    by = {(r["object_key"], r["station_id"]): r for r in rows}
    assert by[("s0", "2")]["is_installed"] == "true" and by[("s0", "1")]["is_installed"] == "1"
    assert by[("s1", "1")]["num_bikes_available"] is None
    assert by[("s1", "2")]["last_reported"] is None
    assert by[("s0", "1")]["last_updated"] == 1779144370
    assert not any(r["object_key"] == "junk" for r in rows)


def test_missing_fields_reject_whole_documents(spark):
    got = {(r["object_key"], r["field"]) for r in fe.missing_feed_columns(_docs(spark)).collect()}
    assert ("s_bad", "num_docks_disabled") in got
    assert ("i_bad", "capacity") in got
    assert ("s1", "last_reported") not in got
    junk = {f for k, f in got if k == "junk"}
    assert junk == set(fe.STATUS_FIELDS)


def test_information_in_force_at_each_poll(spark):
    got = {r["object_key"]: r["info_object_key"] for r in fe.information_as_of(_docs(spark)).collect()}
    assert got["s0"] == "i0"
    assert got["s1"] == "i1"


def test_enriched_rows_and_flags(spark):
    rows = fe.enriched_snapshots(_docs(spark)).collect()
    by = {(r["ingested_at_utc"], r["station_id"]): r for r in rows}
    first = {k[1]: v for k, v in by.items() if k[0] == T0.replace(tzinfo=None)} or {
        k[1]: v for k, v in by.items() if k[0] == min(x[0] for x in by)
    }
    assert first["1"]["name"] == "Old name"
    assert first["2"]["is_installed"] is True and first["2"]["is_renting"] is True
    assert first["3"]["name"] is None and first["3"]["lat"] is None
    assert first["1"]["availability_pct"] == 0.3
    later = [r for r in rows if r["ingested_at_utc"] != first["1"]["ingested_at_utc"]]
    assert {r["name"] for r in later} == {"New name ", None}
    assert len(rows) == 5


def test_catalog_matches_language_exactly(spark):
    got = [(r["object_key"], r["name"], r["url"]) for r in fe.feed_catalog(_docs(spark)).collect()]
    assert got == [("m_en", "station_status", "https://x/en/s.json")]
    es = [r["object_key"] for r in fe.feed_catalog(_docs(spark), "es").collect()]
    assert es == ["m_es"]


def test_information_in_force_across_days_and_systems_equals_a_scan(spark):
    # Made-up documents of two systems over four UTC days.
    day = timedelta(days=1)
    midnight = T0.replace(hour=0, minute=0, second=0)
    info = [
        ("a", "ia0", midnight + timedelta(hours=10), None),
        ("a", "ia0_late", midnight + timedelta(hours=10), timedelta(minutes=9)),
        ("a", "ia3", midnight + 3 * day, None),
        ("b", "ib1", midnight + day + timedelta(hours=12), None),
    ]
    status = [
        ("a", "sa_first", midnight + timedelta(hours=9)),
        ("a", "sa_tie", midnight + timedelta(hours=10)),
        ("a", "sa_day2", midnight + 2 * day + timedelta(hours=8)),
        ("a", "sa_midnight", midnight + 3 * day),
        ("a", "sa_day3_end", midnight + 4 * day - timedelta(seconds=1)),
        ("b", "sb_before", midnight + day + timedelta(hours=11)),
        ("b", "sb_after", midnight + 2 * day),
    ]
    docs = [
        {"object_key": k, "system_id": s, "feed": "station_information", "ingested_at_utc": t,
         "landed_at_utc": t + (lag or timedelta(seconds=2)), "payload": _info([_info_entry("1")])}
        for s, k, t, lag in info
    ] + [
        {"object_key": k, "system_id": s, "feed": "station_status", "ingested_at_utc": t,
         "payload": _status([_entry("1")])}
        for s, k, t in status
    ]
    got = {r["object_key"]: r["info_object_key"] for r in fe.information_as_of(landed_df(spark, docs)).collect()}

    def in_force(system, t):
        before = [(it, lag or timedelta(seconds=2), k) for s, k, it, lag in info if s == system and it <= t]
        return max(before)[2] if before else None

    assert got == {k: in_force(s, t) for s, k, t in status}
    assert got["sa_tie"] == "ia0_late" and got["sa_day2"] == "ia0_late" and got["sa_midnight"] == "ia3"
    assert got["sa_first"] is None and got["sb_before"] is None and got["sb_after"] == "ib1"
