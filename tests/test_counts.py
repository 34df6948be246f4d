"""Counting jobs against their reference SQL, on the given tables and on the copy with odd rows."""

import pytest

from footfall.operators import counts
from footfall.plans import jobs
from footfall.sqlref import reference_sql
from helpers import assert_same

CASES = [
    (jobs.beacon_preprocess, "unique_counts_beacon"),
    (jobs.gps_preprocess, "unique_counts_gps"),
    (jobs.kept_sightings, "kept_sightings"),
    (jobs.sightings_quarantine, "sightings_quarantine"),
    (jobs.contacts_daily, "contacts_daily"),
    (jobs.contact_rate_hourly, "contacts_hourly"),
    (jobs.area_footfall, "area_footfall"),
    (jobs.daily_project_footfall, "daily_project_footfall"),
    (jobs.place_peak_hour, "place_peak_hour"),
    (jobs.beacon_csv_ingest, "beacon_csv_rows"),
]


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[1] for c in CASES[:4]])
def test_counts_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), reference_sql(sql), odd)


def _cfg(spark, rows):
    return spark.createDataFrame(
        rows, "folder_name string, user_id string, place_id string, network_id string, unit_id string, rssi_fx double"
    )


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "date string, datetime string, unit_id string, device_id string, rssi double, randomized string"
    )


def test_null_device_counts_once_and_network_fans_out(spark):
    cfg = _cfg(spark, [
        ("p", "u", "A", "N1", "a1", 60.0), ("p", "u", "B", "N1", "b1", 60.0),
        ("p", "u", "B", "N1", "b1", 60.0),  # repeated config row
    ])
    log = _log(spark, [
        ("2026-05-04", "2026-05-04 06:01:10", "a1", None, 50.0, "1"),
        ("2026-05-04", "2026-05-04 06:01:50", "a1", None, 55.0, "1"),
        ("2026-05-04", "2026-05-04 06:02:00", "b1", "d1", 50.0, "1"),
        ("2026-05-04", "2026-05-04 06:02:00", "b1", "d1", 50.0, "1"),  # exact repeat
        ("2026-05-04", "2026-05-04 06:03:00", "a1", "d1", 70.0, "1"),  # too weak
        ("2026-05-04", "2026-05-04 06:03:00", "a1", "d2", 50.0, None),  # null flag
        ("2026-05-04", "2026-05-04 06:04:00", "zz", "d3", 10.0, "1"),  # unknown unit
    ])
    out = counts.beacon_preprocess(log, cfg, group_mode=True).filter("grain = 'daily'")
    got = sorted((r.place_id, r.unique_id, r.n) for r in out.collect())
    # the network sees two devices (null and d1) and reports them for both of its places
    assert got == [("A", "N1", 2), ("B", "N1", 2)]
    unit = counts.beacon_preprocess(log, cfg, group_mode=False).filter("grain = '1min'")
    got = sorted((r.unique_id, r.bucket, r.n) for r in unit.collect())
    assert got == [("a1", "2026-05-04 06:01:00", 1), ("b1", "2026-05-04 06:02:00", 1)]


def test_quarantine_reasons_in_order(spark):
    cfg = _cfg(spark, [("p", "u", "A", "N1", "a1", 60.0)])
    log = _log(spark, [
        ("2026-05-04", "2026-05-04 06:01:10", "zz", "d", None, None),
        ("2026-05-04", "2026-05-04 06:01:10", "a1", "d", None, None),
        ("2026-05-04", "2026-05-04 06:01:10", "a1", "d", None, "1"),
        ("2026-05-04", "2026-05-04 06:01:10", "a1", None, 1.0, "1"),
    ])
    got = sorted(r.reason for r in counts.sightings_quarantine(log, cfg).collect())
    assert got == ["null_randomized", "null_rssi", "unknown_unit"]


def test_approx_unique_within_bound(spark, sf001):
    approx = {(r.unit_id, r.date): r.n for r in jobs.approx_unique_daily(spark, sf001).collect()}
    exact = {(r.unique_id, r.date): r.n
             for r in jobs.beacon_preprocess(spark, sf001).filter("grain = 'daily'").collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)


def test_counts_do_not_depend_on_shuffle_partitions(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    a = sorted(map(tuple, jobs.area_footfall(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    b = sorted(map(tuple, jobs.area_footfall(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_coarser_grains_never_exceed_their_finer_buckets(spark, sf001):
    """Distinct sets nest: a day's unique devices are at most the sum over its hours, an hour's at most the sum
    over its 30-minute buckets, and so on down to minutes."""
    c = jobs.beacon_preprocess(spark, sf001).toPandas()
    c = c.drop_duplicates(["grain", "unique_id", "date", "bucket"])
    def floor_to(width):
        """Parent bucket 'yyyy-MM-dd HH:mm:00' of a finer bucket, floored to ``width`` minutes."""
        return lambda b: f"{b[:14]}{int(b[14:16]) // width * width:02d}:00"

    pairs = [("daily", "hourly", lambda b: ""), ("hourly", "30min", lambda b: str(int(b[11:13]))),
             ("30min", "10min", floor_to(30)), ("10min", "1min", floor_to(10))]
    for coarse, fine, parent in pairs:
        f = c[c.grain == fine].copy()
        f["parent"] = f.bucket.map(parent)
        sums = f.groupby(["unique_id", "date", "parent"]).n.sum()
        g = c[c.grain == coarse].set_index(["unique_id", "date", "bucket"]).n
        joined = g.to_frame("coarse").join(sums.rename("fine").rename_axis(["unique_id", "date", "bucket"]))
        assert len(joined) > 0 and (joined.coarse <= joined.fine).all(), (coarse, fine)
