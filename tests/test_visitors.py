"""Visitor estimates: the stable draw, the coefficient and the truncation, checked by brute force."""

import math

from pyspark.sql import functions as F

from footfall.functions.hashing import draw
from footfall.operators import visitors
from footfall.plans import jobs
from footfall.sqlref import reference_sql
from helpers import assert_same

# Known draws (xxh3-64 seed 42, float32) of two id texts.
KNOWN_DRAWS = {"click": 0.6737045645713806, "view": 0.33957943320274353}


def test_known_draws():
    for text, u in KNOWN_DRAWS.items():
        assert draw(text) == u


def test_draws_in_spark_match_python(spark, sf001):
    for r in jobs.hash_draw(spark, sf001).collect():
        assert r.u == draw(r.unit_id)
        assert 0.0 <= r.u <= 1.0


def test_beacon_estimate_is_truncated_product(spark, sf001):
    est = jobs.beacon_visitor_estimate(spark, sf001, a1=1.0)
    counts = jobs.beacon_preprocess(spark, sf001).filter(F.col("grain").isin("daily", "hourly"))
    n = {(r.folder_name, r.user_id, r.place_id, r.unique_id, r.date, r.bucket or None): r.n for r in counts.collect()}
    rows = est.collect()
    assert len(rows) == len(n)
    for r in rows:
        u = draw(r.unique_id)
        coef = 1.0 * 1.7 * (1.7 * (u * (1.4 - 0.6) + 0.6))
        assert r.a1_rand_coef == coef
        assert r.visitor_number == math.trunc(n[(r.folder_name, r.user_id, r.place_id, r.unique_id, r.date, r.hour)] * coef)


def test_gps_regression_by_hand(spark):
    """Made-up pings of one day: every place shows one rule."""
    ping = lambda place, devices, usr="U": [("2026-05-04", "2026-05-04 10:00:00", d, place, usr, place) for d in devices]
    pings = ping("wide", "AAAAABC") + ping("nobody", [None]) + ping("no radius", "AAB") + ping("small", "AA") + ping("twice", "ABCDEFGH") + ping("other customer", "AB", "V")
    pings += ping("wide", "Z", "V")  # not a customer of the config
    gps = spark.createDataFrame(pings, "date string, datetime string, adid string, place_id string, usr string, place string")
    places = [("wide", 360.0), ("nobody", 90.0), ("no radius", None), ("small", 50.0), ("twice", 20.0), ("twice", 20.0), ("other customer", 1.0)]
    cfg = spark.createDataFrame([("f", "U", p, "N", a) for p, a in places], "folder_name string, user_id string, place_id string, network_id string, apothem double")
    daily = {r.place_id: r.visitor_number for r in visitors.gps_visitor_tables(gps, cfg)["daily"].collect()}
    x = lambda uniq, avg, apothem: 1.568274 * uniq - 14.463771 * avg * (apothem / 180) ** 2
    assert x(3, 7 / 3, 360) < 0 < x(1, 2, 40) < 1
    # A result below 1 is replaced by the count of devices, and so is any without a radius.
    assert daily == {"wide": 3, "nobody": 0, "no radius": 2, "small": 1, "twice": math.trunc(x(8, 1, 20))}
    both = cfg.union(cfg.where("place_id = 'twice'").selectExpr("folder_name", "user_id", "place_id", "'M' as network_id", "apothem"))
    counted = [r.visitor_number for r in visitors.gps_visitor_tables(gps, both)["daily"].where("place_id = 'twice'").collect()]
    assert counted == [math.trunc(x(8, 2, 20))] * 2  # pings count once for each of the two rows


def test_gps_estimate_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(jobs.gps_visitor_estimate(spark, root), reference_sql("gps_visitors"), root) > 0
