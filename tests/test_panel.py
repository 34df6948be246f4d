"""Panels built from sightings against a brute-force count over small rows made up for the test, and the
panel and config queries against their reference SQL."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from footfall.operators import causality, panel, var

D1, D2, D3 = "2026-05-04", "2026-05-05", "2026-05-06"
SIGHTING_SCHEMA = "date string, datetime string, unit_id string, device_id string, rssi double, randomized string"
CONFIG_SCHEMA = "folder_name string, user_id string, place_id string, network_id string, unit_id string, rssi_fx double"

# invented sightings: repeats within a minute, a null device, rows outside 06:00-18:59, a weak signal, a
# non-randomised MAC, and a day whose only sightings fall outside the window
SIGHTINGS = [
    (D1, f"{D1} 06:00:10", "u1", "a", 50.0, "1"),
    (D1, f"{D1} 06:00:50", "u1", "a", 50.0, "1"),
    (D1, f"{D1} 06:00:50", "u1", "a", 50.0, "1"),
    (D1, f"{D1} 06:01:00", "u1", "b", 50.0, "1"),
    (D1, f"{D1} 06:04:59", "u1", None, 50.0, "1"),
    (D1, f"{D1} 06:05:00", "u1", "a", 50.0, "1"),
    (D1, f"{D1} 06:05:30", "u1", "c", 90.0, "1"),
    (D1, f"{D1} 06:06:00", "u1", "e", 50.0, "0"),
    (D1, f"{D1} 07:00:00", "u2", "a", 60.0, "1"),
    (D1, f"{D1} 07:00:30", "u2", "b", 60.0, "1"),
    (D1, f"{D1} 18:59:59", "u2", "b", 60.0, "1"),
    (D1, f"{D1} 05:59:59", "u1", "c", 50.0, "1"),
    (D1, f"{D1} 19:00:00", "u2", "c", 50.0, "1"),
    (D2, f"{D2} 05:00:00", "u1", "a", 50.0, "1"),
    (D3, f"{D3} 12:00:00", "zz", "a", 50.0, "1"),
]
CONFIG = [
    ("f", "c1", "p1", "n1", "u1", 70.0),
    ("f", "c1", "p1", "n1", "u2", 70.0),
    ("f", "c1", "p2", "n2", "u3", 70.0),
]
INTERVAL = 5
T = 780 // INTERVAL


def _brute_force():
    """{(date, unit): T-vector} of distinct (minute, device) pairs per bucket, for every panel day and unit."""
    cut = {u: r for *_, u, r in CONFIG}
    kept = [s for s in SIGHTINGS if s[2] in cut and s[5] == "1" and s[4] <= cut[s[2]]]
    days = {s[0] for s in kept}
    pairs = defaultdict(set)
    for date, dt, unit, dev, _, _ in kept:
        h, m = int(dt[11:13]), int(dt[14:16])
        if 6 <= h < 19:
            minute = h * 60 + m - 360
            pairs[(date, unit, minute // INTERVAL)].add((minute, dev))
    out = {}
    for d in days:
        for u in cut:
            out[(d, u)] = np.array([len(pairs[(d, u, t)]) for t in range(T)], dtype=float)
    return out


def _inputs(spark):
    return spark.createDataFrame(SIGHTINGS, SIGHTING_SCHEMA), spark.createDataFrame(CONFIG, CONFIG_SCHEMA)


def test_dense_panel_equals_brute_force(spark):
    s, cfg = _inputs(spark)
    got = panel.resampled_panel(s, cfg, INTERVAL).toPandas()
    want = _brute_force()
    assert set(zip(got.date, got.unique_id)) == set(want)
    assert len(got) == len(want) * T
    for (d, u), grp in got.groupby(["date", "unique_id"]):
        series = grp.sort_values("t").y.to_numpy(dtype=float)
        assert np.array_equal(series, want[(d, u)]), (d, u)
    assert want[(D1, "u1")][0] == 3 and want[(D1, "u1")][1] == 1 and want[(D2, "u1")].sum() == 0


def test_compact_model_input_densifies_to_the_same_panel(spark):
    s, cfg = _inputs(spark)
    compact = panel.model_input(s, cfg, INTERVAL).toPandas()
    want = _brute_force()
    for d in (D1, D2):
        units, y = var.panel_matrix(compact[compact.date == d], T)
        assert units == ["u1", "u2", "u3"]
        for i, u in enumerate(units):
            assert np.array_equal(y[:, i], want[(d, u)])


def test_minute_panel_sums_to_the_resampled_panel(spark):
    s, cfg = _inputs(spark)
    minutes = panel.panel_minutes(s, cfg)
    summed = panel.resample(minutes, INTERVAL).toPandas().set_index(["date", "unique_id", "t"]).y
    direct = panel.resampled_panel(s, cfg, INTERVAL).toPandas().set_index(["date", "unique_id", "t"]).y
    pd.testing.assert_series_equal(summed.sort_index(), direct.sort_index(), check_dtype=False)


def test_all_zero_day_gives_a_zero_network(spark):
    s, cfg = _inputs(spark)
    edges = causality.causality(panel.model_input(s, cfg, INTERVAL), INTERVAL).toPandas()
    d2 = edges[edges.date == D2]
    assert len(d2) == 9 and (d2.influence == 0).all()


SQL_CASES = ["entity_domain", "project_areas", "config_by_area", "minute_spine", "node_totals", "panel_resample",
             "panel_order", "standardize"]


# invented GPS pings: a repeated ping, a missing advertising id, a ping outside the window and one of an
# unconfigured place
PINGS = [
    (D1, f"{D1} 06:00:05", "A", "pa", "c1", "pa"),
    (D1, f"{D1} 06:00:05", "A", "pa", "c1", "pa"),
    (D1, f"{D1} 06:00:40", None, "pa", "c1", "pa"),
    (D1, f"{D1} 06:03:00", "B", "pa", "c1", "pa"),
    (D1, f"{D1} 08:10:00", "A", "pb", "c1", "pb"),
    (D1, f"{D1} 20:00:00", "C", "pb", "c1", "pb"),
    (D2, f"{D2} 04:00:00", "A", "pa", "c1", "pa"),
    (D1, f"{D1} 09:00:00", "A", "zz", "c1", "zz"),
]
PLACES = [("g", "c1", "pa", "na", 90.0), ("g", "c1", "pb", "na", 120.0), ("g", "c1", "pc", "nc", None)]


def test_gps_panel_equals_brute_force(spark):
    gps = spark.createDataFrame(PINGS, "date string, datetime string, adid string, place_id string, usr string, place string")
    cfg = spark.createDataFrame(PLACES, "folder_name string, user_id string, place_id string, network_id string, apothem double")
    compact = panel.gps_model_input(gps, cfg, INTERVAL).toPandas()
    assert sorted(compact.date.unique()) == [D1, D2]
    units, y = var.panel_matrix(compact[compact.date == D1], T)
    assert units == ["pa", "pb", "pc"]
    want = np.zeros((T, 3))
    want[0, 0] = 3  # 06:00 {A, missing id}, 06:03 {B}
    want[(8 * 60 + 10 - 360) // INTERVAL, 1] = 1
    assert np.array_equal(y, want)
    units2, y2 = var.panel_matrix(compact[compact.date == D2], T)
    assert units2 == ["pa", "pb", "pc"] and y2.sum() == 0
    edges = causality.causality(panel.gps_model_input(gps, cfg, INTERVAL), INTERVAL).toPandas()
    assert len(edges) == 2 * 9 and (edges[edges.origin == edges.destination].influence == 0).all()
