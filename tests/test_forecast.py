"""Forecast errors against a plain calculation, and networks against observed moves."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import forecast, monitoring
from footfall.plans import jobs


def test_backtest_equals_a_plain_calculation(spark, sf001):
    rows = jobs.panel_resample(spark, sf001).filter("folder_name = 'harbor_mall'").toPandas()
    days = {d: g.pivot(index="t", columns="unique_id", values="y").sort_index().to_numpy(float) for d, g in rows.groupby("date")}
    units = sorted(rows["unique_id"].unique())
    got = {(r.date, r.unique_id, r.h): (r.rmse, r.rmse_last) for r in jobs.forecast_backtest(spark, sf001).filter("folder_name = 'harbor_mall'").collect()}
    want = {}
    for d, y in days.items():
        past = [days[p] for p in (str(dt.date.fromisoformat(d) - dt.timedelta(i)) for i in range(1, 8)) if p in days]
        if not past:
            continue
        x = np.vstack([np.column_stack([np.ones(len(p) - 1), p[:-1]]) for p in past])
        b = np.linalg.pinv(x) @ np.vstack([p[1:] for p in past])
        for h in (1, 12):
            errors = []
            for t in range(h, len(y)):
                z = y[t - h]
                for _ in range(h):
                    z = b[0] + z @ b[1:]
                errors.append((z - y[t], y[t - h] - y[t]))
            for i, u in enumerate(units):
                want[d, u, h] = tuple(np.sqrt(np.mean(np.square(np.array(errors)[:, :, i]), axis=0)))
    assert want and len(got) == len(want) * 6
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key


def test_days_without_a_week_before_are_not_tested(spark):
    """Made-up counts: the second day follows the first, the third comes too late for both, and a unit is never seen."""
    rows = [("p", d, u, t, (t * 7 + int(d[-2:])) % 5) for d in ("2026-05-01", "2026-05-08", "2026-05-20") for u in "ab" for t in range(12)]
    rows += [("p", d, "never", None, None) for d in ("2026-05-01", "2026-05-08", "2026-05-20")]
    found = forecast.backtest(spark.createDataFrame(rows, "folder_name string, date string, unique_id string, t int, y long"), 12, horizon=2)
    got = found.collect()
    assert {r.date for r in got} == {"2026-05-08"} and sorted((r.unique_id, r.h) for r in got) == [(u, h) for u in ("a", "b", "never") for h in (1, 2)]
    assert all(r.rmse < 1e-9 and r.rmse_last == 0 for r in got if r.unique_id == "never")


def test_accuracy_of_made_up_networks(spark):
    pairs = [(a, b) for a in "xyz" for b in "xyz"]
    edges = [("p", d, a, b, w) for d, ws in (("1", (0, 3, 1, 0, 0, 2, 0, 1, 0)), ("2", (0,) * 9)) for (a, b), w in zip(pairs, map(float, ws))] + [("q", "1", "x", "x", 0.0)]
    seen = [("p", "1", f"{t:02}", who, place) for who, way in (("k", "xyz"), ("l", "xy"), ("m", "zzy"), (None, "xz")) for t, place in enumerate(way)]
    moves = monitoring.device_moves(spark.createDataFrame(seen, "folder_name string, date string, datetime string, device_id string, place_id string"))
    got = monitoring.network_accuracy(spark.createDataFrame(edges, "folder_name string, date string, origin string, destination string, influence double"), moves)
    rows = {(r.folder_name, r.date): tuple(r)[2:] for r in got.collect()}
    want = np.corrcoef([3, 1, 0, 2, 0, 1], [2, 0, 0, 1, 0, 1])[0, 1]
    assert rows == {("p", "1"): (6, 3, pytest.approx(want)), ("p", "2"): (6, 0, None), ("q", "1"): (0, 0, None)}


def test_every_counted_day_has_an_accuracy(spark, sf001):
    rows = jobs.network_accuracy(spark, sf001)
    beacon = rows.filter("source = 'BEACON'").select("folder_name", "date", "pairs").collect()
    days = jobs.kept_sightings(spark, sf001).select("folder_name", "date").distinct().count()
    units = {r.folder_name: r.n for r in jobs.entity_domain(spark, sf001).groupBy("folder_name").agg(F.count("*").alias("n")).collect()}
    assert len(beacon) == days and all(r.pairs == units[r.folder_name] * (units[r.folder_name] - 1) for r in beacon)
