"""Log checks against their reference SQL, and the scheduled network stage."""

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from footfall.operators import migration, monitoring
from footfall.plans import jobs
from footfall.sqlref import reference_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["observed_moves", "late_count_changes", "sensor_outages"])
def test_log_checks(spark, request, name, table):
    root = request.getfixturevalue(table)
    assert assert_same(getattr(jobs, name)(spark, root), reference_sql(name), root) > 0


def test_each_hour_is_a_day_of_its_own(spark):
    hours = [("p", f"2026-05-04 {h:02}:00:00", a, b, w) for h in (9, 10) for a, b, w in (("x", "y", 0.5 * h), ("y", "z", 1.0), ("z", "x", 0.2))]
    edges = spark.createDataFrame(hours, "folder_name string, datetime string, origin string, destination string, influence double")
    visitors = spark.createDataFrame([("p", "2026-05-04", str(h), u, n * h) for h in (9, 10) for u, n in (("x", 5), ("y", 3), ("z", 2))],
                                     "folder_name string, date string, hour string, unique_id string, visitor_number int")
    got = migration.people_paths_by_hour(edges, visitors).filter("hour = '9'").drop("hour")
    day = edges.filter(F.col("datetime").contains(" 09:")).withColumn("date", F.substring("datetime", 1, 10))
    want = migration.people_paths(day, visitors.filter("hour = '9'").withColumn("hour", F.lit(None).cast("string")))
    assert got.count() > 3 and got.exceptAll(want.select(got.columns)).isEmpty()


def test_runs_that_differ_in_model_or_grouping_get_their_own_networks(spark, sf001, tmp_path):
    from footfall.plans import schedule
    from footfall.sources import config, tables

    runs = [(f"r{i}", "harbor_mall", "BEACON", group, "2026-05-06", "2026-05-06", model, 10, 3) for i, (group, model) in enumerate((("f", "EXTERNAL"), ("f", "sparse"), ("true", "External"), ("f", "other")))]
    settings = spark.createDataFrame(runs, "run_id string, folder_name string, analysis string, group_mode string, start_date string, end_date string, model string, interval_min int, depth int")
    logs = tables.sightings(spark, sf001), config.unit_config(spark, sf001), tables.read_table(spark, sf001, "gps_app_pings"), config.place_config(spark, sf001)
    out = str(tmp_path / "runs")
    assert schedule.run_schedule(settings.filter("run_id < 'r2'"), *logs, out) == 2
    assert schedule.run_schedule(settings, *logs, out) == 2  # only the runs that aren't finished
    assert schedule.run_schedule(settings, *logs, out) == 0
    rows = schedule.scheduled_networks(spark, out).collect()
    by_run = {r: {(x.origin, x.destination): x.value for x in rows if x.run_id == r and x.stops == 2} for r in ("r0", "r1", "r2", "r3")}
    single = jobs.causality_ols(spark, sf001, 10).filter("folder_name = 'harbor_mall' and date = '2026-05-06'").collect()
    assert by_run["r0"] == {(x.origin, x.destination): x.influence for x in single}
    assert len({str(sorted(v.items())) for v in by_run.values()}) == 4
    assert {x.stops for x in rows} <= {2, 3}
    scores = spark.read.parquet(f"{out}/network").filter("kind = 'centrality'")
    assert scores.groupBy("run_id").count().count() == 4


def test_project_without_early_sightings_had_no_count_at_the_run(spark):
    """Made-up sightings of one unit in two projects; only the looser cut-off keeps the early one."""
    import datetime as dt

    early, late = dt.datetime(2026, 5, 4, 12), dt.datetime(2026, 5, 9, 12)
    log = spark.createDataFrame([("1", "2026-05-04", "2026-05-04 10:00:00", d, r, "1", t) for d, r, t in (("a", 70, early), ("b", 50, late))],
                                "unit_id string, date string, datetime string, device_id string, rssi int, randomized string, loaded_at timestamp")
    cfg = spark.createDataFrame([("loose", "U", "P", "N", "1", 80), ("strict", "U", "P", "N", "1", 60)], "folder_name string, user_id string, place_id string, network_id string, unit_id string, rssi_fx int")
    rows = monitoring.late_count_changes(log, cfg).collect()
    assert sorted((r.folder_name, r.n_first, r.n_final) for r in rows) == [("loose", 1, 2), ("strict", 0, 2)]
