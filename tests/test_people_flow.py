"""The way from both logs to people on paths."""

import os

from pyspark.sql import functions as F

from footfall.operators import migration
from footfall.plans import jobs, people_flow

DAYS = ["2026-05-04", "2026-05-05"]


def some_days(logs):
    return {source: (log.filter(F.col("date").isin(DAYS)), cfg) for source, (log, cfg) in logs.items()}


def test_flow_equals_its_single_jobs_and_restarts(spark, sf001, tmp_path):
    out, logs = str(tmp_path / "flow"), some_days(jobs.flow_logs(spark, sf001))
    assert people_flow.run_people_flow(logs, out, DAYS[:1]) == {"BEACON": DAYS[:1], "GPS_DATA": DAYS[:1]}
    rest = people_flow.run_people_flow(logs, out)
    assert rest["BEACON"] == DAYS[1:] and set(rest["GPS_DATA"]) <= set(DAYS[1:])
    assert people_flow.run_people_flow(logs, out) == {"BEACON": [], "GPS_DATA": []}
    network = jobs.network_model_daily(spark, sf001).filter(F.col("date").isin(DAYS) & (F.col("kind") == "edge"))
    visitors = jobs.beacon_visitor_estimate(spark, sf001).filter(F.col("date").isin(DAYS))
    want = migration.people_paths(network.withColumnRenamed("value", "influence"), visitors)
    got = people_flow.people(spark, out)
    columns = ["folder_name", "date", "stops", "origin", "via_1", "via_2", "destination", F.round("move_pop", 6).alias("people")]
    beacon = got.filter("source = 'BEACON'").select(columns)
    assert beacon.exceptAll(want.select(columns)).isEmpty() and beacon.count() == want.count()
    for stage in ("counts/grain=daily", "network/kind=edge", "visitors"):
        assert {f"date={d}" for d in DAYS} <= set(os.listdir(f"{out}/BEACON/{stage}"))
