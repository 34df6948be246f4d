"""Weekly and monthly reach from stored device sets."""

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from footfall.plans import jobs, reach
from footfall.sources import config, tables
from footfall.sqlref import reference_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_reach_equals_its_sql(spark, request, table):
    root = request.getfixturevalue(table)
    assert assert_same(jobs.period_reach(spark, root), reference_sql("period_reach"), root) > 0


def test_late_rows_of_a_day_update_its_week_and_month_only(spark, sf001, tmp_path):
    log, cfg, out = tables.sightings(spark, sf001), config.unit_config(spark, sf001), str(tmp_path / "reach")
    late = (F.col("date") == "2026-05-13") & (F.substring("datetime", 12, 2) >= "12")
    days = reach.update_reach(log.filter(~late & (F.col("date") < "2026-05-20")), cfg, out)
    assert "2026-05-13" in days and days == sorted(days)
    rest = reach.update_reach(log.filter(F.col("date") != "2026-05-13"), cfg, out)  # the late day isn't in this log
    assert min(rest) == "2026-05-20"
    stored = {p.input_file_name for p in spark.read.parquet(f"{out}/reach/period=week/start=2026-05-04").select(F.input_file_name().alias("input_file_name")).collect()}
    assert reach.update_reach(log.filter("date = '2026-05-13'"), cfg, out, ["2026-05-13"]) == ["2026-05-13"]
    assert assert_same(reach.read_reach(spark, out), reference_sql("period_reach"), sf001) > 0
    again = {p.input_file_name for p in spark.read.parquet(f"{out}/reach/period=week/start=2026-05-04").select(F.input_file_name().alias("input_file_name")).collect()}
    assert stored == again  # another week was left alone
    assert reach.update_reach(log, cfg, out) == []
