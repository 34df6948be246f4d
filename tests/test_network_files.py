"""Influence networks as CSV pairs for other tools."""

import os

import pytest
from helpers import assert_same
from pyspark.errors import AnalysisException

from footfall.plans import jobs
from footfall.sources import network_files
from footfall.sqlref import reference_sql

EDGE = "folder_name string, at string, origin string, destination string, influence double"


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_files_read_back_equal_the_tables(spark, request, table):
    root = request.getfixturevalue(table)
    assert assert_same(jobs.network_files(spark, root), reference_sql("network_files"), root, digits=12) > 0


def test_ids_come_back_as_they_were_and_a_day_replaces_only_its_pair(spark, tmp_path):
    out = str(tmp_path / "files")
    ids = ["007", " a b ", 'x,"y"', "c:\\d", "é+%20", "", "line\nbreak"]  # made-up ids that CSV readers like to change
    rows = [(p, d, a, b, 0.1 + i / 3) for p in ("mall+1 %2F/a", "駅") for d in ("2026-05-04", "2026-05-05") for i, a in enumerate(ids) for b in ids[:2]]
    network = network_files.scored_network(spark.createDataFrame(rows, EDGE), "daily")
    network_files.write_network_files(network, out)
    want = sorted(map(tuple, network.collect()))
    assert sorted(map(tuple, network_files.read_network_files(spark, out).collect())) == want
    folder = f"{out}/駅/intermediate/daily"
    names = {f"{d}_{n}.csv" for d in ("2026-05-04", "2026-05-05") for n in ("causality", "centrality")}
    assert {n for n in os.listdir(folder) if not n.startswith(".")} == names and not [n for n in os.listdir(out) if n.startswith("_new")]
    with open(f"{folder}/2026-05-04_centrality.csv", encoding="utf-8") as f:
        assert f.readline().strip().replace('"', "") == "date,unique_id,人気エリア"
    again = spark.createDataFrame([("駅", "2026-05-05", "007", "b", 0.0)], EDGE)
    network_files.write_network_files(network_files.scored_network(again, "daily"), out)
    got = network_files.read_network_files(spark, out, "daily", project="駅")
    assert got.filter("at = '2026-05-05'").count() == 3
    assert sorted(map(tuple, got.filter("at = '2026-05-04'").collect())) == [r for r in want if r[1] == "駅" and r[2] == "2026-05-04"]
    with pytest.raises(AnalysisException):
        network_files.read_network_files(spark, out, "daily", "2026-05-06")


def test_many_small_files_are_written_by_several_tasks(spark, tmp_path):
    context, group = spark.sparkContext, "many-files"
    days = [("mall", f"2026-05-{d:02}", "a", "b", 0.5) for d in range(1, 29)]
    network = network_files.scored_network(spark.createDataFrame(days, EDGE).coalesce(1), "daily")
    context.setJobGroup(group, group)
    try:
        network_files.write_network_files(network, str(tmp_path / "files"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2  # edges and scores
