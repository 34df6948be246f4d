"""Influence-network, path and people-per-path jobs against reference SQL and hand-made edge tables."""

import pytest

from footfall.operators import migration, network
from footfall.plans import jobs
from footfall.sources import tables
from footfall.sqlref import reference_sql
from helpers import assert_same

CASES = [
    (jobs.edges_nonzero, "edges_nonzero"),
    (jobs.degree_centrality, "degree_centrality"),
    (jobs.network_density, "network_density"),
    (jobs.hub_places, "hub_places"),
    (jobs.migration_paths, "migration_paths"),
    (jobs.c_value, "c_value"),
    (jobs.move_val, "move_val"),
    (jobs.move_val_total, "move_val_total"),
    (jobs.people_paths_2, "people_paths_2"),
    (jobs.people_paths_job, "people_paths"),
    (jobs.people_paths_hourly, "people_paths_hourly"),
    (jobs.people_conservation_check, "people_conservation_check"),
    (jobs.top_paths, "top_paths"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_paths_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), reference_sql(sql), sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_paths_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), reference_sql(sql), odd)


def _edges(spark, rows):
    return spark.createDataFrame(rows, "date string, folder_name string, origin string, destination string, influence double")


def _visitors(spark, rows):
    return spark.createDataFrame(
        rows, "folder_name string, user_id string, place_id string, unique_id string, date string, hour string, "
              "visitor_number int")


def test_zero_day_and_single_node(spark):
    e = _edges(spark, [
        ("d1", "f", "a", "a", 0.0), ("d1", "f", "a", "b", 0.0), ("d1", "f", "b", "a", 0.0), ("d1", "f", "b", "b", 0.0),
        ("d2", "f", "a", "a", 0.0),
        ("d3", "f", "a", "b", 0.5), ("d3", "f", "b", "a", 0.0), ("d3", "f", "a", "a", 0.0), ("d3", "f", "b", "b", 0.0),
    ])
    scores = {(r.date, r.unique_id): r.score for r in network.degree_centrality(e).collect()}
    assert scores == {("d1", "a"): 0.0, ("d1", "b"): 0.0, ("d2", "a"): 1.0, ("d3", "a"): 1.0, ("d3", "b"): 1.0}
    assert network.migration_paths(e).count() == 0  # one non-zero edge cannot chain
    dens = {r.date: (r.n, r.edges, r.density) for r in network.network_density(e).collect()}
    assert dens == {"d1": (2, 0, 0.0), "d2": (1, 0, None), "d3": (2, 1, 0.5)}


def test_people_conserve_visitors_and_zero_visitors(spark):
    e = _edges(spark, [
        ("d", "f", "a", "b", 0.2), ("d", "f", "a", "c", 0.3), ("d", "f", "b", "a", 0.1), ("d", "f", "c", "a", 0.0),
        ("d", "f", "a", "a", 0.0), ("d", "f", "b", "b", 0.0), ("d", "f", "c", "c", 0.0),
    ])
    v = _visitors(spark, [("f", "u", "a", "a", "d", None, 10), ("f", "u", "b", "b", "d", None, 4),
                          ("f", "u", "c", "c", "d", None, 0)])
    chk = {r.origin: (r.visitors, r.moved, r.ok) for r in migration.people_conservation_check(e, v).collect()}
    assert chk["a"][2] and abs(chk["a"][1] - 10) < 1e-9
    assert chk["b"][2] and abs(chk["b"][1] - 4) < 1e-9
    # c sends nothing (only a zero edge): total 0 becomes 1 and nobody moves
    assert chk["c"] == (0, 0.0, True)
    # move values: to b weighed by 4^2, to c (0 visitors) by 1
    mv = {(r.origin, r.destination): r.move_val for r in migration.move_val(e, v).collect()}
    assert mv[("a", "b")] == pytest.approx(0.2 * 16) and mv[("a", "c")] == pytest.approx(0.3)


@pytest.mark.parametrize("job", [jobs.people_paths_hourly, jobs.people_paths_job, jobs.migration_paths, jobs.people_paths_2, jobs.top_paths])
def test_edges_and_visitors_are_never_gathered_on_the_driver(spark, sf001, job):
    """Their files are tiny even when they hold millions of rows, so a small file must not make Spark broadcast them."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_people_by_hour_are_never_gathered_on_the_driver(spark, sf001):
    edges, visitors = (tables.read_table(spark, sf001, t) for t in ("influence_hourly", "visitor_numbers"))
    plan = migration.people_paths_by_hour(edges, visitors)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
