"""The pruned search for the top paths against a ranking of all paths."""

import random

import pytest
from helpers import assert_same

from footfall.operators import migration
from footfall.plans import jobs
from footfall.sqlref import reference_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_top_paths_equal_their_sql(spark, request, table):
    root = request.getfixturevalue(table)
    assert assert_same(jobs.top_paths(spark, root), reference_sql("top_paths"), root) > 0


@pytest.mark.parametrize("k", [1, 4])
def test_search_finds_the_best_of_all_paths(spark, k):
    """Made-up networks of few different influences, so that many paths are equally good."""
    rng = random.Random(7)
    places = [f"p{i}" for i in range(7)]
    days = [f"2026-05-{d:02}" for d in range(1, 13)]
    edges = [("mall", d, a, b, rng.choice([0.0, 0.1, 0.3, 0.3, 0.7]) if a != b else 0.0) for d in days for a in places for b in places]
    visitors = [("mall", d, None, p, rng.choice([0, 3, 30, 30, 500])) for d in days for p in places if rng.random() < 0.9]
    e = spark.createDataFrame(edges, "folder_name string, date string, origin string, destination string, influence double")
    v = spark.createDataFrame(visitors, "folder_name string, date string, hour string, unique_id string, visitor_number int")
    every = {}
    for r in migration.people_paths(e, v).filter("stops = 4").collect():
        every.setdefault(r.date, []).append(r.move_pop)
    found = {}
    for r in migration.top_paths(e, v, k).orderBy("date", "rank").collect():
        found.setdefault(r.date, []).append(r.move_pop)
    assert len(found) == len(days)
    assert {d: pytest.approx(sorted(p, reverse=True)[:k]) for d, p in every.items()} == found
