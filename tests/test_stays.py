"""Stays, crowds, fixed devices and returning phones against their reference SQL."""

import pytest
from helpers import assert_same

from footfall.operators import stays
from footfall.plans import jobs
from footfall.sqlref import reference_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["dwell_times", "crowd_peaks", "counts_without_fixed", "returning_visitors"])
def test_jobs_equal_their_sql(spark, request, name, table):
    root = request.getfixturevalue(table)
    assert assert_same(getattr(jobs, name)(spark, root), reference_sql(name), root) > 0


def test_stay_over_midnight_counts_on_both_days(spark):
    """Made-up sightings of two devices; one is there from before midnight until after it."""
    seen = [("a", "2026-05-04 23:50:00"), ("a", "2026-05-05 00:10:00"), ("b", "2026-05-05 00:05:00"), ("a", "2026-05-05 09:00:00"), (None, "2026-05-05 00:05:00")]
    kept = spark.createDataFrame([("mall", "gate", *s) for s in seen], "folder_name string, place_id string, device_id string, datetime string")
    found = stays.stays(kept)
    assert sorted(tuple(r)[2:] for r in stays.dwell_times(found).collect()) == [("2026-05-04", 1, 1, 20.0), ("2026-05-05", 2, 2, 0.0)]
    assert sorted(tuple(r)[2:] for r in stays.crowd_peaks(found).collect()) == [("2026-05-04", 1, "2026-05-04 23:50:00"), ("2026-05-05", 2, "2026-05-05 00:05:00")]
