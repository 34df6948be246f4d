"""Run planning and table scans against their reference SQL, on the given tables and the copy with odd rows."""

import pytest

from footfall.plans import jobs
from footfall.sqlref import reference_sql
from helpers import assert_same

# The reference SQL is written for these days.
CASES = {"run_grid": {}, "backfill_grid": {"as_of": "2026-06-01"}, "resolve_run_date": {"now_utc": "2026-05-20 16:30:00"},
         "scan_dates": {}, "gps_scan_day": {"day": "2026-05-10"}}


@pytest.mark.parametrize("name", CASES)
def test_plans_and_scans_match_sql(spark, sf001, odd, name):
    job = getattr(jobs, name)
    for root in (sf001, odd):
        assert assert_same(job(spark, root, **CASES[name]), reference_sql(name), root) > 0
