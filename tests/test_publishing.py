"""Published versions of the daily counts."""

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from footfall.plans import jobs, publishing
from footfall.sources import config, tables
from footfall.sqlref import reference_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_versions_equal_their_sql(spark, request, table):
    root = request.getfixturevalue(table)
    assert assert_same(jobs.published_versions(spark, root), reference_sql("published_versions"), root) > 0


def test_runs_day_by_day_publish_the_same_and_keep_every_version(spark, sf001, tmp_path, monkeypatch):
    log, cfg, out = tables.sightings(spark, sf001, with_load_time=True), config.unit_config(spark, sf001), str(tmp_path / "published")
    publishing.publish_counts(log, cfg, out, until="2026-05-08")
    first = sorted(map(tuple, publishing.published_counts(spark, out).collect()))
    assert first

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:  # the run stops after its counts are written, before they are listed
        m.setattr(publishing.F, "row_number", stop)
        with pytest.raises(InterruptedError):
            publishing.publish_counts(log, cfg, out, until="2026-05-09")
    assert sorted(map(tuple, publishing.published_counts(spark, out).collect())) == first
    publishing.publish_counts(log, cfg, out)
    publishing.publish_counts(log, cfg, out)  # nothing is left to publish
    assert_same(publishing.versions(spark, out).drop("publication"), reference_sql("published_versions"), sf001)
    assert sorted(map(tuple, publishing.published_counts(spark, out, as_of="2026-05-08").collect())) == first
    final = jobs.beacon_preprocess(spark, sf001).filter("grain = 'daily'").select("folder_name", "user_id", "place_id", F.col("unique_id").alias("unit_id"), "n", "date")
    shown = publishing.published_counts(spark, out).select(final.columns)
    assert shown.exceptAll(final).isEmpty() and final.exceptAll(shown).isEmpty()
