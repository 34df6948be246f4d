"""Jobs that write their results as date-partitioned tables.

Every output is partitioned by date, and a rerun replaces exactly the days it recomputes. Restartable jobs first list the days already present and compute only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import causality, counts, migration, monitoring, network, panel, visitors
from footfall.plans import grid
from footfall.sources import config, sinks, tables
from footfall.sources.config import id_column


def _some_days(log: DataFrame, dates: list[str] | None) -> tuple[DataFrame, list[dict[str, str]]]:
    """The log of the given dates (None: all its dates) and the partitions that a run over it covers."""
    return (log, sinks.days(log)) if dates is None else (log.filter(F.col("date").isin(dates)), [{"date": d} for d in dates])


def write_beacon_counts(spark: SparkSession, root: str, out: str, group_mode: bool = False,
                        dates: list[str] | None = None) -> None:
    """One table per grain under ``out/{grain}``, partitioned by date, the id column named by mode.

    All grains come from one counting pass, written once partitioned by (grain, date): the folder of each
    grain is its own table.
    """
    s, covers = _some_days(tables.sightings(spark, root), dates)
    kept = counts.kept_sightings(s, config.unit_config(spark, root))
    res = counts.beacon_counts(kept, group_mode).withColumnRenamed("unique_id", id_column(group_mode, "beacon"))
    sinks.write_partitioned(res, out, ["grain", "date"], sort_cols=["folder_name", id_column(group_mode, "beacon"), "bucket"], covers=covers)


def write_gps_counts(spark: SparkSession, root: str, out: str, group_mode: bool = False,
                     dates: list[str] | None = None) -> None:
    g, covers = _some_days(tables.gps_contacts(spark, root), dates)
    res = counts.gps_preprocess(g, config.place_config(spark, root), group_mode)
    name = id_column(group_mode, "gps")
    sinks.write_partitioned(res.withColumnRenamed("unique_id", name), out, ["grain", "date"], sort_cols=[name, "bucket"], covers=covers)


def write_visitor_estimates(spark: SparkSession, root: str, out: str, dates: list[str] | None = None) -> None:
    """Beacon visitor estimates: daily and hourly as separate tables (grain folders), partitioned by date."""
    s, covers = _some_days(tables.sightings(spark, root), dates)
    sinks.write_partitioned(visitors.beacon_visitors(s, config.unit_config(spark, root)), out, ["grain", "date"], covers=covers)


def write_gps_visitor_estimates(spark: SparkSession, root: str, out: str, dates: list[str] | None = None) -> None:
    g, covers = _some_days(tables.gps_contacts(spark, root), dates)
    t = visitors.gps_visitor_tables(g, config.place_config(spark, root))
    both = t["daily"].withColumn("grain", F.lit("daily")).unionByName(t["hourly"].withColumn("grain", F.lit("hourly")))
    sinks.write_partitioned(both, out, ["grain", "date"], covers=covers)


PATH_ORDER = ["folder_name", "origin", "via_1", "via_2", "destination"]
PATH = ["stops", *PATH_ORDER[1:]]
HOURLY_PEOPLE = "folder_name string, origin string, via_1 string, via_2 string, destination string, move_pop double, stops int, date string, hour string"


def write_migration_paths(edges: DataFrame, out: str, depth: int = 4) -> None:
    """3-stop and 4-stop paths as separate tables (stops folders), partitioned by date."""
    sinks.write_partitioned(network.migration_paths(edges, depth), out, ["stops", "date"], sort_cols=PATH_ORDER, covers=sinks.days(edges))


def write_people_paths(edges: DataFrame, visitor_numbers: DataFrame, out: str, depth: int = 4) -> None:
    """People per path, one table per path length (stops folders), partitioned by date."""
    people = migration.people_paths(edges, visitor_numbers, depth)
    sinks.write_partitioned(people, out, ["stops", "date"], sort_cols=PATH_ORDER, covers=sinks.days(edges))


def write_people_paths_by_hour(edges: DataFrame, visitor_numbers: DataFrame, out: str, depth: int = 4) -> None:
    """People per path and hour from hourly influence, one table per path length, partitioned by date and hour."""
    people = migration.people_paths_by_hour(edges, visitor_numbers, depth)
    covers = sinks.days(edges.select(F.substring("datetime", 1, 10).alias("date")))
    sinks.write_partitioned(people, out, ["stops", "date", "hour"], sort_cols=PATH_ORDER, covers=covers)


def network_pair(p: DataFrame, interval: int = panel.DEFAULT_INTERVAL, model: str = "ols") -> DataFrame:
    """Edges and centrality of every panel day as one long table (kind 'edge' or 'centrality')."""
    return causality.network_model(p, interval, model)


def write_network(spark: SparkSession, root: str, out: str, dates: list[str] | None = None,
                  interval: int = panel.DEFAULT_INTERVAL, model: str = "ols") -> None:
    """Write the influence network and its centrality as a pair per day; rerunning a day replaces its pair."""
    s, covers = _some_days(tables.sightings(spark, root), dates)
    p = panel.model_input(s, config.unit_config(spark, root), interval)
    sinks.write_partitioned(network_pair(p, interval, model), out, ["kind", "date"], covers=covers)


def backfill_network(spark: SparkSession, root: str, out: str, as_of: str, days: int = grid.BACKFILL_DAYS,
                     interval: int = panel.DEFAULT_INTERVAL) -> list[str]:
    """Recompute the least-squares networks of the ``days`` days before ``as_of``, skipping days already written.

    Each day is a job of its own, so a failure loses only the day it strikes. A day counts as written when both its
    edges and its centrality are there. Returns the days computed in this run.
    """
    halves = [{r[0] for r in sinks.written_dates(spark, f"{out.rstrip('/')}/kind={kind}").collect()} for kind in ("edge", "centrality")]
    todo = [d for d in grid.date_window(as_of, days) if d not in halves[0] & halves[1]]
    for day in todo:
        write_network(spark, root, out, [day], interval, "ols")
    return todo


def write_late_changes(spark: SparkSession, root: str, out: str, run_hour: int = 9) -> None:
    """The units and days whose counts grew after their daily run, partitioned by date, for :func:`rerun_late_days`."""
    log = tables.sightings(spark, root, with_load_time=True)
    changes = monitoring.late_count_changes(log, config.unit_config(spark, root), run_hour)
    sinks.write_partitioned(changes, out, sort_cols=["folder_name", "unit_id"], covers=sinks.days(log))


CHANGES = "folder_name string, unit_id string, n_first long, n_final long, date string"
STORED_COUNTS = "folder_name string, unit_id string, n long, grain string, date string"


def rerun_late_days(spark: SparkSession, root: str, changes: str, out: str) -> list[str]:
    """Count the listed days again whose stored counts are still smaller than the list says; returns these days.

    ``changes`` is the list of :func:`write_late_changes`, ``out`` the unit counts of :func:`write_beacon_counts`. Days
    without late rows aren't read, and a second call finds nothing to do.
    """
    late = spark.read.schema(CHANGES).parquet(changes)
    stored = spark.read.schema(STORED_COUNTS).parquet(out).filter("grain = 'daily'").drop("grain")
    behind = late.join(stored, ["folder_name", "unit_id", "date"], "left").filter(F.coalesce("n", F.lit(0)) < F.col("n_final"))
    days = [r[0] for r in behind.select("date").distinct().orderBy("date").collect()]
    if days:
        write_beacon_counts(spark, root, out, dates=days)
    return days
