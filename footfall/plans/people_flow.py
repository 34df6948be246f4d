"""From the raw logs to people on paths: counts, influence networks, visitors and people, each written by date.

Both logs go through the same four stages. Each stage reads what the one before it wrote, so none is computed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import causality, counts, migration, panel, visitors
from footfall.plans import ledger
from footfall.plans.outputs import PATH_ORDER
from footfall.sources import sinks

NETWORK = "folder_name string, origin string, destination string, value double, kind string, date string"
VISITORS = "folder_name string, unique_id string, hour string, visitor_number int, date string"
PEOPLE = "folder_name string, origin string, via_1 string, via_2 string, destination string, move_pop double, stops int, date string"
PEOPLE_COLUMNS = ["source", "folder_name", "date", "stops", "origin", "via_1", "via_2", "destination", "move_pop"]


def _beacon(log: DataFrame, cfg: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts at every grain, the panel and the daily visitors of the units of each project."""
    estimate = visitors.beacon_visitor_tables(log, cfg)["daily"]
    return counts.beacon_preprocess(log, cfg), panel.model_input(log, cfg), estimate


def _gps(log: DataFrame, cfg: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same for the places of each project."""
    projects = cfg.select("folder_name", "user_id", "place_id", "network_id").distinct()
    estimate = visitors.gps_visitor_tables(log, cfg)["daily"].join(projects, ["user_id", "place_id", "network_id"])
    return counts.gps_preprocess(log, cfg), panel.gps_model_input(log, cfg), estimate.withColumnRenamed("place_id", "unique_id")


SOURCES = {"BEACON": _beacon, "GPS_DATA": _gps}


def run_people_flow(logs: dict[str, tuple[DataFrame, DataFrame]], out: str, dates: list[str] | None = None) -> dict[str, list[str]]:
    """Bring the tables under ``out/{source}`` up to date; returns the days computed per source.

    ``logs`` gives the log and the config of each source: BEACON or GPS_DATA. Without ``dates``, the days of a log that
    no earlier run finished are computed; with them, these days, again if need be. A day's rows are replaced in every
    output. A project and day whose fit fails has a network of zeros, on which nobody moves; all others go on. Where
    an id has several visitor numbers in a project, the largest counts.
    """
    done = {}
    for source, (log, cfg) in logs.items():
        spark, base = log.sparkSession, f"{out.rstrip('/')}/{source}"
        days = dates
        if days is None:
            days = [r[0] for r in ledger.pending(log.select("date").distinct(), f"{base}/ledger", ["date"]).orderBy("date").collect()]
        done[source] = days
        if not days:
            continue
        tasks, covers = spark.createDataFrame([(d,) for d in days], "date string"), [{"date": d} for d in days]
        ledger.mark(tasks, f"{base}/ledger", False)
        counted, series, estimate = SOURCES[source](log.filter(F.col("date").isin(days)), cfg)
        sinks.write_partitioned(counted, f"{base}/counts", ["grain", "date"], sort_cols=["unique_id", "bucket"], covers=covers)
        network = causality.network_model(series)
        sinks.write_partitioned(network, f"{base}/network", ["kind", "date"], sort_cols=["folder_name", "origin"], covers=covers)
        largest = estimate.groupBy("folder_name", "unique_id", "date").agg(F.max("visitor_number").alias("visitor_number"))
        sinks.write_partitioned(largest.withColumn("hour", F.lit(None).cast("string")), f"{base}/visitors", covers=covers)
        today = F.col("date").isin(days)
        edges = spark.read.schema(NETWORK).parquet(f"{base}/network").filter(today & (F.col("kind") == "edge")).withColumnRenamed("value", "influence")
        people = migration.people_paths(edges, spark.read.schema(VISITORS).parquet(f"{base}/visitors").filter(today))
        sinks.write_partitioned(people, f"{base}/people", ["stops", "date"], sort_cols=PATH_ORDER, covers=covers)
        ledger.mark(tasks, f"{base}/ledger", True)
    return done


def people(spark: SparkSession, out: str) -> DataFrame:
    """People per path of every source, project and day written under ``out``."""
    written = [spark.read.schema(PEOPLE).parquet(f"{out}/{s}/people").withColumn("source", F.lit(s)) for s in SOURCES if sinks.exists(spark, f"{out}/{s}/people")]
    none = spark.createDataFrame([], f"{PEOPLE}, source string")
    return reduce(DataFrame.unionByName, written, none).select(*PEOPLE_COLUMNS)
