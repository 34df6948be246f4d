"""The network stage as scheduled: every run names its project, log, model, interval, grouping and path depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import causality, network, panel
from footfall.plans import ledger
from footfall.plans.grid import run_grid
from footfall.sources import sinks

#: Model names of the settings; any other name is the non-negative default.
MODELS = {"EXTERNAL": "ols", "SPARSE": "enet"}
NETWORK = "folder_name string, origin string, destination string, value double, kind string, run_id string, date string"
PATHS = "folder_name string, origin string, via_1 string, via_2 string, destination string, value double, stops int, run_id string, date string"
PATH = ["stops", "origin", "via_1", "via_2", "destination"]
TASK = ["run_id", "date"]


def run_schedule(run_settings: DataFrame, sightings: DataFrame, unit_cfg: DataFrame, gps: DataFrame, place_cfg: DataFrame, out: str) -> int:
    """Do every run and day of the schedule that isn't finished under ``out``; returns their number.

    Each run and day gets its dense network and its popular-area scores as a pair (``network``, by kind), and its
    movement paths of 3 and of 4 stops, up to the run's depth, as tables of their own (``paths``, by stops). A day whose
    fit fails has a network of zeros. Runs that fit the same way share one pass over their log, so the number of passes
    is that of the different settings in use, not of runs or days.
    """
    spark = run_settings.sparkSession
    tasks = ledger.pending(run_grid(run_settings).withColumn("date", F.col("date").cast("string")), f"{out}/ledger", TASK)
    tasks = tasks.withColumn("fit", F.coalesce(*[F.when(F.trim("model") == name, F.lit(fit)) for name, fit in MODELS.items()], F.lit("nonneg")))
    ways = ["analysis", "group_mode", "fit", "interval_min"]
    groups = {}
    for task in tasks.select(*ways, *TASK, "folder_name", "depth").distinct().orderBy(*ways, *TASK).collect():  # planned days, not data
        groups.setdefault(tuple(task[c] for c in ways), []).append(task)
    for (analysis, group_mode, fit, interval), rows in groups.items():
        mine = spark.createDataFrame([(r.run_id, r.date, r.folder_name, r.depth) for r in rows], "run_id string, date string, folder_name string, depth int")
        ledger.mark(mine.select(*TASK), f"{out}/ledger", False)
        log, build, cfg = (sightings, panel.model_input, unit_cfg) if analysis == "BEACON" else (gps, panel.gps_model_input, place_cfg)
        log = log.filter(F.col("date").isin(sorted({r.date for r in rows})))
        series = build(log, cfg.join(mine.select("folder_name").distinct(), "folder_name", "left_semi"), interval, group_mode)
        series = series.join(mine.select("folder_name", "date").distinct(), ["folder_name", "date"], "left_semi")
        covers = [{"run_id": r.run_id, "date": r.date} for r in rows]
        fitted = causality.network_model(series, interval, fit).join(mine.drop("depth"), ["folder_name", "date"])
        sinks.write_partitioned(fitted, f"{out}/network", ["kind", *TASK], sort_cols=["origin", "destination"], covers=covers)
        # Paths are chained within a project and day; here within a run and day, a run being of one project.
        edges = spark.read.schema(NETWORK).parquet(f"{out}/network").filter("kind = 'edge'").join(mine.select(*TASK), TASK, "left_semi")
        edges = edges.select(F.col("run_id").alias("folder_name"), "date", "origin", "destination", F.col("value").alias("influence"))
        chained = reduce(DataFrame.unionByName, [p.select(F.col("folder_name").alias("run_id"), "date", *PATH, F.col("product").alias("value")) for p in network.path_tables(edges).values()])
        wanted = chained.join(mine, TASK).filter(F.col("stops") <= F.col("depth")).drop("depth")
        sinks.write_partitioned(wanted, f"{out}/paths", ["stops", *TASK], sort_cols=PATH[1:], covers=covers)
        ledger.mark(mine.select(*TASK), f"{out}/ledger", True)
    return sum(map(len, groups.values()))


def scheduled_networks(spark: SparkSession, out: str) -> DataFrame:
    """(run_id, folder_name, date, PATH, value) of every run written under ``out``: the networks as 2-stop rows, then
    the longer paths."""
    columns, none = ["run_id", "folder_name", "date", *PATH, "value"], F.lit(None).cast("string")
    if not sinks.exists(spark, f"{out}/network"):
        return spark.createDataFrame([], PATHS).select(*columns)
    edges = spark.read.schema(NETWORK).parquet(f"{out}/network").filter("kind = 'edge'")
    dense = edges.withColumns({"stops": F.lit(2), "via_1": none, "via_2": none}).select(*columns)
    return dense.unionByName(spark.read.schema(PATHS).parquet(f"{out}/paths").select(*columns))
