"""File layouts around the jobs: config CSVs, written count tables, network CSV pairs and named dated CSVs.

Every reader declares its schema. Ids are text everywhere: a numeric-looking id such as '0301' keeps its leading
zero, and joins never compare a number with a string. Date selections are filters on partition columns, so Spark
lists only the folders of the days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.config import broadcastable
from footfall.sources.sinks import CSV_OPTIONS, write_csv_partitioned

# Declared layouts of the config CSVs (header line first, columns in this order).
CONFIG_SCHEMAS = {
    "unit": "folder_name string, user_id string, place_id string, network_id string, unit_id string, rssi_fx double",
    "place": "folder_name string, user_id string, place_id string, network_id string, apothem double",
    "area": "folder_name string, area string, unit_id string, place_id string",
}

EDGE_CSV_SCHEMA = ("folder_name string, origin string, destination string, influence double, "
                   "year string, month string, date string")
CENTRALITY_CSV_SCHEMA = "folder_name string, unique_id string, score double, year string, month string, date string"


def read_config_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A config CSV ('unit', 'place' or 'area' layout) with a header line; the header must name the declared
    columns, so a file of another layout fails instead of being read into the wrong columns."""
    return (
        spark.read.schema(CONFIG_SCHEMAS[kind]).option("header", "true").option("enforceSchema", "false")
        .option("mode", "FAILFAST").csv(path)
    )


def read_grain_counts(spark: SparkSession, path: str, grain: str, ids: DataFrame, id_column: str,
                      dates: list[str] | None = None) -> DataFrame:
    """One grain of a count table written by the count jobs, typed, restricted to the ids in ``ids``.

    Text columns stay text and ``n`` is a long; the job's id column (unit_id, place_id or network_id) becomes
    ``unique_id``. The grain and date filters prune partition folders; the id list (first column of ``ids``) is a
    semi join, broadcast when the optimizer's size estimate is small.
    """
    df = spark.read.parquet(path).filter(F.col("grain") == F.lit(grain))
    if dates is not None:
        df = df.filter(F.col("date").isin(dates))
    cols = [F.col(c).cast("string").alias("unique_id" if c == id_column else c)
            for c in df.columns if c not in ("grain", "n")]
    typed = df.select(*cols, F.col("n").cast("long").alias("n"))
    keep = broadcastable(ids.select(F.col(ids.columns[0]).cast("string").alias("unique_id")).distinct())
    return typed.join(keep, "unique_id", "left_semi")


def write_network_csv(network: DataFrame, out: str) -> None:
    """Write a long network table (kind 'edge' or 'centrality') as a CSV pair: ``out/causality`` with
    (folder_name, origin, destination, influence) and ``out/centrality`` with (folder_name, unique_id, score),
    both in year=/month=/date= folders; rewriting a day replaces only that day's folders."""
    edges = network.filter(F.col("kind") == "edge").select(
        "folder_name", "origin", "destination", F.col("value").alias("influence"), "date")
    cent = network.filter(F.col("kind") == "centrality").select(
        "folder_name", F.col("origin").alias("unique_id"), F.col("value").alias("score"), "date")
    write_csv_partitioned(edges, f"{out.rstrip('/')}/causality")
    write_csv_partitioned(cent, f"{out.rstrip('/')}/centrality")


def read_network_csv(spark: SparkSession, path: str, dates: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The (edges, centrality) pair written by :func:`write_network_csv`, typed, with ``date`` parsed as a date."""
    def read(sub: str, schema: str, cols: list[str]) -> DataFrame:
        df = spark.read.schema(schema).option("header", "true").csv(f"{path.rstrip('/')}/{sub}")
        if dates is not None:
            df = df.filter(F.col("date").isin(dates))
        return df.select(F.to_date("date").alias("date"), *cols)

    edges = read("causality", EDGE_CSV_SCHEMA, ["folder_name", "origin", "destination", "influence"])
    cent = read("centrality", CENTRALITY_CSV_SCHEMA, ["folder_name", "unique_id", "score"])
    return edges, cent


def named_csv_path(folder: str, day: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{day}_{name}.csv"


def write_named_csv(df: DataFrame, folder: str, day: str, name: str) -> None:
    """One day's rows as the CSV dataset ``{folder}/{day}_{name}.csv`` (a folder of part files), replaced whole."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(named_csv_path(folder, day, name))


def read_named_csv(spark: SparkSession, folder: str, day: str, name: str, schema: str) -> DataFrame:
    """The dataset written by :func:`write_named_csv`, read with a declared schema."""
    return spark.read.schema(schema).option("header", "true").csv(named_csv_path(folder, day, name))
