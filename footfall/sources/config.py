"""Network configuration tables and the small derived lists the jobs join against.

Config tables are small and do not grow with the sighting volume. They are broadcast only behind a checked row
count (:func:`broadcastable`); above the bound the join falls back to a shuffle join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.sources.tables import read_table

# Largest side shipped to every executor, by the optimizer's size estimate.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

UNIT_CONFIG_COLUMNS = ["folder_name", "user_id", "place_id", "network_id", "unit_id", "rssi_fx"]
PLACE_CONFIG_COLUMNS = ["folder_name", "user_id", "place_id", "network_id", "apothem"]
AREA_CONFIG_COLUMNS = ["folder_name", "area", "unit_id", "place_id"]


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (from file sizes and operators), without running a job."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcastable(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged (shuffle join)."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def unit_config(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "unit_config")
    return df.select(*[F.col(c).cast("string") for c in UNIT_CONFIG_COLUMNS[:-1]], F.col("rssi_fx").cast("double"))


def place_config(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "place_config")
    return df.select(*[F.col(c).cast("string") for c in PLACE_CONFIG_COLUMNS[:-1]], F.col("apothem").cast("double"))


def area_config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_config").select(*[F.col(c).cast("string") for c in AREA_CONFIG_COLUMNS])


def id_column(group_mode: bool, source: str = "beacon") -> str:
    """Name of the entity id: the unit (beacon) or place (GPS) itself, or its network in group mode."""
    if group_mode:
        return "network_id"
    return "unit_id" if source == "beacon" else "place_id"


def entity_domain(unit_cfg: DataFrame, group_mode: bool = False) -> DataFrame:
    """Each project's distinct panel variables with their rank in ascending binary text order and their count K."""
    idc = id_column(group_mode)
    ids = unit_cfg.select("folder_name", F.col(idc).alias("unique_id")).distinct()
    w = Window.partitionBy("folder_name").orderBy(F.col("unique_id").cast("binary"))
    return ids.select(
        "folder_name",
        "unique_id",
        F.row_number().over(w).cast("int").alias("rank"),
        F.count("*").over(Window.partitionBy("folder_name")).cast("int").alias("k"),
    )


def config_by_area(area_cfg: DataFrame, folder: str, area: str) -> DataFrame:
    """The distinct (unit, place) pairs of one area of one project (legacy area config)."""
    return (
        area_cfg.filter((F.col("folder_name") == F.lit(folder)) & (F.col("area") == F.lit(area)))
        .select("unit_id", "place_id")
        .distinct()
    )


def project_areas(area_cfg: DataFrame) -> DataFrame:
    """The distinct (project, area) pairs to run, with their number of distinct units."""
    return area_cfg.groupBy("folder_name", "area").agg(F.count_distinct("unit_id").alias("units"))
