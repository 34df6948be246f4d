"""Readers of the input tables.

Each table is a Parquet dataset under one root folder (``{root}/{name}.parquet``). Readers keep only the columns
the jobs use, so the scan's ReadSchema stays narrow, and express date selections as filters that Spark pushes
into the scan (or prunes partitions with, for date-partitioned outputs).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIGHTING_COLUMNS = ["date", "datetime", "unit_id", "device_id", "rssi", "randomized"]
GPS_COLUMNS = ["date", "datetime", "adid", "place_id", "usr", "place"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(root, name))


def sightings(spark: SparkSession, root: str, with_load_time: bool = False) -> DataFrame:
    """The raw beacon log with the columns the counting jobs use."""
    cols = SIGHTING_COLUMNS + (["loaded_at"] if with_load_time else [])
    return read_table(spark, root, "sightings").select(*cols)


def gps_contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gps_contacts").select(*GPS_COLUMNS)


def _date_in(dates: Iterable[str]) -> Column:
    return F.col("date").isin([str(d) for d in dates])


def scan_dates(sightings_df: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Beacon log rows whose date is in ``dates``, with the columns the jobs use; repeated rows are kept.

    The IN-list is a literal predicate, so it reaches the Parquet scan as a pushed filter.
    """
    return sightings_df.filter(_date_in(dates)).select(*SIGHTING_COLUMNS)


def gps_scan_day(gps_df: DataFrame, place_config: DataFrame, day: str) -> DataFrame:
    """One day's GPS pings whose customer (usr) and place are configured; repeated rows are kept.

    Both memberships are semi joins against the small distinct config id lists, so nothing is collected
    to the driver; Spark broadcasts the lists when they are small enough.
    """
    users = place_config.select(F.col("user_id").alias("usr")).distinct()
    places = place_config.select(F.col("place_id").alias("place")).distinct()
    day_rows = gps_df.filter(F.col("date") == F.lit(day)).select(*GPS_COLUMNS)
    return (
        day_rows.join(users, "usr", "left_semi")
        .join(places, "place", "left_semi")
        .select(*GPS_COLUMNS)
    )


def read_partition(spark: SparkSession, path: str, day: str, fmt: str = "parquet", **options) -> DataFrame:
    """Rows of one ``date=`` partition of a date-partitioned dataset (the filter prunes the other folders)."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path).filter(F.col("date") == F.lit(day))


def read_partition_required(spark: SparkSession, path: str, day: str, fmt: str = "parquet", **options) -> DataFrame:
    """As :func:`read_partition`, but a missing partition is an error instead of an empty result."""
    df = read_partition(spark, path, day, fmt, **options)
    if df.limit(1).count() == 0:
        raise FileNotFoundError(f"partition date={day} missing under {path}")
    return df
