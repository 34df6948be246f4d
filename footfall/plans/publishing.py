"""Daily counts published as whole versions that stay readable.

Every publication writes its count rows to a folder of its own and then adds one file to the list of versions. Readers
start from that list, so they see all of a new version or none of it, and rows of a stopped run are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.counts import ATTRIBUTES, kept_sightings
from footfall.plans.grid import LOCAL_UTC_OFFSET_HOURS
from footfall.sources import sinks

DAY_MICROS = 86_400_000_000
VERSIONS = "date string, version int, run_date string, count_rows long, devices long, publication string"
COUNTS = "folder_name string, user_id string, place_id string, unit_id string, n long, publication string, run_date string, date string"
UNIT_DAY = ["unit_id", "date"]


def first_run(run_hour: int) -> Column:
    """Date of the first daily run that counts a sighting: after its own day and once it is loaded.

    Runs take place at ``run_hour`` local time. A sighting without a load time is there from the first run on.
    """
    loaded = F.ceil((F.unix_micros("loaded_at") + (LOCAL_UTC_OFFSET_HOURS - run_hour) * 3_600_000_000) / DAY_MICROS)
    day = F.greatest(loaded, F.unix_date(F.to_date("date")).cast("long") + 1)
    return F.date_from_unix_date(day.cast("int")).cast("string")


def versioned_counts(kept: DataFrame) -> DataFrame:
    """Daily counts of every unit as of each run that changed them, in one pass whatever the number of runs.

    ``kept`` has the run that first counts a sighting as ``run_date``. Counts only grow, so a date changes exactly at
    the runs that bring a new device of a unit or a first sighting for a place.
    """
    devices = kept.groupBy(*UNIT_DAY, "device_id").agg(F.min("run_date").alias("run_date"))
    gains = devices.groupBy(*UNIT_DAY, F.col("run_date").alias("gained")).agg(F.count("*").alias("gain"))
    places = kept.groupBy(*UNIT_DAY, *ATTRIBUTES).agg(F.min("run_date").alias("since"))
    runs = gains.select("date", F.col("gained").alias("run_date")).union(places.select("date", "since")).distinct()
    shown = places.join(runs, "date").filter(F.col("since") <= F.col("run_date"))
    counted = shown.join(gains, UNIT_DAY).filter(F.col("gained") <= F.col("run_date"))
    return counted.groupBy(*ATTRIBUTES, *UNIT_DAY, "run_date").agg(F.sum("gain").alias("n"))


def versions(spark: SparkSession, out: str) -> DataFrame:
    """Every published version of every date; ``current`` marks the latest."""
    known = spark.read.schema(VERSIONS).parquet(f"{out}/versions") if sinks.exists(spark, f"{out}/versions") else spark.createDataFrame([], VERSIONS)
    return known.withColumn("current", F.col("version") == F.max("version").over(Window.partitionBy("date")))


def publish_counts(log: DataFrame, unit_cfg: DataFrame, out: str, run_hour: int = 9, until: str | None = None) -> None:
    """Do the daily runs up to the date ``until`` (None: until all sightings are counted) that aren't published yet.

    ``log`` has ``loaded_at``. Only dates with sightings loaded since the last published run are counted, and only
    changed dates get a new version. One publication runs at a time.
    """
    spark = log.sparkSession
    known = versions(spark, out)
    last = known.agg(F.max("run_date")).first()[0] or ""
    due = F.col("run_date") > last
    if until is not None:
        due &= F.col("run_date") <= until
    dates = [r[0] for r in log.select("date", first_run(run_hour).alias("run_date")).filter(due).select("date").distinct().collect()]  # calendar days
    kept = kept_sightings(log.filter(F.col("date").isin(dates)), unit_cfg, "loaded_at").withColumn("run_date", first_run(run_hour))
    publication = uuid.uuid4().hex
    rows = versioned_counts(kept).filter(due).withColumn("publication", F.lit(publication))
    sinks.write_partitioned(rows, f"{out}/counts", ["publication", "run_date", "date"], sort_cols=["folder_name", "unit_id"])
    if not sinks.exists(spark, f"{out}/counts/publication={publication}"):
        return  # nothing changed
    written = spark.read.schema(COUNTS).parquet(f"{out}/counts").filter(F.col("publication") == publication)
    new = written.groupBy("date", "run_date", "publication").agg(F.count("*").alias("count_rows"), F.sum("n").alias("devices"))
    earlier = known.filter("current").select("date", F.col("version").alias("before"))
    number = F.coalesce("before", F.lit(0)) + F.row_number().over(Window.partitionBy("date").orderBy("run_date"))
    listed = new.join(earlier, "date", "left").withColumn("version", number.cast("int"))
    listed.select("date", "version", "run_date", "count_rows", "devices", "publication").coalesce(1).write.mode("append").parquet(f"{out}/versions")


def published_counts(spark: SparkSession, out: str, as_of: str | None = None) -> DataFrame:
    """The published counts of every date: the latest, or those shown after the run of the date ``as_of``."""
    known = versions(spark, out)
    if as_of is not None:
        known = known.filter(F.col("run_date") <= as_of)
    shown = known.groupBy("date").agg(F.max_by(F.struct("publication", "run_date", "version"), "version").alias("v")).select("date", "v.*")
    if not sinks.exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], f"{COUNTS}, version int").drop("publication")
    return spark.read.schema(COUNTS).parquet(f"{out}/counts").join(F.broadcast(shown), ["publication", "run_date", "date"]).drop("publication")
