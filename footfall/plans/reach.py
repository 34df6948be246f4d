"""Weekly and monthly unique devices, kept current from stored device sets of single days.

A device seen on several days counts once in a week, so daily counts can't be added up. The distinct devices of each
day are therefore stored once; new or late rows of a day replace its set, and its week and month are counted again from
the stored sets, without reading the log of any other day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.counts import kept_sightings
from footfall.plans import ledger
from footfall.sources import sinks

LEVELS = {"place": "place_id", "network": "network_id", "project": "folder_name"}
DEVICES = "folder_name string, place_id string, network_id string, device_id string, date string"
REACH = "level string, folder_name string, id string, n long, days long, period string, start string"
COLUMNS = ["level", "folder_name", "id", "period", "start", "n", "days"]


def daily_devices(kept: DataFrame) -> DataFrame:
    """The distinct devices of every place, network and day; a missing device id is one device."""
    return kept.select("folder_name", "place_id", "network_id", "device_id", "date").distinct()


def period_reach(devices: DataFrame) -> DataFrame:
    """Unique devices and days with devices per place, network and project in every week and month.

    The days of a period are bits of one number, so a device and a place cost one row however often they meet.
    """
    day = F.to_date("date")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(column).alias("id")) for level, column in LEVELS.items()])
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), F.date_trunc(name, day).cast("date").cast("string").alias("start"), F.expr(f"shiftleft(1, {bit})").alias("day"))
        for name, bit in (("week", "weekday(to_date(date))"), ("month", "day(to_date(date)) - 1"))])
    rows = devices.select("folder_name", "device_id", "date", F.explode(levels).alias("l"))
    rows = rows.select("folder_name", "device_id", "l.*", F.explode(periods).alias("p")).select("folder_name", "device_id", "level", "id", "p.*")
    keys = ["level", "folder_name", "id", "period", "start"]
    once = rows.groupBy(*keys, "device_id").agg(F.bit_or("day").alias("seen"))
    return once.groupBy(*keys).agg(F.count("*").alias("n"), F.bit_count(F.bit_or("seen")).cast("long").alias("days"))


def _periods(day: str) -> dict[tuple[str, str], list[str]]:
    """The week and the month of a day, each with all its days."""
    d = dt.date.fromisoformat(day)
    monday, first = d - dt.timedelta(d.weekday()), d.replace(day=1)
    after = (first + dt.timedelta(31)).replace(day=1)
    spans = {("week", monday): 7, ("month", first): (after - first).days}
    return {(name, str(start)): [str(start + dt.timedelta(i)) for i in range(n)] for (name, start), n in spans.items()}


def update_reach(log: DataFrame, unit_cfg: DataFrame, out: str, dates: list[str] | None = None) -> list[str]:
    """Bring the device sets and the reach under ``out`` up to date; returns the days read from the log.

    Without ``dates``, the days that no earlier run finished are read; with them, these days, again if need be, such as
    those with late rows. A run that stops midway does its days again.
    """
    spark = log.sparkSession
    if dates is None:
        dates = [r[0] for r in ledger.pending(log.select("date").distinct(), f"{out}/ledger", ["date"]).orderBy("date").collect()]
    if not dates:
        return []
    tasks = spark.createDataFrame([(d,) for d in dates], "date string")
    ledger.mark(tasks, f"{out}/ledger", False)
    found = daily_devices(kept_sightings(log.filter(F.col("date").isin(dates)), unit_cfg))
    sinks.write_partitioned(found, f"{out}/devices", covers=[{"date": d} for d in dates])
    touched = {period: days for d in dates for period, days in _periods(d).items()}
    stored = spark.read.schema(DEVICES).parquet(f"{out}/devices").filter(F.col("date").isin(sorted({d for days in touched.values() for d in days})))
    # A month reaches into weeks that didn't change and of which only some days were read.
    changed = F.concat_ws(" ", "period", "start").isin([" ".join(p) for p in touched])
    covers = [{"period": name, "start": start} for name, start in touched]
    sinks.write_partitioned(period_reach(stored).filter(changed), f"{out}/reach", ["period", "start"], covers=covers)
    ledger.mark(tasks, f"{out}/ledger", True)
    return dates


def read_reach(spark: SparkSession, out: str) -> DataFrame:
    """The reach of all weeks and months written under ``out``."""
    if not sinks.exists(spark, f"{out}/reach"):
        return spark.createDataFrame([], REACH).select(*COLUMNS)
    return spark.read.schema(REACH).parquet(f"{out}/reach").select(*COLUMNS)
