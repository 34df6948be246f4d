"""How long devices stay at places, how many are there at once, which are always there and which come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.config import broadcastable

DAY_SECONDS = 86_400
#: The advertising id that phones report when tracking is off; it stands for many phones.
NO_PHONE = "00000000-0000-0000-0000-000000000000"


def wall_seconds(datetime: str) -> Column:
    """Seconds since 1970 of a 'yyyy-MM-dd HH:mm:ss' text, read as it stands, without a time zone."""
    part = lambda start: F.substring(datetime, start, 2).cast("long")
    return F.unix_date(F.to_date(F.substring(datetime, 1, 10))).cast("long") * DAY_SECONDS + part(12) * 3600 + part(15) * 60 + part(18)


def stays(kept: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(folder_name, place_id, device_id, first, last): the stays of every device at every place, in wall seconds.

    A stay ends when no unit of the place sees the device for more than ``gap_minutes``.
    """
    who = ["folder_name", "place_id", "device_id"]
    seen = kept.filter(F.col("device_id").isNotNull()).select(*who, wall_seconds("datetime").alias("at")).distinct()
    order = Window.partitionBy(*who).orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(order) > gap_minutes * 60, F.lit(True)).cast("long")
    numbered = seen.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(order))
    return numbered.groupBy(*who, "stay").agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("stay")


def _day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int")).cast("string")


def dwell_times(all_stays: DataFrame) -> DataFrame:
    """Stays, devices and the median length in minutes per place and day; a stay belongs to the day it begins."""
    rows = all_stays.select("folder_name", "place_id", _day(F.col("first")).alias("date"), "device_id", ((F.col("last") - F.col("first")) / 60).alias("minutes"))
    return rows.groupBy("folder_name", "place_id", "date").agg(
        F.count("*").alias("stays"), F.count_distinct("device_id").alias("devices"), F.median("minutes").alias("median_minutes"))


def crowd_peaks(all_stays: DataFrame) -> DataFrame:
    """The most stays present in the same second of each place and day, and the first such second.

    Each stay adds one at its first second and takes it away after its last, on every day it touches.
    """
    days = F.sequence(F.floor(F.col("first") / DAY_SECONDS), F.floor(F.col("last") / DAY_SECONDS))
    parts = all_stays.select("folder_name", "place_id", "first", "last", F.explode(days).alias("day"))
    clipped = (F.greatest(F.col("first") - F.col("day") * DAY_SECONDS, F.lit(0)), F.least(F.col("last") - F.col("day") * DAY_SECONDS, F.lit(DAY_SECONDS - 1)))
    changes = F.explode(F.array(F.struct(clipped[0].alias("second"), F.lit(1).alias("change")), F.struct((clipped[1] + 1).alias("second"), F.lit(-1).alias("change"))))
    place_day = ["folder_name", "place_id", "day"]
    by_second = parts.select(*place_day, changes.alias("c")).groupBy(*place_day, "c.second").agg(F.sum("c.change").alias("change"))  # at most a day's seconds
    present = by_second.withColumn("present", F.sum("change").over(Window.partitionBy(*place_day).orderBy("second")))
    peaks = present.groupBy(*place_day).agg(F.max("present").alias("peak"), F.min_by("second", F.struct(-F.col("present"), "second")).alias("second"))
    date = F.date_from_unix_date(F.col("day").cast("int")).cast("string")
    clock = F.format_string("%s %02d:%02d:%02d", date, F.floor(F.col("second") / 3600), F.floor(F.col("second") / 60) % 60, F.col("second") % 60)
    return peaks.select("folder_name", "place_id", date.alias("date"), "peak", clock.alias("peak_at"))


def fixed_devices(kept: DataFrame, least_days: int = 14) -> DataFrame:
    """Devices seen on at least ``least_days`` dates, such as fixed transmitters and staff phones."""
    days = kept.filter(F.col("device_id").isNotNull()).select("device_id", "date").distinct()
    return days.groupBy("device_id").agg(F.count("*").alias("days")).filter(F.col("days") >= least_days)


def counts_without_fixed(kept: DataFrame, fixed: DataFrame) -> DataFrame:
    """Unique devices per place and day, how many of them are fixed, and the rest as visitors."""
    seen = kept.select("folder_name", "place_id", "date", "device_id").distinct()
    marked = seen.join(fixed.select("device_id", F.lit(1).alias("fixed")), "device_id", "left")
    counted = marked.groupBy("folder_name", "place_id", "date").agg(F.count("*").alias("n"), F.count("fixed").alias("n_fixed"))
    return counted.withColumn("visitors", F.col("n") - F.col("n_fixed"))


def returning_visitors(gps: DataFrame, place_cfg: DataFrame) -> DataFrame:
    """Of the phones first seen in a project in one week, how many have a ping there in each later week."""
    projects = broadcastable(place_cfg.select("folder_name", "place_id").distinct())
    phones = gps.filter(F.col("adid") != NO_PHONE).join(projects, "place_id")
    week = F.date_trunc("week", F.to_date("date")).cast("date").cast("string")
    weeks = phones.select("folder_name", "adid", week.alias("week")).distinct()
    weeks = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("folder_name", "adid")))
    counted = weeks.groupBy("folder_name", "first_week", "week").agg(F.count("*").alias("devices"))
    all_phones = F.max(F.when(F.col("week") == F.col("first_week"), F.col("devices"))).over(Window.partitionBy("folder_name", "first_week"))
    return counted.withColumn("share", F.col("devices") / all_phones)
