"""Run planning: scheduled runs expanded into (run, day) task rows, backfill panels and processing days.

Everything is a DataFrame built with ``sequence`` + ``explode``, so a schedule of any length becomes task rows
without a driver-side loop over dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Local time of the sites, as a fixed offset from UTC in hours.
LOCAL_UTC_OFFSET_HOURS = 9
# Days between "now" and the processed day: beacon logs are complete after one day, GPS data after eight.
LAG_DAYS = {"BEACON": 1, "GPS_DATA": 8}
# Length of the legacy backfill window in days.
BACKFILL_DAYS = 40


def parse_flag(col: str):
    """Boolean parameter text: true when the trimmed, lower-cased text is 'true' or 't'."""
    return F.lower(F.trim(F.col(col))).isin("true", "t")


def run_grid(run_settings: DataFrame) -> DataFrame:
    """One task row per run and day from start_date to end_date inclusive (none when the end precedes the start)."""
    start = F.to_date("start_date")
    end = F.to_date("end_date")
    days = F.when(end >= start, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return run_settings.select(
        "run_id",
        "folder_name",
        "analysis",
        F.explode(days).alias("date"),
        parse_flag("group_mode").alias("group_mode"),
        F.upper(F.col("model")).alias("model"),
        F.col("interval_min").cast("int").alias("interval_min"),
        F.col("depth").cast("int").alias("depth"),
    )


def backfill_grid(area_cfg: DataFrame, as_of: str | dt.date, days: int = BACKFILL_DAYS) -> DataFrame:
    """Distinct (project, area) pairs crossed with the ``days`` dates before ``as_of``."""
    d = F.to_date(F.lit(str(as_of)))
    dates = F.sequence(F.date_sub(d, days), F.date_sub(d, 1))
    return area_cfg.select("folder_name", "area").distinct().select("folder_name", "area", F.explode(dates).alias("date"))


def resolve_run_date(run_settings: DataFrame, now_utc: str | dt.datetime) -> DataFrame:
    """Processing day of each run: local date of ``now`` minus one day (beacon) or eight days (GPS)."""
    now = F.to_timestamp_ntz(F.lit(str(now_utc)))
    local_date = F.to_date(now + F.make_interval(hours=F.lit(LOCAL_UTC_OFFSET_HOURS)))
    lag = F.when(F.col("analysis") == "BEACON", F.lit(LAG_DAYS["BEACON"])).when(
        F.col("analysis") == "GPS_DATA", F.lit(LAG_DAYS["GPS_DATA"])
    )
    return run_settings.select("run_id", "analysis", F.date_sub(local_date, lag).alias("run_date"))


def date_window(as_of: str | dt.date, days: int = BACKFILL_DAYS) -> list[str]:
    """The ``days`` date strings before ``as_of`` (a literal IN-list for partition pruning)."""
    d = dt.date.fromisoformat(str(as_of))
    return [(d - dt.timedelta(days=i)).isoformat() for i in range(days, 0, -1)]
