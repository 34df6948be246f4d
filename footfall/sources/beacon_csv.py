"""Raw sensor CSV lines into beacon log rows.

Each line carries the fields random, mac, timestamp (epoch seconds, UTC) and rssi as text, plus the name of the
file it came from, '{unit}_{yyyymmdd}.csv.gz'. Bad lines (a repeated header, a non-integer timestamp, a
non-numeric rssi) are set aside with a reason; good lines of randomised MACs become log rows. The same
functions serve the batch load and the streaming load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefmt import epoch_to_local_text
from footfall.sources.sinks import write_partitioned

# Offset of the sites' local time from UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = 9
# The epoch seconds whose local date lies in the years 1 to 9999, less a day at either end.
EPOCH_SECONDS = (-62_135_510_400, 253_402_214_400)

LOG_COLUMNS = ["unit_id", "file_date", "date", "datetime", "device_id", "rssi", "randomized"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "random", "mac", "timestamp", "rssi", "reason"]


def read_lines_csv(spark, path: str) -> DataFrame:
    """Read raw ``*.csv.gz`` sensor files as text lines with their file name and their line number in it, from 1.

    A gzip file is read by one task from start to end, so its rows keep their order.
    """
    schema = "random string, mac string, timestamp string, rssi string"
    df = spark.read.schema(schema).option("header", "false").csv(path)
    place = F.monotonically_increasing_id()
    df = df.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"), "*", place.alias("_place"))
    df = df.withColumn("line_no", F.row_number().over(Window.partitionBy("file_name").orderBy("_place")))
    return df.select("file_name", "line_no", "random", "mac",
                     "timestamp", "rssi")


def _with_reason(lines: DataFrame) -> DataFrame:
    text = F.trim(F.col("timestamp"))
    seconds = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))
    # Milliseconds, microseconds or garbage digits give no date of the calendar.
    seconds = F.when(seconds.between(*EPOCH_SECONDS), seconds)
    rssi_num = F.trim(F.col("rssi")).try_cast("double")
    reason = (
        F.when(F.col("random") == F.lit("random"), F.lit("header"))
        .when(seconds.isNull(), F.lit("bad_timestamp"))
        .when(rssi_num.isNull() | F.isnan(rssi_num), F.lit("bad_rssi"))
    )
    return lines.withColumn("reason", reason).withColumn("_rssi", rssi_num).withColumn("_seconds", seconds)


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines with file name, line number and the first failing reason."""
    return _with_reason(lines).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def good_rows(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Beacon log rows from the good lines of randomised MACs; no deduplication.

    With ``keep_source`` the line's file name is kept as ``source_file``.
    """
    c = _with_reason(lines).filter(F.col("reason").isNull()).filter(F.col("random") == F.lit("1"))
    stem = F.regexp_extract(F.col("file_name"), r"^([^_]*)_", 1)
    ymd = F.regexp_extract(F.col("file_name"), r"_([0-9]{8})", 1)
    dt = epoch_to_local_text(F.col("_seconds"), LOCAL_UTC_OFFSET_HOURS)
    cols = [
        stem.alias("unit_id"),
        F.concat_ws("-", F.substring(ymd, 1, 4), F.substring(ymd, 5, 2), F.substring(ymd, 7, 2)).alias("file_date"),
        F.substring(dt, 1, 10).alias("date"),
        dt.alias("datetime"),
        F.col("mac").alias("device_id"),
        F.col("_rssi").alias("rssi"),
        F.lit("1").alias("randomized"),
    ]
    if keep_source:
        cols.append(F.col("file_name").alias("source_file"))
    return c.select(*cols)


def load(lines: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Append good rows to the log and bad lines to the quarantine.

    The log is partitioned by (date, source_file) and the quarantine by source_file, both with dynamic partition
    overwrite: reloading a file replaces its earlier rows and leaves every other file's rows in place, also where the
    new version has no rows for a date or no bad lines any more.
    """
    files = [{"source_file": r[0]} for r in lines.select("file_name").distinct().collect()]
    write_partitioned(good_rows(lines, keep_source=True), log_path, ["date", "source_file"], covers=files)
    write_partitioned(quarantine(lines).withColumnRenamed("file_name", "source_file"), quarantine_path,
                      ["source_file"], covers=files)
