"""Time-bucket expressions on local wall-clock text.

Sighting times are local wall-clock strings 'yyyy-MM-dd HH:mm:ss' without a zone. Buckets are derived from the
text itself, so results do not depend on the session time zone and every expression stays inside whole-stage
codegen (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain names and their width in minutes; the daily grain has no sub-day bucket.
GRAIN_MINUTES = {"1min": 1, "10min": 10, "30min": 30, "hourly": 60}

# Hours of the panel analysis window: 06:00:00 to 18:59:00 local time, 780 minutes.
WINDOW_START_HOUR = 6
WINDOW_END_HOUR = 19
WINDOW_MINUTES = (WINDOW_END_HOUR - WINDOW_START_HOUR) * 60


def hour_text(datetime_col: str | Column = "datetime") -> Column:
    """Hour of a wall-clock string as unpadded text '0'..'23'."""
    c = F.col(datetime_col) if isinstance(datetime_col, str) else datetime_col
    return F.substring(c, 12, 2).cast("int").cast("string")


def hour_int(datetime_col: str | Column = "datetime") -> Column:
    c = F.col(datetime_col) if isinstance(datetime_col, str) else datetime_col
    return F.substring(c, 12, 2).cast("int")


def minute_floor(datetime_col: str | Column, width: int) -> Column:
    """Wall-clock string floored to a bucket of ``width`` minutes (dividing 60), as 'yyyy-MM-dd HH:mm:00'."""
    c = F.col(datetime_col) if isinstance(datetime_col, str) else datetime_col
    if width == 1:
        return F.concat(F.substring(c, 1, 16), F.lit(":00"))
    if 60 % width != 0:
        raise ValueError(f"bucket width {width} must divide 60")
    minute = F.substring(c, 15, 2).cast("int")
    floored = F.lpad((minute - minute % width).cast("string"), 2, "0")
    return F.concat(F.substring(c, 1, 14), floored, F.lit(":00"))


def minute_of_day(minute_col: str | Column) -> Column:
    """Minutes since local midnight of a wall-clock string."""
    c = F.col(minute_col) if isinstance(minute_col, str) else minute_col
    return F.substring(c, 12, 2).cast("int") * 60 + F.substring(c, 15, 2).cast("int")


def minute_label(date_col: str | Column, minute_of_day_col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:00' from a date string and a minute of the day."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    hh = F.lpad((minute_of_day_col / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad((minute_of_day_col % 60).cast("string"), 2, "0")
    return F.concat(d, F.lit(" "), hh, F.lit(":"), mm, F.lit(":00"))


def in_panel_window(datetime_col: str | Column = "datetime") -> Column:
    h = hour_int(datetime_col)
    return (h >= WINDOW_START_HOUR) & (h < WINDOW_END_HOUR)


def epoch_to_local_text(epoch_col: Column, offset_hours: int = 9) -> Column:
    """Epoch seconds (UTC) shown as wall-clock text at a fixed UTC offset, 'yyyy-MM-dd HH:mm:ss'.

    Pure integer arithmetic on the epoch, so the result does not depend on the session time zone.
    """
    s = epoch_col.cast("long") + F.lit(offset_hours * 3600)
    days = F.floor(s / F.lit(86400))
    sod = s - days * F.lit(86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor((sod % 3600) / 60)), F.lit(":"), two(sod % 60),
    )
