"""Checks on the raw log: observed movements, counts that changed after the daily run, and silent sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefmt import WINDOW_MINUTES, WINDOW_START_HOUR, in_panel_window, minute_label, minute_of_day
from footfall.operators.counts import kept_sightings
from footfall.plans.grid import LOCAL_UTC_OFFSET_HOURS


def device_moves(seen: DataFrame, place: str = "place_id") -> DataFrame:
    """Devices that went straight from one place to the next, per project, day and pair of places.

    ``seen`` has folder_name, date, datetime, device_id and the column ``place``. A move is a sighting at another place
    than the device's sighting just before it on that day; sightings of the same second are taken in order of the place
    id. Rows without a device don't count.
    """
    device_day = ["folder_name", "date", "device_id"]
    seen = seen.filter(F.col("device_id").isNotNull()).select(*device_day, "datetime", F.col(place).alias("place")).distinct()
    before = F.lag("place").over(Window.partitionBy(*device_day).orderBy("datetime", F.col("place").cast("binary")))
    moves = seen.withColumn("origin", before).filter(F.col("origin") != F.col("place"))
    per_device = moves.groupBy(*device_day, "origin", F.col("place").alias("destination")).agg(F.count("*").alias("n"))
    return per_device.groupBy("folder_name", "date", "origin", "destination").agg(F.sum("n").alias("moves"), F.count("*").alias("devices"))


def observed_moves(sightings: DataFrame, unit_cfg: DataFrame) -> DataFrame:
    """:func:`device_moves` between the places of each project in the beacon log."""
    return device_moves(kept_sightings(sightings, unit_cfg))


def network_accuracy(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """How well each day's dense influence network agrees with the moves of :func:`device_moves`.

    Per project and day: the pairs of different places, those with a move, and the correlation over all pairs between
    influence and devices that moved, null where either is the same for all pairs.
    """
    pair = ["folder_name", "date", "origin", "destination"]
    both = edges.join(moves.select(*pair, "devices"), pair, "left")
    other = F.col("origin") != F.col("destination")
    influence = F.when(other, F.col("influence"))
    devices = F.when(other, F.coalesce("devices", F.lit(0)).cast("double"))
    varied = (F.min(influence) < F.max(influence)) & (F.min(devices) < F.max(devices))
    # The built-in correlation fails on a day without variance.
    correlation = F.try_divide(F.covar_pop(influence, devices), F.stddev_pop(influence) * F.stddev_pop(devices))
    return both.groupBy("folder_name", "date").agg(
        F.count(devices).alias("pairs"), F.count_if(devices > 0).alias("moved_pairs"), F.when(varied, correlation).alias("correlation"))


def late_count_changes(sightings: DataFrame, unit_cfg: DataFrame, run_hour: int = 9) -> DataFrame:
    """Units and days whose unique-device count grew through sightings loaded after the day's run.

    The run takes place at ``run_hour`` local time on the following day. ``sightings`` has ``loaded_at``. All projects
    of a unit share its count, but a project whose own sightings of the unit all came later had none at the run.
    """
    run = (F.unix_date(F.to_date("date")) + 1).cast("long") * 86_400 + (run_hour - LOCAL_UTC_OFFSET_HOURS) * 3_600
    in_time = (F.unix_micros("loaded_at") <= run * 1_000_000).cast("long")
    kept = kept_sightings(sightings, unit_cfg, "loaded_at")
    kept = kept.withColumn("early", F.coalesce(in_time, F.lit(0)))
    devices = kept.groupBy("unit_id", "date", "device_id").agg(F.max("early").alias("early"))
    counts = devices.groupBy("unit_id", "date").agg(F.sum("early").alias("n_early"), F.count("*").alias("n_final"))
    projects = kept.groupBy("folder_name", "unit_id", "date").agg(F.max("early").alias("counted"))
    both = projects.join(counts, ["unit_id", "date"]).withColumn("n_first", F.col("n_early") * F.col("counted"))
    return both.filter(F.col("n_first") != F.col("n_final")).select("folder_name", "unit_id", "date", "n_first", "n_final")


def sensor_outages(sightings: DataFrame, unit_cfg: DataFrame, least_minutes: int = 60) -> DataFrame:
    """Stretches of at least ``least_minutes`` analysed minutes without any sighting of a configured unit.

    Days are those on which any configured unit has a sighting.
    """
    units = unit_cfg.select("unit_id").distinct()
    seen = sightings.join(units, "unit_id", "left_semi").select("unit_id", F.substring("datetime", 1, 10).alias("date"), "datetime")
    days = [r[0] for r in seen.select("date").distinct().collect()]  # calendar days
    every = units.select("unit_id", F.explode(F.array(*map(F.lit, days)).cast("array<string>")).alias("date"))
    minute = minute_of_day("datetime") - WINDOW_START_HOUR * 60
    heard = seen.filter(in_panel_window("datetime")).select("unit_id", "date", minute.alias("m")).distinct().groupBy("unit_id", "date").agg(F.collect_list("m").alias("heard"))
    # Minutes heard, with one before and one after the window; a stretch lies between two neighbours.
    marks = F.array_sort(F.concat(F.array(F.lit(-1), F.lit(WINDOW_MINUTES)), F.coalesce("heard", F.array().cast("array<int>"))))
    gaps = F.zip_with(F.slice("marks", F.lit(1), F.size("marks") - 1), F.slice("marks", F.lit(2), F.size("marks") - 1), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    silent = every.join(heard, ["unit_id", "date"], "left").withColumn("marks", marks).select("unit_id", "date", F.explode(gaps).alias("gap"))
    minutes = F.col("gap.last") - F.col("gap.first") + 1
    label = lambda m: minute_label("date", m + WINDOW_START_HOUR * 60)
    return silent.filter(minutes >= least_minutes).select("unit_id", "date", label(F.col("gap.first")).alias("first_minute"), label(F.col("gap.last")).alias("last_minute"), minutes.cast("int").alias("minutes"))
