"""Unique-device counts from raw sightings and GPS pings.

Counting follows "distinct, then count rows": a null device id is one device. All grains are computed
together: sightings are grouped by (id, day, device) with the set of their minutes, from which every grain's buckets
follow. The device is in the shuffle key, so a hot unit or project spreads over many tasks. A second, narrower scan
gives the places that each id was counted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timefmt import hour_int, hour_text, minute_floor
from footfall.sources.config import broadcastable, id_column

BEACON_GRAINS = ("daily", "hourly", "30min", "10min", "1min")
GPS_GRAINS = ("daily", "hourly", "1min")

ATTRIBUTES = ["folder_name", "user_id", "place_id"]


def kept_sightings(sightings: DataFrame, unit_cfg: DataFrame, *more: str) -> DataFrame:
    """Randomised-MAC sightings of configured units whose signal passes the unit's cut-off.

    One row per sighting and matching config row (repeats multiply; a unit in two projects yields both).
    ``rssi <= rssi_fx`` keeps a sighting (the stored value is larger for weaker signals); a null randomized
    flag or rssi fails. ``more``: further columns of the log to keep.
    """
    cfg = broadcastable(unit_cfg.select("unit_id", "folder_name", "user_id", "place_id", "network_id", "rssi_fx"))
    s = sightings.filter(F.col("randomized") == F.lit("1")).filter(F.col("rssi").isNotNull())
    return (
        s.join(cfg, "unit_id", "inner")
        .filter(F.col("rssi") <= F.col("rssi_fx"))
        .select("folder_name", "user_id", "place_id", "network_id", "unit_id", "date", "datetime", "device_id", "rssi", *more)
    )


def sightings_quarantine(sightings: DataFrame, unit_cfg: DataFrame) -> DataFrame:
    """Log rows the jobs cannot use, with the first failing reason: unknown unit, null flag, null signal.

    A null device id is not a failure (it counts as one device). The unit check is an anti-join against the
    distinct configured unit ids.
    """
    units = broadcastable(unit_cfg.select("unit_id").distinct().withColumn("_known", F.lit(True)))
    cols = ["date", "datetime", "unit_id", "device_id", "rssi", "randomized"]
    tagged = sightings.select(*cols).join(units, "unit_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_unit"))
        .when(F.col("randomized").isNull(), F.lit("null_randomized"))
        .when(F.col("rssi").isNull(), F.lit("null_rssi"))
    )
    return tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*cols, "reason")


def _bucket(grain: str, datetime_col: str = "datetime"):
    if grain == "daily":
        return F.lit("")
    if grain == "hourly":
        return hour_text(datetime_col)
    return minute_floor(datetime_col, int(grain.replace("min", "")))


def unique_counts(rows: DataFrame, id_col: str, device_col: str, grains) -> DataFrame:
    """(grain, unique_id, date, bucket, n): distinct devices per id, day and bucket of every grain, in one pass.

    Sightings are grouped by (id, day, device) with the set of their minutes ('yyyy-MM-dd HH:mm', at most 1440
    per day), merged map-side before the shuffle; each grain's buckets are the distinct floors of that set,
    computed with array expressions, so the only other shuffle carries partial counts. Buckets come from the
    wall-clock text itself.
    """
    per_device = rows.groupBy(F.col(id_col).alias("unique_id"), "date", F.col(device_col).alias("device")).agg(
        F.collect_set(F.substring("datetime", 1, 16)).alias("mins")
    )

    def buckets(grain: str):
        if grain == "daily":
            return F.array(F.lit(""))
        return F.array_distinct(F.transform("mins", lambda m: _bucket(grain, m)))

    def tagged(grain: str):
        return F.transform(buckets(grain), lambda b: F.struct(F.lit(grain).alias("grain"), b.alias("bucket")))

    pairs = F.flatten(F.array(*[tagged(g) for g in grains]))
    return (
        per_device.select("unique_id", "date", F.explode(pairs).alias("gb"))
        .groupBy(F.col("gb.grain").alias("grain"), "unique_id", "date", F.col("gb.bucket").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def beacon_attributes(kept: DataFrame, id_col: str) -> DataFrame:
    """Distinct (unique_id, date, folder, user, place) given by config to an id's kept sightings of the day."""
    return kept.select(F.col(id_col).alias("unique_id"), "date", *ATTRIBUTES).distinct()


def beacon_counts(kept: DataFrame, group_mode: bool, grains=BEACON_GRAINS) -> DataFrame:
    """(grain, folder_name, user_id, place_id, unique_id, date, bucket, n) for the given grains.

    A network spanning several places yields one row per place with the same count (attribute fan-out).
    """
    id_col = id_column(group_mode, "beacon")
    counts = unique_counts(kept, id_col, "device_id", grains)
    attrs = beacon_attributes(kept, id_col)
    return counts.join(attrs, ["unique_id", "date"], "inner").select(
        "grain", *ATTRIBUTES, "unique_id", "date", "bucket", "n"
    )


def beacon_grain_tables(kept: DataFrame, group_mode: bool, grains=BEACON_GRAINS) -> dict[str, DataFrame]:
    """One count table per grain, (folder_name, user_id, place_id, unique_id, date, bucket, n), for the grains
    asked for (computed together; each table is a filter of the one result)."""
    both = beacon_counts(kept, group_mode, grains)
    return {g: both.filter(F.col("grain") == F.lit(g)).drop("grain") for g in grains}


def beacon_preprocess(sightings: DataFrame, unit_cfg: DataFrame, group_mode: bool = False) -> DataFrame:
    """Unique-device counts per place at daily, hourly, 30-, 10- and 1-minute grains, in unit or network mode."""
    return beacon_counts(kept_sightings(sightings, unit_cfg), group_mode)


def kept_pings(gps: DataFrame, place_cfg: DataFrame, group_mode: bool = False) -> DataFrame:
    """GPS pings of configured places with their entity id (the place, or each network of the place)."""
    if group_mode:
        ids = place_cfg.select("place_id", "network_id").distinct()
        return gps.join(broadcastable(ids), "place_id", "inner")
    return gps.join(broadcastable(place_cfg.select("place_id").distinct()), "place_id", "left_semi")


def gps_preprocess(gps: DataFrame, place_cfg: DataFrame, group_mode: bool = False, grains=GPS_GRAINS) -> DataFrame:
    """Unique-device counts per place or network at daily, hourly and 1-minute grains; the all-zero advertising
    id is an ordinary device."""
    id_col = id_column(group_mode, "gps")
    return unique_counts(kept_pings(gps, place_cfg, group_mode), id_col, "adid", grains)


def contacts(gps: DataFrame, place_cfg: DataFrame, hourly: bool = False) -> DataFrame:
    """Pings (non-null adid, repeats count), distinct non-null devices and pings per device per place and day[/hour].

    One aggregation computes both counts (no self join of two aggregates).
    """
    pings = kept_pings(gps, place_cfg, False)
    keys = ["place_id", "date"] + (["hour"] if hourly else [])
    if hourly:
        pings = pings.withColumn("hour", hour_text("datetime"))
    agg = pings.groupBy(*keys).agg(
        F.count("adid").alias("contacts"), F.count_distinct("adid").alias("uniq")
    )
    return agg.withColumn("rate", F.try_divide(F.col("contacts").cast("double"), F.col("uniq").cast("double")))


def area_footfall(kept: DataFrame, area_cfg: DataFrame) -> DataFrame:
    """Unique devices per (project, area, day): each kept sighting belongs to its unit's areas in that project."""
    areas = broadcastable(area_cfg.select("folder_name", "unit_id", "area").distinct())
    rows = kept.select("folder_name", "unit_id", "date", "device_id").join(areas, ["folder_name", "unit_id"], "inner")
    return (
        rows.select("folder_name", "area", "date", "device_id")
        .distinct()
        .groupBy("folder_name", "area", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_project_footfall(kept: DataFrame) -> DataFrame:
    """Unique devices per project and day over all its units, with the place seen by most devices that day."""
    proj = (
        kept.select("folder_name", "date", "device_id").distinct()
        .groupBy("folder_name", "date").agg(F.count(F.lit(1)).alias("devices"))
    )
    per_place = (
        kept.select("folder_name", "date", "place_id", "device_id").distinct()
        .groupBy("folder_name", "date", "place_id").agg(F.count(F.lit(1)).alias("n"))
    )
    # min_by over the struct (-n, place): the largest n, ties to the smallest place id as binary text.
    top = per_place.groupBy("folder_name", "date").agg(
        F.min_by(F.col("place_id"), F.struct((-F.col("n")).alias("neg_n"), F.col("place_id").cast("binary"))).alias("top_place"),
        F.max("n").alias("top_devices"),
    )
    return proj.join(top, ["folder_name", "date"], "inner").select(
        "folder_name", "date", "devices", "top_place", "top_devices"
    )


def place_peak_hour(kept: DataFrame) -> DataFrame:
    """The hour (0..23) with most distinct devices of each place and day, ties to the earliest hour."""
    per_hour = (
        kept.select("folder_name", "place_id", "date", hour_int("datetime").alias("hour"), "device_id").distinct()
        .groupBy("folder_name", "place_id", "date", "hour").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hour.groupBy("folder_name", "place_id", "date").agg(
        F.min_by(F.col("hour"), F.struct((-F.col("n")).alias("neg_n"), F.col("hour"))).alias("hour"),
        F.max("n").alias("n"),
    )


def approx_unique_daily(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per unit and day (HyperLogLog++), a null device counting as one.

    No per-device shuffle: each task keeps a fixed-size sketch per (unit, day) and merges them.
    """
    per = kept.groupBy("unit_id", "date").agg(
        F.approx_count_distinct("device_id", rsd).alias("_n"),
        F.max(F.col("device_id").isNull().cast("int")).alias("_null"),
    )
    return per.select("unit_id", "date", (F.col("_n") + F.col("_null")).cast("long").alias("n"))
