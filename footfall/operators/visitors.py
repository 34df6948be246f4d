"""Visitor-number estimates from unique-device counts.

Beacon: visitors = trunc(count * coefficient), the coefficient calibrated per unit from a stable hash draw.
GPS: a fixed regression on unique devices, pings per device and the place radius.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.hashing import hash_draw
from footfall.operators.counts import beacon_counts, contacts, kept_sightings
from footfall.sources.config import broadcastable

# Base rate of the beacon coefficient. Its draw is spread from LOWEST to HIGHEST; the factor SCALE applies twice.
A1 = 0.00784075050523477
SCALE, LOWEST, HIGHEST = 1.7, 0.6, 1.4

# GPS regression: weight of unique devices, weight of pings per device, and the radius (metres) of the
# place the regression was trained on.
GPS_UNIQ_WEIGHT = 1.568274
GPS_RATE_WEIGHT = -14.463771
GPS_TRAIN_APOTHEM = 180.0


def unit_draws(unit_cfg: DataFrame) -> DataFrame:
    """(unit_id, u): the stable draw of every distinct configured unit (the hash runs once per unit)."""
    return unit_cfg.select("unit_id").distinct().select("unit_id", hash_draw("unit_id").alias("u"))


def beacon_coef(unit_cfg: DataFrame, a1: float = A1) -> DataFrame:
    """(unit_id, coef) = a1*1.7*(1.7*(u*(1.4-0.6)+0.6)) per distinct unit, u being its draw in [0, 1]."""
    coef = a1 * SCALE * (SCALE * (F.col("u") * (HIGHEST - LOWEST) + LOWEST))
    return unit_draws(unit_cfg).select("unit_id", coef.alias("coef"))


def beacon_visitors(sightings: DataFrame, unit_cfg: DataFrame, a1: float = A1) -> DataFrame:
    """Daily and hourly beacon visitor estimates per (project, customer, place, unit, date[, hour]), with a grain
    column; both grains come from one counting pass.

    Hourly rows reuse the unit's coefficient and truncate per hour, so hours need not add up to the day.
    """
    kept = kept_sightings(sightings, unit_cfg)
    counts = beacon_counts(kept, group_mode=False, grains=("daily", "hourly"))
    coef = broadcastable(beacon_coef(unit_cfg, a1).withColumnRenamed("unit_id", "unique_id"))
    hour = F.when(F.col("grain") == "hourly", F.col("bucket")).otherwise(F.lit(None).cast("string"))
    return counts.join(coef, "unique_id", "inner").select(
        "grain", "folder_name", "user_id", "place_id", "unique_id", "date", hour.alias("hour"),
        F.col("coef").alias("a1_rand_coef"),
        (F.col("n") * F.col("coef")).cast("int").alias("visitor_number"),
    )


def beacon_visitor_tables(sightings: DataFrame, unit_cfg: DataFrame, a1: float = A1) -> dict[str, DataFrame]:
    both = beacon_visitors(sightings, unit_cfg, a1)
    return {g: both.filter(F.col("grain") == g).drop("grain") for g in ("daily", "hourly")}


def beacon_visitor_estimate(sightings: DataFrame, unit_cfg: DataFrame, a1: float = A1) -> DataFrame:
    return beacon_visitors(sightings, unit_cfg, a1).drop("grain")


def gps_visitor_tables(gps: DataFrame, place_cfg: DataFrame) -> dict[str, DataFrame]:
    """Daily and hourly GPS visitor estimates, one row per counted place and distinct config row of it.

    Only pings of configured customers count, each once per config row of its place; that multiplicity is applied
    to the counts, so pings are never multiplied. x = 1.568274*uniq - 14.463771*avg*(apothem/180)^2, truncated to a
    whole number; visitors = x if that is above 0, else uniq (also without an apothem). A place whose pings have no
    device gets 0.
    """
    cfg = place_cfg.select("user_id", "place_id", "network_id", "apothem").distinct()
    customers = broadcastable(cfg.select(F.col("user_id").alias("usr")).distinct())
    rows = broadcastable(cfg.groupBy("place_id").agg(F.count("*").alias("rows")))
    pings = gps.join(customers, "usr", "left_semi")
    out = {}
    for grain, hourly in (("daily", False), ("hourly", True)):
        counted = contacts(pings, place_cfg, hourly).join(rows, "place_id")
        avg = F.try_divide((F.col("contacts") * F.col("rows")).cast("double"), F.col("uniq").cast("double"))
        x = GPS_UNIQ_WEIGHT * F.col("uniq") + GPS_RATE_WEIGHT * avg * F.pow(F.col("apothem") / GPS_TRAIN_APOTHEM, 2)
        whole = x.cast("int")  # truncates toward zero
        hour = F.col("hour") if hourly else F.lit(None).cast("string")
        number = F.when(whole > 0, whole).otherwise(F.col("uniq").cast("int"))
        per_row = counted.join(broadcastable(cfg), "place_id")
        out[grain] = per_row.select("user_id", "place_id", "network_id", "date", hour.alias("hour"), number.alias("visitor_number"))
    return out


def gps_visitor_estimate(gps: DataFrame, place_cfg: DataFrame) -> DataFrame:
    t = gps_visitor_tables(gps, place_cfg)
    return reduce(DataFrame.unionByName, [t["daily"], t["hourly"]])
