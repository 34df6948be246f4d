"""Dense time-series panels of unique devices per (project, day) and their derived design tables.

A panel day is one (folder_name, date) with kept sightings; its variables are all configured ids of the project
(units, or networks in group mode), including ids never seen. The panel stays in long format
(folder_name, date, unique_id, t, y): the analysis window is fixed (06:00-18:59, 780 minutes), so a panel day
has at most 780*K rows however many sightings feed it, and the zero filling is a join with a spine of
bounded size instead of a pivot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefmt import (
    WINDOW_MINUTES,
    WINDOW_START_HOUR,
    in_panel_window,
    minute_label,
    minute_of_day,
)
from footfall.operators.counts import kept_sightings
from footfall.sources.config import broadcastable, id_column

PANEL_KEYS = ["folder_name", "date"]
DEFAULT_INTERVAL = 5
DEFAULT_MAX_LAG = 10


def bucket_index(n: int, name: str = "t"):
    """Generator column: one row per bucket index 0..n-1 of the analysis window."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)


def minute_spine(dates: DataFrame) -> DataFrame:
    """Every analysis minute 06:00..18:59 of every distinct date, as 'yyyy-MM-dd HH:mm:00'."""
    d = dates.select("date").distinct().select("date", bucket_index(WINDOW_MINUTES, "m"))
    return d.select("date", minute_label("date", F.col("m") + F.lit(WINDOW_START_HOUR * 60)).alias("minute"))


def bucket_counts(kept: DataFrame, interval: int = DEFAULT_INTERVAL, group_mode: bool = False,
                  id_col: str | None = None) -> DataFrame:
    """(folder_name, date, unique_id, t, y): distinct (minute, device) pairs of kept sightings per id and bucket of
    ``interval`` minutes from 06:00, i.e. the sum of the per-minute unique devices; non-zero buckets only.

    A distinct on (id, bucket, minute, device), partially applied map-side and shuffled with the device in the key
    so a hot unit spreads over many tasks, then a count of the per-bucket partials. Counted per project: a unit
    listed in two projects contributes to both panels.
    """
    if WINDOW_MINUTES % interval != 0:
        raise ValueError(f"interval {interval} must divide {WINDOW_MINUTES}")
    m = minute_of_day("datetime") - F.lit(WINDOW_START_HOUR * 60)
    rows = kept.filter(in_panel_window("datetime")).select(
        *PANEL_KEYS, F.col(id_col or id_column(group_mode)).alias("unique_id"), (m / interval).cast("int").alias("t"),
        m.alias("m"), "device_id",
    )
    return rows.distinct().groupBy(*PANEL_KEYS, "unique_id", "t").agg(F.count(F.lit(1)).cast("long").alias("y"))


def panel_days(kept: DataFrame) -> DataFrame:
    """The (folder_name, date) panel days: every project day with kept sightings, inside the window or not.

    A narrow distinct (the scan reads no time or device column for it), tiny after map-side partial aggregation.
    """
    return kept.select(*PANEL_KEYS).distinct()


def panel_ids(kept: DataFrame, cfg: DataFrame, group_mode: bool = False, id_col: str | None = None) -> DataFrame:
    """(folder_name, date, unique_id): every configured id of the project on each of its panel days."""
    dom = cfg.select("folder_name", F.col(id_col or id_column(group_mode)).alias("unique_id")).distinct()
    return panel_days(kept).join(dom, "folder_name")


def dense_panel(kept: DataFrame, unit_cfg: DataFrame, interval: int = DEFAULT_INTERVAL,
                group_mode: bool = False) -> DataFrame:
    """Zero-filled (folder_name, date, unique_id, t, y) for every panel day, configured id and bucket.

    The frame (panel days x ids x buckets) is bounded by the config and the calendar; each (day, id) row is
    expanded into its buckets by a generator, and the bucket counts join it on all four keys.
    """
    frame = panel_ids(kept, unit_cfg, group_mode).select(*PANEL_KEYS, "unique_id", bucket_index(WINDOW_MINUTES // interval))
    counts = bucket_counts(kept, interval, group_mode)
    return frame.join(counts, [*PANEL_KEYS, "unique_id", "t"], "left").select(
        *PANEL_KEYS, "unique_id", "t", F.coalesce(F.col("y"), F.lit(0)).cast("long").alias("y")
    )


def panel_minutes(sightings: DataFrame, unit_cfg: DataFrame, group_mode: bool = False) -> DataFrame:
    """Dense zero-filled minute panel (folder_name, date, unique_id, m, y) for every panel day and id."""
    return dense_panel(kept_sightings(sightings, unit_cfg), unit_cfg, 1, group_mode).withColumnRenamed("t", "m")


def panel_spine(sightings: DataFrame, unit_cfg: DataFrame, group_mode: bool = False) -> DataFrame:
    p = panel_minutes(sightings, unit_cfg, group_mode)
    return p.select(
        "folder_name", "date", "unique_id",
        minute_label("date", F.col("m") + F.lit(WINDOW_START_HOUR * 60)).alias("minute"), "y",
    )


def resample(minutes: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Sum a minute panel (folder_name, date, unique_id, m, y) into buckets of ``interval`` minutes from 06:00."""
    if WINDOW_MINUTES % interval != 0:
        raise ValueError(f"interval {interval} must divide {WINDOW_MINUTES}")
    return minutes.groupBy("folder_name", "date", "unique_id", (F.col("m") / interval).cast("int").alias("t")).agg(
        F.sum("y").cast("long").alias("y")
    )


def resampled_panel(sightings: DataFrame, unit_cfg: DataFrame, interval: int = DEFAULT_INTERVAL,
                    group_mode: bool = False) -> DataFrame:
    """The dense resampled panel, equal to :func:`resample` of the minute panel: the bucket counts are summed
    from the sightings directly and only the bucket frame is zero-filled, with 1/interval of the rows."""
    return dense_panel(kept_sightings(sightings, unit_cfg), unit_cfg, interval, group_mode)


def compact_panel(kept: DataFrame, cfg: DataFrame, interval: int, id_col: str) -> DataFrame:
    """The resampled panel in compact form for the per-panel-day model steps: (folder_name, date, unique_id, t, y).

    ``kept`` holds the project's sightings (folder_name, date, datetime, device_id and the id column). Only
    non-zero buckets carry a row, plus one row with null t and y per configured id of every panel day, so ids
    never seen still become (all-zero) variables.
    """
    ids = panel_ids(kept, cfg, id_col=id_col).select(
        *PANEL_KEYS, "unique_id", F.lit(None).cast("int").alias("t"), F.lit(None).cast("long").alias("y")
    )
    return bucket_counts(kept, interval, id_col=id_col).unionByName(ids)


def model_input(sightings: DataFrame, unit_cfg: DataFrame, interval: int = DEFAULT_INTERVAL,
                group_mode: bool = False) -> DataFrame:
    """Compact beacon panel: units (or networks in group mode) of each project."""
    return compact_panel(kept_sightings(sightings, unit_cfg), unit_cfg, interval, id_column(group_mode))


def gps_model_input(gps: DataFrame, place_cfg: DataFrame, interval: int = DEFAULT_INTERVAL,
                    group_mode: bool = False) -> DataFrame:
    """Compact GPS panel: places (or networks in group mode) of each project, from the pings of its places.

    A ping counts for every project and network that lists its place; the advertising id is the device, a
    missing one counting as one device.
    """
    cfg = broadcastable(place_cfg.select("folder_name", "place_id", "network_id").distinct())
    kept = gps.join(cfg, "place_id").select(
        "folder_name", "place_id", "network_id", "date", "datetime", F.col("adid").alias("device_id")
    )
    return compact_panel(kept, place_cfg, interval, id_column(group_mode, "gps"))


def with_bucket_label(panel: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    return panel.select(
        "folder_name", "date", "unique_id",
        minute_label("date", F.col("t") * interval + F.lit(WINDOW_START_HOUR * 60)).alias("bucket"),
        F.col("t").cast("int").alias("t"), "y",
    )


def panel_order(panel: DataFrame) -> DataFrame:
    """(folder_name, date, unique_id, mean, pos): units by descending mean, ties by id as binary text."""
    means = panel.groupBy("folder_name", "date", "unique_id").agg(F.avg(F.col("y").cast("double")).alias("mean"))
    w = Window.partitionBy("folder_name", "date").orderBy(F.col("mean").desc(), F.col("unique_id").cast("binary"))
    return means.withColumn("pos", F.row_number().over(w).cast("int"))


def node_totals(minutes: DataFrame) -> DataFrame:
    """Total device-minutes per unit and panel day (the node weight of the influence network)."""
    return minutes.groupBy("folder_name", "date", "unique_id").agg(F.sum("y").cast("long").alias("total"))


def standardize(panel: DataFrame) -> DataFrame:
    """z = (y - mean) / population std per panel unit (std 0 replaced by 1), with mu and sd repeated."""
    w = Window.partitionBy("folder_name", "date", "unique_id")
    y = F.col("y").cast("double")
    mu = F.avg(y).over(w)
    sd = F.stddev_pop(y).over(w)
    sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    out = panel.select("folder_name", "date", "unique_id", F.col("t").cast("int").alias("t"), y.alias("y"),
                       mu.alias("mu"), sd.alias("sd"))
    return out.select("folder_name", "date", "unique_id", "t", ((F.col("y") - F.col("mu")) / F.col("sd")).alias("z"),
                      "mu", "sd")


def lag_features(panel: DataFrame, lag: int = DEFAULT_MAX_LAG, n_buckets: int = WINDOW_MINUTES // DEFAULT_INTERVAL) -> DataFrame:
    """(folder_name, date, t, unique_id, j, x): each unit's value j = 1..lag buckets before target bucket t.

    Every value is sent ahead to the ``n_buckets`` panel's buckets t + 1..t + lag, so the panel is built once and
    nothing is joined.
    """
    shifted = panel.select(
        "folder_name", "date", "unique_id", F.explode(F.sequence(F.lit(1), F.lit(lag))).alias("j"),
        "t", F.col("y").alias("x"),
    ).withColumn("t", F.col("t") + F.col("j"))
    return (
        shifted.filter(F.col("t").between(lag, n_buckets - 1))
        .select("folder_name", "date", F.col("t").cast("int").alias("t"), "unique_id", F.col("j").cast("int").alias("j"),
                F.col("x").cast("long").alias("x"))
    )
