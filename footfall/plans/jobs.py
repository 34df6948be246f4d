"""Jobs over the input tables: each reads the tables under a root folder and returns the result DataFrame.

These are the entry points a scheduler calls with a session and the folder of the day's tables; the operators
they compose live in :mod:`footfall.operators` and take DataFrames only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import causality, counts, forecast, migration, monitoring, network, panel, stays, var, visitors
from footfall.plans import grid, outputs, people_flow, publishing, reach, schedule
from footfall.session import scratch_path
from footfall.sources import beacon_csv, config, sinks, tables
from footfall.sources import network_files as csv_pairs


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return counts.kept_sightings(tables.sightings(spark, root), config.unit_config(spark, root))


# ----------------------------------------------------------------------------------------------- counting
def beacon_preprocess(spark: SparkSession, root: str, group_mode: bool = False) -> DataFrame:
    """Unique-device counts per place at all five grains (unit mode unless ``group_mode``)."""
    return counts.beacon_preprocess(tables.sightings(spark, root), config.unit_config(spark, root), group_mode)


def beacon_preprocess_network(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`beacon_preprocess` with networks as the counted entity."""
    return beacon_preprocess(spark, root, group_mode=True)


def gps_preprocess(spark: SparkSession, root: str, group_mode: bool = False) -> DataFrame:
    return counts.gps_preprocess(tables.gps_contacts(spark, root), config.place_config(spark, root), group_mode)


def kept_sightings(spark: SparkSession, root: str) -> DataFrame:
    return _kept(spark, root)


def sightings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return counts.sightings_quarantine(tables.sightings(spark, root), config.unit_config(spark, root))


def scan_dates(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Log rows of the given dates with the columns the jobs use; None selects every date present, which is
    the whole log, so no date list is gathered first."""
    s = tables.sightings(spark, root)
    return s.select(*tables.SIGHTING_COLUMNS) if dates is None else tables.scan_dates(s, dates)


def gps_scan_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    return tables.gps_scan_day(tables.gps_contacts(spark, root), config.place_config(spark, root), day)


def contacts_daily(spark: SparkSession, root: str) -> DataFrame:
    return counts.contacts(tables.gps_contacts(spark, root), config.place_config(spark, root), hourly=False)


def contact_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    return counts.contacts(tables.gps_contacts(spark, root), config.place_config(spark, root), hourly=True)


def area_footfall(spark: SparkSession, root: str) -> DataFrame:
    return counts.area_footfall(_kept(spark, root), config.area_config(spark, root))


def daily_project_footfall(spark: SparkSession, root: str) -> DataFrame:
    return counts.daily_project_footfall(_kept(spark, root))


def place_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return counts.place_peak_hour(_kept(spark, root))


def approx_unique_daily(spark: SparkSession, root: str) -> DataFrame:
    return counts.approx_unique_daily(_kept(spark, root))


# ----------------------------------------------------------------------------------------------- config
def config_by_area(spark: SparkSession, root: str, folder: str, area: str) -> DataFrame:
    return config.config_by_area(config.area_config(spark, root), folder, area)


def project_areas(spark: SparkSession, root: str) -> DataFrame:
    return config.project_areas(config.area_config(spark, root))


def entity_domain(spark: SparkSession, root: str, group_mode: bool = False) -> DataFrame:
    return config.entity_domain(config.unit_config(spark, root), group_mode)


# ----------------------------------------------------------------------------------------------- visitors
def hash_draw(spark: SparkSession, root: str) -> DataFrame:
    return visitors.unit_draws(config.unit_config(spark, root))


def beacon_coef(spark: SparkSession, root: str, a1: float = visitors.A1) -> DataFrame:
    return visitors.beacon_coef(config.unit_config(spark, root), a1)


def beacon_visitor_estimate(spark: SparkSession, root: str, a1: float = visitors.A1) -> DataFrame:
    return visitors.beacon_visitor_estimate(tables.sightings(spark, root), config.unit_config(spark, root), a1)


def beacon_visitor_estimate_unit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Beacon estimate with a1 = 1, so the truncation of count * coefficient is exercised on every row."""
    return beacon_visitor_estimate(spark, root, a1=1.0)


def gps_visitor_estimate(spark: SparkSession, root: str) -> DataFrame:
    return visitors.gps_visitor_estimate(tables.gps_contacts(spark, root), config.place_config(spark, root))


# ----------------------------------------------------------------------------------------------- planning
def run_grid(spark: SparkSession, root: str) -> DataFrame:
    return grid.run_grid(tables.read_table(spark, root, "run_settings"))


def backfill_grid(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return grid.backfill_grid(config.area_config(spark, root), as_of)


def resolve_run_date(spark: SparkSession, root: str, now_utc: str | None = None) -> DataFrame:
    """Processing day of every run at a UTC time, by default now."""
    now_utc = now_utc or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return grid.resolve_run_date(tables.read_table(spark, root, "run_settings"), now_utc)


def minute_spine(spark: SparkSession, root: str) -> DataFrame:
    return panel.minute_spine(tables.sightings(spark, root).select("date"))


# ----------------------------------------------------------------------------------------------- networks
def _edges(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "influence_edges").select(*network.EDGE_COLUMNS)


def _visitors(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "visitor_numbers")


def edges_nonzero(spark: SparkSession, root: str) -> DataFrame:
    return network.edges_nonzero(_edges(spark, root))


def degree_centrality(spark: SparkSession, root: str) -> DataFrame:
    return network.degree_centrality(_edges(spark, root))


def network_density(spark: SparkSession, root: str) -> DataFrame:
    return network.network_density(_edges(spark, root))


def hub_places(spark: SparkSession, root: str) -> DataFrame:
    return network.hub_places(_edges(spark, root), _visitors(spark, root))


def migration_paths(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    return network.migration_paths(_edges(spark, root), depth)


def c_value(spark: SparkSession, root: str) -> DataFrame:
    return migration.c_value(_visitors(spark, root))


def move_val(spark: SparkSession, root: str) -> DataFrame:
    return migration.move_val(_edges(spark, root), _visitors(spark, root))


def move_val_total(spark: SparkSession, root: str) -> DataFrame:
    return migration.move_val_total(_edges(spark, root), _visitors(spark, root))


def people_paths_2(spark: SparkSession, root: str) -> DataFrame:
    return migration.people_paths_2(_edges(spark, root), _visitors(spark, root))


def people_paths_job(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    return migration.people_paths(_edges(spark, root), _visitors(spark, root), depth)


def people_paths_hourly(spark: SparkSession, root: str) -> DataFrame:
    return migration.people_paths_hourly(_edges(spark, root), _visitors(spark, root))


def people_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    return migration.people_conservation_check(_edges(spark, root), _visitors(spark, root))


def top_paths(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return migration.top_paths(_edges(spark, root), _visitors(spark, root), k)


# ----------------------------------------------------------------------------------------------- panels
def _resampled(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    return panel.resampled_panel(tables.sightings(spark, root), config.unit_config(spark, root), interval)


def _model_panel(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    """The resampled panel in the compact form the per-panel-day model steps read (zeros implied)."""
    return panel.model_input(tables.sightings(spark, root), config.unit_config(spark, root), interval)


def panel_spine(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_spine(tables.sightings(spark, root), config.unit_config(spark, root))


def panel_resample(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    return panel.with_bucket_label(_resampled(spark, root, interval), interval)


def panel_order(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    return panel.panel_order(_resampled(spark, root, interval))


def node_totals(spark: SparkSession, root: str) -> DataFrame:
    """Device-minutes per unit and panel day (the buckets of any width sum the same minutes)."""
    return panel.node_totals(_resampled(spark, root, panel.DEFAULT_INTERVAL))


def lag_features(spark: SparkSession, root: str, lag: int = panel.DEFAULT_MAX_LAG) -> DataFrame:
    return panel.lag_features(_resampled(spark, root), lag)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return panel.standardize(_resampled(spark, root))


def gram(spark: SparkSession, root: str, lag: int = panel.DEFAULT_MAX_LAG) -> DataFrame:
    return var.gram_table(_model_panel(spark, root), lag, T_DEFAULT)


# ----------------------------------------------------------------------------------------------- autoregressions
T_DEFAULT = causality.n_buckets(panel.DEFAULT_INTERVAL)


def _summary(spark: SparkSession, root: str, lag: int = 1, model: str = "ols", horizon: int = 5,
             kinds=var.ALL_KINDS) -> DataFrame:
    return var.model_summary(_model_panel(spark, root), T_DEFAULT, lag, model, horizon, kinds)


def _scalar(summary: DataFrame, kinds: list[str]) -> DataFrame:
    s = summary.filter(F.col("kind").isin(kinds)).groupBy("folder_name", "date").pivot("kind", kinds).agg(F.first("value"))
    return s


def var_ols_coef(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    return var.coefficients(_summary(spark, root, lag, kinds={"coef"}))


def var_enet_coef(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Elastic-net VAR coefficients (standardised space; intercept unpenalised) at a fixed lag."""
    return var.coefficients(_summary(spark, root, lag, model="enet", kinds={"coef"}))


def var_nn_coef(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Non-negative VAR coefficients and intercepts (standardised space, shifted target mean) at a fixed lag."""
    return var.coefficients(_summary(spark, root, lag, model="nonneg", kinds={"coef"}))


def _predictions(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    p = _resampled(spark, root)
    coef = var.coefficients(var.model_summary(p, T_DEFAULT, lag, "ols", 1, {"coef"}))
    return var.predictions(p, coef, lag, T_DEFAULT)


def var_predict(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    return _predictions(spark, root, lag)


def var_rss(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Residual sum of squares per target from the fit's direct residuals, with the number of target buckets."""
    s = _summary(spark, root, lag, horizon=0, kinds={"rss"}).filter(F.col("kind") == "rss")
    return s.select("folder_name", "date", F.col("a").alias("target"), F.col("value").alias("rss"),
                    F.lit(T_DEFAULT - lag).cast("long").alias("n"))


def var_sigma(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Residual covariance E'E / (n - K*l - 1), both orders of every unit pair."""
    s = _summary(spark, root, lag, horizon=0, kinds={"sigma"})
    return s.select("folder_name", "date", "a", "b", F.col("value").alias("s"))


def var_loglik(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    return _scalar(_summary(spark, root, lag, horizon=1, kinds={"ll"}), ["ll"])


def var_ic(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    return _scalar(_summary(spark, root, lag, horizon=1, kinds={"aic", "bic", "hqic"}), ["aic", "bic", "hqic"])


def var_select_order(spark: SparkSession, root: str) -> DataFrame:
    return var.select_order(_model_panel(spark, root), T_DEFAULT)


def granger(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    return var.granger(_model_panel(spark, root), T_DEFAULT, lag)


def var_ma(spark: SparkSession, root: str, lag: int = 1, horizon: int = 5) -> DataFrame:
    s = _summary(spark, root, lag, horizon=horizon, kinds={"ma"}).filter(F.col("kind") == "ma")
    return s.select("folder_name", "date", "h", F.col("a").alias("row_unit"), F.col("b").alias("col_unit"),
                    F.col("value").alias("psi"))


def ldl(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    s = _summary(spark, root, lag, horizon=0, kinds={"ldl_l", "ldl_d"})
    def of(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("value")))

    s = s.filter(F.col("kind") != "failed").groupBy("folder_name", "date", F.col("a").alias("i_unit"), F.col("b").alias("j_unit"))
    return s.agg(of("ldl_l").alias("l"), of("ldl_d").alias("d"))


def irf_h(spark: SparkSession, root: str, lag: int = 1, horizon: int = 5, shock: str = "unit") -> DataFrame:
    kind = {"unit": "irf_unit", "std": "irf_std", "plain": "ma"}[shock]
    s = _summary(spark, root, lag, horizon=horizon, kinds={kind}).filter(F.col("kind") == kind)
    if shock == "plain":
        s = s.select("folder_name", "date", "h", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    return s.select("folder_name", "date", "h", F.col("a").alias("from_unit"), F.col("b").alias("to_unit"),
                    F.col("value").alias("response"))


def var_fevd(spark: SparkSession, root: str, lag: int = 1, horizon: int = 5) -> DataFrame:
    s = _summary(spark, root, lag, horizon=horizon, kinds={"fevd"}).filter(F.col("kind") == "fevd")
    return s.select("folder_name", "date", "h", F.col("a").alias("i_unit"), F.col("b").alias("j_unit"),
                    F.col("value").alias("share"))


def irf_orth1(spark: SparkSession, root: str) -> DataFrame:
    return causality.responses_h1(causality.selected_summary(_model_panel(spark, root), kinds={"irf_unit"}))


def coef_table(spark: SparkSession, root: str) -> DataFrame:
    return causality.coef_table(_model_panel(spark, root))


def causality_ols(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    return causality.causality(_model_panel(spark, root, interval), interval, "ols")


def gps_causality_ols(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    """Least-squares influence networks between the places of each project, from the minute panels of its GPS
    pings (the network stage run on GPS counts instead of beacon counts)."""
    p = panel.gps_model_input(tables.gps_contacts(spark, root), config.place_config(spark, root), interval)
    return causality.causality(p, interval, "ols")


def causality_fallback(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    cfg = config.unit_config(spark, root)
    return causality.fallback(panel.panel_ids(_kept(spark, root), cfg), interval)


def network_model_daily(spark: SparkSession, root: str, interval: int = panel.DEFAULT_INTERVAL) -> DataFrame:
    """Default model: non-negative VAR, Akaike lag, unit-shock orthogonal response; edges plus centrality."""
    return causality.network_model(_model_panel(spark, root, interval), interval, "nonneg")


def backfill_causality(spark: SparkSession, root: str, as_of: str,
                       days: int = grid.BACKFILL_DAYS) -> DataFrame:
    """Least-squares networks of every project for the ``days`` days before ``as_of``."""
    window = grid.date_window(as_of, days)
    s = tables.sightings(spark, root).filter(F.col("date").isin(window))
    p = panel.model_input(s, config.unit_config(spark, root), panel.DEFAULT_INTERVAL)
    return causality.causality(p, panel.DEFAULT_INTERVAL, "ols")


def var_enet_coef_lag1(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net coefficients at lag 1 in standardised units, without the intercept, which is 0."""
    return var_enet_coef(spark, root).filter(F.col("j") == 1)


def irf_enet_std(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    """Responses to one-standard-deviation shocks in the elastic-net autoregression at lag 1."""
    s = _summary(spark, root, 1, "enet", horizon, {"irf_std"}).filter(F.col("kind") == "irf_std")
    return s.select("folder_name", "date", "h", F.col("a").alias("from_unit"), F.col("b").alias("to_unit"), F.col("value").alias("response"))


def scheduled_networks(spark: SparkSession, root: str) -> DataFrame:
    """Influence networks and movement paths of every scheduled run and day, run into a new folder."""
    logs = tables.sightings(spark, root), config.unit_config(spark, root), tables.read_table(spark, root, "gps_app_pings"), config.place_config(spark, root)
    out = scratch_path(spark, "scheduled-networks")
    schedule.run_schedule(tables.read_table(spark, root, "run_settings"), *logs, out)
    return schedule.scheduled_networks(spark, out)


def flow_logs(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Log and config of each source of the people flow."""
    return {"BEACON": (tables.sightings(spark, root), config.unit_config(spark, root)),
            "GPS_DATA": (tables.read_table(spark, root, "gps_app_pings"), config.place_config(spark, root))}


def people_on_all_paths(spark: SparkSession, root: str) -> DataFrame:
    """People on every path of every project and day of both logs, run into a new folder."""
    out = scratch_path(spark, "people-flow")
    people_flow.run_people_flow(flow_logs(spark, root), out)
    return people_flow.people(spark, out)


def people_paths_by_hour(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    """People per path in every hour, written as one table per path length and read back."""
    out = scratch_path(spark, "people-by-hour")
    outputs.write_people_paths_by_hour(tables.read_table(spark, root, "influence_hourly"), _visitors(spark, root), out, depth)
    return spark.read.schema(outputs.HOURLY_PEOPLE).parquet(out).select("folder_name", "date", "hour", *outputs.PATH, "move_pop")


# ----------------------------------------------------------------------------------------------- log checks
def observed_moves(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.observed_moves(tables.sightings(spark, root), config.unit_config(spark, root))


def network_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the influence networks of both logs with the moves that devices really made."""
    found = []
    for source, (log, cfg) in flow_logs(spark, root).items():
        if source == "BEACON":
            series, place, seen = panel.model_input(log, cfg), "unit_id", counts.kept_sightings(log, cfg)
        else:
            series, place = panel.gps_model_input(log, cfg), "place_id"
            projects = config.broadcastable(cfg.select("folder_name", "place_id").distinct())
            seen = log.filter(F.col("adid") != stays.NO_PHONE).join(projects, "place_id").withColumnRenamed("adid", "device_id")
        edges = causality.causality(series, model="nonneg")
        found.append(monitoring.network_accuracy(edges, monitoring.device_moves(seen, place)).select(F.lit(source).alias("source"), "*"))
    return found[0].unionByName(found[1])


def forecast_backtest(spark: SparkSession, root: str, days: int = 7, horizon: int = 12) -> DataFrame:
    """Forecast errors of the autoregression fitted on the days before each day, beside those of the last value."""
    return forecast.backtest(_model_panel(spark, root), T_DEFAULT, days, horizon)


def late_count_changes(spark: SparkSession, root: str, run_hour: int = 9) -> DataFrame:
    """The list of late changes as written for later runs."""
    out = scratch_path(spark, "late-changes")
    outputs.write_late_changes(spark, root, out, run_hour)
    return spark.read.schema(outputs.CHANGES).parquet(out).select("folder_name", "unit_id", "date", "n_first", "n_final")


def sensor_outages(spark: SparkSession, root: str, least_minutes: int = 60) -> DataFrame:
    return monitoring.sensor_outages(tables.sightings(spark, root), config.unit_config(spark, root), least_minutes)


def period_reach(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly unique devices of every place, network and project, stored in a new folder."""
    out = scratch_path(spark, "reach")
    reach.update_reach(tables.sightings(spark, root), config.unit_config(spark, root), out)
    return reach.read_reach(spark, out)


def published_versions(spark: SparkSession, root: str, run_hour: int = 9) -> DataFrame:
    """The versions of every date's counts that the daily runs publish, run into a new folder."""
    out = scratch_path(spark, "published")
    publishing.publish_counts(tables.sightings(spark, root, with_load_time=True), config.unit_config(spark, root), out, run_hour)
    return publishing.versions(spark, out).drop("publication")


# ----------------------------------------------------------------------------------------------- devices and stays
def _written(df: DataFrame, name: str) -> DataFrame:
    """A result that other jobs use too: written to a new folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dwell_times(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Stays per place and day and how long they last."""
    return stays.dwell_times(_written(stays.stays(_kept(spark, root), gap_minutes), "stays"))


def crowd_peaks(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """The most devices present at once per place and day."""
    return stays.crowd_peaks(stays.stays(_kept(spark, root), gap_minutes))


def counts_without_fixed(spark: SparkSession, root: str, least_days: int = 14) -> DataFrame:
    """Daily unique devices per place without those that are always there."""
    kept = _kept(spark, root)
    return stays.counts_without_fixed(kept, _written(stays.fixed_devices(kept, least_days), "fixed-devices"))


def returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Phones by the week they first came and the weeks in which they came back."""
    return stays.returning_visitors(tables.gps_contacts(spark, root), config.place_config(spark, root))


# ----------------------------------------------------------------------------------------------- loads and exports
def beacon_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Beacon log rows from the raw sensor CSV lines (bad lines go to the quarantine in :func:`load_beacon_csv`)."""
    return beacon_csv.good_rows(tables.read_table(spark, root, "beacon_csv_rows"))


def load_beacon_csv(spark: SparkSession, root: str, log_path: str, quarantine_path: str) -> None:
    beacon_csv.load(tables.read_table(spark, root, "beacon_csv_rows"), log_path, quarantine_path)


COUNTS_CSV_SCHEMA = (
    "folder_name string, user_id string, place_id string, unit_id string, daily_count long, "
    "year string, month string, date string"
)


def export_daily_counts_csv(spark: SparkSession, root: str, out_path: str) -> None:
    """Daily unit-mode beacon counts as CSV under year=/month=/date= folders (a date rewrite replaces its folder)."""
    kept = counts.kept_sightings(tables.sightings(spark, root), config.unit_config(spark, root))
    daily = counts.beacon_grain_tables(kept, False, ("daily",))["daily"]
    rows = daily.select("folder_name", "user_id", "place_id", F.col("unique_id").alias("unit_id"), "date",
                        F.col("n").alias("daily_count"))
    sinks.write_csv_partitioned(rows, out_path)


def counts_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily counts CSV export into a new folder of the checkpoint area and read it back."""
    out = scratch_path(spark, "daily-counts-csv")
    export_daily_counts_csv(spark, root, out)
    back = spark.read.schema(COUNTS_CSV_SCHEMA).option("header", "true").csv(out)
    return back.select("year", "month", "date", "folder_name", "user_id", "place_id", "unit_id", "daily_count")


def network_files(spark: SparkSession, root: str) -> DataFrame:
    """Daily and hourly networks with their scores, written as CSV pairs to a new folder and read back."""
    out = scratch_path(spark, "network-files")
    daily = tables.read_table(spark, root, "influence_edges").withColumnRenamed("date", "at")
    hourly = tables.read_table(spark, root, "influence_hourly").withColumnRenamed("datetime", "at")
    csv_pairs.write_network_files(csv_pairs.scored_network(daily, "daily").unionByName(csv_pairs.scored_network(hourly, "hourly")), out)
    return csv_pairs.read_network_files(spark, out)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession"}]
