"""How well an autoregression fitted on past days forecasts the next day's footfall."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.var import panel_matrix, spread

DAY = ["folder_name", "date"]
ERRORS = "folder_name string, date string, unique_id string, h int, rmse double, rmse_last double"


def forecast_errors(past: list[np.ndarray], day: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Root mean squared errors (horizon x units) of the forecasts for ``day`` and of the last value seen.

    One least-squares fit of lag 1 over all ``past`` days, each of which is buckets x units; of several solutions the
    smallest. Pairs of buckets never span two days.
    """
    before = np.vstack([y[:-1] for y in past])
    fit = np.linalg.lstsq(np.column_stack([np.ones(len(before)), before]), np.vstack([y[1:] for y in past]), rcond=None)[0]
    ahead, errors, last = day, [], []
    for h in range(1, horizon + 1):
        ahead = fit[0] + ahead[:-1] @ fit[1:]  # row t forecasts bucket t + h
        errors.append(np.sqrt(np.mean((ahead - day[h:]) ** 2, axis=0)))
        last.append(np.sqrt(np.mean((day[:-h] - day[h:]) ** 2, axis=0)))
    return np.array(errors), np.array(last)


def backtest(panel: DataFrame, n_buckets: int, days: int = 7, horizon: int = 12) -> DataFrame:
    """Errors per tested day, unit and number of buckets ahead, up to ``horizon`` (less than ``n_buckets``).

    ``panel`` is a compact panel. A panel day is tested if its project has others in the ``days`` calendar days before;
    each panel day is sent to the days that it helps to test, so a task holds at most ``days`` + 1 panels.
    """
    if not 1 <= horizon < n_buckets:
        raise ValueError(f"horizon {horizon} must lie between 1 and {n_buckets - 1}")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        tested = pdf["tested"].iloc[0]
        series = {date: panel_matrix(rows, n_buckets) for date, rows in pdf.groupby("date")}
        units, day = series.pop(tested)
        errors, last = forecast_errors([y for _, y in series.values()], day, horizon)
        steps = np.arange(1, horizon + 1)
        return pd.DataFrame({"folder_name": pdf["folder_name"].iloc[0], "date": tested, "unique_id": np.tile(units, horizon),
                             "h": np.repeat(steps, len(units)), "rmse": errors.ravel(), "rmse_last": last.ravel()})

    known = panel.select(*DAY).distinct()
    uses = known.select(*DAY, F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after"))
    uses = uses.select(*DAY, F.date_add(F.to_date("date"), F.col("after")).cast("string").alias("tested"))
    tested = uses.groupBy("folder_name", "tested").agg(F.count("*").alias("n"), F.max("date").alias("latest"))
    tested = tested.filter((F.col("latest") == F.col("tested")) & (F.col("n") > 1)).select("folder_name", "tested")
    sent = panel.join(uses.join(tested, ["folder_name", "tested"]), DAY)
    return spread(sent, "folder_name", "tested").groupBy("folder_name", "tested").applyInPandas(test, ERRORS)
