"""Influence networks from panel autoregressions: per panel day, units ordered by descending mean, the lag chosen
by the Akaike criterion, the orthogonal unit-shock impulse response one step ahead, and the dense edge table.

edge(origin -> destination) = round(R[destination, origin], 4) when positive and origin <> destination, else 0,
with R = A_1 L (L from the LDL' factor of the residual covariance in descending-mean order).
A panel day whose fit fails yields the all-zero network and zero centrality instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.timefmt import WINDOW_MINUTES
from footfall.operators import var
from footfall.operators.panel import DEFAULT_INTERVAL, DEFAULT_MAX_LAG

DAY = ["folder_name", "date"]


def n_buckets(interval: int = DEFAULT_INTERVAL) -> int:
    return WINDOW_MINUTES // interval


def selected_summary(panel: DataFrame, interval: int = DEFAULT_INTERVAL, model: str = "ols",
                     max_lag: int = DEFAULT_MAX_LAG, horizon: int = 1, kinds=var.ALL_KINDS) -> DataFrame:
    """Model summary at each panel day's Akaike-selected lag (refit on all target buckets)."""
    return var.model_summary(panel, n_buckets(interval), "aic", model, horizon, kinds, max_lag)


def responses_h1(summary: DataFrame) -> DataFrame:
    """(folder_name, date, from_unit, to_unit, response) at horizon 1 from a summary."""
    return summary.filter((F.col("kind") == "irf_unit") & (F.col("h") == 1)).select(
        *DAY, F.col("a").alias("from_unit"), F.col("b").alias("to_unit"), F.col("value").alias("response")
    )


def influence(response: Column, origin: Column, destination: Column) -> Column:
    """Edge weight: the response rounded half-even to 4 decimals if positive and off the diagonal, else 0."""
    v = F.bround(response, 4)
    return F.coalesce(F.when((v > 0) & (origin != destination), v), F.lit(0.0))


def causality(panel: DataFrame, interval: int = DEFAULT_INTERVAL, model: str = "ols",
              max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """Dense daily influence network (folder_name, date, origin, destination, influence).

    The per-panel-day step emits every ordered id pair with its raw response, so the dense table needs no join;
    the rounding stays a Spark expression.
    """
    r = var.dense_responses(panel, n_buckets(interval), model, max_lag)
    return r.select(*DAY, "origin", "destination",
                    influence(F.col("response"), F.col("origin"), F.col("destination")).alias("influence"))


def fallback(ids: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """All-zero edges and zero centrality for the panel days on which not even a lag-1 fit is possible
    (T - K - 2 <= 0), from the ids of every panel day (folder_name, date, unique_id)."""
    days = ids.groupBy(*DAY).agg(F.collect_set("unique_id").alias("ids")).filter(F.lit(n_buckets(interval)) - F.size("ids") - 2 <= 0)

    def row(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("origin"), b.alias("destination"))

    edges = F.flatten(F.transform("ids", lambda a: F.transform("ids", lambda b: row("edge", a, b))))
    rows = days.select(*DAY, F.explode(F.concat(edges, F.transform("ids", lambda a: row("centrality", a, a)))).alias("r"))
    return rows.select(*DAY, "r.kind", "r.origin", "r.destination", F.lit(0.0).alias("value"))


def network_model(panel: DataFrame, interval: int = DEFAULT_INTERVAL, model: str = "nonneg",
                  max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """Dense influence network and degree centrality per panel day in one long table
    (folder_name, date, kind 'edge' | 'centrality', origin, destination, value).

    One pass over the per-day responses: each pair yields its edge row and one degree count for each of its two
    ends, and a single aggregation sums them, so the model step runs once. The score is
    (non-zero out-edges + in-edges) / (K - 1) rounded half-even to 4 places, 1.0 for a single id.
    """
    r = var.dense_responses(panel, n_buckets(interval), model, max_lag)
    infl = influence(F.col("response"), F.col("origin"), F.col("destination"))
    nz = (infl != 0).cast("double")
    parts = F.explode(F.array(
        F.struct(F.lit("edge").alias("kind"), F.col("origin").alias("a"), F.col("destination").alias("b"),
                 infl.alias("v")),
        F.struct(F.lit("centrality").alias("kind"), F.col("origin").alias("a"), F.col("origin").alias("b"),
                 nz.alias("v")),
        F.struct(F.lit("centrality").alias("kind"), F.col("destination").alias("a"),
                 F.col("destination").alias("b"), nz.alias("v")),
    ))
    rows = r.select(*DAY, "k", parts.alias("x")).select(*DAY, "k", "x.kind", "x.a", "x.b", "x.v")
    agg = rows.groupBy(*DAY, "kind", "a", "b").agg(F.sum("v").alias("s"), F.max("k").alias("k"))
    score = F.when(F.col("k") == 1, F.lit(1.0)).otherwise(F.bround(F.col("s") / (F.col("k") - 1).cast("double"), 4))
    value = F.when(F.col("kind") == "edge", F.col("s")).otherwise(score)
    return agg.select(*DAY, "kind", F.col("a").alias("origin"), F.col("b").alias("destination"), value.alias("value"))


def coef_table(panel: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Coefficients at the selected lag named 'intercept' or '{unit}_lag{j}', with the lag on every row."""
    summ = selected_summary(panel, interval, kinds={"coef"})
    c = summ.filter(F.col("kind") == "coef")
    name = F.when(F.col("h") == 0, F.lit("intercept")).otherwise(F.concat(F.col("b"), F.lit("_lag"), F.col("h").cast("string")))
    return c.select(*DAY, F.col("a").alias("target"), name.alias("name"), F.col("value").alias("coef"),
                    F.col("lag").cast("int").alias("lag"))
