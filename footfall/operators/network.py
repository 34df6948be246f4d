"""Influence networks between places: non-zero edges, degree centrality, density, hubs and movement paths.

An influence network is a dense edge table (folder_name, date, origin, destination, influence) per project day;
zero rows mark absent edges. Paths chain non-zero edges that share a place, as equi-joins on
(folder_name, date, place), so rows of different projects or days never combine and the join output is exactly
the set of paths. A hub place makes one join key hot; adaptive skew-join handling splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDGE_COLUMNS = ["date", "folder_name", "origin", "destination", "influence"]
DAY = ["folder_name", "date"]


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle however small Spark takes it for.

    Spark judges a table by its file size. Edges and visitor numbers compress to about a byte a row, so millions of rows
    would be gathered on the driver and sent to every executor.
    """
    return df.hint("merge")


def edges_nonzero(edges: DataFrame) -> DataFrame:
    """Only the edges that exist (influence <> 0); self pairs never pass because they are 0."""
    return edges.filter(F.col("influence") != 0).select(*EDGE_COLUMNS)


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Popular-area score per node: (non-zero out-edges + in-edges) / (n - 1), rounded half-even to 4 places.

    Nodes are all places named by the day's rows, zero edges included; a single node scores 1.0.
    """
    nz = (F.col("influence") != 0).cast("int")
    ends = edges.select(*DAY, F.col("origin").alias("unique_id"), nz.alias("d")).unionByName(
        edges.select(*DAY, F.col("destination").alias("unique_id"), nz.alias("d"))
    )
    deg = ends.groupBy(*DAY, "unique_id").agg(F.sum("d").alias("deg"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*DAY))
    deg = deg.withColumn("_n", n)
    score = F.when(F.col("_n") == 1, F.lit(1.0)).otherwise(
        F.bround(F.col("deg").cast("double") / (F.col("_n") - 1).cast("double"), 4)
    )
    return deg.select(*DAY, "unique_id", score.alias("score"))


def network_density(edges: DataFrame) -> DataFrame:
    """Share of possible directed edges present per project day, and the total influence weight."""
    places = (
        edges.select(*DAY, F.col("origin").alias("p"))
        .unionByName(edges.select(*DAY, F.col("destination").alias("p")))
        .distinct()
        .groupBy(*DAY)
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    stats = edges.groupBy(*DAY).agg(
        F.sum((F.col("influence") != 0).cast("long")).alias("edges"), F.sum("influence").alias("weight")
    )
    density = F.when(F.col("n") >= 2, F.col("edges").cast("double") / (F.col("n") * (F.col("n") - 1)).cast("double"))
    return places.join(stats, DAY).select(*DAY, "n", "edges", density.alias("density"), "weight")


def daily_visitors(visitor_numbers: DataFrame) -> DataFrame:
    """(folder_name, date, unique_id, v): the daily visitor number (rows with a null hour)."""
    return shuffled(visitor_numbers.filter(F.col("hour").isNull()).select(
        *DAY, "unique_id", F.col("visitor_number").alias("v")
    ))


def hub_places(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    """The highest-scoring place per project day (ties: smallest id) and its daily visitors; all-zero days drop."""
    scores = degree_centrality(edges)
    best = scores.groupBy(*DAY).agg(
        F.min_by(F.col("unique_id"), F.struct((-F.col("score")).alias("neg"), F.col("unique_id").cast("binary"))).alias("unique_id"),
        F.max("score").alias("score"),
    ).filter(F.col("score") > 0)
    v = daily_visitors(visitor_numbers)
    return best.join(v, [*DAY, "unique_id"], "left").select(
        *DAY, "unique_id", "score", F.col("v").cast("int").alias("visitors")
    )


def _step(edges: DataFrame, prefix: str) -> DataFrame:
    return shuffled(edges.select(*DAY, F.col("origin").alias(f"{prefix}_from"), F.col("destination").alias(f"{prefix}_to"),
                                 F.col("influence").alias(f"{prefix}_w")))


def paths3(nonzero: DataFrame) -> DataFrame:
    """Chains a->b->c of two non-zero edges of the same project day (returning to a is allowed)."""
    e1, e2 = _step(nonzero, "e1"), _step(nonzero, "e2")
    j = e1.join(e2, (e1["folder_name"] == e2["folder_name"]) & (e1["date"] == e2["date"]) & (e1["e1_to"] == e2["e2_from"]))
    return j.select(
        e1["folder_name"], e1["date"], F.lit(3).alias("stops"), F.col("e1_from").alias("origin"),
        F.col("e1_to").alias("via_1"), F.lit(None).cast("string").alias("via_2"), F.col("e2_to").alias("destination"),
        (F.col("e1_w") * F.col("e2_w")).alias("product"),
    )


def paths4(nonzero: DataFrame, p3: DataFrame | None = None) -> DataFrame:
    """Chains a->b->c->d: the three-stop paths extended by one more non-zero edge from their end."""
    p3 = paths3(nonzero) if p3 is None else p3
    e3 = _step(nonzero, "e3")
    j = p3.join(e3, (p3["folder_name"] == e3["folder_name"]) & (p3["date"] == e3["date"]) & (p3["destination"] == e3["e3_from"]))
    return j.select(
        p3["folder_name"], p3["date"], F.lit(4).alias("stops"), p3["origin"], p3["via_1"],
        p3["destination"].alias("via_2"), F.col("e3_to").alias("destination"),
        (p3["product"] * F.col("e3_w")).alias("product"),
    )


def path_tables(edges: DataFrame, depth: int = 4) -> dict[int, DataFrame]:
    """The 3- and 4-stop path tables up to ``depth`` stops (depth 2 gives none)."""
    nz = edges_nonzero(edges)
    out: dict[int, DataFrame] = {}
    if depth >= 3:
        out[3] = paths3(nz)
    if depth >= 4:
        out[4] = paths4(nz, out[3])
    return out


def migration_paths(edges: DataFrame, depth: int = 4) -> DataFrame:
    """All 3- and 4-stop movement paths up to ``depth`` with the product of their influences (unrounded)."""
    t = path_tables(edges, depth)
    cols = ["folder_name", "date", "stops", "origin", "via_1", "via_2", "destination", "product"]
    if not t:
        return edges.sparkSession.createDataFrame(
            [], "folder_name string, date string, stops int, origin string, via_1 string, via_2 string, "
                "destination string, product double"
        )
    parts = [df.select(*cols) for df in t.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols[:2], F.col("stops").cast("int").alias("stops"), *cols[3:])
