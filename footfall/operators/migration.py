"""How many people took each movement path, from path influence and visitor numbers.

For a path with weight w from origin O to destination D on one project day:
C(D) = 1/V(D)^2 when V(D) > 0, else 1; move_val = w / C(D); T(O) = sum of move_val over O's paths of the same
length (a zero total becomes 1); move_pop = V(O) * move_val / T(O). Rows below half a person are dropped.
Totals are summed over edges, length by length. What the formula needs of a path's two ends is joined to single edges,
so the paths, of which there are many more, are built last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.network import DAY, daily_visitors, edges_nonzero, shuffled

PATH_COLUMNS = ["folder_name", "date", "stops", "origin", "via_1", "via_2", "destination"]
MIN_PEOPLE = 0.5


def c_expr(v):
    return F.when(v > 0, F.lit(1.0) / (v.cast("double") * v.cast("double"))).otherwise(F.lit(1.0))


def c_value(visitor_numbers: DataFrame) -> DataFrame:
    """The C-value 1/visitors^2 (1 when visitors = 0) of every visitor row, daily and hourly."""
    return visitor_numbers.select(
        "folder_name", "unique_id", "date", "hour", "visitor_number", c_expr(F.col("visitor_number")).alias("c")
    )


def two_stop_paths(edges: DataFrame) -> DataFrame:
    """Edges (zeros included) as 2-stop paths with weight = influence."""
    return edges.select(
        *DAY, F.lit(2).alias("stops"), "origin", F.lit(None).cast("string").alias("via_1"),
        F.lit(None).cast("string").alias("via_2"), "destination", F.col("influence").alias("w"),
    )


def move_values(paths: DataFrame, visitors: DataFrame) -> DataFrame:
    """Paths joined to the destination's visitors: move_val = w / C(destination); unmatched destinations drop."""
    vd = visitors.select(*DAY, F.col("unique_id").alias("destination"), F.col("v").alias("v_dest"))
    return paths.join(vd, [*DAY, "destination"], "inner").withColumn("move_val", _move_val())


def move_totals(mv: DataFrame, keys: list[str], guard_zero: bool = True) -> DataFrame:
    t = mv.groupBy(*keys).agg(F.sum("move_val").alias("total"))
    if guard_zero:
        t = t.withColumn("total", F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("total")))
    return t


def move_val(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    mv = move_values(two_stop_paths(edges), daily_visitors(visitor_numbers))
    return mv.select(*DAY, "origin", "destination", "move_val")


def move_val_total(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    mv = move_values(two_stop_paths(edges), daily_visitors(visitor_numbers))
    return move_totals(mv, [*DAY, "origin"]).select(*DAY, "origin", "total")


def path_totals(edges: DataFrame, visitors: DataFrame, depth: int, keys: list[str] = DAY) -> DataFrame:
    """(keys, stops, origin, total): the move values of all paths of each length that leave an origin.

    A longer path is an edge followed by a shorter one, so its total is the edge's weight times the total of the place
    it leads to. The work grows with the edges, not with the paths.
    """
    edges = shuffled(edges)
    v = visitors.select(*keys, F.col("unique_id").alias("destination"), F.col("v"))
    values = edges.join(v, [*keys, "destination"]).select(*keys, "origin", (F.col("influence") / c_expr(F.col("v"))).alias("move_val"))
    total = values.groupBy(*keys, "origin").agg(F.sum("move_val").alias("total"))
    out = total.withColumn("stops", F.lit(2))
    for stops in range(3, depth + 1):
        onward = total.select(*keys, F.col("origin").alias("destination"), "total")
        steps = edges.filter(F.col("influence") != 0).join(onward, [*keys, "destination"])
        total = steps.groupBy(*keys, "origin").agg(F.sum(F.col("influence") * F.col("total")).alias("total"))
        out = out.unionByName(total.withColumn("stops", F.lit(stops)))
    return out


def _leaving(totals: DataFrame, visitors: DataFrame, keys: list[str] = DAY) -> DataFrame:
    """The totals of the origins that have visitors, with these as v_orig."""
    return shuffled(totals.join(visitors.select(*keys, F.col("unique_id").alias("origin"), F.col("v").alias("v_orig")), [*keys, "origin"]))


def _guarded(total: str = "total") -> Column:
    return F.when(F.col(total) == 0, 1.0).otherwise(F.col(total))


def _move_val() -> Column:
    return F.col("w") / c_expr(F.col("v_dest"))


def people_on_paths(paths: DataFrame, totals: DataFrame, visitors: DataFrame, min_people: float | None = MIN_PEOPLE) -> DataFrame:
    """move_pop for every path whose origin and destination have visitors, optionally cut at ``min_people``."""
    mv = move_values(paths, visitors)
    out = mv.join(_leaving(totals, visitors), [*DAY, "stops", "origin"]).withColumn(
        "move_pop", F.col("v_orig").cast("double") * F.col("move_val") / _guarded()
    )
    return out if min_people is None else out.filter(F.col("move_pop") >= F.lit(min_people))


def paths_with_ends(edges: DataFrame, totals: DataFrame, visitors: DataFrame, stops: int, keys: list[str] = DAY) -> DataFrame:
    """All paths of one length whose ends have visitors, with their weight w, v_orig, v_dest and their origin's total.

    2-stop paths are the edges (zeros included), longer ones chains of non-zero edges with the product of their
    influences. ``keys`` are those of the totals and visitors; an edge holds for all of them on its day.
    """
    steps = shuffled(edges if stops == 2 else edges_nonzero(edges))
    arriving = visitors.select(*keys, F.col("unique_id").alias("destination"), F.col("v").alias("v_dest"))
    leaving = _leaving(totals.filter(F.col("stops") == stops), visitors, keys)
    if stops == 2:
        paths = steps.withColumnRenamed("influence", "w").join(leaving, [*DAY, "origin"]).join(arriving, [*keys, "destination"])
    else:
        paths = steps.select(*DAY, "origin", F.col("destination").alias("via_1"), F.col("influence").alias("w")).join(leaving, [*DAY, "origin"])
        for via in range(2, stops - 1):
            step = steps.select(*DAY, F.col("origin").alias(f"via_{via - 1}"), F.col("destination").alias(f"via_{via}"), "influence")
            paths = paths.join(step, [*DAY, f"via_{via - 1}"]).withColumn("w", F.col("w") * F.col("influence")).drop("influence")
        end = f"via_{stops - 2}"
        last = steps.select(*DAY, F.col("origin").alias(end), "destination", "influence").join(arriving, [*DAY, "destination"])
        paths = paths.join(shuffled(last), [*keys, end]).withColumn("w", F.col("w") * F.col("influence"))
    vias = [F.col(v) if stops > n else F.lit(None).cast("string").alias(v) for n, v in ((2, "via_1"), (3, "via_2"))]
    return paths.select(*keys, F.lit(stops).alias("stops"), "origin", *vias, "destination", "w", "v_orig", "v_dest", "total")


def _people(edges: DataFrame, visitors: DataFrame, depth: int) -> DataFrame:
    """People per 2- to ``depth``-stop path, at least half a person each; ``visitors`` as :func:`daily_visitors` has them."""
    totals = path_totals(edges, visitors, depth)
    paths = reduce(DataFrame.unionByName, [paths_with_ends(edges, totals, visitors, s) for s in range(2, depth + 1)])
    pop = F.col("v_orig").cast("double") * _move_val() / _guarded()
    return paths.select(*PATH_COLUMNS, pop.alias("move_pop")).filter(F.col("move_pop") >= F.lit(MIN_PEOPLE))


def people_paths(edges: DataFrame, visitor_numbers: DataFrame, depth: int = 4) -> DataFrame:
    """People per 2-, 3- and 4-stop path (up to ``depth``), at least half a person each."""
    return _people(edges, daily_visitors(visitor_numbers), depth)


def people_path_tables(edges: DataFrame, visitor_numbers: DataFrame, depth: int = 4) -> dict[int, DataFrame]:
    """One people-per-path table per path length 2..depth (filters of :func:`people_paths`)."""
    both = people_paths(edges, visitor_numbers, depth)
    return {s: both.filter(F.col("stops") == F.lit(s)) for s in range(2, depth + 1)}


def people_paths_2(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    t = people_path_tables(edges, visitor_numbers, 2)[2]
    return t.select(*DAY, "origin", "destination", "move_pop")


def people_conservation_check(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    """People leaving each origin before the half-person cut must add up to its visitors (or be 0 for a zero total)."""
    v = daily_visitors(visitor_numbers)
    mv = move_values(two_stop_paths(edges), v)
    raw = mv.groupBy(*DAY, "origin").agg(F.sum("move_val").alias("raw_total"))
    pop = people_on_paths(two_stop_paths(edges), path_totals(edges, v, 2), v, min_people=None)
    moved = pop.groupBy(*DAY, "origin").agg(F.sum("move_pop").alias("moved"), F.first("v_orig").alias("visitors"))
    ok = (F.abs(F.col("moved") - F.col("visitors")) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.col("visitors").cast("double"))) | (
        F.col("raw_total") == 0
    )
    return moved.join(raw, [*DAY, "origin"]).select(
        *DAY, "origin", F.col("visitors").cast("int").alias("visitors"), "moved", ok.alias("ok")
    )


def _best_beginnings(beginnings: DataFrame, end: str, k: int) -> DataFrame:
    """The beginnings with the k highest scores at each place ``end``, and all that are as good as the k-th.

    Scores of equal paths can differ in their last digits, so a little less than the k-th is kept too.
    """
    at_end = Window.partitionBy(*DAY, end).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = beginnings.withColumn("least", F.nth_value("score", k).over(at_end))
    return kept.filter(F.col("least").isNull() | (F.col("score") >= F.col("least") * (1 - 1e-9))).drop("least")


def top_paths(edges: DataFrame, visitor_numbers: DataFrame, k: int = 10) -> DataFrame:
    """The k 4-stop paths with most people per project day (ties by the stops as binary text).

    Influences aren't negative, so what follows a place multiplies all paths that reach it alike: only the k best
    beginnings up to each place can lead to the k best paths. With n places, about k * n * n paths are built instead of
    n to the power of four.
    """
    v = daily_visitors(visitor_numbers)
    totals = path_totals(edges, v, 4).filter(F.col("stops") == 4)
    share = F.col("v").cast("double") / F.when(F.col("total") == 0, 1.0).otherwise(F.col("total"))
    origins = totals.join(v.withColumnRenamed("unique_id", "origin"), [*DAY, "origin"]).groupBy(*DAY, "origin").agg(F.max(share).alias("share"))
    steps = shuffled(edges_nonzero(edges))
    first = steps.join(origins, [*DAY, "origin"]).select(*DAY, "origin", F.col("destination").alias("via_1"), F.col("influence").alias("w"), (F.col("influence") * F.col("share")).alias("score"))
    second = steps.select(*DAY, F.col("origin").alias("via_1"), F.col("destination").alias("via_2"), "influence")
    longer = _best_beginnings(first, "via_1", k).join(second, [*DAY, "via_1"])
    longer = longer.select(*DAY, "origin", "via_1", "via_2", (F.col("w") * F.col("influence")).alias("w"), (F.col("score") * F.col("influence")).alias("score"))
    third = steps.select(*DAY, F.col("origin").alias("via_2"), "destination", "influence")
    whole = _best_beginnings(longer, "via_2", k).join(third, [*DAY, "via_2"])
    p4 = people_on_paths(whole.select(*DAY, F.lit(4).alias("stops"), "origin", "via_1", "via_2", "destination", (F.col("w") * F.col("influence")).alias("w")), totals, v)
    w = Window.partitionBy(*DAY).orderBy(
        F.col("move_pop").desc(), F.col("origin").cast("binary"), F.col("via_1").cast("binary"),
        F.col("via_2").cast("binary"), F.col("destination").cast("binary"),
    )
    return (
        p4.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*DAY, F.col("rank").cast("int").alias("rank"), "origin", "via_1", "via_2", "destination", "move_pop")
    )


def hourly_visitors(visitor_numbers: DataFrame) -> DataFrame:
    return shuffled(visitor_numbers.filter(F.col("hour").isNotNull()).select(
        *DAY, "hour", "unique_id", F.col("visitor_number").alias("v")
    ))


def people_paths_hourly(edges: DataFrame, visitor_numbers: DataFrame) -> DataFrame:
    """Legacy hourly estimate on 4-stop paths: each day's path weights spread over that day's hourly visitors.

    No zero guard on the total (a zero total gives null) and no minimum filter.
    """
    vh, keys = hourly_visitors(visitor_numbers), [*DAY, "hour"]
    hours = vh.select(*keys).distinct()
    # An edge holds in every hour of its day.
    totals = path_totals(edges_nonzero(edges).join(hours, DAY), vh, 4, keys)
    pop = F.try_divide(F.col("v_orig").cast("double") * _move_val(), F.col("total"))
    return paths_with_ends(edges, totals, vh, 4, keys).select(*keys, "origin", "via_1", "via_2", "destination", pop.alias("move_pop"))


def people_paths_by_hour(edges: DataFrame, visitor_numbers: DataFrame, depth: int = 4) -> DataFrame:
    """People per path in every hour from hourly influence: each hour is a network with its own visitors."""
    # Paths never leave their hour when the hour is part of the day they are chained on.
    hourly = edges.select("folder_name", F.substring("datetime", 1, 13).alias("date"), "origin", "destination", "influence")
    hour = F.lpad("hour", 2, "0")
    v = visitor_numbers.filter(F.col("hour").isNotNull()).select("folder_name", F.concat_ws(" ", "date", hour).alias("date"), "unique_id", F.col("visitor_number").alias("v"))
    return _people(hourly, shuffled(v), depth).select(
        "folder_name", F.substring("date", 1, 10).alias("date"), F.substring("date", 12, 2).cast("int").cast("string").alias("hour"),
        "stops", "origin", "via_1", "via_2", "destination", "move_pop")
