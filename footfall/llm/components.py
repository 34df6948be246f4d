"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of ``links`` (a, b: long, not null).

    Every round takes the smallest label among the neighbours, then the label of that label, so long chains shrink by
    half each time. Labels are written after each round, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    root = scratch_path(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both.write.parquet(f"{root}/links")
    both = spark.read.parquet(f"{root}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels.write.parquet(f"{root}/0")
    labels, n = spark.read.parquet(f"{root}/0"), 0
    while True:
        n += 1
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("new"))
        jumped = closer.join(labels.select(F.col("id").alias("new"), F.col("component").alias("far")), "new", "left")
        jumped.select("id", F.least("new", "far").alias("component"), (F.least("new", "far") < F.col("component")).alias("moved")).write.parquet(f"{root}/{n}")
        labels = spark.read.parquet(f"{root}/{n}")
        if labels.where("moved").isEmpty():
            return labels.select("id", "component")
        labels = labels.drop("moved")
