"""Which tasks of a restartable job are finished.

A job marks its tasks as begun before it replaces any of their outputs and as finished after the last one is written.
A run that stops midway leaves them begun, and the next run does them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources import sinks


def mark(tasks: DataFrame, path: str, finished: bool) -> None:
    """Add the present state of ``tasks`` to the ledger under ``path``; its columns are the key of a task."""
    state = tasks.distinct().withColumn("finished", F.lit(finished)).withColumn("marked_at", F.current_timestamp())
    state.coalesce(1).write.mode("append").parquet(path)


def pending(tasks: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The rows of ``tasks`` whose last mark isn't 'finished'."""
    spark = tasks.sparkSession
    if not sinks.exists(spark, path):
        return tasks
    last = spark.read.parquet(path).groupBy(*keys).agg(F.max_by("finished", "marked_at").alias("finished"))
    return tasks.join(last.filter("finished").select(*keys), keys, "left_anti")
