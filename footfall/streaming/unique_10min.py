"""Keep 10-minute unique-device counts per unit up to date while the beacon log arrives as a stream.

Each micro-batch appends its distinct (unit, date, bucket, device) keys and recounts the buckets of the dates it touched
from all keys stored for them, replacing those dates in the count table. There is no watermark: a row counts however late
it comes, and a wrongly dated row cannot shut out others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.timefmt import minute_floor
from footfall.sources.config import broadcastable
from footfall.sources.sinks import write_partitioned
from footfall.streaming.common import BATCH_COL, write_batch

KEY_SCHEMA = f"unit_id string, bucket string, device string, date string, {BATCH_COL} int"


def kept_keys(stream: DataFrame, unit_cfg: DataFrame) -> DataFrame:
    """(unit_id, date, bucket, device) of kept rows: configured unit, randomised MAC, signal under the cut-off."""
    cut = unit_cfg.select("unit_id", "rssi_fx").distinct()
    kept = (
        stream.filter((F.col("randomized") == F.lit("1")) & F.col("rssi").isNotNull())
        .join(broadcastable(cut), "unit_id")
        .filter(F.col("rssi") <= F.col("rssi_fx"))
    )
    return kept.select("unit_id", "date", minute_floor("datetime", 10).alias("bucket"), F.col("device_id").alias("device"))


def recount(spark, key_path: str, count_path: str, dates: list[str]) -> None:
    keys = spark.read.schema(KEY_SCHEMA).parquet(key_path).filter(F.col("date").isin(dates))
    keys = keys.select("unit_id", "date", "bucket", "device").distinct()
    counts = keys.groupBy("unit_id", "date", "bucket").agg(F.count(F.lit(1)).alias("n"))
    write_partitioned(counts, count_path, ["date"])


def start(stream: DataFrame, unit_cfg: DataFrame, key_path: str, count_path: str, checkpoint: str) -> StreamingQuery:
    keys = kept_keys(stream, unit_cfg)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        dates = [r[0] for r in batch.select("date").distinct().collect()]
        if dates:
            write_batch(batch, key_path, batch_id, ["date"])
            recount(batch.sparkSession, key_path, count_path, dates)
        batch.unpersist()

    return keys.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()


def read_counts(spark, count_path: str) -> DataFrame:
    return spark.read.schema("unit_id string, bucket string, n long, date string").parquet(count_path).select(
        "unit_id", "date", "bucket", "n"
    )
