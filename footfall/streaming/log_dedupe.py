"""Load the beacon log stream into a clean table without exact repeated rows.

A repeat can arrive any time later, so the rows of each micro-batch are grouped with the stored rows they could repeat, and
only groups without a stored row are new. A repeat has the date and the load time of its first copy: stored rows of other
dates, or loaded before or after everything in the batch, are left out. The table is partitioned by date, so only the
days that the batch touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.streaming.common import BATCH_COL, path_exists, write_batch

LOG_COLUMNS = ["date", "datetime", "unit_id", "device_id", "rssi", "randomized", "loaded_at"]
LOG_SCHEMA = (
    "date string, datetime string, unit_id string, device_id string, rssi double, randomized string, "
    "loaded_at timestamp"
)


def new_rows(batch: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Rows of the batch not yet in the table (other batches only), one per distinct row."""
    rows = batch.select(*LOG_COLUMNS)
    spark = batch.sparkSession
    if not path_exists(spark, table_path):
        return rows.dropDuplicates()
    loaded = F.unix_micros("loaded_at")  # as a number, which no time zone can shift
    days = rows.groupBy("date").agg(F.min(loaded), F.max(loaded)).collect()
    first, last = min((d[1] for d in days if d[1] is not None), default=0), max((d[2] for d in days if d[2] is not None), default=0)
    stored = (
        spark.read.schema(LOG_SCHEMA + f", {BATCH_COL} int").parquet(table_path)
        .filter(F.col("date").isin([d[0] for d in days]) & (F.col(BATCH_COL) != F.lit(int(batch_id))))
        .filter(F.col("loaded_at").isNull() | F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    )
    both = rows.withColumn("stored", F.lit(False)).unionByName(stored.select(*LOG_COLUMNS, F.lit(True).alias("stored")))
    return both.groupBy(*LOG_COLUMNS).agg(F.max("stored").alias("stored")).filter(~F.col("stored")).drop("stored")


def start(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Start the dedupe load of a streaming beacon log into ``table_path`` (partitioned by date)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_rows(batch, table_path, batch_id), table_path, batch_id, ["date"])

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()
