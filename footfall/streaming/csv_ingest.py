"""Ingest sensor CSV lines as they arrive, with the same rows and quarantine as the batch load.

The row logic is shared with :mod:`footfall.sources.beacon_csv`; each micro-batch writes its good rows
(partitioned by date and batch) and its bad lines (by batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.sources import beacon_csv
from footfall.streaming.common import write_batch

GOOD_SCHEMA = (
    "unit_id string, file_date string, datetime string, device_id string, rssi double, randomized string, "
    "date string, batch int"
)


def start(stream: DataFrame, log_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(beacon_csv.good_rows(batch), log_path, batch_id, ["date"])
        write_batch(beacon_csv.quarantine(batch), quarantine_path, batch_id, [])

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()


def read_rows(spark, log_path: str) -> DataFrame:
    return spark.read.schema(GOOD_SCHEMA).parquet(log_path).select(*beacon_csv.LOG_COLUMNS)
