"""Helpers shared by the streaming jobs.

Every streaming job writes through ``foreachBatch`` into tables partitioned by (…, batch): a micro-batch that is
replayed after a restart (same batch id, same input offsets) overwrites exactly its own partitions, so the
output neither loses nor repeats rows. Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str]) -> None:
    """Write one micro-batch under (partition_cols..., batch=batch_id), replacing a replayed batch's partitions."""
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)))
    cols = [*partition_cols, BATCH_COL]
    if partition_cols:
        out = out.hint("rebalance", *partition_cols)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A streaming job's output table without its batch bookkeeping column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop(BATCH_COL)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (a drained run of a stream)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
