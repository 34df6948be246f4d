"""Writers of job outputs.

Outputs are partitioned by date, and a rerun of some days replaces only those days. Spark's dynamic partition
overwrite commits the whole job at once and swaps the partitions present in the written rows; partitions that the rerun
covers but no longer fills are then overwritten with no rows. Rows are dealt out by partition with a rebalance hint, so
a small day is one file and a large one is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, pattern: str) -> dict[str, set[str]]:
    """Data file names in every existing folder that matches a glob pattern."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f for f in fs.globStatus(path) or [] if f.isDirectory()]
    return {f.getPath().toString(): {x.getPath().getName() for x in fs.listStatus(f.getPath())} for f in folders}


def _glob_text(value: str) -> str:
    return "".join(f"\\{c}" if c in "\\*?[]{}^," else c for c in str(value))


def days(df: DataFrame) -> list[dict[str, str]]:
    """The partitions that a run over all of ``df`` covers: one for each of its dates."""
    return [{"date": r[0]} for r in df.select("date").distinct().orderBy("date").collect() if r[0] is not None]


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | None = None, fmt: str = "parquet",
                      sort_cols: list[str] | None = None, covers: Iterable[dict[str, str]] = (), **options) -> None:
    """Write ``df`` partitioned by ``partition_cols`` (default date), replacing only the partitions written.

    ``covers`` names what this run recomputes, each item by the values of some partition columns, such as
    ``{"date": "2026-05-04"}``. Partitions of it that the run leaves without rows are emptied. All others stay.
    """
    cols = partition_cols or ["date"]
    spark = df.sparkSession
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    before = {}
    for part in covers:
        folders = (f"{c}={_glob_text(escape(str(part[c]))) if c in part else '*'}" for c in cols)
        before |= _files(spark, "/".join([_glob_text(path.rstrip("/")), *folders]))
    out = df.hint("rebalance", *cols)
    if sort_cols:
        out = out.sortWithinPartitions(*cols, *sort_cols)
    writer = out.write.mode("overwrite").format(fmt).options(**options)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*cols).save(path)
    for folder, names in before.items():
        if _files(spark, _glob_text(folder)).get(folder) == names:  # file names are new in every write
            empty = df.drop(*cols).limit(0)
            empty.write.mode("overwrite").format(fmt).options(**options).option("partitionOverwriteMode", "static").save(folder)


def with_year_month(df: DataFrame) -> DataFrame:
    """year = first 4 characters of date, month = first 7 (yyyy-MM), for year/month/date folder layouts."""
    return df.withColumn("year", F.substring("date", 1, 4)).withColumn("month", F.substring("date", 1, 7))


#: Spark's CSV writer trims values by default; ids must read back as they were.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_partitioned(df: DataFrame, path: str, covers: Iterable[dict[str, str]] = ()) -> None:
    """CSV with header under year=YYYY/month=YYYY-MM/date=YYYY-MM-DD; rewriting a date replaces only its folder."""
    write_partitioned(with_year_month(df), path, ["year", "month", "date"], fmt="csv", covers=covers, **CSV_OPTIONS)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_files(spark, _glob_text(path)))


def written_dates(spark: SparkSession, path: str, column: str = "date") -> DataFrame:
    """Distinct partition values already present under ``path`` (empty when nothing is written yet).

    Reads only partition folder names (a file listing), never the data files.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    values = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{column}="):
                values.append((name.split("=", 1)[1],))
    return spark.createDataFrame(values, f"{column} string")
