"""Influence networks as pairs of CSV files for downstream tools.

``{out}/{project}/intermediate/{daily|hourly}/{date}_causality.csv`` holds the edges of a day and
``{date}_centrality.csv`` its popular-area scores; hourly files hold all hours of the day. Spark writes the files of all
projects and days in one job to a new folder, and each is then renamed to its place, which replaces the file of an
earlier run at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.network import degree_centrality

#: File name endings, their columns as downstream tools name them, and the columns of a network they hold.
LAYOUTS = {
    "causality": {"date": "at", "ORIGIN": "origin", "DESTINATION": "destination", "移動影響量": "value"},
    "centrality": {"date": "at", "unique_id": "origin", "人気エリア": "value"},
}
KINDS = {"causality": "edge", "centrality": "centrality"}
FOLDERS = ["folder_name", "t_unit", "day"]
#: Every text is quoted, with quotes doubled, so ids come back as they were.
CSV = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scored_network(edges: DataFrame, t_unit: str) -> DataFrame:
    """(t_unit, folder_name, at, kind, origin, destination, value): edges with the scores of their places.

    ``edges`` has its day or hour as ``at``; every project and ``at`` is a network of its own.
    """
    rows = edges.select("folder_name", "at", F.lit("edge").alias("kind"), "origin", "destination", F.col("influence").alias("value"))
    scores = degree_centrality(edges.withColumnRenamed("at", "date"))
    scores = scores.select("folder_name", F.col("date").alias("at"), F.lit("centrality").alias("kind"), F.col("unique_id").alias("origin"), F.col("unique_id").alias("destination"), F.col("score").alias("value"))
    return rows.unionByName(scores).select(F.lit(t_unit).alias("t_unit"), "*")


def write_network_files(network: DataFrame, out: str) -> None:
    """Write the pair of files of every project and day in a :func:`scored_network`; pairs of other days stay."""
    spark = network.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path
    staging = f"{out}/_new-{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, columns in LAYOUTS.items():
        rows = network.filter(F.col("kind") == KINDS[name]).withColumn("day", F.substring("at", 1, 10))
        rows = rows.select(*FOLDERS, *[F.col(c).alias(title) for title, c in columns.items()])
        # One task holds all rows of a project and day: as many as it has pairs of places, times 24. The number of tasks is
        # given, as Spark would join them into few by their bytes, and the time goes into the many small files.
        rows = rows.repartition(tasks, *FOLDERS).sortWithinPartitions(*FOLDERS, *list(columns)[:-1])
        rows.write.partitionBy(*FOLDERS).options(**CSV).csv(f"{staging}/{name}")
    files = fs_path(staging).getFileSystem(conf)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs.Options, "Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs.Options, "Rename").OVERWRITE
    there: dict[str, set[str]] = {}  # file names in each folder before this run
    for status in files.globStatus(fs_path(f"{staging}/*/*/*/*/part-*")):
        part = status.getPath()
        *_, name, project, t_unit, day, _ = part.toString().split("/")
        project, t_unit, day = (p.split("=", 1)[1] for p in (project, t_unit, day))
        folder, file = f"{out}/{project}/intermediate/{t_unit}", f"{day}_{name}.csv"
        if folder not in there:
            files.mkdirs(fs_path(folder))
            there[folder] = {x.getPath().getName() for x in files.listStatus(fs_path(folder))}
        # Replacing a file takes far longer than a plain rename on some stores, so only files that are there are replaced.
        if file in there[folder]:
            context.rename(part, fs_path(f"{folder}/{file}"), overwrite)
        elif not files.rename(part, fs_path(f"{folder}/{file}")):
            raise OSError(f"{folder}/{file} can't be written")
    files.delete(fs_path(staging), True)  # made above


def _decoded(text: Column) -> Column:
    """A text with its %XX escapes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _read(spark: SparkSession, paths: str, name: str) -> DataFrame:
    columns = LAYOUTS[name]
    schema = ", ".join(f"`{title}` string" for title in columns)
    # An empty id is a text like any other, so no text stands for null; a missing id comes back empty.
    rows = spark.read.schema(schema).options(**CSV, enforceSchema="false", multiLine="true", mode="FAILFAST", nullValue="\0").csv(paths)
    path = F.split("_metadata.file_path", "/")
    project = _decoded(_decoded(F.element_at(path, -4)))  # escaped once as a folder name and once as part of an address
    ends = {c: F.col(f"`{title}`") for title, c in columns.items()}
    return rows.select(F.element_at(path, -2).alias("t_unit"), project.alias("folder_name"), ends["at"].alias("at"), F.lit(KINDS[name]).alias("kind"),
                       ends["origin"].alias("origin"), ends.get("destination", ends["origin"]).alias("destination"), F.nullif(ends["value"], F.lit("")).cast("double").alias("value"))


def read_network_files(spark: SparkSession, out: str, t_unit: str = "*", day: str = "*", project: str = "*") -> DataFrame:
    """The networks written under ``out``, typed, in the columns of :func:`scored_network`.

    ``t_unit``, ``day`` and ``project`` (its folder) choose files; a choice without files is an error.
    """
    edges, scores = (_read(spark, f"{out}/{project}/intermediate/{t_unit}/{day}_{name}.csv", name) for name in LAYOUTS)
    return edges.unionByName(scores)
