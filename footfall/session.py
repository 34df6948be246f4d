"""Session helpers: a local session for development and the shared checkpoint folder of a cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Python tasks run one per core; the small per-panel-day solves lose time when each task also starts a
# multi-threaded BLAS pool, so the numeric libraries are pinned to one thread per task. Set the same
# spark.executorEnv entries on a cluster session.
SINGLE_THREAD_BLAS = {
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "footfall") -> SparkSession:
    """A local session with the settings the jobs expect (UTC session zone, AQE on, UI off)."""
    builder = SparkSession.builder
    for key, value in SINGLE_THREAD_BLAS.items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach. Only when it is unset (a local
    development session) a fresh folder under the system temp directory is created and registered.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="footfall-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path of the checkpoint folder for one job's intermediate or streaming state."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
