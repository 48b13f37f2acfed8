"""Spark session and shared storage helpers.

Every job that cuts lineage or writes an intermediate table does so under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a local
session without that setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", app: str = "sessionrec", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off, Arrow on.

    ``master=None`` keeps the master, the shuffle partitions and the driver
    memory given by spark-submit.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    sizes = {} if master is None else {"spark.driver.memory": driver_memory,
                                       "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    for key, value in (sizes | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whatever their working directory.

    Zips the package once per Spark context and adds it with ``addPyFile``,
    which distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sessionrec_shipped", False):
        return
    # One task is one core: keep each Python worker's BLAS to one thread, or
    # concurrent tasks oversubscribe the executor's cores.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="sessionrec-pkg-"), "sessionrec"),
                                  "zip", os.path.dirname(package_dir), "sessionrec")
    sc.addPyFile(archive)
    sc._sessionrec_shipped = True


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  A local session without that
    setting gets a fresh private folder; a cluster session without it is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="sessionrec-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def standing_path(spark: SparkSession, name: str, folder: str) -> str:
    """Where a job keeps its output for the input tables in ``folder``: the same place on every run.

    It lies in the folder that ``spark.checkpoint.dir`` names, or in the private
    one of a local session without that setting.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(shared or work_dir(spark)).rstrip('/')}/{name}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of an executor, unlike a cached or
    locally checkpointed frame.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def report(message: str, **values) -> None:
    """Log a job's figure (row counts, statistics, metrics) on the ``sessionrec`` logger."""
    import logging

    details = ", ".join(f"{k}={v}" for k, v in values.items())
    logging.getLogger("sessionrec").info("%s%s", message, f": {details}" if details else "")
