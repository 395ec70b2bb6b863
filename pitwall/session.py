"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "pitwall", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive query execution re-plans joins at run time (broadcasting a side
    only once its measured size is under the threshold) and splits skewed
    shuffle partitions; the session time zone is pinned to UTC because the
    feeds carry UTC timestamps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    every executor can reach. Jobs fail rather than fall back to a folder that
    is local to one machine.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            found = None
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return found.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pitwall/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for plans that go on in several steps."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
