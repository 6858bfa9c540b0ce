"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# and splits skewed partitions (a popular street holds a large share of the
# listings); timestamps are wall-clock UTC without a zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flatwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write durable intermediate tables and their stores below it.  It must
    be set on the session; a machine-local default would not survive the loss
    of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc_dir = spark.sparkContext.getCheckpointDir()
        path = jsc_dir
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running flatwatch jobs")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/flatwatch/{name}/{uuid.uuid4().hex}"
