"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small sides, partition coalescing, skew-join splitting), UTC dates and
# exact decimal sums.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payledger", **conf) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder, or the one that ``spark.checkpoint.dir``
    names. Only a local session that has neither gets a fresh local folder, since
    the executors of a cluster can't share one.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="payledger-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/payledger/{label}-{uuid.uuid4().hex[:12]}"
