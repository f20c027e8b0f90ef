"""The stored staging table: versioned Parquet, partitioned by period.

Each replacement writes a complete new version folder and then a commit
marker naming it; readers take the newest committed version. Nothing is
overwritten or deleted, a failed write leaves the current version in place,
and a run without rows writes nothing at all.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from payledger.sources.tables import STAGING_SCHEMA, empty_table

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest committed version under ``root``, if any."""
    commits, fs = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits))
    return names[-1] if names else None


def replace_staging(staging: DataFrame, root: str) -> bool:
    """Make ``staging`` the stored staging table under ``root``.

    Returns False, committing nothing, when ``staging`` has no rows. Files
    are written per period folder (``fecha=...``) after a rebalance on the
    period: adaptive execution cuts each period into tasks of the advisory
    size (a hot period is split, small ones are combined), so a period is
    neither funnelled through one task nor scattered over a small file from
    every task. Emptiness is read off
    the written folder rather than checked beforehand, so the rows are
    computed once.
    """
    spark = staging.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    base = root.rstrip("/")
    target = f"{base}/version={version}"
    staging.select(*STAGING_COLUMNS).hint("rebalance", "fecha").write.mode("errorifexists").partitionBy("fecha").parquet(target)
    written, fs = _fs(spark, target)
    if not any(s.isDirectory() for s in fs.listStatus(written)):
        # No period folder: the rows were empty. The folder was made by this
        # call under a fresh name, so it is removed again.
        fs.delete(written, True)
        return False
    marker, fs = _fs(spark, f"{base}/{_COMMITS}/{version}")
    fs.create(marker, False).close()
    return True


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The current stored staging table, columns in staging order; empty
    when nothing was ever committed."""
    version = current_version(spark, root)
    if version is None:
        return empty_table(spark, STAGING_SCHEMA)
    path = f"{root.rstrip('/')}/version={version}"
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)
