"""The monthly job: landing folder to staging to the relational model.

discover -> scan first sheets -> detect and canonicalise headers -> conform
-> filter -> audit -> lookups -> typed staging -> replace staging -> load
the nine tables. The period is derived from the file name before the
lookups, because they choose the latest row by period.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger import rules
from payledger.operators import backfill, ingest
from payledger.operators.keys import materialize
from payledger.plans.model import ModelStore, load_model
from payledger.sources.staging_store import read_staging, replace_staging
from payledger.sources.workbooks import (
    decode_workbooks,
    folder_path,
    list_folder,
    sheet_rows,
    unreadable_files,
)


@dataclass
class LoadPaths:
    """Where one deployment keeps its outputs; each run's audit goes to its
    own folder."""

    root: str
    run_id: str = field(default_factory=lambda: f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")

    @property
    def audit(self) -> str:
        return f"{self.root}/ingest_audit/run={self.run_id}"

    @property
    def unreadable(self) -> str:
        return f"{self.root}/unreadable_workbooks/run={self.run_id}"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def model(self) -> str:
        return f"{self.root}/model"


def run_payroll_load(
    listing: DataFrame,
    sheet_cells: DataFrame,
    branch: DataFrame,
    seed: dict[str, DataFrame],
    paths: LoadPaths,
    folder: str = rules.LANDING_FOLDER,
    pattern: str = rules.WORKBOOK_GLOB,
) -> DataFrame:
    """Run the whole job and return a report: one row per written table
    with its row count after the run.

    ``listing`` is the landing folder's file list (path, size_bytes,
    modified_at) and ``sheet_cells`` the decoded workbook rows, e.g. from
    ``payledger.sources.workbooks``. When no file yields rows the stored
    staging table is kept and the model is loaded from it.
    """
    spark = listing.sparkSession
    files = ingest.discover_files(listing, folder, pattern)
    scan = ingest.scan_workbooks(sheet_cells, files)
    layouts = materialize(ingest.workbook_layouts(scan))  # one row per file
    ingest.ingest_audit(files, scan, layouts).write.mode("errorifexists").parquet(paths.audit)

    # Written once: both lookups and the typed rows read the extracted rows.
    extracted = materialize(ingest.filter_extracted(ingest.conform_rows(scan, layouts)))
    replace_staging(backfill.build_staging(extracted), paths.staging)
    staging = read_staging(spark, paths.staging)

    store = ModelStore(spark, paths.model, seed)
    load_model(staging, branch, store)
    return load_report(spark, paths, store)


def run_folder_load(
    spark: SparkSession,
    folder: str,
    branch: DataFrame,
    seed: dict[str, DataFrame],
    paths: LoadPaths,
    pattern: str = rules.WORKBOOK_GLOB,
) -> DataFrame:
    """Run the whole job on the ``.xlsx`` workbooks in ``folder``.

    Every workbook's first sheet is decoded once. Damaged ones add no rows and show in
    the audit; why they can't be read is written beside it.
    """
    decoded = materialize(decode_workbooks(spark, folder, pattern, first_sheet_only=True))
    unreadable_files(decoded).write.mode("errorifexists").parquet(paths.unreadable)
    return run_payroll_load(
        list_folder(spark, folder), sheet_rows(decoded), branch, seed, paths, folder_path(spark, folder), pattern
    )


def load_report(spark: SparkSession, paths: LoadPaths, store: ModelStore) -> DataFrame:
    """Row counts of the audit, staging and model tables, as a DataFrame."""
    parts = [
        spark.read.parquet(paths.audit).select(F.lit("ingest_audit").alias("table")),
        read_staging(spark, paths.staging).select(F.lit("staging").alias("table")),
    ]
    for name, table in store.tables().items():
        parts.append(table.select(F.lit(name).alias("table")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
