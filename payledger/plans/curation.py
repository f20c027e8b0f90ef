"""Curated payroll: raw staging to a trusted table, and a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payledger.operators.curation import check_rows, curate
from payledger.operators.identity import person_identity_clusters
from payledger.operators.keys import materialize
from payledger.operators.labels import label_harmonization


def curate_payroll(staging: DataFrame, branch: DataFrame, root: str) -> DataFrame:
    """Write the curated table and every bad row with its reason; return the former.

    They go to ``curated`` and ``quarantine`` under ``root``, a new folder for each run.
    """
    spark = staging.sparkSession
    checked = check_rows(staging, branch)
    checked.where("reason IS NOT NULL").drop("branch_id").write.mode("errorifexists").parquet(f"{root}/quarantine")
    labels = materialize(label_harmonization(staging))
    curate(checked, person_identity_clusters(staging), labels).write.mode("errorifexists").parquet(f"{root}/curated")
    return spark.read.parquet(f"{root}/curated")
