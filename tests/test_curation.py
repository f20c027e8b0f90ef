"""Curated payroll and its reports against SQL, and staging updates against full builds."""

import pytest
from pyspark.sql import functions as F

from payledger.operators import curation
from payledger.operators.backfill import build_staging
from payledger.operators.ingest import extract_payroll
from payledger.plans import increment, jobs
from payledger.plans.curation import curate_payroll
from payledger.sources.staging_store import read_staging
from payledger.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows, table_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_curated_rows_and_reports_match_sql(spark, dataset, tmp_path):
    folder, root = table_dir(dataset), str(tmp_path / "run")
    staging = read_table(spark, folder, "staging_payroll")
    curated = curate_payroll(staging, read_table(spark, folder, "branch"), root)
    con = duck(folder)
    con.execute(f"CREATE VIEW curated_payroll AS FROM read_parquet('{root}/curated/*.parquet')")
    for name, job in {"person_identity_clusters": jobs.person_identity_clusters, "label_harmonization": jobs.label_harmonization}.items():
        job(spark, folder).write.parquet(f"{root}/{name}")
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{root}/{name}/*.parquet')")
    assert_same_rows(rows_of(curated), sql_rows(con, curation.CURATED_PAYROLL_SQL))
    assert curated.select("fecha", "nombres", "apellidos").distinct().count() == curated.count() > 0
    for report, sql in (
        (curation.time_in_post, curation.TIME_IN_POST_SQL),
        (curation.gender_pay_gap, curation.GENDER_PAY_GAP_SQL),
    ):
        found = rows_of(report(curated))
        assert found
        assert_same_rows(found, sql_rows(con, sql))
    set_aside = spark.read.parquet(f"{root}/quarantine")
    assert {r.reason for r in set_aside.select("reason").distinct().collect()} <= {"branch", "division", "department", "position"}
    assert 0 < set_aside.count() < staging.count()



@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_updated_staging_equals_a_full_build(spark, dataset, tmp_path, monkeypatch):
    folder, root = table_dir(dataset), str(tmp_path)
    listing, cells = read_table(spark, folder, "workbook_files"), read_table(spark, folder, "sheet_cells")
    early = listing.where(F.col("modified_at") < "2025-10-01")

    increment.update_staging(early, cells, root)
    before = rows_of(read_staging(spark, f"{root}/staging"))
    assert_same_rows(before, rows_of(build_staging(extract_payroll(early, cells))))

    # An update that stops just before its last step is run again.
    with monkeypatch.context() as broken:
        broken.setattr(increment, "add_write", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            increment.update_staging(listing, cells, root)
    changes = increment.update_staging(listing, cells, root)
    after = rows_of(read_staging(spark, f"{root}/staging"))
    assert_same_rows(after, rows_of(build_staging(extract_payroll(listing, cells))))

    staged = changes.drop("change", "old_genero", "old_fecha_contratacion")
    assert_same_rows(rows_of(staged), after - before)
    updated = changes.where("change = 'updated'")
    undone = updated.withColumns({"genero": F.col("old_genero"), "fecha_contratacion": F.col("old_fecha_contratacion")})
    assert_same_rows(rows_of(undone.select(staged.columns)), before - after)

    assert increment.update_staging(listing, cells, root).count() == 0
    assert rows_of(read_staging(spark, f"{root}/staging")) == after
