"""Ingest and cleaning jobs against SQL that states their results."""

import pytest

from payledger.operators import ingest_sql as q
from payledger.plans import jobs
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows, table_dir

CASES = {
    "file_discovery": (jobs.file_discovery, q.FILE_DISCOVERY_SQL),
    "workbook_scan": (jobs.workbook_scan, q.WORKBOOK_SCAN_SQL),
    "header_detect": (jobs.header_detect, q.HEADER_DETECT_SQL),
    "header_canonicalize": (jobs.header_canonicalize, q.HEADER_CANONICALIZE_SQL),
    "schema_conform": (jobs.schema_conform, q.SCHEMA_CONFORM_SQL),
    "salary_clean": (jobs.salary_clean, q.SALARY_CLEAN_SQL),
    "required_names_filter": (jobs.required_names_filter, q.REQUIRED_NAMES_FILTER_SQL),
    "period_from_filename": (jobs.period_from_filename, q.PERIOD_FROM_FILENAME_SQL),
    "extract_payroll": (jobs.extract_payroll, q.EXTRACT_PAYROLL_SQL),
    "ingest_audit": (jobs.ingest_audit, q.INGEST_AUDIT_SQL),
    "branch_default": (jobs.branch_default, q.BRANCH_DEFAULT_SQL),
    "null_sentinels": (jobs.null_sentinels, q.NULL_SENTINELS_SQL),
    "numeric_coerce": (jobs.numeric_coerce, q.NUMERIC_COERCE_SQL),
    "excel_serial_dates": (jobs.excel_serial_dates, q.EXCEL_SERIAL_DATES_SQL),
    "multi_format_dates": (jobs.multi_format_dates, q.MULTI_FORMAT_DATES_SQL),
    "gender_master": (jobs.gender_master, q.GENDER_MASTER_SQL),
    "hire_date_master": (jobs.hire_date_master, q.HIRE_DATE_MASTER_SQL),
    "gender_backfill": (jobs.gender_backfill, q.GENDER_BACKFILL_SQL),
    "hire_date_backfill": (jobs.hire_date_backfill, q.HIRE_DATE_BACKFILL_SQL),
    "build_staging": (jobs.build_staging, q.BUILD_STAGING_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, dataset, name):
    job, sql = CASES[name]
    folder = table_dir(dataset)
    actual = rows_of(job(spark, folder))
    expected = sql_rows(duck(folder), sql)
    assert_same_rows(actual, expected)
