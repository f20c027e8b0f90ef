"""Named jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (staging, model loads, the whole run) write under a fresh
folder inside the cluster's shared checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import (
    backfill,
    clean,
    costs,
    curation,
    dimensions,
    facts,
    history,
    identity,
    inference,
    ingest,
    labels,
    people,
    quality,
)
from payledger.operators.keys import materialize, with_sequential_ids
from payledger.operators.people import full_name
from payledger.plans.curation import curate_payroll
from payledger.plans.increment import update_staging
from payledger.plans.model import ModelBuild, ModelStore, load_model, refresh_model
from payledger.plans.pipeline import LoadPaths, run_payroll_load as run_load
from payledger.session import new_run_dir
from payledger.sources.staging_store import read_staging, replace_staging
from payledger.sources.tables import SEED_TABLES, read_table, seed_tables
from payledger.sources.workbooks import decode_files, sheet_rows, unreadable_files


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging_payroll")


def _model(spark: SparkSession, folder: str) -> ModelBuild:
    return ModelBuild(
        _staging(spark, folder), read_table(spark, folder, "branch"), seed_tables(spark, folder)
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.discover_files(read_table(spark, folder, "workbook_files"))


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.scan_workbooks(read_table(spark, folder, "sheet_cells"), _files(spark, folder))


def _layouts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.workbook_layouts(_scan(spark, folder))


def _conformed(spark: SparkSession, folder: str) -> DataFrame:
    scan = _scan(spark, folder)
    return ingest.conform_rows(scan, ingest.workbook_layouts(scan))


def _extracted(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.filter_extracted(_conformed(spark, folder))


# Ingest -----------------------------------------------------------------


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder)


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(spark, folder)


def header_detect(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.header_rows(_layouts(spark, folder))


def header_canonicalize(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.canonical_headers(_layouts(spark, folder))


def schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    return _conformed(spark, folder)


def salary_clean(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.salary_clean(_conformed(spark, folder))


def required_names_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.required_names_filter(_conformed(spark, folder))


def period_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.period_from_filename(_files(spark, folder))


def extract_payroll(spark: SparkSession, folder: str) -> DataFrame:
    return _extracted(spark, folder)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every workbook: written as a table, then read back."""
    scan = _scan(spark, folder)
    return materialize(ingest.ingest_audit(_files(spark, folder), scan, materialize(ingest.workbook_layouts(scan))))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_files(read_table(spark, folder, "workbook_bytes"), first_sheet_only=True)


def workbook_decode(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of every workbook that is stored as bytes."""
    return sheet_rows(_decoded(spark, folder)).select("path", "row_index", "cells")


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Why each unreadable workbook can't be read."""
    return unreadable_files(_decoded(spark, folder))


# Cleaning and backfill ----------------------------------------------------


def branch_default(spark: SparkSession, folder: str) -> DataFrame:
    return clean.branch_default(_extracted(spark, folder))


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return clean.null_sentinels(_extracted(spark, folder))


def numeric_coerce(spark: SparkSession, folder: str) -> DataFrame:
    return clean.numeric_coerce(_extracted(spark, folder))


def excel_serial_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.excel_serial_dates(_extracted(spark, folder))


def multi_format_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.multi_format_dates(_extracted(spark, folder))


def gender_master(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.gender_master(_extracted(spark, folder))


def hire_date_master(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.hire_date_master(_extracted(spark, folder))


def gender_backfill(spark: SparkSession, folder: str) -> DataFrame:
    extracted = _extracted(spark, folder)
    return backfill.gender_backfill(extracted, backfill.gender_master(extracted))


def hire_date_backfill(spark: SparkSession, folder: str) -> DataFrame:
    extracted = _extracted(spark, folder)
    return backfill.hire_date_backfill(extracted, backfill.hire_date_master(extracted))


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging from the workbooks, replace the stored table, return it.

    The extracted rows are written once, since both lookups and the typed
    rows read them.
    """
    path = new_run_dir(spark, "staging") + "/staging"
    replace_staging(backfill.build_staging(materialize(_extracted(spark, folder))), path)
    return read_staging(spark, path)


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a stored staging table with the staged rows, then offer an
    empty replacement, which leaves it in place; return the stored table."""
    root = new_run_dir(spark, "staging") + "/staging"
    staging = _staging(spark, folder)
    replace_staging(staging, root)
    replace_staging(staging.where(F.lit(False)), root)
    return read_staging(spark, root)


def staging_increment(spark: SparkSession, folder: str, arrived_from: str = "2025-10-01") -> DataFrame:
    """Stage the workbooks that came before a day, then bring staging up to date with
    the others; the rows which that added or changed."""
    root = new_run_dir(spark, "increment")
    listing, cells = read_table(spark, folder, "workbook_files"), read_table(spark, folder, "sheet_cells")
    update_staging(listing.where(F.col("modified_at") < F.to_timestamp(F.lit(f"{arrived_from} 00:00:00+00:00"))), cells, root)
    return update_staging(listing, cells, root)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The tables a model load reads (staging, branch and the seeded
    dimension tables) with their row counts, one aggregate per table so an
    empty table still has its row."""
    names = ("staging_payroll", "branch", *sorted(set(SEED_TABLES.values())))
    counts = [
        read_table(spark, folder, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows")
        for name in names
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged full name with a sequential id in name order, numbered
    from range partitions and their offsets."""
    names = (
        _staging(spark, folder)
        .select(full_name().alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return with_sequential_ids(names, ["name"])


# People ---------------------------------------------------------------------


def gender_code(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gender_codes(_staging(spark, folder))


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    return people.latest_record(_staging(spark, folder))


def current_category(spark: SparkSession, folder: str) -> DataFrame:
    return people.current_category(_staging(spark, folder))


def last_known_gender(spark: SparkSession, folder: str) -> DataFrame:
    return people.last_known_gender(_staging(spark, folder))


def earliest_hire_date(spark: SparkSession, folder: str) -> DataFrame:
    return people.earliest_hire_date(_staging(spark, folder))


def active_flag(spark: SparkSession, folder: str) -> DataFrame:
    return people.active_flag(_staging(spark, folder))


def employee(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).employee


def attach_employee(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return people.attach_employee(model.staging, model.employee).select(
        "source_file", "source_row", "fecha", "employee_id"
    )


# Reports on staging ------------------------------------------------------------


def headcount_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return quality.headcount_by_period(_staging(spark, folder))


def approx_headcount_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_headcount_by_branch(_staging(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_salary_quantiles(_staging(spark, folder))


def joiners_and_leavers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.joiners_and_leavers(_staging(spark, folder))


def salary_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.salary_changes(_staging(spark, folder))


def gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gender_conflicts(_staging(spark, folder))


def namesake_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namesake_clashes(_staging(spark, folder))


def duplicate_person_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_person_months(_staging(spark, folder))


def hire_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hire_date_conflicts(_staging(spark, folder))


def payroll_cost_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return costs.payroll_cost_bridge(_staging(spark, folder))


def salary_band_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return costs.salary_band_outliers(_staging(spark, folder))


def label_harmonization(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_harmonization(_staging(spark, folder))


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.person_identity_clusters(_staging(spark, folder))


def gender_inference(spark: SparkSession, folder: str) -> DataFrame:
    return inference.gender_inference(_staging(spark, folder))


def curated_payroll(spark: SparkSession, folder: str) -> DataFrame:
    return curate_payroll(_staging(spark, folder), read_table(spark, folder, "branch"), new_run_dir(spark, "curated"))


def time_in_post(spark: SparkSession, folder: str) -> DataFrame:
    return curation.time_in_post(curated_payroll(spark, folder))


def gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    return curation.gender_pay_gap(curated_payroll(spark, folder))


# Dimensions -------------------------------------------------------------------


def dim_division(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).division


def dim_type_employee(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).type_employee


def dim_position(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).position


def payroll_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).payroll


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).department


def department_position(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).department_position


def resolve_org_keys(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return dimensions.resolve_org_keys(model.staging, model.lookup)


def unresolved_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return dimensions.unresolved_rows(
        model.staging, model.branch, model.division, model.department, model.position
    )


# History and facts ----------------------------------------------------------------


def previous_position(spark: SparkSession, folder: str) -> DataFrame:
    return history.previous_position(_model(spark, folder).monthly_posts)


def spell_numbering(spark: SparkSession, folder: str) -> DataFrame:
    return history.spell_numbering(_model(spark, folder).monthly_posts)


def spell_collapse(spark: SparkSession, folder: str) -> DataFrame:
    return history.spell_collapse(_model(spark, folder).monthly_posts)


def spell_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    spells = history.employee_spells(_model(spark, folder).monthly_posts)
    return spells.select("employee_id", "start_date", "end_date")


def employee_position_history(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).employee_position_history


def position_spells(spark: SparkSession, folder: str) -> DataFrame:
    return history.position_spells(_staging(spark, folder))


def returns_to_former_post(spark: SparkSession, folder: str) -> DataFrame:
    return history.returns_to_former_post(history.position_spells(_staging(spark, folder)))


def title_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.title_transitions(history.position_spells(_staging(spark, folder)))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return facts.point_in_time_join(model.rows_by_name, model.employee, model.employee_position_history)


def payroll_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).payroll_detail


def payroll_cost_by_division(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return facts.payroll_cost_by_division(
        model.payroll_detail,
        model.payroll,
        model.employee_position_history,
        model.department_position,
        model.department,
        model.division,
    )


# Loads ---------------------------------------------------------------------------


def _table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table")) for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))


def load_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging into a fresh model store; row counts per table."""
    store = ModelStore(spark, new_run_dir(spark, "model"), seed_tables(spark, folder))
    tables = load_model(_staging(spark, folder), read_table(spark, folder, "branch"), store)
    return _table_counts(tables)


def model_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load up to December 2025, then all staging, into one store; the
    position history after the second load."""
    return _reloaded_store(spark, folder).read("employee_position_history")


def _loaded_store(spark: SparkSession, folder: str, cutoff: str = "2025-12-31") -> ModelStore:
    """A fresh store loaded with the staged periods up to ``cutoff``."""
    store = ModelStore(spark, new_run_dir(spark, "reload"), seed_tables(spark, folder))
    early = _staging(spark, folder).where(F.col("fecha") <= F.lit(cutoff).cast("date"))
    load_model(early, read_table(spark, folder, "branch"), store)
    return store


def _reloaded_store(spark: SparkSession, folder: str) -> ModelStore:
    store = _loaded_store(spark, folder)
    load_model(_staging(spark, folder), read_table(spark, folder, "branch"), store)
    return store


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load up to December 2025, then refresh from all staging; the position history."""
    store = _loaded_store(spark, folder)
    tables = refresh_model(_staging(spark, folder), read_table(spark, folder, "branch"), store)
    return tables["employee_position_history"]


def open_spell_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    hist = _reloaded_store(spark, folder).read("employee_position_history")
    open_spells = hist.where(F.col("end_date").isNull())
    counts = open_spells.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("open_spells"),
        F.min("start_date").alias("first_open_start"),
        F.max("start_date").alias("last_open_start"),
    )
    return counts.where(F.col("open_spells") >= 2)


def run_payroll_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly job over the listed workbooks, into a fresh folder."""
    paths = LoadPaths(new_run_dir(spark, "run"))
    return run_load(
        read_table(spark, folder, "workbook_files"),
        read_table(spark, folder, "sheet_cells"),
        read_table(spark, folder, "branch"),
        seed_tables(spark, folder),
        paths,
    )
