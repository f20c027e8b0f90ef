"""Whole loads over the test tables: repeatable, insert-only, keys unique,
foreign keys resolvable, and independent of partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payledger.operators.keys import with_sequential_ids
from payledger.plans import jobs
from payledger.plans.model import ModelStore, load_model
from payledger.plans.pipeline import LoadPaths, run_payroll_load
from payledger.session import new_run_dir
from payledger.sources.tables import read_table, seed_tables
from tests.conftest import rows_of, table_dir

KEYS = {
    "division": ["name"],
    "type_employee": ["description"],
    "department": ["branch_id", "division_id", "name"],
    "position": ["name"],
    "department_position": ["department_id", "position_id"],
    "employee": ["name"],
    "employee_position_history": ["employee_id", "start_date"],
    "payroll": ["payroll_date"],
    "payroll_detail": ["payroll_id", "employee_id"],
}


@pytest.fixture(scope="module")
def loaded(spark):
    folder = table_dir("sf0.01")
    store = ModelStore(spark, new_run_dir(spark, "loads"), seed_tables(spark, folder))
    staging = read_table(spark, folder, "staging_payroll")
    branch = read_table(spark, folder, "branch")
    first = {k: v.count() for k, v in load_model(staging, branch, store).items()}
    return store, staging, branch, first


def test_repeated_load_adds_nothing(loaded):
    store, staging, branch, first = loaded
    second = {k: v.count() for k, v in load_model(staging, branch, store).items()}
    assert second == first


def test_keys_and_ids_unique(loaded):
    store, *_ = loaded
    for name, key in KEYS.items():
        df = store.read(name)
        assert df.groupBy(*key).count().where("count > 1").count() == 0, name
        if "id" in df.columns:
            assert df.select("id").distinct().count() == df.count(), name


def test_foreign_keys_resolve(loaded):
    store, *_ = loaded
    t = store.tables()
    emp, hist, dp, det = t["employee"], t["employee_position_history"], t["department_position"], t["payroll_detail"]
    assert emp.join(dp, emp.department_position_id == dp.id, "left_anti").count() == 0
    assert hist.join(emp, hist.employee_id == emp.id, "left_anti").count() == 0
    assert hist.join(dp, hist.department_position_id == dp.id, "left_anti").count() == 0
    spell_of = hist.select(F.col("id").alias("employee_position_history_id"), F.col("employee_id"))
    assert det.join(spell_of, ["employee_position_history_id", "employee_id"], "left_anti").count() == 0
    assert det.join(t["payroll"], det.payroll_id == t["payroll"].id, "left_anti").count() == 0


def test_fresh_load_spells_tile_time(loaded):
    store, *_ = loaded
    hist = store.read("employee_position_history")
    open_per_employee = hist.where(F.col("end_date").isNull()).groupBy("employee_id").count()
    assert open_per_employee.where("count <> 1").count() == 0
    assert open_per_employee.count() == hist.select("employee_id").distinct().count()
    w = Window.partitionBy("employee_id").orderBy("start_date")
    nxt = hist.withColumn("next_start", F.lead("start_date").over(w))
    assert nxt.where(F.col("next_start").isNotNull() & (F.date_add("end_date", 1) != F.col("next_start"))).count() == 0


def test_reload_keeps_old_rows_and_repeats_to_nothing(spark):
    folder = table_dir("sf0.01")
    store = jobs._reloaded_store(spark, folder)
    before = store.read("employee_position_history").count()
    load_model(read_table(spark, folder, "staging_payroll"), read_table(spark, folder, "branch"), store)
    assert store.read("employee_position_history").count() == before
    hist = store.read("employee_position_history")
    assert hist.select("id").distinct().count() == before
    assert hist.groupBy("employee_id", "start_date").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = table_dir("sf0.01")
    expected = rows_of(jobs.employee_position_history(spark, folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows_of(jobs.employee_position_history(spark, folder)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_whole_run_writes_every_table(spark):
    folder = table_dir("sf0.01")
    paths = LoadPaths(new_run_dir(spark, "whole-run"))
    report = run_payroll_load(
        read_table(spark, folder, "workbook_files"),
        read_table(spark, folder, "sheet_cells"),
        read_table(spark, folder, "branch"),
        seed_tables(spark, folder),
        paths,
    )
    counts = {r.table: r.rows for r in report.collect()}
    assert set(counts) == {"ingest_audit", "staging", *KEYS}
    assert counts["staging"] == jobs.extract_payroll(spark, folder).count()
    assert counts["employee"] > 0 and counts["payroll_detail"] > 0


def test_staging_replace_keeps_table_when_no_rows(spark):
    from payledger.sources.staging_store import current_version, read_staging, replace_staging

    folder = table_dir("sf0.001")
    root = new_run_dir(spark, "staging-store")
    staging = read_table(spark, folder, "staging_payroll")
    assert read_staging(spark, root).count() == 0
    assert replace_staging(staging, root)
    first = current_version(spark, root)
    assert read_staging(spark, root).count() == staging.count()
    assert not replace_staging(staging.where(F.lit(False)), root)
    assert current_version(spark, root) == first
    smaller = staging.where(F.col("fecha") <= F.lit("2025-06-30").cast("date"))
    assert replace_staging(smaller, root)
    assert current_version(spark, root) != first
    assert rows_of(read_staging(spark, root)) == rows_of(smaller)


def test_unfinished_writes_are_never_read(spark):
    seed = seed_tables(spark, table_dir("sf0.001"))
    store = ModelStore(spark, new_run_dir(spark, "stopped"), seed)
    unfinished = f"{store.path('division')}/write=stopped"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        seed["division"].write.parquet(unfinished)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert spark.read.parquet(unfinished).count() == seed["division"].count()
    store.append("division", seed["division"].where(F.lit(False)))
    assert rows_of(store.read("division")) == rows_of(seed["division"])


def test_ids_follow_the_order_over_many_partitions(spark):
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("key"))
    numbered = with_sequential_ids(rows, ["key"], start=10)
    assert numbered.where("id != key + 11").count() == 0 and numbered.count() == 5000
    assert with_sequential_ids(rows.where("key < 0"), ["key"]).count() == 0
