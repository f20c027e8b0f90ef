"""How much the payroll operators move between tasks, read from their plans. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payledger.operators import backfill, curation, dimensions, facts, history, identity, people
from payledger.operators.keys import update_by_key
from payledger.sources.tables import MODEL_SCHEMAS, STAGING_SCHEMA

JAN, FEB = dt.date(2025, 1, 31), dt.date(2025, 2, 28)


@pytest.fixture
def staging(spark):
    rows = [(JAN, "CLERK", "10"), (JAN, "HEAD", "10"), (FEB, "HEAD", "12")]
    data = [
        (1, "1", "D", "P", "ANA", "DIAZ", title, Decimal(pay), "FIJO", None, month, None, "f.xlsx", i)
        for i, (month, title, pay) in enumerate(rows)
    ]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_latest_row_is_carried_once(staging):
    latest = people.latest_record(staging)
    assert "min_by" not in optimized(latest)
    assert latest.collect() == staging.where("source_row = 2").collect()


def test_staged_rows_stay_where_they_are_read_to_resolve(spark, staging):
    lookup = spark.createDataFrame([(1, "D", "P", "HEAD", 7)], "branch_id int, direccion string, departamento string, posicion string, department_position_id long")
    resolved = dimensions.resolve_with(lookup)(staging)
    assert "rightHint=(strategy=broadcast)" in optimized(resolved)
    assert resolved.count() == 2


def test_pay_rows_meet_each_table_once(spark, staging):
    payroll, employee, history = (spark.createDataFrame([], MODEL_SCHEMAS[t]) for t in ("payroll", "employee", "employee_position_history"))
    assert optimized(facts.payroll_detail_rows(staging, payroll, employee, history)).count("Join Inner") == 3


def test_staged_rows_move_once_for_all_tables_about_employees(spark, staging):
    posts = spark.createDataFrame(
        [("1", "D", "P", "CLERK", 1, 5), ("1", "D", "P", "HEAD", 2, 7)],
        "sucursal string, direccion string, departamento string, posicion string, org long, post long",
    )
    rows = people.rows_by_name(staging, posts)
    employees = people.employee_candidates(rows, spark.createDataFrame([(3, "FIJO")], MODEL_SCHEMAS["type_employee"]))
    assert [tuple(r) for r in employees.collect()] == [("ANA DIAZ", "N", 3, 7, True, None)]
    ids = spark.createDataFrame([(1, "ANA DIAZ", "N", 3, 7, True, None)], MODEL_SCHEMAS["employee"])
    months = history.employee_monthly_posts(rows, ids)
    assert sorted(tuple(r) for r in months.collect()) == [("ANA DIAZ", 1, JAN, 5, Decimal("10.00")), ("ANA DIAZ", 1, FEB, 7, Decimal("12.00"))]
    # Only the employee table may move, to meet its months.
    for found, moves in ((employees, 0), (months, 1)):
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert plan.count("Exchange hashpartitioning") <= moves


def test_only_months_of_persons_with_several_names_move_again(spark, staging):
    spelled = staging.where("source_row = 2").withColumns({"apellidos": F.lit("DÍAZ"), "source_row": F.lit(0).cast("long")})
    other = staging.where("source_row = 0").withColumn("nombres", F.lit("EVA"))
    checked = curation.check_rows(staging.unionByName(spelled).unionByName(other), spark.createDataFrame([(1, "MAIN")], "id int, name string"))
    clusters = spark.createDataFrame(
        [("ANA", "DIAZ", "ANA", "DIAZ", 2), ("ANA", "DÍAZ", "ANA", "DIAZ", 2), ("EVA", "DIAZ", "EVA", "DIAZ", 1)],
        "nombres string, apellidos string, cluster_nombres string, cluster_apellidos string, size long",
    )
    labels = spark.createDataFrame([], "field string, label string, canonical string, rows long")
    curated = curation.curate(checked, clusters, labels)
    found = {(r.nombres, r.apellidos, r.fecha, r.posicion, r.source_row) for r in curated.collect()}
    assert found == {("ANA", "DIAZ", JAN, "CLERK", 0), ("ANA", "DIAZ", FEB, "HEAD", 0), ("EVA", "DIAZ", JAN, "CLERK", 0)}
    # Rows move by name in both parts of the result, before they are grouped, and again in one part.
    assert optimized(curated).count("RepartitionByExpression [") == 3


def test_names_are_collected_once_for_both_identity_keys(staging):
    keys = identity.identity_keys(staging.withColumn("fecha_contratacion", F.lit(JAN)).unionByName(staging.withColumn("nombres", F.lit("EVA"))))
    assert sorted((r.node.nombres, *r.key) for r in keys.collect()) == [
        ("ANA", 1, "ANA DIAZ", None, None), ("ANA", 2, "DIAZ", "ANA", JAN), ("EVA", 1, "EVA DIAZ", None, None),
    ]
    assert optimized(keys).count("Aggregate") == 1


def test_an_update_joins_its_table_once(spark):
    columns = "k int, v string"
    old, new = spark.createDataFrame([(1, "a"), (2, "b")], columns), spark.createDataFrame([(2, "c"), (3, None)], columns)
    for drop, rows in ((False, [(1, "a"), (2, "c"), (3, None)]), (True, [(2, "c"), (3, None)])):
        updated = update_by_key(old, new, ["k"], id_col=None, drop_missing=drop)
        assert sorted(tuple(r) for r in updated.table.collect()) == rows
        assert [tuple(r) for r in updated.new_rows.collect()] == [(3, None)]
        assert optimized(updated.table).count("Join ") == 1


def test_hire_dates_are_parsed_before_rows_meet_their_lookup(spark):
    # Made-up hire dates: a serial number and a text.
    texts = spark.createDataFrame([("ANA", "DIAZ", "43845"), ("EVA", "DIAZ", "2020-01-16")], "nombres string, apellidos string, fecha_contratacion string")
    genders = spark.createDataFrame([("ANA", "DIAZ", "F")], "nombres string, apellidos string, genero string")
    lookup = backfill.merged_lookup(genders, texts)
    assert sorted(r["_lookup_hire"] for r in lookup.collect()) == [dt.date(2020, 1, 15), dt.date(2020, 1, 16)]


def test_windows_are_held_for_a_few_texts_at_a_time(monkeypatch):
    repeats = pytest.importorskip("payledger.llm.repeats")
    monkeypatch.setattr(repeats, "PART_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["12345", "67890", None, "a longer text", ""])], names=["text"])
    parts = [p.column(0).to_pylist() for p in repeats._parts(iter([batch]))]
    assert len(parts) > 1 and sum(parts, []) == batch.column(0).to_pylist()
