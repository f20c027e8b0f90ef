"""Value rules on small hand-built inputs, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.functions import (
    gender_code,
    headcount_from_text,
    hire_date_from_text,
    period_from_name,
    salary_from_text,
    serial_to_date,
    strip,
    text_to_date,
)
from payledger.operators.clean import default_branch, null_sentinel
from payledger.operators.ingest import cleaned_salary, glob_to_regex, salary_ok


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_period_from_name(spark):
    names = [
        "NOMINA-EMPLEADO-FIJO-ENERO-2026.xlsx",
        "NOMINA-EMPLEADO-FIJO-febrero.xlsx",
        "NOMINA-EMPLEADO-FIJO-MAYO-2024.xlsx",
        "NOMINA-EMPLEADO-FIJO-ABRIL-MARZO-2026.xlsx",
        "NOMINA-EMPLEADO-FIJO-2026.xlsx",
        "NOMINA-EMPLEADO-FIJO-SETIEMBRE-2025.xlsx",
        "NOMINA-EMPLEADO-FIJO-ENERO 26.xlsx",
    ]
    assert one_column(spark, names, period_from_name) == [
        dt.date(2026, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 5, 31), dt.date(2026, 3, 31),
        dt.date(2026, 12, 31), dt.date(2025, 12, 31), dt.date(2025, 1, 31),
    ]


def test_salary_cleaning(spark):
    raw = ["$1,234.50", None, " $ 25,000.50 ", "-5", ".5", "1e3", "RD$900", "Ingreso Bruto", "7"]
    cleaned = one_column(spark, raw, cleaned_salary)
    assert cleaned[:3] == ["1234.50", "", "25000.50"]
    kept = one_column(spark, raw, lambda c: salary_ok(cleaned_salary(c)))
    assert kept == [True, True, True, False, False, False, False, False, True]
    assert one_column(spark, ["1234.50", "", "25000.505"], salary_from_text) == [
        Decimal("1234.50"), Decimal("0.00"), Decimal("25000.51")
    ]


def test_headcount(spark):
    assert one_column(spark, ["2.9", "abc", "1", " 3 ", "-2.5", "1e2", "1e400"], headcount_from_text) == [
        2, 0, 1, 3, -2, 100, 0
    ]


def test_branch_default(spark):
    assert one_column(spark, [None, "", "nan", "NaN", "None", " 7\t", "SUC-7", "07", "none"], default_branch) == [
        "0", "0", "0", "0", "0", "7", "SUC-7", "07", "none"
    ]


def test_null_sentinels_and_strip(spark):
    # Made-up cell texts with a tab and a no-break space around them.
    values = ["\tM ", "null", "NULL", "Null", "-", "   ", None, "None"]
    assert one_column(spark, values, null_sentinel) == ["M", None, None, "Null", "-", None, None, None]
    assert one_column(spark, [" a b\t"], strip) == ["a b"]


def test_serial_dates(spark):
    values = ["0", "1", "59", "60", "61", "45000.75", "-1", "20200115", "0.5"]
    assert one_column(spark, values, serial_to_date) == [
        dt.date(1899, 12, 31), dt.date(1900, 1, 1), dt.date(1900, 2, 28), dt.date(1900, 2, 28),
        dt.date(1900, 3, 1), dt.date(2023, 3, 15), None, None, dt.date(1900, 1, 1),
    ]


def test_text_dates(spark):
    values = ["2020-1-5", "3/4/2020", "3-4-2020", "12/25/2020", "31/02/2020", "3/4/20",
              "2020-01-15 00:00:00", "pendiente", "20200115", "2020-13-01"]
    assert one_column(spark, values, text_to_date) == [
        dt.date(2020, 1, 5), dt.date(2020, 4, 3), dt.date(2020, 4, 3), dt.date(2020, 12, 25),
        None, None, dt.date(2020, 1, 15), None, None, None,
    ]
    assert one_column(spark, ["45000", "3/4/2020", "-1"], hire_date_from_text) == [
        dt.date(2023, 3, 15), dt.date(2020, 4, 3), None
    ]


def test_gender_code(spark):
    values = ["Masculino", "M", "femenino", "F", "m", "f", "MUJER", "Hombre", "Masc.", None, ""]
    assert one_column(spark, values, gender_code) == ["M", "M", "F", "F", "N", "N", "N", "N", "M", "N", "N"]


@pytest.mark.parametrize(
    "name,matches",
    [
        ("NOMINA-EMPLEADO-FIJO-MARZO-2026.xlsx", True),
        ("NOMINA-EMPLEADO-FIJO-.xlsx", True),
        ("NOMINA-EMPLEADO-FIJO- MAYO 2025 (1).xlsx", True),
        ("~$NOMINA-EMPLEADO-FIJO-MARZO-2026.xlsx", False),
        ("NOMINA-EMPLEADO-FIJO-MARZO-2026.xls", False),
        ("NOMINA-EMPLEADO-FIJO-MARZO-2026.xlsx.bak", False),
        ("nomina-empleado-fijo-marzo-2026.xlsx", False),
        ("NOMINA-EMPLEADO-TEMPORAL-MARZO-2026.xlsx", False),
    ],
)
def test_workbook_glob(spark, name, matches):
    rx = glob_to_regex("NOMINA-EMPLEADO-FIJO-*.xlsx")
    assert one_column(spark, [name], lambda c: c.rlike(rx)) == [matches]
