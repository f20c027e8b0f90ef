"""Cost bridge, salary bands and agreed labels on small hand-built staging tables.

All people, posts and salaries are made up.
"""

import datetime as dt
from decimal import Decimal

from payledger.operators.costs import BRIDGE_PARTS, payroll_cost_bridge, salary_band_outliers
from payledger.operators.labels import harmonize, label_harmonization
from payledger.sources.tables import STAGING_SCHEMA

JAN, FEB, APR = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 4, 30)


def staging(spark, rows):
    """Rows of (fecha, person, direccion, departamento, posicion, salary)."""
    data = [
        (1, "1", division, department, person, "X", title, Decimal(salary), "FIJO", None, month, None, "f.xlsx", i)
        for i, (month, person, division, department, title, salary) in enumerate(rows)
    ]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def test_every_part_of_the_cost_bridge(spark):
    rows = [
        (JAN, "raised", "A", None, None, "100"), (JAN, "moved", "A", None, None, "50"), (JAN, "gone", "A", None, None, "30"),
        (FEB, "raised", "A", None, None, "120"), (FEB, "moved", None, None, None, "60"), (FEB, "new", None, None, None, "10"),
        (FEB, "new", "A", None, None, "99"),  # a second row of that month doesn't count
        (APR, "raised", "A", None, None, "115"),  # periods follow one another, missing months or not
    ]
    found = {
        (r.fecha, r.direccion): {p: int(r[p]) for p in BRIDGE_PARTS if r[p]} for r in payroll_cost_bridge(staging(spark, rows)).collect()
    }
    assert found == {
        (JAN, "A"): {"joined": 180, "total": 180},
        (FEB, "A"): {"previous_total": 180, "departed": 30, "moved_out": 50, "raised": 20, "total": 120},
        (FEB, ""): {"joined": 10, "moved_in": 60, "total": 70},
        (APR, "A"): {"previous_total": 120, "cut": 5, "total": 115},
        (APR, ""): {"previous_total": 70, "departed": 70},
    }
    assert payroll_cost_bridge(staging(spark, [])).count() == 0


def test_salaries_outside_interpolated_bands(spark):
    salaries = ["100.01", "110", "120", "130", "140", "240", "0"]
    rows = [(JAN, f"p{i}", "A", " caja " if i % 2 else "CAJA", "Cajero", s) for i, s in enumerate(salaries)]
    rows += [(JAN, "blank", "A", " ", "Cajero", "9999"), (FEB, "alone", "A", "CAJA", "CAJERO", "1")]
    table = staging(spark, rows)
    # Quartiles of the six salaries: 112.5 and 137.5.
    wanted = (JAN, "CAJA", "CAJERO", "p5", Decimal("240.00"), Decimal("37.5000"), Decimal("212.5000"))
    for repeated in (table, table.union(table)):
        found = salary_band_outliers(repeated).collect()
        assert [(r.fecha, r.departamento, r.posicion, r.nombres, r.sueldo_nominal, r.range_low, r.range_high) for r in found] == [wanted]


def test_spellings_share_the_commonest_label(spark):
    titles = ["CAJERO", "Cajero", "Cajero", " cajero ", "GESTIÓN  DE RIESGO", "GESTIO\u0301N DE RIESGO", "gestion de riesgo", " \t", None]
    table = staging(spark, [(JAN, f"p{i}", None, None, t, "1") for i, t in enumerate(titles)])
    labels = label_harmonization(table)
    found = {r.label: (r.canonical, r.rows) for r in labels.where("field = 'posicion'").collect()}
    risk = "GESTIO\u0301N DE RIESGO"  # the smallest of three that occur once
    assert found == {
        "CAJERO": ("Cajero", 1), "Cajero": ("Cajero", 2), " cajero ": ("Cajero", 1),
        **{t: (risk, 1) for t in titles[4:7]},
    }
    agreed = sorted((r.nombres, r.posicion) for r in harmonize(table, labels).collect())
    assert agreed == [*[(f"p{i}", "Cajero") for i in range(4)], *[(f"p{i}", risk) for i in (4, 5, 6)], ("p7", " \t"), ("p8", None)]
