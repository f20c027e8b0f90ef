"""A ten-row staging table with every hard case, loaded into the nine model
tables, loaded again, and reloaded with one more month."""

import datetime as dt
from decimal import Decimal

from payledger.plans.model import ModelStore, load_model, refresh_model
from payledger.session import new_run_dir
from payledger.sources.tables import STAGING_SCHEMA

D = dt.date
MONTH_FILES = {
    D(2025, 1, 31): "NOMINA-EMPLEADO-FIJO-ENERO-2025.xlsx",
    D(2025, 2, 28): "NOMINA-EMPLEADO-FIJO-FEBRERO-2025.xlsx",
    D(2025, 3, 31): "NOMINA-EMPLEADO-FIJO-MARZO-2025.xlsx",
    D(2025, 4, 30): "NOMINA-EMPLEADO-FIJO-ABRIL-2025.xlsx",
    D(2025, 5, 31): "NOMINA-EMPLEADO-FIJO-MAYO-2025.xlsx",
}

# Made-up people: a raise and a return to a former post, a zero salary with a
# missing and a doubled month, a missing latest category, an unknown branch.
ROWS = [
    (1, D(2025, 1, 31), "ANA", "DIAZ", "1", "FIN", "CAJA", "CAJERO", "100", "FIJO", None, D(2020, 3, 1)),
    (2, D(2025, 2, 28), "ANA", "DIAZ", "1", "FIN", "CAJA", "CAJERO", "120", "FIJO", "Femenino", D(2019, 5, 1)),
    (3, D(2025, 3, 31), "ANA", "DIAZ", "1", "FIN", "CAJA", "GERENTE", "200", "FIJO", None, None),
    (4, D(2025, 4, 30), "ANA", "DIAZ", "1", "FIN", "CAJA", "CAJERO", "130", "FIJO", None, None),
    (5, D(2025, 1, 31), "LUIS", "MORA", "2", "FIN", "CAJA", "CAJERO", "0", "TEMPORAL", "m", None),
    (6, D(2025, 3, 31), "LUIS", "MORA", "2", "FIN", "CAJA", "CAJERO", "90", "FIJO", None, None),
    (7, D(2025, 3, 31), "LUIS", "MORA", "2", "FIN", "CAJA", "CAJERO", "95", "FIJO", None, None),
    (8, D(2025, 3, 31), "EVA", "SOTO", "1", "FIN", "CAJA", "CAJERO", "80", "FIJO", "F", None),
    (9, D(2025, 4, 30), "EVA", "SOTO", "1", "FIN", "CAJA", "CAJERO", "80", None, "F", None),
    (10, D(2025, 4, 30), "JOSE", "PAZ", "0", "LEGAL", "ARCHIVO", "AUXILIAR", "70", "FIJO", "MASCULINO", None),
]
MAY_ROW = (11, D(2025, 5, 31), "ANA", "DIAZ", "1", "FIN", "CAJA", "GERENTE", "210", "FIJO", None, None)


def staging(spark, rows):
    data = [
        (1, suc, dirc, dep, n, a, pos, Decimal(sal), est, gen, fecha, hire, MONTH_FILES[fecha], src)
        for src, fecha, n, a, suc, dirc, dep, pos, sal, est, gen, hire in rows
    ]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def branch(spark):
    return spark.createDataFrame([(1, "1"), (2, "2")], "id int, name string")


def table(tables, name):
    return sorted(tuple(r) for r in tables[name].collect())


def M(x):
    return Decimal(x).quantize(Decimal("0.01"))


EXPECTED = {
    "division": [(1, "FIN"), (2, "LEGAL")],
    "type_employee": [(1, "FIJO"), (2, "TEMPORAL")],
    "department": [(1, "CAJA", 1, 1), (2, "CAJA", 2, 1)],
    "position": [(1, "AUXILIAR"), (2, "CAJERO"), (3, "GERENTE")],
    "department_position": [(1, 1, 2, M(80)), (2, 1, 3, M(200)), (3, 2, 2, M(0))],
    "employee": [
        (1, "ANA DIAZ", "F", 1, 1, True, D(2019, 5, 1)),
        (2, "LUIS MORA", "N", 1, 3, False, None),
    ],
    "employee_position_history": [
        (1, 1, 1, D(2025, 1, 31), D(2025, 3, 30), M(120)),
        (2, 1, 2, D(2025, 3, 31), D(2025, 4, 29), M(200)),
        (3, 1, 1, D(2025, 4, 30), None, M(130)),
        (4, 2, 3, D(2025, 1, 31), None, M(95)),
    ],
    "payroll": [
        (1, D(2025, 1, 31), "Pago nomina Enero 2025"),
        (2, D(2025, 2, 28), "Pago nomina Febrero 2025"),
        (3, D(2025, 3, 31), "Pago nomina Marzo 2025"),
        (4, D(2025, 4, 30), "Pago nomina Abril 2025"),
    ],
    "payroll_detail": [
        (1, 1, 1, M(100), M(0)), (1, 2, 4, M(0), M(0)), (2, 1, 1, M(120), M(0)),
        (3, 1, 2, M(200), M(0)), (3, 2, 4, M(90), M(0)), (4, 1, 3, M(130), M(0)),
    ],
}


def test_golden_model_reload_and_new_month(spark):
    store = ModelStore(spark, new_run_dir(spark, "golden"))
    first = load_model(staging(spark, ROWS), branch(spark), store)
    for name, rows in EXPECTED.items():
        assert table(first, name) == rows, name

    again = load_model(staging(spark, ROWS), branch(spark), store)
    for name, rows in EXPECTED.items():
        assert table(again, name) == rows, name

    grown = load_model(staging(spark, ROWS + [MAY_ROW]), branch(spark), store)
    assert table(grown, "payroll")[-1] == (5, D(2025, 5, 31), "Pago nomina Mayo 2025")
    assert table(grown, "employee_position_history") == EXPECTED["employee_position_history"] + [
        (5, 1, 2, D(2025, 5, 31), None, M(210))
    ]
    assert table(grown, "payroll_detail") == sorted(EXPECTED["payroll_detail"] + [(5, 1, 5, M(210), M(0))])
    assert table(grown, "employee") == EXPECTED["employee"]


def test_branch_names_do_not_matter(spark):
    store = ModelStore(spark, new_run_dir(spark, "golden-names"))
    named = spark.createDataFrame([(1, "Centro"), (2, "Norte")], "id int, name string")
    tables = load_model(staging(spark, ROWS), named, store)
    assert table(tables, "employee_position_history") == EXPECTED["employee_position_history"]


def test_refresh_updates_removes_and_keeps_ids(spark):
    store = ModelStore(spark, new_run_dir(spark, "golden-refresh"))
    load_model(staging(spark, ROWS), branch(spark), store)
    # Made-up corrections: one person's rows are gone and another one's have come, and
    # a lower salary and a later month for ANA DIAZ.
    rows = [r for r in ROWS if r[2] != "LUIS"] + [MAY_ROW]
    rows.append((12, D(2025, 2, 28), "ANA", "DIAZ", "1", "FIN", "CAJA", "CAJERO", "60", "FIJO", None, D(2018, 1, 1)))
    rows.append((13, D(2025, 5, 31), "RITA", "VEGA", "2", "FIN", "CAJA", "CAJERO", "50", "FIJO", "F", None))
    expected = EXPECTED | {
        # The second department keeps its post, with its new lowest salary.
        "department_position": [(1, 1, 2, M(60)), (2, 1, 3, M(200)), (3, 2, 2, M(50))],
        "employee": [(1, "ANA DIAZ", "F", 1, 2, True, D(2018, 1, 1)), (3, "RITA VEGA", "F", 1, 3, True, None)],
        "employee_position_history": [
            (1, 1, 1, D(2025, 1, 31), D(2025, 3, 30), M(120)),
            (2, 1, 2, D(2025, 3, 31), D(2025, 4, 29), M(200)),
            (3, 1, 1, D(2025, 4, 30), D(2025, 5, 30), M(130)),
            (5, 1, 2, D(2025, 5, 31), None, M(210)),
            (6, 3, 3, D(2025, 5, 31), None, M(50)),
        ],
        "payroll": [*EXPECTED["payroll"], (5, D(2025, 5, 31), "Pago nomina Mayo 2025")],
        "payroll_detail": [
            (1, 1, 1, M(100), M(0)), (2, 1, 1, M(120), M(0)), (3, 1, 2, M(200), M(0)), (4, 1, 3, M(130), M(0)),
            (5, 1, 5, M(210), M(0)), (5, 3, 6, M(50), M(0)),
        ],
    }
    for _ in range(2):
        refreshed = refresh_model(staging(spark, rows), branch(spark), store)
        for name, wanted in expected.items():
            assert table(refreshed, name) == wanted, name
    # An id whose row is gone is not given to another.
    store.replace("employee", refreshed["employee"].where("id < 3"))
    again = refresh_model(staging(spark, rows), branch(spark), store)
    assert [r[:2] for r in table(again, "employee")] == [(1, "ANA DIAZ"), (4, "RITA VEGA")]
