"""Person-level views of staging: latest row, category, gender, hire date,
activity, and the employee table.

A person is the exact (nombres, apellidos) pair. Every per-person result is
one aggregation keyed by the pair, so Spark combines rows map-side before the
shuffle and a person with very many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions import gender_code
from payledger.operators.dimensions import ORG_TEXTS
from payledger.operators.keys import Inserted, Merge, insert_if_absent, materialize_by
from payledger.sources.tables import STAGING_SCHEMA

PERSON = ("nombres", "apellidos")
STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

# Columns that break ties between different rows sharing one period and
# source position, in staging order; NULL sorts first.
TIE_COLUMNS = tuple(c for c in STAGING_COLUMNS if c not in ("fecha", "source_file", "source_row"))


def newest_first(*tie_cols: str, date_col: str = "fecha") -> Column:
    """Ordering value for min_by: greatest date first, then smallest
    (source_file, source_row), then smallest ``tie_cols``."""
    return F.struct(
        (-F.unix_date(F.col(date_col))).alias("_neg_day"),
        F.col("source_file"),
        F.col("source_row"),
        *[F.col(c) for c in tie_cols],
    )


def latest_row(columns: Sequence[str]) -> Column:
    """A person's row that comes first by ``newest_first``, as a struct of ``columns``.

    For rows grouped by person. The ordering value holds the rest of the row, so the
    aggregation carries every value once.
    """
    first = F.min(newest_first(*[c for c in TIE_COLUMNS if c not in PERSON]))
    values = {"fecha": F.date_from_unix_date(-first["_neg_day"]), **{c: F.col(c) for c in PERSON}}
    return F.struct(*[(values[c] if c in values else first[c]).alias(c) for c in columns])


def source_order() -> Column:
    """Ordering value: smallest (source_file, source_row) first."""
    return F.struct(F.col("source_file"), F.col("source_row"))


def full_name(nombres: str = "nombres", apellidos: str = "apellidos") -> Column:
    """Given names, one space, surnames; no trimming."""
    return F.concat(F.col(nombres), F.lit(" "), F.col(apellidos))


def is_blank(col: Column) -> Column:
    return col.isNull() | (col == "")


def latest_record(staging: DataFrame) -> DataFrame:
    """Each person's row with the greatest fecha; ties go to the smallest
    (source_file, source_row)."""
    cols = [c for c in STAGING_COLUMNS if c in staging.columns]
    latest = staging.groupBy(*PERSON).agg(latest_row(cols).alias("_row"))
    return latest.select("_row.*")


def current_category(staging: DataFrame) -> DataFrame:
    """Category on each person's latest row, kept as written, NULL included."""
    return latest_record(staging).select(*PERSON, "estatus")


def last_known_gender(staging: DataFrame) -> DataFrame:
    """Most recent non-blank written gender per person and its code."""
    with_gender = F.when(~is_blank(F.col("genero")), newest_first("genero"))
    g = staging.groupBy(*PERSON).agg(F.min(with_gender)["genero"].alias("genero"))
    return g.select(*PERSON, "genero", gender_code(F.col("genero")).alias("code"))


def earliest_hire_date(staging: DataFrame) -> DataFrame:
    """Smallest non-NULL hire date over each person's whole history."""
    return staging.groupBy(*PERSON).agg(F.min("fecha_contratacion").alias("hire_date"))


def latest_period(staging: DataFrame) -> Column:
    """Greatest fecha of the whole table, as a scalar subquery."""
    return staging.select(F.max("fecha")).scalar()


def active_flag(staging: DataFrame) -> DataFrame:
    """Whether each person appears in the latest period of all staging."""
    last = staging.groupBy(*PERSON).agg(F.max("fecha").alias("last_fecha"))
    return last.select(
        *PERSON, "last_fecha", (F.col("last_fecha") == latest_period(staging)).alias("active")
    )


def rows_by_name(staging: DataFrame, posts: DataFrame) -> DataFrame:
    """Staging stored by full name, with numbers in place of its organisation texts.

    ``posts`` has the columns of ``dimensions.org_posts``. Its size follows the
    organisation chart, so it is broadcast. Employees, their history and their pay rows
    all come from this table, without moving the staged rows again.

    Columns: full_name, given (length of the given names, which tells splits of one full
    name apart), org, post, and the staging columns but names and organisation texts.
    """
    texts = posts.select(*[F.col(c).alias(f"_{c}") for c in ORG_TEXTS], "org", "post")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORG_TEXTS])
    rest = [c for c in STAGING_COLUMNS if c not in (*PERSON, *ORG_TEXTS)]
    rows = staging.join(F.broadcast(texts), same, "left").select(
        full_name().alias("full_name"), F.length("nombres").alias("given"), "org", "post", *rest
    )
    return materialize_by(rows, "full_name")


def employee_candidates(rows: DataFrame, type_employee: DataFrame) -> DataFrame:
    """One candidate employee row per full name of ``rows_by_name``, without ids.

    A person is a candidate when its latest row has a post and its category equals a
    category description exactly. When two name splits share a full name,
    the one whose latest row is newer wins, then the smaller source, then the shorter
    given names, which sort first.
    """
    # Numbers of organisation texts sort as the texts do.
    ties = ("cantidad", "org", "sueldo_nominal", "estatus", "genero", "fecha_contratacion", "post")
    with_gender = F.when(~is_blank(F.col("genero")), newest_first("genero"))
    persons = rows.groupBy("full_name", "given").agg(
        F.min(newest_first(*ties)).alias("latest"),
        F.min(with_gender)["genero"].alias("gender_text"),
        F.min("fecha_contratacion").alias("hire_date"),
    )
    types = type_employee.select(F.col("description"), F.col("id").alias("type_employee_id"))
    typed = persons.where("latest.post IS NOT NULL").join(F.broadcast(types), F.col("latest.estatus") == F.col("description"))
    last_fecha = F.date_from_unix_date(-F.col("latest._neg_day"))
    candidates = typed.select(
        "full_name",
        F.struct("latest._neg_day", "latest.source_file", "latest.source_row", "given").alias("_order"),
        F.struct(
            F.col("full_name").alias("name"),
            gender_code(F.col("gender_text")).alias("gender"),
            "type_employee_id",
            F.col("latest.post").alias("department_position_id"),
            (last_fecha == latest_period(rows)).alias("status"),
            "hire_date",
        ).alias("_employee"),
    )
    return candidates.groupBy("full_name").agg(F.min_by("_employee", "_order").alias("_e")).select("_e.*")


def insert_employees(
    rows: DataFrame, type_employee: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent
) -> Inserted:
    """Employee table after inserting the candidates whose name is new."""
    return merge(existing, employee_candidates(rows, type_employee), ["name"])


def attach_employee(rows: DataFrame, employee: DataFrame) -> DataFrame:
    """Rows whose full name equals an employee name, with ``employee_id``."""
    ids = employee.select(F.col("name").alias("_name"), F.col("id").alias("employee_id"))
    return rows.join(ids, full_name() == F.col("_name")).drop("_name")


_LATEST_ROWS = """
WITH ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY nombres, apellidos
                                 ORDER BY fecha DESC, source_file, source_row, cantidad NULLS FIRST,
                                          sucursal NULLS FIRST, direccion NULLS FIRST,
                                          departamento NULLS FIRST, nombres, apellidos,
                                          posicion NULLS FIRST, sueldo_nominal NULLS FIRST,
                                          estatus NULLS FIRST, genero NULLS FIRST,
                                          fecha_contratacion NULLS FIRST) AS rn
  FROM staging_payroll s
)
"""

LATEST_RECORD_SQL = _LATEST_ROWS + """
SELECT cantidad, sucursal, direccion, departamento, nombres, apellidos, posicion, sueldo_nominal,
       estatus, genero, fecha, fecha_contratacion, source_file, source_row
FROM ranked WHERE rn = 1
"""

CURRENT_CATEGORY_SQL = _LATEST_ROWS + "SELECT nombres, apellidos, estatus FROM ranked WHERE rn = 1"

LAST_KNOWN_GENDER_SQL = """
WITH persons AS (SELECT DISTINCT nombres, apellidos FROM staging_payroll),
g AS (
  SELECT nombres, apellidos, genero FROM (
    SELECT nombres, apellidos, genero,
           row_number() OVER (PARTITION BY nombres, apellidos
                              ORDER BY fecha DESC, source_file, source_row, genero) AS rn
    FROM staging_payroll WHERE genero IS NOT NULL AND genero <> '') WHERE rn = 1
)
SELECT p.nombres, p.apellidos, g.genero,
       CASE WHEN upper(g.genero) LIKE 'MASC%' THEN 'M'
            WHEN upper(g.genero) LIKE 'FEM%' THEN 'F'
            WHEN g.genero IN ('M', 'F') THEN g.genero ELSE 'N' END AS code
FROM persons p LEFT JOIN g ON g.nombres = p.nombres AND g.apellidos = p.apellidos
"""

EARLIEST_HIRE_DATE_SQL = """
SELECT nombres, apellidos, min(fecha_contratacion) AS hire_date
FROM staging_payroll GROUP BY nombres, apellidos
"""

ACTIVE_FLAG_SQL = """
SELECT nombres, apellidos, max(fecha) AS last_fecha,
       max(fecha) = (SELECT max(fecha) FROM staging_payroll) AS active
FROM staging_payroll GROUP BY nombres, apellidos
"""
