"""Position spells from monthly snapshots (gaps and islands).

Staging rows are first reduced to one row per (person, month, post) by an
aggregation that combines map-side, then moved once to a partitioning by
person. The month's post, the run numbering, the spell collapse and the
spell end dates all reuse that partitioning: one window pass per step over
at most one row per person and month, with no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.operators.keys import Inserted, Merge, insert_if_absent
from payledger.operators.people import PERSON, source_order


def month_titles(rows: DataFrame, key_cols: Sequence[str], post_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Every post of a key's month, with its first source position and its highest
    salary. Columns: ``key_cols``, ``carry``, fecha, post, first_src, salary."""
    return rows.groupBy(*key_cols, *carry, "fecha", F.col(post_col).alias("post")).agg(
        F.min(source_order()).alias("first_src"),
        F.max("sueldo_nominal").alias("salary"),
    )


def first_titles(titles: DataFrame, key_cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Of each month's ``month_titles`` the one that comes first, partitioned by ``key_cols``."""
    keys = list(key_cols)
    month = titles.repartition(*keys).groupBy(*keys, *carry, "fecha").agg(
        F.min_by(F.struct("post", "salary"), F.struct("first_src", "post")).alias("_m")
    )
    return month.select(*keys, *carry, "fecha", "_m.post", "_m.salary")


def monthly_posts(
    rows: DataFrame, key_cols: Sequence[str], post_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """One post per key and fecha: the post of the month's first row by
    (source_file, source_row), and the highest salary among the month's rows
    with that post.

    ``rows`` has ``key_cols``, fecha, ``post_col``, sueldo_nominal,
    source_file and source_row. The result is hash-partitioned by
    ``key_cols`` and has columns ``key_cols``, ``carry``, fecha, post, salary.
    """
    return first_titles(month_titles(rows, key_cols, post_col, carry), key_cols, carry)


def number_runs(monthly: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add previous_post and run: the count of months up to this one that
    start a run (first month, or a post that differs from the previous)."""
    w = Window.partitionBy(*key_cols).orderBy("fecha")
    prev = F.lag("post").over(w)
    starts = monthly.withColumn("previous_post", prev).withColumn(
        "_start",
        F.when(F.col("previous_post").isNull() | (F.col("previous_post") != F.col("post")), 1).otherwise(0),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("run", F.sum("_start").over(running).cast("bigint")).drop("_start")


def collapse_runs(numbered: DataFrame, key_cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One spell per run: post, first and last month, highest salary."""
    return numbered.groupBy(*key_cols, *carry, "run").agg(
        F.first("post").alias("post"),
        F.min("fecha").alias("start_date"),
        F.max("fecha").alias("last_date"),
        F.max("salary").alias("salary"),
    )


def close_spells(spells: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """end_date: the day before the next spell's start; NULL for the last."""
    w = Window.partitionBy(*key_cols).orderBy("start_date")
    return spells.withColumn("end_date", F.date_sub(F.lead("start_date").over(w), 1))


def spells(monthly: DataFrame, key_cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Monthly posts to closed spells."""
    return close_spells(collapse_runs(number_runs(monthly, key_cols), key_cols, carry), key_cols)


def position_spells(staging: DataFrame) -> DataFrame:
    """Who held which job title, from when to when, at what salary, keyed by
    the exact name pair; rows without a title are left out."""
    return spells_of_titles(month_titles(staging.where(F.col("posicion").isNotNull()), PERSON, "posicion"))


def spells_of_titles(titles: DataFrame) -> DataFrame:
    """Position spells from the ``month_titles`` of persons."""
    out = spells(first_titles(titles, PERSON), PERSON)
    return out.select(
        *PERSON,
        F.col("post").alias("posicion"),
        "start_date",
        "end_date",
        F.col("salary").cast("decimal(19,2)").alias("salary"),
    )


def returns_to_former_post(spell_rows: DataFrame) -> DataFrame:
    """Spells whose title the same person held in an earlier, separate spell,
    with the start of the person's first spell in that title."""
    w = Window.partitionBy(*PERSON, "posicion").orderBy("start_date")
    ranked = spell_rows.withColumn("_n", F.row_number().over(w)).withColumn(
        "first_start_date", F.first("start_date").over(w)
    )
    return ranked.where(F.col("_n") > 1).select(*PERSON, "posicion", "start_date", "first_start_date")


def title_transitions(spell_rows: DataFrame) -> DataFrame:
    """Moves between job titles per period: for every spell that follows
    another spell of the same person, the period it starts, the previous
    title and the new one, counted over persons.

    Columns: fecha, from_posicion, to_posicion, moves. The spells are
    already partitioned by person, so the lag needs no further shuffle, and
    the count is a map-side-combined aggregation.
    """
    w = Window.partitionBy(*PERSON).orderBy("start_date")
    moves = spell_rows.select(
        F.col("start_date").alias("fecha"),
        F.lag("posicion").over(w).alias("from_posicion"),
        F.col("posicion").alias("to_posicion"),
    ).where(F.col("from_posicion").isNotNull())
    return moves.groupBy("fecha", "from_posicion", "to_posicion").agg(
        F.count(F.lit(1)).alias("moves")
    )


def employee_monthly_posts(rows: DataFrame, employee: DataFrame) -> DataFrame:
    """Monthly department-positions per employee, keyed by full name.

    ``rows`` is ``people.rows_by_name``, whose partitioning by full name every step
    keeps. Columns: full_name, employee_id, fecha, post, salary.
    """
    per_post = rows.where("post IS NOT NULL").groupBy("full_name", "fecha", "post").agg(
        F.min(source_order()).alias("first_src"), F.max("sueldo_nominal").alias("salary")
    )
    month = per_post.groupBy("full_name", "fecha").agg(
        F.min_by(F.struct("post", "salary"), F.struct("first_src", "post")).alias("_m")
    )
    ids = employee.select(F.col("name").alias("full_name"), F.col("id").alias("employee_id"))
    return month.join(ids, "full_name").select("full_name", "employee_id", "fecha", "_m.post", "_m.salary")


def previous_position(monthly: DataFrame) -> DataFrame:
    numbered = number_runs(monthly, ["full_name"])
    return numbered.select(
        "employee_id",
        "fecha",
        F.col("post").alias("department_position_id"),
        F.col("previous_post").alias("previous_id"),
    )


def spell_numbering(monthly: DataFrame) -> DataFrame:
    numbered = number_runs(monthly, ["full_name"])
    return numbered.select(
        "employee_id", "fecha", F.col("post").alias("department_position_id"), "run"
    )


def spell_collapse(monthly: DataFrame) -> DataFrame:
    collapsed = collapse_runs(number_runs(monthly, ["full_name"]), ["full_name"], ["employee_id"])
    return collapsed.select(
        "employee_id",
        "run",
        F.col("post").alias("department_position_id"),
        "start_date",
        "last_date",
        F.col("salary").cast("decimal(19,2)").alias("salary"),
    )


def employee_spells(monthly: DataFrame) -> DataFrame:
    """Closed spells per employee: employee_id, department_position_id,
    start_date, end_date, salary."""
    out = spells(monthly, ["full_name"], ["employee_id"])
    return out.select(
        "employee_id",
        F.col("post").alias("department_position_id"),
        "start_date",
        "end_date",
        F.col("salary").cast("decimal(19,2)").alias("salary"),
    )


def insert_spells(monthly: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent) -> Inserted:
    """History after inserting spells whose (employee_id, start_date) is new."""
    return merge(
        existing, employee_spells(monthly), ["employee_id", "start_date"]
    )


POSITION_SPELLS_SQL = """
WITH r AS (SELECT * FROM staging_payroll WHERE posicion IS NOT NULL),
mp AS (
  SELECT nombres, apellidos, fecha, arg_min(posicion, (source_file, source_row, posicion)) AS post
  FROM r GROUP BY 1, 2, 3
),
m AS (
  SELECT mp.nombres, mp.apellidos, mp.fecha, mp.post, max(r.sueldo_nominal) AS salary
  FROM mp JOIN r ON r.nombres = mp.nombres AND r.apellidos = mp.apellidos
               AND r.fecha = mp.fecha AND r.posicion = mp.post
  GROUP BY 1, 2, 3, 4
),
p AS (SELECT *, lag(post) OVER (PARTITION BY nombres, apellidos ORDER BY fecha) AS prev FROM m),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> post THEN 1 ELSE 0 END)
              OVER (PARTITION BY nombres, apellidos ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS run
  FROM p
),
s AS (
  SELECT nombres, apellidos, run, any_value(post) AS posicion, min(fecha) AS start_date,
         CAST(max(salary) AS DECIMAL(19, 2)) AS salary
  FROM n GROUP BY 1, 2, 3
)
SELECT nombres, apellidos, posicion, start_date,
       lead(start_date) OVER (PARTITION BY nombres, apellidos ORDER BY start_date) - 1 AS end_date,
       salary
FROM s
"""

RETURNS_TO_FORMER_POST_SQL = """
WITH spells AS (""" + POSITION_SPELLS_SQL + """)
SELECT a.nombres, a.apellidos, a.posicion, a.start_date,
       (SELECT min(b.start_date) FROM spells b
        WHERE b.nombres = a.nombres AND b.apellidos = a.apellidos AND b.posicion = a.posicion) AS first_start_date
FROM spells a
WHERE EXISTS (SELECT 1 FROM spells b WHERE b.nombres = a.nombres AND b.apellidos = a.apellidos
                AND b.posicion = a.posicion AND b.start_date < a.start_date)
"""

TITLE_TRANSITIONS_SQL = """
WITH spells AS (""" + POSITION_SPELLS_SQL + """),
moves AS (
  SELECT start_date AS fecha,
         lag(posicion) OVER (PARTITION BY nombres, apellidos ORDER BY start_date) AS from_posicion,
         posicion AS to_posicion
  FROM spells
)
SELECT fecha, from_posicion, to_posicion, count(*) AS moves
FROM moves WHERE from_posicion IS NOT NULL
GROUP BY 1, 2, 3
"""
