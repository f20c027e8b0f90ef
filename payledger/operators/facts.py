"""Payroll facts: matching pay rows to spells and the payroll detail table.

An employee has only a handful of spells, so they are gathered in one row per
employee. Pay rows meet that row in a join by full name, and the spell that covers
their period is picked from it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import Inserted, Merge, insert_if_absent
from payledger.operators.people import full_name, source_order


def employee_ids(employee: DataFrame) -> DataFrame:
    return employee.select(F.col("name").alias("full_name"), F.col("id").alias("employee_id"))


def spells_by_name(employee: DataFrame, history: DataFrame) -> DataFrame:
    """Full name and employee_id of everyone with a spell, and all their spells in order
    of their start, of which a person has only a handful."""
    spells = history.groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct("start_date", "end_date", "id"))).alias("spells")
    )
    return spells.join(employee_ids(employee), "employee_id")


def covering_spell(day: str) -> Column:
    """Id of the spell that covers a day: of the ``spells`` with start_date <= day and
    (no end_date or day <= end_date) the one that starts last; NULL without one."""

    def covers(spell: Column) -> Column:
        return (spell["start_date"] <= F.col(day)) & (spell["end_date"].isNull() | (F.col(day) <= spell["end_date"]))

    return F.try_element_at(F.filter("spells", covers), F.lit(-1))["id"]


def _named(rows: DataFrame) -> Column:
    return F.col("full_name") if "full_name" in rows.columns else full_name().alias("full_name")


def point_in_time_join(staging: DataFrame, employee: DataFrame, history: DataFrame) -> DataFrame:
    """Every staging row of an employee whose period a spell covers, with the
    spell id; exact repeated rows stay repeated.

    ``staging`` may be staging itself or ``people.rows_by_name``, also below."""
    rows = staging.select("source_file", "source_row", "fecha", _named(staging))
    matched = rows.join(spells_by_name(employee, history), "full_name").select(
        "source_file", "source_row", "fecha", "employee_id", covering_spell("fecha").alias("employee_position_history_id")
    )
    return matched.where("employee_position_history_id IS NOT NULL")


def payroll_detail_rows(
    staging: DataFrame, payroll: DataFrame, employee: DataFrame, history: DataFrame
) -> DataFrame:
    """One fact per (payroll, employee) from the month's first row by source.

    All rows of one full name and month share the same payroll, employee and
    spell, so staging is first reduced to that first row per (full name,
    fecha), combining map-side.
    """
    first = staging.groupBy(_named(staging), "fecha").agg(
        F.min(F.struct(source_order(), F.col("sueldo_nominal")))["sueldo_nominal"].alias("salary")
    )
    periods = payroll.select(F.col("id").alias("payroll_id"), F.col("payroll_date").alias("fecha"))
    return (
        first.join(spells_by_name(employee, history), "full_name")
        .withColumn("employee_position_history_id", covering_spell("fecha"))
        .where("employee_position_history_id IS NOT NULL")
        .join(periods, "fecha")
        .select(
            "payroll_id",
            "employee_id",
            "employee_position_history_id",
            F.col("salary").cast("decimal(19,2)").alias("salary"),
            F.lit(0).cast("decimal(19,2)").alias("deductions"),
        )
    )


def insert_payroll_detail(
    staging: DataFrame,
    payroll: DataFrame,
    employee: DataFrame,
    history: DataFrame,
    existing: DataFrame,
    merge: Merge = insert_if_absent,
) -> Inserted:
    rows = payroll_detail_rows(staging, payroll, employee, history)
    return merge(existing, rows, ["payroll_id", "employee_id"], id_col=None)


def payroll_statement(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The payroll facts in words: one row per fact, with names instead of ids.

    Facts keep their employee and spell ids through three joins with tables of their
    own size; departments and positions are small.
    """
    spells = tables["employee_position_history"].select(
        F.col("id").alias("employee_position_history_id"), "department_position_id", "start_date"
    )
    posts = (
        tables["department_position"]
        .join(tables["department"].select(F.col("id").alias("department_id"), F.col("name").alias("department")), "department_id")
        .join(tables["position"].select(F.col("id").alias("position_id"), F.col("name").alias("posicion")), "position_id")
        .select(F.col("id").alias("department_position_id"), "department", "posicion")
    )
    return (
        tables["payroll_detail"]
        .join(tables["employee"].select(F.col("id").alias("employee_id"), F.col("name").alias("employee")), "employee_id")
        .join(spells, "employee_position_history_id")
        .join(posts, "department_position_id")
        .join(tables["payroll"].select(F.col("id").alias("payroll_id"), "payroll_date"), "payroll_id")
        .select("payroll_id", "payroll_date", "employee", "department", "posicion", "start_date", "salary", "deductions")
    )


def payroll_cost_by_division(
    detail: DataFrame,
    payroll: DataFrame,
    history: DataFrame,
    department_positions: DataFrame,
    departments: DataFrame,
    divisions: DataFrame,
) -> DataFrame:
    """Paid rows and exact salary total per payroll date and spell division.

    The fact table is aggregated per (payroll, spell) first, so only one row
    per spell and month meets the chain of dimension joins.
    """
    per_spell = detail.groupBy("payroll_id", "employee_position_history_id").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("total_salary")
    )
    spells = history.select(
        F.col("id").alias("employee_position_history_id"), "department_position_id"
    )
    dp = department_positions.select(
        F.col("id").alias("department_position_id"), "department_id"
    )
    dept = departments.select(F.col("id").alias("department_id"), "division_id")
    div = divisions.select(F.col("id").alias("division_id"), F.col("name").alias("division"))
    dates = payroll.select(F.col("id").alias("payroll_id"), "payroll_date")
    joined = (
        per_spell.join(spells, "employee_position_history_id")
        .join(dp, "department_position_id")
        .join(dept, "department_id")
        .join(div, "division_id")
        .join(dates, "payroll_id")
    )
    return joined.groupBy("payroll_date", "division").agg(
        F.sum("employees").cast("bigint").alias("employees"),
        F.sum("total_salary").cast("decimal(29,2)").alias("total_salary"),
    )
