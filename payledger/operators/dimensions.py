"""Organisation dimensions, the payroll calendar and key resolution.

Dimension candidates come from staging reduced first to its few distinct
organisation tuples (a map-side-combined aggregation), so the joins against
branch and the other dimensions see thousands of rows, not the whole table.
Row-level resolution joins staging once against a single lookup keyed by
(branch id, division, department, position) instead of five joins in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import rules
from payledger.operators.keys import Inserted, Merge, insert_if_absent


# A whole number with optional sign and surrounding white space.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"

# What a staged row says about its place in the organisation, in staging order.
ORG_TEXTS = ("sucursal", "direccion", "departamento", "posicion")


def branch_key(sucursal: Column) -> Column:
    """Branch id read from the branch text; NULL unless it is a whole number."""
    return F.regexp_extract(sucursal, _WHOLE_NUMBER, 1).try_cast("int")


def org_summary(staging: DataFrame) -> DataFrame:
    """Staging reduced to its distinct organisation texts with the lowest
    salary of each.

    Columns: ``ORG_TEXTS``, min_salary, branch_id. The
    division, position, department and department-position tables derive
    from this one pass over staging; its size follows the organisation
    chart, not the staging volume.
    """
    texts = staging.groupBy(*ORG_TEXTS).agg(F.min("sueldo_nominal").alias("min_salary"))
    return texts.withColumn("branch_id", branch_key(F.col("sucursal")))


def new_divisions(staging: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent) -> Inserted:
    """Distinct non-NULL, non-empty divisions the division table lacks.

    ``staging`` may be staging itself or its ``org_summary``; the same holds
    for the other dimension builders below."""
    names = (
        staging.where(F.col("direccion").isNotNull() & (F.col("direccion") != ""))
        .select(F.col("direccion").alias("name"))
        .distinct()
    )
    return merge(existing, names, ["name"])


def new_types(staging: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent) -> Inserted:
    """Distinct non-NULL categories (the empty text included) not yet known."""
    names = (
        staging.where(F.col("estatus").isNotNull())
        .select(F.col("estatus").alias("description"))
        .distinct()
    )
    return merge(existing, names, ["description"])


def new_positions(staging: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent) -> Inserted:
    """Distinct non-NULL job titles (the empty text included) not yet known."""
    names = (
        staging.where(F.col("posicion").isNotNull())
        .select(F.col("posicion").alias("name"))
        .distinct()
    )
    return merge(existing, names, ["name"])


def payroll_description(payroll_date: Column, months=rules.MONTHS_TITLE) -> Column:
    """'Pago nomina <Spanish month> <year>'."""
    names = F.array(*[F.lit(m) for m in months])
    return F.concat(
        F.lit(rules.PAYROLL_DESCRIPTION_PREFIX),
        F.element_at(names, F.month(payroll_date)),
        F.lit(" "),
        F.lpad(F.year(payroll_date).cast("string"), 4, "0"),
    )


def new_payrolls(staging: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent) -> Inserted:
    """One payroll per staged period the payroll table lacks, in date order."""
    dates = staging.select(F.col("fecha").alias("payroll_date")).distinct()
    rows = dates.select("payroll_date", payroll_description(F.col("payroll_date")).alias("description"))
    return merge(existing, rows, ["payroll_date"])


def org_tuples(staging: DataFrame) -> DataFrame:
    """Distinct organisation texts with their lowest salary, from staging or
    its ``org_summary``.

    Columns: branch_id, direccion, departamento, posicion, min_salary.
    """
    if "min_salary" in staging.columns:
        return staging.groupBy("branch_id", "direccion", "departamento", "posicion").agg(
            F.min("min_salary").alias("min_salary")
        )
    return org_tuples(org_summary(staging))


def _resolved_tuples(tuples: DataFrame, branch: DataFrame, divisions: DataFrame) -> DataFrame:
    branches = branch.select(F.col("id").alias("branch_id"))
    named = divisions.select(F.col("name").alias("direccion"), F.col("id").alias("division_id"))
    return tuples.join(branches, "branch_id", "left_semi").join(named, "direccion")


def new_departments(
    staging: DataFrame, branch: DataFrame, divisions: DataFrame, existing: DataFrame, merge: Merge = insert_if_absent
) -> Inserted:
    """Distinct (name, branch, division) over rows whose branch and division
    resolve and whose department is neither NULL nor empty."""
    tuples = org_tuples(staging).where(
        F.col("departamento").isNotNull() & (F.col("departamento") != "")
    )
    rows = (
        _resolved_tuples(tuples, branch, divisions)
        .select(F.col("departamento").alias("name"), "branch_id", "division_id")
        .distinct()
    )
    return merge(
        existing,
        rows,
        ["branch_id", "division_id", "name"],
        ["branch_id", "division_id", "name"],
    )


def _department_position_tuples(
    tuples: DataFrame,
    branch: DataFrame,
    divisions: DataFrame,
    departments: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    dept = departments.select(
        F.col("name").alias("departamento"),
        "branch_id",
        "division_id",
        F.col("id").alias("department_id"),
    )
    pos = positions.select(F.col("name").alias("posicion"), F.col("id").alias("position_id"))
    return (
        _resolved_tuples(tuples, branch, divisions)
        .join(dept, ["departamento", "branch_id", "division_id"])
        .join(pos, "posicion")
    )


def new_department_positions(
    staging: DataFrame,
    branch: DataFrame,
    divisions: DataFrame,
    departments: DataFrame,
    positions: DataFrame,
    existing: DataFrame,
    merge: Merge = insert_if_absent,
) -> Inserted:
    """Each resolving (department, position) pair with its lowest salary."""
    pairs = _department_position_tuples(org_tuples(staging), branch, divisions, departments, positions)
    rows = pairs.groupBy("department_id", "position_id").agg(
        F.min("min_salary").cast("decimal(19,2)").alias("base_salary")
    )
    return merge(
        existing, rows, ["department_id", "position_id"]
    )


def org_lookup(
    branch: DataFrame,
    divisions: DataFrame,
    departments: DataFrame,
    positions: DataFrame,
    department_positions: DataFrame,
) -> DataFrame:
    """Organisation texts to ids, one row per department-position.

    Columns: branch_id, direccion, departamento, posicion, division_id,
    department_id, position_id, department_position_id. Its size is the
    number of department-positions, independent of the staging volume.
    """
    dept = departments.select(
        F.col("id").alias("department_id"),
        F.col("name").alias("departamento"),
        "branch_id",
        "division_id",
    ).join(branch.select(F.col("id").alias("branch_id")), "branch_id", "left_semi")
    div = divisions.select(F.col("id").alias("division_id"), F.col("name").alias("direccion"))
    pos = positions.select(F.col("id").alias("position_id"), F.col("name").alias("posicion"))
    dp = department_positions.select(
        F.col("id").alias("department_position_id"), "department_id", "position_id"
    )
    return (
        dp.join(dept, "department_id")
        .join(div, "division_id")
        .join(pos, "position_id")
        .select(
            "branch_id",
            "direccion",
            "departamento",
            "posicion",
            "division_id",
            "department_id",
            "position_id",
            "department_position_id",
        )
    )


def resolve_with(lookup: DataFrame):
    """A function that adds the organisation ids of ``lookup`` to rows with
    staging's sucursal, direccion, departamento and posicion, dropping rows
    that do not resolve.

    The lookup's size follows the organisation chart, so it is broadcast and the
    rows, of which there may be any number, stay where they are read."""

    def resolve(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("branch_id", branch_key(F.col("sucursal")))
        return keyed.join(F.broadcast(lookup), ["branch_id", "direccion", "departamento", "posicion"])

    return resolve


def org_posts(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every row of a numbered ``org_summary`` with its department-position, NULL where
    it has none. Columns: ``ORG_TEXTS``, org, post."""
    named = summary.join(lookup, ["branch_id", "direccion", "departamento", "posicion"], "left")
    return named.groupBy(*ORG_TEXTS, "org").agg(F.min("department_position_id").alias("post"))


def resolve_org_keys(staging: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every staging row that resolves, with all five organisation ids."""
    return resolve_with(lookup)(staging).select(
        "source_file",
        "source_row",
        "fecha",
        "nombres",
        "apellidos",
        "sueldo_nominal",
        "branch_id",
        "division_id",
        "department_id",
        "position_id",
        "department_position_id",
    )


def unresolved_rows(
    staging: DataFrame,
    branch: DataFrame,
    divisions: DataFrame,
    departments: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Rows per (fecha, reason) for the first organisation check that fails.

    Checks, in order: branch, division, department, position. Staging is
    first reduced to (fecha, organisation texts) with a row count, so the
    checks join only the distinct combinations.
    """
    combos = staging.groupBy(
        "fecha",
        branch_key(F.col("sucursal")).alias("branch_id"),
        "direccion",
        "departamento",
        "posicion",
    ).agg(F.count(F.lit(1)).alias("rows"))
    b = branch.select(F.col("id").alias("branch_id"), F.lit(True).alias("_b"))
    d = divisions.select(F.col("name").alias("direccion"), F.col("id").alias("division_id"))
    dept = departments.select(
        F.col("name").alias("departamento"), "branch_id", "division_id", F.lit(True).alias("_dep")
    )
    p = positions.select(F.col("name").alias("posicion"), F.lit(True).alias("_p"))
    checked = (
        combos.join(b, "branch_id", "left")
        .join(d, "direccion", "left")
        .join(dept, ["departamento", "branch_id", "division_id"], "left")
        .join(p, "posicion", "left")
    )
    reason = (
        F.when(F.col("_b").isNull(), "branch")
        .when(F.col("division_id").isNull(), "division")
        .when(F.col("_dep").isNull(), "department")
        .when(F.col("_p").isNull(), "position")
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("fecha", "reason")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )
