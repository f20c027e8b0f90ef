"""One trusted payroll row per person and month, and reports that rest on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import gender_code, loose_name
from payledger.operators.dimensions import branch_key
from payledger.operators.labels import harmonize
from payledger.operators.people import PERSON, STAGING_COLUMNS, TIE_COLUMNS, is_blank, newest_first

CLUSTER = ("cluster_nombres", "cluster_apellidos")
# Marks the workbooks that correct an earlier one.
CORRECTED = "-CORREGIDO"


def _no_label(col: str) -> Column:
    # Most labels have a plain letter or digit, which is quick to see.
    return F.when(F.col(col).rlike("[A-Za-z0-9]"), False).otherwise(F.coalesce(loose_name(col) == "", F.lit(True)))


def check_rows(staging: DataFrame, branch: DataFrame) -> DataFrame:
    """``staging`` with its branch_id and the reason why a row can't be trusted.

    Reasons, the first that applies: 'branch' (unknown), then 'division', 'department'
    and 'position' (missing or blank); NULL for good rows.
    """
    known = branch.select(F.col("id").alias("branch_id")).distinct()
    reason = (
        F.when(F.col("branch_id").isNull(), "branch")
        .when(_no_label("direccion"), "division")
        .when(_no_label("departamento"), "department")
        .when(_no_label("posicion"), "position")
    )
    return staging.join(known, branch_key(F.col("sucursal")) == F.col("branch_id"), "left").withColumn("reason", reason)


def curate(checked: DataFrame, clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per person and month that has a good row among the ``checked`` ones.

    Persons are the identity ``clusters``. A month's corrected workbook wins, then the
    smallest source, then the smallest remaining values. Labels are replaced by the
    agreed ones; gender (latest known) and hire date (earliest) come from all of a
    person's rows, bad ones included. Rows move once, by written name; only the months of
    persons with several names move again.
    """
    # Values further back in staging order can't change the result.
    values = TIE_COLUMNS[: TIE_COLUMNS.index("estatus") + 1]
    order = F.struct(
        (~F.col("source_file").contains(CORRECTED)).alias("first_issue"), "source_file", "source_row", *[c for c in values if c not in PERSON]
    )
    # Grouping rows where they are read would sort them there and hardly reduce them.
    rows = checked.select(*STAGING_COLUMNS, F.col("reason").isNull().alias("good")).repartition(*PERSON)
    months = rows.groupBy(*PERSON, "fecha").agg(
        F.min(F.when(F.col("good"), order)).alias("pay"),
        F.min(F.when(~is_blank(F.col("genero")), newest_first("genero"))).alias("gender"),
        F.min("fecha_contratacion").alias("hired"),
    )
    found = ("pay", "gender", "hired")
    owned = months.join(clusters.select(*PERSON, *CLUSTER, "size"), list(PERSON))
    shared = owned.where("size > 1").select(*[F.col(c).alias(p) for c, p in zip(CLUSTER, PERSON)], "fecha", *found)
    merged = shared.repartition(*PERSON).groupBy(*PERSON, "fecha").agg(*[F.min(c).alias(c) for c in found])
    alone = owned.where("size = 1").select(*PERSON, "fecha", *found)
    curated = _person_months(alone).unionByName(_person_months(merged))
    return harmonize(curated, labels).select(curated.columns)


def _person_months(months: DataFrame) -> DataFrame:
    """Curated rows, with labels as written, from one row per person and month."""
    person = Window.partitionBy(*PERSON)
    whole = months.withColumns({c: F.min(c).over(person) for c in ("gender", "hired")})
    return whole.where(F.col("pay").isNotNull()).select(
        "fecha",
        *PERSON,
        branch_key(F.col("pay.sucursal")).alias("branch_id"),
        *[f"pay.{c}" for c in ("direccion", "departamento", "posicion")],
        F.when(~_no_label("pay.estatus"), F.col("pay.estatus")).alias("estatus"),
        "pay.sueldo_nominal",
        gender_code(F.col("gender.genero")).alias("genero"),
        F.col("hired").alias("fecha_contratacion"),
        "pay.source_file",
        "pay.source_row",
    )


def _month(col: str) -> Column:
    return F.year(col) * 12 + F.month(col)


def time_in_post(curated: DataFrame) -> DataFrame:
    """How long people stay in a job title: the share staying beyond each length.

    One row per title and length in months that occurs. Someone who still holds the post
    in the last period counts as at risk up to then, and not as having left. Posts held in
    the first period are left out, since their start is unknown. A person who returns to a
    title starts anew; missing months don't interrupt a post.
    """
    person = Window.partitionBy(*PERSON)
    in_order = person.orderBy("fecha")
    first, last = (curated.select(edge("fecha")).scalar() for edge in (F.min, F.max))
    starts = (
        curated.select(*PERSON, "fecha", "posicion", F.lag("posicion").over(in_order).alias("before"), F.max("fecha").over(person).alias("seen"))
        .where(~F.col("posicion").eqNullSafe(F.col("before")))
        .withColumn("next", F.lead("fecha").over(in_order))
    )
    moved = F.col("next").isNotNull()
    departed = ~moved & (F.col("seen") < F.col("last"))
    end = F.when(moved, _month("next")).when(departed, _month("seen") + 1).otherwise(_month("last"))
    lengths = (
        starts.where(F.col("fecha") > first)
        .withColumn("last", last)
        .groupBy("posicion", (end - _month("fecha")).cast("bigint").alias("months"))
        .agg(F.count("*").alias("posts"), F.count_if(moved).alias("moved"), F.count_if(departed).alias("departed"))
    )
    title = Window.partitionBy("posicion")  # one row per length
    longer = title.orderBy(F.desc("months")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = title.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("posts").over(longer))
    stay = 1 - (F.col("moved") + F.col("departed")) / F.col("at_risk")
    return at_risk.withColumn("stay", stay).select(
        "posicion", "months", "at_risk", "moved", "departed", F.product("stay").over(shorter).alias("staying")
    )


def gender_pay_gap(curated: DataFrame) -> DataFrame:
    """How much less women earn than men per period: overall, and for the same job title.

    Salaries of zero and persons of unknown gender are left out, and so are periods
    without a woman or without a man. The adjusted gap compares the women whose title a
    man also holds with the mean of those men; it is NULL without such women.
    """
    sides = {"women": F.col("genero") == "F", "men": F.col("genero") == "M"}
    titles = (
        curated.where("sueldo_nominal > 0")
        .groupBy("fecha", "posicion")
        .agg(
            *[F.count_if(who).alias(side) for side, who in sides.items()],
            *[F.coalesce(F.sum(F.when(who, F.col("sueldo_nominal"))), F.lit(0)).alias(f"{side}_pay") for side, who in sides.items()],
        )
    )
    matched = (F.col("women") > 0) & (F.col("men") > 0)
    as_men = F.col("women") * F.col("men_pay").cast("double") / F.col("men")
    periods = titles.groupBy("fecha").agg(
        *[F.sum(c).alias(c) for c in ("women", "men", "women_pay", "men_pay")],
        F.sum(F.when(matched, F.col("women")).otherwise(0)).alias("matched_women"),
        F.sum(F.when(matched, F.col("women_pay"))).cast("double").alias("matched_pay"),
        F.sum(F.when(matched, as_men)).alias("pay_as_men"),
    )
    means = periods.where("women > 0 AND men > 0").withColumns(
        {f"mean_{side}": F.col(f"{side}_pay").cast("double") / F.col(side) for side in sides}
    )
    return means.select(
        "fecha", "women", "men", "mean_women", "mean_men",
        (1 - F.col("mean_women") / F.col("mean_men")).alias("raw_gap"),
        "matched_women",
        (1 - F.col("matched_pay") / F.col("pay_as_men")).alias("adjusted_gap"),
    )


# Reads the results of person_identity_clusters and label_harmonization as tables.
CURATED_PAYROLL_SQL = r"""
WITH named AS (
  SELECT s.*, b.id AS branch_id, c.cluster_nombres AS cn, c.cluster_apellidos AS ca,
         d.canonical AS division, e.canonical AS department, p.canonical AS title, t.canonical AS category
  FROM staging_payroll s
  JOIN person_identity_clusters c ON c.nombres = s.nombres AND c.apellidos = s.apellidos
  LEFT JOIN branch b ON b.id = try_cast(nullif(regexp_extract(sucursal, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)
  LEFT JOIN label_harmonization d ON d.field = 'direccion' AND d.label = s.direccion
  LEFT JOIN label_harmonization e ON e.field = 'departamento' AND e.label = s.departamento
  LEFT JOIN label_harmonization p ON p.field = 'posicion' AND p.label = s.posicion
  LEFT JOIN label_harmonization t ON t.field = 'estatus' AND t.label = s.estatus
),
good AS (
  SELECT *, row_number() OVER (
    PARTITION BY cn, ca, fecha
    ORDER BY source_file NOT LIKE '%-CORREGIDO%', source_file, source_row, cantidad NULLS FIRST, sucursal NULLS FIRST,
             direccion NULLS FIRST, departamento NULLS FIRST, posicion NULLS FIRST, sueldo_nominal NULLS FIRST,
             estatus NULLS FIRST, genero NULLS FIRST, fecha_contratacion NULLS FIRST) AS place
  FROM named WHERE branch_id IS NOT NULL AND division IS NOT NULL AND department IS NOT NULL AND title IS NOT NULL
),
gender AS (
  SELECT cn, ca, genero, row_number() OVER (PARTITION BY cn, ca ORDER BY fecha DESC, source_file, source_row, genero) AS place
  FROM named WHERE genero <> ''
),
hired AS (SELECT cn, ca, min(fecha_contratacion) AS hire_date FROM named GROUP BY 1, 2)
SELECT fecha, good.cn, good.ca, branch_id, division, department, title, category, sueldo_nominal,
       CASE WHEN upper(g.genero) LIKE 'MASC%' THEN 'M' WHEN upper(g.genero) LIKE 'FEM%' THEN 'F'
            WHEN g.genero IN ('M', 'F') THEN g.genero ELSE 'N' END,
       hire_date, source_file, source_row
FROM good JOIN hired USING (cn, ca) LEFT JOIN gender g ON g.cn = good.cn AND g.ca = good.ca AND g.place = 1
WHERE good.place = 1
"""

# The reports read curated rows as the table curated_payroll.
TIME_IN_POST_SQL = """
WITH edges AS (SELECT min(fecha) AS first, max(fecha) AS last FROM curated_payroll),
months AS (
  SELECT nombres, apellidos, fecha, posicion, max(fecha) OVER (PARTITION BY nombres, apellidos) AS seen,
         lag(posicion) OVER (PARTITION BY nombres, apellidos ORDER BY fecha) AS before
  FROM curated_payroll
),
posts AS (
  SELECT posicion, fecha, seen, lead(fecha) OVER (PARTITION BY nombres, apellidos ORDER BY fecha) AS next
  FROM months WHERE before IS DISTINCT FROM posicion
),
lengths AS (
  SELECT posicion, (next IS NOT NULL)::INT AS moved, (next IS NULL AND seen < last)::INT AS departed,
         datediff('month', fecha, coalesce(next, CASE WHEN seen < last THEN seen + INTERVAL 1 DAY ELSE last END)) AS months
  FROM posts, edges WHERE fecha <> first
),
ended AS (SELECT posicion, months, sum(moved) AS moved, sum(departed) AS departed FROM lengths GROUP BY 1, 2),
risk AS (
  SELECT e.*, (SELECT count(*) FROM lengths l WHERE l.posicion = e.posicion AND l.months >= e.months) AS at_risk FROM ended e
)
SELECT posicion, months, at_risk, moved, departed,
       (SELECT product(1 - (s.moved + s.departed) / s.at_risk) FROM risk s WHERE s.posicion = r.posicion AND s.months <= r.months)
FROM risk r
"""

GENDER_PAY_GAP_SQL = """
WITH paid AS (SELECT fecha, posicion, genero, sueldo_nominal AS pay FROM curated_payroll WHERE sueldo_nominal > 0),
men AS (SELECT fecha, posicion, sum(pay)::DOUBLE / count(*) AS usual FROM paid WHERE genero = 'M' GROUP BY 1, 2),
matched AS (
  SELECT fecha, count(*) AS women, 1 - sum(pay)::DOUBLE / sum(usual) AS gap
  FROM paid JOIN men USING (fecha, posicion) WHERE genero = 'F' GROUP BY 1
),
overall AS (
  SELECT fecha, count(*) FILTER (genero = 'F') AS women, count(*) FILTER (genero = 'M') AS men,
         sum(pay) FILTER (genero = 'F')::DOUBLE / count(*) FILTER (genero = 'F') AS mean_women,
         sum(pay) FILTER (genero = 'M')::DOUBLE / count(*) FILTER (genero = 'M') AS mean_men
  FROM paid GROUP BY 1
)
SELECT o.fecha, o.women, men, mean_women, mean_men, 1 - mean_women / mean_men, coalesce(m.women, 0), gap
FROM overall o LEFT JOIN matched m USING (fecha) WHERE o.women > 0 AND men > 0
"""
