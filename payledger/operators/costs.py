"""What payroll costs and why it changes, and salaries outside the usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import strip
from payledger.operators.people import PERSON

BRIDGE_PARTS = ("previous_total", "joined", "departed", "moved_in", "moved_out", "raised", "cut", "total")
# Quartile distances beyond which a salary is unusual.
FAR = 3
BAND = ("fecha", "departamento", "posicion")


def next_periods(staging: DataFrame) -> DataFrame:
    """Each staged period with the one after it, NULL for the last: fecha, next_fecha."""
    periods = staging.agg(F.sort_array(F.collect_set("fecha")).alias("all"))  # one date per period
    return periods.select(F.posexplode("all").alias("at", "fecha"), "all").select(
        "fecha", F.get("all", F.col("at") + 1).alias("next_fecha")
    )


def payroll_cost_bridge(staging: DataFrame) -> DataFrame:
    """How each division's cost came from the previous period's, in seven parts.

    A person counts with the salary and division of the period's first row by source;
    a missing division is ''. One row per period and division with persons in it or in
    the period before: previous_total + joined + moved_in + raised - departed -
    moved_out - cut = total. In the first period, everybody joins.

    Every person-month is sent once as itself and once as the next period's past, so
    that both meet in one aggregation by person and period.
    """
    division = F.coalesce("direccion", F.lit(""))
    first = F.struct("source_file", "source_row", "sueldo_nominal", division)
    month = staging.groupBy(*PERSON, "fecha").agg(
        F.min_by(F.struct(division.alias("division"), F.col("sueldo_nominal").alias("salary")), first).alias("pay")
    )
    nothing = F.lit(None).cast("struct<division:string,salary:decimal(19,2)>")
    roles = F.explode(
        F.array(
            F.struct(F.col("fecha").alias("period"), F.col("pay").alias("now"), nothing.alias("before")),
            F.struct(F.col("next_fecha").alias("period"), nothing.alias("now"), F.col("pay").alias("before")),
        )
    )
    change = (
        month.join(next_periods(staging), "fecha")
        .select(*PERSON, roles.alias("r"))
        .select(*PERSON, "r.*")
        .where(F.col("period").isNotNull())
        .groupBy(*PERSON, "period")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    now, before = F.col("now.salary"), F.col("before.salary")
    moved = F.col("now.division") != F.col("before.division")
    stayed = F.col("now.division") == F.col("before.division")
    here = {
        "total": now,
        "joined": F.when(F.col("before").isNull(), now),
        "moved_in": F.when(moved, now),
        "raised": F.when(stayed & (now > before), now - before),
        "cut": F.when(stayed & (now < before), before - now),
    }
    there = {
        "previous_total": before,
        "departed": F.when(F.col("now").isNull(), before),
        "moved_out": F.when(moved, before),
    }

    def side(division: str, parts: dict[str, Column]) -> Column:
        amounts = [F.coalesce(parts.get(p, F.lit(None)).cast("decimal(19,2)"), F.lit(0)).alias(p) for p in BRIDGE_PARTS]
        return F.struct(F.col(division).alias("direccion"), *amounts)

    sides = change.select("period", F.explode(F.array(side("now.division", here), side("before.division", there))).alias("s"))
    return (
        sides.where(F.col("s.direccion").isNotNull())
        .groupBy(F.col("period").alias("fecha"), F.col("s.direccion").alias("direccion"))
        .agg(*[F.sum(f"s.{p}").cast("decimal(29,2)").alias(p) for p in BRIDGE_PARTS])
    )


def _band_name(col: str) -> Column:
    return F.upper(strip(col)).alias(col)


def _row_codes(staging: DataFrame) -> list[Column]:
    """Two hashes by which equal rows are known. They skip NULLs, so these are told apart."""
    values = [F.col(c) for c in staging.columns]
    missing = [c.isNull() for c in values]
    return [F.xxhash64(*values, *missing).alias("code"), F.hash(*missing, *values).alias("code2")]


def salary_bands(staging: DataFrame) -> DataFrame:
    """The usual range of salaries per period, department and job title.

    ``range_low`` and ``range_high`` lie three quartile distances outside the exact,
    interpolated quartiles. Salaries are counted by value before they are put in
    order, so a large group is many small sums and one row per different salary.
    """
    salaries = (
        staging.select("fecha", _band_name("departamento"), _band_name("posicion"), "sueldo_nominal", *_row_codes(staging))
        .where((F.col("sueldo_nominal") != 0) & (F.col("departamento") != "") & (F.col("posicion") != ""))
        .distinct()
        .groupBy(*BAND, "sueldo_nominal")
        .agg(F.count("*").alias("rows"))
    )
    band = Window.partitionBy(*BAND)
    upto = band.orderBy("sueldo_nominal").rowsBetween(Window.unboundedPreceding, 0)
    placed = salaries.withColumn("upto", F.sum("rows").over(upto)).withColumn("last", F.sum("rows").over(band) - 1)

    def at(quarters: int, step: int) -> Column:
        """The salary at a quartile's place, rounded down, or the one after it."""
        place = F.floor(F.col("last") * quarters / 4) + step
        return F.min(F.when(F.col("upto") > F.least(place, F.col("last")), F.col("sueldo_nominal")))

    found = placed.groupBy(*BAND).agg(
        F.max("last").alias("last"), *[at(q, step).alias(f"x{q}{step}") for q in (1, 3) for step in (0, 1)]
    )
    q1, q3 = (
        F.col(f"x{q}0") + (F.col(f"x{q}1") - F.col(f"x{q}0")) * (F.col("last") * q % 4).cast("int") * F.lit(0.25).cast("decimal(2,2)")
        for q in (1, 3)
    )
    exact = "decimal(25,4)"
    return found.select(*BAND, q1.cast(exact).alias("q1"), q3.cast(exact).alias("q3")).select(
        *BAND,
        (F.col("q1") - FAR * (F.col("q3") - F.col("q1"))).cast(exact).alias("range_low"),
        (F.col("q3") + FAR * (F.col("q3") - F.col("q1"))).cast(exact).alias("range_high"),
    )


def salary_band_outliers(staging: DataFrame) -> DataFrame:
    """Staged salaries outside the usual range of their period, department and title.

    Blank (zero) salaries and rows without a department or title are left out; exact
    repeats count once. Departments and titles are compared and returned trimmed and in
    upper case.
    """
    bands = salary_bands(staging).withColumnsRenamed({"departamento": "_departamento", "posicion": "_posicion"})
    same = (
        (staging["fecha"] == bands["fecha"])
        & (F.upper(strip(staging["departamento"])) == F.col("_departamento"))
        & (F.upper(strip(staging["posicion"])) == F.col("_posicion"))
    )
    outside = (F.col("sueldo_nominal") < F.col("range_low")) | (F.col("sueldo_nominal") > F.col("range_high"))
    far = staging.join(bands, same).where((F.col("sueldo_nominal") != 0) & outside).drop(bands["fecha"]).distinct()
    return far.select(
        "fecha", F.col("_departamento").alias("departamento"), F.col("_posicion").alias("posicion"), "nombres", "apellidos",
        "sueldo_nominal", "range_low", "range_high", "source_file", "source_row",
    )


PAYROLL_COST_BRIDGE_SQL = """
WITH pay AS (
  SELECT nombres, apellidos, fecha, arg_min(sueldo_nominal, o) AS s, arg_min(coalesce(direccion, ''), o) AS d
  FROM (SELECT *, (source_file, source_row, sueldo_nominal, coalesce(direccion, '')) AS o FROM staging_payroll)
  GROUP BY 1, 2, 3
),
periods AS (SELECT fecha, lead(fecha) OVER (ORDER BY fecha) AS next FROM (SELECT DISTINCT fecha FROM staging_payroll)),
past AS (SELECT nombres, apellidos, next AS fecha, s, d FROM pay JOIN periods USING (fecha) WHERE next IS NOT NULL),
both_months AS (
  SELECT coalesce(n.fecha, p.fecha) AS fecha, n.s AS ns, n.d AS nd, p.s AS ps, p.d AS pd
  FROM pay n FULL JOIN past p USING (nombres, apellidos, fecha)
),
parts AS (
  SELECT fecha, nd AS direccion, 0 AS previous_total, CASE WHEN pd IS NULL THEN ns END AS joined, 0 AS departed,
         CASE WHEN pd <> nd THEN ns END AS moved_in, 0 AS moved_out,
         CASE WHEN pd = nd AND ns > ps THEN ns - ps END AS raised, CASE WHEN pd = nd AND ns < ps THEN ps - ns END AS cut, ns AS total
  FROM both_months WHERE nd IS NOT NULL
  UNION ALL
  SELECT fecha, pd, ps, 0, CASE WHEN nd IS NULL THEN ps END, 0, CASE WHEN pd <> nd THEN ps END, 0, 0, 0
  FROM both_months WHERE pd IS NOT NULL
)
SELECT fecha, direccion, """ + ", ".join(f"coalesce(sum({p}), 0)::DECIMAL(29, 2) AS {p}" for p in BRIDGE_PARTS) + """
FROM parts GROUP BY 1, 2
"""

_TRIMMED = r"upper(regexp_replace({}, '^[\s\x{{00a0}}\x{{2000}}-\x{{200a}}\x{{3000}}]+|[\s\x{{00a0}}\x{{2000}}-\x{{200a}}\x{{3000}}]+$', '', 'g'))"

SALARY_BAND_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, {_TRIMMED.format('departamento')} AS dep, {_TRIMMED.format('posicion')} AS pos
  FROM staging_payroll WHERE sueldo_nominal <> 0
),
x AS (
  SELECT fecha, dep, pos, list_sort(list(sueldo_nominal::DECIMAL(25, 4))) AS v, count(*) - 1 AS n
  FROM r WHERE dep <> '' AND pos <> '' GROUP BY 1, 2, 3
),
q AS (
  SELECT fecha, dep, pos,
         v[n // 4 + 1] + (v[least(n // 4 + 2, n + 1)] - v[n // 4 + 1]) * (n % 4) / 4 AS q1,
         v[3 * n // 4 + 1] + (v[least(3 * n // 4 + 2, n + 1)] - v[3 * n // 4 + 1]) * (3 * n % 4) / 4 AS q3
  FROM x
)
SELECT r.fecha, dep, pos, nombres, apellidos, sueldo_nominal, (q1 - 3 * (q3 - q1))::DECIMAL(25, 4) AS range_low,
       (q3 + 3 * (q3 - q1))::DECIMAL(25, 4) AS range_high, source_file, source_row
FROM r JOIN q USING (fecha, dep, pos)
WHERE sueldo_nominal < (q1 - 3 * (q3 - q1))::DECIMAL(25, 4) OR sueldo_nominal > (q3 + 3 * (q3 - q1))::DECIMAL(25, 4)
"""
