"""Gender and hire-date lookups built from chosen months, the backfill of
missing values from them, and the typed staging table.

Lookups are keyed by the stripped name pair and hold one value per person,
so they grow with the staff: they are joined, never forced into a
broadcast, and both are merged into one lookup so the extracted rows are
shuffled for a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import rules
from payledger.functions import (
    headcount_from_text,
    hire_date_from_text,
    period_from_name,
    salary_from_text,
    strip,
)
from payledger.operators.clean import default_branch, null_sentinel

LOOKUP_KEY = ("_key_nombres", "_key_apellidos")


def _name_matches(name: Column, months: Sequence[str], year: str | None) -> Column:
    upper = F.upper(name)
    month_hit = F.lit(False)
    for m in months:
        month_hit = month_hit | upper.contains(m)
    if year is not None:
        month_hit = month_hit & upper.contains(year)
    return month_hit


def _latest_by_person(rows: DataFrame, value: Column, out_col: str) -> DataFrame:
    keyed = rows.select(
        strip(F.col("nombres")).alias("nombres"),
        strip(F.col("apellidos")).alias("apellidos"),
        value.alias("_value"),
        period_from_name(F.col("source_file")).alias("_fecha"),
        "source_file",
        "source_row",
    ).where((F.col("nombres") != "") & (F.col("apellidos") != "") & F.col("_value").isNotNull())
    latest = F.struct(F.col("_fecha"), F.col("source_file"), F.col("source_row"))
    return keyed.groupBy("nombres", "apellidos").agg(F.max_by("_value", latest).alias(out_col))


def gender_master(
    extracted: DataFrame,
    months: Sequence[str] = rules.GENDER_LOOKUP_MONTHS,
    year: str | None = rules.GENDER_LOOKUP_YEAR,
) -> DataFrame:
    """Latest cleaned gender per stripped name pair from the lookup months."""
    rows = extracted.where(_name_matches(F.col("source_file"), months, year))
    return _latest_by_person(rows, null_sentinel(F.col("genero")), "genero")


def hire_date_master(
    extracted: DataFrame, months: Sequence[str] = rules.HIRE_DATE_LOOKUP_MONTHS
) -> DataFrame:
    """Latest raw hire-date text per stripped name pair from the lookup months."""
    rows = extracted.where(_name_matches(F.col("source_file"), months, None))
    return _latest_by_person(rows, F.col("fecha_contratacion"), "fecha_contratacion")


def written_hire_date() -> Column:
    return hire_date_from_text(null_sentinel(F.col("fecha_contratacion")))


def merged_lookup(genders: DataFrame, hire_dates: DataFrame) -> DataFrame:
    """Both lookups in one table keyed by the stripped name pair."""
    return genders.join(hire_dates, ["nombres", "apellidos"], "full_outer").select(
        F.col("nombres").alias(LOOKUP_KEY[0]),
        F.col("apellidos").alias(LOOKUP_KEY[1]),
        F.col("genero").alias("_lookup_genero"),
        written_hire_date().alias("_lookup_hire"),
    )


def with_lookup(extracted: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Extracted rows with their person's ``lookup`` values and, as ``_hired``, their own
    hire date. Dates are parsed before the join, once for each row of either side."""
    keyed = extracted.withColumns(
        {LOOKUP_KEY[0]: strip(F.col("nombres")), LOOKUP_KEY[1]: strip(F.col("apellidos")), "_hired": written_hire_date()}
    )
    return keyed.join(lookup, list(LOOKUP_KEY), how).drop(*LOOKUP_KEY)


def filled_gender(lookup: str = "_lookup_genero") -> Column:
    return F.coalesce(null_sentinel(F.col("genero")), F.col(lookup))


def filled_hire_date(lookup: str = "_lookup_hire") -> Column:
    return F.coalesce("_hired", lookup)


def gender_backfill(extracted: DataFrame, genders: DataFrame) -> DataFrame:
    lookup = genders.select(
        F.col("nombres").alias(LOOKUP_KEY[0]),
        F.col("apellidos").alias(LOOKUP_KEY[1]),
        F.col("genero").alias("_lookup_genero"),
    )
    return with_lookup(extracted, lookup).select(
        "source_file", "source_row", filled_gender().alias("genero")
    )


def hire_date_backfill(extracted: DataFrame, hire_dates: DataFrame) -> DataFrame:
    lookup = hire_dates.select(
        F.col("nombres").alias(LOOKUP_KEY[0]),
        F.col("apellidos").alias(LOOKUP_KEY[1]),
        written_hire_date().alias("_lookup_hire"),
    )
    return with_lookup(extracted, lookup).select(
        "source_file", "source_row", filled_hire_date().alias("fecha_contratacion")
    )


def typed_columns() -> list[Column]:
    """The staging columns of extracted rows that have their lookup values."""
    return [
        headcount_from_text(F.col("cantidad")).alias("cantidad"),
        default_branch(F.col("sucursal")).alias("sucursal"),
        *[F.col(c) for c in ("direccion", "departamento", "nombres", "apellidos", "posicion")],
        salary_from_text(F.col("sueldo_nominal")).alias("sueldo_nominal"),
        F.col("estatus"),
        filled_gender().alias("genero"),
        period_from_name(F.col("source_file")).alias("fecha"),
        filled_hire_date().alias("fecha_contratacion"),
        F.col("source_file"),
        F.col("source_row").cast("bigint").alias("source_row"),
    ]


def both_lookups(extracted: DataFrame) -> DataFrame:
    return merged_lookup(gender_master(extracted), hire_date_master(extracted))


def build_staging(extracted: DataFrame) -> DataFrame:
    """Typed, backfilled staging rows from extracted text rows.

    Both lookups are built from all extracted rows before any row is typed,
    so a later month fills an earlier one. Copies and repeats are kept.
    """
    return with_lookup(extracted, both_lookups(extracted)).select(*typed_columns())


def staged_changes(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Staged rows that are new or other than before once ``arrived`` rows are added.

    Columns: change ('added' or 'updated'), the staging columns, old_genero and
    old_fecha_contratacion. An earlier row can only change where its person's lookup
    values did, so the other rows are not compared.
    """
    lookup = both_lookups(before.unionByName(arrived))
    earlier = both_lookups(before).withColumnsRenamed({"_lookup_genero": "_old_genero", "_lookup_hire": "_old_hire"})
    moved = lookup.join(earlier, list(LOOKUP_KEY), "left").where(
        ~F.col("_lookup_genero").eqNullSafe(F.col("_old_genero")) | ~F.col("_lookup_hire").eqNullSafe(F.col("_old_hire"))
    )
    updated = (
        with_lookup(before, moved, "inner")
        .select(
            F.lit("updated").alias("change"),
            *typed_columns(),
            filled_gender("_old_genero").alias("old_genero"),
            filled_hire_date("_old_hire").alias("old_fecha_contratacion"),
        )
        .where("NOT (genero <=> old_genero AND fecha_contratacion <=> old_fecha_contratacion)")
    )
    added = with_lookup(arrived, lookup).select(
        F.lit("added").alias("change"),
        *typed_columns(),
        F.lit(None).cast("string").alias("old_genero"),
        F.lit(None).cast("date").alias("old_fecha_contratacion"),
    )
    return updated.unionByName(added)
