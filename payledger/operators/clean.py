"""Value cleaning of extracted rows: branch, null placeholders, numbers and
hire dates. All column expressions; nothing leaves the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import rules
from payledger.functions import (
    headcount_from_text,
    reads_as_number,
    salary_from_text,
    serial_to_date,
    strip,
    text_to_date,
)


def default_branch(
    sucursal: Column,
    missing: Sequence[str] = rules.BRANCH_MISSING_WORDS,
    default: str = rules.BRANCH_DEFAULT,
) -> Column:
    """Stripped branch text; ``default`` when missing or a missing word."""
    s = strip(sucursal)
    return F.when(sucursal.isNull() | s.isin(*missing), F.lit(default)).otherwise(s)


def null_sentinel(col: Column, sentinels: Sequence[str] = rules.NULL_SENTINELS) -> Column:
    """Stripped text, or NULL when it is a null placeholder word."""
    s = strip(col)
    return F.when(~s.isin(*sentinels), s)


def branch_default(extracted: DataFrame) -> DataFrame:
    return extracted.select(
        "source_file", "source_row", default_branch(F.col("sucursal")).alias("sucursal")
    )


def null_sentinels(extracted: DataFrame) -> DataFrame:
    return extracted.select(
        "source_file",
        "source_row",
        null_sentinel(F.col("genero")).alias("genero"),
        null_sentinel(F.col("fecha_contratacion")).alias("fecha_contratacion"),
    )


def numeric_coerce(extracted: DataFrame) -> DataFrame:
    return extracted.select(
        "source_file",
        "source_row",
        salary_from_text(F.col("sueldo_nominal")).alias("sueldo_nominal"),
        headcount_from_text(F.col("cantidad")).alias("cantidad"),
    )


def excel_serial_dates(extracted: DataFrame) -> DataFrame:
    """Hire dates written as spreadsheet serial numbers, as dates."""
    text = null_sentinel(F.col("fecha_contratacion"))
    rows = extracted.select("source_file", "source_row", text.alias("_t")).where(
        reads_as_number(F.col("_t"))
    )
    return rows.select("source_file", "source_row", serial_to_date(F.col("_t")).alias("fecha_contratacion"))


def multi_format_dates(extracted: DataFrame) -> DataFrame:
    """Hire dates written as text dates, first valid reading wins."""
    text = null_sentinel(F.col("fecha_contratacion"))
    rows = extracted.select("source_file", "source_row", text.alias("_t")).where(
        F.col("_t").isNotNull() & ~reads_as_number(F.col("_t"))
    )
    return rows.select("source_file", "source_row", text_to_date(F.col("_t")).alias("fecha_contratacion"))
