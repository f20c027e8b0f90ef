"""Numeric parsing of cell texts under ANSI mode (no exceptions on junk)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger import rules
from payledger.functions.text import strip


def reads_as_number(col: Column, pattern: str = rules.NUMBER_PATTERN) -> Column:
    """True when the text is a plain number: sign, digits, fraction, exponent."""
    return col.rlike(pattern)


def salary_from_text(cleaned: Column) -> Column:
    """Cleaned salary text as decimal(19,2), rounded half up; blank gives 0."""
    return F.coalesce(cleaned.try_cast("decimal(19,2)"), F.lit(0).cast("decimal(19,2)"))


def headcount_from_text(text: Column, pattern: str = rules.NUMBER_PATTERN) -> Column:
    """Head count: the number in the text truncated toward zero, else 0."""
    s = strip(text)
    value = F.when(reads_as_number(s, pattern), s.try_cast("double"))
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))
