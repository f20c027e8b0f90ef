"""Date expressions: file-name periods, spreadsheet serials and text dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger import rules
from payledger.functions.numbers import reads_as_number


def period_from_name(
    name: Column,
    months: Sequence[str] = rules.MONTHS_UPPER,
    candidate_years: Sequence[int] = rules.CANDIDATE_YEARS,
    default_year: int = rules.DEFAULT_YEAR,
    default_month: int = rules.DEFAULT_MONTH,
) -> Column:
    """Month end named by a workbook file name.

    The year is the first candidate year the upper-cased name contains, else
    ``default_year``. The month is the first month name, in calendar order,
    that the name contains, else ``default_month``.
    """
    upper = F.upper(name)
    year = F.lit(default_year)
    for candidate in reversed(tuple(candidate_years)):
        year = F.when(upper.contains(str(candidate)), F.lit(candidate)).otherwise(year)
    month = F.lit(default_month)
    for number, month_name in reversed(list(enumerate(months, start=1))):
        month = F.when(upper.contains(month_name), F.lit(number)).otherwise(month)
    return F.last_day(F.make_date(year, month, F.lit(1)))


def serial_to_date(
    text: Column,
    epoch: str = rules.SERIAL_EPOCH,
    fake_leap_day: int = rules.SERIAL_FAKE_LEAP_DAY,
    upper_bound: int = rules.SERIAL_UPPER_BOUND,
) -> Column:
    """Spreadsheet serial number (as text) to a date.

    Serials above ``fake_leap_day`` lose one day for the non-existent
    1900-02-29; fractions are truncated toward zero. Negative serials and
    serials at or above ``upper_bound`` give NULL.
    """
    n = text.try_cast("double")
    m = F.when(n > fake_leap_day, n - 1).otherwise(n)
    days = (m - 1).cast("int")
    valid = (n >= 0) & (n < upper_bound)
    return F.when(valid, F.date_add(F.lit(epoch).cast("date"), days))


def text_to_date(
    text: Column, formats: Sequence[tuple[str, str]] = rules.TEXT_DATE_FORMATS
) -> Column:
    """First valid reading of a text date among ``formats``; else NULL.

    Each format is a full-match regex, which fixes the digit counts, and a
    Spark pattern that checks that the date exists.
    """
    readings = [
        F.when(text.rlike(regex), F.try_to_date(text, pattern))
        for regex, pattern in formats
    ]
    return F.coalesce(*readings)


def hire_date_from_text(
    text: Column,
    number_pattern: str = rules.NUMBER_PATTERN,
    formats: Sequence[tuple[str, str]] = rules.TEXT_DATE_FORMATS,
) -> Column:
    """Hire date from cleaned text: serial when numeric, else a text date."""
    return F.when(reads_as_number(text, number_pattern), serial_to_date(text)).otherwise(
        text_to_date(text, formats)
    )
