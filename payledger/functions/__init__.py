"""Column expressions shared by the operators; all run inside the JVM."""

from payledger.functions.text import (
    clean_header,
    fold_accents,
    loose_name,
    strip,
)
from payledger.functions.numbers import (
    headcount_from_text,
    reads_as_number,
    salary_from_text,
)
from payledger.functions.dates import (
    hire_date_from_text,
    period_from_name,
    serial_to_date,
    text_to_date,
)
from payledger.functions.gender import gender_code

__all__ = [
    "clean_header",
    "fold_accents",
    "gender_code",
    "headcount_from_text",
    "hire_date_from_text",
    "loose_name",
    "period_from_name",
    "reads_as_number",
    "salary_from_text",
    "serial_to_date",
    "strip",
    "text_to_date",
]
