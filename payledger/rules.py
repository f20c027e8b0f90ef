"""Default rules of the monthly payroll load.

Every operator takes these as keyword arguments, so a deployment with other
workbook layouts, months or sentinel words passes its own values instead.
"""

from __future__ import annotations

# Folder and base-name glob of the monthly fixed-staff payroll workbooks.
LANDING_FOLDER = "/landing/nomina"
WORKBOOK_GLOB = "NOMINA-EMPLEADO-FIJO-*.xlsx"

# Cell texts that the spreadsheet reader treats as missing (exact, case-sensitive).
MISSING_CELL_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Substrings that mark a header row once its cells are cleaned and joined.
HEADER_KEYWORDS = (
    "cant", "sucursal", "cargo", "ingreso bruto", "sueldo nominal", "nombre",
    "apellido",
)

# Cleaned header text -> canonical staging column.
HEADER_SYNONYMS = {
    "cant": "cantidad",
    "cantidad": "cantidad",
    "sucursal": "sucursal",
    "direccion": "direccion",
    "departamento": "departamento",
    "nombres": "nombres",
    "nombre": "nombres",
    "apellidos": "apellidos",
    "apellido": "apellidos",
    "cargo": "posicion",
    "posicion": "posicion",
    "cargar": "posicion",
    "ingreso bruto": "sueldo_nominal",
    "sueldo nominal": "sueldo_nominal",
    "estado": "estatus",
    "estatus": "estatus",
    "categoria servidor": "estatus",
    "genero": "genero",
    "sexo": "genero",
    "fecha contratacion": "fecha_contratacion",
    "fecha de contratacion": "fecha_contratacion",
}

# The eleven text columns of an extracted workbook row, in staging order.
EXTRACTED_COLUMNS = (
    "cantidad", "sucursal", "direccion", "departamento", "nombres", "apellidos",
    "posicion", "sueldo_nominal", "estatus", "genero", "fecha_contratacion",
)

# Accented vowels folded to plain vowels in header matching.
ACCENTED_VOWELS = "áéíóú"
PLAIN_VOWELS = "aeiou"

# Spanish month names in calendar order, upper case for file names.
MONTHS_UPPER = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
    "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)

# Spanish month names in calendar order, as written in payroll descriptions.
MONTHS_TITLE = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
    "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Year read from a file name: the candidate it contains, else the default.
CANDIDATE_YEARS = (2026,)
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 12

# Words that mean "no branch"; such branches become BRANCH_DEFAULT.
BRANCH_MISSING_WORDS = ("", "nan", "NaN", "None")
BRANCH_DEFAULT = "0"

# Words that mean "no value" in gender and hire-date cells (case-sensitive).
NULL_SENTINELS = ("", "null", "NULL", "nan", "NaN", "None")

# File-name months that feed each lookup: gender from March or April of 2026,
# hire dates from July, August or September of any year.
GENDER_LOOKUP_MONTHS = ("MARZO", "ABRIL")
GENDER_LOOKUP_YEAR = "2026"
HIRE_DATE_LOOKUP_MONTHS = ("JULIO", "AGOSTO", "SEPTIEMBRE")

# Text date readings, tried in order: (full-match regex, Spark date pattern).
TEXT_DATE_FORMATS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
)

# Spreadsheet serial dates: day 1 is 1900-01-01 and day 60 is the
# non-existent 1900-02-29; serials at or above the upper bound are invalid.
SERIAL_EPOCH = "1900-01-01"
SERIAL_FAKE_LEAP_DAY = 59
SERIAL_UPPER_BOUND = 2958466

# A salary cell, once '$' and ',' are removed, must be blank or this.
SALARY_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# A number as text: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Payroll description: prefix, Spanish month name, space, four-digit year.
PAYROLL_DESCRIPTION_PREFIX = "Pago nomina "
