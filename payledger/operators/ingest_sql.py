"""SQL (DuckDB dialect) stating the results of the workbook ingest and cleaning jobs.

Written from the definitions over the views workbook_files and sheet_cells;
tests compare the Spark jobs with them. STRIP below removes Unicode white
space at both ends.
"""

_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_MISSING = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_CANONICAL_CASE = """CASE c
  WHEN 'cant' THEN 'cantidad' WHEN 'cantidad' THEN 'cantidad' WHEN 'sucursal' THEN 'sucursal'
  WHEN 'direccion' THEN 'direccion' WHEN 'departamento' THEN 'departamento'
  WHEN 'nombres' THEN 'nombres' WHEN 'nombre' THEN 'nombres'
  WHEN 'apellidos' THEN 'apellidos' WHEN 'apellido' THEN 'apellidos'
  WHEN 'cargo' THEN 'posicion' WHEN 'posicion' THEN 'posicion' WHEN 'cargar' THEN 'posicion'
  WHEN 'ingreso bruto' THEN 'sueldo_nominal' WHEN 'sueldo nominal' THEN 'sueldo_nominal'
  WHEN 'estado' THEN 'estatus' WHEN 'estatus' THEN 'estatus' WHEN 'categoria servidor' THEN 'estatus'
  WHEN 'genero' THEN 'genero' WHEN 'sexo' THEN 'genero'
  WHEN 'fecha contratacion' THEN 'fecha_contratacion'
  WHEN 'fecha de contratacion' THEN 'fecha_contratacion'
  ELSE c END"""

_COLUMNS = (
    "cantidad", "sucursal", "direccion", "departamento", "nombres", "apellidos", "posicion",
    "sueldo_nominal", "estatus", "genero", "fecha_contratacion",
)

_SENTINELS = "'', 'null', 'NULL', 'nan', 'NaN', 'None'"


def _sentinel(x: str) -> str:
    return f"CASE WHEN {_strip(x)} IN ({_SENTINELS}) THEN NULL ELSE {_strip(x)} END"


def _serial(t: str) -> str:
    n = f"CAST({t} AS DOUBLE)"
    m = f"(CASE WHEN {n} > 59 THEN {n} - 1 ELSE {n} END)"
    return (
        f"(CASE WHEN {n} < 0 OR {n} >= 2958466 THEN NULL "
        f"ELSE DATE '1900-01-01' + CAST(trunc({m} - 1) AS INTEGER) END)"
    )


def _text_date(t: str) -> str:
    readings = [
        (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        (r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
    ]
    parts = [
        f"CASE WHEN regexp_full_match({t}, '{rx}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
        for rx, fmt in readings
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _hire_date(t: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN {_serial(t)} "
        f"ELSE {_text_date(t)} END)"
    )


def _period(name: str) -> str:
    months = [
        "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
        "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
    ]
    month = "CASE " + " ".join(
        f"WHEN contains(upper({name}), '{m}') THEN {i}" for i, m in enumerate(months, start=1)
    ) + " ELSE 12 END"
    year = f"CASE WHEN contains(upper({name}), '2026') THEN 2026 ELSE 2025 END"
    return f"last_day(make_date({year}, {month}, 1))"


_INGEST_CTES = rf"""
WITH
files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS source_file, size_bytes
  FROM workbook_files
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/landing/nomina'
    AND regexp_full_match(regexp_extract(path, '[^/]*$'), 'NOMINA-EMPLEADO-FIJO-.*\.xlsx')
),
scan AS (
  SELECT DISTINCT ON (c.path, c.row_index)
         regexp_extract(c.path, '[^/]*$') AS source_file, c.row_index AS source_row,
         list_transform(c.cells, lambda x: CASE WHEN x IN ({_MISSING}) THEN NULL ELSE x END) AS cells
  FROM sheet_cells c JOIN files f ON f.path = c.path
  WHERE c.sheet_index = 0
),
header_text AS (
  SELECT source_file, source_row,
         translate(array_to_string(list_transform(list_filter(cells, lambda x: x IS NOT NULL),
                                                  lambda x: lower({_strip('x')})), ''),
                   'áéíóú', 'aeiou') AS t
  FROM scan
),
header_detect AS (
  SELECT source_file,
         coalesce(min(source_row) FILTER (WHERE regexp_matches(t, 'cant|sucursal|cargo|ingreso bruto|sueldo nominal|nombre|apellido')), 0) AS header_row,
         count(*) FILTER (WHERE regexp_matches(t, 'cant|sucursal|cargo|ingreso bruto|sueldo nominal|nombre|apellido')) > 0 AS matched
  FROM header_text GROUP BY source_file
),
header_cells AS (
  SELECT s.source_file, unnest(generate_series(0, len(s.cells) - 1)) AS position,
         unnest(s.cells) AS raw_header
  FROM scan s JOIN header_detect h ON h.source_file = s.source_file AND s.source_row = h.header_row
),
header_canonicalize AS (
  SELECT source_file, position, raw_header, {_CANONICAL_CASE} AS canonical
  FROM (SELECT *, translate(lower({_strip('raw_header')}), 'áéíóú.', 'aeiou') AS c FROM header_cells)
),
layout AS (
  SELECT h.source_file, h.header_row,
         {", ".join(f"min(c.position) FILTER (WHERE c.canonical = '{col}') AS idx_{col}" for col in _COLUMNS)}
  FROM header_detect h LEFT JOIN header_canonicalize c ON c.source_file = h.source_file
  GROUP BY h.source_file, h.header_row
),
schema_conform AS (
  SELECT s.source_file, s.source_row,
         {", ".join(f"s.cells[l.idx_{col} + 1] AS {col}" for col in _COLUMNS)}
  FROM scan s JOIN layout l ON l.source_file = s.source_file
  WHERE s.source_row > l.header_row
),
flagged AS (
  SELECT *, {_strip("replace(replace(coalesce(sueldo_nominal, ''), '$', ''), ',', '')")} AS clean
  FROM schema_conform
),
marked AS (
  SELECT *, (clean = '' OR regexp_full_match(clean, '[0-9]+(\.[0-9]+)?')) AS salary_ok,
         (nombres IS NOT NULL AND nombres <> '' AND apellidos IS NOT NULL AND apellidos <> '') AS names_ok
  FROM flagged
),
extracted AS (
  SELECT source_file, source_row, coalesce(cantidad, '1') AS cantidad, sucursal, direccion,
         departamento, nombres, apellidos, posicion, clean AS sueldo_nominal, estatus, genero,
         fecha_contratacion
  FROM marked WHERE salary_ok AND names_ok
),
gender_master AS (
  SELECT nombres, apellidos, arg_max(g, (fecha, source_file, source_row)) AS genero FROM (
    SELECT {_strip('nombres')} AS nombres, {_strip('apellidos')} AS apellidos,
           {_sentinel('genero')} AS g, {_period('source_file')} AS fecha, source_file, source_row
    FROM extracted
    WHERE contains(upper(source_file), '2026')
      AND (contains(upper(source_file), 'MARZO') OR contains(upper(source_file), 'ABRIL')))
  WHERE nombres <> '' AND apellidos <> '' AND g IS NOT NULL
  GROUP BY 1, 2
),
hire_date_master AS (
  SELECT nombres, apellidos, arg_max(v, (fecha, source_file, source_row)) AS fecha_contratacion FROM (
    SELECT {_strip('nombres')} AS nombres, {_strip('apellidos')} AS apellidos,
           fecha_contratacion AS v, {_period('source_file')} AS fecha, source_file, source_row
    FROM extracted
    WHERE contains(upper(source_file), 'JULIO') OR contains(upper(source_file), 'AGOSTO')
       OR contains(upper(source_file), 'SEPTIEMBRE'))
  WHERE nombres <> '' AND apellidos <> '' AND v IS NOT NULL
  GROUP BY 1, 2
),
with_lookups AS (
  SELECT e.*, g.genero AS lookup_genero, h.fecha_contratacion AS lookup_hire
  FROM extracted e
  LEFT JOIN gender_master g ON g.nombres = {_strip('e.nombres')} AND g.apellidos = {_strip('e.apellidos')}
  LEFT JOIN hire_date_master h ON h.nombres = {_strip('e.nombres')} AND h.apellidos = {_strip('e.apellidos')}
)
"""

FILE_DISCOVERY_SQL = _INGEST_CTES + "SELECT path, source_file, size_bytes FROM files"

WORKBOOK_SCAN_SQL = _INGEST_CTES + "SELECT source_file, source_row, cells FROM scan"

HEADER_DETECT_SQL = _INGEST_CTES + "SELECT source_file, header_row, matched FROM header_detect"

HEADER_CANONICALIZE_SQL = (
    _INGEST_CTES + "SELECT source_file, position, raw_header, canonical FROM header_canonicalize"
)

SCHEMA_CONFORM_SQL = _INGEST_CTES + "SELECT * FROM schema_conform"

SALARY_CLEAN_SQL = (
    _INGEST_CTES + "SELECT source_file, source_row, clean AS sueldo_nominal FROM marked WHERE salary_ok"
)

REQUIRED_NAMES_FILTER_SQL = (
    _INGEST_CTES + "SELECT source_file, source_row, nombres, apellidos FROM marked WHERE names_ok"
)

PERIOD_FROM_FILENAME_SQL = (
    _INGEST_CTES + f"SELECT source_file, {_period('source_file')} AS fecha FROM files"
)

EXTRACT_PAYROLL_SQL = _INGEST_CTES + "SELECT * FROM extracted"

INGEST_AUDIT_SQL = _INGEST_CTES + f"""
, stats AS (
  SELECT source_file, count(*) AS data_rows,
         count(*) FILTER (WHERE salary_ok AND names_ok) AS extracted_rows,
         count(*) FILTER (WHERE NOT salary_ok) AS dropped_salary,
         count(*) FILTER (WHERE salary_ok AND NOT names_ok) AS dropped_names
  FROM marked GROUP BY source_file
), status AS (
  SELECT f.source_file,
         CASE WHEN f.size_bytes = 0 THEN 'empty'
              WHEN NOT EXISTS (SELECT 1 FROM scan s WHERE s.source_file = f.source_file) THEN 'unreadable'
              ELSE 'ok' END AS status
  FROM files f
)
SELECT t.source_file, t.status, {_period('t.source_file')} AS fecha,
       CASE WHEN t.status = 'ok' THEN coalesce(x.data_rows, 0) ELSE 0 END AS data_rows,
       CASE WHEN t.status = 'ok' THEN coalesce(x.extracted_rows, 0) ELSE 0 END AS extracted_rows,
       CASE WHEN t.status = 'ok' THEN coalesce(x.dropped_salary, 0) ELSE 0 END AS dropped_salary,
       CASE WHEN t.status = 'ok' THEN coalesce(x.dropped_names, 0) ELSE 0 END AS dropped_names
FROM status t LEFT JOIN stats x ON x.source_file = t.source_file
"""

BRANCH_DEFAULT_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row,
       CASE WHEN sucursal IS NULL OR {_strip('sucursal')} IN ('', 'nan', 'NaN', 'None') THEN '0'
            ELSE {_strip('sucursal')} END AS sucursal
FROM extracted
"""

NULL_SENTINELS_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row, {_sentinel('genero')} AS genero,
       {_sentinel('fecha_contratacion')} AS fecha_contratacion
FROM extracted
"""

NUMERIC_COERCE_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row,
       coalesce(TRY_CAST(sueldo_nominal AS DECIMAL(19, 2)), 0) AS sueldo_nominal,
       CASE WHEN regexp_full_match({_strip('cantidad')}, '{_NUMBER}')
            THEN coalesce(TRY_CAST(trunc(CAST({_strip('cantidad')} AS DOUBLE)) AS BIGINT), 0)
            ELSE 0 END AS cantidad
FROM extracted
"""

EXCEL_SERIAL_DATES_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row, {_serial('t')} AS fecha_contratacion
FROM (SELECT source_file, source_row, {_sentinel('fecha_contratacion')} AS t FROM extracted)
WHERE regexp_full_match(t, '{_NUMBER}')
"""

MULTI_FORMAT_DATES_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row, {_text_date('t')} AS fecha_contratacion
FROM (SELECT source_file, source_row, {_sentinel('fecha_contratacion')} AS t FROM extracted)
WHERE t IS NOT NULL AND NOT regexp_full_match(t, '{_NUMBER}')
"""

GENDER_MASTER_SQL = _INGEST_CTES + "SELECT nombres, apellidos, genero FROM gender_master"

HIRE_DATE_MASTER_SQL = (
    _INGEST_CTES + "SELECT nombres, apellidos, fecha_contratacion FROM hire_date_master"
)

GENDER_BACKFILL_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row, coalesce({_sentinel('genero')}, lookup_genero) AS genero
FROM with_lookups
"""

HIRE_DATE_BACKFILL_SQL = _INGEST_CTES + f"""
SELECT source_file, source_row,
       coalesce({_hire_date(f"({_sentinel('fecha_contratacion')})")},
                {_hire_date(f"({_sentinel('lookup_hire')})")}) AS fecha_contratacion
FROM with_lookups
"""

BUILD_STAGING_SQL = _INGEST_CTES + f"""
SELECT CASE WHEN regexp_full_match({_strip('cantidad')}, '{_NUMBER}')
            THEN coalesce(TRY_CAST(trunc(CAST({_strip('cantidad')} AS DOUBLE)) AS BIGINT), 0)
            ELSE 0 END AS cantidad,
       CASE WHEN sucursal IS NULL OR {_strip('sucursal')} IN ('', 'nan', 'NaN', 'None') THEN '0'
            ELSE {_strip('sucursal')} END AS sucursal,
       direccion, departamento, nombres, apellidos, posicion,
       coalesce(TRY_CAST(sueldo_nominal AS DECIMAL(19, 2)), 0) AS sueldo_nominal,
       estatus,
       coalesce({_sentinel('genero')}, lookup_genero) AS genero,
       {_period('source_file')} AS fecha,
       coalesce({_hire_date(f"({_sentinel('fecha_contratacion')})")},
                {_hire_date(f"({_sentinel('lookup_hire')})")}) AS fecha_contratacion,
       source_file, source_row
FROM with_lookups
"""
