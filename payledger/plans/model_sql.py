"""SQL (DuckDB dialect) stating the model tables of a first load.

Each constant states one table's rows over the views staging_payroll,
branch, known_divisions, known_types, known_positions and known_payrolls,
written straight from the table's definition with plain joins, windows and
correlated subqueries. Tests compare the Spark jobs with them.
"""

_MODEL_CTES = r"""
WITH
sb AS (
  SELECT s.*, TRY_CAST(regexp_extract(s.sucursal, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS bid
  FROM staging_payroll s
),
division AS (
  SELECT id, name FROM known_divisions
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM known_divisions) + row_number() OVER (ORDER BY name), name
  FROM (SELECT DISTINCT direccion AS name FROM staging_payroll
        WHERE direccion IS NOT NULL AND direccion <> ''
          AND NOT EXISTS (SELECT 1 FROM known_divisions k WHERE k.name = direccion))
),
type_employee AS (
  SELECT id, description FROM known_types
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM known_types) + row_number() OVER (ORDER BY description), description
  FROM (SELECT DISTINCT estatus AS description FROM staging_payroll
        WHERE estatus IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM known_types k WHERE k.description = estatus))
),
position AS (
  SELECT id, name FROM known_positions
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM known_positions) + row_number() OVER (ORDER BY name), name
  FROM (SELECT DISTINCT posicion AS name FROM staging_payroll
        WHERE posicion IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM known_positions k WHERE k.name = posicion))
),
payroll AS (
  SELECT id, payroll_date, description FROM known_payrolls
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM known_payrolls) + row_number() OVER (ORDER BY fecha), fecha,
         'Pago nomina ' || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
                             'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(fecha)]
         || ' ' || strftime(fecha, '%Y')
  FROM (SELECT DISTINCT fecha FROM staging_payroll
        WHERE NOT EXISTS (SELECT 1 FROM known_payrolls k WHERE k.payroll_date = fecha))
),
department AS (
  SELECT row_number() OVER (ORDER BY branch_id, division_id, name) AS id, name, branch_id, division_id
  FROM (SELECT DISTINCT sb.departamento AS name, b.id AS branch_id, d.id AS division_id
        FROM sb JOIN branch b ON b.id = sb.bid JOIN division d ON d.name = sb.direccion
        WHERE sb.departamento IS NOT NULL AND sb.departamento <> '')
),
rows_resolved AS (
  SELECT sb.*, b.id AS branch_id, d.id AS division_id, dpt.id AS department_id, p.id AS position_id
  FROM sb
  JOIN branch b ON b.id = sb.bid
  JOIN division d ON d.name = sb.direccion
  JOIN department dpt ON dpt.name = sb.departamento AND dpt.branch_id = b.id AND dpt.division_id = d.id
  JOIN position p ON p.name = sb.posicion
),
department_position AS (
  SELECT row_number() OVER (ORDER BY department_id, position_id) AS id, department_id, position_id,
         CAST(min(sueldo_nominal) AS DECIMAL(19, 2)) AS base_salary
  FROM rows_resolved GROUP BY department_id, position_id
),
resolved AS (
  SELECT r.*, dp.id AS department_position_id
  FROM rows_resolved r
  JOIN department_position dp ON dp.department_id = r.department_id AND dp.position_id = r.position_id
),
latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY nombres, apellidos
                                   ORDER BY fecha DESC, source_file, source_row, cantidad NULLS FIRST,
                                            sucursal NULLS FIRST, direccion NULLS FIRST,
                                            departamento NULLS FIRST, nombres, apellidos,
                                            posicion NULLS FIRST, sueldo_nominal NULLS FIRST,
                                            estatus NULLS FIRST, genero NULLS FIRST,
                                            fecha_contratacion NULLS FIRST) AS rn
    FROM staging_payroll s) WHERE rn = 1
),
latest_resolved AS (
  SELECT l.*, dp.id AS department_position_id
  FROM latest l
  JOIN branch b ON b.id = TRY_CAST(regexp_extract(l.sucursal, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
  JOIN division d ON d.name = l.direccion
  JOIN department dpt ON dpt.name = l.departamento AND dpt.branch_id = b.id AND dpt.division_id = d.id
  JOIN position p ON p.name = l.posicion
  JOIN department_position dp ON dp.department_id = dpt.id AND dp.position_id = p.id
),
known_gender AS (
  SELECT nombres, apellidos, genero FROM (
    SELECT nombres, apellidos, genero,
           row_number() OVER (PARTITION BY nombres, apellidos
                              ORDER BY fecha DESC, source_file, source_row, genero) AS rn
    FROM staging_payroll WHERE genero IS NOT NULL AND genero <> '') WHERE rn = 1
),
hire AS (
  SELECT nombres, apellidos, min(fecha_contratacion) AS hire_date FROM staging_payroll GROUP BY 1, 2
),
candidates AS (
  SELECT l.nombres || ' ' || l.apellidos AS name,
         CASE WHEN upper(g.genero) LIKE 'MASC%' THEN 'M'
              WHEN upper(g.genero) LIKE 'FEM%' THEN 'F'
              WHEN g.genero IN ('M', 'F') THEN g.genero ELSE 'N' END AS gender,
         t.id AS type_employee_id, l.department_position_id,
         l.fecha = (SELECT max(fecha) FROM staging_payroll) AS status,
         h.hire_date, l.fecha, l.source_file, l.source_row, l.nombres, l.apellidos
  FROM latest_resolved l
  JOIN type_employee t ON t.description = l.estatus
  LEFT JOIN known_gender g ON g.nombres = l.nombres AND g.apellidos = l.apellidos
  JOIN hire h ON h.nombres = l.nombres AND h.apellidos = l.apellidos
),
employee AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name, gender, type_employee_id,
         department_position_id, status, hire_date
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY fecha DESC, source_file, source_row, nombres, apellidos) AS rn
        FROM candidates) WHERE rn = 1
),
attached AS (
  SELECT r.*, e.id AS employee_id
  FROM resolved r JOIN employee e ON e.name = r.nombres || ' ' || r.apellidos
),
month_post AS (
  SELECT employee_id, fecha, arg_min(department_position_id, (source_file, source_row, department_position_id)) AS post
  FROM attached GROUP BY 1, 2
),
monthly AS (
  SELECT m.employee_id, m.fecha, m.post, max(a.sueldo_nominal) AS salary
  FROM month_post m
  JOIN attached a ON a.employee_id = m.employee_id AND a.fecha = m.fecha AND a.department_position_id = m.post
  GROUP BY 1, 2, 3
),
with_previous AS (
  SELECT *, lag(post) OVER (PARTITION BY employee_id ORDER BY fecha) AS previous_id FROM monthly
),
numbered AS (
  SELECT *, sum(CASE WHEN previous_id IS NULL OR previous_id <> post THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS run
  FROM with_previous
),
collapsed AS (
  SELECT employee_id, run, any_value(post) AS department_position_id, min(fecha) AS start_date,
         max(fecha) AS last_date, CAST(max(salary) AS DECIMAL(19, 2)) AS salary
  FROM numbered GROUP BY 1, 2
),
closed AS (
  SELECT *, lead(start_date) OVER (PARTITION BY employee_id ORDER BY start_date) - 1 AS end_date
  FROM collapsed
),
history AS (
  SELECT row_number() OVER (ORDER BY employee_id, start_date) AS id, employee_id,
         department_position_id, start_date, end_date, salary
  FROM closed
),
pay_rows AS (
  SELECT s.source_file, s.source_row, s.fecha, s.sueldo_nominal, e.id AS employee_id
  FROM staging_payroll s JOIN employee e ON e.name = s.nombres || ' ' || s.apellidos
),
pit AS (
  SELECT x.*, (SELECT h.id FROM history h
               WHERE h.employee_id = x.employee_id AND h.start_date <= x.fecha
                 AND (h.end_date IS NULL OR x.fecha <= h.end_date)
               ORDER BY h.start_date DESC LIMIT 1) AS history_id
  FROM pay_rows x
),
payroll_detail AS (
  SELECT p.id AS payroll_id, x.employee_id,
         arg_min(x.history_id, (x.source_file, x.source_row)) AS employee_position_history_id,
         CAST(arg_min(x.sueldo_nominal, (x.source_file, x.source_row, x.sueldo_nominal)) AS DECIMAL(19, 2)) AS salary,
         CAST(0 AS DECIMAL(19, 2)) AS deductions
  FROM pit x JOIN payroll p ON p.payroll_date = x.fecha
  WHERE x.history_id IS NOT NULL
  GROUP BY 1, 2
)
"""

DIM_DIVISION_SQL = _MODEL_CTES + "SELECT id, name FROM division"
DIM_TYPE_EMPLOYEE_SQL = _MODEL_CTES + "SELECT id, description FROM type_employee"
DIM_POSITION_SQL = _MODEL_CTES + "SELECT id, name FROM position"
PAYROLL_CALENDAR_SQL = _MODEL_CTES + "SELECT id, payroll_date, description FROM payroll"
DIM_DEPARTMENT_SQL = _MODEL_CTES + "SELECT id, name, branch_id, division_id FROM department"
DEPARTMENT_POSITION_SQL = (
    _MODEL_CTES + "SELECT id, department_id, position_id, base_salary FROM department_position"
)
RESOLVE_ORG_KEYS_SQL = _MODEL_CTES + """
SELECT source_file, source_row, fecha, nombres, apellidos, sueldo_nominal, branch_id, division_id,
       department_id, position_id, department_position_id
FROM resolved
"""
UNRESOLVED_STAGING_ROWS_SQL = _MODEL_CTES + """
SELECT fecha, reason, count(*) AS rows FROM (
  SELECT sb.fecha,
    CASE WHEN NOT EXISTS (SELECT 1 FROM branch b WHERE b.id = sb.bid) THEN 'branch'
         WHEN NOT EXISTS (SELECT 1 FROM division d WHERE d.name = sb.direccion) THEN 'division'
         WHEN NOT EXISTS (SELECT 1 FROM department dpt JOIN division d ON d.id = dpt.division_id
                          WHERE dpt.name = sb.departamento AND dpt.branch_id = sb.bid
                            AND d.name = sb.direccion) THEN 'department'
         WHEN NOT EXISTS (SELECT 1 FROM position p WHERE p.name = sb.posicion) THEN 'position'
    END AS reason
  FROM sb) WHERE reason IS NOT NULL
GROUP BY 1, 2
"""
EMPLOYEE_SQL = _MODEL_CTES + """
SELECT id, name, gender, type_employee_id, department_position_id, status, hire_date FROM employee
"""
ATTACH_EMPLOYEE_SQL = _MODEL_CTES + """
SELECT s.source_file, s.source_row, s.fecha, e.id AS employee_id
FROM staging_payroll s JOIN employee e ON e.name = s.nombres || ' ' || s.apellidos
"""
PREVIOUS_POSITION_SQL = _MODEL_CTES + """
SELECT employee_id, fecha, post AS department_position_id, previous_id FROM with_previous
"""
SPELL_NUMBERING_SQL = _MODEL_CTES + """
SELECT employee_id, fecha, post AS department_position_id, run FROM numbered
"""
SPELL_COLLAPSE_SQL = _MODEL_CTES + """
SELECT employee_id, run, department_position_id, start_date, last_date, salary FROM collapsed
"""
SPELL_END_DATES_SQL = _MODEL_CTES + "SELECT employee_id, start_date, end_date FROM closed"
EMPLOYEE_POSITION_HISTORY_SQL = _MODEL_CTES + """
SELECT id, employee_id, department_position_id, start_date, end_date, salary FROM history
"""
POINT_IN_TIME_JOIN_SQL = _MODEL_CTES + """
SELECT source_file, source_row, fecha, employee_id, history_id AS employee_position_history_id
FROM pit WHERE history_id IS NOT NULL
"""
PAYROLL_DETAIL_SQL = _MODEL_CTES + """
SELECT payroll_id, employee_id, employee_position_history_id, salary, deductions FROM payroll_detail
"""
PAYROLL_COST_BY_DIVISION_SQL = _MODEL_CTES + """
SELECT p.payroll_date, d.name AS division, count(*) AS employees,
       CAST(sum(pd.salary) AS DECIMAL(29, 2)) AS total_salary
FROM payroll_detail pd
JOIN payroll p ON p.id = pd.payroll_id
JOIN history h ON h.id = pd.employee_position_history_id
JOIN department_position dp ON dp.id = h.department_position_id
JOIN department dpt ON dpt.id = dp.department_id
JOIN division d ON d.id = dpt.division_id
GROUP BY 1, 2
"""

# The stored staging table after replacing it with the staged rows and then
# offering an empty replacement, which keeps it.
STAGING_OVERWRITE_SQL = """
SELECT cantidad, sucursal, direccion, departamento, nombres, apellidos, posicion, sueldo_nominal,
       estatus, genero, fecha, fecha_contratacion, source_file, source_row
FROM staging_payroll
"""

# The tables a model load reads, with their row counts.
TABLE_SCAN_SQL = """
SELECT 'staging_payroll' AS "table", count(*) AS rows FROM staging_payroll
UNION ALL SELECT 'branch', count(*) FROM branch
UNION ALL SELECT 'known_divisions', count(*) FROM known_divisions
UNION ALL SELECT 'known_types', count(*) FROM known_types
UNION ALL SELECT 'known_positions', count(*) FROM known_positions
UNION ALL SELECT 'known_payrolls', count(*) FROM known_payrolls
"""

# Every staged full name with a sequential id in name order.
SURROGATE_KEYS_SQL = """
SELECT name, row_number() OVER (ORDER BY name) AS id
FROM (SELECT DISTINCT nombres || ' ' || apellidos AS name FROM staging_payroll
      WHERE nombres IS NOT NULL AND apellidos IS NOT NULL)
"""
