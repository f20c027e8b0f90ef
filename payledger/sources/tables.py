"""Reading the input tables and the schemas of the model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("cantidad", T.LongType()),
        T.StructField("sucursal", T.StringType()),
        T.StructField("direccion", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("nombres", T.StringType()),
        T.StructField("apellidos", T.StringType()),
        T.StructField("posicion", T.StringType()),
        T.StructField("sueldo_nominal", T.DecimalType(19, 2)),
        T.StructField("estatus", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("fecha_contratacion", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
    ]
)

# Decoded workbook rows: one row per spreadsheet row, cells as texts.
SHEET_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

MONEY = T.DecimalType(19, 2)

# The nine model tables, in load order.
MODEL_SCHEMAS = {
    "division": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "type_employee": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("description", T.StringType())]
    ),
    "department": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("branch_id", T.IntegerType()),
            T.StructField("division_id", T.LongType()),
        ]
    ),
    "position": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "department_position": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("department_id", T.LongType()),
            T.StructField("position_id", T.LongType()),
            T.StructField("base_salary", MONEY),
        ]
    ),
    "employee": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("type_employee_id", T.LongType()),
            T.StructField("department_position_id", T.LongType()),
            T.StructField("status", T.BooleanType()),
            T.StructField("hire_date", T.DateType()),
        ]
    ),
    "employee_position_history": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("department_position_id", T.LongType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
            T.StructField("salary", MONEY),
        ]
    ),
    "payroll": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("payroll_date", T.DateType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "payroll_detail": T.StructType(
        [
            T.StructField("payroll_id", T.LongType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("employee_position_history_id", T.LongType()),
            T.StructField("salary", MONEY),
            T.StructField("deductions", MONEY),
        ]
    ),
}

MODEL_ORDER = tuple(MODEL_SCHEMAS)

# Model tables seeded from an earlier load's rows.
SEED_TABLES = {
    "division": "known_divisions",
    "type_employee": "known_types",
    "position": "known_positions",
    "payroll": "known_payrolls",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows of ``schema``, from a plan that Spark knows to be empty, so that
    joins with a table that starts empty are planned by its true size."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns and order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def seed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Model tables as an earlier load left them: the seeded four from the
    input folder, the rest empty."""
    tables = {}
    for name, schema in MODEL_SCHEMAS.items():
        if name in SEED_TABLES:
            tables[name] = conform_to(read_table(spark, folder, SEED_TABLES[name]), schema)
        else:
            tables[name] = empty_table(spark, schema)
    return tables
