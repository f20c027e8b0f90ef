"""One agreed label for all spellings of a division, department, title or category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import loose_name

LABEL_FIELDS = ("direccion", "departamento", "posicion", "estatus")


def label_harmonization(staging: DataFrame, fields: Sequence[str] = LABEL_FIELDS) -> DataFrame:
    """Every staged label with the one to use instead: field, label, canonical, rows.

    Labels of a field belong together when they differ in white space, case or accents
    only. The commonest speaks for all, the smallest of equally common ones. Missing and
    blank labels are left out. Rows are counted per label before anything is compared,
    so the work after that follows the number of labels, not of rows.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("label")) for f in fields])).alias("l")
    counts = staging.select(labels).groupBy("l.field", "l.label").agg(F.count("*").alias("rows"))
    spelled = counts.withColumn("meaning", loose_name("label")).where(F.col("meaning") != "")
    commonest = Window.partitionBy("field", "meaning").orderBy(F.desc("rows"), F.asc("label"))
    return spelled.select("field", "label", F.first("label").over(commonest).alias("canonical"), "rows")


def harmonize(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """``staging`` with each label replaced by its canonical one; other values stay."""
    for field in (f for f in LABEL_FIELDS if f in staging.columns):
        agreed = labels.where((F.col("field") == field) & (F.col("label") != F.col("canonical"))).select(
            F.col("label").alias("_label"), F.col("canonical").alias("_canonical")
        )
        staging = (
            staging.join(agreed, F.col(field) == F.col("_label"), "left")
            .withColumn(field, F.coalesce("_canonical", field))
            .drop("_label", "_canonical")
        )
    return staging


_SPACE = r"[\s\x0b\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

LABEL_HARMONIZATION_SQL = f"""
WITH l AS (
  {' UNION ALL '.join(f"SELECT '{f}' AS field, {f} AS label FROM staging_payroll" for f in LABEL_FIELDS)}
),
c AS (
  SELECT field, label, count(*) AS rows,
         strip_accents(upper(trim(regexp_replace(label, '{_SPACE}', ' ', 'g')))) AS meaning
  FROM l WHERE label IS NOT NULL GROUP BY 1, 2
)
SELECT field, label, first_value(label) OVER (PARTITION BY field, meaning ORDER BY rows DESC, label) AS canonical, rows
FROM c WHERE meaning <> ''
"""
