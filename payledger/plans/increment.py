"""Staging brought up to date from newly arrived workbooks only.

The extracted text rows of every workbook are kept beside staging. An update reads the
cells of the workbooks that are new, adds their rows and types staging anew from the
kept ones, since a new workbook can fill a gender or hire date in an old month.

Listing the new workbooks as known is an update's last step. One that stops earlier
leaves nothing that is read later, and running it again gives the same staging and the
same changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger import rules
from payledger.operators import backfill, ingest
from payledger.operators.keys import materialize
from payledger.sources.staging_store import replace_staging
from payledger.sources.tables import empty_table
from payledger.sources.writes import add_write, finished_writes

KNOWN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("path", "batch")])
EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in rules.EXTRACTED_COLUMNS],
    ]
)


def update_staging(
    listing: DataFrame,
    sheet_cells: DataFrame,
    root: str,
    folder: str = rules.LANDING_FOLDER,
    pattern: str = rules.WORKBOOK_GLOB,
) -> DataFrame:
    """Add the listed workbooks that are new to the staging table in ``root``/staging.

    Returns every staged row that this added or changed: ``change`` ('added' or
    'updated'), the staging columns after the update, and old_genero and
    old_fecha_contratacion. A workbook is known by its path; corrections arrive under
    new names. Only one update may run at a time.
    """
    spark = listing.sparkSession

    def read(paths: list[str], schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else empty_table(spark, schema)

    known = read(finished_writes(spark, f"{root}/workbooks"), KNOWN_SCHEMA)
    before = read([f"{root}/extracted/{r.batch}" for r in known.select("batch").distinct().collect()], EXTRACTED_SCHEMA)
    files = materialize(ingest.discover_files(listing, folder, pattern).join(known, "path", "left_anti"))
    if files.isEmpty():
        nothing = empty_table(spark, EXTRACTED_SCHEMA)
        return backfill.staged_changes(nothing, nothing)

    batch = uuid.uuid4().hex
    scan = ingest.scan_workbooks(sheet_cells, files)
    extracted = ingest.filter_extracted(ingest.conform_rows(scan, ingest.workbook_layouts(scan)))
    extracted.select(EXTRACTED_SCHEMA.names).write.mode("errorifexists").parquet(f"{root}/extracted/{batch}")
    arrived = read([f"{root}/extracted/{batch}"], EXTRACTED_SCHEMA)

    replace_staging(backfill.build_staging(before.unionByName(arrived)), f"{root}/staging")
    changes = materialize(backfill.staged_changes(before, arrived))
    add_write(files.select("path", F.lit(batch).alias("batch")), f"{root}/workbooks")
    return changes
