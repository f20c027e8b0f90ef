"""Continuous workbook extraction.

Decoded workbook rows (the columns of the cell-rows table: path,
sheet_index, sheet_name, row_index, cells) arrive as Parquet files in a
landing folder; each file holds whole workbooks. Every micro-batch runs the
batch extraction on the workbooks it brought, since a workbook's layout and
rows depend on that workbook alone, and writes them under its own batch
folder of the extracted table. A batch replayed after a restart is skipped if
its write was finished and written anew if not, so each workbook lands exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payledger import rules
from payledger.operators import ingest
from payledger.sources.tables import SHEET_CELLS_SCHEMA
from payledger.sources.writes import add_write, finished_writes, read_batches


def extract_batch(
    cells: DataFrame, folder: str = rules.LANDING_FOLDER, pattern: str = rules.WORKBOOK_GLOB
) -> DataFrame:
    """Extracted rows of the whole workbooks in ``cells``."""
    listing = cells.select("path").distinct().withColumn("size_bytes", F.lit(None).cast("bigint"))
    files = ingest.discover_files(listing, folder, pattern)
    scan = ingest.scan_workbooks(cells, files)
    return ingest.filter_extracted(ingest.conform_rows(scan, ingest.workbook_layouts(scan)))


def start_extract_stream(
    spark: SparkSession,
    landing: str,
    extracted: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    folder: str = rules.LANDING_FOLDER,
    pattern: str = rules.WORKBOOK_GLOB,
) -> StreamingQuery:
    """Start extracting the cell-row files that land in ``landing``.

    Output goes to ``extracted``/batch=<id>; progress is kept in
    ``checkpoint``. With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running. A batch takes all files that
    have landed, or at most ``files_per_batch``, and reads them side by side.
    """
    reader = spark.readStream.schema(SHEET_CELLS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{extracted}/batch={batch_id}"
        if not finished_writes(spark, target):
            add_write(extract_batch(batch, folder, pattern), target)

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_extracted(spark: SparkSession, extracted: str) -> DataFrame:
    """The extracted table written by the stream, without its batch column."""
    return read_batches(spark, extracted).drop("batch")
