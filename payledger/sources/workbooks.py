"""Landing-folder listing and distributed decoding of .xlsx workbooks.

Spark has no Excel source, so workbook bytes are read with the binaryFile
source, or taken from a table, and each workbook is parsed on an executor inside
``mapInArrow``. A workbook cannot be split, so parallelism is one task slot per
file. Every workbook is read whole or not at all: one that can't be read leaves
a single row that says why.

Cells become texts: shared and inline strings with their formatted runs joined,
booleans, stored results of formulas and numbers as plain decimals, or as
``YYYY-MM-DD HH:MM:SS`` in a date format. Blank, empty and error cells, and
dates after the year 9999, are NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.sources.tables import SHEET_CELLS_SCHEMA

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_EPOCH, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Decoded rows, and ``reason`` in the only row of a workbook that can't be read.
DECODED_SCHEMA = T.StructType([*SHEET_CELLS_SCHEMA.fields, T.StructField("reason", T.StringType())])
_DECODED_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_index", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("reason", pa.string()),
    ]
)


def folder_path(spark: SparkSession, folder: str) -> str:
    """``folder`` as the paths of its listed and decoded files begin: whole, without a scheme."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath()


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` (path, size_bytes, modified_at), zero-byte
    files included. Only file metadata is listed, as Spark's own file index
    does; no content is read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            if status.isFile():
                entries.append(
                    (
                        status.getPath().toUri().getPath(),
                        int(status.getLen()),
                        dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc),
                    )
                )
    return spark.createDataFrame(entries, "path string, size_bytes bigint, modified_at timestamp")


def decode_workbooks(
    spark: SparkSession, folder: str, pattern: str = "*.xlsx", first_sheet_only: bool = False
) -> DataFrame:
    """``decode_files`` for the workbooks in ``folder`` whose name matches ``pattern``."""
    binary = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return decode_files(binary.withColumn("path", F.regexp_replace("path", _SCHEME, "")), first_sheet_only)


def decode_files(files: DataFrame, first_sheet_only: bool = False) -> DataFrame:
    """Rows of the workbooks in ``files`` (path, content), as ``DECODED_SCHEMA``.

    Rows run from 0 to a sheet's last row with a value, blank ones between included.
    ``sheet_rows`` and ``unreadable_files`` take the result apart.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    rows = [(path, *row, None) for row in decode_workbook(content.as_py(), first_sheet_only)]
                except Exception as error:  # a damaged file, however it fails, must not stop the others
                    rows = [(path, None, None, None, None, _reason(error))]
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, _DECODED_ARROW, strict=True)], schema=_DECODED_ARROW
                    )

    return files.select("path", "content").mapInArrow(decode, DECODED_SCHEMA)


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """The rows of all workbooks that could be read."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """The workbooks that couldn't be read: path and reason."""
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")


class UnreadableWorkbook(ValueError):
    """A workbook whose parts don't fit together."""


def _reason(error: Exception) -> str:
    if isinstance(error, UnreadableWorkbook):
        return str(error)
    if isinstance(error, zipfile.BadZipFile):
        return "no workbook, or cut off"
    if isinstance(error, (zlib.error, EOFError)):
        return "damaged data"
    if isinstance(error, ET.ParseError):
        return "damaged sheet"
    return f"damaged: {type(error).__name__}"


def decode_workbook(content: bytes, first_sheet_only: bool = False) -> list[tuple[int, str, int, list[str | None]]]:
    """(sheet_index, sheet_name, row_index, cells) for every row, in sheet order.

    Raises an error if the first sheet can't be read whole; a later sheet that can't
    is left out.
    """
    if not content:
        raise UnreadableWorkbook("empty file")
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        if "xl/workbook.xml" not in names:
            raise UnreadableWorkbook("no workbook, or cut off")
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        settings = workbook.find("{*}workbookPr")
        old = settings is not None and settings.get("date1904") in ("1", "true")
        shared = _shared_strings(book) if "xl/sharedStrings.xml" in names else []
        texts = _CellTexts(shared, _date_styles(book) if "xl/styles.xml" in names else set(), _EPOCH_1904 if old else _EPOCH)
        for sheet_index, (sheet_name, target) in enumerate(_sheets(book, workbook)):
            if sheet_index and first_sheet_only:
                break
            try:
                rows = _sheet_rows(book, target, texts)
            except Exception:
                if not sheet_index:
                    raise
                continue
            out += [(sheet_index, sheet_name, i, cells) for i, cells in enumerate(rows)]
    return out


def _sheets(book: zipfile.ZipFile, workbook: ET.Element) -> list[tuple[str, str]]:
    """Name and file of every sheet, in the workbook's own order."""
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): link.get("Target").lstrip("/") for link in links.findall("{*}Relationship")}
    out = []
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        target = targets[next(v for k, v in sheet.items() if k.endswith("}id"))]
        out.append((sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    if not out:
        raise UnreadableWorkbook("no sheets")
    return out


def _joined_runs(item: ET.Element) -> str:
    """A text with its formatted runs joined, without notes on its pronunciation."""
    return "".join(t.text or "" for part in ("{*}t", "{*}r/{*}t") for t in item.iterfind(part))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    return [_joined_runs(item) for item in ET.fromstring(book.read("xl/sharedStrings.xml")).iterfind("{*}si")]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Cell styles whose number format shows a date or time."""
    root = ET.fromstring(book.read("xl/styles.xml"))
    dates = set(_DATE_FORMAT_IDS)
    for custom in root.iterfind("{*}numFmts/{*}numFmt"):
        code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", custom.get("formatCode", ""))
        if _DATE_CODE.search(code):
            dates.add(int(custom.get("numFmtId")))
    styles = root.iterfind("{*}cellXfs/{*}xf")
    return {i for i, style in enumerate(styles) if int(style.get("numFmtId", "0")) in dates}


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref.rstrip("0123456789"):
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


class _CellTexts:
    """Cells of one workbook as texts."""

    def __init__(self, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> None:
        self.shared, self.date_styles, self.epoch = shared, date_styles, epoch

    def __call__(self, cell: ET.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find("{*}is")
            return (_joined_runs(node) or None) if node is not None else None
        value = cell.findtext("{*}v")
        if not value or kind == "e":
            return None
        if kind == "s":
            if not 0 <= int(value) < len(self.shared):
                raise UnreadableWorkbook("refers to shared texts that it lacks")
            return self.shared[int(value)] or None
        if kind == "b":
            return "True" if value in ("1", "true") else "False"
        if kind in ("str", "d"):
            return value
        return self._date(float(value)) if int(cell.get("s", "0")) in self.date_styles else _number(value)

    def _date(self, days: float) -> str | None:
        # Day 60 is a 29 February 1900 that never was.
        shift = 1 if self.epoch == _EPOCH and days < 60 else 0
        try:
            stamp = self.epoch + dt.timedelta(days=shift, seconds=round(days * 86400))
        except OverflowError:  # no date, such as 20200115 in a date cell
            return None
        return stamp.isoformat(" ")


def _number(text: str) -> str:
    """A plain decimal, whole numbers without a point."""
    if re.fullmatch(r"[+-]?[0-9]+", text.strip()):
        return str(int(text))
    value = float(text)
    if value.is_integer():
        return str(int(Decimal(repr(value))))
    return format(Decimal(repr(value)), "f")


def _sheet_rows(book: zipfile.ZipFile, target: str, texts: _CellTexts) -> list[list[str | None]]:
    """Cells of all rows up to the last one with a value."""
    rows: dict[int, list[str | None]] = {}
    at = 0
    with book.open(target) as stream:
        for _, element in ET.iterparse(stream, events=("end",)):
            if not element.tag.endswith("}row"):
                continue
            at = int(element.get("r", at + 1))
            cells: dict[int, str] = {}
            position = 0
            for cell in element.iterfind("{*}c"):
                position = _column_index(cell.get("r")) if cell.get("r") else position
                if (text := texts(cell)) is not None:
                    cells[position] = text
                position += 1
            if cells:
                rows[at - 1] = [cells.get(i) for i in range(max(cells) + 1)]
            element.clear()
    return [rows.get(i, []) for i in range(max(rows, default=-1) + 1)]
