"""Decoding .xlsx bytes on executors: an exact round trip of real cell rows
through workbooks the test writes, and the cell types a payroll sheet uses."""

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from payledger import rules
from payledger.operators import ingest
from payledger.plans.pipeline import LoadPaths, run_folder_load, run_payroll_load
from payledger.session import new_run_dir
from payledger.sources.tables import read_table, seed_tables
from payledger.sources.workbooks import decode_files, decode_workbooks, list_folder, sheet_rows, unreadable_files
from tests.conftest import table_dir

_CT = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="xml" ContentType="application/xml"/></Types>'
)
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_workbook(path, sheets, shared=(), styles=None):
    """Write a minimal workbook. ``sheets`` is a list of (name, rows) where
    rows maps a row index to a list of cell XML fragments or texts."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        entries = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{_REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{items}</sst>')
        if styles:
            z.writestr("xl/styles.xml", styles)
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, cells in sorted(rows.items()):
                parts = []
                for c, cell in enumerate(cells):
                    if cell is None:
                        continue
                    ref = f"{_col(c)}{r + 1}"
                    if cell.startswith("<c ") or cell.startswith("<c>"):
                        parts.append(f'<c r="{ref}"' + cell[2:])
                    else:
                        parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(cell)}</t></is></c>')
                body.append(f'<row r="{r + 1}">{"".join(parts)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')


def _trim(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


def test_round_trip_of_cell_rows(spark):
    cells = spark.read.parquet(f"{table_dir('sf0.001')}/sheet_cells.parquet")
    source = {}
    for r in cells.collect():
        source.setdefault(r.path, {}).setdefault((r.sheet_index, r.sheet_name), {})[r.row_index] = list(r.cells)
    folder = tempfile.mkdtemp(prefix="payledger-xlsx-")
    expected = set()
    for path, sheets in source.items():
        name = os.path.basename(path) + ".book.xlsx"
        ordered = [(sheet_name, rows) for (_, sheet_name), rows in sorted(sheets.items())]
        write_workbook(os.path.join(folder, name), ordered)
        for sheet_index, (sheet_name, rows) in enumerate(ordered):
            last = max(rows)
            for row_index in range(last + 1):
                expected.add((name, sheet_index, sheet_name, row_index, _trim(rows.get(row_index, []))))
    decoded = sheet_rows(decode_workbooks(spark, folder, "*.xlsx"))
    got = {
        (os.path.basename(r.path), r.sheet_index, r.sheet_name, r.row_index, _trim(r.cells))
        for r in decoded.collect()
    }
    assert got == expected


def test_cell_types_and_broken_files(spark):
    folder = tempfile.mkdtemp(prefix="payledger-xlsx-")
    styles = (
        f'<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    rows = {
        0: ["Reporte mensual"],
        2: ['<c t="s"><v>0</v></c>', '<c t="s"><v>1</v></c>', "Ingreso Bruto", "Fecha", "Apellidos"],
        3: ['<c><v>1</v></c>', "ANA", '<c><v>25000.5</v></c>', '<c s="1"><v>43845</v></c>', "DIAZ"],
        4: ['<c><v>2</v></c>', None, '<c t="e"><v>#N/A</v></c>', '<c s="2"><v>43845.5</v></c>', '<c t="b"><v>1</v></c>'],
        5: ["3", '<c s="1"><v>20200115</v></c>', "x"],  # no such date
    }
    write_workbook(os.path.join(folder, "NOMINA-EMPLEADO-FIJO-MARZO-2026.xlsx"), [("NOMINA", rows), ("Resumen", {0: ["x"]})],
                   shared=("Cant.", "NOMBRE"), styles=styles)
    with open(os.path.join(folder, "NOMINA-EMPLEADO-FIJO-ABRIL-2026.xlsx"), "wb") as f:
        f.write(b"not a zip file")  # made-up corrupt workbook
    open(os.path.join(folder, "NOMINA-EMPLEADO-FIJO-MAYO-2026.xlsx"), "wb").close()
    decoded = sheet_rows(decode_workbooks(spark, folder, "NOMINA-EMPLEADO-FIJO-*.xlsx"))
    got = {(r.sheet_index, r.row_index): list(r.cells) for r in decoded.collect()}
    assert got == {
        (0, 0): ["Reporte mensual"],
        (0, 1): [],
        (0, 2): ["Cant.", "NOMBRE", "Ingreso Bruto", "Fecha", "Apellidos"],
        (0, 3): ["1", "ANA", "25000.5", "2020-01-15 00:00:00", "DIAZ"],
        (0, 4): ["2", None, None, "2020-01-15 12:00:00", "True"],
        (0, 5): ["3", None, "x"],
        (1, 0): ["x"],
    }
    listing = list_folder(spark, folder)
    assert listing.count() == 3
    assert listing.where(F.col("size_bytes") == 0).count() == 1
    files = ingest.discover_files(listing, folder)
    audit = ingest.ingest_audit(files, ingest.scan_workbooks(decoded, files), ingest.workbook_layouts(ingest.scan_workbooks(decoded, files)))
    status = {r.source_file: (r.status, r.extracted_rows) for r in audit.collect()}
    assert status == {
        "NOMINA-EMPLEADO-FIJO-MARZO-2026.xlsx": ("ok", 1),
        "NOMINA-EMPLEADO-FIJO-ABRIL-2026.xlsx": ("unreadable", 0),
        "NOMINA-EMPLEADO-FIJO-MAYO-2026.xlsx": ("empty", 0),
    }


def test_whole_load_from_a_folder_that_is_not_local(spark):
    tables = table_dir("sf0.001")
    cells = spark.read.parquet(f"{tables}/sheet_cells.parquet")
    books = {}
    for r in cells.where(F.col("path").startswith(rules.LANDING_FOLDER)).collect():
        books.setdefault(r.path, {}).setdefault((r.sheet_index, r.sheet_name), {})[r.row_index] = list(r.cells)
    folder = tempfile.mkdtemp(prefix="payledger-xlsx-")
    for path, sheets in books.items():
        write_workbook(os.path.join(folder, os.path.basename(path)), [(name, rows) for (_, name), rows in sorted(sheets.items())])
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.payroll.link./books", f"file://{folder}")
    branch, seed = read_table(spark, tables, "branch"), seed_tables(spark, tables)
    found = run_folder_load(spark, "viewfs://payroll/books", branch, seed, LoadPaths(new_run_dir(spark, "from-folder")))
    expected = run_payroll_load(
        read_table(spark, tables, "workbook_files"), cells, branch, seed, LoadPaths(new_run_dir(spark, "from-cells"))
    )
    counts, wanted = ({r.table: r.rows for r in report.collect() if r.table != "ingest_audit"} for report in (found, expected))
    assert counts == wanted and counts["payroll_detail"] > 0


def test_values_as_a_sheet_shows_them(spark):
    styles = (
        f'<styleSheet xmlns="{_MAIN}"><numFmts count="2"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="&quot;RD$ de hoy&quot;#,##0.00"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
    )
    cells = {
        "<c><v>0.00001</v></c>": "0.00001",
        "<c><v>1.5E4</v></c>": "15000",
        "<c><v>27528.199999999999</v></c>": "27528.2",
        "<c><v>12345678901234567</v></c>": "12345678901234567",
        '<c s="2"><v>25000.0</v></c>': "25000",
        '<c s="1"><v>43845.1</v></c>': "2020-01-15 02:24:00",
        '<c s="1"><v>1</v></c>': "1900-01-01 00:00:00",
        '<c s="1"><v>2958466</v></c>': None,
        '<c t="s"><v>0</v></c>': None,
        '<c t="s"><v>1</v></c>': " N/A ",
        '<c t="str"><f>A1</f><v></v></c>': None,
        '<c t="inlineStr"><is><r><t>a</t></r><r><t> b</t></r><rPh><t>x</t></rPh></is></c>': "a b",
        '<c t="b"><v>0</v></c>': "False",
        "<c><v>7</v></c>": "7",
    }
    folder = tempfile.mkdtemp(prefix="payledger-xlsx-")
    path = os.path.join(folder, "a.xlsx")
    write_workbook(path, [("NOMINA", {1: list(cells), 5: ['<c t="e"><v>#N/A</v></c>']})], shared=("", " N/A "), styles=styles)
    rows = {r.row_index: list(r.cells) for r in sheet_rows(decode_workbooks(spark, folder)).collect()}
    assert rows == {0: [], 1: list(cells.values())}


def test_every_unreadable_workbook_has_its_reason(spark):
    """The damaged workbooks are made up for the test."""
    folder = tempfile.mkdtemp(prefix="payledger-xlsx-")
    path = os.path.join(folder, "a.xlsx")
    rows = {i: ["text", "<c><v>1</v></c>"] for i in range(50)}
    write_workbook(path, [("NOMINA", rows), ("Resumen", {0: ['<c t="s"><v>9</v></c>']})])
    good = open(path, "rb").read()
    write_workbook(path, [("NOMINA", rows | {50: ['<c t="s"><v>9</v></c>']})], shared=("one",))
    lacking = open(path, "rb").read()
    at = good.index(b"<row") + 40
    table = spark.createDataFrame(
        [
            ("good", good), ("empty", b""), ("missing", None), ("page", b"<html></html>"), ("half", good[: len(good) // 2]),
            ("lacking", lacking), ("damaged", good[:at] + b"<<<<" + good[at + 4 :]),
        ],
        "path string, content binary",
    )
    decoded = decode_files(table)
    assert {(r.path, r.sheet_index) for r in sheet_rows(decoded).collect()} == {("good", 0)}
    reasons = {r.path: r.reason for r in unreadable_files(decoded).collect()}
    assert reasons == {
        "empty": "empty file", "missing": "empty file", "page": "no workbook, or cut off", "half": "no workbook, or cut off",
        "lacking": "refers to shared texts that it lacks", "damaged": reasons["damaged"],
    } and reasons["damaged"]
