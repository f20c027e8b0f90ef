"""Workbook ingest: discovery, first-sheet scan, header detection and
canonicalisation, projection to the eleven staging columns and row filters.

A workbook's layout (header row and the cell index of every canonical
column) is found in one aggregation per file, computed map-side, and joined
back to the file's rows; no plan is built per file and no file's rows are
ever gathered into one task, so one huge workbook splits like any other
skewed join key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger import rules
from payledger.functions import clean_header, fold_accents, period_from_name, strip


def glob_to_regex(pattern: str) -> str:
    """Full-match Java regex for a file-name glob with ``*`` and ``?``."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def discover_files(
    listing: DataFrame, folder: str = rules.LANDING_FOLDER, pattern: str = rules.WORKBOOK_GLOB
) -> DataFrame:
    """Listed files directly in ``folder`` whose base name matches ``pattern``
    (case-sensitive). Columns: path, source_file, size_bytes."""
    parent = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    name = base_name(F.col("path"))
    return listing.where(
        (parent == folder.rstrip("/")) & name.rlike(glob_to_regex(pattern))
    ).select("path", name.alias("source_file"), "size_bytes")


def scan_workbooks(
    sheet_cells: DataFrame,
    files: DataFrame,
    missing_words: Sequence[str] = rules.MISSING_CELL_WORDS,
    drop_copies: bool = False,
) -> DataFrame:
    """First-sheet rows of the discovered files, blank rows included, with
    missing-value cell texts turned into NULL.

    Columns: source_file, source_row, cells. Decoded rows hold one row per
    (path, sheet, row); for inputs that may list a row twice, ``drop_copies``
    keeps one of each (at the cost of a shuffle of all cells).
    """
    words = F.array(*[F.lit(w) for w in missing_words])
    first_sheet = sheet_cells.where(F.col("sheet_index") == 0).join(
        files.select("path"), "path", "left_semi"
    )
    rows = first_sheet.dropDuplicates(["path", "sheet_index", "row_index"]) if drop_copies else first_sheet
    return rows.select(
        base_name(F.col("path")).alias("source_file"),
        F.col("row_index").alias("source_row"),
        F.transform("cells", lambda c: F.when(~F.array_contains(words, c), c)).alias("cells"),
    )


def header_text(cells: Column) -> Column:
    """A row's non-NULL cells stripped, lower-cased, joined with no separator
    and with accented vowels folded."""
    return fold_accents(F.array_join(F.transform(cells, lambda c: F.lower(strip(c))), ""))


def canonical_name(header: Column, synonyms: Mapping[str, str]) -> Column:
    cleaned = clean_header(header)
    mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, cleaned), cleaned)


def workbook_layouts(
    scan: DataFrame,
    keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    synonyms: Mapping[str, str] = rules.HEADER_SYNONYMS,
    columns: Sequence[str] = rules.EXTRACTED_COLUMNS,
) -> DataFrame:
    """One row per scanned file: header_row, matched, header (the header
    row's cells) and ``idx_<column>``, the leftmost header position of each
    canonical column (NULL when absent).

    The header is the first row whose header text contains a keyword, else
    row 0.
    """
    hit = header_text(F.col("cells")).rlike("|".join(re.escape(k) for k in keywords))
    hit_row = F.when(hit, F.col("source_row"))
    found = scan.groupBy("source_file").agg(
        F.min(hit_row).alias("_hit_row"),
        F.min_by("cells", hit_row).alias("_hit_cells"),
        F.min_by("cells", F.when(F.col("source_row") == 0, F.lit(0))).alias("_row0_cells"),
    )
    matched = F.col("_hit_row").isNotNull()
    layouts = found.select(
        "source_file",
        F.coalesce(F.col("_hit_row"), F.lit(0)).cast("bigint").alias("header_row"),
        matched.alias("matched"),
        F.when(matched, F.col("_hit_cells")).otherwise(F.col("_row0_cells")).alias("header"),
    )
    canon = F.transform("header", lambda h: canonical_name(h, synonyms))
    idx = {
        f"idx_{c}": F.when(F.array_position(canon, c) > 0, F.array_position(canon, c) - 1)
        .cast("int")
        for c in columns
    }
    return layouts.withColumns(idx)


def header_rows(layouts: DataFrame) -> DataFrame:
    return layouts.select("source_file", "header_row", "matched")


def canonical_headers(
    layouts: DataFrame, synonyms: Mapping[str, str] = rules.HEADER_SYNONYMS
) -> DataFrame:
    """Every header cell of every file with its canonical column name."""
    cells = layouts.select("source_file", F.posexplode("header").alias("position", "raw_header"))
    return cells.select(
        "source_file",
        F.col("position").cast("int").alias("position"),
        "raw_header",
        canonical_name(F.col("raw_header"), synonyms).alias("canonical"),
    )


def conform_rows(
    scan: DataFrame, layouts: DataFrame, columns: Sequence[str] = rules.EXTRACTED_COLUMNS
) -> DataFrame:
    """Every row below its file's header projected to ``columns`` as text."""
    idx_cols = [f"idx_{c}" for c in columns]
    joined = scan.join(layouts.select("source_file", "header_row", *idx_cols), "source_file")
    below = joined.where(F.col("source_row") > F.col("header_row"))
    return below.select(
        "source_file",
        "source_row",
        *[F.get(F.col("cells"), F.col(f"idx_{c}")).alias(c) for c in columns],
    )


def cleaned_salary(sueldo: Column) -> Column:
    """Salary text with NULL as '', '$' and ',' removed, then stripped."""
    return strip(F.translate(F.coalesce(sueldo, F.lit("")), "$,", ""))


def salary_ok(cleaned: Column, pattern: str = rules.SALARY_PATTERN) -> Column:
    return (cleaned == "") | cleaned.rlike(pattern)


def names_ok(nombres: Column, apellidos: Column) -> Column:
    return nombres.isNotNull() & (nombres != "") & apellidos.isNotNull() & (apellidos != "")


def salary_clean(conformed: DataFrame, pattern: str = rules.SALARY_PATTERN) -> DataFrame:
    """Rows whose cleaned salary is blank or a plain unsigned decimal."""
    cleaned = conformed.withColumn("_clean", cleaned_salary(F.col("sueldo_nominal")))
    return cleaned.where(salary_ok(F.col("_clean"), pattern)).select(
        "source_file", "source_row", F.col("_clean").alias("sueldo_nominal")
    )


def required_names_filter(conformed: DataFrame) -> DataFrame:
    """Rows with a non-empty given name and surname (nothing trimmed)."""
    return conformed.where(names_ok(F.col("nombres"), F.col("apellidos"))).select(
        "source_file", "source_row", "nombres", "apellidos"
    )


def filter_extracted(
    conformed: DataFrame, pattern: str = rules.SALARY_PATTERN, default_headcount: str = "1"
) -> DataFrame:
    """Conformed rows passing both filters, with the cleaned salary text and
    a missing head count set to ``default_headcount``."""
    cleaned = conformed.withColumn("sueldo_nominal", cleaned_salary(F.col("sueldo_nominal")))
    kept = cleaned.where(
        salary_ok(F.col("sueldo_nominal"), pattern) & names_ok(F.col("nombres"), F.col("apellidos"))
    )
    return kept.withColumn("cantidad", F.coalesce(F.col("cantidad"), F.lit(default_headcount)))


def extract_payroll(
    listing: DataFrame,
    sheet_cells: DataFrame,
    folder: str = rules.LANDING_FOLDER,
    pattern: str = rules.WORKBOOK_GLOB,
) -> DataFrame:
    """Workbook listing and decoded cells to conformed, junk-free text rows."""
    files = discover_files(listing, folder, pattern)
    scan = scan_workbooks(sheet_cells, files)
    return filter_extracted(conform_rows(scan, workbook_layouts(scan)))


def period_from_filename(files: DataFrame) -> DataFrame:
    return files.select("source_file", period_from_name(F.col("source_file")).alias("fecha"))


def ingest_audit(files: DataFrame, scan: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per discovered file: status, period and row counts by outcome.

    status is 'empty' for zero bytes, 'unreadable' when the file has no
    first-sheet rows, else 'ok'; counts are 0 unless 'ok'.
    """
    conformed = conform_rows(scan, layouts)
    clean = cleaned_salary(F.col("sueldo_nominal"))
    s_ok = salary_ok(clean)
    n_ok = names_ok(F.col("nombres"), F.col("apellidos"))
    stats = conformed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count(F.when(s_ok & n_ok, 1)).alias("extracted_rows"),
        F.count(F.when(~s_ok, 1)).alias("dropped_salary"),
        F.count(F.when(s_ok & ~n_ok, 1)).alias("dropped_names"),
    )
    read = layouts.select("source_file", F.lit(True).alias("_read"))
    joined = files.join(read, "source_file", "left").join(stats, "source_file", "left")
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("_read").isNull(), "unreadable")
        .otherwise("ok")
    )
    ok = status == "ok"
    counts = ["data_rows", "extracted_rows", "dropped_salary", "dropped_names"]
    return joined.select(
        "source_file",
        status.alias("status"),
        period_from_name(F.col("source_file")).alias("fecha"),
        *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in counts],
    )
