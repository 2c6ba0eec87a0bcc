"""Bulk ingest of load-report workbooks (.xlsx) into report rows.

Workbooks are read as binary files, one file per task.  A small helper
unzips each file and streams its sheet XML into one row per sheet, one row per
sheet row with the texts of its cells, and one row per unreadable file.
Everything after that is Spark: the first row of each sheet names the columns,
and a join by file and sheet tells the other rows which cell is which.

Only text, shared-string, inline-string, number and boolean cells are read;
numbers and dates stay as the text written in the cell.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.functions.text import wall_clock
from haulbox.session import checkpoint_root
from haulbox.sources.tables import SCHEMAS

# The parsing helpers below run in Python workers.  Shipping them by value
# means the workers need only the standard library and pyarrow, not this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of a load-report sheet, by their header names.
REPORT_COLUMNS = ["load_id", "carrier_name", "dest_name", "status", "pickup_at", "delivery_due", "notes"]
# Columns without which a sheet cannot be used.
REQUIRED_COLUMNS = ["carrier_name", "dest_name"]

# Report id taken from the file name: the last run of digits before ".xlsx".
REPORT_ID_PATTERN = r"(\d+)\.xlsx$"

# Day zero of spreadsheet date serial numbers.
_SERIAL_EPOCH = "1899-12-30 00:00:00"

SHEET = "sheet"
CELL = "cell"
STRING = "string"
ROW = "row"
ERROR = "error"

ROW_SCHEMA = (
    "path string, part string, sheet_idx int, sheet_name string, row_num bigint, cells map<int,string>, error string"
)
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(), "part": pa.string(), "sheet_idx": pa.int32(), "sheet_name": pa.string(),
        "row_num": pa.int64(), "cells": pa.map_(pa.int32(), pa.string()), "error": pa.string(),
    }
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CHUNK = 5_000
# What the parser raises for files that are cut off, damaged, encrypted or no workbooks at all.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, EOFError, KeyError, ET.ParseError, ValueError, OSError, RuntimeError,
)


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet files use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(elem: ET.Element) -> str:
    """All ``<t>`` text below a string item or inline string, runs concatenated."""
    return _unescape("".join(t.text or "" for t in elem.iter(f"{_MAIN}t")))


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` of every sheet, in workbook order."""
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), part))
    return out


def _workbook_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Sheet, cell, shared-string and error rows of one workbook file."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheets = _sheet_parts(z)
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as f:
                idx = 0
                for _, elem in ET.iterparse(f):
                    if elem.tag == f"{_MAIN}si":
                        yield (path, STRING, None, None, idx, None, None, _text_of(elem), None)
                        idx += 1
                        elem.clear()
        for sheet_idx, (name, part) in enumerate(sheets):
            yield (path, SHEET, sheet_idx, name, None, None, None, None, None)
            with z.open(part) as f:
                # References are optional: a row or cell without one follows the last.
                row_num, col_idx = 0, -1
                for event, elem in ET.iterparse(f, events=("start", "end")):
                    if elem.tag == f"{_MAIN}row":
                        if event == "start":
                            row_num, col_idx = int(elem.get("r", row_num + 1)), -1
                        else:
                            elem.clear()
                        continue
                    if event == "start" or elem.tag != f"{_MAIN}c":
                        continue
                    ref = elem.get("r")
                    col_idx = _column_index(ref) if ref else col_idx + 1
                    kind = elem.get("t", "n")
                    if kind == "inlineStr":
                        is_elem = elem.find(f"{_MAIN}is")
                        value = _text_of(is_elem) if is_elem is not None else None
                    else:
                        v = elem.find(f"{_MAIN}v")
                        value = None if v is None or v.text is None else _unescape(v.text)
                    yield (path, CELL, sheet_idx, name, row_num, col_idx, kind, value, None)
    except UNREADABLE as err:
        yield (path, ERROR, None, None, None, None, None, None, f"{type(err).__name__}: {err}")


def _cell_text(kind: str, value: str | None, strings: list[str]) -> str | None:
    if kind == "s":
        return strings[int(value)] if value and value.isdecimal() and int(value) < len(strings) else None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value


def _gathered_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Sheets, sheet rows with the texts of their cells by column, and errors of one workbook file."""
    strings: list[str] = []
    at, sheet_name, cells = None, None, []
    for _, part, sheet_idx, name, row_num, col_idx, kind, value, error in _workbook_rows(path, content):
        if part == STRING:
            strings.append(value)
            continue
        if at and (part != CELL or at != (sheet_idx, sheet_name, row_num)):
            yield (path, ROW, *at, cells, None)
            at, cells = None, []
        if part == CELL:
            at = (sheet_idx, sheet_name, row_num)
            cells.append((col_idx, _cell_text(kind, value, strings)))
        else:
            sheet_name = name
            yield (path, part, sheet_idx, name, None, None, error)
    if at:
        yield (path, ROW, *at, cells, None)


def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: binary files in, sheet rows out, in bounded chunks."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _gathered_rows(path.as_py(), content.as_py())
            while chunk := list(islice(rows, _CHUNK)):
                columns = [pa.array(c, f.type) for c, f in zip(zip(*chunk), _ARROW_SCHEMA)]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.xlsx`` file below ``folder`` parsed into sheets and their rows.

    Each file is parsed once, by one task, and the rows are checkpointed to
    the shared checkpoint folder, as jobs read them more than once.
    """
    checkpoint_root(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    cells = files.mapInArrow(parse_workbooks, ROW_SCHEMA).checkpoint(eager=True)
    # Scans pass over files of no bytes, so these are found by their names.
    key = lambda path: F.regexp_replace(path, "^file:/+", "/")
    listed = spark.createDataFrame([(unquote(p),) for p in files.inputFiles()], "path string")
    empty = listed.join(cells.select(key("path").alias("key")).distinct(), key("path") == F.col("key"), "left_anti")
    return cells.unionByName(
        empty.select("path", F.lit(ERROR).alias("part"), F.lit("empty file").alias("error")), allowMissingColumns=True
    )


def _looked_up(few: DataFrame) -> DataFrame:
    """One row per sheet, marked for a join with the many rows of the sheets.

    A task then keeps its share of the few and lets the others pass, which it
    would sort otherwise.
    """
    return few.hint("shuffle_hash")


def _readable(cells: DataFrame, part: str) -> DataFrame:
    """The rows of one kind, without those of files that break off while they are read."""
    broken = cells.where(F.col("part") == ERROR).select("path").distinct()
    return cells.where(F.col("part") == part).join(broken, "path", "left_anti")


def sheet_rows(cells: DataFrame, columns: list[str]) -> DataFrame:
    """One row per data row of every sheet: ``path``, ``sheet_idx``, ``row_num`` and the cells of ``columns``.

    Cell text is kept exactly; empty cells are NULL.  The first row of a sheet
    is its header and names the columns; header names not in ``columns`` are
    ignored.  A file that breaks off while it is read gives no rows.
    """
    named = lambda c: F.map_keys(F.map_filter("cells", lambda _, text: text == c))
    places = F.struct(*[named(c).alias(f"c{i}") for i, c in enumerate(columns)])
    header = _readable(cells, ROW).where("row_num = 1").select("path", "sheet_idx", places.alias("_at"))
    at = [F.col(f"_at.c{i}") for i in range(len(columns))]
    # Files that break off have no header here, so their rows find none.
    body = cells.where((F.col("part") == ROW) & (F.col("row_num") > 1)).join(_looked_up(header), ["path", "sheet_idx"])
    body = body.where(F.arrays_overlap(F.map_keys("cells"), F.flatten(F.array(*at))))
    text = lambda places: F.array_max(F.transform(places, lambda i: F.nullif(F.try_element_at("cells", i), F.lit(""))))
    return body.select("path", "sheet_idx", "row_num", *[text(a).alias(c) for a, c in zip(at, columns)])


def _report_id(pattern: str = REPORT_ID_PATTERN) -> F.Column:
    return F.regexp_extract("path", pattern, 1).try_cast("bigint").alias("report_id")


def workbook_rows(cells: DataFrame, columns: list[str] = REPORT_COLUMNS,
                  report_id_pattern: str = REPORT_ID_PATTERN) -> DataFrame:
    """The data rows of every sheet with their report id and their position under the header."""
    return sheet_rows(cells, columns).select(
        _report_id(report_id_pattern),
        F.col("sheet_idx").cast("int").alias("sheet_idx"),
        (F.col("row_num") - 1).cast("bigint").alias("row_pos"),
        *columns,
    )


def workbook_sheets(cells: DataFrame) -> DataFrame:
    """``path``, ``report_id``, ``sheet_idx`` and ``sheet_name`` of every sheet of readable files, empty ones too."""
    return _readable(cells, SHEET).select("path", _report_id(), "sheet_idx", "sheet_name")


def complete_sheets(cells: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """``path`` and ``sheet_idx`` of the sheets whose header has all ``required`` columns."""
    wanted = F.array(*[F.lit(c) for c in required])
    header = _readable(cells, ROW).where("row_num = 1")
    return header.where(F.size(F.array_except(wanted, F.map_values("cells"))) == 0).select("path", "sheet_idx")


def report_tables(cells: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables ``report_sheets`` and ``report_rows`` of parsed load reports.

    ``runs`` lists the ``report_id``, ``mailbox`` and ``run_at`` of the reports
    to send.  Rows of a sheet are numbered from 1 in ``row_idx``.  A sheet
    without a required column counts as a sheet but gives no rows.
    """
    sheets = workbook_sheets(cells).withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    sheets = sheets.join(runs.select("report_id", "mailbox", "run_at"), "report_id")
    rows = sheet_rows(cells, REPORT_COLUMNS).join(_looked_up(complete_sheets(cells)), ["path", "sheet_idx"], "left_semi")
    rows = rows.withColumns({"report_id": _report_id(), "row_idx": F.col("row_num") - 1})
    for c in ("pickup_at", "delivery_due"):
        rows = rows.withColumn(c, serial_date_text(F.col(c)).try_cast("timestamp_ntz"))
    return sheets.select(*SCHEMAS["report_sheets"].fieldNames()), rows.select(*SCHEMAS["report_rows"].fieldNames())


def directory_table(cells: DataFrame, columns: dict[str, str]) -> DataFrame:
    """A contact directory from the first sheet of its workbook, in file order.

    ``columns`` maps header names to column names.
    """
    rows = sheet_rows(cells, list(columns)).where("sheet_idx = 0")
    return rows.select((F.col("row_num") - 1).alias("row_idx"), *[F.col(f"`{k}`").alias(v) for k, v in columns.items()])


def sheet_faults(cells: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per unreadable file and per sheet whose header lacks one of the ``required`` columns.

    ``n_rows_read`` counts the data rows of the file's faultless sheets.
    """
    complete = complete_sheets(cells, required)
    lacking = workbook_sheets(cells).join(complete, ["path", "sheet_idx"], "left_anti").select(
        "path", "sheet_idx", F.lit("missing_column").alias("reason")
    )
    unreadable = cells.where(F.col("part") == ERROR).select(
        "path", F.lit(None).cast("int").alias("sheet_idx"), F.lit("unreadable_workbook").alias("reason")
    )
    read = sheet_rows(cells, REPORT_COLUMNS).join(_looked_up(complete), ["path", "sheet_idx"], "left_semi")
    read = read.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    return lacking.unionByName(unreadable).join(read, "path", "left").select(
        "path", _report_id(), "sheet_idx", "reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows_read")
    )


def workbook_exceptions(cells: DataFrame) -> DataFrame:
    """Files that could not be read, as exception rows."""
    return cells.where(F.col("part") == ERROR).select(
        F.lit("workbook_ingest").alias("job"),
        F.col("path").alias("item_key"),
        F.lit("unreadable_workbook").alias("reason"),
        F.col("error").alias("detail"),
    )


def serial_date_text(text: F.Column) -> F.Column:
    """A spreadsheet date serial number (days since 1899-12-30, fraction = time of day) as
    ``yyyy-MM-dd HH:mm:ss``; text that is not a number is kept as it is."""
    serial = text.try_cast("double")
    seconds = F.round(serial * F.lit(86400)).cast("bigint")
    stamp = F.timestamp_add("SECOND", seconds, F.lit(_SERIAL_EPOCH).cast("timestamp_ntz"))
    return F.when(serial.isNotNull(), wall_clock(stamp)).otherwise(text)


def read_workbooks(
    spark: SparkSession, folder: str, columns: list[str] = REPORT_COLUMNS, date_columns: list[str] = ()
) -> DataFrame:
    """Report rows of every workbook below ``folder``.

    Cells of ``date_columns`` written as date serial numbers are shown as
    ``yyyy-MM-dd HH:mm:ss`` text; all other cells keep their text.
    """
    rows = workbook_rows(scan_workbooks(spark, folder), columns)
    for c in date_columns:
        rows = rows.withColumn(c, serial_date_text(F.col(c)))
    return rows
