"""Small tables and workbooks written for a test."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import SparkSession

from haulbox.sources.tables import SCHEMAS, table_path


def write_tables(spark: SparkSession, folder, **tables) -> str:
    """Write small tables as Parquet with their declared schemas; missing tables are empty.

    Each keyword is a table name and a list of tuples in schema order.
    """
    folder = str(folder)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


TS = dt.datetime

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, sheets):
    """Write a minimal .xlsx by hand: inline-string cells, one shared string, sheets in order."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_NS}" xmlns:r="{_R}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
        ) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets))
                   ) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_NS}"><si><r><t>Acme</t></r><r><t xml:space="preserve"> Freight </t></r></si></sst>')
        for i, (_, rows) in enumerate(sheets):
            cells = []
            for r, row in enumerate(rows, start=1):
                cs = "".join(
                    (f'<c r="{chr(65 + c)}{r}" t="s"><v>0</v></c>' if v == "@shared" else
                     f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
                    for c, v in enumerate(row) if v is not None
                )
                cells.append(f'<row r="{r}">{cs}</row>')
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{_NS}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
