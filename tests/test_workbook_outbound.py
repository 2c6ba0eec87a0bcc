"""From workbook files to status requests and exceptions."""

from __future__ import annotations

import re

from haulbox.__main__ import main
from haulbox.sources.workbooks import REPORT_COLUMNS, ROW_SCHEMA, scan_workbooks, sheet_faults, sheet_rows

from written_tables import write_tables, write_workbook

# All files below are made up for the test; addresses use reserved example domains.


def _load(load, carrier, dest="DC 1"):
    return [load, carrier, dest, "open", "2026-09-01 08:00:00", None, None]


def test_workbooks_lead_to_drafts_and_exceptions(spark, tmp_path):
    reports = tmp_path / "reports"
    reports.mkdir()
    # Four sheets, one of them empty: the first two merge into the overnight section.
    write_workbook(reports / "report_7.xlsx", [
        ("Night", [REPORT_COLUMNS]),
        ("Late night", [REPORT_COLUMNS, _load("0001", "Acme"), _load("0002", "Nobody")]),
        ("Hot", [REPORT_COLUMNS, _load("0003", "Acme", "DC 9")]),
        ("No names", [["load_id", "status"], ["0004", "open"]]),
    ])
    (reports / "report_8.xlsx").write_bytes(b"no workbook")
    (reports / "report_9.xlsx").write_bytes(b"")
    write_workbook(tmp_path / "carriers.xlsx", [
        ("A", [["Carrier", "AFTERHOUR CONTACTS"], ["Acme ", "old@acme.example"], [" Acme", "ops@acme.example"]]),
        ("B", [["Carrier", "AFTERHOUR CONTACTS"], ["Nobody", "unused@x.example"]]),
    ])
    write_workbook(tmp_path / "destinations.xlsx", [("A", [["Dest Name", "Email Group"], ["DC 1", "dc1@x.example"]])])
    (tmp_path / "runs.csv").write_text("report_id,mailbox,run_at\n7,desk@example.com,2026-09-01 22:30:10\n")
    tables = write_tables(
        spark, tmp_path / "tables",
        templates=[("hot_loads", "Hot {carrier_name}", "{table}"), ("overnight_update", "Night {carrier_name}", "{table}")],
    )
    before = {p.name: p.read_bytes() for p in reports.iterdir()}

    paths = main([
        "workbooks", "--tables", tables, "--outbox", str(tmp_path / "outbox"), "--out", str(tmp_path / "out"),
        "--reports", str(reports), "--carriers", str(tmp_path / "carriers.xlsx"),
        "--destinations", str(tmp_path / "destinations.xlsx"), "--runs", str(tmp_path / "runs.csv"),
    ])

    drafts = spark.read.parquet(str(tmp_path / "outbox"))
    assert sorted(r.subject for r in drafts.collect()) == ["Hot Acme", "Night Acme"]
    exceptions = spark.read.parquet(paths["exceptions"]).collect()
    assert sorted((r.job, r.item_key.split("reports/")[-1], r.reason) for r in exceptions) == [
        ("outbound", "7/0/Nobody", "no_contact"),
        ("workbook_ingest", "report_7.xlsx/3", "missing_column"),
        ("workbook_ingest", "report_8.xlsx", "unreadable_workbook"),
        ("workbook_ingest", "report_9.xlsx", "unreadable_workbook"),
    ]
    assert {p.name: p.read_bytes() for p in reports.iterdir()} == before

    faults = sheet_faults(scan_workbooks(spark, str(reports))).drop("path").collect()
    assert sorted(map(tuple, faults), key=lambda r: r[0]) == [
        (7, 3, "missing_column", 3), (8, None, "unreadable_workbook", 0), (9, None, "unreadable_workbook", 0),
    ]


def test_sheet_rows_need_no_aggregation(spark):
    parsed = spark.createDataFrame(
        [("a", "row", 0, "s", 1, {0: "x", 2: "y"}, None), ("a", "row", 0, "s", 2, {0: "", 1: "no", 2: "v"}, None), ("a", "row", 0, "s", 3, {1: "no"}, None)],
        ROW_SCHEMA,
    )
    rows = sheet_rows(parsed, ["x", "y", "z"])
    assert [tuple(r) for r in rows.collect()] == [("a", 0, 2, None, "v", None)]
    assert "Aggregate" not in rows.drop("path")._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def test_sheet_rows_find_their_header_without_being_sorted(spark):
    parsed = spark.createDataFrame(
        [
            ("a", "row", 0, "s", 1, {0: "x"}, None), ("a", "row", 0, "s", 2, {0: "v"}, None),
            ("a", "row", 1, "t", 1, {1: "x"}, None), ("a", "row", 1, "t", 2, {0: "no", 1: "w"}, None),
            # Made up for the test: a file that breaks off after its second row.
            ("b", "row", 0, "s", 1, {0: "x"}, None), ("b", "row", 0, "s", 2, {0: "lost"}, None),
            ("b", "error", None, None, None, None, "cut off"),
        ],
        ROW_SCHEMA,
    )
    rows = sheet_rows(parsed, ["x"])
    assert sorted(map(tuple, rows.collect())) == [("a", 0, 2, "v"), ("a", 1, 2, "w")]
    plan = sheet_rows(parsed, ["x"])._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortMergeJoin \[path#\d+, sheet_idx#\d+\]", plan)
