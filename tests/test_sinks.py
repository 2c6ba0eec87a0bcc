"""Outbox, combined report table, reply stream and workbook ingest: writes, reruns and replays."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from haulbox.operators.panels import contacts_by_role
from haulbox.plans import inbound, outbound, outbox
from haulbox.sinks.snapshots import read_snapshot
from haulbox.sources.tables import read_table
from haulbox.sources.workbooks import read_workbooks, scan_workbooks, workbook_exceptions

from written_tables import write_workbook


@pytest.fixture(scope="module")
def generated(data_root):
    return os.path.join(data_root, "sf0.001")


def test_combined_report_rewrites_only_given_reports(spark, generated, tmp_path):
    path = str(tmp_path / "combined")
    rows = outbound.Outbound(spark, generated).section_rows
    outbound.write_combined_report(rows, path)
    before = sorted(map(tuple, outbound.read_combined_report(spark, path).collect()))
    ids = sorted({r[0] for r in before})
    assert len(ids) > 1
    keep = ids[0]
    outbound.write_combined_report(rows.where(F.col("report_id") == keep), path)
    after = sorted(map(tuple, outbound.read_combined_report(spark, path).collect()))
    assert after == before


def test_batches_take_the_contacts_put_together_before(spark, generated):
    job = inbound.Inbound.from_tables(spark, generated)
    contacts = contacts_by_role(job.panel_words).checkpoint()
    again = inbound.Inbound(job.messages, job.folder_rules, None, contacts)
    assert sorted(map(tuple, again.replies.collect())) == sorted(map(tuple, job.replies.collect()))


def test_workbooks_read_back_as_report_rows(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    header = ["load_id", "carrier_name", "dest_name", "status", "pickup_at", "delivery_due", "notes"]
    write_workbook(folder / "report_7.xlsx", [
        ("Hot", [header, ["0001", "@shared", None, "a &amp; b", "2026-09-01 08:00:00", None, " x_x000D_y "]]),
        ("Empty", [header]),
        ("PM", [header, ["0002", "Beta", "DC 1", None, None, None, None], ["0003", "Beta", None, None, None, None, None]]),
    ])
    # Made up for the test: a file that is not a zip archive.
    (folder / "report_8.xlsx").write_bytes(b"not a workbook")
    rows = sorted(map(tuple, read_workbooks(spark, str(folder)).collect()))
    assert rows == [
        (7, 0, 1, "0001", "Acme Freight ", None, "a & b", "2026-09-01 08:00:00", None, " x\ry "),
        (7, 2, 1, "0002", "Beta", "DC 1", None, None, None, None),
        (7, 2, 2, "0003", "Beta", None, None, None, None, None),
    ]
    errors = workbook_exceptions(scan_workbooks(spark, str(folder))).collect()
    assert [(e.item_key.endswith("report_8.xlsx"), e.reason) for e in errors] == [(True, "unreadable_workbook")]


def test_job_runs_write_their_outputs(spark, generated, tmp_path):
    from haulbox.plans import runs

    box = str(tmp_path / "outbox")
    out = runs.run_outbound(spark, generated, box, str(tmp_path / "outbound"))
    reasons = {r.reason for r in spark.read.parquet(out["exceptions"]).collect()}
    assert reasons <= {"no_contact", "no_template"}
    inb = runs.run_inbound(spark, generated, box, str(tmp_path / "inbound"))
    snapshot = read_snapshot(spark, inb["snapshot"])
    assert os.path.isdir(os.path.join(inb["snapshot"], "mailbox=dispatch@linehaul.example.com"))
    # A stored snapshot is a messages table: it reads back with the declared schema.
    from haulbox.sources.tables import SCHEMAS

    as_input = spark.read.schema(SCHEMAS["messages"]).parquet(inb["snapshot"])
    assert sorted(as_input.schema.fieldNames()) == sorted(SCHEMAS["messages"].fieldNames())
    assert sorted(map(tuple, as_input.select("message_id", "mailbox", "unread").collect())) == sorted(
        map(tuple, snapshot.select("message_id", "mailbox", "unread").collect())
    )
    replies = inbound.inbound_replies(spark, generated).select("message_id")
    assert snapshot.join(replies, "message_id").where("unread").count() == 0
    assert snapshot.count() == read_table(spark, generated, "messages").select("message_id").distinct().count()
    assert spark.read.parquet(box).where("kind = 'request'").count() == outbound.carrier_drafts(spark, generated).count()
    import datetime as dt
    mr = runs.run_mark_read(spark, generated, str(tmp_path / "mark"), dt.date(2026, 9, 20), 6)
    flagged = spark.read.parquet(mr["flagged"])
    counted = spark.read.parquet(mr["marked_counts"]).agg(F.sum("n_marked")).first()[0]
    assert counted == flagged.where("changed").count()
    pg = runs.run_purge(spark, generated, str(tmp_path / "purge"))
    assert (read_snapshot(spark, pg["snapshot"]).count() + spark.read.parquet(pg["purge_audit"]).count()
            == snapshot.count())


def test_date_serials_become_text(spark):
    import datetime as dt

    from haulbox.sources.workbooks import serial_date_text

    values = ["46266.5", "46266", "2026-09-01 08:00:00", None, "0.25"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(serial_date_text(F.col("t"))).collect()]
    base = dt.datetime(1899, 12, 30)
    expected = [
        (base + dt.timedelta(days=46266.5)).strftime("%Y-%m-%d %H:%M:%S"),
        (base + dt.timedelta(days=46266)).strftime("%Y-%m-%d %H:%M:%S"),
        "2026-09-01 08:00:00",
        None,
        "1899-12-30 06:00:00",
    ]
    assert got == expected


def test_csv_exports_read_like_parquet(spark, generated, tmp_path):
    """Report tables exported as CSV (quotes, multi-line notes, NULLs) read back to the same rows."""
    folder = str(tmp_path / "csv")
    for name in ("report_sheets", "report_rows"):
        df = read_table(spark, generated, name)
        df.coalesce(1).write.option("header", "true").option("escape", '"').option(
            "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(f"{folder}/{name}.csv")
        back = read_table(spark, folder, name, fmt="csv")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_snapshot_reads_back_as_messages_table(spark, generated, tmp_path):
    from haulbox.sinks.snapshots import write_snapshot
    from haulbox.sources.tables import SCHEMAS

    folder = str(tmp_path / "next_day")
    snapshot = read_table(spark, generated, "messages").dropDuplicates(["message_id"])
    write_snapshot(snapshot, f"{folder}/messages.parquet")
    back = read_table(spark, folder, "messages")
    assert back.schema == SCHEMAS["messages"]
    assert sorted(map(repr, back.collect())) == sorted(map(repr, snapshot.collect()))


def test_command_line_runs_a_job(spark, generated, tmp_path):
    from haulbox.__main__ import main

    paths = main(["purge", "--tables", generated, "--out", str(tmp_path / "purge")])
    assert set(paths) == {"flagged", "snapshot", "purge_audit", "exceptions"}
    assert all(os.path.isdir(p) for p in paths.values())
    paths = main(["mark-read", "--tables", generated, "--out", str(tmp_path / "mark"), "--date", "2026-09-20",
                  "--hour", "6"])
    assert spark.read.parquet(paths["marked_counts"]).count() > 0


def test_table_formats_are_checked(spark, generated):
    with pytest.raises(ValueError):
        read_table(spark, generated, "messages", fmt="csv")      # array columns have no CSV form
    with pytest.raises(ValueError):
        read_table(spark, generated, "report_rows", fmt="xml")


def test_cells_without_references_follow_each_other():
    """References of rows and cells are optional in a workbook; this one, made up for the test, has few."""
    from haulbox.sources import workbooks as W

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="A" r:id="x"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="x" Target="s.xml"/></Relationships>',
        "xl/s.xml": f'<worksheet {main}><sheetData><row><c><v>1</v></c><c><v>2</v></c></row>'
        '<row><c><v>3</v></c><c r="D2"><v>4</v></c><c><v>5</v></c></row><row r="7"><c><v>6</v></c></row></sheetData></worksheet>',
    }
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    cells = {row[7]: (row[4], row[5]) for row in W._workbook_rows("a.xlsx", packed.getvalue()) if row[1] == W.CELL}
    assert cells == {"1": (1, 0), "2": (1, 1), "3": (2, 0), "4": (2, 3), "5": (2, 4), "6": (7, 0)}


def test_marking_processed_mail_read_starts_no_job_when_built(spark, generated):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building a plan")
    inbound.mark_processed_read(spark, generated)
    assert list(tracker.getJobIdsForGroup("build-only")) == []
    spark.sparkContext.setJobGroup("other", "")


def test_small_reports_are_single_files(spark, tmp_path):
    report = F.when(F.col("id") < 100, 1).otherwise(2 + F.col("id") % 5).cast("bigint").alias("report_id")
    others = [F.lit(None).cast("string").alias(c) for c in (*outbound.COMBINED_COLUMNS, "pickup_at", "delivery_due", "notes")[1:] if c != "row_idx"]
    rows = spark.range(200).select(report, F.col("id").alias("row_idx"), *others)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        outbound.write_combined_report(rows, str(tmp_path / "table"), rows_per_file=30)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = {d.name: len(list(d.glob("*.parquet"))) for d in (tmp_path / "table").glob("report_id=*")}
    assert files.pop("report_id=1") > 1 and files == {f"report_id={i}": 1 for i in range(2, 7)}
    assert spark.read.parquet(str(tmp_path / "table")).count() == 200
