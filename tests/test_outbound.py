"""The outbound job on small hand-built reports covering routing, directories and rendering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulbox.plans import outbound

from written_tables import TS, write_tables

# All rows below are made up for the test; addresses use reserved example domains.
RUN = TS(2026, 12, 31, 22, 30, 45)
DESK = "desk@example.com"


def _sheets():
    rows = []
    for report_id, n in ((1, 3), (2, 4), (3, 5), (4, 1)):
        for i in range(n):
            rows.append((report_id, i, f"S{i}", f"r{report_id}.xlsx", DESK, RUN))
    return rows


def _row(row_idx, report_id, sheet_idx, carrier, dest, status="open", notes=None, load=None):
    load = load or f"00{row_idx:05d}"
    return (report_id, sheet_idx, row_idx, load, carrier, dest, status, RUN, None, notes)


ROWS = [
    _row(1, 1, 0, "Acme", "DC 1", status="late <2h> & open"),
    _row(2, 1, 0, "Acme", "DC 2"),
    _row(3, 1, 2, "Acme ", "DC 1"),          # padded report name: no contact
    _row(4, 1, 2, None, "DC 1"),             # no carrier: dropped
    _row(5, 1, 2, "Beta", "DC 1"),           # last directory value blank
    _row(6, 2, 0, "Gamma", None),
    _row(7, 2, 1, "Gamma", "DC 9"),          # merges into section 0
    _row(8, 2, 1, "Gamma", "DC 9", load="0000006"),
    _row(9, 2, 3, "Acme", "DC 1"),
    _row(10, 3, 3, "Acme", "DC 1"),
    _row(11, 3, 4, "Acme", "DC 1"),          # fifth sheet: not used
    _row(12, 4, 0, "acme", "DC 1"),          # other case: no contact
    _row(13, 4, 0, "Acme", "DC 1"),
]

CARRIERS = [
    (1, " Acme", " ops@acme.example "),
    (2, "Beta", "b@beta.example"),
    (3, "Beta ", "  "),
    (4, "Gamma\t", "g1@x.example; g2@x.example"),
]
DESTS = [(1, "DC 1", "dc1@x.example"), (2, "DC 2 ", "dc2@x.example"), (3, "DC 9", None)]
TEMPLATES = [
    ("hot_loads", "Hot loads for {carrier_name}", "<p>Please update:</p>{table}<p>Thanks</p>"),
    ("overnight_update", "Overnight {carrier_name} {carrier_name}", "<p>Overnight</p>{table}"),
]
SIGNATURES = [
    (DESK, "b.htm", "<p>B</p>"),
    (DESK, "a.htm", '<p>A</p><img width="5" src="a_files/logo.png"><img src = "old.png" data-src="x.png">'),
    (DESK, "a_files/logo.png", None),
    (DESK, "a_files/filelist.xml", "<xml/>"),
    (DESK, "a_files/photo.jpg", None),
    (DESK, "0.txt", "plain"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("outbound"), report_sheets=_sheets(), report_rows=ROWS,
        carrier_contacts=CARRIERS, dest_groups=DESTS, templates=TEMPLATES, signature_files=SIGNATURES,
    )


def _by_key(df):
    return {(r["report_id"], r["section_idx"], r["carrier_name"]): r for r in df.collect()}


def test_routing_follows_sheet_count(spark, folder):
    got = {(r.report_id, r.sheet_idx): (r.section_idx, r.template_key)
           for r in outbound.sheet_routing(spark, folder).collect()}
    assert got[(1, 0)] == (0, "overnight_update")
    assert got[(1, 1)] == (1, "hot_loads") and got[(1, 2)] == (2, "hot_loads")
    assert got[(2, 0)] == (0, "overnight_update") and got[(2, 1)] == (0, "overnight_update")
    assert got[(2, 2)] == (2, "hot_loads") and got[(2, 3)] == (3, "hot_loads")
    assert [got[(3, i)] for i in range(4)] == [(i, "hot_loads") for i in range(4)]
    assert (3, 4) not in got
    assert got[(4, 0)] == (0, "hot_loads")


def test_drafts_and_exceptions_partition_the_groups(spark, folder):
    drafts = _by_key(outbound.carrier_drafts(spark, folder))
    missing = _by_key(outbound.outbound_exceptions(spark, folder))
    groups = _by_key(outbound.carrier_groups(spark, folder))
    assert set(drafts) | set(missing) == set(groups)
    assert not set(drafts) & set(missing)
    assert set(drafts) == {(1, 0, "Acme"), (2, 0, "Gamma"), (2, 3, "Acme"), (3, 3, "Acme"), (4, 0, "Acme")}
    assert set(missing) == {(1, 2, "Acme "), (1, 2, "Beta"), (4, 0, "acme")}
    assert missing[(1, 2, "Beta")]["item_key"] == "1/2/Beta"


def test_draft_fields(spark, folder):
    drafts = _by_key(outbound.carrier_drafts(spark, folder))
    acme = drafts[(1, 0, "Acme")]
    assert acme["to_list"] == "ops@acme.example"
    assert acme["cc_list"] == "dc1@x.example;dc2@x.example"   # directory key "DC 2 " is stripped
    assert acme["template_key"] == "overnight_update"
    assert acme["subject"] == "Overnight Acme Acme"
    assert acme["n_rows"] == 2
    assert acme["deferred_until"] == "2027-01-01 01:30"
    assert "late &lt;2h&gt; &amp; open" in acme["html_body"]
    assert acme["html_body"].startswith("<p>Overnight</p>")
    assert 'src="cid:signature_image"' in acme["html_body"] and "a_files/logo.png" not in acme["html_body"]
    gamma = drafts[(2, 0, "Gamma")]
    assert gamma["to_list"] == "g1@x.example; g2@x.example"
    assert gamma["cc_list"] == ""                       # the only group is blank
    assert gamma["n_rows"] == 3
    assert gamma["subject"] == "Overnight Gamma Gamma"


def test_group_rows_keep_sheet_then_row_order(spark, folder):
    groups = _by_key(outbound.carrier_groups(spark, folder))
    assert groups[(2, 0, "Gamma")]["row_idxs"] == [6, 7, 8]
    table = _by_key(outbound.html_table(spark, folder))[(2, 0, "Gamma")]
    cells = table["cells"]
    assert cells[:7] == ["load_id", "carrier_name", "dest_name", "status", "pickup_at", "delivery_due", "notes"]
    assert cells[7:14] == ["0000006", "Gamma", "", "open", "2026-12-31 22:30:45", "", ""]
    assert cells[21] == "0000006"                       # row 8 repeats the load of row 6


def test_draft_order(spark, folder):
    seq = {k: r["seq"] for k, r in _by_key(outbound.draft_order(spark, folder)).items()}
    assert seq[(2, 3, "Acme")] == 1 and seq[(2, 0, "Gamma")] == 2


def test_load_lists_are_distinct_text(spark, folder):
    lists = _by_key(outbound.draft_load_lists(spark, folder))
    assert lists[(2, 0, "Gamma")]["load_ids"] == ["0000006", "0000007"]
    assert lists[(2, 0, "Gamma")]["n_rows"] == 3


def test_signature_choice(spark, folder):
    sig = outbound.signature_join(spark, folder).first()
    assert (sig["signature_file"], sig["image_path"]) == ("a.htm", "a_files/logo.png")
    inline = outbound.signature_inline_image(spark, folder).first()
    assert inline["html"] == (
        '<p>A</p><img width="5" src="cid:signature_image"><img src = "cid:signature_image" data-src="x.png">'
    )
    assert inline["attachment_cid"] == "signature_image"


def test_summary_counts(spark, folder):
    rows = {(r.report_id, r.template_key): r for r in outbound.draft_summary(spark, folder).collect()}
    one = rows[(1, "hot_loads")]
    assert (one.drafts, one.rows_listed, one.missing_contacts) == (0, 0, 2)
    assert (rows[(1, "overnight_update")].drafts, rows[(1, "overnight_update")].rows_listed) == (1, 2)


def test_directory_last_row_wins_even_when_blank(spark, folder):
    entries = {(r.directory, r.key): r.value for r in outbound.directory_last_wins(spark, folder).collect()}
    assert ("carrier", "Beta") not in entries
    assert entries[("carrier", "Acme")] == "ops@acme.example"
    assert entries[("dest", "DC 2")] == "dc2@x.example"
    assert ("dest", "DC 9") not in entries


def test_small_slices_give_the_same_tables(spark, folder):
    """Large groups are rolled up in slices; the slice size must not change any result."""
    o1 = outbound.Outbound(spark, folder, slice_rows=1)
    o2 = outbound.Outbound(spark, folder)
    cols = ["report_id", "section_idx", "carrier_name", "n_rows", "row_idxs", "cells", "table_rows", "load_ids"]
    a = sorted(map(tuple, o1.rollup(o1.carrier_rows).select(*cols).collect()))
    b = sorted(map(tuple, o2.rollup(o2.carrier_rows).select(*cols).collect()))
    assert a == b


def test_unknown_template_fails_only_that_draft(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "tables", report_sheets=_sheets(), report_rows=ROWS, carrier_contacts=CARRIERS,
        dest_groups=DESTS, templates=TEMPLATES[:1], signature_files=SIGNATURES,
    )
    drafts = _by_key(outbound.carrier_drafts(spark, folder))
    exceptions = {k: r["reason"] for k, r in _by_key(outbound.outbound_exceptions(spark, folder)).items()}
    assert set(drafts) == {(2, 3, "Acme"), (3, 3, "Acme"), (4, 0, "Acme")}
    assert exceptions[(1, 0, "Acme")] == "no_template" and exceptions[(2, 0, "Gamma")] == "no_template"
    groups = _by_key(outbound.carrier_groups(spark, folder))
    assert set(drafts) | set(exceptions) == set(groups) and not set(drafts) & set(exceptions)


def test_every_used_row_is_requested_or_explained(spark, folder):
    drafts = outbound.carrier_drafts(spark, folder).collect()
    missing = {r.row_idx: r.reason for r in outbound.unrequested_loads(spark, folder).collect()}
    assert missing == {3: "no_contact", 4: "no_carrier", 5: "no_contact", 12: "no_contact"}
    used_rows = [r for r in ROWS if r[1] < 4]
    assert sum(d.n_rows for d in drafts) + len(missing) == len(used_rows)


def test_times_are_wall_clock_in_any_session_zone(spark):
    """02:30 on the day that clocks go forward in New York stays 02:30."""
    from haulbox.functions.text import cell_text
    from haulbox.operators.reports import deferred_send_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.lit("2026-03-07 23:30:15").cast("timestamp_ntz")
        row = spark.range(1).select(
            deferred_send_time(at).alias("send"), cell_text(at + F.expr("INTERVAL 3 HOURS"), "timestamp_ntz").alias("cell")
        ).first()
        assert tuple(row) == ("2026-03-08 02:30", "2026-03-08 02:30:15")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_drafts_are_numbered_without_gaps_when_a_template_is_missing(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "tables", report_sheets=_sheets(), report_rows=ROWS, carrier_contacts=CARRIERS,
        dest_groups=DESTS, templates=[t for t in TEMPLATES if t[0] != "hot_loads"], signature_files=SIGNATURES,
    )
    drafts = outbound.carrier_drafts(spark, folder).collect()
    assert {(r.report_id, r.section_idx, r.carrier_name, r.seq) for r in drafts} == {(1, 0, "Acme", 1), (2, 0, "Gamma", 1)}


def test_recipients_scan_the_report_rows_once(spark, folder):
    addresses = outbound.draft_recipients(spark, folder)
    plan = addresses._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "dest_name" in line and "load_id" in line for line in plan.splitlines()) == 1
    assert {r.field for r in addresses.collect()} <= {"to", "cc"}
