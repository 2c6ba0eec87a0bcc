"""Status when mail came, bursts and crowded docks at their borders, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulbox.functions.joins import one_per_key
from haulbox.plans import load_tracking

from written_tables import TS, write_tables

# All rows below are made up for the test; addresses use reserved example domains.
DESK = "desk@example.com"


def _report(report_id, at):
    return (report_id, 0, "Hot", f"r{report_id}.xlsx", DESK, at)


def _row(row_idx, report_id, load, status="open", dest="DC 1", begin=None, end=None):
    return (report_id, 0, row_idx, load, "Acme", dest, status, begin or TS(2026, 9, 1), end, None)


def _mail(message_id, at, body, mailbox=DESK):
    return (message_id, mailbox, ["Inbox"], at, False, "ann@example.com", [DESK], None, None, body, None, at)


H = lambda day, hour=0, minute=0, second=0: TS(2026, 9, day, hour, minute, second)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    burst = [H(1, 12), H(2, 12), H(3, 12), H(4, 12, 0, 1), H(5, 1), H(5, 2)]
    return write_tables(
        spark, tmp_path_factory.mktemp("tracking"),
        report_sheets=[_report(1, H(1, 8)), _report(2, H(1, 8)), _report(3, H(4, 8))],
        report_rows=[
            _row(1, 1, "00001", "early"), _row(2, 2, "00001", "b"), _row(3, 2, "00001", "a"), _row(4, 2, "00001", None),
            _row(5, 3, "00002", None, "DC 2", H(1), H(3)), _row(6, 3, "00003", None, "DC 2", H(2), H(4)),
            _row(7, 3, "00004", None, "DC 2", H(3), H(5)), _row(8, 3, "00004", None, "DC 2", H(4), H(6)),
            _row(9, 1, "00002", None, "DC 3", H(1), H(9)), _row(10, 3, "00005", None, "DC 2", H(7), H(7)),
        ],
        messages=[_mail(i, at, "load 00001", f"{i % 2}@example.com") for i, at in enumerate(burst)]
        + [_mail(20, H(1, 7, 59), "00001 00009"), _mail(21, H(1, 8), "00001"), _mail(21, H(1, 8), "00001")],
        panel_words=[("00001", 900, 1, 1, "word")],
    )


def test_the_last_report_by_the_time_of_the_mail_counts(spark, folder):
    got = {(r.message_id, r.load_id): tuple(r)[2:] for r in load_tracking.status_when_mailed(spark, folder).collect()}
    assert len(got) == 9
    assert got[20, "00001"] == got[20, "00009"] == (None, None, [])
    assert got[21, "00001"] == got[3, "00001"] == (2, H(1, 8), ["a", "b"])


def test_a_gap_of_exactly_the_pause_does_not_end_a_burst(spark, folder):
    got = sorted(map(tuple, load_tracking.mail_bursts(spark, folder).collect()))
    assert got == [("00001", H(1, 7, 59), H(3, 12), 5, 3), ("00001", H(4, 12, 0, 1), H(5, 2), 3, 2)]
    assert load_tracking.mail_bursts(spark, folder, pause_hours=25).first().n_messages == 8
    assert load_tracking.mail_bursts(spark, folder, least_messages=6).count() == 0


def test_loads_due_and_picked_up_at_one_moment_keep_the_number(spark, folder):
    # On day 3 one load is due and another picked up; the repeated one overlaps with itself.
    got = {r.dest_name: tuple(r)[1:] for r in load_tracking.dock_congestion(spark, folder).collect()}
    assert got == {"DC 2": (2, H(2), H(4))}


def test_history_is_numbered_without_gaps(spark, folder):
    rows = [r for r in load_tracking.load_history(spark, folder).collect() if r.load_id == "00001"]
    rows.sort(key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 2 + 8
    assert [(r.happened_at, r.kind, r.ref) for r in rows] == sorted((r.happened_at, r.kind, r.ref) for r in rows)
    assert rows[0].happened_at + dt.timedelta(minutes=1) == rows[1].happened_at


def test_repeated_keys_are_looked_for_after_the_shuffle(spark):
    rows = spark.range(9).select((F.col("id") % 2).alias("key"), F.col("id").cast("string").alias("text"))
    found = one_per_key(rows, "key")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r["key"] for r in found.collect()) == [0, 1]
