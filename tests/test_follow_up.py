"""Follow-up of status requests, suggested contacts and stalled loads on small hand-built tables."""

from __future__ import annotations

import pytest

from haulbox.plans import follow_up

from written_tables import TS, write_tables

# All rows below are made up for the test; addresses use reserved example domains.
DESK = "desk@example.com"


def _report(report_id, day, hour=8):
    return (report_id, 0, "Hot", f"r{report_id}.xlsx", DESK, TS(2026, 9, day, hour, 0, 40))


def _row(row_idx, report_id, load, carrier, status="open", sheet=0):
    return (report_id, sheet, row_idx, load, carrier, "DC 1", status, TS(2026, 9, 1), None, None)


def _mail(message_id, at, sender, body):
    return (message_id, DESK, ["Inbox"], at, False, sender, [DESK], None, None, body, None, at)


MAIL = [
    _mail(1, TS(2026, 9, 1, 11, 0), "ops@acme.example", "00001 sent at that minute"),
    _mail(2, TS(2026, 9, 1, 11, 0, 1), "other@x.example", "00001"),
    _mail(2, TS(2026, 9, 1, 11, 0, 1), "other@x.example", "00001"),
    _mail(3, TS(2026, 9, 3, 9, 0), " OPS@acme.example ", "load 00001 and 00003"),
    _mail(4, TS(2026, 9, 3, 9, 0), None, "00003, not 000031"),
    _mail(5, TS(2026, 9, 4, 9, 0), "Ann@x.example", "00003 00004"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("follow_up"),
        report_sheets=[_report(1, 1), _report(2, 2), _report(3, 3), _report(4, 3)],
        report_rows=[
            _row(1, 1, "00001", "Acme"), _row(2, 1, "00001", "Acme"), _row(3, 1, "00002", "Acme"),
            _row(4, 1, "00003", "acme "), _row(5, 2, "00004", "acme "), _row(6, 2, "00001", None, "late"),
            _row(7, 3, "00001", "Acme", "open"), _row(8, 4, "00001", "Acme", "open"), _row(9, 4, "00001", "Acme", None),
            _row(10, 4, "00002", "Acme", None),
        ],
        carrier_contacts=[(1, "Acme", "Ops@acme.example; b@acme.example"), (2, "ACME", "big@acme.example")],
        templates=[("hot_loads", "s", "b")],
        messages=MAIL,
    )


def test_later_mail_is_counted_after_the_send_time(spark, folder):
    rows = {(r.report_id, r.load_id): r for r in follow_up.request_follow_up(spark, folder).collect()}
    assert set(rows) == {(1, "00001"), (1, "00002"), (3, "00001"), (4, "00001"), (4, "00002")}
    first = rows[1, "00001"]
    assert (first.sent_at, first.n_later, first.first_later_at, first.answered) == (
        TS(2026, 9, 1, 11, 0), 2, TS(2026, 9, 1, 11, 0, 1), True,
    )
    silent = rows[1, "00002"]
    assert (silent.n_later, silent.first_later_at, silent.answered) == (0, None, False)
    assert (rows[3, "00001"].n_later, rows[3, "00001"].answered) == (0, False)


def test_carriers_without_contact_get_suggestions(spark, folder):
    assert sorted(map(tuple, follow_up.contact_suggestions(spark, folder).collect())) == [
        ("acme ", "directory", "Ops@acme.example; b@acme.example", None),
        ("acme ", "directory", "big@acme.example", None),
        ("acme ", "mail", "ann@x.example", 2),
        ("acme ", "mail", "ops@acme.example", 1),
    ]


def test_status_series_ends_at_the_last_change(spark, folder):
    rows = {r.load_id: tuple(r)[1:] for r in follow_up.load_status_since(spark, folder).collect()}
    day = lambda d: TS(2026, 9, d, 8, 0, 40)
    assert rows == {
        "00001": (["open"], 2, day(3), day(3)),
        "00002": ([], 1, day(3), day(3)),
        "00003": (["open"], 1, day(1), day(1)),
        "00004": (["open"], 1, day(2), day(2)),
    }
