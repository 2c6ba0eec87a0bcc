"""Mark-read, purge and the daily upkeep on a small hand-built mailbox, plus laws on generated data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from haulbox.plans import upkeep

from written_tables import TS, write_tables

# All rows below are made up for the test; addresses use reserved example domains.
BOX = "desk@example.com"
DAY = dt.date(2026, 9, 15)


def _msg(mid, path, received, unread=True):
    return (mid, BOX, path, received, unread, "a@example.org", [BOX], None, "s", "b", None, received)


MESSAGES = [
    _msg(1, ["Inbox", "East"], TS(2026, 9, 15, 5, 59, 59)),
    _msg(2, ["Inbox", "East"], TS(2026, 9, 15, 6, 0, 0)),      # exactly at the cutoff: stays unread
    _msg(3, ["Inbox", "East"], TS(2026, 9, 14, 21, 0, 0)),     # previous evening: marked
    _msg(3, ["Inbox", "East"], TS(2026, 9, 14, 21, 0, 0)),     # exported twice
    _msg(4, ["Inbox", "East/Cold"], TS(2026, 9, 1)),           # slash inside the name
    _msg(5, ["Inbox", "East", "Cold"], TS(2026, 9, 1)),        # nested: not an Inbox child
    _msg(6, ["Inbox", "East"], TS(2026, 9, 1), unread=False),
    _msg(7, ["Inbox", "Bots"], TS(2026, 9, 1)),                # parent of a children rule: kept
    _msg(8, ["Inbox", "Bots", "Nightly"], TS(2026, 9, 1)),     # child: purged
    _msg(9, ["Inbox", "Bots", "Nightly", "Old"], TS(2026, 9, 1)),  # grandchild: kept
    _msg(10, ["Inbox", "Claims", "Damage"], TS(2026, 9, 1)),   # path rule
    _msg(11, ["Inbox", "Claims/Damage"], TS(2026, 9, 1)),      # one folder named with a slash
    _msg(12, ["Deleted Items"], TS(2026, 9, 1)),
]

RULES = [
    (1, "mark_read", "East"),
    (2, "mark_read", "East/Cold"),
    (3, "mark_read", "East"),
    (4, "mark_read", "Gone"),
    (5, "inbound", "East"),
    (10, "purge", "Inbox/Bots/*"),
    (11, "purge", "Inbox/Claims/Damage"),
    (12, "purge", "Deleted Items"),
    (13, "purge", "Inbox/*/Old"),
    (14, "purge", "Inbox/Missing"),
    (15, "purge", "*"),
    (16, "purge", "Inbox/Claims/*"),
]

FOLDERS = [(BOX, p) for p in (
    ["Inbox"], ["Inbox", "East"], ["Inbox", "East/Cold"], ["Inbox", "East", "Cold"], ["Inbox", "Bots"],
    ["Inbox", "Bots", "Nightly"], ["Inbox", "Bots", "Nightly", "Old"], ["Inbox", "Claims"],
    ["Inbox", "Claims", "Damage"], ["Inbox", "Claims/Damage"], ["Deleted Items"],
)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("upkeep"), messages=MESSAGES, folder_rules=RULES, folders=FOLDERS
    )


def test_hour_is_validated(spark, folder):
    for hour in (-1, 24, 6.5, True):
        with pytest.raises(ValueError):
            upkeep.mark_read_before_cutoff(spark, folder, DAY, hour)


def test_mark_read_before_cutoff(spark, folder):
    rows = {r.message_id: r for r in upkeep.mark_read_before_cutoff(spark, folder, DAY, 6).collect()}
    assert len(rows) == 12
    changed = {m for m, r in rows.items() if r.changed}
    assert changed == {1, 3, 4}
    assert rows[2].unread and rows[5].unread and not rows[6].unread
    assert all(not rows[m].unread for m in changed)


def test_cutoff_filter_is_strict(spark, folder):
    ids = {r.message_id for r in upkeep.cutoff_filter(spark, folder, DAY, 6).collect()}
    assert 1 in ids and 3 in ids and 2 not in ids


def test_marked_counts_include_zero_and_skip_missing(spark, folder):
    got = {(r.mailbox, r.folder_name): r.n_marked for r in upkeep.marked_counts(spark, folder, DAY, 6).collect()}
    assert got == {(BOX, "East"): 2, (BOX, "East/Cold"): 1}
    got0 = {r.folder_name: r.n_marked for r in upkeep.marked_counts(spark, folder, DAY, 0).collect()}
    assert got0 == {"East": 1, "East/Cold": 1}


def test_purge_rules_are_classified(spark, folder):
    kinds = {r.rule_id: (r.kind, r.segments) for r in upkeep.purge_rule_validation(spark, folder).collect()}
    assert kinds[10] == ("children", ["Inbox", "Bots"])
    assert kinds[11] == ("path", ["Inbox", "Claims", "Damage"])
    assert kinds[13] == ("invalid", None) and kinds[15] == ("invalid", None)


def test_purge_selects_paths_and_direct_children(spark, folder):
    audit = {r.message_id: r.rule_id for r in upkeep.purge_audit(spark, folder).collect()}
    assert audit == {8: 10, 10: 11, 12: 12}             # 10 also matches rule 16; the smallest id wins
    paths = {(r.message_id, r.rule_id) for r in upkeep.folder_path_match(spark, folder).collect()}
    children = {(r.message_id, r.rule_id) for r in upkeep.folder_wildcard_match(spark, folder).collect()}
    assert paths == {(10, 11), (12, 12)}
    assert children == {(8, 10), (10, 16)}
    survivors = {r.message_id for r in upkeep.purge_folders(spark, folder).collect()}
    assert survivors == set(range(1, 13)) - {8, 10, 12}


def test_missing_folders(spark, folder):
    got = {(r.rule_id, r.job) for r in upkeep.missing_folders(spark, folder).collect()}
    assert got == {(4, "mark_read"), (14, "purge")}


def test_daily_upkeep_marks_then_purges(spark, folder):
    rows = {r.message_id: r.unread for r in upkeep.mailbox_upkeep(spark, folder, DAY, 6).collect()}
    assert set(rows) == set(range(1, 13)) - {8, 10, 12}
    assert rows[1] is False and rows[2] is True and rows[9] is True


def test_run_writes_snapshot_audit_and_exceptions(spark, folder, tmp_path):
    paths = upkeep.run_mailbox_upkeep(spark, folder, str(tmp_path / "run"), DAY, 6)
    snapshot = spark.read.parquet(paths["snapshot"])
    audit = spark.read.parquet(paths["purge_audit"])
    assert snapshot.count() + audit.count() == 12
    reasons = {r.reason for r in spark.read.parquet(paths["exceptions"]).collect()}
    assert reasons == {"missing_folder", "invalid_rule"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def generated(data_root, request):
    return os.path.join(data_root, request.param)


def test_mark_read_is_idempotent(spark, generated, tmp_path):
    """Running mark-read on its own output changes nothing."""
    from haulbox.sources.tables import read_table
    from haulbox.operators import mailbox as M

    cutoff = M.cutoff_time(DAY, 9)
    rules = read_table(spark, generated, "folder_rules")
    once = M.mark_read_before_cutoff(read_table(spark, generated, "messages"), rules, cutoff)
    full = read_table(spark, generated, "messages").dropDuplicates(["message_id"]).drop("unread")
    again_input = full.join(once.select("message_id", "unread"), "message_id")
    twice = M.mark_read_before_cutoff(again_input, rules, cutoff)
    assert twice.where("changed").count() == 0
    assert once.where("changed").count() > 0


def test_purge_conserves_messages(spark, generated):
    survivors = upkeep.purge_folders(spark, generated)
    audit = upkeep.purge_audit(spark, generated)
    distinct = upkeep.message_scan(spark, generated)
    assert survivors.count() + audit.count() == distinct.count()
    assert survivors.join(audit, "message_id").count() == 0
    counts = upkeep.purged_counts(spark, generated).agg(F.sum("n_purged")).first()[0]
    assert counts == audit.count()


def test_purge_again_removes_nothing(spark, generated, tmp_path):
    from haulbox.sinks.snapshots import write_snapshot
    from haulbox.sources.tables import read_table

    survivors = upkeep.purge_folders(spark, generated).select("message_id")
    full = read_table(spark, generated, "messages").dropDuplicates(["message_id"])
    next_day = str(tmp_path / "next")
    write_snapshot(full.join(survivors, "message_id", "left_semi"), f"{next_day}/messages.parquet")
    read_table(spark, generated, "folder_rules").write.parquet(f"{next_day}/folder_rules.parquet")
    again = upkeep.purge_folders(spark, next_day)
    assert upkeep.purge_audit(spark, next_day).count() == 0
    assert again.count() == survivors.count()
