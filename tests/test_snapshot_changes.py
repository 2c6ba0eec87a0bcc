"""Changes to a stored snapshot: order, repeats, and files that stay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from haulbox.sinks.snapshot_changes import apply_changes, create_snapshot, merge_changes, read_current
from haulbox.sources.tables import SCHEMAS

from written_tables import TS

CHANGES = "change_no bigint, action string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["messages"].fields)


def _message(message_id, day, unread=True, folder="Inbox"):
    at = TS(2026, 9, day, 9)
    return (message_id, "desk@example.com", [folder], at, unread, None, [], None, None, None, None, at)


def _change(no, action, message_id, day, unread=None, folder=None):
    empty = [None] * len(SCHEMAS["messages"])
    empty[0], empty[2], empty[3], empty[4] = message_id, folder and [folder], TS(2026, 9, day, 9), unread
    return (no, action, *empty)


def files(path) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(f"{path}/messages") for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("backwards", [False, True])
def test_changes_leave_other_days_alone(spark, tmp_path, backwards):
    path = str(tmp_path / "snapshot")
    create_snapshot(spark.createDataFrame([_message(i, 1 + i % 3) for i in range(9)], SCHEMAS["messages"]), path)
    before = files(path)
    changes = [
        _change(1, "changed", 0, 1, unread=False), _change(2, "changed", 0, 1, folder="Archive"), _change(3, "changed", 0, 1, folder="Old"),
        _change(4, "changed", 3, 1, unread=False), _change(5, "deleted", 3, 1), _change(5, "deleted", 3, 1),
        (6, "new", *_message(50, 5)), _change(7, "changed", 50, 5, unread=False), _change(8, "changed", 99, 1, unread=True),
    ]
    changes = spark.createDataFrame(changes[::-1] if backwards else changes, CHANGES)
    for _ in range(2):
        apply_changes(spark, changes, path)
        got = {r.message_id: (r.folder_path, r.unread) for r in read_current(spark, path).collect()}
        wanted = {i: (["Inbox"], True) for i in range(9) if i != 3} | {0: (["Old"], False), 50: (["Inbox"], False)}
        assert got == wanted
    assert before <= files(path)
    assert not any("day=2026-09-02" in f or "day=2026-09-03" in f for f in files(path) - before)
    assert read_current(spark, path, ["2026-09-05"]).count() == 1
    apply_changes(spark, changes.where("false"), path)


def test_changes_meet_stored_messages_in_one_shuffle(spark):
    stored = spark.createDataFrame([], SCHEMAS["messages"])
    changes = stored.select(F.lit(1).alias("change_no"), F.lit("changed").alias("action"), "*")
    plan = merge_changes(stored, changes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
