"""Mailbox snapshots: unread and cutoff filters, mark-read, purge and counts.

The jobs never change their input.  Each returns a new snapshot, one row per
distinct message, plus the rows it changed or removed.  Marking is a
projection and purging an anti-match, so one pass is already a fixpoint and
running a job on its own output changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.operators import folders as FR
from haulbox.sources.tables import distinct_messages

SNAPSHOT_COLUMNS = ["message_id", "mailbox", "folder_path", "unread"]


def validate_hour(hour: int) -> int:
    """The cutoff hour must be a whole hour of the day, 0 to 23."""
    if isinstance(hour, bool) or not isinstance(hour, int) or not 0 <= hour <= 23:
        raise ValueError(f"cutoff hour must be an integer from 0 to 23, got {hour!r}")
    return hour


def cutoff_time(run_date: dt.date | None, hour: int) -> F.Column:
    """``run_date`` (today when None) at ``hour``:00:00, wall clock."""
    validate_hour(hour)
    day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0))


def unread_filter(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("unread"))


def cutoff_filter(messages: DataFrame, cutoff: F.Column) -> DataFrame:
    """Messages received strictly before the cutoff, on any earlier date."""
    return messages.where(F.col("received_at") < cutoff)


def scoped_unread_rows(messages: DataFrame, folder_rules: DataFrame, job: str) -> DataFrame:
    """Unread rows directly in a configured Inbox child of ``job``; repeated exports not yet removed."""
    return FR.in_named_folders(unread_filter(messages), folder_rules, job).drop("folder_name")


def in_scope_unread(messages: DataFrame, folder_rules: DataFrame, job: str) -> DataFrame:
    """Distinct unread messages directly in a configured Inbox child of ``job``."""
    return distinct_messages(scoped_unread_rows(messages, folder_rules, job))


def mark_folders_read(snapshot: DataFrame, folder_rules: DataFrame, job: str, where: F.Column | None = None) -> DataFrame:
    """Add ``changed`` and clear ``unread`` for the unread mail in the folders of ``job``, or the part that ``where`` selects."""
    names = F.broadcast(FR.folder_names(folder_rules, job).select(F.col("target").alias("_target"), F.lit(True).alias("_named")))
    flagged = snapshot.join(names, snapshot["folder_path"] == names["_target"], "left")
    changed = F.col("unread") & F.col("_named").isNotNull()
    if where is not None:
        changed = changed & where
    return (
        flagged.withColumn("changed", F.coalesce(changed, F.lit(False)))
        .withColumn("unread", F.col("unread") & ~F.col("changed"))
        .drop("_target", "_named")
    )


def mark_read_flags(snapshot: DataFrame, folder_rules: DataFrame, cutoff: F.Column) -> DataFrame:
    """Add ``changed`` and clear ``unread`` for old unread mail in mark-read folders."""
    return mark_folders_read(snapshot, folder_rules, FR.MARK_READ, F.col("received_at") < cutoff)


def mark_read_before_cutoff(messages: DataFrame, folder_rules: DataFrame, cutoff: F.Column) -> DataFrame:
    """New snapshot with old unread mail in the mark-read folders marked read."""
    snapshot = distinct_messages(messages.select(*SNAPSHOT_COLUMNS, "received_at"))
    return mark_read_flags(snapshot, folder_rules, cutoff).select(*SNAPSHOT_COLUMNS, "changed")


def marked_counts(messages: DataFrame, folder_rules: DataFrame, folders: DataFrame, cutoff: F.Column) -> DataFrame:
    """Messages marked read per mailbox and configured folder, zero included."""
    marked = distinct_messages(
        FR.in_named_folders(
            cutoff_filter(unread_filter(messages), cutoff).select("message_id", "mailbox", "folder_path"),
            folder_rules,
            FR.MARK_READ,
        )
    )
    return counts_per_folder(marked, folder_rules, folders, FR.MARK_READ, "n_marked")


def unread_counts(messages: DataFrame, folder_rules: DataFrame, folders: DataFrame) -> DataFrame:
    """Unread messages per mailbox and configured inbound folder, zero included."""
    unread = distinct_messages(
        FR.in_named_folders(
            unread_filter(messages).select("message_id", "mailbox", "folder_path"), folder_rules, FR.INBOUND
        )
    )
    return counts_per_folder(unread, folder_rules, folders, FR.INBOUND, "n_unread")


def counts_per_folder(rows: DataFrame, folder_rules: DataFrame, folders: DataFrame, job: str, name: str) -> DataFrame:
    existing = FR.in_named_folders(folders, folder_rules, job).select("mailbox", "folder_name").distinct()
    counts = rows.groupBy("mailbox", "folder_name").agg(F.count(F.lit(1)).alias(name))
    return existing.join(counts, ["mailbox", "folder_name"], "left").select(
        "mailbox", "folder_name", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def purge_matches(messages: DataFrame, folder_rules: DataFrame, kind: str) -> DataFrame:
    """``(message_id, rule_id)`` for each message and rule of ``kind`` that selects it."""
    rules = FR.purge_rules(folder_rules)
    rows = messages.select("message_id", "folder_path")
    if kind == FR.PATH:
        matched = FR.path_rule_matches(rows, rules)
    else:
        matched = FR.children_rule_matches(rows, rules)
    return matched.select("message_id", "rule_id").distinct()


def with_purge_rule(snapshot: DataFrame, folder_rules: DataFrame) -> DataFrame:
    return FR.first_purge_rule(snapshot, FR.purge_rules(folder_rules))


def purge_audit(messages: DataFrame, folder_rules: DataFrame) -> DataFrame:
    """Messages a valid purge rule removes, each with the first rule that selects it."""
    rows = messages.select("message_id", "mailbox", "folder_path")
    matched = with_purge_rule(rows, folder_rules).where(F.col("purge_rule_id").isNotNull())
    return distinct_messages(matched).select(
        "message_id", "mailbox", "folder_path", F.col("purge_rule_id").alias("rule_id")
    )


def purge_folders(messages: DataFrame, folder_rules: DataFrame) -> DataFrame:
    """New snapshot without the messages any valid purge rule selects."""
    rows = messages.select(*SNAPSHOT_COLUMNS)
    kept = with_purge_rule(rows, folder_rules).where(F.col("purge_rule_id").isNull())
    return distinct_messages(kept.select(*SNAPSHOT_COLUMNS))


def purged_counts(messages: DataFrame, folder_rules: DataFrame) -> DataFrame:
    """Purged messages per mailbox and first matching rule."""
    return (
        purge_audit(messages, folder_rules)
        .groupBy("mailbox", "rule_id")
        .agg(F.count(F.lit(1)).alias("n_purged"))
    )


def upkeep_snapshot(messages: DataFrame, folder_rules: DataFrame, cutoff: F.Column) -> DataFrame:
    """Mark old unread mail read, then drop purged mail: one new snapshot.

    Both steps are row-local after one deduplication, so the two run in a
    single pass and their order does not matter.
    """
    snapshot = distinct_messages(messages.select(*SNAPSHOT_COLUMNS, "received_at"))
    marked = mark_read_flags(snapshot, folder_rules, cutoff)
    flagged = with_purge_rule(marked, folder_rules)
    return flagged.select(*SNAPSHOT_COLUMNS, "changed", "purge_rule_id")
