"""Mailbox upkeep: the mark-read job, the purge job, and the daily run of both.

Parameters are the run date (today when not given) and the cutoff hour.
Messages are deduplicated once; folder rules are broadcast, so marking and
purging add no shuffle beyond that deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.operators import folders as FR
from haulbox.operators import mailbox as M
from haulbox.sinks.snapshots import write_snapshot
from haulbox.sources.tables import Tables, distinct_messages

DEFAULT_CUTOFF_HOUR = 6


def message_scan(spark: SparkSession, tables_dir: str, mailboxes: list[str] | None = None) -> DataFrame:
    """The exported messages, one row per message.

    With ``mailboxes`` only those mailboxes are read; when the export is
    stored partitioned by mailbox the filter prunes whole folders.
    """
    messages = Tables(spark, tables_dir).messages
    if mailboxes is not None:
        messages = messages.where(F.col("mailbox").isin(list(mailboxes)))
    return distinct_messages(messages)


def unread_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages in any folder."""
    messages = Tables(spark, tables_dir).messages.select("message_id", "mailbox", "folder_path", "unread")
    return distinct_messages(M.unread_filter(messages)).drop("unread")


def cutoff_filter(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """Messages received strictly before the cutoff."""
    cutoff = M.cutoff_time(run_date, hour)
    messages = Tables(spark, tables_dir).messages.select("message_id", "received_at")
    return distinct_messages(M.cutoff_filter(messages, cutoff))


def folder_allowlist(spark: SparkSession, tables_dir: str, job: str = FR.INBOUND) -> DataFrame:
    """Messages directly in a configured Inbox child of ``job``, with its name."""
    t = Tables(spark, tables_dir)
    rows = t.messages.select("message_id", "mailbox", "folder_path")
    return distinct_messages(FR.in_named_folders(rows, t.folder_rules, job)).select(
        "message_id", "mailbox", "folder_name"
    )


def unread_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All unread mail of the configured inbound folders, as one set."""
    t = Tables(spark, tables_dir)
    rows = t.messages.select("message_id", "mailbox", "folder_path", "received_at", "unread")
    return M.in_scope_unread(rows, t.folder_rules, FR.INBOUND).select(
        "message_id", "mailbox", "folder_path", "received_at"
    )


def mark_read_before_cutoff(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """The mark-read job's new snapshot, with ``changed`` for marked messages."""
    cutoff = M.cutoff_time(run_date, hour)
    t = Tables(spark, tables_dir)
    return M.mark_read_before_cutoff(t.messages, t.folder_rules, cutoff)


def marked_counts(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """Messages marked read per mailbox and configured folder."""
    cutoff = M.cutoff_time(run_date, hour)
    t = Tables(spark, tables_dir)
    return M.marked_counts(t.messages, t.folder_rules, t.folders, cutoff)


def unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages per mailbox and configured inbound folder."""
    t = Tables(spark, tables_dir)
    return M.unread_counts(t.messages, t.folder_rules, t.folders)


def missing_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured folders and purge targets that a mailbox lacks."""
    t = Tables(spark, tables_dir)
    return FR.missing_folders(t.folder_rules, t.folders)


def purge_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purge rule classified as path, children or invalid."""
    return FR.purge_rules(Tables(spark, tables_dir).folder_rules)


def folder_path_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages selected by path rules."""
    t = Tables(spark, tables_dir)
    return M.purge_matches(t.messages, t.folder_rules, FR.PATH)


def folder_wildcard_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages selected by children rules."""
    t = Tables(spark, tables_dir)
    return M.purge_matches(t.messages, t.folder_rules, FR.CHILDREN)


def purge_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge job's new snapshot: messages no valid rule selects."""
    t = Tables(spark, tables_dir)
    return M.purge_folders(t.messages, t.folder_rules)


def purge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the purge job removes, with the first rule selecting each."""
    t = Tables(spark, tables_dir)
    return M.purge_audit(t.messages, t.folder_rules)


def purged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purged messages per mailbox and rule."""
    t = Tables(spark, tables_dir)
    return M.purged_counts(t.messages, t.folder_rules)


def mailbox_upkeep(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """The daily upkeep snapshot: old unread mail marked read, purged mail gone."""
    cutoff = M.cutoff_time(run_date, hour)
    t = Tables(spark, tables_dir)
    flagged = M.upkeep_snapshot(t.messages, t.folder_rules, cutoff)
    return flagged.where(F.col("purge_rule_id").isNull()).select(*M.SNAPSHOT_COLUMNS)


def export_lag(spark: SparkSession, tables_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per mailbox: messages, those exported more than ``late_after_hours`` after receipt, and the largest lag.

    The replies job has no watermark because of this lag: a time window on
    ``received_at`` would drop the late exports this report counts.
    """
    messages = Tables(spark, tables_dir).messages.select("message_id", "mailbox", "received_at", "exported_at")
    # Whole seconds between two wall-clock times, with no zone involved.
    lag = F.timestamp_diff("SECOND", F.col("received_at"), F.col("exported_at"))
    per_message = distinct_messages(messages).select("mailbox", lag.cast("bigint").alias("lag_seconds"))
    return per_message.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag_seconds") > int(late_after_hours) * 3600).alias("n_late"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def run_mailbox_upkeep(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    run_date: dt.date | None = None,
    hour: int = DEFAULT_CUTOFF_HOUR,
) -> dict[str, str]:
    """Run the daily upkeep and write its outputs below ``out_dir``.

    Writes the flagged snapshot once, then derives the new snapshot, the purge
    audit, per-folder counts and the exceptions (missing folders, invalid
    purge rules) from that stored table.  Returns the paths written.
    """
    cutoff = M.cutoff_time(run_date, hour)
    t = Tables(spark, tables_dir)
    paths = {
        name: f"{out_dir.rstrip('/')}/{name}"
        for name in ("flagged", "snapshot", "purge_audit", "marked_counts", "exceptions")
    }
    full = distinct_messages(t.messages)
    marked = M.mark_read_flags(full, t.folder_rules, cutoff)
    M.with_purge_rule(marked, t.folder_rules).write.mode("errorifexists").parquet(paths["flagged"])
    flagged = spark.read.parquet(paths["flagged"])
    write_snapshot(flagged.where(F.col("purge_rule_id").isNull()).drop("changed", "purge_rule_id"), paths["snapshot"])
    flagged.where(F.col("purge_rule_id").isNotNull()).select(
        "message_id", "mailbox", "folder_path", F.col("purge_rule_id").alias("rule_id")
    ).write.parquet(paths["purge_audit"])
    changed = FR.in_named_folders(
        flagged.where("changed").select("message_id", "mailbox", "folder_path"), t.folder_rules, FR.MARK_READ
    )
    M.counts_per_folder(changed, t.folder_rules, t.folders, FR.MARK_READ, "n_marked").write.parquet(
        paths["marked_counts"]
    )
    missing = FR.missing_folders(t.folder_rules, t.folders).select(
        "job", F.concat_ws("/", "mailbox", F.col("rule_id").cast("string")).alias("item_key"), "reason"
    )
    missing.unionByName(FR.invalid_purge_rules(t.folder_rules)).write.parquet(paths["exceptions"])
    return paths
