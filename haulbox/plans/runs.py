"""Whole runs of the jobs: each writes its outputs and never writes over its input.

A run takes an export folder and output locations, writes the drafts to the
outbox and the snapshots, counts and exceptions to a fresh output folder, and
returns the paths it wrote.  Exceptions share one form: ``job``, ``item_key``
and ``reason``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.operators import folders as FR
from haulbox.operators import mailbox as M
from haulbox.plans import inbound, outbound
from haulbox.plans.workbook_outbound import outbound_from_workbooks
from haulbox.sinks import outbox as OB
from haulbox.sinks.snapshots import write_snapshot
from haulbox.sources.tables import Tables, distinct_messages

EXCEPTION_COLUMNS = ["job", "item_key", "reason"]


def _paths(out_dir: str, *names: str) -> dict[str, str]:
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def missing_folder_exceptions(folder_rules: DataFrame, folders: DataFrame, job: str) -> DataFrame:
    """Configured folders of ``job`` that a mailbox lacks, as exceptions keyed ``mailbox/rule_id``."""
    return FR.missing_folders(folder_rules, folders).where(F.col("job") == job).select(
        "job", F.concat_ws("/", "mailbox", F.col("rule_id").cast("string")).alias("item_key"), "reason"
    )


def _write_requests(spark: SparkSession, job: outbound.Outbound, exceptions: DataFrame, outbox_path: str, out_dir: str) -> dict[str, str]:
    paths = _paths(out_dir, "exceptions")
    drafts = job.drafts.select(*outbound.DRAFT_COLUMNS, "attachment_path", "attachment_cid")
    OB.append_drafts(spark, OB.request_drafts(drafts), outbox_path, OB.REQUEST)
    exceptions.select(*EXCEPTION_COLUMNS).write.mode("errorifexists").parquet(paths["exceptions"])
    return paths


def run_outbound(spark: SparkSession, tables_dir: str, outbox_path: str, out_dir: str) -> dict[str, str]:
    """Append the status requests to the outbox and write the groups that got none."""
    job = outbound.Outbound(spark, tables_dir)
    return _write_requests(spark, job, job.exceptions, outbox_path, out_dir)


def run_workbook_outbound(
    spark: SparkSession, reports: str, carriers: str, destinations: str, runs_csv: str, tables_dir: str,
    outbox_path: str, out_dir: str,
) -> dict[str, str]:
    """Like ``run_outbound``, over a folder of report workbooks and two directory workbooks.

    ``runs_csv`` has a header and lists ``report_id``, ``mailbox`` and ``run_at`` of each report.
    """
    runs = spark.read.schema("report_id bigint, mailbox string, run_at timestamp_ntz").csv(runs_csv, header=True)
    job, exceptions = outbound_from_workbooks(spark, reports, carriers, destinations, runs, tables_dir)
    return _write_requests(spark, job, exceptions, outbox_path, out_dir)


def run_inbound(spark: SparkSession, tables_dir: str, outbox_path: str, out_dir: str) -> dict[str, str]:
    """Append the replies to the outbox, then write a snapshot with the answered mail read.

    Only messages whose reply is stored in the outbox are marked, so a failed
    append leaves their mail unread for the next run.
    """
    paths = _paths(out_dir, "snapshot", "exceptions")
    t = Tables(spark, tables_dir)
    job = inbound.Inbound(t.messages, t.folder_rules, t.panel_words)
    OB.append_drafts(spark, OB.reply_drafts(job.replies), outbox_path, OB.REPLY)
    stored = (
        spark.read.parquet(outbox_path)
        .where(F.col("kind") == OB.REPLY)
        .select(F.col("in_reply_to").alias("message_id"))
    )
    drafted = job.in_scope.select("message_id").join(stored, "message_id", "left_semi")
    write_snapshot(inbound.mark_drafted_read(t.messages, drafted), paths["snapshot"])
    missing_folder_exceptions(t.folder_rules, t.folders, FR.INBOUND).write.mode("errorifexists").parquet(
        paths["exceptions"]
    )
    return paths


def run_mail_inbound(spark: SparkSession, mail_dir: str, tables_dir: str, outbox_path: str, out_dir: str) -> dict[str, str]:
    """Append replies to the mail of exported mail files to the outbox; write the files that hold unreadable mail."""
    paths = _paths(out_dir, "exceptions")
    job, exceptions = inbound.inbound_from_mail_files(spark, mail_dir, tables_dir)
    OB.append_drafts(spark, OB.reply_drafts(job.replies), outbox_path, OB.REPLY)
    exceptions.write.mode("errorifexists").parquet(paths["exceptions"])
    return paths


def run_mark_read(
    spark: SparkSession, tables_dir: str, out_dir: str, run_date: dt.date | None = None, hour: int = 6
) -> dict[str, str]:
    """Mark old unread mail of the mark-read folders read; write snapshot, counts and exceptions."""
    cutoff = M.cutoff_time(run_date, hour)
    paths = _paths(out_dir, "flagged", "snapshot", "marked_counts", "exceptions")
    t = Tables(spark, tables_dir)
    M.mark_read_flags(distinct_messages(t.messages), t.folder_rules, cutoff).write.mode("errorifexists").parquet(
        paths["flagged"]
    )
    flagged = spark.read.parquet(paths["flagged"])
    write_snapshot(flagged.drop("changed"), paths["snapshot"])
    changed = FR.in_named_folders(
        flagged.where("changed").select("message_id", "mailbox", "folder_path"), t.folder_rules, FR.MARK_READ
    )
    M.counts_per_folder(changed, t.folder_rules, t.folders, FR.MARK_READ, "n_marked").write.parquet(
        paths["marked_counts"]
    )
    missing_folder_exceptions(t.folder_rules, t.folders, FR.MARK_READ).write.parquet(paths["exceptions"])
    return paths


def run_purge(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Remove the mail any valid purge rule selects; write survivors, audit and exceptions."""
    paths = _paths(out_dir, "flagged", "snapshot", "purge_audit", "exceptions")
    t = Tables(spark, tables_dir)
    M.with_purge_rule(distinct_messages(t.messages), t.folder_rules).write.mode("errorifexists").parquet(
        paths["flagged"]
    )
    flagged = spark.read.parquet(paths["flagged"])
    write_snapshot(flagged.where(F.col("purge_rule_id").isNull()).drop("purge_rule_id"), paths["snapshot"])
    flagged.where(F.col("purge_rule_id").isNotNull()).select(
        "message_id", "mailbox", "folder_path", F.col("purge_rule_id").alias("rule_id")
    ).write.parquet(paths["purge_audit"])
    missing_folder_exceptions(t.folder_rules, t.folders, FR.PURGE).unionByName(
        FR.invalid_purge_rules(t.folder_rules)
    ).write.parquet(paths["exceptions"])
    return paths
