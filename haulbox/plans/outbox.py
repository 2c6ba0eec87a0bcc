"""Storing drafts: both jobs append to one outbox, and reruns add nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbox.plans import inbound, outbound
from haulbox.session import new_work_dir
from haulbox.sinks import outbox as OB


def store_drafts(spark: SparkSession, tables_dir: str, outbox_path: str) -> None:
    """Run the outbound and inbound jobs over one export folder and append their drafts."""
    requests = OB.request_drafts(outbound.carrier_drafts_with_attachments(spark, tables_dir))
    OB.append_drafts(spark, requests, outbox_path, OB.REQUEST)
    replies = OB.reply_drafts(inbound.Inbound.from_tables(spark, tables_dir).replies)
    OB.append_drafts(spark, replies, outbox_path, OB.REPLY)


def outbox_sink(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Store the drafts of both jobs ``runs`` times into a fresh outbox, as reruns would.

    Returns the outbox grouped by business key with its number of stored
    copies, which stays 1 however often the jobs run.
    """
    outbox_path = f"{new_work_dir(spark, 'outbox')}/outbox"
    for _ in range(runs):
        store_drafts(spark, tables_dir, outbox_path)
    return OB.outbox_by_key(spark.read.parquet(outbox_path))
