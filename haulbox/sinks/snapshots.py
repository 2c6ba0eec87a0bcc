"""Mailbox snapshots stored partitioned by mailbox.

A later scan that asks for some mailboxes then reads only their folders.
Before the write, rows are spread by mailbox and a hash bucket of
``message_id``. A mailbox therefore becomes at most ``buckets`` files, and a
mailbox that holds a large share of all mail is written by ``buckets`` tasks
instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.sources.tables import SCHEMAS

DEFAULT_BUCKETS = 16


def write_snapshot(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write a new snapshot (never over an existing one), one folder per mailbox."""
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(int(buckets)))
    (
        df.repartition(F.col("mailbox"), bucket)
        .write.mode("errorifexists")
        .partitionBy("mailbox")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A stored snapshot with ``mailbox`` read back as text (no partition type inference)."""
    df = spark.read.option("basePath", path).parquet(path)
    df = df.withColumn("mailbox", F.col("mailbox").cast("string"))
    if columns:
        return df.select(*columns)
    known = [f.name for f in SCHEMAS["messages"].fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])
