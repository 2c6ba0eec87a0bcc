"""A stored mailbox snapshot that is kept current by lists of changes.

Messages are stored by the day they were received.  A list of changes rewrites
the days it touches, each as a new version beside the old one, and then notes
the new versions in a small table.  Readers go by that table.  So the files of
other days stay as they are, and a run that fails half-way changes nothing.

A change has ``change_no`` (its place in the order of changes), ``action`` and
the columns of a message, of which ``message_id`` and ``received_at`` are never
null.  ``new`` and ``changed`` set the columns that are not null; ``deleted``
removes the message.  Changes may arrive in any order and more than once, and
those to messages that are not stored have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.functions.text import wall_clock
from haulbox.sinks.outbox import read_outbox as read_stored
from haulbox.sources.tables import SCHEMAS

NEW, CHANGED, DELETED = "new", "changed", "deleted"
COLUMNS = SCHEMAS["messages"].fieldNames()
BUCKETS = 16
# What tells messages apart; the first two follow from the message.
MESSAGE_KEY = ["day", "bucket", "message_id"]


def _day() -> Column:
    return wall_clock(F.col("received_at"), 10)


def _by_day(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out as they are stored, with their ``day`` and ``bucket``; all rows of a message lie together."""
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(BUCKETS))
    return rows.withColumns({"day": _day(), "bucket": bucket}).repartition("day", "bucket")


def _write_version(messages: DataFrame, days: DataFrame, path: str, version: int) -> None:
    """Store ``messages`` that lie as ``_by_day`` leaves them."""
    rows = messages.select(*COLUMNS, "day", F.lit(version).alias("version"))
    rows.write.mode("append").partitionBy("day", "version").parquet(f"{path}/messages")
    days.select("day", F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")


def create_snapshot(messages: DataFrame, path: str) -> None:
    """Store ``messages``, repeated ones once, as the first version of a new snapshot."""
    distinct = _by_day(messages).dropDuplicates(MESSAGE_KEY)
    _write_version(distinct, messages.select(_day().alias("day")).distinct(), path, 0)


def read_current(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The messages of the snapshot's current version, of all days or of ``days``; other files are not read."""
    versions = spark.read.parquet(f"{path}/versions").groupBy("day").agg(F.max("version").alias("version"))
    if days is not None:
        versions = versions.where(F.col("day").isin(days))
    # One short text for each day of the calendar.
    current = [f"{row['day']}/{row['version']}" for row in versions.collect()]
    stored = read_stored(spark, f"{path}/messages")
    if stored is None:
        return spark.createDataFrame([], SCHEMAS["messages"])
    part = F.concat_ws("/", F.col("day").cast("string"), F.col("version").cast("string"))
    return stored.where(part.isin(current)).select(*COLUMNS)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` messages as the ``changes`` leave them, with their ``day``.

    A stored message counts as the first change to itself, so each message is
    made from its rows in one place.
    """
    as_change = stored.select(F.lit(None).cast("bigint").alias("change_no"), F.lit(NEW).alias("action"), *COLUMNS)
    rows = _by_day(as_change.unionByName(changes.select("change_no", "action", *COLUMNS)))
    order = F.struct(F.col("change_no").isNotNull(), "change_no")
    latest = lambda c, counts: F.max_by(c, F.when(counts, order))
    merged = rows.groupBy(*MESSAGE_KEY).agg(
        latest("action", F.col("action").isin(NEW, DELETED)).alias("_presence"),
        *[latest(c, F.col(c).isNotNull()).alias(c) for c in COLUMNS if c != "message_id"],
    )
    return merged.where(F.col("_presence") == NEW).select(*COLUMNS, "day")


def apply_changes(spark: SparkSession, changes: DataFrame, path: str) -> None:
    """Apply a list of changes to the stored snapshot, rewriting only the days it touches."""
    days = [row["day"] for row in changes.select(_day().alias("day")).distinct().collect()]
    if not days:
        return
    last = spark.read.parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    touched = spark.createDataFrame([(day,) for day in days], "day string")
    _write_version(merge_changes(read_current(spark, path, days), changes), touched, path, last + 1)
