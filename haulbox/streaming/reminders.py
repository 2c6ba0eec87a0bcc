"""Reminders of status requests that the carrier has not fully answered in time.

Mail is read as a file stream, in the order of export.  Each batch adds what it
answers to a stored table, and then the requests whose time ran out since the
last batch are looked at: loads without an answer go into one reminder.  The
requests, the answers and how far the mail was read are all stored, so a
stopped job goes on where it was.  A batch that is run again after a failure
finds its answers and reminders in place and adds nothing twice.

An answer is mail that names the load, comes from an address of the request,
was received after the request was sent, and was exported by the time of the
reminder.  Later answers don't take a reminder back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbox.functions.joins import few_keys
from haulbox.operators import replies as RP
from haulbox.operators import reports as R
from haulbox.plans.follow_up import address
from haulbox.session import checkpoint_root
from haulbox.sinks.outbox import read_outbox as read_stored
from haulbox.streaming.replies import message_stream

WAIT_HOURS = 4


def open_requests(asked: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Add ``remind_at`` to the loads asked about (``follow_up.requested_loads``)."""
    return asked.withColumn("remind_at", F.col("sent_at") + F.make_interval(hours=F.lit(wait_hours)))


def answered_loads(requests: DataFrame, mail: DataFrame) -> DataFrame:
    """The key and ``load_id`` of the ``requests`` that ``mail`` answers in time.

    Load numbers are looked for only in mail from addresses that were asked,
    unless these are very many.  Mail is reduced to one row per load, sender
    and time before it meets the requests.
    """
    each_address = F.explode(F.transform(F.split("to_list", ";"), address)).alias("address")
    asked = requests.select("*", each_address)
    mail = mail.select("received_at", "exported_at", address(F.col("sender")).alias("address"), "subject", "body")
    addresses = few_keys(requests.select("to_list").distinct().select(each_address))
    if addresses is not None:
        mail = mail.join(addresses, "address", "left_semi")
    named = RP.with_load_ids(mail).select("received_at", "exported_at", "address", F.explode("load_ids").alias("load_id"))
    in_time = (F.col("received_at") > F.col("sent_at")) & (F.col("exported_at") <= F.col("remind_at"))
    return asked.join(named.distinct(), ["load_id", "address"]).where(in_time).select(*R.GROUP_KEYS, "load_id").distinct()


def remind_batch(spark: SparkSession, batch: DataFrame, requests: DataFrame, state_path: str) -> None:
    """Store the answers in one batch of messages, then a reminder for every request whose time has run out."""
    answers_path, reminders_path, clock_path = (f"{state_path}/{name}" for name in ("answers", "reminders", "clock"))
    now = batch.agg(F.max("exported_at")).first()[0]
    if now is None:
        return
    answered_loads(requests, batch).write.mode("append").parquet(answers_path)
    clock = read_stored(spark, clock_path)
    before = clock.agg(F.max("read_to")).first()[0] if clock is not None else None
    due = requests.where(F.col("remind_at") < F.lit(now))
    if before is not None:
        due = due.where(F.col("remind_at") >= F.lit(before))
    answers = spark.read.parquet(answers_path)
    reminders = (
        due.join(answers, [*R.GROUP_KEYS, "load_id"], "left_anti")
        .groupBy(*R.GROUP_KEYS, "remind_at")
        .agg(F.array_sort(F.collect_set("load_id")).alias("open_load_ids"))
    )
    stored = read_stored(spark, reminders_path)
    if stored is not None:
        reminders = reminders.join(stored, R.GROUP_KEYS, "left_anti")
    reminders.write.mode("append").parquet(reminders_path)
    # Written last: until then, a repeated batch looks at the same requests again.
    batch.agg(F.max("exported_at").alias("read_to")).write.mode("append").parquet(clock_path)


def start_reminder_stream(
    spark: SparkSession,
    source_path: str,
    requests: DataFrame,
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the reminder job over message exports that arrive under ``source_path``.

    Reminders are appended to ``state_path/reminders``.  ``requests`` (from
    ``open_requests``) is read again for every batch, so it is best a stored table.
    """
    checkpoint_root(spark)
    writer = (
        message_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: remind_batch(spark, batch, requests, state_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
