"""What happens to loads over time: status when mail came, bursts of mail, crowded docks, histories.

A load, or a destination, may have a large share of all reports and of all
mail.  So nothing here runs through all events of one in a single task: events
are put in order within a day, and what earlier days leave behind is carried
over from one short row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbox.functions.joins import one_per_key, salted_left_join
from haulbox.functions.text import empty_strings
from haulbox.operators import reports as R
from haulbox.operators import replies as RP
from haulbox.plans.follow_up import requested_loads
from haulbox.plans.outbound import Outbound
from haulbox.sources.tables import Tables

BURST_PAUSE_HOURS = 24
BURST_LEAST_MESSAGES = 3
_RUNS = "array<struct<run_at:timestamp_ntz,report_id:bigint,statuses:array<string>>>"


def _earlier_days(key: str) -> Window:
    return Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)


def named_loads(messages: DataFrame, *columns: str) -> DataFrame:
    """``message_id``, ``received_at``, ``columns`` and each ``load_id`` that the message names; repeated messages count once."""
    rows = RP.with_load_ids(messages.select("message_id", "received_at", *columns, "subject", "body"))
    pairs = rows.select("message_id", "received_at", *columns, F.explode("load_ids").alias("load_id"))
    return one_per_key(pairs, "message_id", "load_id")


def reported_statuses(t: Tables) -> DataFrame:
    """``load_id``, ``report_id``, ``run_at`` and ``statuses``, sorted, of every load in the used sheets of a report."""
    rows = R.section_rows(t.report_rows.select("report_id", "sheet_idx", "load_id", "status"), R.sheet_routing(t.report_sheets))
    return rows.groupBy("load_id", "report_id").agg(
        F.any_value("run_at").alias("run_at"), F.array_sort(F.collect_set("status")).alias("statuses")
    )


def status_when_mailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every load that a message names: its status in the last report run by the time the message came.

    Messages meet one row per load and day: the reports of that day and the last one before it.
    """
    t = Tables(spark, tables_dir)
    mail = named_loads(t.messages).withColumn("day", F.to_date("received_at"))
    runs = reported_statuses(t).select(
        "load_id", F.to_date("run_at").alias("day"), F.struct("run_at", "report_id", "statuses").alias("run")
    )
    days = (
        runs.groupBy("load_id", "day")
        .agg(F.collect_list("run").alias("runs"))
        .unionByName(mail.select("load_id", "day", F.array().cast(_RUNS).alias("runs")).distinct())
        .groupBy("load_id", "day")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )
    known = F.concat("runs", F.array_compact(F.array(F.max(F.array_max("runs")).over(_earlier_days("load_id")))))
    load_day = F.concat_ws("/", "day", "load_id")
    known_runs = days.select(load_day.alias("load_day"), known.alias("runs")).where(F.size("runs") > 0)
    joined = salted_left_join(mail.withColumn("load_day", load_day), known_runs, "load_day", "message_id")
    last = F.array_max(F.filter("runs", lambda run: run["run_at"] <= F.col("received_at")))
    return joined.withColumn("last", last).select(
        "message_id",
        "load_id",
        F.col("last.report_id").alias("report_id"),
        F.col("last.run_at").alias("reported_at"),
        F.coalesce("last.statuses", empty_strings()).alias("statuses"),
    )


def mail_bursts(
    spark: SparkSession, tables_dir: str, pause_hours: int = BURST_PAUSE_HOURS, least_messages: int = BURST_LEAST_MESSAGES
) -> DataFrame:
    """Bursts of mail about one load: each message at most ``pause_hours`` after the one before.

    All messages of one stretch of ``pause_hours`` on the clock belong to one
    burst, so they are counted together first and only the stretches are put in order.
    """
    t = Tables(spark, tables_dir)
    pages = t.panel_words.select("load_id").distinct()
    mail = named_loads(t.messages, "mailbox").join(pages, "load_id", "left_semi")
    seconds = F.unix_seconds(F.col("received_at").cast("timestamp"))
    stretches = mail.groupBy("load_id", F.floor(seconds / (3_600 * pause_hours)).alias("stretch")).agg(
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("mailbox").alias("mailboxes"),
    )
    order = Window.partitionBy("load_id").orderBy("stretch")
    apart = F.col("first") > F.lag("last").over(order) + F.make_interval(hours=F.lit(pause_hours))
    bursts = stretches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("new").over(order))
    return (
        bursts.groupBy("load_id", "burst")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_messages"),
            F.size(F.array_distinct(F.flatten(F.collect_list("mailboxes")))).cast("bigint").alias("n_mailboxes"),
        )
        .where(F.col("n_messages") >= least_messages)
        .drop("burst")
    )


def loads_under_way(t: Tables) -> DataFrame:
    """Stretches of time in which a load is under way: ``dest_name``, ``load_id``, ``begin`` and ``end``.

    They come from the load's last report; rows of one load and destination that overlap or touch are one stretch.
    """
    columns = ["report_id", "sheet_idx", "load_id", "dest_name", "pickup_at", "delivery_due"]
    rows = R.section_rows(t.report_rows.select(*columns), R.sheet_routing(t.report_sheets))
    run = F.struct("run_at", "report_id")
    last = rows.groupBy("load_id").agg(F.max(run)["report_id"].alias("report_id"))
    moving = (
        rows.join(last, ["load_id", "report_id"], "left_semi")
        .where("dest_name IS NOT NULL AND pickup_at < delivery_due")
        .select("dest_name", "load_id", F.col("pickup_at").alias("begin"), F.col("delivery_due").alias("end"))
        .distinct()
    )
    order = Window.partitionBy("dest_name", "load_id").orderBy("begin", "end")
    apart = F.col("begin") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = moving.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("nth", F.sum("new").over(order))
    return stretches.groupBy("dest_name", "load_id", "nth").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("nth")


def dock_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination, the most loads under way to it at one moment, and from when until when.

    Loads add one when picked up and take one away when due; a running sum over these moments gives the number.
    """
    change = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    moments = (
        loads_under_way(Tables(spark, tables_dir))
        .select("dest_name", change.alias("change"))
        .groupBy("dest_name", F.col("change.at").alias("at"))
        .agg(F.sum("change.n").alias("n"))
        .where("n <> 0")
        .withColumn("day", F.to_date("at"))
    )
    later_days = Window.partitionBy("dest_name").orderBy("day")
    days = (
        moments.groupBy("dest_name", "day")
        .agg(F.sum("n").alias("n"), F.min("at").alias("first"))
        .select(
            "dest_name",
            "day",
            F.coalesce(F.sum("n").over(_earlier_days("dest_name")), F.lit(0)).alias("before"),
            F.lead("first").over(later_days).alias("next_day_at"),
        )
    )
    in_day = Window.partitionBy("dest_name", "day").orderBy("at")
    counted = moments.select(
        "dest_name", "day", "at", F.sum("n").over(in_day).alias("in_day"), F.lead("at").over(in_day).alias("next_at")
    ).join(days, ["dest_name", "day"])
    loads = F.col("before") + F.col("in_day")
    until = F.coalesce("next_at", "next_day_at")
    peak = F.min(F.struct((-loads).alias("n"), F.col("at").alias("begin"), until.alias("end")))
    return counted.groupBy("dest_name").agg(peak.alias("peak")).select(
        "dest_name",
        (-F.col("peak.n")).alias("peak_loads"),
        F.col("peak.begin").alias("peak_from"),
        F.col("peak.end").alias("peak_until"),
    )


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports, status requests and messages about each load, numbered in the order of time."""
    o = Outbound(spark, tables_dir)

    def event(kind: str, at: str, ref: Column, party: str) -> list[Column]:
        return [F.col("load_id"), F.col(at).alias("happened_at"), F.lit(kind).alias("kind"), ref.cast("string").alias("ref"), F.col(party).alias("party")]

    rows = o.section_rows.select("load_id", "report_id", "run_at", "mailbox")
    reported = one_per_key(rows, "load_id", "report_id").select(*event("reported", "run_at", F.col("report_id"), "mailbox"))
    draft = F.concat_ws("/", *R.GROUP_KEYS)
    requested = requested_loads(o).select(*event("requested", "sent_at", draft, "carrier_name"))
    loads = o.t.panel_words.select("load_id").unionAll(rows.select("load_id")).distinct()
    mail = named_loads(o.t.messages, "sender").join(loads, "load_id", "left_semi")
    mailed = mail.select(*event("mailed", "received_at", F.col("message_id"), "sender"))
    events = reported.unionAll(requested).unionAll(mailed).withColumn("day", F.to_date("happened_at"))
    days = events.groupBy("load_id", "day").agg(F.count(F.lit(1)).alias("n"))
    days = days.select("load_id", "day", F.coalesce(F.sum("n").over(_earlier_days("load_id")), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("load_id", "day").orderBy("happened_at", "kind", "ref")
    return (
        events.withColumn("nth", F.row_number().over(in_day))
        .join(days, ["load_id", "day"])
        .select("load_id", (F.col("before") + F.col("nth")).alias("seq"), "happened_at", "kind", "ref", "party")
    )
