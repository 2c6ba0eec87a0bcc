"""What happened to the loads after a status request, and what stands in the way of one.

These jobs join the load reports with the mail about the loads.  A load may be
named by a large share of all reports and of all mail, so the two sides are
never paired row by row: mail is counted per load and time, or reduced to one
row per load and sender, before it meets the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbox.functions import text as TX
from haulbox.operators import directories as D
from haulbox.operators import reports as R
from haulbox.operators import replies as RP
from haulbox.plans.outbound import Outbound
from haulbox.sources.tables import Tables


def address(col: Column) -> Column:
    """An address for comparison: stripped, in ASCII lower case; blank is NULL."""
    return TX.ascii_lower(TX.strip_to_null(col))


def load_mail(messages: DataFrame, loads: DataFrame) -> DataFrame:
    """``message_id``, ``received_at``, ``address`` and ``load_id`` of all mail that names one of ``loads``.

    Every folder counts, read or unread; repeated messages count once.
    """
    named = RP.with_load_ids(messages.select("message_id", "received_at", "sender", "subject", "body"))
    mail = named.select("message_id", "received_at", address(F.col("sender")).alias("address"), F.explode("load_ids").alias("load_id"))
    return mail.join(loads.select("load_id").distinct(), "load_id", "left_semi").distinct()


def later_mail(asked: DataFrame, mail: DataFrame) -> DataFrame:
    """For each distinct ``load_id`` and ``sent_at`` of ``asked``: ``n_later`` and ``first_later_at`` of its later mail.

    Mail and requests are put in one order per load and day, latest first, and
    each request takes the running count.  The totals of later days are added
    to it, so a load that much mail names is split by day.
    """
    events = (
        mail.groupBy("load_id", F.col("received_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .unionByName(asked.select("load_id", F.col("sent_at").alias("at"), F.lit(0).cast("bigint").alias("n")).distinct())
        .withColumn("day", F.to_date("at"))
    )
    mail_at = F.when(F.col("n") > 0, F.col("at"))
    # At equal times requests (n = 0) come first, so they do not count mail of that moment.
    in_day = Window.partitionBy("load_id", "day").orderBy(F.col("at").desc(), "n").rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.partitionBy("load_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy("load_id", "day")
        .agg(F.sum("n").alias("n"), F.min(mail_at).alias("first"))
        .select("load_id", "day", F.sum("n").over(later_days).alias("n_after"), F.min("first").over(later_days).alias("first_after"))
    )
    counted = events.select(
        "load_id", "day", "at", "n", F.sum("n").over(in_day).alias("n_in_day"), F.min(mail_at).over(in_day).alias("first_in_day")
    )
    return counted.where("n = 0").join(days, ["load_id", "day"]).select(
        "load_id",
        F.col("at").alias("sent_at"),
        (F.col("n_in_day") + F.coalesce("n_after", F.lit(0))).alias("n_later"),
        F.coalesce("first_in_day", "first_after").alias("first_later_at"),
    )


def requested_loads(o: Outbound) -> DataFrame:
    """Each distinct load that a status request asks about, with the request's key, ``to_list`` and ``sent_at``."""
    sent_at = F.concat(R.deferred_send_time(F.col("run_at")), F.lit(":00")).cast("timestamp_ntz")
    return (
        D.attach_contacts(o.carrier_rows, o.carriers)
        .join(o.templates, "template_key", "left_semi")
        .select(*R.GROUP_KEYS, "load_id", "to_list", sent_at.alias("sent_at"))
        .distinct()
    )


def request_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status request and load: how much later mail names the load, and whether the carrier answered."""
    o = Outbound(spark, tables_dir)
    asked = requested_loads(o)
    mail = load_mail(o.t.messages, asked)
    last_from = mail.groupBy("load_id", "address").agg(F.max("received_at").alias("last_at"))
    answered = (
        asked.select("load_id", "to_list", "sent_at")
        .distinct()
        .withColumn("address", F.explode(F.split("to_list", ";")))
        .withColumn("address", address(F.col("address")))
        .join(last_from, ["load_id", "address"])
        .where("last_at > sent_at")
        .select("load_id", "to_list", "sent_at", F.lit(True).alias("answered"))
        .distinct()
    )
    return (
        asked.join(later_mail(asked, mail), ["load_id", "sent_at"])
        .join(answered, ["load_id", "to_list", "sent_at"], "left")
        .select(*R.GROUP_KEYS, "load_id", "sent_at", "n_later", "first_later_at", F.coalesce("answered", F.lit(False)).alias("answered"))
    )


def contact_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses to try for every carrier that gets no request for want of a contact.

    ``directory``: entries whose name differs only in case or outer white
    space.  ``mail``: senders of mail about the carrier's loads, with the
    number of those loads they wrote about.
    """
    o = Outbound(spark, tables_dir)
    loads = D.attach_contacts(o.carrier_rows, o.carriers, "left_anti").select("carrier_name", "load_id").distinct()
    names = loads.select("carrier_name", TX.ascii_lower(TX.strip_ws(F.col("carrier_name"))).alias("name")).distinct()
    entries = o.carriers.select(TX.ascii_lower(F.col("carrier_name")).alias("name"), F.col("to_list").alias("address"))
    listed = names.join(entries.distinct(), "name").select(
        "carrier_name", F.lit("directory").alias("source"), "address", F.lit(None).cast("bigint").alias("n_loads")
    )
    senders = load_mail(o.t.messages, loads).where("address IS NOT NULL").select("load_id", "address").distinct()
    wrote = loads.join(senders, "load_id").groupBy("carrier_name", F.lit("mail").alias("source"), "address").agg(
        F.count(F.lit(1)).alias("n_loads")
    )
    return listed.unionByName(wrote)


def load_status_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, its status in the latest report that lists it, and since when that has not changed."""
    t = Tables(spark, tables_dir)
    listed = (
        R.section_rows(t.report_rows.select("report_id", "sheet_idx", "load_id", "status"), R.sheet_routing(t.report_sheets))
        .groupBy("load_id", "report_id")
        .agg(F.array_sort(F.collect_set("status")).alias("statuses"), F.struct(F.any_value("run_at").alias("run_at"), "report_id").alias("run"))
    )
    last = listed.groupBy("load_id").agg(F.max_by("statuses", "run").alias("last_statuses"))
    compared = listed.join(last, "load_id")
    changed = compared.where("statuses <> last_statuses").groupBy("load_id").agg(F.max("run").alias("changed"))
    return (
        compared.join(changed, "load_id", "left")
        .where("changed IS NULL OR run > changed")
        .groupBy("load_id")
        .agg(
            F.any_value("statuses").alias("statuses"),
            F.count(F.lit(1)).alias("n_reports"),
            F.min("run.run_at").alias("since"),
            F.max("run.run_at").alias("last_at"),
        )
    )
