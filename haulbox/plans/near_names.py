"""Names and numbers that a typing error keeps from being found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.functions import text as TX
from haulbox.functions import typing_errors as TE
from haulbox.operators import directories as D
from haulbox.plans.inbound import Inbound
from haulbox.plans.outbound import Outbound
from haulbox.sources.tables import Tables

MAX_NAME_ERRORS = 2


def near_carrier_names(o: Outbound, max_errors: int = MAX_NAME_ERRORS) -> DataFrame:
    """Carrier names of the reports that have no contact, each with the directory names a few typing errors away.

    Outer white space and ASCII case don't count as errors; names that differ
    in nothing else are no typing errors and are left out.  ``n_rows`` counts
    the report rows with the name.
    """
    plain = lambda name: TX.ascii_lower(TX.strip_ws(name))
    missing = D.attach_contacts(o.groups, o.carriers, "left_anti")
    names = missing.groupBy("carrier_name").agg(F.sum("n_rows").alias("n_rows"))
    names = names.withColumn("name", plain(F.col("carrier_name")))
    entries = o.carriers.select(F.col("carrier_name").alias("directory_name"), plain(F.col("carrier_name")).alias("entry"))
    pairs = TE.near_pairs(names.select("name").distinct(), entries.select("entry").distinct(), max_errors)
    pairs = pairs.withColumn("distance", F.levenshtein("name", "entry")).where(F.col("distance").between(1, max_errors))
    return pairs.join(names, "name").join(entries, "entry").select("carrier_name", "directory_name", "distance", "n_rows")


def typing_error(number: Column, load: Column) -> Column:
    """What is wrong with ``number`` if ``load`` was meant: script, missing, extra, wrong or swapped; else null."""
    longer = F.length(number) - F.length(load)
    # Where neighbours changed places, both are equal up to the first of them and after the second.
    places = F.sequence(F.lit(1), F.greatest(F.length(load) - 1, F.lit(1)))
    swap = lambda i: F.concat(
        F.substring(load, F.lit(1), i - 1), F.substring(load, i + 1, F.lit(1)), F.substring(load, i, F.lit(1)),
        F.substring(load, i + 2, F.length(load)),
    )
    return (
        F.when(number == load, "script")
        .when((longer == -1) & (F.levenshtein(number, load) == 1), "missing")
        .when((longer == 1) & (F.levenshtein(number, load) == 1), "extra")
        .when((longer == 0) & (F.levenshtein(number, load) == 1), "wrong")
        .when((longer == 0) & F.exists(places, lambda i: swap(i) == number), "swapped")
    )


def mistyped_load_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown load numbers in mail that awaits a reply, each with the known loads one typing error away."""
    t = Tables(spark, tables_dir)
    known = t.panel_words.select("load_id").unionAll(t.report_rows.select("load_id")).distinct()
    named = Inbound(t.messages, t.folder_rules, t.panel_words).pairs.groupBy("load_id").agg(F.count_distinct("message_id").alias("n_messages"))
    unknown = named.join(known, "load_id", "left_anti").select(
        F.col("load_id").alias("number"), TE.ascii_digits(F.col("load_id")).alias("digits"), "n_messages"
    )
    pairs = TE.near_pairs(unknown.select("digits").distinct(), known, 1)
    pairs = pairs.withColumn("error", typing_error(F.col("digits"), F.col("load_id"))).where("error IS NOT NULL")
    return unknown.join(pairs, "digits").select("number", "load_id", "error", "n_messages")
