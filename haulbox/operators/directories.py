"""Contact directories: normalization, last-row-wins entries and lookups.

A directory is a list of key and value cells in file order.  Keys and values
are stripped of surrounding Unicode white space; for a repeated key the last
row wins, and a blank last value means the key has no entry.  Report values
are compared raw, so a padded or differently cased report name finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.functions.text import strip_to_null, strip_ws
from haulbox.operators.reports import GROUP_KEYS

CARRIER = "carrier"
DEST = "dest"


def _normalize(df: DataFrame, directory: str, key: str, value: str) -> DataFrame:
    return df.select(
        F.lit(directory).alias("directory"),
        "row_idx",
        strip_ws(F.col(key).cast("string")).alias("key"),
        strip_to_null(F.col(value)).alias("value"),
    )


def normalize_carriers(carrier_contacts: DataFrame) -> DataFrame:
    return _normalize(carrier_contacts, CARRIER, "carrier", "contacts")


def normalize_destinations(dest_groups: DataFrame) -> DataFrame:
    return _normalize(dest_groups, DEST, "dest_name", "email_group")


def directory_normalize(carrier_contacts: DataFrame, dest_groups: DataFrame) -> DataFrame:
    """Both directories as ``(directory, row_idx, key, value)``."""
    return normalize_carriers(carrier_contacts).unionByName(normalize_destinations(dest_groups))


def last_wins(normalized: DataFrame) -> DataFrame:
    """One entry per directory and key: the value of the last row, if usable."""
    return (
        normalized.groupBy("directory", "key")
        .agg(F.max_by("value", "row_idx").alias("value"), F.max("row_idx").alias("row_idx"))
        .where(F.col("value").isNotNull())
    )


def directory_last_wins(carrier_contacts: DataFrame, dest_groups: DataFrame) -> DataFrame:
    return last_wins(directory_normalize(carrier_contacts, dest_groups)).select(
        "directory", "key", "value", "row_idx"
    )


def carrier_directory(carrier_contacts: DataFrame) -> DataFrame:
    """``(carrier_name, to_list)`` for every carrier with a usable contact."""
    return last_wins(normalize_carriers(carrier_contacts)).select(
        F.col("key").alias("carrier_name"), F.col("value").alias("to_list")
    )


def destination_directory(dest_groups: DataFrame) -> DataFrame:
    """``(dest_name, email_group)`` for every destination with a usable group."""
    return last_wins(normalize_destinations(dest_groups)).select(
        F.col("key").alias("dest_name"), F.col("value").alias("email_group")
    )


def attach_contacts(df: DataFrame, carriers: DataFrame, how: str = "inner") -> DataFrame:
    """Join carrier rows or groups to the carrier directory by exact name.

    No broadcast hint: the directory grows with the data, so the planner's
    size threshold decides between a broadcast and a shuffled join.
    """
    return df.join(carriers, "carrier_name", how)


def attach_email_groups(rows: DataFrame, destinations: DataFrame) -> DataFrame:
    """Left-join each row's destination group; unknown destinations get NULL."""
    return rows.join(destinations, "dest_name", "left")


def carrier_groups_keys(section_rows: DataFrame) -> DataFrame:
    """Carrier groups with their row counts (rows without a carrier dropped)."""
    # The template is fixed by the section, so grouping by it as well changes
    # nothing and keeps the aggregation hash-based.
    return (
        section_rows.where(F.col("carrier_name").isNotNull())
        .groupBy(*GROUP_KEYS, "template_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
