"""Helpers for joins with hot keys and for repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it has more than one in this many of all rows.  At most so
# many keys can be hot, whatever the size of the data.
HOT_SHARE = 1_000


# So many keys of so many characters in all are still sent to every task.
FEW_KEYS = 500_000
FEW_KEYS_TEXT = 16_000_000


def few_keys(keys: DataFrame) -> DataFrame | None:
    """The distinct ``keys`` (one text column), marked for a broadcast; None if they are too many.

    The planner learns how few there are only when it has begun to shuffle the
    rows that they are to select.
    """
    keys = keys.distinct()
    n, length = keys.agg(F.count(F.lit(1)), F.sum(F.length(keys.columns[0]))).first()
    return F.broadcast(keys) if n <= FEW_KEYS and (length or 0) <= FEW_KEYS_TEXT else None


def one_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """One of the ``rows`` for each key.

    Rows with text are sorted to find repeated keys.  They are dealt out by
    key first, so a task sorts one share of them and not all that it has read:
    a stored file of 128 MB may hold many times as much.
    """
    return rows.repartition(*keys).dropDuplicates(list(keys))


def salted_left_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, hot_share: int = HOT_SHARE) -> DataFrame:
    """Left join ``big`` to ``small`` on ``key``, splitting hot keys over several tasks.

    Rows of ``big`` are counted per key first (a map-side combined count).  A
    hot key gets as many salts as its rows hold shares of ``1 / hot_share`` of
    all rows, so no salt has more than one share.  Its ``small`` rows are
    repeated once per salt.  Other keys join as usual.  ``small`` must hold at
    most a few rows per key.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    shares = F.col("_rows") * hot_share / big.agg(F.count(F.lit(1))).scalar()
    hot = F.broadcast(
        counts.withColumn("_salts", F.ceil(shares).cast("int")).where(F.col("_salts") > 1).select(key, "_salts")
    )
    salts = F.coalesce("_salts", F.lit(1))
    salted_big = (
        big.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int")).drop("_salts")
    )
    salted_small = (
        small.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    )
    return salted_big.join(salted_small, [key, "_salt"], "left").drop("_salt")
