"""Samples of rows, bounded in size, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAIN = 1 << 30


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``rows``, or all if there are fewer.

    The choice hangs on a hash of ``key`` alone, so reruns choose the same rows.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_GRAIN)) < int(_GRAIN * max_rows / n))
