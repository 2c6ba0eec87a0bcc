"""Strings that differ by a few typing errors, found without comparing all pairs.

Two strings within ``n`` errors of each other become equal when at most ``n``
characters are left out of each.  So both sides list what they become that
way, and only strings that share an entry are compared.  A character is a
Unicode code point.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_one(text: Column) -> Column:
    """Everything ``text`` becomes when one character is left out; nothing for an empty text."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text))
    return F.array_distinct(
        F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))
    )


def shortened(text: Column, errors: int) -> Column:
    """``text`` and everything it becomes when up to ``errors`` characters are left out."""
    last = everything = F.array(text)
    for _ in range(errors):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        everything = F.concat(everything, last)
    return F.array_distinct(everything)


def near_pairs(left: DataFrame, right: DataFrame, errors: int) -> DataFrame:
    """Candidates for at most ``errors`` errors: the distinct pairs of ``left`` and ``right`` that share a shortened form.

    Both have a column of distinct strings, with different names; the caller
    judges the pairs.  Errors are characters left out, added or replaced, and
    neighbours that changed places count as one error here.

    A string has hundreds of shortened forms, so a short list becomes a long
    one.  Planned by the size of the list it would be broadcast; the hint
    has both sides shuffled.
    """
    def forms(strings: DataFrame) -> DataFrame:
        [name] = strings.columns
        return strings.select(name, F.explode(shortened(F.col(name), errors)).alias("form")).select(name, F.xxhash64("form").alias("form"))

    return forms(left).join(forms(right).hint("merge"), "form").drop("form").distinct()


@functools.cache
def _decimal_digits() -> tuple[str, str]:
    digits = [(chr(c), unicodedata.decimal(chr(c), None)) for c in range(0x80, sys.maxunicode + 1)]
    known = [(char, str(value)) for char, value in digits if value is not None]
    return "".join(char for char, _ in known), "".join(value for _, value in known)


def ascii_digits(text: Column) -> Column:
    """``text`` with every Unicode decimal digit as the ASCII digit of its value."""
    return F.translate(text, *_decimal_digits())
