"""Document fingerprints from closed syncmers.

A run of ``RUN_WORDS`` words is an anchor if the smallest of its inner word
pairs, by hash, is its first or its last.  That depends on the run alone and
not on the text around it, so two texts that share a passage share its anchors,
wherever the passage stands.  The smallest anchor hashes are the fingerprint,
and the likeness of two fingerprints estimates what share of their anchors the
texts have in common.

A text without any anchor, as one with too few words, has one anchor, its
whole word sequence.  A text without words, or null, has an empty fingerprint;
two such texts have likeness 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 5
PAIRS = RUN_WORDS - 1
HASHES = 64
_WORD = r"[^\x20\x09-\x0D]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The anchors of ``text`` in order: ``place``, the first word's number from 0, and ``hash``."""

    def of_words(words: Column) -> Column:
        pairs = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1))
        )
        return _with(pairs, lambda pairs: of_pairs(words, pairs))

    def of_pairs(words: Column, pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            inner = [F.get(pairs, i + k) for k in range(1, PAIRS)]
            edge = F.least(first, inner[-1]) <= F.least(*inner[:-1])
            run = F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)])
            return F.when(edge, F.struct(i.alias("place"), run.alias("hash")))

        starts = F.slice(pairs, 1, F.greatest(F.size(pairs) - PAIRS + 1, F.lit(0)))
        found = F.filter(F.transform(starts, anchor), lambda a: a.isNotNull())
        whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(words).alias("hash")))
        return _with(found, lambda found: F.when((F.size(found) > 0) | (F.size(words) == 0), found).otherwise(whole))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def fingerprint(text: Column) -> Column:
    """The smallest distinct anchor hashes of ``text``, as words of eight hexadecimal digits."""
    short = F.transform(anchors(text), lambda a: F.lower(F.lpad(F.hex(F.shiftrightunsigned(a["hash"], 32)), 8, "0")))
    return F.array_join(F.slice(F.array_sort(F.array_distinct(short)), 1, HASHES), " ")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that the texts of two fingerprints have in common (0 to 1)."""
    mine, other = F.split(a, " "), F.split(b, " ")
    smallest = F.slice(F.array_sort(F.array_union(mine, other)), 1, HASHES)
    shared = F.array_intersect(F.array_intersect(smallest, mine), other)
    return F.size(shared) / F.size(smallest)
