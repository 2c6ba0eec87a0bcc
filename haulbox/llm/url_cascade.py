"""URL rules stored as a cascade of Bloom filters.

A Bloom filter never misses a listed key but also accepts some others.  As all
keys of the corpus are known, those others can be found and listed in a second
filter, the listed keys that the second filter wrongly accepts in a third, and
so on until no key is left over.  The number of filters that a key passes in a
row then tells exactly whether it is listed, for every key of the corpus, by a
few bit tests and without a join.  The filters take a few bits a key, so lists
with many millions of hosts fit into every task.

A rule is a host and the beginning of a path.  The keys of a URL are its host
and parent domains, each with every beginning of its path that is as long as
that of some rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbox.session import checkpoint_root

BITS_PER_HASH = 2
LEAST_HASHES = 5
# With two bits for each hash of a key, so many of all bits are set at most.
BITS_SET = 1 - math.exp(-1 / BITS_PER_HASH)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://`` and for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys of a URL, longest first; of equally long ones, the longer host first."""
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    beginnings = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(
        F.transform(
            parents,
            lambda h: F.transform(
                beginnings,
                lambda p: F.struct(
                    (-F.length(h) - F.length(p)).alias("rank"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key")
                ),
            ),
        )
    )
    return F.transform(F.array_sort(keys), lambda k: k["key"])


class Bloom:
    """A Bloom filter made and asked with DataFrame functions; its bits lie in 64-bit words."""

    def __init__(self, keys: DataFrame, level: int, size: int, hashes: int = LEAST_HASHES):
        self.level, self.hashes = level, hashes
        self.bits = 64 * math.ceil(max(size, 1) * hashes * BITS_PER_HASH / 64)
        bit = F.explode(F.transform(self._numbers(), lambda i: self._place(i, F.col("key")))).alias("bit")
        found = (
            keys.select(bit)
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))).alias("bits"))
        )
        words = [0] * (self.bits // 64)
        for row in found.toLocalIterator():
            words[row["word"]] = row["bits"]
        # One value in the plan, however many keys there are; a list would become an expression for each word.
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def _numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.hashes - 1))

    def _place(self, number: Column, key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.level), number, key), F.lit(self.bits))

    def accepts(self, key: Column) -> Column:
        bit = lambda place: F.call_function(
            "getbit", F.get(self.words, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")
        )
        return F.forall(self._numbers(), lambda i: bit(self._place(i, key)) == 1)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that tell the keys of ``listed`` from all others in ``universe``.

    Both have the column ``key``; repeated keys and nulls do no harm.  The first filter
    has enough hashes to accept no more other keys than there are listed ones, so the
    cascade's size follows the list, and only the logarithm of the universe.  Each level
    holds far fewer keys than the one before the last, so a few levels are enough.
    """
    checkpoint_root(listed.sparkSession)
    inside = listed.select("key").where("key IS NOT NULL").distinct().checkpoint()
    outside, cascade = universe.select("key").where("key IS NOT NULL").join(inside, "key", "left_anti").distinct(), []
    size = inside.count()
    hashes = math.ceil(math.log(max(universe.count(), 1) / max(size, 1)) / -math.log(BITS_SET))
    while size:
        bloom = Bloom(inside, len(cascade), size, LEAST_HASHES if cascade else max(LEAST_HASHES, hashes))
        cascade.append(bloom)
        inside, outside = outside.where(bloom.accepts(F.col("key"))).checkpoint(), inside
        size = inside.count()
    return cascade


def is_listed(cascade: list[Bloom], key: Column) -> Column:
    """Whether ``key`` is listed: it passes an odd number of filters before one rejects it."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in range(len(cascade) - 1, -1, -1):
        answer = F.when(cascade[level].accepts(key), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` (a beginning, at least ``/``) and
    ``verdict``, ``allow`` or ``block``; the longest rule that fits wins, and a
    key with both verdicts is blocked.  A URL without host, and one that no
    rule fits, gets ``default`` and no rule.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("path_length"), "verdict")
    path_lengths = sorted(r["path_length"] for r in listed.select("path_length").distinct().collect())
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not path_lengths:
        return read.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = url_keys(F.col("host"), F.col("path"), path_lengths)
    checkpoint_root(pages.sparkSession)
    universe = read.select("host", F.left("path", F.lit(path_lengths[-1])).alias("path")).distinct()
    universe = universe.select(F.explode(keys).alias("key")).distinct().checkpoint()
    blocks = build_cascade(listed.where("verdict = 'block'"), universe)
    allows = build_cascade(listed.where("verdict = 'allow'"), universe)
    found = F.filter(keys, lambda k: is_listed(blocks, k) | is_listed(allows, k))
    return read.withColumn("rule", F.get(found, F.lit(0))).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNull(), default).when(is_listed(blocks, F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )
