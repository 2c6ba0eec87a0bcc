"""Secrets in text: credentials by their form, and strings that are as random as keys.

Three forms are always reported: values assigned to names such as ``password``,
access key ids, and long hexadecimal strings.  Any other long string of letters,
digits and signs is a candidate.  Its encoding is inferred from its characters
(digits, hexadecimal, base 32, letters and digits, base 64), and a battery of
tests asks how far it is from what that encoding's random strings look like:

- chi-squared: are the symbols used equally often?
- runs: do large and small letters and digits change as often as they would by chance?
- serial correlation: does a symbol's value hang on that of the one before?

Ordinary words fail these tests the more clearly the longer they are.  So the
three results are compared with what ordinary strings of the same length and
encoding give, and make one probability that an ordinary string looks as random.
Candidates are accepted up to a false-discovery rate, separately for each class
of length, by the number of candidates in the whole corpus (Benjamini-Hochberg).

Only built-in functions run over the texts.  A null text counts as empty and has
no secrets.  Places are numbers of characters from 0, the end exclusive.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbox.session import checkpoint_root

# Forms of credentials: the kind, its pattern, the group that is measured and its least length.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = (("assign", ASSIGNED, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16))
RANDOM = "random"
# Whole strings of 20 characters and more that are neither a name with a value nor part of an assigned value.
_SIGN = "[A-Za-z0-9+/_-]"
_CANDIDATE = rf"(?<!{_SIGN}){_SIGN}{{20,}}+(?!\x20*[:=][\x20\"']*[A-Za-z0-9])"
_HAS_FORM = r"[:=]|[0-9a-f]{16}|AKIA[A-Z0-9]{14}"
FALSE_DISCOVERIES = 0.001
# Discoveries are controlled within classes of length, which begin at these lengths.
LENGTH_CLASSES = (20, 24, 32, 48, 64, 128)
# Encodings: what their strings consist of, and the number of symbols.
ENCODINGS = (("[0-9]+", 10), ("[0-9a-f]+|[0-9A-F]+", 16), ("[A-Z2-7]+", 32), ("[a-z0-9]+|[A-Z0-9]+", 36), ("[A-Za-z0-9]+", 62))
_SYMBOLS = string.ascii_letters + string.digits + "+/_-"
# Ordinary strings, such as words and names in code: how often two of their characters are equal,
# and how often a character is of another kind than the one before.
ORDINARY_REPEATS, ORDINARY_CHANGES = 0.07, 0.15
# Chances are counted by their power of ten in steps of a tenth.
_STEPS = 10
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _totals_before(sizes: Column) -> Column:
    """For each element of a non-empty array, the sum of those before it.

    Sums are made in parts of about the root of the length, so that long arrays take little more than linear time.
    """

    def walk(part: Column) -> Column:
        return F.aggregate(
            part, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.try_element_at(done, F.lit(-1)) + n))
        )

    def joined(parts: Column) -> Column:
        starts = walk(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, n: a + n)))
        return _let(
            starts,
            lambda begins: F.flatten(
                F.transform(
                    parts, lambda part, i: F.transform(F.slice(walk(part), F.lit(1), F.size(part)), lambda n: n + F.get(begins, i))
                )
            ),
        )

    step = F.ceil(F.sqrt(F.size(sizes))).cast("int")
    numbers = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / step).cast("int"))
    return _let(F.transform(numbers, lambda k: F.slice(sizes, k * step + 1, step)), joined)


def _matches(text: Column, pattern: str) -> Column:
    """``start`` and ``value`` of all matches in order; what lies between them gives their places."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        pieces = F.slice(F.zip_with(found, gaps, lambda v, gap: F.struct(v.alias("value"), gap.alias("gap"))), F.lit(1), F.size(found))

        def with_starts(pieces: Column) -> Column:
            before = _totals_before(F.transform(pieces, lambda p: p["gap"] + F.length(p["value"])))
            return F.zip_with(pieces, before, lambda p, n: F.struct((n + p["gap"]).alias("start"), p["value"].alias("value")))

        return F.when(F.size(found) > 0, _let(pieces, with_starts)).otherwise(
            F.array().cast("array<struct<start:int,value:string>>")
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def known_forms(text: Column) -> Column:
    """``kind``, ``start`` and ``end`` of the credentials with a known form."""
    spans = []
    for kind, pattern, group, least in FORMS:
        long = F.filter(_matches(text, pattern), lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least)
        spans.append(
            F.transform(
                long,
                lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end")),
            )
        )
    return F.concat(*spans).cast(_SPANS)


def ordinary_chance(value: Column) -> Column:
    """Power of ten of the chance that an ordinary string looks as random as ``value``, from 0 down."""
    n = F.length(value)
    symbols = F.lit(64)
    for pattern, size in reversed(ENCODINGS):
        symbols = F.when(value.rlike(f"^({pattern})$"), size).otherwise(symbols)
    counts = F.transform(F.array(*[F.lit(s) for s in _SYMBOLS]), lambda s: n - F.length(F.replace(value, s, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    # Chi-squared against equal use, in standard deviations, and the value it has for ordinary strings.
    spread = F.sqrt(2.0 * (symbols - 1) * (n - 1) / n)
    uneven = (symbols * squares / n - n - (symbols - 1)) / spread
    ordinary = (n - 1) * (symbols * ORDINARY_REPEATS - 1) / spread
    # The deviation is itself wider for ordinary strings, whose symbols are fewer in effect.
    even_use = (ordinary - uneven) / F.greatest(F.lit(1.0), symbols * (2 * ORDINARY_REPEATS) ** 0.5 / F.sqrt(2.0 * (symbols - 1)))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    changes = (F.length(kinds) - 1 - ORDINARY_CHANGES * (n - 1)) / F.sqrt(ORDINARY_CHANGES * (1 - ORDINARY_CHANGES) * (n - 1))

    def correlation(codes: Column) -> Column:
        mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / F.size(codes)

        def centred(apart: Column) -> Column:
            products = F.zip_with(apart, F.slice(apart, F.lit(2), F.size(apart)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
            add = lambda total, x: total + x
            squares = F.aggregate(F.transform(apart, lambda a: a * a), F.lit(0.0), add)
            return F.aggregate(products, F.lit(0.0), add) / F.greatest(squares, F.lit(1e-9))

        return _let(_let(mean, lambda m: F.transform(codes, lambda c: c - m)), centred)

    # Letters in the order of their encoding: a symbol's value is its place in the alphabet.
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_SYMBOLS), c).cast("double"))
    linked = F.abs(_let(codes, correlation)) * F.sqrt(n)
    z = (even_use + changes) / 2**0.5 - F.greatest(linked - 2, F.lit(0.0))
    # Upper tail of the normal distribution, to within a few per cent.
    tail = lambda z: (-z * z / 2 - F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51)) - 0.919) / 2.302585
    return _let(z, lambda z: F.when(z > 0, tail(z)).otherwise(0.0))


def _length_class(length: Column) -> Column:
    out = F.lit(LENGTH_CLASSES[0])
    for least in LENGTH_CLASSES[1:]:
        out = F.when(length >= least, least).otherwise(out)
    return out


def accepted_chances(candidates: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """By class of length, the highest step of ``chance`` at which at most the given share of discoveries is false.

    ``candidates`` has ``length`` and ``chance``; only counts by class and step, a few hundred rows, are compared.
    """
    steps = candidates.groupBy(_length_class(F.col("length")).alias("class"), F.ceil(F.col("chance") * _STEPS).alias("step"))
    upward = Window.partitionBy("class").orderBy("step")
    ranked = steps.agg(F.count(F.lit(1)).alias("n")).select(
        "class", "step", F.sum("n").over(upward).alias("rank"), F.sum("n").over(Window.partitionBy("class")).alias("all")
    )
    expected = F.pow(F.lit(10.0), F.col("step") / _STEPS) * F.col("all")
    held = ranked.where(expected <= false_discoveries * F.col("rank")).groupBy("class").agg(F.max("step").alias("step"))
    return {row["class"]: row["step"] for row in held.collect()}


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end), ordered by start, of every text of ``docs`` (doc_id, text)."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Assigned values are read over as a whole, so no part of one becomes a candidate.
    strings = _matches(text, f"(?:{ASSIGNED})|{_CANDIDATE}")
    others = F.transform(
        F.filter(strings, lambda m: ~m["value"].rlike(_HAS_FORM)),
        lambda m: F.struct(
            m["start"].alias("start"), F.length(m["value"]).alias("length"), ordinary_chance(m["value"]).alias("chance")
        ),
    )
    found = docs.select("doc_id", known_forms(text).alias("known"), others.alias("others")).checkpoint()
    accepted = accepted_chances(found.select(F.inline("others")), false_discoveries)

    def is_random(string: Column) -> Column:
        least = _length_class(string["length"])
        highest = F.lit(None).cast("int")
        for length, step in accepted.items():
            highest = F.when(least == length, step).otherwise(highest)
        return F.coalesce(F.ceil(string["chance"] * _STEPS) <= highest, F.lit(False))

    random = F.transform(
        F.filter("others", is_random),
        lambda s: F.struct(F.lit(RANDOM).alias("kind"), s["start"].alias("start"), (s["start"] + s["length"]).alias("end")),
    )
    kinds = F.array(*[F.lit(kind) for kind in (*(form[0] for form in FORMS), RANDOM)])
    ranked = F.transform(
        F.concat("known", random.cast(_SPANS)), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s.alias("span"))
    )
    return found.select("doc_id", F.transform(F.array_sort(ranked), lambda r: r["span"]).alias("secrets"))
