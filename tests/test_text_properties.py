"""Text rules against brute-force versions on many random strings, in one Spark job each.

The strings mix ASCII, accented letters, full-width digits, no-break spaces,
underscores and punctuation, so boundary rules are exercised where the
JVM and Python regex dialects could differ.
"""

from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql import functions as F

from haulbox.functions import text as TX

ALPHABET = list("0123456789" * 4) + list("abcXYZ_ .,#-+()@:;/\t\n") + [
    "é", "Ä", "ß", "１", "２", "٣", " ", "　", "Ω",
]


def _random_texts(seed: int, n: int = 1500, max_len: int = 40) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def _is_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def brute_load_ids(text: str) -> list[str]:
    """Maximal runs of 5+ decimal digits whose neighbours are not letters, digits or '_'."""
    found, i = set(), 0
    while i < len(text):
        if unicodedata.category(text[i]) == "Nd":
            j = i
            while j < len(text) and unicodedata.category(text[j]) == "Nd":
                j += 1
            before = text[i - 1] if i > 0 else ""
            after = text[j] if j < len(text) else ""
            if j - i >= 5 and not (before and _is_word(before)) and not (after and _is_word(after)):
                found.add(text[i:j])
            i = j
        else:
            i += 1
    return sorted(found)


def test_load_numbers_match_brute_force(spark):
    texts = _random_texts(7)
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r["ids"] for r in df.select(TX.extract_load_ids(F.lit(None), F.col("body")).alias("ids")).collect()]
    assert got == [brute_load_ids(t) for t in texts]


EMAIL = re.compile(r"[\w.%+-]+@[a-zA-Z\d.-]+\.[a-zA-Z]{2,}", re.ASCII)
PHONE = re.compile(r"\b(?:\+?1[.-]?)?\s*(?:\([0-9]{3}\)|[0-9]{3})[\s.-]*[0-9]{3}[\s.-]*[0-9]{4}\b")


def test_emails_match_python_regex(spark):
    rng = random.Random(11)
    parts = ["a", "b.c", "x+y", "Z_9", "@", "example", ".com", ".c", "-", "é", " ", ",", "%", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["e"] for r in df.select(TX.extract_emails(F.col("t")).alias("e")).collect()]
    assert got == [EMAIL.findall(t) for t in texts]


def test_phones_match_python_regex(spark):
    rng = random.Random(13)
    parts = ["202", "555", "0143", "1", "+1", "-", ".", " ", "(202)", "Tel", ":", "x", "é", " ", "_", "9"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 10))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(TX.extract_phones(F.col("t")).alias("p")).collect()]
    assert got == [PHONE.findall(t) for t in texts]


def test_strip_matches_python_strip(spark):
    texts = _random_texts(17, n=800, max_len=12)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["s"] for r in df.select(TX.strip_ws(F.col("t")).alias("s")).collect()]
    # Python's str.strip also removes the separators U+001C..U+001F, which are not in the alphabet.
    assert got == [t.strip() for t in texts]
