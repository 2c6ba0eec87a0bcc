"""Text rules on hand-written inputs: load numbers, e-mail addresses, phone numbers, clean-up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulbox.functions import text as TX

LOAD_CASES = [
    (("Load 12345", " 12345 1234"), ["12345"]),
    (("Load 12345", "Please advise"), []),
    (("Load 12345", " Please advise"), ["12345"]),
    (("Load 123", "456 rest"), ["123456"]),
    (("PO12345 A_12345", " #00123"), ["00123"]),
    (("PO12345 A_12345", " #001234"), ["001234"]),
    (("12345.67890", ""), ["12345", "67890"]),
    (("é12345", ""), []),
    (("１２３４５", ""), ["１２３４５"]),
    ((None, "load 0012345 and 0012345 again"), ["0012345"]),
    ((None, None), []),
    (("99999-12345", "x"), ["99999"]),
    (("99999-12345", " x"), ["12345", "99999"]),
]


@pytest.mark.parametrize("parts,expected", LOAD_CASES)
def test_load_numbers(spark, parts, expected):
    df = spark.createDataFrame([parts], "subject string, body string")
    got = df.select(TX.extract_load_ids(F.col("subject"), F.col("body")).alias("ids")).first()["ids"]
    assert got == expected


EMAIL_CASES = [
    ("a@example.com, a@example.com", ["a@example.com", "a@example.com"]),
    ("x.y+z@example.org.", ["x.y+z@example.org"]),
    ("a@localhost", []),
    ("Mail: Ops@Example.COM;b_c@sub.example.net", ["Ops@Example.COM", "b_c@sub.example.net"]),
    (None, []),
]


@pytest.mark.parametrize("text,expected", EMAIL_CASES)
def test_emails(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(TX.extract_emails(F.col("t")).alias("e")).first()["e"] == expected


PHONE_CASES = [
    ("202-555-0143", ["202-555-0143"]),
    ("2025550143", ["2025550143"]),
    ("Call 202-555-0143", [" 202-555-0143"]),
    ("Tel (202) 555-0143", [" (202) 555-0143"]),
    ("Phone: (202) 555-0143", []),
    ("(202) 555-0143", []),
    ("+1-202-555-0143", ["1-202-555-0143"]),
    ("555-0143", []),
    ("Tel 202 555 0143 or 202.555.0199", [" 202 555 0143", " 202.555.0199"]),
]


@pytest.mark.parametrize("text,expected", PHONE_CASES)
def test_phones(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(TX.extract_phones(F.col("t")).alias("p")).first()["p"] == expected


def test_restrict_charset_keeps_only_recognizer_alphabet(spark):
    df = spark.createDataFrame([("Montréal +1 50% a@b.co\tx(y)-z:/,._\n",)], "t string")
    got = df.select(TX.restrict_charset(F.col("t")).alias("c")).first()["c"]
    assert got == "Montral 1 50 a@b.cox(y)-z:/,._\n"


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame([("\t Acme\u00a0 Freight \u3000",), ("   ",), (None,)], "t string")
    got = [r["s"] for r in df.select(TX.strip_to_null(F.col("t")).alias("s")).collect()]
    assert got == ["Acme\u00a0 Freight", None, None]


def test_html_escape_escapes_ampersand_first(spark):
    df = spark.createDataFrame([("late <2h> & open &amp;",)], "t string")
    got = df.select(TX.html_escape(F.col("t")).alias("h")).first()["h"]
    assert got == "late &lt;2h&gt; &amp; open &amp;amp;"


def test_list_literal(spark):
    df = spark.createDataFrame([(["a", "b"], [])], "x array<string>, y array<string>")
    got = df.select(TX.list_literal(F.col("x")).alias("x"), TX.list_literal(F.col("y")).alias("y")).first()
    assert (got["x"], got["y"]) == ("['a', 'b']", "[]")


def test_ascii_lower_leaves_other_letters(spark):
    df = spark.createDataFrame([("DESK@Example.COM ÉTÉ",)], "t string")
    assert df.select(TX.ascii_lower(F.col("t")).alias("l")).first()["l"] == "desk@example.com ÉtÉ"
