"""The search for typing errors finds what comparing all pairs finds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from haulbox.functions.typing_errors import ascii_digits, near_pairs
from haulbox.plans.near_names import typing_error


def slow_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_near_pairs_lose_none_within_two_errors(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé 日", k=rng.randrange(8))) for _ in range(250)}
    left, right = sorted(names)[::2], sorted(names)[1::2] + ["same", "a" * 60]
    left += ["same", "a" * 58]
    table = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    pairs = near_pairs(table(left, "a"), table(right, "b"), 2).where(F.levenshtein("a", "b") <= 2)
    assert sorted(map(tuple, pairs.collect())) == sorted((a, b) for a in left for b in right if slow_distance(a, b) <= 2)


def test_errors_are_named(spark):
    cases = {
        ("03012345", "03012345"): "script", ("3012345", "03012345"): "missing", ("030123455", "03012345"): "extra",
        ("03012346", "03012345"): "wrong", ("03012354", "03012345"): "swapped", ("30012345", "03012345"): "swapped",
        ("13012346", "03012345"): None, ("12345", "23451"): None, ("1234567", "12345"): None,
    }
    table = spark.createDataFrame(list(cases), "a string, b string").select("a", "b", typing_error(F.col("a"), F.col("b")).alias("e"))
    assert {(r.a, r.b): r.e for r in table.collect()} == cases


def test_digits_of_all_scripts_are_read(spark):
    [row] = spark.createDataFrame([("０９7٣𝟘x",)], "t string").select(ascii_digits(F.col("t")).alias("t")).collect()
    assert row.t == "09730x"


def test_shortened_forms_are_not_broadcast(spark):
    numbers = lambda name: spark.range(20).select(F.col("id").cast("string").alias(name))
    plan = near_pairs(numbers("a"), numbers("b"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
