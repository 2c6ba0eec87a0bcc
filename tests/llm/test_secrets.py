"""Secrets in made-up texts; none of the credentials is real."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from haulbox.llm.secrets import FORMS, find_secrets, ordinary_chance

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def known_forms(text: str) -> list[tuple]:
    found = []
    for rank, (kind, pattern, group, least) in enumerate(FORMS):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def key(rng: random.Random, symbols: str, n: int) -> str:
    return "".join(rng.choice(symbols) for _ in range(n))


def made_up_texts(rng: random.Random) -> list:
    """Made-up credentials of the known forms between words and other signs."""
    texts = [None, "", "token", "secret: secret: abcdefghijkl", 'PassWord="abcdefghijk"', "é日 api-key=x api_key : 'a.b-c/d+e_f=gh'"]
    texts += ["AKIA" + "A" * 13, "AKIA" + "A" * 14, "xAKIAAKIA" + "B" * 12, "0" * 15, "g" + "0" * 16 + "g", "token=token=token=0123456789abcdef"]
    texts.append("\n".join(f"file{i} {key(rng, '0123456789abcdef', 40)}" for i in range(3_000)))
    pieces = ["token", "=", " ", ":", "secret", '"', "AKIA" + "Q" * 14, "9f" * 9, "passwd", "é", "abcdefghijklm", "API_KEY", "\n", "x"]
    return texts + ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(400)]


def test_known_forms_equal_those_of_a_plain_scan(spark):
    texts = made_up_texts(random.Random(7))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, known string")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[0] != "random"] == known_forms(text or ""), text
    assert find_secrets(docs.where("false")).count() == 0


def test_random_strings_stand_out_from_words_and_names(spark):
    rng = random.Random(3)
    words = ["user", "account", "Balance", "get", "Total", "shipment", "northern", "Customer", "invoice", "range"]
    keys = [key(rng, BASE64[:-2], n) for n in (24, 32, 40, 64, 100)] + [key(rng, BASE64[:26] + "234567", 52)]
    texts = [f"the value {k} belongs to us" for k in keys]
    plain = ["".join(rng.choices(words, k=5)) for _ in range(300)] + ["-".join(rng.choices(words, k=5)).lower() for _ in range(300)]
    plain += ["a" * 500, "1234567890" * 4, "src/main/resources/templates/index", "=" * 80, "_" * 80, "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id bigint, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert [got[i] for i in range(len(keys))] == [[("random", 10, 10 + len(k))] for k in keys]
    assert {i for i, spans in got.items() if any(kind == "random" for kind, *_ in spans)} == set(range(len(keys)))


def test_longer_random_strings_are_surer(spark):
    rng = random.Random(12)
    rows = [(n, key(rng, BASE64, n)) for n in (20, 40, 80, 160) for _ in range(40)]
    scored = spark.createDataFrame(rows, "n int, value string").select("n", ordinary_chance(F.col("value")).alias("chance"))
    means = [r["mean"] for r in scored.groupBy("n").agg(F.avg("chance").alias("mean")).orderBy("n").collect()]
    assert means == sorted(means, reverse=True) and means[0] < -3 and means[-1] < 3 * means[0]
