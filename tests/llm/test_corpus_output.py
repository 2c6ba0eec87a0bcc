"""Source mixing, token files, fingerprints and URL rules."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from haulbox.llm.syncmers import anchors, fingerprint, likeness
from haulbox.llm.token_files import FILE_SCHEMA, read_token_files, token_checksums, write_token_files
from haulbox.llm.url_cascade import Bloom, build_cascade, is_listed, judge_urls

MIX_DOCS = "doc_id bigint, text string, source string"


def reshared_targets(sizes: dict, weights: dict) -> dict:
    """Targets by resharing round by round."""
    targets, total, free = {}, sum(sizes.values()), set(sizes)
    while free:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return {**targets, **share}
        targets |= {s: 3 * sizes[s] for s in over}
        free -= over
    return targets


def test_token_files_round_trip(spark, tmp_path):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = {
        5: "The wheel's turning, the WHEEL is turning.\n\tIt'll stop...",
        2: None,
        9: "",
        -3: "Été à Zürich — 3,14 <|endoftext|> İstanbul ΣΑΣ x　日本 é",
        7: "a\x1cb ., .x. don't.",
        8: "word " * 5_000,
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, ids string")
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer_file, 2)
    stored = read_token_files(spark, path)
    got = {r["doc_id"]: r for r in stored.collect()}
    sums, start = {r["doc_id"]: r for r in token_checksums(stored).collect()}, 0
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert (got[k]["ids"], got[k]["start"], got[k]["n_tokens"]) == (ids, start, len(ids))
        assert sums[k]["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    write_token_files(docs.where("false"), str(tmp_path / "none"), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_starts_do_not_depend_on_files(spark, tmp_path):
    """Several files for each partition, and shard numbers of different length."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(id % 7 as int))").alias("text"))
    path, renamed = str(tmp_path / "tokens"), str(tmp_path / "renamed")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        write_token_files(docs.repartition(5), path, tokenizer_file, 2)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    wanted = [(i, sum(j % 7 + 1 for j in range(i))) for i in range(200)]
    assert sorted((r["doc_id"], r["start"]) for r in read_token_files(spark, path).collect()) == wanted
    stored = spark.read.schema(FILE_SCHEMA).orc(path)
    stored.withColumn("shard", F.col("shard") + 99_998).write.orc(renamed)
    assert sorted((r["doc_id"], r["start"]) for r in read_token_files(spark, renamed).collect()) == wanted


def test_fingerprints(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(900)]
    texts = {
        "whole": " ".join(words[:600]),
        "spaced": "  " + "\n".join(words[:600]),
        "half": " ".join(words[:300] + words[600:]),
        "moved": " ".join(words[600:650] + words[100:600]),
        "short": "two words",
        "none": None,
        "empty": " ",
    }
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    table = table.select("name", fingerprint(F.col("text")).alias("f"), anchors(F.col("text")).alias("a")).collect()
    prints, places = {r["name"]: r["f"] for r in table}, {r["name"]: r["a"] for r in table}
    assert prints["whole"] == prints["spaced"] and prints["none"] == prints["empty"] == ""
    assert len(places["short"]) == 1
    pairs = spark.createDataFrame([(a, b, prints[a], prints[b]) for a in texts for b in texts], "a string, b string, x string, y string")
    near = {(r["a"], r["b"]): r["n"] for r in pairs.select("a", "b", likeness(F.col("x"), F.col("y")).alias("n")).collect()}
    assert all(near[k, k] == 1 for k in texts) and near["whole", "short"] == near["whole", "none"] == 0
    assert 0.15 < near["whole", "half"] < 0.55 < near["whole", "moved"] < 1
    # A shared passage has the same anchors wherever it stands.
    inside = lambda name, a, b, shift: {(p["place"] + shift, p["hash"]) for p in places[name] if a <= p["place"] < b}
    assert inside("whole", 100, 590, 0) == inside("moved", 50, 540, 50)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    listed = universe.where("hash(key) % 7 = 0")
    cascade = build_cascade(listed.unionAll(listed).unionAll(spark.sql("SELECT CAST(NULL AS STRING) AS key")), universe)
    assert len(cascade) > 1
    wrong = universe.where(is_listed(cascade, F.col("key")) != F.expr("hash(key) % 7 = 0"))
    assert wrong.count() == 0


def test_filters_are_single_values_of_the_plan(spark):
    """Ten times the keys give no more expressions, and other keys of the universe no more levels or large filters."""
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key")
    forms = [re.sub(r"-?[0-9]+,?", "", str(Bloom(keys.limit(n), 0, n).accepts(F.col("key")))) for n in (100, 1_000)]
    assert forms[0] == forms[1]
    few = keys.limit(20)
    assert sum(bloom.bits for bloom in build_cascade(few, keys)) < 2_000


def test_longest_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = {
        "https://A.Example.NET/en/x?q=/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "ftp://x.org/fr/#top": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.example.com?u=http://a.net/": ("x.example.com", "", None, "allow"),
        "www.example.com/de/": ("", "", None, "allow"),
        "://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.where("false"), table).count() == 0
    assert judge_urls(pages, table.where("false")).where("verdict = 'allow'").count() == len(urls)
