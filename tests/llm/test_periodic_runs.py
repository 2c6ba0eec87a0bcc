"""Periodic runs, compared with trying every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np

from haulbox.llm.periodic_runs import find_runs, periodic_runs


def slow_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_those_of_trying_all_periods():
    rng = random.Random(4)
    cases = [[], [1], [1] * 11, [1] * 12, [1] * 400, [1, 2] * 6, [*range(6)] * 2, [1] * 30 + [2] + [1] * 30 + [2] + [1] * 30]
    cases += [[0, 1] * 3 + [0] + [0, 1] * 3 + [0] * 2, [*range(50)] * 4 + [*range(20)]]
    for _ in range(600):
        letters = rng.choice([1, 2, 2, 3, 8])
        words = [rng.randrange(letters) for _ in range(rng.randrange(120))]
        if rng.random() < 0.5 and words:
            at, period = rng.randrange(len(words)), rng.randint(1, 30)
            words = words[:at] + (words[at:][:period] * 40)[: rng.randrange(10, 150)] + words[:at]
        cases.append(words)
    for words in cases:
        got = [tuple(map(int, r)) for r in zip(*find_runs(np.array(words, dtype=np.int64)))]
        assert sorted(got) == slow_runs(words), words


def test_texts_lose_their_repeats(spark):
    """Made-up texts, some of them with stretches that repeat."""
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "a b c d e f " * 2, "x " * 12, "X x " * 6, "é ü " * 9, "a\tb  c\n" * 30 + "end"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(90))) for _ in range(200)]
    texts += ["word " * 300_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "one", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = periodic_runs(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        if len(words) > 1_000:
            assert [tuple(x) for x in r["runs"]] == [(0, len(words), 1)] and r["text"] == "word"
            continue
        runs = slow_runs(words)
        assert [tuple(x) for x in r["runs"]] == sorted(runs, key=lambda x: (x[0], x[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["n_words"] == len(words)
    assert periodic_runs(docs.where("false")).count() == 0
