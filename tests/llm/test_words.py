"""Word hashing against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbox.llm.words import grams, hash_words, text_blocks

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é\n\t.3", max_size=30)), max_size=8)


def words_of(text: str | None, letters: bool) -> list[str]:
    found = re.findall("[A-Za-zé]+" if letters else r"[^\x20\x09-\x0D]+", text or "")
    return [w.translate(str.maketrans("AB", "ab")) for w in found]


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.booleans(), st.integers(1, 40), st.integers(1, 4))
def test_words_and_runs_match_plain_python(texts, letters, block_bytes, n):
    hashes, runs = [], []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), block_bytes):
        words = hash_words(data, offsets, letters)
        hashes += [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        found, bounds = grams(words, n)
        runs += [found[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    plain = [words_of(t, letters) for t in texts]
    plain_runs = [[tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, min(len(w), 1)))] for w in plain]
    for got, wanted in ((hashes, plain), (runs, plain_runs)):
        assert [len(x) for x in got] == [len(x) for x in wanted]
        pairs = {(h, w) for x, y in zip(got, wanted) for h, w in zip(x, y)}
        assert len(pairs) == len({h for h, _ in pairs}) == len({w for _, w in pairs})


def test_sliced_column_is_read_from_its_own_rows():
    whole = pa.array(["one two", "three", None, "four five"])
    blocks = list(text_blocks(whole.slice(1, 3)))
    assert [bytes(data) for _, _, data, _ in blocks] == [b"threefour five"]
    assert np.array_equal(blocks[0][3], [0, 5, 5, 14])
