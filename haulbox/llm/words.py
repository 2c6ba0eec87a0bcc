"""Hashes of the words of many texts at once.

The functions here run inside Arrow tasks.  A column of texts is cut into
blocks of a few megabytes, and one pass of array operations over a block's
bytes finds and hashes every word, so memory stays bounded and no loop
visits single words.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

U64 = np.uint64
_random = np.random.default_rng(20_240_601)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_STEP = U64(0x9E3779B97F4A7C15)
_STEP_BACK = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = _random.integers(1, 2**63, 64, dtype=U64) * U64(2) + U64(1)

# White space as the classes \x20 and \x09-\x0D; every other byte is part of a word.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Letter words: runs of ASCII letters and of bytes of longer UTF-8 characters.
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
# A-Z count as a-z.
_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 0x20
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]


class Words(NamedTuple):
    """The words of some consecutive texts: word ``i`` has hash ``hashes[i]``
    and spans the bytes ``first[i]`` to ``last[i]`` of ``data``; text ``t``
    owns the words ``bounds[t]`` to ``bounds[t + 1] - 1``."""

    data: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=U64)


def returning_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work``, the function of an Arrow task, giving memory back after each batch.

    Workers live on between tasks, and what they keep for later adds up on an executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def taken() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                del batch
                pa.default_memory_pool().release_unused()

        yield from work(taken())
        pa.default_memory_pool().release_unused()

    return run


@functools.cache
def _signs() -> np.ndarray:
    """Whether each character of Unicode's first plane beyond ASCII is punctuation, a symbol or a space."""
    return np.array([c > 0x7F and unicodedata.category(chr(c))[0] in "PSZ" for c in range(1 << 16)])


# Characters that are written without spaces between words: kana and Han.
_UNSPACED = ((0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF))


def without_signs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` with spaces for signs beyond ASCII, and the places around characters that are words of their own."""
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    if not len(lead):
        return data, lead
    a, b, c = (np.take(data, lead + k, mode="clip").astype(np.int64) for k in range(3))
    wide = a >= 0xE0
    point = np.where(wide, ((a & 0x0F) << 12) | ((b & 0x3F) << 6) | (c & 0x3F), ((a & 0x1F) << 6) | (b & 0x3F))
    sign = _signs()[point]
    data = data.copy()
    for k in range(3):
        data[lead[sign & (wide | (k < 2))] + k] = 0x20
    alone = lead[np.logical_or.reduce([(point >= first) & (point <= last) for first, last in _UNSPACED]) & ~sign]
    return data, np.unique(np.concatenate([alone, alone + 3]))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, letters: bool = False, fold: bool = True, cuts: np.ndarray | None = None
) -> Words:
    """Hash the words of the texts that lie at ``offsets`` in the bytes ``data``.

    Words are separated by ASCII white space or, with ``letters``, by anything
    but letters.  ASCII case is ignored, unless ``fold`` is false.  A word also
    ends before each of the places ``cuts``.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none.astype(U64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~(_NOT_LETTER if letters else _SPACE)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts = offsets[:-1][offsets[:-1] < n]
    begins[starts] = inside[starts]
    stops = offsets[1:][offsets[1:] > 0] - 1
    ends[stops] = inside[stops]
    if cuts is not None and len(cuts):
        begins[cuts[cuts < n]] = inside[cuts[cuts < n]]
        ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * _powers(_STEP, n), dtype=U64)
    before = np.where(first > 0, sums[first - 1], U64(0))
    hashes = mixed((sums[last] - before) * _powers(_STEP_BACK, n)[first])
    return Words(data, hashes, first, last, np.searchsorted(first, offsets))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks: first row, row after the last, bytes, offsets.

    A null text counts as empty.  A text longer than a block is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the bounds of each text's runs.

    A text with fewer words has one run, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    end = words.bounds[1:][text]
    out = np.zeros(len(at), dtype=U64)
    padded = np.concatenate([words.hashes, np.zeros(n, dtype=U64)])
    for k in range(n):
        part = padded[at + k] * _PLACES[k]
        if k:
            part[at + k >= end] = 0
        out += part
    return mixed(out), bounds
