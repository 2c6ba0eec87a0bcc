"""Periodic runs of words: stretches in which the same few words come again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that is at least ``2 * q`` and ``min_length`` words long and that no
neighbouring word extends.  All runs of a text are found by matching parts of
the text inside the text itself:

1. A suffix array sorts all suffixes.  The suffixes that begin with the same
   ``m`` words are an interval of it.
2. For every power of two ``m``, blocks of ``m`` words are taken all over the
   text.  A run holds such a block whose copy one period on lies in one of the
   next three windows of ``m`` places.
3. A wavelet tree over the suffix array answers where the interval of a block
   has its next places in a window.  Inside a window they form a progression,
   so its first two places and their number give all distances, the candidate periods.
4. Each candidate is extended to both sides as far as the words agree.

All texts of a block are worked on at once; words of different texts never
count as equal.  White space is as in ``[\\x20\\x09-\\x0D]``, and case counts.  A
null or empty text has no runs and becomes empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.llm.words import U64, hash_words, mixed, returning_memory, text_blocks

MIN_LENGTH = 12
RUNS_SCHEMA = "doc_id bigint, n_words int, runs array<struct<start:int,length:int,period:int>>, text string"
_SMALLEST_BLOCK = 4
_BLOCK_BYTES = 1 << 19
_CANDIDATES_AT_ONCE = 1 << 18
_BASE = U64(0x9E3779B97F4A7C15)


class _Blocks(NamedTuple):
    """Blocks of words that occur again: place, length, and their interval of the suffix array."""

    place: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, _Blocks]:
    """The suffix array of ``words`` (any integers), and the repeated blocks found on the way.

    The suffixes are sorted by their first 1, 2, 4, 8 ... words; those that are
    alone in their class are done.
    """
    n = len(words)
    _, rank, count = np.unique(words, return_inverse=True, return_counts=True)
    first = np.concatenate([[0], np.cumsum(count)])
    rank, size = first[rank], count[rank]
    active, length, found = np.flatnonzero(size > 1), 1, []
    while len(active):
        if length >= _SMALLEST_BLOCK:
            at = active[active % (length // 2) == 0]
            found.append((at, np.full(len(at), length), rank[at], rank[at] + size[at]))
        after = np.where(active + length < n, rank[np.minimum(active + length, n - 1)] + 1, 0)
        order = np.argsort(rank[active] * (n + 1) + after, kind="stable")
        active, after = active[order], after[order]
        old = rank[active]
        new = np.ones(len(active) + 1, dtype=bool)
        new[1:-1] = (old[1:] != old[:-1]) | (after[1:] != after[:-1])
        begins = np.flatnonzero(new)
        of = np.cumsum(new[:-1]) - 1
        class_start = np.searchsorted(old, old)
        rank[active] = old + begins[of] - class_start
        size[active] = np.diff(begins)[of]
        active, length = active[size[active] > 1], 2 * length
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 4
    return order, _Blocks(*columns)


class WaveletTree:
    """Order statistics over intervals of an array of distinct integers below its length."""

    def __init__(self, values: np.ndarray):
        self.depth = max(int(len(values)).bit_length(), 1)
        self.bits, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.depth)):
            up = (values >> level) & 1 == 1
            padded = np.zeros(-(-(len(up) + 1) // 64) * 64, dtype=bool)
            padded[: len(up)] = up
            bits = np.packbits(padded, bitorder="little").view(U64)
            self.bits.append(bits)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]))
            self.zeros.append(int(len(up) - up.sum()))
            values = np.concatenate([values[~up], values[up]])

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        mask = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.ones[level][at >> 6] + np.bitwise_count(self.bits[level][at >> 6] & mask)

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values from place ``low`` to before ``high`` are smaller than ``value``."""
        total = np.where(value >= 1 << self.depth, high - low, 0)
        for level in range(self.depth):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            up = (value >> (self.depth - 1 - level)) & 1 == 1
            total += np.where(up & (value < 1 << self.depth), (high - b) - (low - a), 0)
            low = np.where(up, self.zeros[level] + a, low - a)
            high = np.where(up, self.zeros[level] + b, high - b)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones from place ``low`` to before ``high``."""
        value = np.zeros(len(low), dtype=np.int64)
        for level in range(self.depth):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            below = (high - b) - (low - a)
            up = n >= below
            value = 2 * value + up
            n = np.where(up, n - below, n)
            low = np.where(up, self.zeros[level] + a, low - a)
            high = np.where(up, self.zeros[level] + b, high - b)
        return value


def _candidates(order: np.ndarray, blocks: _Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and the distances at which the words there occur again, in portions of bounded size."""
    tree = WaveletTree(order)
    # The step at which copies follow a block without a gap, and the last copy of that kind so far.
    steps, reached = np.zeros(len(blocks.place), dtype=np.int64), blocks.place.copy()
    for window in range(3):
        begin = blocks.place + window * blocks.size + 1
        before = tree.count_below(blocks.low, blocks.high, begin)
        count = tree.count_below(blocks.low, blocks.high, begin + blocks.size) - before
        hit = np.flatnonzero(count)
        place, size, low, high = (column[hit] for column in blocks)
        before, count = before[hit], count[hit]
        first = tree.nth(low, high, before)
        second = tree.nth(low, high, before + (count > 1))
        if not window:
            steps[hit] = np.where(2 * (first - place) <= size, first - place, 0)
        # Such copies lie in one run with the block.  The step is its period, and their distances are multiples of it.
        step = steps[hit]
        same = (step > 0) & (first - reached[hit] == step) & ((count == 1) | (second - first == step))
        steps[np.setdiff1d(np.arange(len(steps)), hit[same])] = 0
        reached[hit] = first + (count - 1) * step
        count = np.where(same, int(not window), count)
        ends = np.cumsum(count)
        cut = 0
        while cut < len(ends):
            done = ends[cut - 1] if cut else 0
            to = max(int(np.searchsorted(ends, done + _CANDIDATES_AT_ONCE, side="right")), cut + 1)
            n = count[cut:to]
            of = np.repeat(np.arange(cut, to), n)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            yield place[of], first[of] + nth * (second - first)[of] - place[of]
            cut = to


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and smallest period of all runs in ``words``, sorted by place and period."""
    n = len(words)
    order, blocks = suffix_array(words)
    runs = [np.zeros((0, 3), dtype=np.int64)]
    if len(blocks.place):
        powers = np.full(n + 1, _BASE, dtype=U64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=U64)
        sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(mixed(words.astype(U64)) * powers[:-1], dtype=U64)])

        def agree(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
            return (sums[a + length] - sums[a]) * powers[b - a] == sums[b + length] - sums[b]

        for place, apart in _candidates(order, blocks):
            place, apart = place.copy(), apart.copy()
            later = place + apart
            right, left = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
            for step in (1 << k for k in reversed(range(n.bit_length()))):
                longer = right + step
                fits = np.flatnonzero(later + longer <= n)
                fits = fits[agree(place[fits], later[fits], longer[fits])]
                right[fits] = longer[fits]
                longer = left + step
                fits = np.flatnonzero(longer <= place)
                fits = fits[agree(place[fits] - longer[fits], later[fits] - longer[fits], longer[fits])]
                left[fits] = longer[fits]
            length = left + apart + right
            held = length >= np.maximum(min_length, 2 * apart)
            runs.append(np.unique(np.stack([place - left, length, apart], axis=1)[held], axis=0))
    found = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a period give the same stretch; rows are sorted, so the smallest comes first.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[:, 0], found[:, 1], found[:, 2]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All runs of every text of ``docs`` (doc_id, text), and the texts without the repeats.

    Returns ``doc_id``, ``n_words``, ``runs`` (start, length and period in
    words, ordered by start and period) and ``text``: the words, joined by
    single spaces, that lie in no run behind its first period.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"], _BLOCK_BYTES):
                words = hash_words(data, offsets, fold=False)
                text = np.repeat(np.arange(end - row), np.diff(words.bounds))
                start, length, period = find_runs(mixed(words.hashes + text.astype(U64)).view(np.int64), min_length)
                of = text[start]
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                # Bytes of kept words stay, and one byte between each and the next of its text, as a space.
                mask = np.zeros(len(data) + 1, dtype=np.int8)
                mask[words.first[kept]] = 1
                mask[words.last[kept] + 1] -= 1
                stay = np.cumsum(mask[:-1], dtype=np.int8).view(bool)
                gaps = words.last[kept[:-1]][text[kept[1:]] == text[kept[:-1]]] + 1
                stay[gaps] = True
                spaced = data.copy()
                spaced[gaps] = 0x20
                ends = np.concatenate([[0], np.cumsum(stay)])[offsets].astype(np.int32)
                values = pa.py_buffer(spaced[stay].tobytes())
                runs = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int32()) for x in (start - words.bounds[of], length, period)],
                    names=["start", "length", "period"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, end - row),
                        "n_words": pa.array(np.diff(words.bounds), pa.int32()),
                        "runs": pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(of, np.arange(end - row + 1)), pa.int32()), runs
                        ),
                        "text": pa.StringArray.from_buffers(end - row, pa.py_buffer(ends.tobytes()), values),
                    }
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(returning_memory(judge), RUNS_SCHEMA)
