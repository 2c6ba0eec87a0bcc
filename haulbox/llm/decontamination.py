"""Benchmark passages in training documents, also edited ones.

Rare word sequences of the benchmark items serve as seeds.  Where a document
holds a seed, the passage around it is aligned with the item by the
Smith-Waterman method, which forgives replaced, added and missing words.  The
score of a match is the alignment's score as a share of the item's length in
words: 1 for a whole copy, less for edits and for parts.

In long items, the rarest of each few neighbouring sequences is a seed.  Edits
leave only few sequences of a short item intact, so there all are seeds but
those that are common in the documents.

The benchmark is the query set: it is taken in blocks of bounded size, each
sent to all tasks, and documents are read in place and never shuffled.  Words
are runs of letters in lower case, so capitals, punctuation and marks between
words hide no copy.  Han and Kana characters are words of their own, as such
text has no spaces.  Null and empty texts on either side match nothing; items shorter than a seed are
one seed as a whole.  Items that are alike are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.llm.words import Words, grams, hash_words, returning_memory, text_blocks, without_signs

SEED_WORDS = 3
# Of each stretch of so many neighbouring sequences in an item, the rarest is a seed.
SEED_STRETCH = 4
# In items of up to so many words all sequences are seeds, unless more than this
# share of the documents' sequences are equal to them (and more than a few).
SHORT_ITEM_WORDS = 50
COMMON_SHARE, COMMON_LEAST = 1e-6, 10
MIN_SCORE = 0.5
ITEMS_PER_BLOCK = 5_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, score double, first_word int, last_word int"


class Items(NamedTuple):
    """Word hashes of some benchmark items, and their word sequences by hash."""

    ids: list[int]
    words: list[np.ndarray]
    sequences: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters, and Han and Kana characters by themselves."""
    data, cuts = without_signs(data)
    return hash_words(data, offsets, letters=True, cuts=cuts)


def _items(rows, seed_words: int) -> Items:
    texts = pa.array([r["text"] or "" for r in rows], pa.string())
    own, sequences, item, place = [], [], [], []
    for row, _, data, offsets in text_blocks(texts):
        words = _words(data, offsets)
        own += [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        found, bounds = grams(words, seed_words)
        counts = np.diff(bounds)
        sequences.append(found)
        item.append(np.repeat(np.arange(len(counts)) + row, counts))
        place.append(np.arange(len(found)) - np.repeat(bounds[:-1], counts))
    order = np.argsort(np.concatenate(sequences), kind="stable")
    return Items([r["item_id"] for r in rows], own, *(np.concatenate(x)[order] for x in (sequences, item, place)))


def _how_common(docs: DataFrame, items: Items, seed_words: int) -> tuple[np.ndarray, int]:
    """For each sequence of ``items``, how often the documents hold it, and the number of all their sequences."""
    known = np.unique(items.sequences)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                found, _ = grams(_words(data, offsets), seed_words)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                total += np.bincount(at[known[at] == found], minlength=len(total))
                total[-1] += len(found)
        used = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(used), "n": pa.array(total[used])})

    counts = docs.select("text").mapInArrow(returning_memory(count), "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(known) + 1, dtype=np.int64)
    total[counts["at"].to_numpy(int)] = counts["n"]
    return total[np.searchsorted(known, items.sequences)], int(total[-1])


def _seeds(items: Items, common: np.ndarray, n_sequences: int, stretch: int) -> np.ndarray:
    """The rarest sequence of each stretch of each item, and all of short items that are not common."""
    part = items.place // stretch
    order = np.lexsort((items.place, common, part, items.item))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(items.item[order]) != 0) | (np.diff(part[order]) != 0)
    short = np.array([len(w) <= SHORT_ITEM_WORDS for w in items.words])[items.item]
    rare = common <= max(COMMON_LEAST, COMMON_SHARE * n_sequences)
    return np.union1d(order[new], np.flatnonzero(short & rare))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman over words: best local score and the place in ``passage`` where it ends.

    An equal word counts 1; a replaced, added or missing word counts -1.
    """
    across = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        moved = np.maximum(row - 1, 0)
        moved[1:] = np.maximum(moved[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(moved + across) - across
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _matches(docs: DataFrame, items: Items, seeds: np.ndarray, seed_words: int, min_score: float) -> DataFrame:
    sequences, item_of, place_of = items.sequences[seeds], items.item[seeds], items.place[seeds]
    ids, item_words = items.ids, items.words

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            out = []
            for row, _, data, offsets in text_blocks(batch["text"]):
                words = _words(data, offsets)
                found, bounds = grams(words, seed_words)
                lo, hi = np.searchsorted(sequences, found), np.searchsorted(sequences, found, side="right")
                hit = np.flatnonzero(hi > lo)
                pairs = np.repeat(hit, (hi - lo)[hit])
                nth = np.arange(len(pairs)) - np.repeat(np.cumsum((hi - lo)[hit]) - (hi - lo)[hit], (hi - lo)[hit])
                seed = lo[pairs] + nth
                text = np.searchsorted(bounds, pairs, side="right") - 1
                begin = pairs - bounds[text] - place_of[seed]
                order = np.lexsort((begin, item_of[seed], text))
                text, item, begin = text[order], item_of[seed][order], begin[order]
                size = np.array([len(w) for w in item_words])[item]
                apart = np.ones(len(text) + 1, dtype=bool)
                apart[1:-1] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > size[1:] // 2)
                for a, b in zip(np.flatnonzero(apart[:-1]), np.flatnonzero(apart[1:])):
                    own = words.hashes[words.bounds[text[a]] : words.bounds[text[a] + 1]]
                    wanted, slack = item_words[item[a]], int(size[a]) // 4 + 1
                    first = max(0, int(begin[a]) - slack)
                    passage = own[first : int(begin[b]) + len(wanted) + slack]
                    score, end = align(passage, wanted)
                    if score >= min_score * len(wanted):
                        _, back = align(passage[:end][::-1], wanted[::-1])
                        out.append((row + int(text[a]), ids[item[a]], score / len(wanted), first + end - back, first + end - 1))
            columns = list(zip(*out)) or [()] * 5
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(pa.array(columns[0], pa.int64())),
                    "item_id": pa.array(columns[1], pa.int64()),
                    "score": pa.array(columns[2], pa.float64()),
                    "first_word": pa.array(columns[3], pa.int32()),
                    "last_word": pa.array(columns[4], pa.int32()),
                }
            )

    return docs.mapInArrow(returning_memory(search), MATCH_SCHEMA)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    seed_stretch: int = SEED_STRETCH,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match items of ``benchmark`` (item_id, text).

    Returns a row for each matching passage: document, item, score, and the
    places of its first and last word among the document's words.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
    rows = (
        benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.lower("text").alias("text"))
        .where(F.col("text").rlike(r"\p{L}"))
        .toLocalIterator()
    )
    found = [docs.sparkSession.createDataFrame([], MATCH_SCHEMA)]
    while block := list(islice(rows, items_per_block)):
        items = _items(block, seed_words)
        seeds = _seeds(items, *_how_common(docs, items, seed_words), seed_stretch)
        found.append(_matches(docs, items, seeds, seed_words, min_score))
    return reduce(DataFrame.unionAll, found[1:] or found)
