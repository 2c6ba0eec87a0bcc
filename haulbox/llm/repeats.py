"""Passages that occur in several places of a corpus, by a sparse suffix array.

A full suffix array has an entry for every word.  Here only the suffixes that
begin at minimisers are kept: of each window of neighbouring word sequences,
the one with the smallest hash.  Equal passages have equal minimisers, so every
passage of ``min_words`` words that repeats has a kept suffix in each of its
copies.  The suffixes are range-sorted over the cluster; then the places with
the longest common beginning are neighbours.  Each suffix is compared with its
nearest ones to the right and, by the words before it, to the left.

Where more suffixes begin alike than are compared, the best partner may be far
away.  There, and at the borders between partitions, the runs of ``min_words``
words around each suffix are counted by their hashes.  A run that is counted
twice is a repeat, wherever its copies lie, and no pairs are formed.

An entry holds a hash of 16 bits for each word near its place, enough to
measure matches up to ``min_words`` words to either side; longer matches are
the union of those of their suffixes.  Words are compared without ASCII case.
Null texts, texts with fewer than ``min_words`` words, and rows without id have no repeats.  A
passage that repeats inside one document counts as well.

To remove repeats, each run of ``min_words`` words stays where it occurs first,
by document and place, and its other copies go.  Every word removed so still
stands in an earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbox.functions.joins import salted_left_join
from haulbox.llm.words import U64, grams, hash_words, mixed, returning_memory, text_blocks
from haulbox.session import checkpoint_root

MIN_WORDS = 50
SEQUENCE_WORDS = 12
# In a cloud of edited copies the nearest suffix may match less to the left
# than one a few places on.
NEIGHBOURS = 8
ENTRY_SCHEMA = "doc_id bigint, place int, first_run int, last_run int, after binary, before binary"
FOUND_SCHEMA = "doc_id bigint, first_word int, last_word int, run bigint"
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, dtype=U64), dtype=U64)


def suffix_entries(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The kept suffixes: document, place of the first word, and hashes of the words after and before it.

    Each run of ``min_words`` words belongs to one suffix inside it.  Those of
    a suffix begin at the places ``first_run`` to ``last_run``.
    """
    window = min_words - SEQUENCE_WORDS + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(min_words)
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"], 1 << 19):
                words = hash_words(data, offsets)
                found, bounds = grams(words, SEQUENCE_WORDS)
                keep, runs = [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if b - a >= window:
                        windows = np.lib.stride_tricks.sliding_window_view(found[a:b], window)
                        # The smallest moves only forward, so the runs of a suffix are neighbours.
                        least, first, n = np.unique(
                            windows.argmin(axis=1) + np.arange(len(windows)), return_index=True, return_counts=True
                        )
                        keep.append(least + a)
                        runs.append(np.stack([first, first + n - 1]))
                if not keep:
                    continue
                at, (first_run, last_run) = np.concatenate(keep), np.concatenate(runs, axis=1)
                text = np.searchsorted(bounds, at, side="right") - 1
                place = at - bounds[text]
                word = place + words.bounds[text]
                short = (words.hashes >> np.uint64(48)).astype(">u2") | np.array(1, dtype=">u2")
                short = np.concatenate([short, np.zeros(1, dtype=">u2")])
                after, before = word[:, None] + around, word[:, None] - 1 - around
                after = np.where(after < words.bounds[1:][text][:, None], after, -1)
                before = np.where(before >= words.bounds[text][:, None], before, -1)
                binary = lambda where: pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(2 * min_words), len(where), [None, pa.py_buffer(short[where].astype(">u2").tobytes())]
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, end - row).take(pa.array(text)),
                        "place": pa.array(place, pa.int32()),
                        "first_run": pa.array(first_run, pa.int32()),
                        "last_run": pa.array(last_run, pa.int32()),
                        "after": binary(after),
                        "before": binary(before),
                    }
                )

    docs = docs.where("doc_id IS NOT NULL")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(select, ENTRY_SCHEMA)


def _hashes(column: pa.Array, min_words: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(column.to_pylist()), dtype=">u2")
    return flat.reshape(-1, min_words)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words, from the first, each row of ``a`` has in common with that of ``b``."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _crowded(after: np.ndarray) -> np.ndarray:
    """Whether more sorted entries begin like this one than are compared with it."""
    begin = after[:, :SEQUENCE_WORDS]
    far = NEIGHBOURS + 1
    steps = np.zeros(len(after) + 1, dtype=np.int64)
    alike = np.flatnonzero((begin[far:] == begin[:-far]).all(axis=1))
    np.add.at(steps, alike, 1)
    np.add.at(steps, alike + far + 1, -1)
    return np.cumsum(steps)[:-1] > 0


def _run_hashes(after: np.ndarray, before: np.ndarray, min_words: int) -> np.ndarray:
    """For each entry, the hashes of the runs that begin 0, 1, 2 and more words before its place."""
    reach = min_words - SEQUENCE_WORDS
    words = mixed(np.concatenate([before[:, :reach][:, ::-1], after], axis=1).astype(U64))
    out = np.zeros((len(words), reach + 1), dtype=U64)
    for k in range(min_words):
        out += words[:, k : k + reach + 1] * _POWERS[k]
    return mixed(out)[:, ::-1]


def _compare(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Repeats among the sorted entries of a partition, and runs to be counted over all partitions.

    A row with a ``run``, its hash, is one to be counted; its place is null if
    it is known to be a repeat here.
    """
    far = NEIGHBOURS + 1

    def rows(doc_id, first, last, run=None, known=None) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_id, pa.int64(), mask=known),
                "first_word": pa.array(first, pa.int32(), mask=known),
                "last_word": pa.array(last, pa.int32(), mask=known),
                "run": pa.nulls(len(first), pa.int64()) if run is None else pa.array(run.view(np.int64)),
            }
        )

    def judge(part: pa.RecordBatch, begin: int, end: int, outer: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Judge the entries from ``begin`` to ``end`` of ``part``; the others are their neighbours."""
        after, before = _hashes(part["after"], min_words), _hashes(part["before"], min_words)
        doc_id = part["doc_id"].to_numpy(zero_copy_only=False)
        place, first_run, last_run = (part[c].to_numpy().astype(np.int64) for c in ("place", "first_run", "last_run"))
        # All matches of an entry hold its first word, so their union is one passage.
        first, last = place.copy(), place - 1
        for apart in range(1, min(NEIGHBOURS, len(part) - 1) + 1):
            near = np.flatnonzero((after[apart:, :SEQUENCE_WORDS] == after[:-apart, :SEQUENCE_WORDS]).all(axis=1))
            right, left = _common(after[near + apart], after[near]), _common(before[near + apart], before[near])
            hit = np.flatnonzero(right + left >= min_words)
            for side in (near[hit], near[hit] + apart):
                first[side] = np.minimum(first[side], place[side] - left[hit])
                last[side] = np.maximum(last[side], place[side] + right[hit] - 1)
        chosen = np.flatnonzero((_crowded(after) | outer)[begin:end]) + begin
        if len(chosen):
            back = np.arange(min_words - SEQUENCE_WORDS + 1)
            starts = place[chosen][:, None] - back
            own = (starts >= first_run[chosen][:, None]) & (starts <= last_run[chosen][:, None])
            entry, start = np.broadcast_to(chosen[:, None], own.shape)[own], starts[own]
            hashes = _run_hashes(after[chosen], before[chosen], min_words)[own]
            run, at, which, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = n[which] > 1
            np.minimum.at(first, entry[again], start[again])
            np.maximum.at(last, entry[again], start[again] + min_words - 1)
            entry, start = entry[at], start[at]
            known = (first[entry] <= start) & (last[entry] >= start + min_words - 1)
            yield rows(doc_id[entry], start, start + min_words - 1, run, known)
        found = np.flatnonzero(last[begin:end] >= place[begin:end]) + begin
        yield rows(doc_id[found], first[found], last[found])

    # ``held`` are the last entries, of which the first ``judged`` are done; ``passed`` came before them.
    held, judged, passed = None, 0, 0
    for batch in batches:
        for row in range(0, len(batch), 20_000):
            part = batch.slice(row, 20_000)
            part = part if held is None else pa.concat_batches([held, part])
            end = max(judged, len(part) - far)
            if end > judged:
                yield from judge(part, judged, end, np.arange(len(part)) + passed < far)
            drop = max(0, end - far)
            held, judged, passed = part.slice(drop), end - drop, passed + drop
    if held is not None:
        # What begins like the outermost entries may lie in the next partition.
        at = np.arange(len(held))
        yield from judge(held, judged, len(held), (at + passed < far) | (at >= len(held) - far))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of ``docs`` (doc_id, text) of at least ``min_words`` words that occur elsewhere too.

    Returns a row for each passage, overlapping ones joined: ``doc_id``,
    ``first_word``, ``last_word`` (numbers from 0) and ``n_words``.
    """
    checkpoint_root(docs.sparkSession)
    compare = lambda batches: _compare(batches, min_words)
    entries = suffix_entries(docs, min_words).repartitionByRange("after", "doc_id", "place")
    found = entries.sortWithinPartitions("after", "before", "doc_id", "place").mapInArrow(compare, FOUND_SCHEMA).checkpoint()
    span = F.struct("doc_id", "first_word", "last_word")
    # A partition counts a run once for each block of entries, so the lists stay short.
    counted = found.where("run IS NOT NULL").groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list(F.when(F.col("doc_id").isNotNull(), span)).alias("spans")
    )
    across = counted.where("n > 1").select(F.inline("spans"))
    spans = found.where("run IS NULL").select("doc_id", "first_word", "last_word").unionAll(across).distinct()
    # A document's spans are at most as many as its words.
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first_word", "last_word"))),
        F.array().cast("array<struct<first_word:int,last_word:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["first_word"] <= F.try_element_at(done, F.lit(-1))["last_word"] + 1),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["first_word"].alias("first_word"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["last_word"], span["last_word"]).alias("last_word"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return (
        spans.groupBy("doc_id")
        .agg(joined.alias("spans"))
        .select("doc_id", F.inline("spans"))
        .withColumn("n_words", F.col("last_word") - F.col("first_word") + 1)
    )


def _listed_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and last word of each span of a column of lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    spans = column.flatten()
    first, last = (spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
    return np.repeat(np.arange(len(counts)), counts), first, last


def _spans_of_documents(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("spans"))


def _runs_inside(docs: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Hash and place of every run of ``min_words`` words that lies in one of the ``passages``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"], 1 << 19):
                hashes, bounds = grams(hash_words(data, offsets), min_words)
                text, first, last = _listed_spans(batch["spans"].slice(row, end - row))
                n = last - first - min_words + 2
                text, place = np.repeat(text, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, end - row).take(pa.array(text)),
                        "place": pa.array(place, pa.int32()),
                        "run": pa.array(hashes[bounds[text] + place].view(np.int64)),
                    }
                )

    marked = docs.select(F.col("doc_id").cast("bigint"), "text").join(_spans_of_documents(passages), "doc_id")
    return marked.mapInArrow(returning_memory(find), "doc_id bigint, place int, run bigint")


def passage_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Repeated passages of ``docs`` (doc_id, text), each linked to the copy that stays.

    Returns ``doc_id``, ``first_word``, ``last_word``, ``original_doc_id``,
    ``original_word`` (where the first copy begins) and ``kept``, true for the
    first copy itself.  A passage whose parts occur first in different places
    has a row for each part, and these may overlap.  Documents without id are
    left out; rows that repeat an id count as one document and must be equal.

    Work and shuffles grow with the number of words in repeated passages.
    """
    passages = repeated_passages(docs, min_words).checkpoint()
    runs = _runs_inside(docs.dropDuplicates(["doc_id"]), passages, min_words).checkpoint()
    # Partial minima keep a run with very many copies from meeting in one task.
    in_document = runs.groupBy("run", "doc_id").agg(F.min("place").alias("place"))
    firsts = in_document.groupBy("run").agg(
        F.min("doc_id").alias("original_doc_id"), F.min_by("place", "doc_id").alias("original_place")
    )
    linked = salted_left_join(runs, firsts, "run", "doc_id").withColumn("shift", F.col("place") - F.col("original_place"))
    # Places that follow each other, and whose originals do too, belong to one passage.
    same = ["doc_id", "original_doc_id", "shift"]
    stretch = F.col("place") - F.row_number().over(Window.partitionBy(*same).orderBy("place"))
    return (
        linked.withColumn("stretch", stretch)
        .groupBy(*same, "stretch")
        .agg(F.min("place").alias("first_word"), (F.max("place") + min_words - 1).alias("last_word"))
        .select(
            "doc_id",
            "first_word",
            "last_word",
            "original_doc_id",
            (F.col("first_word") - F.col("shift")).alias("original_word"),
            ((F.col("doc_id") == F.col("original_doc_id")) & (F.col("shift") == 0)).alias("kept"),
        )
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans and the white space after these."""
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"], 1 << 19):
            words = hash_words(data, offsets)
            text, first, last = _listed_spans(batch["spans"].slice(row, end - row))
            after = words.bounds[text] + last + 1
            stops = offsets[text + 1]
            inside = after < words.bounds[text + 1]
            stops[inside] = words.first[after[inside]]
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(steps, words.first[words.bounds[text] + first], 1)
            np.add.at(steps, stops, -1)
            keep = np.cumsum(steps)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int64)
            texts = pa.Array.from_buffers(
                pa.large_string(), end - row, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[keep].tobytes())]
            ).cast(pa.string())
            missing = batch["text"].slice(row, end - row).is_null()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].slice(row, end - row), "text": pc.if_else(missing, pa.scalar(None, pa.string()), texts)}
            )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with repeated passages only where they occur first.

    Returns ``doc_id`` and ``text`` of every row.  Texts without repeats, null
    texts and rows without id stay as they are.
    """
    copies = _spans_of_documents(passage_copies(docs, min_words).where("NOT kept"))
    marked = docs.select(F.col("doc_id").cast("bigint"), "text").join(copies, "doc_id", "left")
    return marked.mapInArrow(returning_memory(_cut), "doc_id bigint, text string")
