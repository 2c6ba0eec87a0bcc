"""Token ids of a corpus in ORC files.

Documents are range-sorted by id, encoded, and written as ORC: the ids of a
document are one integer list, which the format run-length encodes, and each
stripe carries row indexes and a Bloom filter on ``doc_id``.  Readers can take
stripes in parallel, and a lookup of some documents skips the stripes that
cannot hold them.

A null text counts as empty; every document ends with the end id, so an empty
one still has one id.  Documents that share an id stay next to each other,
ordered by text.  An empty input gives a folder with no rows.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbox.llm.words import returning_memory

FILE_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens int, ids array<int>"
BLOOM_FALSE_POSITIVES = 0.01
ROW_INDEX_STRIDE = 1_000

# Encoded words kept by a worker process, also between tasks; about 200 MB at most.
CACHED_WORDS = 1_000_000
# Python splits at the first of these characters and the tokenizer doesn't; the
# letters have a lower case that depends on their place or is more than one character.
_UNUSUAL = re.compile("[\x1c-\x1f\u0130\u03a3]")
# Signs that form a piece of their own after a letter or digit.
_SIGNS = ".,!?;:#$%&*()"
# Letters in lower case that Unicode normalization leaves alone: such a word is one piece.
_PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
_workers: dict[tuple[str, int], Callable[[str], bytes]] = {}


def word_encoder(tokenizer_file: str, cached_words: int = CACHED_WORDS) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit integers.

    For a tokenizer that lower-cases text and never joins tokens over white
    space, a text's ids are those of its words, so each distinct word is
    encoded once and then looked up.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(tokenizer_file)
    to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
    model = tokenizer.model
    # Words of late, and those of before: what is still in use moves on when the first are too many.
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    def encoded(word: str) -> bytes:
        core = word.rstrip(_SIGNS)
        if core != word and core[-1:].isalnum():
            return ids_of(core) + ids_of(word[len(core) :])
        if _PLAIN.fullmatch(word):
            if not word.isascii():
                [(word, _)] = to_bytes.pre_tokenize_str(word)
            return packed([t.id for t in model.tokenize(word)])
        return packed(tokenizer.encode(word, add_special_tokens=False).ids)

    def ids_of(word: str) -> bytes:
        ids = known.get(word)
        if ids is None:
            ids = known[word] = older.get(word) or encoded(word)
        return ids

    def encode(text: str) -> bytes:
        nonlocal known, older
        if _UNUSUAL.search(text):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        words = text.lower().split()
        if len(known) > cached_words // 2:
            known, older = {}, known
        for word in set(words).difference(known):
            ids_of(word)
        return b"".join(map(known.__getitem__, words))

    return encode


def encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), partition by partition in row order.

    ``shard`` is the number of the partition, and ``shard_start`` counts the ids
    before the document in it.  Both are stored, so a document's place in the
    corpus depends neither on the names of files nor on how rows are dealt to them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = (tokenizer_file, cached_words)
        if kind not in _workers:
            _workers.clear()
            _workers[kind] = word_encoder(*kind)
        to_ids, end, start = _workers[kind], struct.pack("<i", end_id), 0
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = [to_ids(text or "") + end for text in part["text"].to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int32)
                ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "shard": part["shard"],
                        "shard_start": pa.array(start + ends[:-1]),
                        "n_tokens": pa.array(counts),
                        "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                    }
                )
                start += int(ends[-1])

    read = docs.select(F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("shard"))
    return read.mapInArrow(returning_memory(encode), FILE_SCHEMA)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order: list[Column] | None = None,
    cached_words: int = CACHED_WORDS,
) -> None:
    """Encode ``docs`` and write them as ORC files below the new folder ``path``.

    Documents follow each other in the order of ``order`` (ascending ``doc_id``
    if not given).  A worker process keeps the ids of ``cached_words`` words.
    """
    order = order or [F.col("doc_id")]
    keys = [f"_order{i}" for i in range(len(order))]
    ranged = docs.select("doc_id", "text", *[c.alias(k) for c, k in zip(order, keys)])
    ranged = ranged.repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    (
        encode_documents(ranged, tokenizer_file, end_id, cached_words)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", str(BLOOM_FALSE_POSITIVES))
        .option("orc.row.index.stride", str(ROW_INDEX_STRIDE))
        .option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, with ``start``: the number of ids in all documents before it.

    Only the totals of the shards, one short row each, are summed up over the
    whole corpus and broadcast; a document's place in its shard is stored with it.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("shard_base") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(stored: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, ends = np.asarray(ids.values, dtype="<i4"), np.asarray(ids.offsets)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": batch["start"],
                    "n_tokens": batch["n_tokens"].cast(pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    return stored.mapInArrow(returning_memory(checksums), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
