"""Groups of near-duplicate documents by MinHash.

1. A document is the set of its word shingles.  Equal sets are one from here on.
2. One hash function deals a set's shingles to bins, and the smallest hash in
   each bin is the signature (one-permutation hashing).  An empty bin borrows
   from a filled one that a fixed random order picks, which keeps the chance
   of agreement equal to the sets' similarity (optimal densification).
3. Bands of bins are buckets.  In a crowded bucket all members are compared with
   its centre only, so candidates grow with the members and not with their
   square.  The centre is the member with most neighbours over all its buckets:
   in a cloud of edited copies that is the text closest to the original, to
   which most others are linked, and many of its buckets have the same centre.
4. Candidates are confirmed on their whole sets, and linked documents are
   joined to components.
5. Two members of a crowded bucket that were never compared may still be alike,
   if the centre is not like both.  Where such a bucket holds several components,
   all pairs between them are judged by a lower bound on the shingles that only
   one of the two has: the bins in which one has an odd number and the other an
   even one.  Pairs that this bound does not rule out are confirmed like the
   others, so no link inside a bucket is lost.

A null text, or one without words, has an empty set and is linked with
nothing; a text with fewer words than a shingle has one shingle.  Repeated ids
are one document, and rows without an id are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.llm.words import U64, grams, hash_words, mixed, returning_memory, text_blocks
from haulbox.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80
BINS_LOG2 = 7
BAND_ROWS = 5
PARITY_BINS_LOG2 = 11
# In buckets of up to so many members all pairs are compared at once; larger ones are crowded.
SMALL_BUCKET = 3
# Crowded buckets are cut into blocks of about so many members, and each task judges two of them.
BLOCK_MEMBERS = 512

_bins = 1 << BINS_LOG2
_random = np.random.default_rng(41)
# For each bin, the order in which it asks the others when it is empty.
_DONORS = np.argsort(_random.random((_bins, _bins)), axis=1)
_ROW_FACTORS = _random.integers(1, 2**63, BAND_ROWS, dtype=U64) * U64(2) + U64(1)
# The bins of each band.
_BANDS = np.arange(_bins // BAND_ROWS * BAND_ROWS).reshape(-1, BAND_ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature of a sorted array of distinct shingle hashes, which must not be empty."""
    bins = (shingles >> U64(64 - BINS_LOG2)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, filled = np.zeros(_bins, dtype=U64), np.zeros(_bins, dtype=bool)
    out[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        out[empty] = out[_DONORS[empty, filled[_DONORS[empty]].argmax(axis=1)]]
    return out


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    return mixed((mixed(signature(shingles))[_BANDS] * _ROW_FACTORS).sum(axis=1, dtype=U64))


def parities(shingles: np.ndarray) -> bytes:
    """A bit for each bin, set if an odd number of the distinct ``shingles`` is in it."""
    bins = (shingles >> U64(64 - PARITY_BINS_LOG2)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=1 << PARITY_BINS_LOG2) & 1).tobytes()


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and the keys of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                found, bounds = grams(hash_words(data, offsets), shingle_words)
                sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                keys = [_band_keys(s) if len(s) else s for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, end - row),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_key": pa.array([mixed(s ^ U64(len(s))).sum(dtype=U64).astype(np.int64) for s in sets], pa.int64()),
                        "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, set_key bigint, bands array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(returning_memory(sketch), schema)


def bucket_members(sketches: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``n``, the size of the bucket, for buckets with several members.

    ``sketches`` has ``doc_id`` and ``bands``.
    """
    members = sketches.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        "doc_id", F.xxhash64("band", "key").alias("bucket")
    )
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(shared, "bucket").checkpoint()


def candidate_links(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` to compare: all of a small bucket, and the ``members`` of a crowded one with its centre."""
    neighbours = members.groupBy("doc_id").agg(F.sum("n").alias("neighbours"))
    ranked = members.join(neighbours, "doc_id").select(
        "bucket", "n", F.struct("neighbours", (-F.col("doc_id")).alias("id")).alias("central")
    )
    first, last = -F.max("central")["id"], -F.min("central")["id"]
    centres = ranked.groupBy("bucket").agg(
        # Two centres meet all pairs of up to three members.
        F.when(F.max("n") > SMALL_BUCKET, F.array(first)).otherwise(F.array(first, last)).alias("centres")
    )
    # Both sides are stored, so a crowded bucket can be split among tasks.
    return (
        members.join(centres.checkpoint(), "bucket")
        .select("doc_id", F.explode("centres").alias("centre"))
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def unsettled_members(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The ``members`` of buckets in which pairs were left out and that hold several components.

    Returns ``bucket``, ``n``, ``doc_id`` and ``component_id``.
    """
    crowded = members.where(F.col("n") > SMALL_BUCKET).join(joined, "doc_id", "left")
    crowded = crowded.select("bucket", "n", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    several = crowded.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    return crowded.join(several.where("low < high"), "bucket", "left_semi")


def sketch_parities(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``parities`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                found, bounds = grams(hash_words(data, offsets), shingle_words)
                sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, end - row),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "parities": pa.array([parities(s) for s in sets], pa.binary()),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, parities binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(returning_memory(sketch), schema)


def possible_links(members: DataFrame, sketches: DataFrame, min_similarity: int) -> DataFrame:
    """All pairs ``a``, ``b`` of a bucket that are in different components and may be similar enough.

    ``members`` is as from ``unsettled_members``, ``sketches`` as from ``sketch_parities``.
    """

    def judge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        doc_id, component, size, block = (
            group[c].to_numpy() for c in ("doc_id", "component_id", "n_shingles", "block")
        )
        bits = np.frombuffer(b"".join(group["parities"].to_pylist()), dtype=U64).reshape(len(group), -1)
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        others = np.flatnonzero(block == high)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for i in np.flatnonzero(block == low):
            apart = others[component[others] != component[i]]
            only_one = np.maximum(np.bitwise_count(bits[apart] ^ bits[i]).sum(axis=1, dtype=np.int64), abs(size[apart] - size[i]))
            near = apart[only_one * (100 + min_similarity) <= (100 - min_similarity) * (size[apart] + size[i])]
            found.append(np.stack([np.minimum(doc_id[near], doc_id[i]), np.maximum(doc_id[near], doc_id[i])], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = (
        members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("bucket", "low", "high", "block", "doc_id", "component_id")
    )
    return dealt.join(sketches, "doc_id").groupBy("bucket", "low", "high").applyInArrow(judge, "a bigint, b bigint").distinct()


def confirm_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, min_similarity: int) -> DataFrame:
    """The ``pairs`` whose sets share at least ``min_similarity`` percent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(texts):
            for _, _, data, offsets in text_blocks(texts):
                found, bounds = grams(hash_words(data, offsets), shingle_words)
                yield from (np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))

        for batch in batches:
            near = []
            for x, y in zip(sets(batch["text_a"]), sets(batch["text_b"])):
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                near.append(100 * shared >= min_similarity * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(returning_memory(confirm), "a bigint, b bigint")
    )


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable, of every document in ``links`` (a, b).

    Every node passes the smallest id it sees to its larger neighbours, then
    to its smaller ones, until nothing moves.  Chains shrink by half at least,
    so rounds grow with the logarithm of the longest chain.
    """

    def hooked(edges: DataFrame, larger: bool) -> DataFrame:
        seen = edges if larger else edges.where("u > v")
        least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        moved = seen.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v")))
        return moved.where("u <> v").distinct()

    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = hooked(hooked(both, larger=True), larger=False).checkpoint()
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.unionAll(roots).select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_similarity: int = MIN_SIMILARITY
) -> DataFrame:
    """The component of every document of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is
    true for one document of each component, the one with the smallest id.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = sketch_documents(docs, shingle_words).dropDuplicates(["doc_id"]).checkpoint()
    full = sketches.where("n_shingles > 0")
    sets = full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")).checkpoint()
    firsts = full.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = bucket_members(firsts.select("doc_id", "bands"))
    pairs = candidate_links(members).checkpoint()
    joined = components(confirm_links(docs, pairs, shingle_words, min_similarity))
    unsettled = unsettled_members(members, joined).checkpoint()
    texts = docs.join(unsettled.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    more = possible_links(unsettled, sketch_parities(texts, shingle_words), min_similarity).checkpoint()
    more = confirm_links(texts, more, shingle_words, min_similarity)
    joined = components(joined.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).unionAll(more))
    sets = sets.join(joined.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_key", "n_shingles", F.coalesce("component_id", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(sets.checkpoint(), ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
