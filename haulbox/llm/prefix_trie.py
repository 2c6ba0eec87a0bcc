"""The prefix trie of conversations: which beginnings are shared, and what sharing saves.

A node is a distinct sequence of first turns.  Conversations are range-sorted by
the hashes of their turns, so those with the same beginning are neighbours, and
every task peels its blocks from the longest conversation down: the nodes of one
depth lose their last turn, meet the conversations that end there, and equal
ones become one node of the depth above.  Counts and sums are gathered on the way.

Nodes with members in neighbouring blocks lie on the paths of a block's first and
last conversation.  Only those are merged over the cluster, so long conversations
and beginnings that many share cost no more than others.

Conversations without turns are members of the root alone.  A table without
conversations has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbox.llm.words import U64, mixed
from haulbox.session import checkpoint_root

ROWS_PER_BLOCK = 10_000
_STEP = U64(0x9E3779B97F4A7C15)
_PARTS = (
    "node binary, parent binary, depth int, first_member bigint, parent_first_member bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved bigint, size bigint, path bigint, ended array<bigint>"
)


class Trie(NamedTuple):
    """``nodes``: node, parent, depth, first_member, parent_first_member, n_convs,
    n_children, n_leaves and saved.  ``ended``: the conversations that end at a
    node (node, conv_ids), in slices of bounded size that follow each other by id."""

    nodes: DataFrame
    ended: DataFrame


def ordered_turns(rows: DataFrame, by: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """The columns ``by`` and ``turns`` (role, text) of each conversation of ``rows`` (conv_id, turn, role, text).

    A null turn number comes first, and turns with one number are ordered by
    role and text.  A null role or text counts as empty.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    return rows.groupBy(*by).agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class _Level(NamedTuple):
    """Groups of one depth: first and last row, members, smallest id, closed leaves and savings below."""

    first: np.ndarray
    last: np.ndarray
    n: np.ndarray
    low: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    split: np.ndarray


def _peel(conv_id: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, deepest first; row ``i`` has the turns ``bounds[i]`` to ``bounds[i + 1] - 1``."""
    lengths = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    sums = np.zeros((bounds[-1] + 1, 2), dtype=U64)
    sums[1:] = np.cumsum(mixed(hashes + (place.astype(U64) * _STEP)[:, None]), axis=0, dtype=U64)

    def keys(rows: np.ndarray, depth: int) -> np.ndarray:
        return mixed(sums[bounds[rows] + depth] - sums[bounds[rows]] + U64(depth))

    def binary(found: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
        flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(found), [None, pa.py_buffer(found.tobytes())])
        flat = flat.cast(pa.binary())
        return flat if mask is None else pc.if_else(pa.array(mask), flat, pa.scalar(None, pa.binary()))

    by_length = np.argsort(lengths, kind="stable")
    starts = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    none = np.zeros(0, dtype=np.int64)
    below, waiting = _Level(*[none] * 6, none.astype(bool)), None
    final = len(lengths) - 1
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[starts[depth] : starts[depth + 1]]
        rows = np.concatenate([below.first, ended])
        order = np.argsort(rows, kind="stable")
        rows, child = rows[order], order < len(below.first)
        found = keys(rows, depth)
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (found[1:] != found[:-1]).any(axis=1)
        begin, group = np.flatnonzero(new), np.cumsum(new) - 1
        zeros = np.zeros(len(ended), dtype=np.int64)
        total = lambda column, rest: np.add.reduceat(np.concatenate([column, rest])[order], begin)
        closed = np.where(below.split, 0, 1)
        n, n_children = total(below.n, zeros + 1), total(closed, zeros)
        low = np.minimum.reduceat(np.concatenate([below.low, conv_id[ended]])[order], begin)
        last = np.maximum.reduceat(np.concatenate([below.last, ended])[order], begin)
        first = rows[begin]
        split = (first == 0) | (last == final)
        size = sizes[bounds[first] + depth - 1] if depth else np.zeros(len(first), dtype=np.int64)
        leaves, saved = total(below.leaves * closed, zeros), total(below.saved * closed, zeros)
        leaves = np.where(~split & (n_children == 0), 1, leaves)
        saved = np.where(split, saved, saved + (n - 1) * size)
        if waiting:
            # The nodes one turn deeper now know their parents.
            of = group[np.argsort(order, kind="stable")[: len(below.first)]]
            yield pa.record_batch(
                waiting | {"parent": binary(found[begin][of]), "parent_first_member": pa.array(low[of], mask=split[of])}
            ).select(_NAMES)
        own = np.flatnonzero(~child)
        ends = np.searchsorted(group[own], np.arange(len(begin) + 1))
        waiting = {
            "node": binary(found[begin]),
            "depth": pa.array(np.full(len(begin), depth), pa.int32()),
            "first_member": pa.array(low),
            "n_convs": pa.array(n),
            "n_children": pa.array(n_children),
            "n_leaves": pa.array(leaves),
            "saved": pa.array(saved),
            "size": pa.array(size),
            # A node on the way to both the first and the last row is on the path of the first.
            "path": pa.array(conv_id[np.where(first == 0, 0, final)], mask=~split),
            "ended": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(conv_id[rows[own]])),
        }
        below = _Level(first, last, n, low, leaves, saved, split)
    root = len(below.first)
    yield pa.record_batch(
        waiting | {"parent": pa.nulls(root, pa.binary()), "parent_first_member": pa.nulls(root, pa.int64())}
    ).select(_NAMES)
    # Above the node where it leaves the first row's path, the last row's path goes on without counts.
    if final:
        both = int(min(lengths[0], lengths[final])) + 1
        mine, other = (np.concatenate([keys(np.array([row]), d) for d in range(both)]) for row in (final, 0))
        found = mine[np.logical_and.accumulate((mine == other).all(axis=1))]
        n = len(found)
        yield pa.record_batch(
            {
                "node": binary(found),
                "parent": binary(np.concatenate([found[:1], found[:-1]]), np.arange(n) > 0),
                "depth": pa.array(np.arange(n), pa.int32()),
                "path": pa.array(np.full(n, conv_id[final])),
                "first_member": pa.nulls(n, pa.int64()),
                "parent_first_member": pa.nulls(n, pa.int64()),
                "size": pa.array(np.zeros(n, dtype=np.int64)),
                "ended": pa.array([[]] * n, pa.list_(pa.int64())),
                **{c: pa.array(np.zeros(n, dtype=np.int64)) for c in ("n_convs", "n_children", "n_leaves", "saved")},
            }
        ).select(_NAMES)


_NAMES = [column.split()[0] for column in _PARTS.split(", ")]


def _peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), ROWS_PER_BLOCK):
            part = batch.slice(row, ROWS_PER_BLOCK)
            bounds = np.asarray(part["sizes"].offsets).astype(np.int64)
            flat = lambda column: np.asarray(column.flatten(), dtype=np.int64)
            yield from _peel(
                np.asarray(part["conv_id"], dtype=np.int64),
                flat(part["hashes"]).view(U64).reshape(-1, 2),
                flat(part["sizes"]),
                bounds - bounds[0],
            )


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of ``conversations`` (conv_id, turns as from ``ordered_turns``), each listed once.

    ``n_convs`` counts the conversations that begin with a node's turns and
    ``first_member`` is the smallest id among them; ``n_leaves`` counts the
    childless nodes below a node, itself included.  ``saved`` sums up, over the
    same nodes, the UTF-8 bytes of the last text of each for every conversation
    but one: what need not be read again when shared beginnings are read once.
    """
    checkpoint_root(conversations.sparkSession)
    slim = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.flatten(
            F.transform("turns", lambda t: F.array(F.xxhash64(t["role"], t["text"]), F.xxhash64(F.lit(1), t["text"], t["role"])))
        ).alias("hashes"),
        F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"),
    ).checkpoint()
    ranged = slim.repartitionByRange("hashes", "conv_id").sortWithinPartitions("hashes", "conv_id")
    parts = ranged.mapInArrow(_peel_blocks, _PARTS).checkpoint()

    paths = parts.where("path IS NOT NULL")
    split = paths.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "size")],
        F.min("first_member").alias("first_member"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.min("path").alias("path"),
    )
    split = split.checkpoint()
    forks = split.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("forks"))
    split = split.join(forks, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("forks", F.lit(0)))
    own = split.select(
        "node",
        F.col("path").alias("owner"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("int")).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    # Sums run up each path once; a node that several paths share counts on one of them.
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    counts = lambda c: F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(upward).alias(c)
    totals = (
        paths.select("node", "path", "depth")
        .join(own, "node")
        .select("node", counts("n_leaves"), counts("saved"))
        .groupBy("node")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    )
    split = split.drop("n_leaves", "saved").join(totals, "node")

    columns = ["node", "parent", "depth", "first_member", "parent_first_member", "n_convs", "n_children", "n_leaves", "saved"]
    nodes = parts.where("path IS NULL").select(columns)
    nodes = nodes.unionAll(split.withColumn("parent_first_member", F.lit(None).cast("bigint")).select(columns))
    # Only split nodes, a few for each block, are looked up here.
    above = split.select(F.col("node").alias("parent"), F.col("first_member").alias("above"))
    nodes = nodes.join(above, "parent", "left").withColumn("parent_first_member", F.coalesce("parent_first_member", "above"))
    return Trie(nodes.select(columns), parts.where(F.size("ended") > 0).select("node", F.col("ended").alias("conv_ids")))
