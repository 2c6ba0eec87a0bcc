"""The prefix trie, compared with one built from Python tuples."""

from __future__ import annotations

import random

from haulbox.llm.prefix_trie import ordered_turns, prefix_trie

ROWS = "conv_id bigint, turn bigint, role string, text string, node string"


def slow_trie(conversations: dict[int, tuple]) -> dict[tuple, tuple]:
    """By node: smallest member, that of the parent, members, children, leaves, saved bytes, ids that end there."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        ends = tuple(sorted(i for i in ids if len(conversations[i]) == len(node)))
        out[node] = (min(ids), parent, len(ids), len(children), len(leaves), saved, ends)
    return out


def check(spark, rows: list[tuple], partitions: int) -> None:
    table = spark.createDataFrame([(*r, "x") for r in rows], ROWS).repartition(partitions)
    conversations: dict[int, list] = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    wanted = slow_trie({k: tuple((r, t) for *_, r, t in sorted(v)) for k, v in conversations.items()})
    trie = prefix_trie(ordered_turns(table))
    ended: dict[bytes, list[int]] = {}
    for node, ids in sorted((bytes(r["node"]), r["conv_ids"]) for r in trie.ended.collect()):
        ended.setdefault(node, []).extend(ids)
    got = [
        (r["depth"], r["first_member"], r["parent_first_member"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"],
         tuple(ended.get(bytes(r["node"]), ())))
        for r in trie.nodes.collect()
    ]
    assert sorted(got, key=repr) == sorted(((len(k), *v) for k, v in wanted.items()), key=repr)


def made_up_chats(rng: random.Random, n: int) -> list[tuple]:
    """Made-up chat turns; many conversations begin alike, a third are equal, and one is long."""
    rows = []
    for conv_id in range(n):
        texts = ["hi", "é"] if conv_id % 3 == 0 else [rng.choice(["hi", "ho", "", None, "日本"]) for _ in range(rng.randint(1, 6))]
        rows += [(conv_id, i, "user" if i % 2 else None, t) for i, t in enumerate(texts)]
    rows += [(n, i, "user", "again") for i in range(60)] + [(n + 1, None, "user", "first"), (n + 1, 0, None, None)]
    return rows + [(n + 2, 0, "user", "twice")] * 2


def test_trie_equals_that_of_tuples(spark):
    rng = random.Random(2)
    check(spark, made_up_chats(rng, 90), 3)
    check(spark, [(5, 0, "user", "alone")], 1)
    check(spark, [(i, 0, "user", "same") for i in range(40)], 4)


def test_nodes_are_merged_across_small_blocks(spark):
    """Arrow batches of 7 rows make every beginning cross the borders of blocks."""
    rng = random.Random(6)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check(spark, made_up_chats(rng, 100), 2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_give_no_nodes(spark):
    trie = prefix_trie(ordered_turns(spark.createDataFrame([], ROWS)))
    assert trie.nodes.count() == trie.ended.count() == 0


def test_conversations_without_turns_belong_to_the_root(spark):
    empty = spark.sql("SELECT id AS conv_id, CAST(array() AS array<struct<role:string,text:string>>) AS turns FROM range(3)")
    [root] = prefix_trie(empty).nodes.collect()
    assert (root["n_convs"], root["n_children"], root["n_leaves"], root["saved"]) == (3, 0, 1, 0)
