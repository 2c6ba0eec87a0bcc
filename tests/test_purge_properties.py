"""Purge rules and matching against a brute-force version on random rules and folder trees."""

from __future__ import annotations

import datetime as dt
import random

from haulbox.plans import upkeep

from written_tables import write_tables

NAMES = ["Inbox", "A", "B", "a", "A/B", "Old", " ", "*"]


def brute_kind(rule: str):
    if "*" not in rule:
        return "path", rule.split("/")
    if rule.endswith("/*") and "*" not in rule[:-2]:
        return "children", rule[:-2].split("/")
    return "invalid", None


def brute_first_rule(path: list[str], rules: list[tuple[int, str]]):
    hits = []
    for rule_id, rule in rules:
        kind, seg = brute_kind(rule)
        if kind == "path" and path == seg:
            hits.append(rule_id)
        if kind == "children" and len(path) == len(seg) + 1 and path[:-1] == seg:
            hits.append(rule_id)
    return min(hits) if hits else None


def _random_rule(rng: random.Random) -> str:
    parts = [rng.choice(NAMES) for _ in range(rng.randint(1, 3))]
    rule = "/".join(parts)
    return rule + "/*" if rng.random() < 0.35 else rule


def test_purge_matches_brute_force(spark, tmp_path):
    rng = random.Random(23)
    rules = [(i + 1, _random_rule(rng)) for i in range(40)]
    paths = [[rng.choice(NAMES) for _ in range(rng.randint(1, 4))] for _ in range(400)]
    t = dt.datetime(2026, 9, 1)
    messages = [(i, "box@example.com", p, t, bool(i % 2), None, [], None, None, None, None, t)
                for i, p in enumerate(paths)]
    folder = write_tables(spark, tmp_path / "t", messages=messages,
                          folder_rules=[(rid, "purge", r) for rid, r in rules])
    kinds = {r.rule_id: (r.kind, r.segments) for r in upkeep.purge_rule_validation(spark, folder).collect()}
    assert kinds == {rid: brute_kind(r) for rid, r in rules}
    audit = {r.message_id: r.rule_id for r in upkeep.purge_audit(spark, folder).collect()}
    expected = {i: brute_first_rule(p, rules) for i, p in enumerate(paths)}
    assert audit == {i: r for i, r in expected.items() if r is not None}
    survivors = {r.message_id for r in upkeep.purge_folders(spark, folder).collect()}
    assert survivors == {i for i, r in expected.items() if r is None}
