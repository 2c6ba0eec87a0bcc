"""Folder rules of the mailbox jobs and their matching against folder paths.

Mark-read and inbound rules name direct children of ``Inbox``; a ``/`` in
such a name is part of the name.  Purge rules are paths split on ``/``: a
rule without ``*`` names one folder, a rule ending in ``/*`` (and no other
``*``) names every direct child of its parent, and anything else is invalid.
Rules are a fixed-size configuration table, so they are always broadcast;
every match is an equi-join on an array key, planned as a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_READ = "mark_read"
INBOUND = "inbound"
PURGE = "purge"

PATH = "path"
CHILDREN = "children"
INVALID = "invalid"


def inbox_child(name) -> F.Column:
    return F.array(F.lit("Inbox"), name)


def folder_names(folder_rules: DataFrame, job: str) -> DataFrame:
    """Distinct folder names of a job, with their target ``['Inbox', name]``."""
    return (
        folder_rules.where(F.col("job") == job)
        .select(F.col("rule").alias("folder_name"))
        .distinct()
        .withColumn("target", inbox_child(F.col("folder_name")))
    )


def in_named_folders(df: DataFrame, folder_rules: DataFrame, job: str) -> DataFrame:
    """Rows of ``df`` sitting directly in a configured Inbox child, with its name."""
    names = F.broadcast(folder_names(folder_rules, job))
    return df.join(names, df["folder_path"] == names["target"]).drop("target")


def purge_rules(folder_rules: DataFrame) -> DataFrame:
    """Each purge rule as ``(rule_id, rule, kind, segments)``."""
    rule = F.col("rule")
    parent = F.expr("substring(rule, 1, length(rule) - 2)")
    is_path = ~rule.contains("*")
    is_children = rule.endswith("/*") & ~parent.contains("*")
    kind = F.when(is_path, F.lit(PATH)).when(is_children, F.lit(CHILDREN)).otherwise(F.lit(INVALID))
    segments = F.when(is_path, F.split(rule, "/")).when(is_children, F.split(parent, "/"))
    return folder_rules.where(F.col("job") == PURGE).select("rule_id", "rule", kind.alias("kind"), segments.alias("segments"))


def parent_path(folder_path) -> F.Column:
    """The folder path without its last element (NULL for an empty path)."""
    return F.when(F.size(folder_path) > 0, F.slice(folder_path, 1, F.size(folder_path) - 1))


def _rules_of(rules: DataFrame, kind: str) -> DataFrame:
    return rules.where(F.col("kind") == kind).select("rule_id", F.col("segments").alias("match_key"))


def path_rule_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(message row, rule_id)`` for every path rule naming the message's folder."""
    r = F.broadcast(_rules_of(rules, PATH))
    return messages.join(r, messages["folder_path"] == r["match_key"]).drop("match_key")


def children_rule_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(message row, rule_id)`` for every children rule naming the message's parent."""
    r = F.broadcast(_rules_of(rules, CHILDREN))
    keyed = messages.withColumn("_parent", parent_path(F.col("folder_path")))
    return keyed.join(r, keyed["_parent"] == r["match_key"]).drop("match_key", "_parent")


def first_purge_rule(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``purge_rule_id``: the smallest valid rule matching each row, or NULL.

    Rules are reduced to one id per match key first, so both lookups are
    map-side left joins that never multiply rows.
    """
    def smallest(kind: str) -> DataFrame:
        return F.broadcast(
            _rules_of(rules, kind).groupBy("match_key").agg(F.min("rule_id").alias(f"_{kind}_rule"))
        )

    paths, children = smallest(PATH), smallest(CHILDREN)
    keyed = messages.withColumn("_parent", parent_path(F.col("folder_path")))
    keyed = keyed.join(paths, keyed["folder_path"] == paths["match_key"], "left").drop("match_key")
    keyed = keyed.join(children, keyed["_parent"] == children["match_key"], "left").drop("match_key")
    return keyed.withColumn(
        "purge_rule_id", F.least(F.col(f"_{PATH}_rule"), F.col(f"_{CHILDREN}_rule"))
    ).drop("_parent", f"_{PATH}_rule", f"_{CHILDREN}_rule")


def rule_targets(folder_rules: DataFrame) -> DataFrame:
    """The folder each rule needs: ``['Inbox', name]``, a purge path or a purge parent."""
    named = folder_rules.where(F.col("job").isin(MARK_READ, INBOUND)).select(
        "rule_id", "job", "rule", inbox_child(F.col("rule")).alias("target")
    )
    purge = (
        purge_rules(folder_rules)
        .where(F.col("kind") != INVALID)
        .select("rule_id", F.lit(PURGE).alias("job"), "rule", F.col("segments").alias("target"))
    )
    return named.unionByName(purge)


def missing_folders(folder_rules: DataFrame, folders: DataFrame) -> DataFrame:
    """Per mailbox, the configured rules whose folder does not exist there.

    Each mailbox's present rule ids are gathered in one pass over ``folders``
    (bounded by the number of rules); the missing ones are the difference
    from the full rule list, which is a single scalar value.
    """
    targets = rule_targets(folder_rules)
    t = F.broadcast(targets.select("rule_id", F.col("target").alias("_target")))
    present = (
        folders.join(t, folders["folder_path"] == t["_target"], "left")
        .groupBy("mailbox")
        .agg(F.collect_set("rule_id").alias("present"))
    )
    all_ids = targets.agg(F.collect_list("rule_id")).scalar()
    missing = present.select("mailbox", F.explode(F.array_except(all_ids, F.col("present"))).alias("rule_id"))
    return missing.join(F.broadcast(targets.select("rule_id", "job", "rule")), "rule_id").select(
        "mailbox", "rule_id", "job", "rule", F.lit("missing_folder").alias("reason")
    )


def invalid_purge_rules(folder_rules: DataFrame) -> DataFrame:
    """Purge rules that match nothing because their form is not accepted."""
    return purge_rules(folder_rules).where(F.col("kind") == INVALID).select(
        F.lit(PURGE).alias("job"), F.col("rule_id").cast("string").alias("item_key"), F.lit("invalid_rule").alias("reason")
    )
