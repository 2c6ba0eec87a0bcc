"""Lines that recur across documents with changing details.

Footers, licence notes and navigation repeat in many documents, often with a
date, a number or a name that differs.  Lines are parsed by a tree of fixed
depth: the number of tokens first, then the leading tokens.  Inside a leaf, a
token that many documents have at the same place is part of a template, and
any other is a variable field.  A template that recurs in ``min_docs``
documents, and of which at least half the tokens are fixed, is dropped from
all of them.  A document counts once for a template or token, however many of
its lines share it.

Equal leading tokens are what a leaf is made of, and many sentences begin alike.
So words may vary only in lines with as many fixed tokens after the leading ones
as there are leading ones, and with half of the tokens there fixed.  In other
lines only tokens with a digit may vary.

Tokens with a digit are variable from the start.  Blank lines stay.  A null or
empty text stays as it is.  A document that is listed twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbox.session import checkpoint_root

LEADING_TOKENS = 3
MIN_DOCS = 10
VARIABLE = "<*>"
_WITH_DIGIT = r"[^\s]*[0-9][^\s]*"


def _tokens(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.regexp_replace(line, _WITH_DIGIT, VARIABLE), r"\s+", " ")), " ")


def _related_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``row``, a number of the document, and ``line_key`` of lines that share their leaf with others of the document."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    held = docs.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode(keys).alias("line_key"))
    # A document's keys are at most as many as its lines.
    leaves = held.join(distinct.select("line_key", "leaf"), "line_key").groupBy("row", "leaf").agg(F.collect_list("line_key").alias("keys"))
    return leaves.where(F.size("keys") > 1).select("row", F.explode("keys").alias("line_key")).checkpoint()


def _count_documents(lines: DataFrame, related: DataFrame, by: list[str]) -> DataFrame:
    """``docs``, the number of documents of each group of ``lines`` (line_key, n and the columns ``by``)."""
    surplus = related.join(lines, "line_key").groupBy("row", *by).agg((1 - F.count(F.lit(1))).alias("n")).where("n < 0")
    return lines.select(*by, "n").unionAll(surplus.select(*by, "n")).groupBy(*by).agg(F.sum("n").alias("docs"))


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, leading_tokens: int = LEADING_TOKENS) -> DataFrame:
    """Lines that follow a recurring template: ``line_key``, ``template`` and ``docs``, its number of documents.

    ``line_key`` is the hash of the line, see ``line_key``.
    """
    checkpoint_root(docs.sparkSession)
    leaf = lambda tokens: F.xxhash64(F.size(tokens), F.slice(tokens, 1, leading_tokens))
    # Lines of one document may make a leaf look more crowded than it is; documents are counted below.
    lines = docs.select(F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where(F.col("line").rlike(r"\S"))
    lines = lines.select("line", leaf(_tokens(F.col("line"))).alias("leaf"))
    crowded = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("leaf").checkpoint()
    # From here on a line counts once, however many documents hold it.
    distinct = (
        lines.join(crowded, "leaf", "left_semi")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(line_key(F.col("line")).alias("line_key"), "n", _tokens(F.col("line")).alias("tokens"))
        .withColumn("leaf", leaf(F.col("tokens")))
        .checkpoint()
    )
    related = _related_lines(docs, distinct)
    placed = distinct.select("leaf", "line_key", "n", F.posexplode("tokens").alias("place", "token")).where(F.col("token") != VARIABLE)
    fixed = _count_documents(placed, related, ["leaf", "place", "token"]).where(F.col("docs") >= min_docs).drop("docs")
    # A line has few fixed tokens at most as many as it has tokens, so its template is small.
    known = placed.join(fixed, ["leaf", "place", "token"]).groupBy("leaf", "line_key").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "token"))).alias("fixed")
    )
    templates = distinct.join(known, ["leaf", "line_key"]).select(
        "line_key",
        "n",
        F.size("tokens").alias("size"),
        F.size("fixed").alias("n_fixed"),
        F.size(F.filter(F.map_keys("fixed"), lambda place: place >= leading_tokens)).alias("n_later"),
        F.size(F.filter("tokens", lambda token: token == VARIABLE)).alias("n_marked"),
        F.array_join(
            F.transform("tokens", lambda _, i: F.coalesce(F.try_element_at("fixed", i), F.lit(VARIABLE))), " "
        ).alias("template"),
    )
    only_marked_vary = F.col("n_fixed") + F.col("n_marked") == F.col("size")
    alike_later = (F.col("n_later") >= leading_tokens) & (F.col("n_later") * 2 >= F.col("size") - leading_tokens)
    templates = templates.where((F.col("n_fixed") * 2 >= F.col("size")) & (only_marked_vary | alike_later)).checkpoint()
    often = _count_documents(templates, related, ["template"]).where(F.col("docs") >= min_docs)
    return templates.select("line_key", "template").join(often, "template")


def line_key(line: Column) -> Column:
    """A key that equal lines share."""
    return F.xxhash64(line)


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, leading_tokens: int = LEADING_TOKENS) -> DataFrame:
    """``doc_id``, ``text`` without lines of recurring templates, and ``dropped_lines``, their number."""
    docs = docs.select("doc_id", "text")
    keys = docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line_key"))
    recurring = recurring_lines(docs, min_docs, leading_tokens).select("line_key").distinct().checkpoint()
    # Stored on one side and read on the other, so a line of many documents can be split among tasks.
    dropped = keys.join(recurring, "line_key").groupBy("doc_id").agg(F.collect_set("line_key").alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", line_key(line)))
    return docs.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("dropped_lines"),
    )
