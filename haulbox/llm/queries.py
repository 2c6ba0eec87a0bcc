"""The operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.llm import decontamination, language, line_templates, repeats, secrets, token_files, toxicity
from haulbox.llm.near_duplicates import near_duplicate_groups
from haulbox.llm.url_cascade import judge_urls
from haulbox.session import new_work_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, for holding some out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(5) == 0
    model = toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(4) == 2
    model = language.train_languages(docs.where(~held_out))
    return language.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe each document as read back."""
    path = new_work_dir(spark, "token_files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file, END_OF_DOCUMENT)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the documents that match benchmark items."""
    return decontamination.benchmark_matches(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, min_similarity=85)


# Hosts, beginnings of paths and verdicts of the crawl policy.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the crawl policy."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several places of the documents."""
    return repeats.repeated_passages(_table(spark, tables_dir, "documents"))


def lines_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur from document to document."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def secret_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in the documents: how many of each known form, and where all of them are."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = [form[0] for form in secrets.FORMS]
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
