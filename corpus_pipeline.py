"""From raw documents to token files in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``.  ``run`` writes the result of every
stage as Parquet and reads it again for the next, so that a lost executor
costs a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.llm.curriculum import cycled_weights, in_training_order, mix_documents
from haulbox.llm.decontamination import benchmark_matches
from haulbox.llm.language import UNDETERMINED, label_languages, train_languages
from haulbox.llm.near_duplicates import near_duplicate_groups
from haulbox.llm.token_files import read_token_files, token_checksums, write_token_files
from haulbox.session import checkpoint_root, new_work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A text is rejected as a jumble if its language changes again and again: after
# fewer characters than this on average, over at least so many stretches.
JUMBLE_CHARS, JUMBLE_STRETCHES = 40, 4
# Token ids of so many words stay in a worker, little enough to leave room for the next run's stages.
CACHED_WORDS = 200_000
END_OF_DOCUMENT = 2


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts in known languages, also in several, and set ``lang`` to the main one."""
    docs = docs.select(*COLUMNS)
    labelled = label_languages(docs, train_languages(docs), keep=COLUMNS)
    chars = F.aggregate("spans", F.lit(0), lambda total, span: total + span["last_char"] - span["first_char"] + 1)
    jumble = (F.size("spans") >= JUMBLE_STRETCHES) & (chars < JUMBLE_CHARS * F.size("spans"))
    known = labelled.where((F.col("lang_pred") != UNDETERMINED) & ~jumble)
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or most of it."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, in training order; some are taken again."""
    return in_training_order(docs, mix_documents(docs, cycled_weights(docs, drifts=(0.5, 1, 2)))).select(*COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in the order of ``docs`` and describe each document as read back."""
    path = new_work_dir(spark, "token_files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Numbers in the names of Spark's files give their order; as text they would sort wrongly from part 100,000 on.
    number = lambda pattern: F.try_to_number(F.regexp_extract("_metadata.file_name", pattern, 1), F.lit("999999999999"))
    order = [number(r"^part-(\d+)"), number(r"-c(\d+)[.]"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_token_files(docs, path, tokenizer_file, END_OF_DOCUMENT, order, CACHED_WORDS)
    return token_checksums(read_token_files(spark, path))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
