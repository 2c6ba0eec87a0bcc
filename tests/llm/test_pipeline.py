"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"en": ["the", "ing", "wh", "and", "ou"], "fr": ["eau", "é", "oi", "les", "que"], "ru": ["ст", "ов", "при", "на"]}


def text_in(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(17)
    texts = {i: (text_in(rng, lang, 150), lang) for i, lang in enumerate([*SYLLABLES] * 20)}
    item = text_in(rng, "en", 40)
    three = ". ".join(text_in(rng, lang, 50) for lang in SYLLABLES)
    jumble = " ".join(text_in(rng, lang, 4) for lang in [*SYLLABLES] * 30)
    texts |= {100: (three, None), 101: (None, "en"), 102: ("12 - 34", "en"), 103: (jumble, "fr")}
    texts |= {110: (texts[0][0], "en"), 111: (texts[1][0] + " fin", "fr"), 112: (f"{text_in(rng, 'en', 60)} {item}", "en")}
    rows = [(i, t, lang, "ab"[i % 2], len(t or ""), "x") for i, (t, lang) in texts.items()]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == "write_tokens" or docs.columns == list(corpus_pipeline.COLUMNS)
    assert set(texts) - kept["identify_language"] == {101, 102, 103}
    assert kept["identify_language"] - kept["drop_near_duplicates"] == {110, 111}
    assert kept["drop_near_duplicates"] - kept["drop_benchmark_leaks"] == {112}
    assert kept["mix_sources"] == kept["write_tokens"] <= kept["drop_benchmark_leaks"]
    # Token files follow the order of the mix without gaps.
    ends = 0
    for row in docs.orderBy("start").collect():
        assert row["start"] == ends
        ends += row["n_tokens"]


def test_no_documents_give_no_tokens(spark, tmp_path):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
