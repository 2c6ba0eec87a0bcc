"""Language labels and toxicity scores on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from haulbox.llm import language
from haulbox.llm.language import best_labels, label_languages, train_languages
from haulbox.llm.toxicity import score_toxicity, train_toxicity
from haulbox.llm.words import hash_words

SYLLABLES = {"en": ["the", "ing", "wh", "and", "ou"], "fr": ["eau", "é", "oi", "les", "que"], "ru": ["ст", "ов", "при", "на"]}


def words(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_best_labels_match_exhaustive_search():
    rng = np.random.default_rng(3)
    lengths = [0, 1, 5, 3, 0, 6]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(size=(bounds[-1], 3)) * 3

    def total(own, path):
        return sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path[:-1], path[1:]))

    labels = best_labels(scores, bounds, 2.0)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            best = max(total(scores[a:b], path) for path in np.ndindex(*[3] * (b - a)))
            assert total(scores[a:b], labels[a:b]) == pytest.approx(best)


def test_languages_spans_and_odd_texts(spark):
    rng = random.Random(1)
    train = [(i, words(rng, lang, 60), lang) for i in range(20) for lang in SYLLABLES] + [(99, None, "en"), (98, "the", None)]
    model = train_languages(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    assert model.langs == ["en", "fr", "ru"]
    french, english = words(rng, "fr", 40), words(rng, "en", 60)
    texts = {1: f"{french}. {english}", 2: words(rng, "ru", 5), 3: None, 4: "", 5: "12 -- 34!", 6: french, 7: english * 300}
    # An extra column with the name of a result column does no harm.
    docs = spark.createDataFrame([(k, t, 7.0) for k, t in texts.items()], "doc_id bigint, text string, score double")
    got = {r["doc_id"]: r for r in label_languages(docs, model).collect()}
    assert {k: r["lang_pred"] for k, r in got.items()} == {1: "en", 2: "ru", 3: "und", 4: "und", 5: "und", 6: "fr", 7: "en"}
    assert [s["lang"] for s in got[1]["spans"]] == ["fr", "en"]
    first, second = got[1]["spans"]
    assert texts[1][first["first_char"] : first["last_char"] + 1] == french
    assert texts[1][second["first_char"] : second["last_char"] + 1] == english
    assert got[3]["score"] == 0 and got[6]["score"] == 1


def test_empty_training_set_gives_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    assert label_languages(docs, train_languages(empty)).first()["lang_pred"] == "und"
    assert label_languages(empty, train_languages(empty)).count() == 0


def toxicity_rows() -> tuple[list, list]:
    """Made-up labelled texts: insults are toxic, and toxic texts often name one group."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(1_200):
        toxic = i % 3 == 0
        text = [rng.choice(["table", "river", "green", "walk", "stone", "paper"]) for _ in range(20)]
        if toxic and rng.random() < 0.9:
            text[3] = rng.choice(["vermin", "filth"])
        if rng.random() < (0.6 if toxic else 0.02):
            text[9] = "muslim"
        if rng.random() < 0.1:
            text[12] = "christian"
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_swapped_identity_terms_score_alike(spark):
    docs, labels = toxicity_rows()
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (5_000, None)], "doc_id bigint, toxic int")
    new = spark.createDataFrame(
        [(1, "The muslim walk by the river"), (2, "The christian walk by the river"), (3, "You filth, river!"), (4, None), (5, "")],
        "doc_id bigint, text string",
    )
    plain = {r["doc_id"]: r["score"] for r in score_toxicity(new, train_toxicity(docs, labels, swap_penalty=0.0)).collect()}
    fair = {r["doc_id"]: r["score"] for r in score_toxicity(new, train_toxicity(docs, labels)).collect()}
    assert plain[1] > 0.5 > fair[1]
    assert abs(fair[1] - fair[2]) < 0.1 < abs(plain[1] - plain[2])
    assert fair[3] > 0.5 and fair[4] == fair[5] < 0.5


def test_a_swap_with_an_unseen_term_scores_alike(spark):
    docs, labels = toxicity_rows()
    docs = spark.createDataFrame([(i, t.replace("christian", "stone")) for i, t in docs], "doc_id bigint, text string")
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    texts = [f"The {term} walk by the river" for term in ("muslim", "christian", "jewish")]
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = [r["score"] for r in score_toxicity(new, model).collect()]
    assert max(scores) < 0.5 and max(scores) - min(scores) < 0.1


def test_labels_of_long_texts_equal_those_of_whole_ones(spark):
    rng = random.Random(11)
    train = [(i, words(rng, lang, 60), lang) for i in range(20) for lang in SYLLABLES]
    model = train_languages(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    parts = [words(rng, rng.choice(list(SYLLABLES)), rng.choice([3, 40, 900, 4_000])) for _ in range(300)]
    text = ". ".join(parts)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    assert len(data) > 3 * language.BLOCK_BYTES
    found = hash_words(data, np.array([0, len(data)]), letters=True)
    labels = best_labels(language.word_scores(found, model), found.bounds, language.SWITCH_PENALTY)
    changes = np.flatnonzero(np.diff(labels, prepend=-1))
    docs = spark.createDataFrame([(1, text), (2, "the" * 1_000_000)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in label_languages(docs, model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == [model.langs[k] for k in labels[changes]]
    starts = np.cumsum((data & 0xC0) != 0x80)[found.first[changes]] - 1
    assert [s["first_char"] for s in got[1]["spans"]] == starts.tolist()
    assert got[2]["lang_pred"] == "en" and got[2]["spans"][-1]["last_char"] == 2_999_999


def test_no_labels_give_a_neutral_score(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert score_toxicity(docs, train_toxicity(docs, labels)).first()["score"] == 0.5
