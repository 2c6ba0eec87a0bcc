"""Toxicity scores that treat mentions of different groups alike.

The classifier is a logistic regression on the words of a text.  Plain
training blames identity terms that happen to stand in toxic texts, and then
flags neutral mentions of a group.  Here every labelled text that has such a
term is also read with the term swapped for each other one of its kind, and
the change of score is penalised.  As the model is linear in the words, a swap
changes the score by the difference of two weights, so the penalty needs
only the number of texts with each term and no rewritten texts.

A null or empty text has no words and gets the score of the model's constant.
With labels of one kind only, every text gets a score on that side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.llm.samples import bounded_sample
from haulbox.llm.words import U64, hash_words, text_blocks

MAX_TRAINING_DOCS = 20_000
# Words in fewer labelled texts are left out.
MIN_TEXTS = 3
SWAP_PENALTY = 10.0

# Identity terms; a term may be swapped for each other one of its group.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "hispanic", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly"),
)


class ToxicityModel(NamedTuple):
    """Sorted word hashes, their weights, and the constant."""

    words: np.ndarray
    weights: np.ndarray
    constant: float


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"]):
            words = hash_words(data, offsets, letters=True)
            own = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
            flat = np.concatenate([*own, np.zeros(0, dtype=U64)]).view(np.int64)
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"].slice(row, end - row),
                    "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                }
            )


def _fit(row, col, toxic, n_words, l1, l2, swaps, steps) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient descent on the mean log-loss plus penalties."""
    n = len(toxic)
    weights, constant = np.zeros(n_words), float(np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5)))
    ahead, ahead_c, speed = weights.copy(), constant, 1.0
    often = np.bincount(row, minlength=n).astype(float)
    # A bound of the curvature: longest rows times heaviest columns, at most.
    spread = np.bincount(col, np.sqrt(often)[row] * 0 + 1.0, n_words) / n
    curve = 0.25 * (1 + np.sqrt(np.max(np.bincount(row, spread[col], n), initial=0.0) * 1.0 + 1e-9) ** 2) + l2
    curve += 2 * sum(strength.sum() * len(strength) for _, strength in swaps)
    for _ in range(steps):
        score = np.bincount(row, ahead[col], n) + ahead_c
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / n
        slope = np.bincount(col, error[row], n_words) + l2 * ahead
        for terms, strength in swaps:
            apart = ahead[terms][:, None] - ahead[terms][None, :]
            slope[terms] += ((strength[:, None] + strength[None, :]) * apart).sum(axis=1)
        moved = ahead - slope / curve
        moved = np.sign(moved) * np.maximum(np.abs(moved) - l1 / curve, 0)
        moved_c = ahead_c - error.sum() / curve
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = moved + (speed - 1) / faster * (moved - weights)
        ahead_c = moved_c + (speed - 1) / faster * (moved_c - constant)
        weights, constant, speed = moved, moved_c, faster
    return weights, constant


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_groups=IDENTITY_GROUPS,
    swap_penalty: float = SWAP_PENALTY,
    max_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    At most about ``max_docs`` labelled texts are used; their ids are
    broadcast, so ``docs`` is read in place and never shuffled.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    chosen = bounded_sample(known, "doc_id", max_docs)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_text_words, "toxic int, words array<bigint>")
        .toArrow()
        .combine_chunks()
    )
    if not len(sample):
        return ToxicityModel(np.zeros(0, dtype=U64), np.zeros(0), 0.0)
    toxic = (sample["toxic"].to_numpy() > 0).astype(float)
    lists = sample["words"].combine_chunks()
    flat = np.asarray(lists.flatten()).view(U64)
    row = np.repeat(np.arange(len(toxic)), np.diff(np.asarray(lists.offsets)))
    groups = []
    for group in identity_groups:
        data = np.frombuffer(" ".join(group).encode(), dtype=np.uint8)
        groups.append(hash_words(data, np.array([0, len(data)]), letters=True).hashes)
    # Terms that no labelled text has get a weight too, or a swap with one of them would change the score.
    words = np.unique(np.concatenate([flat, *groups]))
    col = np.searchsorted(words, flat)
    texts = np.bincount(col, minlength=len(words))
    groups = [np.searchsorted(words, np.unique(group)) for group in groups]

    # First the words that matter at all, then their weights.
    common = texts >= MIN_TEXTS
    place = np.cumsum(common) - 1
    keep = common[col]
    rough, _ = _fit(row[keep], place[col[keep]], toxic, int(common.sum()), 0.12 / np.sqrt(max(len(toxic), 900)), 0.0, [], 150)
    telling = np.zeros(len(words), dtype=bool)
    telling[np.flatnonzero(common)[rough != 0]] = True
    for group in groups:
        telling[group] = True
    place = np.cumsum(telling) - 1
    swaps = [(place[g], swap_penalty * texts[g] / len(toxic)) for g in groups if len(g) > 1]
    keep = telling[col]
    weights, constant = _fit(row[keep], place[col[keep]], toxic, int(telling.sum()), 0.0, 1e-4, swaps, 1_000)
    return ToxicityModel(words[telling], weights, constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                total = np.full(end - row, model.constant)
                if len(model.words):
                    words = hash_words(data, offsets, letters=True)
                    at = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
                    hit = np.flatnonzero(model.words[at] == words.hashes)
                    text = np.searchsorted(words.bounds, hit, side="right") - 1
                    once = np.unique(text * len(model.words) + at[hit])
                    total += np.bincount(once // len(model.words), model.weights[once % len(model.words)], end - row)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(row, end - row), "score": pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))}
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
