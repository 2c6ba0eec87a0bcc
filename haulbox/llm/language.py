"""Language identification with spans of mixed-language text.

Every word gets a score for each language from its letter triples.  The
script of a word narrows the candidates first: a language that is hardly ever
written in that script is ruled out.  A Viterbi pass over the words then finds
the labelling with the best total score, where each switch of language costs a
penalty; a few odd words inside a text don't break it up, and a change of
language for a sentence does.

A text's label is the language of most of its letters, and its score their
share.  A null text, and one without any letter, is ``und`` with score 0.

Very long texts are read in pieces that overlap by some words.  A label depends
on the words nearby only, so the pieces agree where they meet, and neither time
nor memory depends on the length of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from haulbox.llm.samples import bounded_sample
from haulbox.llm.words import U64, Words, hash_words, returning_memory, text_blocks

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 20_000
SWITCH_PENALTY = 12.0
# A language counts as written in a script from this share of its words.
SCRIPT_SHARE = 0.01
# Texts are labelled in blocks of so many bytes, and longer ones in pieces of that size.
BLOCK_BYTES = 1 << 19
# Bytes, and words, that are read on either side of a piece.
CONTEXT_BYTES = 2_048
CONTEXT_WORDS = 100
# Longer texts are cut into pieces of so many words, which move on together.
PIECE_WORDS = 1_000

_BUCKETS = 1 << 16
# First code points of Unicode's ranges for scripts (and of what follows them).
_SCRIPT_STARTS = np.array(
    [
        0x0000,  # Latin
        0x0370,  # Greek
        0x0400,  # Cyrillic
        0x0530,  # Armenian
        0x0590,  # Hebrew
        0x0600,  # Arabic
        0x0780,  # other scripts of the Middle East and Africa
        0x0900,  # Devanagari
        0x0980,  # Bengali
        0x0A00,  # other scripts of South Asia
        0x0E00,  # Thai
        0x0E80,  # Lao, Tibetan, Myanmar
        0x10A0,  # Georgian
        0x1100,  # Hangul letters
        0x1200,  # Ethiopic and others
        0x1E00,  # Latin with further marks
        0x2000,  # punctuation and symbols
        0x3040,  # Kana
        0x3100,  # Han
        0xAC00,  # Hangul syllables
        0xD800,  # everything else
    ]
)
_SAME_SCRIPT = {0x1E00: 0x0000, 0xAC00: 0x1100, 0x2000: 0x0000}
_SCRIPT = np.array([int(np.searchsorted(_SCRIPT_STARTS, _SAME_SCRIPT.get(int(s), int(s)))) for s in _SCRIPT_STARTS])
_SPAN = StructType().add("first_char", IntegerType()).add("last_char", IntegerType()).add("lang", StringType())
_LABELS = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("spans", ArrayType(_SPAN))


class LanguageModel(NamedTuple):
    """Log-probabilities of letter triples by language, and the scripts of each language."""

    langs: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def _triples(words: Words) -> np.ndarray:
    """For each byte, the bucket of it and its neighbours; bytes outside words count as spaces."""
    folded = np.full(len(words.data) + 2, 0x20, dtype=np.uint32)
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(edge, words.first, 1)
    np.add.at(edge, words.last + 1, -1)
    inside = np.cumsum(edge, dtype=np.int8)[:-1].view(bool)
    upper = (words.data >= 0x41) & (words.data <= 0x5A)
    folded[1:-1] = np.where(inside, words.data + upper.view(np.uint8) * np.uint8(0x20), 0x20)
    joined = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return ((joined * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int64)


def _script_of(words: Words) -> np.ndarray:
    """The script of each word's first letter."""
    data = np.concatenate([words.data, np.zeros(3, dtype=np.uint8)]).astype(np.int64)
    a, b, c = (data[words.first + k] for k in range(3))
    two, three = ((a & 0x1F) << 6) | (b & 0x3F), ((a & 0x0F) << 12) | ((b & 0x3F) << 6) | (c & 0x3F)
    point = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, two, three], 0xFFFF)
    return _SCRIPT[np.searchsorted(_SCRIPT_STARTS, point, side="right") - 1]


def train_languages(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang`` of at most about ``max_docs`` rows.

    Rows without a language or text are left out.  The tasks count letter
    triples; only these counts, a fixed number for each language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, end, data, offsets in text_blocks(batch["text"]):
                words = hash_words(data, offsets, letters=True)
                if not len(words.first):
                    continue
                triples, scripts = _triples(words), _script_of(words)
                for t, lang in enumerate(langs[row:end]):
                    counts = totals.setdefault(lang, np.zeros(_BUCKETS + len(_SCRIPT), dtype=np.int64))
                    counts[:_BUCKETS] += np.bincount(triples[offsets[t] : offsets[t + 1]], minlength=_BUCKETS)
                    own = scripts[words.bounds[t] : words.bounds[t + 1]]
                    counts[_BUCKETS:] += np.bincount(own, minlength=len(_SCRIPT))
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(used)), "bucket": pa.array(used), "n": pa.array(counts[used])})

    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = (
        bounded_sample(rows, "doc_id", max_docs)
        .select("text", "lang")
        .mapInArrow(returning_memory(count), "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(set(counts["lang"]))
    table = np.zeros((len(langs), _BUCKETS + len(_SCRIPT)))
    table[np.searchsorted(langs, counts["lang"]) if langs else [], counts["bucket"].to_numpy(int)] = counts["n"]
    triples, scripts = table[:, :_BUCKETS] + 0.5, table[:, _BUCKETS:]
    chance = np.log(triples / triples.sum(axis=1, keepdims=True))
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    written[:, ~written.any(axis=0)] = True
    return LanguageModel(langs, np.ascontiguousarray(chance.T, dtype=np.float32), written.T.copy())


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Score of each word for each language; ruled-out languages get a very low one."""
    triples = _triples(words)
    scores = np.empty((len(words.first), len(model.langs)))
    for k in range(len(model.langs)):
        sums = np.concatenate([[0.0], np.cumsum(model.triples[triples, k], dtype=np.float64)])
        scores[:, k] = sums[words.last + 1] - sums[words.first]
    return np.where(model.scripts[_script_of(words)], scores, scores - 1_000.0)


def best_labels_in_pieces(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """As ``best_labels``, with long texts cut into overlapping pieces."""
    counts = np.diff(bounds)
    if counts.max(initial=0) <= PIECE_WORDS:
        return best_labels(scores, bounds, penalty)
    pieces = np.maximum(-(-counts // PIECE_WORDS), 1)
    text = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = bounds[text] + nth * PIECE_WORDS
    after = np.minimum(first + PIECE_WORDS, bounds[text + 1])
    read_first = np.maximum(first - CONTEXT_WORDS, bounds[text])
    read_after = np.minimum(after + CONTEXT_WORDS, bounds[text + 1])
    ends = np.concatenate([[0], np.cumsum(read_after - read_first)])
    rows = np.arange(ends[-1]) + np.repeat(read_first - ends[:-1], np.diff(ends))
    own = (rows >= np.repeat(first, np.diff(ends))) & (rows < np.repeat(after, np.diff(ends)))
    return best_labels(scores[rows], ends, penalty)[own]


def best_labels(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts, all texts moving on together.

    Text ``t`` owns the rows ``bounds[t]`` to ``bounds[t + 1] - 1`` of ``scores``.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = bounds[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps), side="left")
    labels = np.empty(len(scores), dtype=np.int64)
    if not steps:
        return labels
    stays, bests = [], []
    total = scores[starts[: active[0]]]
    last = np.zeros(len(counts), dtype=np.int64)
    for t in range(1, steps + 1):
        n = active[t] if t < steps else 0
        best = total.argmax(axis=1)
        last[n : len(total)] = best[n:]
        if not n:
            break
        total, best = total[:n], best[:n]
        switched = total[np.arange(n), best][:, None] - penalty
        stay = total >= switched
        stays.append(stay)
        bests.append(best)
        total = np.where(stay, total, switched) + scores[starts[:n] + t]
    for t in range(steps - 1, -1, -1):
        n = active[t]
        state = last[:n]
        labels[starts[:n] + t] = state
        if t:
            last[:n] = np.where(stays[t - 1][np.arange(n), state], state, bests[t - 1])
    return labels


class Spans(NamedTuple):
    """Stretches of words in one language: their text, first and last character, language and letters."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lang: np.ndarray
    letters: np.ndarray


def _spans(data: np.ndarray, offsets: np.ndarray, model: LanguageModel, penalty: float, own: slice | None = None) -> Spans:
    """The spans of the texts at ``offsets`` in ``data``; with ``own``, of the words that begin in these bytes."""
    words = hash_words(data, offsets, letters=True)
    labels = best_labels_in_pieces(word_scores(words, model), words.bounds, penalty)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    first, last = words.first, words.last
    if own:
        inside = (first >= own.start) & (first < own.stop)
        labels, text, first, last = labels[inside], text[inside], first[inside], last[inside]
    new = np.ones(len(labels) + 1, dtype=bool)
    new[1:-1] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
    at, to = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    letters = np.concatenate([[0], np.cumsum(last - first + 1)])
    chars = np.cumsum((data & 0xC0) != 0x80) - 1
    base = np.concatenate([[-1], chars])[offsets[:-1]] + 1
    if not len(labels):
        at = to = at[:0]
    return Spans(
        text[at], chars[first[at]] - base[text[at]], chars[last[to]] - base[text[at]], labels[at], letters[to + 1] - letters[at]
    )


def _between_words(data: np.ndarray, at: int) -> int:
    """The next place from ``at`` where a cut parts no word, or else no character."""
    if at >= len(data):
        return len(data)
    near = data[at : at + CONTEXT_BYTES]
    gaps = np.flatnonzero(near <= 0x20)
    return at + int(gaps[0] if len(gaps) else np.flatnonzero(np.append(near[:4] & 0xC0, 0) != 0x80)[0])


def _long_text_spans(data: np.ndarray, model: LanguageModel, penalty: float) -> Spans:
    """The spans of one text that is read piece by piece."""
    parts, begin, chars = [], 0, 0
    while begin < len(data):
        end = _between_words(data, begin + BLOCK_BYTES)
        # A cut inside an endless word makes two words of it, so nothing is read beyond such a cut.
        low, high = begin, end
        if begin and data[begin] <= 0x20:
            low = min(_between_words(data, begin - CONTEXT_BYTES), begin)
        if end < len(data) and data[end] <= 0x20:
            high = _between_words(data, end + CONTEXT_BYTES)
        piece = data[low:high]
        spans = _spans(piece, np.array([0, len(piece)]), model, penalty, slice(begin - low, end - low))
        before = chars - int(np.count_nonzero((data[low:begin] & 0xC0) != 0x80))
        parts.append(spans._replace(first=spans.first + before, last=spans.last + before))
        chars += int(np.count_nonzero((data[begin:end] & 0xC0) != 0x80))
        begin = end
    text, first, last, lang, letters = (np.concatenate(x) for x in zip(*parts))
    new = np.flatnonzero(np.diff(lang, prepend=-1))
    if not len(new):
        return Spans(text, first, last, lang, letters)
    return Spans(text[new], first[new], last[np.append(new[1:], len(lang)) - 1], lang[new], np.add.reduceat(letters, new))


def label_languages(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred``, ``score`` and ``spans``.

    Spans give the first and last character of a stretch in one language.
    With an empty model every text is ``und``.
    """
    names, n_langs = np.array([*model.langs, UNDETERMINED], dtype=object), len(model.langs)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                n = end - row
                lettered = batch["_lettered"].slice(row, n).to_numpy(zero_copy_only=False)
                if not n_langs:
                    spans = Spans(*[np.zeros(0, dtype=np.int64)] * 5)
                elif len(data) > 2 * BLOCK_BYTES:
                    spans = _long_text_spans(data, model, penalty)
                else:
                    spans = _spans(data, offsets, model, penalty)
                letters = np.bincount(spans.text * n_langs + spans.lang, spans.letters, n * n_langs).reshape(n, -1)
                sure = lettered & (letters.sum(axis=1) > 0)
                best, share = np.full(n, n_langs), np.zeros(n)
                if n_langs:
                    best = np.where(sure, letters.argmax(axis=1), best)
                    share = np.where(sure, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1), 0.0)
                struct = pa.StructArray.from_arrays(
                    [
                        pa.array(spans.first, pa.int32()),
                        pa.array(spans.last, pa.int32()),
                        pa.array(names[spans.lang], pa.string()),
                    ],
                    names=["first_char", "last_char", "lang"],
                )
                span_bounds = np.searchsorted(spans.text, np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        **{name: batch[name].slice(row, n) for name in keep},
                        "lang_pred": pa.array(names[best], pa.string()),
                        "score": pa.array(share, pa.float64()),
                        "spans": pa.ListArray.from_arrays(pa.array(span_bounds), struct),
                    }
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    read = docs.select(*keep, *{"text"}.difference(keep), lettered.alias("_lettered"))
    schema = StructType([*docs.select(*keep).schema.fields, *_LABELS.fields])
    return read.mapInArrow(returning_memory(label), schema)
