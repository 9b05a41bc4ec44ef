"""Finding toxic texts with a support vector machine on a gapped string kernel.

Two words are alike when they share letter triples in the same order, with
other letters between them or not; a triple counts less the wider it is spread.
So an insult stays close to its spellings with letters inserted, dropped or
spaced out. The machine learns from labelled texts, each of which is as toxic
as its most toxic word, and sees a word through its likeness to some landmark
words. What it has learnt folds into one weight per letter triple, so scoring a
text takes one pass over its distinct words.
"""

from __future__ import annotations

import functools
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.labelled import fold, learnt
from rowtide.llm.texts import map_texts
from rowtide.llm.words import WHITESPACE, Words, mix, split_words, text_slices

TRAINING_ROWS = 8000
SPREAD = 8
DECAY = 0.7
# Words that others are compared with: those typical of toxic texts, and frequent ones.
TELLING, FREQUENT = 64, 32
# Words that take part in training: so many of the most telling, and of the most frequent.
TRAINING_WORDS = 8000
# Words compared with the landmarks at a time.
BLOCK_WORDS = 500
# Letter pairs after the first: (distance of the second, distance of the third).
_STEPS = [(a, b) for b in range(2, SPREAD + 1) for a in range(1, b)]
_LETTERS = 27

# Left out: ASCII characters but letters and digits, as in "i.d.i.o.t", and all bytes of a character but its first.
_SKIPPED = np.array([b < 192 and not (b < 128 and chr(b).isalnum()) for b in range(256)])


@functools.cache
def _codes() -> np.ndarray:
    """The letter code of each code point: 1 to 26 for a-z, in either case and with any accent.

    Letters of other scripts are hashed to the same codes; all else only takes up space.
    """
    base = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        if chr(point).isalpha():
            letter = chr(point).lower()
            plain = unicodedata.normalize("NFKD", letter)
            base[point] = ord(letter[0] if any(not unicodedata.combining(c) for c in plain[1:]) else plain[0])
    hashed = (mix(base) % np.uint64(_LETTERS - 1)).astype(np.int32) + 1
    latin = (base >= 97) & (base < 123)
    return np.where(latin, base.astype(np.int32) - 96, np.where(base > 0, hashed, 0)).astype(np.int32)


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that begin at ``at``."""
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 192)
    first = points[wide]
    one, two, three = (data[np.minimum(at[wide] + k, len(data) - 1)].astype(np.int32) & 63 for k in (1, 2, 3))
    points[wide] = np.where(first < 224, (first & 31) << 6 | one, np.where(
        first < 240, (first & 15) << 12 | one << 6 | two, (first & 7) << 18 | one << 12 | two << 6 | three))
    return points


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all words in one row, each followed by empty places; where words begin, and their lengths."""
    size = ends - starts
    word = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(word)) + np.repeat(starts - np.cumsum(size) + size, size)
    used = ~_SKIPPED[data[at]]
    word, code = word[used], _codes()[_code_points(data, at[used])]
    length = np.bincount(word, minlength=len(size))
    begins = np.cumsum(length + SPREAD) - length - SPREAD
    row = np.zeros(int((length + SPREAD).sum()) + SPREAD, np.int32)
    row[begins[word] + np.arange(len(word)) - (np.cumsum(length) - length)[word]] = code
    return row, begins, length


def _norms(length: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector if all its triples differ."""
    squares = sum(DECAY ** (2 * b) * np.maximum(length - b, 0) for _, b in _STEPS)
    return np.sqrt(np.maximum(squares, DECAY ** 4))


def word_likeness(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word, the weighted sum of its letter triples, over the word's norm.

    ``weights`` has a row for each triple of letters, 0 for those with an empty place.
    """
    if not len(starts):
        return np.zeros((0, *weights.shape[1:]), np.float32)
    row, begins, length = _letters(data, starts, ends)
    n = len(row) - SPREAD
    total = np.zeros((n, *weights.shape[1:]), np.float32)
    first = row[:n] * (_LETTERS * _LETTERS)
    seconds = [first + row[a:n + a] * _LETTERS for a in range(1, SPREAD)]
    for a, b in _STEPS:
        total += np.float32(DECAY ** b) * weights[seconds[a - 1] + row[b:n + b]]
    sums = np.add.reduceat(total, begins, axis=0)
    return sums / _norms(length).astype(np.float32).reshape(-1, *[1] * (weights.ndim - 1))


def _triple_vectors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The normed feature vectors of a few words, one column each."""
    row, begins, length = _letters(data, starts, ends)
    word = np.repeat(np.arange(len(begins)), length + SPREAD)
    vectors = np.zeros((_LETTERS ** 3, len(begins)), np.float32)
    n = len(word)
    for a, b in _STEPS:
        triple = (row[:n] * _LETTERS + row[a:n + a]) * _LETTERS + row[b:n + b]
        whole = (row[:n] > 0) & (row[a:n + a] > 0) & (row[b:n + b] > 0)
        np.add.at(vectors, (triple[whole], word[whole]), DECAY ** b)
    return vectors / _norms(length)


class ToxicityModel(NamedTuple):
    """Weights of letter triples; ``slope`` and ``offset`` turn a text's highest word score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of being toxic; a text without words has that of a harmless one."""
        words = split_words(texts, WHITESPACE, join_letters=True)
        _, one, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        scores = word_likeness(words.data, words.starts[one], words.ends[one], self.weights)
        return _probability(self.slope * _highest(scores[word], words.bounds) + self.offset)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _highest(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The highest value of each text, and 0 at least."""
    high = np.zeros(len(bounds) - 1)
    full = np.diff(bounds) > 0
    if full.any():
        high[full] = np.maximum(np.maximum.reduceat(values, bounds[:-1][full]), 0)
    return high


def _machine(features: np.ndarray, target: np.ndarray, penalty: float = 2e-4) -> np.ndarray:
    """The plane of least squared hinge loss, both classes with equal weight; the last feature is 1."""
    share = np.where(target > 0, 0.5 / max((target > 0).sum(), 1), 0.5 / max((target < 0).sum(), 1))
    plane = np.zeros(features.shape[1])
    for turn in range(50):
        inside = target * (features @ plane) < 1
        near = features[inside] * share[inside][:, None]
        better = np.linalg.solve(near.T @ features[inside] + penalty * np.eye(len(plane)), near.T @ target[inside])
        if np.allclose(better, plane, atol=1e-6):
            break
        plane = (plane + better) / 2 if turn > 20 else better
    return plane


def _platt(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``(value, label)``, by Newton steps."""
    x = np.c_[value, np.ones(len(value))]
    line = np.array([0.0, np.log((label.sum() + 1) / (len(label) - label.sum() + 1))])
    for _ in range(50):
        p = _probability(x @ line)
        slope = x.T @ (label - p) - 1e-3 * line
        line = line + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def _distinct_words(texts: pa.Array) -> Words:
    """The words of all texts, once for each text that they stand in."""
    parts = []
    for at, to in text_slices(texts, 1 << 20):
        words = split_words(texts[at:to], WHITESPACE, join_letters=True)
        text = np.repeat(np.arange(to - at, dtype=np.uint64), np.diff(words.bounds))
        first = np.sort(np.unique(words.hashes ^ mix(text + np.uint64(1)), return_index=True)[1])
        parts.append(Words(words.data, words.starts[first], words.ends[first], words.hashes[first],
                           np.searchsorted(first, words.bounds)))
    bytes_before = np.cumsum([0, *(len(p.data) for p in parts)])
    words_before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    return Words(np.concatenate([p.data for p in parts]),
                 np.concatenate([p.starts + b for p, b in zip(parts, bytes_before)]),
                 np.concatenate([p.ends + b for p, b in zip(parts, bytes_before)]),
                 np.concatenate([p.hashes for p in parts]),
                 np.r_[0, np.concatenate([p.bounds[1:] + w for p, w in zip(parts, words_before)])])


def train_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the machine to texts with labels 0 and 1; with one class only, all texts score its share."""
    harmless = ToxicityModel(np.zeros(_LETTERS ** 3, np.float32), 0.0,
                             float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 50))))
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return harmless
    words = _distinct_words(texts)
    _, one, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    word = word.astype(np.int32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.bounds))
    data, starts, ends = words.data, words.starts[one], words.ends[one]
    del words, one  # one entry for each word of each text: the largest part of the memory
    seen = np.bincount(word, minlength=len(starts))
    common = seen >= 3
    toxic = np.bincount(word, labels[text], len(starts))
    share = labels.mean()
    # How far a word's toxic texts exceed chance, in standard deviations; rare words count as uncertain.
    excess = np.where(common, (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 3), -np.inf)
    if common.sum() < 4:
        return harmless

    telling = np.argsort(-excess, kind="stable")[:TELLING]
    plain = np.argsort(-np.where(common & (excess < 1), seen, 0), kind="stable")[:FREQUENT]
    marks = np.unique(np.r_[telling, plain])
    marks = marks[common[marks]]
    vectors = _triple_vectors(data, starts[marks], ends[marks])
    values, axes = np.linalg.eigh((vectors.T @ vectors).astype(float))
    large = values > 1e-3 * values.max()
    spread = vectors @ (axes[:, large] / np.sqrt(values[large]))

    kept = np.unique(np.r_[np.argsort(-excess, kind="stable")[:TRAINING_WORDS],
                           np.argsort(-seen, kind="stable")[:TRAINING_WORDS]])
    kept = kept[common[kept]]
    landmarks = spread.astype(np.float32)
    features = np.concatenate([word_likeness(data, starts[part], ends[part], landmarks)
                               for part in np.array_split(kept, len(kept) // BLOCK_WORDS + 1)])
    features = np.c_[features, np.ones(len(kept), np.float32)].astype(float)
    place = np.full(len(starts), -1, np.int32)
    place[kept] = np.arange(len(kept))
    known = place[word] >= 0
    text, word = text[known], place[word[known]]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    full = np.flatnonzero(np.diff(bounds))
    target = np.where(labels[full] > 0, 1, -1)
    value = excess[kept]
    for _ in range(5):
        # Each text is represented by its most toxic word so far.
        order = np.lexsort((value[word], text))
        top = word[order[bounds[full + 1] - 1]]
        plane = _machine(features[top], target)
        value = features @ plane
    weights = (spread @ plane[:-1]).astype(np.float32)
    highest = _highest(value[word] - plane[-1], bounds)
    return ToxicityModel(weights, *_platt(highest, labels.astype(float)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                    carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all) and ``score``, the text's probability of being toxic.

    The model learns from at most ``rows`` of the documents in ``labels``
    (``doc_id``, ``toxic``). Without labelled documents all texts score near 0.
    """
    learned = learnt(docs, labels, "toxic", rows, lambda texts, known: train_toxicity(texts, known.to_numpy(zero_copy_only=False)))
    model = docs.sparkSession.sparkContext.broadcast(learned)
    return map_texts(docs, lambda part: [pa.array(model.value.score(part), pa.float64())], "score double", carry)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not."""
    return toxicity_scores(docs, labels).filter("score < 0.5").select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold("doc_id", 5) != 0)
    return toxicity_scores(docs, labels, carry=["doc_id"]).select(
        "row.doc_id", (fold("row.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
