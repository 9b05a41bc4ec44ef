"""Scoring text quality with boosted trees over statistics of the text.

A text is described by a few dozen numbers: how much of it is letters, digits,
marks or white space, how long its words and lines are, and how often they
repeat. Trees are grown on histograms of these numbers, one after another, each
on the errors of those before. All trees have one depth and lie in flat arrays,
so a whole slice of texts walks down a tree in a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.labelled import fold, labelled_sample
from rowtide.llm.texts import map_texts
from rowtide.llm.words import WHITESPACE, mix, split_words, text_slices, utf8

TRAINING_ROWS = 8000
TREES, DEPTH, RATE = 80, 4, 0.1
HISTOGRAM_BINS = 64

_KINDS = ["other", "lower", "upper", "digit", "space", "newline", "stop", "comma", "bar", "bracket", "quote", "mark",
          "slash", "non_ascii"]
_KIND = np.zeros(256, np.uint8)
for _kind, _members in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t\r\v\f",
                        "newline": b"\n", "stop": b".!?", "comma": b",;:", "bar": b"|", "bracket": b"()[]{}<>",
                        "quote": b"\"'`", "mark": b"#$%&*+-=@^_~", "slash": b"/\\", "non_ascii": range(128, 256)}.items():
    _KIND[list(_members)] = _KINDS.index(_kind)
_LINE_ENDS = np.zeros(256, bool)
_LINE_ENDS[10] = True


def _repeats(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """For each text, the share of its words or lines that stand earlier in it."""
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    total = np.bincount(text, minlength=n)
    return 1 - np.bincount(text[first], minlength=n) / np.maximum(total, 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; empty and null texts have zeros."""
    n = len(texts)
    words, lines = split_words(texts, WHITESPACE), split_words(texts, _LINE_ENDS)
    data = words.data
    columns = []
    for part in (words, lines):
        text = np.repeat(np.arange(n), np.diff(part.bounds))
        length = (part.ends - part.starts).astype(float)
        count = np.bincount(text, minlength=n)
        mean = np.bincount(text, length, n) / np.maximum(count, 1)
        spread = np.bincount(text, length ** 2, n) / np.maximum(count, 1) - mean ** 2
        columns += [np.log1p(count), mean, np.sqrt(np.maximum(spread, 0)), _repeats(part.hashes, text, n)]
    place = np.repeat(np.arange(n) * len(_KINDS), np.diff(utf8(texts)[1]))
    kinds = np.bincount(place + _KIND[data], minlength=n * len(_KINDS)).reshape(n, -1)
    columns += [*(kinds / np.maximum(kinds.sum(axis=1), 1)[:, None]).T]
    short = (words.ends - words.starts <= 3).astype(float)
    count = np.diff(words.bounds)
    columns.append(np.bincount(np.repeat(np.arange(n), count), short, n) / np.maximum(count, 1))
    return np.stack(columns, axis=1)


class Trees(NamedTuple):
    """Complete trees: the feature and limit of each inner node, and a value for each leaf."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        total = np.full(len(statistics), self.start)
        rows = np.arange(len(statistics))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(statistics), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (statistics[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray,
                 weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the last bin on the left that lower the loss most."""
    gains = []
    for column in bins.T:
        key = node * HISTOGRAM_BINS + column
        g = np.bincount(key, slope, nodes * HISTOGRAM_BINS).reshape(nodes, -1).cumsum(axis=1)
        h = np.bincount(key, weight, nodes * HISTOGRAM_BINS).reshape(nodes, -1).cumsum(axis=1)
        right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
        gain = g ** 2 / (h + 1) + right_g ** 2 / (right_h + 1)
        gains.append(np.where((h > 2) & (right_h > 2), gain, 0))
    best = np.stack(gains, axis=1).reshape(nodes, -1).argmax(axis=1)
    return best // HISTOGRAM_BINS, best % HISTOGRAM_BINS


def grow_trees(statistics: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit the trees to labels 0 and 1; without both classes, every text gets their share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    empty = Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    if not len(labels) or labels.min() == labels.max():
        return empty
    limits = np.quantile(statistics, np.arange(1, HISTOGRAM_BINS) / HISTOGRAM_BINS, axis=0)
    bins = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits.T, statistics.T, strict=True)], axis=1)
    limits = np.vstack([limits, np.full(limits.shape[1], np.inf)])
    total = np.full(len(labels), start)
    grown = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        feature, limit = np.zeros(inner, int), np.zeros(inner)
        node = np.zeros(len(labels), int)
        for depth in range(DEPTH):
            nodes, first = 2 ** depth, 2 ** depth - 1
            split_on, last = _best_splits(bins, node, nodes, slope, weight)
            feature[first:first + nodes], limit[first:first + nodes] = split_on, limits[last, split_on]
            node = 2 * node + (bins[np.arange(len(labels)), split_on[node]] > last[node])
        leaf = RATE * np.bincount(node, slope, inner + 1) / (np.bincount(node, weight, inner + 1) + 1)
        total += leaf[node]
        grown.append((feature, limit, leaf))
    return Trees(*map(np.array, zip(*grown, strict=True)), start)


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all) and ``score``, the probability that a text is of good quality.

    The trees learn from at most ``rows`` of the documents in ``labels`` (``doc_id``, ``quality``).
    A text's score depends on that text only; a null text counts as empty, and repeated rows score alike.
    """
    texts, known = labelled_sample(docs, labels, "quality", rows)
    parts = [text_statistics(texts[a:b]) for a, b in text_slices(texts)]
    statistics = np.concatenate(parts) if parts else np.zeros((0, 1))
    model = docs.sparkSession.sparkContext.broadcast(
        grow_trees(statistics, known.to_numpy(zero_copy_only=False).astype(float)))
    return map_texts(docs, lambda part: [pa.array(model.value.probability(text_statistics(part)), pa.float64())],
                     "score double", carry)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold("doc_id", 5) != 0)
    return quality_scores(docs, labels, carry=["doc_id"]).select(
        "row.doc_id", (fold("row.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
