"""Finding benchmark passages in a training corpus.

A benchmark item stands for its windows of consecutive words. The corpus is
indexed slice by slice where it lies, each window is searched in each index,
and the words inside any occurrence form the spans to remove. The corpus is
never shuffled; the benchmark travels to it in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.text_index import TextIndex
from rowtide.llm.texts import map_texts
from rowtide.llm.words import NON_ALPHANUMERIC, split_words

WINDOW = 13
# Benchmark words that tasks hold at a time: about 100 MB with their windows.
BLOCK_WORDS = 1_000_000


class PhraseBlock:
    """The distinct windows of some benchmark items, in codes of their own vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.large_string()), NON_ALPHANUMERIC)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        self.ids = np.array([item for item, _ in items], object)
        counts = np.diff(words.bounds)
        item = np.repeat(np.arange(len(items)), counts)
        at = np.arange(len(codes))
        begins = (at + window <= words.bounds[1:][item]) | (at == words.bounds[:-1][item])
        at, item = at[begins], item[begins]
        length = np.minimum(counts[item], window)
        padded = np.r_[codes + 1, np.zeros(window, np.int64)]
        phrases = padded[at[:, None] + np.arange(window)] * (np.arange(window) < length[:, None])
        self.phrases, phrase = np.unique(phrases, axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        # Items of each window: those of window p are items[starts[p]:starts[p + 1]].
        pairs = np.unique(np.c_[phrase.ravel(), item], axis=0)
        self.items, self.starts = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.phrases) + 1))


def phrase_blocks(benchmark: DataFrame, window: int, item: str = "item_id",
                  text: str = "text") -> Iterator[PhraseBlock]:
    """The benchmark's windows, at most ``BLOCK_WORDS`` words and one item in memory at a time."""
    block: list[tuple[str, str]] = []
    words = 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text).cast("string"))
    for name, passage in rows.filter(F.col(text).isNotNull()).toLocalIterator():
        block.append((name, passage))
        words += len(passage) // 2 + 1
        if words >= BLOCK_WORDS:
            yield PhraseBlock(block, window)
            block, words = [], 0
    yield PhraseBlock(block, window)


def _occurrences(block: PhraseBlock, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(window, first word)`` of every occurrence of a window within one text."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(block.phrases):
        return none
    code = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    code = np.where(block.vocabulary[code] == hashes, code + 1, 0)
    # Only a run of benchmark words as long as the shortest window can hold one.
    known = code > 0
    opens, closes = known.copy(), known.copy()
    opens[1:] &= ~known[:-1]
    closes[:-1] &= ~known[1:]
    inner = bounds[(bounds > 0) & (bounds < len(code))]
    opens[inner], closes[inner - 1] = known[inner], known[inner - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = stop - start >= block.lengths.min()
    start, size = start[long], (stop - start)[long]
    if not len(start):
        return none
    # The runs one after another, with a place for the 0 that ends each.
    first = np.cumsum(size + 1) - size - 1
    word = np.repeat(start - first, size + 1) + np.arange((size + 1).sum())
    text = np.r_[code, 0][np.minimum(word, len(code))]
    text[first + size] = 0
    phrase, place = TextIndex(text).find(block.phrases, block.lengths)
    return phrase, word[place]


def _spans(hit: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of hit words as ``(text, first, end)``, counted within each text."""
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    inner = bounds[(bounds > 0) & (bounds < len(hit))]
    opens[inner], closes[inner - 1] = hit[inner], hit[inner - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    return text, start - bounds[text], stop - bounds[text]


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """``values``, sorted by row, as one list for each of ``n`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


FIELDS = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def _searcher(block):
    def search(texts: pa.Array, spans: pa.Array | None = None, items: pa.Array | None = None) -> list[pa.Array]:
        phrases, n = block.value, len(texts)
        words = split_words(texts, NON_ALPHANUMERIC)
        phrase, first = _occurrences(phrases, words.hashes, words.bounds)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + phrases.lengths[phrase], -1)
        text = np.searchsorted(words.bounds, first, "right") - 1
        found = np.unique(np.c_[text, phrase], axis=0)
        times = phrases.starts[found[:, 1] + 1] - phrases.starts[found[:, 1]]
        at = np.repeat(phrases.starts[found[:, 1]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        named = {*zip(np.repeat(found[:, 0], times).tolist(), phrases.ids[phrases.items[at]].tolist(), strict=True)}
        if spans is not None:
            rows = np.repeat(np.arange(n), spans.value_lengths().to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            np.add.at(edge, words.bounds[rows] + flat.field("start").to_numpy(), 1)
            np.add.at(edge, words.bounds[rows] + flat.field("stop").to_numpy(), -1)
            rows = np.repeat(np.arange(n), items.value_lengths().to_numpy(zero_copy_only=False))
            named |= {*zip(rows.tolist(), items.flatten().to_pylist(), strict=True)}
        row, start, stop = _spans(np.cumsum(edge[:-1]) > 0, words.bounds)
        pairs = sorted(named)
        return [pa.array(np.diff(words.bounds), pa.int64()),
                _lists(row, pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"]), n),
                _lists(np.array([r for r, _ in pairs], np.int64), pa.array([i for _, i in pairs], pa.string()), n)]
    return search


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      carry: list[str] | None = None) -> DataFrame:
    """For each row of ``docs``: ``row``, ``n_words``, ``spans`` and ``items``.

    A word is a run of letters, digits and non-ASCII characters, A-Z read as
    a-z. An item of fewer than ``window`` words is one window. ``spans`` are
    the merged ranges of words inside occurrences, and ``items`` the sorted ids
    of the items that occur. Null and empty texts have no words; a benchmark
    without words occurs nowhere. An item without an id has an empty one.
    ``row`` holds the columns ``carry``, or all of them.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for block in phrase_blocks(benchmark, window):
        search = _searcher(context.broadcast(block))
        if found is None:
            found = map_texts(docs, search, FIELDS, carry=[*carry, "text"] if carry else None)
        else:
            found = map_texts(found.select("row", F.col("row.text").alias("text"), "spans", "items"),
                              search, FIELDS, carry=["row"], also=["spans", "items"]).select(
                                  F.col("row.row").alias("row"), "n_words", "spans", "items")
    return found


def hit_words() -> Column:
    """The number of words inside the spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])


def is_contaminated() -> Column:
    """True where benchmark passages make up a twentieth of the words or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that consist of benchmark passages to a twentieth or more."""
    return benchmark_overlap(docs, benchmark).filter(~is_contaminated()).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), carry=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
