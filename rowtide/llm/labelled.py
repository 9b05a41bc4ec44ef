"""Labelled documents to train text classifiers on: fixed folds and bounded samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The row's fold, 0 to ``folds`` - 1, from the checksum of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def _sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    # At most ``rows`` ids travel to the tasks.
    return (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def _texts_and_labels(sample: pa.Table) -> tuple[pa.Array, pa.Array]:
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = sample.column("text").cast(pa.large_string()).combine_chunks()
    return texts, sample.column("label").combine_chunks()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, pa.Array]:
    """Texts and labels (0 or 1) of at most ``rows`` labelled documents, chosen by a hash of their id."""
    return _texts_and_labels(_sample(docs, labels, label, rows).toArrow())


def learnt(docs: DataFrame, labels: DataFrame, label: str, rows: int, train: Callable[[pa.Array, pa.Array], Any]) -> Any:
    """What ``train`` makes of the texts and labels of :func:`labelled_sample`.

    It runs in a task, so the driver holds neither texts nor what training needs, only the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            model = train(*_texts_and_labels(pa.Table.from_batches(parts)))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # ``rows`` texts at most, however many documents there are.
    found = _sample(docs, labels, label, rows).repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else train(pa.array([], pa.large_string()), pa.array([], pa.int32()))
