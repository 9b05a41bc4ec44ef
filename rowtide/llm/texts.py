"""Running a function of texts over a table, in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.words import text_slices


def map_texts(docs: DataFrame, function: Callable[..., list[pa.Array]], fields: str,
              carry: list[str] | None = None, text: str = "text", also: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all) and the columns ``fields`` that ``function`` makes of each text.

    ``function`` gets the texts of a slice, and the columns ``also`` after them,
    and returns one array for each field. As the row stays a column of its own,
    no name in ``docs`` can clash with a field.
    """
    also = also or []
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(text).cast("string").alias("text"), *also)
    made = T._parse_datatype_string(fields)
    schema = T.StructType([rows.schema["row"], *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1)):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *function(*part.columns[1:])], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)
