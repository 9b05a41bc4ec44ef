"""Dropping lines that many documents repeat, such as menus and notices.

The index of lines is a set of sorted runs, each with the hashes of its lines,
in how many documents they stand and the last of these. Documents come in
batches from the highest id down. A batch leaves out lines that the runs have
already settled (repeated often enough, their last document known) and adds the
rest as a run of its own; two runs of one level are merged into one of the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import stored

BATCHES = 4
SPACES = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_ID = -(1 << 63)
LINE = ["line_a", "line_b"]


def _split(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() also changes letters outside ASCII, so it serves for pure ASCII only.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def _hashed(line: Column) -> Column:
    key = _line_key(line)
    return F.struct(F.xxhash64(key).alias("line_a"), F.hash(key).alias("line_b"))


def _counts(line: Column, min_length: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(SPACES))) >= min_length


def _distinct_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``(line_a, line_b, id)``: each row's long lines, once each."""
    lines = F.filter(_split("text"), lambda line: _counts(line, min_length))
    return (docs.filter(F.char_length("text") >= min_length)
            .select("id", F.explode(F.array_distinct(F.transform(lines, _hashed))).alias("line"))
            .select("line.*", "id"))


def _placed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``(line_a, line_b, place, id, text_key)``: every long line and its place in the text, from 1."""
    return (docs.filter(F.char_length("text") >= min_length)
            .select("id", "text_key", F.posexplode(_split("text")).alias("at", "line"))
            .filter(_counts(F.col("line"), min_length))
            .select(_hashed(F.col("line")).alias("hashed"), (F.col("at") + 1).alias("place"), "id", "text_key")
            .select("hashed.*", "place", "id", "text_key"))


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*LINE).agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))


def repeated_lines(docs: DataFrame, min_docs: int, min_length: int, batches: int = BATCHES) -> DataFrame:
    """``(line_a, line_b, n_docs, last_id)`` of lines found in ``min_docs`` documents or more.

    ``docs`` has ``id`` (not null) and ``text``; ``n_docs`` stops counting once a line is settled.
    """
    cuts = docs.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted({int(x) for x in cuts}, reverse=True), None]
    levels: list[list[DataFrame]] = [[]]
    for above, below in zip(edges[1:], edges[:-1], strict=True):
        batch = docs
        if above is not None:
            batch = batch.filter(F.col("id") >= above)
        if below is not None:
            batch = batch.filter(F.col("id") < below)
        own = _distinct_lines(batch, min_length).groupBy(*LINE).agg(
            F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        for run in (run for level in levels for run in level):
            own = own.join(run.filter(F.col("n_docs") >= min_docs), LINE, "left_anti")
        levels[0].append(stored(own.sortWithinPartitions(*LINE), "line-run"))
        for k, level in enumerate(levels):
            if len(level) == 2:
                if k + 1 == len(levels):
                    levels.append([])
                levels[k + 1].append(stored(_merged(level).sortWithinPartitions(*LINE), "line-run"))
                level.clear()
    return _merged([run for level in levels for run in level]).filter(F.col("n_docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line of at least ``min_length`` characters, apart from white space at its
    ends, that stands in ``min_docs`` rows or more stays only in the one with
    the highest ``doc_id``; case of A-Z doesn't matter. A null or empty text is
    one empty line. A missing id counts as lower than all others, and rows with
    equal ids keep or lose a line together. Other columns are not read.
    """
    # Equal texts under one id lose the same lines, so id and hash of the text name the row.
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    repeated = repeated_lines(rows, min_docs, min_length)
    dropped = (_placed_lines(rows, min_length).join(repeated, LINE)
               .filter("id <> last_id").groupBy("id", "text_key").agg(F.collect_set("place").alias("places")))
    lines = _split("text")
    kept = F.when(F.col("places").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(lines)), "places"), lambda place: F.get(lines, place - 1)), "\n"))
    return (rows.join(dropped, ["id", "text_key"], "left")
            .select("doc_id", F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept_text")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many are repeated elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
