"""Finding exact copies of texts through an extendible hash index.

The index has one entry for each distinct text, found by the text's hash. A
directory maps the leading bits of the hash to buckets; where a bucket would
hold too many entries the directory looks at one bit more, so buckets stay of
one size however large the corpus. Texts that share a hash form a chain whose
members are told apart by their bytes. The entries lie in shared files, sorted
by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import stored

BUCKET_ENTRIES = 100_000
# The directory has 2 to this power places at most.
MAX_DEPTH = 16


def _plain(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _place() -> Column:
    return F.shiftrightunsigned("hash", 64 - MAX_DEPTH)


def bucket_directory(hashes: DataFrame, entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(place, bucket)``: the bucket for each value of a hash's leading bits.

    A bucket covers the fewest leading bits with which it has ``entries`` distinct hashes at most.
    """
    filled = hashes.select("hash").distinct().groupBy(_place().alias("place")).agg(F.count("*").alias("n"))
    tried = filled.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))).withColumn(
        "prefix", F.expr(f"shiftright(place, {MAX_DEPTH} - depth)"))
    sizes = tried.groupBy("depth", "prefix").agg(F.sum("n").alias("total"))
    fits = tried.join(sizes, ["depth", "prefix"]).filter((F.col("total") <= entries) | (F.col("depth") == MAX_DEPTH))
    return fits.groupBy("place").agg(F.min(F.struct("depth", "prefix")).alias("found")).select(
        "place", F.expr(f"shiftleft(found.prefix, {MAX_DEPTH} - found.depth)").alias("bucket"))


def exact_duplicates(docs: DataFrame, entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    Texts are equal when they are the same apart from the length and kind of
    white space; null and empty texts are equal. The row with the smallest
    ``doc_id`` of equal texts stays. Rows that repeat that id all stay, and so
    do copies without any id. Only ``doc_id`` and ``text`` are read.
    """
    plain = docs.select("doc_id", _plain(F.col("text")).alias("plain")).withColumn("hash", F.xxhash64("plain"))
    rows = stored(plain.select("doc_id", "hash", F.sha2("plain", 256).alias("text_sha256")), "text-hashes")
    # One row a place: 65,536 at most.
    directory = F.broadcast(stored(bucket_directory(rows, entries), "directory"))
    chains = (plain.withColumn("place", _place()).join(directory, "place").groupBy("bucket", "hash", "plain")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("bucket", "hash", F.sha2("plain", 256).alias("text_sha256"), "keep_id", "group_size"))
    index = stored(chains.sortWithinPartitions("bucket", "hash"), "text-index")
    return (rows.withColumn("place", _place()).join(directory, "place")
            .join(index, ["bucket", "hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
