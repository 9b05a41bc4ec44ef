"""Cutting a corpus into shards that all have the corpus's own mixture of sources.

Rows are shuffled by seed and ranked within their source. A row's rank divided
by its source's size says how far through the source it stands; in the order of
these fractions the sources interleave in proportion, so any stretch of it has
the mixture of the whole. Equal stretches become the shards. A corpus that has
been mixed to target weights keeps its order instead: each source's rows are ranked
in it and dealt out in turn, so every shard has its part of each source and follows
the weights from its first row to its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.ranks import row_hash, running_total, shuffled_position

# Shuffles the rows without a place in the mixture, and the sources.
UNMIXED_SEED = 29


def stratified_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source",
                      seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Shard sizes differ by one row at most, and so does each source's share of a
    shard from its proportion, up to rounding. Rows without a source form one
    source; repeated rows each get a place. Columns of ``docs`` named ``shard``
    or ``slot`` are replaced.
    """
    one = F.lit(1).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        shuffled_position(seed, key).alias("position"))
    ranked = running_total(rows, "stratum", "position", one, [row_hash(rows)])
    through = ranked.select(
        "row", "stratum", F.lit(0).alias("corpus"), ((F.col("before") + 0.5) / F.col("total")).alias("fraction"))
    placed = running_total(through, "corpus", "fraction", one, [F.col("stratum")])
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(({shards} * before div total) * total + {shards - 1}) div {shards}")
    return placed.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")],
        shard.cast("int").alias("shard"), (F.col("before") - first).alias("slot"))


def mixed_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: each source's rows are ranked by ``mix_slot`` and ``mix_offset`` and dealt out.

    Shard sizes differ by one row at most, and so does each source's number of rows
    in them. A shard's rows are in mixed order; rows without a ``mix_slot`` come last.
    The columns of the mixture are left out of the result.
    """
    one = F.lit(1).cast("long")
    end = (docs.agg(F.max("mix_slot")).first()[0] or 0) + 1.0
    turn = F.coalesce(F.col("mix_slot") / end, shuffled_position(UNMIXED_SEED, key))
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce("mix_offset", F.lit(0)).alias("offset"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("=")).alias("stratum"),
        ((turn + F.col("mix_slot").isNull().cast("int")) / 2).alias("position"))
    ties = [F.col("offset"), row_hash(rows)]
    ranked = running_total(rows, "stratum", "position", one, ties).withColumnRenamed("before", "rank").drop("total")
    # One row a source: where dealing goes on after the sources before it.
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("rows"))
    begins = running_total(sizes.select("*", F.lit(0).alias("corpus"), shuffled_position(UNMIXED_SEED, "stratum").alias("position")),
                           "corpus", "position", F.col("rows"), [F.col("stratum")]).select("stratum", F.col("before").alias("dealt"))
    dealt = ranked.join(begins, "stratum").withColumn("shard", ((F.col("dealt") + F.col("rank")) % shards).cast("int"))
    placed = running_total(dealt, "shard", "position", one, [*ties, F.col("stratum"), F.col("rank")])
    left_out = ("shard", "slot", "mix_slot", "mix_offset", "on_target")
    return placed.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in left_out], "shard", F.col("before").alias("slot"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among eight shards of equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return stratified_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
