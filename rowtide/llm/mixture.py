"""Interleaving sources so that every stretch of the corpus keeps to target weights.

Each source is a queue of slots of equal size. The sources are the leaves of a
binary tree, and where two branches meet, their slots merge in proportion to
their weights, each branch half a slot from its share at most. So a slot's place
in the corpus follows by whole-number arithmetic from its number in its queue,
and no source strays further from its weight the longer the corpus gets. The
tree is a table of one row a source; any number of sources has a place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.ranks import row_hash, running_total, shuffled_position
from rowtide.session import stored

BLOCK_BYTES = 1 << 18
# Merging leaves a source little more than one slot from its weight, so within a block.
SLOT_BYTES = BLOCK_BYTES // 2
# Weights are whole parts of this total: small enough for products of two weights to fit a long.
PARTS = 1 << 29
# Bits that tell the sources apart by their place in the running total of all parts.
LEVELS = 32
# Rows of one source are spread over so many keys when they look up its place in the tree.
SPREAD = 256

# The slot of the corpus for slot ``n`` of a queue: one merge after the other, from the leaf to the root.
_MERGED = ("aggregate(merges, {n}, (at, m) -> at div m.own * m.both"
           " + ((at % m.own * 2 + 1) * m.both - m.first) div (m.own * 2))")


def merge_tree(weights: DataFrame) -> DataFrame:
    """``(queue, merges)`` from ``(queue, weight)``: each source's way to the root of the tree.

    A merge has the parts of the source's ``own`` branch and of ``both``, and 1 in
    ``first`` for the branch that goes first on a tie. Weights must be above 0.
    """
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    parts = weights.select("queue", F.lit(0).alias("tree"), F.greatest(
        F.round(F.col("weight") / total * PARTS).cast("long"), F.lit(1).cast("long")).alias("parts"))
    # Heavy sources come first, so that branches which meet have much the same weight.
    placed = running_total(parts.withColumn("position", F.log2(2 * PARTS / F.col("parts")) / LEVELS),
                           "tree", "position", F.col("parts"), [F.col("queue")])
    code = F.floor((F.col("before") + F.col("parts") / 2) / F.col("total") * float(1 << LEVELS))
    steps = (placed.select("queue", "parts", code.alias("code"),
                           F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
             .select("queue", "parts", "level", F.expr("shiftright(code, level + 1)").alias("node"),
                     F.expr("shiftright(code, level) % 2").alias("side")))
    nodes = steps.groupBy("level", "node").agg(
        F.sum(F.expr("if(side = 0, parts, 0L)")).alias("left"), F.sum(F.expr("if(side = 1, parts, 0L)")).alias("right"))
    ways = steps.join(nodes.filter("left > 0 and right > 0"), ["level", "node"]).groupBy("queue").agg(
        F.sort_array(F.collect_list(F.expr(
            "struct(level, if(side = 0, left, right) as own, left + right as both, 1 - side as first)"))).alias("merges"))
    # A source on its own meets no other.
    return parts.select("queue").join(ways, "queue", "left").withColumn(
        "merges", F.coalesce("merges", F.array().cast(ways.schema["merges"].dataType)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                key: str = "doc_id", source: str = "source", seed: int = 23) -> DataFrame:
    """``docs`` with ``mix_slot``, ``mix_offset`` and ``on_target``; reading by slot, then offset, gives the mixture.

    ``weights`` holds each source's target share of the bytes; sources that it
    doesn't name have none. Without it, a source's weight is its size to the
    power ``exponent``. A text belongs to the slot that it begins in.
    ``on_target`` is true until the first source has run out; after that the
    others go on in the same order, so no row is lost. Rows of sources without
    a weight come last, with a null slot. Null and empty sources are one.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("=")).alias("queue"),
        (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = stored(rows.groupBy("queue").agg(F.sum("size").alias("size")), "sources")
    if weights is None:
        named = sizes.select("queue", F.pow("size", F.lit(exponent)).alias("weight"))
    else:
        given = spark.createDataFrame([(f"={name}", float(w)) for name, w in weights.items() if w > 0],
                                      "queue string, weight double")
        named = given.join(sizes, "queue", "left_semi")
    last = F.expr(f"(size - 1) div {SLOT_BYTES}")
    tree = stored(merge_tree(named).join(sizes, "queue").select("queue", "merges", last.alias("last")), "mixture")
    # The slot in which each source's last text stands; the earliest ends the target mixture.
    end = tree.agg(F.min(F.expr(_MERGED.format(n="last")))).first()[0]

    queued = running_total(rows.withColumn("position", shuffled_position(seed, f"row.{key}")),
                           "queue", "position", F.col("size"), [row_hash(rows)])
    spread = tree.select("queue", "merges", F.explode(F.sequence(
        F.lit(0).cast("long"), F.least("last", F.lit(SPREAD - 1)))).alias("part"))
    placed = (queued.withColumn("n", F.expr(f"before div {SLOT_BYTES}")).withColumn("part", F.col("n") % SPREAD)
              .join(spread, ["queue", "part"], "left").withColumn("mix_slot", F.expr(_MERGED.format(n="n"))))
    added = ("mix_slot", "mix_offset", "on_target")
    return placed.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added],
        "mix_slot", (F.col("before") % SLOT_BYTES).alias("mix_offset"),
        F.coalesce(F.col("mix_slot") <= F.lit(end), F.lit(False)).alias("on_target"))


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as rows that, written and read in order, follow the target mixture."""
    order = [F.col("mix_slot").asc_nulls_last(), F.col("mix_offset")]
    return mix_sources(docs, **options).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a corpus mixed to size-tempered source weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_offset", "on_target")
