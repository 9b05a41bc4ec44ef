"""From raw documents to training shards, in five stages over the whole corpus.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.decontaminate import drop_contaminated
from rowtide.llm.mixture import mix_sources
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.llm.shards import mixed_shards
from rowtide.llm.toxicity import drop_toxic
from rowtide.session import stored

SHARDS = 8
# Each source's target share of the bytes; None lifts small sources by their size.
WEIGHTS: dict[str, float] | None = None


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives the documents places in an order that keeps to the sources' target weights."""
    return mix_sources(docs, WEIGHTS)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its shard and its place there; all shards follow the mixture."""
    return mixed_shards(docs, SHARDS)


STAGES = [("toxicity", toxicity), ("near_dedup", near_dedup), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
