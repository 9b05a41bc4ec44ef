"""Connected components of an undirected graph.

Alternating star contraction: each round hooks every node's larger neighbours
to the smallest node near it (large star), then does the same among its
smaller neighbours (small star). Long chains fold up in a logarithmic number
of rounds, and every round is a partial aggregate and a join on the edge list,
so a node with a great many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    return (both.filter(F.col("b") > F.col("a")).join(nearest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("a").agg(F.min("b").alias("low"))
    hooked = (edges.join(nearest, "a").filter(F.col("b") > F.col("low"))
              .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return hooked.unionByName(nearest.withColumnRenamed("low", "b")).distinct()


def _settled(links: DataFrame) -> bool:
    """True when every node that points at another points at one only, and nothing points at it."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
            .filter("up > 1 or up > 0 and down > 0").isEmpty())


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest node that each node with an edge reaches.

    A row with only one end names a node that is linked with nothing.
    """
    ends = edges.select(F.coalesce(F.col(src), F.col(dst)).alias("x"),
                        F.coalesce(F.col(dst), F.col(src)).alias("y")).filter("x is not null")
    ends = stored(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(),
                  "component-edges")
    links = ends.filter("a > b")
    while not _settled(links):
        links = stored(_small_star(_large_star(links)), "component-round")
    # Settled links are stars: each node points at its component's smallest node.
    nodes = ends.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(links, "a", "left").select(
        F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, size)`` where ``component`` is the smallest node id it reaches."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
