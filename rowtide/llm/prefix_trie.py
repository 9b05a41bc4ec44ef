"""The trie of conversations that share their first turns.

A conversation may be rebuilt from the head of another one and its own later turns.
Rebuilt texts are never made. A stretch of turns has a fingerprint, a sum of
powers modulo a prime, and fingerprints of neighbouring stretches combine: those of
all rebuilt prefixes follow from the head's and the conversation's own by one
multiplication and one addition each. Conversations with the same head take part
in its nodes as one weighted row.

Equal fingerprints make a node. Each node is then verified: all its members must
refer to the same last turn, by a digest of role and text, and to the same parent.
If any differ, all is done again with other numbers, so equal nodes are equal texts.

Sums over subtrees go by chains. A node belongs to its longest member, so the nodes
of a conversation form one chain that hangs on another. Sums of whole chains climb
from chain to chain, added up at each place before they move on.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.ranks import running_total
from rowtide.session import stored

PRIME = 2**31 - 1
LANES = range(4)
# A key with more than this share of all rows is joined by broadcast; there can be no more such keys than its inverse.
HOT_SHARE = 1000
# Places of one group that are summed up together.
SPAN = 4096
KEY = ["depth", "high", "low"]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the power of ``exponent`` (0 to 2^31), modulo the prime."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        step = F.when(exponent.cast("long").bitwiseAND(F.lit(1 << bit)) != 0, pow(base, 1 << bit, PRIME)).otherwise(1)
        result = result * step % PRIME
    return result


def _packed(lanes: list[Column]) -> list[Column]:
    return [(lanes[i] * 2**31 + lanes[i + 1]).alias(name) for i, name in ((0, "high"), (2, "low"))]


def _running_sums(rows: DataFrame, group: str, place: Column, names: list[str]) -> DataFrame:
    """``rows`` with the columns ``names`` replaced by their sums over the group's rows up to this ``place``."""
    rows = rows.withColumn("place", place).withColumn("span", F.floor(F.col("place") / SPAN))
    totals = rows.groupBy(group, "span").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "span", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in names])
    within = Window.partitionBy(group, "span").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, [group, "span"])
            .withColumns({n: F.col(f"{n}_start") + F.sum(n).over(within) for n in names})
            .drop("place", "span", *[f"{n}_start" for n in names]))


def _looked_up(many: DataFrame, one: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """``many`` joined to the only row of ``one`` for its ``keys``.

    ``weight`` is at least the number of rows in ``many`` that have the key, and adds up to ``total`` at most.
    """
    hot = one.filter(F.col(weight) * HOT_SHARE > total)  # no more than HOT_SHARE rows
    rest = many.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return many.join(F.broadcast(hot), keys).unionByName(rest.join(one, keys))


def _fingerprinted(turns: DataFrame, bases: list[int]) -> DataFrame:
    """Each turn's place in its conversation, digest and length, and the fingerprints after (``s``) and before it (``b``)."""
    terms = {f"s{i}": F.pmod(F.xxhash64(F.lit(i), "digest"), F.lit(PRIME)) * _power(bases[i], F.col("pos")) % PRIME for i in LANES}
    own = {f"b{i}": F.col(f"s{i}") for i in LANES}
    summed = _running_sums(turns.withColumns(terms).withColumns(own), "conv", F.col("pos"), [f"s{i}" for i in LANES])
    return stored(summed.select(
        "conv", "pos", "digest", "chars", *[(F.col(f"s{i}") % PRIME).alias(f"s{i}") for i in LANES],
        *[F.pmod(F.col(f"s{i}") - F.col(f"b{i}"), F.lit(PRIME)).alias(f"b{i}") for i in LANES]), "fingerprints")


def _numbered(conversations: DataFrame) -> DataFrame:
    """``(conv, pos, digest, chars)`` of each turn, numbered from 1."""
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    first, last = rows.agg(F.min("turn"), F.max("turn")).first()
    through = (F.col("turn").cast("double") - float(first or 0) + 1) / (float(last or 0) - float(first or 0) + 2)
    placed = rows.withColumn("position", F.coalesce(through, F.lit(0.0)))
    ranked = running_total(placed, "conv", "position", F.lit(1).cast("long"), [F.col("turn"), F.col("role"), F.col("text")])
    written = F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")
    return stored(ranked.select("conv", (F.col("before") + 1).alias("pos"), F.unhex(F.sha2(written, 256)).alias("digest"),
                                F.length("text").cast("long").alias("chars")), "turns")


def _rebuilt(turns: DataFrame, bases: list[int], base: Column, head: Column) -> DataFrame:
    """One row a conversation: how its rebuilt prefixes follow from its own fingerprints, and where it ends."""
    own = (turns.withColumn("h", head.cast("long")).groupBy("conv")
           .agg(F.max("pos").alias("turns"), F.first("h").alias("h"), *[F.max_by(f"s{i}", "pos").alias(f"last{i}") for i in LANES],
                *[F.max(F.when(F.col("pos") == F.col("h"), F.col(f"s{i}"))).alias(f"skip{i}") for i in LANES])
           .withColumn("base", base.cast("long")))
    sizes = own.select(F.col("conv").alias("base"), F.col("turns").alias("base_turns"))
    heads = turns.select(F.col("conv").alias("base"), F.col("pos").alias("hb"), *[F.col(f"s{i}").alias(f"head{i}") for i in LANES])
    rows = (own.join(sizes, "base", "left").withColumn("hb", F.least("h", F.coalesce("base_turns", F.lit(0))))
            .join(heads, ["base", "hb"], "left"))
    inverse = [pow(b, -1, PRIME) for b in bases]
    known = {f"head{i}": F.coalesce(f"head{i}", F.lit(0)) for i in LANES}
    scale = {f"scale{i}": _power(inverse[i], F.col("h") - F.col("hb")) for i in LANES}
    shift = {f"shift{i}": F.pmod(F.col(f"head{i}") - F.col(f"scale{i}") * F.coalesce(f"skip{i}", F.lit(0)) % PRIME, F.lit(PRIME))
             for i in LANES}
    ends = [F.when(F.col("turns") > F.col("h"), (F.col(f"shift{i}") + F.col(f"scale{i}") * F.col(f"last{i}")) % PRIME)
            .otherwise(F.col(f"head{i}")) for i in LANES]
    return stored(rows.withColumns(known).withColumns(scale).withColumns(shift).select(
        "conv", "turns", "base", "h", "hb", *scale, *shift,
        (F.col("hb") + F.greatest(F.col("turns") - F.col("h"), F.lit(0))).alias("depth"), *_packed(ends)), "rebuilt")


def _nodes(turns: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """All nodes but the root, with the smallest and the longest member, and whether all members agree."""
    longest = F.struct(F.col("depth").alias("turns"), (-F.col("conv")).alias("conv"))
    own = rebuilt.select("conv", "turns", "h", "hb", longest.alias("longest"), *[f"{x}{i}" for x in ("scale", "shift") for i in LANES])
    moved = [[(F.col(f"shift{i}") + F.col(f"scale{i}") * F.col(f"{x}{i}")) % PRIME for i in LANES] for x in "sb"]
    columns = ["digest", "chars"]
    later = _looked_up(turns, own, ["conv"], "turns", turns.count()).filter("pos > h").select(
        (F.col("hb") + F.col("pos") - F.col("h")).alias("depth"), *_packed(moved[0]),
        F.struct(*_packed(moved[1])).alias("parent"), *columns, F.lit(1).cast("long").alias("convs"), "conv", "longest")
    heads = (rebuilt.filter("hb > 0").groupBy("base", "hb")
             .agg(F.count("*").alias("convs"), F.min("conv").alias("smallest"), F.max(longest).alias("longest"))
             .withColumn("pos", F.explode(F.sequence(F.lit(1).cast("long"), "hb"))).groupBy("base", "pos")
             .agg(F.sum("convs").alias("convs"), F.min("smallest").alias("smallest"), F.max("longest").alias("longest")))
    shared = heads.join(turns.withColumnRenamed("conv", "base"), ["base", "pos"]).select(
        F.col("pos").alias("depth"), *_packed([F.col(f"s{i}") for i in LANES]),
        F.struct(*_packed([F.col(f"b{i}") for i in LANES])).alias("parent"), *columns, "convs", F.col("smallest").alias("conv"), "longest")
    return stored(later.unionByName(shared).groupBy(*KEY).agg(
        F.min("conv").alias("conv_id"), F.sum("convs").alias("n_convs"), F.max("chars").alias("chars"),
        (-F.max("longest")["conv"]).alias("chain"), F.min("parent").alias("parent"),
        ((F.min("parent") == F.max("parent")) & (F.min("digest") == F.max("digest"))).alias("agreed")), "nodes")


def _end_checksums(rebuilt: DataFrame) -> DataFrame:
    """For each node where conversations end, the checksum of their ids in order, joined by commas.

    Ids are written out in many tasks. One task hashes the pieces of a node, one piece at a time.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            new = np.any([np.diff(column) != 0 for column in columns[:3]], axis=0)
            bounds = [*np.flatnonzero(np.r_[True, new]).tolist(), len(batch)] if len(batch) else [0]
            first = np.array(bounds[:-1], np.int64)
            ids = columns[3].tolist()
            pieces = [",".join(map(str, ids[a:b])) for a, b in itertools.pairwise(bounds)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(pieces, pa.string())],
                                             names=[*KEY, "conv", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: tuple, running) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array([k], pa.int64()) for k in key), pa.array([running.hexdigest()])],
                                              names=[*KEY, "ends_sha256"])
        key, running = None, None
        for batch in batches:
            for *here, piece in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if here == key:
                    running.update(b",")
                else:
                    if key:
                        yield row(key, running)
                    key, running = here, hashlib.sha256()
                running.update(piece.encode())
        if key:
            yield row(key, running)

    keys = ", ".join(f"{k} long" for k in KEY)
    ids = rebuilt.select(*KEY, "conv").repartitionByRange(*KEY, "conv").sortWithinPartitions(*KEY, "conv")
    pieces = ids.mapInArrow(write, f"{keys}, conv long, piece string")
    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "conv").mapInArrow(digest, f"{keys}, ends_sha256 string"))


def _climbed(chains: DataFrame) -> DataFrame:
    """What the chains below add to the node ``(chain, depth)`` that they hang on, at any distance."""
    def arrived(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("chain", "depth").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")), "climbing")

    up = chains.filter("up is not null")
    moving = arrived(up.select(F.col("up").alias("chain"), F.col("hangs_at").alias("depth"), "saved", "leaves"))
    everything = moving
    while not moving.isEmpty():
        sums = moving.groupBy("chain").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
        moving = arrived(sums.join(up.select("chain", "up", "hangs_at"), "chain").select(
            F.col("up").alias("chain"), F.col("hangs_at").alias("depth"), "saved", "leaves"))
        everything = everything.unionByName(moving)
    return everything.groupBy("chain", "depth").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations, the empty one included.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are taken by ``turn``, null first, and equal ones by role and
    text; null roles and texts are empty, repeated rows are turns of their own, and
    rows without a ``conv_id`` belong to no conversation. ``base`` and ``head`` are
    expressions of ``conv``: a conversation is rebuilt from the first ``head`` turns of
    conversation ``base`` and its own turns after its first ``head``. By default each
    stays as it is. Without conversations there are no nodes.

    ``conv_id`` is a node's smallest member, ``n_convs`` their number, ``depth`` the
    number of turns, ``parent_conv_id`` the parent's ``conv_id``. ``n_leaves`` and
    ``saved_tokens`` (characters of last turns that members after the first repeat)
    cover the whole subtree. ``ends_sha256`` is for members that end here.
    """
    numbered = _numbered(conversations)
    for seed in itertools.count():
        bases = [int(b) for b in np.random.default_rng(seed).integers(2**20, PRIME - 1, len(LANES))]
        turns = _fingerprinted(numbered, bases)
        rebuilt = _rebuilt(turns, bases, F.col("conv") if base is None else base, F.lit(0) if head is None else head)
        nodes = _nodes(turns, rebuilt)
        if nodes.filter("not agreed").isEmpty():
            break
    members = rebuilt.agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"),
                          (-F.max(F.struct("depth", (-F.col("conv")).alias("conv")))["conv"]).alias("chain")).filter("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = members.select(zero.alias("depth"), zero.alias("high"), zero.alias("low"), "conv_id", "n_convs", zero.alias("chars"),
                          "chain", F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), "parent.high", "parent.low").agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.drop("agreed").unionByName(root).join(children, KEY, "left").select(
        *KEY, "conv_id", "n_convs", "chain", "parent", F.coalesce("n_children", zero).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaves")), "trie")

    tops = nodes.groupBy("chain").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"),
                                      F.min_by("parent", "depth").alias("parent"))
    hanging = tops.select("chain", "top", "saved", "leaves", (F.col("top") - 1).alias("depth"), "parent.high", "parent.low")
    parents = nodes.filter("n_children > 0").select(*KEY, "n_children", F.col("chain").alias("up"), F.col("conv_id").alias("top_parent"))
    chains = stored(_looked_up(hanging.filter("top > 0"), parents, KEY, "n_children", nodes.count())
                    .select("chain", "top", "saved", "leaves", "up", F.col("depth").alias("hangs_at"), "top_parent"), "chains")
    valued = nodes.join(_climbed(chains), ["chain", "depth"], "left").withColumns(
        {name: F.col(name) + F.coalesce(f"more_{name}", zero) for name in ("saved", "leaves")})
    summed = _running_sums(valued, "chain", -F.col("depth"), ["saved", "leaves"])
    above = nodes.select("chain", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("chain_parent"))
    return (summed.join(above, ["chain", "depth"], "left")
            .join(chains.select("chain", F.col("top").alias("depth"), "top_parent"), ["chain", "depth"], "left")
            .join(_end_checksums(rebuilt), KEY, "left")
            .select("conv_id", "depth", F.coalesce("chain_parent", "top_parent").alias("parent_conv_id"), "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of conversations that go on from the first one of their hundred.

    Each takes a number of turns from there that a checksum of its id decides, none to five.
    """
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie(conversations, F.col("conv") - F.col("conv") % 100, F.crc32(F.col("conv").cast("string").cast("binary")) % 6)
