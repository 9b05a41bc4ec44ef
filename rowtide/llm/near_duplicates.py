"""Near-duplicate documents by MinHash with one permutation.

Every text becomes the set of its distinct word shingles. One hash of each
shingle serves all bins of its signature: the hash picks the bin and the
smallest hash of a bin is its entry. A bin that stays empty borrows from a
filled one, in an order fixed per bin, so short texts get full signatures too.
Bands of the signature are bucket keys.

Texts with equal sets are one class from the start, however many copies there
are. Most buckets hold a few classes that met by chance. These are compared with
each other at once, and the bucket is done with. Within a larger bucket, classes are not paired with each other: all are compared
with a few centres, so the pairs of a bucket grow with its size and not with the
square. Further rounds take other centres in buckets whose classes are still in
separate groups, until a round finds nothing more. Each proposed pair is
confirmed on the full sets.

A last pass finds the links that the centres missed. Small buckets compare all
their classes. In crowded ones, texts must also share one of their rarest
shingles, as two sets that are alike always do when enough of them are taken.

Many short texts may share one passage and still be less alike than wanted. Each
class carries the parities of how many of its shingles fall in each of some
cells. Two sets differ in at least as many shingles as in parities, so pairs that
differ in too many are ruled out, without losing a link, before they become rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import WHITESPACE, mix, split_words, text_slices
from rowtide.operators.graph import component_labels
from rowtide.session import stored

# 32 bands of 6 bins: a pair of similarity 0.8 shares no bucket once in 17,000
# times, one of similarity 0.3 shares one in 2 of 100 cases.
BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS
# Cells of the parities, 64 to a word.
CELLS = 512
# Classes of a bucket that are all compared with each other at the start.
FEW = 4
# Centres that a bucket tries in the first round, and in each one after it.
FIRST_CENTRES, CENTRES = 2, 8
# Classes of a bucket that the last pass compares directly; larger buckets go by rare shingles.
SMALL_BUCKET = 16
# Bits of the filter that finds the texts whose full sets are needed.
FILTER_BITS = 1 << 26

_BORROW_ORDER = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).argsort(axis=1).astype(np.int16)
_SEEDS = np.random.default_rng(13).integers(1, 2**63, BINS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    for at, to in text_slices(texts):
        words = split_words(texts[at:to], WHITESPACE)
        counts = np.diff(words.bounds)
        left = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
        rolled = np.zeros(len(words.hashes), np.uint64)
        for k in range(width):
            part = np.zeros_like(rolled)
            part[:len(rolled) - k] = words.hashes[k:] * _SEEDS[k]
            rolled += np.where(left > k, part, np.uint64(0))
        rolled = mix(rolled)
        for start, n in zip(words.bounds[:-1], counts):
            yield np.unique(rolled[start:start + max(n - width + 1, min(n, 1))])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, empty bins filled by borrowing; needs one shingle at least."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = bins[first].astype(np.int64)
    entries = np.zeros(BINS, np.uint64)
    entries[filled] = shingles[first]
    empty = np.ones(BINS, bool)
    empty[filled] = False
    if empty.any():
        entries[empty] = shingles[first][_BORROW_ORDER[empty][:, filled].argmin(axis=1)]
    return entries


def _band_keys(entries: np.ndarray) -> np.ndarray:
    rows = (entries * _SEEDS).reshape(BANDS, BAND_BINS).sum(axis=1, dtype=np.uint64)
    return mix(rows + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each cell one bit: whether an odd number of the shingles falls in it."""
    counts = np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, parity, bands)`` per row; equal sets have equal ``set_a, set_b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, parity, bands = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                a.append(shingles.sum(dtype=np.uint64))
                b.append(mix(shingles ^ _SEEDS[0]).sum(dtype=np.uint64))
                parity.append(parities(shingles))
                bands.append(_band_keys(signature(shingles)) if len(shingles) else np.zeros(0, np.int64))
            longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (parity, bands)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *longs, *lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "parity", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, parity array<long>, bands array<long>")


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def _filter_of(wanted: DataFrame) -> np.ndarray:
    """One bit for each place that an id can hash to, set for the ids of ``wanted``."""
    place = _place("doc_id") + 1  # Spark counts the buckets of its bitmaps from 1 on
    parts = (wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part in parts.collect():  # 8 MB at most
        bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return bits.ravel()


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents listed in ``wanted``, and of a few others whose ids hash alike.

    The filter is small however many documents there are, so no text has to be shuffled.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            listed = (bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
            found = batch.filter(pa.array(listed.astype(bool)))
            for at, to in text_slices(found.column(1)):
                sets = [x.view(np.int64) for x in shingle_sets(found.column(1)[at:to], width)]
                yield pa.RecordBatch.from_arrays(
                    [found.column(0)[at:to], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    return rows.withColumn("place", _place("doc_id")).mapInArrow(run, "doc_id long, shingles array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shared shingles make ``percent`` of their union or more, by their groups."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
            .select("of_a", "of_b"))


def _may_link(one, other):
    """Whether two classes of different groups can be alike enough, by their sizes and parities."""
    percent, total = one["percent"], one["n_shingles"] + other["n_shingles"]
    differing = sum(F.bit_count(one["parity"][i].bitwiseXOR(other["parity"][i])) for i in range(CELLS // 64))
    return ((one["component"] != other["component"])
            & (100 * F.least(one["n_shingles"], other["n_shingles"])
               >= percent * F.greatest(one["n_shingles"], other["n_shingles"]))
            & ((100 + percent) * differing <= (100 - percent) * total))


def _pairs_of_few(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of classes in one small bucket that can be alike; each is its own group still."""
    row = F.struct("doc_id", F.col("doc_id").alias("component"), "n_shingles", "parity", "percent")
    here = F.col("here")

    def later(one):
        return F.transform(F.filter(here, lambda other: (other["doc_id"] < one["doc_id"]) & _may_link(one, other)),
                           lambda other: F.struct(one["doc_id"].alias("a"), other["doc_id"].alias("b")))

    return (shared.groupBy("band").agg(F.collect_list(row).alias("here"))
            .select(F.inline(F.flatten(F.transform(here, later)))).distinct()
            .select("a", "b", F.col("a").alias("of_a"), F.col("b").alias("of_b")))


def _proposed_pairs(shared: DataFrame, turn: int) -> DataFrame:
    """Pairs ``(a, b)`` of a class and a centre of one of its buckets, with their groups ``(of_a, of_b)``.

    Classes that are in one group already make no pair.

    A hash picks the centres. In the first turn it is the same in all buckets, so
    classes that share many buckets get few different centres; later, when most
    are in one group, every bucket has its own.
    """
    def centre(n: int):
        order = F.xxhash64(F.lit(turn), F.lit(n), "doc_id", *(["band"] if turn else [])).alias("order")
        return F.min(F.struct(order, "doc_id", "component", "n_shingles", "parity"))

    here = {name: F.col(name) for name in ("component", "n_shingles", "parity", "percent")}
    centres = (shared.groupBy("band")
               .agg(F.array(*map(centre, range(CENTRES if turn else FIRST_CENTRES))).alias("centres"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").drop("low", "high"))
    return (shared.join(centres, "band")
            .select("doc_id", "component", F.explode(F.filter("centres", lambda centre: _may_link(here, centre))).alias("centre"))
            .select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"),
                    F.col("component").alias("of_a"), F.col("centre.component").alias("of_b"))
            .distinct())


def _rare_shingles(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """``classes`` once for each ``key``, those of their rarest shingles that others have too.

    Of n shingles, alike texts share at least ``percent`` hundredths. So with all
    shingles in one order, they share one among the first n less that many, plus one.
    """
    words = (sets.join(classes.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", F.explode("shingles").alias("key")))
    spread = words.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    common = words.join(spread, "key").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("common"))
    alone = F.col("n_shingles") - F.size("common")
    first = F.expr("(100 - percent) * n_shingles div 100") + 1 - alone
    return (classes.join(common, "doc_id")
            .withColumn("key", F.explode(F.slice("common", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))["key"]))
            .drop("common"))


def _remaining_pairs(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of classes in one bucket but separate groups that can still be alike.

    The largest group of a key is not compared with itself.
    """
    buckets = (placed.groupBy("band")
               .agg(F.count("*").alias("classes"), F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("band", "classes"))
    weights = placed.groupBy("component").agg(F.count("*").alias("weight"))
    left = stored(placed.join(buckets, "band").join(weights, "component"), "open-buckets")
    crowded = F.col("classes") > SMALL_BUCKET
    classes = left.filter(crowded).drop("band", "classes").dropDuplicates(["doc_id"])
    keyed = stored(left.filter(~crowded).drop("classes").withColumnRenamed("band", "key")
                   .unionByName(_rare_shingles(classes, sets)), "keys")
    largest = (keyed.groupBy("key")
               .agg(F.max_by("component", F.struct("weight", "component")).alias("largest"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("key", "largest"))
    row = F.struct("doc_id", "component", "n_shingles", "parity", "percent")
    ones = keyed.join(largest, "key").filter("component != largest").select("key", row.alias("one"))
    return (ones.join(keyed.select("key", row.alias("other")), "key")
            .filter(_may_link(F.col("one"), F.col("other")))
            .select(F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other"))
            .select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"),
                    F.col("one.component").alias("of_a"), F.col("other.component").alias("of_b"))
            .distinct())


def _joined(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with the groups that ``links`` connect made one."""
    labels = component_labels(links, "of_a", "of_b").select(
        F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(placed.join(labels, "component", "left")
                  .withColumn("component", F.coalesce("joined", "component")).drop("joined"), "buckets")


def _still_open(placed: DataFrame) -> DataFrame:
    """``placed`` without buckets that hold one group only."""
    open_buckets = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .filter("low < high").select("band"))
    return stored(placed.join(open_buckets, "band", "left_semi"), "open-buckets")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents are linked when their shingle sets of ``width`` words are at
    least ``percent`` hundredths alike; ``component_id`` is the smallest id
    reachable over links, and that document is the one kept. Texts without
    words are linked with nothing. Rows sharing an id count as one document.
    Rows without an id stand alone: their component is null and they are kept.
    Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """
    sketches = stored(sketch(docs, width), "sketches")
    classes = stored(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
             F.any_value("parity").alias("parity"), F.any_value("bands").alias("bands")), "classes")
    members = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "parity", "bands")
    bands = members.select("doc_id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").count().filter("count > 1")
    # Few classes' bands meet others, so the rest of a class joins only these.
    shared = stored(bands.join(met, "band").join(members.drop("bands"), "doc_id").withColumn("percent", F.lit(percent)), "buckets")
    sets = stored(_sets_of(docs, shared.select("doc_id").distinct(), width), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_confirm(stored(pairs, "pairs"), sets, percent), "links")

    found = confirmed(_pairs_of_few(shared.filter(F.col("count") <= FEW)))
    links = found
    placed = _joined(shared.filter(F.col("count") > FEW).drop("count").withColumn("component", F.col("doc_id")), found)
    for turn in itertools.count():
        found = confirmed(_proposed_pairs(placed, turn))
        if turn and found.isEmpty():
            break
        # Links join whole groups, so only groups that got a link are looked at again.
        links = links.unionByName(found)
        placed = _still_open(_joined(placed, found))
    links = links.unionByName(confirmed(_remaining_pairs(placed, sets)))

    # Groups are named after one of their texts, so the links of all turns hang together.
    labels = component_labels(links, "of_a", "of_b").select(F.col("node").alias("first_id"), "component")
    groups = (classes.join(labels, "first_id", "left")
              .select("set_a", "set_b", F.coalesce("component", "first_id").alias("group_id")))
    # An id whose rows hold several texts takes the smallest group of any of them.
    return (sketches.drop("parity", "bands").join(groups, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    A repeated row stays once; rows without an id all stay.
    """
    dropped = near_duplicates(docs, width, percent).filter("not kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti")
    named = rest.filter("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(rest.filter("doc_id is null"))


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Each document's group of texts alike to 80 hundredths on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
