"""Enriching events with keys looked up from parent tables, and fanning out relationships.

Child events often lack the patient they belong to: a visit attribute knows
only its visit, an order state only its order. Lookups are left joins to the
parent's current rows made unique on the join key, so they never add or drop
events; a missing parent gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import alias_person_patient, long_of
from rowtide.session import checkpoint_root


# Rows that need no lookup are spread over this many join keys (see lookup_enrich).
SPREAD = 64


def lookup_enrich(events: DataFrame, parent: DataFrame, needed: str, on: str,
                  spread_cols: Sequence[str] = ("topic", "partition", "seq"),
                  parent_unique: bool = False) -> DataFrame:
    """Fill ``needed`` where null and ``on`` is set, from ``parent`` rows unique on ``on``.

    Most events need no lookup and would all share the null join key, landing
    in one shuffle partition. They get a spread key instead: a deterministic
    hash of ``spread_cols`` (stable across task retries) that the parent side
    never carries, so they pass through the join without matching.

    Unless ``parent_unique`` vouches for it, the parent side is first reduced
    to one row per key (the smallest value), so a duplicated parent can never
    multiply events.
    """
    found = f"_found_{needed}"
    lookup = parent.select(F.col(on).alias("_k"), F.col(needed).alias(found))
    if not parent_unique:
        lookup = lookup.filter(F.col("_k").isNotNull()).groupBy("_k").agg(F.min(found).alias(found))
    lookup = lookup.withColumn("_s", F.lit(0))
    wants = F.col(needed).isNull() & F.col(on).isNotNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(SPREAD)) + F.lit(1)
    keyed = (events.withColumn("_k", F.when(wants, F.col(on)))
             .withColumn("_s", F.when(wants, F.lit(0)).otherwise(spread)))
    joined = keyed.join(lookup, ["_k", "_s"], "left")
    return (joined.withColumn(needed, F.coalesce(F.col(needed), F.col(found)))
            .drop(found, "_k", "_s"))


# Lookup rules applied in order: (column to fill, parent name, parent key column).
DEFAULT_RULES = [
    ("patient_id", "patient_program", "patient_program_id"),
    ("patient_id", "visit", "visit_id"),
    ("patient_id", "orders", "order_id"),
    ("encounter_id", "orders", "order_id"),
    ("patient_id", "allergy", "allergy_id"),
]
ID_FIELDS = ["person_id", "patient_id", "encounter_id", "patient_program_id", "visit_id",
             "order_id", "allergy_id"]


def propagate_keys(events: DataFrame, parents: dict[str, DataFrame],
                   rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
                   split: bool = True) -> DataFrame:
    """Give every event its person, patient and encounter ids.

    The person and patient ids are first aliased to each other; then each
    rule fills its column from its parent's current rows, only where still
    null, so earlier rules win. A looked-up patient id is not copied back to
    ``person_id``.

    With ``split`` the narrow id table is written once to the checkpoint
    folder and divided: only events that some rule could fill go through the
    lookup joins, and the rest (most of the log) are not shuffled at all.
    """
    ids = events.select("*", *[long_of(f).alias(f) for f in ID_FIELDS if f not in events.columns])
    person, patient = alias_person_patient(F.col("person_id"), F.col("patient_id"))
    out = ids.withColumn("_person", person).withColumn("patient_id", patient) \
        .withColumn("person_id", F.col("_person")).drop("_person")
    if split:
        checkpoint_root(out.sparkSession)
        out = out.checkpoint()
        could_fill = F.lit(False)
        for needed, _, on in rules:
            could_fill = could_fill | (F.col(needed).isNull() & F.col(on).isNotNull())
        done, todo = out.filter(~could_fill), out.filter(could_fill)
    else:
        done, todo = None, out
    for needed, parent_name, on in rules:
        parent = parents[parent_name]
        todo = lookup_enrich(todo, parent.select(on, needed), needed, on)
    return todo if done is None else done.unionByName(todo)


def relationship_fanout(events: DataFrame, table: str = "relationship") -> DataFrame:
    """Two events per relationship event, one per side; other events pass once.

    Side ``a`` has (person_id, related_to) = (person_a, person_b) and side
    ``b`` the reverse, even when both ids are equal. Other events keep their
    own ``person_id`` with ``related_to`` null and ``side`` null.
    """
    a, b = long_of("person_a"), long_of("person_b")
    is_rel = F.col("table") == F.lit(table)
    sides = F.when(is_rel, F.array(
        F.struct(F.lit("a").alias("side"), a.alias("person_id"), b.alias("related_to")),
        F.struct(F.lit("b").alias("side"), b.alias("person_id"), a.alias("related_to")),
    )).otherwise(F.array(F.struct(F.lit(None).cast("string").alias("side"),
                                  long_of("person_id").alias("person_id"),
                                  F.lit(None).cast("bigint").alias("related_to"))))
    return events.select("*", F.inline(sides))
