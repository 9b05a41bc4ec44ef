"""Choosing the preferred row per entity.

Among a person's current, non-voided names (or addresses, or a patient's
identifiers of one type) the winner is the row marked preferred, then the
newest by ``date_created`` (missing dates last), then the lowest row id. All
output values come from that one row, nulls included. The choice is a single
``max_by`` over a struct ordering, so it merges partial results across
partitions and does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.typing import to_bool, to_long


def preference_order(preferred: str = "preferred", date: str = "date_created",
                     row_id: str = "id", tie_cols: Sequence[str] = ()) -> Column:
    """Ordering where larger is better: preferred, then newer, then lower id.

    ``tie_cols`` settle rows equal on all three (possible only when a row id
    repeats in dirty data), so the choice never depends on arrival order.
    """
    return F.struct(F.coalesce(F.col(preferred), F.lit(False)).alias("p"),
                    F.col(date).alias("d"),
                    (-F.col(row_id)).alias("i"),
                    *[F.col(c).alias(f"t{n}") for n, c in enumerate(tie_cols)])


def preferred_rows(rows: DataFrame, keys: Sequence[str], row_id: str,
                   value_cols: Sequence[str], preferred: str = "preferred",
                   date: str = "date_created") -> DataFrame:
    """One row per ``keys``: the preferred row's ``row_id`` and ``value_cols``."""
    order = preference_order(preferred, date, row_id, value_cols)
    winner = F.struct(*[F.col(c) for c in [row_id, *value_cols]])
    return (rows.groupBy(*keys)
            .agg(F.max_by(winner, order).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in [row_id, *value_cols]]))


def active(rows: DataFrame, voided: str = "voided") -> DataFrame:
    """Rows whose ``voided`` is false; a null flag drops the row too."""
    return rows.filter(F.col(voided) == F.lit(False))


def preferred_name(names: DataFrame) -> DataFrame:
    """Preferred given and family name per person, from current non-voided rows."""
    return preferred_rows(active(names), ["person_id"], "person_name_id",
                          ["given_name", "family_name"])


ADDRESS_RENAMES = [
    ("state_province", "department"),
    ("city_village", "commune"),
    ("address3", "section_communal"),
    ("address1", "locality"),
    ("address2", "street_landmark"),
]


def preferred_address(addresses: DataFrame) -> DataFrame:
    """Preferred address per person under reporting names."""
    best = preferred_rows(active(addresses), ["person_id"], "person_address_id",
                          [src for src, _ in ADDRESS_RENAMES])
    return best.select("person_id", "person_address_id",
                       *[F.col(src).alias(dst) for src, dst in ADDRESS_RENAMES])


def preferred_identifier(typed_ids: DataFrame) -> DataFrame:
    """One identifier per (patient, identifier type name), from non-voided identifiers."""
    return preferred_rows(active(typed_ids), ["patient_id", "type_name"],
                          "patient_identifier_id", ["identifier"])


def preferred_event(latest: DataFrame, owner_col: str = "owner") -> DataFrame:
    """The best event per owner: live before deleted, preferred, newer, later arrival.

    ``latest`` holds one (latest) event per row key with its ``values`` image.
    A deleted event is a DELETE or a voided image; when every candidate is
    deleted the latest ``(ts_ms, seq)`` wins whatever its flags.
    """
    vals = F.col("values")
    deleted = (F.col("op") == F.lit("DELETE")) | F.coalesce(to_bool(vals["voided"]), F.lit(False))
    prefs = F.coalesce(to_bool(vals["preferred"]), F.lit(False))
    created = to_long(vals["date_created"])
    live = ~deleted
    order = F.struct(live.alias("live"),
                     F.when(live, prefs).alias("p"),
                     F.when(live, created).alias("d"),
                     F.col("ts_ms"), F.col("seq"))
    cols = [c for c in latest.columns if c != owner_col]
    return (latest.withColumn("deleted", deleted)
            .groupBy(owner_col)
            .agg(F.max_by(F.struct(*cols, "deleted"), order).alias("w"))
            .select(owner_col, *[F.col(f"w.{c}").alias(c) for c in [*cols, "deleted"]]))
