"""Keyed upsert changelogs: publishing a changing table and reading it back.

A consumer that keeps the latest value per key (a compacted topic, a search
index) needs only the rows that changed: an upsert with the full new row, or
a delete with a null value. :func:`upsert_changelog` computes those from two
versions of a table; :func:`read_upsert_changelog` turns the published
records back into the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def upsert_changelog(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One record per key that appeared, disappeared or changed between ``old`` and ``new``.

    Columns compare null-safely. ``op`` is ``upsert`` with ``value`` the new row
    as JSON (nulls written out, dates and timestamps as ISO text), or
    ``delete`` with a null ``value``.
    """
    keys = list(keys)
    cols = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    changed = (in_old != in_new) | (in_new & ~same)
    row = F.struct(*[F.col(k) for k in keys], *[F.col(f"n_{c}").alias(c) for c in cols])
    return (j.filter(changed)
            .select(*keys,
                    F.when(in_new, F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
                    F.when(in_new, F.to_json(row, JSON_OPTIONS)).alias("value")))


def read_upsert_changelog(records: DataFrame, keys: Sequence[str], schema: str,
                          order_cols: Sequence[str]) -> DataFrame:
    """The table a changelog describes: per key the last record by ``order_cols``, deletes removed.

    The last record is chosen before dropping deletes, so a delete hides any
    earlier upsert of its key. Reading twice gives the same rows.
    """
    keys = list(keys)
    order = F.struct(*[F.col(c) for c in order_cols])
    last = (records.groupBy(*keys)
            .agg(F.max_by(F.col("value"), order).alias("value")))
    parsed = last.filter(F.col("value").isNotNull()).select(F.from_json("value", schema).alias("r"))
    return parsed.select("r.*")
