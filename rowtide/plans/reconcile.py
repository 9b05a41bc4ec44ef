"""Checking the change log against copies of the database's tables.

Both sides are cut into ranges of ids, and each range gets a digest of its rows. A
range whose digests agree is the same on both sides, row for row. Only the others are
joined and compared column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import long_of
from rowtide.functions.typing import BOOL, DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, Field, typed_columns
from rowtide.operators.state import current_by_id
from rowtide.session import stored

KINDS = {"bigint": LONG, "int": INT, "double": DOUBLE, "string": STRING, "boolean": BOOL, "date": DATE, "timestamp": TIMESTAMP}
# Ids that share a digest.
RANGE = 1000


def compare_with_copy(events: DataFrame, copy: DataFrame, id_field: str, range_size: int = RANGE) -> DataFrame:
    """``(id, status, differing)`` for every id of the current rows in ``events`` or of ``copy``.

    ``status`` is only_log, only_database, same or different; ``differing`` names the
    columns that differ, sorted. Values are read from the log as the copy's types; null
    equals a missing field.
    """
    names = sorted(c for c in copy.columns if c != id_field)
    kinds = dict(copy.dtypes)
    row = F.struct(*typed_columns("after", [Field(n, KINDS[kinds[n]]) for n in names]))
    sides = [current_by_id(events, long_of(id_field, F.col("after")), row),
             copy.select(F.col(id_field).cast("long").alias("id"), F.struct(*names).alias("row"))]
    log, database = (stored(side.withColumn("range", F.floor(F.col("id") / range_size)), "compared") for side in sides)

    def digests(rows: DataFrame) -> DataFrame:
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "id", "row")).alias(f"digest{seed}") for seed in (1, 2)]
        return rows.groupBy("range").agg(F.count("*").alias("rows"), *hashes)

    keys = ["range", "rows", "digest1", "digest2"]
    equal = stored(digests(log).join(digests(database), keys).select("range"), "equal-ranges")
    none = F.array().cast("array<string>")
    same = log.join(equal, "range", "left_semi").select("id", F.lit("same").alias("status"), none.alias("differing"))

    ours, theirs = (rows.join(equal, "range", "left_anti").select("id", F.col("row").alias(name))
                    for rows, name in ((log, "ours"), (database, "theirs")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"ours.{n}").eqNullSafe(F.col(f"theirs.{n}")), F.lit(n)) for n in names]))
    in_log, in_copy = F.col("ours").isNotNull(), F.col("theirs").isNotNull()
    status = (F.when(~in_copy, "only_log").when(~in_log, "only_database").when(F.size(differing) == 0, "same").otherwise("different"))
    compared = ours.join(theirs, "id", "full").select(
        "id", status.alias("status"), F.when(in_log & in_copy, differing).otherwise(none).alias("differing"))
    return same.unionByName(compared)
