"""Last-changed indexes: when did anything about a patient last change?

Downstream systems poll these to pick up patients changed since a cursor,
instead of rescanning every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.images import long_of, owner
from rowtide.functions.typing import epoch_millis_to_timestamp

AUDIT_DATES = ["date_created", "date_changed", "date_voided"]


def last_changed_index(patients: DataFrame, children: list[DataFrame]) -> DataFrame:
    """Per patient row: the greatest audit date across it and its child rows.

    ``patients`` has ``patient_id``, the three audit dates and ``voided``;
    each child has ``patient_id`` and the audit dates. Children of unknown
    patients are ignored; ``deleted`` is the patient's voided flag. Children
    are reduced per patient before the join, so a patient with many children
    costs one partial maximum per task.
    """
    own = patients.select("patient_id", F.greatest(*AUDIT_DATES).alias("own"),
                          F.col("voided").alias("deleted"))
    result = own
    for i, child in enumerate(children):
        latest = (child.select("patient_id", F.greatest(*AUDIT_DATES).alias("d"))
                  .groupBy("patient_id").agg(F.max("d").alias(f"c{i}")))
        result = result.join(latest, "patient_id", "left")
    parts = ["own"] + [f"c{i}" for i in range(len(children))]
    return result.select("patient_id", F.greatest(*parts).alias("date_changed"), "deleted")


def last_changed_from_events(events: DataFrame) -> DataFrame:
    """Latest change per owning person, from the change log alone.

    Snapshot reads contribute their row's greatest audit date (none if all are
    missing); other events contribute their event time.
    """
    audit = F.greatest(*[long_of(c) for c in AUDIT_DATES])
    contribution = F.when(F.col("op") == F.lit("READ"), audit).otherwise(F.col("ts_ms"))
    owned = (events.select(owner().alias("owner"), contribution.alias("t"))
             .filter(F.col("owner").isNotNull() & F.col("t").isNotNull()))
    return (owned.groupBy("owner").agg(F.max("t").alias("t"))
            .select("owner", epoch_millis_to_timestamp("t").alias("date_changed")))


def changed_since(index: DataFrame, cursor_time, cursor_id: int, n: int,
                  descending: bool = False) -> DataFrame:
    """The next ``n`` rows after a keyset cursor on ``(date_changed, patient_id)``.

    ``orderBy().limit()`` plans as a per-task top-n and a merge of ``n`` rows
    per task, so the page is found without sorting the whole index.
    """
    t = F.lit(cursor_time).cast("timestamp")
    c = F.col("date_changed")
    rows = index.filter(c.isNotNull())
    if descending:
        after = (c < t) | ((c == t) & (F.col("patient_id") < F.lit(cursor_id)))
        order = [c.desc(), F.col("patient_id").desc()]
    else:
        after = (c > t) | ((c == t) & (F.col("patient_id") > F.lit(cursor_id)))
        order = [c.asc(), F.col("patient_id").asc()]
    page = rows.filter(after).orderBy(*order).limit(n)
    # The page holds at most n rows, so numbering it in one task is bounded.
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))

