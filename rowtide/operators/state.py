"""Per-row state from a change log: current rows, latest events, version history.

Two orderings are used, deliberately different:

* current state orders a row's events by ``seq`` (log position) and drops the
  row when the last event is a DELETE;
* the latest event orders by event time ``ts_ms`` (ties to the higher
  ``seq``) and keeps DELETE events.

Both are ``max_by`` aggregates over a struct, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so a row key with many
events costs one small partial result per input partition, not a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.typing import Field, typed_columns
from rowtide.session import stored

ROW_KEY = ["server", "db", "table", "key"]


def log_order():
    """Log position of an event: ``seq``, with the partition breaking ties.

    Offsets are only unique within a partition; a row key always stays in one
    partition, but events whose record key is missing share one row key and
    may come from several.
    """
    return F.struct(F.col("seq"), F.col("partition"))


def current_images(events: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Row key and ``after`` image of every row whose last event is not a DELETE."""
    latest = (events.groupBy(*keys)
              .agg(F.max_by(F.struct("op", "after", "seq"), log_order()).alias("w")))
    return (latest.filter(F.col("w.op") != F.lit("DELETE"))
            .select(*keys, F.col("w.after").alias("after"), F.col("w.seq").alias("seq")))


def materialize(events: DataFrame, fields: Sequence[Field],
                keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Typed current rows of one table's change log (inserts, updates, deletes applied).

    Voided rows stay; filtering on ``voided`` belongs after this step, since
    filtering events first would let an older, unvoided version return.
    """
    # Typing before the aggregate keeps only the wanted fields in the shuffle,
    # rather than every entry of every image.
    typed = events.select(*keys, "seq", "partition", "op",
                          F.struct(*typed_columns(F.col("after"), fields)).alias("row"))
    latest = typed.groupBy(*keys).agg(F.max_by(F.struct("op", "row"), log_order()).alias("w"))
    return (latest.filter(F.col("w.op") != F.lit("DELETE"))
            .select(*[F.col(f"w.row.{f.name}").alias(f.name) for f in fields]))


def latest_event(events: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """The event with the greatest ``(ts_ms, seq)`` per row key; DELETEs are kept."""
    cols = [c for c in events.columns if c not in keys]
    order = F.struct(F.col("ts_ms"), F.col("seq"), F.col("partition"))
    return (events.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), order).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in cols]))


def row_version_history(events: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Every event with its version number and validity interval within its row.

    ``valid_to`` is the next event's ``ts_ms`` (by ``seq``), kept as is even
    when event time runs backwards; ``is_current`` marks a row's last event
    unless it is a DELETE. The window partitions by row key, so the work of one
    row never exceeds that row's own history.
    """
    w = Window.partitionBy(*keys).orderBy("seq", "partition")
    nxt = F.lead("ts_ms").over(w)
    is_last = F.lead("seq").over(w).isNull()
    return events.select(
        "topic", "partition", "seq", *keys, "op",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("ts_ms").alias("valid_from"),
        nxt.alias("valid_to"),
        (is_last & (F.col("op") != F.lit("DELETE"))).alias("is_current"))


def out_of_order_events(events: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Events whose ``ts_ms`` is below the largest ``ts_ms`` of earlier events of their row."""
    w = (Window.partitionBy(*keys).orderBy("seq", "partition")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.max("ts_ms").over(w)
    return (events.select("topic", "partition", "seq", "table", "key", "ts_ms",
                          prior.alias("prior_max_ts_ms"))
            .filter(F.col("ts_ms") < F.col("prior_max_ts_ms")))


def collect_row_events(events: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """All events of each row as seq-ordered lists of operations and positions."""
    return (events.groupBy(*keys)
            .agg(F.count("*").alias("events"),
                 F.array_sort(F.collect_list(F.struct("seq", "partition", "op"))).alias("l"))
            .select(*keys, "events",
                    F.transform("l", lambda s: s["op"]).alias("ops"),
                    F.transform("l", lambda s: s["seq"]).alias("seqs")))


def value_history(events: DataFrame, field: str, keys=ROW_KEY) -> DataFrame:
    """Each distinct successive value of ``field`` per row: when it appeared and how long it held.

    Consecutive versions with the same value collapse into one run; a run is
    ``(value, first_seq, from_ts_ms, to_ts_ms)`` with ``to_ts_ms`` the event
    time of the next different value (null for the current one).
    """
    w = Window.partitionBy(*keys).orderBy("seq", "partition")
    v = F.when(F.col("op") == F.lit("DELETE"), F.lit(None)).otherwise(F.col("after").getItem(field))
    marked = (events.select(*keys, "seq", "partition", "ts_ms", "op", v.alias("value"))
              .withColumn("_changed", ~F.col("value").eqNullSafe(F.lag("value").over(w))
                          | F.lag("seq").over(w).isNull()))
    runs = marked.filter(F.col("_changed"))
    wr = Window.partitionBy(*keys).orderBy("seq", "partition")
    return runs.select(*keys, "value", "op", F.col("seq").alias("first_seq"),
                       F.col("ts_ms").alias("from_ts_ms"),
                       F.lead("ts_ms").over(wr).alias("to_ts_ms"))


def materialize_then_and_now(events: DataFrame, fields: Sequence[Field], cutoff,
                             keys: Sequence[str] = ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """Typed current rows as of a record-time ``cutoff`` and at the end, from one aggregate.

    ``events`` carries the record ``timestamp``. Both versions come from a
    single per-key aggregate: the earlier one orders only events recorded at
    or before ``cutoff`` (later ones have no ordering value and are skipped),
    so the log is decoded and shuffled once for the two tables, which both read
    the aggregate's written result.
    """
    typed = events.select(*keys, "seq", "partition", "op", "timestamp",
                          F.struct(*typed_columns(F.col("after"), fields)).alias("row"))
    early = F.when(F.col("timestamp") <= F.lit(cutoff).cast("timestamp"), log_order())
    both = stored(typed.groupBy(*keys).agg(
        F.max_by(F.struct("op", "row"), early).alias("then"),
        F.max_by(F.struct("op", "row"), log_order()).alias("now")), "then-and-now")
    names = [f.name for f in fields]

    def version(col: str) -> DataFrame:
        live = both.filter(F.col(f"{col}.op").isNotNull() & (F.col(f"{col}.op") != F.lit("DELETE")))
        return live.select(*[F.col(f"{col}.row.{n}").alias(n) for n in names])

    return version("then"), version("now")


def current_by_id(events: DataFrame, id_value: Column, row: Column, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """``(id, row)`` of every current row, one for each id; rows without an id are left out.

    ``id_value`` and ``row`` are taken from an event's ``after`` image. Row keys can
    share an id when record keys are missing; the latest in the log then counts.
    """
    latest = (events.select(*keys, "op", log_order().alias("place"), id_value.alias("id"), row.alias("row"))
              .groupBy(*keys).agg(F.max_by(F.struct("op", "id", "row", "place"), "place").alias("w")))
    return (latest.filter((F.col("w.op") != F.lit("DELETE")) & F.col("w.id").isNotNull())
            .groupBy("w.id").agg(F.max_by("w.row", "w.place").alias("row")))
