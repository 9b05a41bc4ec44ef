"""The message-log source: raw change records and their decoding.

A change record is one log message: ``topic, partition, offset, timestamp,
key, value`` with ``key`` and ``value`` as UTF-8 JSON bytes. Topics are named
``<server>.<db>.<table>``; every record of one row key lives in one partition
and offsets rise in append order, so the offset orders a row's changes.

Decoding parses each value once with ``from_json`` into a typed envelope:
row images become ``map<string,string>`` so that one schema serves every
table. Numbers keep the digits they are written with. Records that cannot be
decoded are routed to a quarantine table rather than failing the job, and
tombstones (null values) are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
POSITION = ["topic", "partition", "offset"]
RAW_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"

IMAGE = T.MapType(T.StringType(), T.StringType())

# Fields of the change envelope the jobs read. Unread fields are skipped by the parser.
SOURCE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE),
    T.StructField("after", IMAGE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", SOURCE_SCHEMA),
])
# A field's number with a fraction or an exponent, which the parser would write anew (0.10 as 0.1).
WRITTEN_NUMBER = (r'(?<=\w)"(\s*:\s*)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))(?=\s*[,}])')
# What every text with such a number has. Looking for this first takes a fraction of the time.
FRACTION_OR_EXPONENT = r":\s*+-?[0-9]++[.eE]"

# Operation codes of the envelope and the names the jobs use.
OP_CODES = {"c": "INSERT", "i": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "READ"}

EVENT_COLUMNS = ["topic", "partition", "seq", "server", "db", "table", "key", "op",
                 "ts_ms", "snapshot", "before", "after"]
EVENT_DDL = ("topic string, partition int, seq bigint, server string, db string, "
             "table string, key string, op string, ts_ms bigint, snapshot string, "
             "before map<string,string>, after map<string,string>")
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "value"]


def read_change_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw change records stored as parquet with the log's six columns."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def topic_name(server: str, db: str, table: str) -> str:
    return f"{server}.{db}.{table}"


def only_topics(raw: DataFrame, topics: list[str]) -> DataFrame:
    """Keep records of the named topics; a plain equality the parquet scan can push down."""
    if len(topics) == 1:
        return raw.filter(F.col("topic") == F.lit(topics[0]))
    return raw.filter(F.col("topic").isin(topics))


def scan_topics(raw: DataFrame, pattern: str, start=None, end=None) -> DataFrame:
    """Records whose topic fully matches ``pattern`` with ``start <= timestamp < end``.

    Each distinct (topic, partition, offset) appears once; repeated deliveries of
    one record are copies, so any one of them is kept. Values are not touched.
    """
    anchored = f"^(?:{pattern})$"
    df = raw.filter(F.col("topic").rlike(anchored))
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return df.dropDuplicates(["topic", "partition", "offset"])


def _key_text(key: Column) -> Column:
    """The single value of the record's key object, as text."""
    parsed = F.from_json(key.cast("string"), IMAGE)
    return F.try_element_at(F.map_values(parsed), F.lit(1))


def parsed_alone(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as JSON objects with ``schema``, followed by an empty one.

    The result has two elements, the first not null, exactly when the text is one
    JSON object and nothing else: the parser stops silently after the first
    complete value, so the text must leave room for the element behind it.
    """
    quoted = F.when(text.rlike(FRACTION_OR_EXPONENT), F.regexp_replace(text, WRITTEN_NUMBER, '"$1"$2"')).otherwise(text)
    return F.from_json(F.concat(F.lit("["), quoted, F.lit(",{}]")), T.ArrayType(schema))


def is_one_object(parsed: Column) -> Column:
    """Whether the text behind a result of :func:`parsed_alone` is one JSON object."""
    return F.coalesce((F.size(parsed) == 2) & parsed[0].isNotNull(), F.lit(False))


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse every non-tombstone record once, tagging each as an event or a reject.

    Keeps the raw columns alongside the parsed envelope ``env`` and a ``reason``
    that is null for decodable records, ``malformed`` for values that are not a
    JSON object and ``unknown_op`` for operation codes outside c, i, u, d, r.
    """
    text = F.col("value").cast("string")
    op_map = F.create_map(*[x for k, v in OP_CODES.items() for x in (F.lit(k), F.lit(v))])
    # The parse sits inside a generator so that later filters on its result are
    # not pushed below it; pushed filters would inline and repeat the JSON parse.
    parsed = (raw.filter(F.col("value").isNotNull())
              .select(*raw.columns,
                      F.inline(F.array(F.struct(parsed_alone(text, ENVELOPE_SCHEMA).alias("objects"),
                                                F.is_valid_utf8(text).alias("utf8_ok"))))))
    env = F.get("objects", F.lit(0))
    op = op_map[env["op"]]
    reason = (F.when(~F.col("utf8_ok") | ~is_one_object(F.col("objects")), F.lit("malformed"))
              .when(op.isNull(), F.lit("unknown_op")))
    return parsed.select(*raw.columns, env.alias("env"), reason.alias("reason"), op.alias("op"))


def _topic_part(i: int) -> Column:
    return F.try_element_at(F.split(F.col("topic"), r"\.", 3), F.lit(i))


# Extra columns a job may ask decoding to carry along.
EXTRA_COLUMNS = {
    "timestamp": "timestamp",
    "source_ts_ms": "env.source.ts_ms",
    "source_name": "env.source.name",
    "source_table": "env.source.table",
}


def events_from_parsed(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Event columns from parsed records that decoded, plus any ``extra`` columns."""
    extras = [F.col(EXTRA_COLUMNS[name]).alias(name) for name in extra]
    return (parsed.filter(F.col("reason").isNull())
            .select(
                "topic", "partition", F.col("offset").alias("seq"),
                _topic_part(1).alias("server"), _topic_part(2).alias("db"),
                _topic_part(3).alias("table"),
                _key_text(F.col("key")).alias("key"),
                "op", F.col("env.ts_ms").alias("ts_ms"),
                F.col("env.source.snapshot").alias("snapshot"),
                F.col("env.before").alias("before"), F.col("env.after").alias("after"),
                *extras))


def decode_records(raw: DataFrame, distinct: bool = True,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Change events, one per distinct decodable record.

    ``distinct=False`` skips removing repeated deliveries. Jobs that keep only
    the latest record per row key (where copies collapse anyway) use it to save
    a shuffle.
    """
    events = events_from_parsed(parse_records(raw), extra)
    if distinct:
        events = events.dropDuplicates(["topic", "partition", "seq"])
    return events


def decode_rejects(raw: DataFrame) -> DataFrame:
    """The quarantine side of decoding: records with a value that do not decode."""
    return rejects_from_parsed(parse_records(raw))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed records that did not decode, one per distinct record."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS)
            .dropDuplicates(["topic", "partition", "offset"]))


def events_of_table(raw: DataFrame, table: str, server: str, db: str,
                    distinct: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded events of one table of one server, filtering topics before parsing."""
    return decode_records(only_topics(raw, [topic_name(server, db, table)]), distinct=distinct,
                          extra=extra)


def compact_change_log(raw: DataFrame) -> DataFrame:
    """Log compaction: the last record per (topic, partition, key), tombstoned keys removed.

    Records without a key are dropped; keys compare as bytes; every column,
    malformed values included, is copied from the winning record.
    """
    latest = (raw.filter(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("w")))
    return (latest.filter(F.col("w.value").isNotNull())
            .select("topic", "partition", F.col("w.offset").alias("offset"),
                    F.col("w.timestamp").alias("timestamp"), "key",
                    F.col("w.value").alias("value")))


# Records of one topic and partition that go to one file.
LANDED_RECORDS = 1_000_000


def land_change_log(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Store raw records partitioned by topic, sorted by position within each file.

    Jobs that read one table filter on ``topic``; on this layout the filter
    prunes whole folders instead of scanning every record, so the per-table
    jobs together read the log about once. Sorting by partition and offset
    keeps a row's changes close together for the per-row aggregates.
    """
    (raw.select(*RAW_COLUMNS)
     .repartition("topic", "partition", F.expr(f"offset div {LANDED_RECORDS}"))
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode(mode).partitionBy("topic").parquet(path))
