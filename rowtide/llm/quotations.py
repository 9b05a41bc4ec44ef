"""Rebuilding conversations from messages that quote each other.

A line's quote level is the number of ``>`` before it. Text of level 0 is the
message's own; what stands at a deeper level was written by an earlier one. Own
and quoted paragraphs are hashed alike, without regard to line breaks and case,
so a quoted paragraph finds the latest earlier message that wrote it. The
shallowest quote with such a message names the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import stored

# Spans of time that a paragraph's uses are split into, so that one in every message fills many tasks.
SPANS = 256


def _levels(text: Column) -> Column:
    """The lines of a text as ``(level, line)``, without their quote marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, "^((?:[ \t]*>)*)", 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, "^(?:[ \t]*>)+ ?", "").alias("line")))


def _at_level(lines: str, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def _plain_paragraphs(lines: str, level: Column) -> Column:
    """The paragraphs of a level, without regard to line breaks and case.

    Lines that other levels part are taken both as paragraphs of their own and
    joined: an answer can stand after a quoted paragraph or in the middle of it.
    """
    apart = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")
    pieces = F.concat(*[F.split(text, "\n[ \t]*\n") for text in (_at_level(lines, level), apart)])
    return F.array_distinct(F.transform(pieces, lambda x: F.lower(F.trim(F.regexp_replace(x, "\\s+", " ")))))


def _paragraphs(messages: DataFrame) -> DataFrame:
    """``(passage, level, message_id, sent)``: a hash for each paragraph of each quote level."""
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    return (messages.select("message_id", "sent", "lines", F.explode(levels).alias("level"))
            .select("message_id", "sent", "level", F.explode(_plain_paragraphs("lines", F.col("level"))).alias("plain"))
            .filter("plain <> ''")
            .select(F.xxhash64("plain").alias("passage"), F.hash("plain").alias("check"), "level", "message_id", "sent"))


def _replies(passages: DataFrame) -> DataFrame:
    """``(message_id, reply_to)``: the latest earlier message that wrote what the shallowest quote repeats."""
    first, last = passages.agg(F.min("sent"), F.max("sent")).first()
    width = max(1, ((last or 0) - (first or 0)) // SPANS + 1)
    key = ["passage", "check", "span"]
    uses = passages.withColumn("span", F.expr(f"(sent - {first or 0}L) div {width}L")).withColumn(
        "own", F.when(F.col("level") == 0, F.struct("sent", "message_id")))
    ended = Window.partitionBy("passage", "check").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = uses.groupBy(*key).agg(F.max("own").alias("latest")).select(*key, F.max("latest").over(ended).alias("carried"))
    earlier = Window.partitionBy(*key).orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    found = (uses.withColumn("latest", F.max("own").over(earlier)).filter("level > 0").join(before, key)
             .withColumn("original", F.coalesce("latest", "carried")).filter("original is not null"))
    return found.groupBy("message_id").agg(
        F.max(F.struct((-F.col("level")).alias("depth"), "original")).alias("best")).select(
        "message_id", F.col("best.original.message_id").alias("reply_to"))


def _threads(replies: DataFrame) -> DataFrame:
    """``(message_id, conversation_id, depth)`` of each reply: its first ancestor and the steps to it.

    Every round doubles the steps that a message looks back.
    """
    above = stored(replies.select("message_id", F.col("reply_to").alias("conversation_id"),
                                  F.lit(1).cast("long").alias("depth")), "threads")
    while True:
        higher = above.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("next"),
                              F.col("depth").alias("more"))
        if above.join(higher, "conversation_id", "left_semi").isEmpty():
            return above
        above = stored(above.join(higher, "conversation_id", "left").select(
            "message_id", F.coalesce("next", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")


def link_quotations(messages: DataFrame, message: str = "message_id", sent: str = "sent",
                    text: str = "text") -> DataFrame:
    """``(conversation_id, depth, sent, message_id, reply_to, text)`` for each message.

    ``sent`` is a whole number that rises with time. A conversation bears the id
    of its first message; read by ``depth``, then ``sent``, replies come after
    what they answer. ``text`` has no quotes; a null text gives an empty one.
    Messages that quote nothing known begin a conversation. Rows that share an
    id are one message with several texts, sent at the first of their times; rows without an id or time are
    linked with nothing, and without an id have no conversation.
    """
    parsed = messages.select(
        F.col(message).cast("long").alias("message_id"), F.col(sent).cast("long").alias("sent"),
        _levels(F.col(text).cast("string")).alias("lines"))
    passages = _paragraphs(parsed.filter("message_id is not null and sent is not null"))
    # An id has one time, its first, so that no two messages can each be later than the other.
    first = F.min("sent").over(Window.partitionBy("message_id"))
    passages = stored(passages.withColumn("sent", first), "passages")
    replies = stored(_replies(passages).filter("message_id <> reply_to"), "replies")
    return (parsed.join(replies, "message_id", "left").join(_threads(replies), "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id", "reply_to",
                    F.trim(_at_level("lines", F.lit(0))).alias("text")))
