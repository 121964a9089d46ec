"""Conversations rebuilt from messages that quote each other, as in mail and forum archives.

A reply repeats its parent's text one level deeper, and below it what the parent itself quotes.  Both
are hashed together, which tells apart messages of the same words in different conversations.  Where a
quote was shortened, its single lines are joined with the first message that wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

MARKS = r"^(?:>[ \t]?)+"


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case, white space or line-end marks only."""
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, r"\s+", " "))))


def _whole_quotes(hashed: DataFrame) -> DataFrame:
    """Messages that hold a whole passage quoted by a later one, with as much of the quotes below it
    as agrees: all, one level or none (``context`` counts the levels)."""
    half = lambda bits: F.sum(bits.cast("long"))
    passages = hashed.groupBy("message_id", "order", "level").agg(
        F.xxhash64(half(F.shiftright("hash", 32)), half(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)))).alias("hash"))
    levels = passages.groupBy("message_id", "order").agg(F.sort_array(F.collect_list(F.struct("level", "hash"))).alias("levels"))
    part = lambda start, size: F.xxhash64(F.slice("levels.hash", start, size))
    written = (levels.filter("levels[0].level = 0 and order.sent is not null")
               .select("order", F.size("levels").alias("n"), "levels", F.explode(F.sequence(F.lit(1), F.size("levels"))).alias("context"))
               .groupBy(part(F.lit(1), F.col("context")).alias("hash"))
               .agg(F.min("order").alias("first"), F.min(F.when(F.col("context") == F.col("n"), F.col("order"))).alias("complete")))
    quoted = (levels.select("message_id", "order", "levels", F.posexplode("levels").alias("at", "passage")).filter("passage.level > 0")
              .withColumn("below", F.size("levels") - F.col("at"))
              .withColumn("context", F.explode(F.array_distinct(F.array("below", F.least("below", F.lit(2)), F.lit(1)))))
              .select("message_id", "order", F.col("passage.level").alias("level"), "context", (F.col("context") == F.col("below")).alias("all"),
                      part(F.col("at") + 1, F.col("context")).alias("hash")))
    # A message that quotes nothing more than the reply does is the likelier one.
    return quoted.join(written, "hash").filter("first < order").select(
        "message_id", "level", "context", F.when(F.expr("all and complete < order"), F.col("complete")).otherwise(F.col("first")).alias("origin"))


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one.

    ``messages`` has message_id, sent (any type that orders messages) and text.  The parent is found at
    the shallowest level that any message wrote, by the longest context that agrees.  Of messages that
    the context cannot tell apart the first counts, so common lines make no more links than others.
    Messages without ``sent`` are nobody's parent.
    """
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = messages.select("message_id", F.struct("sent", "message_id").alias("order"), line).select(
        "message_id", "order", F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace("line", MARKS, "").alias("line"))
    hashed = lines.filter(F.col("line").rlike(r"\S")).select("message_id", "order", "level", F.length("line").alias("size"), _line_hash(F.col("line")).alias("hash"))
    written = hashed.filter("level = 0 and order.sent is not null").groupBy("hash").agg(F.min("order").alias("origin"))
    quoted = hashed.filter("level > 0").join(written, "hash").filter("origin < order")
    by_line = quoted.groupBy("message_id", "level", "origin").agg(F.sum("size").alias("size")).withColumn("context", F.lit(0))
    return (by_line.unionByName(_whole_quotes(hashed).withColumn("size", F.lit(0).cast("long")))
            .groupBy("message_id").agg(F.max_by("origin.message_id", F.struct(-F.col("level"), "context", "size", "origin")).alias("parent_id")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id`` (its first message), ``reply_level``, ``parent_id``,
    ``message_id``, ``role``, ``sent`` and ``text`` without quotes.

    Sorted by conversation_id, reply_level, sent and message_id, every message follows the one it
    answers.  Messages that quote nothing known begin a conversation.  A null text is empty; rows
    without a message_id are dropped, and repeats of an id count as one message.  Ancestors are found
    by doubling, so a thread of n replies takes log n rounds.
    """
    known = messages.filter("message_id is not null").dropDuplicates(["message_id"])
    parents = stored(known.select("message_id").join(link_replies(known), "message_id", "left"), "replies")
    above = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                           F.col("parent_id").isNotNull().cast("long").alias("reply_level"))
    while True:
        step = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("reply_level").alias("more"))
        above = stored(above.join(step, "top").select("message_id", F.col("next").alias("top"),
                                                      (F.col("reply_level") + F.col("more")).alias("reply_level"), (F.col("more") > 0).alias("moved")), "replies")
        if above.filter("moved").isEmpty():
            break
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: ~line.rlike(MARKS))
    return (known.select("message_id", "role", "sent", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"))
            .join(parents, "message_id").join(above.drop("moved"), "message_id")
            .select(F.col("top").alias("conversation_id"), "reply_level", "parent_id", "message_id", "role", "sent", "text"))
