"""Conversations from messages that quote each other.

Replies carry what they answer as lines marked with ">", one mark for each level. Quoted
paragraphs are hashed after white space and case are evened out, and looked up among the
paragraphs that earlier messages wrote themselves. That gives each message the one it
answers, and the chain of answers gives the conversation, in which nothing is said twice
because the quotes are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

_MARKS = "^((?:[ \\t]*>)*)[ \\t]?"
# The line that mail programs put before a quote.
_ATTRIBUTION = "(?i)^.{0,200}\\b(wrote|schrieb|écrit|escribió) ?:\\s*$"
# Stand between paragraphs, and between a paragraph's level and its text, while a message is taken apart.
_BREAK, _AFTER_LEVEL = "\x01", "\x02"


def _lines(text: Column) -> Column:
    """Level and body of every line."""
    plain = F.translate(F.coalesce(text, F.lit("")), _BREAK + _AFTER_LEVEL + "\r", "")
    return F.transform(
        F.split(plain, "\n"),
        lambda line: F.struct(
            F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("body"),
        ),
    )


def _paragraphs(lines: Column) -> Column:
    """Runs of lines of one level without a blank line, as level and evened-out text."""
    before = F.concat(F.array(F.lit(None)), F.slice(lines, 1, F.size(lines) - 1))

    def joined(line: Column, previous: Column) -> Column:
        new = previous.isNull() | (previous["level"] != line["level"]) | (F.btrim(previous["body"]) == "")
        start = F.concat(F.lit(_BREAK), line["level"].cast("string"), F.lit(_AFTER_LEVEL))
        return F.concat(F.when(new, start).otherwise(" "), line["body"])

    runs = F.split(F.array_join(F.zip_with(lines, before, joined), ""), _BREAK)
    found = F.transform(
        runs,
        lambda run: F.struct(
            F.substring_index(run, _AFTER_LEVEL, 1).try_cast("int").alias("level"),
            F.btrim(F.lower(F.regexp_replace(F.substring_index(run, _AFTER_LEVEL, -1), "\\s+", " "))).alias("text"),
        ),
    )
    return F.filter(found, lambda paragraph: paragraph["text"] != "")


def _own_text(lines: Column) -> Column:
    after = F.concat(F.slice(lines, 2, F.size(lines)), F.array(F.lit(None)))
    marked = F.zip_with(
        lines,
        after,
        lambda line, following: F.when(
            (line["level"] == 0)
            & ~(F.coalesce(following["level"] > 0, F.lit(False)) & line["body"].rlike(_ATTRIBUTION)),
            line["body"],
        ),
    )
    return F.btrim(F.array_join(F.filter(marked, lambda body: body.isNotNull()), "\n"), F.lit(" \t\n"))


def link_replies(
    messages: DataFrame,
    id_column: str = "message_id",
    order_column: str = "sent_at",
    text_column: str = "text",
    mailbox_column: str | None = None,
) -> DataFrame:
    """(message_id, parent_id) for each message that quotes an earlier one of its mailbox.

    A paragraph quoted counts for the latest earlier message that wrote it. The parent is the
    message quoted at the lowest level; among several, the one with most text quoted, then the
    latest. Messages of equal order don't answer each other. An id found at several orders
    counts at the least of them, so answers never lead back to where they began.
    """
    mailbox = F.col(mailbox_column) if mailbox_column else F.lit(0)
    parts = messages.where(F.col(id_column).isNotNull() & F.col(order_column).isNotNull()).select(
        mailbox.alias("mailbox"),
        F.col(id_column).alias("message_id"),
        F.col(order_column).alias("order"),
        F.inline(_paragraphs(_lines(F.col(text_column)))),
    )
    hashed = parts.select("mailbox", "message_id", "order", "level", F.char_length("text").alias("size"), F.md5("text").alias("hash"))
    times = messages.groupBy(F.col(id_column).alias("message_id")).agg(F.min(order_column).alias("first"), F.max(order_column).alias("last"))
    reused = times.where("first < last").select("message_id", "first")
    hashed = hashed.join(reused, "message_id", "left").withColumn("order", F.coalesce("first", "order")).drop("first")
    earlier = Window.partitionBy("mailbox", "hash").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    written = F.when(F.col("level") == 0, F.struct("order", "message_id"))
    # Paragraphs of equal order form one step, so look at the steps before.
    steps = hashed.groupBy("mailbox", "hash", "order").agg(F.max(written).alias("written"))
    latest = steps.withColumn("latest", F.last("written", ignorenulls=True).over(earlier))
    quoted = hashed.where("level > 0").join(latest.where("latest is not null").select("mailbox", "hash", "order", "latest"), ["mailbox", "hash", "order"])
    amounts = quoted.groupBy("message_id", "level", "latest").agg(F.sum("size").alias("size"))
    best = F.max(F.struct((-F.col("level")).alias("level"), "size", "latest"))["latest"]["message_id"]
    return amounts.groupBy("message_id").agg(best.alias("parent_id")).where("parent_id <> message_id")


def build_conversations(
    messages: DataFrame,
    id_column: str = "message_id",
    order_column: str = "sent_at",
    text_column: str = "text",
    mailbox_column: str | None = None,
    author_column: str | None = None,
) -> DataFrame:
    """Every message without its quotes, in its place in a conversation.

    Columns: ``conversation_id``, the message that the chain of answers leads back to;
    ``depth``, the number of answers up to there; ``message_id``, ``parent_id``, ``sent_at``,
    ``author`` and ``text``. Sorted by conversation and ``sent_at``, each answer follows what
    it answers. Messages that quote nothing known begin a conversation of their own. A null
    text counts as empty; messages without an id or order are not linked. Repeated rows stay
    repeated and share their place, as do rows that reuse an id.
    """
    links = stage(link_replies(messages, id_column, order_column, text_column, mailbox_column), "reply-links")
    # Each round doubles the distance that a message looks back.
    places = links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"))
    while True:
        further = places.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        looked = stage(places.join(further, "root", "left"), "reply-places")
        places = looked.select(
            "message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
        if looked.where("next is not null").isEmpty():
            break
    rows = messages.select(
        F.col(id_column).alias("message_id"),
        F.col(order_column).alias("sent_at"),
        (F.col(author_column) if author_column else F.lit(None).cast("string")).alias("author"),
        _own_text(_lines(F.col(text_column))).alias("text"),
    )
    return (
        rows.join(links, "message_id", "left")
        .join(places, "message_id", "left")
        .select(
            F.coalesce("root", "message_id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "message_id",
            "parent_id",
            "sent_at",
            "author",
            "text",
        )
    )
