"""Chats from messages that quote each other: quotes tell what each message answers, and then go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.storage import settled

#: The quote marks that begin a line, with spaces between them and one after.
MARKS = r"^(?:[ \t]*>)+ ?"


def thread_starts(replies: DataFrame) -> DataFrame:
    """The first message (``thread``) that each of ``replies`` (g, o, reply_to) leads back to.

    Each round doubles the distance that a reply has been followed. Replies that have reached
    their start leave the search, so a few very long threads cost rounds over their own messages only.
    First messages are in the result too.
    """
    first = replies.select("g", F.col("reply_to").alias("o")).distinct().join(replies, ["g", "o"], "left_anti")
    found = [settled(first.select("g", "o", F.col("o").alias("thread"), F.lit(True).alias("done")))]
    ahead = replies.select("g", "o", F.col("reply_to").alias("thread"), F.lit(False).alias("done"))
    while not ahead.isEmpty():
        steps = reduce(DataFrame.unionByName, [*found, ahead]).toDF("g", "thread", "next", "done")
        moved = settled(ahead.drop("done").join(steps, ["g", "thread"]).select("g", "o", F.col("next").alias("thread"), "done"))
        found.append(moved.where("done"))
        ahead = moved.where("not done")
    return reduce(DataFrame.unionByName, found).drop("done")


def unquote(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Each message without its quotes, with the message it replies to and its thread.

    A line's quote level is the number of ``>`` before its text. Lines at level 1 come from
    the message that is answered, deeper ones from those that it quotes itself. Every quoted
    line is hashed in lower case with single spaces, and looked up among the earlier
    messages of its group; of several that have it as text of their own, the latest counts.
    The lowest level that leads to any message decides, so a reply whose direct parent is
    missing joins the thread further up. The message most lines of this level point to is
    ``reply_to``, the later one on a tie.

    The result has ``group_col``, ``thread`` (the first message that replies lead back to),
    ``order_col``, ``reply_to``, ``quote_levels`` (the deepest), the other columns, and the
    text of level 0. Sorted by the first three, every message follows the one it answers.
    Null texts stay null and messages without a group or order link to nothing. Messages
    that repeat an order share one place, and links.
    """
    named = messages.select(F.col(group_col).alias("g"), F.col(order_col).alias("o"), F.col(text_col).alias("text"), F.struct(*[c for c in messages.columns if c not in (group_col, order_col, text_col)] or [F.lit(0)]).alias("more"))
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", ""))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, MARKS, "").alias("line")))
    read = settled(named.withColumn("lines", lines))

    words = F.trim(F.regexp_replace(F.lower("l.line"), r"\s+", " "))
    passages = (
        read.where("g is not null and o is not null").select("g", "o", F.explode("lines").alias("l"))
        .select("g", "o", "l.level", (F.col("l.level") == 0).alias("own"), words.alias("words")).where("words != ''")
        .groupBy("g", "o", "level", "own", F.xxhash64("words").alias("passage")).agg(F.count("*").alias("n"))
    )
    before = Window.partitionBy("g", "passage").orderBy("o").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Quotes come half a place earlier than their message, so that its own text is no match.
    earlier = passages.withColumn("o", F.struct(F.col("o"), F.col("own").alias("own"))).withColumn("source", F.last(F.when(F.col("own"), F.col("o.o")), True).over(before))
    votes = earlier.where("not own and source is not null").groupBy("g", F.col("o.o").alias("o"), "level", "source").agg(F.sum("n").alias("n"))
    replies = settled(votes.groupBy("g", "o").agg(F.max_by("source", F.struct(-F.col("level"), "n", "source")).alias("reply_to")))

    places = thread_starts(replies).join(replies, ["g", "o"], "left")
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    others = [F.col("more")[c].alias(c) for c in messages.columns if c not in (group_col, order_col, text_col)]
    return read.join(places, ["g", "o"], "left").select(
        F.col("g").alias(group_col), F.coalesce("thread", "o").alias("thread"), F.col("o").alias(order_col), "reply_to",
        F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)).alias("quote_levels"), *others, F.trim(own).alias(text_col),
    )
