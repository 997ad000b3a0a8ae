"""Conversations in reply order, without the messages that replies quote.

A reply repeats what it answers in lines marked with ``>``, one mark for each
level.  The quoted lines, stripped of marks and spacing, are hashed and joined
to the lines that messages of the same conversation wrote themselves.  The
message that most of a reply's first-level quotes come from is what it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.staging import staged

MARKS = r"^(?:\s*>)+"


def _lines(text: Column) -> Column:
    """Lines with their quote level and their passage: case, marks and spacing don't count."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        bare = F.regexp_replace(line, MARKS, "")
        passage = F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))
        return F.struct(F.regexp_count(marks, F.lit(">")).alias("level"), passage.alias("passage"))

    return F.transform(F.split(text, "\n"), parsed)


def without_quotes(text: Column) -> Column:
    """The lines that a message's author wrote, without blank lines around them."""
    own = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(MARKS))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def reply_order(messages: DataFrame) -> DataFrame:
    """Link every message to the one it quotes, and put conversations in reply order.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns one row
    per input row: these columns, the text without quotes, with ``parent_turn``
    (the earlier message it answers, or null), ``n_quoted`` (quoted lines found
    there) and ``position``, the message's place in reply order, counted from 0.
    Sorted by ``conv_id`` and ``position``, each message comes before the replies to it,
    and they before its next sibling.

    Where a line was written more than once, the latest message before the
    reply counts, and so does it where two messages give as many lines.  Null
    text stays null and answers nothing; without ``conv_id`` or ``turn``, a message can't be
    linked and has no position.  Repeated rows are one message.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    lines = (
        messages.where("conv_id is not null and turn is not null")
        .select("conv_id", "turn", F.explode(_lines(F.col("text"))).alias("line"))
        .select("conv_id", "turn", "line.level", F.xxhash64("line.passage").alias("passage"), F.length("line.passage").alias("size"))
        .where("level < 2 and size > 0")
    )
    lines = staged(lines.groupBy("conv_id", "passage", "turn").agg(F.max("level").alias("quoted"), F.min("level").alias("level")), "quotations")
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    writer = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    hits = lines.withColumn("parent", writer).where("quoted = 1 and parent is not null")
    counted = hits.groupBy("conv_id", "turn", "parent").agg(F.count("*").alias("n"))
    best = counted.groupBy("conv_id", "turn").agg(F.max(F.struct("n", "parent")).alias("best"))
    parents = best.select("conv_id", "turn", F.col("best.parent").alias("parent_turn"), F.col("best.n").alias("n_quoted"))
    linked = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    linked = staged(linked.join(parents, ["conv_id", "turn"], "left"), "quotations")
    found = messages.join(linked.join(_positions(linked), ["conv_id", "turn"]), ["conv_id", "turn"], "left")
    return found.select(
        "conv_id",
        "turn",
        "role",
        without_quotes(F.col("text")).alias("text"),
        "parent_turn",
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
        "position",
    )


def _positions(linked: DataFrame) -> DataFrame:
    """Each message's place in reply order, from a tour that enters and leaves every message once.

    A step of the tour knows the next one; every pass doubles the stretch that
    it looks ahead, and adds up the messages entered there.
    """
    def step(turn: str, leaving: bool) -> Column:
        return F.when(F.col(turn).isNotNull(), F.struct(F.col(turn).alias("turn"), F.lit(leaving).alias("leaving")))

    siblings = Window.partitionBy("conv_id", "parent_turn").orderBy("turn")
    replies = linked.where("parent_turn is not null").groupBy("conv_id", F.col("parent_turn").alias("turn")).agg(F.min("turn").alias("reply"))
    known = linked.withColumn("sibling", F.lead("turn").over(siblings)).join(replies, ["conv_id", "turn"], "left")
    enter = known.select("conv_id", step("turn", False).alias("at"), F.coalesce(step("reply", False), step("turn", True)).alias("next"), F.lit(1).cast("long").alias("n"))
    leave = known.select("conv_id", step("turn", True).alias("at"), F.coalesce(step("sibling", False), step("parent_turn", True)).alias("next"), F.lit(0).cast("long").alias("n"))
    tour = staged(enter.union(leave), "quotations")
    while not (going := tour.where("next is not null")).isEmpty():
        ahead = tour.select("conv_id", F.col("at").alias("next"), F.col("next").alias("beyond"), F.col("n").alias("more"))
        moved = going.join(ahead, ["conv_id", "next"]).select("conv_id", "at", F.col("beyond").alias("next"), (F.col("n") + F.col("more")).alias("n"))
        tour = staged(moved.union(tour.where("next is null")), "quotations")
    sizes = linked.groupBy("conv_id").agg(F.count("*").alias("size"))
    return tour.where("not at.leaving").join(sizes, "conv_id").select("conv_id", F.col("at.turn").alias("turn"), (F.col("size") - F.col("n")).alias("position"))
