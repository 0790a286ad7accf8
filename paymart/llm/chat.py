"""Turn trees of replies into conversations for chat training.

Messages name the message they reply to.  Self-joins on ids, each over twice the distance of the one before,
give every message its depth and the score of the branch above it; the best branches of each tree are then walked
back from leaf to root.  Only chosen branches meet their texts.

In the output a turn is ``<turn>role<turn|>text</turn>`` and a line break.  Where a role or text holds the
start of such a mark, a backslash goes behind its ``<``; one backslash is taken away again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.frames import stored

OPEN, MIDDLE, CLOSE = "<turn>", "<turn|>", "</turn>\n"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _keyed() -> Column:
    """The conversation as a key for joins, which match its null as well."""
    return F.struct("conv_id")


def replies(turns: DataFrame) -> DataFrame:
    """Conversations given as ``conv_id, turn, role, text``, as trees of one branch.

    Each turn replies to the one before.  Turns without a number come first; equal numbers go by role and
    text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    above = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("conv_id", "message_id", above.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def one_each(messages: DataFrame) -> DataFrame:
    """Messages without the rows that repeat one; of rows that differ, the first in order of their values stays."""
    others = [name for name in ("parent_id", "role", "text", "score") if name in messages.columns]
    found = messages.groupBy("conv_id", "message_id").agg(F.min(F.struct(*others)).alias("first"))
    return found.select("conv_id", "message_id", "first.*")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best paths from a leaf to its root in every tree.

    Takes ``conv_id, message_id, parent_id, score``; returns ``conv_id, leaf_id, rank, message_id, depth``
    with depth 1 at the root.  Branches rank by their mean score, then by the leaf's id.  A reply to a message that
    does not exist is a root.  A message may come once only; see ``one_each``.  Messages that reply to each other in a circle have no root and no branch.  Messages
    without a ``conv_id`` form one tree, as those of any other value do.
    """
    messages = messages.withColumn("conv_id", _keyed())
    known = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    links = (
        messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
        .join(known, ["conv_id", "parent_id"], "left")
        .select("conv_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), "total", F.lit(1).alias("depth"))
    )
    jumps = [stored(links, "reply-links")]
    open_before = None
    while True:
        now = jumps[-1]
        still_open = now.where("up IS NOT NULL").count()
        if still_open in (0, open_before):
            break
        open_before = still_open
        above = now.select(
            "conv_id",
            F.col("message_id").alias("up"),
            F.col("up").alias("further"),
            F.col("total").alias("more"),
            F.col("depth").alias("deeper"),
        )
        # Messages whose branch is followed up to its root take no further part, but others may look them up.
        longer = now.where("up IS NOT NULL").join(above, ["conv_id", "up"], "left").select(
            "conv_id",
            "message_id",
            F.col("further").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth"),
        )
        jumps.append(stored(longer.unionByName(now.where("up IS NULL")), "reply-links"))

    ends = jumps[-1].where("up IS NULL")
    answered = jumps[0].where("up IS NOT NULL").select("conv_id", F.col("up").alias("message_id")).distinct()
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    leaves = (
        ends.join(answered, ["conv_id", "message_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= per_tree)
    )
    path = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), "rank", "message_id", "depth")
    # Every distance to the leaf is one sum of the jumps, so each message is reached once.
    for power in range(len(jumps) - 2, -1, -1):
        jump = jumps[power].where("up IS NOT NULL").select("conv_id", "message_id", "up")
        reached = path.join(jump, ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", "rank", F.col("up").alias("message_id"), (F.col("depth") - 2**power).alias("depth")
        )
        path = stored(path.unionByName(reached), "reply-paths")
    return path.withColumn("conv_id", F.col("conv_id.conv_id"))


def formatted(messages: DataFrame, per_tree: int = 1, *, distinct: bool = False) -> DataFrame:
    """One training text per chosen branch: ``conv_id, leaf_id, rank, formatted, loss_spans``.

    ``loss_spans`` are the start and length, in characters of ``formatted``, of the texts of the learned
    role.  Null roles and texts are empty.  Messages without a ``conv_id`` belong together.  Of rows that
    repeat a message one counts; with ``distinct`` there are none, which saves looking for them.
    """
    messages = messages if distinct else one_each(messages)
    role, text = (escaped(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    texts = messages.select(_keyed().alias("conv_id"), "message_id", role.alias("role"), text.alias("text"))
    turn = F.concat(F.lit(OPEN), "role", F.lit(MIDDLE), "text", F.lit(CLOSE))
    along = Window.partitionBy("conv_id", "leaf_id", "rank").orderBy("depth")
    placed = (
        branches(messages, per_tree)
        .withColumn("conv_id", _keyed())
        .join(texts, ["conv_id", "message_id"])
        .withColumn("turn", turn)
        .withColumn("end", F.sum(F.char_length("turn")).over(along))
    )
    size = F.char_length("text")
    span = F.struct((F.col("end") - len(CLOSE) - size).cast("int").alias("start"), size.alias("length"))
    turns = placed.groupBy("conv_id", "leaf_id", "rank").agg(
        F.sort_array(
            F.collect_list(F.struct("depth", "turn", F.when(F.col("role") == LEARNED, span).alias("span")))
        ).alias("turns")
    )
    return turns.select(
        "conv_id.conv_id",
        "leaf_id",
        "rank",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns inside a formatted text, as an array of ``role, text``."""
    parts = F.split(text, CLOSE)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        sides = F.split(F.substr(part, F.lit(len(OPEN) + 1)), r"<turn\|>")
        return F.struct(unescaped(sides[0]).alias("role"), unescaped(sides[1]).alias("text"))

    return F.transform(turns, turn)


def read_learned(text: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one behind the other."""
    return F.array_join(
        F.transform(spans, lambda span: unescaped(F.substr(text, span["start"] + 1, span["length"]))), ""
    )
