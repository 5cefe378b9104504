"""Chat formatting of reply trees.

Messages answer one another and so form trees; every way from a root to a
leaf is a branch. Self-joins that double their reach each time find all
branches in a number of joins that grows with the logarithm of the longest
one. The best-scored branches of a tree are then written as conversations.

The template writes a turn as ``<|role|>text<|end|>``. Inside texts and roles
a backslash becomes ``\\s`` and the bar of ``<|`` becomes ``\\p``, so no text can
open a control string, and both are undone when a conversation is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.operators.topk import top_k_per_group
from starfold.session import materialize
from starfold.sources.tables import read_table

END = "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column, control: str) -> Column:
    """Rewrite backslashes and the bar that ends ``control``; :func:`unescape` undoes it."""
    slashed = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\s"))
    return F.replace(slashed, F.lit(control), F.lit(control[:-1] + "\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, and the sums from each message to its root.

    A message leaves the first tables when it has no ancestor that far up.
    Messages that answer each other in a circle, and those below them, never
    do; the number of tables is bounded so that the search ends for them too.
    """
    known = materialize(messages.select(
        "tree_id", "message_id", F.col("parent_id").alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("depth")), "replies")
    levels, rooted = [known.filter("up is not null")], known.filter("up is null")
    for _ in range(known.count().bit_length()):
        last = levels[-1]
        if last.isEmpty():
            break
        above = rooted.unionByName(last).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"),
            F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        further = materialize(last.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), "replies")
        levels.append(further.filter("up is not null"))
        rooted = rooted.unionByName(further.filter("up is null"))
    return levels, rooted


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, by mean message score.

    ``messages`` has (tree_id, message_id, parent_id, score), the first two
    being its key. Returns one row per message of a chosen path: tree_id,
    leaf_id, message_id, depth (1 at the root). Ties go to the smaller leaf.
    A message whose parent is absent is a root; null scores count as 0;
    messages that only a circle of replies leads to are on no path.
    """
    levels, rooted = _ancestors(messages)
    answered = levels[0].select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = rooted.join(answered, ["tree_id", "message_id"], "left_anti")
    best = top_k_per_group(
        leaves.withColumn("_mean", F.col("total") / F.col("depth")), ["tree_id"],
        [F.col("_mean").desc(), F.col("message_id")], branches, "message_id")
    path = materialize(best.select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", "depth"), "paths")
    for step, level in enumerate(levels[:-1]):
        up = level.select("tree_id", "message_id", "up")
        # Only the new part of the paths is written; the plan reads every part once.
        path = path.unionByName(materialize(path.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"),
            (F.col("depth") - 2 ** step).alias("depth")), "paths"))
    return path


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best branches of every reply tree as one conversation each.

    ``messages`` has (tree_id, message_id, parent_id, score, role, text).
    Returns tree_id, leaf_id, ``formatted`` and ``loss_spans``, the
    (start, length) in code points of every assistant text, which is what a
    model learns to write. Null roles and texts count as empty; rows without a
    tree_id or message_id belong to no tree.
    """
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.concat(F.lit("<|"), escape(F.col("role"), "|"), F.lit("|>")).alias("head"),
                            escape(F.col("text"), "<|").alias("body"))
    turns = best_branches(messages, branches).join(texts, ["tree_id", "message_id"])
    length = F.char_length("head") + F.char_length("body") + len(END)
    before = (Window.partitionBy("tree_id", "leaf_id").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.withColumn(
        "start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head"))
    ordered = F.sort_array(F.collect_list(F.struct(
        "depth", F.concat("head", "body", F.lit(END)).alias("turn"), "role", "start",
        F.char_length("body").cast("long").alias("length"))))
    return turns.groupBy("tree_id", "leaf_id").agg(ordered.alias("_turns")).select(
        "tree_id", "leaf_id", F.array_join("_turns.turn", "").alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t.role == LEARNED_ROLE),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length")))
        .alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was written from."""
    parts = F.split(formatted, r"<\|end\|>")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "|>") + 2)).alias("text")))


def read_learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, one assistant text after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees in which every row answers the row before.

    Rows are ordered by turn (null first), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and say what reading them back gives.

    Returns one row per conv_id: n_turns, turns_sha256 (role, line feed,
    text, line feed for every turn), loss_chars and loss_sha256 (the
    assistant texts, joined) and formatted_chars.
    """
    done = materialize(format_branches(as_replies(conversations)), "conversations")
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return done.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations as training text with their loss spans."""
    conversations = read_table(spark, tables_dir, "conversations")
    return format_branches(as_replies(conversations)).select(
        F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")
