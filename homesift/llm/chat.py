"""Conversations from reply trees, formatted for training a chat model.

Messages reply to messages, so a discussion is a tree. Every path from the first message to a
leaf is a possible conversation. Paths are found by self-joins that double the distance covered
each time, so a tree of depth d takes about log2(d) of them, and only message ids and scores
take part. Texts are joined to the chosen paths alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.sources.tables import materialize

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates all begin with one of these.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Keep control strings inside a text from being read as such; ``unescape`` undoes it.

    A backslash goes between the opening bracket and the rest; one that already has some gets
    one more.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Turn plain conversations (conv_id, turn, role, text) into reply trees with a single branch.

    Each row replies to the one before it by turn; rows of equal turn follow each other by role
    and text, null first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.withColumn("place", F.row_number().over(order))
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.col("place").alias("message_id"),
        F.when(F.col("place") > 1, F.col("place") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, by mean score, then least leaf id.

    Takes (tree_id, message_id, parent_id, score) and returns one row per message of a path:
    tree_id, branch (1 is the best), message_id, place (0 is the root). A message whose parent
    is missing starts a path of its own; a null score counts as 0. Messages that reply to each
    other in a circle belong to no path.
    """
    nodes = materialize(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # up: the ancestor 2 ** k steps above; steps and total: messages and score passed on the way.
    level = materialize(nodes.join(ids, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
        F.lit(1).cast("long").alias("steps"), F.col("score").alias("total")))
    at_root, below = level.where("up is null"), level.where("up is not null")
    size, jumps = nodes.count(), []
    # Messages that have reached their root leave the joins, so long paths alone pay for more of them.
    while (1 << len(jumps)) <= size and not below.isEmpty():
        jumps.append(below)
        above = at_root.unionByName(below).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
            F.col("steps").alias("more_steps"), F.col("total").alias("more"))
        level = materialize(below.join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("steps") + F.col("more_steps")).alias("steps"),
            (F.col("total") + F.col("more")).alias("total")))
        at_root, below = at_root.unionByName(level.where("up is null")), level.where("up is not null")
    parents = nodes.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = at_root.join(parents, ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("steps")).desc(), "message_id")
    path = materialize(leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select(
        "tree_id", "branch", "message_id", (F.col("steps") - 1).alias("place")))
    for k, jump in enumerate(jumps):
        higher = jump.select("tree_id", "message_id", "up")
        # Each step uses the path twice, so it is written to keep the plan from doubling.
        path = materialize(path.unionByName(path.join(higher, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("place") - (1 << k)).alias("place"))))
    return path


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen branch: tree_id, branch, formatted, loss_spans.

    ``formatted`` holds the turns one after the other with their markers; null roles and texts
    count as empty. ``loss_spans`` are the places (start, end exclusive, in characters) of the
    escaped texts of ``learned_role``, from which a model learns. A tree becomes one row, so it
    must fit into a task's memory. An empty table gives no rows. A message that was delivered more than once,
    with the same tree and message id, counts once: the least by parent, score, role and text.
    Messages without a tree id are one tree.
    """
    # Inside a struct, a missing tree id equals another in joins.
    once = messages.groupBy(F.struct("tree_id").alias("tree_id"), "message_id").agg(
        F.min(F.struct("parent_id", "score", "role", "text")).alias("first"))
    messages = materialize(once.select("tree_id", "message_id", "first.*"))
    text = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    turns = messages.select("tree_id", "message_id", text.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
                            F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"))
    turn = F.struct("place", "head", "body", "learned")
    talks = best_branches(messages, branches).join(turns, ["tree_id", "message_id"]).groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    def after(spans: Column, t: Column) -> Column:
        start = spans["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["learned"], F.concat(spans["found"], span)).otherwise(
            spans["found"]).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("found"))
    return talks.select(
        "tree_id.tree_id", "branch",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))).alias("formatted"),
        F.aggregate("turns", none, after)["found"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    parts = F.split(formatted, r"<\|im_end\|>", -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(t, MIDDLE, -1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))))
