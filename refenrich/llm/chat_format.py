"""Conversations from reply trees, formatted for training with a loss mask.

Built-in functions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash is put between < and |,
    after any that stand there, so that ``unescaped`` can tell them apart."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _one_line(role: Column) -> Column:
    """``role`` with its line breaks written as \\n and its backslashes doubled."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _all_lines(role: Column) -> Column:
    # Line breaks stand for backslashes and the other way round, until both are swapped.
    swapped = F.replace(F.replace(role, F.lit("\\\\"), F.lit("\n")), F.lit("\\n"), F.lit("\\"))
    return F.translate(swapped, "\n\\", "\\\n")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of reply trees.

    ``messages`` has tree, node, parent and score; rows without tree or node
    are left out.  Rows that repeat a node are one message, with the parent of
    the row that scores highest.  A message without a known parent is a root.  A branch is
    ranked by the sum of its scores (null counts as 0), ties by the smaller
    leaf.  Returns tree, leaf, node and depth (from 0 at the root) for each
    message of the ``branches`` best paths of each tree.

    Each join of the tree with itself doubles the distance covered, so a
    thread of a million replies takes twenty.  Messages whose parents form a
    circle have no root and are left out.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    loss = -F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    nodes = scratch.keep(
        messages.where("tree is not null and node is not null").groupBy("tree", "node")
        .agg(F.min(F.struct(loss.alias("loss"), "parent")).alias("row"))
        .select("tree", "node", "row.parent", (-F.col("row.loss")).alias("score")))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    # Per message: an ancestor, its distance, and the scores up to but without it.
    jump = scratch.keep(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.lit(1).cast("long").alias("steps"), "score"))
    jumps, reach, count = [jump], 1, jump.count()
    while reach <= count and not jump.where("up is not null").isEmpty():
        above = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("steps").alias("more"), F.col("score").alias("gain"))
        moved = jump.where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), F.col("steps") + F.col("more"),
            F.col("score") + F.col("gain"))
        # Messages that have reached their root wait there.
        jump = scratch.keep(jump.where("up is null").union(moved))
        jumps.append(jump)
        reach *= 2
    leaves = jump.where("up is null").join(
        nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    order = F.struct((-F.col("score")).alias("loss"), F.col("node").alias("leaf"), F.col("steps").alias("length"))
    if branches == 1:  # a minimum is pre-aggregated
        chosen = leaves.groupBy("tree").agg(F.min(order).alias("best"))
    else:
        ranked = F.row_number().over(Window.partitionBy("tree").orderBy("best"))
        chosen = (leaves.select("tree", order.alias("best")).withColumn("rank", ranked)
                  .where(F.col("rank") <= branches))
    paths = chosen.select("tree", F.col("best.leaf").alias("leaf"), F.col("best.leaf").alias("node"),
                          (F.col("best.length") - 1).alias("depth"))
    # The nodes found so far and their ancestors at 1, 2, 4, ... steps.
    for level, jump in enumerate(jumps[:-1]):
        further = (paths.join(jump.select("tree", "node", "up"), ["tree", "node"])
                   .where("up is not null")
                   .select("tree", "leaf", F.col("up").alias("node"), F.col("depth") - (1 << level)))
        paths = scratch.keep(paths.union(further))
    return paths


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation, with the spans of it that carry the loss.

    ``turns`` has conversation, depth, role and text.  Returns conversation,
    formatted and loss_spans, an array of (start, length) in characters, from
    1: the texts of assistant turns, escaped as they stand.  Null roles and
    texts are empty.  Turns of equal depth follow each other as they are written.
    """
    head = F.concat(F.lit(START), escaped(_one_line(F.coalesce("role", F.lit("")))), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    written = turns.select("conversation", "depth", F.concat(head, body, F.lit(f"{END}\n")).alias("written"),
                           F.length(head).alias("head"), F.length(body).alias("body"),
                           F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"))
    before = (Window.partitionBy("conversation").orderBy("depth", "written")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.col("head") + 1
    turn = F.struct("depth", "written", F.when(F.col("learned"), F.struct(
        F.col("start").cast("int").alias("start"), F.col("body").alias("length"))).alias("span"))
    ordered = F.array_sort(F.collect_list(turn))
    return (written.withColumn("start", start).groupBy("conversation").agg(ordered.alias("turns"))
            .select("conversation", F.array_join("turns.written", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        # After the role and its line break, before the end mark and its own.
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(_all_lines(unescaped(role)).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, re.escape(START))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format the best path of each reply tree and read the result back.

    ``messages`` has tree, node, parent, score, role and text.  Returns per
    tree the number of turns, digests and sizes of what the formatted text
    holds in all and under the loss mask, to compare with what went in.  Null
    roles and texts count as empty; rows that repeat a node are turns of their own.
    """
    paths = best_paths(messages)
    turns = paths.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    formatted = format_conversations(turns.withColumnRenamed("tree", "conversation"))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(
        "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"], s["length"]))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
