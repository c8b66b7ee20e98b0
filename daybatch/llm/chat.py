"""Conversations from reply trees, as marked-up text with the parts to learn from."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch.llm.shared import saved

#: A turn is TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Beginnings of these and other templates' control strings, with the backslashes between their first characters.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
FORMATTED = "formatted string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Break up control strings by one more backslash; ``unescape`` takes it out again."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The turns as one text, and where the texts of the role to learn from lie in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == learned:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = [part.removesuffix(END).split(TEXT) for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def reply_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, node, above): every message of every path from a reply without replies up to its root.

    ``messages`` has conv_id, node and parent. A parent that isn't there or
    isn't an earlier node counts as none, so there are no circles. Each round
    joins the paths with the links over twice as many steps as the last one.
    """
    nodes = messages.select("conv_id", "node")
    links = messages.filter("parent < node").select("conv_id", "node", F.col("parent").alias("up"))
    links = saved(links.join(nodes.withColumnRenamed("node", "up"), ["conv_id", "up"]).select("conv_id", "node", "up"), "replies")
    leaves = nodes.join(links.select("conv_id", F.col("up").alias("node")), ["conv_id", "node"], "left_anti")
    paths = saved(leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("above")), "paths")
    steps = 1
    while not links.isEmpty():
        further = paths.join(links, ["conv_id", "node"]).select("conv_id", "leaf", F.col("up").alias("node"), (F.col("above") + steps).alias("above"))
        paths = saved(paths.union(further), "paths")
        second = links.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"))
        links = saved(links.join(second, ["conv_id", "up"]).select("conv_id", "node", F.col("next").alias("up")), "replies")
        steps *= 2
    return paths


def conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """(conv_id, leaf, branch, formatted, loss): the best branches of each reply tree, each as one conversation.

    ``messages`` has conv_id, node (unique in it), parent, role, text and
    score. A branch's score is the sum of its messages', null as 0; of equal
    ones the earlier leaf comes first. Messages without conv_id or node belong
    to no tree and are left out; a null role or text is empty.
    """
    own = messages.select("conv_id", "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    own = own.filter("conv_id is not null and node is not null")
    paths = reply_paths(own).join(own.select("conv_id", "node", "score"), ["conv_id", "node"])
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    chosen = (
        paths.groupBy("conv_id", "leaf")
        .agg(F.sum("score").alias("score"))
        .withColumn("branch", F.row_number().over(best))
        .filter(F.col("branch") <= branches)
        .drop("score")
    )

    @F.pandas_udf(FORMATTED)
    def formatted(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [format_turns([(t["role"], t["text"]) for t in own], learned) for own in turns], columns=["formatted", "loss"]
        )

    turns = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text")))
    return (
        paths.drop("score")
        .join(chosen, ["conv_id", "leaf"])
        .join(own.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
        .groupBy("conv_id", "leaf", "branch")
        .agg(turns.alias("turns"))
        .select("conv_id", "leaf", "branch", formatted("turns").alias("_made"))
        .select("conv_id", "leaf", "branch", "_made.*")
    )


def as_replies(turns: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as a tree without branches: each turn answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node")).select(
        "*", (F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score")
    )
