"""Repairing the structure of conversations: the cheapest edits that make the turns alternate as they should.

A sound conversation may open with a system turn and then goes user,
assistant, user, assistant. Turns that are blank or said before have to go.
A depth-first branch-and-bound search finds each conversation's edits. It sees
one character a turn; the texts stay in the rows that Spark sorts and joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch.llm.shared import saved

#: Costs of the edits, and of a turn that is cut short and stays.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Role initials that may follow each state, and the state after them. The states: at the start, after a system, a user
#: and an assistant turn. A conversation may end at the start or after an assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)

#: Kinds of turns: the role's initial or "?", in the second row for turns that are cut short; "-" has to go.
WHOLE, CUT, GONE = "sua?", "SUA!", "-"
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\f\r"

EDITS = "cost long, audit string, turns array<struct<at: int, role: string>>"
FACTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@lru_cache(maxsize=None)
def steps(kind: str, state: int) -> list[tuple[str, int, int, str]]:
    """(edit, cost, state after, new role) of all that can be done before a turn of this kind, in the edits' order.

    An empty kind is the end of the conversation, where turns can only be inserted.
    """
    found = [("I", INSERT, after, role) for role, after in NEXT[state].items() if role in ROLES]
    if kind:
        found.append(("D", DELETE, state, ""))
    if kind and kind != GONE:
        extra, own = (TRUNCATED, WHOLE[CUT.index(kind)]) if kind in CUT else (0, kind)
        for role, after in NEXT[state].items():
            if role == own:
                found.append(("K", extra, after, ""))
            elif role in ROLES:
                found.append(("R", extra + REROLE, after, role))
    return sorted(found)


def suffix_bounds(kinds: str) -> list[list[float]]:
    """For each place and state, the least that the turns from there on can cost, whatever the edits' order."""
    bounds: list[list[float]] = []
    for kind in [*kinds, ""][::-1]:
        own = [0.0 if not kind and s in ENDS else inf for s in range(len(NEXT))]
        for _ in range(len(NEXT)):  # an insertion leads to another state at the same place
            for s in range(len(NEXT)):
                for edit, cost, after, _ in steps(kind, s):
                    own[s] = min(own[s], cost + (own if edit == "I" else bounds[-1])[after])
        bounds.append(own)
    return bounds[::-1]


@lru_cache(maxsize=10_000)
def cheapest_edits(kinds: str) -> tuple[int, str, list[tuple[int, str]]]:
    """(cost, audit, turns) of the cheapest edits; of equally cheap ones, those whose initials come first in ASCII.

    ``turns`` has the turns that are left: (place of the given turn or -1, new
    role's initial or "" to keep it).

    The search goes depth first, in the edits' ASCII order, so of two equally
    cheap branches the first one wins. A branch is given up when its cost and
    the bound for the turns left don't beat the best conversation found so far,
    or when an earlier branch came to the same place and state as cheaply. Once
    no branch is left, the best one is proved.
    """
    bounds = suffix_bounds(kinds)
    best, last = bounds[0][0] + 1, 0  # the bounds can be attained, so branches that are dearer needn't be followed
    reached: dict[tuple[int, int], float] = {}
    taken: list[tuple[int, str, int, str]] = [(-1, "", -1, "")]  # branch before, edit, turn, new role
    stack = [(0, 0, 0, 0)]
    while stack:
        cost, at, state, branch = stack.pop()
        if cost + bounds[at][state] >= best or cost >= reached.get((at, state), inf):
            continue
        reached[at, state] = cost
        if at == len(kinds) and state in ENDS:
            best, last = cost, branch
            continue
        for edit, more, after, role in reversed(steps(kinds[at : at + 1], state)):
            here = at if edit != "I" else -1
            taken.append((branch, edit, here, role))
            stack.append((cost + more, at + (edit != "I"), after, len(taken) - 1))
    audit, turns = [], []
    while last:
        last, edit, at, role = taken[last]
        audit.append(edit)
        if edit != "D":
            turns.append((at, role))
    return int(best), "".join(reversed(audit)), turns[::-1]


def _kind(initial: Column, gone: Column, cut: Column) -> Column:
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return F.when(gone, GONE).when(cut, F.translate(known, WHOLE, CUT)).otherwise(known)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with conversations and how it is mended, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. The first table has a row for
    each conversation: conv_id, gaps in the turn numbers, blank, duplicate and
    truncated turns (each turn's first fault), illegal neighbours, and the cost
    and audit (one initial an edit) of the repair. The second has conv_id,
    place, role and text of the turns after it, an inserted one's text empty.

    Turns go by number, null first, and equal numbers by role and text. A null
    role or text counts as empty, and a null conv_id is a conversation of its
    own. No turns give two empty tables.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = saved(
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row")), "turns"
    )
    words = F.btrim("text", F.lit(SPACE))
    # The first characters stand for the text in the order, and its checksum in comparisons, so that texts aren't moved.
    narrow = own.select(
        "conv_id", "turn", "row", "role", F.left("text", F.lit(32)).alias("begin"), F.sha2("text", 256).alias("said"),
        (words == "").alias("is_blank"), (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("is_cut"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "begin", "said", "row")
    same = Window.partitionBy("conv_id", "role", "said").orderBy("number")
    initial = F.left("role", F.lit(1))
    marked = (
        narrow.withColumn("number", F.row_number().over(order))
        .withColumn("before", F.lag(initial).over(order))
        .withColumn("is_new", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .withColumn("is_again", ~F.col("is_blank") & (F.row_number().over(same) > 1))
        .withColumn("is_cut", F.col("is_cut") & ~F.col("is_blank") & ~F.col("is_again"))
        .withColumn("kind", _kind(initial, F.col("is_blank") | F.col("is_again"), F.col("is_cut")))
    )
    legal = F.concat("before", initial).isin("su", "ua", "au")
    listed = F.array_sort(F.collect_list(F.struct("number", "kind", "row")))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("is_new"), F.lit(0)).alias("gaps"),
        F.count_if("is_blank").alias("blank"),
        F.count_if("is_again").alias("duplicate"),
        F.count_if("is_cut").alias("truncated"),
        F.count_if(~legal).alias("illegal"),
        listed.alias("listed"),
    )
    kinds = F.array_join(F.col("listed.kind"), "")

    @F.pandas_udf(EDITS)
    def searched(kinds: pd.Series) -> pd.DataFrame:
        found = [cheapest_edits(k) for k in kinds]
        turns = [[{"at": at, "role": ROLES.get(role)} for at, role in own] for _, _, own in found]
        return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found], "turns": turns})

    edited = saved(found.withColumn("edits", searched(kinds)).select("*", "edits.cost", "edits.audit"), "edits")
    left = F.transform("edits.turns", lambda t: F.struct(F.get(F.col("listed.row"), t["at"]).alias("row"), t["role"].alias("new_role")))
    placed = edited.select("conv_id", F.posexplode(left).alias("place", "left")).select("conv_id", "place", "left.*")
    repaired = placed.join(own.select("row", "role", "text"), "row", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return edited.select("conv_id", *FACTS, "audit"), repaired


def turns_digest(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): a checksum of each conversation's lines of role:text, read in order and in bounded memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, line = None, None  # the conversation and its checksum so far
        for batch in batches:
            ids, sums = [], []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if line is None or conv_id != now:
                    if line is not None:
                        ids.append(now)
                        sums.append(line.hexdigest())
                    now, line = conv_id, hashlib.sha256()
                else:
                    line.update(b"\n")
                line.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        if line is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": [line.hexdigest()]})

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return sorted_turns.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and checksum of the repaired turns of each conversation named in ``conversations``.

    One without turns has nothing to repair: zeros, an empty audit and the checksum of an empty text.
    """
    facts, repaired = repair(turns)
    facts, digests = facts.withColumnRenamed("conv_id", "_of"), turns_digest(repaired).withColumnRenamed("conv_id", "_of_turns")
    return (
        conversations.select("conv_id").distinct()
        .join(facts, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("_of_turns")), "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in FACTS],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
        )
    )
