"""Conversations put back into alternating turns by the cheapest edits.

A conversation should read ``system? (user assistant)+``, or be empty. Turns may be kept,
given another role or deleted, and empty ones may be inserted. Blank and repeated turns have to go.
The edits form a lattice whose nodes say how many turns have been read and which role came last.
Two searches run over it, one from each end, until no cheaper path can join them. Of all
crossings at the least cost the one with the alphabetically first letters wins.

Only marks of two characters per turn are brought together per conversation, never its texts.
Long conversations are solved in segments between every pair of roles and then joined.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import text_column
from tarmac.operators.ordering import numbered
from tarmac.session import saved

#: What came last: nothing, a system turn, a user turn, an assistant turn. A conversation may
#: end after nothing or after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
#: What the next user or assistant turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
RIGHT_ORDER = {"su", "ua", "au"}
SEGMENT = 64

#: Cost and letters, one per edit.
Edits = tuple[int, str]


def _steps(marks: list[str]) -> list[list[tuple[str, int, int]]]:
    """The edits out of each node ``4 * turns read + last role``: letter, cost and next node."""
    steps = []
    for i in range(len(marks) + 1):
        for last in range(4):
            edits = [(INSERT, 2, 4 * i + NEXT[last])]
            if i < len(marks):
                initial, fault = marks[i]
                edits.append((DELETE, 3, 4 * i + 4 + last))
                if fault in ".t":
                    unfinished = int(fault == "t")
                    edits.append((REROLE, 2 + unfinished, 4 * i + 4 + NEXT[last]))
                    if initial == "s" and last == NOTHING:
                        edits.append((KEEP, unfinished, 4 * i + 4 + SYSTEM))
                    elif KEPT.get(initial) == NEXT[last]:
                        edits.append((KEEP, unfinished, 4 * i + 4 + NEXT[last]))
            steps.append(edits)
    return steps


@lru_cache(maxsize=100_000)
def segment_edits(marks: str, entry: int, end: int) -> Edits | None:
    """The cheapest edits of a few turns that lead from one last role to another, if any do.

    Edits without cost always read a turn, so among nodes of equal cost the search takes those
    nearer its start first, and a node's letters are final when it is taken. Equal costs at a
    node never come with letters of which some begin the others, so the first letters
    of a part stay the first ones in the whole."""
    turns = [marks[i:i + 2] for i in range(0, len(marks), 2)]
    onward = _steps(turns)
    back: list[list] = [[] for _ in onward]
    for node, edits in enumerate(onward):
        for letter, cost, to in edits:
            back[to].append((letter, cost, node))
    start, goal = entry, 4 * len(turns) + end
    labels: list[dict[int, Edits]] = [{start: (0, "")}, {goal: (0, "")}]
    heaps, done, least = [[(0, 0, start)], [(0, 0, goal)]], [set(), set()], inf
    if start == goal:
        return 0, ""
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(len(done[1]) < len(done[0]))
        own, other = labels[side], labels[1 - side]
        _, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        cost, letters = own[node]
        for letter, more, to in (back if side else onward)[node]:
            label = cost + more, letter + letters if side else letters + letter
            if to not in own or label < own[to]:
                own[to] = label
                heappush(heaps[side], (label[0], -(to // 4) if side else to // 4, to))
            if to in other:
                least = min(least, label[0] + other[to][0])
    crossings = [labels[0][node][1] + letter + labels[1][to][1]
                 for node in done[0] for letter, cost, to in onward[node]
                 if to in done[1] and labels[0][node][0] + cost + labels[1][to][0] == least]
    return (int(least), min(crossings)) if crossings else None


def cheapest_edits(marks: str) -> Edits:
    """The cheapest edits of a whole conversation, given as two characters per turn: the role's
    initial (``s``, ``u``, ``a`` or ``*``) and its fault (``b`` blank, ``d`` repeated, ``t``
    unfinished or ``.``)."""
    cuts = [marks[i:i + 2 * SEGMENT] for i in range(0, len(marks), 2 * SEGMENT)] or [""]
    if len(cuts) == 1:
        return min(filter(None, (segment_edits(marks, NOTHING, end) for end in ENDS)))
    tables = [{(a, b): found for a in range(4) for b in range(4) if (found := segment_edits(cut, a, b))} for cut in cuts]
    while len(tables) > 1:
        tables = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in (tables[i:i + 2] for i in range(0, len(tables), 2))]
    return min(tables[0][NOTHING, end] for end in ENDS if (NOTHING, end) in tables[0])


def _joined(first: dict, second: dict) -> dict:
    """Two stretches as one: the cheapest edits between each pair of last roles."""
    found: dict = {}
    for (a, middle), (cost, letters) in first.items():
        for b in range(4):
            if rest := second.get((middle, b)):
                option = cost + rest[0], letters + rest[1]
                if (a, b) not in found or option < found[a, b]:
                    found[a, b] = option
    return found


def _report(marks: str) -> tuple:
    initials, faults = marks[::2], marks[1::2]
    illegal = sum(a + b not in RIGHT_ORDER for a, b in zip(initials, initials[1:]))
    return *(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(marks)


def _places(marks: str) -> tuple:
    """For every turn of the repaired conversation its place, the number of the turn that it was
    (none if inserted) and its new role (none if kept)."""
    places, read, last = [], 0, NOTHING
    for letter in cheapest_edits(marks)[1]:
        read += letter != INSERT
        if letter == DELETE:
            continue
        last = SYSTEM if letter == KEEP and marks[2 * read - 2] == "s" else NEXT[last]
        places.append({"place": len(places) + 1, "row_no": None if letter == INSERT else read,
                       "new_role": None if letter == KEEP else ROLES[last]})
    return (places,)


class Repair(NamedTuple):
    #: Per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    reports: DataFrame
    #: The repaired conversations: ``conv_id, place, turn, role, text``.
    turns: DataFrame


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Repair ``conv_id, turn, role, text`` rows.

    Turns count in the order of ``turn`` (NULL first), then role, then a digest of the text. A
    turn is blank without any character but ASCII white space, a duplicate if role and text
    came before in its conversation, and truncated if its last character is none of ``.!?``.
    Deleting costs 3, inserting and a new role 2, an unfinished turn that stays 1. NULL roles and
    texts count as empty; rows without a ``conv_id`` belong to no conversation and are left out. Other
    columns are ignored. ``conversations`` names ids that are reported even if no turn is left."""
    texts = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    initial = F.substring("role", 1, 1)
    ending = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(ending == "", "b").when(ending.isin(*".!?"), ".").otherwise("t")
    runs = saved(texts.groupBy("conv_id", "turn", "role", "digest", F.when(initial.isin(*"sua"), initial).otherwise("*").alias("initial"), fault.alias("fault"))
                 .agg(F.count("*").alias("copies")), "repair")
    said = ["conv_id", "role", "digest"]
    again = runs.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = runs.join(again, said, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    repeated = (F.col("copy") > 1) | (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn")))
    rows = rows.withColumn("mark", F.concat("initial", F.when(repeated & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))))
    rows = saved(numbered(rows.select(*said, "turn", "copy", "mark"), ["turn", "role", "digest", "copy"], ["conv_id"]), "repair")

    def joined_marks(order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "mark"))), lambda x: x["mark"]), "").alias("mark")

    marks = rows.groupBy("conv_id", F.floor(F.col("row_no") / 4096).alias("block")).agg(joined_marks("row_no")).groupBy("conv_id").agg(joined_marks("block"))
    marks = saved(marks, "repair")
    report = text_column(lambda: lambda texts: list(map(_report, texts)), "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    spans = runs.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    reports = marks.select("conv_id", report(F.col("mark")).alias("found")).join(spans, "conv_id").select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "found.*")
    if conversations is not None:
        reports = conversations.select("conv_id").where("conv_id is not null").distinct().join(reports, "conv_id", "left").na.fill(0).na.fill("")

    places = text_column(lambda: lambda texts: list(map(_places, texts)), "places array<struct<place long, row_no long, new_role string>>")
    placed = marks.select("conv_id", F.explode(places(F.col("mark")).places).alias("at")).select("conv_id", "at.*")
    placed = placed.join(rows.drop("mark", "copy"), ["conv_id", "row_no"], "left")
    once = texts.groupBy(*said).agg(F.first("text").alias("text"))
    repaired = placed.join(once, said, "left").select("conv_id", "place", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(reports, repaired)
