"""The trie of all conversations, with totals over every subtree.

A node is a distinct sequence of first turns. Its key combines hashes of its turns and their
depths, so that it follows from running totals and no task needs a whole conversation; keys
that do not stand for one sequence are found and made anew with another seed.

What a node adds to the nodes above it is passed up in numpy arrays: a minimal perfect hash gives each
key of a shard its slot, checked against the key stored there, and counts move from slot
to parent slot, deepest first. Shards hold whole paths from some conversations, not whole subtrees,
so a prefix that all conversations share is no heavier than others; its partial totals are
summed at the end. Long paths are cut, and what lies below a cut enters at its lower end.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.digests import joined_sha256
from tarmac.operators.ordering import numbered
from tarmac.session import saved

KEY = ["a", "b"]
PARENT = ["parent_a", "parent_b"]
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


class SlotTable:
    """A minimal perfect hash: distinct pairs of 64-bit numbers to slots 0, 1, 2 ...

    Keys that share no place of a bit array are settled and numbered by the places; the others go on to the
    next array. Looking up compares the key stored in the slot, so unknown keys have none."""

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        a, b = a[new], b[new]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.levels: list[np.ndarray] = []
        settled = 0
        while len(a):
            place = self._place(a, b, len(self.levels), size := 2 * len(a) + 1)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, settled + np.cumsum(alone) - 1, -1)
            here = alone[place]
            self.a[slots[place[here]]], self.b[slots[place[here]]] = a[here], b[here]
            self.levels.append(slots)
            settled += int(alone.sum())
            a, b = a[~here], b[~here]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        h = (a.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ h >> np.uint64(32) ^ b.view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((h ^ h >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.a)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, table in enumerate(self.levels):
            slot = table[self._place(a[left], b[left], level, len(table))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        at = np.maximum(found, 0)
        return np.where((found >= 0) & (self.a[at] == a) & (self.b[at] == b), found, -1) if len(self) else found


def passed_up(paths: pa.Table, block: int) -> pa.Table:
    """Totals over the subtrees that the paths of one shard make up. Nothing passes from one
    ``block`` of depths to the one above: what is below enters there as rows of its own."""
    columns = {c: paths.column(c).to_numpy() for c in (*KEY, *PARENT, "depth", "leaves", "saved")}
    table = SlotTable(columns["a"], columns["b"])
    slots = table.slots(columns["a"], columns["b"])
    parents, depths = np.full(len(table), -1), np.zeros(len(table), np.int64)
    parents[slots] = table.slots(columns["parent_a"], columns["parent_b"])
    depths[slots] = columns["depth"]
    parents[depths % block == 0] = -1
    leaves, tokens = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
    np.add.at(leaves, slots, columns["leaves"])
    np.add.at(tokens, slots, columns["saved"])
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(tokens, parents[level], tokens[level])
    return pa.table({"a": table.a, "b": table.b, "leaves": leaves, "saved": tokens})


def _running_keys(turns: DataFrame, seed: int, block: int) -> DataFrame:
    """``turns`` with the key of the sequence that ends there and that of its parent."""
    own = [F.xxhash64(F.lit(seed), F.lit(k), "depth", "item") for k in KEY]
    turns = turns.select("*", F.floor(F.col("depth") / block).alias("block"), *(h.alias(f"own_{k}") for h, k in zip(own, KEY)))
    blocks = turns.groupBy("conv_id", "block").agg(*(F.bit_xor(f"own_{k}").alias(k) for k in KEY))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in KEY))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = turns.select("*", *(F.bit_xor(f"own_{k}").over(so_far).alias(k) for k in KEY)).join(blocks, ["conv_id", "block"])
    keys = keys.withColumns({k: F.col(k).bitwiseXOR(F.col(f"before_{k}")) for k in KEY})
    return keys.select("conv_id", "depth", "block", "item", "n_chars", *KEY, *(F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(p) for k, p in zip(KEY, PARENT)))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, block: int = 1024, shard: int = 200_000) -> DataFrame:
    """The nodes of the trie over ``conv_id, turn, role, text`` rows.

    A node is named by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``; ``parent_conv_id`` and one depth less name its parent. ``n_convs`` conversations begin with
    it, ``n_children`` nodes follow it, ``n_leaves`` nodes of its subtree have no child (itself
    included), and ``saved_tokens`` is what the subtree saves if shared turns are stored once: each
    node's conversations but one, times the characters of its last text. ``ends_sha256`` is the
    digest of the ids, in order and joined by commas, of the conversations that end there.

    Turns count in the order of ``turn`` (NULL first), then of a digest of role and text, repeated
    rows included. NULL roles and texts count as empty; rows without a ``conv_id`` are left out, as are
    other columns. ``conversations`` names ids that may have no turn and then end at the
    root. Without any conversation there is no node."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    items = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("item"),
        F.char_length(text).cast("long").alias("n_chars"))
    items = numbered(items, ["turn", "item"], ["conv_id"], "depth").select("conv_id", "depth", "item", "n_chars")
    ids = items.select("conv_id") if conversations is None else items.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("item"), F.lit(0).cast("long").alias("n_chars"))
    items = saved(items.union(roots), "prefixes")

    for seed in count():
        paths = saved(_running_keys(items, seed, block), "prefixes")
        origin = F.struct("depth", *PARENT, "item")
        nodes = saved(paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_chars").alias("n_chars"),
                                              F.min(origin).alias("origin"), (F.min(origin) == F.max(origin)).alias("one")), "prefixes")
        if nodes.where("not one").isEmpty():
            break
    children = nodes.where("origin.depth > 0").groupBy(*(F.col(f"origin.{p}").alias(k) for p, k in zip(PARENT, KEY))).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, KEY, "left").select(
        *KEY, "conv_id", "origin.depth", *(f"origin.{p}" for p in PARENT), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")), "prefixes")

    totals = _subtree_totals(paths, nodes, block, shard)
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv_id", "last.a", "last.b")
    ends = ends.repartitionByRange(*KEY, "conv_id").withColumn("part", F.spark_partition_id())
    ends = ends.groupBy(*KEY, "part").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = joined_sha256(ends, KEY, ["part"], "ids", ",", "ends_sha256")

    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").join(above, PARENT)
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    named = below.unionByName(top).drop("leaves", "saved")
    return (named.join(totals, KEY).join(ends, KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))


def _subtree_totals(paths: DataFrame, nodes: DataFrame, block: int, shard: int) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of every node. Each node counts on the path of
    its smallest conversation; conversations that are nowhere the smallest are left out."""
    own = nodes.select("conv_id", "depth", "leaves", "saved")
    paths = paths.join(own.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaves", "saved"])
    paths = saved(paths.select("conv_id", "block", "depth", *KEY, *PARENT, "leaves", "saved"), "prefixes")
    lower = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    entering = paths.groupBy("conv_id", "block").agg(*(F.sum(c).alias(c) for c in ("leaves", "saved")))
    entering = entering.select("conv_id", "block", *(F.sum(c).over(lower).alias(c) for c in ("leaves", "saved"))).where("leaves is not null")
    cuts = paths.where(F.col("depth") % block == block - 1).drop("leaves", "saved").join(entering, ["conv_id", "block"])
    shards = max(1, -(-paths.count() // shard))
    return (paths.unionByName(cuts).groupBy(F.pmod(F.xxhash64("conv_id", "block"), F.lit(shards)).alias("shard"))
            .applyInArrow(lambda paths: passed_up(paths, block), "a long, b long, leaves long, saved long")
            .groupBy(*KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
