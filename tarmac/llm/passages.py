"""Passages that repeat across documents, found by sparse suffixes.

Of all suffixes of a corpus only those are kept that begin at a minimiser: the ``seed`` words
with the smallest hash among all seeds of a window of ``least`` words. The choice depends on
content alone, so every passage of at least ``least`` words that two documents share begins a
kept suffix at the same place in both.

The suffixes are brought together by their seeds, which puts suffixes that begin alike next to
each other. A match is then extended to both sides over the stretch of text that the seed
stands for. Where all neighbours agree on the whole stretch, it is settled at once; where
they differ, as at the ends of a passage and around edits, each window of ``least`` words of
the stretch is compared. Comparing goes by 64-bit hashes and aggregation, so a passage that
a third of all documents share costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.texts import BATCH_BYTES
from tarmac.session import saved, settings
from tarmac.sources.tables import read_table

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([[np.uint64(1)], np.full(size, f, np.uint64).cumprod(dtype=np.uint64)]) for f in (FACTOR, INVERSE))


class Words:
    """The words of a text, separated by ASCII white space, with a hash of any stretch of them."""

    def __init__(self, text: str | None) -> None:
        words = (text or "").encode().split()
        self.count = len(words)
        self.up, self.down = _powers(max(1 << 16, 1 << self.count.bit_length()))
        hashes = pd.util.hash_array(np.array(words, object), categorize=False) if words else np.empty(0, np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], (hashes * self.up[:self.count]).cumsum(dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)

    def windows(self, starts: np.ndarray, least: int) -> np.ndarray:
        return self.hashes(starts, starts + least).view(np.int64)

    def suffixes(self, least: int, seed: int) -> tuple[np.ndarray, ...]:
        """Of each kept suffix: the seed's hash, the hash of the stretch it stands for, the first
        window of the stretch and how many windows it has."""
        if self.count < least:
            return tuple(np.empty(0, np.int64) for _ in range(4))
        at = np.arange(self.count - seed + 1)
        seeds = self.hashes(at, at + seed)
        chosen = np.lib.stride_tricks.sliding_window_view(seeds, least - seed + 1).argmin(axis=1)
        chosen += np.arange(len(chosen))
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        n = np.diff(first, append=len(chosen))
        stretch = self.hashes(first, first + n - 1 + least) + (n * 65536 + chosen[first] - first).astype(np.uint64)
        return seeds[chosen[first]].view(np.int64), stretch.view(np.int64), first, n


def _per_text(docs: DataFrame, function, schema: str) -> DataFrame:
    """``function(row) -> columns`` over every row, several result rows each, under the row's doc_id."""
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [function(row) for row in batch.itertuples(index=False)]
            columns = {n: np.concatenate(c) for n, c in zip(names, zip(*found))} if found else {n: [] for n in names}
            ids = batch["doc_id"].repeat([len(f[0]) for f in found])
            yield pd.DataFrame({"doc_id": ids.reset_index(drop=True), **columns})

    return docs.mapInPandas(run, StructType([docs.schema["doc_id"], *StructType.fromDDL(schema).fields]))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least: int = 50, seed: int = 8) -> DataFrame:
    """The stretches of each document whose every word lies in ``least`` consecutive words that
    another document has too: ``doc_id``, ``start_word``, ``end_word`` (exclusive) and
    ``first_doc_id``, the smallest id that shares part of the stretch, itself included.

    Documents without such a stretch have no row, so NULL, empty and short texts have none.
    Rows that share an id are one document; rows without an id are left out. Other columns
    are ignored."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}):
        suffixes = saved(_per_text(texts, lambda r: Words(r.text).suffixes(least, seed),
                                   "seed long, stretch long, start long, n long"), "passages")
        seeds = saved(suffixes.groupBy("seed").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                                   (F.min("stretch") == F.max("stretch")).alias("agreed"))
                      .where("first_doc_id != last").drop("last"), "passages")
        matched = saved(suffixes.join(seeds, "seed").select("doc_id", "start", "n", "agreed", "first_doc_id"), "passages")

        unsettled = matched.where("not agreed").groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

        def windows(row) -> tuple[np.ndarray, np.ndarray]:
            starts = np.concatenate([np.arange(s, s + n) for s, n in zip(row.starts, row.ns)])
            words = Words(row.text)
            starts = starts[starts + least <= words.count]  # another row with this id may be longer
            return words.windows(starts, least), starts

        compared = saved(_per_text(texts.join(unsettled, "doc_id"), windows, "window long, start long"), "passages")
        shared = saved(compared.groupBy("window").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
                       .where("first_doc_id != last").drop("last"), "passages")  # a table of its own, so that the join can split hot windows
        found = saved(matched.where("agreed").select("doc_id", "start", "n", "first_doc_id")
                      .union(compared.join(shared, "window").select("doc_id", "start", F.lit(1).cast("long"), "first_doc_id")), "passages")
    return _joined(found.select("doc_id", "start", (F.col("start") + F.col("n") - 1 + least).alias("end"), "first_doc_id"))


def _joined(stretches: DataFrame) -> DataFrame:
    """Overlapping stretches of a document as one."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (stretches.withColumn("apart", F.coalesce((F.col("start") > before).cast("int"), F.lit(0)))
            .withColumn("passage", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first_doc_id").alias("first_doc_id"))
            .drop("passage"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the whole ``documents`` table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
