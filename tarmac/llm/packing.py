"""Best-fit packing of tokenized documents into training sequences of fixed length.

The pieces are dealt out evenly first, so that every partition has short ones to fill up long
ones, wherever they were stored. Every partition packs its own pieces best-fit, longest first. Nearly full sequences are done;
the others become items of the next round, in which a group of partitions packs them again,
until one group is left.

Two sequences can only become one if either is at most half full, and best-fit leaves at most one
such sequence per group. So there are no more joins to come than groups, and a group
that hands on as many of its emptiest sequences as there are groups holds back none that is needed.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tarmac.llm.bpe import BatchBpe
from tarmac.llm.texts import text_column
from tarmac.session import saved
from tarmac.sources.tables import read_table

#: What the vocabulary's own splitter keeps of a text, after normalisation.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that are white space for Python and symbols for the vocabulary's splitter.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: What the batch encoder reserves, and the strings of special tokens.
UNUSUAL = re.compile(r"\0|<\|(?:start|end)oftext\|>")


class WordEncoder:
    """Token ids of whole texts for a lower-casing word vocabulary with word ends.

    No token crosses white space, so each distinct run of other characters is encoded once and
    remembered, for at most ``remembered`` runs."""

    def __init__(self, vocabulary: str, remembered: int = 250_000) -> None:
        self.library = Tokenizer.from_str(vocabulary)
        self.bpe = BatchBpe(vocabulary)
        self.remembered, self.known = remembered, {}

    def _learn(self, runs: set[str]) -> None:
        if len(self.known) + len(runs) > self.remembered:
            self.known = {}
        order, words, counts = list(runs), [], []
        for run in order:
            plain = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            found = [plain] if plain.isalpha() else WORDS.findall(plain)
            if UNUSUAL.search(run):
                found = []
            words += found
            counts.append(len(found))
        ids, ends = self.bpe.encode(words)
        raw, at = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        word = 0
        for run, n in zip(order, counts):
            self.known[run] = raw[at[word]:at[word + n]] if n or not UNUSUAL.search(run) else None
            word += n

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for start in range(0, len(texts), 256):
            split = [t.split() for t in texts[start:start + 256]]
            if new := set().union(*split) - self.known.keys():
                if len(self.known) + len(new) > self.remembered:
                    new = set().union(*split)
                self._learn(new)
            for text, runs in zip(texts[start:], split):
                found = list(map(self.known.__getitem__, runs))
                if None in found or any(c in text for c in SEPARATORS):
                    yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    yield b"".join(found)


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def pieces_column(vocabulary: str, capacity: int, end_id: int):
    """A column function from text to its number of tokens, closing ``end_id`` included, and the
    CRC-32 of each piece of ``capacity`` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(texts: list[str]) -> list[tuple]:
        cuts = []
        for raw in word_encoder(vocabulary).encode(texts):
            raw += end
            cuts.append((len(raw) // 4, [zlib.crc32(raw[i:i + 4 * capacity]) for i in range(0, len(raw), 4 * capacity)]))
        return cuts

    return text_column(lambda: cut, "n_tokens long, crcs array<long>")


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Per document and piece: ``doc_id, piece, start, length, ids_crc32``. Only documents of
    more than ``capacity`` tokens have several pieces. NULL and empty texts are one token long."""
    cut = pieces_column(vocabulary, capacity, end_id)(F.col("text"))
    return (docs.select("doc_id", cut.alias("cut")).select("doc_id", "cut.n_tokens", F.posexplode("cut.crcs").alias("piece", "ids_crc32"))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .select("doc_id", "piece", "start", F.least(F.lit(capacity), F.col("n_tokens") - F.col("start")).cast("long").alias("length"), "ids_crc32"))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest first, each item goes where the least room is left after it. Returns the bin and
    the offset of each item. An item above the capacity gets a bin of its own."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # rooms has a bit for each amount of room that some bin has
    for i, size in zip((order := np.argsort(-sizes, kind="stable")).tolist(), sizes[order].tolist()):
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - room
        if (left := room - size) >= 0:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def _round(capacity: int, slack: int, handed_on: int, chunk: int | None):
    """One packing round within a partition: rows ``(item, length, sequence_id, offset, fill,
    done)`` come in as members of sequences and leave as members of fuller ones."""

    def pack(table: pa.Table) -> pa.RecordBatch:
        sequence, offset, fill = (table.column(c).to_numpy() for c in ("sequence_id", "offset", "fill"))
        old, first, at = np.unique(sequence, return_index=True, return_inverse=True)
        new, shift = best_fit(fill[first], capacity)
        fills = np.bincount(new, fill[first]).astype(np.int64)
        names = np.zeros(len(fills), np.int64)
        names[new[::-1]] = old[::-1]
        done = fills >= capacity - slack
        emptiest = np.argsort(fills, kind="stable")[handed_on:]
        done[emptiest] = True
        into = new[at]
        columns = {"sequence_id": names[into], "offset": offset + shift[at], "fill": fills[into], "done": done[into]}
        table = table.select(["item", "length", "part"])
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values))
        return table.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if chunk and rows >= chunk:
                yield from pack(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield from pack(pa.Table.from_batches(held))

    return run


def pack_sequences(items: DataFrame, capacity: int = 4096, slack: int = 4,
                   fan_in: int = 8, chunk: int = 200_000) -> DataFrame:
    """``items``, rows with a ``length``, with a ``sequence_id`` and the ``offset`` there. Items of
    a sequence lie without gaps from offset 0 and take at most ``capacity``.

    Sequences with at most ``slack`` room are done after their round; in the next one ``fan_in``
    groups meet. A partition packs up to ``chunk`` rows at a time. A NULL length
    counts as 0; an item longer than ``capacity`` gets a sequence of its own. Input columns
    named like the result's are replaced."""
    payload = [c for c in items.columns if c not in ("sequence_id", "offset")]
    parts = max(1, -(-items.count() // chunk))
    mixed = items.repartition(parts)
    rows = mixed.select(F.struct(*payload).alias("item"), F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
                        F.spark_partition_id().alias("part")).select("*", F.monotonically_increasing_id().alias("sequence_id"),
                                                                     F.lit(0).cast("long").alias("offset"), F.col("length").alias("fill"))
    schema = StructType([*rows.schema.fields[:3], *(StructField(c, LongType()) for c in ("sequence_id", "offset", "fill"))]).add("done", "boolean")
    packed = saved(rows.mapInArrow(_round(capacity, slack, 2 * parts, chunk), schema), "packing")
    groups = (packed.agg(F.max("part")).first()[0] or 0) + 1
    finished = []
    while groups > 1:
        finished.append(packed.where("done"))
        groups = -(-groups // fan_in)
        left = packed.where("not done").withColumn("part", F.floor(F.col("part") / fan_in).cast("int")).drop("done")
        packed = saved(left.repartition(groups, "part").mapInArrow(_round(capacity, slack, groups, None), schema), "packing")
    return reduce(DataFrame.union, [*finished, packed]).select("item.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """The pieces of all documents, each with its place in a training sequence."""
    return pack_sequences(saved(tokenized_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of the whole ``documents`` table lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary("word_bpe_49k.json"))
