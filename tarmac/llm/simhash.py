"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, taken by majority over the hashes of a text's word shingles; texts
that differ in few words differ in few bits. Fingerprints at most four bits apart are linked,
and linked documents form components.

Candidates come from an embedding. The 64 bits are 32 segments of two; the number of bits set
in each gives a point with 32 coordinates. The Manhattan distance of two points never exceeds
the bit distance of their fingerprints, so it is a lower bound. The points are joined on a
grid: the coordinates are dealt into ``blocks`` groups, and a pair within distance four
leaves all but four groups untouched, so it shares a cell in at least one choice of
``blocks - 4`` groups. Pairs of a cell are held against the lower bound, then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, spanning_stars
from tarmac.llm.texts import text_column, word_blocks
from tarmac.session import saved
from tarmac.sources.tables import read_table

LOW_BITS = 0x5555555555555555


def simhash(text: str, shingle: int = 4) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and lower-cased in A-Z. A text shorter than one
    shingle counts as a single shingle. A bit is set if more than half the XXH64 hashes
    (seed 42) have it."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.encode().lower()):
        words = tail + block
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(42))), np.uint64)
        if len(hashes):
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[max(0, len(words) - shingle + 1):]
    if not total and tail:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tail), 42)).view(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(shingle: int = 4):
    return text_column(lambda: lambda texts: [(simhash(t, shingle),) for t in texts], "fingerprint long")


def cell_masks(blocks: int, distance: int) -> list[int]:
    """For every choice of ``blocks - distance`` groups of segments, the bits they cover."""
    groups = [sum(3 << 2 * s for s in range(32) if s % blocks == b) for b in range(blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(groups, blocks - distance))]
    return signed


def segment_counts(fingerprint: Column) -> Column:
    """The embedding: per two-bit segment the number of set bits, written as 00, 01 or 11, so
    that Manhattan distance is the number of differing bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _counts(fingerprints: np.ndarray) -> np.ndarray:
    shifted, low = fingerprints >> np.uint64(1), np.uint64(LOW_BITS)
    return ((fingerprints | shifted) & low) | ((fingerprints & shifted & low) << np.uint64(1))


def links_in_cells(cells: np.ndarray, fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each cell, cut down to a star per connected set. Rows
    come sorted by cell; each is compared with the next ones of its cell, one step at a time."""
    bits = fingerprints.view(np.uint64)
    points = _counts(bits)
    at, step = np.arange(len(cells) - 1), 1
    left, right, held = [fingerprints[:0]], [fingerprints[:0]], 0
    while len(at := at[: np.searchsorted(at, len(cells) - step)]) and len(at := at[cells[at] == cells[at + step]]):
        near = at[np.bitwise_count(points[at] ^ points[at + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        left.append(fingerprints[near])
        right.append(fingerprints[near + step])
        held, step = held + len(near), step + 1
        if held > 1 << 20:
            a, b = spanning_stars(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    return spanning_stars(np.concatenate(left), np.concatenate(right))


def near_links(fingerprints: DataFrame, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most ``distance`` bits apart, thinned
    so that each connected set of a cell keeps one link per member. More ``blocks`` make
    smaller cells and more copies of each fingerprint; the result is the same."""
    tables = F.array(*(F.xxhash64(F.lit(i), F.col("point").bitwiseAND(F.lit(m)))
                       for i, m in enumerate(cell_masks(blocks, distance))))
    cells = (fingerprints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("point"))
             .select(F.explode(tables).alias("cell"), "fingerprint"))
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = value = np.empty(0, np.int64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy()])
            whole = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            if whole:
                yield pa.RecordBatch.from_arrays([*map(pa.array, links_in_cells(cell[:whole], value[:whole], distance))], ["a", "b"])
                cell, value = cell[whole:], value[whole:]
        yield pa.RecordBatch.from_arrays([*map(pa.array, links_in_cells(cell, value, distance))], ["a", "b"])

    return (cells.repartition(partitions, "cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links, itself included.

    NULL and empty texts have fingerprint zero and are linked like any other. Rows with equal
    fingerprints share a component. A NULL id is never a component's id unless the component
    has no other. Other columns are ignored. An empty table gives an empty result."""
    prints = saved(docs.select(F.col(id_column).alias("doc_id"), fingerprint_column(shingle)(F.col(text_column)).fingerprint.alias("fingerprint")), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(near_links(firsts.select("fingerprint"), distance, blocks))
    labelled = (firsts.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    linked = saved(labelled, "simhash")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(by_print, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
