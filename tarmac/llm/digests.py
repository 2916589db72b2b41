"""SHA-256 over the texts of a key in order, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], value: str, separator: str, out: str) -> DataFrame:
    """Per key, ``out``: the lower-case SHA-256 of its ``value`` texts in ``order``, joined by
    ``separator``. Rows stream through the hash, so a task holds one batch of them whatever the
    size of a key's group. A NULL text counts as empty."""
    schema = StructType([*(rows.schema[k] for k in keys)]).add(out, StringType())
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, state = [], None, None

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(c)) for c in zip(*held)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, [*keys, out])

        for batch in batches:
            *found, texts = (batch.column(i).to_pylist() for i in range(len(keys) + 1))
            for of, text in zip(zip(*found), texts):
                if of != key or state is None:
                    if state is not None:
                        held.append((*key, state.hexdigest()))
                    key, state = of, hashlib.sha256()
                else:
                    state.update(between)
                state.update((text or "").encode())
            if len(held) > 10_000:
                yield flush()
        if state is not None:
            held.append((*key, state.hexdigest()))
        if held:
            yield flush()

    columns = [*keys, value, *(c for c in order if c not in keys)]
    return (rows.select(*columns).repartition(*keys).sortWithinPartitions(*keys, *order)
            .select(*keys, value).mapInArrow(digest, schema))
