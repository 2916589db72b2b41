"""Columns computed from whole texts by Python code in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Long texts make Arrow batches of a fixed number of rows very large, so bytes bound them.
BATCH_BYTES = "4m"

Function = Callable[[list[str]], list[tuple]]


def text_column(make: Callable[[], Function], schema: str) -> Callable:
    """A column function that turns a text column into a struct column of ``schema``.

    ``make()`` runs once per task and returns the function that maps a list of texts to one
    tuple per text. NULL texts count as empty. The column goes anywhere a built-in one does,
    so a filter on it needs no join back to the documents. The session's Arrow batches are held
    to a few megabytes from here on."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = make()
        for texts in batches:
            values = ["" if t is None else t for t in texts.tolist()]
            yield pd.DataFrame(function(values), columns=names)

    return column


def word_blocks(raw: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, separated by ASCII white space, in lists of bounded size."""
    start = 0
    while len(raw) - start > size:
        end = start + size
        while end < len(raw) and raw[end] not in b" \t\n\v\f\r":
            end += 1
        yield raw[start:end].split()
        start = end
    yield raw[start:].split()
