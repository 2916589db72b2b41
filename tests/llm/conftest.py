import os

import pytest

#: Made-up rows: a NULL id, NULL, empty and blank texts, a repeated row and a longer copy.
ROWS = [(1, "one two three four five six"), (2, None), (3, ""), (4, " \n\t"), (5, "one two  three four five six"),
        (None, "text without a number"), (1, "one two three four five six"), (7, "other words stand in this text")]


@pytest.fixture
def odd_documents(spark):
    """Columns named like those of the results come along and must not disturb."""
    rows = [(i, t, "en" if i else None, "x", 0, True, "y", 1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, n_tokens int, kept boolean, found string, start int")


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
