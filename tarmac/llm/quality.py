"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule evaluated once. The ledger keeps the measurements
and one bit per failed rule, so that a policy, a named choice of rules, is a bit mask, and the
effect of adding or leaving out a rule is an aggregation over the masks, not another pass
over the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import text_column
from tarmac.sources.tables import read_table

#: Each rule says when a text fails it. A rule's bit is its place here, so new rules go last.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2027-01": tuple(RULES),
}

WHITE_SPACE, SYMBOLS, WINDOW = " \t\n\v\f\r", "#*$%&|<>", 5


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    one = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    two = np.unique(one[:-1] * len(numbers) + one[1:], return_inverse=True)[1]
    four = np.unique(two[:-2] * (len(two) + 1) + two[2:], return_inverse=True)[1]
    _, at, counts = np.unique(four[:n] * len(numbers) + one[WINDOW - 1:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[at] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` of a text. Words
    are separated by ASCII white space; only lines with a word count."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def mask_of(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy))) == 0


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the measurements and ``failures``, the bits of failed
    rules. NULL counts as an empty text. Other columns are ignored."""
    column = text_column(lambda: lambda texts: list(map(measure, texts)),
                         "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return (docs.select(F.col(id_column).alias("doc_id"), column(F.col(text_column_name)).alias("m"))
            .select("doc_id", "m.*").withColumn("failures", failures))


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many ledger rows fail it, and how many only this rule removes.
    Rows are first counted by failure bits, which leaves at most one row per combination."""
    mask, counts = mask_of(policy), rows.groupBy("failures").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, r in enumerate(RULES) if mask >> i & 1)))
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    return (counts.select("failures", "n", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("removed_by_it_alone")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of the whole ``documents`` table, with the verdicts of the base policy and of
    the current one."""
    return (ledger(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (~passes("base")).alias("base_failed"), passes("2027-01").alias("kept"), "failures"))
