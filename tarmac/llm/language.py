"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word ends) of a
language, most frequent first. A text is given the language whose profile its own most
frequent n-grams are least out of place in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import text_column
from tarmac.session import saved
from tarmac.sources.tables import read_table

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers (21 bits a character), ascending, and their counts."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    if letters.isspace():
        return grams, counts
    for start in range(0, len(letters) - 1, block):
        c = np.frombuffer(letters[start:start + block + 2].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        own = min(block, len(c))
        space = c == 32
        pairs, triples = c[:-1] << 21 | c[1:], c[:-2] << 42 | c[1:-1] << 21 | c[2:]
        found = np.concatenate([c[:own][~space[:own]], pairs[:own], triples[:own][~space[1:-1][:own]]])
        new, n = np.unique(found, return_counts=True)
        if start:
            new, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = new, n
    return grams, counts


class Profiles:
    """The n-grams of all languages and their rank in each; ``size`` where a language has none."""

    def __init__(self, ranked: dict[str, list[int]], size: int) -> None:
        self.languages, self.size = sorted(ranked), size
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), k] = np.arange(len(ranked[language]))

    def detect(self, text: str) -> tuple[str, float]:
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(top))


def learn_profiles(labelled: DataFrame, texts_per_language: int = 1000, size: int = 300) -> Profiles:
    """Profiles from ``(id, text, lang)`` rows with a language. At most ``texts_per_language``
    whole texts of each language are counted, chosen by a hash of the id; counting runs on the
    executors, and only the ranked n-grams come to the driver."""
    by_hash = [F.xxhash64("id"), F.col("id")]
    in_part = Window.partitionBy("lang", F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(64))).orderBy(*by_hash)
    overall = Window.partitionBy("lang").orderBy(*by_hash)
    chosen = labelled.where("lang is not null").select("id", "lang")
    for among in (in_part, overall):  # the first turn leaves few rows of a language for the second
        chosen = chosen.withColumn("turn", F.row_number().over(among)).where(F.col("turn") <= texts_per_language).drop("turn")
    chosen = saved(chosen.select("id").distinct(), "language")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                grams, counts = ngram_counts(text)
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    counts = (labelled.where("lang is not null and text is not null").join(chosen, "id").select("lang", "text")
              .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        ranked.setdefault(row.lang, []).append(row.gram)
    return Profiles(ranked, size)


def language_column(profiles: Profiles):
    """A column function from text to a struct of ``lang_pred`` and ``score``. The score is one
    less the share of the largest possible distance; texts that are NULL or have no letter get
    ``und`` and zero, and so does every text if no language was learned."""
    return text_column(lambda: lambda texts: list(map(profiles.detect, texts)), "lang_pred string, score double")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_profiles(docs: DataFrame) -> Profiles:
    """Profiles from the documents outside fold 2 of 4."""
    return learn_profiles(docs.where(~held_out("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of the table."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_column(document_profiles(docs))(F.col("text"))
    return docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
