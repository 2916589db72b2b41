"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its lower-cased words, hashed to a fixed number of slots. Besides one
weight per slot, the machine learns a short vector per slot; the product of two vectors is the
weight of both terms occurring together, such as an insult and the mention of a group, which
a sum of single weights cannot express.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.language import held_out
from tarmac.llm.texts import text_column
from tarmac.session import saved
from tarmac.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 18


def slots(text: str) -> list[int]:
    """The distinct slots of a text's words, ascending."""
    return sorted({xxhash.xxh32_intdigest(w) & SLOTS - 1 for w in set(WORDS.findall(text.lower()))})


def telling_pairs(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, among: np.ndarray, least_z: float, block: int = 1024) -> np.ndarray:
    """The ``among`` terms that occur together with another of them in shares of the texts that
    differ between the classes by at least ``least_z`` standard errors."""
    place = np.full(SLOTS, -1)
    place[among] = np.arange(len(among))
    rows, terms = rows[place[terms] >= 0], place[terms[place[terms] >= 0]]
    size = np.array([(labels == 0).sum(), (labels == 1).sum()])
    found = np.zeros(len(among), bool)
    for first in range(0, len(among), block):
        counts = np.zeros((2, min(block, len(among) - first), len(among) - first), np.float32)
        for label in (0, 1):
            texts = np.flatnonzero(labels == label)
            for some in np.array_split(texts, -(-len(texts) // block)):
                line = np.full(len(labels), -1)
                line[some] = np.arange(len(some))
                here = (line[rows] >= 0) & (terms >= first)
                has = np.zeros((len(some), len(among) - first), np.float32)
                has[line[rows[here]], terms[here] - first] = 1
                counts[label] += has[:, :block].T @ has
        share = counts.sum(axis=0) / len(labels)
        z = np.abs(counts[1] / size[1] - counts[0] / size[0]) / (np.sqrt(share * (1 - share) * (1 / size).sum()) + 1e-12)
        np.fill_diagonal(z, 0)
        one, other = np.nonzero(z >= least_z)
        found[first + one] = found[first + other] = True
    return among[found]


def telling_partners(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, rare: np.ndarray, least_z: float) -> np.ndarray:
    """The same for pairs with a rare term: only the few texts that have it are counted. ``rows``
    ascend; the result holds rare terms and their partners."""
    names, at = np.unique(terms, return_inverse=True)
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    by_term = np.argsort(at, kind="stable")
    starts = np.searchsorted(at[by_term], np.arange(len(names) + 1))
    size = np.array([(labels == 0).sum(), (labels == 1).sum()])

    def apart(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        share = (negative + positive) / len(labels)
        return np.abs(positive / size[1] - negative / size[0]) / (np.sqrt(share * (1 - share) * (1 / size).sum()) + 1e-12)

    found = np.zeros(len(names), bool)
    counts = [np.bincount(at[labels[rows] == y], minlength=len(names)) for y in (0, 1)]
    enough = np.maximum(apart(counts[0], 0), apart(0, counts[1])) >= least_z  # if all texts of a class had the partner
    for t in (t for t in np.searchsorted(names, rare).tolist() if enough[t]):
        texts = rows[by_term[starts[t]:starts[t + 1]]]
        near = [[at[bounds[r]:bounds[r + 1]] for r in texts[labels[texts] == y]] for y in (0, 1)]
        together = [np.bincount(np.concatenate([at[:0], *n]), minlength=len(names)) for n in near]
        partners = np.flatnonzero(np.maximum(*together) > 1)
        partners = partners[apart(*(n[partners] for n in together)) >= least_z]
        if len(partners := partners[partners != t]):
            found[partners] = found[t] = True
    return names[found]


class FactorizationMachine:
    """Binary classification of sets of slots, fitted by AdaGrad on the logistic loss.

    Slots take part whose share differs between the classes by at least ``least_z`` standard
    errors, and pairs of others whose joint share differs by ``least_pair_z``, which is higher as
    there are millions of pairs. The rest is noise at the size of the training sample. Slots in at
    least ``pair_share`` of the texts of a class are paired all at once, rarer ones each by itself."""

    def __init__(self, factors: int = 8, least_z: float = 4.0, least_pair_z: float = 7.0, pair_share: float = 0.01, epochs: int = 40, rate: float = 0.1,
                 decay: float = 1e-4, seed: int = 7) -> None:
        self.least_pair_z, self.pair_share = least_pair_z, pair_share
        self.factors, self.least_z, self.epochs, self.rate, self.decay, self.seed = factors, least_z, epochs, rate, decay, seed
        self.index: dict[int, int] = {}
        self.bias, self.weights, self.vectors = -np.inf, np.zeros(0), np.zeros((0, factors))

    def fit(self, sets: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
        """Without any example of either class every score stays zero."""
        y = np.asarray(labels, float)
        positive, negative = y.sum(), len(y) - y.sum()
        if not positive or not negative:
            return self
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        terms = np.concatenate(sets)
        among = np.bincount(terms, y[rows], SLOTS)
        total = np.bincount(terms, minlength=SLOTS)
        share = total / len(y)
        spread = np.sqrt(share * (1 - share) * (1 / positive + 1 / negative)) + 1e-12
        z = (among / positive - (total - among) / negative) / spread
        single = (np.abs(z) >= self.least_z) & (total >= 3)
        usual = (total >= 3) & ((among >= self.pair_share * positive) | (total - among >= self.pair_share * negative))
        paired = telling_pairs(rows, terms, y, np.flatnonzero(usual & ~single), self.least_pair_z)
        open_ = (total >= 3) & ~single
        rare = telling_partners(rows[open_[terms]], terms[open_[terms]], y, np.flatnonzero(open_ & ~usual), self.least_pair_z)
        chosen = np.union1d(np.flatnonzero(single), np.union1d(paired, rare))
        self.index = {s: i for i, s in enumerate(chosen.tolist())}
        place = np.full(SLOTS, -1)
        place[chosen] = np.arange(len(chosen))
        rows, terms = rows[place[terms] >= 0], place[terms[place[terms] >= 0]]
        rng = np.random.default_rng(self.seed)
        self.bias, self.weights = float(np.log(positive / negative)), np.zeros(len(chosen))
        self.vectors = rng.normal(0, 0.05, (len(chosen), self.factors))
        seen = [1e-8, np.full(len(chosen), 1e-8), np.full((len(chosen), self.factors), 1e-8)]
        bounds = np.searchsorted(rows, np.arange(len(sets) + 1))
        for _ in range(self.epochs):
            for batch in np.array_split(rng.permutation(len(sets)), max(1, len(sets) // 256)):
                at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
                row, term = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch]), terms[at]
                sums = np.stack([np.bincount(row, v, len(batch)) for v in self.vectors[term].T], axis=1)
                squares = np.bincount(row, (self.vectors[term] ** 2).sum(axis=1), len(batch))
                raw = self.bias + np.bincount(row, self.weights[term], len(batch)) + ((sums ** 2).sum(axis=1) - squares) / 2
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[batch]) / len(batch)
                by_weight = np.bincount(term, error[row], len(chosen)) + self.decay * self.weights
                slopes = error[row, None] * (sums[row] - self.vectors[term])
                by_vector = self.decay * self.vectors + np.stack([np.bincount(term, s, len(chosen)) for s in slopes.T], axis=1)
                seen = [s + g ** 2 for s, g in zip(seen, (error.sum(), by_weight, by_vector))]
                self.bias -= self.rate * error.sum() / seen[0] ** 0.5
                self.weights -= self.rate * by_weight / np.sqrt(seen[1])
                self.vectors -= self.rate * by_vector / np.sqrt(seen[2])
        return self

    def score(self, found: list[int]) -> float:
        if self.bias == -np.inf:
            return 0.0
        at = [self.index[s] for s in found if s in self.index]
        vectors = self.vectors[at]
        pairs = ((vectors.sum(axis=0) ** 2).sum() - (vectors ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -700, 700))))


def fit_toxicity(texts: DataFrame, labels: DataFrame, most: int = 20_000) -> FactorizationMachine:
    """A machine fitted to texts ``(id, text)`` and ``(id, label)``. At most ``most`` labelled texts are
    used, chosen by a hash of the id before any text is read; their slots are computed on the
    executors. Rows without a label or id are left out; repeated rows count as often as they occur."""
    labels = labels.where("label is not null")
    chosen = texts.select("id").join(labels, "id").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)
    sample = saved(labels.join(saved(chosen, "toxicity"), "id"), "toxicity")
    packed = text_column(lambda: lambda texts: [(np.array(slots(t), np.int32).tobytes(),) for t in texts], "slots binary")
    rows = texts.join(sample, "id").select("id", packed(F.col("text")).slots.alias("slots"), "label")
    rows = sorted(rows.collect(), key=lambda r: (str(r.id), r.label))
    return FactorizationMachine().fit([np.frombuffer(r.slots, np.int32) for r in rows], np.array([r.label for r in rows]))


def toxicity_column(machine: FactorizationMachine):
    """A column function from text to ``score``, the likelihood of the toxic class. NULL and empty
    texts get the score of a text without any telling word."""
    return text_column(lambda: lambda texts: [(machine.score(slots(t)),) for t in texts], "score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0)).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    machine = fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return (docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), toxicity_column(machine)(F.col("text")).score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
