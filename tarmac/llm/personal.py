"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find what is written in the usual way. Other notations, such as ``name at host dot org``
or a phone number without its country, are proposed generously, as spans that may overlap, and
boosted trees decide which of them are meant by their format and by what stands around them.

There are no labels to learn this from. Examples are made from the texts: what the strict patterns
find is written anew in its place, in other notations as positive examples and as dates,
amounts or wrong numbers as negative ones; all other proposals are negative. A threshold for each
kind, chosen on texts that the trees have not seen, keeps wrong redactions rare.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.boosting import BoostedTrees
from tarmac.llm.texts import BATCH_BYTES, text_column
from tarmac.session import saved, settings
from tarmac.sources.tables import read_table

KINDS = EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"
NAME_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

# Possessive repeats and fixed beginnings keep every pattern linear in the length of the text.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
CALL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = re.compile(r" at | ?[\[(]at[\])] ?|@")
SPELLED_HOST = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++")
SPELLED_ADDRESS = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?: dot |[\[(](?:\.|dot)[\])])[0-9]{1,3}){3}(?![0-9])")
DIGITS = re.compile(r"\(?[0-9](?:[ ()./_-]{0,2}+[0-9])++")
PART = re.compile(r"[^ ]+")

#: Words that speak for and against personal data near a number or name.
FOR = re.compile(r"mail|contact|reach|write|phone|tel|call|fax|mobile|card|visa|pay|host|server|client|addr", re.I)
AGAINST = re.compile(r"version|licen[cs]e|section|page|isbn|issn|order|total|serial|sum|price|year|date|since|until|[$€£%#=]", re.I)

#: Into so many steps scores are cut to choose a threshold.
SCORE_STEPS = 10_000


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _name_start(text: str, end: int, after: int) -> int:
    """Where the run of name characters that ends at ``end`` begins, ``after`` at the earliest."""
    before = text[after:end]
    return end - len(before) + len(before.rstrip(NAME_CHARACTERS))


def strict_spans(text: str) -> list[Span]:
    """What is written in the usual way, per kind from left to right without overlaps."""
    found, last = [], 0
    for m in HOST.finditer(text):
        if (start := _name_start(text, m.start(), max(last, text.rfind("@", last, m.start()) + 1))) < m.start():
            found.append(Span(start, EMAIL, m.end()))
            last = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), IP, m.end()))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), CARD, m.end()))
    if "+" in text:
        found += [Span(m.start(), PHONE, m.end()) for m in CALL.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Everything that may be personal data in some notation; spans overlap."""
    found = []
    if "dot" in text or "at)" in text or "at]" in text:
        found += [Span(m.start(), IP, m.end()) for m in SPELLED_ADDRESS.finditer(text)]
        for m in AT.finditer(text):
            if (host := SPELLED_HOST.match(text, m.end())) and (start := _name_start(text, m.start(), max(0, m.start() - 64))) < m.start():
                found.append(Span(start, EMAIL, host.end()))
    elif "[." in text or "(." in text:
        found += [Span(m.start(), IP, m.end()) for m in SPELLED_ADDRESS.finditer(text)]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() < 7:
            continue
        spans = [m.span()]
        if len(_digits(m[0])) > 15 and " " in m[0]:  # perhaps several numbers in a row
            spans += [(m.start() + p.start(), m.start() + p.end()) for p in PART.finditer(m[0])]
        for start, end in spans:
            n = len(_digits(text[start:end])) if end - start < 60 else 0
            found += [Span(start, PHONE, end)] * (7 <= n <= 15) + [Span(start, CARD, end)] * (13 <= n <= 19)
    return found


def features(text: str, span: Span) -> list[float]:
    """The format of a span and its surroundings in numbers."""
    value, before, after = text[span.start:span.end], text[max(0, span.start - 40):span.start], text[span.end:span.end + 20]
    groups = re.findall("[0-9]+", value)
    digits, sizes = "".join(groups), [len(g) for g in groups] or [0]
    near = before + after
    return [*(span.kind == k for k in KINDS), len(value), len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes),
            *(value.count(c) for c in " -./_()["), len(set(re.findall("[^0-9A-Za-z]", value))), " dot " in value, "at" in value,
            len(re.split("[^A-Za-z]+", value)[-1]), passes_luhn(digits) if len(digits) > 12 else -1,
            max(map(int, groups)) <= 255 if groups and max(sizes) < 10 else -1, digits[:2] in ("19", "20"),
            before[-1:].isalnum(), before[-1:].isspace(), after[:1].isalnum(), bool(FOR.search(before)), bool(AGAINST.search(before)),
            sum(c.isdigit() for c in near) / (len(near) + 1)]


def rewritten(kind: str, value: str, rng: random.Random) -> list[tuple[str | None, str]]:
    """The same data in other notations, and things that look alike but are none (kind ``None``)."""
    digits = _digits(value)
    if kind == EMAIL:
        name, host = value.split("@")
        spelled = host.replace(".", " dot ")
        return [(EMAIL, f"{name} at {spelled}"), (EMAIL, f"{name} (at) {host}"), (EMAIL, f"{name}[at]{host.replace('.', '[dot]')}"),
                (None, f"{name.strip('.0123456789')} at {host.split('.')[0]}.{name[:4]}"), (None, f"the dot at {host}")]
    if kind == IP:
        return [(IP, value.replace(".", "[.]")), (IP, value.replace(".", " dot ")), (None, value.rpartition(".")[0]), (None, value.replace(".", ","))]
    if kind == CARD:
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        wrong = [*fours[:-1], fours[-1][:-1] + str((int(digits[-1]) + rng.randint(1, 9)) % 10)]
        return [(CARD, s.join(fours)) for s in "./_"] + [(None, s.join(wrong)) for s in "./_"] + [(None, "".join(wrong))]
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    date = f"{rng.randint(1900, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return [(PHONE, f"({area}) {office}-{line}"), (PHONE, f"{area}-{office}-{line}"), (PHONE, f"{area}.{office}.{line}"), (PHONE, f"00{digits[:-10]} {area} {office} {line}"),
            (None, date), (None, f"{date[8:]}.{date[5:7]}.{date[:4]}"), (None, f"{date} {line[:2]}.{office[:2]}"), (None, f"{date[:4]}-{int(date[:4]) + 7}"),
            (None, digits[:rng.randint(7, 12)]), (None, f"{area}-{digits[0]}-{office[:2]}-{line}{area}-{digits[1]}"), (None, f"{office}/{line[:2]}/{area}")]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span.start < o.end and o.start < span.end for o in others)


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and features of what can be learned from a text."""
    strict = strict_spans(text)
    taken = _Taken(strict)
    yield from ((s.kind, 0, features(text, s)) for s in proposed_spans(text) if taken.free(s))
    for s in strict:
        value = text[s.start:s.end]
        for kind, new in rewritten(s.kind, value, random.Random(crc32(value.encode()))):
            before = text[max(0, s.start - 60):s.start]
            changed, at = before + new + text[s.end:s.end + 60], len(before)
            right = Span(at, kind or "", at + len(new))
            yield from ((p.kind, int(p == right), features(changed, p)) for p in proposed_spans(changed) if _overlaps(p, [right]))


class PersonalData:
    """Finds personal data; ``thresholds`` say per kind from which score on a proposal counts."""

    def __init__(self, trees: BoostedTrees, thresholds: dict[str, float]) -> None:
        self.trees, self.thresholds = trees, thresholds

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Per text the strict spans and the others, of which none overlap."""
        strict = [strict_spans(t) for t in texts]
        proposed = [(i, p) for i, t in enumerate(texts) if self.thresholds for p in proposed_spans(t)]
        added: list[list[Span]] = [[] for _ in texts]
        taken = [_Taken(s) for s in strict]
        proposed = [(i, p) for i, p in proposed if taken[i].free(p)]
        if proposed:
            scores = self.trees.score(np.array([features(texts[i], p) for i, p in proposed], float))
            for score, i, p in sorted(((-s, i, p) for s, (i, p) in zip(scores.tolist(), proposed))):
                if -score >= self.thresholds.get(p.kind, np.inf) and taken[i].free(p):
                    added[i].append(p)
                    taken[i].add(p)
        return list(zip(strict, added))


class _Taken:
    """Which stretches of a text are taken, in blocks, so that long lists are not searched through."""

    def __init__(self, spans: list[Span]) -> None:
        self.blocks: dict[int, list[Span]] = {}
        for s in spans:
            self.add(s)

    def add(self, span: Span) -> None:
        for block in range(span.start >> 6, (span.end >> 6) + 1):
            self.blocks.setdefault(block, []).append(span)

    def free(self, span: Span) -> bool:
        return not any(_overlaps(span, self.blocks.get(b, [])) for b in range(span.start >> 6, (span.end >> 6) + 1))


def _threshold(steps: list[tuple[int, int, int]], precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the examples are positive. Each step of
    the scores comes with its numbers of examples and of positive ones."""
    lowest, n, right = np.inf, 0, 0
    for step, count, positive in sorted(steps, reverse=True):
        n, right = n + count, right + positive
        if right >= max(20, precision * n):
            lowest = step / SCORE_STEPS
    return lowest


def document_examples(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """The examples of all documents with ``kind``, ``label`` and ``features``. Those of a third of the
    documents, chosen by a hash of the id, are set ``apart``."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((apart, *x) for batch in batches for apart, text in zip(batch["apart"], batch["text"]) for x in examples(text))
        while part := list(islice(rows, 5000)):   # a text full of numbers has many
            yield pd.DataFrame(part, columns=["apart", "kind", "label", "features"])

    texts = docs.select((F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("apart"), F.col(text_column_name).alias("text"))
    return texts.where("text is not null").mapInPandas(found, "apart boolean, kind string, label int, features array<double>")


def learn_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", precision: float = 0.99) -> PersonalData:
    """Learn from all documents, with two thirds for the trees and one for the thresholds. The driver
    gets a bounded number of different examples or only the trees, and counts per step of the scores. With fewer than 20 positive examples of a kind
    nothing is added to its strict spans."""
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}):
        rows = saved(document_examples(docs, id_column, text_column_name), "personal")
    trees = BoostedTrees().fit_rows(rows.where("not apart"))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(features)) if len(features) else [], dtype=float)

    steps = (rows.where("apart").select("kind", "label", F.floor(score("features") * SCORE_STEPS).alias("step"))
             .groupBy("kind", "step").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).collect())
    return PersonalData(trees, {k: _threshold([(r.step, r.n, r.positive) for r in steps if r.kind == k], precision) for k in {r.kind for r in steps}})


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))))


def personal_column(model: PersonalData):
    """A column function from text to how much of each kind is written in the usual way, the digest
    of these spans, and all spans as ``kind:start:end`` in characters. NULL and empty texts have none."""
    def report(texts: list[str]) -> list[tuple]:
        return [(*(sum(s.kind == k for s in strict) for k in KINDS), hashlib.sha256(joined(strict).encode()).hexdigest(), joined(strict + added))
                for strict, added in model.find(texts)]

    return text_column(lambda: report, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping ones become one."""
    parts, at = [], 0
    for s in sorted(spans):
        if s.start >= at:
            parts += [text[at:s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def redacted_column(model: PersonalData):
    """A column function from text to the ``text`` without its personal data."""
    return text_column(lambda: lambda texts: [(redact(t, strict + added),) for t, (strict, added) in zip(texts, model.find(texts))], "text string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_column(learn_personal_data(docs))(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
