"""Secrets in texts: assignments, access keys, long hexadecimal strings, and random-looking ones.

Random strings are found by Shannon entropy. A window slides over every candidate string, a
run of key characters; the counts of its characters, and with them the entropy, change by one
character in and one out at each step. What counts as random depends on the character class
of the string. One random window makes the whole string a secret, as the rest belongs to the
same key. Strings on an allow list are left alone.
"""

from __future__ import annotations

import hashlib
import re
from itertools import takewhile
from math import log2
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import text_column
from tarmac.sources.tables import read_table

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Character classes from narrow to wide, with the bits per character from which a window of
#: 20 characters counts as random. About 99 % of the windows drawn evenly from 16, 32 to 36, and
#: 62 to 64 characters reach them.
CLASSES = ((re.compile(r"[0-9a-fA-F-]+"), 2.88), (re.compile(r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), 3.34), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64))

#: Words in lower, upper or camel case, then a number, then a unit or word; each may be missing.
SHORT = "(?:As|At|By|Db|Do|Go|Id|If|In|Is|It|My|No|Of|On|Or|To|Up)(?![a-z])"
PLAIN = rf"(?:[a-z](?![a-z]))?+(?:{SHORT}|[A-Z]*+[a-z]{{2,}}+|[A-Z]++)*+[0-9]*+[a-z]*+"

#: Strings that look random but are no secrets: words and numbers, also joined to paths, and
#: placeholders.
ALLOWED = (re.compile(rf"{PLAIN}(?:[+/_=-]++{PLAIN})*+"), re.compile(r".*(example|placeholder|0123456789|abcdefghij).*", re.I))


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int  # what has to be masked begins here


def has_random_window(value: str, threshold: float, width: int = 20) -> bool:
    """Whether any ``width`` characters in a row have at least ``threshold`` bits per character."""
    counts: dict[str, int] = {}
    logs = [0.0, *(n * log2(n) for n in range(1, width + 1))]
    total = 0.0
    for i, c in enumerate(value):
        if i >= width:
            old = value[i - width]
            n = counts[old]
            counts[old] = n - 1
            total -= logs[n] - logs[n - 1]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += logs[n + 1] - logs[n]
        if i >= width - 1 and log2(width) - total / width >= threshold - 1e-9:
            return True
    return False


def _without(run: re.Match, secrets: list[Secret]) -> str:
    """What the secrets leave of a run."""
    parts, at = [], run.start()
    for s in sorted(s for s in secrets if s.end > run.start() and s.start < run.end()):
        parts.append(run.string[at:max(at, s.start)])
        at = max(at, s.end)
    return "".join([*parts, run.string[at:run.end()]])


def find_secrets(text: str) -> list[Secret]:
    """All secrets of a text by start, then kind. A random string of which secrets of
    other kinds leave nothing but words and numbers is not reported again."""
    assigned: list[Secret] = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        assigned = [Secret("assign", *m.span(), m.start(2)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found, first = list(assigned), 0
    for run in CANDIDATE.finditer(text):
        start, end = run.span()
        own = [Secret("access", *m.span(), m.start()) for m in ACCESS_KEY.finditer(text, start, end)]
        own += [Secret("hex", *m.span(), m.start()) for m in HEXADECIMAL.finditer(text, start, end)]
        found += own
        while first < len(assigned) and assigned[first].end <= start:  # both lists go from left to right
            first += 1
        own += takewhile(lambda s: s.start < end, map(assigned.__getitem__, range(first, len(assigned))))
        if not any(a.fullmatch(t) for a in ALLOWED for t in (run[0], _without(run, own))):
            threshold = next(t for c, t in CLASSES if c.fullmatch(run[0]))
            if has_random_window(run[0], threshold):
                found.append(Secret("entropy", start, end, start))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def joined(secrets: list[Secret]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in secrets)


def masked(text: str) -> str:
    """The text with every secret value overwritten by asterisks, its length unchanged."""
    parts, at = [], 0
    for s in find_secrets(text):
        start = max(at, s.value_start)
        if s.end > start:
            parts += [text[at:start], "*" * (s.end - start)]
            at = s.end
    return "".join([*parts, text[at:]])


def _report(text: str) -> tuple:
    secrets = find_secrets(text)
    base = [s for s in secrets if s.kind != "entropy"]
    n = [sum(s.kind == k for s in base) for k in KINDS[:3]]
    return *n, hashlib.sha256(joined(base).encode()).hexdigest(), joined(secrets)


def secrets_column():
    """A column function from text to how many secrets of each kind it has, and all spans as
    ``kind:start:end`` in characters. NULL and empty texts have none."""
    return text_column(lambda: lambda texts: list(map(_report, texts)),
                       "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_column():
    """A column function from text to the text with its secrets masked."""
    return text_column(lambda: lambda texts: [(masked(t),) for t in texts], "text string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", secrets_column()(F.col("text")).alias("found")).select("doc_id", "found.*")
