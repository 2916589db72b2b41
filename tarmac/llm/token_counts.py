"""Token counts of whole texts for a byte-level vocabulary, without encoding most of them.

Most words of a text are a single token. Which strings of the vocabulary are one token on
their own is proven beforehand by encoding every one of them; in the texts these count one
each, and only the other strings are merged.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.bpe import BatchBpe
from tarmac.llm.packing import read_vocabulary
from tarmac.llm.texts import text_column
from tarmac.sources.tables import read_table

#: The vocabulary's split pattern, made to stop at the separator of joined strings.
PIECES = r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?![^\s\x00])|\s+"
#: Characters that are white space only for Python, and the separator.
UNUSUAL = regex.compile(r"[\0\x1c-\x1f]")

#: Added to the count of a string whose count depends on its neighbours.
DEPENDS = 1 << 40


def whole_tokens(vocabulary: str) -> list[str]:
    """The vocabulary's strings that encode alone as exactly one token."""
    library = Tokenizer.from_str(vocabulary)
    special = set(library.get_added_tokens_decoder())
    strings = [s for i in range(library.get_vocab_size()) if i not in special and "�" not in (s := library.decode([i]))]
    return [s for s, e in zip(strings, library.encode_batch_fast(strings, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens of texts cut at single spaces. A space and the characters after it up to
    the next space are encoded independently of the rest, unless white space meets white space
    there or a special token's string occurs; such texts go to the library whole."""

    def __init__(self, vocabulary: str, whole: tuple[str, ...], remembered: int = 400_000) -> None:
        self.library, self.bpe = Tokenizer.from_str(vocabulary), BatchBpe(vocabulary, PIECES)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = {s[1:]: 1 for s in whole if s[0] == " " and self._independent(s[1:])}
        self.remembered, self.known = remembered, dict(self.whole)

    def _independent(self, part: str) -> bool:
        return bool(part) and not (part[0].isspace() or part[-1].isspace() or UNUSUAL.search(part) or any(s in part for s in self.special))

    def _merge(self, strings: list[str]) -> list[int]:
        ends = self.bpe.encode(strings)[1].tolist()
        return [b - a for a, b in zip([0, *ends], ends)]

    def count(self, texts: list[str]) -> list[int]:
        counts: list[int] = []
        for start in range(0, len(texts), 256):
            split = [t.split(" ") for t in texts[start:start + 256]]
            parts = set(chain.from_iterable(s[1:] for s in split))
            if len(self.known) + len(parts) > self.remembered:
                self.known = dict(self.whole)
            new = parts - self.known.keys()
            merged = [p for p in new if self._independent(p)]
            self.known.update(dict.fromkeys(new, DEPENDS))
            self.known.update(zip(merged, self._merge([" " + p for p in merged])))
            heads = [s[0] if self._independent(s[0]) else "" for s in split]
            for text, (first, *rest), head, n in zip(texts[start:], split, heads, self._merge(heads)):
                n += sum(map(self.known.__getitem__, rest))
                if n >= DEPENDS or head != first:
                    n = len(self.library.encode(text, add_special_tokens=False).ids)
                counts.append(n)
        return counts


@lru_cache(maxsize=2)
def token_counter(vocabulary: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(vocabulary, whole)


def token_count_column(vocabulary: str):
    """A column function from text to ``n_tokens``. NULL and empty texts have none."""
    whole = tuple(whole_tokens(vocabulary))
    return text_column(lambda: lambda texts: [(n,) for n in token_counter(vocabulary, whole).count(texts)], "n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    n_tokens = token_count_column(read_vocabulary("byte_bpe_50k.json"))(F.col("text")).n_tokens
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))
