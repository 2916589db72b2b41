"""Byte-pair encoding of many strings per call, from a vocabulary in the ``tokenizers`` JSON format.

The ``tokenizers`` library builds an object per encoded string, which costs far more than the
merges themselves when millions of distinct words are encoded one by one. Here the strings of
a batch are joined with a separator, merged by ``tiktoken`` in one call, and cut apart again.
Ids and merge order come from the JSON file, so the result is the library's own.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

SEPARATOR = "\0"


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BatchBpe:
    """Encodes batches of strings that do not hold the separator ``\\0``.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file with a byte-level BPE model.
    ``pattern`` splits a string into the pieces that are merged on their own; it must not
    match across the separator. With an end-of-word suffix in the model every string is one
    word and ``pattern`` is not used.
    """

    def __init__(self, vocabulary: str, pattern: str | None = None) -> None:
        model = json.loads(vocabulary)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        self.whole_words = bool(suffix)

        def as_bytes(token: str) -> bytes:
            ended = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ended else token
            return bytes(alphabet[c] for c in body) + SEPARATOR.encode() * ended

        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        order = [*alphabet, *(c + suffix for c in alphabet if suffix), *(m.replace(" ", "") for m in merged)]
        ranks: dict[bytes, int] = {}
        ids: list[int] = []
        for token in order:
            if (raw := as_bytes(token)) not in ranks:
                ranks[raw] = len(ids)
                ids.append(vocab[token])
        self._ids = np.array(ids, dtype=np.int64)
        ends = [raw.endswith(SEPARATOR.encode()) and (self.whole_words and len(raw) > 1 or raw == SEPARATOR.encode())
                for raw in ranks]
        self._ends = np.array(ends)
        self._encoding = tiktoken.Encoding("batch", pat_str=r"[^\x00]+\x00" if suffix else pattern,
                                           mergeable_ranks=ranks, special_tokens={})

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the end of each string's ids among them."""
        if not strings:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        joined = SEPARATOR.join(strings) + SEPARATOR
        ranks = np.array(self._encoding.encode_ordinary(joined), dtype=np.int64)
        last = self._ends[ranks]
        if self.whole_words:
            return self._ids[ranks], np.flatnonzero(last) + 1
        kept = ~last
        return self._ids[ranks[kept]], np.cumsum(kept)[last]
