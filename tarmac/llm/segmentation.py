"""SentencePiece encoding and decoding with the N best segmentations.

A text's encoding is the model's own. Beside it stand the N best segmentations, ranked by how
often the model uses their pieces: a forward Viterbi pass over the lattice of pieces gives the
best score with which each position can be reached, and a backward A* search from the end uses
these scores as its heuristic. Since they are exact, it finds segmentations best first.

Pieces do not cross the start of a word, so a text's lattice falls apart into one per word.
Each distinct word is searched once, and the text's N best follow from the words' lists. The
forward pass runs over all new words of a batch at once.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from math import inf
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.texts import text_column
from tarmac.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")

#: Words up to this length share a forward pass; longer ones are rare and searched alone.
SHARED_LENGTH = 64
SHARED_WORDS = 10_000

#: The score and the ids, as little-endian unsigned 32-bit numbers.
Segmentation = tuple[float, bytes]


def split_words(model: SentencePieceProcessor, text: str) -> list[str]:
    """The words of the normalised text, each without the space mark it begins with."""
    normal = model.normalize(text)
    if SPACE * 2 in normal:
        return WORD.findall(normal)
    return normal[1:].split(SPACE) if normal else []


def encode_words(model: SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """The model's own ids of words from ``split_words``. Those of a text are its words' in order."""
    mark = [model.piece_to_id(SPACE)]
    return [ids or mark for ids in model.encode([w.replace(SPACE, " ") for w in words], num_threads=1)]


class PieceLattice:
    """Segmentations by the summed scores of a SentencePiece model's pieces. A character that no
    piece covers is spelled in byte pieces.

    ``scores`` holds a score per id. Without it the model's own are used, which in a model trained
    by merges are ranks, not likelihoods. The model has to put a space before each text."""

    def __init__(self, model: bytes, scores: np.ndarray | None = None, remembered: int = 500_000) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        if self.model.normalize("a") != f"{SPACE}a":
            raise ValueError("the model does not put a space before a text")
        if scores is None:
            scores = np.array([self.model.get_score(i) for i in range(self.model.get_piece_size())])
        usual = [i for i in range(self.model.get_piece_size())
                 if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i))]
        #: Piece to id and score; beginnings of pieces that are none themselves are empty.
        self.pieces = {self.model.id_to_piece(i): (i.to_bytes(4, "little"), float(scores[i])) for i in usual}
        for piece in list(self.pieces):
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], ())
        self.byte_pieces = [(i.to_bytes(4, "little"), float(scores[i])) for i in map(self.model.piece_to_id, (f"<0x{b:02X}>" for b in range(256)))]
        for character in filter(lambda c: not self.pieces.get(c), map(chr, range(128))):
            self.pieces[character] = self.byte_pieces[ord(character)]
        self.remembered, self.known = remembered, {}
        self._index_pieces()

    def _index_pieces(self) -> None:
        """The beginnings of pieces as numbered nodes, for looking up many at once."""
        number = {piece: at for at, piece in enumerate(self.pieces, 1)} | {"": 0}
        steps = np.array([number[p[:-1]] << 21 | ord(p[-1]) for p in self.pieces], dtype=np.int64)
        order = np.argsort(steps)
        self._steps, self._nodes = steps[order], order + 1
        self._node_ids = np.array([-1, *(int.from_bytes(p[0], "little") if p else -1 for p in self.pieces.values())], dtype=np.int32)
        self._node_scores = np.array([-inf, *(p[1] if p else -inf for p in self.pieces.values())])
        self._alphabet = {p for p, known in self.pieces.items() if len(p) == 1 and known}
        self._longest_piece = max(map(len, self.pieces))

    def _follow(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node one character on from each node, 0 where no piece begins like this."""
        steps = nodes << 21 | characters
        at = np.minimum(np.searchsorted(self._steps, steps), len(self._steps) - 1)
        return np.where(self._steps[at] == steps, self._nodes[at], 0)

    def _spelled(self, character: str) -> tuple[bytes, float]:
        ids, scores = zip(*(self.byte_pieces[b] for b in character.encode()))
        return b"".join(ids), sum(scores)

    def word(self, word: str, n: int) -> tuple[list[Segmentation], float]:
        """The ``n`` best segmentations of one word, best first, ties by the search's order, and
        the score of the next one (minus infinity if there is none).

        The heuristic is exact, so an open path's priority is the score of the best segmentation
        it leads to, which its best next piece keeps. The search therefore follows that piece
        at once, and never needs more open paths than segmentations still wanted."""
        get, size = self.pieces.get, len(word)
        edges: list[list] = [[] for _ in range(size + 1)]
        reached = 0.0
        for start in range(size):
            into = edges[start + 1]
            piece = get(word[start])
            known = piece or self._spelled(word[start])
            into.append((reached + known[1], start, known))
            if piece is not None:
                for end in range(start + 2, size + 1):
                    piece = get(word[start:end])
                    if piece:
                        edges[end].append((reached + piece[1], start, piece))
                    elif piece is None:  # no longer piece begins like this
                        break
            if len(into) > 1:
                into.sort(reverse=True)
            reached = into[0][0]
        found, order = [], 0
        paths = [(-reached, 0, size, 0.0, b"")]
        while paths and len(found) < n:
            priority, _, end, behind, ids = paths.pop(0)
            wanted = n - len(found)
            while end:
                into = edges[end]
                if len(into) > 1:
                    for reached, start, (piece, score) in into[1:]:
                        if len(paths) >= wanted and -(reached + behind) >= paths[-1][0]:
                            break
                        order += 1
                        insort(paths, (-(reached + behind), order, start, behind + score, piece + ids))
                        del paths[wanted:]
                _, end, (piece, score) = into[0]
                behind, ids = behind + score, piece + ids
            found.append((-priority, ids))
        return found, -paths[0][0] if paths else -inf

    def best(self, words: list[str]) -> Iterator[tuple[str, float, bytes, float]]:
        """Each word with the score and ids of its best segmentation and the loss of its second
        best. The words are at most ``SHARED_LENGTH`` long and spelled in pieces' characters.

        The words lie beside each other, longest first: a row holds the characters at one position
        of all words that are long enough, so that every step handles a whole row."""
        words = sorted(words, key=len, reverse=True)
        lengths = np.array([len(w) for w in words])
        rows = np.searchsorted(-lengths, -np.arange(lengths[0] + 1))  # words that reach each position
        first = np.concatenate(([0], np.cumsum(rows)))
        position = np.repeat(np.arange(len(rows)), rows)
        word = np.arange(first[-1]) - first[position]
        characters = np.empty(first[-1], dtype=np.int64)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        characters[first[np.arange(len(starts)) - starts] + np.repeat(np.arange(len(words)), lengths)] = \
            np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")

        # Score and id of the piece of each length that ends at each character.
        scores = np.full((min(self._longest_piece, lengths[0]), len(characters)), -inf)
        ids = np.zeros(scores.shape, dtype=np.int32)
        nodes, end = self._follow(np.zeros_like(characters), characters), np.arange(len(characters))
        for size in range(len(scores)):
            scores[size, end], ids[size, end] = self._node_scores[nodes], self._node_ids[nodes]
            position = position + 1
            inside = word < rows[position]
            nodes, position, word = nodes[inside], position[inside], word[inside]
            end = first[position] + word
            nodes = self._follow(nodes, characters[end])
            alive = nodes > 0
            nodes, position, word, end = nodes[alive], position[alive], word[alive], end[alive]

        reached, lead = np.empty(len(characters)), np.empty(len(characters))
        chosen = np.empty(len(characters), dtype=np.int64)
        for at in range(lengths[0]):
            row = slice(first[at], first[at + 1])
            into = scores[:at + 1, row].copy()
            for size in range(min(len(into), at)):
                into[size] += reached[first[at - size - 1]:][:rows[at]]
            chosen[row] = into.argmax(axis=0)
            best = reached[row] = into.max(axis=0)
            into[chosen[row], np.arange(rows[at])] = -inf
            lead[row] = best - into.max(axis=0)

        # Follow the best pieces back from every word's end; its second best leaves them once.
        column, at = np.arange(len(words)), lengths - 1
        loss, count = np.full(len(words), inf), np.zeros(len(words), dtype=np.int64)
        found = np.empty((len(words), lengths[0]), dtype="<u4")
        while len(column):
            end = first[at] + column
            loss[column] = np.minimum(loss[column], lead[end])
            count[column] += 1
            found[column, -count[column]] = ids[chosen[end], end]
            at = at - chosen[end] - 1
            column, at = column[at >= 0], at[at >= 0]
        total = reached[first[lengths - 1] + np.arange(len(words))]
        ends, raw = np.arange(1, len(words) + 1) * found.shape[1] * 4, found.tobytes()
        for w, score, start, end, second in zip(words, total.tolist(), (ends - count * 4).tolist(), ends.tolist(), loss.tolist()):
            yield w, score, raw[start:end], second

    def _learn(self, words: set[str]) -> None:
        """Remember each word's best ids, their score, the loss of its second best and the model's ids."""
        if len(self.known) + len(words) > self.remembered:
            self.known = {}
        new = list(words - self.known.keys())
        own = {w: array("I", ids).tobytes() for w, ids in zip(new, encode_words(self.model, new))}
        shared = [SPACE + w for w in new if len(w) < SHARED_LENGTH and self._alphabet.issuperset(w)]
        for start in range(0, len(shared), SHARED_WORDS):
            for w, score, ids, loss in self.best(shared[start:start + SHARED_WORDS]):
                self.known[w[1:]] = ids, score, loss, own[w[1:]]
        for w in own.keys() - self.known.keys():
            ((score, ids),), second = self.word(SPACE + w, 1)
            self.known[w] = ids, score, score - second, own[w]

    def encode(self, texts: list[str], n: int = 1) -> list[tuple[bytes, list[Segmentation]]]:
        """Per text the model's own ids and the ``n`` best segmentations as ``(score, ids)``. An
        empty text has one, without ids."""
        split = [split_words(self.model, t) for t in texts]
        results = []
        for start in range(0, len(texts), 1024):
            part = split[start:start + 1024]
            self._learn(set().union(*part))
            results += [self._text(words, n) for words in part]
        return results

    def _text(self, words: list[str], n: int) -> tuple[bytes, list[Segmentation]]:
        """Only the ``n - 1`` words whose second best costs least can differ from their best."""
        ids, scores, losses, own = zip(*map(self.known.__getitem__, words)) if words else ((), (), (), ())
        score = sum(scores)
        changes: list[tuple[float, tuple]] = [(0.0, ())]
        for at in np.argsort(losses, kind="stable")[:n - 1].tolist():
            ((best, _), *others), _ = self.word(SPACE + words[at], n)
            options = [(0.0, ()), *((best - other, ((at, raw),)) for other, raw in others)]
            changes = nsmallest(n, ((a + b, x + y) for a, x in changes for b, y in options), key=itemgetter(0))
        found = []
        for loss, change in changes:
            changed = list(ids)
            for at, raw in change:
                changed[at] = raw
            found.append((score - loss, b"".join(changed)))
        return b"".join(own), found

    def decode(self, ids: bytes) -> str:
        """The text that ids spell, as the normaliser left it, without the added first space."""
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())

    def restores(self, text: str, ids: bytes) -> bool:
        """Whether decoding the ids gives back the normalised text."""
        return self.decode(ids) == self.model.normalize(text)[1:].replace(SPACE, " ")


@lru_cache(maxsize=2)
def piece_lattice(model: bytes, scores: bytes | None) -> PieceLattice:
    return PieceLattice(model, None if scores is None else np.frombuffer(scores))


def piece_scores(texts: DataFrame, model: bytes, held: int = 200_000) -> np.ndarray:
    """Per id the logarithm of its share of all pieces in the model's encoding of a text column.

    Each task counts up to ``held`` distinct words before it encodes them; only counts per piece
    leave it, so what the driver collects is bounded by the vocabulary. Pieces that never occur
    count as seen once."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_proto=model)
        counts, words = np.zeros(processor.get_piece_size(), dtype=np.int64), Counter()

        def add() -> None:
            encoded = encode_words(processor, list(words))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(ids) for ids in encoded])
            np.add.at(counts, np.fromiter((i for ids in encoded for i in ids), np.int64, len(times)), times)
            words.clear()

        for batch in batches:
            for text in batch.iloc[:, 0]:
                words.update(split_words(processor, text))
                if len(words) > held:
                    add()
        add()
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"id": seen, "n": counts[seen]})

    text = texts.select(F.col(f"`{texts.columns[0]}`").alias("text")).where("text IS NOT NULL")
    rows = text.mapInPandas(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(SentencePieceProcessor(model_proto=model).get_piece_size())
    for row in rows:
        counts[row.id] = row.n
    return np.log(counts / counts.sum())


def segmentation_column(model: bytes, n: int, scores: np.ndarray | None = None):
    """A column function from text to the model's encoding and the ``n`` best segmentations.

    ``n_tokens`` and ``ids_crc32`` describe the encoding, ``restored`` says whether decoding it gives
    back the normalised text, and ``best`` lists the segmentations, best first, each with its
    ``score``, ``n_pieces`` and ``ids_crc32``. NULL counts as empty."""
    raw = None if scores is None else scores.astype(float).tobytes()

    def make():
        def function(texts: list[str]) -> list[tuple]:
            lattice = piece_lattice(model, raw)
            return [(len(own) // 4, zlib.crc32(own), lattice.restores(text, own),
                     [{"score": s, "n_pieces": len(ids) // 4, "ids_crc32": zlib.crc32(ids)} for s, ids in found])
                    for text, (own, found) in zip(texts, lattice.encode(texts, n))]
        return function

    return text_column(make, "n_tokens long, ids_crc32 long, restored boolean, "
                             "best array<struct<score double, n_pieces long, ids_crc32 long>>")


def ids_column(model: bytes):
    """A column function from text to the ``ids`` of the model's encoding. NULL counts as empty."""
    def make():
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: [(ids,) for ids in processor.encode(texts, num_threads=1)]

    return text_column(make, "ids array<int>")


def decoded_column(model: bytes):
    """A column function from ids to text. NULL counts as no ids."""
    def make():
        processor = SentencePieceProcessor(model_proto=model)
        return lambda rows: [(processor.decode([int(i) for i in ids]) if len(ids) else "",) for ids in rows]

    return text_column(make, "text string")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's encoding, whether it decodes to the text again, its three most likely
    segmentations, and by how much the first of them leads."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = read_table(spark, tables_dir, "documents")
    scores = piece_scores(docs.select("text"), model)
    found = docs.select("doc_id", segmentation_column(model, 3, scores)(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumn("lead", F.col("best")[0].score - F.get("best", F.lit(1)).score)
