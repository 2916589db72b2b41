import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.segmentation import (SPACE, PieceLattice, decoded_column, ids_column, piece_scores,
                                     segmentation_column)

ODD_TEXTS = ["", " ", "  ", "   x  y ", SPACE, f"a{SPACE}{SPACE}b", "日本語 テキスト", "\n\n a\tb\0", "🙂🙂 x", "<s> </s>", "é" * 100]


@pytest.fixture
def model(vocabularies):
    return Path(vocabularies, "piece_bpe_32k.model").read_bytes()


def mixed_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("the anino  \nß語") for _ in range(rng.randint(0, 10))) for _ in range(n)]


def test_n_best_equals_enumeration_and_decodes(model):
    lattice = PieceLattice(model)

    def every(word, score=0.0):
        if not word:
            return [score]
        found = []
        for end in range(1, len(word) + 1):
            if piece := lattice.pieces.get(word[:end]):
                found += every(word[end:], score + piece[1])
            elif end == 1:
                found += every(word[1:], score + sum(lattice.byte_pieces[b][1] for b in word[0].encode()))
        return found

    for text in mixed_texts(100, 3):
        own, found = lattice.encode([text], 4)[0]
        assert np.allclose([s for s, _ in found], sorted(every(lattice.model.normalize(text)), reverse=True)[:4])
        assert {lattice.decode(ids) for _, ids in found} == {lattice.decode(own)}


def test_encoding_is_the_librarys(model):
    long = " ".join(mixed_texts(60_000, 4)) + "x" * 3000
    texts = ODD_TEXTS + mixed_texts(2000, 5) + [long]
    lattice = PieceLattice(model)
    for text, (own, _) in zip(texts, lattice.encode(texts)):
        assert np.frombuffer(own, "<u4").tolist() == lattice.model.encode(text)
        assert lattice.restores(text, own)


def test_shared_forward_pass_equals_the_search_of_each_word(model):
    rng = random.Random(6)
    lattice = PieceLattice(model, np.array([-float(rng.randint(1, 10**6)) for _ in range(32_000)]))
    words = {SPACE + "".join(rng.choice("etaoinshr\n.") for _ in range(rng.randint(0, 40))) for _ in range(2000)}
    found = list(lattice.best(list(words)))
    assert {w for w, *_ in found} == words
    for word, score, ids, loss in found:
        (best,), second = lattice.word(word, 1)
        assert best == (score, ids) and (loss == score - second or abs(loss - (score - second)) < 1e-6)


def test_scores_follow_all_pieces_of_all_texts(spark, model):
    texts = mixed_texts(500, 7) * 2 + ODD_TEXTS
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").repartition(5)
    counts = Counter(i for ids in PieceLattice(model).model.encode(texts) for i in ids)
    want = np.array([max(counts[i], 1) for i in range(32_000)], float)
    assert np.allclose(piece_scores(docs, model, held=50), np.log(want / want.sum()))
    assert np.allclose(piece_scores(docs.limit(0), model), -np.log(32_000))


def test_columns_encode_and_decode_odd_rows(spark, odd_documents, model):
    found = odd_documents.select("doc_id", "text", segmentation_column(model, 2)(F.col("text")).alias("f"), ids_column(model)(F.col("text")).ids.alias("ids"))
    rows = found.select("*", decoded_column(model)(F.col("ids")).text.alias("decoded")).collect()
    assert len(rows) == 8 and all(r.decoded == (r.text or "") and r.f.restored and r.f.n_tokens == len(r.ids) for r in rows)
    assert all(len(r.f.best) == 1 and r.f.best[0].n_pieces == 0 for r in rows if not r.text)
    assert odd_documents.limit(0).select(segmentation_column(model, 2)(F.col("text"))).collect() == []
