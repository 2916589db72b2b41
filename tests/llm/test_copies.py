import random
from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.exact import drop_copies, exact_duplicates
from tarmac.llm.passages import repeated_passages
from tarmac.llm.simhash import near_duplicates, near_links, simhash


def test_exact_groups_and_odd_rows(odd_documents):
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_documents).collect()), key=repr)
    assert got == sorted([(1, 5, 3, False), (1, 5, 3, False), (5, 5, 3, True), (2, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True),
                          (None, None, 1, True), (7, 7, 1, True)], key=repr)


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = spark.createDataFrame([(i, "abcdef"[i % 3] * 4 + " " * (i % 2)) for i in range(12)], "doc_id long, text string")
    same = lambda df: {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()}
    assert same(exact_duplicates(docs, digest=lambda c: F.char_length(c).cast("string"))) == same(exact_duplicates(docs))


def test_dropping_copies_keeps_columns_and_unnamed_rows(odd_documents):
    left = drop_copies(odd_documents, exact_duplicates(odd_documents))
    assert left.columns == odd_documents.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == [4, 5, 7, None]


def test_near_links_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    label = {p: p for p in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == label


def test_near_copies_with_odd_rows(odd_documents):
    got = defaultdict(set)
    for r in near_duplicates(odd_documents).collect():
        got[r.component_id].add(r.doc_id)
    assert got == {1: {1, 5}, 2: {2, 3, 4}, None: {None}, 7: {7}}
    assert simhash("") == 0 and simhash("Ab") == simhash(" ab\n")


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {61: 60}


def test_passages_equal_brute_force(spark):
    rng, least = random.Random(2), 12
    words = lambda n: [rng.choice("abcdefgh") + str(rng.randint(0, 40)) for _ in range(n)]
    shared = [words(n) for n in (11, 12, 13, 40)]
    texts = {i: sum(([*words(rng.randint(0, 15)), *rng.choice(shared)] for _ in range(3)), []) for i in range(12)}
    windows = defaultdict(set)
    for i, w in texts.items():
        for a in range(len(w) - least + 1):
            windows[tuple(w[a:a + least])].add(i)
    want = {(i, a + k) for i, w in texts.items() for a in range(len(w) - least + 1) if len(windows[tuple(w[a:a + least])]) > 1 for k in range(least)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()] + [(90, None), (91, "")], "doc_id long, text string")
    found = repeated_passages(docs, least=least, seed=4).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)} == want


def test_empty_tables(odd_documents):
    none = odd_documents.where("false")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == repeated_passages(none).count() == 0
    assert repeated_passages(odd_documents).count() == 0
