import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.language import language_column, learn_profiles
from tarmac.llm.packing import WordEncoder, best_fit, pack_documents, pack_sequences
from tarmac.llm.quality import ablation, ledger, measure
from tarmac.llm.secrets import find_secrets, has_random_window, joined, masked, secrets_column
from tarmac.llm.segmentation import segmentation_column
from tarmac.llm.token_counts import TokenCounter, token_count_column, whole_tokens
from tarmac.llm.toxicity import FactorizationMachine, fit_toxicity, slots, toxicity_column

#: Fragments whose joints are hard for tokenizers.
FRAGMENTS = [" ", "  ", "\n", "\t", " a", "the", "b ", "\x1c", "é", "日本", "1", "'s", "<|endoftext|>", "\0", ".", ",,", "　", "Σ", "ΑΣ", "İ", "Ⅷ", "½"]


def fragments(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 9))) for _ in range(n)]


def test_token_counts_and_ids_are_the_librarys(vocabularies):
    texts = fragments(3000)
    text = Path(vocabularies, "byte_bpe_50k.json").read_text()
    want = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    assert TokenCounter(text, tuple(whole_tokens(text))).count(texts) == [len(e.ids) for e in want]
    text = Path(vocabularies, "word_bpe_49k.json").read_text()
    want = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(text).encode(texts)] == [e.ids for e in want]


def test_packing_is_gapless_and_close_to_the_least(spark, odd_documents, vocabularies):
    rng = random.Random(4)
    items = spark.createDataFrame([(i, rng.choice([3, 40, 55, 100, rng.randint(1, 99)])) for i in range(3000)] + [(-1, None)], "id long, length long")
    rows = pack_sequences(items.repartition(12), capacity=100, fan_in=3).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.offset + (r.length or 0)))
    assert len(rows) == 3001 and len({r.id for r in rows}) == 3001
    for place in map(sorted, places.values()):
        assert place[0][0] == 0 and place[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(place, place[1:]))
    in_one_go = best_fit(np.array([r.length or 0 for r in rows]), 100)[0].max() + 1
    assert len(places) <= 1.02 * in_one_go
    text = Path(vocabularies, "word_bpe_49k.json").read_text()
    packed = pack_documents(odd_documents, text, capacity=4).collect()
    ids = Tokenizer.from_str(text).encode("other words stand in this text", add_special_tokens=False).ids + [1]
    assert [(r.start, r.length, r.ids_crc32) for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == 7] == [
        (k, len(ids[k:k + 4]), zlib.crc32(np.array(ids[k:k + 4], "<u4").tobytes())) for k in range(0, len(ids), 4)]
    assert sum(r.length == 1 and r.doc_id in (2, 3, 4) for r in packed) == 3
    assert pack_documents(odd_documents.where("false"), text).count() == 0


def test_packing_joins_long_and_short_items_stored_apart(spark):
    rng = random.Random(9)
    lengths = [rng.randint(52, 85) for _ in range(4000)] + [rng.randint(3, 22) for _ in range(10000)]
    items = spark.createDataFrame(list(enumerate(sorted(lengths))), "id long, length long").coalesce(2)
    packed = pack_sequences(items, capacity=100, chunk=1000)
    in_one_go = best_fit(np.array(lengths), 100)[0].max() + 1
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(s.filled == s.end <= 100 for s in sequences) and sum(s.filled for s in sequences) == sum(lengths)
    assert len(sequences) <= 1.02 * in_one_go


def test_languages_on_held_out_texts(spark, odd_documents):
    rng = random.Random(6)
    stems = {"aa": "ka lo mi tu ne".split(), "bb": "sch ich ung ber zu".split()}
    text = lambda lang: " ".join("".join(rng.choices(stems[lang], k=rng.randint(1, 4))) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    profiles = learn_profiles(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert all(profiles.detect(text(lang))[0] == lang for lang in ["aa", "bb"] * 20)
    found = odd_documents.select("doc_id", language_column(profiles)(F.col("text")).alias("r")).collect()
    assert {r.doc_id for r in found if r.r.lang_pred == "und" and r.r.score == 0} == {2, 3, 4}
    nothing = learn_profiles(odd_documents.where("false").select(F.col("doc_id").alias("id"), "text", "lang"))
    assert nothing.detect("some text") == ("und", 0.0)


def test_machine_learns_a_pair_that_single_terms_miss(spark, odd_documents):
    rng, words = random.Random(8), ["alpha", "beta", "gamma", "delta"]
    texts = [" ".join(w for w in words if rng.random() < 0.5) for _ in range(800)]
    labels = np.array([("alpha" in t) == ("beta" in t) for t in texts], int)
    machine = FactorizationMachine(least_z=0, epochs=150).fit([np.array(slots(t), np.int64) for t in texts], labels)
    assert np.mean([(machine.score(slots(t)) >= 0.5) == y for t, y in zip(texts, labels)]) > 0.95
    untrained = fit_toxicity(*[odd_documents.select(F.col("doc_id").alias("id"), c) for c in ("text", F.lit(None).cast("int").alias("label"))])
    assert {r.r.score for r in odd_documents.select(toxicity_column(untrained)(F.col("text")).alias("r")).collect()} == {0.0}


def test_default_machine_learns_a_pair_among_other_words():
    rng = random.Random(8)
    others = [a + b for a in "klmnopqrst" for b in "abcdefghij"]
    texts = [" ".join([*(w for w in ("alpha", "beta") if rng.random() < 0.5), *rng.sample(others, 8)]) for _ in range(2000)]
    labels = np.array([("alpha" in t) == ("beta" in t) for t in texts], int)
    machine = FactorizationMachine().fit([np.array(slots(t), np.int32) for t in texts[:1500]], labels[:1500])
    assert np.mean([(machine.score(slots(t)) >= 0.5) == y for t, y in zip(texts[1500:], labels[1500:])]) > 0.95


def test_machine_learns_a_pair_of_rare_words():
    """Either word is as frequent in both classes; together they stand in one only."""
    rng = random.Random(18)
    others = [a + b for a in "klmnopqrst" for b in "abcdefghij"]
    texts, labels = [], []
    for i in range(12_000):
        toxic = i % 10 == 0
        rare = ["gamma", "delta"] * (i % 600 == 0) if toxic else [w for w, k in (("gamma", 1), ("delta", 2)) if i % 600 in (k, k + 10, k + 100, k + 200, k + 300, k + 400, k + 500, k + 20, k + 30)]
        texts.append(" ".join([*rng.sample(others, 8), *rare]))
        labels.append(int(toxic))
    machine = FactorizationMachine().fit([np.array(slots(t), np.int32) for t in texts], np.array(labels))
    score = lambda t: machine.score(slots(t))
    assert score("gamma delta") > 0.5 > max(score("gamma"), score("delta"), score("ka lb mc"))


def test_secrets_of_made_up_texts():
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    text = f'é Token: "a.b=c1" secret=token:abcdef {key} {digits} passwd=short pad'
    assert [(s.kind, text[s.start:s.end]) for s in find_secrets(text) if s.kind != "entropy"] == [
        ("assign", 'Token: "a.b=c1'), ("access", key), ("hex", digits)]
    random_key = "x9Kq2LmZ7pTb4WvR8sNd1"  # made up
    assert joined(find_secrets(f"see {random_key}")) == f"entropy:4:{4 + len(random_key)}"
    assert find_secrets("anextraordinarilylongwordwithoutanydigit 12345678901234567890123 " + "q1" * 20) == []
    assert masked(f"secret={random_key}!") == "secret=" + "*" * len(random_key) + "!"


def test_random_keys_of_every_class_are_found_whole():
    rng = random.Random(11)
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for characters in ("abcdefABCDEF" + digits, small + digits, large + digits, large + "234567", small + large + digits, small + large + digits + "+/"):
        for length, least in ((20, 0.96), (24, 0.98), (40, 0.995)):
            keys = ["".join(rng.choices(characters, k=length)) for _ in range(1000)]  # made up
            assert np.mean([masked(f"see {k}.") == f"see {'*' * length}." for k in keys]) >= least
    assert not any(map(find_secrets, ("getElementByIdFromDocument", "en/articles/2023/05/10-things-to-do", "internationalization2023")))
    assert joined(find_secrets("commit/1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae")) == "hex:7:47"  # made up


def test_base_secrets_equal_plain_patterns():
    """Made-up texts of fragments that secrets are built from."""
    rng = random.Random(12)
    parts = ["password", "Api_Key", "token", "=", ": ", '"', " ", "AKIA", "Q7" * 8, "0a1b" * 6, "abcdef", "x9Kq2LmZ", "\n", "é", "/", "."]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        want = [("assign", *m.span()) for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted((s.kind, s.start, s.end) for s in find_secrets(text) if s.kind != "entropy") == sorted(want), text


def test_entropy_equals_a_recount_of_every_window():
    rng = random.Random(13)
    for _ in range(300):
        value = "".join(rng.choices("abcdefghijklmnop0123", k=rng.randint(15, 60)))
        windows = [Counter(value[i:i + 20]).values() for i in range(len(value) - 19)]
        most = max((-sum(n / 20 * np.log2(n / 20) for n in w) for w in windows), default=0)
        for threshold in (3.2, 3.6, 3.8):
            assert has_random_window(value, threshold) == (most >= threshold - 1e-9) or abs(most - threshold) < 1e-8


def test_time_for_secrets_grows_with_the_text():
    line = "{:040x}  file{}.txt password=abcdef{}\n"
    times = []
    for n in (4000, 16000):
        text = "".join(line.format(i * 7919 ** 9 % 16 ** 40, i, i) for i in range(n))
        began = time.thread_time()
        assert len(find_secrets(text)) >= 2 * n
        times.append(time.thread_time() - began)
    assert times[1] < 8 * times[0]


def test_quality_measures_and_ablation(odd_documents):
    text = "a b c d e f\n\na b c d e f\nx# y"
    assert measure(text) == (14, 15, 1, 3, 1, 12)
    rows = ledger(odd_documents)
    assert {r.doc_id: r.n_words for r in rows.collect()} == {1: 6, 2: 0, 3: 0, 4: 0, 5: 6, 7: 6, None: 4}
    few = next(r for r in ablation(rows, "2027-01").collect() if r.rule == "few_words")
    assert (few.failed, few.removed_by_it_alone) == (8, 8)


def test_columns_take_null_and_empty_texts(odd_documents, vocabularies):
    model = Path(vocabularies, "piece_bpe_32k.model").read_bytes()
    tokens = token_count_column(Path(vocabularies, "byte_bpe_50k.json").read_text())
    text = F.col("text")
    rows = odd_documents.select("doc_id", tokens(text).n_tokens.alias("n"), secrets_column()(text).spans.alias("s"),
                                segmentation_column(model, 2)(text).best.alias("b")).collect()
    assert {r.doc_id: (r.n, r.s, len(r.b), r.b[0].n_pieces) for r in rows if r.doc_id in (2, 3)} == {2: (0, "", 1, 0), 3: (0, "", 1, 0)}
