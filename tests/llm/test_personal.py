"""All addresses and numbers here are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.boosting import BoostedTrees
from tarmac.llm.personal import KINDS, PersonalData, document_personal_data, examples, learn_personal_data, personal_column, redact, strict_spans


def plain_spans(text):
    """The strict patterns as plainly as they can be said."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(6)
    parts = ["4465758382889437", "4465 7583 8288 9437", "+1 (743) 555-3824", "10.0.3.44", "300.1.1.1", "jo.doe@mail.example.org", "@", ".", "-", " ", "a", "7", "0007", "+", "(", "\n", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert sorted((s.kind, s.start, s.end) for s in strict_spans(text)) == plain_spans(text), text


@pytest.fixture(scope="module")
def model(spark, data_root):
    return learn_personal_data(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))


def test_other_notations_are_found_and_lookalikes_left(model):
    found = lambda t: [(s.kind, t[s.start:s.end]) for _, added in model.find([t]) for s in added]
    assert found("Call me under (618) 555-0182 today.") == [("phone", "(618) 555-0182")]
    assert found("Her number 618-555-0182 is new.") == [("phone", "618-555-0182")]
    assert found("seen from 10[.]0[.]3[.]44 at night") == [("ip", "10[.]0[.]3[.]44")]
    for text in ("We met on 2026-03-17 at noon.", "Version 2.0.1 of 1999-2004", "look at this. The dot on it", "from 1999-2004 it was 12.30"):
        assert found(text) == [], text


def test_report_of_odd_documents(spark, model, odd_documents):
    got = odd_documents.select("doc_id", personal_column(model)("text").alias("x")).select("doc_id", "x.*").collect()
    assert len(got) == odd_documents.count() and {r.spans for r in got} == {""}
    text = "jo@example.org, again jo@example.org, +1 (743) 555-3824, 4465758382889437"
    row = spark.createDataFrame([(text,)], "text string").select(personal_column(model)("text").alias("x")).select("x.*").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 0, 1, 1)
    assert redact("mail jo@example.org now", strict_spans("mail jo@example.org now")) == "mail <email> now"


def test_nothing_to_learn_from(spark):
    model = learn_personal_data(spark.createDataFrame([], "doc_id long, text string"))
    assert model.find(["Call (618) 555-0182", ""]) == [([], []), ([], [])]


def test_every_document_is_learned_from(spark):
    """Only the 400 of 12,000 documents whose ids come last by hash hold phone numbers."""
    number = F.format_string("Call +1 (%03d) 555-%04d now or order %d", F.col("id") % 800 + 200, F.col("id") % 9000 + 1000, F.col("id") * 7919 + 10**8)
    ids = spark.range(12_000)
    last = ids.orderBy(F.xxhash64("id").desc()).limit(400).withColumn("text", number)
    docs = ids.join(last, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("text", F.lit("nothing here")).alias("text"))
    model = learn_personal_data(docs)
    assert [(s.kind, s.start) for _, added in model.find(["Call (618) 555-0182 now"]) for s in added] == [("phone", 5)]


def test_trees_fitted_to_rows_score_like_sparks_own(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    rows = spark.range(600).select((F.col("id") % 7 > 3).cast("int").alias("label"), F.array(F.col("id") % 7.0, F.col("id") % 5.0, F.rand(3)).alias("features"))
    rows = rows.withColumn("label", F.when(F.col("features")[2] > 0.8, 1 - F.col("label")).otherwise(F.col("label"))).localCheckpoint()
    vectors = rows.select("features", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("v"))
    own = GBTClassifier(featuresCol="v", maxIter=5, maxDepth=3, stepSize=0.2, seed=0).fit(vectors).transform(vectors)
    want = own.select("features", vector_to_array("probability")[1].alias("p")).collect()
    got = BoostedTrees(trees=5).fit_rows(rows, in_memory=0).score(np.array([r.features for r in want]))
    assert np.allclose(got, [r.p for r in want]) and len(set(got.round(6))) > 3


def test_time_of_learning_grows_with_the_length_of_the_text():
    for part in ("(555) 123-4567 ", "jo@example.org, ", "10.0.3.44 2026-03-17 "):
        began = time.thread_time()
        assert sum(1 for _ in examples(part * (200_000 // len(part)))) > 1000
        assert time.thread_time() - began < 20, part


def test_time_grows_with_the_length_of_the_text(model):
    for part in ("7", "a at b ", "1.2.", "(555) 123-4567 ", "jo@example.org, ", "+1 ", "x@"):
        began = time.thread_time()
        model.find([part * (400_000 // len(part))])
        assert time.thread_time() - began < 20, part


def test_whole_table_has_a_row_for_each_document(spark, data_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    got = document_personal_data(spark, f"{data_root}/odd").collect()
    assert len(got) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    for r in got[:200]:
        if r.doc_id in docs:
            assert set(r.spans.split(",")) >= {f"{k}:{a}:{b}" for k, a, b in plain_spans(docs[r.doc_id])}


def test_trees_learn_what_needs_two_features():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(int)
    trees = BoostedTrees().fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert (BoostedTrees().fit(x, np.zeros(4000, int)).score(x) == 0).all()
    assert set(KINDS) and PersonalData(trees, {}).find(["x"]) == [([], [])]
