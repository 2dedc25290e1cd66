"""Text statistics against plain counting; classifiers by their accuracy on held-out documents."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transitlake.llm import boosted_trees, language_id, quality, toxicity
from transitlake.llm.tables import read_table


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, dup, seen = text.split("\n"), 0, set()
    for line in lines:
        dup += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)]


def test_statistics_equal_plain_counting(odd_docs):
    texts = [r.text for r in odd_docs.collect()] + ["a b c a b c", "# x | y\n# x | y\n", "a b a b a b a", " lead\nlead\n lead"]
    found = quality.statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert [found.field(c)[i].as_py() for c in quality.COUNTS] == _counts(text), (text or "")[:50]


def test_scores_follow_monotonic_features():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] + np.sin(9 * rows[:, 1]) + rng.normal(0, 0.5, 3000)) > 0.8).astype(float)
    trees = boosted_trees.fit(rows, labels, [1, 0, -1])
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.75
    for feature, sign in ((0, 1), (2, -1)):
        base = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        base[:, :, feature] = np.linspace(0, 1, 40)
        scores = trees.score(base.reshape(-1, 3)).reshape(50, 40)
        assert (sign * np.diff(scores, axis=1) >= -1e-12).all()


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_keeps_the_good_and_drops_the_poor(spark, larger):
    judged = quality.document_quality(spark, larger).join(read_table(spark, larger, "labels"), "doc_id").filter("not base_failed")
    row = judged.agg(F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int"))).alias("good"),
                     F.avg(F.when(F.col("quality") == 0, F.col("kept").cast("int"))).alias("poor")).first()
    assert row.good > 0.97 and row.poor < 0.1


def test_quality_of_odd_texts_without_any_label(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judge = quality.verdict(quality.train(odd_docs, labels))
    rows = odd_docs.select(judge(F.col("text")).alias("v")).select("v.*").collect()
    assert len(rows) == odd_docs.count() and not any(r.kept for r in rows)


def test_languages_of_held_out_documents(spark, larger, odd_docs):
    found = language_id.document_languages(spark, larger).filter("held_out")
    right = found.join(read_table(spark, larger, "documents").filter("lang is not null"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language_id.train(read_table(spark, larger, "documents"), sample_rows=300)
    odd = {r.text: (r.lang_pred, r.score) for r in language_id.predict(odd_docs, model).collect()}
    assert all(odd[t] == ("und", 0.0) for t in (None, "", "   ", "\n\n", "." * 300))
    assert odd["one"][0] != "und"


def test_toxicity_of_held_out_documents(spark, larger, odd_docs):
    found = toxicity.document_toxicity(spark, larger).filter("held_out").join(read_table(spark, larger, "labels"), "doc_id")
    row = found.agg(F.sum(F.col("predicted") * F.col("toxic")).alias("hit"), F.sum("predicted").alias("said"), F.sum("toxic").alias("toxic")).first()
    assert row.hit > 0.8 * row.said and row.hit > 0.8 * row.toxic
    model = toxicity.train(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.score(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s < 0.3 for s in scores)


def test_without_known_languages_every_text_is_undetermined(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    model = language_id.train(unlabelled)
    found = language_id.predict(unlabelled, model).select("lang_pred", "score", "accepted").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0, False)]
    assert language_id.predict(unlabelled.limit(0), language_id.train(unlabelled.limit(0))).count() == 0
