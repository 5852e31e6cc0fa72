"""Language identification, quality rules and the quality classifier."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablehealth.llm import language_id, quality_classifier, quality_rules
from tablehealth.llm.queries import document_languages, document_quality_rules, document_quality_scores
from tablehealth.llm.textarrays import text_blocks
from tests.conftest import data_dir
from tests.llm.corpus import documents, no_documents, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_measures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count():
    texts = ["", None, "a b c d e a b c d e", "x\nx\n\nx \n x", "é|é <b> 𝒳", "a\r\na\r\nb", sentence(3, 40) * 3]
    texts += [sentence(i, 30, "yy").replace("zo", "\n") for i in range(50)]
    found = [quality_rules.measures(b) for b in text_blocks(pa.array(texts), block_texts=7)]
    rows = zip(*[np.concatenate([f[k] for f in found]) for k in found[0]], strict=True)
    assert [tuple(map(int, r)) for r in rows] == [expected_measures(t or "") for t in texts]


def test_unlikely_ngrams_fail_a_text(spark):
    good = {i: sentence(i, 60) for i in range(60)}
    bad = {100 + i: sentence(i, 60).replace(" ", "*** ") for i in range(20)}
    docs = documents(spark, good | bad).withColumn("trusted", F.col("doc_id") < 30)
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(docs, "text", "trusted"))
    kept = quality_rules.judge(docs, "text", ratios).where("verdict.kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(good)


def test_quality_rules_on_odd_rows(spark):
    docs = odd_documents(spark).withColumn("trusted", F.lit(None).cast("boolean"))
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(docs, "text", "trusted"))
    assert not ratios.any()
    judged = quality_rules.judge(docs, "text", ratios)
    rows = judged.select("doc_id", "text", "verdict.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.n_words == len(WORD.findall(r.text or ""))
        assert r.kept is not r.base_failed
    assert quality_rules.judge(no_documents(spark), "text", ratios).count() == 0


def test_languages_of_held_out_texts(spark):
    langs = ["xx", "yy"]
    rows = [(i, sentence(i, 12, langs[i % 2]), langs[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 100"))
    found = language_id.predict(docs.where("doc_id >= 100"), model)
    assert found.where("language.lang_pred <> lang").count() == 0
    assert found.where("language.score between 0.5 and 1").count() == 100


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_id.fit(docs)
    rows = language_id.predict(docs, model).select("text", "language.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred != "und") == has_letter and 0 <= r.score <= 1
    untaught = language_id.predict(docs, language_id.fit(no_documents(spark)))
    assert {tuple(r) for r in untaught.select("language.*").collect()} == {("und", 0.0)}


def test_quality_scores_separate_held_out_texts(spark):
    texts = {i: sentence(i, 50) if i % 3 else sentence(i, 50).upper().replace(" ", "!! ") for i in range(300)}
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = quality_classifier.quality_scores(docs, labels).where("doc_id >= 150").collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in scores)


def test_isotonic_fit_pools_violators():
    fit = quality_classifier.isotonic(np.array([0.0, 3, 0, 1, 0]), np.array([2.0, 4, 0, 4, 0]))
    assert np.allclose(fit, [0, 0.5, 0.5, 0.5, 0.5])
    assert np.all(np.diff(quality_classifier.isotonic(np.arange(50) % 7, np.full(50, 7.0))) >= 0)


def test_quality_scores_on_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 0), (4, None), (6, 0), (None, 1)], "doc_id bigint, quality int")
    scores = quality_classifier.quality_scores(docs, labels).collect()
    assert len(scores) == docs.count() and all(0 <= r.quality_score <= 1 for r in scores)
    unlabelled = quality_classifier.quality_scores(docs, labels.limit(0)).collect()
    assert {r.quality_score for r in unlabelled} == {0.5}
    assert quality_classifier.quality_scores(no_documents(spark), labels).count() == 0


@pytest.mark.parametrize("query", [document_languages, document_quality_scores, document_quality_rules])
def test_every_document_gets_a_row(spark, query):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    assert query(spark, data_dir()).select("doc_id").distinct().count() == docs.count()


def test_held_out_accuracy_on_the_corpus(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    languages = document_languages(spark, data_dir("sf0.1")).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).collect()[0][0] > 0.99
    scores = document_quality_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()[0][0] > 0.97
