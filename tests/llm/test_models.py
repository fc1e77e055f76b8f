"""Held-out accuracy of the models that learn from the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snaphist.llm import quality_ranking, queries
from snaphist.llm.tables import read


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_language_is_right_on_held_out_documents(spark, folder):
    found = queries.languages(spark, folder).join(read(spark, folder, "documents").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()


def test_quality_is_right_on_held_out_documents(spark, folder):
    found = queries.quality_scores(spark, folder).join(read(spark, folder, "labels"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() > 0.97 * found.count()


def test_votes_agree_with_labels_they_never_saw(spark, folder):
    found = queries.quality_votes(spark, folder).join(read(spark, folder, "labels"), "doc_id").where("not base_failed")
    assert found.where("kept = (quality = 1)").count() > 0.95 * found.count()


def test_hidden_states_beat_single_words(spark, folder):
    total = queries.text_probabilities(spark, folder).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert total[0] > total[1]


def test_quality_threshold_counts_every_labelled_text(spark):
    """One made-up text in a hundred is bad. The threshold lies between the two kinds only if
    the labels of all texts count."""
    docs = spark.range(30_000).selectExpr("id doc_id", "if(id % 100 = 0, '### $$$ BUY NOW ###', concat('the price of item ', id, ' is on the list')) text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 100 > 0) quality")
    rows = quality_ranking.labelled_features(docs, labels)
    assert rows.count() == 30_000
    pairs = quality_ranking.preference_pairs(rows, 29_700, 300)
    assert pairs.count() == 29_700
    score = quality_ranking.scorer(quality_ranking.learn(docs, labels))("text")
    assert docs.where((score >= quality_ranking.THRESHOLD) != (F.col("doc_id") % 100 > 0)).count() == 0


def test_threshold_lies_between_neighbours_in_rank(spark):
    scores = spark.range(50_000).selectExpr("double(id div 2) score")
    assert [quality_ranking.between(scores, n, 50_000) for n in (1, 2, 25_000, 25_001, 49_999)] == [0, 0.5, 12_499.5, 12_500, 24_999]
    assert quality_ranking.between(scores.limit(0).union(spark.createDataFrame([(3.0,), (1.0,)], "score double")), 1, 2) == 2
