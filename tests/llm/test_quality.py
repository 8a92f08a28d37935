"""Test text statistics, compiled rules, and the quality classifier's held-out accuracy."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col

from tapehouse.llm import jobs, quality, staging
from tapehouse.llm.quality import ThresholdCondition, QualityModel, Rule
from tapehouse.llm.text_statistics import STATISTICS, text_statistics
from tests.building import index_by_key, frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_DDL = "doc_id bigint, quality int"


def test_statistics_for_short_null_and_empty_text(spark):
    staging.prepare_workers(spark)
    docs_df = documents(spark, ["Éa b7 #.\nÉa b7 #.\n\nx", None, ""])
    stats_by_id = index_by_key(
        docs_df.select("doc_id", text_statistics(col("text")).alias("of")), "doc_id"
    )
    assert stats_by_id[0]["of"] == {
        "words": 7,
        "chars_per_word": 13 / 7,
        "words_per_line": 7 / 3,
        "stops_per_word": 2 / 7,
        "letter_share": 7 / 13,
        "upper_share": 2 / 7,
        "digit_share": 2 / 13,
        "symbol_share": 2 / 13,
        "short_word_share": 6 / 7,
        "top_word_share": 2 / 7,
        "repeated_word_share": 3 / 7,
        "repeated_bigram_share": 2 / 6,
        "repeated_fivegram_share": 0,
        "repeated_line_share": 1 / 3,
    }
    assert stats_by_id[1]["of"] == stats_by_id[2]["of"] == dict.fromkeys(STATISTICS, 0)


def test_compiled_rules_score_edge_case_rows(spark):
    word_count_rule = Rule(
        (ThresholdCondition("words", True, 1), ThresholdCondition("words", False, 3))
    )
    model = QualityModel(
        -1.0,
        {
            word_count_rule: 2.5,
            Rule((ThresholdCondition("digit_share", True, 0.5),)): -4.0,
        },
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "a b c"),
        (2, "a b c"),
        (3, "1 2"),
        (4, "w " * 300_000),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_DDL, rows), "score", "words"
    )
    scored_rows = records(model.score(docs_df))
    expected = [1 / (1 + math.exp(-logit)) for logit in (-1, -1, 1.5, 1.5, -2.5, -1)]
    assert [row["score"] for row in scored_rows] == pytest.approx(expected)
    assert all(map(keeps_clashing_columns, scored_rows))
    assert (
        to_sorted_tuples(model.keep(docs_df, 0.7), "doc_id", "score")
        == [(2, "own")] * 2
    )


def test_sparse_model_learns_conjunction_from_bounded_sample(spark):
    rng = random.Random(4)
    doc_flags = [(rng.random() < 0.6, rng.random() < 0.6) for _ in range(600)]
    texts = [generate_text(rng, 8 if is_short else 80) for is_short, _ in doc_flags]
    texts = [
        text.upper() if is_uppercase else text
        for text, (_, is_uppercase) in zip(texts, doc_flags)
    ]
    true_labels = [
        (doc_id, int(not all(flags))) for doc_id, flags in enumerate(doc_flags)
    ]
    invalid_labels = [(None, 1), (0, None), (1, 7), (10**6, 0)]
    docs_df = documents(spark, texts)
    labels_df = frame(spark, LABELS_DDL, true_labels[:400] * 2 + invalid_labels)
    model = quality.fit_quality_model(
        docs_df, labels_df, max_examples=300, trees=8, penalty=0.01
    )
    accepted_ids = {
        doc_id for (doc_id,) in to_sorted_tuples(model.keep(docs_df, 0.5), "doc_id")
    }
    assert (
        sum((doc_id in accepted_ids) == label for doc_id, label in true_labels[400:])
        >= 196
    )
    assert 0 < len(model.weights) <= 15
    assert any(len(rule.bounds) > 1 for rule in model.weights)


def test_single_class_labels_produce_constant_model(spark):
    docs_df = documents(spark, ["a", None])
    labels_df = frame(spark, LABELS_DDL, [(0, 1), (1, 1)])
    assert quality.fit_quality_model(docs_df, labels_df) == QualityModel(
        math.log(3), {}
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).filter("held_out")
    labeled_df = scored_df.join(jobs.read(spark, sample_dir, "labels"), "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    recall_by_class = dict(labeled_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert recall_by_class[1] >= 0.95 and recall_by_class[0] >= 0.75
