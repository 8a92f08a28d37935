"""Test language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

import random

import numpy as np
import pytest

from tapehouse.llm import jobs, language
from tests.building import index_by_key, frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "soft": "la mi nu ele ola sa ri a",
    "hard": "krt zg ok bre tz ung sa ri",
    "east": "да ко ми ль ст",
    "south": "कि मा नु र्",
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 100, SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES, "soft"] * 20
    ]
    rows += [(1, None, "silent"), (2, "123", "silent"), (3, "unlabelled words", None)]
    return language.fit_language_model(frame(spark, DOCUMENTS_DDL, rows))


@pytest.mark.parametrize("penalty", [0, 7, 400])
def test_viterbi_path_score_matches_reference_recurrence(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-9, 1, (3, 3000), dtype=np.int32)
    is_doc_start = rng.random(3000) < 0.002
    is_doc_start[[0, 64, 65, 2999]] = True
    best_scores = np.zeros(3)
    for emission_scores, starts_doc in zip(scores.T, is_doc_start, strict=True):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - (0 if starts_doc else penalty))
            + emission_scores
        )

    starts, ends, labels = language.viterbi_spans(scores, is_doc_start, penalty)
    assert (
        list(starts[1:]) == list(ends[:-1] + 1)
        and is_doc_start[starts].sum() == is_doc_start.sum()
    )
    path = np.repeat(labels, ends - starts + 1)
    assert (
        scores[path, np.arange(3000)].sum() - penalty * (~is_doc_start[starts]).sum()
        == best_scores.max()
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    rng = random.Random(1)
    lengths = [("soft", 20), ("hard", 50), ("east", 1), ("south", 3), ("soft", 8)]
    segments = [
        (lang, generate_text(rng, num_words, SYLLABLES[lang].split(" sa")[0]))
        for lang, num_words in lengths
    ]
    text = "🙂 " + " - ".join(segment for _, segment in segments).upper()
    text_with_foreign_word = f"{segments[0][1]} krtzgok {segments[0][1]}"
    result = index_by_key(
        model.identify(documents(spark, [text, text_with_foreign_word])), "doc_id"
    )
    spans = [
        (s["lang"], text[s["start"] : s["end"]].lower())
        for s in result[0]["lang_spans"]
    ]
    assert spans == segments
    assert result[0]["lang_pred"] == "hard" and 0.5 < result[0]["score"] < 0.8
    assert [span["lang"] for span in result[1]["lang_spans"]] == ["soft"]


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 + ́", "ωμέγα", "да", "да", "krtzg ok " * 100_000]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_DDL, [(None, t, "x") for t in texts]), "score"
    )
    result = records(model.identify(docs))
    assert [(row["lang_pred"], row["score"]) for row in result] == [
        *[("und", 0)] * 3,
        ("soft", 0.25),
        *[("east", pytest.approx(1))] * 2,
        ("hard", 1),
    ]
    assert all(map(keeps_clashing_columns, result))


def test_model_without_languages_predicts_undetermined(spark):
    docs = documents(spark, ["some words"])
    assert to_sorted_tuples(
        language.fit_language_model(docs).identify(docs), "lang_pred"
    ) == [("und",)]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).filter("held_out")
    labelled_predictions = predictions.join(
        jobs.read(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97
    )
