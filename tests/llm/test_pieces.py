"""Test that encoding matches the SentencePiece library and that decoding restores the text."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tapehouse.llm import jobs, pieces
from tests.building import frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

# Appending this protobuf field to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content) -> pieces.PieceModel:
    return pieces.PieceModel(content)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=st.text()
    | st.text(" \nae=-*", max_size=80)
    | st.text("theandio ", max_size=40)
)
def test_token_ids_match_sentencepiece_for_any_text(model, library, text):
    token_ids = model.encode(pa.array([text]))
    assert token_ids.to_pylist() == [library.encode(text)]
    assert model.decode(token_ids).to_pylist() == [text.replace("▁", " ")]


def test_unigram_model_selects_highest_scoring_segmentation(content, library):
    scores = {
        library.id_to_piece(token_id): library.get_score(token_id)
        for token_id in range(len(library))
    }

    @cache
    def compute_best_score(suffix: str) -> float:
        split_points = [
            pos for pos in range(1, len(suffix) + 1) if suffix[:pos] in scores
        ]
        return max(
            (
                scores[suffix[:pos]] + compute_best_score(suffix[pos:])
                for pos in split_points
            ),
            default=0,
        )

    texts = [generate_text(random.Random(seed), 6) for seed in range(30)]
    encoded = (
        pieces.PieceModel(content + UNIGRAM_MODEL_TYPE_BYTES)
        .encode(pa.array(texts))
        .to_pylist()
    )
    for text, token_ids in zip(texts, encoded, strict=True):
        assert library.decode(token_ids) == text
        assert sum(map(library.get_score, token_ids)) == compute_best_score(
            library.normalize(text)
        )


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_dir, library):
    texts = dict(
        to_sorted_tuples(jobs.read(spark, sample_dir, "documents"), "doc_id", "text")
    )
    for row in records(jobs.piece_encoding(spark, sample_dir)):
        assert row["token_ids"] == library.encode(texts.pop(row["doc_id"]))
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
    assert not texts


def test_round_trips_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "  two\t\r\n",
        "<s> 🙂 \x00",
        "same",
        "same",
        "ab" * 100_000,
        "a▁b",
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_DDL, [(None, t) for t in texts]), "token_ids"
    )
    decoded = records(pieces.decode(pieces.encode(docs).drop("text")))
    assert [row["text"] for row in decoded] == [*texts[:-1], "a b"]
    assert [row["round_trip"] for row in decoded] == [True] * 8 + [False]
    assert [row["token_ids"] for row in decoded[:2]] == [None, []]
    assert all(map(keeps_clashing_columns, decoded))


def test_decode_handles_control_tokens_partial_utf8_and_invalid_ids(model, library):
    word_id = library.piece_to_id("▁the")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    token_ids = pa.array(
        [[1, word_id, 2], [word_id, utf8_lead_byte_id], [word_id, None, 10**6, -1]]
    )
    assert model.decode(token_ids).to_pylist() == ["the", "the�", "the" + " ⁇ " * 3]
