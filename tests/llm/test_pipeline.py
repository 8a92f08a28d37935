"""Test that each pipeline stage handles injected defects and leaves other documents unchanged."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tapehouse.llm import jobs, pieces
from tapehouse.scale.scratch import materialize
from tests.building import make_arrow_table, records, to_sorted_tuples
from tests.llm.building import DOCUMENTS_DDL, generate_text, with_conflicting_columns

FOOTER = "Follow us for more invented stories."


def write_export(output_dir, rows, labels) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_DDL, rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(60, 140)) for doc_id in range(90)
    }
    noisy_texts = {
        doc_id: generate_text(rng, 90).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    injected_texts = {
        200: clean_texts[0],
        201: clean_texts[1] + " and two more",
        202: f"{generate_text(rng, 90)}\n{FOOTER}",
        203: f"{generate_text(rng, 30_000)}\n{FOOTER}",
        None: generate_text(rng, 90),
    }
    blank_texts = {doc_id: [None, ""][doc_id % 2] for doc_id in range(300, 312)}
    texts = clean_texts | noisy_texts | injected_texts | blank_texts
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, rng.choice(sources), len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in noisy_texts)) for doc_id in texts]
    data_dir = write_export(tmp_path, [*rows, rows[5]], labels)

    docs_df = jobs.read(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = stage_outputs[name] = materialize(
            stage(spark, with_conflicting_columns(docs_df), data_dir)
        )

    def get_doc_ids(stage_name: str) -> set:
        return {
            doc_id
            for (doc_id,) in to_sorted_tuples(stage_outputs[stage_name], "doc_id")
        }

    assert get_doc_ids("quality_classifier") == set(texts) - set(noisy_texts)
    assert get_doc_ids("line_dedup") == get_doc_ids("quality_classifier") - {200}
    changed_rows = [
        row
        for row in records(stage_outputs["line_dedup"])
        if row["text"] != texts[row["doc_id"]]
    ]
    assert [(row["doc_id"], row["n_chars"]) for row in changed_rows] == [
        (203, texts[203].index("\n"))
    ]
    assert get_doc_ids("jaccard_near_dedup") == get_doc_ids("line_dedup") - {201}
    assert get_doc_ids("source_mix") <= get_doc_ids("jaccard_near_dedup") - set(
        blank_texts
    )
    mixed_rows = to_sorted_tuples(stage_outputs["source_mix"], "doc_id", "text")
    assert (
        max(count for (doc_id, _), count in Counter(mixed_rows).items() if doc_id != 5)
        == 2
    )
    assert to_sorted_tuples(pieces.decode(docs_df), "doc_id", "text") == mixed_rows


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_export(tmp_path, [], []))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
