"""Test fixed-format PII detection against reference regexes, and pattern bootstrapping.

All addresses, numbers and keys are synthetic test data.
"""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import jobs, pii, pii_mentions
from tests.building import index_by_key, frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    get_executed_plan,
    keeps_clashing_columns,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def is_card(value: str) -> bool:
    luhn_digits = "".join(
        str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+-_ (a1🙂", "0255", "256", "1.2", "b@c.d", "+1 555 0100", CARD_NUMBER]
        )
    )
)
def test_fixed_format_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert list(pii_mentions.find_formatted_spans(text)) == brute_force_pii_spans(text)


def test_long_non_matching_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "+", "a@", "1.", "("):
        pii_mentions.find_mentions(fragment * 200_000 + "@ 1")
    assert time.process_time() - start_time < 20


def learned(pii_df) -> set[tuple]:
    return {
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in records(pii_df)
        for span in row["pii_spans"]
        if span["learned"]
    }


def test_additional_bootstrap_passes_find_new_identifiers(spark, large_plans):
    local_numbers = [f"555-010{i}" for i in range(10)]
    texts = [f"Please call me on +1 202 555 01{i:02}." for i in range(60)]
    texts += [f"Or call me on {number}." for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "555 0199"]]
    texts += [f"Order no. 88100{i} has shipped" for i in range(20)]
    texts += ["Order no. +1 202 555 0100 has shipped"] * 50
    docs_df = documents(spark, texts)
    assert learned(pii.find_pii(docs_df, passes=1)) == {
        ("phone", number) for number in local_numbers
    }
    assert learned(pii.find_pii(docs_df)) == {
        ("phone", number) for number in [*local_numbers, "555 0199"]
    }


def test_custom_seeds_add_new_pii_kind(spark):
    texts = [f'api_key = "k{i}f9x7q"' for i in range(6)] + ["model x100200 is new"]
    seeds_df = frame(
        spark, "kind string, value string", [("key", f"k{n}f9x7q") for n in range(5)]
    )
    pii_df = pii.find_pii(documents(spark, texts), seeds_df)
    assert to_sorted_tuples(pii.redact(pii_df), "text") == [
        ('api_key = "[KEY]"',)
    ] * 6 + [(texts[-1],)]


def test_redaction_handles_edge_case_rows_and_overlapping_spans(spark):
    rows = [
        (None, "🙂 a@example.com, 10.0.0.1", "no id"),
        (1, "+411111111117 x", "overlap"),
        (1, "+411111111117 x", "same row"),
        (1, "nothing", "same id"),
        (2, None, "null"),
        (3, "", "empty"),
        (4, "long " * 100_000 + CARD_NUMBER, "long"),
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENTS_DDL, rows), "pii_spans")
    rows_by_case = index_by_key(pii.redact(pii.find_pii(docs_df)), "lang")
    assert {
        name: row["text"] and row["text"][-16:] for name, row in rows_by_case.items()
    } == {
        "no id": "🙂 [EMAIL], [IP]",
        "overlap": "[PHONE] x",
        "same row": "[PHONE] x",
        "same id": "nothing",
        "null": None,
        "empty": "",
        "long": "long long [CARD]",
    }
    assert [span["kind"] for span in rows_by_case["overlap"]["pii_spans"]] == [
        "phone",
        "card",
    ]
    assert all(map(keeps_clashing_columns, rows_by_case.values()))


def test_dropped_text_column_is_pruned_before_shuffle(spark, large_plans):
    docs_df = spark.range(3).selectExpr("id as doc_id", "string(id) as text")
    plan = get_executed_plan(pii.find_pii(docs_df, passes=0).drop("text"))
    assert "SortMergeJoin" in plan and "text#" not in plan


def test_pii_job_hashes_fixed_format_spans_in_sample_data(spark, sample_dir):
    texts = dict(
        to_sorted_tuples(jobs.read(spark, sample_dir, "documents"), "doc_id", "text")
    )
    for row in records(jobs.personal_data(spark, sample_dir)):
        spans = sorted(
            brute_force_pii_spans(texts.pop(row["doc_id"])), key=lambda span: span[1]
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"] == serialized
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in PII_FORMATS)
    assert not texts
