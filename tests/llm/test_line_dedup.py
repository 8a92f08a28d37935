"""Test the suffix array against a naive sort, and line deduplication against brute force."""

import random
from os.path import commonprefix

from pyspark.sql.functions import col

from tapehouse.llm import suffix_array
from tapehouse.llm.line_dedup import dedup_lines
from tests.building import index_by_key, frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    keeps_clashing_columns,
    with_conflicting_columns,
)

LONG_LINE = "This line is long enough to go by itself."


def brute_force_line_dedup(texts: list[str], min_chars: int) -> list[str]:
    seen_suffixes, deduplicated = [], []
    for text in texts:
        lines, removed_positions = text.split("\n"), set()
        for start in range(len(lines)):
            suffix = [line.strip(" \t\r") for line in lines[start:]]
            longest_match = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if suffix[0] and sum(map(len, longest_match)) >= min_chars:
                removed_positions.update(range(start, start + len(longest_match)))
            seen_suffixes.append(suffix)
        deduplicated.append(
            "\n".join(
                line for pos, line in enumerate(lines) if pos not in removed_positions
            )
        )
    return deduplicated


def test_suffix_ranks_and_lcp_array_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [rng.choices([-7, 2, 5], k=rng.randint(1, 14)) for _ in range(20)]
    sequences += [[2] * 15, [2] * 13 + [5], sequences[0], sequences[1][2:] + [5]]
    rows = [
        (seq_id, 100 * seq_id + i, v)
        for seq_id, values in enumerate(sequences)
        for i, v in enumerate(values)
    ]
    suffixes = {pos: tuple(sequences[seq_id][pos % 100 :]) for seq_id, pos, _ in rows}
    sorted_suffixes = sorted(suffixes.values())
    distinct_suffixes = sorted(set(suffixes.values()))

    symbols = frame(spark, "sequence int, pos bigint, symbol bigint", rows)
    result = suffix_array.sort_suffixes(symbols)
    assert dict(to_sorted_tuples(result, "pos", "rank")) == {
        p: sorted_suffixes.index(s) for p, s in suffixes.items()
    }
    assert to_sorted_tuples(suffix_array.build_lcp_array(result), "rank", "lcp") == [
        (sorted_suffixes.index(suffix), len(commonprefix([suffix, previous])))
        for previous, suffix in zip([(), *distinct_suffixes], distinct_suffixes)
    ]


def test_dedup_matches_brute_force_with_skewed_lines(spark, large_plans):
    rng = random.Random(5)
    lines = ["x", "x", "x", "", "Yes.", " Yes.\r", "No way", LONG_LINE]
    texts = [
        "\n".join(
            rng.choice([*lines, f"own {rng.random()}"])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(130)
    ]
    texts += texts[:5]
    deduplicated = dedup_lines(documents(spark, texts), min_chars=9)
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts, 9))
    )


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (None, LONG_LINE, "no id"),
        (1, f"{LONG_LINE}\nYes.", "first"),
        (1, f"{LONG_LINE}\nYes.", "same row"),
        (2, f"Yes.\n\n{LONG_LINE}\nYes.\nEnd", "partly"),
        (3, None, "null"),
        (4, "", "empty"),
        (5, f"{long_text}\n{LONG_LINE}", "long"),
    ]
    deduplicated = dedup_lines(
        with_conflicting_columns(frame(spark, DOCUMENTS_DDL, rows), "removed_runs")
    )
    rows_by_case = index_by_key(deduplicated, "lang")
    assert {name: row["text"] for name, row in rows_by_case.items()} == {
        "no id": "",
        "first": f"{LONG_LINE}\nYes.",
        "same row": f"{LONG_LINE}\nYes.",
        "partly": "Yes.\n\nEnd",
        "null": None,
        "empty": "",
        "long": long_text,
    }
    assert rows_by_case["partly"]["removed_runs"] == [{"first_line": 2, "lines": 2}]
    assert all(
        map(keeps_clashing_columns, records(deduplicated.filter(col("doc_id") < 3)))
    )
