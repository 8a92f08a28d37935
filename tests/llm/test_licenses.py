"""Test detection of license notices and texts, checking Dice scores against an unpruned search."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tapehouse.llm.license_templates import TEMPLATES
from tapehouse.llm.licenses import scan_licenses
from tests.building import index_by_key, frame, records
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    get_executed_plan,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]


def brute_force_license_scores(text: str, threshold: float) -> dict[str, float]:
    delimiters = [r"(?<=[.!?])\s", r"\n", r"\n[ \t\r]*\n"]
    best_scores = {}
    for candidate in map(
        bigrams,
        [
            text,
            *(segment for pattern in delimiters for segment in re.split(pattern, text)),
        ],
    ):
        scored = [
            (-2 * len(candidate & template) / (len(candidate) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        ]
        neg_dice, name = min(scored)
        if -neg_dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return best_scores


def scanned(spark, texts, **options) -> list[dict[str, float]]:
    rows_by_id = index_by_key(
        scan_licenses(documents(spark, texts), **options), "doc_id"
    )
    return [
        {m["license"]: m["dice"] for m in rows_by_id[doc_id]["licenses"]}
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(2)
    texts = []
    for template in rng.choices(TEMPLATES, k=200):
        words = [word for word in template.text.split() if rng.random() > 0.06]
        padded = " ".join(
            words + generate_text(rng, rng.randint(0, len(words) // 2)).split()
        )
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [generate_text(rng, 20), padded, generate_text(rng, 5)]
            )
        )
    expected = [brute_force_license_scores(text, threshold) for text in texts]
    assert scanned(spark, texts, threshold=threshold) == expected
    assert 50 < sum(map(bool, expected)) < 200


def test_detects_notices_headers_and_full_license_texts(spark):
    full_texts = {
        t.license: t.text for t in sorted(TEMPLATES, key=lambda t: len(t.text))
    }
    header = textwrap.indent(textwrap.fill(full_texts["BSD-3-Clause"], 60), " * ")
    cases = {
        "Intro.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "LICENCED UNDER CC-BY 4.0": ["CC-BY-4.0"],
        "(c) 2026 Made Up Ltd. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"/*\n{header}\n */\n\nint main() {{}}\n" + "call();\n" * 300: ["BSD-3-Clause"],
        f"MIT License\n\nCopyright 2026 Made Up\n\n{full_texts['MIT']}": ["MIT"],
        "Released under the MIT License.\n# SPDX-License-Identifier: GPL-2.0": [
            "GPL-2.0",
            "MIT",
        ],
        "The pilot lost the license under the seat.": [],
        "Licensed under the Imaginary License.": [],
    }
    assert [list(matches) for matches in scanned(spark, list(cases))] == list(
        cases.values()
    )


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark):
    notice = "Released under the MIT License."
    rows = [(None, None), (1, ""), (2, "one"), (3, notice), (3, notice)]
    rows.append((4, "word " * 200_000 + "\n" + notice))
    result = scan_licenses(
        with_conflicting_columns(frame(spark, DOCUMENTS_DDL, rows), "licenses")
    )
    result_rows = records(result)
    assert [len(row["licenses"]) for row in result_rows] == [0, 0, 0, 1, 1, 1]
    assert all(map(keeps_clashing_columns, result_rows))
    plan = get_executed_plan(
        scan_licenses(spark.range(9).selectExpr("string(id) as text"))
    )
    assert not any(name in plan for name in ("Python", "Exchange", "Join"))
