"""Test that the Jaccard similarity join matches an all-pairs comparison exactly."""

import random
import re
import string
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from tapehouse.llm import jaccard
from tests.building import frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    documents,
    keeps_clashing_columns,
    compute_degrees_and_components,
    generate_text,
    with_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_clusters(texts, width, threshold) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
        )
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = dict(enumerate(map(extract_shingles, texts)))
    min_similarity = Fraction(str(threshold))
    clusters = compute_degrees_and_components(
        shingle_sets, lambda a, b: a and len(a & b) >= min_similarity * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), *clusters[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate edit chains of varied text length, a shared passage, duplicates and edge cases."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        f"{passage} {generate_text(rng, suffix_length)}"
        for suffix_length in range(0, 40, 2)
    ]
    for length in (2, 3, 5, 8, 12, 20, 40, 90, 300):
        words = generate_text(rng, length).split()
        for _ in range(12):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
            texts.append(" ".join(words))
    texts += [texts[-1]] * 60
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(3, 0.9, None), (1, 0.5, 10), (2, 0.7, 1000)]
)
def test_links_match_brute_force_for_any_size_boundary(
    spark, width, threshold, boundary
):
    texts = generate_near_duplicates(seed=width)
    result = jaccard.find_similar_documents(
        documents(spark, texts), width, threshold, boundary=boundary
    )
    assert to_sorted_tuples(result) == brute_force_jaccard_clusters(
        texts, width, threshold
    )


def test_splitting_long_posting_lists_preserves_links(spark, large_plans):
    texts = generate_near_duplicates(seed=9)
    result = jaccard.find_similar_documents(
        documents(spark, texts), boundary=20, tile_sets=3
    )
    assert to_sorted_tuples(result) == brute_force_jaccard_clusters(texts, 5, 0.8)


def test_handles_large_near_duplicate_cluster_and_long_text(spark):
    rng = random.Random(1)
    base_words = generate_text(rng, 70).split()
    long_text = generate_text(rng, 60_000)
    texts = [
        long_text,
        long_text + " more",
        long_text[:2000] + generate_text(rng, 59_000),
    ]
    for _ in range(400):
        pos = rng.randrange(len(base_words))
        texts.append(
            " ".join(
                [*base_words[:pos], rng.choice("abcdefgh"), *base_words[pos + 1 :]]
            )
        )
    result = jaccard.find_similar_documents(
        documents(spark, texts), 3, 0.9, tile_sets=128
    )
    assert to_sorted_tuples(result) == brute_force_jaccard_clusters(texts, 3, 0.9)


def test_chooses_subset_strategy_for_long_posting_lists_and_short_prefixes(spark):
    def compute_boundary(list_length: int, sets_per_size: int) -> int:
        sizes = spark.range(70 * sets_per_size).selectExpr("10 + id % 70 * 10 as size")
        prefix_expr = (
            f"array_repeat(named_struct('count', {list_length}L), int(size / 10) + 3)"
        )
        return jaccard.choose_size_boundary(
            sizes.withColumn("prefix", expr(prefix_expr)), 0.9
        )

    assert compute_boundary(list_length=2, sets_per_size=5000) == 0
    assert 200 < compute_boundary(list_length=5000, sets_per_size=15_000) < 600
    # A set's candidate count is capped by the number of sets of its size, even with long lists.
    assert compute_boundary(list_length=5000, sets_per_size=10) == 0


def test_duplicate_id_with_different_texts_does_not_lose_links(spark):
    texts = [generate_text(random.Random(seed), 200) for seed in range(4)]
    rows = [
        *((9, text) for text in texts),
        *((doc_id, f"{text} end") for doc_id, text in enumerate(texts)),
    ]
    result = jaccard.find_similar_documents(frame(spark, DOCUMENTS_DDL, rows))
    assert to_sorted_tuples(result, "n_links") == [(0,), (0,), (0,), (1,), (1,)]


def test_dedup_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b  c"),
        (1, "A b  c"),
        (None, "a b c"),
        (3, None),
        (4, None),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        with_conflicting_columns(frame(spark, DOCUMENTS_DDL, rows))
    )
    assert to_sorted_tuples(deduplicated, "doc_id") == [(None,), (1,), (1,), (3,), (4,)]
    assert all(map(keeps_clashing_columns, records(deduplicated)))
