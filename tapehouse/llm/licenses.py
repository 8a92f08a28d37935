"""Licence detection using the Dice coefficient between passage and template word bigrams.

Dice is `2 * overlap / (a + b)` for sets of sizes `a` and `b`. It can reach a threshold `t` only if
both the smaller size and the overlap are at least `t / (2 - t)` of the larger size. This bound
prunes candidate templates, first per document and then per passage.

The scan is a single projection of SQL functions with no shuffle; templates are inlined as literals.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tapehouse.functions.evaluation import let
from tapehouse.llm.license_templates import TEMPLATES, LicenseTemplate

_MATCHES_SCHEMA = "array<struct<license: string, category: string, dice: double>>"

# Sentence, line and paragraph boundaries.
_PASSAGE_DELIMITERS = [r"(?<=[.!?])\s", r"\n", r"\n[ \t\r]*\n"]

_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.8,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Add a `licenses (license, category, dice)` array to `docs`, sorted best match first.

    Each sentence, line and paragraph is scored as a passage, as is the full text. A passage matches
    the template with the highest Dice coefficient, if it is at least `threshold`. Each licence is
    listed once, with its best score; ties are broken by ascending licence id. Matching ignores
    case, punctuation, comment markers and line wrapping, and treats "licence" as "license".

    Rows are scanned independently, so duplicate rows and ids need no special handling. Null or
    empty text yields an empty array.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    normalized = _normalize_templates(docs.sparkSession, templates)
    vocab = sorted(
        {bigram for template in normalized for bigram in template["bigrams"]}
    )
    catalog = _struct_array_literal(
        normalized, "license string, category string, bigrams array<string>"
    )
    min_size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE

    def meets_size_bound(items: Column, reference: Column) -> Column:
        return size(items) >= min_size_ratio * size(reference)

    def select_candidates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            expected = template["bigrams"]
            return meets_size_bound(doc_bigrams, expected) & meets_size_bound(
                array_intersect(doc_bigrams, expected), expected
            )

        return F.filter(catalog, is_candidate)

    def find_best_match(passage: Column, candidates: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            return meets_size_bound(passage, template["bigrams"]) & meets_size_bound(
                template["bigrams"], passage
            )

        compatible = F.filter(candidates, has_compatible_size)
        return array_min(
            transform(compatible, lambda template: _score_match(passage, template))
        )

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            distinct_bigrams = array_distinct(bigrams(passage))
            return let(
                distinct_bigrams,
                lambda bigram_set: find_best_match(bigram_set, candidates),
            )

        best_matches = transform(_split_passages(col("text")), match_passage)
        ranked = sort_array(
            F.filter(best_matches, lambda match: -match["rank"] >= threshold)
        )
        return when(size(candidates) > 0, let(ranked, _deduplicate_by_license))

    doc_bigrams = array_distinct(
        F.filter(bigrams(col("text")), lambda bigram: bigram.isin(vocab))
    )
    matches = let(let(doc_bigrams, select_candidates), find_matches)
    return docs.withColumn("licenses", coalesce(matches, array().cast(_MATCHES_SCHEMA)))


def bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised text, each joined by a space."""

    def join_adjacent(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda word, index: concat(words[index], lit(" "), word)
        )

    normalized = replace(lower(text), lit("licence"), lit("license"))
    return let(array_remove(split(normalized, r"[^\p{L}\p{N}]+"), ""), join_adjacent)


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), *(split(text, sep) for sep in _PASSAGE_DELIMITERS))
    )


def _score_match(passage: Column, template: Column) -> Column:
    """Build a match struct. `rank` is the negated Dice coefficient, so the best sorts first."""
    overlap = size(array_intersect(passage, template["bigrams"]))
    dice = 2 * overlap / (size(passage) + size(template["bigrams"]))
    fields = (template[name].alias(name) for name in ("license", "category"))
    return struct((-dice).alias("rank"), *fields)


def _deduplicate_by_license(ranked: Column) -> Column:
    def is_first_occurrence(match: Column, index: Column) -> Column:
        return array_position(ranked["license"], match["license"]) == index + 1

    def format_match(match: Column) -> Column:
        return struct(match["license"], match["category"], -match["rank"])

    return transform(F.filter(ranked, is_first_occurrence), format_match).cast(
        _MATCHES_SCHEMA
    )


def _normalize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Extract template bigrams the same way as for documents, dropping templates with none."""
    rows = [template._asdict() for template in templates]
    exploded = inline(
        _struct_array_literal(rows, "license string, category string, text string")
    )
    distinct_bigrams = array_distinct(bigrams(col("text"))).alias("bigrams")
    df = (
        spark.range(0, 1, 1, 1)
        .select(exploded)
        .select("license", "category", distinct_bigrams)
    )
    return [row.asDict() for row in df.collect() if row.bigrams]


def _struct_array_literal(rows: list[dict], ddl: str) -> Column:
    return from_json(lit(json.dumps(rows)), f"array<struct<{ddl}>>")
