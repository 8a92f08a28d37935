"""PII detection that uses fixed-format matches as seeds and learns more from their contexts.

Bootstrapping follows Agichtein and Gravano, "Snowball" (2000). A pattern is the context around an
identifier together with its coarse type, such as `call me on <number>`. Patterns and distinct
identifiers form a bipartite graph. In each pass, a pattern's confidence is the summed confidence
of its identifiers of one kind divided by its total identifier count, and an unknown identifier
takes the confidence of its best pattern. Duplicate texts add no edges, and so add no evidence.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tapehouse.llm import pii_mentions, staging
from tapehouse.llm.pii_mentions import KINDS
from tapehouse.llm.staging import TEXT_KEY
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.ranks import last_by
from tapehouse.scale.scratch import materialize

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    passes: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Add `pii_spans (kind, start, end, learned)` to `docs`, sorted by start, then `KINDS` order.

    Offsets are in code points, and `end` is exclusive. Every fixed-format match is a span with
    `learned` set to false. `seeds (kind, value)` may add known identifiers of any kind. A pattern is
    trusted once it matches `min_support` known identifiers of a kind and reaches `min_confidence`;
    any identifier it matches is then tagged wherever it occurs.

    Null or empty text has no spans. Rows with the same text get the same spans, regardless of
    their ids.
    """
    spark = docs.sparkSession
    staging.prepare_workers(spark)

    def detect_spans() -> DataFrame:
        mentions = materialize(_extract_mentions(docs))
        format_matches = mentions.where(isnotnull("kind"))
        seed_values = format_matches.select("value", "kind")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("value", "kind").dropna())
        known_values = bootstrap_pii_values(
            mentions.select("value", explode("patterns").alias("pattern")),
            seed_values,
            passes,
            min_support,
            min_confidence,
        )
        candidates = mentions.where(isnull("kind")).drop("kind")
        learned_matches = salted_lookup_join(
            candidates, known_values, ["value"], spread_by="doc_id", how="inner"
        )
        return _collect_spans_by_text(
            _build_spans(format_matches, False).union(
                _build_spans(learned_matches, True)
            )
        )

    def build_output_fields(result: Column) -> Column:
        return struct(
            coalesce(result["spans"], array().cast(_SPANS_SCHEMA)).alias("pii_spans")
        )

    return staging.join_and_derive(
        docs,
        staging.staged(spark, detect_spans),
        staging.text_key(),
        build_output_fields,
    )


def bootstrap_pii_values(
    edges: DataFrame,
    seeds: DataFrame,
    passes: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Propagate PII kinds from `seeds (value, kind)` through `edges (value, pattern)`.

    Returns `value`, `kind` and `confidence`. Stops early when a pass finds no new values.
    """
    edges = materialize(edges.distinct())
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("reach"))
    seeds = seeds.groupBy("value").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    known_values = materialize(seeds)
    count = known_values.count()
    for _ in range(passes):
        trusted_patterns = materialize(
            salted_lookup_join(
                edges, known_values, ["value"], spread_by="pattern", how="inner"
            )
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .where(col("support") >= min_support)
            .join(pattern_counts, "pattern")
            # Smooth with one negative pseudocount so rare patterns are not overconfident.
            .selectExpr(
                "pattern", "kind", "round(evidence / (reach + 1), 9) as confidence"
            )
            .where(col("confidence") >= min_confidence)
        )
        matches = salted_lookup_join(
            edges, trusted_patterns, ["pattern"], spread_by="value", how="inner"
        )
        combined = known_values.unionByName(matches.drop("pattern"))
        known_values = materialize(last_by(combined, ["value"], ["confidence", "kind"]))
        count, previous_count = known_values.count(), count
        if count == previous_count:
            break
    return known_values


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span of `text` in the output of `find_pii` with its kind, such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the kind of the first.
    """
    staging.prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", redact_batch("text", "pii_spans"))


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _extract_mentions(docs: DataFrame) -> DataFrame:
    return_type = pa.list_(pii_mentions.MENTION_TYPE)

    @arrow_udf(from_arrow_type(return_type))
    def extract_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, "[0-9@]"), texts, None
        )
        mentions = [
            text and pii_mentions.find_mentions(text)
            for text in candidate_texts.to_pylist()
        ]
        return pa.array(mentions, return_type)

    return staging.select_keyed_texts(docs).select(
        *TEXT_KEY, inline(extract_batch("text"))
    )


def _build_spans(mentions: DataFrame, is_learned: bool) -> DataFrame:
    span = struct("kind", "start", "end", lit(is_learned).alias("learned"))
    return mentions.select(*TEXT_KEY, span.alias("span"))


def _collect_spans_by_text(spans: DataFrame) -> DataFrame:
    kind_order = array_position(lit(KINDS), col("span.kind"))
    sorted_spans = sort_array(collect_set(struct("span.start", kind_order, "span")))
    return spans.groupBy(*TEXT_KEY).agg(sorted_spans["span"].alias("spans"))
