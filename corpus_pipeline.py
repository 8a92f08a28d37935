"""Pipeline that turns raw documents into shuffled, tokenised training data.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the export directory containing `documents.parquet` and `labels.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tapehouse.llm import jaccard, jobs, line_dedup, pieces
from tapehouse.scale.scratch import materialize, materialize_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are scored too."""
    model = jobs.train_quality_model(spark, docs, sf_dir)
    return model.keep(docs.select(*DOCUMENT_COLUMNS), jobs.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are unchanged.
    """
    deduped_df = line_dedup.dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    is_changed = size("removed_runs") > 0
    return (
        deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Documents with no words or a null id never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), 5, 0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the source mix, returning one row per sampled document occurrence, in shard order.

    Documents without words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return jobs.plan_production_mix(docs).apply(docs).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and a round-trip decoding check."""
    encoded_df = pieces.encode(docs)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "round_trip", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = jobs.read(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
