"""Jobs that run the corpus operators on an export directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.llm import (
    embedding_dedup,
    jaccard,
    language,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    pieces,
    pii,
    quality,
)

QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from the export: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the 25% holdout split, which no model is trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on `docs` with the export's labels, excluding the holdout."""
    return quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_holdout())
    )


def plan_production_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with source weights cycling 5, 2, 1, a 1.5x word budget and at most two epochs."""
    return mixing.plan_mix(docs, [5, 2, 1], budget=1.5, max_epochs=2)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best matching license (null if none) and all detected license ids."""
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    best_match = get("found", 0)
    return scanned.select(
        "doc_id", pushdown_barrier(col("licenses")).alias("found")
    ).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "category", "dice")),
        array_join("found.license", ",").alias("licenses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    mix = plan_production_mix(read(spark, data_dir, "documents"))
    sample_stats = mix.draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min(struct("shard", "position")).alias("first")
    )
    return mix.documents.join(sample_stats, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        col("first.shard").alias("first_shard"),
        col("first.position").alias("first_position"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and `kept` flag at cosine similarity >= 0.9."""
    return embedding_dedup.find_similar_vectors(
        read(spark, data_dir, "embeddings"), 0.9
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = pieces.encode(read(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and return each document's text and removal counts."""
    cleaned = line_dedup.dedup_lines(read(spark, data_dir, "documents"))
    num_removed = aggregate(
        "removed_runs.lines", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return cleaned.select(
        "doc_id",
        "text",
        num_removed.alias("n_removed_lines"),
        size("removed_runs").alias("n_runs"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its fixed-format matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    spans = col("pii_spans")
    base_spans = F.filter(spans, lambda span: ~span["learned"])
    return pii.find_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its label at a 0.7 threshold."""
    docs = read(spark, data_dir, "documents")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = train_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 on three-word shingles."""
    components = jaccard.find_similar_documents(
        read(spark, data_dir, "documents"), 3, 0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its language spans as `lang:start:end`."""
    docs = read(spark, data_dir, "documents")
    predictions = language.fit_language_model(docs.filter(~is_holdout())).identify(docs)
    spans = transform(
        "lang_spans", lambda s: concat_ws(":", s["lang"], s["start"], s["end"])
    )
    return predictions.select(
        "doc_id",
        is_holdout().alias("held_out"),
        "lang_pred",
        "score",
        array_join(spans, ",").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, with calibrated recall."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    index = neighbours.build_index(embeddings)
    visits, recall = index.calibrate(queries, 20)
    return index.search(queries, 20, visits).withColumn(
        "calibrated_recall", lit(recall)
    )


JOBS = {
    job.__name__: job
    for job in (
        license_scan,
        personal_data,
        document_languages,
        quality_scores,
        deduplicated_lines,
        near_duplicate_groups,
        embedding_duplicates,
        nearest_neighbours,
        source_mix,
        piece_encoding,
    )
}
