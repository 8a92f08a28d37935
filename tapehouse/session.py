"""Spark session setup."""

from pyspark.sql import SparkSession

# Static settings that must be set at session startup. They affect performance, never results.
_START_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load exceeds the default cache size of 100 generated classes, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the only setting the library requires. Every reader in `sources` calls this.

    Allows duplicate keys in a JSON object, keeping the last value. Spark rejects them by default.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def start(
    app_name: str = "tapehouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session.

    The master and resource sizing come from `settings`, `spark-submit` or Spark's defaults.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_START_SETTINGS | (settings or {})
    )
    return prepare(builder.getOrCreate())
