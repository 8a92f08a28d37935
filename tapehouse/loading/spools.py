"""Load spools: raw files with one JSON batch per line. Each line is validated independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    posexplode_outer,
    size,
    split,
    when,
    zeroifnull,
)

from tapehouse.functions import bags
from tapehouse.loading import payloads
from tapehouse.loading.ledger import FileLedger, ChannelLoader
from tapehouse.loading.load import Submission, count_stored_records
from tapehouse.loading.payload_format import check_payloads
from tapehouse.schemas import OBSERVATIONS, PAYLOAD_SPOOLS
from tapehouse.sources.warehouse import Warehouse


def check_spools(spools: DataFrame) -> DataFrame:
    """Validate each non-empty line as a batch. `line` numbers a file's non-empty lines from 1.

    Lines end in LF or CRLF. A file with no non-empty lines yields one empty, invalid batch.
    """
    bodies = array_remove(split("content", r"\r?\n"), "")
    lines = spools.select(
        "spool_id", "received_at", posexplode_outer(bodies).alias("n", "body")
    )
    numbered = lines.withColumn("line", zeroifnull("n") + 1).drop("n")
    # Rebalance to avoid skew: one file may hold many of the lines, and validation is expensive.
    return check_payloads(numbered.hint("rebalance"))


def submission(checked: DataFrame) -> Submission:
    """Build a submission of records from valid lines, plus violations by file and line."""
    return payloads.submission(checked, PAYLOAD_SPOOLS)


def receipts(checked: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Count each file's total and rejected lines, and inserted records and numeric indicators."""
    is_rejected = size("violations") > 0
    line_stats = checked.groupBy("spool_id").agg(
        count("*").alias("bodies"),
        count_if(is_rejected).alias("rejected_bodies"),
        F.min(when(is_rejected, col("line"))).alias("first_rejected_line"),
    )
    indicator_spec = {
        "number_indicators": (
            OBSERVATIONS,
            bags.count_numeric_fields(col("indicators")),
        )
    }
    count_specs = payloads.new_record_count_specs() | indicator_spec
    stored = count_stored_records(
        warehouse, submission(checked), PAYLOAD_SPOOLS, load_id, count_specs
    )
    return line_stats.join(stored, "spool_id", "left").fillna(0, list(count_specs))


LOADER = ChannelLoader(
    PAYLOAD_SPOOLS,
    check_spools,
    submission,
    receipts,
    """spool_id bigint, bodies bigint, rejected_bodies bigint, first_rejected_line int,
    new_sources bigint, new_assets bigint, new_points bigint, number_indicators bigint""",
)


def ingest_spools(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load new spools and return a receipt for every spool loaded so far, with its `run`."""
    ledger = FileLedger(Warehouse(spark, warehouse_dir))
    ledger.load_new(landing_dir, LOADER)
    all_receipts = ledger.receipts(LOADER)
    return all_receipts.select("spool_id", *all_receipts.drop("spool_id").columns)
