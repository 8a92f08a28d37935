"""Restore a consistent warehouse from corrupted backups, with an audit record for every row."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, struct, when

from tapehouse.functions.identity import record_id
from tapehouse.operators import integrity
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.ranks import first_by
from tapehouse.scale.scratch import materialize, short_lived_stages
from tapehouse.schemas import BACKUPS, Backup
from tapehouse.sources.revisions import RevisionLog
from tapehouse.sources.tables import read_table
from tapehouse.sources.warehouse import Warehouse

RESTORED = "restored"

_WRITE_ORDER = ["ingested_at", "row_id"]
_ACCOUNT_DDL = """table_name string, row_id bigint, outcome string, cause string,
    kept_row_id bigint, new_id boolean, record_id string"""


def classify_backup_rows(backup: Backup, backup_df: DataFrame) -> DataFrame:
    """Classify each backup row as 'restored', 'duplicate' or 'quarantined' (with a `cause`).

    Valid rows are deduplicated by natural key: the earliest written row is restored and becomes the
    group's `kept_row_id`. If restored rows collide on record id, the earliest keeps it; the others
    are flagged with `new_id` and get an id derived only from their natural key.
    """
    table = backup.original
    keys = list(table.identity)
    cause = integrity.first_violated_rule(table).alias("cause")
    checked = materialize(backup_df.select(*_WRITE_ORDER, *keys, "record_id", cause))
    valid = checked.filter(isnull("cause")).drop("cause")

    deduped = first_by(valid, keys, _WRITE_ORDER)
    id_owners = deduped.groupBy("record_id").agg(
        F.min(struct(*_WRITE_ORDER)).alias("owner")
    )
    needs_new_id = col("row_id") != col("owner.row_id")
    # The prefix avoids colliding with the id a regular load would assign, which may be in use.
    new_record_id = concat(lit("restored-"), record_id(table))
    restored = salted_lookup_join(
        deduped, id_owners, ["record_id"], spread_by="row_id"
    ).select(
        *keys,
        col("row_id").alias("kept_row_id"),
        needs_new_id.alias("is_renamed"),
        when(needs_new_id, new_record_id)
        .otherwise(col("record_id"))
        .alias("record_id"),
    )

    is_restored = col("row_id").eqNullSafe(col("kept_row_id"))
    outcome = when(isnotnull("cause"), "quarantined").when(is_restored, RESTORED)
    return (
        salted_lookup_join(
            valid.select("row_id", *keys), restored, keys, spread_by="row_id"
        )
        .unionByName(
            checked.select("row_id", "cause").dropna(), allowMissingColumns=True
        )
        .select(
            lit(backup.name).alias("table_name"),
            "row_id",
            outcome.otherwise("duplicate").alias("outcome"),
            "cause",
            "kept_row_id",
            (is_restored & col("is_renamed")).alias("new_id"),
            "record_id",
        )
    )


def quarantine(warehouse: Warehouse, backup: Backup) -> RevisionLog:
    """Return the log of unrestored backup rows, kept unchanged with their `outcome` and `cause`."""
    ddl = f"{backup.ddl}, outcome string, cause string"
    return RevisionLog(
        warehouse.spark, f"{warehouse.root}/quarantine/{backup.name}", ddl
    )


def restore_warehouse(
    spark: SparkSession, backup_dir: str, warehouse_dir: str
) -> DataFrame:
    """Restore backups into a new warehouse and return the audit rows from `classify_backup_rows`.

    A table is complete once it is written and validated and its audit rows are committed. Rerun to
    resume after a failure; completed tables are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def restore_table(backup: Backup) -> DataFrame:
        table = backup.original
        audit_log = RevisionLog(
            spark, f"{warehouse.root}/state/restored/{backup.name}", _ACCOUNT_DDL
        )
        if audit_log.folder(0):
            return audit_log.read()
        backup_df = read_table(spark, backup_dir, backup)
        audit_df = materialize(classify_backup_rows(backup, backup_df))
        is_restored = col("outcome") == RESTORED
        restored = audit_df.filter(is_restored).select("row_id", "record_id")
        warehouse.append_as_they_are(
            table, backup_df.drop("record_id").join(restored, "row_id")
        )
        rejected = audit_df.filter(~is_restored).select("row_id", "outcome", "cause")
        quarantine(warehouse, backup).commit(0, backup_df.join(rejected, "row_id"))
        report = integrity.validate_table(table, warehouse.read(table))
        if violated_rules := [row.rule for row in report.collect() if row.violations]:
            raise RuntimeError(
                f"{warehouse.path(table)} breaks the rules {violated_rules}"
            )
        return audit_log.commit(0, audit_df)

    warehouse.create()
    with short_lived_stages(spark):
        audit_dfs = run_concurrently(
            spark, *(partial(restore_table, backup) for backup in BACKUPS)
        )
    return reduce(lambda a, b: a.union(b), audit_dfs)
