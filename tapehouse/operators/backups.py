"""Reconcile a backup against its append-only source table.

Both sides are hashed and aggregated together by identity key, so JSON columns are never shuffled
and heavily duplicated rows don't cause skew. JSON is only parsed for rows whose raw text differs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, lit, when, xxhash64

from tapehouse.functions import bags, times
from tapehouse.operators.integrity import any_null
from tapehouse.scale.joins import prefilter_by_keys
from tapehouse.scale.scratch import materialize
from tapehouse.schemas import JSON_OBJECT_COLUMNS, SERIES_KEY, Backup


def unidentified(backup: Backup, backup_df: DataFrame) -> DataFrame:
    """Return backup rows that can't be matched because their identity key contains a null."""
    return backup_df.filter(any_null(*backup.identity))


def diff_backup(
    backup: Backup, backup_df: DataFrame, table_df: DataFrame, taken_at: times.Instant
) -> DataFrame:
    """Return the keys where `backup_df` differs from `table_df` rows ingested before `taken_at`.

    `difference` is 'missing', 'extra', 'changed' or 'repeated', whichever applies first, and
    `copies` counts the backup rows. `changed_columns` lists the columns in which any copy differs.
    Valid JSON objects are compared by value, and everything else must match exactly.
    """
    key_cols = list(backup.identity)
    columns = backup_df.drop("row_id").columns
    value_cols = sorted(set(columns) - set(key_cols))
    expected = table_df.filter(F.col("ingested_at") < times.instant(taken_at))
    combined = expected.select(*columns, lit(False).alias("is_copy")).union(
        backup_df.dropna(subset=key_cols).select(*columns, lit(True))
    )
    candidates = materialize(
        combined.groupBy(*key_cols)
        .agg(
            count_if("is_copy").alias("copies"),
            F.min("is_copy").alias("is_extra"),
            _has_multiple_values(*map(F.col, value_cols)).alias("varies"),
        )
        .filter("copies != 1 or is_extra or varies")
    )

    canonical_json = {
        name: bags.canonical_json_key(F.col(name))
        for name in value_cols
        if name in JSON_OBJECT_COLUMNS
    }
    hashes = {name: _null_safe_hash(F.col(name)) for name in value_cols}
    changed_cols = concat_ws(
        ",", *(when(F.min(name) != F.max(name), name) for name in value_cols)
    )
    changes = (
        prefilter_by_keys(combined, candidates.filter("varies"), key_cols)
        .withColumns(canonical_json)
        .withColumns(hashes)
        .groupBy(*key_cols)
        .agg(changed_cols.alias("changed"))
    )
    diff_type = (
        when(F.col("copies") == 0, "missing")
        .when(F.col("is_extra"), "extra")
        .when(F.col("changed") != "", "changed")
        .when(F.col("copies") > 1, "repeated")
    )
    reported_cols = when(diff_type == "changed", F.col("changed")).otherwise("")
    [time_col] = set(key_cols) - {*SERIES_KEY, "record_kind"}
    return (
        candidates.join(changes, key_cols, "left")
        .filter(diff_type.isNotNull())
        .select(
            lit(backup.original.name).alias("table_name"),
            *(
                (F.col(name) if name in key_cols else lit("")).alias(name)
                for name in SERIES_KEY
            ),
            F.col(time_col).alias("record_time"),
            "record_kind",
            diff_type.alias("difference"),
            "copies",
            reported_cols.alias("changed_columns"),
        )
    )


def _null_safe_hash(*cols: Column) -> Column:
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return xxhash64(*cols, *(col.isNull() for col in cols))


def _has_multiple_values(*cols: Column) -> Column:
    return F.min(_null_safe_hash(*cols)) != F.max(_null_safe_hash(*cols))
