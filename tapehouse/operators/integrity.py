"""Validate stored tables against the integrity constraints that every job relies on.

Parquet has no unique indexes or constraints. Loads enforce the rules, but concurrent writers, a
copied directory or an external restore can silently violate them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tapehouse.functions import bags
from tapehouse.schemas import (
    ACTIVE,
    ASSET_RECORDS,
    JSON_OBJECT_COLUMNS,
    DATA_SOURCES,
    INACTIVE,
    MARKER,
    OBSERVATION,
    OBSERVATIONS,
    VERSION,
    WarehouseTable,
)

# Expected status and required fields (besides the identity key) per table and record kind.
_RECORD_KIND_SPECS = {
    DATA_SOURCES: {VERSION: (ACTIVE, ["name", "vendor_type", "attributes"])},
    ASSET_RECORDS: {
        VERSION: (ACTIVE, ["symbol", "name", "asset_class", "region", "attributes"]),
        MARKER: (INACTIVE, ["reason"]),
    },
    OBSERVATIONS: {OBSERVATION: (None, ["indicators", "quality", "provenance"])},
}


def validate_table(table: WarehouseTable, df: DataFrame) -> DataFrame:
    """Count the `violations` per `rule`, with the smallest violating key as an `example`.

    A key that occurs n times counts as n - 1 violations. An empty table returns no rows.
    """
    rules = _row_rules(table)
    flags = {rule: is_violated.cast("int") for rule, is_violated in rules.items()}
    summaries = [
        _count_violations(
            df.withColumns(flags | {"count": lit(1)}), table.identity, list(rules)
        )
    ]
    unique_keys = {
        "repeated_identity": table.identity,
        "repeated_record_id": ["record_id"],
    }
    for rule, keys in unique_keys.items():
        key_counts = df.groupBy(*keys).count().withColumn(rule, col("count") - 1)
        summaries.append(_count_violations(key_counts, keys, [rule]))
    return reduce(lambda a, b: a.union(b), summaries).select(
        lit(table.name).alias("table_name"),
        "rule",
        "checked_rows",
        "violations",
        "example",
    )


def first_violated_rule(table: WarehouseTable) -> Column:
    """Return the name of the first violated row-level rule, or null for a valid row."""
    return coalesce(
        *(when(is_violated, rule) for rule, is_violated in _row_rules(table).items())
    )


def any_null(*columns: str) -> Column:
    """Return whether any of the given columns is null."""
    return reduce(or_, map(isnull, columns))


def _count_violations(
    df: DataFrame, keys: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    """Sum each rule's violation column. Each input row represents `count` table rows."""
    key = concat_ws(" ", *(col(name).cast("string") for name in keys))
    results = [
        struct(
            lit(rule).alias("rule"),
            F.sum(rule).alias("violations"),
            F.min(when(col(rule) > 0, key)).alias("example"),
        )
        for rule in rules
    ]
    totals = df.agg(
        F.sum("count").alias("checked_rows"), array(*results).alias("results")
    )
    return totals.filter(col("checked_rows") > 0).select(
        "checked_rows", inline("results")
    )


def _row_rules(table: WarehouseTable) -> dict[str, Column]:
    """Build the violation predicate for each row-level rule. Nulls only violate `missing_field`."""
    specs = _RECORD_KIND_SPECS[table]

    def is_kind(kind: str) -> Column:
        return col("record_kind").eqNullSafe(kind) if len(specs) > 1 else lit(True)

    always_required = ["record_id", "ingested_at", "record_kind", *table.identity]
    statuses = {kind: status for kind, (status, _) in specs.items() if status}
    null_checks = [
        is_kind(kind) & any_null(*required) for kind, (_, required) in specs.items()
    ]
    json_cols = {
        name
        for _, required in specs.values()
        for name in required
        if name in JSON_OBJECT_COLUMNS
    }
    checks_by_rule = {
        "missing_field": [
            any_null(*always_required, *(["status"] if statuses else [])),
            *null_checks,
        ],
        "malformed_bag": [
            isnotnull(c) & ~bags.is_bag(col(c)) for c in sorted(json_cols)
        ],
        "wrong_kind": [~col("record_kind").isin(*specs)],
        "wrong_status": [
            is_kind(kind) & (col("status") != statuses[kind]) for kind in statuses
        ],
    }
    return {
        rule: reduce(or_, checks).eqNullSafe(True)
        for rule, checks in checks_by_rule.items()
        if checks
    }
