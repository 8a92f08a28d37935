"""Change history and conflict detection for the asset catalog."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_date,
    upper,
    when,
    xxhash64,
)

from tapehouse.functions import bags, symbols, times
from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.operators.catalog import is_marker
from tapehouse.scale.components import connected_components
from tapehouse.scale.joins import salted_lookup_join, position_range_join
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.scratch import materialize_for_reuse

DESCRIPTIVE_FIELDS = [
    "symbol",
    "name",
    "asset_class",
    "region",
    "currency",
    "description",
]


def _order_records(asset_records: DataFrame) -> OrderedGroups:
    """Order each asset's records by `valid_from`, with versions before markers on ties."""
    records = asset_records.withColumn("_marker", is_marker().cast("int"))
    return OrderedGroups.of(records, ["asset_id"], ["valid_from", "_marker"])


def asset_history(asset_records: DataFrame) -> DataFrame:
    """Add a zero-based `position` and an exclusive `valid_to` to every asset record."""
    history = _order_records(asset_records).annotate(
        position=RunningAggregate.position(),
        valid_to=RunningAggregate.next(col("valid_from")),
    )
    return history.rows.drop("_marker")


def version_changes(asset_records: DataFrame) -> DataFrame:
    """Return one row per descriptive field that changed between consecutive versions."""
    versions = _order_records(asset_records.filter(~is_marker()))
    paired = versions.annotate(
        old=RunningAggregate.previous(struct("valid_from", *DESCRIPTIVE_FIELDS))
    ).rows
    field_diffs = [
        struct(
            lit(name).alias("field"),
            col("old.valid_from").alias("previous_valid_from"),
            col("old")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in DESCRIPTIVE_FIELDS
    ]
    return (
        paired.filter(col("old").isNotNull())
        .select("asset_id", "valid_from", inline(array(*field_diffs)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def snapshot_diff(
    asset_records: DataFrame, old_ts: times.Instant, new_ts: times.Instant
) -> DataFrame:
    """Find the assets added, removed or changed between two timestamps in a single aggregation."""
    valid_from = col("valid_from")
    return _diff_snapshots(
        asset_records,
        valid_from <= times.instant(old_ts),
        valid_from <= times.instant(new_ts),
    )


def restated_assets(asset_records: DataFrame, cutoff: times.Instant) -> DataFrame:
    """Return the changes that late-arriving, backdated records made to the snapshot at `cutoff`.

    The old side uses only records ingested by the cutoff, and the new side includes later ones.
    """
    valid_by_cutoff = col("valid_from") <= times.instant(cutoff)
    ingested_by_cutoff = col("ingested_at") <= times.instant(cutoff)
    return _diff_snapshots(
        asset_records.filter(valid_by_cutoff), ingested_by_cutoff, lit(True)
    )


def _diff_snapshots(
    asset_records: DataFrame, old_filter: Column, new_filter: Column
) -> DataFrame:
    """Compare the catalog snapshots built from the records matching each filter."""
    record = struct(
        is_marker().alias("is_marker"),
        "record_id",
        "reason",
        struct(*DESCRIPTIVE_FIELDS).alias("description"),
    )

    def get_latest_record(condition: Column) -> Column:
        return max_by(record, when(condition, struct("valid_from", is_marker())))

    was_active = col("old.is_marker").eqNullSafe(False)
    is_active = col("new.is_marker").eqNullSafe(False)
    change_type = (
        when(is_active & ~was_active, "added")
        .when(was_active & ~is_active, "removed")
        .when(
            was_active & (col("old.description") != col("new.description")), "changed"
        )
    )
    return (
        asset_records.groupBy("asset_id")
        .agg(
            get_latest_record(old_filter).alias("old"),
            get_latest_record(new_filter).alias("new"),
        )
        .select(
            "asset_id",
            change_type.alias("change"),
            when(was_active, col("old.record_id")).alias("old_record_id"),
            when(is_active, col("new.record_id")).alias("new_record_id"),
            when(~is_active, col("new.reason")).alias("reason"),
        )
        .filter(col("change").isNotNull())
    )


def active_assets_daily(
    asset_records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the assets available at the start of each day, by class and region.

    Each version emits +1 on its first day and -1 after its last. Only the running totals are
    exploded into daily rows, which avoids generating a row per asset per day.
    """

    def ceil_to_day(ts: Column) -> Column:
        return date_add(times.utc_day(ts - lit(timedelta(microseconds=1))), 1)

    start = greatest(ceil_to_day(col("valid_from")), lit(first_day))
    stop = least(ceil_to_day(col("valid_to")), lit(last_day + timedelta(days=1)))
    deltas = array(
        struct(start.alias("since"), lit(1).alias("step")),
        struct(stop.alias("since"), lit(-1).alias("step")),
    )
    window = Window.partitionBy("asset_class", "region").orderBy("since")
    running_totals = (
        asset_history(asset_records)
        .filter(~is_marker() & (start < stop))
        .select("asset_class", "region", inline(deltas))
        .groupBy("asset_class", "region", "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "active_assets": F.sum("step").over(window),
                "until": lead("since").over(window),
            }
        )
    )
    days = explode(sequence(unix_date("since"), unix_date("until") - 1))
    return (
        running_totals.filter(col("active_assets") > 0)
        .withColumn("day", days)
        .select(
            date_from_unix_date("day").alias("day"),
            "asset_class",
            "region",
            "active_assets",
        )
    )


def availability_periods(asset_records: DataFrame) -> DataFrame:
    """Collapse each asset's consecutive versions into periods, with the closing marker if any."""
    prior_marker_count = RunningAggregate.total(col("_marker"), WindowFrame.BEFORE)
    return (
        _order_records(asset_records)
        .annotate(spell=prior_marker_count)
        .rows.groupBy("asset_id", "spell")
        .agg(
            F.min("valid_from").alias("available_from"),
            F.max(when(is_marker(), col("valid_from"))).alias("available_until"),
            count_if(~is_marker()).alias("versions"),
            F.max(when(is_marker(), col("reason"))).alias("reason"),
        )
        .filter(col("versions") > 0)
        .drop("spell")
    )


def symbol_conflicts(asset_records: DataFrame) -> DataFrame:
    """Find pairs of versions of different assets that used the same ticker symbol at the same time.

    Each symbol's versions are indexed by start time. A version overlaps exactly those later
    versions that start before it ends, which form a contiguous index range. A range join therefore
    finds the overlaps without pairing every version that shares a symbol.
    """
    end = coalesce("valid_to", times.latest())
    endpoints = materialize_for_reuse(
        asset_history(asset_records)
        .filter(~is_marker() & col("symbol").isNotNull() & (col("valid_from") < end))
        .select(
            upper(symbols.strip(col("symbol"))).alias("symbol_key"),
            struct("asset_id", "record_id", "valid_from", "valid_to").alias("version"),
            posexplode(array(end, "valid_from")).alias("is_start", "time"),
            xxhash64("record_id").alias("tie"),
        )
    )
    indexed_endpoints = materialize_for_reuse(
        OrderedGroups.of(endpoints, ["symbol_key"], ["time", "is_start", "tie"])
        .annotate(idx=RunningAggregate.total(col("is_start"), WindowFrame.BEFORE))
        .rows
    )
    ranges = indexed_endpoints.groupBy("symbol_key", "version").agg(
        (F.min("idx") + 1).alias("first_idx"), (F.max("idx") - 1).alias("last_idx")
    )
    starts = indexed_endpoints.filter(col("is_start") == 1).select(
        "symbol_key", "idx", col("version").alias("partner")
    )
    a = least("version", "partner")
    b = greatest("version", "partner")
    return position_range_join(
        ranges, starts, ["symbol_key"], spread_by="first_idx"
    ).select(
        a["record_id"].alias("record_a"),
        b["record_id"].alias("record_b"),
        "symbol_key",
        a["asset_id"].alias("asset_a"),
        b["asset_id"].alias("asset_b"),
        col("partner.valid_from").alias("overlap_from"),
        least("version.valid_to", "partner.valid_to").alias("overlap_until"),
    )


def instrument_groups(
    asset_records: DataFrame, attribute: str = "security_code"
) -> DataFrame:
    """Group assets into connected components by shared code. `group_id` is the minimum asset id."""
    codes = materialize_for_reuse(
        asset_records.filter(~is_marker())
        .select(
            "asset_id",
            pushdown_barrier(bags.text(col("attributes"), attribute)).alias("code"),
        )
        .filter(col("code") != "")
        .distinct()
    )
    # Link each asset to the minimum asset id for its code to avoid generating all pairs.
    min_ids = codes.groupBy("code").agg(F.min("asset_id").alias("b"))
    edges = salted_lookup_join(codes, min_ids, ["code"], "asset_id").withColumnRenamed(
        "asset_id", "a"
    )
    components = connected_components(edges).toDF("asset_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    assets = (
        asset_records.select("asset_id")
        .distinct()
        .join(components, "asset_id", "left")
        .select("asset_id", coalesce("group_id", "asset_id").alias("group_id"))
    )
    return salted_lookup_join(
        materialize_for_reuse(assets), group_sizes, ["group_id"], "asset_id"
    ).select("asset_id", "group_id", coalesce("group_size", lit(1)).alias("group_size"))
