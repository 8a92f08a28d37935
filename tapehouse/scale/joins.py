"""Skew-resistant joins whose cost scales with input and output size for any key distribution."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tapehouse.functions import times
from tapehouse.scale import sizing
from tapehouse.scale.census import Census
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.ranks import first_by

MAX_BROADCAST_HISTORY = 64
PAGE_ROWS = 128
_SALTS_PER_TASK = 4

# A 32 MB Bloom filter. The false positive rate is about 3 percent at 30 million keys.
_BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 3


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in `keys_df`, without shuffling `df`.

    If the key set is too large to broadcast, a fixed-size Bloom filter is used instead. That
    leaves false positives in the result, so use this only as an optimization.
    """
    keys_df = keys_df.select(*keys)
    distinct_keys_df = keys_df.distinct()
    if sizing.is_small(df):
        return df.join(distinct_keys_df, list(keys), "left_semi")
    if sizing.fits_broadcast(distinct_keys_df):
        return df.join(broadcast(distinct_keys_df), list(keys), "left_semi")
    return _apply_bloom_filter(df, keys_df)


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a blocked Bloom filter built from `keys_df`.

    All bits of a key fall in one word, so the filter is a table with at most one row per word.
    """
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    word_index = pmod(shiftright(key_hash, 32), lit(_BLOOM_FILTER_WORDS))
    bit_offsets = [
        pmod(shiftright(key_hash, 6 * n), lit(64)) for n in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def prune_month_partitions(df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Filter `df` to the months in `months_df`, using a predicate that allows partition pruning."""
    # Collect as strings, since Python can't represent every Spark date. The number of distinct
    # months is bounded by the calendar.
    month = col("month").cast("string")
    return df.filter(
        month.isin([text for (text,) in months_df.select(month).distinct().collect()])
    )


def filter_to_time_range(
    df: DataFrame, time_col: str, reference_df: DataFrame
) -> DataFrame:
    """Filter `df` to the range of `time_col` in `reference_df`, allowing predicate pushdown."""
    # Collect as strings, since Python can't represent every Spark timestamp.
    span = reference_df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    return df.filter(
        col(time_col).between(*(lit(text).cast("timestamp_ntz") for text in span))
    )


def select_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key that is not already in `existing_df`.

    If `existing_df` is large, only files within the time range of the incoming keys are read,
    and a small batch never triggers a shuffle of the full table.
    """
    existing_df = existing_df.select(*keys)
    if not sizing.is_small(existing_df):
        for name, type_name in existing_df.dtypes:
            if type_name == "timestamp_ntz":
                existing_df = filter_to_time_range(existing_df, name, df)
        existing_df = prefilter_by_keys(existing_df, df, keys)
    return first_by(df, keys, order_by).join(existing_df, list(keys), "left_anti")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_key: int = 1,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with about `rows_per_key` rows per key.

    Rows with a skewed key are salted with a hash of `spread_by`, and the matching lookup rows are
    replicated once per salt value. `how` is 'left' or 'inner'.
    """
    keys = list(keys)
    is_small_lookup = sizing.is_small(lookup_df)
    if sizing.is_small(df) and (is_small_lookup or rows_per_key == 1):
        return df.join(lookup_df, keys, how)
    if is_small_lookup and sizing.fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    threshold = max(sizing.block_rows(df.sparkSession) // rows_per_key, 1)
    skewed_keys = (
        Census.of(df.select(*keys), threshold).crowded(keys, threshold).toArrow()
    )
    if not skewed_keys.num_rows:
        return df.join(lookup_df, keys, how)
    key_counts_df = sizing.to_broadcast(df.sparkSession, skewed_keys)
    max_salts = _SALTS_PER_TASK * sizing.get_shuffle_partitions(df.sparkSession)
    num_salts = least(coalesce(ceil(col("_rows") / threshold), lit(1)), lit(max_salts))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(key_counts_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_rows")
        )

    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    if rows_per_key > 1:
        # If Spark broadcast a small `df`, one task would produce all the output for a skewed key.
        replicated_df = replicated_df.hint("merge")
    salted_df = add_salt(df, pmod(xxhash64(spread_by), num_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    into: str,
    spread_by: str,
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Join each probe row to its key's latest record with `since <= at`, as the struct `into`.

    A null `at` means no cutoff, and the struct is null if no record matches. Ties on `since` are
    broken by `prefer` in ascending order. `spread_by` is a probe column used to salt probe rows
    that share a key and timestamp.

    If `records` is small and every key has a short history, it is broadcast. Otherwise both sides
    are unioned and sorted, so the cost grows with the sum of their sizes, never the product.
    """
    keys = list(keys)
    if sizing.is_small(probes) and not sizing.is_small(records):
        records = prefilter_by_keys(records, probes, keys)
    value_cols = [name for name in records.columns if name not in keys]
    rank = struct(times.descending_time_key(col(since)), *prefer)
    records = records.select(
        *keys,
        col(since).alias("_since"),
        rank.alias("_rank"),
        struct(*value_cols).alias(into),
    )
    cutoff = coalesce(col(at), times.latest())
    if _should_broadcast(records, probes, keys):
        return _broadcast_as_of_join(probes, records, keys, cutoff, into)

    events_df = probes.withColumns(
        {"_time": cutoff, "_turn": pmod(F.hash(spread_by), lit(1 << 30)) + 1}
    ).unionByName(
        records.select(
            *keys,
            col("_since").alias("_time"),
            lit(0).alias("_turn"),
            struct("_rank", into).alias("_record"),
        ),
        allowMissingColumns=True,
    )
    latest = RunningAggregate.least(col("_record"), WindowFrame.THROUGH)
    merged_df = (
        OrderedGroups.of(events_df, keys, ["_time", "_turn"])
        .annotate(_best=latest)
        .rows
    )
    return merged_df.filter(col("_turn") > 0).select(*probes.columns, f"_best.{into}")


def _should_broadcast(records: DataFrame, probes: DataFrame, keys: list[str]) -> bool:
    if not sizing.is_small(records) or sizing.estimate_input_bytes(
        probes
    ) <= sizing.estimate_input_bytes(records):
        return False
    return sizing.fits_broadcast(records, keys, MAX_BROADCAST_HISTORY)


def _broadcast_as_of_join(
    probes: DataFrame, records: DataFrame, keys: list[str], cutoff: Column, into: str
) -> DataFrame:
    valid_to = lag("_since").over(Window.partitionBy(*keys).orderBy("_rank"))
    intervals_df = records.select(
        *(col(key).alias(f"_{key}") for key in keys),
        "_since",
        valid_to.alias("_until"),
        into,
    )
    conditions = [
        *(col(key) == col(f"_{key}") for key in keys),
        col("_since") <= cutoff,
        col("_until").isNull() | (cutoff < col("_until")),
    ]
    return probes.join(broadcast(intervals_df), conditions, "left").select(
        *probes.columns, into
    )


def position_range_join(
    ranges_df: DataFrame, df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join each range to the rows with the same key and `first_idx <= idx <= last_idx`.

    Positions are bucketed into pages and each range joins only to the pages it overlaps, so at
    most two pages of candidate rows per range are filtered out afterwards.
    """

    def page_index(index_col: str) -> Column:
        return expr(f"{index_col} div {PAGE_ROWS}")

    paged_ranges_df = ranges_df.filter(col("first_idx") <= col("last_idx")).withColumn(
        "_page", explode(sequence(page_index("first_idx"), page_index("last_idx")))
    )
    pairs_df = salted_lookup_join(
        paged_ranges_df,
        df.withColumn("_page", page_index("idx")),
        [*keys, "_page"],
        spread_by,
        how="inner",
        rows_per_key=PAGE_ROWS,
    )
    return pairs_df.filter(col("idx").between(col("first_idx"), col("last_idx"))).drop(
        "_page"
    )
