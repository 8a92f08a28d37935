"""Parallel evaluation of the linear recurrence `s[i] = x[i] + decay * s[i-1]`.

Within a chunk of `n` rows it is a running sum: `s[i] = sum(x[j] * decay^(n-j)) / decay^(n-i)`.
Chunks are as large as that scaling allows. Each chunk's sum is propagated to subsequent chunks
until its weight underflows to zero in double precision.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, sequence

from tapehouse.scale.ordered import WindowFrame

# Scale factors stay within 1e100, and the smallest positive double is above 1e-324.
_SCALE_DIGITS = 100
_UNDERFLOW_DIGITS = 324
_MAX_CHUNK_ROWS = 100_000


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Add an exponentially decayed sum of `value_col` for each named decay factor in [0, 1).

    `index_col` must be a consecutive zero-based index within each key. Terms are only scaled
    down, so this overflows only if the sequential recurrence would. Terms below 1e-200 lose
    precision.
    """
    if not all(0 <= decay < 1 for decay in decays.values()):
        raise ValueError("decays must be at least 0 and below 1")
    df = df.withColumns(
        {name: col(value_col) for name, decay in decays.items() if decay == 0}
    )
    decays = {name: decay for name, decay in decays.items() if decay > 0}
    if not decays:
        return df
    size = min(
        math.ceil(_SCALE_DIGITS / -math.log10(min(decays.values()))), _MAX_CHUNK_ROWS
    )
    max_distance = math.ceil(
        _UNDERFLOW_DIGITS / -math.log10(max(decays.values())) / size
    )

    power = size - col(index_col) % size
    df = df.withColumn("_chunk", expr(f"{index_col} div {size}"))
    terms = {
        name: col(value_col) * F.pow(lit(decay), power)
        for name, decay in decays.items()
    }
    distance = col("_distance")
    carry_df = (
        df.groupBy(*keys, "_chunk")
        .agg(
            count("*").alias("_rows"),
            *(F.sum(terms[name]).alias(name) for name in decays),
        )
        .filter(col("_rows") == size)
        .withColumn("_distance", explode(sequence(lit(1), lit(max_distance))))
        .select(
            *keys,
            (col("_chunk") + distance).alias("_chunk"),
            (-distance).alias(index_col),
            *(
                (
                    col(name) * decay**size * F.pow(lit(decay), (distance - 1) * size)
                ).alias(name)
                for name, decay in decays.items()
            ),
        )
    )
    window = WindowFrame.THROUGH.window([*keys, "_chunk"], [index_col])
    sums = {
        name: F.sum(coalesce(name, terms[name])).over(window)
        * F.pow(lit(decay), -power)
        for name, decay in decays.items()
    }
    return (
        df.unionByName(carry_df, allowMissingColumns=True)
        # The window would shuffle by the same columns, but only after computing all the terms.
        .repartition(*keys, "_chunk")
        .withColumns(sums)
        .filter(col(index_col) >= 0)
        .drop("_chunk")
    )
