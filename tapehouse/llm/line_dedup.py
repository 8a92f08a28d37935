"""Deduplication of repeated runs of lines, using a suffix array over line hashes."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    btrim,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.llm import staging
from tapehouse.llm.staging import TEXT_KEY
from tapehouse.llm.suffix_array import find_longest_previous_matches
from tapehouse.scale.scratch import materialize

_WHITESPACE_CHARS = " \t\r"
_RUNS_TYPE = pa.list_(pa.struct([("first_line", pa.int32()), ("lines", pa.int32())]))


def dedup_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Remove duplicate lines from `text` and record them in `removed_runs (first_line, lines)`.

    A line is removed if it belongs to a run of lines that also starts earlier in the same or
    another document, ordered by `doc_id` (nulls last) and line number. The run must begin with a
    non-blank line and have at least `min_chars` characters, so a short line such as "Yes." is only
    removed as part of a longer run. The first occurrence of every line is kept. Lines are split on
    line feeds, numbered from 0, and compared by a 64-bit hash after trimming spaces, tabs and
    carriage returns.

    No rows are dropped: null text stays null, and fully duplicated text becomes empty. Rows with
    the same id and text are treated as one document and get the same result.
    """

    def find_duplicates() -> DataFrame:
        lines = materialize(_index_lines(docs))
        symbols = lines.selectExpr("pos - line as sequence", "pos", "symbol")
        matches = sort_array(collect_list(struct("line", "length")))
        matched_lines = find_longest_previous_matches(symbols).join(lines, "pos")
        return matched_lines.groupBy(*TEXT_KEY).agg(matches.alias("matches"))

    @arrow_udf("text string, removed_runs array<struct<first_line: int, lines: int>>")
    def dedup_udf(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(), starts.to_pylist(), lengths.to_pylist(), strict=True
        )
        results = [_remove_repeated_runs(*row, min_chars) for row in rows]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("removed_runs", _RUNS_TYPE)])
        )

    def remove_duplicates(row: Column) -> Column:
        return pushdown_barrier(
            dedup_udf("text", row["matches"]["line"], row["matches"]["length"])
        )

    duplicates = staging.staged(docs.sparkSession, find_duplicates)
    return staging.join_and_derive(
        docs, duplicates, staging.text_key(), remove_duplicates
    )


def _index_lines(docs: DataFrame) -> DataFrame:
    """Explode texts into lines with a hash (`symbol`), number (`line`) and global `pos`."""
    trim_chars = lit(_WHITESPACE_CHARS)
    hashes = transform(
        split("text", "\n"), lambda line: xxhash64(btrim(line, trim_chars))
    )
    return (
        staging.select_keyed_texts(docs)
        .select(*TEXT_KEY, hashes.alias("ids"))
        .dropDuplicates(TEXT_KEY)
        .orderBy(asc_nulls_last("doc_id"), "text_hash")
        .select(*TEXT_KEY, posexplode("ids").alias("line", "symbol"))
        .withColumn("pos", monotonically_increasing_id())
    )


def _remove_repeated_runs(
    text: str | None,
    starts: list[int] | None,
    lengths: list[int] | None,
    min_chars: int,
) -> tuple[str | None, list[tuple[int, int]]]:
    """Remove repeated runs of at least `min_chars`, returning the text and merged removed runs."""
    if not starts:
        return text, []
    lines = text.split("\n")
    offsets = [0, *accumulate(len(line.strip(_WHITESPACE_CHARS)) for line in lines)]
    runs: list[list[int]] = []
    for start, length in zip(starts, lengths, strict=True):
        end = start + length
        if (
            offsets[start + 1] == offsets[start]
            or offsets[end] - offsets[start] < min_chars
        ):
            continue
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    for start, end in reversed(runs):
        del lines[start:end]
    return "\n".join(lines), [(start, end - start) for start, end in runs]
