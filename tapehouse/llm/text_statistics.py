"""Language-agnostic document statistics for text quality filtering."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tapehouse.llm import arrays
from tapehouse.llm.arrays import Tokens

STATISTICS = [
    "words",
    "chars_per_word",
    "words_per_line",
    "stops_per_word",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_bigram_share",
    "repeated_fivegram_share",
    "repeated_line_share",
]

_CHARACTER_KINDS = _SYMBOL, _SPACE, _LOWER, _UPPER, _DIGIT, _STOP = range(6)
_PUNCTUATION_CHARS = ".,;:、。"

# Function words are short in most languages, so word length is a proxy for a stop word list.
_SHORT_WORD_CHARS = (2, 3)

_ROW_BITS = 20


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` as a struct of doubles. Null text is treated as empty, and 0/0 as 0."""
    return arrow_udf(_measure, ", ".join(f"{name} double" for name in STATISTICS))(text)


def _measure(texts: pa.Array) -> pa.Array:
    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def duplicate_ratio(tokens: Tokens) -> np.ndarray:
        total = count_per_text(tokens.rows)
        return _safe_ratio(
            total - count_per_text(_count_token_occurrences(tokens)[0]), total
        )

    code_points, text_offsets = arrays.to_code_points(texts)
    char_kinds = _character_kinds()[code_points]
    symbols, _, lower, upper, digits, punctuation = (
        np.add.reduceat(char_kinds == kind, text_offsets, dtype=np.int64)
        for kind in _CHARACTER_KINDS
    )
    non_whitespace = symbols + lower + upper + digits + punctuation

    word_strings, word_rows = arrays.words(texts)
    words = Tokens.of(word_strings, word_rows)
    word_counts = count_per_text(word_rows)
    is_short = np.isin(pc.utf8_length(word_strings).to_numpy(), _SHORT_WORD_CHARS)
    lines = Tokens.of(*arrays.flatten_non_empty(pc.split_pattern(texts, "\n")))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_token_occurrences(words))

    return arrays.to_struct_array(
        words=word_counts.astype(float),
        chars_per_word=_safe_ratio(non_whitespace, word_counts),
        words_per_line=_safe_ratio(word_counts, count_per_text(lines.rows)),
        stops_per_word=_safe_ratio(punctuation, word_counts),
        letter_share=_safe_ratio(lower + upper, non_whitespace),
        upper_share=_safe_ratio(upper, lower + upper),
        digit_share=_safe_ratio(digits, non_whitespace),
        symbol_share=_safe_ratio(symbols, non_whitespace),
        short_word_share=_safe_ratio(count_per_text(word_rows[is_short]), word_counts),
        top_word_share=_safe_ratio(top_word_counts, word_counts),
        repeated_word_share=duplicate_ratio(words),
        repeated_bigram_share=duplicate_ratio(words.shingles(2)),
        repeated_fivegram_share=duplicate_ratio(words.shingles(5)),
        repeated_line_share=duplicate_ratio(lines),
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_token_occurrences(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct token in each text."""
    keys = np.sort(
        (tokens.rows.astype(np.uint64) << 64 - _ROW_BITS) | (tokens.hashes >> _ROW_BITS)
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    return (keys[run_starts] >> 64 - _ROW_BITS).astype(np.int64), np.diff(
        run_starts, append=len(keys)
    )


@cache
def _character_kinds() -> np.ndarray:
    characters = np.arange(arrays.UNICODE_SIZE, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), _SYMBOL, np.uint8)
    kinds[np.char.isspace(characters)] = _SPACE
    kinds[np.char.isalpha(characters)] = _LOWER
    kinds[np.char.isupper(characters)] = _UPPER
    kinds[np.char.isdigit(characters)] = _DIGIT
    kinds[[ord(char) for char in _PUNCTUATION_CHARS]] = _STOP
    return kinds
