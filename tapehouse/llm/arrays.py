"""Arrow batches as flat numpy arrays, for the work done inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

UNICODE_SIZE = 0x110000

# 2^64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of a batch of texts, in order: the hash of each, and the row that it is from."""

    hashes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, rows: np.ndarray) -> "Tokens":
        """From tokens as strings. Each distinct one is hashed once."""
        coded = tokens.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return cls(hashes[coded.indices.to_numpy()], rows)

    def shingles(self, width: int) -> "Tokens":
        """Every run of `width` tokens. A row with fewer has one shingle, of all its tokens."""
        count = len(self.rows)
        hashes = np.pad(self.hashes, (0, width))
        rows = np.pad(self.rows, (0, width), constant_values=-1)
        mixed = self.hashes
        fits = np.ones(count, bool)
        for step in range(1, width):
            fits = rows[step : step + count] == self.rows
            mixed = (mixed ^ (mixed >> 29)) * HASH_MULTIPLIER + hashes[
                step : step + count
            ] * fits
        kept = fits | run_start_mask(self.rows)
        return Tokens(mixed[kept], self.rows[kept])


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings of a column of lists, and the row of each."""
    strings = lists.flatten()
    kept = pc.greater(pc.binary_length(strings), 0)
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), list_lengths(lists))
    return strings.filter(kept), rows[kept.to_numpy(zero_copy_only=False)]


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than ASCII white space, with A to Z lowered, and their rows."""
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each followed by a line feed, and where each starts. Null is empty."""
    strings = texts.fill_null("").to_pylist()
    points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return (
        points,
        offsets(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)[:-1],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the given ranges, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """`values` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of `values` between consecutive bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct column from equally long fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
