"""Tokenize text into single-script words and extract their character n-grams."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapehouse.llm import arrays

# Unicode blocks of the major scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script codes start at 1; 0 marks a non-letter.
SCRIPT_CODES = len(SCRIPT_RANGES) + 2
_OTHER_SCRIPT = SCRIPT_CODES - 1
_COMBINING_MARK = 255

MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
NUM_BUCKETS = 1 << _BUCKET_BITS
NO_NGRAM = NUM_BUCKETS


class Words(NamedTuple):
    """The words of a batch of texts, in order. `spellings` indexes the batch's `vocabulary`."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    spellings: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts` into words: runs of letters in one script, including combining marks."""
        code_points, text_starts = arrays.to_code_points(texts)
        scripts = _detect_scripts(code_points)
        run_starts = np.flatnonzero(arrays.run_start_mask(scripts))
        is_word = scripts[run_starts] > 0
        starts = run_starts[is_word]
        lengths = np.diff(run_starts, append=len(code_points))[is_word]
        encoded_words = arrays.to_binary_array(
            code_points[scripts > 0], arrays.offsets(lengths)
        ).dictionary_encode()
        words_per_text = np.diff(
            np.searchsorted(starts, text_starts), append=len(starts)
        )
        row_indices = np.repeat(np.arange(len(texts)), words_per_text)
        relative_starts = starts - text_starts[row_indices]
        vocab_indices = encoded_words.indices.to_numpy()
        return cls(
            row_indices,
            relative_starts,
            lengths,
            scripts[starts],
            vocab_indices,
            encoded_words.dictionary,
        )

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash the character n-grams of each vocabulary word, lowercased and padded at both ends.

        Returns a bucket per n-gram length and position (`NO_NGRAM` where the n-gram would run past
        the end of its word), and the number of positions in each word.
        """
        _, offsets, data = self.vocabulary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(self.vocabulary) + 1) // 4
        padded_lengths = np.diff(offsets) + 2
        ends = np.cumsum(padded_lengths)
        padded = np.zeros(ends[-1] + MAX_NGRAM_LENGTH, np.uint64)
        letters = _character_tables()[1][np.frombuffer(data, np.uint32, offsets[-1])]
        padded[arrays.concat_ranges(ends - padded_lengths + 1, padded_lengths - 2)] = (
            letters
        )
        remaining_chars = np.repeat(ends, padded_lengths) - np.arange(ends[-1])
        hashes = np.uint64(1)
        buckets = np.empty((MAX_NGRAM_LENGTH, len(remaining_chars)), np.int64)
        for step in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + padded[step : step + len(remaining_chars)]
            ) * arrays.HASH_MULTIPLIER
            buckets[step] = np.where(
                remaining_chars > step, hashes >> 64 - _BUCKET_BITS, NO_NGRAM
            )
        return buckets, padded_lengths


def _detect_scripts(code_points: np.ndarray) -> np.ndarray:
    """Return each character's script code. Combining marks inherit their base character's script."""
    scripts = _character_tables()[0][code_points]
    mark_indices = np.flatnonzero(scripts == _COMBINING_MARK)
    run_starts = np.where(
        arrays.run_start_mask(mark_indices - np.arange(len(mark_indices))),
        mark_indices,
        0,
    )
    # A mark at index 0 wraps around to the batch's last character, which is a newline.
    scripts[mark_indices] = scripts[np.maximum.accumulate(run_starts) - 1]
    return scripts


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its script code and its lowercase form."""
    lowercase = np.arange(arrays.UNICODE_SIZE, dtype=np.uint32)
    for code_point in np.flatnonzero(np.char.isupper(lowercase.view("U1"))):
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    scripts = np.full(len(lowercase), _OTHER_SCRIPT, np.uint8)
    for script_code, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script_code
    category_initials = "".join(
        unicodedata.category(chr(code_point))[0] for code_point in range(len(lowercase))
    )
    categories = np.frombuffer(category_initials.encode(), "S1")
    scripts[categories != b"L"] = 0
    scripts[categories == b"M"] = _COMBINING_MARK
    return scripts, lowercase
