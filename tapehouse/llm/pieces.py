"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

At each character the automaton follows its output links to every piece that ends there, and each
such piece relaxes the best score at that position. A unigram model scores a piece by its log
probability. A BPE model's scores are merge priorities, which are not additive along a path, so a
transition is allowed only if applying BPE to the two pieces' text yields exactly those two pieces.
Only one path remains: the BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization").

The `sentencepiece` package only reads the model file and normalises the text. User-defined symbols
are treated as ordinary pieces.
"""

import math
import os
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from sys import getsizeof
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tapehouse.llm import arrays, staging

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_ID_BYTES = 4
_PAIR_BITS = 22
_WORD_CACHE_BYTES = 64 << 20
_STEP_CACHE_BYTES = 32 << 20
_DICT_ENTRY_BYTES = 48


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each full text in `docs`, adding `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the ids decode to exactly the original text. It is false if the model's
    normaliser changes the text, if the text contains U+2581 (the model's space marker), or if a
    model without byte fallback lacks one of its characters. Null text yields null ids and empty text
    yields no ids; both have 0 tokens and count as round trips. Duplicate rows are encoded separately.

    `model_path` is a file local to the calling process. It defaults to `DEFAULT_MODEL` in the
    directory set by the TOKENIZER_DIR environment variable.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = model_broadcast.value.encode(texts)
        is_round_trip = pc.equal(model_broadcast.value.decode(ids), texts).fill_null(
            True
        )
        token_counts = arrays.list_lengths(ids).astype(np.int64)
        return arrays.to_struct_array(
            token_ids=ids, n_tokens=token_counts, round_trip=is_round_trip
        )

    return staging.with_struct_fields(docs, encode_batch("text"))


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `text` column. A null array yields null text.

    Control ids decode to an empty string, null or unknown ids decode to the model's unknown token,
    and invalid UTF-8 bytes become U+FFFD.
    """
    model_broadcast = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(ids)

    return df.withColumn("text", decode_batch("token_ids"))


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    staging.prepare_workers(spark)
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return spark.sparkContext.broadcast(PieceModel(path.read_bytes()))


class PieceModel:
    """A SentencePiece tokenizer, pickled as the model file's bytes and rebuilt once per worker."""

    def __init__(self, model_bytes: bytes):
        self._content = model_bytes
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        self._ids = {model.id_to_piece(n): n for n in regular_ids}
        self._scores = {piece: model.get_score(n) for piece, n in self._ids.items()}
        self._byte_ids = [n for n in range(len(model)) if model.is_byte(n)]
        self._is_unigram = _is_unigram_model(model)
        self._spelled = ["", *map(model.id_to_piece, range(len(model)))]
        self._allowed_steps = _BoundedCache(self._is_allowed, _STEP_CACHE_BYTES)
        self._encoded_words = _BoundedCache(self._encode_word, _WORD_CACHE_BYTES)

    def __reduce__(self) -> tuple:
        return PieceModel, (self._content,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        code_points = _to_code_points("".join(normalised))
        text_offsets = arrays.offsets(list(map(len, normalised)))
        word_offsets = self._word_bounds(code_points, text_offsets)
        words = arrays.to_binary_array(code_points, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._encoded_words.__getitem__, distinct_words))
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // _ID_BYTES
        )
        distinct_encodings = arrays.to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), lengths
        )
        ids = distinct_encodings.take(words.indices)
        token_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._model)),
            flat_ids,
            self._model.unk_id(),
        )
        token_bytes = arrays.to_list_array(
            self._spellings.take(flat_ids), arrays.list_lengths(ids)
        )
        prefix = " " if self._model.normalize("a").startswith(_SPACE_MARKER) else ""
        texts = [
            raw.decode(errors="replace").removeprefix(prefix)
            for raw in pc.binary_join(token_bytes, b"").to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _word_bounds(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the boundaries that no piece spans. A run of unknown characters is one word."""
        is_known_char, is_known_pair = self._character_tables
        known = is_known_char[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (known[1:] != known[:-1]) | (
            known[1:] & ~is_known_pair[_char_pair_slots(code_points)]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode("utf-32-le")
        if word[0] in self._ids:
            ids = self._best_path(word)
        elif self._byte_ids:
            ids = [self._byte_ids[byte] for byte in word.encode()]
        else:
            ids = [self._model.unk_id()]
        return array("i", ids).tobytes()

    def _best_path(self, word: str) -> list[int]:
        """Return the token ids on the Viterbi path. A state is a token id plus one; 0 is the start."""
        is_unigram = self._is_unigram
        allowed = self._allowed_steps
        num_states = len(self._spelled)
        # The extra entry at index -1 represents the position before the first character.
        best_scores = [-math.inf] * len(word) + [0.0]
        backpointers = [0] * len(best_scores)
        for end, (state, length, score) in self._automaton.iter(word):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                is_unigram or allowed[backpointers[end - length] * num_states + state]
            ):
                best_scores[end], backpointers[end] = path_score, state
        path, end = [], len(word) - 1
        while state := backpointers[end]:
            path.append(state - 1)
            end -= len(self._spelled[state])
        return path[::-1]

    def _is_allowed(self, transition: int) -> bool:
        """Check whether applying BPE to a transition's text yields exactly its two pieces."""
        left, right = (
            self._spelled[state] for state in divmod(transition, len(self._spelled))
        )
        symbols = list(left + right)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == ([left, right] if left else [right])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            output = (
                self._ids[piece] + 1,
                len(piece),
                score if self._is_unigram else 0.0,
            )
            automaton.add_word(piece, output)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for single-character pieces and character pairs that may occur in a piece.

        A hash collision between pairs only causes a missed word boundary.
        """
        is_known_char = np.zeros(arrays.UNICODE_SIZE, bool)
        is_known_char[[ord(piece) for piece in self._ids if len(piece) == 1]] = True
        char_pairs = {a + b for piece in self._ids for a, b in pairwise(piece)}
        is_known_pair = np.zeros(1 << _PAIR_BITS, bool)
        is_known_pair[_char_pair_slots(_to_code_points("".join(char_pairs)))[::2]] = (
            True
        )
        return is_known_char, is_known_pair

    @cached_property
    def _spellings(self) -> pa.Array:
        token_bytes = [b""] * len(self._model)
        token_bytes[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        for piece, token_id in self._ids.items():
            token_bytes[token_id] = piece.replace(_SPACE_MARKER, " ").encode()
        for byte, token_id in enumerate(self._byte_ids):
            token_bytes[token_id] = bytes([byte])
        return pa.array(token_bytes, pa.binary())


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _char_pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each adjacent character pair to a slot. Pairs below U+0800 map to distinct slots."""
    return ((code_points[:-1] << _PAIR_BITS // 2) + code_points[1:]) & (
        1 << _PAIR_BITS
    ) - 1


def _is_unigram_model(model: SentencePieceProcessor) -> bool:
    """Check whether this is a unigram model, the only type that supports n-best encoding."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class _BoundedCache(dict):
    """A cache of a method's results, cleared when it exceeds `max_bytes`, regardless of its keys."""

    def __init__(self, compute: Callable, max_bytes: int):
        # Avoid a reference cycle with the owner so a worker frees the cache along with the model.
        self._compute = WeakMethod(compute)
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Hashable):
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute()(key)
        self._bytes += _DICT_ENTRY_BYTES + getsizeof(key) + getsizeof(value)
        return value
