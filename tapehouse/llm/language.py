"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are restricted to those that use its script, then scored with Naive
Bayes over character n-grams. Viterbi decoding, with a penalty for each language switch, segments
the text into spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapehouse.llm import arrays, staging
from tapehouse.llm.scripts import (
    NUM_BUCKETS,
    MAX_NGRAM_LENGTH,
    NO_NGRAM,
    SCRIPT_CODES,
    Words,
)

UNDETERMINED = "und"

# The model takes half a megabyte per language.
MAX_LANGUAGES = 256

# Feature layout per language: n-gram buckets, `NO_NGRAM`, then letter counts by script.
_NUM_FEATURES = NUM_BUCKETS + 1 + SCRIPT_CODES
_UNSEEN_FREQUENCY = 1e-7
_MIN_SCRIPT_FRACTION = 0.01

# Quantisation steps per nat. Scores are stored as integers so that sums are exact.
_STEPS = 16

# Cap, in nats, on how much a single word (such as a name) can count against a language.
_MAX_WORD_EVIDENCE = 6
_LANE_WORDS = 64

_RESULT_SCHEMA = """lang_pred string, score double,
    lang_spans array<struct<lang: string, start: long, end: long>>"""


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log frequencies and scripts per language, by descending training letter count."""

    languages: list[str]
    log_frequencies: np.ndarray
    uses_script: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add `lang_pred`, `score` and `lang_spans (lang, start, end)`, using only `text`.

        Offsets are in code points, `end` is exclusive, and `switch_penalty` is in nats. `lang_pred`
        is the language whose spans contain the most letters; ties go to the language with the most
        training letters. `score` is its fraction of the letters, with each span weighted by its
        posterior probability.

        The result is `und` with score 0 and no spans if the text is null or has no letters, or if
        the model has no languages. Each row is labelled independently, including duplicates.
        """
        staging.prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        penalty = round(switch_penalty * _STEPS)

        @arrow_udf(_RESULT_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return _predict_languages(broadcast_model.value, texts, penalty)

        return staging.with_struct_fields(docs, predict_udf("text"))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicates.

    Counts are pre-aggregated per task, so only model-sized tables are shuffled and collected.
    """
    staging.prepare_workers(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna(subset="lang")
    if (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
        > MAX_LANGUAGES
    ):
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, count double"
    )
    table = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    langs = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(langs), _NUM_FEATURES))
    indices = pc.index_in(table["lang"], langs).to_numpy(), table["feature"].to_numpy()
    counts[indices] = table["count"].to_numpy()
    order = np.argsort(-counts[:, -SCRIPT_CODES:].sum(axis=1), kind="stable")
    ngrams = counts[order, :NUM_BUCKETS]
    letters = counts[order, -SCRIPT_CODES:]
    log_freqs = np.zeros((len(langs), NO_NGRAM + 1), np.float32)
    log_freqs[:, :NUM_BUCKETS] = np.log(
        ngrams / ngrams.sum(axis=1, keepdims=True) + _UNSEEN_FREQUENCY
    )
    uses_script = letters >= _MIN_SCRIPT_FRACTION * letters.sum(axis=1, keepdims=True)
    return LanguageModel(langs.take(order).to_pylist(), log_freqs, uses_script)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES)
    )
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            if not len(words.rows):
                continue
            counts = counts_by_language[language.as_py()]
            buckets, widths = words.ngrams()
            occurrences = np.repeat(np.bincount(words.spellings).astype(float), widths)
            for bucket_ids in buckets:
                counts += np.bincount(bucket_ids, occurrences, _NUM_FEATURES)
            counts[-SCRIPT_CODES:] += np.bincount(
                words.scripts, words.lengths, SCRIPT_CODES
            )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        langs = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "count": counts[feature_ids]}
        )


def _predict_languages(model: LanguageModel, texts: pa.Array, penalty: int) -> pa.Array:
    words = Words.of(texts)
    first_words = last_words = labels = np.zeros(0, np.int64)
    posteriors = np.zeros(0)
    if model.languages and len(words.rows):
        scores = _score_words(model, words, penalty)
        first_words, last_words, labels = viterbi_spans(
            scores, arrays.run_start_mask(words.rows), penalty
        )
        span_scores = (
            np.add.reduceat(scores, first_words, axis=1, dtype=np.int64) / _STEPS
        )
        odds = np.exp(span_scores - span_scores.max(axis=0))
        posteriors = odds[labels, np.arange(len(labels))] / odds.sum(axis=0)

    rows = words.rows[first_words]
    letter_offsets = arrays.offsets(words.lengths)
    span_letters = letter_offsets[last_words + 1] - letter_offsets[first_words]
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages) + 1))
    np.add.at(letter_counts, (rows, labels), span_letters)
    np.add.at(weighted_counts, (rows, labels), span_letters * posteriors)
    total_letters = letter_counts.sum(axis=1)
    predictions = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )
    langs = pa.array([*model.languages, UNDETERMINED])
    spans = arrays.to_struct_array(
        lang=langs.take(labels),
        start=words.starts[first_words],
        end=words.starts[last_words] + words.lengths[last_words],
    )
    return arrays.to_struct_array(
        lang_pred=langs.take(predictions),
        score=weighted_counts[np.arange(len(texts)), predictions]
        / np.maximum(total_letters, 1),
        lang_spans=arrays.to_list_array(spans, np.bincount(rows, minlength=len(texts))),
    )


def _score_words(model: LanguageModel, words: Words, penalty: int) -> np.ndarray:
    """Return quantised log odds per language and word, relative to the word's best language.

    A language that doesn't use the word's script is penalised by more than the cost of switching
    away and back. If no language uses the script, all languages score equally.
    """
    buckets, widths = words.ngrams()
    starts = arrays.offsets(widths)[:-1]
    sums = [
        np.add.reduceat(log_freqs[buckets].sum(axis=0), starts)
        for log_freqs in model.log_frequencies
    ]
    scripts = np.zeros(len(widths), np.int64)
    scripts[words.spellings] = words.scripts
    is_candidate = model.uses_script[:, scripts]
    log_odds = np.stack(sums) / MAX_NGRAM_LENGTH
    log_odds -= np.where(is_candidate, log_odds, log_odds.min(axis=0)).max(axis=0)
    scores = np.rint(_STEPS * np.maximum(log_odds, -_MAX_WORD_EVIDENCE))
    mismatch_scores = -(2 * penalty + 1) * is_candidate.any(axis=0)
    return (
        np.where(is_candidate, scores, mismatch_scores)
        .astype(np.int32)
        .take(words.spellings, axis=1)
    )


def viterbi_spans(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode `scores[language, word]` into language spans with the Viterbi algorithm.

    `is_text_start` marks the first word of each text. Returns the indices of each span's first
    word, last word and language, in word order.
    """
    num_words = scores.shape[1]
    trellis = _viterbi_forward(
        scores, np.where(is_text_start, 0, -penalty).astype(scores.dtype)
    )
    is_span_start = np.roll(trellis < -penalty, 1, axis=1) | is_text_start
    starts = np.flatnonzero(is_span_start)
    spans = []
    last_words = np.flatnonzero(np.roll(is_text_start, -1))
    while len(last_words):
        labels = trellis[:, last_words].argmax(axis=0)
        first_words = (
            starts[
                np.searchsorted(starts, labels * num_words + last_words, "right") - 1
            ]
            % num_words
        )
        spans.append(np.stack([first_words, last_words, labels]))
        last_words = first_words[~is_text_start[first_words]] - 1
    all_spans = np.concatenate(spans, axis=1)
    return tuple(all_spans[:, np.argsort(all_spans[0])])


def _viterbi_forward(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return the best path score ending at each language and word, relative to that word's best.

    Words are split into fixed-size lanes for vectorised processing. Each lane starts from an
    estimated state and is recomputed until that state matches the previous lane's final state. The
    initial state only affects the first few words, so this usually converges in two passes.
    """
    num_languages, num_words = scores.shape
    padding = -num_words % _LANE_WORDS
    lanes = np.pad(scores, ((0, 0), (0, padding))).reshape(
        num_languages, -1, _LANE_WORDS
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    floors = np.pad(floors, (0, padding)).reshape(-1, _LANE_WORDS).T
    trellis = np.empty_like(lanes)
    init_states = np.zeros_like(lanes[0])
    stale = np.arange(lanes.shape[2])
    while len(stale):
        state = init_states.take(stale, axis=1)
        steps = lanes.take(stale, axis=2)
        for step, floor in zip(steps, floors.take(stale, axis=1), strict=True):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        trellis[:, :, stale] = steps
        new_states = np.pad(trellis[-1, :, :-1], ((0, 0), (1, 0)))
        stale = np.flatnonzero((new_states != init_states).any(axis=0))
        init_states = new_states
    return trellis.transpose(1, 2, 0).reshape(num_languages, -1)[:, :num_words]
