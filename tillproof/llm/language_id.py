"""Span-level language identification.

A word's script determines its candidate languages, and a character n-gram model scores the word
for each one. Viterbi decoding then finds the best label sequence for each text, with a penalty per
language switch. Training aggregates counts over all labelled texts; inference needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillproof.llm.arrays import (
    lengths_to_offsets,
    character_offsets,
    to_code_points,
    item_sums,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    to_utf8_bytes,
)
from tillproof.llm.columns import valid_text, with_struct_fields
from tillproof.llm.counting import count_slots
from tillproof.llm.spelling import count_char_ngrams, word_log_probabilities
from tillproof.llm.tasks import chunked_udf, chunks
from tillproof.llm.words import Words, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Maps the first code point of each Unicode range to its script; a range ends where the next begins.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0x20000: "Han",
}
_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    list(_SCRIPT_RANGES.values()), return_inverse=True
)
_MIN_SCRIPT_SHARE = 0.01
_TABLE_SLOTS = 1 << 21
# Cap on each word's contribution, in nats, so that a single name or address can't dominate.
_MAX_WORD_EVIDENCE = 8.0
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"


class LanguageModel(NamedTuple):
    """Sorted language names with their n-gram counts and scripts; 8 MB for any training set."""

    languages: list[str]
    counts: np.ndarray
    uses_script: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Count character n-grams and scripts per ``lang``, ignoring rows with a null text or label."""
    labelled = docs.select(
        valid_text().alias("text"), col("lang").cast("string")
    ).dropna()
    lang_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in lang_rows) or [UNDETERMINED]

    rows = _TABLE_SLOTS >> (len(languages) - 1).bit_length()
    num_slots = (rows + len(_SCRIPTS)) * len(languages)
    table = count_slots(labelled, partial(_count_features, languages, rows), num_slots)
    counts, script_counts = np.split(table.reshape(-1, len(languages)), [rows])
    return LanguageModel(
        languages, counts, script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add each text's single-language ``spans``, dominant language ``lang_pred`` and ``score``.

    Spans are half-open code point ranges that cover the text. The dominant language has the most
    letters, with ties broken by name. The score is its fraction of the letters times the model's
    confidence in it. A text that is null or has no letters gets ``und``, score 0 and no spans.
    A model trained on no languages predicts ``und`` for every text. Words in a script that no
    language uses score equally for all languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    # Vectorise each Viterbi step over many texts, limited by the memory their word scores need.
    chunk_size = min(4 << 20, (32 << 20) // len(model.languages))

    def identify_chunk(texts: pa.Array) -> pa.Array:
        return _identify_batch(
            LanguageModel(*broadcast_model.value), switch_penalty, texts
        )

    return with_struct_fields(
        docs, chunked_udf(identify_chunk, _RESULT_SCHEMA, chunk_size)(valid_text())
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximise each text's total score minus switch penalties.

    Words are packed by position, longest text first, so each step processes all texts that have a
    word at that position. On a tie, a word takes the label of the following word.
    """
    lengths = np.diff(offsets)
    position = concat_ranges(0, lengths)
    steps = lengths_to_offsets(np.bincount(position))
    packed_idx = steps[position] + np.repeat(np.argsort(np.argsort(-lengths)), lengths)
    best = np.empty_like(scores)
    best[packed_idx] = scores
    steps = steps.tolist()
    transitions = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(steps, steps[1:], steps[2:])
    ]

    for prev, curr in transitions:
        best[curr] += np.maximum(
            best[prev] - best[prev].max(axis=1, keepdims=True), -penalty
        )
    labels = best.argmax(axis=1)
    keep_label = (
        best - np.take_along_axis(best, labels[:, None], 1) >= -penalty
    ).ravel()
    row_starts = np.arange(len(best)) * best.shape[1]
    for prev, curr in reversed(transitions):
        np.copyto(
            labels[prev],
            labels[curr],
            where=keep_label[row_starts[prev] + labels[curr]],
        )
    return labels[packed_idx]


def _count_features(
    languages: list[str], rows: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts, labels in chunks([batch], 4 << 20):
        words = _split_letter_words(texts)
        lang_idx = pc.index_in(labels, pa.array(languages)).to_numpy()[
            parent_indices(words.bounds)
        ]
        word_lang_keys = words.codes.astype(np.int64) * len(languages) + lang_idx
        word_lang_keys, frequencies = np.unique(word_lang_keys, return_counts=True)
        codes, lang_idx = np.divmod(word_lang_keys, len(languages))
        terms = words.vocabulary.take(codes)
        yield from count_char_ngrams(
            terms, frequencies * 1.0, lang_idx, (rows, len(languages))
        )
        yield (rows + _detect_scripts(terms)) * len(languages) + lang_idx, frequencies


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    words = _split_letter_words(texts)
    languages = pa.array(model.languages)
    scores = _score_words(model, words.vocabulary).take(words.codes, axis=0)
    labels = viterbi_decode(scores, words.bounds, penalty)
    text_idx = parent_indices(words.bounds)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    letter_counts = np.bincount(
        text_idx * len(languages) + labels, lengths, len(texts) * len(languages)
    )
    letter_counts = letter_counts.reshape(len(texts), len(languages))
    dominant_lang = letter_counts.argmax(axis=1)
    scores[labels != dominant_lang[text_idx]] = 0
    evidence = item_sums(scores, words.bounds).astype(np.float64)
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)
    return to_struct_array(
        lang_pred=pc.if_else(
            letter_counts.any(axis=1), languages.take(dominant_lang), UNDETERMINED
        ),
        score=confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=_build_spans(texts, words, labels, languages),
    )


def _split_letter_words(texts: pa.Array) -> Words:
    return split_words(texts).folded(digits=False)


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return the script index of each word's first letter."""
    code_points, offsets = to_code_points(words)
    first_chars = np.append(code_points, 0)[offsets[:-1]]
    return _SCRIPT_OF_RANGE[
        np.searchsorted(list(_SCRIPT_RANGES), first_chars, "right") - 1
    ]


def _score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    is_candidate = model.uses_script[_detect_scripts(words)]
    scores = word_log_probabilities(model.counts, words)
    is_unknown_script = ~is_candidate.any(axis=1)
    is_candidate[is_unknown_script], scores[is_unknown_script] = True, 0
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf)


def _build_spans(
    texts: pa.Array, words: Words, labels: np.ndarray, languages: pa.Array
) -> pa.Array:
    text_idx, (data, byte_offsets) = parent_indices(words.bounds), to_utf8_bytes(texts)
    first_words = np.flatnonzero(run_start_mask(text_idx, labels))
    text_idx = text_idx[first_words]
    text_offsets = character_offsets(data, byte_offsets)
    is_first_span = run_start_mask(text_idx)
    starts = np.where(
        is_first_span,
        text_offsets[text_idx],
        character_offsets(data, words.starts[first_words]),
    )
    ends = np.where(
        np.roll(is_first_span, -1), text_offsets[text_idx + 1], np.roll(starts, -1)
    )
    text_starts = text_offsets[text_idx]
    spans = to_struct_array(
        start=starts - text_starts,
        end=ends - text_starts,
        lang=languages.take(labels[first_words]),
    )
    return to_list_array(spans, first_words.searchsorted(words.bounds))
