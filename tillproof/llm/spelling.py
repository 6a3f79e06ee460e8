"""Character n-gram language models for word spelling.

A model predicts each character, and the end of the word, from up to three preceding characters.
Each n-gram order is interpolated with the next lower one. Counts are stored in a fixed-size hash
table with a power-of-two number of rows and one column per model.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillproof.llm.arrays import to_code_points, item_sums, concat_ranges

CONTEXT_LENGTH = 3
BOUNDARY = " "

_SMOOTHING = 5.0
_UNSEEN_CHAR_PROBABILITY = 1e-4
_CONTEXT_FACTOR = 0x9E3779B97F4A7C15
_EVENT_FACTOR = 0xD6E8FEB86659FD93


def count_char_ngrams(
    words: pa.Array,
    frequencies: np.ndarray,
    model_ids: np.ndarray,
    shape: tuple[int, int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, increments) for the flattened count table. Each word updates one model."""
    code_points, offsets = _encode_words(words)
    weights, columns = (
        np.repeat(values, np.diff(offsets)) for values in (frequencies, model_ids)
    )
    for rows in _iter_ngram_indices(
        code_points, _iter_preceding_chars(code_points, offsets), shape[0]
    ):
        for row in rows:
            yield row.view(np.int64) * shape[1] + columns, weights


def word_log_probabilities(counts: np.ndarray, words: pa.Array) -> np.ndarray:
    """Return the natural log probability of each word under each model."""
    code_points, offsets = _encode_words(words)
    prob = np.float32(_UNSEEN_CHAR_PROBABILITY)
    for rows in _iter_ngram_indices(
        code_points, _iter_preceding_chars(code_points, offsets), len(counts)
    ):
        prob = _interpolate_probability(
            *(counts.take(row.view(np.int64), axis=0) for row in rows), prob
        )
    return item_sums(np.log(prob.clip(1e-30, 1)), offsets)


def character_log_probability(counts: np.ndarray, before: str, character: str) -> float:
    """Return the natural log probability of one character under a single model.

    ``before`` is the preceding context: the word so far, or just its last few characters.
    """
    history = map(
        ord, reversed(before.rjust(CONTEXT_LENGTH, BOUNDARY)[-CONTEXT_LENGTH:])
    )
    prob = _UNSEEN_CHAR_PROBABILITY
    for context_idx, event_idx in _iter_ngram_indices(
        ord(character), history, len(counts)
    ):
        prob = _interpolate_probability(
            counts.item(context_idx), counts.item(event_idx), prob
        )
    return math.log(min(prob, 1.0))


def _interpolate_probability[T](
    context_count: T, event_count: T, lower_order_prob: T
) -> T:
    return (event_count + _SMOOTHING * lower_order_prob) / (context_count + _SMOOTHING)


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(words)
    terminated = np.insert(code_points.astype(np.uint64), offsets[1:], ord(BOUNDARY))
    return terminated, offsets + np.arange(len(offsets))


def _iter_preceding_chars(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield code points lagged by 1 to ``CONTEXT_LENGTH`` per word, padded with ``BOUNDARY``."""
    positions = concat_ranges(0, np.diff(offsets))
    for lag in range(1, CONTEXT_LENGTH + 1):
        yield np.where(
            positions < lag, np.uint64(ord(BOUNDARY)), np.roll(code_points, lag)
        )


def _iter_ngram_indices[T](
    code_point: T, history: Iterator[T], table_size: int
) -> Iterator[tuple[T, T]]:
    """Yield the row indices of the context and n-gram counts, starting from the empty context.

    Accepts both Python integers and uint64 arrays.
    """
    shift = 65 - table_size.bit_length()
    mask = (1 << 64) - 1
    context_hash = code_point * 0
    for prev_char in (0, *history):
        context_hash = (context_hash + prev_char + 1) * _CONTEXT_FACTOR & mask
        yield context_hash >> shift, (
            (context_hash + code_point) * _EVENT_FACTOR & mask
        ) >> shift
