"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. The candidate decodings of each character in a suspicious
span form a lattice, and Viterbi decoding finds the most likely path under the channel model and a
character model of the corpus. All other text is left unchanged.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillproof.llm.columns import valid_text
from tillproof.llm.counting import count_slots
from tillproof.llm.spelling import (
    BOUNDARY,
    CONTEXT_LENGTH,
    character_log_probability,
    count_char_ngrams,
)
from tillproof.llm.tasks import chunked_udf, chunks
from tillproof.llm.words import split_words

# Maps each character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel model: the log-probability of each way an observed character can be produced.
_SUBSTITUTION_LOG_PROB = math.log(0.2)
_REPEAT_LOG_PROB = math.log(0.3)
_INSERTED_SEPARATOR_LOG_PROB = math.log(0.8)
_LITERAL_SEPARATOR_LOG_PROB = math.log(0.1)
_LITERAL_SYMBOL_LOG_PROB = math.log(0.002)

_TABLE_ROWS = 1 << 20
_LETTER = r"[^\W\d_]"
_SYMBOL = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_SEPARATORS = " ._*~/-"
_GLYPH = f"(?:{_LETTER}|{_SYMBOL})"
_OBFUSCATION_PATTERN = re.compile(
    rf"""(?<!{_GLYPH}) (?:
        (?: {_GLYPH} [{_SEPARATORS}]{{1,3}} ){{2,}} {_GLYPH} (?![^\W_])   # spelled out
      | (?: {_SYMBOL}++ {_LETTER}                                     # symbols before letters,
          | {_LETTER}++ (?!!++(?!{_GLYPH})) {_SYMBOL}                 # or after, unless exclaiming
          | {_LETTER}*? ({_LETTER}) \1\1                              # one letter three times
        ) {_GLYPH}*+
    )""",
    re.VERBOSE,
)


def train_char_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model on all words. It takes 4 MB regardless of corpus size."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (texts,) in chunks([batch], 4 << 20):
            words = split_words(texts).folded()
            frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
            model_indices = np.zeros_like(frequencies)
            yield from count_char_ngrams(
                words.vocabulary, frequencies * 1.0, model_indices, (_TABLE_ROWS, 1)
            )

    return count_slots(docs.select(valid_text()), count_batch, _TABLE_ROWS)


def deobfuscate(docs: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated text. Nulls are preserved."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)
    deobfuscate_udf = chunked_udf(
        lambda texts: deobfuscate_texts(broadcast_model.value, texts), "string"
    )
    return docs.withColumn("restored", deobfuscate_udf(valid_text()))


def deobfuscate_texts(char_model: np.ndarray, texts: pa.Array) -> pa.Array:
    """Decode the suspicious spans in a chunk of texts, caching the result per distinct span."""
    decode = cache(
        partial(best_reading, cache(partial(character_log_probability, char_model)))
    )
    restored = (
        text and _OBFUSCATION_PATTERN.sub(lambda match: decode(match[0]), text)
        for text in texts.to_pylist()
    )
    return pa.array(restored, pa.string())


def build_lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate decodings with their channel log-probabilities.

    An empty candidate means the character is dropped.
    """
    for previous, character in zip(f"\n{stretch}", stretch):
        if character in _SEPARATORS:
            candidates = [
                ("", _INSERTED_SEPARATOR_LOG_PROB),
                (character, _LITERAL_SEPARATOR_LOG_PROB),
            ]
        elif letters := HOMOGLYPHS.get(character):
            candidates = [(letter, _SUBSTITUTION_LOG_PROB) for letter in letters]
            candidates.append(
                (
                    character,
                    (
                        _LITERAL_SEPARATOR_LOG_PROB
                        if character == "!"
                        else _LITERAL_SYMBOL_LOG_PROB
                    ),
                )
            )
        else:
            candidates = [(character, 0.0)]
        yield (
            [*candidates, ("", _REPEAT_LOG_PROB)]
            if character == previous
            else candidates
        )


def best_reading(log_probability: Callable[[str, str], float], stretch: str) -> str:
    """Return the Viterbi decoding of a text span, breaking ties by the first path found.

    Each state holds the last few letters of the current word. Any decoded non-letter ends the word.
    """

    def score_word_end(context: str) -> float:
        return log_probability(context, BOUNDARY) if context else 0.0

    paths = {"": (0.0, None)}
    for candidates in build_lattice(stretch):
        next_paths = {}
        for context, (score, backpointer) in paths.items():
            for candidate, channel_score in candidates:
                if candidate.isalpha():
                    letter = candidate.lower()[0]
                    state = (context + letter)[-CONTEXT_LENGTH:]
                    transition_score = log_probability(context, letter)
                else:
                    state, transition_score = (
                        ("", score_word_end(context)) if candidate else (context, 0.0)
                    )
                total = score + channel_score + transition_score
                if state not in next_paths or total > next_paths[state][0]:
                    next_paths[state] = (total, (candidate, backpointer))
        paths = next_paths

    backpointer = paths[
        max(paths, key=lambda context: paths[context][0] + score_word_end(context))
    ][1]
    decoded = []
    while backpointer:
        candidate, backpointer = backpointer
        decoded.append(candidate)
    return "".join(reversed(decoded))
