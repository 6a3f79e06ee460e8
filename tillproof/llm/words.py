"""Vectorized text tokenization. Words are dictionary-encoded, so each is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillproof.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    to_string_array,
    to_utf8_bytes,
)

_ASCII_SYMBOLS = bytes(
    n for n in range(128) if not (bytes([n]).isalnum() or bytes([n]).isspace())
)
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t\n\v\f\r" + _ASCII_SYMBOLS, b" " * 5 + bytes(len(_ASCII_SYMBOLS))
)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    bounds: np.ndarray  # word offsets delimiting each text

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def folded(self, digits: bool = True) -> "Words":
        """Lowercase the words, keeping only letters and, optionally, digits.

        Combining marks stay with their letters. Words that become empty are dropped.
        """
        normalized = pc.utf8_lower(self.vocabulary)
        allowed_chars = r"\pL\pN" if digits else r"\pL"
        needs_cleaning = pc.invert(pc.utf8_is_alpha(normalized))
        strip_pattern = rf"^[^{allowed_chars}]+|[^\pM{allowed_chars}]+"
        cleaned = pc.replace_substring_regex(
            normalized.filter(needs_cleaning), strip_pattern, ""
        )
        normalized = pc.replace_with_mask(
            normalized, needs_cleaning, cleaned
        ).dictionary_encode()
        codes = normalized.indices.to_numpy()[self.codes]
        nonempty = np.flatnonzero(
            (pc.binary_length(normalized.dictionary).to_numpy() > 0)[codes]
        )
        offsets = np.searchsorted(nonempty, self.bounds)
        return Words(
            normalized.dictionary, codes[nonempty], self.starts[nonempty], offsets
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word n-gram in a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on space, tab, line feed, vertical tab, form feed and CR."""
    data, offsets = to_utf8_bytes(texts)
    non_space = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = non_space[1:] != non_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = non_space[boundaries[:-1]]
    words = to_string_array(data, boundaries).filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]
    return Words(
        words.dictionary, words.indices.to_numpy(), starts, starts.searchsorted(offsets)
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Return each text's normalized words, joined by single spaces.

    A text is tokenized only if lowercasing and stripping ASCII symbols is not enough.
    """
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    offsets = offsets - np.flatnonzero(data == 0).searchsorted(offsets)
    cleaned = pc.ascii_trim(to_string_array(data[data != 0], offsets), " ")
    needs_tokenizing = pc.match_substring_regex(cleaned, r"[^\pL\pN ]|  ")
    words = split_words(texts.filter(needs_tokenizing)).folded()
    joined = pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes), words.bounds), " "
    )
    return pc.replace_with_mask(cleaned, needs_tokenizing, joined)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
