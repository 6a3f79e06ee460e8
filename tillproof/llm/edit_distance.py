"""Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""

from collections import defaultdict
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

_BAND_WORDS_PER_BATCH = 1 << 13
_COLUMNS_PER_BATCH = 24
# Below this many pairs, vectorized operations are slower than processing each pair individually.
_SCALAR_PAIR_THRESHOLD = 24


class Spans(NamedTuple):
    """Texts stored as slices of a shared array of code points."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def text(self, index: int) -> str:
        """Return the text at ``index`` as a string."""
        points = self.points[self.starts[index] :][: self.lengths[index]]
        return points.astype("<u4").tobytes().decode("utf-32-le")

    def windows(
        self, indices: np.ndarray, offsets: np.ndarray | int, size: int
    ) -> np.ndarray:
        """Return a row of ``size`` code points for each selected text, starting at its offset.

        Positions outside the text hold arbitrary values.
        """
        starts = self.starts[indices] + offsets
        in_bounds = (starts >= 0) & (starts <= len(self.points) - size)
        rows = np.empty((len(starts), size), self.points.dtype)
        if in_bounds.any():
            rows = np.lib.stride_tricks.sliding_window_view(self.points, size)[
                starts * in_bounds
            ]
        rows[~in_bounds] = self.points.take(
            starts[~in_bounds, None] + np.arange(size), mode="clip"
        )
        return rows


def band_words(limits: np.ndarray) -> int:
    """Return the maximum number of 64-bit words ``pairs_within_edits`` processes per character."""
    return int(limits.max(initial=0)) // 64 + 1


def pairs_within_edits(longer: Spans, shorter: Spans, limits: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs within their edit limits (a vectorized ``within_edits``)."""
    within_limit = np.zeros(len(limits), bool)
    is_candidate = longer.lengths - shorter.lengths <= limits
    widths = limits // 64 + 1
    for num_words in np.unique(widths[is_candidate]).tolist():
        pairs = np.flatnonzero(is_candidate & (widths == num_words))
        batch_size = _BAND_WORDS_PER_BATCH // num_words + 1
        for start in range(0, len(pairs), batch_size):
            within_limit[
                _within_band(
                    longer,
                    shorter,
                    limits,
                    pairs[start : start + batch_size],
                    num_words,
                )
            ] = True
    return within_limit


def _within_band(
    longer: Spans, shorter: Spans, limits: np.ndarray, pairs: np.ndarray, num_words: int
) -> list[int]:
    """Return the ``pairs`` within their edit limits, using Hyyrö's banded variant.

    Only diagonals reachable within the limit are tracked, one per bit. Distances never decrease
    along a diagonal, so a pair is pruned once the distance on its final cell's diagonal exceeds the
    limit. Bit vectors use the standard notation: ``vp`` and ``vn`` for positive and negative
    vertical deltas, ``hp`` for positive horizontal deltas and ``d0`` for zero diagonal deltas.
    """
    distances = longer.lengths[pairs] - shorter.lengths[pairs]
    upper_width = (limits[pairs] - distances) // 2
    final_diagonal = upper_width + distances
    vn = _pack_bits(np.arange(64 * num_words) < upper_width[:, None])
    vp, offset, matches = ~vn, 0, []
    while len(pairs) >= _SCALAR_PAIR_THRESHOLD:
        rows = longer.windows(
            pairs, offset - upper_width, _COLUMNS_PER_BATCH + 64 * num_words
        )
        columns = shorter.windows(pairs, offset, _COLUMNS_PER_BATCH)
        d0_columns = np.empty((_COLUMNS_PER_BATCH, *vp.shape), np.uint64)
        for i, d0 in enumerate(d0_columns):
            equal = (
                _pack_bits(rows[:, i : i + 64 * num_words] == columns[:, i, None]) | vn
            )
            np.bitwise_or(_multiword_add(equal & vp, vp) ^ vp, equal, out=d0)
            hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
            d0_shifted[:-1] |= d0[1:] << 63
            vp = vp & d0 | ~(d0_shifted | hp)
            vn = d0_shifted & hp
        final_d0 = (
            d0_columns[:, final_diagonal // 64, np.arange(len(pairs))]
            >> (final_diagonal % 64).astype(np.uint64)
            & 1
        )
        remaining = shorter.lengths[pairs] - offset
        distances += (
            (final_d0 == 0) & (np.arange(_COLUMNS_PER_BATCH)[:, None] < remaining)
        ).sum(axis=0)
        within_limit, finished = (
            distances <= limits[pairs],
            remaining <= _COLUMNS_PER_BATCH,
        )
        matches += pairs[within_limit & finished].tolist()
        state = pairs, distances, upper_width, final_diagonal, vp, vn
        pairs, distances, upper_width, final_diagonal, vp, vn = (
            array.compress(within_limit & ~finished, axis=-1) for array in state
        )
        offset += _COLUMNS_PER_BATCH
    return matches + [
        n
        for n in pairs
        if _single_pair_within_edits(longer.text(n), shorter.text(n), limits[n])
    ]


def _single_pair_within_edits(longer: str, shorter: str, limit: int) -> bool:
    """Check one pair against ``limit``, comparing prefixes first to reject most pairs early.

    Trimming equal-length suffixes never increases the edit distance.
    """
    suffix_length = max(len(shorter) - 2 * limit, 1)
    return within_edits(
        longer[:-suffix_length], shorter[:-suffix_length], limit
    ) and within_edits(longer, shorter, limit)


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean mask into a column of 64-bit words, least significant first."""
    words = np.packbits(mask, bitorder="little").view("<u8")
    return np.ascontiguousarray(words.reshape(len(mask), -1).T)


def _multiword_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add integers stored as columns of 64-bit words, propagating carries."""
    sums = left + right
    carries = sums[:-1] < left[:-1]
    higher_words = sums[1:]
    while len(higher_words) and carries.any():
        higher_words += carries
        carries = carries[:-1] & (higher_words[:-1] == 0)
        higher_words = higher_words[1:]
    return sums


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return max(len(left), len(right)) <= limit or edit_distance(left, right) <= limit


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two texts.

    Each column of the dynamic programming table is stored as two bit vectors, ``vp`` and ``vn``,
    holding its positive and negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for position, character in enumerate(left):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(left)) - 1
    vp, vn = full_mask, 0
    for character in right:
        equal = char_masks[character] | vn
        d0 = ((equal & vp) + vp ^ vp) | equal
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(right) + vp.bit_count() - vn.bit_count()
