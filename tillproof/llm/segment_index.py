"""Inverted index for finding lines with an n-gram near a given position and similar text after it.

Characters and n-grams are hashed. Hash collisions can cause false positives, but never false
negatives.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillproof.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_utf8_bytes,
)

MAX_WIDTH = 8
# Zero padding after each line, so that an n-gram's lookahead never reads into the next line.
PADDING = 8

_BINS = 40
_CHARS_PER_BATCH = 1 << 15
_HASH_BITS = 19
_ENTRIES_PER_COST = 4
_SEGMENTS_PER_CHUNK = 32
_OVERHANG = (_SEGMENTS_PER_CHUNK + 3) * MAX_WIDTH
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Entries are compared one fixed-size row at a time.
_ROW_BITS = 4
_ROW = 1 << _ROW_BITS
# A lookahead (see ``sequels``) packs this many characters after an n-gram, lowest bits first.
_LOOKAHEAD_CHARS = 5
_CHAR_BITS = 3
_CHAR_MULTIPLIER = 0x9F


class Coded(NamedTuple):
    """Lines encoded as one byte per character."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, lengths: np.ndarray) -> "Coded":
        """Encode each character as its last UTF-8 byte."""
        data, _ = to_utf8_bytes(pc.binary_join_element_wise(lines, "\0" * PADDING, ""))
        codes = np.append(
            data[:-1][data[1:].view(np.int8) >= -64], np.zeros(_OVERHANG, np.uint8)
        )
        return cls(codes, lengths_to_offsets(lengths + PADDING)[:-1], lengths)

    def octets(self) -> np.ndarray:
        """Return a sliding view of the eight codes at each position as a little-endian uint64."""
        return np.ndarray(len(self.codes) - 7, "<u8", self.codes, strides=1)

    def sequels(self, start: int, end: int, width: int) -> np.ndarray:
        """Return the lookahead, up to ``width`` hashed characters, of each n-gram in a range."""
        codes = self.codes[start + width : end + width + _LOOKAHEAD_CHARS]
        char_hashes = (codes * np.uint8(_CHAR_MULTIPLIER)).astype(
            np.uint16
        ) >> 8 - _CHAR_BITS
        lookaheads = np.zeros(end - start, np.uint16)
        for i in range(min(width, _LOOKAHEAD_CHARS)):
            lookaheads |= char_hashes[i : i + end - start] << _CHAR_BITS * i
        return lookaheads


class Index(NamedTuple):
    """Index with one entry per n-gram occurrence, in a slot keyed by hash and position bin."""

    slots: np.ndarray  # offsets of each slot's entries
    sequels: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, text: Coded, width: int) -> "Index":
        """Index all n-grams of ``width`` characters. Requires fewer than 2**24 lines."""
        size = int(np.maximum(text.lengths - width + 1, 0).sum())
        slots = np.zeros((min(size // 2, 1 << 23) // _BINS + 1) * _BINS + 1, np.int32)
        entries = _entries(text, width, len(slots))
        entries.sort()
        for offset in range(0, size, _CHARS_PER_BATCH):
            batch_slots = (
                entries[offset : min(offset + _CHARS_PER_BATCH, size)] >> 40
            ).view(np.int64)
            slots[batch_slots[0] + 1 : batch_slots[-1] + 2] += np.bincount(
                batch_slots - batch_slots[0]
            )
        np.cumsum(slots, out=slots)

        lookaheads = np.zeros(-(-size // _ROW) * _ROW, np.uint16)
        line_idx = np.zeros(len(lookaheads), np.min_scalar_type(len(text.lengths)))
        for offset in range(0, size, _CHARS_PER_BATCH):
            batch = slice(offset, min(offset + _CHARS_PER_BATCH, size))
            lookaheads[batch], line_idx[batch] = (
                entries[batch],
                entries[batch] >> 16 & 0xFFFFFF,
            )
        return cls(slots, lookaheads.reshape(-1, _ROW), line_idx)

    def frequencies(self) -> np.ndarray:
        """Return a scaled, capped count of the entries in each hash's slots."""
        counts = np.diff(self.slots[::_BINS]) // _ENTRIES_PER_COST
        costs = np.minimum(counts, 0xFFFF // _SEGMENTS_PER_CHUNK).astype(np.uint16)
        return costs.take(
            _hashes_to_slots(np.arange(1 << _HASH_BITS), len(self.slots)) // _BINS
        )

    def find(
        self,
        ngrams: np.ndarray,
        width: int,
        first_bins: np.ndarray,
        last_bins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each n-gram's entries within its bin range."""
        slots = _hashes_to_slots(_hash_prefixes(ngrams, width), len(self.slots))
        starts, ends = self.slots.take(
            np.stack([slots + first_bins, slots + last_bins + 1], 1)
        ).T
        return starts, (ends - starts).astype(np.int64)

    def continuing(
        self, starts: np.ndarray, counts: np.ndarray, lookaheads: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query n-gram and line indices for entries whose lookahead may be within one edit."""
        first_rows = starts >> _ROW_BITS
        row_counts = ((starts + counts + (_ROW - 1) >> _ROW_BITS) - first_rows) * (
            counts > 0
        )
        ngram_idx = np.repeat(np.arange(len(row_counts)), row_counts)
        row_shifts = (first_rows - lengths_to_offsets(row_counts)[:-1]).take(ngram_idx)
        entry_lookaheads = self.sequels.take(
            row_shifts + np.arange(len(ngram_idx)), axis=0
        )
        query_lookaheads = (
            np.repeat(lookaheads, _ROW).reshape(-1, _ROW).take(ngram_idx, axis=0)
        )
        matches = np.flatnonzero(
            _within_one_edit(
                query_lookaheads, entry_lookaheads, min(width, _LOOKAHEAD_CHARS)
            )
        )
        row = matches >> _ROW_BITS
        return ngram_idx.take(row), self.holders.take(
            (row_shifts.take(row) << _ROW_BITS) + matches
        )


def _within_one_edit(left: np.ndarray, right: np.ndarray, num_chars: int) -> np.ndarray:
    """Test whether lookaheads could be prefixes of texts within one edit. Overwrites both inputs.

    After the first mismatch, they must agree either as aligned or with one shifted by a character.
    """
    diff = left ^ right
    suffix_diff = left >> _CHAR_BITS
    suffix_diff ^= right
    right >>= _CHAR_BITS
    left ^= right
    for shifted_diff in (suffix_diff, left):
        shifted_diff &= (1 << _CHAR_BITS * (num_chars - 1)) - 1
    np.minimum(suffix_diff, left, out=suffix_diff)
    np.minimum(suffix_diff, np.right_shift(diff, _CHAR_BITS, out=left), out=suffix_diff)
    prefix_mask = np.subtract(diff, 1, out=left)
    prefix_mask &= np.invert(diff, out=diff)
    return suffix_diff <= prefix_mask


def bins(positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Map positions to equal-width bins within lines of the given lengths."""
    return (positions * float(_BINS) / lengths).astype(np.int32)


def _entries(text: Coded, width: int, num_slots: int) -> np.ndarray:
    """Pack each n-gram's slot, line and lookahead into a uint64; other positions get the maximum."""
    octets = text.octets()
    offsets = lengths_to_offsets(text.lengths + PADDING)
    entries = np.empty(offsets[-1], np.int64)
    batch_starts = np.flatnonzero(
        run_start_mask(text.starts // _CHARS_PER_BATCH, text.lengths)
    )
    for start, end in pairwise([*batch_starts, len(text.starts)]):
        batch = entries[offsets[start] : offsets[end]]
        hashes = _hash_prefixes(octets[offsets[start] : offsets[end]], width)
        np.left_shift(_hashes_to_slots(hashes, num_slots), 40, out=batch)
        batch |= text.sequels(offsets[start], offsets[end], width)
        batch = batch.reshape(end - start, -1)
        batch += (
            bins(np.arange(batch.shape[1]), text.lengths[start]).astype(np.int64) << 40
        )
        batch |= np.arange(start, end)[:, None] << 16
    unused_counts = np.minimum(text.lengths, width - 1) + PADDING
    entries[concat_ranges(offsets[1:] - unused_counts, unused_counts)] = -1
    return entries.view(np.uint64)


def _hash_prefixes(octets: np.ndarray, width: int) -> np.ndarray:
    """Hash the first ``width`` codes of each 8-byte window. Overflow discards the other codes."""
    unused_bits = 64 - 8 * width
    hashes = octets * np.uint64((_HASH_MULTIPLIER >> unused_bits | 1) << unused_bits)
    hashes >>= 64 - _HASH_BITS
    return hashes.view(np.int64)


def _hashes_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each hash to the slot of its first bin."""
    return (hashes * (num_slots // _BINS) >> _HASH_BITS) * _BINS


def select_rare_segments(
    text: Coded, lines: slice, counts: np.ndarray, width: int, frequencies: np.ndarray
) -> np.ndarray:
    """Return the text offsets of ``counts`` rare, non-overlapping segments for each given line.

    Each line is split into chunks holding a few segments and a share of the slack (unused
    characters). Dynamic programming distributes the slack to minimise total segment frequency.
    """
    starts = text.starts[lines]
    lengths = text.lengths[lines]
    octets = text.octets()[starts[0] : starts[-1] + lengths[-1] + _OVERHANG]
    costs = np.concatenate(
        [
            frequencies.take(
                _hash_prefixes(octets[offset : offset + _CHARS_PER_BATCH], width)
            )
            for offset in range(0, len(octets), _CHARS_PER_BATCH)
        ]
    )
    chunk_counts = -(-counts // _SEGMENTS_PER_CHUNK)
    line_idx = np.repeat(np.arange(len(counts)), chunk_counts)
    chunk_no = concat_ranges(0, chunk_counts)
    first_segment, end_segment = (
        counts[line_idx] * n // chunk_counts[line_idx] for n in (chunk_no, chunk_no + 1)
    )
    start, end = (
        starts[line_idx] + lengths[line_idx] * n // counts[line_idx]
        for n in (first_segment, end_segment)
    )
    sizes = end_segment - first_segment
    slack = np.minimum(end - start - sizes * width, 2 * width)

    # min_costs[i, s] is the minimum cost of segments 0..i with segment i shifted right by at most s.
    num_shifts = slack.max() + 1
    steps = np.arange(sizes.max())[:, None]
    windows = np.lib.stride_tricks.sliding_window_view(
        costs, (len(steps) - 1) * width + num_shifts
    )
    costs = windows[start - starts[0]].T.copy()
    min_costs = np.empty((len(steps), num_shifts, len(line_idx)), costs.dtype)
    for step, step_costs in enumerate(min_costs):
        np.add(
            costs[step * width :][:num_shifts],
            min_costs[step - 1] if step else 0,
            out=step_costs,
        )
        for prev, curr in pairwise(step_costs):
            np.minimum(prev, curr, out=curr)
    positions = start + steps * width
    chunk_idx = np.arange(len(line_idx))
    for step in reversed(range(len(steps))):
        is_suboptimal = min_costs[step] > min_costs[step].take(
            slack * len(line_idx) + chunk_idx
        )
        slack = np.where(
            step < sizes,
            is_suboptimal.view(np.uint8).sum(axis=0, dtype=np.uint8),
            slack,
        )
        positions[step] += slack
    return positions.T[(steps < sizes).T]
