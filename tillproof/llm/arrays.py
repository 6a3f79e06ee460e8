"""Ragged arrays as flat values and offsets. Item ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any column differs from the prior row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def item_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's values, returning 0 for empty items."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[non_empty_indices] = np.add.reduceat(values, offsets[non_empty_indices])
    return sums


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _BASE % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(
    token_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2**64 of each token span, in constant time per span."""
    prefix_hashes = np.zeros(len(token_hashes) + 1, np.uint64)
    np.cumsum(
        token_hashes * np.cumprod(np.full(len(token_hashes), _BASE, np.uint64)),
        out=prefix_hashes[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(token_hashes) + 1, _INVERSE_BASE, np.uint64)
    )
    return (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = (pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and character offsets of a string array."""
    data, byte_offsets = to_utf8_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, character_offsets(data, byte_offsets)


def character_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to character offsets."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flattened(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating nulls as empty lists."""
    lengths = items.value_lengths().fill_null(0).to_numpy()
    return items.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()
