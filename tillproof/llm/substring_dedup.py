"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. Spark groups equal hashes to find the windows
that also occur in an earlier document. Those windows are merged into maximal intervals and removed
from the text. Hashes and texts are each shuffled once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from tillproof.llm.arrays import (
    lengths_to_offsets,
    flattened,
    item_sums,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    to_string_array,
    to_struct_array,
    to_utf8_bytes,
)
from tillproof.llm.columns import select_ordered_texts, valid_text, with_struct_fields
from tillproof.llm.lookups import join_lookup
from tillproof.llm.shared_keys import (
    PACKED_KEYS_SCHEMA,
    get_num_buckets,
    find_duplicate_holders,
    pack_keys,
)
from tillproof.llm.tasks import chunked_udf, map_chunks
from tillproof.llm.words import split_words

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are compared without normalization, always against the original input. ``text`` is
    replaced by the remaining text, with its whitespace preserved. Adds ``n_words``, ``n_removed``
    and ``removed``, the maximal half-open intervals of removed word positions.

    Passages repeated only within one document are kept, as are texts shorter than a window, null
    texts (0 words) and rows with a null id. Duplicate rows are not deduplicated against each other.
    Windows are compared by hash, with a per-window collision probability of n / 2**64, where n is
    the number of windows in its partition.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    buckets = get_num_buckets(docs.sparkSession)
    hashes_df = map_chunks(
        select_ordered_texts(docs),
        partial(_hash_windows, window, buckets),
        PACKED_KEYS_SCHEMA,
    )
    duplicates_df = (
        find_duplicate_holders(hashes_df, buckets)
        .groupBy("holder")
        .agg(collect_list("key"))
    )
    joined_df, hashes_col = join_lookup(docs, duplicates_df)
    result = chunked_udf(partial(_remove_windows, window), _RESULT_SCHEMA)(
        valid_text(), col(hashes_col)
    )
    return with_struct_fields(joined_df, result).drop(hashes_col)


def _hash_windows(
    window: int, buckets: int, texts: pa.Array, ids: pa.Array
) -> pa.RecordBatch:
    words = split_words(texts)
    word_hashes, (starts, offsets) = words.hashes(), words.windows(window)
    primary, secondary = (
        rolling_hashes(h, starts, starts + window)
        for h in (word_hashes, mix64(word_hashes))
    )
    return pack_keys(
        primary, np.repeat(ids.to_numpy(), np.diff(offsets)), buckets, secondary
    )


def _remove_windows(window: int, texts: pa.Array, repeated: pa.Array) -> pa.Array:
    words = split_words(texts)
    starts, offsets = words.windows(window)
    duplicate_hashes, duplicate_offsets = flattened(repeated)
    text_idx = parent_indices(offsets)
    has_duplicates = np.diff(duplicate_offsets)[text_idx] > 0
    starts = starts[has_duplicates]
    text_idx = text_idx[has_duplicates]
    hashes = rolling_hashes(words.hashes(), starts, starts + window) ^ mix64(text_idx)
    duplicate_hashes = duplicate_hashes.view(np.uint64) ^ mix64(
        parent_indices(duplicate_offsets)
    )
    is_duplicate = pc.is_in(hashes, pa.array(duplicate_hashes)).to_numpy(
        zero_copy_only=False
    )

    text_idx, span_starts, span_ends = _merge_intervals(
        text_idx[is_duplicate], starts[is_duplicate], window
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    data, byte_offsets = to_utf8_bytes(texts)
    next_word_starts = np.append(words.starts, len(data))[span_ends]
    removed_bytes = (
        np.minimum(next_word_starts, byte_offsets[text_idx + 1])
        - words.starts[span_starts]
    )
    deduped_texts = to_string_array(
        np.delete(data, concat_ranges(words.starts[span_starts], removed_bytes)),
        byte_offsets - lengths_to_offsets(removed_bytes)[span_offsets],
    )
    first_word_idx = words.bounds[text_idx]
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=np.diff(words.bounds),
        n_removed=item_sums(span_ends - span_starts, span_offsets),
        removed=to_list_array(
            to_struct_array(
                start=span_starts - first_word_idx, end=span_ends - first_word_idx
            ),
            span_offsets,
        ),
    )


def _merge_intervals(
    text_idx: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows within each text. Windows must be sorted by start."""
    is_start = run_start_mask(text_idx)
    is_start[1:] |= np.diff(starts) > window
    return text_idx[is_start], starts[is_start], starts[np.roll(is_start, -1)] + window
