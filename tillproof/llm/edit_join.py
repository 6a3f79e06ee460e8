"""Exact edit-similarity self-join on lines of text.

The longer line of a pair is split into more segments than its maximum edit distance. Each edit
affects at most one segment, so the rest appear unchanged in the shorter line, near their original
positions (Li et al., "Pass-Join", 2011). Enough of them are also followed by a segment with at most
one edit (Qin and Xiao, "Pigeonring", 2018), which is rare for random matches. Pairs with enough
such matches are filtered by character counts and trigrams, then verified in batches. None of the
filters produces false negatives.

Lines are partitioned by length into blocks of bounded size. Each task indexes one block and probes
it with the lines whose extra length is within their maximum edit distance. Unrelated lines share
segments by chance, so runtime is quadratic in the amount of text in lines of similar length.
Scratch space is linear in the text: lines are stored once, in compressed chunks, and each block
reads the chunks it needs.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillproof.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    item_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillproof.llm.edit_distance import Spans, band_words, pairs_within_edits
from tillproof.llm.segment_index import (
    MAX_WIDTH,
    Coded,
    Index,
    bins,
    select_rare_segments,
)
from tillproof.llm.tasks import chunks
from tillproof.session import temporary_setting
from tillproof.sources.scratch import create_scratch_folder, short_lived_scratch

BLOCK_CHARS = 16 << 20

_LINE = pa.schema({"node": pa.int64(), "line": pa.string()})
_PARCELS = "first bigint, home bigint, size bigint, parcel binary"
_LINKS = "node bigint, other bigint"
_CODEC = "zstd"
# Chunks are large, unique and already compressed. Small row groups let each block skip most of them.
_PARCEL_FILES = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}
# When enabled, Spark runs a union of single-partition DataFrames as one task.
_MERGE_UNITED_PARTITIONS = "spark.sql.unionOutputPartitioning"
_CHUNKS_PACKED_TOGETHER = 8
_BLOCKS_PER_CORE = 4
# Limits query plan size, since each block adds a scan to the job.
_BLOCKS_PER_JOB = 128
_SHELF_CHARS = 16 << 20
_PROBING_CHARS = 2 << 20
_SEGMENTED_CHARS = 1 << 18
_SHELF_LENGTH_RATIO = 1.25
_MATCHES_AT_ONCE = 1 << 17
_WORDS_AT_ONCE = 1 << 16
_CHARS_AT_ONCE = 1 << 16
_SCREENED_AT_ONCE = 1 << 14
_PAIRS_AT_ONCE = 1 << 17
# Filtering one pair costs at least as much as checking this many segment matches.
_PAIR_COST = 4
_CHARACTER_CLASSES = 32
_FIRST_TRIES = 4
_TRIES_GROWTH = 32
# Computing a line's trigrams costs about as much as verifying this many pairs with a one-word band.
_TRIGRAM_COST = 3
# Longer lines have more random matches, so they need more matches to become candidates.
_LEAST_MATCHES = 2
_EDITS_PER_FURTHER_MATCH = 32

_Pairs = tuple[np.ndarray, np.ndarray]


def find_similar_links(
    texts: DataFrame,
    lines_of: Callable[[pa.Array], pa.RecordBatch],
    lengths: DataFrame,
    min_similarity: float,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return enough similar (``node``, ``other``) pairs to connect all similar lines.

    ``lines_of`` maps a batch of ``texts`` to rows of ``node`` and non-empty ``line``; duplicate
    rows are allowed. ``lengths`` holds the ``length`` of each line. The connected components don't
    depend on ``block_chars``. The pairs are computed eagerly and written to a scratch table.
    """
    spark = texts.sparkSession
    length_stats = (
        lengths.groupBy("length").agg(F.sum("length")).toArrow().sort_by("length")
    )
    length, char_counts = (column.to_numpy() for column in length_stats)
    offsets = lengths_to_offsets(char_counts)
    total_chars = int(offsets[-1])
    min_tasks = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_blocks = max(total_chars // block_chars + 1, min_tasks)
    block_size = total_chars // num_blocks + 1
    first_blocks = (
        offsets[length.searchsorted(length - _max_edits(min_similarity, length))]
        // block_size
    )
    pack = partial(
        _packed, lines_of, _BlockLayout(length, offsets, first_blocks, block_size)
    )

    link_blocks = partial(_link_blocks, min_similarity)
    links_path = create_scratch_folder(spark, "links")
    with short_lived_scratch(spark), temporary_setting(
        spark, _MERGE_UNITED_PARTITIONS, "false"
    ):
        chunks_df = _materialize_chunks(texts.mapInArrow(pack, _PARCELS))
        for block_ids in batched(range(num_blocks), max(_BLOCKS_PER_JOB, min_tasks)):
            blocks_df = reduce(
                DataFrame.union,
                (_select_block_chunks(chunks_df, block) for block in block_ids),
            )
            links_df = blocks_df.sortWithinPartitions("block", "home").mapInArrow(
                link_blocks, _LINKS
            )
            links_df.write.mode("append").parquet(links_path)
    return spark.read.schema(_LINKS).parquet(links_path)


def _materialize_chunks(chunks_df: DataFrame) -> DataFrame:
    """Write chunks to a scratch table, sorted by block within each file, and read it back."""
    spark = chunks_df.sparkSession
    chunks_path = create_scratch_folder(spark, "parcels")
    sorted_df = chunks_df.sortWithinPartitions("home", "first")
    sorted_df.write.mode("append").options(**_PARCEL_FILES).parquet(chunks_path)
    return spark.read.schema(_PARCELS).parquet(chunks_path)


def _select_block_chunks(chunks_df: DataFrame, block: int) -> DataFrame:
    """Return the chunks that probe ``block`` or are indexed in it, as a single partition."""
    block_df = chunks_df.filter(lit(block).between(col("first"), col("home")))
    return block_df.select(
        lit(block).alias("block"), "home", "size", "parcel"
    ).coalesce(1)


class _BlockLayout(NamedTuple):
    """Range partitioning of all text into blocks, ordered by line length."""

    lengths: np.ndarray
    starts: np.ndarray  # character offsets delimiting the text of each length
    firsts: (
        np.ndarray
    )  # for each length, the first block that may contain a similar line
    block_chars: int

    def blocks(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block each line probes and its home block, where it is indexed."""
        idx = self.lengths.searchsorted(pc.utf8_length(rows["line"]).to_numpy())
        offsets = rows["node"].to_numpy() % (self.starts[idx + 1] - self.starts[idx])
        return self.firsts[idx], (self.starts[idx] + offsets) // self.block_chars


def _packed(
    lines_of: Callable[[pa.Array], pa.RecordBatch],
    layout: _BlockLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract lines from texts and pack them into compressed chunks, grouped by block range."""
    line_batches = (
        lines_of(*chunk).select(_LINE.names).cast(_LINE) for chunk in chunks(batches)
    )
    for batch_group in batched(filter(len, line_batches), _CHUNKS_PACKED_TOGETHER):
        rows = pa.concat_batches(batch_group)
        first_blocks, home_blocks = layout.blocks(rows)
        order, packed_chunks = np.lexsort((first_blocks, home_blocks)), []
        first_blocks = first_blocks[order]
        home_blocks = home_blocks[order]
        for start, end in _run_ranges(first_blocks, home_blocks):
            serialized = rows.take(order[start:end]).serialize()
            compressed = pa.compress(serialized, _CODEC, asbytes=True)
            packed_chunks.append(
                (first_blocks[start], home_blocks[start], serialized.size, compressed)
            )
        columns = [pa.array(column) for column in zip(*packed_chunks)]
        yield pa.record_batch(columns, ["first", "home", "size", "parcel"])


def _unpack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress sorted chunks into distinct lines, shortest first within each ``block``."""
    packed_chunks = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for (block, home_block), group in groupby(packed_chunks, lambda chunk: chunk[:2]):
        rows = _deduplicate_lines(
            pa.ipc.read_record_batch(pa.decompress(compressed, size, _CODEC), _LINE)
            for _, _, size, compressed in group
        )
        pa.default_memory_pool().release_unused()
        rows = rows.append_column("block", pa.repeat(block, len(rows)))
        yield rows.append_column("visiting", pa.repeat(block < home_block, len(rows)))


def _deduplicate_lines(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Sort lines by length and node, deduplicating incrementally to limit memory use."""

    def merge_distinct(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(parts)
        parts.clear()
        nodes = rows["node"].to_numpy()
        order = np.lexsort((nodes, pc.utf8_length(rows["line"]).to_numpy()))
        return rows.take(order[run_start_mask(nodes[order])])

    buffer, bytes_since_merge = [], 0
    for batch in batches:
        buffer.append(batch)
        bytes_since_merge += batch.nbytes
        if bytes_since_merge > 2 * BLOCK_CHARS:
            buffer = [merge_distinct(buffer)]
            bytes_since_merge = 0
    return merge_distinct(buffer)


class _Segments(NamedTuple):
    """Segments of a range of lines in a length bucket, ordered by line and then by position."""

    lines: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # offsets into the bucket's text
    before: np.ndarray  # number of preceding segments in the same line
    behind: np.ndarray


class _Shelf:
    """A bucket of similar-length lines, shortest first, numbered from ``first`` in their block."""

    def __init__(self, rows: pa.RecordBatch, min_similarity: float, first: int) -> None:
        self.nodes = rows["node"].to_numpy()
        self.lines = rows["line"]
        self.first = first
        self.lengths = pc.utf8_length(self.lines).to_numpy().astype(np.int64)
        self.text = Coded.of(self.lines, self.lengths)
        self.edits = _max_edits(min_similarity, self.lengths)
        self.width = int(_segment_widths(min_similarity, self.lengths).min())
        self._characters = np.empty((len(rows), _CHARACTER_CLASSES), np.uint8)
        self._counted = np.zeros(len(rows), bool)
        self._indexes = {}
        self._frequencies = {}
        self._trigrams = {}

    def stretches(self, target_chars: int) -> Iterator[tuple[int, int]]:
        """Split the lines into ranges of roughly ``target_chars`` characters."""
        return _run_ranges(self.text.starts // target_chars)

    def spans(self, line_indices: np.ndarray) -> Spans:
        """Return the given lines as spans of code points."""
        distinct, inverse = np.unique(line_indices, return_inverse=True)
        offsets = lengths_to_offsets(self.lengths[distinct])
        parts = [np.zeros(0, np.uint8)]
        for start, end in _run_ranges(offsets[:-1] // _CHARS_AT_ONCE):
            code_points, _ = to_code_points(self.lines.take(distinct[start:end]))
            parts.append(code_points.astype(np.min_scalar_type(code_points.max())))
        return Spans(
            np.concatenate(parts), offsets[inverse], self.lengths[line_indices]
        )

    def line(self, number: int) -> str:
        """Return the text of one line."""
        return self.lines[number].as_py()

    def segments(self, start: int, end: int, shorter: "_Shelf") -> _Segments:
        """Select more segments per line than its allowed edits, preferring those rare in ``shorter``."""
        lengths = self.lengths[start:end]
        max_edits = self.edits[start:end]
        min_matches = _LEAST_MATCHES + max_edits // _EDITS_PER_FURTHER_MATCH
        counts = np.minimum(max_edits + min_matches, lengths // self.width)
        frequencies = shorter.frequencies(self.width)
        starts = select_rare_segments(
            self.text, slice(start, end), counts, self.width, frequencies
        )
        num_before = concat_ranges(0, counts).astype(np.int32)
        num_after = np.repeat(counts.astype(np.int32) - 1, counts) - num_before
        return _Segments(
            np.arange(start, end),
            lengths_to_offsets(counts),
            starts,
            num_before,
            num_after,
        )

    def index(self, width: int) -> Index:
        """Return the cached index of the lines' n-grams of ``width`` characters."""
        if width not in self._indexes:
            self._indexes[width] = Index.of(self.text, width)
        return self._indexes[width]

    def frequencies(self, width: int) -> np.ndarray:
        """Return approximate frequencies of the n-grams of ``width`` characters."""
        if width not in self._frequencies:
            self._frequencies[width] = self.index(width).frequencies()
        return self._frequencies[width]

    def characters(self, line_indices: np.ndarray) -> np.ndarray:
        """Return character class counts for the given lines, computed lazily and cached."""
        for batch_indices, codes in self._unseen(line_indices, self._counted):
            self._characters[batch_indices] = _character_counts(
                codes, self.lengths[batch_indices]
            )
        return self._characters.take(line_indices, axis=0)

    def trigrams(self, bits: int, line_indices: np.ndarray) -> np.ndarray:
        """Return a bitmap of ``2**bits`` bits per line, with a bit set for each trigram occurrence.

        A line's bitmap is populated the first time the line appears in ``line_indices``.
        """
        if bits not in self._trigrams:
            num_lines = len(self.nodes)
            self._trigrams[bits] = np.zeros((num_lines, 1 << bits - 6), "u8"), np.zeros(
                num_lines, bool
            )
        bitmaps, is_cached = self._trigrams[bits]
        for batch_indices, codes in self._unseen(line_indices, is_cached):
            lengths = self.lengths[batch_indices]
            codes = codes.astype(np.int32)
            counts = np.maximum(lengths - 2, 0)
            trigram_codes = codes[2:] << 16 | codes[1:-1] << 8 | codes[:-2]
            line = parent_indices(lengths_to_offsets(counts))
            keys = np.sort(
                line << 32
                | trigram_codes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
            )
            occurrences = keys << 32 | _positions_in_runs(keys)
            batch_bits = np.zeros(len(batch_indices) << bits, bool)
            batch_bits[
                line << bits | (mix64(occurrences) >> 64 - bits).view(np.int64)
            ] = True
            bitmaps[batch_indices] = (
                np.packbits(batch_bits).view(np.uint64).reshape(len(batch_indices), -1)
            )
        return bitmaps

    def _unseen(
        self, line_indices: np.ndarray, is_cached: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of uncached lines with their concatenated codes, updating ``is_cached``."""
        uncached = np.unique(line_indices[~is_cached.take(line_indices)])
        is_cached[uncached] = True
        for start, end in _run_ranges(
            np.cumsum(self.lengths[uncached]) // _CHARS_AT_ONCE
        ):
            indices = uncached[start:end]
            yield indices, self.text.codes.take(
                concat_ranges(self.text.starts[indices], self.lengths[indices])
            )


def _character_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count each line's characters by class. Capping at 255 can only understate differences."""
    slots = np.repeat(np.arange(len(lengths)) * _CHARACTER_CLASSES, lengths)
    slots += codes & _CHARACTER_CLASSES - 1
    counts = np.bincount(slots, minlength=len(lengths) * _CHARACTER_CLASSES)
    return np.minimum(counts, 255).reshape(-1, _CHARACTER_CLASSES)


def _max_edits(min_similarity: float, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(lengths * (1 - min_similarity) + 1e-9, lengths - 1).astype(
        np.int64
    )


def _segment_widths(min_similarity: float, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(lengths // (_max_edits(min_similarity, lengths) + 1), MAX_WIDTH)


def _run_ranges(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


def _split_by_length_bucket(
    min_similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch of sorted rows into one batch per length bucket."""
    for batch in filter(len, batches):
        lengths = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        target_chars = _PROBING_CHARS if batch["visiting"][0].as_py() else _SHELF_CHARS
        length_classes = np.log(lengths / lengths[0]) // np.log(_SHELF_LENGTH_RATIO)
        widths = _segment_widths(min_similarity, lengths)
        for start, end in _run_ranges(
            length_classes, widths, np.cumsum(lengths) // target_chars
        ):
            yield batch[start:end]


def _link_blocks(
    min_similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each line to similar earlier lines indexed in the block. Probe-only lines come last."""
    bucket_batches = _split_by_length_bucket(min_similarity, _unpack_chunks(batches))
    for _, block in groupby(bucket_batches, lambda rows: rows["block"][0]):
        indexed_buckets, parents, num_indexed = [], np.zeros(0, np.int64), 0
        for rows in block:
            longer = _Shelf(rows, min_similarity, num_indexed)
            parents = np.append(
                parents[:num_indexed], num_indexed + np.arange(len(rows))
            )
            if not rows["visiting"][0].as_py():
                indexed_buckets.append(longer)
                num_indexed += len(rows)
            min_length = (longer.lengths - longer.edits).min()
            indexed_buckets = [
                bucket for bucket in indexed_buckets if bucket.lengths[-1] >= min_length
            ]
            if indexed_buckets and (
                links := list(_link_length_buckets(longer, indexed_buckets, parents))
            ):
                yield pa.record_batch(list(np.array(links).T), ["node", "other"])


def _link_length_buckets(
    longer: _Shelf, indexed_buckets: list[_Shelf], parents: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield links from lines in ``longer`` to similar earlier lines in ``indexed_buckets``."""
    for shorter in indexed_buckets:
        candidates = chain.from_iterable(
            _find_candidates(longer, longer.segments(start, end, shorter), shorter)
            for start, end in longer.stretches(_SEGMENTED_CHARS)
            if longer.lengths[start] - longer.edits[start] <= shorter.lengths[-1]
        )
        candidate_batches = _coalesce_batches(candidates, _SCREENED_AT_ONCE)
        filtered_batches = (
            _screened(longer, shorter, *pairs) for pairs in candidate_batches
        )
        for pairs in _coalesce_batches(filtered_batches, _PAIRS_AT_ONCE):
            yield from _verify_pairs(longer, shorter, parents, *pairs)


def _coalesce_batches(batches: Iterable[_Pairs], size: int) -> Iterator[_Pairs]:
    """Concatenate batches in order so that all but the last have at least ``size`` pairs."""
    buffer, num_pairs = [], 0
    for pairs in batches:
        buffer.append(pairs)
        num_pairs += len(pairs[0])
        if num_pairs >= size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_segment_matches(
    longer: _Shelf, segments: _Segments, shorter: _Shelf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and count of each segment's matches in the index of ``shorter``.

    Shifting a segment requires edits before it, and any remaining length difference requires edits
    after it. Along a line, the running count of segments minus edits rises only at an unedited
    segment. If it ends at k, then k such segments raise it to a level it never drops below again.
    Each of these has no more edits than segments on either side, and at most one edit through the
    end of the next segment. The search is restricted to such matches.
    """
    lines, offsets, starts, num_before, num_after = segments
    lengths = longer.lengths[lines]
    max_edits = longer.edits[lines]
    min_len = np.maximum(lengths - max_edits, shorter.lengths[0])
    max_len = np.minimum(lengths, shorter.lengths[-1])
    positions = starts - np.repeat(longer.text.starts[lines], np.diff(offsets))
    lengths, min_len, max_len = np.repeat(
        [lengths, min_len, max_len], np.diff(offsets), axis=1
    )
    suffix_len = lengths - positions
    first_bin = np.maximum(
        bins(positions - num_before, max_len),
        bins(min_len - suffix_len - num_after, min_len),
    )
    last_bin = np.minimum(
        bins(positions + num_before, min_len),
        bins(max_len - suffix_len + num_after, max_len),
    )
    infeasible = np.flatnonzero((last_bin < first_bin) | (max_len < min_len))
    first_bin[infeasible], last_bin[infeasible] = 0, -1
    return shorter.index(longer.width).find(
        longer.text.octets()[starts], longer.width, first_bin, last_bin
    )


def _find_candidates(
    longer: _Shelf, segments: _Segments, shorter: _Shelf
) -> Iterator[_Pairs]:
    """Yield pairs whose match count reaches the longer line's segment count minus allowed edits."""
    lines = segments.lines
    offsets = segments.bounds
    width = longer.width
    index = shorter.index(width)
    num_indexed = len(shorter.nodes)
    starts, match_counts = _find_segment_matches(longer, segments, shorter)
    line_totals = item_sums(match_counts, offsets)
    min_matches = np.diff(offsets) - longer.edits[lines]
    # A repetitive line can have so many matches that pairing it with every indexed line is cheaper.
    needs_full_scan = line_totals > _PAIR_COST * num_indexed * min_matches
    for line in lines[needs_full_scan]:
        yield np.full(num_indexed, line), np.arange(num_indexed)
    (
        match_counts[np.repeat(needs_full_scan, np.diff(offsets))],
        line_totals[needs_full_scan],
    ) = (0, 0)

    first, last = segments.starts[[0, -1]]
    next_segments = longer.text.sequels(first, last + 1, width).take(
        segments.starts - first
    )
    key_dtype = np.promote_types(
        np.min_scalar_type(len(line_totals) * num_indexed), np.uint32
    )
    base_keys = np.repeat(
        np.arange(len(lines), dtype=key_dtype) * num_indexed, np.diff(offsets)
    )
    for start, end in _run_ranges(
        np.cumsum(line_totals) // _MATCHES_AT_ONCE, min_matches
    ):
        batch = slice(offsets[start], offsets[end])
        lag = min_matches[start] - 1
        segment_idx, line_idx = index.continuing(
            starts[batch], match_counts[batch], next_segments[batch], width
        )
        pair_keys = base_keys[batch].take(segment_idx) + line_idx
        pair_keys.sort()
        shifted_keys = pair_keys[lag:]
        pair_keys = shifted_keys[shifted_keys == pair_keys[: len(shifted_keys)]]
        if len(pair_keys):
            left, right = np.divmod(pair_keys[run_start_mask(pair_keys)], num_indexed)
            yield lines.take(left.astype(np.int64)), right.astype(np.int64)


def _screened(
    longer: _Shelf, shorter: _Shelf, ones: np.ndarray, others: np.ndarray
) -> _Pairs:
    """Keep pairs whose length and character count differences are within the allowed edits."""
    max_edits = longer.edits.take(ones)
    eligible = longer.lengths.take(ones) - shorter.lengths.take(others) <= max_edits
    eligible = np.flatnonzero(eligible & (shorter.first + others < longer.first + ones))
    ones = ones.take(eligible)
    others = others.take(eligible)
    excess_counts = longer.characters(ones)
    excess_counts -= np.minimum(excess_counts, shorter.characters(others))
    within_limit = np.flatnonzero(
        np.einsum("ij->i", excess_counts, dtype=np.uint16) <= max_edits.take(eligible)
    )
    return ones.take(within_limit), others.take(within_limit)


def _filter_by_trigrams(
    longer: _Shelf, shorter: _Shelf, ones: np.ndarray, others: np.ndarray
) -> _Pairs:
    """Keep pairs whose trigram difference is within the bound implied by the allowed edits.

    The filter is skipped if verifying the pairs is cheaper than computing their lines' trigrams.
    """
    left, right = (np.flatnonzero(np.bincount(side)) for side in (ones, others))
    max_edits = longer.edits[ones]
    length_diffs = longer.lengths[ones] - shorter.lengths[others]
    if band_words(max_edits) * len(ones) < _TRIGRAM_COST * (len(left) + len(right)):
        return ones, others
    bits = max(int(6 * shorter.lengths[-1]).bit_length(), 6)
    left = longer.trigrams(bits, left)
    right = shorter.trigrams(bits, right)
    hamming_distances = np.empty(len(ones), np.int64)
    for start, end in _run_ranges(
        np.arange(len(ones)) * left.shape[1] // _WORDS_AT_ONCE
    ):
        diff_bits = left.take(ones[start:end], axis=0) ^ right.take(
            others[start:end], axis=0
        )
        hamming_distances[start:end] = np.bitwise_count(diff_bits).sum(
            axis=1, dtype=np.int64
        )
    # A substitution removes three trigrams and adds three; a deletion adds only two.
    within_limit = hamming_distances <= 6 * max_edits - length_diffs
    return ones[within_limit], others[within_limit]


def _verify_pairs(
    longer: _Shelf,
    shorter: _Shelf,
    parents: np.ndarray,
    ones: np.ndarray,
    others: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Verify candidates by edit distance and yield the node pairs that merge two components.

    ``parents`` is a union-find array, updated in place so that each line points to the first line
    of its component. Only a few candidates per line are verified at first: in a large cluster of
    near duplicates, one match makes the line's remaining pairs redundant.
    """
    max_candidates = _FIRST_TRIES
    while (
        disconnected := parents[longer.first + ones] != parents[shorter.first + others]
    ).any():
        ones = ones[disconnected]
        others = others[disconnected]
        in_round = _positions_in_runs(ones) < max_candidates
        left, right = _filter_by_trigrams(
            longer, shorter, ones[in_round], others[in_round]
        )
        is_similar = pairs_within_edits(
            longer.spans(left), shorter.spans(right), longer.edits[left]
        )
        for a, b in zip(left[is_similar].tolist(), right[is_similar].tolist()):
            roots = _find_root(parents, longer.first + a), _find_root(
                parents, shorter.first + b
            )
            if roots[0] != roots[1]:
                parents[max(roots)] = min(roots)
                yield longer.nodes[a], shorter.nodes[b]
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
        ones = ones[~in_round]
        others = others[~in_round]
        max_candidates = max_candidates * _TRIES_GROWTH


def _find_root(parents: np.ndarray, line: int) -> int:
    while parents[line] != line:
        parents[line] = parents[parents[line]]
        line = parents[line]
    return line
