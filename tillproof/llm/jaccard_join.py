"""Exact Jaccard similarity self-join on word shingles, for grouping near-duplicate documents.

Each shingle flips one bit of a document's parity sketch. Shared shingles cancel out, so the Hamming
distance of two sketches is at most the size of their sets' symmetric difference, which is small for
similar sets. The sketch is split into more blocks than that bound, so by the pigeonhole principle
similar sets match on at least one whole block. Documents are joined on block keys within size bands
and filtered by Hamming distance. The few remaining candidates are verified on the full sets.

Documents with identical sets are deduplicated to one representative. Having more blocks than the
guarantee requires allows the most frequent ones, which come from boilerplate, to be dropped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillproof.llm.arrays import (
    lengths_to_offsets,
    item_sums,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    to_struct_array,
)
from tillproof.llm.columns import (
    select_non_null_texts,
    select_ordered_texts,
    valid_text,
    with_struct_fields,
)
from tillproof.llm.linking import Verifier, find_all_links, connect_buckets
from tillproof.llm.lookups import broadcast_if_small, join_pair_attributes, exclude_ids
from tillproof.llm.shared_keys import (
    PACKED_KEYS_SCHEMA,
    get_num_buckets,
    pack_keys,
    find_shared_key_holders,
)
from tillproof.llm.tasks import chunked_udf, map_chunks
from tillproof.llm.words import split_words
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

_SET_KEY = ["n_shingles", "digest", "second_digest"]
_MEMBERSHIP_COLUMNS = ["doc_id", "n_shingles", "representative_id"]
_SUMMARY_SCHEMA = (
    "n_shingles bigint, digest bigint, second_digest bigint, "
    "band array<bigint>, resident array<boolean>, spare array<bigint>, bits array<array<bigint>>"
)


class SimilarPairs(NamedTuple):
    """Links from ``doc_id`` to a greater ``other_id``, and each row's ``representative_id``."""

    links: DataFrame
    membership: DataFrame


class Sketches(NamedTuple):
    """Parity sketches, one per shingle set and assigned size band, ordered by set."""

    owner: np.ndarray
    band: np.ndarray
    resident: (
        np.ndarray
    )  # true for the set's own size band, false for the next larger one
    spare: (
        np.ndarray
    )  # number of keys that can be dropped without missing a similar pair
    bits: pa.Array
    keys: np.ndarray  # hash of each block, with the lowest bit set to the band's parity
    key_bounds: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """The shingle size and minimum Jaccard similarity for two texts to count as similar."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be 0.01 to 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        ends = starts + np.repeat(
            np.minimum(word_counts, self.shingle_words), shingle_counts
        )
        hashes = mix64(rolling_hashes(words.hashes(), starts, ends))
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_idx = np.flatnonzero(run_start_mask(hashes, parent_indices(offsets)))
        return hashes[distinct_idx], distinct_idx.searchsorted(offsets)

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> Sketches:
        """Sketch each set for its own size band, and for the next if it may hold a similar set."""
        (numerator, denominator), sizes = self.ratio, np.diff(offsets)
        band_limits = [8]
        while band_limits[-1] * numerator < sizes.max(initial=0) * denominator:
            band_limits.append(
                max(
                    band_limits[-1] * 3 // 2, band_limits[-1] * denominator // numerator
                )
            )
        band_limits = np.array(band_limits)
        max_match_size = sizes * denominator // numerator
        primary_band = band_limits.searchsorted(sizes)
        band_counts = np.where(
            sizes > 0, band_limits.searchsorted(max_match_size) - primary_band + 1, 0
        )
        set_idx = parent_indices(lengths_to_offsets(band_counts))
        band = concat_ranges(primary_band, band_counts)

        def max_symmetric_difference(total_size: np.ndarray) -> np.ndarray:
            return total_size * (denominator - numerator) // (denominator + numerator)

        size = sizes[set_idx]
        band_limit = band_limits[band]
        num_required = (
            max_symmetric_difference(
                size + np.minimum(max_match_size[set_idx], band_limit)
            )
            + 1
        )
        num_blocks = 2 * (max_symmetric_difference(2 * band_limit) * 3 // 4 + 2)
        block_offsets = lengths_to_offsets(num_blocks)

        hashes = shingles[concat_ranges(offsets[set_idx], size)]
        block_idx = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            num_blocks, size
        ) >> 31
        block_idx += np.repeat(block_offsets[:-1], size)
        run_starts = np.flatnonzero(run_start_mask(block_idx))
        bits = np.zeros(block_offsets[-1], np.uint32)
        checksums = np.zeros(block_offsets[-1], np.uint64)
        bit_masks = np.uint32(1) << (hashes.astype(np.uint32) & 31)
        bits[block_idx[run_starts]] = np.bitwise_xor.reduceat(bit_masks, run_starts)
        # A block's few bits often collide, so its key also includes an XOR of its full hashes.
        checksums[block_idx[run_starts]] = np.bitwise_xor.reduceat(hashes, run_starts)

        # Empty blocks match across unrelated sets, so use them only if too few are non-empty.
        num_non_empty = np.diff(block_idx[run_starts].searchsorted(block_offsets))
        selected = np.repeat(num_non_empty < num_required, num_blocks)
        selected[block_idx[run_starts]] = True
        selected = np.flatnonzero(selected)
        key_bands = np.repeat(band, num_blocks)[selected]
        keys = (
            mix64(
                mix64(concat_ranges(band << 32, num_blocks)[selected]) + bits[selected]
            )
            ^ checksums[selected]
        )
        return Sketches(
            set_idx,
            band,
            band == primary_band[set_idx],
            np.maximum(num_non_empty - num_required, 0),
            to_list_array(bits.view(np.int64), block_offsets // 2),
            keys.view(np.int64) & ~1 | key_bands & 1,
            selected.searchsorted(block_offsets),
        )


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the document's connected component. Words are compared
    after ASCII lowercasing, and shingles by their 64-bit hashes. A text with too few words uses its
    whole word sequence as a single shingle. A null or blank text has no shingles and forms its own
    component. The threshold is inclusive. Rows with a null id get a null ``component_id``.
    """
    membership, bucket_members, verify = _build_index(docs, similarity)
    components = connect_buckets(
        bucket_members, partial(_is_candidate_pair, similarity), verify
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("least", "node", "doc_id"))
    joined = join_many_to_one(membership, components, ["node"])
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Edge cases are handled as in ``find_similar_groups``; rows without shingles have no
    representative. The number of links is quadratic in the size of a near-duplicate cluster, so
    prefer ``find_similar_groups`` when only the groups are needed.
    """
    membership, bucket_members, verify = _build_index(docs, similarity)
    links = find_all_links(
        bucket_members, partial(_is_candidate_pair, similarity), verify
    )
    return SimilarPairs(
        links.toDF("doc_id", "other_id"), membership.toDF(*_MEMBERSHIP_COLUMNS)
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the lowest-id document of each group from ``find_similar_groups``, columns unchanged."""
    return exclude_ids(
        docs, find_similar_groups(docs, similarity).filter("doc_id <> component_id")
    )


def _build_index(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, Verifier]:
    """Return each row's representative ``node``, the nodes' candidate buckets, and a verifier."""
    summarize = chunked_udf(partial(_summarize, similarity), _SUMMARY_SCHEMA)
    rows = docs.select(col("doc_id").cast("bigint"), "text")
    summaries = materialize(
        with_struct_fields(rows, summarize(valid_text())).drop("text"), "sketches"
    )
    distinct_sets = (
        summaries.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id").alias("node"))
    )
    membership = join_many_to_one(
        summaries.select("doc_id", *_SET_KEY), distinct_sets, _SET_KEY
    )
    membership = materialize(
        membership.select("doc_id", "n_shingles", "node"), "classes"
    )

    def explode_sketches(nodes: DataFrame, *fields: str) -> DataFrame:
        node_summaries = summaries.withColumnRenamed("doc_id", "node").join(
            nodes, "node", "left_semi"
        )
        return node_summaries.select(
            "node", "n_shingles", inline(arrays_zip("band", *fields))
        )

    representatives = membership.filter("doc_id = node").select("node")
    assignments = _assign_candidate_buckets(
        docs, similarity, explode_sketches(representatives, "spare")
    )
    candidate_nodes = broadcast_if_small(assignments.select("node"))
    candidate_sketches = explode_sketches(candidate_nodes, "resident", "bits").join(
        assignments, ["node", "band"]
    )
    sketch_struct = struct("n_shingles", "resident", "bits").alias("trait")
    bucket_members = materialize(
        candidate_sketches.select("bucket", "node", sketch_struct), "members"
    )
    texts = select_non_null_texts(docs).withColumnRenamed("doc_id", "node")
    texts = materialize(texts.join(candidate_nodes, "node", "left_semi"), "texts")
    return membership, bucket_members, partial(_verify_pairs, similarity, texts)


def _summarize(similarity: Similarity, texts: pa.Array) -> pa.Array:
    shingles, offsets = similarity.shingle_sets(texts)
    sketches = similarity.sketches(shingles, offsets)
    sketch_offsets = sketches.owner.searchsorted(np.arange(len(offsets)))
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=item_sums(shingles, offsets).view(np.int64),
        second_digest=item_sums(mix64(shingles), offsets).view(np.int64),
        band=to_list_array(sketches.band, sketch_offsets),
        resident=to_list_array(sketches.resident, sketch_offsets),
        spare=to_list_array(sketches.spare, sketch_offsets),
        bits=to_list_array(sketches.bits, sketch_offsets),
    )


def _assign_candidate_buckets(
    docs: DataFrame, similarity: Similarity, sketches: DataFrame
) -> DataFrame:
    """Assign each ``node`` and ``band`` to buckets with the nodes that share its block keys.

    This is prefix filtering: all sketches rank their blocks in the same order, rarest first. Only
    differing blocks precede the first block that two similar sketches share, so neither drops it as
    ``spare``. Near duplicates share many blocks, so blocks with the same minimum node are merged
    into one ``bucket``.
    """
    num_buckets = get_num_buckets(docs.sparkSession)

    def pack_block_keys(texts: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        batch_sketches = similarity.sketches(*similarity.shingle_sets(texts))
        key_doc_ids = np.repeat(
            doc_ids.to_numpy()[batch_sketches.owner], np.diff(batch_sketches.key_bounds)
        )
        return pack_keys(batch_sketches.keys, key_doc_ids, num_buckets)

    shared_keys = find_shared_key_holders(
        map_chunks(select_ordered_texts(docs), pack_block_keys, PACKED_KEYS_SCHEMA),
        num_buckets,
    )
    join_condition = expr("holder = node AND key & 1 = band & 1")
    blocks = (
        shared_keys.join(sketches, join_condition)
        .select("key", "node", "band", "spare")
        .distinct()
    )
    blocks = materialize(blocks, "blocks")

    key_stats = blocks.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("node").alias("least")
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "key"
    )
    assignments = (
        join_many_to_one(blocks, key_stats.filter("holders > 1"), ["key"], "inner")
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank > spare")
        .select("node", "band", xxhash64("least", "band").alias("bucket"))
    )
    return materialize(assignments.distinct(), "meetings")


def _is_candidate_pair(similarity: Similarity, one: Column, other: Column) -> Column:
    """Check the size and Hamming distance bounds. A pair can pass only in its larger set's band."""
    (numerator, denominator), sizes = similarity.ratio, (
        one["n_shingles"],
        other["n_shingles"],
    )
    diff_counts = zip_with(
        one["bits"], other["bits"], lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(
        diff_counts, lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return (
        (one["resident"] | other["resident"])
        & (denominator * least(*sizes) >= numerator * greatest(*sizes))
        & (
            hamming_distance * (denominator + numerator)
            <= sum(sizes) * (denominator - numerator)
        )
    )


def _verify_pairs(
    similarity: Similarity, texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    numerator, denominator = similarity.ratio

    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        shingles, offsets = similarity.shingle_sets(
            pa.concat_arrays([left_texts, right_texts])
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        results = []
        for left, right in zip(shingle_sets, shingle_sets[len(left_texts) :]):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            results.append(
                denominator * overlap
                >= numerator * (len(left) + len(right) - overlap)
                > 0
            )
        return pa.array(results, pa.bool_())

    is_similar = chunked_udf(are_similar, "boolean", 1 << 20)("text", "other_text")
    return join_pair_attributes(pairs, texts).filter(is_similar).select("node", "other")
