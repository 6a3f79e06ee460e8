"""Exact and near-duplicate line removal across a corpus.

Lines are normalised to lowercase alphanumeric words, and exact duplicates are merged first. An
edit-similarity join with no false negatives then links the distinct lines, and only the first
occurrence in each connected component is kept.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillproof.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tillproof.llm.columns import select_non_null_texts, let, valid_text
from tillproof.llm.edit_join import BLOCK_CHARS, find_similar_links
from tillproof.llm.lookups import broadcast_if_small, join_lookup
from tillproof.llm.tasks import map_chunks
from tillproof.llm.words import normalize_texts, hash_strings
from tillproof.operators.graphs import find_connected_components
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

_LINES_SCHEMA = "doc_id bigint, line_no int, node bigint, length bigint"


def remove_duplicate_lines(
    docs: DataFrame, min_similarity: float = 0.85, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text`` and add ``removed_lines``.

    ``removed_lines`` lists the removed line numbers in ascending order. A text becomes empty if all
    its lines are removed. Rows with a null text or id keep their text unchanged.
    """
    duplicates = find_duplicate_lines(docs, min_similarity, block_chars)
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_set("line_no"))
    )
    joined, removed_col = join_lookup(docs, removed_by_doc)

    def join_remaining_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = let(split(valid_text(), "\n"), join_remaining_lines)
    return joined.withColumns(
        {
            "text": when(col(removed_col).isNull(), col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": coalesce(removed_col, array()),
        }
    ).drop(removed_col)


def find_duplicate_lines(
    docs: DataFrame, min_similarity: float = 0.85, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return each duplicate's ``doc_id`` and ``line_no``, with its group's first line as ``kept``.

    Lines are split on line feeds and numbered from 0. Occurrences are ordered by id, then line
    number, so duplicates within a document count too. Lines with no letters or digits are never
    duplicates. Similarity is 1 - edit distance / length of the longer normalised line.

    ``block_chars`` limits how much text each task indexes and does not affect the result.
    """
    if block_chars < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "blocks have a positive size, and the similarity is above 0 and up to 1"
        )
    texts = select_non_null_texts(docs)
    lines = materialize(map_chunks(texts, describe_lines, _LINES_SCHEMA), "lines")
    position = struct("doc_id", "line_no")

    lengths = lines.select("length")
    links = find_similar_links(
        texts.select("text"),
        _distinct_normalized_lines,
        lengths,
        min_similarity,
        block_chars,
    )
    components = find_connected_components(links)

    grouped = join_many_to_one(lines, broadcast_if_small(components), ["node"])
    grouped = grouped.select(
        "doc_id", "line_no", coalesce("least", "node").alias("component")
    )
    first_occurrences = grouped.groupBy("component").agg(
        F.min(position).alias("kept"), count("*").alias("n")
    )
    duplicate_groups = join_many_to_one(
        grouped, first_occurrences.filter("n > 1"), ["component"], "inner"
    )
    return duplicate_groups.filter(position != col("kept")).select(
        "doc_id", "line_no", "kept"
    )


def describe_lines(texts: pa.Array, ids: pa.Array) -> pa.RecordBatch:
    """Return the position, hash and length of each non-empty normalised line."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    normalized = normalize_texts(lines.flatten())
    lengths = pc.utf8_length(normalized).to_numpy().astype(np.int64)
    non_empty_idx = np.flatnonzero(lengths)
    return pa.record_batch(
        {
            "doc_id": ids.take(
                parent_indices(lengths_to_offsets(line_counts))[non_empty_idx]
            ),
            "line_no": concat_ranges(0, line_counts)[non_empty_idx].astype(np.int32),
            "node": _hash_lines(normalized)[non_empty_idx],
            "length": lengths[non_empty_idx],
        }
    )


def _hash_lines(lines: pa.Array) -> np.ndarray:
    """Hash each normalised line to a signed 64-bit integer."""
    return hash_strings(lines).view(np.int64)


def _distinct_normalized_lines(texts: pa.Array) -> pa.RecordBatch:
    """Return each distinct line hash as ``node``, with its normalised, single-spaced ``line``."""
    lines = normalize_texts(pc.split_pattern(texts, "\n").flatten())
    non_empty_idx = np.flatnonzero(pc.binary_length(lines).to_numpy())
    nodes, first_idx = np.unique(_hash_lines(lines)[non_empty_idx], return_index=True)
    return pa.record_batch(
        {"node": nodes, "line": lines.take(non_empty_idx[first_idx])}
    )
