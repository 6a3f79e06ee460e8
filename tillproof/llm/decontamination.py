"""Detect benchmark items in documents using greedy string tiling (Wise, 1993).

A seed is a word n-gram of the minimum tile length. Documents are joined to items on seeds, after a
bit filter discards most non-matching seeds. Pairs whose shared seeds could cover enough of the item
are then tiled by repeatedly marking the longest common run of unmarked words. Tiles can appear in
any order, so an item is detected even if its sentences were reordered.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tillproof.llm.arrays import parent_indices, rolling_hashes, run_start_mask
from tillproof.llm.columns import select_non_null_texts, valid_text
from tillproof.llm.lookups import broadcast_if_small, exclude_ids
from tillproof.llm.tasks import chunked_udf, map_chunks
from tillproof.llm.words import split_words
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

_FILTER_BITS = 26
# Seeds shared by more than this many items are treated as template text.
_MAX_ITEMS_PER_SEED = 32
_TILE = pa.struct({name: pa.int64() for name in ("item_start", "doc_start", "length")})


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_coverage`` of the item.

    The result includes ``coverage``, the fraction of the item's words covered, and ``tiles`` as
    word positions. Words are compared by their lowercased letters and digits. Rows in either table
    with a null ID or fewer than ``min_tile`` words never match. Results are deduplicated.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "tiles need a word or more, and the coverage must be above 0 and up to 1"
        )
    items = (
        benchmark.select(valid_text().alias("item_text"), "item_id").dropna().distinct()
    )
    items = items.withColumn("item", xxhash64("item_text"))
    texts = select_non_null_texts(docs)
    seeds = materialize(_build_item_seeds(items, min_tile, min_coverage), "seeds")
    candidates = materialize(_find_candidates(texts, seeds, min_tile), "candidates")

    tile_udf = chunked_udf(
        partial(_tile_pairs, min_tile),
        "array<struct<item_start:bigint,doc_start:bigint,length:bigint>>",
    )
    pairs = texts.join(broadcast_if_small(candidates), "doc_id").join(items, "item")
    tiled = pairs.select(
        "doc_id", "item_id", "n_words", tile_udf("text", "item_text").alias("tiles")
    )
    covered_count = aggregate("tiles", lit(0.0), lambda acc, tile: acc + tile["length"])
    return (
        materialize(tiled, "tiles")
        .select(
            "doc_id",
            "item_id",
            (covered_count / col("n_words")).alias("coverage"),
            "tiles",
        )
        .filter(col("coverage") >= min_coverage)
        .distinct()
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_matches``, leaving the columns unchanged."""
    return exclude_ids(
        docs, find_benchmark_matches(docs, benchmark, min_tile, min_coverage)
    )


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of word hashes and return (item start, document start, length) tuples.

    The longest common run of unmarked words is found by binary search with rolling Karp-Rabin
    hashes, which stays near linear however often a word repeats. Ties are broken by the leftmost
    position in the item, then the leftmost position in the document.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.isin(doc, item)
    tiles = []

    def index_runs(length: int) -> tuple[dict[int, deque[int]], dict[int, deque[int]]]:
        return _index_unmarked_runs(item, item_unmarked, length), _index_unmarked_runs(
            doc, doc_unmarked, length
        )

    def has_no_match(length: int) -> bool:
        item_runs, doc_runs = index_runs(length)
        return item_runs.keys().isdisjoint(doc_runs)

    lengths = range(min_tile, min(len(item), len(doc)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        lengths, length = lengths[:-1], lengths[-1]
        item_runs, doc_runs = index_runs(length)
        for item_start, key in sorted(
            (item_start, key) for key in item_runs for item_start in item_runs[key]
        ):
            item_span = slice(item_start, item_start + length)
            doc_starts = doc_runs.get(key)
            while doc_starts and item_unmarked[item_span].all():
                doc_start = doc_starts.popleft()
                doc_span = slice(doc_start, doc_start + length)
                if doc_unmarked[doc_span].all() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_unmarked[item_span] = doc_unmarked[doc_span] = False
                    tiles.append((item_start, doc_start, length))
    return tiles


def _index_unmarked_runs(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> dict[int, deque[int]]:
    """Map the hash of each run of ``length`` unmarked words to its start positions."""
    prefix_sums = np.concatenate([[0], np.cumsum(unmarked)])
    starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
    runs = defaultdict(deque)
    for key, start in zip(
        rolling_hashes(words, starts, starts + length).tolist(), starts.tolist()
    ):
        runs[key].append(start)
    return runs


def _tile_pairs(min_tile: int, docs: pa.Array, items: pa.Array) -> pa.Array:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts).folded()
        return np.split(words.hashes(), words.bounds[1:-1])

    tiles = map(
        partial(greedy_tiles, min_tile=min_tile), hash_words(items), hash_words(docs)
    )
    return pa.array(tiles, pa.list_(_TILE))


def _build_item_seeds(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds, the ``words`` they cover and the word count ``needed`` to match.

    Template seeds would join every document containing the template to every item using it. Unless
    they can produce a match on their own, they are dropped and their words are assumed covered.
    """

    def extract_seeds(texts: pa.Array, item: pa.Array) -> pa.RecordBatch:
        words = split_words(texts).folded()
        starts, bounds = words.windows(min_tile)
        text_indices = parent_indices(bounds)
        seeds = rolling_hashes(words.hashes(), starts, starts + min_tile).view(np.int64)
        columns = [
            item.take(text_indices),
            np.diff(words.bounds)[text_indices],
            seeds,
            starts - words.bounds[text_indices],
        ]
        return pa.record_batch(columns, ["item", "n_words", "seed", "start"])

    schema = "item bigint, n_words bigint, seed bigint, start bigint"
    covered_positions = sequence("start", col("start") + min_tile - 1)
    seeds = (
        map_chunks(items.select("item_text", "item").distinct(), extract_seeds, schema)
        .groupBy("item", "n_words", "seed")
        .agg(array_distinct(flatten(collect_list(covered_positions))).alias("words"))
    )
    template_flags = seeds.groupBy("seed").agg(
        (count("*") > _MAX_ITEMS_PER_SEED).alias("template")
    )
    template_words = collect_list(when(col("template"), col("words")))
    template_word_count = size(
        array_distinct(flatten(template_words.over(Window.partitionBy("item"))))
    )
    required_count = ceil(col("n_words") * min_coverage - 1e-9)
    seeds = join_many_to_one(seeds, template_flags, ["seed"]).withColumn(
        "rest", required_count - template_word_count
    )
    required_count = (
        when(col("rest") > 0, col("rest")).otherwise(required_count).alias("needed")
    )
    filtered_seeds = seeds.filter("NOT template OR rest <= 0")
    return filtered_seeds.select("item", "n_words", "seed", "words", required_count)


def _find_candidates(texts: DataFrame, seeds: DataFrame, min_tile: int) -> DataFrame:
    """Return document-item pairs with enough seed coverage, an upper bound on tile coverage."""
    bit_filter = texts.sparkSession.sparkContext.broadcast(_build_bit_filter(seeds))

    def extract_candidate_seeds(chunk: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        words = split_words(chunk).folded()
        starts, bounds = words.windows(min_tile)
        hashes = rolling_hashes(words.hashes(), starts, starts + min_tile)
        slots = (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
        hits = np.flatnonzero(bit_filter.value[slots >> 6] >> (slots & 63) & 1)
        hits = hits[np.argsort(hashes[hits], kind="stable")]
        text_indices = bounds.searchsorted(hits, "right") - 1
        hashes = hashes[hits].view(np.int64)
        is_first = run_start_mask(text_indices, hashes)
        return pa.record_batch(
            {"doc_id": doc_ids.take(text_indices[is_first]), "seed": hashes[is_first]}
        )

    shared_seeds = map_chunks(
        texts, extract_candidate_seeds, "doc_id bigint, seed bigint"
    ).join(seeds, "seed")
    covered_count = size(array_distinct(flatten(collect_list("words")))).alias(
        "covered"
    )
    pairs = shared_seeds.groupBy("doc_id", "item", "n_words", "needed").agg(
        covered_count
    )
    return pairs.filter("covered >= needed").select("doc_id", "item", "n_words")


def _build_bit_filter(seeds: DataFrame) -> np.ndarray:
    """Build a bitset indexed by each seed's top bits. It takes 8 MB regardless of benchmark size."""
    slots = seeds.select(shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("slot"))
    bitmasks = slots.groupBy(shiftright("slot", 6)).agg(
        expr("bit_or(1L << int(slot & 63))")
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bit_filter = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bit_filter[indices] = values
    return bit_filter
