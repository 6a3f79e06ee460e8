"""Connected components of similar nodes, given that every similar pair shares a bucket.

Comparing all pairs in a bucket would be quadratic for a large group of near-duplicates. Instead,
each bucket's members are first compared with one pivot, which connects most of such a group in
linear time; oversized buckets get new pivots until progress stalls. Only members still in different
components are then compared pairwise. This finds every link that could merge two components and
skips comparisons within a component. Ruling out links among many members of one bucket is still
quadratic, so that work is split into tiles and candidate pairs are filtered before being shuffled.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillproof.operators.graphs import find_connected_components
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

# A bucket is oversized if more than this many members are outside its largest component.
_MAX_OUTSIDERS = 64
# The final pairwise comparison is split into tiles of about this many members per side.
_TILE_MEMBERS = 256

CandidateFilter = Callable[[Column, Column], Column]
Verifier = Callable[[DataFrame], DataFrame]


def connect_buckets(
    members: DataFrame, may_link: CandidateFilter, verify: Verifier
) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``least``, which itself gets no row.

    ``members`` is a materialised table of ``bucket``, ``node`` and ``trait`` (e.g. a sketch). Two
    nodes in a bucket are linked if their traits pass ``may_link``, which is evaluated in the join,
    and their (``node``, ``other``) row then passes ``verify``.
    """
    find_links = partial(_filter_and_verify, may_link, verify)

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        new_links = materialize(find_links(pairs), "links")
        known_links = components.withColumnRenamed("least", "other")
        return (
            components
            if new_links.isEmpty()
            else find_connected_components(known_links.unionByName(new_links))
        )

    singletons = members.withColumn("component", col("node"))
    components = find_connected_components(
        find_links(_pair_with_pivots(singletons, singletons, col("node")))
    )
    prev_candidate_count = float("inf")
    for attempt in count():
        unresolved = materialize(
            _multi_component_buckets(members, components), "buckets"
        )
        oversized = unresolved.filter(col("outsiders") > _MAX_OUTSIDERS)
        pivot_candidates = oversized.filter("component <> main")
        candidate_count = pivot_candidates.count()
        if not 0 < candidate_count < 0.9 * prev_candidate_count:
            return merge_components(components, _pair_across_components(unresolved))
        pairs = _pair_with_pivots(
            oversized, pivot_candidates, xxhash64("node", lit(attempt))
        )
        components, prev_candidate_count = (
            merge_components(components, pairs),
            candidate_count,
        )
        members = unresolved.select(*members.columns)


def find_all_links(
    members: DataFrame, may_link: CandidateFilter, verify: Verifier
) -> DataFrame:
    """Return all distinct links ``connect_buckets`` would accept, with the smaller id as ``node``."""
    empty_components = members.selectExpr("node", "node AS least").limit(0)
    links = _filter_and_verify(
        may_link,
        verify,
        _pair_across_components(_multi_component_buckets(members, empty_components)),
    )
    endpoint_exprs = "least(node, other) AS node", "greatest(node, other) AS other"
    return links.selectExpr(*endpoint_exprs).distinct()


def _filter_and_verify(
    may_link: CandidateFilter, verify: Verifier, pairs: DataFrame
) -> DataFrame:
    candidates = pairs.filter(may_link(col("trait"), col("other_trait")))
    return verify(candidates.select("node", "other").distinct())


def _pair_with_pivots(
    members: DataFrame, pivot_candidates: DataFrame, sort_key: Column
) -> DataFrame:
    """Pair each bucket's first pivot candidate by ``sort_key`` with members of other components."""
    pivot = min_by(struct("node", "trait", "component"), sort_key).alias("pivot")
    paired = join_many_to_one(
        members, pivot_candidates.groupBy("bucket").agg(pivot), ["bucket"], "inner"
    )
    return paired.filter("component <> pivot.component").selectExpr(
        "node", "trait", "pivot.node AS other", "pivot.trait AS other_trait"
    )


def _multi_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the largest as ``main``."""
    with_components = members.join(components, "node", "left").select(
        *members.columns, coalesce("least", "node").alias("component")
    )
    bucket_stats = (
        with_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return join_many_to_one(
        with_components, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
    )


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's main component with members of the other components."""
    tile_rows, tile_cols = (
        ceil(col(name) / _TILE_MEMBERS) for name in ("outsiders", "members")
    )

    def assign_tiles(
        df: DataFrame,
        hashed_axis: tuple[str, Column],
        replicated_axis: tuple[str, Column],
    ) -> DataFrame:
        hashed_idx = pmod(xxhash64("node"), hashed_axis[1]).alias(hashed_axis[0])
        replicated_idx = explode(sequence(lit(0), replicated_axis[1] - 1)).alias(
            replicated_axis[0]
        )
        return df.select(
            "bucket", "node", "trait", "component", "main", hashed_idx, replicated_idx
        )

    left = assign_tiles(
        members.filter("component <> main"), ("row", tile_rows), ("column", tile_cols)
    )
    right = assign_tiles(members, ("column", tile_cols), ("row", tile_rows)).drop(
        "main"
    )
    renames = {"node": "other", "trait": "other_trait", "component": "theirs"}
    pairs = left.join(right.withColumnsRenamed(renames), ["bucket", "row", "column"])
    return pairs.filter("theirs = main OR theirs < component")
