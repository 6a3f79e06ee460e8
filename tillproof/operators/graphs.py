"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is materialized to scratch storage to truncate lineage. This keeps query plans small,
and losing an executor only reruns its tasks from the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from tillproof.functions.amounts import zero_if_null
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    Nodes are scoped by ``brand``. Root and depth are null if the path leads into a cycle.
    Each iteration doubles the length of unresolved paths (pointer jumping). Depths are contiguous,
    so if an iteration resolves no paths, all remaining paths lead into cycles.
    """
    initial_columns = {
        "root": col("parent"),
        "depth": lit(1).cast("bigint"),
        "ended": lit(False),
    }
    paths = materialize(edges.withColumns(initial_columns), "paths")
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        paths = materialize(_double_paths(paths), "paths")
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
    return paths.withColumns(
        {name: when(col("ended"), col(name)) for name in ("root", "depth")}
    ).drop("ended")


def find_connected_components(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Label each node with ``least``, the minimum node in its connected component.

    Edges are undirected (``node``, ``other``) pairs. The minimum node itself gets no output row.
    ``graph_keys``, such as brand, identify separate graphs. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond", which never add edges.
    """
    edges = materialize(
        _canonicalize_edges(edges.select(*graph_keys, "node", "other")), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "least")


def _double_paths(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        "brand",
        col("node").alias("root"),
        struct("root", "depth", "ended").alias("onward"),
    )
    extended = join_many_to_one(
        paths.filter(~col("ended")), ancestor_paths, ["brand", "root"]
    ).withColumns(
        {
            "root": coalesce("onward.root", "root"),
            "depth": col("depth") + zero_if_null("onward.depth"),
            "ended": coalesce("onward.ended", lit(True)),
        }
    )
    return paths.filter("ended").unionByName(extended.drop("onward"))


def _graph_key_columns(edges: DataFrame) -> list[str]:
    """Return the columns that identify which graph an edge belongs to."""
    return [name for name in edges.columns if name not in ("node", "other")]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    return (
        edges.filter("node <> other")
        .selectExpr(*_graph_key_columns(edges), *endpoints)
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*_graph_key_columns(edges), "node").agg(
        F.min("other").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_many_to_one(
        edges, min_neighbours, [*_graph_key_columns(edges), "other"]
    )
    return joined.select(
        *_graph_key_columns(edges), "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    graph_keys = _graph_key_columns(edges)
    joined = join_many_to_one(edges, _find_min_neighbours(edges), [*graph_keys, "node"])
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return joined.select(
        *graph_keys, source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    graph_keys = _graph_key_columns(edges)
    endpoints = edges.select(
        *graph_keys, posexplode(array("node", "other")).alias("end", "node")
    )
    aggregates = count("*").alias("edges"), F.min("end").alias("end")
    return (
        endpoints.groupBy(*graph_keys, "node")
        .agg(*aggregates)
        .filter("end = 0 AND edges > 1")
        .isEmpty()
    )
