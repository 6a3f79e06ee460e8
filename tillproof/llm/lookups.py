"""Helpers for joining documents or candidate pairs to lookup tables keyed by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillproof.llm.columns import temp_column_name
from tillproof.sources.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised numeric table if its row count allows.

    Broadcasting avoids shuffling the texts it is joined to. Larger tables are returned unchanged.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a two-column lookup table (unique id, value) on ``doc_id``.

    Returns the joined DataFrame and the value column's name, which doesn't collide with ``docs``.
    """
    key_col = temp_column_name("id")
    value_col = temp_column_name("value")
    joined = docs.join(
        lookup.toDF(key_col, value_col), col("doc_id") == col(key_col), "left"
    )
    return joined.drop(key_col), value_col


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving the schema."""
    key_col = temp_column_name("id")
    ids = materialize(excluded.select(col("doc_id").alias(key_col)), "unwanted")
    return docs.join(
        broadcast_if_small(ids), col("doc_id") == col(key_col), "left_anti"
    )


def join_pair_attributes(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join each pair to the attributes of ``node``, and to those of ``other`` as ``other_<name>``."""
    renames = {name: f"other_{name}" for name in node_attributes.columns}
    other_attributes = node_attributes.withColumnsRenamed(renames | {"node": "other"})
    return pairs.join(node_attributes, "node").join(other_attributes, "other")
