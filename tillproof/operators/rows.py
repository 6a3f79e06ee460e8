"""Helpers to deduplicate, union and split DataFrames."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def keep_min_by(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window: with partial aggregation, each task shuffles only one
    row per key, however skewed the key is. Each column is aggregated separately, which lets Spark
    prune unused columns.
    """
    return _deduplicate_by(df, keys, order_by, "min_by")


def keep_max_by(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key; see ``keep_min_by``."""
    return _deduplicate_by(df, keys, order_by, "max_by")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark re-analyzes both sides of every union, so a balanced tree is much cheaper than a chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def split_at(
    df: DataFrame, column: str, boundaries: Iterable[Column]
) -> list[DataFrame]:
    """Split rows at ascending boundaries of a non-null column. Lower bounds are inclusive."""
    conditions = [
        lit(True),
        *(col(column) >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(conditions)
    ]


def _deduplicate_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    order_expr = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_columns = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(expr(f"{agg_func}(`{c}`, {order_expr}) AS `{c}`") for c in value_columns)
    )
