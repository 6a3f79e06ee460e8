"""Helpers for comparing the candidate and baseline facts by aggregating their union.

One aggregation over both sides replaces two aggregations and a full outer join. It needs a
single shuffle, treats null keys as equal, and pre-aggregates hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from tillproof.functions.amounts import total
from tillproof.operators.rows import union_all


def union_sides(candidate: DataFrame, baseline: DataFrame) -> DataFrame:
    """Union both sides, adding an ``is_candidate`` flag to distinguish them."""
    return union_all(
        [
            candidate.withColumn("is_candidate", lit(True)),
            baseline.withColumn("is_candidate", lit(False)),
        ]
    )


def side_name() -> Column:
    """Return a column that labels each row 'candidate' or 'baseline'."""
    return when(col("is_candidate"), "candidate").otherwise("baseline")


def candidate_col(col_name: str) -> Column:
    """Return the column's value for candidate rows and null for baseline rows."""
    return when(col("is_candidate"), col(col_name))


def baseline_col(col_name: str) -> Column:
    """Return the column's value for baseline rows and null for candidate rows."""
    return when(~col("is_candidate"), col(col_name))


def side_counts(suffix: str) -> Sequence[Column]:
    """Return row count aggregates named ``candidate_<suffix>`` and ``baseline_<suffix>``."""
    return (
        count_if("is_candidate").alias(f"candidate_{suffix}"),
        count_if(~col("is_candidate")).alias(f"baseline_{suffix}"),
    )


def side_totals(col_name: str, suffix: str) -> Sequence[Column]:
    """Return per-side sums of a column, defaulting to 0 and named as in ``side_counts``."""
    return (
        total(candidate_col(col_name)).alias(f"candidate_{suffix}"),
        total(baseline_col(col_name)).alias(f"baseline_{suffix}"),
    )


def sides_match(*suffixes: str) -> Column:
    """Check null-safe equality of every ``candidate_<suffix>`` and ``baseline_<suffix>`` pair."""
    return expr(
        " AND ".join(f"candidate_{suffix} <=> baseline_{suffix}" for suffix in suffixes)
    )
