"""Skew-tolerant many-to-one joins.

No broadcast is forced here. Spark broadcasts a side whose estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and uses a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_pair: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right``, which must have at most one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle. A side that was just aggregated by the join key reuses its partitioning, leaving the
    hot key in one task. Adding a hash of the key to the join condition forces a new shuffle on that
    side and gives both sides a cheap leading sort key.

    Null keys never match unless ``nulls_pair`` is set, which enables null-safe equality.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side, {right_types[key]} on the other"
            )

    key_aliases = {key: f"_partner_{key}" for key in keys}
    equality_op = "<=>" if nulls_pair else "="
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    key_conditions = (
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with sales volume.

    Spark estimates sizes from compressed files, which can make millions of narrow rows look small.
    """
    return df.hint("merge")
