"""Core reconciliation check: compare daily quantities per item between candidate and baseline.

The *candidate* is the new fact table and the *baseline* is the warehouse. Both are aggregated to
one row per item and day before the join, so best-selling items do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    grouping_id,
    isnotnull,
    lit,
)

from tillproof.functions.amounts import total
from tillproof.functions.columns import alias_columns
from tillproof.functions.dates import month_key
from tillproof.functions.verdicts import (
    guarded_percent,
    match_status,
    presence,
    signed_diff,
)
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY
from tillproof.schemas import TOTAL

_ROLLUP_LEVELS = {0b000: "day", 0b001: "month", 0b011: "brand", 0b111: "all"}


def compute_baseline_totals(
    warehouse: DataFrame, keys: Sequence[str] = ITEM_DAY_KEY, measure: str = "qty"
) -> DataFrame:
    """Return the warehouse row count and total per key. The total is null if all values are null."""
    return warehouse.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum(measure).cast(TOTAL).alias(f"baseline_{measure}"),
    )


def compute_candidate_totals(
    fact: DataFrame, keys: Sequence[str] = ITEM_DAY_KEY, measure: str = "qty"
) -> DataFrame:
    """Return the new fact's row count and total per key. The total is 0 if all values are null."""
    return fact.groupBy(*keys).agg(
        count("*").alias("line_count"), total(measure).alias(f"candidate_{measure}")
    )


def compare_items(
    fact: DataFrame,
    warehouse: DataFrame,
    keys: Sequence[str] = ITEM_DAY_KEY,
    measure: str = "qty",
) -> DataFrame:
    """Return both totals and their difference for every key on either side, including matches.

    ``candidate_rows`` is the number of fact rows in each total. Keys containing a null never match,
    because lines without an item code cannot be assumed to be the same item.
    """
    totals = compute_candidate_totals(fact, keys, measure), compute_baseline_totals(
        warehouse, keys, measure
    )
    return compare_totals(*totals, keys, measure)


def compare_totals(
    candidate: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = ITEM_DAY_KEY,
    measure: str = "qty",
) -> DataFrame:
    """Compare precomputed candidate and baseline totals; see ``compare_items``."""
    candidate_measure = f"candidate_{measure}"
    baseline_measure = f"baseline_{measure}"
    return (
        baseline.join(
            candidate.withColumnRenamed("line_count", "candidate_rows"),
            list(keys),
            "full",
        )
        .select(
            *keys,
            presence(isnotnull("candidate_rows"), isnotnull("line_count")).alias(
                "presence"
            ),
            "candidate_rows",
            baseline_measure,
            candidate_measure,
            signed_diff(candidate_measure, baseline_measure).alias("diff"),
        )
        .withColumn("status", match_status("diff"))
    )


def mismatches(items: DataFrame) -> DataFrame:
    """Return the compared or logged items with a non-zero ``diff``. No tolerance is applied."""
    return items.filter(col("diff") != 0)


def count_items(items: DataFrame, keys: Sequence[str] = BRAND_DAY_KEY) -> DataFrame:
    """Count the baseline, candidate and mismatched items per key (brand-day by default)."""
    return items.groupBy(*keys).agg(*alias_columns(item_metrics()))


def with_match_status(counts: DataFrame) -> DataFrame:
    """Add ``diff_percent`` and ``status`` to item counts.

    The status is based on the mismatch count, since the percent is 0 whenever the baseline is empty.
    """
    return counts.withColumns(
        {
            "diff_percent": guarded_percent("diff_item_count", "baseline_items"),
            "status": match_status("diff_item_count"),
        }
    )


def roll_up(items: DataFrame) -> DataFrame:
    """Roll up mismatch metrics to day, month, brand and overall level for sign-off."""
    metrics = item_metrics()
    aggregates = {
        "baseline_items": metrics["baseline_items"],
        "diff_item_count": metrics["diff_item_count"],
        "net_diff": total("diff"),
        "abs_diff": total(F.abs("diff")),
    }
    # Pre-aggregate by day, because a rollup replicates each input row once per level.
    daily_totals = items.groupBy(*BRAND_DAY_KEY).agg(*alias_columns(aggregates))
    level_map = create_map(
        *(lit(part) for entry in _ROLLUP_LEVELS.items() for part in entry)
    )
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in daily_totals.dtypes
        if name in aggregates
    )
    return (
        daily_totals.withColumn("month_key", month_key("date_skey"))
        .rollup("brand", "month_key", "date_skey")
        .agg(level_map[grouping_id().cast("int")].alias("rollup_level"), *sums)
        .select("rollup_level", "brand", "month_key", "date_skey", *aggregates)
        .withColumn(
            "diff_percent", guarded_percent("diff_item_count", "baseline_items")
        )
    )


def item_metrics() -> dict[str, Column]:
    """Return aggregate expressions that count baseline, candidate and mismatched items."""
    return {
        "baseline_items": count_if(col("presence") != "candidate_only"),
        "candidate_items": count_if(col("presence") != "baseline_only"),
        "diff_item_count": count_if(col("diff") != 0),
    }
