"""Detect duplicate line keys, allocate their amounts without double counting, and deduplicate.

The steps are defined in pipeline order. Only lines with a duplicate key go through allocation;
unique lines, the vast majority, bypass it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, greatest, lit, min_by, when

from tillproof.functions.amounts import zero_if_null, prorate
from tillproof.keys import LINE_COLUMNS, LINE_KEY, LINE_ITEM_KEY
from tillproof.operators.groups import SKEW_SAFE_STRATEGY, GroupStrategy
from tillproof.schemas import AMOUNT


class Branches(NamedTuple):
    """Lines split by whether their line key is unique or duplicated."""

    unique: DataFrame
    duplicate: DataFrame


class _AllocationSpec(NamedTuple):
    """An amount column to allocate across a line key's rows, and its output columns."""

    amount: str
    ratio: str
    allocated: str

    @property
    def total(self) -> str:
        """Name of the temporary column that holds the amount's sum per line key."""
        return f"_total_{self.amount}"

    def fraction(self) -> tuple[Column, Column]:
        """Return the ratio's numerator and denominator, using equal weights if the total is zero."""
        key_total = col(self.total)
        return (
            when(key_total != 0, zero_if_null(self.amount)).otherwise(1),
            when(key_total != 0, key_total).otherwise(col("key_rows")),
        )


_ALLOCATION_SPECS = (
    _AllocationSpec("orig_sales_amt", "ratio_amount", "allocated_sales_amt"),
    _AllocationSpec("disc_amt", "ratio_discount", "allocated_disc_amt"),
)

# Columns summed from surplus duplicates into the retained line. Quantity is never summed.
_CONSOLIDATED_COLUMNS = (
    "ratio_amount",
    "ratio_discount",
    "allocated_sales_amt",
    "allocated_disc_amt",
)


def mark_duplicates(
    lines: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Add ``key_rows`` and ``is_duplicate``, which flags every row of a duplicated line key."""
    counted = groups.with_totals(lines, LINE_KEY, key_rows=count("*"))
    return counted.withColumn("is_duplicate", col("key_rows") > 1)


def split_branches(marked: DataFrame) -> Branches:
    """Split marked lines into unique and duplicate branches without dropping any rows."""
    return Branches(
        marked.filter(~col("is_duplicate")), marked.filter(col("is_duplicate"))
    )


def with_ratios(
    duplicates: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Add each row's share of its line key's sales amount and of its discount."""
    totals = {
        spec.total: F.sum(zero_if_null(spec.amount)) for spec in _ALLOCATION_SPECS
    }
    ratios = {}
    for spec in _ALLOCATION_SPECS:
        numerator, denominator = spec.fraction()
        ratios[spec.ratio] = numerator.cast("double") / denominator.cast("double")
    return groups.with_totals(duplicates, LINE_KEY, **totals).withColumns(ratios)


def with_allocations(
    ratios: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Prorate the amounts of each line key's first row (by ``sync_id``) across all of its rows.

    The first row absorbs the rounding remainder, so allocations sum exactly to its amounts.
    ``_copy_order`` is retained so later steps break ties between exact duplicates consistently.
    """
    first_row_aggs = {"_first_copy": F.min("_copy_order")}
    shares = {}
    share_totals = {}
    allocations = {}
    is_first = col("_copy_order") == col("_first_copy")
    for spec in _ALLOCATION_SPECS:
        first_col, share_col, others_col = (
            f"_{prefix}_{spec.amount}" for prefix in ("first", "share", "others")
        )
        first_row_aggs[first_col] = min_by(zero_if_null(spec.amount), "sync_id")
        shares[share_col] = when(is_first, 0).otherwise(
            prorate(first_col, *spec.fraction())
        )
        share_totals[others_col] = F.sum(share_col)
        remainder = (col(first_col) - col(others_col)).try_cast(AMOUNT)
        allocations[spec.allocated] = when(is_first, remainder).otherwise(
            col(share_col)
        )

    ordered = groups.with_order(ratios, LINE_KEY, ["sync_id"], "_copy_order")
    prorated = groups.with_totals(ordered, LINE_KEY, **first_row_aggs).withColumns(
        shares
    )
    allocated = groups.with_totals(prorated, LINE_KEY, **share_totals).withColumns(
        allocations
    )
    return allocated.drop(
        *first_row_aggs,
        *shares,
        *share_totals,
        *(spec.total for spec in _ALLOCATION_SPECS),
    )


def with_copy_numbers(
    allocated: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Add ``copy_no``, the 1-based row number of each allocated row within its line key."""
    initialized = allocated.withColumn("copy_no", lit(1))
    return groups.accumulate(
        initialized, LINE_KEY, ["_copy_order"], copy_no=F.sum
    ).drop("_copy_order")


def finalize_duplicates(
    allocated: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Set the detail item amounts from the allocations and drop the temporary columns.

    Ratios and allocations are summed into each item's first row. Later duplicates are set to 0
    and flagged ``is_surplus``, so dropping them preserves the totals.
    """
    sums = {f"_sum_{name}": F.sum(name) for name in _CONSOLIDATED_COLUMNS}
    per_item = groups.with_totals(
        allocated, LINE_ITEM_KEY, _first_copy=F.min("_copy_order"), **sums
    )
    is_surplus = col("_copy_order") != col("_first_copy")
    consolidated = per_item.withColumns(
        {
            "is_surplus": is_surplus,
            **{
                name: when(is_surplus, 0).otherwise(col(f"_sum_{name}"))
                for name in _CONSOLIDATED_COLUMNS
            },
        }
    )
    finalized = _with_detail_amounts(
        consolidated, "allocated_sales_amt", "allocated_disc_amt"
    )
    return finalized.drop(
        "_copy_order",
        "_first_copy",
        *sums,
        *(spec.allocated for spec in _ALLOCATION_SPECS),
    )


def merge_branches(unique: DataFrame, finalized: DataFrame) -> DataFrame:
    """Union the unique and finalized duplicate branches. Unique lines keep their full amounts."""
    finalized_unique = _with_detail_amounts(
        unique, "orig_sales_amt", "disc_amt"
    ).withColumns(
        {"ratio_amount": lit(1.0), "ratio_discount": lit(1.0), "is_surplus": lit(False)}
    )
    return finalized_unique.unionByName(finalized)


def drop_duplicate_copies(merged: DataFrame) -> DataFrame:
    """Keep one row per line key and item."""
    return merged.filter(~col("is_surplus"))


def summarize_duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines with a dropped-row count and a flag for conflicting values."""
    return (
        lines.groupBy(*LINE_COLUMNS, "detail_item_code")
        .agg(
            F.min("sync_id").alias("sync_id"),
            min_by("qty", "sync_id").alias("qty"),
            min_by("orig_sales_amt", "sync_id").alias("orig_sales_amt"),
            (count("*") - 1).alias("dropped_rows"),
            greatest(
                *map(_has_multiple_values, ("qty", "orig_sales_amt", "disc_amt"))
            ).alias("has_conflict"),
        )
        .select(
            "sync_id",
            *LINE_COLUMNS,
            "detail_item_code",
            "qty",
            "orig_sales_amt",
            "dropped_rows",
            "has_conflict",
        )
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that tests for multiple distinct values, counting null as a value."""
    partly_null = count(name).between(1, count("*") - 1)
    return partly_null | ~equal_null(F.min(name), F.max(name))


def _with_detail_amounts(
    lines: DataFrame, sales_col: str, discount_col: str
) -> DataFrame:
    """Add the detail item amounts in the POS currency, before and after discount."""
    return lines.withColumns(
        {
            "detail_item_orig_sales_amt": col(sales_col).try_cast(AMOUNT),
            "detail_item_sales_amt": (
                col(sales_col) - zero_if_null(discount_col)
            ).try_cast(AMOUNT),
        }
    )
