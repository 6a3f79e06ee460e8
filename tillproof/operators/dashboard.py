"""Tables for the validation dashboard, each derived from the summary log or the item log.

The logs are not cleaned: reruns, duplicate rows and invalid dates are all preserved.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from tillproof.functions.amounts import total
from tillproof.functions.verdicts import match_status, rounded_percent
from tillproof.keys import BRAND_DAY_KEY, RUN_KEY
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.joins import join_many_to_one
from tillproof.schemas import ITEM_METRICS, SUMMARY_METRICS
from tillproof.scope import Scope
from tillproof.sources.scratch import materialize

ITEM_COLUMNS = (*RUN_KEY, "detail_item_code", "baseline_qty", "candidate_qty", "diff")


def sort_by_date(log: DataFrame, *then_by: str) -> DataFrame:
    """Sort either log by brand, day and run, adding a ``row_no`` within each brand."""

    def add_row_numbers(df: DataFrame, groups: GroupStrategy) -> DataFrame:
        ordered = groups.with_order(
            df, ["brand"], ["date_skey", "run_id", *then_by], "_order"
        )
        with_ones = ordered.withColumn("row_no", lit(1))
        return groups.accumulate(with_ones, ["brand"], ["_order"], row_no=F.sum).drop(
            "_order"
        )

    return apply_per_group(log, ["brand"], add_row_numbers).orderBy("brand", "row_no")


def build_summary_page(summaries: DataFrame) -> DataFrame:
    """Return each run's volume, item coverage and match status, in date order."""
    return sort_by_date(summaries).select(
        "run_id",
        *BRAND_DAY_KEY,
        "row_no",
        "final_rows",
        *SUMMARY_METRICS,
        match_status("diff_item_count").alias("status"),
    )


def build_volume_series(summaries: DataFrame) -> DataFrame:
    """Build the chart series of daily fact table row counts."""
    return summaries.select(*RUN_KEY, "final_rows").orderBy(*RUN_KEY)


def build_coverage_series(summaries: DataFrame) -> DataFrame:
    """Build the chart series of daily candidate and baseline item counts."""
    return summaries.select(*RUN_KEY, "candidate_items", "baseline_items").orderBy(
        *RUN_KEY
    )


def build_daily_report(
    summaries: DataFrame, keys: tuple[str, ...] = RUN_KEY
) -> DataFrame:
    """Return each run's key metrics, with ``diff_percent`` rounded to two decimal places."""
    percent = rounded_percent("diff_item_count", "baseline_items")
    if "status" not in summaries.columns:
        summaries = summaries.withColumn("status", match_status("diff_item_count"))
    return summaries.select(
        *keys,
        "input_rows",
        "final_rows",
        *ITEM_METRICS,
        when(col("diff_item_count").isNotNull(), percent).alias("diff_percent"),
        "status",
    )


def compute_day_totals(items: DataFrame) -> DataFrame:
    """Count runs, item rows and mismatches per brand-day, and sum the absolute differences."""
    return items.groupBy(*BRAND_DAY_KEY).agg(
        count_distinct("run_id").alias("run_count"),
        count("*").alias("total_items"),
        count_if(col("diff") != 0).alias("total_diff_items"),
        total(F.abs("diff")).alias("abs_diff"),
    )


def day_list(items: DataFrame) -> DataFrame:
    """List the selectable days with totals, numbered latest first per brand as ``day_no``."""
    latest_first = Window.partitionBy("brand").orderBy(desc("date_skey"))
    totals = compute_day_totals(items)
    return totals.select(
        *BRAND_DAY_KEY,
        row_number().over(latest_first).cast("bigint").alias("day_no"),
        *(name for name in totals.columns if name not in BRAND_DAY_KEY),
    )


def chosen_day(items: DataFrame, day: str | int | None = None) -> DataFrame:
    """Filter item rows to ``day``, defaulting to each brand's latest day."""
    if day is not None:
        return Scope.day(day).select(items)
    latest_days = items.groupBy("brand").agg(F.max("date_skey").alias("date_skey"))
    return join_many_to_one(
        items, materialize(latest_days, "newest-days"), BRAND_DAY_KEY, "left_semi"
    )


def rank_by_diff(items: DataFrame) -> DataFrame:
    """Add ``diff_rank``, ranking items within each brand-day by descending signed difference."""

    def add_rank(df: DataFrame, groups: GroupStrategy) -> DataFrame:
        return groups.with_rank(df, BRAND_DAY_KEY, "diff", "diff_rank")

    return apply_per_group(items.select(*ITEM_COLUMNS), BRAND_DAY_KEY, add_rank)


def build_detail_page(items: DataFrame, day: str | int | None = None) -> DataFrame:
    """Return one day's items ordered by signed difference, with the day's totals on each row."""
    day_items = materialize(chosen_day(items, day), "chosen-day")
    totals = compute_day_totals(day_items).select(
        *BRAND_DAY_KEY, "total_items", "total_diff_items"
    )
    ranked = rank_by_diff(day_items).withColumn("status", match_status("diff"))
    return join_many_to_one(ranked, totals, BRAND_DAY_KEY).orderBy(
        "brand", "diff_rank", "detail_item_code"
    )
