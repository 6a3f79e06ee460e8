"""Queries for the validation dashboard's pages, charts and lists."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.keys import BRAND_DAY_KEY, RUN_KEY
from tillproof.operators import dashboard
from tillproof.operators.item_comparison import mismatches, with_match_status
from tillproof.queries.common import table
from tillproof.queries.logs import append_item_diffs, append_summary


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary page from a CSV log: each run's volume, coverage and status by date."""
    return dashboard.build_summary_page(append_summary(spark, data_dir))


def dashboard_day_detail(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Build the detail page from a CSV log: ranked items for one day, by default the latest."""
    return dashboard.build_detail_page(append_item_diffs(spark, data_dir), day)


def daily_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count per logged day."""
    return dashboard.build_volume_series(table(spark, data_dir, "summary_log"))


def item_coverage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate and baseline item counts per logged day."""
    return dashboard.build_coverage_series(table(spark, data_dir, "summary_log"))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's row and item counts, diff percentage (two decimals) and status."""
    return dashboard.build_daily_report(table(spark, data_dir, "summary_log"))


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each logged run's diff percentage and status from its item counts."""
    runs_with_status = with_match_status(table(spark, data_dir, "summary_log"))
    return runs_with_status.select(
        *RUN_KEY, "baseline_items", "diff_item_count", "diff_percent", "status"
    )


def logs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item log sorted by date, with row numbers per brand."""
    items = table(spark, data_dir, "item_diff_log")
    return dashboard.sort_by_date(
        items, *(name for name in items.columns if name not in RUN_KEY)
    )


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's logged days, numbered latest first."""
    return log_day_totals(spark, data_dir).select(*BRAND_DAY_KEY, "day_no")


def day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item row and mismatch counts for each logged day."""
    return dashboard.compute_day_totals(table(spark, data_dir, "item_diff_log"))


def log_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's logged days, numbered latest first, with item row and mismatch counts."""
    return dashboard.day_list(table(spark, data_dir, "item_diff_log"))


def day_detail(spark: SparkSession, data_dir: str, day: str = "20251018") -> DataFrame:
    """Return the logged item rows for the given day."""
    return dashboard.chosen_day(table(spark, data_dir, "item_diff_log"), day)


def latest_day_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged item rows for each brand's latest day."""
    return dashboard.chosen_day(table(spark, data_dir, "item_diff_log"))


def ranked_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged item rows, including matches, by signed difference within each brand-day."""
    return dashboard.rank_by_diff(table(spark, data_dir, "item_diff_log"))


def ranked_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged mismatches by signed difference within each brand-day."""
    return dashboard.rank_by_diff(mismatches(table(spark, data_dir, "item_diff_log")))
