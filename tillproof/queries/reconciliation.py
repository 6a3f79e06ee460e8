"""Queries that reconcile the feed with the warehouse, over all history or within a scope."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.keys import ITEM_DAY_KEY, LINE_COLUMNS
from tillproof.operators import detail_comparison, estimates, item_comparison
from tillproof.operators.calendar import get_distinct_brands
from tillproof.operators.lines import deduplicate_lines
from tillproof.plans import repair
from tillproof.plans.results import store_by_day
from tillproof.queries.common import (
    load_lines_and_warehouse,
    lines,
    resolve_output_dir,
    table,
)
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.database import JdbcSource
from tillproof.sources.tables import ParquetFolder


def warehouse_item_totals(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    database: JdbcSource | None = None,
) -> DataFrame:
    """Return warehouse line counts and quantities per item and day, from `database` if given."""
    return (database or ParquetFolder(spark, data_dir)).warehouse_totals(scope)


def candidate_item_totals(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the deduplicated feed's line counts and quantities per item and day."""
    return item_comparison.compute_candidate_totals(
        deduplicate_lines(lines(spark, data_dir, scope))
    )


def reconcile_items(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare daily quantities per item and write the result partitioned by day."""
    comparison = _load_item_comparison(spark, data_dir, scope)
    return store_by_day(
        comparison, resolve_output_dir(spark, out_dir, "item_comparison"), scope
    )


def signed_item_diffs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the feed quantity minus the warehouse quantity per item and day."""
    return _load_item_comparison(spark, data_dir, scope).select(*ITEM_DAY_KEY, "diff")


def mismatched_items(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find items whose daily quantities differ between the feed and the warehouse."""
    return item_comparison.mismatches(_load_item_comparison(spark, data_dir, scope))


def item_counts(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count feed, warehouse and mismatched items per day."""
    return item_comparison.count_items(_load_item_comparison(spark, data_dir, scope))


def mismatch_rate(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each day's match status and mismatched items as a percentage of warehouse items."""
    return item_comparison.with_match_status(item_counts(spark, data_dir, scope))


def reconcile_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Roll up item mismatches by day, month and brand, with a grand total."""
    return item_comparison.roll_up(_load_item_comparison(spark, data_dir, scope))


def reconcile_store_amounts(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compare each store's daily sales and discounts between the feed and the warehouse."""
    return detail_comparison.compare_store_amounts(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def reconcile_tickets(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find tickets that differ between the feed and the warehouse or are missing from either."""
    return detail_comparison.differing_tickets(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def reconcile_lines(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find lines that are missing, duplicated in the warehouse or changed."""
    return detail_comparison.find_mismatched_lines(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def column_mismatch_rates(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute mismatch rates per day and column for lines in both the feed and the warehouse."""
    return detail_comparison.column_mismatch_rates(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def day_fingerprints(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute daily feed and warehouse fingerprints; matching days need no row-level check."""
    return detail_comparison.compute_day_fingerprints(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def reconcile_online_orders(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find completed online orders with a missing ticket or a mismatched amount."""
    # Read all days, since an order's latest update may have changed its date.
    orders = table(spark, data_dir, "online_orders", scope.all_days())
    return scope.select(
        detail_comparison.find_unreconciled_orders(
            orders, lines(spark, data_dir, scope)
        )
    )


def repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into a stored warehouse copy and return its rows with their repair actions."""
    feed, warehouse = load_lines_and_warehouse(spark, data_dir, scope)
    target_table = repair.get_warehouse_copy_table(
        spark, resolve_output_dir(spark, out_dir, "repaired_warehouse")
    )
    repair.copy_warehouse(warehouse, target_table, scope)
    repair.repair_warehouse(target_table, feed)
    value_columns = (*repair.REPAIRED_COLUMNS, "repair_action")
    return scope.select(target_table.read()).select(
        *LINE_COLUMNS, "detail_item_code", *value_columns
    )


def approx_distinct_coverage(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches; estimate distinct tickets and store-item pairs per day and overall."""
    sketches = estimates.daily_sketches(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )
    stored_sketches = store_by_day(
        sketches, resolve_output_dir(spark, out_dir, "daily_sketches"), scope
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_ticket_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate ticket value quantiles per store for the feed and the warehouse."""
    return estimates.estimate_ticket_value_quantiles(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def sampled_ticket_audit(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    fraction: float = 0.1,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a deterministic sample of tickets and estimate each brand's mismatch rate."""
    feed_and_warehouse = load_lines_and_warehouse(spark, data_dir, scope)
    sample = estimates.sample_tickets(*feed_and_warehouse, fraction)
    stored_sample = store_by_day(
        sample, resolve_output_dir(spark, out_dir, "ticket_sample"), scope
    )
    return estimates.estimate_mismatch_rate(
        stored_sample, get_distinct_brands(*feed_and_warehouse)
    )


def _load_item_comparison(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    feed, warehouse = load_lines_and_warehouse(spark, data_dir, scope)
    return item_comparison.compare_items(deduplicate_lines(feed), warehouse).drop(
        "candidate_rows"
    )
