"""Sales reports built from the deduplicated lines."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators import sales_reports
from tillproof.plans.results import store_by_day
from tillproof.queries.common import lines, resolve_output_dir, table
from tillproof.scope import FULL_SCOPE, Scope


def units_sold_aggregate(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write daily units sold and net sales per store and item, and return the table."""
    rates = table(spark, data_dir, "currency_rates")
    daily_sales = sales_reports.units_sold(lines(spark, data_dir, scope), rates)
    return store_by_day(
        daily_sales, resolve_output_dir(spark, out_dir, "units_sold"), scope
    )


def day_part_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ticket counts and units sold by day part and standard sales channel."""
    lookups = (table(spark, data_dir, name) for name in ("day_parts", "sales_channels"))
    return sales_reports.aggregate_day_part_channel_sales(
        lines(spark, data_dir), *lookups
    )


def combo_component_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combo components sold with each main item and their attach rates."""
    return sales_reports.combo_mix(lines(spark, data_dir))


def correction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each refund and re-entered ticket back to its original sale."""
    return sales_reports.trace_correction_chains(lines(spark, data_dir))
