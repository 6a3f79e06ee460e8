"""Data quality and completeness checks for the feed and its lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators import completeness, feed_quality, time_bands
from tillproof.plans.quarantine import Quarantine
from tillproof.queries.common import (
    load_lines_and_warehouse,
    lines,
    resolve_output_dir,
    table,
)
from tillproof.scope import parse_day


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid lines separately and return the rule violations."""
    return Quarantine(spark, resolve_output_dir(spark, out_dir, "quarantine")).screen(
        lines(spark, data_dir)
    )


def check_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date keys in the warehouse, online orders and both logs are valid dates."""
    table_names = ("warehouse_fact", "online_orders", "summary_log", "item_diff_log")
    return feed_quality.build_date_key_report(
        {name: table(spark, data_dir, name) for name in table_names}
    )


def feed_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's business days as date keys, calendar dates and ISO strings."""
    return feed_quality.build_date_key_report({"pos_lines": lines(spark, data_dir)})


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's string columns by day."""
    return feed_quality.profile_columns(table(spark, data_dir, "pos_lines"))


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys that would cause join fan-out."""
    lookups = {name: table(spark, data_dir, name) for name in feed_quality.LOOKUP_KEYS}
    return feed_quality.find_duplicate_lookup_keys(lookups)


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed codes with no match in their lookup table."""
    table_names = ("store_locations", "sales_channels", "currency_rates", "item_master")
    lookups = (table(spark, data_dir, name) for name in table_names)
    return feed_quality.find_lookup_misses(lines(spark, data_dir), *lookups)


def time_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the day parts and hour ranges, and count the affected lines."""
    band_tables = (
        table(spark, data_dir, name) for name in ("day_parts", "hour_ranges")
    )
    return time_bands.check_band_coverage(lines(spark, data_dir), *band_tables)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's distribution of line arrival lag in days."""
    return completeness.compute_arrival_lags(lines(spark, data_dir))


def silent_store_days(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20251020",
    last_day: str = "20251202",
) -> DataFrame:
    """Find days on which an open store has no lines in the feed, the warehouse or both."""
    stores = table(spark, data_dir, "store_locations")
    date_bounds = map(parse_day, (first_day, last_day))
    return completeness.find_missing_store_days(
        *load_lines_and_warehouse(spark, data_dir), stores, *date_bounds
    )


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each till's receipt number sequence."""
    return completeness.find_receipt_gaps(lines(spark, data_dir))


def store_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's daily ticket count against its median for the same weekday."""
    return completeness.detect_volume_anomalies(lines(spark, data_dir))
