"""Queries that build the sales fact, end to end or one stage at a time."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, count, sort_array

from tillproof.fact_layout import FACT_ALIASES, FACT_SCHEMA, SYNC_ID_COLUMN
from tillproof.functions.amounts import total
from tillproof.keys import (
    BRAND_DAY_KEY,
    LINE_COLUMNS,
    LINE_ITEM_KEY,
    TICKET_KEY,
    TICKET_COLUMNS,
)
from tillproof.operators import duplicates, lookups, measures, time_bands
from tillproof.operators.attributes import ATTRIBUTES, with_sales_attributes
from tillproof.operators.feed_quality import fill_rates
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.lines import (
    get_item_lines,
    parse_lines,
    with_business_keys,
    with_item_roles,
)
from tillproof.operators.rows import union_all
from tillproof.plans import deliveries, publishing, sales_fact
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.queries.common import lines, resolve_output_dir, table
from tillproof.queries.inputs import choose_current_scd_items, choose_item_master
from tillproof.schemas import conform
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import materialize
from tillproof.sources.tables import ParquetFolder

logger = logging.getLogger(__name__)

_DELIVERY_SPLITS = (
    datetime(2025, 11, 1),
    datetime(2025, 11, 15),
    datetime(2025, 11, 29),
)

_BUSINESS_KEYS = ("uniqu_ticket_number", "item_sales_bkey")
_ROLES = ("main_item_code", "detail_item_code", "is_parent")
_DAY_PART = ("weekday_no", "second_of_day", "day_part_no", "day_part_desc")
_STORE = ("loc_code", "loc_skey", "store_name", "store_chi_name")
_CHANNEL = ("org_sales_channel_code", "sales_channel_code", "sales_channel_desc")
_MAIN_ITEM = ("main_item_code", "main_item_skey", "main_item_desc")
_ITEMS = (*_MAIN_ITEM, "detail_item_code", "detail_item_skey", "detail_item_desc")
_ONLINE_ORDER = ("order_no", "olo_order_mode_desc", "is_advance_order")
_CONVERTED = (
    "orig_sales_amt_hkd",
    "disc_amt_hkd",
    "cost_hkd",
    "net_sales_amt_hkd",
    "gross_profit_amt_hkd",
)
_RATIOS = ("ratio_amount", "ratio_discount")
_BOOKED = (
    *_RATIOS,
    "detail_item_orig_sales_amt",
    "detail_item_sales_amt",
    "is_surplus",
)


def build_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the full fact table, then read back its keys, lookups and net sales."""
    fact_table = sales_fact.get_fact_table(
        spark, resolve_output_dir(spark, out_dir, "sales_fact")
    )
    sales_fact.build_sales_fact(ParquetFolder(spark, data_dir), fact_table)
    return fact_table.read().select(
        col(SYNC_ID_COLUMN).cast("bigint").alias("sync_id"),
        *LINE_COLUMNS,
        "main_item_code",
        "detail_item_code",
        "qty",
        col("Is_Duplicate").alias("is_duplicate"),
        "loc_skey",
        "sales_channel_code",
        "day_part_no",
        "hour_range_skey",
        "olo_order_mode_desc",
        "main_item_skey",
        "detail_item_skey",
        "scd_item_skey",
        "net_sales_amt_hkd",
    )


def publish_validated_days(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish days that pass validation; return each day's check results and published totals."""
    release = publishing.Release(spark, resolve_output_dir(spark, out_dir, "release"))
    checks_df = publishing.publish(ParquetFolder(spark, data_dir), release, scope)
    published_df = union_all(
        [
            release.fact.read().select(*TICKET_KEY, "qty"),
            checks_df.select(*BRAND_DAY_KEY),
        ]
    )
    totals_df = published_df.groupBy(*BRAND_DAY_KEY).agg(
        count("ticket_id").alias("published_rows"), total("qty").alias("published_qty")
    )
    return checks_df.join(scope.select(totals_df), list(BRAND_DAY_KEY))


def fact_column_fill_rates(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each fact column's fill rate per brand and warn about unpopulated columns."""
    inputs = resolve_item_copies(load_inputs(ParquetFolder(spark, data_dir), scope))
    fact_df = sales_fact.FactBuilder(inputs).stages(parse_lines(inputs.pos_lines))[
        "final_rows"
    ]
    fill_rates_df = materialize(fill_rates(fact_df), "fill-rates")
    column_names = array_join(sort_array(collect_list("column_name")), ", ")
    for row in (
        fill_rates_df.filter("filled_rows = 0")
        .groupBy("brand")
        .agg(column_names)
        .collect()
    ):
        logger.warning("brand %s never fills: %s", *row)
    return fill_rates_df


def upsert_sales_fact(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[datetime] = _DELIVERY_SPLITS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed into the fact table in batches by arrival time, and return the table."""
    fact_table = deliveries.delivered_fact(
        spark, resolve_output_dir(spark, out_dir, "delivered_fact")
    )
    batches = deliveries.split_by_arrival(lines(spark, data_dir), splits)
    for batch_no, batch_df in enumerate(batches, start=1):
        deliveries.upsert_delivery(fact_table, batch_df, batch_no)
    return fact_table.read()


def item_probe(
    spark: SparkSession, data_dir: str, item_code: str = "DK100R"
) -> DataFrame:
    """Return all fact lines for the given item."""
    return get_item_lines(lines(spark, data_dir), item_code)


def numeric_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw quantity string and its parsed numeric value."""
    return lines(spark, data_dir).select("sync_id", "raw_qty", "qty", "has_bad_qty")


def derive_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's date key and business keys."""
    keyed_df = with_business_keys(lines(spark, data_dir))
    return keyed_df.select("sync_id", "date_skey", *_BUSINESS_KEYS)


def derive_item_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's main and detail item."""
    return _load_lines_with_item_roles(spark, data_dir).select(
        "sync_id", *_ROLES, "in_combo"
    )


def derive_keys_and_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's keys and item roles, including the main item it was sold under."""
    keyed_df = with_business_keys(_load_lines_with_item_roles(spark, data_dir))
    return keyed_df.select("sync_id", *LINE_COLUMNS, *_BUSINESS_KEYS, *_ROLES)


def day_part_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's day part."""
    enriched_df = time_bands.with_day_part(
        lines(spark, data_dir), table(spark, data_dir, "day_parts")
    )
    return enriched_df.select("sync_id", *_DAY_PART)


def hour_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's hour range."""
    hour_ranges_df = table(spark, data_dir, "hour_ranges")
    enriched_df = time_bands.with_hour_range(lines(spark, data_dir), hour_ranges_df)
    return enriched_df.select("sync_id", "trans_time", "hour_range_skey")


def assign_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a day part and an hour range to each line."""
    hour_ranges_df = table(spark, data_dir, "hour_ranges")
    return time_bands.with_hour_range(day_part_lookup(spark, data_dir), hour_ranges_df)


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's store."""
    enriched_df = lookups.with_store(
        lines(spark, data_dir), table(spark, data_dir, "store_locations")
    )
    return enriched_df.select("sync_id", *_STORE)


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's standard sales channel."""
    channels_df = table(spark, data_dir, "sales_channels")
    return lookups.with_channel(lines(spark, data_dir), channels_df).select(
        "sync_id", *_CHANNEL
    )


def enrich_store_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its store and standard sales channel."""
    return (
        lines(spark, data_dir)
        .transform(lookups.with_store, table(spark, data_dir, "store_locations"))
        .transform(lookups.with_channel, table(spark, data_dir, "sales_channels"))
        .select("sync_id", *_STORE, *_CHANNEL)
    )


def item_master_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's main and detail item in the selected item master copy."""
    return (
        _load_lines_with_item_roles(spark, data_dir)
        .transform(lookups.with_master_items, choose_item_master(spark, data_dir))
        .select("sync_id", *_ITEMS, "food_type", "non_food_type")
    )


def scd_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's main and detail item in the selected copy's current SCD versions."""
    return (
        _load_lines_with_item_roles(spark, data_dir)
        .transform(
            lookups.with_item_versions, choose_current_scd_items(spark, data_dir)
        )
        .select("sync_id", "scd_item_skey", "main_version_desc", "detail_version_desc")
    )


def enrich_item_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line's main and detail item from the item master and SCD lookups."""
    item_master_df = choose_item_master(spark, data_dir)
    versions_df = choose_current_scd_items(spark, data_dir)
    return lookups.with_items(
        _load_lines_with_item_roles(spark, data_dir), item_master_df, versions_df
    ).select("sync_id", "brand", *_ITEMS, "scd_item_skey", "food_type", "non_food_type")


def attach_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the latest online order record for its ticket."""
    orders_df = table(spark, data_dir, "online_orders")

    def join_orders(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        return lookups.with_online_order(rows, orders_df, groups)

    enriched_df = apply_per_group(lines(spark, data_dir), TICKET_KEY, join_orders)
    return enriched_df.select("sync_id", *TICKET_COLUMNS, *_ONLINE_ORDER)


def currency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's exchange rate."""
    enriched_df = lookups.with_rate(
        lines(spark, data_dir), table(spark, data_dir, "currency_rates")
    )
    return enriched_df.select("sync_id", "currency_code", "rate")


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's amounts to the reporting currency and derive its main item measures."""
    return (
        _load_lines_with_item_roles(spark, data_dir)
        .transform(lookups.with_rate, table(spark, data_dir, "currency_rates"))
        .transform(measures.with_converted_amounts)
        .transform(measures.with_main_item_measures)
        .select("sync_id", "rate", *_CONVERTED, *measures.MAIN_ITEM_MEASURES)
    )


def convert_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amounts, net sales and gross profit in the reporting currency."""
    measures_df = derive_measures(spark, data_dir)
    return measures_df.select(
        "sync_id", "rate", *_CONVERTED, "main_item_net_sales_amt_hkd"
    )


def derive_sales_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's sales method, loyalty type, delivery key and reporting flags."""
    orders_df = table(spark, data_dir, "online_orders")

    def add_roles_and_orders(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        item_roles_df = with_item_roles(groups.gather(rows, TICKET_KEY), groups)
        return lookups.with_online_order(item_roles_df, orders_df, groups)

    return (
        apply_per_group(lines(spark, data_dir), TICKET_KEY, add_roles_and_orders)
        .transform(lookups.with_store, table(spark, data_dir, "store_locations"))
        .transform(lookups.with_master_items, choose_item_master(spark, data_dir))
        .transform(with_sales_attributes)
        .select("sync_id", *TICKET_COLUMNS, "is_advance_order", *ATTRIBUTES)
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed columns that are renamed in the fact, plus the fact's constant columns."""
    mapped_df = sales_fact.map_columns(lines(spark, data_dir))
    column_names = (*FACT_ALIASES, *sales_fact.DEFAULT_CONSTANTS)
    return mapped_df.select(
        "sync_id", *(name for name in column_names if name in mapped_df.columns)
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the unenriched feed to the 134-column fact schema; missing columns are null."""
    return conform(lines(spark, data_dir), FACT_SCHEMA)


def split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with unique keys, followed by those with duplicate keys."""
    flagged_df = apply_per_group(
        lines(spark, data_dir), TICKET_KEY, duplicates.mark_duplicates
    )
    return union_all(duplicates.split_branches(flagged_df)).select(
        "sync_id", *LINE_COLUMNS, "item_code", "key_rows", "is_duplicate"
    )


def duplicate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each duplicate line's share of the total sales and discount for its key."""
    ratios_df = apply_per_group(
        lines(spark, data_dir), TICKET_KEY, _compute_duplicate_ratios
    )
    return ratios_df.select("sync_id", *LINE_COLUMNS, *_RATIOS)


def allocate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each key's sales and discount across its duplicates without double counting."""
    value_columns = ("sync_id", *_RATIOS, "allocated_sales_amt", "allocated_disc_amt")

    def allocate_and_number(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        return duplicates.with_copy_numbers(_compute_allocations(rows, groups), groups)

    allocated_df = apply_per_group(
        _load_line_amounts(spark, data_dir), TICKET_KEY, allocate_and_number
    )
    return allocated_df.select(*LINE_COLUMNS, "copy_no", *value_columns)


def finalize_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines with their allocations summed onto each item's first occurrence."""
    return apply_per_group(
        _load_line_amounts(spark, data_dir), TICKET_KEY, _finalize_allocations
    ).select("sync_id", *_BOOKED)


def merge_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unique and finalized duplicate lines, before surplus duplicates are dropped."""

    def finalize_and_merge(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
        unique_df = duplicates.split_branches(
            duplicates.mark_duplicates(rows, groups)
        ).unique
        return duplicates.merge_branches(unique_df, _finalize_allocations(rows, groups))

    return apply_per_group(
        _load_line_amounts(spark, data_dir), TICKET_KEY, finalize_and_merge
    ).select("sync_id", "is_duplicate", *_BOOKED)


def dedupe_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, reporting each line's dropped row count and whether any conflicted."""
    return duplicates.summarize_duplicate_conflicts(lines(spark, data_dir))


def _load_lines_with_item_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_per_group(lines(spark, data_dir), TICKET_KEY, with_item_roles)


def _load_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir).select(
        *LINE_ITEM_KEY, "sync_id", "orig_sales_amt", "disc_amt"
    )


def _compute_duplicate_ratios(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
    duplicates_df = duplicates.split_branches(
        duplicates.mark_duplicates(rows, groups)
    ).duplicate
    return duplicates.with_ratios(duplicates_df, groups)


def _compute_allocations(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
    return duplicates.with_allocations(_compute_duplicate_ratios(rows, groups), groups)


def _finalize_allocations(rows: DataFrame, groups: GroupStrategy) -> DataFrame:
    return duplicates.finalize_duplicates(_compute_allocations(rows, groups), groups)
