"""Enrich lines from the lookup tables.

Every lookup is deduplicated to its latest row per key before the join, so it cannot add or drop
lines. Codes must match exactly, null codes never match, and unmatched lines get nulls.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillproof.functions.dates import month_key
from tillproof.keys import TICKET_KEY
from tillproof.operators.groups import SKEW_SAFE_STRATEGY, GroupStrategy
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import keep_max_by

ITEM = ("brand", "pos_fcode")

# Mappings from lookup column to output column for each item role (main or detail).
_MASTER_COLUMNS = {
    "main_item_code": {
        "item_skey": "main_item_skey",
        "pos_item_desc": "main_item_desc",
        "erp_item_code": "main_erp_item_code",
        "non_food_type": "main_non_food_type",
    },
    "detail_item_code": {
        "item_skey": "detail_item_skey",
        "pos_item_desc": "detail_item_desc",
        "erp_item_code": "detail_erp_item_code",
        "food_type": "food_type",
        "non_food_type": "non_food_type",
    },
}
_VERSION_COLUMNS = {
    "main_item_code": {"pos_item_desc": "main_version_desc"},
    "detail_item_code": {
        "pos_item_desc": "detail_version_desc",
        "scd_item_skey": "scd_item_skey",
    },
}


def get_latest_stores(stores: DataFrame) -> DataFrame:
    """Return the latest row per store code, so a reopened store uses its most recent opening."""
    return keep_max_by(
        stores.filter(col("loc_code").isNotNull()), ["loc_code"], "loc_skey"
    )


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest row per brand and item code from either item lookup."""
    return keep_max_by(items.filter(col("pos_fcode").isNotNull()), ITEM, "row_id")


def with_store(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's key, names and trading dates. Brand is not part of the join key."""
    value_columns = (
        "loc_skey",
        "store_name",
        "store_chi_name",
        "open_date",
        "close_date",
    )
    return join_many_to_one(
        lines,
        get_latest_stores(stores.select("loc_code", *value_columns)),
        ["loc_code"],
    )


def with_channel(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the standard code and label for the till's source channel code."""
    keys = ["org_sales_channel_code"]
    latest_channels = keep_max_by(channels, keys, "channel_skey")
    return join_many_to_one(lines, latest_channels.drop("channel_skey"), keys)


def with_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest exchange ``rate`` for the line's currency and month, even if restated to null."""
    keys = ["currency_code", "month_key"]
    latest_rates = keep_max_by(rates, keys, "rate_skey").drop("rate_skey")
    lines_with_month = lines.withColumn("month_key", month_key("date_skey"))
    return join_many_to_one(lines_with_month, latest_rates, keys).drop("month_key")


def with_online_order(
    lines: DataFrame, orders: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Add the order number, mode and advance flag from the ticket's latest online order update."""
    value_columns = ("order_no", "olo_order_mode_desc", "is_advance_order")
    ticket_orders = orders.filter(col("ticket_id").isNotNull()).select(
        *TICKET_KEY, "update_id", *value_columns
    )
    latest_orders = keep_max_by(ticket_orders, TICKET_KEY, "update_id").drop(
        "update_id"
    )
    return groups.attach(lines, latest_orders, TICKET_KEY)


def with_master_items(lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Add the item master's keys, descriptions and types for the main and the detail item."""
    return _join_main_and_detail_items(lines, item_master, _MASTER_COLUMNS)


def with_item_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the detail item's ``scd_item_skey`` and both item descriptions from ``versions``."""
    return _join_main_and_detail_items(lines, versions, _VERSION_COLUMNS)


def with_items(
    lines: DataFrame, item_master: DataFrame, versions: DataFrame
) -> DataFrame:
    """Apply both item lookups, falling back to the version's description if the master's is null."""
    enriched = with_item_versions(with_master_items(lines, item_master), versions)
    return enriched.withColumns(
        {
            "main_item_desc": coalesce("main_item_desc", "main_version_desc"),
            "detail_item_desc": coalesce("detail_item_desc", "detail_version_desc"),
        }
    ).drop("main_version_desc", "detail_version_desc")


def _join_main_and_detail_items(
    lines: DataFrame, items: DataFrame, columns_by_role: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    latest_items = get_latest_items(items)
    for code_column, renames in columns_by_role.items():
        lookup = latest_items.select(*ITEM, *renames).withColumnsRenamed(
            {"pos_fcode": code_column, **renames}
        )
        lines = join_many_to_one(lines, lookup, ["brand", code_column])
    return lines
