"""Sales reports: units sold, day part and channel sales, combo mix, and correction chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from tillproof.functions.amounts import total
from tillproof.keys import BRAND_DAY_KEY, POSITION_KEY, TICKET_KEY
from tillproof.operators.graphs import find_roots
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.lines import deduplicate_lines, with_item_roles
from tillproof.operators.lookups import with_channel, with_rate
from tillproof.operators.measures import with_converted_amounts
from tillproof.operators.time_bands import with_day_part
from tillproof.sources.scratch import materialize


def units_sold(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate daily tickets, units, net sales and unpriced lines per store and item."""
    return (
        with_converted_amounts(with_rate(deduplicate_lines(lines), rates))
        .groupBy(*BRAND_DAY_KEY, "loc_code", "detail_item_code")
        .agg(
            count_distinct("ticket_id").alias("ticket_count"),
            total("qty").alias("units_sold"),
            total("net_sales_amt_hkd").alias("net_sales_amt_hkd"),
            count_if(isnull("net_sales_amt_hkd")).alias("unpriced_lines"),
        )
    )


def aggregate_day_part_channel_sales(
    lines: DataFrame, day_parts: DataFrame, channels: DataFrame
) -> DataFrame:
    """Aggregate lines, tickets, units and daily line share by day part and standard channel."""
    daily_line_count = F.sum("line_count").over(Window.partitionBy(*BRAND_DAY_KEY))
    return (
        with_channel(with_day_part(deduplicate_lines(lines), day_parts), channels)
        .groupBy(*BRAND_DAY_KEY, "day_part_no", "sales_channel_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("ticket_id").alias("ticket_count"),
            total("qty").alias("units_sold"),
        )
        .withColumn("line_share", col("line_count") / daily_line_count)
    )


def combo_mix(lines: DataFrame) -> DataFrame:
    """Return each main item's components and their attach rate (share of its positions)."""
    main_item_key = ("brand", "main_item_code")
    item_mix = materialize(
        apply_per_group(lines, TICKET_KEY, _sum_items_per_position)
        .groupBy(*main_item_key, "detail_item_code", "is_parent")
        .agg(count("*").alias("position_count"), total("qty").alias("component_qty")),
        "combo-mix",
    )
    parent_counts = item_mix.filter("is_parent").select(
        *main_item_key, col("position_count").alias("ordered")
    )
    return (
        join_many_to_one(
            item_mix.filter(~col("is_parent")),
            parent_counts,
            main_item_key,
            nulls_pair=True,
        )
        .withColumn("attach_rate", col("position_count") / col("ordered"))
        .drop("is_parent", "ordered")
    )


def trace_correction_chains(lines: DataFrame) -> DataFrame:
    """Trace every refunded or re-rung ticket back to its original sale.

    The ``outcome`` is 'rooted' if that sale is in the feed, 'dangling' if it isn't, and 'cycle' if
    the chain never reaches a root.
    """
    edges = (
        lines.filter(col("xref").isNotNull())
        .groupBy("brand", col("ticket_id").alias("node"))
        .agg(F.min("xref").alias("parent"))
    )
    feed_tickets = lines.select(
        "brand", col("ticket_id").alias("root"), lit(True).alias("in_feed")
    )
    outcome = (
        when(col("root").isNull(), "cycle")
        .when(col("in_feed"), "rooted")
        .otherwise("dangling")
    )
    root_lookup = disable_broadcast(feed_tickets.distinct())
    chains = join_many_to_one(find_roots(edges), root_lookup, ["brand", "root"])
    return chains.select(
        "brand",
        col("node").alias("ticket_id"),
        col("parent").alias("parent_ticket_id"),
        col("root").alias("root_ticket_id"),
        "depth",
        outcome.alias("outcome"),
    )


def _sum_items_per_position(lines: DataFrame, groups: GroupStrategy) -> DataFrame:
    lines_with_roles = with_item_roles(
        deduplicate_lines(groups.gather(lines, POSITION_KEY)), groups
    )
    return lines_with_roles.groupBy(
        *POSITION_KEY, "main_item_code", "detail_item_code", "is_parent"
    ).agg(F.sum("qty").alias("qty"))
