"""Restate a stored fact table after exchange rate corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit

from tillproof.concurrency import run_concurrently
from tillproof.functions.amounts import zero_if_null, total
from tillproof.keys import BRAND_DAY_KEY, LINE_ITEM_KEY, TICKET_KEY
from tillproof.operators.calendar import get_distinct_brand_days, filter_to_brand_days
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import deduplicate_lines, parse_lines
from tillproof.operators.lookups import with_rate
from tillproof.plans.inputs import Inputs
from tillproof.plans.sales_fact import FactBuilder
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable


def restate(
    fact: StoredTable, inputs: Inputs, old_rates: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Rebuild the stored brand-days where a deduplicated line's rate differs from ``old_rates``.

    ``inputs`` are the scope's resolved inputs, with the corrected rates. No other day is written.
    Returns total and restated line counts and before and after net sales per stored brand-day.
    """
    lines = parse_lines(inputs.pos_lines)
    keys = list(BRAND_DAY_KEY)
    changed_lines = _find_lines_with_changed_rates(
        lines, old_rates, inputs.currency_rates
    )
    sales_before, restated_counts = run_concurrently(
        fact.spark,
        lambda: materialize(
            scope.select(_aggregate_net_sales(fact.read())), "net-sales"
        ),
        lambda: materialize(changed_lines.groupBy(*keys).count(), "restated-days"),
    )
    affected_days = restated_counts.join(sales_before, keys, "left_semi")
    FactBuilder(inputs, layout=fact.layout).store(
        *filter_to_brand_days(affected_days, lines), fact
    )

    sales_after = _aggregate_net_sales(fact.read_partitions(affected_days)).select(
        *keys, col("net").alias("new_net")
    )
    return (
        sales_before.join(restated_counts, keys, "left")
        .join(sales_after, keys, "left")
        .select(
            *keys,
            "line_count",
            zero_if_null("count").alias("restated_lines"),
            col("net").alias("net_before_hkd"),
            coalesce("new_net", "net").alias("net_after_hkd"),
        )
    )


def _find_lines_with_changed_rates(
    lines: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return the keys of deduplicated lines whose rate differs between the two rate tables.

    Rows with an unchanged rate are filtered out before deduplication to avoid shuffling them.
    However, duplicates may have different currencies, and an unchanged row may take precedence over
    a changed one. The filter is therefore skipped on brand-days where any ticket has both kinds.
    """
    lines_with_old_rate = with_rate(lines, old_rates).withColumnRenamed(
        "rate", "old_rate"
    )
    rate_comparison = with_rate(lines_with_old_rate, new_rates).selectExpr(
        *LINE_ITEM_KEY, "sync_id", "rate IS DISTINCT FROM old_rate AS is_changed"
    )
    is_mixed = bool_or("is_changed") & ~bool_and("is_changed")
    tickets = rate_comparison.groupBy(*TICKET_KEY).agg(is_mixed.alias("is_mixed"))
    mixed_days = get_distinct_brand_days(tickets.filter("is_mixed")).withColumn(
        "on_mixed_day", lit(True)
    )
    mixed_day_lookup = materialize(mixed_days, "mixed-days")
    flagged_lines = join_many_to_one(
        rate_comparison, mixed_day_lookup, BRAND_DAY_KEY, nulls_pair=True
    )
    return deduplicate_lines(flagged_lines.filter("is_changed OR on_mixed_day")).filter(
        "is_changed"
    )


def _aggregate_net_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*BRAND_DAY_KEY).agg(
        count("*").alias("line_count"), total("net_sales_amt_hkd").alias("net")
    )
