"""Convert amounts to the reporting currency and derive measures from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from tillproof.functions.amounts import zero_if_null, try_convert
from tillproof.functions.columns import ColumnOrName, as_column
from tillproof.schemas import AMOUNT

# Maps each main-item measure to the line-level measure it is copied from.
MAIN_ITEM_MEASURES = {
    "main_item_sales_amt_hkd": "orig_sales_amt_hkd",
    "main_item_cost_hkd": "cost_hkd",
    "main_item_disc_amt_hkd": "disc_amt_hkd",
    "main_item_net_sales_amt_hkd": "net_sales_amt_hkd",
    "main_item_gross_profit_amt_hkd": "gross_profit_amt_hkd",
    "main_item_qty": "qty",
}


def with_converted_amounts(lines: DataFrame) -> DataFrame:
    """Convert sales, discount and cost at the line's ``rate``; derive net sales and gross profit.

    A null discount is treated as 0. Other nulls propagate, so that an unknown amount is never
    reported as zero. A result that overflows the amount type is also null, and its line is flagged
    with ``has_bad_amount``.
    """
    converted = lines.withColumns(
        {
            "orig_sales_amt_hkd": try_convert("orig_sales_amt", "rate"),
            "disc_amt_hkd": try_convert(zero_if_null("disc_amt"), "rate"),
            "cost_hkd": try_convert("cost_amt", "rate"),
        }
    )
    net_sales = _subtract_amount("orig_sales_amt_hkd", "disc_amt_hkd")
    profit = _subtract_amount(net_sales, "cost_hkd")
    has_sales = isnotnull("orig_sales_amt")
    has_cost = isnotnull("cost_amt")
    has_overflow = (
        isnull("disc_amt_hkd")
        | (has_cost & isnull("cost_hkd"))
        | (has_sales & net_sales.isNull())
        | (has_sales & has_cost & profit.isNull())
    )
    return converted.withColumns(
        {
            "net_sales_amt_hkd": net_sales,
            "gross_profit_amt_hkd": profit,
            "has_bad_amount": isnotnull("rate") & has_overflow,
        }
    )


def raise_on_bad_amounts(lines: DataFrame) -> DataFrame:
    """Raise an error with the ``sync_id`` when net sales is evaluated on a ``has_bad_amount`` line."""
    error = raise_error(
        format_string("an amount is too large at sync_id %d", "sync_id")
    )
    net_sales = when(col("has_bad_amount"), error).otherwise(col("net_sales_amt_hkd"))
    return lines.withColumn("net_sales_amt_hkd", net_sales)


def with_main_item_measures(lines: DataFrame) -> DataFrame:
    """Add main-item measures, copied on parent lines and 0 on components, so a combo counts once."""
    return lines.withColumns(
        {
            name: when(col("is_parent"), col(measure)).otherwise(0)
            for name, measure in MAIN_ITEM_MEASURES.items()
        }
    )


def with_detail_item_measures(lines: DataFrame) -> DataFrame:
    """Convert the detail-item amounts produced by duplicate handling, and derive gross profit."""
    discount = _subtract_amount("detail_item_orig_sales_amt", "detail_item_sales_amt")
    net_sales = _subtract_amount(
        try_convert("detail_item_orig_sales_amt", "rate"), try_convert(discount, "rate")
    )
    return lines.withColumns(
        {
            "detail_item_net_sales_amt_hkd": net_sales,
            "detail_item_gross_profit_amt_hkd": _subtract_amount(net_sales, "cost_hkd"),
            "detail_item_qty": col("qty"),
        }
    )


def _subtract_amount(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    return (as_column(amount) - as_column(deduction)).try_cast(AMOUNT)
