"""Business attributes used in sales reporting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, trim, trunc, when, xxhash64

from tillproof.functions.columns import is_missing

ATTRIBUTES = (
    "sales_method_group",
    "sales_method_sub_group",
    "sales_method_type",
    "vip_type",
    "vip_pool_skey",
    "deliver_info_skey",
    "is_groupbuy",
    "is_sales",
    "ytd_comp_store_flag",
)


@dataclass(frozen=True)
class AttributeRules:
    """Business-specific codes used to classify sales lines."""

    delivery_modes: tuple[str, ...] = ("Delivery",)
    group_buy_item_types: tuple[str, ...] = ("VOUCHER",)
    group_buy_discounts: tuple[str, ...] = ()
    giveaway_discounts: tuple[str, ...] = ("COMP",)
    non_sales_food_types: tuple[str, ...] = ("NON_FOOD",)


DEFAULT_RULES = AttributeRules()


def with_sales_attributes(
    lines: DataFrame, rules: AttributeRules = DEFAULT_RULES
) -> DataFrame:
    """Classify lines already enriched with item role, store, online order and item master columns.

    * ``sales_method_group`` is ONLINE or IN_STORE, and ``sales_method_sub_group`` is the order mode
      or Counter. ``sales_method_type`` is A_LA_CARTE, COMBO or COMBO_COMPONENT.
    * ``vip_type`` is MEMBER with a loyalty card and GUEST without. ``vip_pool_skey`` and
      ``deliver_info_skey`` are stable surrogate keys for the card and the delivery order, if any.
    * ``is_groupbuy`` flags lines sold under a voucher or with a group-buy discount.
    * ``is_sales`` flags food lines with a known quantity, excluding giveaways. Refunds are included
      so that they net out.
    * ``ytd_comp_store_flag`` flags stores that are open and have traded since the start of the
      previous year, so their year-to-date sales are comparable year over year.
    """
    is_online = col("order_no").isNotNull()
    mode = col("olo_order_mode_desc")
    card_no = trim("vip_no")
    return lines.withColumns(
        {
            "sales_method_group": when(is_online, "ONLINE").otherwise("IN_STORE"),
            "sales_method_sub_group": (
                when(~is_online, "Counter")
                .when(is_missing(mode), "Unknown")
                .otherwise(mode)
            ),
            "sales_method_type": (
                when(~col("in_combo"), "A_LA_CARTE")
                .when(col("is_parent"), "COMBO")
                .otherwise("COMBO_COMPONENT")
            ),
            "vip_type": when(is_missing(card_no), "GUEST").otherwise("MEMBER"),
            "vip_pool_skey": when(~is_missing(card_no), xxhash64(card_no)),
            "deliver_info_skey": when(
                _is_in("olo_order_mode_desc", rules.delivery_modes),
                xxhash64("brand", "order_no"),
            ),
            "is_groupbuy": _to_yn_flag(
                _is_in("main_non_food_type", rules.group_buy_item_types)
                | _is_in("d_code", rules.group_buy_discounts)
            ),
            "is_sales": _to_yn_flag(
                col("qty").isNotNull()
                & ~_is_in("food_type", rules.non_sales_food_types)
                & ~_is_in("d_code", rules.giveaway_discounts)
            ),
            "ytd_comp_store_flag": _to_yn_flag(_is_comparable_store()),
        }
    )


def _is_comparable_store() -> Column:
    prior_year_start = add_months(trunc("trans_date", "year"), -12)
    still_open = col("close_date").isNull() | (col("close_date") >= col("trans_date"))
    return (col("open_date") <= prior_year_start) & still_open


def _is_in(name: str, codes: tuple[str, ...]) -> Column:
    return col(name).isNotNull() & col(name).isin(*codes)


def _to_yn_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")
