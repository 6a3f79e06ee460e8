"""Data quality checks that catch feed and lookup table errors before they cause mismatches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    nullif,
    posexplode,
    split,
    trim,
    when,
)

from tillproof.functions.columns import is_missing
from tillproof.functions.dates import (
    date_key,
    key_date,
    month_key,
    second_of_day,
    weekday_no,
)
from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators.item_copies import filter_current_versions
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import union_all
from tillproof.schemas import TABLES
from tillproof.sources.scratch import materialize

TEXT_COLUMNS = tuple(
    name
    for name, dtype in TABLES["pos_lines"].items()
    if dtype == "string" and name != "brand"
)

# Join keys for each lookup table.
LOOKUP_KEYS = {
    "online_orders": ("brand", "date_skey", "ticket_id"),
    "store_locations": ("loc_code",),
    "sales_channels": ("org_sales_channel_code",),
    "currency_rates": ("currency_code", "month_key"),
    "item_master": ("copy_name", "brand", "pos_fcode"),
    "scd_items": ("copy_name", "brand", "pos_fcode"),
}


def _line_rules() -> dict[str, tuple[str, Column]]:
    """Map each rule name to the column it validates and its violation condition."""
    return {
        "bad_qty": ("raw_qty", col("has_bad_qty")),
        "missing_qty": ("raw_qty", col("raw_qty").isNull()),
        "bad_time": ("trans_time", second_of_day("trans_time").isNull()),
        "missing_item": ("item_code", is_missing("item_code")),
        "missing_store": ("loc_code", is_missing("loc_code")),
    }


def with_broken_rules(lines: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of violated rules, or null if there are none."""
    violations = (
        when(condition, rule) for rule, (_, condition) in _line_rules().items()
    )
    return lines.withColumn(
        "broken_rules", nullif(concat_ws(",", *violations), lit(""))
    )


def list_rule_violations(
    invalid_lines: DataFrame, unparseable_lines: DataFrame
) -> DataFrame:
    """Return one row per ``sync_id`` and violated rule, flagging those that fail daily validation.

    ``invalid_lines`` have ``broken_rules``; ``unparseable_lines`` are taken after deduplication.
    """
    retained_ids = unparseable_lines.select("sync_id", lit(True).alias("is_kept"))
    rule = col("rule_name")
    raw_value = coalesce(
        *(
            when(rule == name, col(column))
            for name, (column, _) in _line_rules().items()
        )
    )
    violations = (
        invalid_lines.withColumn("rule_name", explode(split("broken_rules", ",")))
        .groupBy("sync_id", "rule_name", *BRAND_DAY_KEY, raw_value.alias("raw_value"))
        .agg(count("*").alias("row_count"))
    )
    return (
        join_many_to_one(violations, retained_ids, ["sync_id"])
        .withColumn("fails_day", (rule == "bad_qty") & col("is_kept").isNotNull())
        .drop("is_kept")
    )


def build_date_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row counts per table and date key, with the calendar date for each valid key."""
    counts = union_all(
        df.groupBy(lit(name).alias("table_name"), "date_skey").count()
        for name, df in tables.items()
    )
    calendar_date = key_date("date_skey")
    return counts.withColumnRenamed("count", "row_count").withColumns(
        {
            "is_valid": calendar_date.isNotNull(),
            "calendar_date": calendar_date,
            "iso_text": calendar_date.cast("string"),
            "weekday_no": weekday_no(calendar_date),
        }
    )


def profile_columns(
    raw_lines: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile raw text columns per brand-day: null, blank and distinct counts, and maximum length.

    Pre-aggregating by value shuffles only distinct values and distributes them across all tasks.
    """
    value = col("value")
    value_count = col("count")
    return (
        raw_lines.withColumn("date_skey", date_key("trans_date"))
        .unpivot(list(BRAND_DAY_KEY), list(columns), "column_name", "value")
        .groupBy(*BRAND_DAY_KEY, "column_name", "value")
        .count()
        .groupBy(*BRAND_DAY_KEY, "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(value.isNull(), value_count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", value_count).otherwise(0)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def fill_rates(df: DataFrame) -> DataFrame:
    """Compute the non-null count and fill rate per brand for each column of any table."""
    counts = df.groupBy("brand").agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("filled")
    )
    column_counts = counts.select(
        "brand", "row_count", posexplode("filled").alias("at", "filled_rows")
    )
    return column_counts.select(
        "brand",
        (col("at") + 1).alias("column_no"),
        get(lit([name.lower() for name in df.columns]), "at").alias("column_name"),
        "row_count",
        "filled_rows",
        (col("filled_rows") / col("row_count")).alias("fill_rate"),
    )


def find_duplicate_lookup_keys(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate join keys in each lookup, with the ID of the row that takes precedence."""
    return union_all(
        _find_duplicate_keys(name, lookup) for name, lookup in lookups.items()
    )


def find_lookup_misses(
    lines: DataFrame,
    stores: DataFrame,
    channels: DataFrame,
    rates: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Find feed codes missing from their lookup, with the affected line count and date range."""
    code_columns = ("loc_code", "org_sales_channel_code", "currency_code", "item_code")
    brand_month_key = ("brand", "month_key")
    used_codes = materialize(
        lines.withColumn("month_key", month_key("date_skey"))
        .unpivot(
            [*brand_month_key, "trans_date"], list(code_columns), "code_name", "code"
        )
        .groupBy(*brand_month_key, "code_name", "code")
        .agg(
            count("*").alias("line_count"),
            F.min("trans_date").alias("first_date"),
            F.max("trans_date").alias("last_date"),
        ),
        "used-codes",
    )
    items = items.withColumnRenamed("pos_fcode", "item_code")
    return union_all(
        [
            _find_unmatched_codes("store", used_codes, stores, "loc_code"),
            _find_unmatched_codes(
                "channel", used_codes, channels, "org_sales_channel_code"
            ),
            _find_unmatched_codes(
                "currency", used_codes, rates, "currency_code", "month_key"
            ),
            _find_unmatched_codes("item", used_codes, items, "item_code", "brand"),
        ]
    )


def _find_duplicate_keys(name: str, lookup: DataFrame) -> DataFrame:
    join_keys = LOOKUP_KEYS[name]
    id_col = next(iter(TABLES[name]))
    joinable = filter_current_versions(lookup) if name == "scd_items" else lookup
    return (
        joinable.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("row_count"), F.max(id_col).alias("winning_id"))
        .filter(col("row_count") > 1)
        .select(
            lit(name).alias("table_name"),
            concat_ws("|", *join_keys).alias("key_text"),
            "row_count",
            "winning_id",
        )
    )


def _find_unmatched_codes(
    name: str, used_codes: DataFrame, lookup: DataFrame, code_col: str, *extra_keys: str
) -> DataFrame:
    join_keys = [code_col, *extra_keys]
    return (
        used_codes.filter(col("code_name") == code_col)
        .withColumnRenamed("code", code_col)
        .join(lookup.select(*join_keys), join_keys, "left_anti")
        .groupBy(
            lit(name).alias("lookup_name"), "brand", col(code_col).alias("missed_code")
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
