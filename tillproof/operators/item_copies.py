"""Compare and sync the job's ('primary') and the warehouse's ('baseline') item lookup copies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    lit,
    max_by,
    struct,
    when,
)

from tillproof.functions.verdicts import changed_columns
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import deduplicate_lines
from tillproof.operators.lookups import ITEM
from tillproof.operators.rows import union_all

PRIMARY = "primary"
BASELINE = "baseline"

VERSION_KEY = ("brand", "scd_item_skey")
VERSION_VALUE_COLUMNS = (
    "pos_fcode",
    "pos_item_desc",
    "current_flag",
    "valid_from",
    "valid_to",
)

_MASTER_VALUE_COLUMNS = (
    "code_food_mlist",
    "erp_item_code",
    "food_type",
    "item_skey",
    "non_food_type",
    "pos_item_chi_desc",
    "pos_item_desc",
)


def select_copy(items: DataFrame, copy_name: str) -> DataFrame:
    """Return the rows of the given copy."""
    return items.filter(col("copy_name") == copy_name)


def union_copies(primary: DataFrame, baseline: DataFrame) -> DataFrame:
    """Union two separately sourced copies, tagging each row with its ``copy_name``."""
    copies = {PRIMARY: primary, BASELINE: baseline}
    return union_all(
        df.withColumn("copy_name", lit(name)) for name, df in copies.items()
    )


def filter_current_versions(scd_items: DataFrame) -> DataFrame:
    """Return the versions flagged exactly 'Y'. Validity dates are ignored, even for past sales."""
    current = scd_items.filter(col("current_flag") == "Y")
    return current.drop("current_flag", "valid_from", "valid_to")


def audit_copies(items: DataFrame) -> DataFrame:
    """Return both copies' row counts and the copy to use for each brand.

    If the counts match, the primary is used regardless of its contents. Otherwise it is considered
    out of sync and the baseline is used, even if the baseline is empty.
    """
    counts = items.groupBy("brand").agg(
        count_if(col("copy_name") == PRIMARY).alias("primary_rows"),
        count_if(col("copy_name") == BASELINE).alias("baseline_rows"),
    )
    counts_match = col("primary_rows") == col("baseline_rows")
    return counts.withColumns(
        {
            "counts_match": counts_match,
            "chosen_copy": when(counts_match, PRIMARY).otherwise(BASELINE),
        }
    )


def chosen_copy(items: DataFrame) -> DataFrame:
    """Return each brand's rows from the single copy that ``audit_copies`` selects for it."""
    choices = audit_copies(items).select("brand", col("chosen_copy").alias("copy_name"))
    return join_many_to_one(items, choices, ["brand", "copy_name"], "left_semi")


def find_item_master_differences(item_master: DataFrame) -> DataFrame:
    """Return items that differ between the copies, flagging those the row-count check would miss."""
    coded_items = item_master.filter(col("pos_fcode").isNotNull())
    changes = changed_columns(_MASTER_VALUE_COLUMNS, f"{PRIMARY}.", f"{BASELINE}.")
    change_kind = (
        when(col(BASELINE).isNull(), "primary_only")
        .when(col(PRIMARY).isNull(), "baseline_only")
        .when(changes != "", "changed")
    )
    differences = _pivot_copies(coded_items, ITEM, _MASTER_VALUE_COLUMNS).filter(
        change_kind.isNotNull()
    )
    return join_many_to_one(differences, audit_copies(item_master), ["brand"]).select(
        *ITEM,
        change_kind.alias("change_kind"),
        when(change_kind == "changed", changes).alias("changed_columns"),
        col("counts_match").alias("hidden_by_count"),
    )


def merge_baseline_versions(scd_items: DataFrame) -> DataFrame:
    """Upsert the baseline's versions into the primary's, tagging each with its ``sync_action``.

    Versions missing from the baseline are retired rather than deleted, as facts may reference them.
    """
    primary = col(PRIMARY)
    baseline = col(BASELINE)
    action = (
        when(baseline.isNull(), "retired")
        .when(primary.isNull(), "inserted")
        .when(primary == baseline, "unchanged")
        .otherwise("updated")
    )
    merged = coalesce(baseline, primary.withField("current_flag", lit("N")))
    return _pivot_copies(scd_items, VERSION_KEY, VERSION_VALUE_COLUMNS).select(
        *VERSION_KEY,
        *(merged[name].alias(name) for name in VERSION_VALUE_COLUMNS),
        action.alias("sync_action"),
    )


def compute_fallback_impact(lines: DataFrame, scd_items: DataFrame) -> DataFrame:
    """Count deduplicated lines per brand-day by how switching copies affects their item version."""
    item_code = col("detail_item_code").alias("pos_fcode")
    line_counts = deduplicate_lines(lines).groupBy(*BRAND_DAY_KEY, item_code).count()
    versions = _pivot_copies(
        filter_current_versions(scd_items), ITEM, ["scd_item_skey"]
    )
    primary = col(PRIMARY)
    baseline = col(BASELINE)
    outcomes = {
        "same_lines": primary == baseline,
        "different_lines": primary != baseline,
        "primary_only_lines": primary.isNotNull() & baseline.isNull(),
        "baseline_only_lines": primary.isNull() & baseline.isNotNull(),
        "unmatched_lines": primary.isNull() & baseline.isNull(),
    }
    counts = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    )
    return (
        join_many_to_one(line_counts, versions, ITEM)
        .groupBy(*BRAND_DAY_KEY)
        .agg(*counts)
    )


def find_version_drift(lines: DataFrame, scd_items: DataFrame) -> DataFrame:
    """Return item-days whose current baseline version differs from the one valid on that day.

    Lines are aggregated to one row per item and day before being joined to the item's versions.
    """
    line_counts = (
        lines.filter(col("detail_item_code").isNotNull())
        .groupBy(*ITEM_DAY_KEY, "trans_date")
        .agg(
            count_distinct("ticket_id", "ticket_seq", "ticket_sub_seq").alias(
                "line_count"
            )
        )
    )
    versions = select_copy(scd_items, BASELINE).withColumnRenamed(
        "pos_fcode", "detail_item_code"
    )
    day = col("trans_date")
    start = col("valid_from")
    end = col("valid_to")
    version_filters = {
        "current_skey": col("current_flag") == "Y",
        "as_of_skey": (start.isNull() | (start <= day)) & (end.isNull() | (day < end)),
    }
    latest_skeys = (
        max_by("scd_item_skey", when(condition, col("row_id"))).alias(name)
        for name, condition in version_filters.items()
    )
    return (
        line_counts.join(versions, ["brand", "detail_item_code"], "left")
        .groupBy(*ITEM_DAY_KEY, "trans_date", "line_count")
        .agg(*latest_skeys)
        .filter(~equal_null(*version_filters))
        .select(
            *BRAND_DAY_KEY,
            col("detail_item_code").alias("item_code"),
            *version_filters,
            "line_count",
        )
    )


def _pivot_copies(
    items: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Pivot each copy's latest values per key into a struct named after the copy; null if absent."""
    latest_values = (
        max_by(
            struct(*value_columns), when(col("copy_name") == copy, col("row_id"))
        ).alias(copy)
        for copy in (PRIMARY, BASELINE)
    )
    return (
        items.filter(col("copy_name").isin(PRIMARY, BASELINE))
        .groupBy(*keys)
        .agg(*latest_values)
    )
