"""Reconciliation checks beyond item quantities: by store, ticket, line, column and day.

Each takes typed lines, deduplicates them and compares the result with all warehouse rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    when,
    xxhash64,
)

from tillproof.functions.amounts import net_amount, total
from tillproof.functions.verdicts import (
    changed_columns,
    guarded_percent,
    presence,
    verdict,
)
from tillproof.keys import (
    BRAND_DAY_KEY,
    LINE_COLUMNS,
    LINE_ITEM_KEY,
    TICKET_KEY,
    TICKET_COLUMNS,
)
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.lines import deduplicate_lines
from tillproof.operators.rows import keep_max_by
from tillproof.operators.sides import (
    union_sides,
    baseline_col,
    candidate_col,
    side_counts,
    side_totals,
    sides_match,
)

# Line-level value columns shared by both fact tables.
LINE_VALUE_COLUMNS = (
    "disc_amt",
    "loc_code",
    "org_sales_channel_code",
    "orig_sales_amt",
    "qty",
)

_FINGERPRINT_COLUMNS = (
    "ticket_id",
    "ticket_seq",
    "ticket_sub_seq",
    "detail_item_code",
    "qty",
)


def compare_store_amounts(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare feed and warehouse sales and discounts per store and day, in the till's currency."""
    amount_cols = (
        "candidate_sales_amt",
        "baseline_sales_amt",
        "candidate_disc_amt",
        "baseline_disc_amt",
    )
    return (
        union_sides(deduplicate_lines(lines), warehouse)
        .groupBy(*BRAND_DAY_KEY, "loc_code")
        .agg(
            *side_counts("rows"),
            *side_totals("orig_sales_amt", "sales_amt"),
            *side_totals("disc_amt", "disc_amt"),
        )
        .select(
            *BRAND_DAY_KEY,
            "loc_code",
            presence(col("candidate_rows") > 0, col("baseline_rows") > 0).alias(
                "presence"
            ),
            *amount_cols,
            verdict(sides_match("sales_amt", "disc_amt")).alias("status"),
        )
    )


def compare_ticket_totals(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each side's line count, quantity and sales for every ticket on either side.

    ``qty_differs`` flags quantity mismatches. Store and channel are the minimum across both sides.
    """
    deduplicated = apply_per_group(
        lines,
        TICKET_KEY,
        lambda df, groups: deduplicate_lines(groups.gather(df, TICKET_KEY)),
    )
    return (
        union_sides(deduplicated, warehouse)
        .groupBy(*TICKET_KEY)
        .agg(
            *side_counts("lines"),
            *side_totals("qty", "qty"),
            *side_totals("orig_sales_amt", "sales_amt"),
            F.min("loc_code").alias("loc_code"),
            F.min("org_sales_channel_code").alias("org_sales_channel_code"),
        )
        .withColumn("qty_differs", ~sides_match("qty"))
    )


def differing_tickets(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find tickets that are missing on one side or differ in line count, quantity or sales."""
    metrics = ("lines", "qty", "sales_amt")
    finding = (
        when(col("baseline_lines") == 0, "missing_in_warehouse")
        .when(col("candidate_lines") == 0, "missing_in_feed")
        .otherwise("differs")
    )
    return (
        compare_ticket_totals(lines, warehouse)
        .filter(~sides_match(*metrics))
        .select(
            *TICKET_COLUMNS,
            finding.alias("finding"),
            *(
                f"{side}_{name}"
                for name in metrics
                for side in ("candidate", "baseline")
            ),
        )
    )


def pair_lines(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return every sales line on either side, with ``candidate_<value>`` and ``baseline_<value>``.

    One aggregation pairs the sides and deduplicates the feed, since only feed rows have a
    ``sync_id``. Baseline values may come from different rows if ``baseline_rows`` exceeds 1.
    """
    return (
        union_sides(lines, warehouse)
        .groupBy(*LINE_ITEM_KEY)
        .agg(
            F.min("sync_id").alias("sync_id"),
            count_if(~col("is_candidate")).alias("baseline_rows"),
            *(
                min_by(name, "sync_id").alias(f"candidate_{name}")
                for name in LINE_VALUE_COLUMNS
            ),
            *(
                F.min(baseline_col(name)).alias(f"baseline_{name}")
                for name in LINE_VALUE_COLUMNS
            ),
            min_by("received_at", "sync_id").alias("received_at"),
            F.min("create_date").alias("create_date"),
        )
    )


def find_mismatched_lines(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find lines that are missing on one side, duplicated in the warehouse or differ in value."""
    finding = (
        when(col("baseline_rows") == 0, "missing_in_warehouse")
        .when(col("sync_id").isNull(), "missing_in_feed")
        .when(col("baseline_rows") > 1, "repeated_in_warehouse")
        .when(~sides_match(*LINE_VALUE_COLUMNS), "changed")
    )
    changes = changed_columns(LINE_VALUE_COLUMNS, "candidate_", "baseline_")
    # Only equality matters here, so hash the string columns to avoid a sort-based aggregation.
    hashed_cols = {
        name: when(isnotnull(name), xxhash64(name))
        for name in ("loc_code", "org_sales_channel_code")
    }
    return (
        pair_lines(lines.withColumns(hashed_cols), warehouse.withColumns(hashed_cols))
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(
            *LINE_COLUMNS,
            "detail_item_code",
            "finding",
            when(col("finding") == "changed", changes).alias("changed_columns"),
            "sync_id",
            "baseline_rows",
        )
    )


def column_mismatch_rates(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compute daily per-column mismatch rates between the warehouse and the deduplicated feed."""

    def with_candidate_values(df: DataFrame, groups: GroupStrategy) -> DataFrame:
        aggregates = {
            f"candidate_{name}": min_by(name, "sync_id") for name in LINE_VALUE_COLUMNS
        }
        return groups.with_totals(
            df, LINE_ITEM_KEY, in_feed=F.max("is_candidate"), **aggregates
        )

    combined = apply_per_group(
        union_sides(lines, warehouse), TICKET_KEY, with_candidate_values
    )
    pairs = combined.filter("in_feed AND NOT is_candidate")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("compared_pairs"),
            count_if(~equal_null(name, f"candidate_{name}")).alias("differing_pairs"),
            count_if(isnull(name) != isnull(f"candidate_{name}")).alias(
                "one_null_pairs"
            ),
        )
        for name in LINE_VALUE_COLUMNS
    )
    return (
        pairs.groupBy(*BRAND_DAY_KEY)
        .agg(array(*column_stats).alias("columns"))
        .select(*BRAND_DAY_KEY, inline("columns"))
        .withColumn(
            "diff_percent", guarded_percent("differing_pairs", "compared_pairs")
        )
    )


def compute_day_fingerprints(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Fingerprint each side's lines per day. Matching days need no row-level comparison."""
    per_side = (
        union_sides(deduplicate_lines(lines), warehouse)
        .groupBy(*BRAND_DAY_KEY, "is_candidate")
        .agg(
            count("*").alias("rows"),
            _fingerprint(_FINGERPRINT_COLUMNS).alias("fingerprint"),
        )
    )
    candidate = F.max(candidate_col("fingerprint"))
    baseline = F.max(baseline_col("fingerprint"))
    return per_side.groupBy(*BRAND_DAY_KEY).agg(
        coalesce(F.max(candidate_col("rows")), lit(0)).alias("candidate_rows"),
        coalesce(F.max(baseline_col("rows")), lit(0)).alias("baseline_rows"),
        equal_null(candidate, baseline).alias("same_content"),
        candidate.alias("candidate_fingerprint"),
        baseline.alias("baseline_fingerprint"),
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find brand-days whose rows differ between two snapshots of a table, counting duplicates.

    Days are compared by fingerprints of all columns to avoid shuffling the rows. Each result has
    the day's new ``fingerprint``, which is null if the day no longer has any rows.
    """

    def compute_fingerprints(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*BRAND_DAY_KEY).agg(
            _fingerprint(before.columns).alias(output_col)
        )

    old = compute_fingerprints(before, "old")
    new = compute_fingerprints(after, "fingerprint")
    days = old.join(new, list(BRAND_DAY_KEY), "full")
    return days.filter("old IS DISTINCT FROM fingerprint").drop("old")


def find_unreconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find completed online orders with no ticket, no amount or an order/ticket amount mismatch."""
    completed = keep_max_by(orders, ["order_no", "brand"], "update_id").filter(
        col("order_status") == "completed"
    )
    tickets = (
        deduplicate_lines(lines)
        .groupBy(*TICKET_KEY)
        .agg(total(net_amount()).alias("ticket_amt"))
    )
    finding = (
        when(col("ticket_amt").isNull(), "no_ticket")
        .when(col("order_amt").isNull(), "no_amount")
        .when(col("order_amt") != col("ticket_amt"), "amount_differs")
    )
    return (
        join_many_to_one(completed, disable_broadcast(tickets), TICKET_KEY)
        .select(
            "brand", "order_no", "date_skey", "ticket_id", "order_amt", "ticket_amt"
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def _fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into a digest of the row count and two sums of independent 64-bit row hashes.

    Sums don't depend on order or partitioning and, unlike XOR, don't let duplicate rows cancel
    out. ``xxhash64`` skips nulls, so each column's null indicator is hashed as well.
    """
    hashes = (xxhash64(lit(seed), *map(isnull, columns), *columns) for seed in (1, 2))
    sums = (F.sum(row_hash.cast("decimal(20,0)")) for row_hash in hashes)
    return sha2(concat_ws(":", count("*"), *sums), 256)
