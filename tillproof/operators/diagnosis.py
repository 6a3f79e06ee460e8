"""Root-cause analysis of differences between the feed and the warehouse fact table."""

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    translate,
    trim,
    when,
)

from tillproof.concurrency import run_concurrently
from tillproof.functions.amounts import total
from tillproof.functions.columns import all_of, is_missing
from tillproof.functions.dates import key_date
from tillproof.functions.verdicts import signed_diff
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY, LINE_KEY, TICKET_KEY
from tillproof.operators.detail_comparison import compare_ticket_totals
from tillproof.operators.graphs import find_connected_components
from tillproof.operators.item_comparison import compare_items, mismatches
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.lines import deduplicate_lines
from tillproof.operators.sides import (
    union_sides,
    baseline_col,
    candidate_col,
    side_counts,
    side_totals,
    sides_match,
)
from tillproof.schemas import TABLES, create_literal_df
from tillproof.sources.scratch import materialize

_SLICE_COLUMNS = ("date_skey", "loc_code", "org_sales_channel_code")
_CAUSE_SCHEMA = {
    "round_no": "int",
    "brand": "string",
    "date_skey": "int",
    "loc_code": "string",
    "org_sales_channel_code": "string",
    "differing_tickets": "bigint",
    "agreeing_tickets": "bigint",
}


def explain_item_diffs(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Split daily item differences into missing tickets, extra tickets, double loads and other."""
    load_counts = warehouse.groupBy(*TABLES["warehouse_fact"]).agg(
        count("*").alias("loads")
    )
    warehouse_totals = load_counts.withColumns(
        {
            "qty": col("qty") * col("loads"),
            "surplus_qty": col("qty") * (col("loads") - 1),
        }
    )
    # Filter first so only the few ticket items with a difference or a double load are joined.
    discrepancies = (
        _drop_null_item_codes(union_sides(deduplicate_lines(lines), warehouse_totals))
        .groupBy(*TICKET_KEY, "detail_item_code")
        .agg(*side_totals("qty", "qty"), total("surplus_qty").alias("surplus_qty"))
        .withColumn("ticket_diff", signed_diff("candidate_qty", "baseline_qty"))
        .filter((col("ticket_diff") != 0) | (col("surplus_qty") != 0))
    )
    unmatched_tickets = (
        union_sides(lines, warehouse)
        .groupBy(*TICKET_KEY)
        .agg(
            F.min("is_candidate").alias("is_missing"),
            F.max("is_candidate").alias("in_feed"),
        )
        .filter(col("is_missing") | ~col("in_feed"))
    )
    diff = col("ticket_diff")
    surplus = col("surplus_qty")
    missing = col("is_missing")
    on_both_sides = missing.isNull()
    return (
        join_many_to_one(
            discrepancies, disable_broadcast(unmatched_tickets), TICKET_KEY
        )
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            total(diff).alias("diff"),
            total(when(missing, diff)).alias("missing_ticket_qty"),
            total(when(~missing, diff)).alias("extra_ticket_qty"),
            total(when(on_both_sides, -surplus)).alias("double_load_qty"),
            total(when(on_both_sides, diff + surplus)).alias("other_qty"),
        )
        .transform(mismatches)
    )


def trace_mismatches(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the tickets that contribute to each daily item mismatch, with a cause for each.

    The cause is 'missing_in_warehouse' or 'missing_in_feed' if one side lacks the whole ticket,
    'other_code' if the same quantity is recorded under another item code, and otherwise 'quantity'.
    """
    # The window runs after aggregation, so it sees one row per item regardless of the line count.
    ticket_window = Window.partitionBy(*TICKET_KEY)
    diff = signed_diff("candidate_qty", "baseline_qty")
    cause = (
        when(F.sum("baseline_rows").over(ticket_window) == 0, "missing_in_warehouse")
        .when(F.sum("candidate_rows").over(ticket_window) == 0, "missing_in_feed")
        .when(F.sum(diff).over(ticket_window) == 0, "other_code")
        .otherwise("quantity")
    )
    ticket_items = (
        union_sides(deduplicate_lines(lines), warehouse)
        .groupBy(*TICKET_KEY, "detail_item_code")
        .agg(*side_counts("rows"), *side_totals("qty", "qty"))
        .withColumn("cause", cause)
    )
    ticket_items = materialize(
        _drop_null_item_codes(ticket_items).filter(diff != 0), "differing-tickets"
    )
    item_diffs = (
        ticket_items.groupBy(*ITEM_DAY_KEY)
        .agg(total(diff).alias("item_diff"))
        .filter("item_diff <> 0")
    )
    return join_many_to_one(ticket_items, item_diffs, ITEM_DAY_KEY, "inner").select(
        *ITEM_DAY_KEY,
        "ticket_id",
        "candidate_qty",
        "baseline_qty",
        "item_diff",
        "cause",
    )


def find_offsetting_differences(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find store and channel differences that net to zero and so pass the daily item check."""
    store_channel_diffs = materialize(
        _drop_null_item_codes(union_sides(deduplicate_lines(lines), warehouse))
        .groupBy(*ITEM_DAY_KEY, "loc_code", "org_sales_channel_code")
        .agg(*side_totals("qty", "qty"))
        .withColumn("diff", signed_diff("candidate_qty", "baseline_qty"))
        .transform(mismatches),
        "differing-cells",
    )
    net_zero_items = (
        store_channel_diffs.groupBy(*ITEM_DAY_KEY)
        .agg(F.sum("diff").alias("net"))
        .filter(col("net") == 0)
    )
    return join_many_to_one(
        store_channel_diffs, net_zero_items, ITEM_DAY_KEY, "left_semi"
    )


def day_shifted_tickets(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find tickets that have a single date on each side, where the two dates differ."""
    days_apart = datediff(
        key_date("baseline_date_skey"), key_date("candidate_date_skey")
    )
    return (
        union_sides(lines, warehouse)
        .groupBy("ticket_id", "brand")
        .agg(
            _single_value_or_null(candidate_col("date_skey")).alias(
                "candidate_date_skey"
            ),
            _single_value_or_null(baseline_col("date_skey")).alias(
                "baseline_date_skey"
            ),
            *side_counts("lines"),
            total(baseline_col("qty")).alias("moved_qty"),
        )
        .filter(col("candidate_date_skey") != col("baseline_date_skey"))
        .select(
            "brand",
            "ticket_id",
            "candidate_date_skey",
            "baseline_date_skey",
            days_apart.alias("days_apart"),
            "baseline_lines",
            "moved_qty",
        )
    )


def recoded_items(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find pairs of different item codes that the two sides use for the same lines."""
    return (
        _drop_null_item_codes(union_sides(lines, warehouse))
        .groupBy(*LINE_KEY)
        .agg(
            _single_value_or_null(candidate_col("detail_item_code")).alias(
                "candidate_code"
            ),
            _single_value_or_null(baseline_col("detail_item_code")).alias(
                "baseline_code"
            ),
        )
        .filter(col("candidate_code") != col("baseline_code"))
        .groupBy("brand", "candidate_code", "baseline_code")
        .agg(
            count("*").alias("line_count"),
            F.min("date_skey").alias("first_date_skey"),
            F.max("date_skey").alias("last_date_skey"),
        )
        .withColumn(
            "spelling_only",
            _normalize_code("candidate_code") == _normalize_code("baseline_code"),
        )
    )


def build_item_families(item_master: DataFrame) -> DataFrame:
    """Map each relaunched item to a ``family_code``, the minimum code in its connected component.

    Items are linked by a shared ERP or menu-list code. Each gets an edge only to the minimum item
    sharing that code, which avoids a quadratic number of edges for widely shared codes.
    """
    link_key = ["brand", "link_kind", "link"]
    members = (
        item_master.filter(col("pos_fcode").isNotNull())
        .unpivot(
            ["brand", "pos_fcode"],
            ["erp_item_code", "code_food_mlist"],
            "link_kind",
            "link",
        )
        .filter(~is_missing("link"))
        .withColumnRenamed("pos_fcode", "node")
    )
    edges = join_many_to_one(
        members, members.groupBy(*link_key).agg(F.min("node").alias("other")), link_key
    )
    return find_connected_components(edges, "brand").withColumnsRenamed(
        {"node": "detail_item_code", "least": "family_code"}
    )


def compare_families(
    lines: DataFrame, warehouse: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Sum item differences per family and day. A net of zero indicates recoding, not lost sales."""
    comparison = compare_items(
        _drop_null_item_codes(deduplicate_lines(lines)),
        _drop_null_item_codes(warehouse),
    )
    differences, families = run_concurrently(
        lines.sparkSession,
        lambda: materialize(mismatches(comparison), "item-differences"),
        lambda: build_item_families(item_master),
    )
    return (
        join_many_to_one(differences, families, ["brand", "detail_item_code"])
        .groupBy(
            *BRAND_DAY_KEY,
            coalesce("family_code", "detail_item_code").alias("family_code"),
        )
        .agg(
            count("*").alias("mismatched_items"),
            total(F.abs("diff")).alias("abs_item_diff"),
            total("diff").alias("family_diff"),
        )
        .withColumn("cancels_out", col("family_diff") == 0)
    )


def find_root_causes(
    lines: DataFrame, warehouse: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the day, store and channel slices that best explain ticket quantity mismatches.

    A slice's score is its mismatched minus its matching ticket count. A greedy search selects the
    best slice and excludes its tickets, up to ``limit`` times or until no score is positive. The
    fact tables are scanned once; the search runs on ticket counts per day, store and channel.
    """
    remaining = materialize(
        compare_ticket_totals(lines, warehouse)
        .groupBy("brand", *_SLICE_COLUMNS)
        .agg(
            count_if("qty_differs").alias("differing"),
            count_if(sides_match("qty")).alias("agreeing"),
        ),
        "ticket-cells",
    )
    causes = []
    while (
        len(causes) < limit and (best_slice := _find_best_slice(remaining)) is not None
    ):
        causes.append((len(causes) + 1, *best_slice))
        filter_columns = [
            name for name in ("brand", *_SLICE_COLUMNS) if best_slice[name] is not None
        ]
        remaining = remaining.filter(
            ~all_of(col(name).eqNullSafe(best_slice[name]) for name in filter_columns)
        )
    return create_literal_df(lines.sparkSession, causes, _CAUSE_SCHEMA)


def _find_best_slice(ticket_counts: DataFrame) -> Row | None:
    """Return the slice with the highest positive score, if any, breaking ties by key order."""
    grouping_sets = [
        ["brand", *columns]
        for size in (1, 2, 3)
        for columns in combinations(_SLICE_COLUMNS, size)
    ]
    # A null in a slice means "any value", so exclude groups whose key is an actual null.
    valid_slice_sql = " AND ".join(
        f"({c} IS NOT NULL OR grouping({c}) = 1)" for c in _SLICE_COLUMNS
    )
    score = expr("differing - agreeing")
    return (
        ticket_counts.groupingSets(grouping_sets, "brand", *_SLICE_COLUMNS)
        .agg(
            F.sum("differing").alias("differing"),
            F.sum("agreeing").alias("agreeing"),
            expr(valid_slice_sql).alias("is_slice"),
        )
        .filter(col("is_slice") & (score > 0))
        .drop("is_slice")
        .orderBy(score.desc(), "brand", *_SLICE_COLUMNS)
        .first()
    )


def _drop_null_item_codes(df: DataFrame) -> DataFrame:
    return df.filter(col("detail_item_code").isNotNull())


def _single_value_or_null(value: Column) -> Column:
    """Aggregate to the group's distinct non-null value if there is exactly one, otherwise null."""
    return when(F.min(value) == F.max(value), F.min(value))


def _normalize_code(column: str) -> Column:
    # Avoid upper(), which would also change non-ASCII letters.
    return translate(trim(column), ascii_lowercase, ascii_uppercase)
