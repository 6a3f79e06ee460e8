"""Prepare the till feed for other operators: parse types, add keys and link lines to main items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct

from tillproof.functions.amounts import is_bad_qty, numeric_qty
from tillproof.functions.dates import date_key
from tillproof.keys import LINE_COLUMNS, POSITION_KEY, LINE_ITEM_KEY, TICKET_COLUMNS
from tillproof.operators.groups import SKEW_SAFE_STRATEGY, GroupStrategy
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import keep_min_by
from tillproof.schemas import require_columns
from tillproof.sources.scratch import materialize


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Normalize raw feed rows to warehouse conventions. Operators refer to the result as *lines*.

    Adds ``date_skey`` and ``detail_item_code`` and parses ``qty`` as a number. The original string
    is kept in ``raw_qty``, and ``has_bad_qty`` distinguishes unparseable from missing quantities.
    """
    require_columns(
        raw_lines.columns, ("trans_date", "item_code", "qty"), "the till feed"
    )
    return raw_lines.withColumnRenamed("qty", "raw_qty").withColumns(
        {
            "date_skey": date_key("trans_date"),
            "detail_item_code": col("item_code"),
            "qty": numeric_qty("raw_qty"),
            "has_bad_qty": is_bad_qty("raw_qty"),
        }
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first row sent (lowest ``sync_id``) per line key and item, ignoring arrival order."""
    return keep_min_by(lines, LINE_ITEM_KEY, "sync_id")


def find_invalid_qty_lines(lines: DataFrame) -> DataFrame:
    """Return the keys, ``sync_id`` and ``raw_qty`` of deduplicated lines with an unparseable quantity.

    Such rows are normally rare. Their keys are materialized first, so that Spark knows their size
    and can look for earlier duplicates without shuffling the feed.
    """
    invalid_keys = materialize(
        lines.filter("has_bad_qty").select(*LINE_ITEM_KEY).distinct(), "unreadable"
    )
    affected_lines = join_many_to_one(
        lines, invalid_keys, LINE_ITEM_KEY, "left_semi", nulls_pair=True
    )
    return (
        deduplicate_lines(affected_lines)
        .filter("has_bad_qty")
        .select(*LINE_ITEM_KEY, "sync_id", "raw_qty")
    )


def with_business_keys(lines: DataFrame) -> DataFrame:
    """Add deterministic string business keys for the ticket and the line.

    Only the brand can contain the separator, and a fixed number of integers follows it, so
    the keys of different tickets or lines never collide.
    """
    return lines.withColumns(
        {
            "uniqu_ticket_number": concat_ws("|", *TICKET_COLUMNS),
            "item_sales_bkey": concat_ws("|", *LINE_COLUMNS),
        }
    )


def with_item_roles(
    lines: DataFrame, groups: GroupStrategy = SKEW_SAFE_STRATEGY
) -> DataFrame:
    """Link each line to the main item or combo under which it was sold.

    The parent of a ticket position is its line with the lowest ``ticket_sub_seq``, then
    ``sync_id``. Adds the parent's item as ``main_item_code``, ``is_parent``, and ``in_combo`` for
    positions that have components.
    """
    lines_with_parent = groups.with_totals(
        lines,
        POSITION_KEY,
        _parent=F.min(struct("ticket_sub_seq", "sync_id", "detail_item_code")),
        _last_sub_seq=F.max("ticket_sub_seq"),
    )
    return lines_with_parent.withColumns(
        {
            "main_item_code": col("_parent.detail_item_code"),
            "is_parent": col("sync_id") == col("_parent.sync_id"),
            "in_combo": col("_last_sub_seq") > col("_parent.ticket_sub_seq"),
        }
    ).drop("_parent", "_last_sub_seq")


def get_item_lines(lines: DataFrame, item_code: str) -> DataFrame:
    """Return the deduplicated lines for an exact item code, to trace the source of its quantity."""
    item_lines = deduplicate_lines(lines.filter(col("detail_item_code") == item_code))
    return item_lines.select("sync_id", *LINE_COLUMNS, "detail_item_code", "qty")
