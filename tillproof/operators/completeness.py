"""Completeness checks: late-arriving lines, missing store-days, receipt gaps, volume anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    when,
)

from tillproof.functions.dates import hours, weekday_no
from tillproof.keys import BRAND_DAY_KEY, LINE_ITEM_KEY
from tillproof.operators.calendar import date_spine
from tillproof.operators.lookups import get_latest_stores
from tillproof.operators.rows import keep_min_by
from tillproof.operators.sides import union_sides
from tillproof.scope import Scope

STORE_KEY = ("brand", "loc_code")

# The nightly validation of a business day starts at this hour of the next day.
NIGHTLY_RUN_HOUR = 4

# Receipt numbers are 32-bit, so there are at most 65,536 numbers per block and blocks per till.
_RECEIPT_BLOCK_BITS = 16

_MIN_PEERS = 3
_ANOMALY_FACTOR = 2


def is_late(run_hour: int = NIGHTLY_RUN_HOUR) -> Column:
    """Return whether a line arrived too late for the nightly validation of its business day."""
    return col("received_at") >= col("trans_date").cast("timestamp_ntz") + hours(
        24 + run_hour
    )


def late_days(lines: DataFrame, run_hour: int = NIGHTLY_RUN_HOUR) -> DataFrame:
    """Return brand-days with late-arriving lines, with ``late_rows`` and total ``input_rows``."""
    return (
        lines.groupBy(*BRAND_DAY_KEY)
        .agg(
            count_if(is_late(run_hour)).alias("late_rows"),
            count("*").alias("input_rows"),
        )
        .filter(col("late_rows") > 0)
    )


def compute_arrival_lags(lines: DataFrame) -> DataFrame:
    """Count each store's lines by first-arrival lag in days, with the cumulative share."""
    first_arrivals = keep_min_by(lines, LINE_ITEM_KEY, "received_at", "sync_id")
    lag = greatest(datediff(col("received_at").cast("date"), "trans_date"), lit(0))
    store_window = Window.partitionBy(*STORE_KEY)
    share = F.sum("line_count").over(store_window.orderBy("lag_days")) / F.sum(
        "line_count"
    ).over(store_window)
    return (
        first_arrivals.groupBy(*STORE_KEY, lag.alias("lag_days"))
        .agg(count("*").alias("line_count"))
        .withColumn("cumulative_share", share)
    )


def find_missing_store_days(
    lines: DataFrame,
    warehouse: DataFrame,
    stores: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Find days in the range when an open store has no rows in the feed, the warehouse or both."""
    scope = Scope((first_day, last_day))
    expected = date_spine(
        get_latest_stores(stores),
        greatest("open_date", lit(first_day)),
        least("close_date", lit(last_day)),
    )
    observed = (
        union_sides(scope.select(lines), scope.select(warehouse))
        .groupBy("loc_code", "date_skey")
        .agg(
            count_if("is_candidate").alias("feed_rows"),
            count_if(~col("is_candidate")).alias("warehouse_rows"),
        )
    )
    no_feed = col("feed_rows") == 0
    no_warehouse = col("warehouse_rows") == 0
    finding = (
        when(no_feed & no_warehouse, "silent_on_both")
        .when(no_feed, "missing_in_feed")
        .otherwise("missing_in_warehouse")
    )
    return (
        expected.join(observed, ["loc_code", "date_skey"], "left")
        .fillna(0, ["feed_rows", "warehouse_rows"])
        .filter(no_feed | no_warehouse)
        .select(
            "loc_code",
            "date_skey",
            "brand",
            "store_name",
            "feed_rows",
            "warehouse_rows",
        )
        .withColumn("finding", finding)
    )


def find_receipt_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps in each till's receipt sequence: issued tickets that never reached the feed.

    To avoid sorting a till's entire sequence, gaps are found within blocks of receipt numbers,
    and then between consecutive blocks.
    """
    receipts = (
        lines.dropna(subset=["till_id", "ticket_no"])
        .groupBy("till_id", col("ticket_no").alias("low"))
        .agg(
            F.min("trans_date").alias("low_date"),
            F.max("trans_date").alias("high_date"),
        )
        .withColumns(
            {"high": col("low"), "block": shiftright("low", _RECEIPT_BLOCK_BITS)}
        )
    )
    blocks = receipts.groupBy("till_id", "block").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        min_by("low_date", "low").alias("low_date"),
        max_by("high_date", "high").alias("high_date"),
    )
    return _find_gaps_between_spans(receipts, "till_id", "block").unionByName(
        _find_gaps_between_spans(blocks, "till_id")
    )


def daily_tickets(lines: DataFrame) -> DataFrame:
    """Count distinct tickets per store and day. Days without lines are omitted."""
    return (
        lines.filter(col("loc_code").isNotNull())
        .groupBy(*STORE_KEY, "date_skey", "trans_date")
        .agg(count_distinct("ticket_id").alias("ticket_count"))
    )


def detect_volume_anomalies(lines: DataFrame) -> DataFrame:
    """Compare daily ticket counts with the median of the store's other days on that weekday."""
    weekday_window = Window.partitionBy(*STORE_KEY, "weekday_no")
    ranked = (
        daily_tickets(lines)
        .withColumn("weekday_no", weekday_no("trans_date"))
        .withColumns(
            {
                "place": row_number().over(
                    weekday_window.orderBy("ticket_count", "date_skey")
                ),
                "peer_days": count("*").over(weekday_window) - 1,
            }
        )
    )
    rank = col("place")
    peer_days = col("peer_days")
    tickets = col("ticket_count")

    def get_peer_tickets(position: Column) -> Column:
        """Return the ticket count at ``position`` in sorted order, skipping the current row."""
        at_position = F.max(when(rank == position, tickets)).over(weekday_window)
        at_next_position = F.max(when(rank == position + 1, tickets)).over(
            weekday_window
        )
        return when(position < rank, at_position).otherwise(at_next_position)

    median = col("peer_median")
    verdict = (
        when(peer_days < _MIN_PEERS, "unknown")
        .when(tickets < median / _ANOMALY_FACTOR, "low")
        .when(tickets > median * _ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    median_expr = (
        get_peer_tickets(floor((peer_days + 1) / 2))
        + get_peer_tickets(floor(peer_days / 2) + 1)
    ) / 2
    return ranked.select(
        *STORE_KEY,
        "date_skey",
        "ticket_count",
        "peer_days",
        median_expr.alias("peer_median")
    ).withColumn("verdict", verdict)


def _find_gaps_between_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Find the missing number ranges between consecutive ``[low, high]`` spans."""
    span_window = Window.partitionBy(*keys).orderBy("low")
    missing_count = col("low").cast("bigint") - col("before") - 1
    return (
        spans.withColumns(
            {
                "before": F.lag("high").over(span_window),
                "date_before": F.lag("high_date").over(span_window),
            }
        )
        .filter(missing_count > 0)
        .select(
            "till_id",
            (col("before") + 1).alias("gap_start"),
            (col("low") - 1).alias("gap_end"),
            missing_count.alias("missing_count"),
            "date_before",
            col("low_date").alias("date_after"),
        )
    )
