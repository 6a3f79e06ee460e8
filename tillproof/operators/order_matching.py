"""Match online order updates to the till lines received within a time tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from tillproof.functions.amounts import zero_if_null
from tillproof.functions.dates import hours
from tillproof.keys import TICKET_KEY, TICKET_COLUMNS
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.rows import union_all

UPDATE_COLUMNS = ("update_id", "order_no", *TICKET_COLUMNS)

# Event types, in tie-break order for events with the same timestamp. This order makes both window
# bounds inclusive.
_WINDOW_END, _ARRIVAL, _WINDOW_START = range(3)


def match_updates(
    updates: DataFrame, lines: DataFrame, tolerance_hours: int = 24
) -> DataFrame:
    """Return, per update, the count and first arrival of its ticket's lines within the tolerance.

    A join would pair every update of a ticket with every one of its lines. Instead, each ticket's
    events are swept once in reverse time order with a running count of arrivals. An update's match
    count is the increase in that count from the end of its window to the start.
    """
    updated_at = col("updated_at")
    tolerance = hours(tolerance_hours)
    window_bounds = array(
        struct((updated_at + tolerance).alias("at"), lit(_WINDOW_END).alias("kind")),
        struct((updated_at - tolerance).alias("at"), lit(_WINDOW_START).alias("kind")),
    )
    boundary_events = updates.select(*UPDATE_COLUMNS, inline(window_bounds))
    arrivals = lines.select(
        *TICKET_KEY,
        "sync_id",
        col("received_at").alias("at"),
        lit(_ARRIVAL).alias("kind")
    )
    return apply_per_group(
        union_all([arrivals, boundary_events]), TICKET_KEY, _match_preceding_arrivals
    )


def _match_preceding_arrivals(events: DataFrame, groups: GroupStrategy) -> DataFrame:
    is_arrival = col("kind") == _ARRIVAL
    is_start = col("kind") == _WINDOW_START
    distinct_events = groups.gather(events, TICKET_KEY).distinct()
    flagged_events = distinct_events.withColumns(
        {"arrived": is_arrival.cast("int"), "earliest": when(is_arrival, col("at"))}
    )
    sort_order = [desc("at"), "kind", "sync_id", "update_id"]
    cumulative = groups.accumulate(
        flagged_events, TICKET_KEY, sort_order, arrived=F.sum, earliest=F.min
    )
    match_count = zero_if_null(
        F.sum(when(is_start, col("arrived")).otherwise(-col("arrived")))
    )
    return (
        cumulative.filter(~is_arrival)
        .groupBy(*UPDATE_COLUMNS)
        .agg(
            match_count.alias("matched_rows"),
            when(match_count > 0, F.min("earliest")).alias("first_received_at"),
            when(match_count > 0, "matched").otherwise("unmatched").alias("status"),
        )
    )
