"""Faults of the warehouse's loading: delays, double loads, lost signs and wrong stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    floor,
    min_by,
    when,
)

from tillproof.functions.amounts import total
from tillproof.functions.columns import alias_columns
from tillproof.keys import BRAND_DAY_KEY, LINE_COLUMNS, LINE_ITEM_KEY, TICKET_KEY
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import deduplicate_lines
from tillproof.operators.sides import (
    union_sides,
    baseline_col,
    candidate_col,
    side_counts,
)
from tillproof.schemas import TABLES
from tillproof.sources.scratch import materialize


def compute_load_lag(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """For each ticket of the feed, over all days, when it arrived and when it was first loaded.

    One that isn't loaded is 'lost' if the warehouse has since loaded a ticket of its brand from the
    same or a later day, and otherwise 'pending'.
    """
    tickets = materialize(
        union_sides(lines, warehouse)
        .groupBy("ticket_id", "brand")
        .agg(
            F.min(candidate_col("date_skey")).alias("date_skey"),
            F.min("received_at").alias("arrived_at"),
            F.min("create_date").alias("loaded_at"),
            (~F.min("is_candidate")).alias("is_loaded"),
        )
        .filter(col("date_skey").isNotNull()),
        "ticket-loads",
    )
    from_this_day_on = Window.partitionBy("brand").orderBy(desc("date_skey"))
    progress = tickets.groupBy(*BRAND_DAY_KEY).agg(
        F.max(F.max("loaded_at")).over(from_this_day_on).alias("passed_at")
    )
    lag = (col("loaded_at") - col("arrived_at")).cast("decimal(24,6)")
    status = (
        when(col("is_loaded"), "loaded")
        .when(col("passed_at") > col("arrived_at"), "lost")
        .otherwise("pending")
    )
    return join_many_to_one(tickets, progress, BRAND_DAY_KEY).select(
        "brand",
        "ticket_id",
        "date_skey",
        "arrived_at",
        "loaded_at",
        floor(lag).cast("bigint").alias("lag_seconds"),
        status.alias("status"),
    )


def find_duplicate_loads(warehouse: DataFrame) -> DataFrame:
    """Per load time and day, the rows that the warehouse already had and what they added.

    Rows are copies if they differ in nothing but their load time. The earliest is the original.
    """
    content = [name for name in TABLES["warehouse_fact"] if name != "create_date"]
    first = col("first_loaded_at")
    surplus = col("surplus")
    # After counting, a row's copies are one row per load, so no window is large.
    return (
        warehouse.groupBy(*content, "create_date")
        .count()
        .withColumn(
            "first_loaded_at", F.min("create_date").over(Window.partitionBy(*content))
        )
        .withColumn(
            "surplus", col("count") - equal_null("create_date", first).cast("int")
        )
        .groupBy("brand", "create_date", "date_skey")
        .agg(
            F.sum("count").alias("loaded_rows"),
            F.sum(surplus).alias("surplus_rows"),
            count_distinct(when(surplus > 0, col("ticket_id"))).alias("ticket_count"),
            total(col("qty") * surplus).alias("added_qty"),
            F.min(when(surplus > 0, first)).alias("first_loaded_at"),
        )
        .filter(col("surplus_rows") > 0)
    )


def find_refund_sign_errors(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The kept lines with a negative quantity that the warehouse books with a positive one."""
    # Refunds are few. Written down first, they cut both sides before anything is shuffled.
    refunds = materialize(
        lines.filter("qty < 0").select(*LINE_ITEM_KEY).distinct(), "refunds"
    )
    rows = union_sides(lines, warehouse.filter("qty > 0"))
    booked = baseline_col("qty")
    negated = -min_by("qty", "sync_id")
    figures = {
        "xref": min_by("xref", "sync_id"),
        "candidate_qty": min_by("qty", "sync_id"),
        "positive_rows": count(booked),
        "positive_qty": total(booked),
        "sign_only": (F.min(booked) == negated) & (F.max(booked) == negated),
    }
    return (
        join_many_to_one(rows, refunds, LINE_ITEM_KEY, "left_semi", nulls_pair=True)
        .groupBy(*LINE_ITEM_KEY)
        .agg(F.min("sync_id").alias("sync_id"), *alias_columns(figures))
        .filter("candidate_qty < 0 AND positive_rows > 0")
        .select("sync_id", *LINE_COLUMNS, "detail_item_code", *figures)
    )


def find_store_mismatches(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Pairs of a store that only the feed names on a ticket and one that only the warehouse does.

    ``ticket_share`` is their part of the feed store's tickets on those days; 1 means whole days.
    """
    bookings = materialize(
        union_sides(deduplicate_lines(lines), warehouse)
        .groupBy(*TICKET_KEY, "loc_code")
        .agg(*side_counts("rows"), total(baseline_col("qty")).alias("qty")),
        "bookings",
    )
    ours = col("loc_code").alias("candidate_loc_code")
    theirs = col("loc_code").alias("baseline_loc_code")
    store_day = [*BRAND_DAY_KEY, "candidate_loc_code"]
    moved = (
        bookings.filter("baseline_rows = 0")
        .select(*TICKET_KEY, ours)
        .join(
            bookings.filter("candidate_rows = 0").select(*TICKET_KEY, theirs, "qty"),
            list(TICKET_KEY),
        )
        .groupBy(*store_day, "baseline_loc_code")
        .agg(count("*").alias("moved"), F.sum("qty").alias("qty"))
    )
    sold = bookings.filter("candidate_rows > 0").groupBy(*BRAND_DAY_KEY, ours).count()
    return (
        join_many_to_one(moved, sold, store_day, nulls_pair=True)
        .groupBy("brand", "candidate_loc_code", "baseline_loc_code")
        .agg(
            F.sum("moved").alias("ticket_count"),
            count("*").alias("day_count"),
            F.min("date_skey").alias("first_date_skey"),
            F.max("date_skey").alias("last_date_skey"),
            total("qty").alias("moved_qty"),
            (F.sum("moved") / F.sum("count")).alias("ticket_share"),
        )
    )
