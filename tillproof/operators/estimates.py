"""Approximate checks that trade accuracy for lower cost: sketches, quantiles and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    percentile_approx,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillproof.functions.amounts import net_amount, total
from tillproof.keys import BRAND_DAY_KEY, TICKET_KEY
from tillproof.operators.detail_comparison import compare_ticket_totals
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import deduplicate_lines
from tillproof.operators.rows import union_all
from tillproof.operators.sides import union_sides, side_name
from tillproof.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8 percent in 16 kB.
_SKETCH_BITS = 14

_QUANTILES = {"p50_amt": 0.5, "p90_amt": 0.9, "p99_amt": 0.99}

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def daily_sketches(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compute row counts and mergeable ticket and store-item HLL sketches per side and brand-day."""
    has_store_and_item = (
        col("loc_code").isNotNull() & col("detail_item_code").isNotNull()
    )
    store_item_hash = when(has_store_and_item, xxhash64("loc_code", "detail_item_code"))
    return (
        union_sides(lines, warehouse)
        .groupBy(side_name().alias("side"), *BRAND_DAY_KEY)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("ticket_id", _SKETCH_BITS).alias("tickets"),
            hll_sketch_agg(store_item_hash, _SKETCH_BITS).alias("store_items"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches, per day and across all days (null date key)."""
    return sketches.groupingSets(
        [["side", *BRAND_DAY_KEY], ["side", "brand"]], "side", *BRAND_DAY_KEY
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickets")).alias("approx_tickets"),
        hll_sketch_estimate(hll_union_agg("store_items")).alias("approx_store_items"),
    )


def estimate_ticket_value_quantiles(
    lines: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket value per side and store.

    Spark's sketch stores doubles, so each estimate is replaced by the nearest actual ticket value.
    """
    store_key = ("side", "brand", "loc_code")
    tickets = union_sides(deduplicate_lines(lines), warehouse).groupBy(
        *TICKET_KEY, "loc_code", "is_candidate"
    )
    values = tickets.agg(total(net_amount()).alias("value")).withColumn(
        "side", side_name()
    )
    values = materialize(values.select(*store_key, "value"), "ticket-values")
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = values.groupBy(*store_key).agg(quantiles.alias("estimates"))
    nearest_values = (
        min_by("value", F.abs(col("value") - col("estimates")[index])).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    joined = join_many_to_one(values, estimates, store_key, nulls_pair=True)
    return joined.groupBy(*store_key).agg(
        count("*").alias("ticket_count"), *nearest_values
    )


def sample_tickets(
    lines: DataFrame, warehouse: DataFrame, fraction: float
) -> DataFrame:
    """Compare both sides' totals for a deterministic sample of whole tickets.

    Sampling depends only on the ticket key's hash, so each side is filtered during the scan, before
    any shuffle, and both keep the same tickets.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction to sample must be from 0 to 1, not {fraction}")
    is_sampled = _ticket_hash_fraction() < fraction
    return compare_ticket_totals(lines.filter(is_sampled), warehouse.filter(is_sampled))


def estimate_mismatch_rate(sample: DataFrame, brands: DataFrame) -> DataFrame:
    """Estimate the ticket quantity mismatch rate per brand; null if no tickets were sampled."""
    return (
        union_all([sample, brands])
        .groupBy("brand")
        .agg(
            count("ticket_id").alias("sampled_tickets"),
            count_if("qty_differs").alias("differing_tickets"),
        )
        .withColumn(
            "estimated_share", try_divide("differing_tickets", "sampled_tickets")
        )
    )


def _ticket_hash_fraction() -> Column:
    """Map the ticket key's hash to [0, 1) using its top 53 bits, the precision of a double."""
    return shiftrightunsigned(xxhash64(*TICKET_KEY), 11) / float(2**53)
