"""Queries that diagnose differences between the POS feed and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillproof.operators import diagnosis
from tillproof.plans.results import store_tickets
from tillproof.queries.common import load_lines_and_warehouse, resolve_output_dir, table
from tillproof.scope import FULL_SCOPE, Scope


def explain_item_diffs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Attribute daily item diffs to missing tickets, extra tickets, double loads or other causes."""
    return diagnosis.explain_item_diffs(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def trace_item_mismatches(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the tickets that contribute to each item mismatch, with their causes."""
    mismatched_tickets = diagnosis.trace_mismatches(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )
    return store_tickets(
        mismatched_tickets,
        resolve_output_dir(spark, out_dir, "traced_mismatches"),
        scope,
    )


def find_masked_differences(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find store and channel differences that net to zero for an item and day."""
    return diagnosis.find_offsetting_differences(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def find_day_shifted_tickets(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find tickets whose feed date is in scope and differs from their warehouse date."""
    shifted = diagnosis.day_shifted_tickets(
        *load_lines_and_warehouse(spark, data_dir, scope.all_days())
    )
    shifted_with_date_key = shifted.withColumn("date_skey", col("candidate_date_skey"))
    return scope.select(shifted_with_date_key).drop("date_skey")


def find_recoded_items(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find items that are recorded under a different code in the warehouse."""
    return diagnosis.recoded_items(*load_lines_and_warehouse(spark, data_dir, scope))


def reconcile_item_families(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate diffs per family of relaunched items to distinguish recoding from lost quantity."""
    item_master = table(spark, data_dir, "item_master", scope.all_days())
    return diagnosis.compare_families(
        *load_lines_and_warehouse(spark, data_dir, scope), item_master
    )


def mismatch_root_causes(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, limit: int = 10
) -> DataFrame:
    """Find the day, store and channel slices that best explain the mismatched tickets."""
    return diagnosis.find_root_causes(
        *load_lines_and_warehouse(spark, data_dir, scope), limit
    )
