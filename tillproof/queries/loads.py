"""Queries that monitor and audit warehouse loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators import load_audit
from tillproof.plans.baseline import StoredBaseline
from tillproof.queries.common import load_lines_and_warehouse, resolve_output_dir, table
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.database import JdbcSource
from tillproof.sources.tables import ParquetFolder

_PULL_ENDS = (
    datetime(2025, 11, 1),
    datetime(2025, 11, 15),
    datetime(2025, 11, 29),
    datetime.max,
)


def refresh_baseline_totals(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    database: JdbcSource | None = None,
    pull_ends: Sequence[datetime] = _PULL_ENDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally load warehouse item totals into the baseline table, and return the table."""
    if database is not None and database.exact_text is None:
        raise ValueError("pulling only totals needs the database's exact_text")
    source = database or ParquetFolder(spark, data_dir)
    baseline = StoredBaseline(spark, resolve_output_dir(spark, out_dir, "baseline"))
    for end_time in pull_ends:
        baseline.pull(source, end_time, scope)
    return baseline.read()


def warehouse_load_lag(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each ticket's arrival-to-load lag and status (loaded, pending or lost)."""
    return scope.select(
        load_audit.compute_load_lag(
            *load_lines_and_warehouse(spark, data_dir, scope.all_days())
        )
    )


def find_double_loads(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find loads that inserted duplicate rows, with the excess quantity they added."""
    return load_audit.find_duplicate_loads(
        table(spark, data_dir, "warehouse_fact", scope)
    )


def find_lost_refund_signs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find refund lines recorded with a positive quantity in the warehouse."""
    return load_audit.find_refund_sign_errors(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )


def find_misbooked_stores(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Summarize tickets whose store differs between the feed and the warehouse, by store pair."""
    return load_audit.find_store_mismatches(
        *load_lines_and_warehouse(spark, data_dir, scope)
    )
