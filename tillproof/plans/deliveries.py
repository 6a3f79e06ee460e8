"""Incremental upserts of delivered lines into a stored fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from tillproof.keys import LINE_ITEM_KEY
from tillproof.operators.rows import split_at, union_all
from tillproof.schemas import AMOUNT, SOLD_LINE_SCHEMA, conform
from tillproof.sources.stored import StoredTable

_VALUE_COLUMNS = ("qty", "orig_sales_amt")
_SCHEMA = {
    "sync_id": "bigint",
    **SOLD_LINE_SCHEMA,
    **dict.fromkeys(_VALUE_COLUMNS, AMOUNT),
    "inserted_batch": "int",
    "updated_batch": "int",
}


def delivered_fact(spark: SparkSession, path: str) -> StoredTable:
    """Return the fact table: one row per sold line, with its insert and last update batches."""
    return StoredTable(spark, path, _SCHEMA, "sync_id")


def split_by_arrival(lines: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split lines at ascending wall-clock cutoffs; a row exactly on one goes to the later batch."""
    boundaries = (lit(cutoff.isoformat()).cast("timestamp_ntz") for cutoff in cutoffs)
    return split_at(lines, "received_at", boundaries)


def upsert_delivery(fact: StoredTable, lines: DataFrame, batch_no: int) -> None:
    """Insert a batch's new lines and update existing ones where its ``sync_id`` is lower.

    Only the days in the batch are read and rewritten. The upsert is idempotent, even if a previous
    attempt was interrupted.
    """
    batch_col = lit(batch_no)
    incoming = conform(
        lines.withColumns({"inserted_batch": batch_col, "updated_batch": batch_col}),
        _SCHEMA,
    )
    fact.merge(lines, lambda existing: _merge_rows(existing, incoming))


def _merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = union_all(
        [existing.withColumn("stored_sync_id", col("sync_id")), incoming]
    )
    # A redelivery of the existing row ties on sync_id and must not count as an update.
    is_unchanged = F.min("stored_sync_id") == F.min("sync_id")
    updated_batch = when(
        is_unchanged, min_by("updated_batch", "stored_sync_id")
    ).otherwise(min_by("updated_batch", "sync_id"))
    return combined.groupBy(*LINE_ITEM_KEY).agg(
        F.min("sync_id").alias("sync_id"),
        *(min_by(col_name, "sync_id").alias(col_name) for col_name in _VALUE_COLUMNS),
        F.min("inserted_batch").alias("inserted_batch"),
        updated_batch.alias("updated_batch"),
    )
