"""Idempotent incremental merges of batches into running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillproof.functions.columns import alias_columns
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import union_all

LAST_BATCH_SCHEMA = {"last_batch": "bigint"}


def merge_batch_idempotently(
    totals: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    **aggregates: Column
) -> DataFrame:
    """Merge a batch's changes into the running totals using ``aggregates``.

    Batch IDs must be increasing. Each total records the ``last_batch`` applied to it, so replaying
    a fully or partially applied batch only updates the keys that have not received it yet.
    """
    applied_keys = totals.filter(col("last_batch") >= batch_id).select(*keys)
    pending = join_many_to_one(
        changes, applied_keys, keys, "left_anti", nulls_pair=True
    )
    combined = union_all([totals, pending.withColumn("last_batch", lit(batch_id))])
    return combined.groupBy(*keys).agg(
        *alias_columns(aggregates), F.max("last_batch").alias("last_batch")
    )
