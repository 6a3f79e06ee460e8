"""Repair stored copies of the warehouse fact and item versions. Inputs are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillproof.keys import LINE_ITEM_KEY, TICKET_KEY
from tillproof.operators.detail_comparison import LINE_VALUE_COLUMNS, pair_lines
from tillproof.operators.item_copies import (
    BASELINE,
    PRIMARY,
    VERSION_KEY,
    VERSION_VALUE_COLUMNS,
    union_copies,
    select_copy,
    merge_baseline_versions,
)
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.lines import find_invalid_qty_lines
from tillproof.operators.rows import keep_max_by, union_all
from tillproof.operators.sides import sides_match
from tillproof.schemas import TABLES
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable

REPAIRED_COLUMNS = ("qty", "orig_sales_amt", "disc_amt")

_WAREHOUSE_SCHEMA = {**TABLES["warehouse_fact"], "repair_action": "string"}
_VERSIONS_SCHEMA = {
    **{
        name: TABLES["scd_items"][name]
        for name in (*VERSION_KEY, *VERSION_VALUE_COLUMNS)
    },
    "sync_action": "string",
}


def get_warehouse_copy_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the warehouse copy table; ``repair_action`` records what the last repair did."""
    return StoredTable(spark, path, _WAREHOUSE_SCHEMA, "ticket_id")


def copy_warehouse(
    warehouse: DataFrame, target: StoredTable, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the scope in the target table with the unmodified warehouse rows."""
    target.replace_within(
        scope, warehouse.withColumn("repair_action", lit("untouched"))
    )


def repair_warehouse(target: StoredTable, lines: DataFrame) -> None:
    """Replace each valid ticket's rows in the target table with its deduplicated feed lines.

    A ticket is valid if it is in the feed and all its deduplicated lines have parseable quantities.
    Other tickets are left unchanged, and days with no feed lines aren't rewritten.
    """
    invalid_tickets = materialize(
        find_invalid_qty_lines(lines).select(*TICKET_KEY).distinct(), "doubtful"
    )
    valid_lines = join_many_to_one(lines, invalid_tickets, TICKET_KEY, "left_anti")
    target.merge(lines, lambda existing: _apply_repairs(existing, valid_lines))


def get_versions_copy_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the job's item versions table; ``sync_action`` records what the last sync did."""
    return StoredTable(spark, path, _VERSIONS_SCHEMA, "scd_item_skey", ("brand",))


def copy_versions(scd_items: DataFrame, target: StoredTable) -> None:
    """Write the latest row for each item version in the primary copy."""
    target.replace(keep_max_by(select_copy(scd_items, PRIMARY), VERSION_KEY, "row_id"))


def sync_versions(target: StoredTable, scd_items: DataFrame) -> None:
    """Merge baseline versions into the target: insert, update and retire, but never delete."""
    baseline = select_copy(scd_items, BASELINE)

    def merge_versions(existing: DataFrame) -> DataFrame:
        return merge_baseline_versions(
            union_copies(existing.withColumn("row_id", lit(0)), baseline)
        )

    target.finish_merge()
    target.merge(union_all([target.read(), baseline]), merge_versions)


def _apply_repairs(existing: DataFrame, valid_lines: DataFrame) -> DataFrame:
    valid_tickets = disable_broadcast(valid_lines.select(*TICKET_KEY).distinct())
    untouched_lines = join_many_to_one(existing, valid_tickets, TICKET_KEY, "left_anti")

    is_unchanged = (col("baseline_rows") == 1) & sides_match(*REPAIRED_COLUMNS)
    action = (
        when(col("baseline_rows") == 0, "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    value_cols = (
        when(is_unchanged, col(f"baseline_{name}"))
        .otherwise(col(f"candidate_{name}"))
        .alias(name)
        for name in LINE_VALUE_COLUMNS
    )
    repaired_lines = (
        pair_lines(valid_lines, existing)
        .filter(col("sync_id").isNotNull())
        .select(
            *LINE_ITEM_KEY,
            *value_cols,
            coalesce("create_date", "received_at").alias("create_date"),
            action.alias("repair_action"),
        )
    )
    return repaired_lines.unionByName(
        untouched_lines.withColumn("repair_action", lit("untouched"))
    )
