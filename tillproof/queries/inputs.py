"""Queries that load the inputs and select or compare copies of the item lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillproof.operators import item_copies
from tillproof.operators.calendar import get_distinct_brands
from tillproof.operators.item_copies import (
    BASELINE,
    chosen_copy,
    filter_current_versions,
    select_copy,
)
from tillproof.operators.rows import union_all
from tillproof.plans import inputs, repair
from tillproof.queries.common import lines, resolve_output_dir, table
from tillproof.scope import Scope
from tillproof.sources.tables import ParquetFolder


def load_checked_inputs(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20251101",
    last_day: str = "20251130",
) -> DataFrame:
    """Load a date range's inputs; report row counts and the selected copy per brand and table."""
    source = ParquetFolder(spark, data_dir)
    loaded_inputs = inputs.load_inputs(source, Scope.between(first_day, last_day))
    brands_df = get_distinct_brands(source.read("pos_lines"))
    return inputs.build_load_report(
        brands_df, loaded_inputs, inputs.resolve_item_copies(loaded_inputs)
    )


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine inputs, including both copies of the item lookups."""
    return inputs.load_inputs(ParquetFolder(spark, data_dir)).row_counts()


def checked_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine inputs after selecting one copy of each item lookup."""
    return inputs.resolve_item_copies(
        inputs.load_inputs(ParquetFolder(spark, data_dir))
    ).row_counts()


def brand_day_slice(
    spark: SparkSession, data_dir: str, day: str = "20251115", brand: str | None = None
) -> DataFrame:
    """Read the warehouse fact rows for one day, optionally filtered by brand."""
    return ParquetFolder(spark, data_dir).read("warehouse_fact", Scope.day(day, brand))


def warehouse_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current SCD item versions from the baseline (warehouse) copy."""
    versions_df = filter_current_versions(table(spark, data_dir, "scd_items"))
    return select_copy(versions_df, BASELINE).drop("row_id", "copy_name")


def warehouse_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master attributes from the baseline (warehouse) copy."""
    return select_copy(table(spark, data_dir, "item_master"), BASELINE).drop(
        "row_id", "copy_name"
    )


def choose_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each brand's item master: primary, or baseline if the row counts differ."""
    return chosen_copy(table(spark, data_dir, "item_master"))


def choose_current_scd_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each brand's current SCD items: primary, or baseline if the row counts differ."""
    return chosen_copy(filter_current_versions(table(spark, data_dir, "scd_items")))


def choose_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of both item lookups used to build the fact, with each row's source copy."""
    selectors = {
        "item_master": choose_item_master,
        "scd_items": choose_current_scd_items,
    }
    columns = ("row_id", "brand", "copy_name")
    return union_all(
        selector(spark, data_dir).select(lit(table_name).alias("table_name"), *columns)
        for table_name, selector in selectors.items()
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary and baseline row counts and the selected copy per item lookup and brand."""
    return inputs.audit_item_sources(inputs.load_inputs(ParquetFolder(spark, data_dir)))


def item_copy_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the item master copies, even when their row counts match."""
    return item_copies.find_item_master_differences(
        table(spark, data_dir, "item_master")
    )


def sync_scd_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the baseline SCD items into a stored copy of the primary, and return the result."""
    scd_items_df = table(spark, data_dir, "scd_items")
    target_table = repair.get_versions_copy_table(
        spark, resolve_output_dir(spark, out_dir, "item_versions")
    )
    repair.copy_versions(scd_items_df, target_table)
    repair.sync_versions(target_table, scd_items_df)
    return target_table.read()


def item_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose current item version differs from the version as of the sale date."""
    return item_copies.find_version_drift(
        lines(spark, data_dir), table(spark, data_dir, "scd_items")
    )


def source_fallback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per day whose item version depends on which lookup copy is selected."""
    return item_copies.compute_fallback_impact(
        lines(spark, data_dir), table(spark, data_dir, "scd_items")
    )
