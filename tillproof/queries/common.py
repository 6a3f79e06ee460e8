"""Shared helpers for loading query inputs and resolving output paths."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators.lines import parse_lines
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import create_scratch_folder
from tillproof.sources.tables import ParquetFolder


def table(
    spark: SparkSession, data_dir: str, name: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read a raw input table."""
    return ParquetFolder(spark, data_dir).read(name, scope)


def lines(spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read the POS feed and parse it into typed lines."""
    return parse_lines(table(spark, data_dir, "pos_lines", scope))


def load_lines_and_warehouse(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> tuple[DataFrame, DataFrame]:
    """Load the parsed POS lines and the warehouse fact table for comparison."""
    return lines(spark, data_dir, scope), table(
        spark, data_dir, "warehouse_fact", scope
    )


def load_run_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the item diff log and summary log of previous validation runs."""
    return table(spark, data_dir, "item_diff_log"), table(
        spark, data_dir, "summary_log"
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return an output path under ``out_dir``, or a new scratch directory if it is ``None``."""
    return (
        create_scratch_folder(spark, name) if out_dir is None else f"{out_dir}/{name}"
    )
