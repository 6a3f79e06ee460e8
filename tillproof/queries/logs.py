"""Queries that write, read and audit the validation logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillproof.keys import RUN_KEY
from tillproof.operators import log_audit
from tillproof.plans.results import compact_logs
from tillproof.queries.common import load_run_logs, resolve_output_dir, table
from tillproof.schemas import AMOUNT, SUMMARY_METRICS, TABLES, create_empty_df
from tillproof.sources.run_logs import RunLogs


def append_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append historical run summaries to a CSV log, and return the log."""
    logs = _create_unpartitioned_logs(spark, out_dir, "csv_logs")
    logs.append(summaries=table(spark, data_dir, "summary_log"))
    return logs.summaries.read()


def append_item_diffs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append historical item diffs to a CSV log, and return the log."""
    logs = _create_unpartitioned_logs(spark, out_dir, "csv_logs")
    logs.append(items=table(spark, data_dir, "item_diff_log"))
    return logs.items.read()


def append_run_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each day's first run and then its reruns to the CSV logs; return control totals."""
    logs = _create_unpartitioned_logs(spark, out_dir, "csv_logs")
    flagged_dfs = [
        log_audit.with_first_run_flag(df) for df in load_run_logs(spark, data_dir)
    ]
    logs.append(*(df.filter("is_first_run") for df in flagged_dfs))
    logs.append(items=create_empty_df(spark, TABLES["item_diff_log"]))
    logs.append(*(df.filter(~col("is_first_run")) for df in flagged_dfs))
    return log_audit.compute_control_totals(logs.items.read(), logs.summaries.read())


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both logs through CSV and summarize their contents per day."""
    items_df = append_item_diffs(spark, data_dir)
    summaries_df = append_summary(spark, data_dir)
    return log_audit.logged_days(items_df, summaries_df)


def required_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's four required metrics; a summary log missing any of them is rejected."""
    return append_summary(spark, data_dir).select(*RUN_KEY, *SUMMARY_METRICS)


def compact_run_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write new logs with only each day's latest completed run, and return their item rows."""
    logs = _create_unpartitioned_logs(spark, out_dir, "compacted_logs")
    compact_logs(*load_run_logs(spark, data_dir), logs)
    items_df = logs.items.read()
    return items_df.select(
        *RUN_KEY, *(name for name in items_df.columns if name not in RUN_KEY)
    )


def missing_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no completed validation run, and report whether one was started."""
    return log_audit.find_missing_days(*load_run_logs(spark, data_dir))


def stage_count_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose stage row counts indicate fan-out or row loss."""
    return log_audit.find_invariant_violations(table(spark, data_dir, "summary_log"))


def log_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's item rows are consistent with its summary."""
    return log_audit.check_run_consistency(*load_run_logs(spark, data_dir))


def rerun_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item mismatches that each day's latest rerun fixed, introduced or changed."""
    return log_audit.find_rerun_changes(*load_run_logs(spark, data_dir))


def item_mismatch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with mismatches on consecutive days."""
    return log_audit.find_mismatch_streaks(table(spark, data_dir, "item_diff_log"))


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and for how long the new fact matched the warehouse, per brand and month."""
    return log_audit.cutover_readiness(table(spark, data_dir, "summary_log"))


def _create_unpartitioned_logs(
    spark: SparkSession, out_dir: str | None, name: str
) -> RunLogs:
    return RunLogs(
        spark,
        resolve_output_dir(spark, out_dir, name),
        partition_by=(),
        qty_type=AMOUNT,
    )
