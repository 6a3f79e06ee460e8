"""Update the validation logs after an interrupted run, late-arriving lines or a correction."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillproof.keys import BRAND_DAY_KEY, RUN_KEY
from tillproof.operators.completeness import NIGHTLY_RUN_HOUR, is_late, late_days
from tillproof.operators.detail_comparison import changed_days
from tillproof.operators.item_comparison import compute_baseline_totals
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.log_audit import get_latest_runs
from tillproof.plans.validation import ValidationResult, Validation
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable

_RECHECK_SCHEMA = {
    "brand": "string",
    "date_skey": "int",
    "run_id": "bigint",
    "fingerprint": "string",
}


def resume(validation: Validation, logs: RunLogs) -> ValidationResult:
    """Validate and log the brand-days that have no summary yet, without reading completed ones.

    Completion is determined solely from the logs. Orphaned item rows from an interrupted run are
    discarded, even if their day now fails.
    """
    pending_days = materialize(logs.unfinished(validation.brand_days), "pending-days")
    result = validation.only(pending_days).run()
    result.replace_in(logs)
    return result


def as_of_nightly_run(
    validation: Validation, run_hour: int = NIGHTLY_RUN_HOUR
) -> Validation:
    """Return the validation as of each nightly run, excluding late-arriving lines."""
    return replace(validation, lines=validation.lines.filter(~is_late(run_hour)))


def revalidate_late_days(
    validation: Validation, logs: RunLogs, run_hour: int = NIGHTLY_RUN_HOUR
) -> DataFrame:
    """Revalidate the brand-days with late-arriving lines and replace their entries in both logs.

    A day whose logged run already counted all of its rows is skipped, so the job can run every
    night. Returns the revalidated days with their before and after metrics.
    """
    late_arrival_days = materialize(late_days(validation.lines, run_hour), "late-days")
    previous_runs = get_latest_runs(
        logs.summaries.read_partitions(late_arrival_days)
    ).select(
        *BRAND_DAY_KEY,
        col("input_rows").alias("logged_rows"),
        col("final_rows").alias("final_rows_before"),
        col("diff_item_count").alias("diff_items_before"),
    )
    stale_days = materialize(
        late_arrival_days.join(previous_runs, list(BRAND_DAY_KEY), "left").filter(
            "input_rows IS DISTINCT FROM logged_rows"
        ),
        "stale-days",
    )
    result = validation.only(stale_days).run()
    result.replace_in(logs)
    return stale_days.join(result.summaries, list(BRAND_DAY_KEY)).select(
        *BRAND_DAY_KEY,
        "late_rows",
        "final_rows_before",
        col("final_rows").alias("final_rows_after"),
        "diff_items_before",
        col("diff_item_count").alias("diff_items_after"),
    )


def recheck_changed_days(
    validation: Validation,
    logs: RunLogs,
    old_warehouse: DataFrame,
    new_warehouse: DataFrame,
) -> ValidationResult:
    """Revalidate the brand-days changed by a warehouse correction against the corrected data.

    Their entries in both logs are replaced, and no other day's lines are read. Each new run's
    fingerprint is stored alongside the logs, which makes the recheck idempotent.
    """
    recheck_log = StoredTable(
        logs.spark, f"{logs.folder}/rechecks", _RECHECK_SCHEMA, "run_id", ()
    )
    pending_days = materialize(
        changed_days(old_warehouse, new_warehouse), "changed-days"
    )
    if recheck_log.exists():
        current_rechecks = recheck_log.read().join(
            logs.summaries.read_partitions(pending_days), list(RUN_KEY), "left_semi"
        )
        join_keys = [*BRAND_DAY_KEY, "fingerprint"]
        pending_days = join_many_to_one(
            pending_days, current_rechecks, join_keys, "left_anti", nulls_pair=True
        )
        pending_days = materialize(pending_days, "changed-days")
    result = (
        replace(validation, baseline=compute_baseline_totals(new_warehouse))
        .only(pending_days)
        .run()
    )
    if not pending_days.isEmpty():
        recheck_log.append(
            pending_days.join(result.replace_in(logs), list(BRAND_DAY_KEY))
        )
    return result
