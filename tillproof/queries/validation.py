"""End-to-end daily validation, from reading the raw feed to writing the run logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators import calendar
from tillproof.operators.lines import parse_lines
from tillproof.operators.log_audit import logged_days
from tillproof.plans import recovery, sales_fact, validation
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.validation import Validation, validate
from tillproof.queries.common import lines, resolve_output_dir
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.scratch import create_scratch_folder
from tillproof.sources.tables import ParquetFolder


def validate_day(
    spark: SparkSession,
    data_dir: str,
    day: str = "20251115",
    brand: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate and log one day; return each brand's stage row counts, item counts and status."""
    scope = Scope.day(day, brand)
    logs = RunLogs(spark, resolve_output_dir(spark, out_dir, "logs"))
    result = validate(ParquetFolder(spark, data_dir), logs, scope)
    return result.summaries.drop("failure_reason", "bad_amount_lines")


def validate_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20251101",
    last_day: str = "20251130",
    brand: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate and log every day in a date range; return the status per brand and day."""
    scope = Scope.between(first_day, last_day, brand)
    logs = RunLogs(spark, resolve_output_dir(spark, out_dir, "logs"))
    return validate(ParquetFolder(spark, data_dir), logs, scope).report()


def resume_range_validation(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20251020",
    last_day: str = "20251202",
    stop_day: str = "20251110",
) -> DataFrame:
    """Simulate a failure partway through `stop_day`, resume the range and summarize the logs."""
    source = ParquetFolder(spark, data_dir)
    logs = RunLogs(spark, create_scratch_folder(spark, "logs"))

    partial_result = Validation.of_quantities(
        source, Scope.between(first_day, stop_day)
    ).run()
    items, summaries = partial_result.as_runs(logs.new_runs(partial_result.summaries))
    logs.append(items, summaries.filter(col("date_skey") < int(stop_day)))

    recovery.resume(
        Validation.of_quantities(source, Scope.between(first_day, last_day)), logs
    )
    return logged_days(logs.items.read(), logs.summaries.read())


def revalidate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each day as of its nightly run, revalidate days with late lines and return the changes."""
    logs = RunLogs(spark, create_scratch_folder(spark, "logs"))
    strict_validation = Validation.of_quantities(
        ParquetFolder(spark, data_dir), FULL_SCOPE
    )
    lenient_validation = replace(strict_validation, bad_qty_fails=False)
    recovery.as_of_nightly_run(lenient_validation).run().append_to(logs)
    return recovery.revalidate_late_days(lenient_validation, logs)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per brand and day after each of the fifteen sales fact build stages."""
    inputs = resolve_item_copies(load_inputs(ParquetFolder(spark, data_dir)))
    stages = sales_fact.FactBuilder(inputs).stages_to_check(
        parse_lines(inputs.pos_lines)
    )
    return sales_fact.count_stage_rows(stages)


def failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand-days that would fail validation, with their failure reasons."""
    return validation.find_failed_days(lines(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine from each brand's first sale to its last, including days with no lines."""
    date_ranges = (
        lines(spark, data_dir)
        .groupBy("brand")
        .agg(
            F.min("trans_date").alias("first_day"),
            F.max("trans_date").alias("last_day"),
        )
    )
    return calendar.date_spine(date_ranges, "first_day", "last_day").select(
        *BRAND_DAY_KEY
    )
