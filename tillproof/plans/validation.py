"""Daily validation: build the fact, count stage rows, compare with the warehouse and log results.

Brand and day are columns, so validating one day or a whole year takes the same few Spark jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    lit,
    min_by,
    when,
)

from tillproof.concurrency import run_concurrently
from tillproof.functions.amounts import total
from tillproof.functions.columns import alias_columns
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY
from tillproof.operators.calendar import (
    get_distinct_brand_days,
    get_distinct_brands,
    date_spine,
    filter_to_brand_days,
)
from tillproof.operators.dashboard import build_daily_report
from tillproof.operators.item_comparison import (
    compare_totals,
    item_metrics,
    with_match_status,
)
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import parse_lines, find_invalid_qty_lines
from tillproof.operators.rows import union_all
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.sales_fact import (
    CHECKED_SCHEMA,
    FactBuilder,
    Stages,
    quantity_stages,
    count_stage_rows,
)
from tillproof.schemas import ITEM_METRICS, SUMMARY_METRICS
from tillproof.scope import Scope
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.scratch import materialize
from tillproof.sources.tables import Source

logger = logging.getLogger(__name__)

FAILED = "failed"


@dataclass(frozen=True)
class ValidationResult:
    """The summaries and item comparisons produced by a validation.

    ``summaries`` has one row per brand-day. Its ``status`` is 'match', 'mismatch' or 'failed';
    failed rows have a ``failure_reason`` instead of metrics. ``bad_amount_lines`` counts the
    deduplicated lines that would fail the fact build, regardless of status. ``items`` holds the
    item comparisons for the brand-days that didn't fail.
    """

    summaries: DataFrame
    items: DataFrame

    def failures(self) -> DataFrame:
        """Return the brand-days that couldn't be validated, with their failure reasons."""
        return self.summaries.filter(col("status") == FAILED).select(
            *BRAND_DAY_KEY, "failure_reason"
        )

    def report(self) -> DataFrame:
        """Return the key metrics, with the percentage rounded to two decimal places."""
        return build_daily_report(self.summaries, BRAND_DAY_KEY)

    def all_pass(self) -> bool:
        """Return whether every brand-day matches and has no amounts that would fail the build."""
        return self.summaries.filter(
            "status <> 'match' OR bad_amount_lines > 0"
        ).isEmpty()

    def append_to(self, logs: RunLogs) -> None:
        """Append a new run for each brand-day that didn't fail, preserving earlier runs."""
        logs.append(*self.as_runs(logs.new_runs(self.summaries)))

    def replace_in(self, logs: RunLogs) -> DataFrame:
        """Replace all logged runs for these brand-days and return the new runs.

        Failed brand-days are left with no log entries.
        """
        runs = logs.new_runs(self.summaries)
        logs.replace(runs, *self.as_runs(runs))
        return runs

    def as_runs(self, runs: DataFrame) -> list[DataFrame]:
        """Return the item rows and summaries with their run IDs, excluding failed brand-days."""
        completed = self.summaries.filter(col("status") != FAILED)
        return [
            join_many_to_one(df, runs, BRAND_DAY_KEY, "inner")
            for df in (self.items, completed)
        ]


@dataclass(frozen=True)
class Validation:
    """A set of brand-days to validate, with their POS lines and baseline warehouse totals.

    An unparseable quantity on a deduplicated line fails its brand-day, because the totals would be
    unreliable. If ``bad_qty_fails`` is false, the quantity is treated as missing instead.
    """

    brand_days: DataFrame
    lines: DataFrame
    baseline: DataFrame
    build: Callable[[DataFrame], Stages] = quantity_stages
    bad_qty_fails: bool = True

    @classmethod
    def of_fact(cls, source: Source, scope: Scope) -> Validation:
        """Create a validation that runs every stage of the fact build for a scope."""
        source = source.for_one_job()
        builder = FactBuilder(
            resolve_item_copies(load_inputs(source, scope)), layout=CHECKED_SCHEMA
        )
        return replace(cls.of_quantities(source, scope), build=builder.stages_to_check)

    @classmethod
    def of_quantities(cls, source: Source, scope: Scope) -> Validation:
        """Create a validation for a scope that reads only the feed and the warehouse.

        It produces the same statuses as ``of_fact``, but skipped stages have no row counts. If the
        scope has no date range, it covers the brand-days present in either source.
        """
        source = source.for_one_job()
        lines = parse_lines(source.read("pos_lines", scope))
        baseline = source.warehouse_totals(scope)
        brand_days = (
            get_distinct_brand_days(lines, baseline)
            if scope.days is None
            else _build_calendar(source, scope)
        )
        return cls(brand_days, lines, baseline)

    def only(self, brand_days: DataFrame) -> Validation:
        """Return a copy that reads and validates only the given brand-days."""
        lines, baseline = filter_to_brand_days(brand_days, self.lines, self.baseline)
        requested_days = brand_days.select(*BRAND_DAY_KEY)
        return replace(self, brand_days=requested_days, lines=lines, baseline=baseline)

    def run(self) -> ValidationResult:
        """Validate all brand-days, reporting any that fail without aborting the rest."""
        brand_days, baseline, (totals, stage_counts) = run_concurrently(
            self.lines.sparkSession,
            lambda: materialize(self.brand_days, "days"),
            lambda: materialize(self.baseline, "baseline"),
            self._total_and_count,
        )
        faults = summarize_daily_faults(totals)
        if not self.bad_qty_fails:
            faults = faults.withColumn("failure_reason", lit(None).cast("string"))
        failed_days = faults.filter("failure_reason IS NOT NULL").select(*BRAND_DAY_KEY)
        items = join_many_to_one(
            compare_validation_totals(totals, baseline),
            failed_days,
            BRAND_DAY_KEY,
            "left_anti",
        )
        items = materialize(items, "items")
        summaries = materialize(
            _build_summaries(brand_days, stage_counts, items, faults), "summaries"
        )
        _log_faults(summaries)
        return ValidationResult(summaries, items)

    def _total_and_count(self) -> list[DataFrame]:
        """Compute the fact totals, which include the final row count, and the other stage counts."""
        stages = dict(self.build(self.lines))
        fact = stages.pop("final_rows")
        return run_concurrently(
            self.lines.sparkSession,
            lambda: materialize(compute_validation_totals(fact), "totals"),
            lambda: materialize(count_stage_rows(stages), "stage-counts"),
        )


def compute_validation_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact's totals and data quality metrics per item and day in a single pass.

    Lines with an unparseable quantity are grouped separately, with the raw value in ``bad_qty``.
    """
    bad_qty = when(col("has_bad_qty"), col("raw_qty")).alias("bad_qty")
    return fact.groupBy(*ITEM_DAY_KEY, bad_qty).agg(
        count("*").alias("line_count"),
        total("qty").alias("candidate_qty"),
        F.min("sync_id").alias("sync_id"),
        count_if("has_bad_amount").alias("bad_amount_lines"),
    )


def compare_validation_totals(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare the output of ``compute_validation_totals`` with the warehouse totals."""
    candidate = totals.groupBy(*ITEM_DAY_KEY).agg(
        F.sum("line_count").alias("line_count"),
        total("candidate_qty").alias("candidate_qty"),
    )
    return compare_totals(candidate, baseline)


def summarize_daily_faults(totals: DataFrame) -> DataFrame:
    """Roll up validation totals into invalid line counts and any failure reason per brand-day."""
    has_bad_qty = isnotnull("bad_qty")
    bad_line_count = F.sum(when(has_bad_qty, col("line_count")).otherwise(0))
    reason = _failure_reason(
        bad_line_count, col("bad_qty"), when(has_bad_qty, col("sync_id"))
    )
    return totals.groupBy(*BRAND_DAY_KEY).agg(
        bad_line_count.alias("bad_qty_lines"),
        F.sum("bad_amount_lines").alias("bad_amount_lines"),
        when(bad_line_count > 0, reason).alias("failure_reason"),
    )


def find_failed_days(lines: DataFrame) -> DataFrame:
    """Return a failure reason for each brand-day with unparseable quantities after deduplication."""
    reason = _failure_reason(count("*"), col("raw_qty"), col("sync_id"))
    return (
        find_invalid_qty_lines(lines)
        .groupBy(*BRAND_DAY_KEY)
        .agg(reason.alias("failure_reason"))
    )


def validate(source: Source, logs: RunLogs, scope: Scope) -> ValidationResult:
    """Validate the fact for every brand-day in a scope and append the result to the logs."""
    result = Validation.of_fact(source, scope).run()
    result.append_to(logs)
    return result


def _log_faults(summaries: DataFrame) -> None:
    days_with_errors = summaries.filter(
        "failure_reason IS NOT NULL OR bad_amount_lines > 0"
    )
    for row in days_with_errors.collect():
        if row.failure_reason:
            logger.error(
                "brand %s failed on %d: %s",
                row.brand,
                row.date_skey,
                row.failure_reason,
            )
        if row.bad_amount_lines:
            message = "brand %s can't be built on %d: an amount is too large on %d kept line(s)"
            logger.error(message, row.brand, row.date_skey, row.bad_amount_lines)


def _failure_reason(line_count: Column, raw_qty: Column, sync_id: Column) -> Column:
    """Return an aggregate expression that formats the error message for unparseable quantities."""
    message = "unreadable qty on %d kept line(s), first '%s' at sync_id %d"
    return format_string(message, line_count, min_by(raw_qty, sync_id), F.min(sync_id))


def _build_summaries(
    brand_days: DataFrame, stage_counts: DataFrame, items: DataFrame, faults: DataFrame
) -> DataFrame:
    """Build one summary per brand-day. Metrics are zero for empty days and null for failed days."""
    stage_names = [
        *(name for name in stage_counts.columns if name not in BRAND_DAY_KEY),
        "final_rows",
    ]
    comparison_metrics = items.groupBy(*BRAND_DAY_KEY).agg(
        F.sum("candidate_rows").alias("final_rows"), *alias_columns(item_metrics())
    )
    daily_metrics = (
        union_all(
            [
                brand_days.withColumn("is_asked_for", lit(True)),
                stage_counts,
                comparison_metrics,
                faults,
            ]
        )
        .groupBy(*BRAND_DAY_KEY)
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*stage_names, *ITEM_METRICS)
            ),
            F.max("failure_reason").alias("failure_reason"),
            expr("coalesce(sum(bad_amount_lines), 0) AS bad_amount_lines"),
            F.max("is_asked_for").alias("is_asked_for"),
        )
        .filter("is_asked_for")
    )
    return with_match_status(daily_metrics).selectExpr(
        *BRAND_DAY_KEY,
        *(
            f"nvl2(failure_reason, NULL, {name}) AS {name}"
            for name in (*stage_names, *SUMMARY_METRICS)
        ),
        f"nvl2(failure_reason, '{FAILED}', status) AS status",
        "failure_reason",
        "bad_amount_lines",
    )


def _build_calendar(source: Source, scope: Scope) -> DataFrame:
    """Build a date spine for the scope's brand, or all known brands, so empty days get a status."""
    if scope.brand is None:
        brands = get_distinct_brands(
            source.read("pos_lines"), source.warehouse_brands()
        )
    else:
        brands = source.spark.range(1).select(lit(scope.brand).alias("brand"))
    return date_spine(brands, *map(lit, scope.days))
