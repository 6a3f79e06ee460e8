"""Trend analysis and integrity checks for the validation logs.

Window partitions here hold at most one row per day, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from tillproof.functions.amounts import zero_if_null, total
from tillproof.functions.columns import all_of
from tillproof.functions.dates import key_date, month_key
from tillproof.functions.verdicts import guarded_percent
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY, RUN_KEY
from tillproof.operators.calendar import get_distinct_brands, date_spine
from tillproof.operators.item_comparison import mismatches
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import keep_max_by, union_all
from tillproof.schemas import ITEM_METRICS, STAGE_COUNTS, TABLES
from tillproof.sources.scratch import materialize


def get_latest_runs(summaries: DataFrame) -> DataFrame:
    """Return the summary of the latest completed run for each brand-day."""
    return keep_max_by(summaries, BRAND_DAY_KEY, "run_id")


def get_latest_run_items(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the deduplicated item rows of the latest completed run for each brand-day."""
    return join_many_to_one(
        items, get_latest_runs(summaries).select(*RUN_KEY), RUN_KEY, "left_semi"
    ).distinct()


def with_first_run_flag(log: DataFrame) -> DataFrame:
    """Add ``is_first_run`` to either log. It is false for rows written by reruns."""
    first_runs = log.groupBy(*BRAND_DAY_KEY).agg(F.min("run_id").alias("first_run_id"))
    joined = join_many_to_one(log, first_runs, BRAND_DAY_KEY)
    return joined.withColumn("is_first_run", expr("run_id = first_run_id")).drop(
        "first_run_id"
    )


def compute_control_totals(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute control totals per log and brand-day, to detect lost or changed data in a copy."""

    def aggregate_log(
        name: str, log: DataFrame, nullable_column: str, diff_column: str
    ) -> DataFrame:
        return log.groupBy(lit(name).alias("log_name"), *BRAND_DAY_KEY).agg(
            count_distinct("run_id").alias("run_count"),
            count("*").alias("row_count"),
            count_if(isnull(nullable_column)).alias("null_rows"),
            total(diff_column).alias("diff_total"),
        )

    return aggregate_log(
        "summary_log", summaries, "diff_item_count", "diff_item_count"
    ).unionByName(aggregate_log("item_diff_log", items, "detail_item_code", "diff"))


def logged_days(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each log's row count, the mismatch count and the net difference per logged brand-day."""
    combined = union_all(
        [items.select(*BRAND_DAY_KEY, "diff"), summaries.select(*RUN_KEY)]
    )
    return combined.groupBy(*BRAND_DAY_KEY).agg(
        count("run_id").alias("summary_rows"),
        count("diff").alias("item_rows"),
        count_if(col("diff") != 0).alias("mismatched_rows"),
        total("diff").alias("net_diff"),
    )


def find_missing_days(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return brand-days in the logs' date range that have no summary, and whether a run started."""
    days = materialize(
        _filter_valid_dates(logged_days(items, summaries)), "logged-days"
    )
    first_day, last_day = (
        days.select(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    date_ranges = get_distinct_brands(days).withColumns(
        {"first_day": first_day, "last_day": last_day}
    )
    orphan_count = zero_if_null("item_rows")
    return (
        date_spine(date_ranges, "first_day", "last_day")
        .join(days, list(BRAND_DAY_KEY), "left")
        .filter(zero_if_null("summary_rows") == 0)
        .select(
            *BRAND_DAY_KEY,
            when(orphan_count > 0, "interrupted")
            .otherwise("never_run")
            .alias("reason"),
            orphan_count.alias("orphan_rows"),
        )
    )


def find_invariant_violations(summaries: DataFrame) -> DataFrame:
    """Return runs whose stage counts show duplicated or dropped rows, with each violated rule."""
    deduped = col("deduped_rows")
    merged = col("merged_rows")
    rules = {
        "enrichment": _all_equal(*STAGE_COUNTS[: STAGE_COUNTS.index("unique_rows")]),
        "split": col("unique_rows") + col("duplicate_rows") == col("mapped_rows"),
        "duplicate_branch": _all_equal(
            "duplicate_rows", "ratio_rows", "allocated_rows", "finalized_rows"
        ),
        "union": col("unique_rows") + col("finalized_rows") == merged,
        "sequence": (deduped == merged)
        | ((deduped < merged) & (col("duplicate_rows") != 0)),
        "conform": _all_equal("deduped_rows", "final_rows"),
    }
    violated_rules = when(
        all_of(isnotnull(name) for name in STAGE_COUNTS),
        array(*(when(~condition, name) for name, condition in rules.items())),
    ).otherwise(array(lit("incomplete")))
    violations = summaries.select(
        "run_id", explode(violated_rules).alias("rule_name"), *BRAND_DAY_KEY
    )
    return violations.filter(col("rule_name").isNotNull())


def check_run_consistency(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Check each run's item rows against its summary, since the two are not written atomically."""
    occurrences = col("count")
    item_counts = (
        items.groupBy(*TABLES["item_diff_log"])
        .count()
        .groupBy(*RUN_KEY)
        .agg(
            F.sum(occurrences).alias("item_rows"),
            F.sum(when(col("diff") != 0, occurrences)).alias("mismatched_rows"),
            F.max(occurrences).alias("most_copies"),
        )
    )
    verdict = (
        when(col("finished").isNull(), "no_summary")
        .when(~all_of(isnotnull(name) for name in ITEM_METRICS), "no_metrics")
        .when(
            col("item_rows") < greatest("baseline_items", "candidate_items"),
            "too_few_rows",
        )
        .when(col("most_copies") > 1, "repeated_rows")
        .when(col("mismatched_rows") != col("diff_item_count"), "count_differs")
        .otherwise("ok")
    )
    return (
        item_counts.join(
            summaries.withColumn("finished", lit(True)), list(RUN_KEY), "full"
        )
        .fillna(0, ["item_rows", "mismatched_rows"])
        .select(
            "run_id",
            *BRAND_DAY_KEY,
            "item_rows",
            "mismatched_rows",
            verdict.alias("verdict"),
        )
    )


def find_rerun_changes(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return items whose ``diff`` changed between the last two completed runs of a brand-day."""
    run_id = col("run_id")
    latest_runs = summaries.groupBy(*BRAND_DAY_KEY).agg(
        F.max(run_id).alias("latest_run_id")
    )
    last_two_runs = (
        join_many_to_one(summaries, latest_runs, BRAND_DAY_KEY)
        .filter(run_id < col("latest_run_id"))
        .groupBy(*BRAND_DAY_KEY, "latest_run_id")
        .agg(F.max(run_id).alias("previous_run_id"))
    )
    is_previous = run_id == col("previous_run_id")
    is_latest = run_id == col("latest_run_id")
    change_kind = (
        when(col("latest_diff") == 0, "fixed")
        .when(col("previous_diff") == 0, "broken")
        .otherwise("changed")
    )
    return (
        join_many_to_one(items, last_two_runs, BRAND_DAY_KEY, "inner")
        .filter((is_previous | is_latest) & col("detail_item_code").isNotNull())
        .distinct()
        .groupBy(*ITEM_DAY_KEY, "previous_run_id", "latest_run_id")
        .agg(
            total(when(is_previous, col("diff"))).alias("previous_diff"),
            total(when(is_latest, col("diff"))).alias("latest_diff"),
        )
        .filter(col("previous_diff") != col("latest_diff"))
        .withColumn("change_kind", change_kind)
    )


def find_mismatch_streaks(items: DataFrame) -> DataFrame:
    """Return streaks of consecutive days on which an item mismatches in the day's latest run."""
    item_key = ("brand", "detail_item_code")
    latest_runs = items.groupBy(*BRAND_DAY_KEY).agg(F.max("run_id").alias("run_id"))
    mismatched_items = mismatches(items).filter(col("detail_item_code").isNotNull())
    mismatched_days = (
        join_many_to_one(mismatched_items, latest_runs, RUN_KEY, "left_semi")
        .groupBy(*ITEM_DAY_KEY)
        .agg(F.max(F.abs("diff")).alias("abs_diff"))
    )
    return (
        _filter_valid_dates(mismatched_days)
        .withColumn("streak", _streak_id(*item_key))
        .groupBy(*item_key, "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("day_count"),
            F.max("abs_diff").alias("max_abs_diff"),
        )
        .drop("streak")
    )


def cutover_readiness(summaries: DataFrame) -> DataFrame:
    """Summarize how often and for how long the new fact matched the warehouse, per brand and month."""
    brand_month_key = ("brand", "month_key")
    streaks = (
        _filter_valid_dates(get_latest_runs(summaries))
        .withColumns(
            {
                "month_key": month_key("date_skey"),
                "clean": col("diff_item_count").eqNullSafe(0),
            }
        )
        .withColumn("streak", _streak_id(*brand_month_key, "clean"))
        .groupBy(*brand_month_key, "clean", "streak")
        .agg(
            count("*").alias("days"),
            F.sum(zero_if_null("diff_item_count")).alias("differing"),
            F.sum(zero_if_null("baseline_items")).alias("compared"),
        )
    )
    clean_days = when(col("clean"), col("days")).otherwise(0)
    return streaks.groupBy(*brand_month_key).agg(
        F.sum("days").alias("validated_days"),
        F.sum(clean_days).alias("clean_days"),
        F.max(clean_days).alias("longest_clean_streak"),
        guarded_percent(F.sum("differing"), F.sum("compared")).alias("diff_percent"),
    )


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose ``date_skey`` is a valid date, and add that date as ``day``."""
    return df.withColumn("day", key_date("date_skey")).filter(col("day").isNotNull())


def _streak_id(*keys: str) -> Column:
    """Return a gaps-and-islands group ID that is constant across a key's consecutive days."""
    return date_sub("day", row_number().over(Window.partitionBy(*keys).orderBy("day")))


def _all_equal(*columns: str) -> Column:
    return least(*columns) == greatest(*columns)
