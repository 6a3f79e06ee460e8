import logging

import pytest

from tests.rows import DAY, at, warehouse_row, sold, table, write_tables
from tests.support import to_multiset, collect_as_dict, list_data_files, executed_steps
from tillproof.operators.log_audit import (
    find_invariant_violations,
    check_run_consistency,
)
from tillproof.plans import recovery
from tillproof.plans.validation import Validation, validate
from tillproof.scope import Scope
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.tables import ParquetFolder

MATCHING, DIFFERING, UNREADABLE, EMPTY = range(DAY, DAY + 4)
ALL_DAYS = Scope.between(MATCHING, EMPTY)

FEED = [
    sold(1, "A", "2"),
    sold(2, "A", "x", ticket_id=1),
    sold(3, "A", "2", DIFFERING),
    sold(4, "B", "1", DIFFERING, received_at=at(DIFFERING, 28)),
    sold(5, "A", "x", UNREADABLE),
    sold(6, "B", "1", UNREADABLE),
]
WAREHOUSE = [
    warehouse_row(1, "A", 2),
    warehouse_row(3, "A", 3, DIFFERING),
    warehouse_row(4, "B", 1, DIFFERING),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("days")
    return ParquetFolder(
        spark, write_tables(data_dir, pos_lines=FEED, warehouse_fact=WAREHOUSE)
    )


@pytest.fixture(scope="module")
def validation(source):
    return Validation.of_quantities(source, ALL_DAYS)


@pytest.fixture(scope="module")
def outcome(validation):
    return validation.run()


@pytest.fixture(scope="module")
def unbroken(spark, outcome, tmp_path_factory):
    """Return the log contents after a single uninterrupted run over all rows."""
    logs = RunLogs(spark, str(tmp_path_factory.mktemp("unbroken")))
    outcome.append_to(logs)
    return collect_logs(logs)


@pytest.fixture
def logs(spark, tmp_path):
    return RunLogs(spark, str(tmp_path))


def collect_logs(logs):
    """Collect both logs as multisets, dropping run_id because it increases with every run."""
    return tuple(
        to_multiset(log.read().drop("run_id")) for log in (logs.items, logs.summaries)
    )


def test_failed_day_is_reported_and_other_days_are_logged(
    source, outcome, logs, caplog
):
    with caplog.at_level(logging.ERROR, "tillproof"):
        report_df = validate(source, logs, ALL_DAYS).report()

    assert collect_as_dict(report_df, "date_skey", "status") == {
        MATCHING: "match",
        DIFFERING: "mismatch",
        UNREADABLE: "failed",
        EMPTY: "match",
    }
    assert caplog.messages == [
        f"brand B failed on {UNREADABLE}: unreadable qty on 1 kept line(s), first 'x' at sync_id 5"
    ]
    items_df = logs.items.read()
    summaries_df = logs.summaries.read()
    assert to_multiset(
        items_df, "date_skey", "detail_item_code", "diff"
    ) == to_multiset([(MATCHING, "A", 0), (DIFFERING, "A", -1), (DIFFERING, "B", 0)])
    assert collect_as_dict(summaries_df, "date_skey", "input_rows") == {
        MATCHING: 2,
        DIFFERING: 2,
        EMPTY: 0,
    }
    assert find_invariant_violations(summaries_df).isEmpty()
    assert to_multiset(
        check_run_consistency(items_df, summaries_df), "verdict"
    ) == to_multiset([("ok",)] * 3)
    assert to_multiset(report_df) == to_multiset(
        outcome.report()
    ), "lookups don't change a verdict"


def test_date_range_result_equals_union_of_daily_results(source, outcome):
    daily_scopes = (Scope.day(day, "B") for day in range(MATCHING, EMPTY + 1))
    summaries = [
        Validation.of_quantities(source, scope).run().summaries.first()
        for scope in daily_scopes
    ]
    assert to_multiset([tuple(summary) for summary in summaries]) == to_multiset(
        outcome.summaries
    )


def test_spark_job_count_does_not_grow_with_date_range(spark, small_dir):
    def count_jobs(last_day):
        sc = spark.sparkContext
        job_group = f"until {last_day}"
        sc.setJobGroup(job_group, job_group)
        scope = Scope.between(20251101, last_day)
        Validation.of_quantities(ParquetFolder(spark, small_dir), scope).run()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Allow a small margin because adaptive query execution may skip empty stages.
    assert 0 < count_jobs(20251130) <= count_jobs(20251102) + 5


def test_reversed_date_range_is_noop(source, logs, tmp_path):
    outcome = Validation.of_quantities(source, Scope.between(EMPTY, MATCHING)).run()
    outcome.append_to(logs)
    assert outcome.summaries.isEmpty()
    assert not list(tmp_path.iterdir())


def test_rerun_appends_or_replaces_with_new_run_ids(outcome, logs, unbroken):
    outcome.append_to(logs)
    outcome.append_to(logs)
    assert to_multiset(logs.summaries.read(), "run_id") == to_multiset(
        [(1,), (2,), (4,), (5,), (6,), (8,)]
    )
    assert to_multiset(logs.items.read(), "run_id") == to_multiset(
        [(1,), (2,), (2,), (5,), (6,), (6,)]
    )

    outcome.replace_in(logs)
    assert collect_logs(logs) == unbroken
    assert to_multiset(logs.summaries.read(), "run_id") == to_multiset(
        [(9,), (10,), (12,)]
    )


def test_run_ids_continue_from_externally_written_logs(spark, outcome, logs):
    existing_run = {"run_id": 40, "brand": "C", "date_skey": 1}
    logs.append(summaries=table(spark, "summary_log", [existing_run]))
    assert to_multiset(logs.new_runs(outcome.summaries), "run_id") == to_multiset(
        [(41,), (42,), (43,), (44,)]
    )


def test_numeric_overflow_is_reported_without_failing_other_days(
    spark, logs, tmp_path_factory, caplog
):
    large_value = 6 * 10**13
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        pos_lines=[
            sold(1),
            sold(2, day=DAY + 1, cost_amt=large_value, currency_code="USD"),
        ],
        warehouse_fact=[
            warehouse_row(1),
            warehouse_row(2, day=DAY + 1),
            *[warehouse_row(3, "A", large_value, DAY + 2)] * 2,
        ],
        currency_rates=[
            {"rate_skey": 1, "currency_code": "USD", "month_key": 202511, "rate": 8}
        ],
    )
    with caplog.at_level(logging.ERROR, "tillproof"):
        outcome = validate(
            ParquetFolder(spark, data_dir), logs, Scope.between(DAY, DAY + 2)
        )
    assert to_multiset(
        outcome.summaries, "date_skey", "status", "bad_amount_lines"
    ) == to_multiset(
        [(DAY, "match", 0), (DAY + 1, "match", 1), (DAY + 2, "mismatch", 0)]
    )
    assert [record.args for record in caplog.records] == [("B", DAY + 1, 1)]
    diff_by_day = collect_as_dict(logs.items.read(), "date_skey", "diff")
    assert diff_by_day == {DAY: 0, DAY + 1: 0, DAY + 2: -2 * large_value}


def test_feed_is_scanned_three_times_and_shuffled_once(
    spark, settings, small_dir, logs
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    with executed_steps(spark) as plans:
        validate(
            ParquetFolder(spark, small_dir), logs, Scope.between(20251101, 20251130)
        )
    scans = [
        (step, plan) for plan in plans for step in plan if "pos_lines.parquet" in step
    ]
    assert len(scans) == 3
    (lines_plan,) = (plan for scan, plan in scans if "sync_id" in scan)
    assert sum(step.startswith("Exchange") for step in lines_plan) == 1


def test_summary_is_not_written_when_item_log_write_fails(outcome, logs, tmp_path):
    items_df, summaries_df = outcome.as_runs(logs.new_runs(outcome.summaries))
    (tmp_path / "item_diff_log").write_text("a file where the log's folder should be")
    with pytest.raises(Exception, match="item_diff_log"):
        logs.append(items_df, summaries_df)
    assert not logs.summaries.exists()


def test_resume_processes_only_incomplete_days(
    validation, outcome, logs, unbroken, tmp_path
):
    items_df, summaries_df = outcome.as_runs(logs.new_runs(outcome.summaries))
    orphans_df = items_df.filter(f"date_skey = {DIFFERING}").drop("date_skey")
    orphans_df = orphans_df.selectExpr(
        "*", f"explode(array({UNREADABLE}, {EMPTY})) AS date_skey"
    )
    logs.append(
        items_df.unionByName(orphans_df), summaries_df.filter(f"date_skey = {MATCHING}")
    )
    completed_day_files = list_data_files(tmp_path, f"*/date_skey={MATCHING}/*")

    resumed = recovery.resume(validation, logs)
    assert set(collect_as_dict(resumed.summaries, "date_skey", "status")) == {
        DIFFERING,
        UNREADABLE,
        EMPTY,
    }
    assert collect_logs(logs) == unbroken
    assert (
        list_data_files(tmp_path, f"*/date_skey={MATCHING}/*")
        == completed_day_files
        != set()
    )

    files_before_rerun = list_data_files(tmp_path)
    recovery.resume(validation, logs)
    assert list_data_files(tmp_path) == files_before_rerun


def test_only_days_with_late_lines_are_revalidated(
    validation, logs, unbroken, tmp_path
):
    recovery.as_of_nightly_run(validation).run().append_to(logs)
    on_time_day_files = list_data_files(tmp_path, f"*/date_skey={MATCHING}/*")

    changes_df = recovery.revalidate_late_days(validation, logs)
    assert to_multiset(changes_df) == to_multiset([("B", DIFFERING, 1, 1, 2, 2, 1)])
    assert collect_logs(logs) == unbroken
    assert (
        list_data_files(tmp_path, f"*/date_skey={MATCHING}/*")
        == on_time_day_files
        != set()
    )

    files_before_rerun = list_data_files(tmp_path)
    assert recovery.revalidate_late_days(validation, logs).isEmpty()
    assert list_data_files(tmp_path) == files_before_rerun


def test_revalidation_removes_stale_verdict_when_late_lines_fail_day(
    spark, logs, tmp_path_factory
):
    feed = [sold(1), sold(2, qty="x", received_at=at(DAY, 50))]
    data_dir = write_tables(tmp_path_factory.mktemp("late"), pos_lines=feed)
    validation = Validation.of_quantities(
        ParquetFolder(spark, data_dir), Scope.day(DAY)
    )
    recovery.as_of_nightly_run(validation).run().append_to(logs)
    assert logs.summaries.read().count() == 1

    recovery.revalidate_late_days(validation, logs)
    assert collect_logs(logs) == (to_multiset([]), to_multiset([]))
