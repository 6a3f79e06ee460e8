"""Tests for rerunning jobs into the same output directory after their inputs change."""

import logging

import pytest

from tests.rows import DAY, at, warehouse_row, sold, table, warehouse, write_tables
from tests.support import to_multiset, collect_as_dict, list_data_files
from tillproof.plans.baseline import StoredBaseline, StoredBaselineSource
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.publishing import Release, publish
from tillproof.plans.recovery import recheck_changed_days
from tillproof.plans.restatement import restate
from tillproof.plans.results import store_by_day, store_tickets
from tillproof.plans.sales_fact import build_sales_fact, get_fact_table
from tillproof.plans.validation import Validation
from tillproof.queries.catalog import all_queries
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.stored import StoredTable
from tillproof.sources.tables import ParquetFolder

INVALID_DAY = 20251131
LARGE = 6 * 10**13


@pytest.fixture
def source(spark, tmp_path_factory):
    def make_source(**tables):
        return ParquetFolder(
            spark, write_tables(tmp_path_factory.mktemp("in"), **tables)
        )

    return make_source


def rate(value, currency="MOP"):
    return {
        "rate_skey": 1,
        "currency_code": currency,
        "month_key": DAY // 100,
        "rate": value,
    }


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("reconcile_items", {}),
        ("repair_warehouse", {}),
        ("approx_distinct_coverage", {}),
        ("units_sold_aggregate", {}),
        ("sampled_ticket_audit", {"fraction": 1.0}),
        ("trace_item_mismatches", {}),
    ],
)
def test_rerun_matches_fresh_run_when_source_days_are_removed(
    spark, source, tmp_path, name, options
):
    def run_query(tables, **output_options):
        return to_multiset(
            all_queries()[name](spark, tables.folder, **options, **output_options)
        )

    old_source = source(
        pos_lines=[sold(1), sold(2, day=DAY + 1)],
        warehouse_fact=[warehouse_row(1, day=INVALID_DAY)],
    )
    new_source = source(pos_lines=[sold(1)], warehouse_fact=[warehouse_row(1, qty=2)])
    assert (
        run_query(old_source, out_dir=str(tmp_path))
        != run_query(new_source, out_dir=str(tmp_path))
        == run_query(new_source)
    )


@pytest.mark.parametrize("store", [store_by_day, store_tickets])
def test_rerun_preserves_out_of_scope_partitions(spark, tmp_path, store):
    initial_rows = [
        warehouse_row(1),
        warehouse_row(2, brand="C"),
        warehouse_row(3, day=DAY + 1),
        warehouse_row(4, day=DAY + 3),
    ]
    store(warehouse(spark, *initial_rows), str(tmp_path))
    out_of_scope_files = list_data_files(tmp_path, f"date_skey={DAY + 3}/**")

    scope = Scope.between(DAY, DAY + 2, "B")
    assert (
        store(
            warehouse(spark, warehouse_row(5, day=DAY + 2)), str(tmp_path), scope
        ).count()
        == 1
    )
    stored_df = spark.read.parquet(str(tmp_path)).select("ticket_id").dropna()
    assert to_multiset(stored_df) == to_multiset([(2,), (4,), (5,)])
    assert (
        list_data_files(tmp_path, f"date_skey={DAY + 3}/**")
        == out_of_scope_files
        != set()
    )


def test_only_passing_days_are_published_and_rerun_clears_holds(
    spark, source, tmp_path
):
    def make_priced_line(day, sales, discount=0):
        return sold(
            day, day=day, orig_sales_amt=sales, disc_amt=discount, currency_code="MOP"
        )

    days = range(DAY, DAY + 4)
    shared_tables = {
        "warehouse_fact": [warehouse_row(day, day=day) for day in days],
        "currency_rates": [rate(1)],
    }
    # Dropped duplicates and lines with no exchange rate pass the amount check, even with large amounts.
    feed = [sold(DAY, orig_sales_amt=LARGE, disc_amt=-LARGE)]
    feed += [{**make_priced_line(DAY, 1 - LARGE, LARGE), "sync_id": DAY + 9}]
    feed += [
        sold(DAY + 1, qty="x", day=DAY + 1),
        make_priced_line(DAY + 2, LARGE, -LARGE),
    ]
    feed += [sold(DAY + 3, qty="2", day=DAY + 3)]
    release = Release(spark, str(tmp_path))
    checks_df = publish(source(pos_lines=feed, **shared_tables), release)
    expected_held_days = [
        (DAY + 1, 1, 0, 1, "bad_qty"),
        (DAY + 2, 0, 1, 0, "bad_amount"),
        (DAY + 3, 0, 0, 1, "mismatch"),
    ]
    assert to_multiset(checks_df.drop("brand")) == to_multiset(
        [(DAY, 0, 0, 0, "published"), *expected_held_days]
    )
    assert to_multiset(release.held_days.read().drop("brand")) == to_multiset(
        expected_held_days
    )
    assert to_multiset(release.fact.read(), "date_skey") == to_multiset([(DAY,)])
    assert collect_as_dict(release.faulty_lines.read(), "sync_id", "raw_qty") == {
        DAY + 1: "x",
        DAY + 2: "1",
    }

    publish(
        source(pos_lines=[make_priced_line(day, 5) for day in days], **shared_tables),
        release,
    )
    assert to_multiset(release.fact.read(), "date_skey") == to_multiset(
        [(day,) for day in days]
    )
    assert release.held_days.read().isEmpty() and release.faulty_lines.read().isEmpty()


def test_unvalidated_build_raises_on_amount_overflow(spark, source, tmp_path):
    feed = [sold(7, orig_sales_amt=LARGE, currency_code="MOP")]
    fact = get_fact_table(spark, str(tmp_path))
    with pytest.raises(Exception, match="too large at sync_id 7"):
        build_sales_fact(source(pos_lines=feed, currency_rates=[rate(2)]), fact)
    assert not fact.exists()


def test_restate_rewrites_only_partitions_with_changed_rates(spark, source, tmp_path):
    amounts = {"orig_sales_amt": 10, "disc_amt": 2, "cost_amt": 3}
    feed = [
        sold(1, currency_code="MOP", **amounts),
        sold(2, currency_code="HKD", **amounts),
    ]
    feed += [sold(3, day=DAY + 1, currency_code="HKD", **amounts)]
    old_rates = [rate("0.5"), rate(1, "HKD")]
    fact = get_fact_table(spark, str(tmp_path))
    build_sales_fact(source(pos_lines=feed, currency_rates=old_rates), fact)
    unaffected_files = list_data_files(tmp_path, f"date_skey={DAY + 1}/*")

    corrected_source = source(pos_lines=feed, currency_rates=[rate(2), rate(1, "HKD")])
    inputs = resolve_item_copies(load_inputs(corrected_source))
    impact_df = restate(fact, inputs, table(spark, "currency_rates", old_rates))
    assert to_multiset(impact_df) == to_multiset(
        [("B", DAY, 2, 1, 12, 24), ("B", DAY + 1, 1, 0, 8, 8)]
    )
    assert collect_as_dict(fact.read(), "ticket_id", "gross_profit_amt_hkd") == {
        1: 10,
        2: 5,
        3: 5,
    }
    assert (
        list_data_files(tmp_path, f"date_skey={DAY + 1}/*") == unaffected_files != set()
    )


def test_recheck_replaces_logs_for_corrected_days_and_skips_unchanged_days(
    spark, source, tmp_path
):
    old_rows = [warehouse_row(1, day=INVALID_DAY), warehouse_row(2, qty=5, day=DAY + 1)]
    tables = source(pos_lines=[sold(1), sold(2, day=DAY + 1)], warehouse_fact=old_rows)
    validation = Validation.of_quantities(tables, FULL_SCOPE)
    logs = RunLogs(spark, str(tmp_path))
    validation.run().append_to(logs)
    snapshots = warehouse(spark, *old_rows), warehouse(
        spark, warehouse_row(1), old_rows[1]
    )

    recheck_changed_days(validation, logs, *snapshots)
    assert to_multiset(
        logs.summaries.read(), "date_skey", "run_id", "baseline_items"
    ) == to_multiset([(DAY, 4, 1), (DAY + 1, 2, 1), (INVALID_DAY, 5, 0)])
    items = to_multiset(logs.items.read(), "date_skey", "run_id", "diff")
    assert items == to_multiset([(DAY, 4, 0), (DAY + 1, 2, -4)])

    files_after_recheck = list_data_files(tmp_path)
    assert recheck_changed_days(validation, logs, *snapshots).summaries.isEmpty()
    assert list_data_files(tmp_path) == files_after_recheck


def test_interrupted_baseline_pull_counts_rows_once_and_supports_validation(
    spark, source, tmp_path, monkeypatch
):
    tables = source(
        pos_lines=[sold(1, qty="7")],
        warehouse_fact=[
            warehouse_row(1, qty=2**hour, create_date=at(DAY, hour))
            for hour in range(3)
        ],
    )
    baseline = StoredBaseline(spark, str(tmp_path))
    original_merge = StoredTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("killed before the progress was saved")

    baseline.pull(tables, at(DAY, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "merge", merge_then_fail)
        baseline.pull(tables, at(DAY, 2))
    for hour in (3, 3, 1):
        baseline.pull(tables, at(DAY, hour))
    assert to_multiset(baseline.read()) == to_multiset([("B", DAY, "A", 3, 7, 1, 3, 6)])

    source_without_warehouse = StoredBaselineSource(
        source(pos_lines=[sold(1, qty="7")]), baseline
    )
    assert (
        Validation.of_quantities(source_without_warehouse, Scope.day(DAY))
        .run()
        .all_pass()
    )


def test_fill_rates_use_deduplicated_lines_and_log_empty_columns(spark, source, caplog):
    tables = source(
        pos_lines=[sold(1, remark=""), sold(1, remark=""), sold(2, qty="x")]
    )
    with caplog.at_level(logging.WARNING, "tillproof"):
        fill_rates_df = all_queries()["fact_column_fill_rates"](spark, tables.folder)
    actual = collect_as_dict(fill_rates_df, "column_name", "fill_rate")
    expected = dict(
        cti_syncid=1, is_duplicate=1, qty=0.5, remark=0.5, loc_skey=0, seat=0
    )
    assert {column: actual[column] for column in expected} == expected
    assert to_multiset(fill_rates_df, "column_no", "row_count") == to_multiset(
        [(column_no, 2) for column_no in range(1, 135)]
    )
    assert "loc_skey, long" in caplog.text and "remark" not in caplog.text
