from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from tests.rows import DAY, warehouse_row, lines, sold, warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_as_dict,
    connect_duckdb,
)
from tillproof.keys import TICKET_KEY
from tillproof.operators.detail_comparison import compute_day_fingerprints
from tillproof.operators.estimates import sample_tickets
from tillproof.queries import reconciliation as queries
from tillproof.queries import reconciliation_sql as exact
from tillproof.queries.common import load_lines_and_warehouse


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fingerprint_comparison_matches_exact_comparison(spark, data_dir):
    fingerprints_df = queries.day_fingerprints(spark, data_dir)
    comparison_df = fingerprints_df.drop(
        "candidate_fingerprint", "baseline_fingerprint"
    )
    assert_matches_sql(comparison_df, exact.SAME_DAY_CONTENT, data_dir)


def test_fingerprint_depends_only_on_content(spark):
    daily_sales = [
        [("A", 1), ("B", 2)],
        [("A", 2), ("B", 1)],
        [("A", 1), ("B", 2), ("B", 2), ("B", 2)],
        *(
            [sale]
            for sale in [(None, None), (None, 0), ("", None), ("", 0), ("\0" * 8, None)]
        ),
    ]
    fact_rows = [
        warehouse_row(1, *sale, day=day)
        for day, sales in enumerate(daily_sales)
        for sale in sales
    ]
    lines_df = lines(
        spark, sold(2, "B", "2.0", ticket_id=1, brand="other"), sold(1, brand="other")
    )
    fingerprints_df = compute_day_fingerprints(lines_df, warehouse(spark, *fact_rows))

    baseline = collect_as_dict(fingerprints_df, "date_skey", "baseline_fingerprint")
    assert baseline.pop(DAY) is None
    assert len(set(baseline.values())) == len(daily_sales)
    assert (
        collect_as_dict(fingerprints_df, "date_skey", "candidate_fingerprint")[DAY]
        == baseline[0]
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    approx_rows = queries.approx_distinct_coverage(spark, data_dir).collect()
    exact_rows = connect_duckdb(data_dir).sql(exact.EXACT_DISTINCT_COVERAGE).fetchall()
    estimates, exact_counts = (
        {row[:3]: row[3:] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert estimates.keys() == exact_counts.keys()
    for key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == row_count
        assert list(estimates[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_ticket_values_within_rank_tolerance(spark, data_dir):
    estimates = {
        row[:3]: row
        for row in queries.approx_ticket_quantiles(spark, data_dir).collect()
    }
    sorted_values = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir).sql(exact.SORTED_TICKET_VALUES).fetchall()
    }
    assert estimates.keys() == sorted_values.keys()
    for key, values in sorted_values.items():
        count, stats = len(values), estimates[key]
        assert stats.ticket_count == count
        for quantile, value in (
            (0.5, stats.p50_amt),
            (0.9, stats.p90_amt),
            (0.99, stats.p99_amt),
        ):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= count / 1_000 + 1 for rank in ranks
            )


def test_sample_contains_complete_tickets_and_estimates_mismatch_rate(
    spark, data_dir, tmp_path
):
    audit_rows = queries.sampled_ticket_audit(
        spark, data_dir, out_dir=str(tmp_path)
    ).collect()
    outcomes = (
        connect_duckdb(data_dir)
        .sql(exact.TICKET_OUTCOMES)
        .select(*TICKET_KEY, "differs")
        .fetchall()
    )
    sample_df = spark.read.parquet(str(tmp_path / "ticket_sample"))
    assert to_multiset(sample_df, *TICKET_KEY, "qty_differs") <= to_multiset(outcomes)
    assert sample_df.count() == sum(row.sampled_tickets for row in audit_rows)
    assert {row.brand for row in audit_rows} == {brand for _, brand, _, _ in outcomes}

    for brand_name, sample_size, mismatch_count, estimate in audit_rows:
        mismatch_flags = [
            differs for _, brand, _, differs in outcomes if brand == brand_name
        ]
        true_rate = sum(mismatch_flags) / len(mismatch_flags)
        assert (
            abs(sample_size - len(mismatch_flags) / 10)
            <= 1.5 * sqrt(len(mismatch_flags)) + 1
        )
        assert estimate == (mismatch_count / sample_size if sample_size else None)
        if sample_size:
            assert (
                abs(estimate - true_rate)
                <= 5 * sqrt(true_rate * (1 - true_rate) / sample_size) + 3 / sample_size
            )


def test_sample_does_not_depend_on_partitioning(spark, small_dir):
    lines_df, warehouse_df = load_lines_and_warehouse(spark, small_dir)
    repartitioned_sample_df = sample_tickets(
        lines_df.repartition(5), warehouse_df.repartition(2), 0.1
    )
    assert to_multiset(repartitioned_sample_df) == to_multiset(
        sample_tickets(lines_df, warehouse_df, 0.1)
    )
