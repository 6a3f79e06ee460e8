from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import warehouse_row, warehouse, write_tables
from tests.support import to_multiset, collect_as_dict, list_data_files
from tillproof.operators.item_comparison import (
    compare_items,
    count_items,
    mismatches,
    with_match_status,
)
from tillproof.queries.reconciliation import reconcile_items
from tillproof.schemas import SUMMARY_METRICS


def fact(spark, *sales):
    return warehouse(spark, *(warehouse_row(1, code, qty) for code, qty in sales))


def verdict(candidate_df, baseline_df):
    summary_df = with_match_status(
        count_items(compare_items(candidate_df, baseline_df))
    )
    return tuple(summary_df.select(*SUMMARY_METRICS, "status").first())


def test_compare_items_reports_every_difference_type(spark):
    candidate_df = fact(
        spark,
        *[("A", 5), ("B", 6), ("D", 1), ("E", 2), ("E", -2)],
        *[("F", None), ("G", "0.1"), ("G", "0.2"), (None, 3)],
    )
    baseline_df = fact(
        spark,
        ("A", 2),
        ("A", 3),
        ("B", 4),
        ("C", 7),
        ("F", None),
        ("G", "0.3"),
        (None, 3),
    )
    columns = ("detail_item_code", "presence", "baseline_qty", "candidate_qty", "diff")
    assert to_multiset(
        compare_items(candidate_df, baseline_df), *columns
    ) == to_multiset(
        [
            ("A", "both", 5, 5, 0),
            ("B", "both", 4, 6, 2),
            ("C", "baseline_only", 7, None, -7),
            ("D", "candidate_only", None, 1, 1),
            ("E", "candidate_only", None, 0, 0),
            ("F", "both", None, 0, 0),
            ("G", "both", Decimal("0.3"), Decimal("0.3"), 0),
            (None, "baseline_only", 3, None, -3),
            (None, "candidate_only", None, 3, 3),
        ]
    )
    assert verdict(candidate_df, baseline_df) == (
        6,
        7,
        5,
        pytest.approx(83.33333),
        "mismatch",
    )


def test_empty_baseline_reports_mismatch_with_zero_percent(spark):
    assert verdict(fact(spark, ("A", 1), ("B", 1)), fact(spark)) == (
        0,
        2,
        2,
        0,
        "mismatch",
    )


def test_compare_items_supports_custom_keys_and_measure(spark):
    candidate_df = warehouse(
        spark, warehouse_row(1, disc_amt=5), warehouse_row(2, "B", disc_amt=1)
    )
    baseline_df = warehouse(spark, warehouse_row(1, disc_amt=4))
    comparison_df = compare_items(candidate_df, baseline_df, ["loc_code"], "disc_amt")
    assert collect_as_dict(comparison_df, "loc_code", "diff") == {"S1": 2}


_SALES = st.lists(
    st.tuples(st.sampled_from("ABab"), st.none() | st.decimals(-9, 9, places=4))
)


@settings(max_examples=5, deadline=None, database=None)
@given(_SALES, _SALES)
def test_fact_matches_itself_and_swapping_sides_negates_diff(spark, left, right):
    left = fact(spark, *left)
    right = fact(spark, *right)
    assert mismatches(compare_items(left, left.repartition(3))).isEmpty()
    forward_diffs = collect_as_dict(
        compare_items(left, right), "detail_item_code", "diff"
    )
    reverse_diffs = collect_as_dict(
        compare_items(right, left), "detail_item_code", "diff"
    )
    assert forward_diffs == {code: -diff for code, diff in reverse_diffs.items()}


def test_empty_comparison_writes_no_data_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    assert reconcile_items(spark, data_dir, out_dir=str(tmp_path / "out")).isEmpty()
    assert not list_data_files(tmp_path / "out")
