from itertools import product

from tests.rows import DAY, warehouse_row, lines, sold, warehouse
from tests.support import connect_duckdb
from tillproof.operators.diagnosis import find_root_causes
from tillproof.queries.diagnosis import mismatch_root_causes
from tillproof.queries.reconciliation_sql import TICKET_OUTCOMES


def get_slices(brand, *dimension_values):
    combinations = product(*({None, value} for value in dimension_values))
    return {
        (brand, *combination)
        for combination in combinations
        if combination != (None, None, None)
    }


def brute_force_root_causes(data_dir, limit):
    """Select root causes greedily, rescoring every slice on the remaining tickets at each step."""
    outcomes = connect_duckdb(data_dir).sql(TICKET_OUTCOMES)
    columns = "differs, brand, date_skey, loc_code, org_sales_channel_code"
    rows = outcomes.select(columns).fetchall()
    tickets = [
        (is_mismatch, get_slices(*dimension_values))
        for is_mismatch, *dimension_values in rows
    ]
    causes = []
    while len(causes) < limit:
        scores = {}
        for is_mismatch, slices in tickets:
            for candidate in slices:
                scores[candidate] = scores.get(candidate, 0) + (
                    1 if is_mismatch else -1
                )
        if max(scores.values(), default=0) <= 0:
            break
        best_slice = min(
            scores, key=lambda key: (-scores[key], [(v is not None, v) for v in key])
        )
        mismatch_flags = [
            is_mismatch for is_mismatch, slices in tickets if best_slice in slices
        ]
        causes.append(
            (
                len(causes) + 1,
                *best_slice,
                sum(mismatch_flags),
                mismatch_flags.count(False),
            )
        )
        tickets = [
            (is_mismatch, slices)
            for is_mismatch, slices in tickets
            if best_slice not in slices
        ]
    return causes


def test_root_causes_match_brute_force_on_sample_tables(spark, medium_dir):
    assert sorted(
        mismatch_root_causes(spark, medium_dir).collect()
    ) == brute_force_root_causes(medium_dir, 10)


def test_root_causes_match_brute_force_on_edge_case_tables(spark, awkward_dir):
    causes = mismatch_root_causes(spark, awkward_dir, limit=25).collect()
    assert sorted(causes) == brute_force_root_causes(awkward_dir, 25)


def test_search_stops_when_no_slice_has_mismatch_majority(spark):
    feed = lines(
        spark, sold(1, loc_code="S2"), sold(2), sold(3), sold(4, loc_code=None)
    )
    causes_df = find_root_causes(
        feed, warehouse(spark, warehouse_row(2), warehouse_row(3))
    )
    assert causes_df.collect() == [(1, "B", None, "S2", None, 1, 0)]


def test_removing_matched_tickets_can_make_another_slice_eligible(spark):
    mismatched_lines = [sold(n, day=DAY + 1 + n) for n in range(5)] + [
        sold(5, loc_code=None)
    ]
    matched_lines = [
        sold(6),
        sold(7),
        *(sold(10 + n, day=DAY + 1 + n, loc_code=None) for n in range(5)),
    ]
    warehouse_rows = [warehouse_row(6), warehouse_row(7)]
    warehouse_rows += [
        warehouse_row(10 + n, day=DAY + 1 + n, loc_code=None) for n in range(5)
    ]
    causes_df = find_root_causes(
        lines(spark, *mismatched_lines, *matched_lines),
        warehouse(spark, *warehouse_rows),
    )
    assert causes_df.collect() == [
        (1, "B", None, "S1", None, 5, 2),
        (2, "B", DAY, None, None, 1, 0),
    ]
