"""Queries on a few rows whose results were worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import DAY, at, warehouse_row, sold, write_tables
from tests.support import to_multiset
from tillproof.queries.catalog import all_queries


@pytest.fixture
def expect(spark, tmp_path, compiled):
    def check(name, rows, **tables):
        assert to_multiset(
            all_queries()[name](spark, write_tables(tmp_path, **tables))
        ) == to_multiset(rows)

    return check


def item_log_row(run_id, day, code, diff, brand="B"):
    return {**summary(run_id, day, brand), "detail_item_code": code, "diff": diff}


def summary(run_id, day, brand="B", **figures):
    return {"run_id": run_id, "brand": brand, "date_skey": day, **figures}


# Ticket 1 never reached the warehouse and 2 never the feed, 3 is loaded twice, 4 has another
# quantity and 5 another code.
FAULTS = {
    "pos_lines": [
        *(sold(1, qty="1"), sold(3, qty="4"), sold(4, qty="16"), sold(5, "C", "2")),
        sold(6, qty="99", ticket_id=4),
    ],
    "warehouse_fact": [
        *(
            warehouse_row(2, qty=2),
            warehouse_row(3, qty=4),
            warehouse_row(3, qty=4),
            warehouse_row(4, qty=8),
        ),
        warehouse_row(5, "D", 2),
    ],
}


def test_explain_item_diffs(expect):
    shares = [("A", 3, 1, -2, -4, 8), ("C", 2, 0, 0, 0, 2), ("D", -2, 0, 0, 0, -2)]
    expect("explain_item_diffs", [("B", DAY, *row) for row in shares], **FAULTS)


def test_trace_item_mismatches(expect):
    tickets = [
        ("A", 1, 1, 0, 3, "missing_in_warehouse"),
        ("A", 2, 0, 2, 3, "missing_in_feed"),
        ("A", 3, 4, 8, 3, "quantity"),
        ("A", 4, 16, 8, 3, "quantity"),
        ("C", 5, 2, 0, 2, "other_code"),
        ("D", 5, 0, 2, -2, "other_code"),
    ]
    expect("trace_item_mismatches", [("B", DAY, *row) for row in tickets], **FAULTS)


def test_reconcile_tickets(expect):
    tickets = [
        (1, "missing_in_warehouse", 1, 0, 1, 0),
        (2, "missing_in_feed", 0, 1, 0, 2),
        (3, "differs", 1, 2, 4, 8),
        (4, "differs", 1, 1, 16, 8),
    ]
    expect("reconcile_tickets", [("B", DAY, *row, 0, 0) for row in tickets], **FAULTS)


def test_reconcile_lines(expect):
    lines = [
        (1, "A", "missing_in_warehouse", None, 1, 0),
        (2, "A", "missing_in_feed", None, None, 1),
        (3, "A", "repeated_in_warehouse", None, 3, 2),
        (4, "A", "changed", "qty", 4, 1),
        (5, "C", "missing_in_warehouse", None, 5, 0),
        (5, "D", "missing_in_feed", None, None, 1),
        (7, None, "changed", "disc_amt,loc_code", 7, 1),
    ]
    expect(
        "reconcile_lines",
        [("B", DAY, ticket, 1, 0, *rest) for ticket, *rest in lines],
        pos_lines=[*FAULTS["pos_lines"], sold(7, None)],
        warehouse_fact=[
            *FAULTS["warehouse_fact"],
            warehouse_row(7, None, disc_amt=0, loc_code="s1"),
        ],
    )


def test_column_mismatch_rates(expect):
    columns = [
        ("qty", 4, 3, 2, 75.0),
        ("loc_code", 4, 1, 1, 25.0),
        ("orig_sales_amt", 4, 0, 0, 0.0),
        ("disc_amt", 4, 0, 0, 0.0),
        ("org_sales_channel_code", 4, 0, 0, 0.0),
    ]
    expect(
        "column_mismatch_rates",
        [("B", DAY, *row) for row in columns],
        pos_lines=[sold(1, qty="1.000"), sold(2, qty="x"), sold(3, qty="2"), sold(4)],
        warehouse_fact=[
            warehouse_row(1, loc_code=None),
            warehouse_row(2),
            warehouse_row(2),
            warehouse_row(3),
            warehouse_row(5),
        ],
    )


def test_reconcile_rollup(expect):
    expect(
        "reconcile_rollup",
        [
            ("day", "B", 202511, DAY, 2, 2, 0, 2, 100.0),
            ("day", "B", 202511, 20251131, 2, 1, -5, 5, 50.0),
            ("month", "B", 202511, None, 4, 3, -5, 7, 75.0),
            ("brand", "B", None, None, 4, 3, -5, 7, 75.0),
            ("day", "C", 202512, 20251201, 0, 1, 1, 1, 0.0),
            ("month", "C", 202512, None, 0, 1, 1, 1, 0.0),
            ("brand", "C", None, None, 0, 1, 1, 1, 0.0),
            ("all", None, None, None, 4, 4, -4, 8, 100.0),
        ],
        pos_lines=[sold(1), sold(2, None), sold(3, day=20251201, brand="C")],
        warehouse_fact=[
            *(warehouse_row(1), warehouse_row(2, None)),
            *(
                warehouse_row(4, "A", 5, 20251131),
                warehouse_row(5, "Z", None, 20251131),
            ),
        ],
    )


def test_find_masked_differences(expect):
    expect(
        "find_masked_differences",
        [("B", DAY, "A", "S1", None, 3, 1, 2), ("B", DAY, "A", None, None, 0, 2, -2)],
        pos_lines=[sold(1, qty="2"), sold(2), sold(3, "UNMASKED"), sold(4, None)],
        warehouse_fact=[
            *(warehouse_row(1, qty=2, loc_code=None), warehouse_row(2)),
            *(
                warehouse_row(3, "UNMASKED", 2, loc_code="S2"),
                warehouse_row(4, None, loc_code="S2"),
            ),
        ],
    )


def test_find_day_shifted_tickets(expect):
    expect(
        "find_day_shifted_tickets",
        [("B", 1, 20251130, 20251201, 1, 2, 6), ("B", 2, DAY, 20251131, None, 1, 0)],
        pos_lines=[sold(1, day=20251130), sold(2), sold(3), sold(4)],
        warehouse_fact=[
            *[warehouse_row(1, qty=3, day=20251201)] * 2,
            warehouse_row(2, qty=None, day=20251131),
            *(warehouse_row(3), warehouse_row(4), warehouse_row(4, day=DAY + 1)),
        ],
    )


def test_find_recoded_items(expect):
    expect(
        "find_recoded_items",
        [("B", " a", "A", 2, DAY, DAY + 1, True), ("B", "é", "É", 1, DAY, DAY, False)],
        pos_lines=[
            *(sold(1, " a"), sold(2, " a", day=DAY + 1), sold(3, "é")),
            *(sold(4, "X"), sold(5, "Y", ticket_id=4), sold(6, None)),
        ],
        warehouse_fact=[
            warehouse_row(1),
            warehouse_row(2, day=DAY + 1),
            warehouse_row(3, "É"),
            warehouse_row(4),
            warehouse_row(6),
        ],
    )


def test_reconcile_online_orders(expect):
    def update(update_id, order_no, ticket_id, order_amt, order_status="completed"):
        return {**locals(), "brand": "B", "date_skey": DAY}

    expect(
        "reconcile_online_orders",
        [
            ("B", "dearer", DAY, 1, 9, 8, "amount_differs"),
            ("B", "unpriced", DAY, 1, None, 8, "no_amount"),
            ("B", "unrung", DAY, None, 8, None, "no_ticket"),
        ],
        pos_lines=[sold(1, orig_sales_amt=10, disc_amt=2)] * 2,
        online_orders=[
            *(update(1, "settled", 1, 9), update(2, "settled", 1, 8)),
            *(update(3, "cancelled", 1, 9), update(4, "cancelled", 1, 9, "cancelled")),
            *(update(5, "dearer", 1, 9), update(6, "unpriced", 1, None)),
            update(7, "unrung", None, 8),
        ],
    )


def test_rerun_regressions(expect):
    expect(
        "rerun_regressions",
        [
            ("B", DAY, "mended", 2, 3, 1, 0, "fixed"),
            ("B", DAY, "spoilt", 2, 3, 0, -1, "broken"),
            ("B", DAY, "moved", 2, 3, 1, 2, "changed"),
        ],
        summary_log=[summary(run_id, DAY) for run_id in (1, 2, 3)],
        item_diff_log=[
            *(
                item_log_row(1, DAY, "old", 5),
                item_log_row(4, DAY, "unfinished", 5),
                item_log_row(3, DAY, None, 5),
            ),
            *(
                item_log_row(2, DAY, code, 1)
                for code in ("mended", "moved", "same", "same")
            ),
            *(
                item_log_row(3, DAY, "spoilt", -1),
                item_log_row(3, DAY, "moved", 2),
                item_log_row(3, DAY, "same", 1),
            ),
        ],
    )


def test_item_mismatch_streaks(expect):
    days = {20241231: -7, 20250101: 2, 20250102: 9, 20250103: 1, 2025014: 1}
    expect(
        "item_mismatch_streaks",
        [
            ("B", "A", date(2024, 12, 31), date(2025, 1, 1), 2, 7),
            ("B", "A", date(2025, 1, 3), date(2025, 1, 3), 1, 1),
        ],
        item_diff_log=[
            *(item_log_row(1, day, "A", diff) for day, diff in days.items()),
            item_log_row(2, 20250102, "A", 0),
        ],
    )


def test_cutover_readiness(expect):
    runs = [(20251031, 0), (20251101, 9), (20251101, 0), (20251102, 0), (20251104, 0)]
    runs += [(20251105, None), (20251106, 5), (2025117, 0)]
    expect(
        "cutover_readiness",
        [("B", 202510, 1, 1, 1, 0.0), ("B", 202511, 5, 3, 2, 10.0)],
        summary_log=[
            summary(run_id, day, diff_item_count=differing, baseline_items=10)
            for run_id, (day, differing) in enumerate(runs)
        ],
    )


def test_missing_run_days(expect):
    expect(
        "missing_run_days",
        [
            ("B", 20251201, "interrupted", 2),
            ("B", 20251202, "never_run", 0),
            ("C", 20251130, "never_run", 0),
            ("C", 20251201, "never_run", 0),
        ],
        summary_log=[
            summary(1, 20251130),
            summary(2, 20251202, "C"),
            summary(3, 20251131, "D"),
        ],
        item_diff_log=[item_log_row(4, 20251201, "A", 0)] * 2,
    )


def test_store_volume_anomalies(expect):
    tickets = {20251101: 1, 20251108: 4, 20251115: 8, 20251122: 9, 20251116: 1}
    judged = [
        (20251101, 1, 3, 8, "low"),
        (20251108, 4, 3, 8, "normal"),
        (20251115, 8, 3, 4, "normal"),
        (20251122, 9, 3, 4, "high"),
        (20251116, 1, 0, None, "unknown"),
    ]
    feed = [
        sold(number, day=day)
        for day, count in tickets.items()
        for number in range(count)
    ]
    expect(
        "store_volume_anomalies",
        [("B", "S1", *row) for row in judged],
        pos_lines=feed * 2,
    )


def test_receipt_number_gaps(expect):
    receipts = [
        (1, 10, 14),
        (1, 10, 15),
        (1, 14, 17),
        (1, 14, 16),
        (1, 15, 16),
        (2, 12, 15),
    ]
    receipts += [(1, None, 15), (None, 11, 15)]
    expect(
        "receipt_number_gaps",
        [(1, 11, 13, 3, date(2025, 11, 15), date(2025, 11, 16))],
        pos_lines=[
            sold(sync_id, day=20251100 + day, till_id=till, ticket_no=number)
            for sync_id, (till, number, day) in enumerate(receipts)
        ],
    )


def test_time_band_coverage(expect):
    def bands(key, *spans):
        return [
            {key: n, "start_sec": a, "end_sec": b} for n, (a, b) in enumerate(spans)
        ]

    saturday = bands(
        "day_part_skey", (79_200, 21_600), (21_600, 43_200), (50_000, 50_000)
    )
    expect(
        "time_band_coverage",
        [
            *(
                ("day_parts", weekday, 0, 86_400, 0, 0)
                for weekday in (1, 2, 3, 4, 5, 7)
            ),
            ("day_parts", 6, 43_200, 79_200, 0, 1),
            ("hour_ranges", 0, 43_199, 43_200, 2, 2),
        ],
        day_parts=[{**band, "weekday_no": 6} for band in saturday],
        hour_ranges=bands("hour_range_skey", (0, 43_200), (43_199, 86_400)),
        pos_lines=[
            sold(1),
            *[sold(2, trans_time="11:59:59")] * 2,
            sold(3, trans_time="12:00"),
        ],
    )


def test_combo_component_mix(expect):
    def component(sync_id, ticket_id, place, code, qty):
        return sold(sync_id, code, qty, ticket_id=ticket_id, ticket_sub_seq=place)

    expect(
        "combo_component_mix",
        [("B", "MEAL", "TEA", 2, 3, 0.5), ("B", "MEAL", None, 1, -1, 0.25)],
        pos_lines=[
            *(sold(ticket_id, "MEAL") for ticket_id in (1, 2, 3, 4)),
            *(component(5, 1, 1, "TEA", "1"), component(6, 1, 2, "TEA", "2")),
            *(component(7, 2, 1, "TEA", "x"), component(8, 2, 1, "TEA", "9")),
            component(9, 3, 1, None, "-1"),
        ],
    )


def test_a_quantile_is_exactly_the_value_of_a_ticket(expect):
    value = Decimal("12345678901234.5678")
    expect(
        "approx_ticket_quantiles",
        [("candidate", "B", "S1", 3, 2, value, value)],
        pos_lines=[
            sold(n, orig_sales_amt=amount) for n, amount in enumerate((1, 2, value))
        ],
    )


def test_warehouse_load_lag(expect):
    noon = at(DAY, 12)
    just_before = at(DAY, 12 - 0.5 / 3_600)
    expect(
        "warehouse_load_lag",
        [
            ("B", 1, DAY, noon, at(DAY, 14), 7_200, "loaded"),
            ("B", 2, DAY, noon, just_before, -1, "loaded"),
            ("B", 3, DAY, noon, None, None, "loaded"),
            ("B", 4, DAY - 1, at(DAY - 1, 12), None, None, "lost"),
            ("B", 5, DAY, at(DAY, 14), None, None, "pending"),
            ("B", 6, DAY + 1, noon, None, None, "pending"),
            ("B", 7, 20251101, at(20251101, 12), at(20251102, 12), 86_400, "loaded"),
        ],
        pos_lines=[
            *(
                sold(1),
                sold(2),
                sold(3),
                sold(4, day=DAY - 1),
                sold(5, received_at=at(DAY, 14)),
            ),
            *(sold(6, day=DAY + 1, received_at=noon), sold(7, day=20251101)),
        ],
        warehouse_fact=[
            *(
                warehouse_row(1, day=0, create_date=at(DAY, 14)),
                warehouse_row(1, create_date=at(DAY, 20)),
            ),
            *(warehouse_row(2, create_date=just_before), warehouse_row(3)),
            *(
                warehouse_row(7, create_date=at(20251102, 12)),
                warehouse_row(8, create_date=at(DAY, 99)),
            ),
        ],
    )


def test_find_double_loads(expect):
    first, second = at(DAY, 1), at(DAY, 2)
    loads = [(1, 2, first), (1, 2, first), (1, 2, second), (1, 2, None), (1, 3, second)]
    loads += [(2, -5, second), (2, -5, second), (3, 1, None)]
    expect(
        "find_double_loads",
        [
            ("B", first, DAY, 2, 1, 1, 2, first),
            ("B", second, DAY, 4, 2, 2, -3, first),
            ("B", None, DAY, 2, 1, 1, 2, first),
        ],
        warehouse_fact=[
            warehouse_row(ticket, qty=qty, create_date=time)
            for ticket, qty, time in loads
        ],
    )


def test_find_lost_refund_signs(expect):
    expect(
        "find_lost_refund_signs",
        [
            (1, "B", DAY, 1, 1, 0, None, 9, -2, 2, 4, True),
            (2, "B", DAY, 2, 1, 0, "A", None, -2, 1, 3, False),
        ],
        pos_lines=[
            *(sold(1, None, "-2", xref=9), sold(2, qty="-2"), sold(3, qty="-1")),
            *(sold(4), sold(5, qty="-1", ticket_id=4)),
        ],
        warehouse_fact=[
            *[warehouse_row(1, None, 2)] * 2,
            *(
                warehouse_row(2, qty=3),
                warehouse_row(2, qty=-2),
                warehouse_row(3, qty=-1),
                warehouse_row(4),
            ),
        ],
    )


def test_find_misbooked_stores(expect):
    expect(
        "find_misbooked_stores",
        [
            ("B", "S1", "S2", 2, 2, DAY, DAY + 1, 3, 0.4),
            ("B", "S1", None, 1, 1, DAY, DAY, 0, 0.25),
        ],
        pos_lines=[
            *map(sold, (1, 2, 3, 4)),
            sold(5, day=DAY + 1),
            sold(6, day=DAY + 2),
        ],
        warehouse_fact=[
            *[warehouse_row(1, loc_code="S2")] * 2,
            *(
                warehouse_row(2, qty=None, loc_code=None),
                warehouse_row(3),
                warehouse_row(3, loc_code="S3"),
            ),
            warehouse_row(5, day=DAY + 1, loc_code="S2"),
        ],
    )


def test_refresh_baseline_totals(expect):
    loads = [
        ("A", 1, None),
        ("A", 2, at(20251101)),
        ("A", 4, at(20251129)),
        ("A ", None, at(DAY)),
    ]
    expect(
        "refresh_baseline_totals",
        [("B", DAY, "A", 3, 7, 1, 4, 6), ("B", DAY, "A ", 1, None, 3, 3, 0)],
        warehouse_fact=[
            warehouse_row(1, code, qty, create_date=time) for code, qty, time in loads
        ],
    )
