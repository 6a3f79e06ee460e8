from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward import BAD_QTY, BAD_TIMES, INVALID_DAYS
from tests.rows import make_df
from tillproof.functions import amounts, dates, verdicts
from tillproof.schemas import AMOUNT


def apply(spark, column_fn, rows, *dtypes):
    """Evaluate a column function on each row of arguments and collect the results."""
    schema = {f"c{i}": dtype for i, dtype in enumerate(dtypes)}
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in make_df(spark, rows, **schema).select(column_fn(*schema)).collect()
    ]


def test_quantities_are_parsed_without_precision_loss(spark):
    raw_values = ["2", "2.000", "-0.735", "007", "999999999.9999"]
    assert apply(spark, amounts.numeric_qty, raw_values, "string") == [
        Decimal(v) for v in raw_values
    ]
    assert not any(apply(spark, amounts.is_bad_qty, raw_values, "string"))


def test_malformed_quantities_are_flagged_but_nulls_are_not(spark):
    assert set(apply(spark, amounts.numeric_qty, [*BAD_QTY, None], "string")) == {None}
    assert set(apply(spark, amounts.is_bad_qty, BAD_QTY, "string")) == {True}
    assert apply(spark, amounts.is_bad_qty, [None], "string") == [False]


def test_conversion_rounds_half_away_from_zero(spark):
    rows = [("0.0001", "0.5"), ("-0.0001", "0.5"), ("0.0001", "0.499999"), ("1", None)]
    converted = apply(spark, amounts.convert, rows, AMOUNT, "decimal(12,6)")
    assert converted == [Decimal("0.0001"), Decimal("-0.0001"), 0, None]


_MONEY = st.decimals(-(10**13), 10**13, places=4)
_SHARES = st.tuples(_MONEY, _MONEY, _MONEY).filter(
    lambda row: 0 < abs(row[2]) >= abs(row[1])
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(_SHARES, min_size=1, max_size=30))
@example([(Decimal("1"), Decimal("49.9999"), Decimal("1000000"))])
@example([(Decimal("-0.0001"), Decimal("1"), Decimal("2"))])
def test_prorating_rounds_the_exact_quotient_once(spark, rows):
    def prorate_exact(amount, part, total):
        units = Fraction(amount) * Fraction(part) / Fraction(total) * 10_000
        return Decimal(int(units + Fraction(1 if units > 0 else -1, 2))).scaleb(-4)

    prorated = apply(spark, amounts.prorate, rows, AMOUNT, AMOUNT, AMOUNT)
    assert prorated == [prorate_exact(*row) for row in rows]


def test_date_keys_and_dates_round_trip(spark):
    dates_by_key = {
        20240229: date(2024, 2, 29),
        15821010: date(1582, 10, 10),
        99991231: date.max,
    }
    assert apply(spark, dates.key_date, dates_by_key, "int") == list(
        dates_by_key.values()
    )
    assert apply(spark, dates.date_key, dates_by_key.values(), "date") == list(
        dates_by_key
    )


def test_invalid_date_keys_parse_to_null(spark):
    keys = [*INVALID_DAYS, 2021111, 120251101, -(2**31)]
    assert set(apply(spark, dates.key_date, keys, "int")) == {None}


def test_weekday_numbering_starts_on_monday(spark):
    monday = date(2025, 11, 10)
    sunday = date(2025, 11, 16)
    assert apply(spark, dates.weekday_no, [monday, sunday], "date") == [1, 7]


def test_second_of_day_parses_only_valid_times(spark):
    assert apply(spark, dates.second_of_day, ["00:00:00", "23:59:59"], "string") == [
        0,
        86_399,
    ]
    assert set(apply(spark, dates.second_of_day, BAD_TIMES, "string")) == {None}


def test_days_between_is_null_for_reversed_range(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    ranges = apply(
        spark, dates.days_between, [(start, end), (end, start)], "date", "date"
    )
    assert ranges == [[start, date(2024, 2, 29), end], None]


def test_percent_is_zero_for_zero_denominator_and_can_exceed_100(spark):
    percents = apply(
        spark, verdicts.guarded_percent, [(2, 0), (3, 1), (5, 6)], "bigint", "bigint"
    )
    assert percents == [0, 300, pytest.approx(83.3333333)]


def test_rounded_percent_rounds_half_to_even(spark):
    counts = [(1, 800), (3, 800), (1, 0)]
    percents = apply(spark, verdicts.rounded_percent, counts, "bigint", "bigint")
    assert percents == [Decimal("0.12"), Decimal("0.38"), 0]


def test_only_zero_difference_is_a_match(spark):
    statuses = apply(spark, verdicts.match_status, ["0", "0.0001", None], AMOUNT)
    assert statuses == ["match", "mismatch", "mismatch"]
