from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests.rows import DAY, warehouse_row, lines, sold, table, warehouse
from tests.support import to_multiset, collect_as_dict, connect_duckdb
from tillproof.keys import TICKET_KEY
from tillproof.models.food_types import suggest_food_types
from tillproof.models.store_volume import forecast_tickets
from tillproof.models.ticket_risk import score_tickets
from tillproof.queries import predictions
from tillproof.queries.common import load_lines_and_warehouse
from tillproof.queries.quality_sql import DAILY_STORE_TICKETS
from tillproof.queries.reconciliation_sql import TICKET_OUTCOMES
from tillproof.scope import day_key, parse_day

MONDAY = date(2025, 11, 24)


def test_forecast_beats_naive_mean_on_holdout_week(spark, compiled, large_dir):
    forecasts = predictions.forecast_store_volume(spark, large_dir).collect()
    ticket_counts = {
        row[:3]: row[4]
        for row in connect_duckdb(large_dir).sql(DAILY_STORE_TICKETS).fetchall()
    }
    assert len(forecasts) == 7 * len(
        {key[:2] for key in ticket_counts if key[2] < day_key(MONDAY)}
    )
    for row in forecasts:
        trailing_counts = (
            ticket_counts.get((*row[:2], key), 0) for key in range(20251110, 20251124)
        )
        assert row.actual_tickets == ticket_counts.get(row[:3], 0)
        assert row.naive_tickets == pytest.approx(sum(trailing_counts) / 14)

    total_abs_error = sum(
        abs(row.predicted_tickets - row.actual_tickets) for row in forecasts
    )
    assert total_abs_error <= 0.85 * sum(
        abs(row.naive_tickets - row.actual_tickets) for row in forecasts
    )


def test_forecast_handles_weekly_seasonality_outages_openings_and_closures(spark):
    history = {
        "busy on Mondays": {
            days_ago: 8 if days_ago % 7 == 0 else 2 for days_ago in range(1, 29)
        },
        "had an outage": {
            days_ago: 3 for days_ago in range(1, 29) if days_ago not in (6, 7, 8)
        },
        "just opened": {1: 4},
        "closed": dict.fromkeys(range(10, 29), 3),
        "not yet open": {0: 5},
    }
    sync_ids = count()
    feed = [
        sold(
            next(sync_ids),
            day=day_key(MONDAY - timedelta(days=days_ago)),
            loc_code=store,
        )
        for store, daily_counts in history.items()
        for days_ago, ticket_count in daily_counts.items()
        for _ in range(ticket_count)
    ]
    forecast_df = forecast_tickets(lines(spark, *feed), MONDAY, days=1)
    expected = {"busy on Mondays": 8, "had an outage": 3, "just opened": 4, "closed": 0}
    assert collect_as_dict(
        forecast_df, "loc_code", "predicted_tickets"
    ) == pytest.approx(expected, rel=0.05)


def test_forecast_ignores_future_and_duplicate_rows(spark, awkward_dir):
    feed, _ = load_lines_and_warehouse(spark, awkward_dir)
    history_df = feed.where(col("trans_date") < MONDAY)
    full_forecast_df = forecast_tickets(feed, MONDAY)
    history_forecast_df = forecast_tickets(
        history_df.union(history_df).repartition(5), MONDAY
    )
    assert to_multiset(full_forecast_df.drop("actual_tickets")) == to_multiset(
        history_forecast_df.drop("actual_tickets")
    )
    assert all(0 <= row.predicted_tickets < 1_000 for row in full_forecast_df.collect())


def test_risk_scores_meet_minimum_auc_on_holdout(spark, compiled, large_dir):
    tickets = predictions.predict_ticket_mismatch(spark, large_dir).toPandas()
    n_positive = tickets.is_mismatch.sum()
    n_negative = (~tickets.is_mismatch).sum()
    rank_sum = tickets.risk_score.rank()[tickets.is_mismatch].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.7


def test_risk_scores_have_no_label_leakage_from_scored_days(spark, awkward_dir):
    feed, warehouse_df = load_lines_and_warehouse(spark, awkward_dir)
    date_range = date(2025, 11, 21), date(2025, 11, 30)
    scored_df = score_tickets(feed, warehouse_df, *date_range)
    scored_before_load_df = score_tickets(
        feed.repartition(5), warehouse_df.where("date_skey < 20251121"), *date_range
    )
    assert to_multiset(scored_df.drop("is_mismatch")) == to_multiset(
        scored_before_load_df.drop("is_mismatch")
    )
    assert all(0 <= ticket.risk_score <= 1 for ticket in scored_df.collect())

    ground_truth = (
        connect_duckdb(awkward_dir)
        .sql(TICKET_OUTCOMES)
        .filter("is_in_feed AND date_skey >= 20251121")
    )
    assert to_multiset(scored_df, *TICKET_KEY, "is_mismatch") == to_multiset(
        ground_truth.select(*TICKET_KEY, "differs").fetchall()
    )


@pytest.mark.parametrize(
    "loaded", [[], [warehouse_row(1), warehouse_row(2, qty=-1)]], ids=["wrong", "right"]
)
def test_single_class_training_data_gives_constant_risk_score(spark, loaded):
    training_rows = [sold(1), sold(2, qty="-1")]
    scoring_rows = [sold(3, day=DAY + 1), sold(4, "A", "-1", DAY + 1)]
    feed = lines(spark, *training_rows, *scoring_rows)
    scored_df = score_tickets(
        feed, warehouse(spark, *loaded), *[parse_day(DAY + 1)] * 2
    )
    assert list(to_multiset(scored_df, "risk_score").values()) == [2]


def test_tickets_with_identical_features_score_at_base_rate(spark):
    feed = lines(spark, *(sold(n) for n in range(4)), sold(9, day=DAY + 1))
    scored_df = score_tickets(
        feed, warehouse(spark, warehouse_row(0)), *[parse_day(DAY + 1)] * 2
    )
    assert scored_df.first().risk_score == pytest.approx(0.75, abs=0.1)


def test_suggested_food_types_meet_minimum_accuracy(spark, medium_dir):
    items = predictions.suggest_food_types(spark, medium_dir).collect()
    labelled = [item for item in items if item.food_type is not None]
    assert all(item.suggested_type is not None for item in items)
    assert sum(
        item.suggested_type == item.food_type for item in labelled
    ) >= 0.85 * len(labelled)

    expected_line_counts = connect_duckdb(medium_dir).sql(
        """
        SELECT i.brand, pos_fcode, count(sync_id)
        FROM (SELECT DISTINCT brand, pos_fcode FROM item_master WHERE pos_fcode IS NOT NULL) i
        LEFT JOIN pos_lines l ON l.brand = i.brand AND item_code = pos_fcode GROUP BY ALL"""
    )
    assert to_multiset(
        [(i.brand, i.pos_fcode, i.line_count) for i in items]
    ) == to_multiset(expected_line_counts.fetchall())


def get_suggested_types(spark, *items):
    columns = ("pos_item_desc", "pos_item_chi_desc", "food_type")
    rows = [
        {
            "row_id": row_id,
            "brand": "B",
            "pos_fcode": str(row_id),
            **dict(zip(columns, item)),
        }
        for row_id, item in enumerate(items)
    ]
    suggestions_df = suggest_food_types(table(spark, "item_master", rows)).orderBy(
        "pos_fcode"
    )
    return [item.suggested_type for item in suggestions_df.collect()]


MENU = [("Milk Tea", "奶茶飲品", "DRINK")] * 3 + [("Rice Bowl", "米飯主食", "MAIN")] * 4


@pytest.mark.parametrize("own_label", [None, "DRINK", "MAIN", "ONLY_MINE"])
def test_suggestion_ignores_items_own_label(spark, own_label):
    assert (
        get_suggested_types(spark, ("MILK TEA special", None, own_label), *MENU)[0]
        == "DRINK"
    )


def test_suggestion_uses_chinese_text_and_falls_back_to_majority_label(spark):
    unlabelled = [(None, "凍奶茶飲品", None), (None, None, None)]
    assert get_suggested_types(spark, *unlabelled, *MENU)[:2] == ["DRINK", "MAIN"]


def test_suggestion_is_null_without_other_labelled_items(spark):
    assert get_suggested_types(spark, ("Tea", None, "DRINK"), ("Tea", None, None)) == [
        None,
        "DRINK",
    ]
