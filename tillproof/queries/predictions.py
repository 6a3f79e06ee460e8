"""Model predictions for store volume, ticket mismatches and item food types."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.models.food_types import suggest_food_types_with_sales
from tillproof.models.store_volume import forecast_tickets
from tillproof.models.ticket_risk import score_tickets
from tillproof.queries.common import load_lines_and_warehouse, lines, table
from tillproof.scope import parse_day


def forecast_store_volume(
    spark: SparkSession, data_dir: str, first_day: str = "20251124", days: int = 7
) -> DataFrame:
    """Return forecast and actual ticket counts per store, using a model trained on earlier days."""
    return forecast_tickets(lines(spark, data_dir), parse_day(first_day), days)


def predict_ticket_mismatch(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20251121",
    last_day: str = "20251130",
) -> DataFrame:
    """Predict each ticket's mismatch probability, using a model trained on earlier days."""
    return score_tickets(
        *load_lines_and_warehouse(spark, data_dir),
        parse_day(first_day),
        parse_day(last_day)
    )


def suggest_food_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's recorded food type and the type predicted from its description."""
    return suggest_food_types_with_sales(
        table(spark, data_dir, "item_master"), lines(spark, data_dir)
    )
