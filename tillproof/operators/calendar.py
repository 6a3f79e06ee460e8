"""Helpers for listing brand-days, building date spines and filtering tables by brand-day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillproof.functions.columns import ColumnOrName
from tillproof.functions.dates import date_key, days_between, key_date
from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import union_all


def get_distinct_brands(*tables: DataFrame) -> DataFrame:
    """Return the distinct brands across the given tables."""
    return union_all(table.select("brand") for table in tables).distinct()


def get_distinct_brand_days(*tables: DataFrame) -> DataFrame:
    """Return the distinct brand-days across the given tables."""
    return union_all(table.select(*BRAND_DAY_KEY) for table in tables).distinct()


def date_spine(
    df: DataFrame, first_day: ColumnOrName, last_day: ColumnOrName
) -> DataFrame:
    """Explode rows to one per ``date_skey`` in an inclusive range. A reversed range yields none."""
    exploded = df.withColumn("date_skey", explode(days_between(first_day, last_day)))
    return exploded.withColumn("date_skey", date_key("date_skey"))


def filter_to_brand_days(brand_days: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to the given brand-days.

    The dates are also applied as a literal predicate on a stored column to enable file skipping.
    """
    target_keys = brand_days.select(*BRAND_DAY_KEY)
    target_dates = target_keys.select(
        "date_skey", key_date("date_skey").alias("trans_date")
    )
    days = target_dates.distinct().collect()

    def filter_table(df: DataFrame) -> DataFrame:
        date_col = "trans_date" if "trans_date" in df.columns else "date_skey"
        predicate = col(date_col).isin(
            [day[date_col] for day in days if day[date_col] is not None]
        )
        return join_many_to_one(
            df.filter(predicate), target_keys, BRAND_DAY_KEY, "left_semi"
        )

    return [filter_table(df) for df in tables]
