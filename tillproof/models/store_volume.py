"""Forecast daily ticket counts per store, to help detect incomplete feed deliveries.

The forecast is the store's mean count for the weekday, scaled by its recent volume level.
Days without rows are treated as outages and excluded, unless they end the store's history: a
store with no rows in the last week is assumed to have closed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    lit,
    map_from_entries,
    struct,
    when,
)

from tillproof.functions.amounts import zero_if_null
from tillproof.functions.dates import key_date, weekday_no
from tillproof.operators.calendar import date_spine
from tillproof.operators.completeness import STORE_KEY, daily_tickets
from tillproof.sources.scratch import materialize

NAIVE_DAYS = 14

_CLOSED_AFTER_DAYS = 7
_HALF_LIFE_DAYS = 21

# Pseudo-count, in days, that smooths each weekday mean towards the store's overall mean.
_PRIOR_DAYS = 0.25


def forecast_tickets(lines: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Forecast ticket counts for ``days`` days from ``first_day``, training only on earlier days.

    Each row also has the day's actual count and, as a naive benchmark, the simple mean of the last
    ``NAIVE_DAYS`` days.
    """
    counts = materialize(daily_tickets(lines), "daily-tickets")
    history = counts.filter(col("trans_date") < first_day).withColumns(
        {
            "weekday_no": weekday_no("trans_date"),
            "age": datediff(lit(first_day), "trans_date"),
        }
    )
    last_day = first_day + timedelta(days=days - 1)
    weekday_mean = coalesce(col("usual")[weekday_no(key_date("date_skey"))], "overall")
    return (
        date_spine(_fit(history), lit(first_day), lit(last_day))
        .join(counts, [*STORE_KEY, "date_skey"], "left")
        .select(
            *STORE_KEY,
            "date_skey",
            zero_if_null("ticket_count").alias("actual_tickets"),
            "naive_tickets",
            (weekday_mean * col("level")).alias("predicted_tickets"),
        )
    )


def _fit(history: DataFrame) -> DataFrame:
    """Estimate each store's weekday means (``usual``), ``overall`` mean and recent ``level``."""
    tickets, age = col("ticket_count"), col("age")
    store_window = Window.partitionBy(*STORE_KEY)
    weekday_window = Window.partitionBy(*STORE_KEY, "weekday_no")
    weekday_mean = (
        F.sum(tickets).over(weekday_window) + col("overall") * _PRIOR_DAYS
    ) / (count("*").over(weekday_window) + _PRIOR_DAYS)
    # Decay from the store's own latest day, so the weights can't all underflow to zero.
    weight = F.pow(0.5, (age - F.min(age).over(store_window)) / _HALF_LIFE_DAYS)
    level = _weighted_sum(tickets) / _weighted_sum(col("usual"))
    recent_tickets = zero_if_null(F.sum(when(age <= NAIVE_DAYS, tickets)))
    return (
        history.withColumns(
            {"overall": avg(tickets).over(store_window), "weight": weight}
        )
        .withColumn("usual", weekday_mean)
        .groupBy(*STORE_KEY)
        .agg(
            map_from_entries(collect_set(struct("weekday_no", "usual"))).alias("usual"),
            F.max("overall").alias("overall"),
            when(F.min(age) > _CLOSED_AFTER_DAYS, 0.0).otherwise(level).alias("level"),
            (recent_tickets / NAIVE_DAYS).alias("naive_tickets"),
        )
    )


def _weighted_sum(value: Column) -> Column:
    """Compute a weighted sum, using decimals so that row order can't affect the forecast."""
    return F.sum((value * col("weight")).cast("decimal(28,9)")).cast("double")
