"""Monitor hourly volume and outages for each store in the POS feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when

from tillproof.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_at_second,
    hours,
    month_key,
    second_of_day,
)
from tillproof.operators.increments import LAST_BATCH_SCHEMA, merge_batch_idempotently
from tillproof.operators.lines import parse_lines
from tillproof.operators.rows import union_all
from tillproof.sources.stored import BY_MONTH
from tillproof.streaming.job import StreamJob

_STORE_HOUR_KEY = ("brand", "loc_code", "hour_start", "date_skey")
_HOURLY_VOLUME_SCHEMA = {
    "brand": "string",
    "loc_code": "string",
    "hour_start": "timestamp_ntz",
    "row_count": "bigint",
    "late_rows": "bigint",
    "bad_qty_rows": "bigint",
    "last_received_at": "timestamp_ntz",
    "date_skey": "int",
    **LAST_BATCH_SCHEMA,
}
_TRADING_SESSION_SCHEMA = {
    "loc_code": "string",
    "first_sale": "timestamp_ntz",
    "last_sale": "timestamp_ntz",
    "silent_from": "timestamp_ntz",
    "month_key": "int",
}


class HourlyVolume(StreamJob):
    """Counts total, late and invalid-quantity lines per store and clock hour of sale."""

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 1):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self.hours = self.table("hours", _HOURLY_VOLUME_SCHEMA, "brand")

    def transform(self, raw_lines: DataFrame) -> DataFrame:
        second = col("second_of_day")
        hour_start = timestamp_at_second(
            "trans_date", second - second % SECONDS_PER_HOUR
        )
        is_late = col("received_at") > col("sold_at") + hours(self.late_after_hours)
        sales = _get_timestamped_sales(raw_lines).withColumns(
            {"hour_start": hour_start, "is_late": is_late}
        )
        return sales.select(*_STORE_HOUR_KEY, "is_late", "has_bad_qty", "received_at")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy(*_STORE_HOUR_KEY).agg(
            count("*").alias("row_count"),
            count_if("is_late").alias("late_rows"),
            count_if("has_bad_qty").alias("bad_qty_rows"),
            F.max("received_at").alias("last_received_at"),
        )
        aggs = {
            name: F.sum(name) for name in ("row_count", "late_rows", "bad_qty_rows")
        }
        aggs["last_received_at"] = F.max("last_received_at")
        self.hours.merge(
            batch,
            lambda df: merge_batch_idempotently(
                df, deltas, _STORE_HOUR_KEY, batch_id, **aggs
            ),
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("date_skey", *LAST_BATCH_SCHEMA)


class StoreOutages(StreamJob):
    """Detects gaps longer than ``silent_hours`` between a store's consecutive sales.

    Sales are grouped into trading sessions, partitioned by month and stored with the preceding
    outage. New sales extend or merge sessions, so a late-arriving sale can shorten, split or remove
    an outage. The table grows with the number of outages rather than with feed volume, and a batch
    never rewrites partitions before the month of its earliest sale.
    """

    def __init__(self, spark: SparkSession, folder: str, silent_hours: int = 12):
        super().__init__(spark, folder)
        self.silent_hours = silent_hours
        self.stretches = self.table(
            "stretches", _TRADING_SESSION_SCHEMA, "loc_code", BY_MONTH
        )

    def transform(self, raw_lines: DataFrame) -> DataFrame:
        # A time bucket is too short to contain an outage, so only its first and last sales are needed.
        time_bucket = floor(
            col("second_of_day") / (self.silent_hours * SECONDS_PER_HOUR)
        )
        return (
            _get_timestamped_sales(raw_lines)
            .filter(col("loc_code").isNotNull())
            .withColumns({"month_key": month_key("date_skey"), "slot": time_bucket})
            .select("loc_code", "month_key", "trans_date", "slot", "sold_at")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_sessions = batch.groupBy(
            "loc_code", "month_key", "trans_date", "slot"
        ).agg(F.min("sold_at").alias("first_sale"), F.max("sold_at").alias("last_sale"))
        is_prior_month = col("month_key") < batch.agg(F.min("month_key")).first()[0]
        history = self.stretches.read()
        # Only each store's last sale is needed from prior months. That row sorts first and is not persisted.
        prior_by_store = history.filter(is_prior_month).groupBy("loc_code")
        merge_inputs = [
            batch_sessions,
            prior_by_store.agg(F.max("last_sale").alias("last_sale")),
        ]
        affected_months = union_all([batch, history.filter(~is_prior_month)])
        self.stretches.merge(
            affected_months,
            lambda existing: self._joined(union_all([existing, *merge_inputs])),
        )

    def result(self) -> DataFrame:
        return (
            self.stretches.read()
            .filter(col("silent_from").isNotNull())
            .selectExpr(
                "loc_code",
                "silent_from",
                "first_sale AS resumed_at",
                "bigint(first_sale - silent_from) AS silent_seconds",
            )
        )

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that are not separated by an outage. Each store has only a few per day."""
        store_window = Window.partitionBy("loc_code").orderBy("first_sale", "last_sale")
        previous_sale = F.max("last_sale").over(
            store_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_outage = col("first_sale") - previous_sale > hours(self.silent_hours)
        return (
            sessions.withColumn("silent_from", when(follows_outage, previous_sale))
            .withColumn("stretch_no", count("silent_from").over(store_window))
            .filter(col("month_key").isNotNull())
            .groupBy("loc_code", "month_key", "stretch_no")
            .agg(
                F.min("first_sale").alias("first_sale"),
                F.max("last_sale").alias("last_sale"),
                F.max("silent_from").alias("silent_from"),
            )
        )


def _get_timestamped_sales(raw_lines: DataFrame) -> DataFrame:
    """Parse lines, keep those with a valid time, and add ``second_of_day`` and ``sold_at``."""
    return (
        parse_lines(raw_lines)
        .withColumn("second_of_day", second_of_day("trans_time"))
        .filter(col("second_of_day").isNotNull())
        .withColumn("sold_at", timestamp_at_second("trans_date", "second_of_day"))
    )
