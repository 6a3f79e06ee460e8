"""Stream the item diff log to keep the dashboard updated with each day's latest run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillproof.functions.dates import month_key
from tillproof.functions.verdicts import match_status
from tillproof.keys import BRAND_DAY_KEY, RUN_KEY
from tillproof.operators.increments import LAST_BATCH_SCHEMA, merge_batch_idempotently
from tillproof.operators.rows import keep_max_by
from tillproof.schemas import TOTAL
from tillproof.sources.stored import BY_MONTH
from tillproof.streaming.job import StreamJob

_DASHBOARD_SCHEMA = {
    "brand": "string",
    "date_skey": "int",
    "run_id": "bigint",
    "total_items": "bigint",
    "total_diff_items": "bigint",
    "max_diff": TOTAL,
    "min_diff": TOTAL,
    "status": "string",
    "month_key": "int",
    **LAST_BATCH_SCHEMA,
}


class DashboardRefresh(StreamJob):
    """Aggregates each run across batches and stores the latest run's metrics per brand and day.

    A row with a null ``diff`` marks a run with no items for that day. Such days are excluded
    from the result.
    """

    inputs = ("item_diff_log",)

    def __init__(self, spark: SparkSession, folder: str, qty_type: str = TOTAL):
        super().__init__(spark, folder)
        schema = {**_DASHBOARD_SCHEMA, "max_diff": qty_type, "min_diff": qty_type}
        self.figures = self.table("figures", schema, "brand", BY_MONTH)

    def transform(self, item_diffs: DataFrame) -> DataFrame:
        return item_diffs.filter(col("run_id").isNotNull()).select(*RUN_KEY, "diff")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = (*RUN_KEY, "month_key")
        batch = batch.withColumn("month_key", month_key("date_skey"))
        batch_metrics = batch.groupBy(*group_keys).agg(
            count("diff").alias("total_items"),
            count_if(col("diff") != 0).alias("total_diff_items"),
            F.max("diff").alias("max_diff"),
            F.min("diff").alias("min_diff"),
        )

        def merge_latest_runs(existing: DataFrame) -> DataFrame:
            sum_aggs = {
                name: F.sum(name) for name in ("total_items", "total_diff_items")
            }
            min_max_aggs = {
                "max_diff": F.max("max_diff"),
                "min_diff": F.min("min_diff"),
            }
            runs = merge_batch_idempotently(
                existing,
                batch_metrics,
                group_keys,
                batch_id,
                **sum_aggs,
                **min_max_aggs
            )
            latest_runs = keep_max_by(runs, BRAND_DAY_KEY, "run_id")
            return latest_runs.withColumn("status", match_status("total_diff_items"))

        self.figures.merge(batch, merge_latest_runs)

    def result(self) -> DataFrame:
        return (
            self.figures.read()
            .filter("total_items > 0")
            .drop("month_key", *LAST_BATCH_SCHEMA)
        )
