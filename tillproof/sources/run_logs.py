"""CSV logs of validation runs: item-level comparisons and one summary per run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillproof.keys import BRAND_DAY_KEY, RUN_KEY
from tillproof.operators.rows import union_all
from tillproof.schemas import AMOUNT, SUMMARY_METRICS, TABLES, TOTAL
from tillproof.sources import folders
from tillproof.sources.formats import Csv
from tillproof.sources.stored import BY_BRAND_DAY, StoredTable


class RunLogs:
    """The item diff log and the summary log, stored under one folder.

    A run's item rows are always written before its summary, so a summary marks a completed run.
    Logs partitioned by brand-day support overwriting individual days. With ``partition_by=()``
    they are flat, append-only folders of CSV files. Quantities are stored as ``qty_type``, which
    by default has enough precision for any total.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: tuple[str, ...] = BY_BRAND_DAY,
        qty_type: str = TOTAL,
    ):
        def build_log_table(
            name: str, non_null_column: str, *required: str
        ) -> StoredTable:
            schema = {
                col: dtype.replace(AMOUNT, qty_type)
                for col, dtype in TABLES[name].items()
            }
            file_format = Csv(required=(*RUN_KEY, *required))
            path = f"{folder}/{name}"
            return StoredTable(
                spark, path, schema, non_null_column, partition_by, file_format
            )

        self.spark, self.folder = spark, folder
        self.items = build_log_table(
            "item_diff_log", "diff", "detail_item_code", "diff"
        )
        self.summaries = build_log_table("summary_log", "run_id", *SUMMARY_METRICS)

    def exist(self) -> bool:
        """Return whether either log has been written to."""
        return self.items.exists() or self.summaries.exists()

    def append(
        self, items: DataFrame | None = None, summaries: DataFrame | None = None
    ) -> None:
        """Append runs to the logs. A ``None`` or empty input writes nothing, not even a header."""
        for log, df in ((self.items, items), (self.summaries, summaries)):
            if df is not None and not df.isEmpty():
                log.append(df)

    def replace(self, runs: DataFrame, items: DataFrame, summaries: DataFrame) -> None:
        """Overwrite both logs for the brand-days of the given new runs.

        If a run has no items but its brand-day previously did, a tombstone row is written with the
        run's ID. This tells streaming consumers that the earlier rows are retracted.
        """
        existing_keys = (
            self.items.read_partitions(runs).select(*BRAND_DAY_KEY).distinct()
        )
        new_keys = items.select(*BRAND_DAY_KEY).distinct()
        tombstones = runs.join(
            existing_keys.subtract(new_keys), list(BRAND_DAY_KEY), "left_semi"
        )
        self.items.replace(union_all([items, tombstones]))
        self.summaries.replace(summaries, covering=runs)

    def unfinished(self, brand_days: DataFrame) -> DataFrame:
        """Return the given brand-days that have no summary."""
        completed_keys = self.summaries.read_partitions(brand_days).select(
            *BRAND_DAY_KEY
        )
        return brand_days.join(completed_keys, list(BRAND_DAY_KEY), "left_anti")

    def new_runs(self, brand_days: DataFrame) -> DataFrame:
        """Assign each brand-day a unique ``run_id`` greater than any previously used in these logs.

        The high-water mark is persisted next to the logs before any ID is used, so IDs are never
        reused, even after rows are overwritten or a run is interrupted.
        """
        brand_days = brand_days.select(*BRAND_DAY_KEY)
        marker_folder = f"{self.folder}/_last_run_id"
        run_count = brand_days.count()
        last_id = max(
            map(int, folders.list_children(self.spark, marker_folder)), default=0
        )
        if run_count and self.exist():
            # Externally written logs have no high-water mark yet.
            logs = (self.items, self.summaries)
            log_dfs = (
                log.read_partitions(brand_days) if last_id else log.read()
                for log in logs
            )
            last_id = max(
                last_id, union_all(log_dfs).agg(F.max("run_id")).first()[0] or 0
            )
        if run_count:
            folders.touch(self.spark, f"{marker_folder}/{last_id + run_count}")
        row_number = F.row_number().over(Window.orderBy("date_skey", "brand"))
        return brand_days.withColumn("run_id", row_number.cast("bigint") + last_id)
