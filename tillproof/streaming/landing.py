"""Ingest the POS feed: parse and deduplicate lines, and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillproof.concurrency import run_concurrently
from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators.joins import disable_broadcast
from tillproof.operators.lines import parse_lines
from tillproof.operators.rows import union_all
from tillproof.schemas import TYPED_LINE_SCHEMA
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable, collect_partition_values
from tillproof.streaming.job import StreamJob


class LineLanding(StreamJob):
    """Appends each new ``sync_id`` to the landed table, or quarantines it if its quantity is invalid.

    Rows with the same ``sync_id`` are duplicates, so they map to the same table and date partition.
    Deduplicating against that partition handles both replayed batches and arbitrarily late
    redeliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.landed = self.table("landed", TYPED_LINE_SCHEMA, "sync_id")
        self.quarantined = self.table("quarantined", TYPED_LINE_SCHEMA, "sync_id")

    def transform(self, raw_lines: DataFrame) -> DataFrame:
        return parse_lines(raw_lines)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        days_and_bad_lines = materialize(_select_days_and_bad_lines(batch), "screened")
        days = collect_partition_values(days_and_bad_lines)
        has_bad_qty = col("has_bad_qty")
        run_concurrently(
            self.spark,
            lambda: _append_new_lines(self.landed, batch.filter(~has_bad_qty), days),
            lambda: _append_new_lines(
                self.quarantined, days_and_bad_lines.filter(has_bad_qty), days
            ),
        )

    def result(self) -> DataFrame:
        tables = {"landed": self.landed, "quarantined": self.quarantined}
        columns = (
            *BRAND_DAY_KEY,
            "ticket_id",
            "item_code",
            "raw_qty",
            "qty",
            "received_at",
        )
        return union_all(
            table.read().select("sync_id", lit(name).alias("destination"), *columns)
            for name, table in tables.items()
        )


def _select_days_and_bad_lines(batch: DataFrame) -> DataFrame:
    """Return lines with an invalid quantity, plus one date-only row per day for the remaining lines.

    Every action on a batch reads and parses all columns of its files, so both are computed in a
    single pass.
    """
    has_bad_qty = col("has_bad_qty")
    masked_columns = {
        name: when(has_bad_qty, col(name))
        for name in batch.columns
        if name != "date_skey"
    }
    return batch.withColumns(masked_columns).distinct()


def _append_new_lines(table: StoredTable, lines: DataFrame, days: list[int]) -> None:
    existing_ids = disable_broadcast(table.read_folders(days).select("sync_id"))
    table.append(
        lines.dropDuplicates(["sync_id"]).join(existing_ids, "sync_id", "left_anti")
    )
