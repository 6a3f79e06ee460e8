"""Base class and helpers for checkpointed jobs that stream files into stored tables.

POS data can arrive days late and late rows must not be dropped, so no job uses a watermark. Without
one, Spark's state store would grow without bound, so no job uses that either. State is instead kept
in date-partitioned tables, and each batch reads only the partitions it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillproof.keys import BRAND_DAY_KEY, TICKET_KEY
from tillproof.operators.joins import join_many_to_one
from tillproof.schemas import TABLES, ColumnTypes
from tillproof.session import temporary_setting
from tillproof.sources.formats import create_stream_reader
from tillproof.sources.scratch import short_lived_scratch
from tillproof.sources.stored import BY_DAY, StoredTable


def read_input_stream(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in ``input_dir``."""
    reader = create_stream_reader(spark, TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def read_tickets(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Read the rows matching the batch's tickets from a date-partitioned table.

    Ticket IDs increase throughout the day, so each file covers a narrow ID range. Pushing the
    batch's ID ranges down to the scan skips most files, even within the affected partitions.
    """
    if not table.exists():
        return table.read()
    tickets = batch.select(*TICKET_KEY).dropna()
    id_ranges = (
        tickets.groupBy(*BRAND_DAY_KEY)
        .agg(F.min("ticket_id"), F.max("ticket_id"))
        .collect()
    )
    range_filters = [
        (col("brand") == row.brand) & col("ticket_id").between(*row[2:])
        for row in id_ranges
    ]
    rows_in_range = table.read_folders(row.date_skey for row in id_ranges).filter(
        _balanced_or(range_filters)
    )
    return join_many_to_one(rows_in_range, tickets.distinct(), TICKET_KEY, "left_semi")


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one folder.

    Restarting on the same folder resumes from the checkpoint. Spark may then replay the last
    batch, so ``absorb`` must be idempotent.
    """

    inputs: tuple[str, ...] = ("pos_lines",)

    # Each batch adds a file to every partition it appends to, so compact after this many batches.
    batches_per_compaction = 100

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[StoredTable] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams, given in ``inputs`` order, into the rows passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Batch IDs increase monotonically."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        shuffle_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query with one stream per entry in ``inputs``.

        With a trigger ``interval`` such as '1 minute', the job runs until stopped. Without one, it
        processes all available data and terminates.

        Micro-batches are much smaller than the workloads the session is tuned for, so they use
        their own ``shuffle_partitions``, by default one per core. The value is fixed on first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        shuffle_partitions = (
            shuffle_partitions or self.spark.sparkContext.defaultParallelism
        )
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", str(shuffle_partitions)
        ):
            return writer.start()

    def table(
        self,
        name: str,
        schema: ColumnTypes,
        non_null_column: str,
        partition_by: tuple[str, ...] = BY_DAY,
    ) -> StoredTable:
        """Register and return a stored table managed by this job."""
        table = StoredTable(
            self.spark, f"{self.folder}/{name}", schema, non_null_column, partition_by
        )
        self._tables.append(table)
        return table

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            table.finish_merge()
            if batch_id and batch_id % self.batches_per_compaction == 0:
                table.compact()
        with short_lived_scratch(self.spark):
            self.absorb(batch, batch_id)
