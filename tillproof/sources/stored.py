"""Partitioned file-based tables that support append, partition overwrite and merge."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators.rows import union_all
from tillproof.schemas import ColumnTypes, conform, create_literal_df, create_empty_df
from tillproof.scope import Scope
from tillproof.session import get_size_setting_bytes, temporary_setting
from tillproof.sources import folders
from tillproof.sources.formats import PARQUET, FileFormat, create_stream_reader
from tillproof.sources.scratch import materialize

BY_DAY = ("date_skey",)
BY_BRAND_DAY = ("date_skey", "brand")
BY_MONTH = ("month_key",)

# Spark's readers skip names that start with an underscore.
_PENDING = "_pending"
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"

_SMALL_FILE_BYTES = 4 * 2**20
_SMALLEST_TASK_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Rows that gain columns after the shuffle grow to about 20x their shuffle size and spill if a task
# sorts them by partition. Use one concurrent writer per partition instead, so only the rows left
# once the writer limit is reached are sorted. Small tasks bound that sort and the writer buffers.
_OPEN_FILES = 16
_WIDENING_TASK_BYTES = 16 * 2**20


def collect_partition_values(rows: DataFrame, name: str = "date_skey") -> list[int]:
    """Collect the distinct values of a partition column, which is assumed to be low-cardinality."""
    return [row[name] for row in rows.select(name).distinct().collect()]


@dataclass(frozen=True)
class StoredTable:
    """A fixed-schema table with Hive-style partitioning. Supports one writer at a time.

    The ``partition_by`` columns and the data column ``never_null`` must not contain nulls. Spark
    can only overwrite a partition by writing to it, so a partition is cleared by writing a single
    tombstone row of nulls. Batch reads filter out tombstones using the ``never_null`` column.
    """

    spark: SparkSession
    path: str
    layout: ColumnTypes
    never_null: str
    partition_by: tuple[str, ...] = BY_DAY
    file_format: FileFormat = PARQUET

    def exists(self) -> bool:
        """Return whether any rows have ever been written."""
        return bool(self._entries())

    def read(self) -> DataFrame:
        """Read the table's current rows. Call again after any write."""
        return self._load(list(self._entries().values()))

    def follow(self) -> DataFrame:
        """Stream all rows written to the table, including tombstones. The table must exist.

        A file overwritten before the stream reads it is skipped in favor of its replacement.
        """
        reader = create_stream_reader(self.spark, self.layout).option(
            "ignoreMissingFiles", True
        )
        return self._as_written(self.file_format.follow(reader, self.path))

    def read_folders(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the rows for the given values of the first partition column, e.g. days or months.

        Only matching folders are listed, so the cost doesn't grow with the table's history.
        """
        folder_names = {f"{self.partition_by[0]}={value}" for value in partition_values}
        return self._load(
            [path for name, path in self._entries().items() if name in folder_names]
        )

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions whose keys appear in ``partitions_df``."""
        if not self.partition_by or not self.exists():
            return self.read()
        partition_column, *subpartition_columns = self.partition_by
        if self.layout[partition_column] != "int":
            return self._matching(self.read(), partitions_df, "left_semi")
        df = self.read_folders(
            collect_partition_values(partitions_df, partition_column)
        )
        return (
            self._matching(df, partitions_df, "left_semi")
            if subpartition_columns
            else df
        )

    def balance(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so a small partition is written as one file and a large one as several."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self.finish_merge()
        self._write(self.balance(rows), "append")

    def replace(
        self,
        rows: DataFrame,
        covering: DataFrame | None = None,
        *,
        balanced: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        Partitions present in ``covering`` but not in ``rows`` are cleared. Set ``balanced`` if the
        rows went through ``balance`` before more columns were added: they are then written in
        smaller tasks, without a second shuffle.
        """
        self.finish_merge()
        if covering is not None and self.exists():
            self.clear(self._matching(self._partitions(covering), rows, "left_anti"))
        if not balanced:
            self._write(self.balance(rows), "overwrite")
            return
        spark = rows.sparkSession
        task_bytes = min(
            get_size_setting_bytes(spark, _TASK_BYTES_SETTING), _WIDENING_TASK_BYTES
        )
        with (
            temporary_setting(spark, _TASK_BYTES_SETTING, str(task_bytes)),
            temporary_setting(spark, _OPEN_FILES_SETTING, str(_OPEN_FILES)),
        ):
            self._write(rows, "overwrite")

    def replace_within(self, scope: Scope, rows: DataFrame) -> None:
        """Overwrite a scope of a day-partitioned table with ``rows``, preserving all other data.

        Existing days in the scope that are absent from ``rows`` are cleared.
        """
        self.finish_merge()
        if not self.exists():
            self.replace(rows)
            return
        rows = materialize(rows, "replacement")
        scope_partitions = self._partitions(
            scope.select(self.read().select(*BRAND_DAY_KEY))
        )
        if scope.brand is None or "brand" in self.partition_by:
            self.replace(rows, materialize(scope_partitions, "covered"))
            return

        def merge_with_other_brands(existing_df: DataFrame) -> DataFrame:
            merged_df = union_all(
                [existing_df.filter(col("brand") != scope.brand), rows]
            )
            return union_all(
                [merged_df, self._matching(scope_partitions, merged_df, "left_anti")]
            )

        self.merge(
            union_all([scope_partitions, self._partitions(rows)]),
            merge_with_other_brands,
        )

    def clear(self, partitions_df: DataFrame) -> None:
        """Clear the partitions whose keys appear in ``partitions_df``."""
        non_empty_partitions = self._partitions(self.read_partitions(partitions_df))
        if not non_empty_partitions.isEmpty():
            self.replace(non_empty_partitions)

    def merge(
        self, partitions_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions in ``partitions_df`` with ``update_fn`` applied to their rows.

        Partition overwrite isn't atomic, and the existing files are the only copy of their rows,
        so the full result is first written to a staging folder. If the application crashes during
        the overwrite, the next write completes it from the staged data before doing anything else.
        """
        self.finish_merge()
        merged_df = conform(update_fn(self.read_partitions(partitions_df)), self.layout)
        if not self.exists():
            self.replace(merged_df)
            return
        with folders.folder_until_success(
            self.spark, f"{self.path}/{_PENDING}"
        ) as staging_path:
            merged_df.write.mode("append").parquet(staging_path)
            folders.touch(self.spark, f"{staging_path}/{_COMPLETE}")
            self._publish(staging_path)

    def compact(self) -> None:
        """Compact partitions with multiple small files. Requires one integer partition column."""
        (column,) = self.partition_by
        fragmented_partitions = [
            (int(name.removeprefix(f"{column}=")),)
            for name, path in self._entries().items()
            if sum(
                size < _SMALL_FILE_BYTES
                for size in folders.list_file_sizes(self.spark, path)
            )
            > 1
        ]
        if fragmented_partitions:
            self.merge(
                create_literal_df(self.spark, fragmented_partitions, {column: "int"}),
                lambda df: df,
            )

    def finish_merge(self) -> None:
        """Publish any merge that an earlier application staged but didn't finish publishing."""
        for staging_path in folders.list_children(
            self.spark, f"{self.path}/{_PENDING}"
        ).values():
            files = folders.list_children(self.spark, staging_path)
            if _COMPLETE in files and _PUBLISHED not in files:
                self._publish(staging_path)

    def _publish(self, staging_path: str) -> None:
        merged_df = PARQUET.load(self.spark.read, [staging_path], self.layout)
        self._write(self.balance(merged_df), "overwrite")
        folders.touch(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _partitions(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.partition_by).distinct()

    def _matching(
        self, rows: DataFrame, partitions_df: DataFrame, how: str
    ) -> DataFrame:
        return rows.join(self._partitions(partitions_df), list(self.partition_by), how)

    def _entries(self) -> dict[str, str]:
        children = folders.list_children(self.spark, self.path)
        return {
            name: path
            for name, path in children.items()
            if not name.startswith(("_", "."))
        }

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.layout)
        reader = self.spark.read
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        df = self._as_written(self.file_format.load(reader, paths, self.layout))
        return df.filter(f"{self.never_null} IS NOT NULL")

    def _as_written(self, rows: DataFrame) -> DataFrame:
        for name in self.partition_by:
            if self.layout[name] == "string":
                # Partition paths can't represent an empty string; Spark reads it back as null.
                rows = rows.withColumn(name, coalesce(name, lit("")))
        return rows

    def _write(self, rows: DataFrame, mode: str) -> None:
        if mode != "append" and not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions and can only be appended to"
            )
        writer = (
            conform(rows, self.layout).write.partitionBy(*self.partition_by).mode(mode)
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        # With the default attempt ID, this write would also commit files left by a killed write.
        writer = writer.option("mapreduce.job.application.attempt.id", randbits(31))
        # Each file adds write overhead, so avoid coalescing many small partitions into one task.
        with temporary_setting(rows.sparkSession, _SMALLEST_TASK_SETTING, "1b"):
            self.file_format.save(writer, self.path)
