"""Sources that read input tables by name using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillproof.operators.calendar import get_distinct_brands
from tillproof.operators.item_comparison import compute_baseline_totals
from tillproof.schemas import TABLES, conform, to_ddl, require_columns
from tillproof.scope import ALL_LOADS, FULL_SCOPE, LoadWindow, Scope


class Source(Protocol):
    """Interface for reading input tables."""

    spark: SparkSession

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read a table filtered to the given scope. Raise if a declared column is missing."""

    def for_one_job(self) -> Source:
        """Return a source suited to repeated reads of the same table within a single job."""
        return self

    def warehouse_totals(
        self, scope: Scope = FULL_SCOPE, loads: LoadWindow = ALL_LOADS
    ) -> DataFrame:
        """Return the warehouse's ``line_count`` and ``baseline_qty`` per item and day."""
        return compute_baseline_totals(loads.select(self.read("warehouse_fact", scope)))

    def warehouse_brands(self) -> DataFrame:
        """Return the distinct ``brand`` values in the warehouse fact table."""
        return get_distinct_brands(self.read("warehouse_fact"))


@dataclass(frozen=True)
class ParquetFolder(Source):
    """Reads each table from a Parquet file or directory named ``<name>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        table_cache = {} if self._opened is None else self._opened
        if name not in table_cache:
            table_cache[name] = self._open(name)
        return scope.select(table_cache[name])

    def for_one_job(self) -> Source:
        """Return a source that caches each table's file listing. Files added later are not visible."""
        return replace(self, _opened={}) if self._opened is None else self

    def _open(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        df = self.spark.read.schema(to_ddl(TABLES[name])).parquet(path)
        # With an explicit schema, a missing column would silently be read as null.
        if len(files := df._jdf.inputFiles()):
            sample_file = unquote(files[0])
            read_options = (
                {} if sample_file.endswith(f"/{name}.parquet") else {"basePath": path}
            )
            actual_columns = (
                self.spark.read.options(**read_options).parquet(sample_file).columns
            )
            require_columns(actual_columns, TABLES[name], name)
        return df


@dataclass(frozen=True)
class CatalogSchema(Source):
    """Reads each table by name from a schema in the session catalog."""

    spark: SparkSession
    schema: str

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        df = self.spark.table(f"{self.schema}.{name}")
        require_columns(df.columns, TABLES[name], name)
        return scope.select(conform(df, TABLES[name]))
