"""A stored copy of the warehouse's item totals, updated incrementally from new loads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tillproof.functions.verdicts import signed_diff
from tillproof.keys import ITEM_DAY_KEY
from tillproof.operators.calendar import get_distinct_brands
from tillproof.operators.increments import LAST_BATCH_SCHEMA, merge_batch_idempotently
from tillproof.schemas import BASELINE_TOTALS_SCHEMA, TOTAL
from tillproof.scope import ALL_LOADS, FULL_SCOPE, LoadWindow, Scope
from tillproof.sources import folders
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable
from tillproof.sources.tables import Source

_SCHEMA = {
    **BASELINE_TOTALS_SCHEMA,
    "first_pull": "int",
    "first_qty": TOTAL,
    **LAST_BATCH_SCHEMA,
}
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class StoredBaseline:
    """Baseline totals stored under a folder, with marker files that track each pull's watermark.

    All pulls into the same folder must use the same scope.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = StoredTable(spark, f"{folder}/totals", _SCHEMA, "brand")

    def pull(self, source: Source, until: datetime, scope: Scope = FULL_SCOPE) -> None:
        """Merge the totals loaded between the last watermark and the wall-clock time ``until``.

        Only affected days are rewritten. The watermark is recorded before the pull starts, so an
        interrupted pull resumes with its original window. An ``until`` at or before the last
        watermark adds no new pull; ``datetime.max`` takes all remaining loads and is the final pull.
        """
        watermarks = self._noted("begun")
        if not watermarks or until > watermarks[-1]:
            self._note("begun", until)
            watermarks.append(until)
        for pull_index in range(len(self._noted("done")), len(watermarks)):
            end = watermarks[pull_index]
            start = watermarks[pull_index - 1] if pull_index else None
            loads = LoadWindow(start, None if end == datetime.max else end)
            self._add(
                materialize(source.warehouse_totals(scope, loads), "pull"),
                pull_index + 1,
            )
            self._note("done", end)

    def read(self) -> DataFrame:
        """Return each total with its first and last pull and the quantity added after the first."""
        return self.table.read().select(
            *BASELINE_TOTALS_SCHEMA,
            "first_pull",
            col("last_batch").cast("int").alias("last_pull"),
            signed_diff("baseline_qty", "first_qty").alias("late_qty"),
        )

    def _add(self, totals: DataFrame, pull_no: int) -> None:
        batch = totals.selectExpr(
            "*", f"{pull_no:d} AS first_pull", "baseline_qty AS first_qty"
        )
        agg_exprs = {
            "line_count": F.sum("line_count"),
            "baseline_qty": F.sum("baseline_qty"),
            "first_pull": F.min("first_pull"),
            "first_qty": min_by("first_qty", "first_pull"),
        }
        self.table.merge(
            totals,
            lambda existing: merge_batch_idempotently(
                existing, batch, ITEM_DAY_KEY, pull_no, **agg_exprs
            ),
        )

    def _note(self, status: str, watermark: datetime) -> None:
        folders.touch(
            self.spark, f"{self.folder}/pulls_{status}/{watermark:{_TIMESTAMP_FORMAT}}"
        )

    def _noted(self, status: str) -> list[datetime]:
        marker_names = folders.list_children(
            self.spark, f"{self.folder}/pulls_{status}"
        )
        return [datetime.strptime(name, _TIMESTAMP_FORMAT) for name in marker_names]


@dataclass(frozen=True)
class StoredBaselineSource(Source):
    """A source that serves stored totals, so validation need not fetch them from the warehouse."""

    own: Source
    baseline: StoredBaseline

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying source."""
        return self.own.spark

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        return self.own.read(name, scope)

    def for_one_job(self) -> Source:
        return StoredBaselineSource(self.own.for_one_job(), self.baseline)

    def warehouse_totals(
        self, scope: Scope = FULL_SCOPE, loads: LoadWindow = ALL_LOADS
    ) -> DataFrame:
        if loads != ALL_LOADS:
            return self.own.warehouse_totals(scope, loads)
        return scope.select(self.baseline.read()).select(*BASELINE_TOTALS_SCHEMA)

    def warehouse_brands(self) -> DataFrame:
        return get_distinct_brands(self.baseline.read())
