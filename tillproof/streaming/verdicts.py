"""Incrementally reconcile POS lines against the warehouse and update the daily verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by

from tillproof.concurrency import run_concurrently
from tillproof.functions.amounts import zero_if_null, total
from tillproof.keys import BRAND_DAY_KEY, ITEM_DAY_KEY, LINE_ITEM_KEY
from tillproof.operators.increments import LAST_BATCH_SCHEMA, merge_batch_idempotently
from tillproof.operators.item_comparison import (
    compute_baseline_totals,
    compare_totals,
    count_items,
    with_match_status,
)
from tillproof.operators.lines import parse_lines
from tillproof.operators.rows import union_all
from tillproof.schemas import (
    AMOUNT,
    BASELINE_TOTALS_SCHEMA,
    ITEM_DAY_SCHEMA,
    SOLD_LINE_SCHEMA,
    TOTAL,
    create_literal_df,
)
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import collect_partition_values
from tillproof.streaming.job import StreamJob, read_tickets

_LEDGER_SCHEMA = {
    **SOLD_LINE_SCHEMA,
    "sync_id": "bigint",
    "qty": AMOUNT,
    "batch_id": "bigint",
}
_TOTALS_SCHEMA = {
    **ITEM_DAY_SCHEMA,
    "line_count": "bigint",
    "candidate_qty": TOTAL,
    **LAST_BATCH_SCHEMA,
}
_VERDICT_SCHEMA = {
    "brand": "string",
    "date_skey": "int",
    "final_rows": "bigint",
    "candidate_items": "bigint",
    "baseline_items": "bigint",
    "diff_item_count": "bigint",
    "status": "string",
}


class DayVerdicts(StreamJob):
    """Upserts the verdicts for the days affected by each batch.

    Verdicts are computed from running totals per item and day. A new line adds its quantity, while
    a late-arriving duplicate with a lower ``sync_id`` adds only the quantity delta. A ledger of
    deduplicated lines, read only for the batch's tickets, distinguishes the two cases.
    The warehouse is assumed to be static while the job runs: each job instance computes a day's
    baseline once, the first time it sees that day.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: DataFrame):
        super().__init__(spark, folder)
        self.warehouse = warehouse
        self.ledger = self.table("ledger", _LEDGER_SCHEMA, "sync_id")
        self.totals = self.table("totals", _TOTALS_SCHEMA, "brand")
        self.baseline = self.table("baseline", BASELINE_TOTALS_SCHEMA, "brand")
        self.verdicts = self.table("verdicts", _VERDICT_SCHEMA, "brand")
        self._totalled_days: set[int] = set()

    def transform(self, raw_lines: DataFrame) -> DataFrame:
        return parse_lines(raw_lines).select(*LINE_ITEM_KEY, "sync_id", "qty")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_partition_values(batch)
        # A replayed batch must see the same ledger state as its first attempt.
        prior_entries = read_tickets(self.ledger, batch).filter(
            col("batch_id") < batch_id
        )
        new_entries = materialize(
            _get_new_ledger_entries(batch, prior_entries), "entries"
        )
        run_concurrently(
            self.spark,
            lambda: self.ledger.append(
                new_entries.withColumn("batch_id", lit(batch_id))
            ),
            lambda: self._add_to_totals(new_entries, batch_id),
            lambda: self._total_warehouse(set(days) - self._totalled_days),
        )
        comparison_inputs = (
            table.read_folders(days) for table in (self.totals, self.baseline)
        )
        self.verdicts.replace(_compute_verdicts(*comparison_inputs))

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _add_to_totals(self, entries: DataFrame, batch_id: int) -> None:
        deltas = entries.groupBy(*ITEM_DAY_KEY).agg(
            count_if("is_new_line").alias("line_count"),
            total("qty_change").alias("candidate_qty"),
        )
        aggs = {name: F.sum(name) for name in ("line_count", "candidate_qty")}
        self.totals.merge(
            entries,
            lambda df: merge_batch_idempotently(
                df, deltas, ITEM_DAY_KEY, batch_id, **aggs
            ),
        )

    def _total_warehouse(self, days: set[int]) -> None:
        if days:
            totals = compute_baseline_totals(
                self.warehouse.filter(col("date_skey").isin(days))
            )
            target_partitions = create_literal_df(
                self.spark, [(day,) for day in days], {"date_skey": "int"}
            )
            self.baseline.replace(materialize(totals, "baseline"), target_partitions)
            self._totalled_days |= days


def _get_new_ledger_entries(batch: DataFrame, prior_entries: DataFrame) -> DataFrame:
    """Deduplicate the batch and keep lines that are new or have a lower ``sync_id`` than their ledger entry."""
    existing_lines = prior_entries.select(
        *LINE_ITEM_KEY, "qty", col("sync_id").alias("held_sync_id")
    )
    is_new_line = col("held_sync_id").isNull()
    return (
        union_all([existing_lines, batch])
        .groupBy(*LINE_ITEM_KEY)
        .agg(
            F.min("sync_id").alias("sync_id"),
            min_by("qty", "sync_id").alias("qty"),
            F.min("held_sync_id").alias("held_sync_id"),
            min_by("qty", "held_sync_id").alias("held_qty"),
        )
        .filter(is_new_line | (col("sync_id") < col("held_sync_id")))
        .withColumn("qty_change", zero_if_null("qty") - zero_if_null("held_qty"))
        .withColumn("is_new_line", is_new_line)
    )


def _compute_verdicts(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    row_counts = totals.groupBy(*BRAND_DAY_KEY).agg(
        F.sum("line_count").alias("final_rows")
    )
    return row_counts.join(
        with_match_status(count_items(compare_totals(totals, baseline))),
        list(BRAND_DAY_KEY),
    )
