"""Incrementally match completed online orders to their POS lines as both feeds arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillproof.keys import TICKET_KEY
from tillproof.operators.lines import parse_lines
from tillproof.operators.order_matching import UPDATE_COLUMNS, match_updates
from tillproof.operators.rows import keep_max_by, union_all
from tillproof.schemas import TABLES
from tillproof.streaming.job import StreamJob, read_tickets

_UPDATE_SCHEMA = {name: TABLES["online_orders"][name] for name in UPDATE_COLUMNS}
_SEEN_EVENTS_SCHEMA = {
    **_UPDATE_SCHEMA,
    "updated_at": "timestamp_ntz",
    "sync_id": "bigint",
    "received_at": "timestamp_ntz",
}
_OUTCOME_SCHEMA = {
    **_UPDATE_SCHEMA,
    "matched_rows": "bigint",
    "first_received_at": "timestamp_ntz",
    "status": "string",
    "batch_id": "bigint",
}


class OrderMatch(StreamJob):
    """Writes an outcome for each completed order update immediately and revises it as lines arrive.

    Either feed can lag the other by days, so a stream-stream join would have to buffer both in
    state. Instead, keys and timestamps from both feeds go into one table, which is used to recompute
    outcomes for the tickets in each batch. Duplicate events do not affect the result.
    Outcomes are appended with their batch ID and the latest wins, so no partition is rewritten.
    """

    inputs = ("online_orders", "pos_lines")

    def __init__(self, spark: SparkSession, folder: str, tolerance_hours: int = 24):
        super().__init__(spark, folder)
        self.tolerance_hours = tolerance_hours
        self.seen = self.table("seen", _SEEN_EVENTS_SCHEMA, "brand")
        self.outcomes = self.table("outcomes", _OUTCOME_SCHEMA, "update_id")

    def transform(self, orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
        completed_orders = orders.filter(col("order_status") == "completed")
        return union_all(
            [
                completed_orders.select(*UPDATE_COLUMNS, "updated_at"),
                parse_lines(raw_lines).select(*TICKET_KEY, "sync_id", "received_at"),
            ]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        events = union_all([read_tickets(self.seen, batch), batch])
        updates, lines = (
            events.filter(col(key).isNotNull()) for key in ("update_id", "sync_id")
        )
        updated_outcomes = match_updates(updates, lines, self.tolerance_hours)
        self.outcomes.append(updated_outcomes.withColumn("batch_id", lit(batch_id)))
        self.seen.append(batch)

    def result(self) -> DataFrame:
        return keep_max_by(self.outcomes.read(), ["update_id"], "batch_id").drop(
            "batch_id"
        )
