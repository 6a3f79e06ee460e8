"""Exact counts of the bits that follow each context of up to five bytes.

An event packs a byte and its five preceding bytes into one integer, with the most recent byte most
significant. The number of contexts of up to two bytes is small for any corpus, so their counts are
broadcast. Counts for longer contexts stay in a Spark table, which is co-partitioned with the query
events on the last three context bytes, a suffix shared by all of an event's longer contexts.
Context keys never collide.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tillproof.llm.arrays import lengths_to_offsets

MAX_ORDER = 5

_BROADCAST_ORDER = 2
_CONTEXT_BITS = 8 * MAX_ORDER
_CONTEXT_MASK = (1 << _CONTEXT_BITS) - 1
_BATCH_EVENTS = 8192

# Sorted (context, byte) keys and the prefix sums of their counts, from zero to the total.
_CountTable = tuple[np.ndarray, np.ndarray]


class ContextCounts(NamedTuple):
    """Materialized events (``value``, ``count``) and broadcast count tables for short contexts."""

    events: DataFrame
    short: Broadcast


def count_contexts(events: DataFrame) -> ContextCounts:
    """Build the context counts for ``map_counts`` from a materialized table of event counts."""
    dropped_bits = 8 * (MAX_ORDER - _BROADCAST_ORDER)
    sums = (
        events.groupBy(col("value").bitwiseAND(-1 << dropped_bits))
        .agg(F.sum("count"))
        .toArrow()
    )
    values, counts = (column.to_numpy() for column in sums)
    tables = [_table(values, counts, order) for order in range(_BROADCAST_ORDER + 1)]
    return ContextCounts(events, events.sparkSession.sparkContext.broadcast(tables))


def map_counts(
    events: DataFrame,
    counts: ContextCounts,
    kernel: Callable[[np.ndarray, np.ndarray], np.ndarray | pa.Array],
    result_type: str,
) -> DataFrame:
    """Apply ``kernel`` to each event's context counts and add the output as a ``result`` column.

    ``events`` must have a ``value`` and a positive ``count``. The kernel receives a batch of values
    and an array indexed by order, prefix length ``n`` (0 to 8) and event. Each entry counts how
    often that context was followed by the top ``n`` bits of the event's byte.
    """
    broadcast_tables = counts.short

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_suffix(batches):
            known_counts = rows["value"].to_numpy(), rows["known"].to_numpy()
            higher_orders = range(_BROADCAST_ORDER + 1, MAX_ORDER + 1)
            tables = broadcast_tables.value + [
                _table(*known_counts, order) for order in higher_orders
            ]
            queries = rows.filter(rows["count"].to_numpy() > 0).select(
                ["value", "count"]
            )
            for start in range(0, len(queries), _BATCH_EVENTS):
                batch = queries[start : start + _BATCH_EVENTS]
                values = batch["value"].to_numpy()
                prefix_counts = [
                    _lookup_counts(table, _context_keys(values, n))
                    for n, table in enumerate(tables)
                ]
                yield batch.append_column(
                    "result", pa.array(kernel(values, np.stack(prefix_counts)))
                )

    known_events = counts.events.selectExpr("value", "0L AS count", "count AS known")
    combined = events.selectExpr("value", "count", "0L AS known").unionByName(
        known_events
    )
    context = col("value").bitwiseAND(_CONTEXT_MASK)
    combined = combined.withColumn(
        "suffix", shiftright(context, 8 * (MAX_ORDER - _BROADCAST_ORDER - 1))
    )
    partitioned = combined.repartition("suffix").sortWithinPartitions("suffix")
    return partitioned.mapInArrow(
        process_partition, f"value bigint, count bigint, result {result_type}"
    )


def _rebatch_by_suffix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no ``suffix`` is split across batches."""
    pending = []
    for batch in filter(len, batches):
        suffixes = batch["suffix"].to_numpy()
        if last_group_start := suffixes.searchsorted(suffixes[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _context_keys(events: np.ndarray, order: int) -> np.ndarray:
    return (events & _CONTEXT_MASK) >> 8 * (
        MAX_ORDER - order
    ) << 8 | events >> _CONTEXT_BITS


def _table(events: np.ndarray, counts: np.ndarray, order: int) -> _CountTable:
    keys, inverse = np.unique(_context_keys(events, order), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, inverse, counts)
    return keys, lengths_to_offsets(sums)


def _lookup_counts(table: _CountTable, query_keys: np.ndarray) -> np.ndarray:
    """Look up counts as range sums, since keys sharing a context and bit prefix are contiguous."""
    (keys, prefix_sums), (query_keys, inverse) = table, np.unique(
        query_keys, return_inverse=True
    )
    spans = 256 >> np.arange(9)[:, None]
    starts = query_keys & -spans
    return (
        prefix_sums[keys.searchsorted(starts + spans)]
        - prefix_sums[keys.searchsorted(starts)]
    )[:, inverse]
