"""Corpus-wide counting, with partial aggregation in each task before the shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.arrays import to_list_array, run_start_mask
from tillproof.llm.tasks import chunks

_SLICE_SIZE = 1 << 15
_MAX_PENDING_VALUES = 1_500_000


def count_values(
    texts: DataFrame,
    counter: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    value_type: str,
) -> DataFrame:
    """Apply ``counter`` to chunks of texts and return the total ``count`` for each ``value``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("value", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(["value", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for (chunk,) in chunks(batches):
            pending.append(pa.table(list(counter(chunk)), ["value", "count"]))
            if sum(map(len, pending)) > _MAX_PENDING_VALUES:
                pending = [merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_VALUES // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, f"value {value_type}, count bigint"
    )
    return partial_counts.groupBy("value").agg(F.sum("count").alias("count"))


def count_slots(
    df: DataFrame,
    counter: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
    size: int,
) -> np.ndarray:
    """Sum the weights from ``counter`` by slot into an array of length ``size``.

    Per-task arrays are aggregated slice by slice on the executors; only the total is collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size)
        for batch in batches:
            for slots, weights in counter(batch):
                np.add.at(table, slots, weights.astype(np.float64, copy=False))
        nonzero_slots = np.flatnonzero(table)
        slice_starts = np.flatnonzero(run_start_mask(nonzero_slots // _SLICE_SIZE))
        for slots in np.split(nonzero_slots, slice_starts)[1:]:
            offsets = np.array([0, len(slots)])
            yield pa.record_batch(
                {
                    "start": slots[:1] - slots[:1] % _SLICE_SIZE,
                    "slots": to_list_array(
                        (slots % _SLICE_SIZE).astype(np.int16), offsets
                    ),
                    "sums": to_list_array(table[slots], offsets),
                }
            )

    def sum_slice(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLICE_SIZE)
        for batch in batches:
            np.add.at(
                total,
                batch["slots"].flatten().to_numpy(),
                batch["sums"].flatten().to_numpy(),
            )
        yield pa.record_batch(
            {"start": list(key), "total": [total.astype(np.float32).tobytes()]}
        )

    partial_sums = df.mapInArrow(
        count_partition, "start bigint, slots array<smallint>, sums array<double>"
    )
    table = np.zeros(size + _SLICE_SIZE, np.float32)
    for row in (
        partial_sums.groupBy("start")
        .applyInArrow(sum_slice, "start bigint, total binary")
        .collect()
    ):
        table[row.start : row.start + _SLICE_SIZE] = np.frombuffer(
            row.total, np.float32
        )
    return table[:size]
