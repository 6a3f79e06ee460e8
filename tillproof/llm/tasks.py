"""Run Arrow kernels in Spark tasks on row chunks whose size is independent of the dataset size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillproof.llm.arrays import run_start_mask

CHUNK_SIZE = 2 << 20
# Fixed overhead added to each row's length, which bounds the number of short rows in a chunk.
ROW_SIZE = 64


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[list[pa.Array]]:
    """Split record batches into row chunks and yield each chunk's columns.

    The first column must contain strings or lists. A chunk holds at most ``chunk_size`` bytes or
    elements of that column, excluding its first row, which may be any length.
    """
    for batch in batches:
        yield from _split_into_chunks(batch.columns, chunk_size)


def map_chunks(
    df: DataFrame,
    kernel: Callable[..., pa.RecordBatch],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to each chunk's columns and return the resulting rows."""
    return df.mapInArrow(
        lambda batches: (kernel(*c) for c in chunks(batches, chunk_size)), schema
    )


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF from a ``kernel`` that returns one value per row of a chunk."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield from (
                kernel(*chunk) for chunk in _split_into_chunks(columns, chunk_size)
            )

    return arrow_udf(apply, return_type)


def _split_into_chunks(
    columns: Sequence[pa.Array], chunk_size: int
) -> Iterator[list[pa.Array]]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(columns[0]).fill_null(0).to_numpy() + ROW_SIZE, dtype=np.int64
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(end_offsets // chunk_size)), len(end_offsets)]
    ):
        yield [column[start:end] for column in columns]
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
