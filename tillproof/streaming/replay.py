"""Backfill a streaming job from stored tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx

from tillproof.concurrency import run_concurrently
from tillproof.operators.rows import split_at
from tillproof.sources import folders
from tillproof.sources.tables import Source
from tillproof.streaming.job import StreamJob, read_input_stream

# The non-null column that defines the arrival order of each table's rows.
_ARRIVAL_ORDER_COLUMNS = {
    "pos_lines": "received_at",
    "online_orders": "updated_at",
    "item_diff_log": "run_id",
}


def replay(job: StreamJob, source: Source, num_deliveries: int = 3) -> DataFrame:
    """Replay all input rows through the job in arrival order and return its result.

    The job processes each delivery and stops, then resumes from its checkpoint for the next one.
    """
    spark = job.spark
    with folders.folder_until_success(spark, job.folder) as staging_dir:
        _write_deliveries(source, job.inputs, num_deliveries, f"{staging_dir}/outbox")
        for index in range(num_deliveries):
            folders.move_folder(
                spark, f"{staging_dir}/outbox/{index}", f"{staging_dir}/inbox/{index}"
            )
            streams = (
                read_input_stream(spark, name, f"{staging_dir}/inbox/*/{name}")
                for name in job.inputs
            )
            job.start(*streams).awaitTermination()
    return job.result()


def _write_deliveries(
    source: Source, table_names: Iterable[str], num_deliveries: int, output_dir: str
) -> None:
    write_tasks = (
        partial(df.write.parquet, f"{output_dir}/{index}/{name}")
        for name in table_names
        for index, df in enumerate(
            _split_by_arrival(
                source.read(name), _ARRIVAL_ORDER_COLUMNS[name], num_deliveries
            )
        )
    )
    run_concurrently(source.spark, *write_tasks)


def _split_by_arrival(
    df: DataFrame, arrival_column: str, num_chunks: int
) -> list[DataFrame]:
    """Split rows by arrival order into ``num_chunks`` consecutive chunks of roughly equal size."""
    if num_chunks == 1:
        return [df]
    quantiles = percentile_approx(
        arrival_column, [i / num_chunks for i in range(1, num_chunks)], 100
    )
    # Collect as strings to avoid time zone conversion of wall-clock timestamps in Python.
    boundaries = df.agg(quantiles.cast("array<string>")).first()[0]
    if boundaries is None:
        return [df] * num_chunks
    data_type = df.schema[arrival_column].dataType
    return split_at(
        df, arrival_column, [lit(boundary).cast(data_type) for boundary in boundaries]
    )
