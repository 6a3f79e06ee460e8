"""Reshard a stored corpus with minimal data movement.

A sharded corpus is a folder with a manifest listing Parquet files in ``shard=N`` partitions. Spark
computes block sizes per shard, a minimum-cost flow determines how many bytes move between shards,
and blocks are selected to match those amounts. Only files that lose rows are rewritten, without a
shuffle. The new manifest references the other files in place, and the old corpus stays readable.

Duplicate texts within a shard hash to the same block and stay colocated, unless the block is too
large for any remaining quota, in which case it is split by ``doc_id``.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillproof.llm.min_cost_flow import solve_min_cost_flow
from tillproof.sources.scratch import materialize

BLOCKS_PER_SHARD = 1024
MAX_BLOCKS = 1 << 20
_TOLERANCE = 0.01
_SLOT_BUCKETS = 4096


class Block(NamedTuple):
    """The rows in a shard whose texts fall in the same hash bucket."""

    shard: int
    number: int
    size: int
    rows: int


class Transfer(NamedTuple):
    """A move of the fractional range ``[start, end)`` of a block to a target shard."""

    shard: int
    block: int
    start: float
    end: float
    target: int
    size: int


def document_size() -> Column:
    """Return a document's size: its text's UTF-8 byte length (0 if null) plus one separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def write_shards(
    docs: DataFrame, shard: Column, folder: str, reused: Iterable[str] = ()
) -> None:
    """Write documents to a new folder, partitioned by shard. A null shard defaults to 0.

    The manifest also lists the ``reused`` files. It is written last and acts as a commit marker.
    """
    spark = docs.sparkSession
    df = docs.withColumn("shard", coalesce(shard, lit(0)))
    df.write.partitionBy("shard").parquet(f"{folder}/data", compression="zstd")
    new_files = spark.read.schema(df.schema).parquet(f"{folder}/data").inputFiles()
    manifest = [(df.drop("shard").schema.json(), [*reused, *new_files])]
    spark.createDataFrame(manifest, "layout string, files array<string>").coalesce(
        1
    ).write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a sharded corpus, including the ``shard`` column."""
    return _read_files(spark, *_read_manifest(spark, folder))


def reshard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    capacities: int | Mapping[int, int],
    cost_fn: Callable[[int, int], int] = lambda src, dst: 1,
) -> list[Transfer]:
    """Reshard a corpus, publish it in ``output_folder`` and return the transfers applied.

    ``capacities`` is either each new shard's capacity in bytes or a number of equal-sized shards.
    Existing shards that aren't included are drained, and insufficient capacity raises ValueError.
    Blocks and documents are indivisible, so capacities are met to within about 1% or one document.
    ``cost_fn`` gives the per-byte cost between two shards; the default minimizes bytes moved.

    All rows and columns are preserved, including nulls and duplicates. Ties go to lower shard and
    block numbers. Planning uses at most ``MAX_BLOCKS`` block sizes, regardless of document count.
    """
    schema, files = _read_manifest(spark, input_folder)
    num_old_shards = len({path.rsplit("/", 2)[1] for path in files})
    blocks_per_shard = max(
        1, min(BLOCKS_PER_SHARD, MAX_BLOCKS // max(1, num_old_shards))
    )
    block = pmod(xxhash64("text"), lit(blocks_per_shard))
    block_stats = materialize(
        _read_files(spark, schema, files)
        .transform(
            lambda df: df.withColumns({"file": _file_path_column(df), "block": block})
        )
        .groupBy("file", "shard", "block")
        .agg(F.sum(document_size()).alias("size"), count("*").alias("rows")),
        "blocks",
    )
    blocks = block_stats.groupBy("shard", "block").sum("size", "rows").collect()
    transfers = plan_transfers([Block(*row) for row in blocks], capacities, cost_fn)

    transfer_schema = (
        "shard int, block bigint, start double, end double, target int, size bigint"
    )
    transfers_df = broadcast(spark.createDataFrame(transfers, transfer_schema))
    transfer_counts = (
        block_stats.join(transfers_df, ["shard", "block"], "left")
        .groupBy("file")
        .agg(count("target"))
    )
    transfer_counts = dict(transfer_counts.collect())
    affected_df = _read_files(
        spark, schema, [path for path in transfer_counts if transfer_counts[path]]
    )
    write_shards(
        _apply_transfers(affected_df, block, transfers_df),
        col("shard"),
        output_folder,
        reused=[path for path in transfer_counts if not transfer_counts[path]],
    )
    return transfers


def plan_transfers(
    blocks: list[Block],
    capacities: int | Mapping[int, int],
    cost_fn: Callable[[int, int], int],
) -> list[Transfer]:
    """Plan the minimum-cost block transfers that bring every shard within capacity."""
    by_shard = defaultdict(list)
    for block in sorted(
        blocks, key=lambda block: (block.shard, -block.size, block.number)
    ):
        by_shard[block.shard].append(block)
    sizes = np.array(
        [
            sum(block.size for block in shard_blocks)
            for shard_blocks in by_shard.values()
        ],
        np.int64,
    )
    if isinstance(capacities, int):
        capacities = {
            shard: -(-int(sizes.sum()) // capacities) for shard in range(capacities)
        }
    targets = sorted(capacities)
    costs = [
        [0 if src == dst else cost_fn(src, dst) for dst in targets] for src in by_shard
    ]
    flow = solve_min_cost_flow(
        sizes, np.array([capacities[dst] for dst in targets]), np.array(costs)
    )

    transfers = []
    for (shard, shard_blocks), amounts in zip(by_shard.items(), flow):
        quotas = {shard: 0} if shard in capacities else {}
        quotas |= {dst: int(amount) for dst, amount in zip(targets, amounts) if amount}
        for block in shard_blocks:
            for transfer in _assign_block_first_fit(block, quotas, capacities):
                quotas[transfer.target] -= transfer.size
                transfers += [transfer] if transfer.target != shard else []
    return transfers


def add_shard_row_index(df: DataFrame) -> DataFrame:
    """Add ``slot``, a zero-based row index within each ``shard``, ordered by id hash bucket and id.

    To avoid processing a whole shard in one task, each bucket is numbered separately and offset by
    the row count of the preceding buckets. The input is read twice. Rows with the same id are
    ordered arbitrarily.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_SLOT_BUCKETS))
    keyed_df = df.select(
        struct("shard", bucket.alias("bucket")).alias("place"),
        struct(df["*"]).alias("row"),
    )
    shard_window = Window.partitionBy("place.shard").orderBy("place.bucket")
    first_slot = F.sum("count").over(shard_window) - col("count")
    offsets = (
        keyed_df.groupBy("place")
        .count()
        .select("place", first_slot.alias("first_slot"))
    )
    rank = row_number().over(Window.partitionBy("place").orderBy("row.doc_id"))
    indexed_row = col("row").withField("slot", col("first_slot") + rank - 1)
    return (
        keyed_df.join(offsets, "place").select(indexed_row.alias("row")).select("row.*")
    )


def _assign_block_first_fit(
    block: Block, quotas: dict[int, int], capacities: Mapping[int, int]
) -> list[Transfer]:
    """Assign a block to the first shard it fits, or split it across shards with remaining quota."""
    max_quota_shard = max(quotas, key=quotas.get)
    target = next(
        (shard for shard, quota in quotas.items() if quota >= block.size),
        max_quota_shard,
    )
    if (
        block.rows == 1
        or block.size - quotas[target] <= _TOLERANCE * capacities[target]
    ):
        return [Transfer(block.shard, block.number, 0.0, 1.0, target, block.size)]
    transfers, assigned_bytes = [], 0
    for shard, quota in quotas.items():
        if (size := min(quota, block.size - assigned_bytes)) > 0:
            start = assigned_bytes / block.size
            end = (assigned_bytes + size) / block.size
            transfers.append(
                Transfer(block.shard, block.number, start, end, shard, size)
            )
            assigned_bytes += size
    return transfers


def _apply_transfers(
    df: DataFrame, block: Column, transfers_df: DataFrame
) -> DataFrame:
    fraction = pmod(xxhash64("doc_id"), lit(1 << 32)) / (1 << 32)
    keyed_df = df.select(
        struct(df["*"]).alias("row"), block.alias("of"), fraction.alias("at")
    )
    join_condition = expr(
        "row.shard = shard AND `of` = block AND `at` >= start AND `at` < `end`"
    )
    updated_row = col("row").withField("shard", coalesce("target", "row.shard"))
    return (
        keyed_df.join(transfers_df, join_condition, "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _read_manifest(spark: SparkSession, folder: str) -> tuple[StructType, list[str]]:
    schema_json, files = spark.read.parquet(f"{folder}/manifest").first()
    return StructType.fromJson(json.loads(schema_json)), files


def _read_files(spark: SparkSession, schema: StructType, files: list[str]) -> DataFrame:
    df = spark.read.schema(schema).parquet(*map(unquote, files))
    shard = regexp_extract(_file_path_column(df), r"/shard=(-?\d+)/[^/]+$", 1)
    return df.withColumn("shard", shard.cast("int"))


def _file_path_column(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]
