"""Find 64-bit keys shared by multiple holders (owner ids, such as document ids) at scale.

Keys are shuffled in arrays, grouped by chunk and target partition, at little more than eight bytes
per key. A chunk sends each key to its hash partition only once. The key's other holders in that
chunk are already known duplicates and are partitioned by holder, which avoids skew from hot keys.
Partition assignment therefore depends on chunk contents, so a retried task must receive its input
in the same order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from tillproof.llm.arrays import to_list_array, mix64, run_start_mask

PACKED_KEYS_SCHEMA = "bucket int, role tinyint, key array<bigint>, holder array<bigint>"

# A holder's role for a key within a chunk: the only holder, the smallest of several, or any other.
_ONLY, _LEAST, _LATER = _ROLES = range(3)


def get_num_buckets(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used to count keys."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_keys(
    keys: np.ndarray,
    holders: np.ndarray,
    num_buckets: int,
    secondary_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack a chunk's keys and holders into rows matching ``PACKED_KEYS_SCHEMA``.

    If the keys are hashes, ``secondary_hashes`` of the same values can be used for bucketing. A key
    collision then causes a false match only if both values also land in the same bucket.
    """
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order])
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    sorted_holders = holders[order]
    min_holders = np.minimum.reduceat(sorted_holders, starts)
    max_holders = np.maximum.reduceat(sorted_holders, starts)
    min_idx = np.flatnonzero(sorted_holders == min_holders[group_ids])

    roles = np.full(len(keys), -1, np.int8)
    roles[order[sorted_holders > min_holders[group_ids]]] = _LATER
    roles[order[min_idx[run_start_mask(group_ids[min_idx])]]] = np.where(
        min_holders < max_holders, _LEAST, _ONLY
    )
    partition_keys = keys if secondary_hashes is None else secondary_hashes
    bucket_ids = mix64(
        np.where(roles == _LATER, holders, partition_keys.view(np.int64))
    ) % np.uint64(num_buckets)

    output_idx = np.flatnonzero(roles >= 0)
    sort_keys = (
        bucket_ids[output_idx].astype(np.int64) * len(_ROLES) + roles[output_idx]
    )
    output_idx = output_idx[
        np.argsort(
            sort_keys.astype(np.min_scalar_type(num_buckets * len(_ROLES))),
            kind="stable",
        )
    ]
    run_starts = np.flatnonzero(
        run_start_mask(bucket_ids[output_idx], roles[output_idx])
    )
    offsets = np.append(run_starts, len(output_idx))
    return pa.record_batch(
        {
            "bucket": bucket_ids[output_idx[run_starts]].astype(np.int32),
            "role": roles[output_idx[run_starts]],
            "key": to_list_array(keys[output_idx].view(np.int64), offsets),
            "holder": to_list_array(holders[output_idx], offsets),
        }
    )


def find_duplicate_holders(packed_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ``key`` with every ``holder`` except its smallest. May contain duplicate rows."""
    min_holder = F.min("holder").over(Window.partitionBy("key", "bucket"))
    df = _unpack_keys(packed_df, num_buckets).withColumn("least", min_holder)
    return df.filter(f"role = {_LATER} OR holder > least").select("key", "holder")


def find_shared_key_holders(packed_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return every ``holder`` of each ``key`` with multiple holders. May contain duplicate rows."""
    key_window = Window.partitionBy("key", "bucket")
    is_shared = F.min("holder").over(key_window) < F.max("holder").over(key_window)
    df = _unpack_keys(packed_df, num_buckets).withColumn("is_shared", is_shared)
    return df.filter(f"role <> {_ONLY} OR is_shared").select("key", "holder")


def _unpack_keys(packed_df: DataFrame, num_buckets: int) -> DataFrame:
    partitioned_df = packed_df.repartitionById(num_buckets, "bucket")
    return partitioned_df.select("bucket", "role", inline(arrays_zip("key", "holder")))
