"""Skew-aware strategies for adding group-level values to each row.

A window needs only one shuffle, but processes each group in a single task. Group sizes are
therefore computed first. Small groups use windows; hot groups use a more expensive distributed
strategy in which no task holds an entire group. Both strategies produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillproof.functions.columns import ColumnOrName, alias_columns
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.rows import union_all
from tillproof.sources.scratch import materialize

# Groups with more rows than this threshold are treated as hot (skewed).
WINDOW_ROWS_SETTING = "spark.tillproof.maxWindowRows"
DEFAULT_WINDOW_ROWS = 20_000

# Upper bound on the average number of rows per task when repartitioning small groups.
TASK_ROWS_SETTING = "spark.tillproof.maxTaskRows"
DEFAULT_TASK_ROWS = 250_000

# Clustered tasks also buffer their output files, so they get only a fraction of that row limit.
# Clusters are assigned to tasks in chunks of ``piece_rows``, so a task may get one extra chunk.
_CLUSTERED_TASK_SHARE = 0.4
_PIECE_SHARE = 0.1

# An aggregate that can be reapplied to its own partial results: sum, min or max.
MergeableAggregate = Callable[[str], Column]


class GroupStrategy(Protocol):
    """Execution strategy for per-group operations."""

    def gather(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition as needed for several steps that group by ``keys`` or a superset of them."""

    def attach(
        self, rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join a table of any size that has at most one row per group."""

    def with_totals(
        self, rows: DataFrame, keys: Sequence[str], **totals: Column
    ) -> DataFrame:
        """Add group-level aggregates to each row."""

    def with_order(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
    ) -> DataFrame:
        """Add ``name``, a sort key that follows ``order_by`` and is unique within each group."""

    def accumulate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        **columns: MergeableAggregate,
    ) -> DataFrame:
        """Replace each named column with its running aggregate within the group.

        Rows that tie on ``order_by`` stay in one task; if there may be many, see ``with_order``.
        """

    def with_rank(
        self, rows: DataFrame, keys: Sequence[str], order_by: str, name: str
    ) -> DataFrame:
        """Add ``name``, the rank (with gaps) within each group by ``order_by`` descending."""


@dataclass(frozen=True)
class WindowedGroupStrategy(GroupStrategy):
    """Strategy for groups known to be small, using window functions that share one shuffle.

    If ``tasks`` is not set, Spark chooses the number of partitions.
    """

    tasks: int | None = None

    def gather(self, rows, keys):
        return (
            rows.repartition(self.tasks, *keys)
            if self.tasks
            else rows.repartition(*keys)
        )

    def attach(self, rows, lookup, keys):
        if self.tasks:
            # Co-partition both sides, or Spark might shuffle the repartitioned rows again.
            lookup = self.gather(lookup, keys)
        return rows.join(disable_broadcast(lookup), list(keys), "left")

    def with_totals(self, rows, keys, **totals):
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )

    def with_order(self, rows, keys, order_by, name):
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint")
        )
        return rows.withColumn(name, struct(*order_by, row_number.alias("row_id")))

    def accumulate(self, rows, keys, order_by, **columns):
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in columns.items()}
        )

    def with_rank(self, rows, keys, order_by, name):
        window = Window.partitionBy(*keys).orderBy(desc(order_by))
        return rows.withColumn(name, rank().over(window).cast("bigint"))


@dataclass(frozen=True, kw_only=True)
class ClusteredGroupStrategy(WindowedGroupStrategy):
    """Strategy that co-locates small groups from the same cluster, such as one day's tickets.

    Clusters occupy consecutive row ranges, and each task covers ``task_rows`` rows. A small cluster
    therefore goes to one task, while a large one spans as many as it needs. ``spans`` has one row
    per value of the ``per`` keys. It affects only partition assignment, never the results.
    """

    per: Sequence[str]
    spans: DataFrame
    task_rows: int
    piece_rows: int

    def gather(self, rows, keys):
        # If a cluster has no span, distribute its groups across all tasks.
        start = coalesce("_span_start", lit(0))
        length = coalesce("_span_rows", lit(self.tasks * self.task_rows))
        chunk_index = floor(pmod(xxhash64(*keys), length) / self.piece_rows)
        partition_id = ((start + chunk_index * self.piece_rows) / self.task_rows).cast(
            "int"
        )
        with_spans = join_many_to_one(rows, self.spans, self.per, nulls_pair=True)
        assigned = with_spans.withColumn("_task", partition_id).drop(
            "_span_start", "_span_rows"
        )
        return assigned.repartitionById(self.tasks, "_task")

    def attach(self, rows, lookup, keys):
        return SMALL_GROUP_STRATEGY.attach(
            rows, self.gather(lookup, keys), self._in_task(keys)
        )

    def with_totals(self, rows, keys, **totals):
        return super().with_totals(rows, self._in_task(keys), **totals)

    def with_order(self, rows, keys, order_by, name):
        return super().with_order(rows, self._in_task(keys), order_by, name)

    @staticmethod
    def _in_task(keys: Sequence[str]) -> list[str]:
        """Add ``_task`` to the keys so Spark reuses the existing partitioning for the same groups.

        The first key stays first, since sorts are fastest with a high-cardinality leading key.
        """
        return [keys[0], "_task", *keys[1:]]


class DistributedGroupStrategy(GroupStrategy):
    """Strategy for groups of any size that keeps their rows distributed across tasks.

    The right side of each join is materialized first so Spark knows its size. With only a few hot
    groups it is small enough to broadcast, which avoids shuffling their rows.
    """

    def gather(self, rows, keys):
        return rows

    def attach(self, rows, lookup, keys):
        distinct_keys = disable_broadcast(rows.select(*keys).distinct())
        filtered_lookup = materialize(
            lookup.join(distinct_keys, list(keys), "left_semi"), "group-partners"
        )
        return join_many_to_one(rows, filtered_lookup, keys)

    def with_totals(self, rows, keys, **totals):
        group_totals = materialize(
            rows.groupBy(*keys).agg(*alias_columns(totals)), "group-totals"
        )
        return join_many_to_one(rows, group_totals, keys, nulls_pair=True)

    def with_order(self, rows, keys, order_by, name):
        # Row IDs are nondeterministic because they depend on partitioning and row order.
        # Materialize them so that retried tasks see the same IDs.
        sort_key = struct(*order_by, monotonically_increasing_id().alias("row_id"))
        return materialize(rows.withColumn(name, sort_key), "ordered-rows")

    def accumulate(self, rows, keys, order_by, **columns):
        """Range-partition groups and seed each partition with the aggregate of the preceding ones."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = rows.repartitionByRange(num_partitions, *keys, *order_by)
        sliced = materialize(
            partitioned.withColumn("_slice", spark_partition_id()), "slices"
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = (
            sliced.groupBy(*keys, "_slice")
            .agg(
                *alias_columns({name: agg_fn(name) for name, agg_fn in columns.items()})
            )
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_window)
                    for name, agg_fn in columns.items()
                }
            )
            .withColumn("_opens", lit(True))
        )
        accumulated = SMALL_GROUP_STRATEGY.accumulate(
            union_all([sliced, seed_rows]).repartitionById(num_partitions, "_slice"),
            [*keys, "_slice"],
            [asc_nulls_last("_opens"), *order_by],
            **columns,
        )
        return accumulated.filter(col("_opens").isNull()).drop("_slice", "_opens")

    def with_rank(self, rows, keys, order_by, name):
        value_counts = (
            rows.groupBy(*keys, order_by).count().withColumn("_so_far", col("count"))
        )
        ranks = self.accumulate(
            value_counts, keys, [desc(order_by)], _so_far=F.sum
        ).select(*keys, order_by, (col("_so_far") - col("count") + 1).alias(name))
        return join_many_to_one(
            rows, materialize(ranks, "ranks"), [*keys, order_by], nulls_pair=True
        )


SMALL_GROUP_STRATEGY = WindowedGroupStrategy()
SKEW_SAFE_STRATEGY = DistributedGroupStrategy()


def compute_group_sizes(
    rows: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``group_rows`` per ``hot_group``, summing small groups under a null ``hot_group``.

    Only the key columns are read. If ``per``, a subset of the keys, is given, small groups are
    summed separately for each of its values. Groups are identified by hash; a collision only
    routes a small group to the more expensive skew-safe strategy.
    """
    max_window_rows = int(
        rows.sparkSession.conf.get(WINDOW_ROWS_SETTING, str(DEFAULT_WINDOW_ROWS))
    )
    sizes = rows.groupBy(xxhash64(*keys).alias("group_id"), *per).count()
    hot_group = when(col("count") > max_window_rows, col("group_id")).alias("hot_group")
    summed = sizes.groupBy(hot_group, *per).agg(F.sum("count").alias("group_rows"))
    return materialize(summed, "group-sizes")


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> list[tuple[DataFrame, GroupStrategy]]:
    """Split rows into small and hot groups, pairing each DataFrame with its strategy.

    ``sizes`` is an optional precomputed result of ``compute_group_sizes``. The skew-safe strategy
    scans its input many times, so the rows of hot groups are materialized up front.
    """
    sizes = compute_group_sizes(rows, keys) if sizes is None else sizes
    counts_by_is_hot = dict(
        sizes.groupBy(isnotnull("hot_group")).sum("group_rows").collect()
    )
    windowed_strategy = _build_windowed_strategy(
        rows.sparkSession, counts_by_is_hot.get(False, 0)
    )
    if True not in counts_by_is_hot:
        return [(rows, windowed_strategy)]
    hot_groups = sizes.select("hot_group").dropna()
    hashed = rows.withColumn("hot_group", xxhash64(*keys))
    small_group_rows, hot_group_rows = (
        hashed.join(hot_groups, "hot_group", how).drop("hot_group")
        for how in ("left_anti", "left_semi")
    )
    return [
        (small_group_rows, windowed_strategy),
        (materialize(hot_group_rows, "hot-rows"), SKEW_SAFE_STRATEGY),
    ]


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
) -> DataFrame:
    """Apply a transform that groups by ``keys`` or a superset, using the cheapest safe strategy."""
    return union_all(
        transform(df, strategy) for df, strategy in split_hot_groups(rows, keys)
    )


def build_clustered_strategy(sizes: DataFrame, per: Sequence[str]) -> GroupStrategy:
    """Build a strategy that co-locates small groups with the same ``per`` values in few tasks.

    ``sizes`` is the result of ``compute_group_sizes`` with the same ``per`` keys.
    """
    spark = sizes.sparkSession
    small_group_sizes = sizes.filter(isnull("hot_group"))
    row_count = small_group_sizes.agg(F.sum("group_rows")).first()[0] or 1
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    num_tasks = parallelism * ceil(
        row_count / (max_task_rows * _CLUSTERED_TASK_SHARE * parallelism)
    )
    end = F.sum("group_rows").over(Window.partitionBy("hot_group").orderBy(*per))
    start = end - col("group_rows")
    length = col("group_rows")
    return ClusteredGroupStrategy(
        num_tasks,
        per=per,
        spans=small_group_sizes.select(
            *per, start.alias("_span_start"), length.alias("_span_rows")
        ),
        task_rows=ceil(row_count / num_tasks),
        piece_rows=ceil(max_task_rows * _PIECE_SHARE),
    )


def _build_windowed_strategy(spark: SparkSession, row_count: int) -> GroupStrategy:
    """Build a small-group strategy that runs ``row_count`` rows in full waves of bounded-size tasks.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count, so
    per-task sorts and hash tables would otherwise grow with the input.
    """
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    num_waves = ceil(row_count / (max_task_rows * parallelism))
    return (
        WindowedGroupStrategy(num_waves * parallelism)
        if num_waves > 1
        else SMALL_GROUP_STRATEGY
    )
