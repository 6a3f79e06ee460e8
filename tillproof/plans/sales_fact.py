"""Build and write the sales fact table from the raw POS feed.

All multi-line operations are scoped to a ticket, so item role assignment, the online order lookup
and duplicate handling share one shuffle of the feed by ticket. Hot tickets, which are too large for
one task, are split off and go through the same stages without being co-located.

To avoid every task writing a small file for each day, the write path uses that same shuffle to
cluster tickets by brand-day, and each task writes the lines it received. Only duplicate lines and
lines of hot tickets are shuffled again, by brand and day.

Keys, lookups and measures make rows several times wider, so they are added after all shuffles.
Duplicates are flagged early but dropped only at the end, so that the row count of every earlier
stage can be checked against the input row count.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillproof.fact_layout import FACT_ALIASES, FACT_SCHEMA
from tillproof.keys import BRAND_DAY_KEY, TICKET_KEY
from tillproof.operators import duplicates, lookups, measures, time_bands
from tillproof.operators.attributes import (
    DEFAULT_RULES,
    AttributeRules,
    with_sales_attributes,
)
from tillproof.operators.calendar import get_distinct_brand_days
from tillproof.operators.groups import (
    GroupStrategy,
    build_clustered_strategy,
    compute_group_sizes,
    split_hot_groups,
)
from tillproof.operators.lines import (
    deduplicate_lines,
    parse_lines,
    with_business_keys,
    with_item_roles,
)
from tillproof.operators.rows import union_all
from tillproof.plans.inputs import Inputs, resolve_item_copies, load_inputs
from tillproof.schemas import STAGE_COUNTS, ColumnTypes, conform
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import BY_BRAND_DAY, StoredTable
from tillproof.sources.tables import Source

# The output of each stage, keyed by the name of its row count column in the summary log.
Stages = Mapping[str, DataFrame]

DEFAULT_CONSTANTS = {"create_by": "tillproof"}

# Line-level data quality columns, and the fact schema extended with them.
FAULT_SCHEMA: ColumnTypes = {
    "sync_id": "bigint",
    "raw_qty": "string",
    "has_bad_qty": "boolean",
    "has_bad_amount": "boolean",
}
CHECKED_SCHEMA: ColumnTypes = {**FACT_SCHEMA, **FAULT_SCHEMA}

# Feed columns that are not used by any join, count or amount calculation.
_PASSTHROUGH_COLUMNS = (
    "unit_price till_id ticket_no xref vip_no cashr d_code remark received_at".split()
)


@dataclass(frozen=True)
class FactBuilder:
    """Transforms POS lines into the sales fact using validated inputs.

    ``layout`` is the schema that downstream consumers expect, and ``aliases`` maps their column
    names to source columns. ``constants`` supplies literal columns, such as the load user and load
    time. The system clock is never read, so reruns are deterministic.
    """

    inputs: Inputs
    rules: AttributeRules = DEFAULT_RULES
    layout: ColumnTypes = field(default_factory=lambda: FACT_SCHEMA)
    aliases: Mapping[str, str] = field(default_factory=lambda: FACT_ALIASES)
    constants: Mapping[str, Any] = field(default_factory=lambda: DEFAULT_CONSTANTS)

    def store(self, lines: DataFrame, table: StoredTable) -> None:
        """Build the fact from complete brand-days of lines and overwrite those partitions.

        Raises an error and writes nothing if a deduplicated line has an amount that overflows.
        """
        self.store_merged(self.merged_lines(lines, table), table, prepared=True)

    def merged_lines(
        self, lines: DataFrame, table: StoredTable | None = None
    ) -> DataFrame:
        """Return the lines after all multi-line stages, before enrichment widens them.

        If ``table`` is given, the lines are *prepared* for writing to it: rebalanced, with day part,
        hour range and currency rate added. Each adds only one numeric column to the shuffle, and
        the tasks that sort and write the lines avoid three lookups.
        """
        if table is None:
            return self._across_lines(_split_and_annotate_lines(lines))["merged_rows"]
        ticket_sizes = compute_group_sizes(lines, TICKET_KEY, per=BRAND_DAY_KEY)
        lines_with_rate = self._with_hour_and_rate(
            time_bands.with_day_part(lines, self.inputs.day_parts)
        )
        splits = _split_and_annotate_lines(
            lines_with_rate,
            ticket_sizes,
            build_clustered_strategy(ticket_sizes, BY_BRAND_DAY),
        )
        return self._across_lines(splits, table.balance)["merged_rows"]

    def fact_of(self, merged: DataFrame) -> DataFrame:
        """Build the fact by applying the remaining stages to the output of ``merged_lines``."""
        return self._line_by_line(merged)["final_rows"]

    def store_merged(
        self, merged: DataFrame, table: StoredTable, *, prepared: bool = False
    ) -> None:
        """Write the fact as ``store`` does, from complete brand-days of ``merged_lines`` output."""
        rebalanced = merged if prepared else table.balance(merged)
        deduped = self._line_by_line(rebalanced, prepared=prepared)["deduped_rows"]
        table.replace(measures.raise_on_bad_amounts(deduped), balanced=True)

    def stages(self, lines: DataFrame) -> Stages:
        """Return the output of each of the fifteen stages. ``final_rows`` is the fact."""
        return self._all_stages(lines, _split_and_annotate_lines(lines))

    def stages_to_check(self, lines: DataFrame) -> Stages:
        """Return stages that can be read repeatedly to compute counts and totals.

        The lines are scanned twice, to compute ticket sizes and to shuffle, and then materialized
        without the passthrough columns, which are null in later stages. The input stage is
        pre-aggregated, with its counts in ``group_rows``.
        """
        ticket_sizes = compute_group_sizes(lines, TICKET_KEY, per=BRAND_DAY_KEY)
        splits = [
            (
                conform(
                    materialize(df.drop(*_PASSTHROUGH_COLUMNS), "lines"),
                    dict(df.dtypes),
                ),
                strategy,
            )
            for df, strategy in _split_and_annotate_lines(lines, ticket_sizes)
        ]
        return self._all_stages(ticket_sizes, splits)

    def _all_stages(
        self, lines: DataFrame, splits: Iterable[tuple[DataFrame, GroupStrategy]]
    ) -> Stages:
        multi_line_stages = self._across_lines(splits)
        stages = {
            "input_rows": lines,
            **multi_line_stages,
            **self._line_by_line(multi_line_stages["merged_rows"]),
        }
        return {name: stages[name] for name in STAGE_COUNTS}

    def _across_lines(
        self,
        splits: Iterable[tuple[DataFrame, GroupStrategy]],
        rebalance: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Stages:
        """Build the multi-line stages, up to the merge of the unique and duplicate branches.

        Unique lines of small tickets keep their partitioning; all others go through ``rebalance``.
        """
        split_stages = [self._within_tickets(*split) for split in splits]
        stages = {
            name: union_all(split[name] for split in split_stages)
            for name in split_stages[0]
        }
        small, *hot = (split["unique_rows"] for split in split_stages)
        unique = union_all([small, *map(rebalance, hot)])
        merged = duplicates.merge_branches(unique, rebalance(stages["finalized_rows"]))
        return {**stages, "merged_rows": merged}

    def _within_tickets(
        self, annotated_lines: DataFrame, strategy: GroupStrategy
    ) -> Stages:
        lines_with_orders = lookups.with_online_order(
            annotated_lines, self.inputs.online_orders, strategy
        )
        unique, duplicate = duplicates.split_branches(lines_with_orders)
        ratios = duplicates.with_ratios(duplicate, strategy)
        allocated = duplicates.with_allocations(ratios, strategy)
        return {
            "item_role_rows": annotated_lines,
            "unique_rows": unique,
            "duplicate_rows": duplicate,
            "ratio_rows": ratios,
            "allocated_rows": allocated,
            "finalized_rows": duplicates.finalize_duplicates(allocated, strategy),
        }

    def _with_hour_and_rate(self, lines: DataFrame) -> DataFrame:
        lines_with_hour_range = time_bands.with_hour_range(
            lines, self.inputs.hour_ranges
        )
        return lookups.with_rate(lines_with_hour_range, self.inputs.currency_rates)

    def _line_by_line(self, merged: DataFrame, *, prepared: bool = False) -> Stages:
        """Build the row-level stages, which enrich each line independently."""
        inputs = self.inputs
        lines_with_day_part = (
            merged if prepared else time_bands.with_day_part(merged, inputs.day_parts)
        )
        lines_with_keys = with_business_keys(lines_with_day_part)
        lines_with_rate = (
            lines_with_keys if prepared else self._with_hour_and_rate(lines_with_keys)
        )
        enriched = (
            lines_with_rate.transform(lookups.with_store, inputs.store_locations)
            .transform(lookups.with_channel, inputs.sales_channels)
            .transform(lookups.with_items, inputs.item_master, inputs.scd_items)
        )
        lines_with_measures = (
            enriched.transform(measures.with_converted_amounts)
            .transform(measures.with_main_item_measures)
            .transform(measures.with_detail_item_measures)
        )
        classified = with_sales_attributes(lines_with_measures, self.rules)
        mapped = map_columns(classified, self.constants, self.aliases)
        deduped = duplicates.drop_duplicate_copies(mapped)
        return {
            "day_part_rows": lines_with_day_part,
            "keyed_rows": lines_with_keys,
            "enriched_rows": enriched,
            "measured_rows": lines_with_measures,
            "mapped_rows": mapped,
            "deduped_rows": deduped,
            "final_rows": conform(deduped, self.layout),
        }


def _split_and_annotate_lines(
    lines: DataFrame,
    ticket_sizes: DataFrame | None = None,
    small_strategy: GroupStrategy | None = None,
) -> list[tuple[DataFrame, GroupStrategy]]:
    """Split the lines into small and hot tickets, then flag duplicates and assign item roles.

    ``small_strategy`` overrides the default group strategy for small tickets.
    """
    (small, window_strategy), *hot = split_hot_groups(lines, TICKET_KEY, ticket_sizes)
    splits = []
    for df, strategy in [(small, small_strategy or window_strategy), *hot]:
        marked = duplicates.mark_duplicates(strategy.gather(df, TICKET_KEY), strategy)
        splits.append((with_item_roles(marked, strategy), strategy))
    return splits


def quantity_stages(lines: DataFrame) -> Stages:
    """Return only the stages that determine quantities, for validation without lookups."""
    fact = deduplicate_lines(lines).withColumn("has_bad_amount", lit(False))
    return {"input_rows": lines, "final_rows": fact}


def map_columns(
    lines: DataFrame,
    constants: Mapping[str, Any] = DEFAULT_CONSTANTS,
    aliases: Mapping[str, str] = FACT_ALIASES,
) -> DataFrame:
    """Add the constant columns and the fact's aliases for any source columns that are present."""
    existing_columns = set(lines.columns)
    aliased_columns = {
        name: col(source)
        for name, source in aliases.items()
        if source in existing_columns
    }
    return lines.withColumns(
        {**aliased_columns, **{name: lit(v) for name, v in constants.items()}}
    )


def count_stage_rows(stages: Stages) -> DataFrame:
    """Count the rows after each stage for every non-empty brand-day.

    Each stage is counted independently, since reusing an earlier count would hide join fan-out.
    This is cheaper than it looks: Spark prunes unused columns, eliminates joins that provably
    preserve the row count, and reuses work shared between stages.
    """

    def row_count_expr(df: DataFrame) -> Column:
        return F.sum("group_rows") if "group_rows" in df.columns else count("*")

    counts = union_all(
        df.groupBy(*BRAND_DAY_KEY).agg(
            lit(name).alias("stage"), row_count_expr(df).alias("row_count")
        )
        for name, df in stages.items()
    )
    columns = (
        expr(f"sum(if(stage = '{name}', row_count, 0)) AS {name}") for name in stages
    )
    return counts.groupBy(*BRAND_DAY_KEY).agg(*columns)


def get_fact_table(
    spark: SparkSession, path: str, schema: ColumnTypes = FACT_SCHEMA
) -> StoredTable:
    """Return the fact table at ``path``, partitioned by day and brand."""
    return StoredTable(spark, path, schema, "ticket_id", BY_BRAND_DAY)


def build_sales_fact(
    source: Source, table: StoredTable, scope: Scope = FULL_SCOPE, **options: Any
) -> None:
    """Build the fact for a scope and overwrite all of the table's existing data in that scope.

    ``options`` accepts the ``rules``, ``aliases`` and ``constants`` arguments of ``FactBuilder``.
    """
    inputs = resolve_item_copies(load_inputs(source, scope))
    lines = parse_lines(inputs.pos_lines)
    table_existed = table.exists()
    FactBuilder(inputs, layout=table.layout, **options).store(lines, table)
    if table_existed:
        table.clear(
            scope.select(get_distinct_brand_days(table.read())).subtract(
                get_distinct_brand_days(lines)
            )
        )
