"""Load the fact table's inputs and audit the item lookups."""

import logging
from dataclasses import dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tillproof.concurrency import run_concurrently
from tillproof.functions.amounts import zero_if_null
from tillproof.operators.item_copies import (
    BASELINE,
    PRIMARY,
    audit_copies,
    union_copies,
    chosen_copy,
    filter_current_versions,
    select_copy,
)
from tillproof.operators.rows import union_all
from tillproof.scope import ALL_LOADS, FULL_SCOPE, LoadWindow, Scope
from tillproof.sources.tables import Source

logger = logging.getLogger(__name__)

_FEEDS = ("pos_lines", "online_orders")
_SHARED_LOOKUPS = (
    "store_locations",
    "sales_channels",
    "currency_rates",
    "day_parts",
    "hour_ranges",
)
_ITEM_LOOKUPS = ("scd_items", "item_master")


@dataclass(frozen=True)
class WarehouseBackedSource(Source):
    """A source that reads the baseline fact and the baseline item copies from the warehouse."""

    own: Source
    warehouse: Source

    @property
    def spark(self) -> SparkSession:
        """The SparkSession shared by both sources."""
        return self.own.spark

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read a table's rows within the scope from the appropriate source."""
        if name == "warehouse_fact":
            return self.warehouse.read(name, scope)
        primary_df = self.own.read(name, scope)
        if name not in _ITEM_LOOKUPS:
            return primary_df
        warehouse_df = self.warehouse.read(name, scope)
        return union_copies(
            select_copy(primary_df, PRIMARY), select_copy(warehouse_df, BASELINE)
        )

    def for_one_job(self) -> Source:
        return WarehouseBackedSource(
            self.own.for_one_job(), self.warehouse.for_one_job()
        )

    def warehouse_totals(
        self, scope: Scope = FULL_SCOPE, loads: LoadWindow = ALL_LOADS
    ) -> DataFrame:
        return self.warehouse.warehouse_totals(scope, loads)

    def warehouse_brands(self) -> DataFrame:
        return self.warehouse.warehouse_brands()


@dataclass(frozen=True)
class Inputs:
    """The fact's nine input tables. Each item lookup is used for both main and detail items."""

    pos_lines: DataFrame
    online_orders: DataFrame
    store_locations: DataFrame
    sales_channels: DataFrame
    currency_rates: DataFrame
    day_parts: DataFrame
    hour_ranges: DataFrame
    scd_items: DataFrame
    item_master: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        return union_all(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in self.by_name().items()
        )


def load_inputs(source: Source, scope: Scope = FULL_SCOPE) -> Inputs:
    """Load the scope's feeds, the shared lookups, and both copies of the brand's current items."""
    scopes = {
        **dict.fromkeys(_FEEDS, scope),
        **dict.fromkeys(_SHARED_LOOKUPS, FULL_SCOPE),
        **dict.fromkeys(_ITEM_LOOKUPS, scope.all_days()),
    }
    read_tasks = (
        partial(source.read, name, table_scope) for name, table_scope in scopes.items()
    )
    inputs = Inputs(**dict(zip(scopes, run_concurrently(source.spark, *read_tasks))))
    return replace(inputs, scd_items=filter_current_versions(inputs.scd_items))


def audit_item_sources(inputs: Inputs) -> DataFrame:
    """Report both copies' row counts and the chosen copy for each item lookup and brand."""
    return union_all(
        audit_copies(getattr(inputs, name)).select(lit(name).alias("table_name"), "*")
        for name in _ITEM_LOOKUPS
    )


def resolve_item_copies(inputs: Inputs) -> Inputs:
    """Select one copy of each item lookup per brand, warning on fallback to the warehouse copy.

    After a fallback both facts use the same lookup, so comparing them cannot detect errors in it.
    """
    for audit in audit_item_sources(inputs).collect():
        logger.log(
            logging.INFO if audit.counts_match else logging.WARNING,
            "%s of brand %s has %d rows and the warehouse's copy %d; using the %s copy",
            audit.table_name,
            audit.brand,
            audit.primary_rows,
            audit.baseline_rows,
            audit.chosen_copy,
        )
    return replace(
        inputs, **{name: chosen_copy(getattr(inputs, name)) for name in _ITEM_LOOKUPS}
    )


def build_load_report(
    brands: DataFrame, raw_inputs: Inputs, resolved_inputs: Inputs
) -> DataFrame:
    """Report loaded row counts and item copy selection for each brand and table."""

    def count_rows(table_names: tuple[str, ...], *keys: str) -> DataFrame:
        tables = (
            getattr(resolved_inputs, name).select(lit(name).alias("table_name"), *keys)
            for name in table_names
        )
        return union_all(tables).groupBy("table_name", *keys).count()

    brand_counts = count_rows((*_FEEDS, *_ITEM_LOOKUPS), "brand").withColumnRenamed(
        "count", "own_rows"
    )
    shared_counts = count_rows(_SHARED_LOOKUPS).withColumnRenamed(
        "count", "shared_rows"
    )
    is_item_lookup = col("table_name").isin(*_ITEM_LOOKUPS)
    return (
        brands.withColumn("table_name", explode(lit(list(resolved_inputs.by_name()))))
        .join(brand_counts, ["brand", "table_name"], "left")
        .join(shared_counts, "table_name", "left")
        .join(audit_item_sources(raw_inputs), ["brand", "table_name"], "left")
        .select(
            "brand",
            "table_name",
            when(is_item_lookup, zero_if_null("primary_rows")).alias("primary_rows"),
            when(is_item_lookup, zero_if_null("baseline_rows")).alias("baseline_rows"),
            when(is_item_lookup, coalesce("chosen_copy", lit(PRIMARY))).alias(
                "chosen_copy"
            ),
            coalesce("own_rows", "shared_rows", lit(0)).alias("loaded_rows"),
        )
    )
