"""Read input tables from a relational database over JDBC."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, lit

from tillproof.keys import ITEM_DAY_KEY
from tillproof.schemas import BASELINE_TOTALS_SCHEMA, TABLES, conform, require_columns
from tillproof.scope import ALL_LOADS, FULL_SCOPE, LoadWindow, Scope, day_key
from tillproof.sources.tables import Source

_TABLE_NAME_PATTERN = re.compile(
    r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}"
)

_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# These tables grow with transaction volume, so they are read over parallel connections.
_TICKET_PARTITIONED_TABLES = ("pos_lines", "warehouse_fact", "online_orders")

# Fallback expressions for metadata columns that the warehouse's item tables may lack.
_FALLBACK_COLUMN_EXPRS = {
    "scd_items": {
        "row_id": "scd_item_skey",
        "copy_name": "'baseline'",
        "valid_from": "NULL",
        "valid_to": "NULL",
    },
    "item_master": {"row_id": "coalesce(item_skey, 0)", "copy_name": "'baseline'"},
}


@dataclass(frozen=True)
class JdbcSource(Source):
    """A JDBC source. Connection settings are supplied by the caller and never printed.

    ``options`` holds Spark's JDBC options: ``url`` and any credentials. ``tables`` maps input
    names to database table names where the two differ.

    A database collation may ignore case or trailing spaces, so aggregation is pushed down only if
    ``exact_text`` is set. It is a SQL template for comparing a column ``{}`` exactly, such as
    ``CAST({} AS VARBINARY(200))``, or just ``{}`` if the collation is already exact. With it, only
    totals are transferred. Without it, lines are fetched and aggregated in Spark.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    exact_text: str | None = None

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        predicates = (
            self.ticket_shares() if name in _TICKET_PARTITIONED_TABLES else None
        )
        df = self._load(self._table(name), predicates)
        source_columns = {column.lower() for column in df.columns}
        fallback_columns = {
            column: F.expr(expr)
            for column, expr in _FALLBACK_COLUMN_EXPRS.get(name, {}).items()
            if column not in source_columns
        }
        require_columns([*source_columns, *fallback_columns], TABLES[name], name)
        return conform(
            _filter_to_scope(scope, df).withColumns(fallback_columns), TABLES[name]
        )

    def warehouse_totals(
        self, scope: Scope = FULL_SCOPE, loads: LoadWindow = ALL_LOADS
    ) -> DataFrame:
        if self.exact_text is None:
            return super().warehouse_totals(scope, loads)
        totals_df = self._load(f"({self.totals_statement(scope, loads)}) totals")
        return conform(_filter_to_scope(scope, totals_df), BASELINE_TOTALS_SCHEMA)

    def warehouse_brands(self) -> DataFrame:
        if self.exact_text is None:
            return super().warehouse_brands()
        table = self._table("warehouse_fact")
        keys = self._exact_keys("brand")
        counts_sql = (
            f"SELECT brand, COUNT(*) AS line_count FROM {table} GROUP BY {keys}"
        )
        return conform(self._load(f"({counts_sql}) brands"), {"brand": "string"})

    def totals_statement(
        self, scope: Scope = FULL_SCOPE, loads: LoadWindow = ALL_LOADS
    ) -> str:
        """Build the SQL that aggregates the warehouse fact table by item and day.

        No free text is interpolated. Spark adds the brand filter with dialect-specific quoting.
        """
        conditions = []
        if scope.days is not None:
            conditions.append(
                "date_skey BETWEEN {:d} AND {:d}".format(*map(day_key, scope.days))
            )
        if loads.since is not None:
            conditions.append(f"create_date >= {{ts '{loads.since.isoformat(' ')}'}}")
        if loads.until is not None:
            until_condition = f"create_date < {{ts '{loads.until.isoformat(' ')}'}}"
            conditions.append(f"({until_condition} OR create_date IS NULL)")
        return (
            f"SELECT {', '.join(ITEM_DAY_KEY)}, COUNT(*) AS line_count, "
            "SUM(CAST(qty AS DECIMAL(28, 4))) AS baseline_qty "
            f"FROM {self._table('warehouse_fact')} WHERE {' AND '.join(conditions) or '1 = 1'} "
            f"GROUP BY date_skey, {self._exact_keys('brand', 'detail_item_code')}"
        )

    def ticket_shares(self) -> list[str]:
        """Return one predicate per connection. Modulo avoids skew even within one brand-day."""
        bucket_expr = f"ABS({{fn MOD(ticket_id, {self.connections:d})}})"
        return [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]

    def _exact_keys(self, *columns: str) -> str:
        keys = (
            key
            for name in columns
            for key in (name, self.exact_text.replace("{}", name))
        )
        return ", ".join(dict.fromkeys(keys))

    def _table(self, name: str) -> str:
        table = self.tables.get(name, name)
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a plain table name")
        return table

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = _DEFAULT_OPTIONS | {
            name: str(value) for name, value in self.options.items()
        }
        url = properties.pop("url")
        return self.spark.read.jdbc(
            url, relation, predicates=predicates, properties=properties
        )


def _filter_to_scope(scope: Scope, df: DataFrame) -> DataFrame:
    """Filter to the scope. Call before casting, which would block pushdown of the brand filter."""
    df = Scope(days=scope.days).select(df)
    if scope.brand is None:
        return df
    # Spark doesn't re-evaluate pushed-down filters, so compare bytes to get an exact match. Push
    # down a single-value range, because an equality would let Spark optimize the byte check away.
    brand = col("brand")
    is_exact_match = encode(brand, "UTF-8") == lit(scope.brand.encode())
    return df.filter(brand.between(scope.brand, scope.brand) & is_exact_match)
