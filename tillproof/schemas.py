"""Input table schemas, and helpers to validate DataFrames and conform them to a schema."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillproof.keys import ITEM_DAY_KEY, LINE_COLUMNS

# Ordered mapping of column names to Spark SQL types.
ColumnTypes = Mapping[str, str]

AMOUNT = "decimal(18,4)"
TOTAL = "decimal(28,4)"

# Row count columns for each stage of the fact build, in pipeline order.
STAGE_COUNTS = (
    "input_rows",
    "day_part_rows",
    "keyed_rows",
    "item_role_rows",
    "enriched_rows",
    "measured_rows",
    "mapped_rows",
    "unique_rows",
    "duplicate_rows",
    "ratio_rows",
    "allocated_rows",
    "finalized_rows",
    "merged_rows",
    "deduped_rows",
    "final_rows",
)
ITEM_METRICS = ("baseline_items", "candidate_items", "diff_item_count")
SUMMARY_METRICS = (*ITEM_METRICS, "diff_percent")

TABLES: Mapping[str, ColumnTypes] = {
    "pos_lines": {
        "sync_id": "bigint",
        "brand": "string",
        "trans_date": "date",
        "ticket_id": "bigint",
        "ticket_seq": "int",
        "ticket_sub_seq": "int",
        "item_code": "string",
        "qty": "string",
        "unit_price": AMOUNT,
        "orig_sales_amt": AMOUNT,
        "disc_amt": AMOUNT,
        "cost_amt": AMOUNT,
        "currency_code": "string",
        "trans_time": "string",
        "loc_code": "string",
        "org_sales_channel_code": "string",
        "till_id": "bigint",
        "ticket_no": "int",
        "xref": "bigint",
        "vip_no": "string",
        "cashr": "string",
        "d_code": "string",
        "remark": "string",
        "received_at": "timestamp_ntz",
    },
    "warehouse_fact": {
        "ticket_id": "bigint",
        "brand": "string",
        "date_skey": "int",
        "ticket_seq": "int",
        "ticket_sub_seq": "int",
        "detail_item_code": "string",
        "qty": AMOUNT,
        "orig_sales_amt": AMOUNT,
        "disc_amt": AMOUNT,
        "loc_code": "string",
        "org_sales_channel_code": "string",
        "create_date": "timestamp_ntz",
    },
    "online_orders": {
        "update_id": "bigint",
        "order_no": "string",
        "brand": "string",
        "date_skey": "int",
        "ticket_id": "bigint",
        "olo_order_mode_desc": "string",
        "is_advance_order": "string",
        "order_status": "string",
        "order_amt": AMOUNT,
        "updated_at": "timestamp_ntz",
        "order_note": "string",
    },
    "item_diff_log": {
        "run_id": "bigint",
        "brand": "string",
        "date_skey": "int",
        "detail_item_code": "string",
        "baseline_qty": AMOUNT,
        "candidate_qty": AMOUNT,
        "diff": AMOUNT,
    },
    "summary_log": {
        "run_id": "bigint",
        "brand": "string",
        "date_skey": "int",
        **dict.fromkeys((*STAGE_COUNTS, *ITEM_METRICS), "bigint"),
        "diff_percent": "double",
    },
    "store_locations": {
        "loc_skey": "bigint",
        "loc_code": "string",
        "brand": "string",
        "store_name": "string",
        "store_chi_name": "string",
        "district": "string",
        "open_date": "date",
        "close_date": "date",
    },
    "sales_channels": {
        "channel_skey": "bigint",
        "org_sales_channel_code": "string",
        "sales_channel_code": "string",
        "sales_channel_desc": "string",
    },
    "currency_rates": {
        "rate_skey": "bigint",
        "currency_code": "string",
        "month_key": "int",
        "rate": "decimal(12,6)",
    },
    "day_parts": {
        "day_part_skey": "bigint",
        "weekday_no": "int",
        "start_sec": "int",
        "end_sec": "int",
        "day_part_no": "int",
        "day_part_desc": "string",
    },
    "hour_ranges": {
        "hour_range_skey": "bigint",
        "start_sec": "int",
        "end_sec": "int",
        "hour_range_desc": "string",
    },
    "scd_items": {
        "row_id": "bigint",
        "copy_name": "string",
        "scd_item_skey": "bigint",
        "pos_fcode": "string",
        "brand": "string",
        "pos_item_desc": "string",
        "current_flag": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "item_master": {
        "row_id": "bigint",
        "copy_name": "string",
        "pos_fcode": "string",
        "brand": "string",
        "code_food_mlist": "string",
        "erp_item_code": "string",
        "pos_item_desc": "string",
        "pos_item_chi_desc": "string",
        "item_skey": "bigint",
        "food_type": "string",
        "non_food_type": "string",
    },
}

# POS lines with the parsed quantity and its original raw string.
TYPED_LINE_SCHEMA: ColumnTypes = {
    **TABLES["pos_lines"],
    "qty": AMOUNT,
    "raw_qty": "string",
    "date_skey": "int",
}

# The columns that identify a sold line.
SOLD_LINE_SCHEMA: ColumnTypes = {
    name: TABLES["warehouse_fact"][name] for name in (*LINE_COLUMNS, "detail_item_code")
}

ITEM_DAY_SCHEMA: ColumnTypes = {name: SOLD_LINE_SCHEMA[name] for name in ITEM_DAY_KEY}
BASELINE_TOTALS_SCHEMA: ColumnTypes = {
    **ITEM_DAY_SCHEMA,
    "line_count": "bigint",
    "baseline_qty": TOTAL,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns (case-insensitive)."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast to the schema, adding missing columns as typed nulls and dropping extra columns."""
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name.lower(), 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform(spark.range(0).select(), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame from literals, so evaluating it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    records = (
        struct(*(lit(value).alias(name) for name, value in zip(schema, row)))
        for row in rows
    )
    return conform(
        spark.range(1, numPartitions=1).select(inline(array(*records))), schema
    )
