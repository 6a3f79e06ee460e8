"""Input row builders with defaults, so tests specify only the relevant values."""

from datetime import datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillproof.operators.lines import parse_lines
from tillproof.schemas import AMOUNT, TABLES, to_ddl
from tillproof.scope import parse_day

DAY = 20251115

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT: pa.decimal128(18, 4),
    "decimal(12,6)": pa.decimal128(12, 6),
}


def at(day: int, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after the start of ``day``."""
    return datetime.combine(parse_day(day), time()) + timedelta(hours=hours)


def sold(sync_id, item_code="A", qty="1", day=DAY, **values):
    """Build a POS feed row, by default a single-line ticket received on time."""
    return {
        "sync_id": sync_id,
        "brand": "B",
        "trans_date": parse_day(day),
        "ticket_id": sync_id,
        "ticket_seq": 1,
        "ticket_sub_seq": 0,
        "item_code": item_code,
        "qty": qty,
        "trans_time": "12:00:00",
        "loc_code": "S1",
        "received_at": at(day, 12),
        **values,
    }


def warehouse_row(ticket_id, item_code="A", qty="1", day=DAY, **values):
    """Build the warehouse fact row matching the ``sold`` row for the same arguments."""
    return {
        "ticket_id": ticket_id,
        "brand": "B",
        "date_skey": day,
        "ticket_seq": 1,
        "ticket_sub_seq": 0,
        "detail_item_code": item_code,
        "qty": qty,
        "loc_code": "S1",
        **values,
    }


def make_arrow_table(layout, rows) -> pa.Table:
    """Build an Arrow table from a schema and dict rows. Decimals may be strings or integers."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(layout)
    assert not unknown_columns, f"no such columns: {unknown_columns}"

    def build_column(name, dtype):
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in layout.items()})


def table(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table_name], rows), to_ddl(TABLES[table_name])
    )


def make_df(spark, rows, **layout):
    """Create a DataFrame from tuples with the given column names and types."""
    arrow_table = make_arrow_table(layout, (dict(zip(layout, row)) for row in rows))
    return spark.createDataFrame(arrow_table, to_ddl(layout))


def lines(spark, *rows):
    return parse_lines(table(spark, "pos_lines", rows))


def warehouse(spark, *rows):
    return table(spark, "warehouse_fact", rows)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
