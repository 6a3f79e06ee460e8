import logging
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.rows import (
    DAY,
    at,
    warehouse_row,
    make_df,
    sold,
    table,
    warehouse,
    write_tables,
)
from tests.support import to_multiset, executed_steps, get_physical_plan
from tillproof.plans.inputs import (
    WarehouseBackedSource,
    resolve_item_copies,
    load_inputs,
)
from tillproof.plans.validation import Validation
from tillproof.queries.reconciliation import warehouse_item_totals
from tillproof.schemas import MissingColumnsError, conform
from tillproof.scope import FULL_SCOPE, LoadWindow, Scope
from tillproof.session import temporary_setting
from tillproof.sources.database import JdbcSource
from tillproof.sources.scratch import materialize, get_shared_folder
from tillproof.sources.tables import CatalogSchema, ParquetFolder


@pytest.mark.parametrize(
    "day", ["2025111", "20251131", "2025-11-01", "20251101\n", "２0251101", ""]
)
def test_malformed_days_are_rejected(day):
    with pytest.raises(ValueError, match="is not a day"):
        Scope.day(day)


def test_scope_filters_and_projection_are_pushed_down(spark, settings, small_dir):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    df = ParquetFolder(spark, small_dir).read(
        "pos_lines", Scope.between(20251101, DAY, "GRILL")
    )
    plan = get_physical_plan(df.select("qty"))
    assert "EqualTo(brand,GRILL), GreaterThanOrEqual(trans_date,2025-11-01)" in plan
    assert "ReadSchema: struct<brand:string,trans_date:date,qty:string>" in plan


def test_missing_columns_error_names_table_and_columns(spark, tmp_path):
    feed_path = f"{write_tables(tmp_path, pos_lines=[sold(1)])}/pos_lines.parquet"
    pq.write_table(
        pq.read_table(feed_path).drop_columns(["item_code", "qty"]), feed_path
    )
    with pytest.raises(MissingColumnsError, match="pos_lines .*: item_code, qty"):
        load_inputs(ParquetFolder(spark, str(tmp_path)))


def test_partition_listing_is_cached_only_within_a_job(spark, tmp_path):
    def append_rows(*rows):
        writer = (
            warehouse(spark, *rows)
            .write.partitionBy("date_skey", "brand")
            .mode("append")
        )
        writer.parquet(f"{tmp_path}/in put/warehouse_fact.parquet")

    append_rows(warehouse_row(1, brand="007"))
    source = ParquetFolder(spark, f"{tmp_path}/in put")
    job_source = source.for_one_job()
    job_source.read("warehouse_fact")
    append_rows(warehouse_row(2, day=DAY + 1))
    assert to_multiset(job_source.warehouse_brands()) == to_multiset([("007",)])
    assert to_multiset(source.warehouse_brands()) == to_multiset([("007",), ("B",)])


def test_catalog_tables_conform_to_declared_schema(spark):
    df = warehouse(spark, warehouse_row(1), warehouse_row(2, day=DAY + 1))
    df.selectExpr("1 AS extra", *reversed(df.columns)).createGlobalTempView(
        "warehouse_fact"
    )
    result_df = CatalogSchema(spark, "global_temp").read(
        "warehouse_fact", Scope.day(DAY)
    )
    assert to_multiset(result_df) == to_multiset(warehouse(spark, warehouse_row(1)))


def test_conform_adds_typed_nulls_drops_extras_and_reorders_columns(spark):
    df = make_df(spark, [("x", 1, "2")], extra="string", b="int", A="string")
    conformed_df = conform(df, {"a": "int", "absent": "date", "b": "bigint"})
    assert conformed_df.dtypes == [("a", "int"), ("absent", "date"), ("b", "bigint")]
    assert to_multiset(conformed_df) == to_multiset([(2, None, 1)])


def item(row_id, brand, copy_name):
    return {
        "row_id": row_id,
        "brand": brand,
        "copy_name": copy_name,
        "pos_fcode": f"I{row_id}",
    }


def test_item_copy_is_selected_by_row_count_and_fallbacks_are_logged(
    spark, tmp_path, caplog
):
    items = [
        *(item(1, "EQUAL", "primary"), item(2, "EQUAL", "baseline")),
        *(
            item(3, "SHORT", "primary"),
            item(4, "SHORT", "baseline"),
            item(5, "SHORT", "baseline"),
        ),
        item(6, "LOST", "primary"),
    ]
    with caplog.at_level(logging.WARNING, "tillproof"):
        source = ParquetFolder(spark, write_tables(tmp_path, item_master=items))
        inputs = resolve_item_copies(load_inputs(source))
    assert to_multiset(inputs.item_master, "row_id") == to_multiset([(1,), (4,), (5,)])
    assert sorted(record.args for record in caplog.records) == [
        ("item_master", "LOST", 1, 0, "baseline"),
        ("item_master", "SHORT", 1, 2, "baseline"),
    ]


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert all(Path(get_shared_folder(spark)).name in file for file in files)


def test_temporary_setting_is_restored_when_last_overlapping_context_exits(spark):
    first, second = (
        temporary_setting(spark, "spark.tillproof.test", "on") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.tillproof.test") == "on"
    assert spark.conf.get("spark.tillproof.test", None) is None


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


# Synthetic brands: the second equals the first in databases that ignore trailing spaces, and the
# last is a SQL injection payload that would match every row if interpolated into a query.
BRANDS = ["B", "B ", "O'Neil", "x' OR '1'='1"]
UNPADDED = "{} || '.'"
LOAD_TIMES = [None, at(DAY, 1), at(DAY, 2)]
WAREHOUSE_ROWS = [
    warehouse_row(
        ticket,
        code,
        qty,
        DAY + ticket % 2,
        brand=brand,
        create_date=LOAD_TIMES[ticket % 3],
    )
    for ticket in range(1, 9)
    for brand in BRANDS
    for code, qty in (("A", "1.5"), ("A ", "2"), ("a", None), (None, "-1"))
]


@pytest.fixture(scope="module")
def database(spark):
    """Return a JDBC source backed by in-memory Derby in the Spark JVM. No port is opened."""
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    versions = [
        {"scd_item_skey": 7, "pos_fcode": "A", "brand": "B", "current_flag": "Y"}
    ]
    tables = {
        "sold_items": warehouse(spark, *WAREHOUSE_ROWS),
        "scd_items": table(spark, "scd_items", versions).select(
            *versions[0], "pos_item_desc"
        ),
    }
    for name, df in tables.items():
        df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
        column_types = [
            f"{column} VARCHAR(40)" for column, dtype in df.dtypes if dtype == "string"
        ]
        df.limit(0).write.option(
            "createTableColumnTypes", ", ".join(column_types)
        ).jdbc(url, name)
        insert = spark._jvm.java.sql.DriverManager.getConnection(url).prepareStatement(
            f"INSERT INTO {name} VALUES ({', '.join('?' * len(df.columns))})"
        )
        for row in df.collect():
            for position, value in enumerate(row, start=1):
                insert.setString(position, None if value is None else str(value))
            insert.execute()
    return JdbcSource(
        spark, {"url": url}, {"warehouse_fact": "sold_items"}, connections=3
    )


@pytest.mark.parametrize(
    "scope", [FULL_SCOPE, *(Scope.day(DAY, brand) for brand in BRANDS)]
)
@pytest.mark.parametrize("exact_text", [None, UNPADDED])
def test_jdbc_totals_match_parquet(spark, database, tmp_path, scope, exact_text):
    database = replace(database, exact_text=exact_text)
    parquet_df = warehouse_item_totals(
        spark, write_tables(tmp_path, warehouse_fact=WAREHOUSE_ROWS), scope
    )
    jdbc_df = warehouse_item_totals(spark, "unused", scope, database)
    assert jdbc_df.dtypes == parquet_df.dtypes
    assert to_multiset(jdbc_df) == to_multiset(parquet_df) != to_multiset([])


def test_jdbc_read_is_partitioned_and_pushes_down_day_filter(database, settings):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(database.read("warehouse_fact", Scope.day(DAY)))
    assert "numPartitions=3" in plan
    assert f"*GreaterThanOrEqual(DATE_SKEY,{DAY})" in plan


def test_single_brand_day_uses_all_jdbc_partitions(database):
    df = database.read("warehouse_fact", Scope.day(DAY, "B"))
    assert to_multiset(df.select(spark_partition_id())) == {(0,): 4, (1,): 4, (2,): 8}


@pytest.mark.parametrize(
    "loads", [LoadWindow(until=at(DAY, 2)), LoadWindow(at(DAY, 1), at(DAY, 2))]
)
def test_jdbc_load_window_totals_and_brands_match_parquet(
    spark, database, tmp_path, loads
):
    parquet_source = ParquetFolder(
        spark, write_tables(tmp_path, warehouse_fact=WAREHOUSE_ROWS)
    )
    jdbc_source = replace(database, exact_text=UNPADDED)
    assert to_multiset(jdbc_source.warehouse_totals(loads=loads)) == to_multiset(
        parquet_source.warehouse_totals(loads=loads)
    )
    assert to_multiset(jdbc_source.warehouse_brands()) == to_multiset(
        parquet_source.warehouse_brands()
    )


def test_validation_pushes_aggregation_down_to_database(
    spark, database, settings, tmp_path
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    parquet_source = ParquetFolder(spark, write_tables(tmp_path))
    source = WarehouseBackedSource(
        parquet_source, replace(database, exact_text=UNPADDED)
    )
    with executed_steps(spark) as plans:
        validation = Validation.of_quantities(source, Scope.day(DAY, "B"))
        validation.run()
    (jdbc_scan,) = (step for plan in plans for step in plan if "JDBCRelation" in step)
    assert "COUNT(*) AS line_count" in jdbc_scan
    assert "*LessThanOrEqual(BRAND,B)" in get_physical_plan(validation.baseline)
    assert f"BETWEEN {DAY} AND {DAY} GROUP BY" in source.warehouse.totals_statement(
        Scope.day(DAY)
    )


def test_baseline_item_copy_can_be_read_from_warehouse(spark, database, tmp_path):
    parquet_rows = [
        {**item(1, "B", "primary"), "scd_item_skey": 1},
        item(2, "B", "baseline"),
    ]
    source = WarehouseBackedSource(
        ParquetFolder(spark, write_tables(tmp_path, scd_items=parquet_rows)), database
    )
    versions_df = source.read("scd_items")
    assert to_multiset(versions_df, "copy_name", "scd_item_skey") == to_multiset(
        [("primary", 1), ("baseline", 7)]
    )


def test_sql_injection_in_table_name_is_rejected(spark):
    with pytest.raises(ValueError, match="not a plain table name"):
        JdbcSource(spark, {}, {"warehouse_fact": "t; DROP TABLE t"}).read(
            "warehouse_fact"
        )


def test_jdbc_source_repr_omits_credentials(spark):
    # This is a dummy password.
    assert "made-up" not in repr(
        JdbcSource(spark, {"url": "jdbc:none", "password": "made-up"})
    )
