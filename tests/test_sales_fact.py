from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.rows import DAY, lines, sold, table, write_tables
from tests.support import (
    to_multiset,
    collect_as_dict,
    list_data_files,
    executed_steps,
    get_physical_plan,
)
from tests.task_sizes import finished_tasks
from tillproof.fact_layout import (
    FACT_ALIASES,
    FACT_COLUMNS,
    FACT_SCHEMA,
    SYNC_ID_COLUMN,
)
from tillproof.operators import lookups
from tillproof.operators.groups import TASK_ROWS_SETTING, WINDOW_ROWS_SETTING
from tillproof.operators.lines import parse_lines
from tillproof.operators.time_bands import with_day_part
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.sales_fact import (
    FactBuilder,
    build_sales_fact,
    get_fact_table,
    count_stage_rows,
)
from tillproof.queries import fact as queries
from tillproof.schemas import STAGE_COUNTS
from tillproof.scope import Scope
from tillproof.sources import stored
from tillproof.sources.tables import ParquetFolder


def build_fact_stages(spark, data_dir):
    inputs = resolve_item_copies(load_inputs(ParquetFolder(spark, data_dir)))
    return FactBuilder(inputs).stages(parse_lines(inputs.pos_lines))


def test_fact_schema_has_134_distinct_columns():
    assert len(FACT_COLUMNS) == len(FACT_SCHEMA) == 134
    assert set(FACT_ALIASES) <= set(FACT_COLUMNS)


def test_feed_columns_are_mapped_and_conformed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pos_lines=[sold(5, "A", "2.5", vip_no="V1", ticket_no=12)]
    )
    mapped_row = queries.map_columns(spark, data_dir).first()
    assert (
        mapped_row[SYNC_ID_COLUMN],
        mapped_row.storl_vip_no,
        mapped_row.create_by,
    ) == (5, "V1", "tillproof")

    conformed_df = queries.conform_schema(spark, data_dir)
    assert conformed_df.dtypes == list(FACT_SCHEMA.items())
    assert to_multiset(conformed_df, "qty", "ticket_no", "loc_skey") == to_multiset(
        [(Decimal("2.5"), "12", None)]
    )


def test_stage_counts_track_duplicate_pairs(spark, tmp_path):
    feed = [sold(n) for n in range(116)] + [sold(n) for n in range(16)]
    counts = count_stage_rows(
        build_fact_stages(spark, write_tables(tmp_path, pos_lines=feed))
    )
    assert to_multiset(counts, *STAGE_COUNTS) == to_multiset(
        [(*[132] * 7, 100, *[32] * 4, 132, 116, 116)]
    )


def test_stage_counts_detect_join_fan_out(spark, tmp_path, monkeypatch):
    def join_stores_without_dedup(df, stores_df):
        return df.join(stores_df.drop("brand"), "loc_code", "left")

    monkeypatch.setattr(lookups, "with_store", join_stores_without_dedup)
    duplicate_stores = [
        {"loc_skey": 1, "loc_code": "S1"},
        {"loc_skey": 2, "loc_code": "S1"},
    ]
    data_dir = write_tables(
        tmp_path, pos_lines=[sold(1)], store_locations=duplicate_stores
    )
    counts = count_stage_rows(build_fact_stages(spark, data_dir)).first()
    assert (counts.keyed_rows, counts.enriched_rows) == (1, 2)


def test_feed_is_shuffled_once(spark, small_dir):
    fact_df = build_fact_stages(spark, small_dir)["final_rows"]
    fact_df.collect()
    plan = [step.lstrip(" :+-") for step in get_physical_plan(fact_df).splitlines()]
    ticket_shuffles = [
        step for step in plan if step.startswith("Exchange") and "ticket_id" in step
    ]
    assert len(ticket_shuffles) == 2, "one for the feed and one for the online orders"
    assert sum(step.startswith("FileScan parquet [sync_id") for step in plan) == 1


def test_build_splits_large_day_into_small_tasks_with_two_shuffles(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.shuffle.partitions", 50)
    settings(TASK_ROWS_SETTING, 100)
    monkeypatch.setattr(stored, "_WIDENING_TASK_BYTES", 2_000)
    feed = [sold(n, ticket_id=n // 10, ticket_seq=n) for n in range(1_200)]
    data_dir = write_tables(tmp_path / "in", pos_lines=feed)
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    with finished_tasks(spark) as tasks:
        build_sales_fact(ParquetFolder(spark, data_dir), fact)
    assert to_multiset(fact.read(), "ticket_seq") == to_multiset(
        [(n,) for n in range(1_200)]
    )
    assert max(task.rows_from_shuffle for task in tasks) < 400
    assert sum(task.rows_to_shuffle for task in tasks) < 2.5 * 1_200


def test_build_shuffles_unique_lines_once_and_splits_only_large_days(
    spark, settings, tmp_path
):
    settings(TASK_ROWS_SETTING, 500)
    feed = [sold(n, ticket_id=n // 5, ticket_seq=n) for n in range(1_000)]
    feed += [sold(n, day=DAY + 1 + n % 5) for n in range(1_000, 1_200)]
    data_dir = write_tables(tmp_path / "in", pos_lines=feed)
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    with finished_tasks(spark) as tasks:
        build_sales_fact(ParquetFolder(spark, data_dir), fact)
    assert to_multiset(fact.read(), SYNC_ID_COLUMN) == to_multiset(
        [(str(n),) for n in range(1_200)]
    )
    assert sum(task.rows_to_shuffle for task in tasks) < 1.5 * 1_200
    assert max(task.rows_written for task in tasks) < 300
    assert [
        len(list_data_files(fact.path, f"date_skey={DAY + n}/*")) for n in range(1, 6)
    ] == [1] * 5


def test_stored_fact_matches_final_stage_for_edge_case_lines(spark, settings, tmp_path):
    settings(TASK_ROWS_SETTING, 20)
    settings(WINDOW_ROWS_SETTING, 5)
    amounts = {"orig_sales_amt": 10, "disc_amt": 1, "currency_code": "MOP"}
    feed = [
        sold(n, ticket_id=n // 2, ticket_sub_seq=n % 2, **amounts) for n in range(16)
    ]
    feed += [
        feed[0],
        sold(20, None, ticket_id=1, **amounts),
        sold(21, None, ticket_id=1),
    ]
    feed += [
        sold(n, f"I{n % 2}", ticket_id=8, ticket_seq=n // 4, **amounts)
        for n in range(31, 38)
    ]
    # The malformed quantity and time are synthetic test values.
    feed += [
        sold(40, "", "x", brand="", trans_time="25:61"),
        sold(41, qty=None, trans_time=None),
    ]
    orders = [
        {
            "update_id": n,
            "order_no": f"W{n}",
            "brand": "B",
            "date_skey": day,
            "ticket_id": ticket_id,
        }
        for n, (day, ticket_id) in enumerate(
            product([DAY, DAY + 1], [None, 0, *range(9)])
        )
    ]
    rates = [
        {"rate_skey": 1, "currency_code": "MOP", "month_key": DAY // 100, "rate": "0.5"}
    ]
    data_dir = write_tables(
        tmp_path / "in", pos_lines=feed, online_orders=orders, currency_rates=rates
    )
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    build_sales_fact(ParquetFolder(spark, data_dir), fact)
    settings(WINDOW_ROWS_SETTING, 100)
    assert to_multiset(fact.read()) == to_multiset(
        build_fact_stages(spark, data_dir)["final_rows"]
    )


@pytest.mark.parametrize("days", [2, 20])
def test_wide_rows_are_not_sorted_before_partitioned_write(
    spark, settings, tmp_path, days
):
    settings("spark.sql.shuffle.partitions", 1)
    month_start = DAY // 100 * 100 + 1
    expected = [(n, month_start + n % days) for n in range(60)]
    feed = [sold(n, ticket_id=n, day=day) for n, day in expected]
    data_dir = write_tables(tmp_path / "in", pos_lines=feed)
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    with executed_steps(spark) as plans:
        build_sales_fact(ParquetFolder(spark, data_dir), fact)
    assert any(step.startswith("WriteFiles") for step in plans[-1])
    assert not [step for step in plans[-1] if step.startswith("Sort [date_skey")]
    assert to_multiset(fact.read(), "ticket_id", "date_skey") == to_multiset(expected)
    assert len(fact.read().inputFiles()) == days
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_skewed_ticket_adds_one_feed_scan(spark, settings, tmp_path):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    feed = [sold(n, ticket_id=max(n, 9)) for n in range(12)] + [sold(11)]
    data_dir = write_tables(tmp_path / "in", pos_lines=feed)

    def count_feed_scans(max_window_rows):
        settings(WINDOW_ROWS_SETTING, max_window_rows)
        fact = get_fact_table(spark, f"{tmp_path}/{max_window_rows}")
        with executed_steps(spark) as plans:
            build_sales_fact(ParquetFolder(spark, data_dir), fact)
        assert to_multiset(fact.read(), "ticket_id") == to_multiset(
            [(9,), (10,), (11,)]
        )
        return sum("pos_lines.parquet" in step for plan in plans for step in plan)

    assert (count_feed_scans(100), count_feed_scans(5)) == (2, 3)


def test_rerun_overwrites_only_in_scope_partitions(spark, tmp_path):
    initial_feed = [sold(1), sold(2, day=DAY + 1), sold(3, day=DAY + 2)]
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    build_sales_fact(
        ParquetFolder(spark, write_tables(tmp_path / "a", pos_lines=initial_feed)), fact
    )
    out_of_scope_files = list_data_files(fact.path, f"date_skey={DAY + 2}/brand=B")

    source = ParquetFolder(spark, write_tables(tmp_path / "b", pos_lines=[sold(4)]))
    build_sales_fact(source, fact, Scope.between(DAY, DAY + 1))
    assert fact.read().dtypes == list(FACT_SCHEMA.items())
    assert collect_as_dict(fact.read(), "ticket_id", "date_skey") == {
        4: DAY,
        3: DAY + 2,
    }
    assert (
        list_data_files(fact.path, f"date_skey={DAY + 2}/brand=B")
        == out_of_scope_files
        != set()
    )


def test_build_supports_custom_output_schema(spark, tmp_path):
    base_schema = {"brand": "string", "date_skey": "int", "ticket_id": "bigint"}
    fact = get_fact_table(
        spark,
        str(tmp_path / "fact"),
        {**base_schema, "plu": "string", "load_no": "int"},
    )
    source = ParquetFolder(
        spark, write_tables(tmp_path / "in", pos_lines=[sold(1, "A")])
    )
    build_sales_fact(
        source, fact, aliases={"plu": "main_item_code"}, constants={"load_no": 7}
    )
    assert to_multiset(fact.read()) == to_multiset([("B", DAY, 1, "A", 7)])


def test_amounts_are_counted_once_per_line_key(spark, tmp_path):
    def make_priced_line(sync_id, item_code, ticket_id, sales):
        amounts = {
            "orig_sales_amt": sales,
            "disc_amt": 1,
            "cost_amt": 2,
            "currency_code": "MOP",
        }
        return sold(sync_id, item_code, "2", ticket_id=ticket_id, **amounts)

    feed = [
        make_priced_line(1, "alone", 1, 10),
        *[make_priced_line(2, "thrice", 2, 10)] * 3,
    ]
    feed += [make_priced_line(3, "first", 3, 10), make_priced_line(4, "second", 3, 30)]
    rates = [
        {"rate_skey": 1, "currency_code": "MOP", "month_key": DAY // 100, "rate": "0.5"}
    ]
    data_dir = write_tables(tmp_path, pos_lines=feed, currency_rates=rates)
    fact_df = build_fact_stages(spark, data_dir)["final_rows"]

    measures = (
        "qty",
        "orig_sales_amt",
        "sales_amt",
        "net_sales_amt_hkd",
        "gross_profit_amt_hkd",
    )
    columns = (
        "detail_item_code",
        "ratio_amount",
        *(f"detail_item_{name}" for name in measures),
    )
    assert to_multiset(fact_df, *columns) == to_multiset(
        [
            ("alone", 1, 2, 10, 9, 4.5, 3.5),
            ("thrice", 1, 2, 10, 9, 4.5, 3.5),
            ("first", 0.25, 2, 2.5, 2, 1, 0),
            ("second", 0.75, 2, 7.5, 7, 3.5, 2.5),
        ]
    )


def test_rounding_remainder_is_allocated_to_first_duplicate(
    spark, tmp_path, either_way
):
    data_dir = write_tables(tmp_path, pos_lines=[sold(1, orig_sales_amt=10)] * 3)
    allocated_df = queries.allocate_duplicates(spark, data_dir)
    rounded_share = Decimal("3.3333")
    assert to_multiset(
        allocated_df, "copy_no", "allocated_sales_amt", "ratio_discount"
    ) == to_multiset(
        [
            (1, Decimal("3.3334"), 1 / 3),
            (2, rounded_share, 1 / 3),
            (3, rounded_share, 1 / 3),
        ]
    )


def test_time_bands_are_half_open_wrap_midnight_and_resolve_overlaps_to_latest(spark):
    bands = [
        (1, 22, 6, "night"),
        (2, 6, 14, "day"),
        (3, 10, 11, "brunch"),
        (4, 12, 12, "empty"),
    ]
    day_parts = [
        {
            "day_part_skey": skey,
            "weekday_no": 6,
            "start_sec": start_hour * 3_600,
            "end_sec": end_hour * 3_600,
            "day_part_desc": name,
        }
        for skey, start_hour, end_hour, name in bands
    ]
    expected = {
        "00:00:00": "night",
        "05:59:59": "night",
        "06:00:00": "day",
        "10:00:00": "brunch",
        "11:00:00": "day",
        "12:00:00": "day",
        "14:00:00": None,
        "23:59:59": "night",
        "24:00:00": None,
    }
    saturday_df = lines(spark, *(sold(1, trans_time=time) for time in expected))
    enriched_df = with_day_part(saturday_df, table(spark, "day_parts", day_parts))
    assert collect_as_dict(enriched_df, "trans_time", "day_part_desc") == expected


@pytest.fixture(scope="module")
def attributes(spark, tmp_path_factory):
    feed = [
        sold(1, "MEAL", vip_no="V1"),
        sold(2, "TEA", ticket_id=1, ticket_sub_seq=1, vip_no=" V1"),
        sold(3, "TEA", loc_code="NEW", vip_no=" ", d_code="COMP"),
        sold(4, "COUPON", loc_code="unknown"),
    ]
    coupon = {
        "pos_fcode": "COUPON",
        "food_type": "NON_FOOD",
        "non_food_type": "VOUCHER",
    }
    order = {
        "brand": "B",
        "date_skey": DAY,
        "ticket_id": 1,
        "olo_order_mode_desc": "Delivery",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("attributes"),
        pos_lines=feed,
        online_orders=[{"update_id": 1, "order_no": "W1", **order}],
        item_master=[{"row_id": 1, "copy_name": "baseline", "brand": "B", **coupon}],
        store_locations=[
            {"loc_skey": 1, "loc_code": "S1", "open_date": date(2024, 1, 1)},
            {"loc_skey": 2, "loc_code": "NEW", "open_date": date(2024, 1, 2)},
        ],
    )
    return (
        queries.derive_sales_attributes(spark, data_dir)
        .orderBy(col("sync_id"))
        .collect()
    )


@pytest.mark.parametrize(
    ("attribute", "expected"),
    [
        ("sales_method_group", ["ONLINE", "ONLINE", "IN_STORE", "IN_STORE"]),
        ("sales_method_sub_group", ["Delivery", "Delivery", "Counter", "Counter"]),
        ("sales_method_type", ["COMBO", "COMBO_COMPONENT", "A_LA_CARTE", "A_LA_CARTE"]),
        ("vip_type", ["MEMBER", "MEMBER", "GUEST", "GUEST"]),
        ("is_groupbuy", list("NNNY")),
        ("is_sales", list("YYNN")),
        ("ytd_comp_store_flag", list("YYNN")),
    ],
)
def test_derives_sales_attributes(attributes, attribute, expected):
    assert [line[attribute] for line in attributes] == expected


@pytest.mark.parametrize("key", ["vip_pool_skey", "deliver_info_skey"])
def test_vip_cards_and_deliveries_get_stable_surrogate_keys(attributes, key):
    first_key, second_key, *other_keys = (line[key] for line in attributes)
    assert first_key == second_key is not None
    assert other_keys == [None, None]
