from pathlib import Path

import pytest

from tests.rows import DAY, at, warehouse_row, lines, sold, table, warehouse
from tests.support import to_multiset, collect_as_dict, list_data_files
from tillproof.operators.item_copies import VERSION_KEY, VERSION_VALUE_COLUMNS
from tillproof.plans import deliveries, repair
from tillproof.plans.quarantine import Quarantine
from tillproof.plans.results import compact_logs
from tillproof.queries.common import load_run_logs
from tillproof.sources.run_logs import RunLogs


def test_upsert_delivery_keeps_earliest_duplicate_and_is_idempotent(spark, tmp_path):
    fact = deliveries.delivered_fact(spark, str(tmp_path))
    first_batch = lines(
        spark, sold(5, qty="5", ticket_id=1), sold(6), sold(7, day=DAY + 1)
    )
    second_batch = lines(
        spark, sold(1, qty="x"), sold(6), sold(8, qty="8", ticket_id=6), sold(9)
    )
    deliveries.upsert_delivery(fact, first_batch, 1)
    unaffected_files = list_data_files(tmp_path, f"date_skey={DAY + 1}")

    columns = ("sync_id", "qty", "inserted_batch", "updated_batch")
    expected = to_multiset([(1, None, 1, 2), (6, 1, 1, 1), (7, 1, 1, 1), (9, 1, 2, 2)])
    deliveries.upsert_delivery(fact, second_batch, 2)
    assert to_multiset(fact.read(), *columns) == expected
    assert (
        list_data_files(tmp_path, f"date_skey={DAY + 1}") == unaffected_files != set()
    )

    deliveries.upsert_delivery(fact, second_batch, 2)
    deliveries.upsert_delivery(fact, first_batch, 1)
    assert to_multiset(fact.read(), *columns) == expected


def test_row_on_split_boundary_belongs_to_later_delivery(spark):
    feed = lines(
        spark, sold(1, received_at=at(DAY, 23.999)), sold(2, received_at=at(DAY, 24))
    )
    batches = deliveries.split_by_arrival(feed, [at(DAY + 1)])
    assert [to_multiset(batch, "sync_id") for batch in batches] == [
        to_multiset([(1,)]),
        to_multiset([(2,)]),
    ]


def test_repair_corrects_trusted_tickets_and_is_idempotent(spark, tmp_path):
    feed = lines(spark, sold(1), sold(2, qty="2"), sold(3), sold(4), sold(5, qty="x"))
    warehouse_rows = [
        warehouse_row(1, loc_code="elsewhere"),
        warehouse_row(1, "surplus"),
        warehouse_row(2),
        *[warehouse_row(3)] * 2,
    ]
    warehouse_rows += [
        warehouse_row(5, qty=9),
        *[warehouse_row(6)] * 2,
        warehouse_row(7, day=0),
    ]
    warehouse_copy = repair.get_warehouse_copy_table(spark, str(tmp_path))
    repair.copy_warehouse(warehouse(spark, *warehouse_rows), warehouse_copy)
    unaffected_files = list_data_files(tmp_path, "date_skey=0")

    columns = ("ticket_id", "qty", "repair_action")
    untouched_rows = [
        (5, 9, "untouched"),
        *[(6, 1, "untouched")] * 2,
        (7, 1, "untouched"),
    ]
    repair.repair_warehouse(warehouse_copy, feed)
    assert to_multiset(warehouse_copy.read(), *columns) == to_multiset(
        [
            (1, 1, "unchanged"),
            (2, 2, "updated"),
            (3, 1, "updated"),
            (4, 1, "inserted"),
            *untouched_rows,
        ]
    )
    assert warehouse_copy.read().filter("ticket_id = 1").first().loc_code == "elsewhere"
    assert list_data_files(tmp_path, "date_skey=0") == unaffected_files != set()

    repaired_rows = to_multiset(warehouse_copy.read().drop("repair_action"))
    repair.repair_warehouse(warehouse_copy, feed)
    assert to_multiset(warehouse_copy.read().drop("repair_action")) == repaired_rows
    assert set(to_multiset(warehouse_copy.read(), "repair_action")) == {
        ("unchanged",),
        ("untouched",),
    }


def test_sync_versions_is_idempotent(spark, tmp_path):
    versions = [
        ("primary", "B", 1, "same"),
        ("baseline", "B", 1, "same"),
        ("primary", "B", 2, "old"),
        ("baseline", "B", 2, None),
        ("baseline", "NEW", 3, "new"),
        ("primary", "GONE", 4, "gone"),
    ]
    columns = ("copy_name", "brand", "scd_item_skey", "pos_item_desc")
    rows = [
        {"row_id": row_id, "current_flag": "Y", **dict(zip(columns, version))}
        for row_id, version in enumerate(versions)
    ]
    scd_items = table(spark, "scd_items", rows)
    versions_copy = repair.get_versions_copy_table(spark, str(tmp_path))
    repair.copy_versions(scd_items, versions_copy)
    repair.sync_versions(versions_copy, scd_items)
    assert to_multiset(
        versions_copy.read(), "pos_item_desc", "current_flag", "sync_action"
    ) == to_multiset(
        [
            ("same", "Y", "unchanged"),
            (None, "Y", "updated"),
            ("new", "Y", "inserted"),
            ("gone", "N", "retired"),
        ]
    )

    synced_rows = to_multiset(
        versions_copy.read(), *VERSION_KEY, *VERSION_VALUE_COLUMNS
    )
    repair.sync_versions(versions_copy, scd_items)
    assert (
        to_multiset(versions_copy.read(), *VERSION_KEY, *VERSION_VALUE_COLUMNS)
        == synced_rows
    )


def test_each_row_is_routed_to_either_quarantine_or_clean_table(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.screen(
        lines(spark, *[sold(1)] * 2, sold(2, None, "x"), sold(3, trans_time="9:05"))
    )
    assert to_multiset(quarantine.clean.read(), "sync_id", "qty") == to_multiset(
        [(1, 1)] * 2
    )
    assert to_multiset(
        quarantine.faulty.read(), "sync_id", "raw_qty", "broken_rules"
    ) == to_multiset([(2, "x", "bad_qty,missing_item"), (3, "1", "bad_time")])

    assert quarantine.screen(lines(spark, sold(1), sold(2), sold(3))).isEmpty()
    assert collect_as_dict(quarantine.clean.read(), "sync_id", "qty") == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert quarantine.faulty.read().isEmpty()


def test_log_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    compacted, recompacted = (
        RunLogs(spark, str(Path(tmp_path, name)), ()) for name in ("once", "twice")
    )
    compact_logs(*load_run_logs(spark, awkward_dir), compacted)
    compact_logs(compacted.items.read(), compacted.summaries.read(), recompacted)
    assert set(
        to_multiset(compacted.summaries.read(), "brand", "date_skey").values()
    ) == {1}
    assert to_multiset(recompacted.items.read()) == to_multiset(compacted.items.read())
    assert to_multiset(recompacted.summaries.read()) == to_multiset(
        compacted.summaries.read()
    )

    with pytest.raises(FileExistsError):
        compact_logs(compacted.items.read(), compacted.summaries.read(), compacted)
