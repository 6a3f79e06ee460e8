import os
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    DAY,
    make_arrow_table,
    at,
    warehouse_row,
    lines,
    sold,
    table,
    warehouse,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    executed_steps,
)
from tillproof.operators.dashboard import compute_day_totals
from tillproof.operators.order_matching import match_updates
from tillproof.plans import recovery
from tillproof.plans.validation import Validation
from tillproof.queries import streams_sql
from tillproof.schemas import AMOUNT, TABLES
from tillproof.scope import Scope
from tillproof.sources import folders
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.scratch import get_shared_folder
from tillproof.sources.tables import ParquetFolder
from tillproof.streaming.dashboard import DashboardRefresh
from tillproof.streaming.job import read_input_stream
from tillproof.streaming.landing import LineLanding
from tillproof.streaming.order_match import OrderMatch
from tillproof.streaming.store_activity import HourlyVolume, StoreOutages
from tillproof.streaming.verdicts import DayVerdicts

REFERENCE_SQL = {
    LineLanding: streams_sql.STREAM_LAND_LINES,
    DayVerdicts: streams_sql.STREAM_ITEM_RECONCILIATION,
    HourlyVolume: streams_sql.STREAM_HOURLY_FEED_VOLUME,
    OrderMatch: streams_sql.STREAM_ONLINE_ORDER_MATCH,
    StoreOutages: streams_sql.STREAM_STORE_OUTAGES,
    DashboardRefresh: streams_sql.STREAM_DASHBOARD_REFRESH,
}


def write_input_file(job, table_name, arrow_table):
    input_dir = Path(job.folder, "inbox", table_name)
    input_dir.mkdir(parents=True, exist_ok=True)
    file = input_dir / f"{uuid4().hex}.parquet"
    pq.write_table(arrow_table, file)
    return file


def process_available_input(job):
    streams = (
        read_input_stream(job.spark, name, f"{job.folder}/inbox/{name}", 1)
        for name in job.inputs
    )
    job.start(*streams).awaitTermination()


def process_feed_rows(job, *rows):
    """Run the streaming job on the given feed rows and return its result."""
    write_input_file(job, "pos_lines", make_arrow_table(TABLES["pos_lines"], rows))
    process_available_input(job)
    return job.result()


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_result_matches_sql_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, kind
):
    def create_job():
        warehouse_df = ParquetFolder(spark, awkward_dir).read("warehouse_fact")
        extra_args = {DayVerdicts: [warehouse_df], DashboardRefresh: [AMOUNT]}
        return kind(spark, str(tmp_path), *extra_args.get(kind, []))

    def write_input_half(job, half_index):
        for name in job.inputs:
            arrow_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            shuffled_indices = Random(5).sample(
                range(arrow_table.num_rows), arrow_table.num_rows
            )
            write_input_file(
                job, name, arrow_table.take(shuffled_indices[half_index::2])
            )

    def process_batch_then_fail(batch_df, batch_id):
        kind.absorb(failing_job, batch_df, batch_id)
        raise OSError("killed before the progress was saved")

    failing_job = create_job()
    write_input_half(failing_job, 0)
    process_available_input(failing_job)
    write_input_half(failing_job, 1)
    failing_job.absorb = process_batch_then_fail
    with pytest.raises(StreamingQueryException, match="killed before"):
        process_available_input(failing_job)

    restarted_job = create_job()
    process_available_input(restarted_job)
    assert_matches_sql(restarted_job.result(), REFERENCE_SQL[kind], awkward_dir)

    files_before_rerun = list_data_files(tmp_path)
    process_available_input(restarted_job)
    assert list_data_files(tmp_path) == files_before_rerun
    assert not (tmp_path / "progress" / "state").exists()


def test_landing_deduplicates_and_quarantines_lines_in_two_passes(spark, tmp_path):
    job = LineLanding(spark, str(tmp_path))
    # The unparseable quantities are synthetic test data.
    invalid_rows = [sold(3, None, "x"), sold(4, "", "", day=DAY + 2, remark="torn")]
    feed = [sold(1), sold(2, None, None, day=DAY + 1), *invalid_rows] * 2
    input_file = write_input_file(
        job, "pos_lines", make_arrow_table(TABLES["pos_lines"], feed)
    )
    query = job.start(read_input_stream(spark, "pos_lines", str(input_file.parent)))
    query.awaitTermination()
    expected = to_multiset(
        [(1, "landed"), (2, "landed"), (3, "quarantined"), (4, "quarantined")]
    )
    assert to_multiset(process_feed_rows(job), "sync_id", "destination") == expected
    assert (
        to_multiset(process_feed_rows(job, *feed), "sync_id", "destination") == expected
    )
    quarantined = to_multiset(
        job.quarantined.read(), "date_skey", "item_code", "raw_qty", "remark"
    )
    assert quarantined == to_multiset(
        [(DAY, None, "x", None), (DAY + 2, "", "", "torn")]
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        feed
    )


def test_input_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    job = LineLanding(spark, str(tmp_path))
    process_feed_rows(job, sold(1))
    late_file = write_input_file(
        job, "pos_lines", make_arrow_table(TABLES["pos_lines"], [sold(2)])
    )
    os.utime(late_file, (0, 0))
    process_available_input(job)
    assert to_multiset(job.result(), "sync_id") == to_multiset([(1,), (2,)])


def test_log_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    logs = RunLogs(spark, str(tmp_path / "logs"))
    job = DashboardRefresh(spark, str(tmp_path))
    for day in (DAY, DAY + 1):
        row = {"run_id": day, "brand": "B", "date_skey": day, "diff": 0}
        logs.append(table(spark, "item_diff_log", [row]))
        for restored_file in list_data_files(logs.items.path, f"date_skey={DAY + 1}/*"):
            os.utime(restored_file, (0, 0))
        job.start(logs.items.follow()).awaitTermination()
    assert to_multiset(job.result(), "date_skey") == to_multiset([(DAY,), (DAY + 1,)])


def test_batch_cleans_up_scratch_files(spark, tmp_path):
    paths_before = set(folders.list_children(spark, get_shared_folder(spark)))
    process_feed_rows(
        DayVerdicts(spark, str(tmp_path), warehouse(spark, warehouse_row(1))), sold(1)
    )
    assert set(folders.list_children(spark, get_shared_folder(spark))) == paths_before


def test_later_batch_pushes_down_ticket_range_and_skips_warehouse_scan(
    spark, settings, tmp_path
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    source = ParquetFolder(
        spark, write_tables(tmp_path / "in", warehouse_fact=[warehouse_row(1, qty=3)])
    )
    job = DayVerdicts(spark, str(tmp_path), source.read("warehouse_fact"))
    process_feed_rows(job, sold(1))
    with executed_steps(spark) as plans:
        verdict_df = process_feed_rows(job, sold(7), sold(8))
    scans = [step for plan in plans for step in plan if step.startswith("FileScan")]
    (ledger_scan,) = (scan for scan in scans if "/ledger/" in scan)
    assert (
        "GreaterThanOrEqual(ticket_id,7), LessThanOrEqual(ticket_id,8)" in ledger_scan
    )
    assert not any("warehouse_fact" in scan for scan in scans)
    assert to_multiset(verdict_df, "final_rows", "status") == to_multiset(
        [(3, "match")]
    )


def test_small_files_are_compacted_periodically(spark, tmp_path):
    job = LineLanding(spark, str(tmp_path))
    job.batches_per_compaction = 2
    for rows in ([sold(1)], [sold(2)], [sold(1), sold(3, day=DAY + 1)]):
        landed_df = process_feed_rows(job, *rows)
    assert to_multiset(landed_df, "sync_id") == to_multiset([(1,), (2,), (3,)])
    assert len(list_data_files(job.landed.path, f"date_skey={DAY}")) == 1


def test_late_duplicate_with_lower_sync_id_updates_verdict(spark, tmp_path):
    job = DayVerdicts(spark, str(tmp_path), warehouse(spark, warehouse_row(1, qty=2)))
    verdict_df = process_feed_rows(job, sold(9, qty="3", ticket_id=1))
    assert to_multiset(verdict_df, "final_rows", "status") == to_multiset(
        [(1, "mismatch")]
    )
    assert to_multiset(
        process_feed_rows(job, sold(1, qty="2")), "final_rows", "status"
    ) == to_multiset([(1, "match")])


def test_dashboard_shows_latest_run_from_csv_log_stream(spark, tmp_path):
    logs = RunLogs(spark, str(tmp_path / "logs"))
    job = DashboardRefresh(spark, str(tmp_path))

    def append_and_refresh(run_id, diff):
        row = {"run_id": run_id, "brand": "B", "date_skey": DAY, "diff": diff}
        logs.append(
            table(spark, "item_diff_log", [{**row, "detail_item_code": "two\nlines"}])
        )
        job.start(logs.items.follow()).awaitTermination()
        return tuple(job.result().select("run_id", "total_items", "status").first())

    assert append_and_refresh(2, 0) == (2, 1, "match")
    assert append_and_refresh(1, 5) == (2, 1, "match")
    assert append_and_refresh(2, 5) == (2, 2, "mismatch")
    assert append_and_refresh(3, 0) == (3, 1, "match")


def test_dashboard_matches_log_after_revalidate_replace_and_resume(spark, tmp_path):
    feed = [sold(1), sold(2, "B", received_at=at(DAY, 50))]
    feed += [sold(3, day=DAY + 1), sold(5, day=DAY + 2)]
    feed += [sold(4, qty="x", day=DAY + 1, received_at=at(DAY, 99))]
    baseline = [warehouse_row(1), warehouse_row(2, "B")]
    data_dir = write_tables(tmp_path / "in", pos_lines=feed, warehouse_fact=baseline)
    logs = RunLogs(spark, str(tmp_path / "logs"))
    job = DashboardRefresh(spark, str(tmp_path))

    def build_validation(last_day):
        return Validation.of_quantities(
            ParquetFolder(spark, data_dir), Scope.between(DAY, last_day)
        )

    def refresh_and_check_dashboard():
        job.start(logs.items.follow()).awaitTermination()
        columns = ("date_skey", "total_items", "total_diff_items")
        assert to_multiset(job.result(), *columns) == to_multiset(
            compute_day_totals(logs.items.read()), *columns
        )
        return sorted(to_multiset(job.result(), *columns))

    recovery.as_of_nightly_run(build_validation(DAY + 1)).run().append_to(logs)
    assert refresh_and_check_dashboard() == [(DAY, 2, 1), (DAY + 1, 1, 1)]
    recovery.revalidate_late_days(build_validation(DAY + 1), logs)
    assert refresh_and_check_dashboard() == [(DAY, 2, 0)]
    build_validation(DAY).run().replace_in(logs)
    assert refresh_and_check_dashboard() == [(DAY, 2, 0)]
    recovery.resume(build_validation(DAY + 2), logs)
    assert refresh_and_check_dashboard() == [(DAY, 2, 0), (DAY + 2, 1, 1)]


def test_late_sales_shorten_then_remove_outage(spark, tmp_path):
    def make_sale(day, time):
        return sold(1, day=day, trans_time=time)

    job = StoreOutages(spark, str(tmp_path))
    outages_df = process_feed_rows(
        job, make_sale(DAY, "08:00:00"), make_sale(DAY + 1, "08:00:00")
    )
    assert to_multiset(outages_df) == to_multiset(
        [("S1", at(DAY, 8), at(DAY, 32), 86_400)]
    )
    assert to_multiset(
        process_feed_rows(job, make_sale(DAY, "19:59:59")), "silent_seconds"
    ) == to_multiset([(43_201,)])
    assert process_feed_rows(job, make_sale(DAY, "20:00:00")).isEmpty()


def test_multi_month_outage_is_detected_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    job = StoreOutages(spark, str(tmp_path))
    process_feed_rows(job, sold(1, day=20250831, trans_time="23:00:00"))
    august_files = list_data_files(job.stretches.path)
    outages_df = process_feed_rows(job, sold(2))
    assert to_multiset(outages_df, "silent_from", "resumed_at") == to_multiset(
        [(at(20250831, 23), at(DAY, 12))]
    )
    outages_df = process_feed_rows(job, sold(3, day=20250901, trans_time="01:00:00"))
    assert to_multiset(outages_df, "silent_from", "resumed_at") == to_multiset(
        [(at(20250901, 1), at(DAY, 12))]
    )
    assert (
        list_data_files(job.stretches.path, "month_key=202508") == august_files != set()
    )


def test_match_tolerance_bounds_are_inclusive(spark, either_way):
    order = {"order_no": "W1", "brand": "B", "date_skey": DAY, "ticket_id": 1}
    updates = [
        {**order, "update_id": 1, "updated_at": at(DAY, 24)},
        {**order, "update_id": 2, "updated_at": at(DAY, -30)},
        {**order, "update_id": 3, "updated_at": at(DAY, 24), "ticket_id": None},
    ]
    feed = [
        sold(sync_id, ticket_id=1, received_at=at(DAY, hour))
        for sync_id, hour in enumerate((-0.001, 0, 48, 48.001))
    ]
    result_df = match_updates(
        table(spark, "online_orders", updates * 2), lines(spark, *feed * 2)
    )
    assert to_multiset(
        result_df, "update_id", "matched_rows", "first_received_at", "status"
    ) == to_multiset(
        [
            (1, 2, at(DAY), "matched"),
            (2, 0, None, "unmatched"),
            (3, 0, None, "unmatched"),
        ]
    )
