from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.rows import DAY, make_df, table
from tests.support import to_multiset, list_data_files
from tillproof.operators.joins import join_many_to_one
from tillproof.schemas import SUMMARY_METRICS, MissingColumnsError
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.stored import BY_BRAND_DAY, StoredTable

SCHEMA = {"date_skey": "int", "brand": "string", "key": "string", "value": "int"}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, **SCHEMA)


@pytest.fixture
def stored(spark, tmp_path, rows):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, "value", BY_BRAND_DAY
    )
    stored_table.append(
        rows((1, "B", "k", 1), (1, "B", None, 2), (1, "", "k", 3), (2, "B", "k", 4))
    )
    return stored_table


def values(stored_table):
    return sorted(row.value for row in stored_table.read().collect())


def test_missing_table_reads_as_empty(spark, tmp_path):
    empty_df = StoredTable(spark, str(tmp_path / "none"), SCHEMA, "value").read()
    assert empty_df.dtypes == list(SCHEMA.items())
    assert empty_df.isEmpty()


def test_read_partitions_prunes_unrelated_partitions(stored, rows):
    result_df = stored.read_partitions(rows((1, "", "other", 0), (3, "B", "other", 0)))
    assert to_multiset(result_df, *SCHEMA) == to_multiset([(1, "", "k", 3)])
    assert not any("date_skey=2" in file for file in result_df.inputFiles())


def test_replace_leaves_other_partitions_unchanged(stored, rows):
    other_partition_files = list_data_files(stored.path, "date_skey=2/*")
    stored.replace(rows((1, "B", "k", 9)))
    assert values(stored) == [3, 4, 9]
    assert list_data_files(stored.path, "date_skey=2/*") == other_partition_files


def test_replace_clears_covered_partitions_without_new_rows(stored, rows):
    stored.replace(
        rows((2, "B", "k", 9)), covering=rows((1, "B", "k", 0), (2, "B", "k", 0))
    )
    assert values(stored) == [3, 9]


def upsert(stored_table, updates_df):
    def apply_updates(existing_df):
        join_keys = ["date_skey", "brand", "key"]
        return join_many_to_one(
            existing_df, updates_df, join_keys, "left_anti", nulls_pair=True
        ).unionByName(updates_df)

    stored_table.merge(updates_df, apply_updates)


def test_merge_upserts_rows_and_removes_staging_files(stored, rows):
    upsert(stored, rows((1, "B", None, 8), (3, "B", "k", 9)))
    assert values(stored) == [1, 3, 4, 8, 9]
    assert not list_data_files(stored.path, "_pending/*")


def test_merge_recovers_from_interrupted_overwrite_without_data_loss(
    stored, rows, monkeypatch
):
    def fail_mid_write(self, *args, **kwargs):
        for file in list_data_files(self.path, "date_skey=1/brand=B"):
            file.unlink()
        raise OSError("the application was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "_write", fail_mid_write)
        upsert(stored, rows((1, "B", "k", 8)))
    assert values(stored) == [3, 4]

    upsert(stored, rows((1, "B", "k", 8)))
    assert values(stored) == [2, 3, 4, 8]

    upsert(stored, rows((1, "B", "k", 9)))
    stored.finish_merge()
    assert values(stored) == [2, 3, 4, 9]


def test_append_ignores_uncommitted_files_from_failed_append(stored, rows):
    (file,) = list_data_files(stored.path, "date_skey=2/*")
    task_output_dir = Path(
        stored.path, "_temporary/0/task_1_0000_m_000000/date_skey=2/brand=B"
    )
    task_output_dir.mkdir(parents=True)
    (task_output_dir / "part-left-behind.parquet").write_bytes(file.read_bytes())

    stored.append(rows((3, "B", "k", 5)))
    assert values(stored) == [1, 2, 3, 4, 5]


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id < 9, 2, 1) AS date_skey", "id AS value"
    )
    StoredTable(spark, str(tmp_path), SCHEMA, "value").append(skewed_df)
    assert len(list_data_files(tmp_path, "date_skey=1")) > 1
    assert len(list_data_files(tmp_path, "date_skey=2")) == 1


def test_unpartitioned_table_is_append_only(spark, rows, tmp_path):
    unpartitioned_table = StoredTable(
        spark, str(tmp_path), SCHEMA, "value", partition_by=()
    )
    unpartitioned_table.append(rows((1, "B", "k", 1)))
    with pytest.raises(ValueError, match="only be appended"):
        unpartitioned_table.replace(rows((1, "B", "k", 2)))
    assert values(unpartitioned_table) == [1]


def item_log_row(code, **overrides):
    run_keys = {"run_id": 1, "brand": "B", "date_skey": DAY}
    return {**run_keys, "detail_item_code": code, "diff": 0, **overrides}


@pytest.mark.parametrize("partition_by", [(), BY_BRAND_DAY])
@settings(max_examples=4, deadline=None, database=None)
@given(
    codes=st.lists(
        st.none() | st.text(' ,"\\\r\n\t#\0aé\ufeff'), min_size=20, max_size=60
    )
)
@example(
    codes=[None, "", " ", '""', "\\N", "null", "a\r\nb", "a\r", "\n", '"\0', "run_id"]
)
def test_logs_round_trip_arbitrary_strings(
    spark, tmp_path_factory, partition_by, codes
):
    logs = RunLogs(spark, str(tmp_path_factory.mktemp("logs")), partition_by)
    items_df = table(
        spark,
        "item_diff_log",
        [item_log_row(code, baseline_qty="-0.0001") for code in codes],
    )
    logs.append(items_df)
    assert to_multiset(logs.items.read()) == to_multiset(items_df)


def test_append_conforms_schema_and_keeps_duplicates(spark, tmp_path):
    logs = RunLogs(spark, str(tmp_path), partition_by=())
    items_df = table(spark, "item_diff_log", [item_log_row("A")])
    logs.append(items_df)
    logs.append(
        items_df.selectExpr("'extra' AS note", *reversed(items_df.columns)).drop(
            "baseline_qty"
        )
    )
    assert to_multiset(logs.items.read()) == to_multiset(items_df.union(items_df))


def test_appending_none_or_empty_dataframe_writes_nothing(spark, tmp_path):
    logs = RunLogs(spark, str(tmp_path), partition_by=())
    logs.append(None)
    logs.append(table(spark, "item_diff_log", []))
    assert not list(tmp_path.iterdir())


def write_summary_file(log_dir, header, row):
    Path(log_dir, "summary_log").mkdir()
    Path(log_dir, "summary_log", "by_hand.csv").write_text(
        f"{','.join(header)}\n{row}\n"
    )
    return str(log_dir)


@pytest.mark.parametrize("metric", SUMMARY_METRICS)
def test_summary_log_with_missing_metric_is_rejected(spark, tmp_path, metric):
    header = [
        "run_id",
        "brand",
        "date_skey",
        *(name for name in SUMMARY_METRICS if name != metric),
    ]
    with pytest.raises(MissingColumnsError, match=f"columns: {metric}$"):
        RunLogs(
            spark, write_summary_file(tmp_path, header, "1,B,1,1,1,1")
        ).summaries.read()


def test_log_columns_are_resolved_by_name(spark, tmp_path):
    header = [*reversed(SUMMARY_METRICS), "note", "date_skey", "brand", "run_id"]
    log = RunLogs(
        spark, write_summary_file(tmp_path, header, f"50.0,1,3,2,x,{DAY},B,7")
    ).summaries
    actual = to_multiset(log.read(), "run_id", "brand", "final_rows", *SUMMARY_METRICS)
    assert actual == to_multiset([(7, "B", None, 2, 3, 1, 50.0)])
