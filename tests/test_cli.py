import pyarrow.parquet as pq
import pytest

from tests.rows import DAY, make_arrow_table, warehouse_row, sold, write_tables
from tests.support import collect_as_dict, list_data_files, executed_steps
from tillproof import cli
from tillproof.queries.catalog import all_queries
from tillproof.schemas import TABLES


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def data_dir(tmp_path):
    pos_rows = [sold(1), sold(2, "UNBOOKED", day=DAY + 1)]
    return write_tables(
        tmp_path / "data", pos_lines=pos_rows, warehouse_fact=[warehouse_row(1)]
    )


def test_validate_sets_exit_code_and_populates_dashboard(
    run, data_dir, tmp_path, capsys
):
    log_args = ("--logs", tmp_path / "logs")
    validate_args = (
        "validate",
        "--data",
        data_dir,
        *log_args,
        "--quantities-only",
        "--day",
        DAY,
    )
    assert run(*validate_args) == 0
    assert run(*validate_args, "--to", DAY + 1, "--resume") == cli.NOT_ALL_MATCH
    capsys.readouterr()

    assert run("dashboard", "detail", *log_args) == 0
    assert "UNBOOKED" in capsys.readouterr().out
    assert run("dashboard", "summary", *log_args) == 0
    assert capsys.readouterr().out.count(f"|{DAY} ") == 1


def test_dashboard_fails_when_directory_has_no_logs(run, tmp_path):
    with pytest.raises(SystemExit, match="no logs"):
        run("dashboard", "days", "--logs", tmp_path)


def test_build_fact_writes_only_the_requested_date_partition(run, data_dir, tmp_path):
    assert (
        run("build-fact", "--data", data_dir, "--fact", tmp_path / "fact", "--day", DAY)
        == 0
    )
    assert [file.parts[-3] for file in list_data_files(tmp_path / "fact")] == [
        f"date_skey={DAY}"
    ]


def test_query_saves_result_as_parquet(run, spark, data_dir, tmp_path):
    assert (
        run(
            "query", "reconcile_tickets", "--data", data_dir, "--save", tmp_path / "out"
        )
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_as_dict(saved_df, "ticket_id", "finding") == {
        2: "missing_in_warehouse"
    }


def test_query_accepts_named_parameters(run, data_dir, capsys):
    probe_args = ("query", "item_probe", "--data", data_dir, "--param")
    assert run(*probe_args, "item_code=UNBOOKED") == 0
    assert "UNBOOKED" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="item_code"):
        run(*probe_args, "item=A")


def test_brand_and_date_filters_are_pushed_down_to_every_scan(
    run, spark, settings, data_dir, capsys
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    explain_args = (
        "query",
        "explain_item_diffs",
        "--data",
        data_dir,
        "--param",
        "brand=B",
    )
    with executed_steps(spark) as plans:
        assert run(*explain_args, f"first_day={DAY + 1}") == 0
    assert "UNBOOKED" in capsys.readouterr().out
    scans = [node for plan in plans for node in plan if node.startswith("FileScan")]
    assert scans and all(
        "EqualTo(brand,B), GreaterThanOrEqual" in scan for scan in scans
    )
    with pytest.raises(SystemExit, match="not a day"):
        run(*explain_args, "first_day=20251131")


def test_mismatch_blocks_publishing_until_warehouse_is_corrected(
    run, data_dir, tmp_path
):
    pos_rows = pq.read_table(f"{data_dir}/pos_lines.parquet").to_pylist()
    fact_rows = [warehouse_row(1), warehouse_row(2, "UNBOOKED", day=DAY + 1)]
    corrected_args = (
        "--data",
        write_tables(tmp_path / "new", pos_lines=pos_rows, warehouse_fact=fact_rows),
    )
    log_args = ("--logs", tmp_path / "logs", "--quantities-only")
    baseline_args = ("--baseline", tmp_path / "baseline")
    fact_args = ("--fact", tmp_path / "sales_fact")

    assert (
        run(
            "pull-baseline", "--data", data_dir, *baseline_args, "--until", "2026-01-01"
        )
        == 0
    )
    assert (
        run("validate", *corrected_args, *log_args, *baseline_args) == cli.NOT_ALL_MATCH
    )
    assert (
        run("publish", "--data", data_dir, "--release", tmp_path) == cli.NOT_ALL_MATCH
    )
    assert run("restate", *corrected_args, *fact_args, "--previous", data_dir) == 0
    assert run("recheck", *corrected_args, *log_args, "--previous", data_dir) == 0


def test_stream_processes_available_files_and_stops(run, tmp_path, capsys):
    (tmp_path / "pos_lines").mkdir()
    batch = make_arrow_table(TABLES["pos_lines"], [sold(1, qty="x")])
    pq.write_table(batch, tmp_path / "pos_lines" / "first.parquet")
    assert (
        run("stream", "land-lines", "--inbox", tmp_path, "--state", tmp_path / "state")
        == 0
    )
    assert "quarantined" in capsys.readouterr().out


@pytest.mark.parametrize(
    "days", [("--day", 20251131), ("--day", DAY, "--to", "x"), ("--to", DAY)]
)
def test_invalid_date_arguments_exit_without_writing_output(run, tmp_path, days):
    with pytest.raises(SystemExit):
        run("validate", "--data", tmp_path, "--logs", tmp_path, *days)
    assert not list(tmp_path.iterdir())


def test_list_prints_one_line_per_query(run, capsys):
    assert run("list") == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(all_queries())
