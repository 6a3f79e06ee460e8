"""Test helpers for inspecting and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from tillproof.schemas import TABLES


def to_multiset(data, *columns):
    """Convert a DataFrame or a list of tuples to a multiset of tuples."""
    if isinstance(data, list):
        return Counter(data)
    return Counter(tuple(row) for row in data.select(*columns or "*").collect())


def collect_as_dict(df, key_col, value_col):
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def list_data_files(directory, pattern="**"):
    """Return the part files under a directory. Every write generates new file names."""
    return set(Path(directory).glob(f"{pattern}/part-*"))


def get_physical_plan(df) -> str:
    """Return the physical plan a DataFrame ran with, or its current plan if it hasn't run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_steps(spark):
    """Yield a list, populated on exit with the node descriptions of each plan run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query():
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    yield plans
    for execution_id in range(start_id + 1, run_marker_query()):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append([nodes.apply(i).desc() for i in range(nodes.size())])


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match the DuckDB result, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        actual, expected = connection.from_arrow(df.toArrow()), connection.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        actual, expected = (
            sorted(relation.fetchall(), key=_sort_key)
            for relation in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-12)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    return [(v is not None, round(v, 9) if isinstance(v, float) else v) for v in row]
