"""Check query results against their reference SQL, for every query that has one."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.awkward import HOT_KEY_ROWS
from tests.rows import write_tables
from tests.support import assert_matches_sql, get_physical_plan
from tillproof.operators.groups import WINDOW_ROWS_SETTING
from tillproof.queries.catalog import all_queries
from tillproof.session import temporary_setting

QUERIES = all_queries()

_UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD"
)


def _get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}


@pytest.fixture(scope="module")
def awkward_checks(spark, awkward_dir, request):
    """Check each selected query and return the completed futures by query name.

    Each check uses only one core, so several run concurrently.
    """

    def check_query(name):
        result_df = QUERIES[name](spark, awkward_dir)
        assert not _UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
        assert_matches_sql(result_df, REFERENCE_SQL[name], awkward_dir)

    selected_tests = (
        test for test in request.session.items if "awkward_checks" in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with (
        temporary_setting(spark, WINDOW_ROWS_SETTING, str(HOT_KEY_ROWS // 2)),
        ThreadPoolExecutor(4) as batch_pool,
        ThreadPoolExecutor(1) as streaming_pool,
    ):
        return {
            name: (streaming_pool if name.startswith("stream_") else batch_pool).submit(
                check_query, name
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_case_tables_with_skewed_keys(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.sweep
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_tables(spark, compiled, medium_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_dir), REFERENCE_SQL[name], medium_dir
    )


@pytest.mark.sweep
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    empty_dir = write_tables(tmp_path)
    result_df = QUERIES[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], empty_dir)
    else:
        assert result_df.isEmpty()
