import pytest

from tests.rows import DAY, sold, write_tables
from tests.support import to_multiset, list_data_files
from tests.task_sizes import finished_tasks
from tillproof.operators.groups import TASK_ROWS_SETTING
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.restatement import restate
from tillproof.plans.sales_fact import build_sales_fact, get_fact_table
from tillproof.session import get_size_setting_bytes
from tillproof.sources import stored
from tillproof.sources.tables import ParquetFolder

TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def setup_rate_correction(spark, base_dir, feed):
    """Build the fact table at the old exchange rates and return the arguments for ``restate``.

    The correction changes the MOP rate from 1 to 2 and sets the CNY rate to null.
    """

    def make_source(name, **rates_by_currency):
        rates = [
            {
                "rate_skey": skey,
                "currency_code": code,
                "month_key": DAY // 100,
                "rate": rate,
            }
            for skey, (code, rate) in enumerate(rates_by_currency.items())
        ]
        data_dir = write_tables(base_dir / name, pos_lines=feed, currency_rates=rates)
        return ParquetFolder(spark, data_dir)

    old_source = make_source("old", HKD=1, MOP=1, CNY=1)
    new_source = make_source("new", HKD=1, MOP=2, CNY=None)
    fact = get_fact_table(spark, str(base_dir / "fact"))
    build_sales_fact(old_source, fact)
    return (
        fact,
        resolve_item_copies(load_inputs(new_source)),
        old_source.read("currency_rates"),
    )


def sale_in_currency(sync_id, currency, **overrides):
    return sold(sync_id, orig_sales_amt=1, currency_code=currency, **overrides)


def test_restate_finds_affected_days_without_shuffling_unchanged_lines(spark, tmp_path):
    feed = [
        sale_in_currency(n, "HKD", ticket_id=n // 10, ticket_seq=n)
        for n in range(1_000)
    ]
    restate_args = setup_rate_correction(
        spark, tmp_path, [*feed, sale_in_currency(-1, "MOP", day=DAY + 1)]
    )
    with finished_tasks(spark) as tasks:
        impact_df = restate(*restate_args)
    assert to_multiset(impact_df) == to_multiset(
        [("B", DAY, 1_000, 0, 1_000, 1_000), ("B", DAY + 1, 1, 1, 1, 2)]
    )
    assert sum(task.rows_to_shuffle for task in tasks) < 500


def test_restate_ignores_rate_changes_on_dropped_duplicates(spark, tmp_path):
    duplicate_currencies = [
        ("HKD", "MOP"),
        ("MOP", "HKD"),
        (None, "MOP"),
        ("MOP", "MOP"),
        ("CNY", "HKD"),
    ]
    feed = [
        sale_in_currency(
            2 * n + duplicate_index, currency, item_code=None, ticket_id=1, day=DAY + n
        )
        for n, currencies in enumerate(duplicate_currencies)
        for duplicate_index, currency in enumerate(currencies)
    ]
    fact, inputs, old_rates = setup_rate_correction(spark, tmp_path, feed * 2)
    original_files = list_data_files(fact.path)
    impact_df = restate(fact, inputs, old_rates)
    expected_metrics = [(0, 1, 1), (1, 1, 2), (0, 0, 0), (1, 1, 2), (1, 1, 0)]
    assert to_multiset(impact_df) == to_multiset(
        [("B", DAY + n, 1, *metrics) for n, metrics in enumerate(expected_metrics)]
    )
    unaffected_partitions = {
        file.parent.parent.name for file in original_files & list_data_files(fact.path)
    }
    assert unaffected_partitions == {f"date_skey={DAY}", f"date_skey={DAY + 2}"}


def test_restate_splits_large_day_into_small_tasks(
    spark, settings, tmp_path, monkeypatch
):
    feed = [sold(n, orig_sales_amt=1, currency_code="MOP") for n in range(1_200)]

    def make_source(rate):
        rates = [
            {
                "rate_skey": 1,
                "currency_code": "MOP",
                "month_key": DAY // 100,
                "rate": rate,
            }
        ]
        data_dir = write_tables(tmp_path / rate, pos_lines=feed, currency_rates=rates)
        return ParquetFolder(spark, data_dir)

    old_source = make_source("1")
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    build_sales_fact(old_source, fact)
    settings(TASK_ROWS_SETTING, 100)
    monkeypatch.setattr(stored, "_WIDENING_TASK_BYTES", 2_000)
    with finished_tasks(spark) as tasks:
        impact_df = restate(
            fact,
            resolve_item_copies(load_inputs(make_source("2"))),
            old_source.read("currency_rates"),
        )
    assert to_multiset(impact_df) == to_multiset(
        [("B", DAY, 1_200, 1_200, 1_200, 2_400)]
    )
    assert 1 < max(task.rows_written for task in tasks) < 400
    assert get_size_setting_bytes(spark, TASK_BYTES) == 64 * 2**20


@pytest.mark.parametrize(
    ("text", "size"), [("5", 5), ("7b", 7), ("16k", 2**14), ("8MB", 2**23)]
)
def test_size_setting_parses_unit_suffixes(spark, settings, text, size):
    settings(TASK_BYTES, text)
    assert get_size_setting_bytes(spark, TASK_BYTES) == size
