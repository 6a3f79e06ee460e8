from tests.rows import DAY, warehouse_row, sold, write_tables
from tests.support import to_multiset, collect_as_dict, executed_steps
from tillproof.plans.publishing import Release, publish
from tillproof.plans.sales_fact import build_sales_fact, get_fact_table
from tillproof.sources.tables import ParquetFolder


def test_publish_writes_wide_fact_once_and_matches_direct_build(
    spark, settings, tmp_path
):
    settings("spark.sql.debug.maxToStringFields", 200)
    feed = [sold(1), sold(1), sold(2, qty="x", day=DAY + 1)]
    data_dir = write_tables(
        tmp_path / "in", pos_lines=feed, warehouse_fact=[warehouse_row(1)]
    )
    source = ParquetFolder(spark, data_dir)
    release = Release(spark, str(tmp_path / "out"))
    with executed_steps(spark) as plans:
        checks_df = publish(source, release)
    write_steps = [
        step for plan in plans for step in plan if "InsertIntoHadoopFsRelation" in step
    ]
    assert sum("cti_points" in step for step in write_steps) == 1
    assert collect_as_dict(checks_df, "date_skey", "outcome") == {
        DAY: "published",
        DAY + 1: "bad_qty",
    }
    assert to_multiset(
        release.faulty_lines.read(), "sync_id", "raw_qty"
    ) == to_multiset([(2, "x")])

    expected_fact = get_fact_table(spark, str(tmp_path / "built"))
    build_sales_fact(source, expected_fact)
    assert to_multiset(release.fact.read()) == to_multiset(
        expected_fact.read().filter(f"date_skey = {DAY}")
    )
