"""DuckDB reference SQL for the dashboard queries."""

from tillproof.queries.common_sql import percent, rounded_percent_sql, status, total

_RUN_KEY = "brand, date_skey, run_id"
_RANKED_COLUMNS = f"""{_RUN_KEY}, detail_item_code, baseline_qty, candidate_qty, diff,
    rank() OVER (PARTITION BY brand, date_skey ORDER BY diff DESC) AS diff_rank"""

DASHBOARD_SUMMARY = f"""
SELECT run_id, brand, date_skey,
    row_number() OVER (PARTITION BY brand ORDER BY date_skey, run_id) AS row_no,
    final_rows, baseline_items, candidate_items, diff_item_count, diff_percent,
    {status("diff_item_count")} AS status
FROM summary_log"""

LATEST_DAY_DETAIL = """
SELECT * FROM item_diff_log QUALIFY date_skey = max(date_skey) OVER (PARTITION BY brand)"""

DASHBOARD_DAY_DETAIL = f"""
SELECT {_RANKED_COLUMNS}, {status("diff")} AS status,
    count(*) OVER (PARTITION BY brand) AS total_items,
    count(*) FILTER (diff <> 0) OVER (PARTITION BY brand) AS total_diff_items
FROM ({LATEST_DAY_DETAIL})"""

DAILY_VOLUME_SERIES = f"SELECT {_RUN_KEY}, final_rows FROM summary_log"

ITEM_COVERAGE_SERIES = (
    f"SELECT {_RUN_KEY}, candidate_items, baseline_items FROM summary_log"
)

DAILY_REPORT = f"""
SELECT {_RUN_KEY}, input_rows, final_rows, baseline_items, candidate_items, diff_item_count,
    CASE WHEN diff_item_count IS NOT NULL
        THEN {rounded_percent_sql("diff_item_count", "baseline_items")} END AS diff_percent,
    {status("diff_item_count")} AS status
FROM summary_log"""

RUN_VERDICTS = f"""
SELECT {_RUN_KEY}, baseline_items, diff_item_count,
    {percent("diff_item_count", "baseline_items")} AS diff_percent,
    {status("diff_item_count")} AS status
FROM summary_log"""

LOGS_BY_DATE = """
SELECT *, row_number() OVER (PARTITION BY brand ORDER BY date_skey, run_id,
    detail_item_code NULLS FIRST, baseline_qty NULLS FIRST, candidate_qty NULLS FIRST, diff
) AS row_no
FROM item_diff_log"""

LOG_DAY_TOTALS = f"""
SELECT brand, date_skey, row_number() OVER (PARTITION BY brand ORDER BY date_skey DESC) AS day_no,
    count(DISTINCT run_id) AS run_count, count(*) AS total_items,
    count(*) FILTER (diff <> 0) AS total_diff_items, {total("abs(diff)")} AS abs_diff
FROM item_diff_log GROUP BY brand, date_skey"""

AVAILABLE_DAYS = f"SELECT brand, date_skey, day_no FROM ({LOG_DAY_TOTALS})"

DAY_TOTALS = f"SELECT * EXCLUDE (day_no) FROM ({LOG_DAY_TOTALS})"

DAY_DETAIL = "SELECT * FROM item_diff_log WHERE date_skey = 20251018"

RANKED_DIFFS = f"SELECT {_RANKED_COLUMNS} FROM item_diff_log"

RANKED_MISMATCHES = f"SELECT {_RANKED_COLUMNS} FROM item_diff_log WHERE diff <> 0"
