"""DuckDB SQL that computes the expected results of the validation queries."""

from tillproof.queries.common_sql import (
    DAY_ITEMS_CTE,
    DEDUPED_LINES_CTE,
    LINE_KEY,
    compare_items_sql,
    deduplicate_lines_sql,
    percent,
    rounded_percent_sql,
    status,
    total,
)

_STAGES = f"""{DAY_ITEMS_CTE}, stages AS (
    SELECT brand, date_skey, n AS input_rows, n AS day_part_rows, n AS keyed_rows,
        n AS item_role_rows, n AS enriched_rows, n AS measured_rows, n AS mapped_rows,
        n - repeated AS unique_rows, repeated AS duplicate_rows, repeated AS ratio_rows,
        repeated AS allocated_rows, repeated AS finalized_rows, n AS merged_rows,
        kept_rows AS deduped_rows, kept_rows AS final_rows
    FROM (SELECT brand, date_skey, count(*) AS n, count(*) FILTER (key_rows > 1) AS repeated
          FROM (SELECT *, count(*) OVER (PARTITION BY {LINE_KEY}) AS key_rows FROM lines)
          GROUP BY ALL)
    JOIN (SELECT brand, date_skey, count(*) AS kept_rows FROM kept GROUP BY ALL)
        USING (brand, date_skey))"""


def _validation_ctes_sql(first_day: str, last_day: str) -> str:
    """Build the CTEs ``spine`` (all brand-days) and ``sound`` (metrics for non-failed ones)."""
    return f"""{_STAGES},
    spine AS (
        SELECT brand, strftime(day, '%Y%m%d')::INT AS date_skey
        FROM (SELECT brand FROM pos_lines UNION SELECT brand FROM warehouse_fact),
            generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) days(day)),
    sound AS (
        SELECT brand, date_skey, coalesce(COLUMNS('_(rows|items|count)$'), 0)
        FROM spine
        LEFT JOIN stages USING (brand, date_skey)
        LEFT JOIN day_items USING (brand, date_skey)
        ANTI JOIN (SELECT brand, date_skey FROM kept WHERE has_bad_qty) USING (brand, date_skey))"""


_STATUS = (
    f"CASE WHEN input_rows IS NULL THEN 'failed' ELSE {status('diff_item_count')} END"
)

VALIDATE_DAY = f"""
WITH {_validation_ctes_sql("2025-11-15", "2025-11-15")}
SELECT *,
    CASE WHEN input_rows IS NOT NULL THEN {percent("diff_item_count", "baseline_items")} END
        AS diff_percent,
    {_STATUS} AS status
FROM spine LEFT JOIN sound USING (brand, date_skey)"""

VALIDATE_RANGE = f"""
WITH {_validation_ctes_sql("2025-11-01", "2025-11-30")}
SELECT brand, date_skey, input_rows, final_rows, baseline_items, candidate_items, diff_item_count,
    CASE WHEN input_rows IS NOT NULL
        THEN {rounded_percent_sql("diff_item_count", "baseline_items")} END AS diff_percent,
    {_STATUS} AS status
FROM spine LEFT JOIN sound USING (brand, date_skey)"""

RESUME_RANGE_VALIDATION = f"""
WITH {_validation_ctes_sql("2025-10-20", "2025-12-02")}
SELECT brand, date_skey, 1::BIGINT AS summary_rows, count(diff) AS item_rows,
    count(*) FILTER (diff <> 0) AS mismatched_rows, {total("diff")} AS net_diff
FROM sound LEFT JOIN compared USING (brand, date_skey)
GROUP BY brand, date_skey"""

REVALIDATE_LATE_DAYS = f"""
WITH {_STAGES},
timed AS (SELECT *, received_at >= trans_date + INTERVAL 28 HOUR AS is_late FROM lines),
kept_before AS ({deduplicate_lines_sql("(SELECT * FROM timed WHERE NOT is_late)")}),
compared_before AS ({compare_items_sql("kept_before")})
SELECT brand, date_skey, late_rows,
    coalesce(rows_before, 0) AS final_rows_before, final_rows AS final_rows_after,
    coalesce(diffs_before, 0) AS diff_items_before, diff_item_count AS diff_items_after
FROM (SELECT brand, date_skey, count(*) AS late_rows FROM timed WHERE is_late GROUP BY ALL)
JOIN stages USING (brand, date_skey)
JOIN day_items USING (brand, date_skey)
LEFT JOIN (SELECT brand, date_skey, count(*) AS rows_before FROM kept_before GROUP BY ALL)
    USING (brand, date_skey)
LEFT JOIN (SELECT brand, date_skey, count(*) AS diffs_before
           FROM compared_before WHERE diff <> 0 GROUP BY ALL) USING (brand, date_skey)"""

STAGE_ROW_COUNTS = f"WITH {_STAGES} SELECT * FROM stages"

FAILED_DAYS = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, date_skey,
    printf('unreadable qty on %d kept line(s), first ''%s'' at sync_id %d',
        count(*), arg_min(raw_qty, sync_id), min(sync_id)) AS failure_reason
FROM kept WHERE has_bad_qty GROUP BY ALL"""

DATE_SPINE = """
SELECT brand,
    strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d')::INT
        AS date_skey
FROM (SELECT brand, min(trans_date) AS first_day, max(trans_date) AS last_day
      FROM pos_lines GROUP BY ALL)"""
