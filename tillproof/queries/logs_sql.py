"""DuckDB reference SQL for the validation log queries."""

from tillproof.queries.common_sql import (
    latest_per_key_sql,
    percent,
    parse_date_key_sql,
    total,
)

_RUN_KEY = "brand, date_skey, run_id"
_LATEST_SUMMARIES = latest_per_key_sql("summary_log", "brand, date_skey", "run_id")

APPEND_SUMMARY = "SELECT * FROM summary_log"

APPEND_ITEM_DIFFS = "SELECT * FROM item_diff_log"

APPEND_RUN_LOGS = f"""
SELECT 'summary_log' AS log_name, brand, date_skey, count(DISTINCT run_id) AS run_count,
    count(*) AS row_count, count(*) - count(diff_item_count) AS null_rows,
    {total("diff_item_count")} AS diff_total
FROM summary_log GROUP BY brand, date_skey
UNION ALL
SELECT 'item_diff_log', brand, date_skey, count(DISTINCT run_id), count(*),
    count(*) - count(detail_item_code), {total("diff")}
FROM item_diff_log GROUP BY brand, date_skey"""

READ_LOGS = """
SELECT brand, date_skey, coalesce(s.n, 0) AS summary_rows, coalesce(i.n, 0) AS item_rows,
    coalesce(wrong, 0) AS mismatched_rows, coalesce(net, 0)::DECIMAL(28,4) AS net_diff
FROM (SELECT brand, date_skey, count(*) AS n FROM summary_log GROUP BY ALL) s
FULL JOIN (SELECT brand, date_skey, count(*) AS n, count(*) FILTER (diff <> 0) AS wrong,
             sum(diff) AS net
           FROM item_diff_log GROUP BY ALL) i USING (brand, date_skey)"""

REQUIRED_METRICS = f"""
SELECT {_RUN_KEY}, baseline_items, candidate_items, diff_item_count, diff_percent FROM summary_log"""

COMPACT_RUN_LOGS = f"""
SELECT DISTINCT {_RUN_KEY}, detail_item_code, baseline_qty, candidate_qty, diff
FROM item_diff_log SEMI JOIN {_LATEST_SUMMARIES} USING ({_RUN_KEY})"""

MISSING_RUN_DAYS = f"""
WITH logged AS (SELECT *, {parse_date_key_sql("date_skey")} AS day FROM ({READ_LOGS}) WHERE day IS NOT NULL),
expected AS (
    SELECT brand, strftime(day, '%Y%m%d')::INT AS date_skey
    FROM (SELECT DISTINCT brand FROM logged),
        (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM logged))
SELECT brand, date_skey, CASE WHEN item_rows > 0 THEN 'interrupted' ELSE 'never_run' END AS reason,
    coalesce(item_rows, 0) AS orphan_rows
FROM expected LEFT JOIN logged USING (brand, date_skey)
WHERE coalesce(summary_rows, 0) = 0"""

STAGE_COUNT_INVARIANTS = """
WITH complete AS (SELECT * FROM summary_log WHERE COLUMNS('_rows$') IS NOT NULL),
rules AS (
    SELECT run_id, brand, date_skey,
        input_rows = day_part_rows AND day_part_rows = keyed_rows AND keyed_rows = item_role_rows
            AND item_role_rows = enriched_rows AND enriched_rows = measured_rows
            AND measured_rows = mapped_rows AS enrichment,
        unique_rows + duplicate_rows = mapped_rows AS split,
        duplicate_rows = ratio_rows AND ratio_rows = allocated_rows
            AND allocated_rows = finalized_rows AS duplicate_branch,
        unique_rows + finalized_rows = merged_rows AS "union",
        deduped_rows <= merged_rows AND (duplicate_rows <> 0 OR deduped_rows = merged_rows)
            AS sequence,
        final_rows = deduped_rows AS conform
    FROM complete)
SELECT run_id, rule_name, brand, date_skey
FROM rules UNPIVOT (
    holds FOR rule_name IN (enrichment, split, duplicate_branch, "union", sequence, conform))
WHERE NOT holds
UNION ALL
SELECT run_id, 'incomplete', brand, date_skey FROM summary_log ANTI JOIN complete USING (run_id)"""

LOG_CONSISTENCY_AUDIT = f"""
SELECT run_id, brand, date_skey, coalesce(n, 0) AS item_rows, coalesce(wrong, 0) AS mismatched_rows,
    CASE WHEN s.run_id IS NULL THEN 'no_summary'
        WHEN baseline_items + candidate_items + diff_item_count IS NULL THEN 'no_metrics'
        WHEN item_rows < baseline_items OR item_rows < candidate_items THEN 'too_few_rows'
        WHEN different < n THEN 'repeated_rows'
        WHEN mismatched_rows <> diff_item_count THEN 'count_differs' ELSE 'ok' END AS verdict
FROM summary_log s
FULL JOIN (SELECT {_RUN_KEY}, count(*) AS n, count(*) FILTER (diff <> 0) AS wrong,
             count(DISTINCT (detail_item_code, baseline_qty, candidate_qty, diff)) AS different
           FROM item_diff_log GROUP BY ALL) USING ({_RUN_KEY})"""

RERUN_REGRESSIONS = f"""
WITH last_two AS (
    SELECT brand, date_skey, list(run_id ORDER BY run_id DESC)[2] AS previous_run_id,
        max(run_id) AS latest_run_id
    FROM summary_log GROUP BY ALL HAVING count(*) > 1)
SELECT *, CASE WHEN latest_diff = 0 THEN 'fixed' WHEN previous_diff = 0 THEN 'broken'
    ELSE 'changed' END AS change_kind
FROM (SELECT brand, date_skey, detail_item_code, previous_run_id, latest_run_id,
        {total("diff", "run_id = previous_run_id")} AS previous_diff,
        {total("diff", "run_id = latest_run_id")} AS latest_diff
      FROM (SELECT DISTINCT * FROM item_diff_log) JOIN last_two USING (brand, date_skey)
      WHERE detail_item_code IS NOT NULL GROUP BY ALL)
WHERE previous_diff <> latest_diff"""

ITEM_MISMATCH_STREAKS = f"""
WITH used AS (
    SELECT *, {parse_date_key_sql("date_skey")} AS day FROM item_diff_log WHERE day IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY brand, date_skey)),
wrong AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY brand, detail_item_code ORDER BY day))::INT
        AS streak
    FROM used WHERE diff <> 0 AND detail_item_code IS NOT NULL)
SELECT brand, detail_item_code, min(day) AS first_date, max(day) AS last_date,
    count(DISTINCT day) AS day_count, max(abs(diff)) AS max_abs_diff
FROM wrong GROUP BY brand, detail_item_code, streak"""

CUTOVER_READINESS = f"""
WITH days AS (
    SELECT *, date_skey // 100 AS month_key FROM {_LATEST_SUMMARIES}
    WHERE {parse_date_key_sql("date_skey")} IS NOT NULL),
streaks AS (
    SELECT brand, month_key, count(*) AS length
    FROM (SELECT *, date_skey - row_number() OVER (
            PARTITION BY brand, month_key ORDER BY date_skey) AS streak
          FROM days WHERE diff_item_count = 0)
    GROUP BY brand, month_key, streak)
SELECT brand, month_key, count(*) AS validated_days,
    count(*) FILTER (diff_item_count = 0) AS clean_days,
    coalesce(max(longest), 0) AS longest_clean_streak,
    {percent("coalesce(sum(diff_item_count), 0)", "sum(baseline_items)")} AS diff_percent
FROM days
LEFT JOIN (SELECT brand, month_key, max(length) AS longest FROM streaks GROUP BY ALL)
    USING (brand, month_key)
GROUP BY ALL"""
