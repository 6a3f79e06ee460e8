"""DuckDB reference SQL for the feed-to-warehouse reconciliation queries."""

from tillproof.queries.common_sql import (
    COMPARED_CTE,
    DAY_ITEMS_CTE,
    DEDUPED_LINES_CTE,
    LINE_KEY,
    LINES_CTE,
    SIDES_CTE,
    TICKET_KEY,
    changed_columns_sql,
    latest_per_key_sql,
    percent,
    same_line_sql,
    status,
    total,
)

_COMPARED_COLUMNS = (
    "disc_amt",
    "loc_code",
    "org_sales_channel_code",
    "orig_sales_amt",
    "qty",
)
_NET_SALES = "coalesce(orig_sales_amt, 0) - coalesce(disc_amt, 0)"

WAREHOUSE_ITEM_TOTALS = """
SELECT brand, date_skey, detail_item_code, count(*) AS line_count,
    sum(qty)::DECIMAL(28,4) AS baseline_qty
FROM warehouse_fact GROUP BY ALL"""

CANDIDATE_ITEM_TOTALS = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, date_skey, detail_item_code, count(*) AS line_count, {total("qty")} AS candidate_qty
FROM kept GROUP BY ALL"""

RECONCILE_ITEMS = f"WITH {COMPARED_CTE} SELECT * FROM compared"

SIGNED_ITEM_DIFFS = (
    f"WITH {COMPARED_CTE} SELECT brand, date_skey, detail_item_code, diff FROM compared"
)

MISMATCHED_ITEMS = f"WITH {COMPARED_CTE} SELECT * FROM compared WHERE diff <> 0"

ITEM_COUNTS = f"WITH {DAY_ITEMS_CTE} SELECT * FROM day_items"

MISMATCH_RATE = f"""
WITH {DAY_ITEMS_CTE}
SELECT *, {percent("diff_item_count", "baseline_items")} AS diff_percent,
    {status("diff_item_count")} AS status
FROM day_items"""


def _rollup_level_sql(
    level: str, brand_expr: str, month_expr: str, day_expr: str
) -> str:
    return f"""
    SELECT '{level}' AS rollup_level, {brand_expr} AS brand, {month_expr} AS month_key, {day_expr} AS date_skey,
        presence, diff
    FROM compared"""


RECONCILE_ROLLUP = f"""
WITH {COMPARED_CTE},
levels AS (
    {_rollup_level_sql("day", "brand", "trunc(date_skey / 100)::INT", "date_skey")}
    UNION ALL {_rollup_level_sql("month", "brand", "trunc(date_skey / 100)::INT", "NULL")}
    UNION ALL {_rollup_level_sql("brand", "brand", "NULL", "NULL")}
    UNION ALL {_rollup_level_sql("all", "NULL", "NULL", "NULL")})
SELECT *, {percent("diff_item_count", "baseline_items")} AS diff_percent
FROM (SELECT rollup_level, brand, month_key, date_skey,
        count(*) FILTER (presence <> 'candidate_only') AS baseline_items,
        count(*) FILTER (diff <> 0) AS diff_item_count,
        {total("diff")} AS net_diff, {total("abs(diff)")} AS abs_diff
      FROM levels GROUP BY ALL)"""

RECONCILE_STORE_AMOUNTS = f"""
WITH {SIDES_CTE}
SELECT *, CASE WHEN candidate_sales_amt = baseline_sales_amt
    AND candidate_disc_amt = baseline_disc_amt THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT brand, date_skey, loc_code,
        CASE WHEN bool_and(in_feed) THEN 'candidate_only' WHEN bool_or(in_feed) THEN 'both'
            ELSE 'baseline_only' END AS presence,
        {total("orig_sales_amt", "in_feed")} AS candidate_sales_amt,
        {total("orig_sales_amt", "NOT in_feed")} AS baseline_sales_amt,
        {total("disc_amt", "in_feed")} AS candidate_disc_amt,
        {total("disc_amt", "NOT in_feed")} AS baseline_disc_amt
      FROM sides GROUP BY ALL)"""

RECONCILE_TICKETS = f"""
WITH {SIDES_CTE}
SELECT {TICKET_KEY},
    CASE WHEN bool_and(in_feed) THEN 'missing_in_warehouse' WHEN bool_or(in_feed) THEN 'differs'
        ELSE 'missing_in_feed' END AS finding,
    count(*) FILTER (in_feed) AS candidate_lines, count(*) FILTER (NOT in_feed) AS baseline_lines,
    {total("qty", "in_feed")} AS candidate_qty, {total("qty", "NOT in_feed")} AS baseline_qty,
    {total("orig_sales_amt", "in_feed")} AS candidate_sales_amt,
    {total("orig_sales_amt", "NOT in_feed")} AS baseline_sales_amt
FROM sides GROUP BY ALL
HAVING candidate_lines <> baseline_lines OR candidate_qty <> baseline_qty
    OR candidate_sales_amt <> baseline_sales_amt"""

RECONCILE_LINES = f"""
WITH {SIDES_CTE},
keys AS (SELECT {LINE_KEY}, detail_item_code, count(*) FILTER (NOT in_feed) AS baseline_rows
         FROM sides GROUP BY ALL)
SELECT x.* EXCLUDE (baseline_rows),
    CASE WHEN baseline_rows = 0 THEN 'missing_in_warehouse'
        WHEN sync_id IS NULL THEN 'missing_in_feed'
        WHEN baseline_rows > 1 THEN 'repeated_in_warehouse' ELSE 'changed' END AS finding,
    CASE WHEN finding = 'changed' THEN {changed_columns_sql("k", "w", *_COMPARED_COLUMNS)} END AS changed_columns,
    sync_id, baseline_rows
FROM keys x
LEFT JOIN kept k ON {same_line_sql("x", "k")}
LEFT JOIN {latest_per_key_sql("warehouse_fact", f"{LINE_KEY}, detail_item_code", "create_date")} w
    ON {same_line_sql("x", "w")}
WHERE changed_columns IS DISTINCT FROM ''"""

_PAIRED_VALUES = " UNION ALL ".join(
    f"""SELECT k.brand, k.date_skey, '{column}' AS column_name,
        k.{column} IS DISTINCT FROM w.{column} AS differs,
        (k.{column} IS NULL) <> (w.{column} IS NULL) AS one_null
    FROM kept k JOIN warehouse_fact w ON {same_line_sql("k", "w")}"""
    for column in _COMPARED_COLUMNS
)

COLUMN_MISMATCH_RATES = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, date_skey, column_name, count(*) AS compared_pairs,
    count(*) FILTER (differs) AS differing_pairs, count(*) FILTER (one_null) AS one_null_pairs,
    100 * avg(differs::INT) AS diff_percent
FROM ({_PAIRED_VALUES}) GROUP BY ALL"""

RECONCILE_ONLINE_ORDERS = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, order_no, date_skey, ticket_id, order_amt, ticket_amt,
    CASE WHEN ticket_amt IS NULL THEN 'no_ticket' WHEN order_amt IS NULL THEN 'no_amount'
        WHEN order_amt <> ticket_amt THEN 'amount_differs' END AS finding
FROM {latest_per_key_sql("online_orders", "brand, order_no", "update_id")}
LEFT JOIN (SELECT {TICKET_KEY}, {total(_NET_SALES)} AS ticket_amt FROM kept GROUP BY ALL) USING ({TICKET_KEY})
WHERE order_status = 'completed' AND finding IS NOT NULL"""

_REPAIR_COLUMNS = f"{LINE_KEY}, detail_item_code, qty, orig_sales_amt, disc_amt"

REPAIR_WAREHOUSE = f"""
WITH {DEDUPED_LINES_CTE},
trusted AS (SELECT * FROM kept QUALIFY NOT bool_or(has_bad_qty) OVER (PARTITION BY {TICKET_KEY})),
actions AS (
    SELECT sync_id, CASE WHEN count(w.ticket_id) = 0 THEN 'inserted'
        WHEN count(*) = 1 AND max({changed_columns_sql("k", "w", "qty", "orig_sales_amt", "disc_amt")}) = ''
        THEN 'unchanged' ELSE 'updated' END AS repair_action
    FROM trusted k LEFT JOIN warehouse_fact w ON {same_line_sql("k", "w")} GROUP BY sync_id)
SELECT {_REPAIR_COLUMNS}, repair_action FROM trusted JOIN actions USING (sync_id)
UNION ALL
SELECT {_REPAIR_COLUMNS}, 'untouched' FROM warehouse_fact ANTI JOIN trusted USING ({TICKET_KEY})"""

# Exact reference results for the fingerprint, sketch, quantile and sampling queries.

_CONTENT = "list((ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, qty))"

SAME_DAY_CONTENT = f"""
WITH {SIDES_CTE}
SELECT brand, date_skey,
    count(*) FILTER (in_feed) AS candidate_rows, count(*) FILTER (NOT in_feed) AS baseline_rows,
    list_sort({_CONTENT} FILTER (in_feed))
        IS NOT DISTINCT FROM list_sort({_CONTENT} FILTER (NOT in_feed)) AS same_content
FROM sides GROUP BY ALL"""

EXACT_DISTINCT_COVERAGE = f"""
WITH {LINES_CTE}
SELECT side, brand, date_skey, count(*) AS row_count, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT (loc_code, detail_item_code))
        FILTER (loc_code IS NOT NULL AND detail_item_code IS NOT NULL) AS store_items
FROM (SELECT 'candidate' AS side, * FROM lines
      UNION ALL BY NAME SELECT 'baseline' AS side, * FROM warehouse_fact)
GROUP BY side, brand, ROLLUP (date_skey)"""

SORTED_TICKET_VALUES = f"""
WITH {SIDES_CTE}
SELECT CASE WHEN in_feed THEN 'candidate' ELSE 'baseline' END AS side, brand, loc_code,
    list(amount ORDER BY amount) AS amounts
FROM (SELECT in_feed, {TICKET_KEY}, loc_code, {total(_NET_SALES)} AS amount FROM sides GROUP BY ALL)
GROUP BY ALL"""

TICKET_OUTCOMES = f"""
WITH {SIDES_CTE}
SELECT {TICKET_KEY}, bool_or(in_feed) AS is_in_feed,
    min(loc_code) AS loc_code, min(org_sales_channel_code) AS org_sales_channel_code,
    {total("qty", "in_feed")} <> {total("qty", "NOT in_feed")} AS differs
FROM sides GROUP BY ALL"""
