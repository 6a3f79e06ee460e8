"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from tillproof.queries.common_sql import DAY_ITEMS_CTE, LINES_CTE, status

_SALES = f"""{LINES_CTE}, sales AS (
    SELECT *, trans_date + to_seconds(second_of_day) AS sold_at
    FROM lines WHERE second_of_day IS NOT NULL)"""

STREAM_LAND_LINES = f"""
WITH {LINES_CTE}
SELECT DISTINCT sync_id, CASE WHEN has_bad_qty THEN 'quarantined' ELSE 'landed' END AS destination,
    brand, date_skey, ticket_id, item_code, raw_qty, qty, received_at
FROM lines"""

STREAM_ITEM_RECONCILIATION = f"""
WITH {DAY_ITEMS_CTE}
SELECT brand, date_skey, final_rows, candidate_items, baseline_items, diff_item_count,
    {status("diff_item_count")} AS status
FROM (SELECT brand, date_skey, count(*) AS final_rows FROM kept GROUP BY ALL)
JOIN day_items USING (brand, date_skey)"""

STREAM_HOURLY_FEED_VOLUME = f"""
WITH {_SALES}
SELECT brand, loc_code, date_trunc('hour', sold_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (received_at > sold_at + INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (has_bad_qty) AS bad_qty_rows, max(received_at) AS last_received_at
FROM sales GROUP BY ALL"""

STREAM_ONLINE_ORDER_MATCH = f"""
WITH {LINES_CTE}
SELECT *, CASE WHEN matched_rows > 0 THEN 'matched' ELSE 'unmatched' END AS status
FROM (SELECT update_id, order_no, o.brand, o.date_skey, o.ticket_id,
        count(DISTINCT sync_id) AS matched_rows, min(received_at) AS first_received_at
      FROM online_orders o
      LEFT JOIN lines l ON l.brand = o.brand AND l.date_skey = o.date_skey
          AND l.ticket_id = o.ticket_id
          AND received_at BETWEEN updated_at - INTERVAL 24 HOUR AND updated_at + INTERVAL 24 HOUR
      WHERE order_status = 'completed' GROUP BY ALL)"""

STREAM_STORE_OUTAGES = f"""
WITH {_SALES}
SELECT *, date_diff('second', silent_from, resumed_at) AS silent_seconds
FROM (SELECT loc_code, sold_at AS silent_from,
        lead(sold_at) OVER (PARTITION BY loc_code ORDER BY sold_at) AS resumed_at
      FROM sales WHERE loc_code IS NOT NULL)
WHERE silent_seconds > 12 * 3600"""

STREAM_DASHBOARD_REFRESH = f"""
SELECT *, {status("total_diff_items")} AS status
FROM (SELECT brand, date_skey, run_id, count(*) AS total_items,
        count(*) FILTER (diff <> 0) AS total_diff_items, max(diff) AS max_diff,
        min(diff) AS min_diff
      FROM item_diff_log GROUP BY ALL)
QUALIFY run_id = max(run_id) OVER (PARTITION BY brand, date_skey)"""
