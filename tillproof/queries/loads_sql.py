"""DuckDB reference SQL for the warehouse load queries."""

from tillproof.queries.common_sql import (
    DEDUPED_LINES_CTE,
    LINES_CTE,
    TICKET_KEY,
    same_line_sql,
    total,
)

REFRESH_BASELINE_TOTALS = f"""
WITH pulled AS (
    SELECT *, CASE WHEN create_date >= '2025-11-29' THEN 4 WHEN create_date >= '2025-11-15' THEN 3
        WHEN create_date >= '2025-11-01' THEN 2 ELSE 1 END AS pull
    FROM warehouse_fact),
marked AS (
    SELECT *, pull > min(pull) OVER (PARTITION BY brand, date_skey, detail_item_code) AS is_late
    FROM pulled)
SELECT brand, date_skey, detail_item_code, count(*) AS line_count,
    sum(qty)::DECIMAL(28,4) AS baseline_qty, min(pull) AS first_pull, max(pull) AS last_pull,
    {total("qty", "is_late")} AS late_qty
FROM marked GROUP BY ALL"""

WAREHOUSE_LOAD_LAG = f"""
WITH {LINES_CTE},
tickets AS (
    FROM (SELECT brand, ticket_id, min(date_skey) AS date_skey, min(received_at) AS arrived_at
          FROM lines GROUP BY ALL)
    LEFT JOIN (SELECT brand, ticket_id, min(create_date) AS loaded_at, count(*) AS n
               FROM warehouse_fact GROUP BY ALL) USING (brand, ticket_id))
SELECT brand, ticket_id, date_skey, arrived_at, loaded_at,
    floor((epoch_us(loaded_at) - epoch_us(arrived_at)) / 1e6)::BIGINT AS lag_seconds,
    CASE WHEN n > 0 THEN 'loaded'
        WHEN arrived_at < (SELECT max(o.loaded_at) FROM tickets o
                           WHERE o.brand = t.brand AND o.date_skey >= t.date_skey) THEN 'lost'
        ELSE 'pending' END AS status
FROM tickets t"""

FIND_DOUBLE_LOADS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER copies > 1 AS is_surplus,
        first_value(create_date) OVER copies AS original_at
    FROM warehouse_fact
    WINDOW copies AS (
        PARTITION BY {TICKET_KEY}, ticket_seq, ticket_sub_seq, detail_item_code, qty, orig_sales_amt,
            disc_amt, loc_code, org_sales_channel_code
        ORDER BY create_date NULLS LAST))
SELECT brand, create_date, date_skey, count(*) AS loaded_rows,
    count(*) FILTER (is_surplus) AS surplus_rows,
    count(DISTINCT ticket_id) FILTER (is_surplus) AS ticket_count,
    {total("qty", "is_surplus")} AS added_qty,
    min(original_at) FILTER (is_surplus) AS first_loaded_at
FROM numbered GROUP BY ALL HAVING surplus_rows > 0"""

FIND_LOST_REFUND_SIGNS = f"""
WITH {DEDUPED_LINES_CTE}
SELECT k.sync_id, k.brand, k.date_skey, k.ticket_id, k.ticket_seq, k.ticket_sub_seq,
    k.detail_item_code, k.xref, k.qty AS candidate_qty, count(*) AS positive_rows,
    {total("w.qty")} AS positive_qty, bool_and(w.qty = -k.qty) AS sign_only
FROM kept k JOIN warehouse_fact w ON {same_line_sql("k", "w")}
WHERE k.qty < 0 AND w.qty > 0 GROUP BY ALL"""


def _anti_join_sql(left: str, right: str) -> str:
    join_keys = (*TICKET_KEY.split(", "), "loc_code")
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in join_keys
    )
    return f"(SELECT a.* FROM {left} a ANTI JOIN {right} b ON {join_condition})"


FIND_MISBOOKED_STORES = f"""
WITH {DEDUPED_LINES_CTE},
ours AS (SELECT DISTINCT {TICKET_KEY}, loc_code FROM kept),
theirs AS (SELECT {TICKET_KEY}, loc_code, sum(qty) AS qty FROM warehouse_fact GROUP BY ALL),
pairs AS (
    SELECT brand, c.loc_code AS candidate_loc_code, b.loc_code AS baseline_loc_code,
        count(*) AS ticket_count, count(DISTINCT date_skey) AS day_count,
        min(date_skey) AS first_date_skey, max(date_skey) AS last_date_skey,
        {total("qty")} AS moved_qty, list(DISTINCT date_skey) AS day_list
    FROM {_anti_join_sql("ours", "theirs")} c JOIN {_anti_join_sql("theirs", "ours")} b USING ({TICKET_KEY})
    GROUP BY ALL)
SELECT * EXCLUDE (day_list), ticket_count / (
    SELECT count(*) FROM ours o
    WHERE o.brand = p.brand AND o.loc_code IS NOT DISTINCT FROM p.candidate_loc_code
        AND list_contains(p.day_list, o.date_skey)) AS ticket_share
FROM pairs p"""
