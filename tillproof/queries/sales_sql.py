"""DuckDB reference SQL for the sales reports."""

from tillproof.queries.common_sql import (
    CHANNELS,
    DAY_PARTS,
    JOIN_RATE,
    DEDUPED_LINES_CTE,
    TICKET_KEY,
    total,
)

_NET_SALES = """round(orig_sales_amt::DECIMAL(26,4) * rate, 4)
    - round(coalesce(disc_amt, 0)::DECIMAL(26,4) * rate, 4)"""

UNITS_SOLD_AGGREGATE = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, date_skey, loc_code, detail_item_code, count(DISTINCT ticket_id) AS ticket_count,
    {total("qty")} AS units_sold, {total(_NET_SALES)} AS net_sales_amt_hkd,
    count(*) FILTER (rate IS NULL OR orig_sales_amt IS NULL) AS unpriced_lines
FROM kept l {JOIN_RATE}
GROUP BY ALL"""

DAY_PART_CHANNEL_SALES = f"""
WITH {DEDUPED_LINES_CTE}
SELECT brand, date_skey, day_part_no, sales_channel_code, count(*) AS line_count,
    count(DISTINCT ticket_id) AS ticket_count, {total("qty")} AS units_sold,
    count(*) / sum(count(*)) OVER (PARTITION BY brand, date_skey) AS line_share
FROM kept
LEFT JOIN {DAY_PARTS} USING (weekday_no, second_of_day)
LEFT JOIN {CHANNELS} USING (org_sales_channel_code)
GROUP BY brand, date_skey, day_part_no, sales_channel_code"""

COMBO_COMPONENT_MIX = f"""
WITH {DEDUPED_LINES_CTE},
placed AS (
    SELECT *, first_value(item_code) OVER parent_first AS main_item_code,
        row_number() OVER parent_first AS place
    FROM kept
    WINDOW parent_first AS (PARTITION BY {TICKET_KEY}, ticket_seq ORDER BY ticket_sub_seq, sync_id)),
counted AS (
    SELECT *, count(*) FILTER (place = 1) OVER (PARTITION BY brand, main_item_code) AS ordered
    FROM placed)
SELECT brand, main_item_code, detail_item_code,
    count(DISTINCT (date_skey, ticket_id, ticket_seq)) AS position_count,
    {total("qty")} AS component_qty, position_count / max(ordered) AS attach_rate
FROM counted WHERE place > 1 GROUP BY brand, main_item_code, detail_item_code"""

CORRECTION_CHAIN_ROOTS = """
WITH RECURSIVE tickets AS (
    SELECT brand, ticket_id, min(xref) AS parent_ticket_id FROM pos_lines GROUP BY ALL),
ended AS (
    SELECT t.brand, t.ticket_id, t.parent_ticket_id AS root_ticket_id, 1::BIGINT AS depth,
        CASE WHEN p.ticket_id IS NULL THEN 'dangling' ELSE 'rooted' END AS outcome
    FROM tickets t LEFT JOIN tickets p ON p.brand = t.brand AND p.ticket_id = t.parent_ticket_id
    WHERE t.parent_ticket_id IS NOT NULL AND p.parent_ticket_id IS NULL
    UNION ALL
    SELECT t.brand, t.ticket_id, root_ticket_id, depth + 1, outcome
    FROM ended e JOIN tickets t ON t.brand = e.brand AND t.parent_ticket_id = e.ticket_id)
SELECT brand, ticket_id, parent_ticket_id, root_ticket_id, depth,
    coalesce(outcome, 'cycle') AS outcome
FROM tickets LEFT JOIN ended USING (brand, ticket_id)
WHERE parent_ticket_id IS NOT NULL"""
