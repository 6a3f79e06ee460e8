"""DuckDB reference SQL for the diagnosis queries."""

from string import ascii_lowercase, ascii_uppercase

from tillproof.queries.common_sql import (
    COMPARED_CTE,
    LINE_KEY,
    LINES_CTE,
    SIDES_CTE,
    TICKET_KEY,
    parse_date_key_sql,
    total,
)

_ITEM_DAY_KEY = "brand, date_skey, detail_item_code"


def _item_qty_join_sql(alias: str, sign: str, relation: str) -> str:
    return f"""LEFT JOIN (SELECT {_ITEM_DAY_KEY}, {sign}sum(qty) AS {alias} FROM {relation} GROUP BY ALL)
        USING ({_ITEM_DAY_KEY})"""


EXPLAIN_ITEM_DIFFS = f"""
WITH {COMPARED_CTE},
surplus AS (SELECT * FROM warehouse_fact EXCEPT ALL SELECT DISTINCT * FROM warehouse_fact)
SELECT {_ITEM_DAY_KEY}, diff,
    coalesce(missing, 0)::DECIMAL(28,4) AS missing_ticket_qty,
    coalesce(extra, 0)::DECIMAL(28,4) AS extra_ticket_qty,
    coalesce(doubled, 0)::DECIMAL(28,4) AS double_load_qty,
    (diff - missing_ticket_qty - extra_ticket_qty - double_load_qty)::DECIMAL(28,4) AS other_qty
FROM compared
{_item_qty_join_sql("missing", "+", f"kept ANTI JOIN warehouse_fact USING ({TICKET_KEY})")}
{_item_qty_join_sql("extra", "-", f"warehouse_fact ANTI JOIN kept USING ({TICKET_KEY})")}
{_item_qty_join_sql("doubled", "-", f"surplus SEMI JOIN kept USING ({TICKET_KEY})")}
WHERE diff <> 0 AND detail_item_code IS NOT NULL"""

FIND_MASKED_DIFFERENCES = f"""
WITH {SIDES_CTE}
SELECT *, (candidate_qty - baseline_qty)::DECIMAL(28,4) AS diff
FROM (SELECT {_ITEM_DAY_KEY}, loc_code, org_sales_channel_code,
        {total("qty", "in_feed")} AS candidate_qty, {total("qty", "NOT in_feed")} AS baseline_qty
      FROM sides WHERE detail_item_code IS NOT NULL GROUP BY ALL)
QUALIFY diff <> 0 AND sum(candidate_qty - baseline_qty) OVER (PARTITION BY {_ITEM_DAY_KEY}) = 0"""

FIND_DAY_SHIFTED_TICKETS = f"""
WITH {LINES_CTE}
SELECT brand, ticket_id, candidate_date_skey, baseline_date_skey,
    ({parse_date_key_sql("baseline_date_skey")} - day)::INT AS days_apart, baseline_lines, moved_qty
FROM (SELECT brand, ticket_id, any_value(date_skey) AS candidate_date_skey,
        any_value(trans_date) AS day
      FROM lines GROUP BY ALL HAVING count(DISTINCT trans_date) = 1)
JOIN (SELECT brand, ticket_id, any_value(date_skey) AS baseline_date_skey,
        count(*) AS baseline_lines, {total("qty")} AS moved_qty
      FROM warehouse_fact GROUP BY ALL HAVING count(DISTINCT date_skey) = 1)
    USING (brand, ticket_id)
WHERE candidate_date_skey <> baseline_date_skey"""


def _single_item_code_sql(relation: str, alias: str) -> str:
    return f"""(SELECT {LINE_KEY}, max(detail_item_code) AS {alias} FROM {relation}
        GROUP BY ALL HAVING count(DISTINCT detail_item_code) = 1)"""


def _normalize_code_sql(code: str) -> str:
    return f"translate(trim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


FIND_RECODED_ITEMS = f"""
WITH {LINES_CTE}
SELECT brand, candidate_code, baseline_code, count(*) AS line_count,
    min(date_skey) AS first_date_skey, max(date_skey) AS last_date_skey,
    {_normalize_code_sql("candidate_code")} = {_normalize_code_sql("baseline_code")} AS spelling_only
FROM {_single_item_code_sql("lines", "candidate_code")}
JOIN {_single_item_code_sql("warehouse_fact", "baseline_code")} USING ({LINE_KEY})
WHERE candidate_code <> baseline_code GROUP BY ALL"""

RECONCILE_ITEM_FAMILIES = f"""
WITH RECURSIVE {COMPARED_CTE},
links AS (
    SELECT brand, a.pos_fcode AS code, b.pos_fcode AS other
    FROM item_master a JOIN item_master b USING (brand, erp_item_code) WHERE erp_item_code <> ''
    UNION
    SELECT brand, a.pos_fcode, b.pos_fcode
    FROM item_master a JOIN item_master b USING (brand, code_food_mlist)
    WHERE code_food_mlist <> ''),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.brand, r.code, l.other
    FROM reached r JOIN links l ON l.brand = r.brand AND l.code = r.other)
SELECT brand, date_skey, coalesce(family, detail_item_code) AS family_code,
    count(*) AS mismatched_items, {total("abs(diff)")} AS abs_item_diff,
    {total("diff")} AS family_diff, sum(diff) = 0 AS cancels_out
FROM compared
LEFT JOIN (SELECT brand, code AS detail_item_code, min(other) AS family FROM reached GROUP BY ALL)
    USING (brand, detail_item_code)
WHERE diff <> 0 AND detail_item_code IS NOT NULL GROUP BY ALL"""

TRACE_ITEM_MISMATCHES = f"""
WITH {SIDES_CTE},
signed AS (SELECT *, coalesce(if(in_feed, qty, -qty), 0) AS diff FROM sides),
cells AS (
    SELECT {_ITEM_DAY_KEY}, ticket_id, {total("qty", "in_feed")} AS candidate_qty,
        {total("qty", "NOT in_feed")} AS baseline_qty
    FROM sides GROUP BY ALL),
items AS (SELECT {_ITEM_DAY_KEY}, {total("diff")} AS item_diff FROM signed GROUP BY ALL),
tickets AS (
    SELECT {TICKET_KEY}, CASE WHEN bool_and(in_feed) THEN 'missing_in_warehouse'
        WHEN NOT bool_or(in_feed) THEN 'missing_in_feed'
        WHEN sum(diff) = 0 THEN 'other_code' ELSE 'quantity' END AS cause
    FROM signed GROUP BY ALL)
SELECT * FROM cells JOIN items USING ({_ITEM_DAY_KEY}) JOIN tickets USING ({TICKET_KEY})
WHERE item_diff <> 0 AND candidate_qty <> baseline_qty"""
