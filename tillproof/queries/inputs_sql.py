"""DuckDB reference SQL for the input and item lookup queries."""

from tillproof.queries.common_sql import (
    CURRENT_VERSIONS,
    DEDUPED_LINES_CTE,
    LINES_CTE,
    changed_columns_sql,
    selected_copy_sql,
    latest_per_key_sql,
)

_SHARED_LOOKUP_TABLES = (
    "store_locations",
    "sales_channels",
    "currency_rates",
    "day_parts",
    "hour_ranges",
)


def _row_counts_sql(**tables: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM {relation}"
        for table_name, relation in tables.items()
    )


def _latest_from_copy_sql(table: str, copy_name: str, keys: str) -> str:
    return latest_per_key_sql(
        f"(SELECT * FROM {table} WHERE copy_name = '{copy_name}')", keys, "row_id"
    )


SOURCE_AUDIT = f"""
SELECT *, primary_rows = baseline_rows AS counts_match,
    CASE WHEN counts_match THEN 'primary' ELSE 'baseline' END AS chosen_copy
FROM (SELECT table_name, brand,
        count(*) FILTER (copy_name = 'primary') AS primary_rows,
        count(*) FILTER (copy_name = 'baseline') AS baseline_rows
      FROM (SELECT 'scd_items' AS table_name, brand, copy_name FROM {CURRENT_VERSIONS}
            UNION ALL SELECT 'item_master', brand, copy_name FROM item_master)
      GROUP BY ALL)"""

LOAD_CHECKED_INPUTS = f"""
WITH brands AS (SELECT DISTINCT brand FROM pos_lines)
SELECT brand, table_name, coalesce(primary_rows, 0) AS primary_rows,
    coalesce(baseline_rows, 0) AS baseline_rows, coalesce(chosen_copy, 'primary') AS chosen_copy,
    coalesce(CASE WHEN counts_match THEN primary_rows ELSE baseline_rows END, 0) AS loaded_rows
FROM (SELECT brand, unnest(['scd_items', 'item_master']) AS table_name FROM brands)
LEFT JOIN ({SOURCE_AUDIT}) USING (brand, table_name)
UNION ALL
SELECT brand, table_name, NULL, NULL, NULL, row_count
FROM brands, ({_row_counts_sql(**{name: name for name in _SHARED_LOOKUP_TABLES})})
UNION ALL
SELECT brand, 'pos_lines', NULL, NULL, NULL,
    count(*) FILTER (trans_date BETWEEN '2025-11-01' AND '2025-11-30')
FROM pos_lines GROUP BY brand
UNION ALL
SELECT brand, 'online_orders', NULL, NULL, NULL,
    count(*) FILTER (date_skey BETWEEN 20251101 AND 20251130)
FROM brands LEFT JOIN online_orders USING (brand) GROUP BY brand"""

_UNFILTERED_TABLES = {
    name: name for name in ("pos_lines", "online_orders", *_SHARED_LOOKUP_TABLES)
}

LOADED_ROW_COUNTS = _row_counts_sql(
    **_UNFILTERED_TABLES, scd_items=CURRENT_VERSIONS, item_master="item_master"
)

CHECKED_ROW_COUNTS = _row_counts_sql(
    **_UNFILTERED_TABLES,
    scd_items=selected_copy_sql(CURRENT_VERSIONS),
    item_master=selected_copy_sql("item_master"),
)

BRAND_DAY_SLICE = "SELECT * FROM warehouse_fact WHERE date_skey = 20251115"

WAREHOUSE_ITEM_VERSIONS = f"""
SELECT scd_item_skey, pos_fcode, brand, pos_item_desc
FROM {CURRENT_VERSIONS} WHERE copy_name = 'baseline'"""

WAREHOUSE_ITEM_MASTER = """
SELECT * EXCLUDE (row_id, copy_name) FROM item_master WHERE copy_name = 'baseline'"""

CHOOSE_ITEM_MASTER = f"SELECT * FROM {selected_copy_sql('item_master')}"

CHOOSE_CURRENT_SCD_ITEMS = f"""
SELECT row_id, copy_name, scd_item_skey, pos_fcode, brand, pos_item_desc
FROM {selected_copy_sql(CURRENT_VERSIONS)}"""

CHOOSE_SOURCE = f"""
SELECT 'item_master' AS table_name, row_id, brand, copy_name FROM {selected_copy_sql("item_master")}
UNION ALL SELECT 'scd_items', row_id, brand, copy_name FROM {selected_copy_sql(CURRENT_VERSIONS)}"""

_MASTER_CHANGES = changed_columns_sql(
    "p",
    "b",
    "code_food_mlist",
    "erp_item_code",
    "food_type",
    "item_skey",
    "non_food_type",
    "pos_item_chi_desc",
    "pos_item_desc",
)

ITEM_COPY_CONTENT_DIFF = f"""
SELECT brand, pos_fcode,
    CASE WHEN b.row_id IS NULL THEN 'primary_only' WHEN p.row_id IS NULL THEN 'baseline_only'
        ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN {_MASTER_CHANGES} END AS changed_columns,
    counts_match AS hidden_by_count
FROM {_latest_from_copy_sql("item_master", "primary", "brand, pos_fcode")} p
FULL JOIN {_latest_from_copy_sql("item_master", "baseline", "brand, pos_fcode")} b USING (brand, pos_fcode)
JOIN (SELECT * FROM ({SOURCE_AUDIT}) WHERE table_name = 'item_master') USING (brand)
WHERE pos_fcode IS NOT NULL AND changed_columns IS DISTINCT FROM ''"""

_VERSION_COLUMNS = (
    "pos_fcode",
    "pos_item_desc",
    "current_flag",
    "valid_from",
    "valid_to",
)

SYNC_SCD_ITEMS = f"""
WITH p AS {_latest_from_copy_sql("scd_items", "primary", "brand, scd_item_skey")},
    b AS {_latest_from_copy_sql("scd_items", "baseline", "brand, scd_item_skey")}
SELECT brand, scd_item_skey, b.pos_fcode, b.pos_item_desc, b.current_flag, b.valid_from, b.valid_to,
    CASE WHEN p.row_id IS NULL THEN 'inserted'
        WHEN {changed_columns_sql("p", "b", *_VERSION_COLUMNS)} <> '' THEN 'updated'
        ELSE 'unchanged' END AS sync_action
FROM b LEFT JOIN p USING (brand, scd_item_skey)
UNION ALL
SELECT brand, scd_item_skey, pos_fcode, pos_item_desc, 'N', valid_from, valid_to, 'retired'
FROM p ANTI JOIN b USING (brand, scd_item_skey)"""

ITEM_VERSION_DRIFT = f"""
WITH {LINES_CTE},
sold AS (
    SELECT brand, date_skey, trans_date, item_code,
        count(DISTINCT (ticket_id, ticket_seq, ticket_sub_seq)) AS line_count
    FROM lines WHERE item_code IS NOT NULL GROUP BY ALL)
SELECT s.brand, date_skey, item_code,
    arg_max(scd_item_skey, row_id) FILTER (current_flag = 'Y') AS current_skey,
    arg_max(scd_item_skey, row_id) FILTER (
        coalesce(valid_from <= trans_date, true) AND coalesce(trans_date < valid_to, true)
    ) AS as_of_skey,
    line_count
FROM sold s
JOIN scd_items v ON v.copy_name = 'baseline' AND v.brand = s.brand AND v.pos_fcode = item_code
GROUP BY ALL HAVING current_skey IS DISTINCT FROM as_of_skey"""

SOURCE_FALLBACK_IMPACT = f"""
WITH {DEDUPED_LINES_CTE}
SELECT k.brand, date_skey,
    count(*) FILTER (p.scd_item_skey = b.scd_item_skey) AS same_lines,
    count(*) FILTER (p.scd_item_skey <> b.scd_item_skey) AS different_lines,
    count(*) FILTER (p.row_id IS NOT NULL AND b.row_id IS NULL) AS primary_only_lines,
    count(*) FILTER (p.row_id IS NULL AND b.row_id IS NOT NULL) AS baseline_only_lines,
    count(*) FILTER (p.row_id IS NULL AND b.row_id IS NULL) AS unmatched_lines
FROM kept k
LEFT JOIN {_latest_from_copy_sql(CURRENT_VERSIONS, "primary", "brand, pos_fcode")} p
    ON p.brand = k.brand AND p.pos_fcode = item_code
LEFT JOIN {_latest_from_copy_sql(CURRENT_VERSIONS, "baseline", "brand, pos_fcode")} b
    ON b.brand = k.brand AND b.pos_fcode = item_code
GROUP BY ALL"""
