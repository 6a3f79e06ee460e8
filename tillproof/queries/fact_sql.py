"""DuckDB reference SQL for the sales fact queries."""

from tillproof.queries.common_sql import (
    CHANNELS,
    CURRENT_VERSIONS,
    DAY_ITEMS_CTE,
    DAY_PARTS,
    JOIN_RATE,
    DEDUPED_LINES_CTE,
    LINE_KEY,
    LINES_CTE,
    STORES,
    TICKET_KEY,
    selected_copy_sql,
    band_covers_sql,
    deduplicate_lines_sql,
    latest_per_key_sql,
    same_line_sql,
    total,
)

_LATEST_ITEM_MASTER = latest_per_key_sql(
    selected_copy_sql("item_master"), "brand, pos_fcode", "row_id"
)
_LATEST_ITEM_VERSIONS = latest_per_key_sql(
    selected_copy_sql(CURRENT_VERSIONS), "brand, pos_fcode", "row_id"
)
_HOUR_RANGES = f"""(
    SELECT second_of_day, max(hour_range_skey) AS hour_range_skey
    FROM (SELECT DISTINCT second_of_day FROM lines)
    JOIN hour_ranges b ON {band_covers_sql("b", "second_of_day")} GROUP BY ALL)"""


def _convert_currency_sql(amount: str) -> str:
    return f"round(({amount})::DECIMAL(26,4) * rate, 4)::DECIMAL(18,4)"


_ENRICHED = f"""{LINES_CTE},
placed AS (
    SELECT *, first_value(item_code) OVER parent_first AS main_item_code,
        sync_id = first_value(sync_id) OVER parent_first AS is_parent,
        count(DISTINCT ticket_sub_seq) OVER (PARTITION BY {TICKET_KEY}, ticket_seq) > 1 AS in_combo,
        count(*) OVER (PARTITION BY {LINE_KEY}) AS key_rows
    FROM lines
    WINDOW parent_first AS (PARTITION BY {TICKET_KEY}, ticket_seq ORDER BY ticket_sub_seq, sync_id)),
enriched AS (
    SELECT l.*, key_rows > 1 AS is_duplicate,
        concat_ws('|', l.brand, l.date_skey, l.ticket_id) AS uniqu_ticket_number,
        concat_ws('|', uniqu_ticket_number, ticket_seq, ticket_sub_seq) AS item_sales_bkey,
        day_part_no, day_part_desc, hour_range_skey,
        loc_skey, store_name, store_chi_name, open_date, close_date,
        sales_channel_code, sales_channel_desc, order_no, olo_order_mode_desc, is_advance_order,
        mm.item_skey AS main_item_skey, dm.item_skey AS detail_item_skey, dv.scd_item_skey,
        mm.pos_item_desc AS main_master_desc, dm.pos_item_desc AS detail_master_desc,
        mv.pos_item_desc AS main_version_desc, dv.pos_item_desc AS detail_version_desc,
        dm.food_type, dm.non_food_type, rate,
        {_convert_currency_sql("orig_sales_amt")} AS orig_sales_amt_hkd,
        {_convert_currency_sql("coalesce(disc_amt, 0)")} AS disc_amt_hkd,
        {_convert_currency_sql("cost_amt")} AS cost_hkd,
        (orig_sales_amt_hkd - disc_amt_hkd)::DECIMAL(18,4) AS net_sales_amt_hkd,
        (net_sales_amt_hkd - cost_hkd)::DECIMAL(18,4) AS gross_profit_amt_hkd
    FROM placed l
    LEFT JOIN {latest_per_key_sql("online_orders", TICKET_KEY, "update_id")} USING ({TICKET_KEY})
    LEFT JOIN {DAY_PARTS} USING (weekday_no, second_of_day)
    LEFT JOIN {_HOUR_RANGES} USING (second_of_day)
    LEFT JOIN {STORES} USING (loc_code)
    LEFT JOIN {CHANNELS} USING (org_sales_channel_code)
    LEFT JOIN {_LATEST_ITEM_MASTER} mm ON mm.brand = l.brand AND mm.pos_fcode = main_item_code
    LEFT JOIN {_LATEST_ITEM_MASTER} dm ON dm.brand = l.brand AND dm.pos_fcode = item_code
    LEFT JOIN {_LATEST_ITEM_VERSIONS} mv ON mv.brand = l.brand AND mv.pos_fcode = main_item_code
    LEFT JOIN {_LATEST_ITEM_VERSIONS} dv ON dv.brand = l.brand AND dv.pos_fcode = item_code
    {JOIN_RATE})"""


def _select_enriched_sql(columns: str) -> str:
    return f"WITH {_ENRICHED} SELECT sync_id, {columns} FROM enriched"


def _parent_measure_sql(measure: str) -> str:
    return f"CASE WHEN is_parent THEN {measure} ELSE 0 END"


BUILD_SALES_FACT = f"""
WITH {_ENRICHED}
SELECT sync_id, {LINE_KEY}, main_item_code, detail_item_code, qty, is_duplicate, loc_skey,
    sales_channel_code, day_part_no, hour_range_skey, olo_order_mode_desc, main_item_skey,
    detail_item_skey, scd_item_skey, net_sales_amt_hkd
FROM ({deduplicate_lines_sql("enriched")})"""

PUBLISH_VALIDATED_DAYS = f"""
WITH {DAY_ITEMS_CTE},
converted AS (
    SELECT l.*, round(orig_sales_amt::DECIMAL(26,4) * rate, 4) AS sales,
        round(coalesce(disc_amt, 0)::DECIMAL(26,4) * rate, 4) AS discount,
        round(cost_amt::DECIMAL(26,4) * rate, 4) AS costs,
        greatest(abs(sales), abs(discount), abs(costs), abs(sales - discount),
            abs(sales - discount - costs)) >= 100000000000000 AS is_too_large
    FROM kept l {JOIN_RATE}),
days AS (
    SELECT brand, date_skey, count(*) AS n, {total("qty")} AS qty,
        count(*) FILTER (has_bad_qty) AS bad_qty_lines,
        count(*) FILTER (is_too_large) AS bad_amount_lines
    FROM converted GROUP BY ALL)
SELECT brand, date_skey, bad_qty_lines, bad_amount_lines, diff_item_count,
    CASE WHEN bad_qty_lines > 0 THEN 'bad_qty' WHEN bad_amount_lines > 0 THEN 'bad_amount'
        WHEN diff_item_count > 0 THEN 'mismatch' ELSE 'published' END AS outcome,
    if(outcome = 'published', n, 0) AS published_rows,
    if(outcome = 'published', qty, 0) AS published_qty
FROM days JOIN day_items USING (brand, date_skey)"""

UPSERT_SALES_FACT = f"""
WITH {LINES_CTE},
batched AS (
    SELECT *, CASE WHEN received_at < '2025-11-01' THEN 1 WHEN received_at < '2025-11-15' THEN 2
        WHEN received_at < '2025-11-29' THEN 3 ELSE 4 END AS batch
    FROM lines)
SELECT sync_id, {LINE_KEY}, detail_item_code, qty, orig_sales_amt,
    min(batch) OVER (PARTITION BY {LINE_KEY}, item_code) AS inserted_batch, batch AS updated_batch
FROM batched
QUALIFY row_number() OVER (PARTITION BY {LINE_KEY}, item_code ORDER BY sync_id) = 1"""

ITEM_PROBE = f"""
WITH {DEDUPED_LINES_CTE}
SELECT sync_id, {LINE_KEY}, detail_item_code, qty FROM kept WHERE item_code = 'DK100R'"""

NUMERIC_QUANTITY = (
    f"WITH {LINES_CTE} SELECT sync_id, raw_qty, qty, has_bad_qty FROM lines"
)

_DAY_PART_COLUMNS = "weekday_no, second_of_day, day_part_no, day_part_desc"
_STORE_COLUMNS = "loc_code, loc_skey, store_name, store_chi_name"
_CHANNEL_COLUMNS = "org_sales_channel_code, sales_channel_code, sales_channel_desc"
_MEASURE_COLUMNS = """rate, orig_sales_amt_hkd, disc_amt_hkd, cost_hkd, net_sales_amt_hkd,
    gross_profit_amt_hkd"""

DERIVE_LINE_KEYS = _select_enriched_sql(
    "date_skey, uniqu_ticket_number, item_sales_bkey"
)
DERIVE_ITEM_ROLES = _select_enriched_sql(
    "main_item_code, detail_item_code, is_parent, in_combo"
)
DERIVE_KEYS_AND_ROLES = _select_enriched_sql(
    f"{LINE_KEY}, uniqu_ticket_number, item_sales_bkey, main_item_code, detail_item_code, is_parent"
)
DAY_PART_LOOKUP = _select_enriched_sql(_DAY_PART_COLUMNS)
HOUR_RANGE_LOOKUP = _select_enriched_sql("trans_time, hour_range_skey")
ASSIGN_TIME_BANDS = _select_enriched_sql(f"{_DAY_PART_COLUMNS}, hour_range_skey")
LOCATION_LOOKUP = _select_enriched_sql(_STORE_COLUMNS)
CHANNEL_LOOKUP = _select_enriched_sql(_CHANNEL_COLUMNS)
ENRICH_STORE_CHANNEL = _select_enriched_sql(f"{_STORE_COLUMNS}, {_CHANNEL_COLUMNS}")
ITEM_MASTER_LOOKUP = _select_enriched_sql("""
    main_item_code, main_item_skey, main_master_desc AS main_item_desc,
    detail_item_code, detail_item_skey, detail_master_desc AS detail_item_desc,
    food_type, non_food_type""")
SCD_ITEM_LOOKUP = _select_enriched_sql(
    "scd_item_skey, main_version_desc, detail_version_desc"
)
ENRICH_ITEM_ROLES = _select_enriched_sql("""
    brand, main_item_code, main_item_skey,
    coalesce(main_master_desc, main_version_desc) AS main_item_desc,
    detail_item_code, detail_item_skey,
    coalesce(detail_master_desc, detail_version_desc) AS detail_item_desc,
    scd_item_skey, food_type, non_food_type""")
ATTACH_ONLINE_ORDERS = _select_enriched_sql(
    f"{TICKET_KEY}, order_no, olo_order_mode_desc, is_advance_order"
)
CURRENCY_LOOKUP = _select_enriched_sql("currency_code, rate")
CONVERT_LINE_MEASURES = _select_enriched_sql(
    f"{_MEASURE_COLUMNS}, {_parent_measure_sql('net_sales_amt_hkd')} AS main_item_net_sales_amt_hkd"
)
DERIVE_MEASURES = _select_enriched_sql(f"""{_MEASURE_COLUMNS},
    {_parent_measure_sql("orig_sales_amt_hkd")} AS main_item_sales_amt_hkd,
    {_parent_measure_sql("cost_hkd")} AS main_item_cost_hkd,
    {_parent_measure_sql("disc_amt_hkd")} AS main_item_disc_amt_hkd,
    {_parent_measure_sql("net_sales_amt_hkd")} AS main_item_net_sales_amt_hkd,
    {_parent_measure_sql("gross_profit_amt_hkd")} AS main_item_gross_profit_amt_hkd,
    {_parent_measure_sql("qty")} AS main_item_qty""")
SPLIT_DUPLICATES = _select_enriched_sql(
    f"{LINE_KEY}, item_code, key_rows, is_duplicate"
)


def _allocation_sql(amount: str) -> str:
    """Build a subquery for each duplicate's ratio and allocation, using integer units of 0.0001."""
    return f"""(
    SELECT {LINE_KEY}, copy_no, part::DOUBLE / whole::DOUBLE AS ratio,
        CASE WHEN copy_no > 1 THEN share
            ELSE first_units + share - sum(share) OVER (PARTITION BY {LINE_KEY})
        END::DECIMAL(24,0) * 0.0001 AS allocated
    FROM (
        SELECT *, CASE WHEN all_units = 0 THEN 1 ELSE units END AS part,
            CASE WHEN all_units = 0 THEN key_rows ELSE all_units END AS whole,
            sign(first_units * part) * sign(whole) * (abs(first_units * part) // abs(whole)
                + (2 * (abs(first_units * part) % abs(whole)) >= abs(whole))::INT) AS share
        FROM (
            SELECT *, sum(units) OVER (PARTITION BY {LINE_KEY}) AS all_units,
                first_value(units) OVER (PARTITION BY {LINE_KEY} ORDER BY copy_no) AS first_units
            FROM (SELECT *, (coalesce({amount}, 0)::DECIMAL(28,4) * 10000)::HUGEINT AS units
                  FROM copies WHERE key_rows > 1))))"""


_ALLOCATED = f"""{LINES_CTE},
copies AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY {LINE_KEY}) AS key_rows,
        row_number() OVER (PARTITION BY {LINE_KEY} ORDER BY sync_id) AS copy_no
    FROM lines),
allocated AS (
    SELECT {LINE_KEY}, copy_no, sync_id, item_code,
        s.ratio AS ratio_amount, d.ratio AS ratio_discount,
        s.allocated::DECIMAL(18,4) AS allocated_sales_amt,
        d.allocated::DECIMAL(18,4) AS allocated_disc_amt
    FROM copies
    JOIN {_allocation_sql("orig_sales_amt")} s USING ({LINE_KEY}, copy_no)
    JOIN {_allocation_sql("disc_amt")} d USING ({LINE_KEY}, copy_no))"""


def _sum_on_first_copy_sql(expr: str) -> str:
    partition_clause = f"PARTITION BY {LINE_KEY}, item_code"
    return f"CASE WHEN is_surplus THEN 0 ELSE sum({expr}) OVER ({partition_clause}) END"


_FINALIZED = f"""{_ALLOCATED},
finalized AS (
    SELECT sync_id, true AS is_duplicate,
        {_sum_on_first_copy_sql("ratio_amount")} AS ratio_amount,
        {_sum_on_first_copy_sql("ratio_discount")} AS ratio_discount,
        {_sum_on_first_copy_sql("allocated_sales_amt")}::DECIMAL(18,4) AS detail_item_orig_sales_amt,
        {_sum_on_first_copy_sql("allocated_sales_amt - allocated_disc_amt")}::DECIMAL(18,4)
            AS detail_item_sales_amt,
        is_surplus
    FROM (SELECT *, row_number() OVER (PARTITION BY {LINE_KEY}, item_code ORDER BY copy_no) > 1
            AS is_surplus FROM allocated))"""

DUPLICATE_RATIOS = f"""
WITH {_ALLOCATED} SELECT sync_id, {LINE_KEY}, ratio_amount, ratio_discount FROM allocated"""

ALLOCATE_DUPLICATES = f"WITH {_ALLOCATED} SELECT * EXCLUDE (item_code) FROM allocated"

FINALIZE_DUPLICATES = (
    f"WITH {_FINALIZED} SELECT * EXCLUDE (is_duplicate) FROM finalized"
)

MERGE_BRANCHES = f"""
WITH {_FINALIZED}
SELECT * FROM finalized
UNION ALL
SELECT sync_id, false, 1, 1, orig_sales_amt,
    (orig_sales_amt - coalesce(disc_amt, 0))::DECIMAL(18,4), false
FROM copies WHERE key_rows = 1"""

DEDUPE_BY_SEQUENCE = f"""
WITH {DEDUPED_LINES_CTE}
SELECT k.sync_id, k.brand, k.date_skey, k.ticket_id, k.ticket_seq, k.ticket_sub_seq,
    k.detail_item_code, k.qty, k.orig_sales_amt, count(*) - 1 AS dropped_rows,
    bool_or(l.qty IS DISTINCT FROM k.qty OR l.orig_sales_amt IS DISTINCT FROM k.orig_sales_amt
        OR l.disc_amt IS DISTINCT FROM k.disc_amt) AS has_conflict
FROM kept k JOIN lines l ON {same_line_sql("k", "l")}
GROUP BY ALL"""
