"""DuckDB reference SQL for the data quality checks on the feed and its lookup tables."""

from tillproof.queries.common_sql import (
    CURRENT_VERSIONS,
    DEDUPED_LINES_CTE,
    LINE_KEY,
    LINES_CTE,
    STORES,
    band_covers_sql,
    parse_date_key_sql,
)


def _rule_violations_sql(rule_name: str, value_column: str, predicate: str) -> str:
    return f"""
    SELECT sync_id, '{rule_name}' AS rule_name, brand, date_skey, {value_column} AS raw_value,
        count(*) AS row_count
    FROM lines WHERE {predicate} GROUP BY ALL"""


QUARANTINE_BAD_LINES = f"""
WITH {DEDUPED_LINES_CTE}
SELECT *, rule_name = 'bad_qty' AND sync_id IN (SELECT sync_id FROM kept) AS fails_day
FROM ({_rule_violations_sql("bad_qty", "raw_qty", "has_bad_qty")}
    UNION ALL {_rule_violations_sql("missing_qty", "raw_qty", "raw_qty IS NULL")}
    UNION ALL {_rule_violations_sql("bad_time", "trans_time", "second_of_day IS NULL")}
    UNION ALL {_rule_violations_sql("missing_item", "item_code", "coalesce(item_code, '') = ''")}
    UNION ALL {_rule_violations_sql("missing_store", "loc_code", "coalesce(loc_code, '') = ''")})"""


def _check_date_keys_sql(**tables: str) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, date_skey, count(*) AS row_count FROM {relation} GROUP BY ALL"
        for name, relation in tables.items()
    )
    return f"""
    SELECT * EXCLUDE (day), day IS NOT NULL AS is_valid, day AS calendar_date,
        strftime(day, '%Y-%m-%d') AS iso_text, isodow(day)::INT AS weekday_no
    FROM (SELECT *, {parse_date_key_sql("date_skey")} AS day FROM ({counts_sql}))"""


CHECK_DATE_KEYS = _check_date_keys_sql(
    **{
        name: name
        for name in ("warehouse_fact", "online_orders", "summary_log", "item_diff_log")
    }
)

FEED_DATE_KEYS = f"WITH {LINES_CTE} {_check_date_keys_sql(pos_lines='lines')}"

FEED_COLUMN_PROFILE = """
SELECT brand, strftime(trans_date, '%Y%m%d')::INT AS date_skey, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM pos_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    item_code, qty, currency_code, trans_time, loc_code, org_sales_channel_code, vip_no, cashr,
    d_code, remark))
GROUP BY ALL"""


def _key_conflicts_sql(
    table_name: str, id_column: str, keys: str, relation: str | None = None
) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""
    SELECT '{table_name}' AS table_name, concat_ws('|', {keys}) AS key_text, count(*) AS row_count,
        max({id_column}) AS winning_id
    FROM {relation or table_name} WHERE {keys_not_null} GROUP BY {keys} HAVING count(*) > 1"""


LOOKUP_KEY_CONFLICTS = f"""
{_key_conflicts_sql("online_orders", "update_id", "brand, date_skey, ticket_id")}
UNION ALL {_key_conflicts_sql("store_locations", "loc_skey", "loc_code")}
UNION ALL {_key_conflicts_sql("sales_channels", "channel_skey", "org_sales_channel_code")}
UNION ALL {_key_conflicts_sql("currency_rates", "rate_skey", "currency_code, month_key")}
UNION ALL {_key_conflicts_sql("item_master", "row_id", "copy_name, brand, pos_fcode")}
UNION ALL {_key_conflicts_sql("scd_items", "row_id", "copy_name, brand, pos_fcode", CURRENT_VERSIONS)}"""


def _lookup_misses_sql(
    lookup_name: str, code_column: str, lookup_table: str, match_expr: str
) -> str:
    return f"""
    SELECT '{lookup_name}' AS lookup_name, brand, {code_column} AS missed_code, count(*) AS line_count,
        min(trans_date) AS first_date, max(trans_date) AS last_date
    FROM lines l WHERE NOT EXISTS (SELECT 1 FROM {lookup_table} WHERE {match_expr} = l.{code_column}) GROUP BY ALL"""


_MONTHLY_RATE_MATCH = "month_key = l.date_skey // 100 AND currency_code"

LOOKUP_MISS_REPORT = f"""
WITH {LINES_CTE}
{_lookup_misses_sql("store", "loc_code", "store_locations", "loc_code")}
UNION ALL {_lookup_misses_sql("channel", "org_sales_channel_code", "sales_channels", "org_sales_channel_code")}
UNION ALL {_lookup_misses_sql("currency", "currency_code", "currency_rates", _MONTHLY_RATE_MATCH)}
UNION ALL {_lookup_misses_sql("item", "item_code", "item_master", "brand = l.brand AND pos_fcode")}"""

TIME_BAND_COVERAGE = f"""
WITH {LINES_CTE},
bands AS (
    SELECT weekday_no, start_sec, end_sec FROM day_parts WHERE weekday_no > 0
    UNION ALL SELECT 0, start_sec, end_sec FROM hour_ranges),
seconds AS (
    SELECT weekday_no, second_of_day, count(*) FILTER ({band_covers_sql("b", "second_of_day")}) AS band_count
    FROM (SELECT * FROM range(8) w(weekday_no), range(86400) s(second_of_day))
    LEFT JOIN bands b USING (weekday_no) GROUP BY ALL),
traffic AS (
    SELECT weekday_no, second_of_day, count(*) AS n FROM lines GROUP BY ALL
    UNION ALL SELECT 0, second_of_day, count(*) FROM lines GROUP BY second_of_day)
SELECT CASE weekday_no WHEN 0 THEN 'hour_ranges' ELSE 'day_parts' END AS table_name,
    weekday_no::INT AS weekday_no, min(second_of_day)::INT AS start_sec,
    max(second_of_day)::INT + 1 AS end_sec, band_count, coalesce(sum(n), 0)::BIGINT AS line_count
FROM (SELECT *, second_of_day - row_number() OVER (
            PARTITION BY weekday_no, band_count ORDER BY second_of_day) AS stretch
      FROM seconds LEFT JOIN traffic USING (weekday_no, second_of_day) WHERE band_count <> 1)
GROUP BY weekday_no, band_count, stretch"""

LATE_ARRIVAL_PROFILE = f"""
WITH {LINES_CTE},
firsts AS (
    SELECT *, greatest(received_at::DATE - trans_date, 0)::INT AS lag_days FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY {LINE_KEY}, item_code ORDER BY received_at, sync_id) = 1)
SELECT brand, loc_code, lag_days, count(*) AS line_count, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY brand, loc_code ORDER BY lag_days)
        AS cumulative_share FROM firsts)
GROUP BY ALL"""

SILENT_STORE_DAYS = f"""
WITH {LINES_CTE},
expected AS (
    SELECT loc_code, strftime(day, '%Y%m%d')::INT AS date_skey, brand, store_name
    FROM {STORES}, generate_series(DATE '2025-10-20', DATE '2025-12-02', INTERVAL 1 DAY) days(day)
    WHERE loc_code IS NOT NULL
        AND coalesce(day >= open_date, true) AND coalesce(day <= close_date, true))
SELECT expected.*, coalesce(f.n, 0) AS feed_rows, coalesce(w.n, 0) AS warehouse_rows,
    CASE WHEN f.n IS NOT NULL THEN 'missing_in_warehouse'
        WHEN w.n IS NOT NULL THEN 'missing_in_feed' ELSE 'silent_on_both' END AS finding
FROM expected
LEFT JOIN (SELECT loc_code, date_skey, count(*) AS n FROM lines GROUP BY ALL) f
    USING (loc_code, date_skey)
LEFT JOIN (SELECT loc_code, date_skey, count(*) AS n FROM warehouse_fact GROUP BY ALL) w
    USING (loc_code, date_skey)
WHERE f.n IS NULL OR w.n IS NULL"""

RECEIPT_NUMBER_GAPS = """
SELECT till_id, ticket_no + 1 AS gap_start, next_no - 1 AS gap_end,
    next_no::BIGINT - ticket_no - 1 AS missing_count, date_before, date_after
FROM (SELECT till_id, ticket_no, max(trans_date) AS date_before,
        lead(ticket_no) OVER numbers AS next_no, lead(min(trans_date)) OVER numbers AS date_after
      FROM pos_lines WHERE till_id IS NOT NULL AND ticket_no IS NOT NULL
      GROUP BY till_id, ticket_no
      WINDOW numbers AS (PARTITION BY till_id ORDER BY ticket_no))
WHERE next_no::BIGINT - ticket_no > 1"""

DAILY_STORE_TICKETS = """
SELECT brand, loc_code, strftime(trans_date, '%Y%m%d')::INT AS date_skey,
    isodow(trans_date) AS weekday_no, count(DISTINCT ticket_id) AS ticket_count
FROM pos_lines WHERE loc_code IS NOT NULL GROUP BY ALL"""

STORE_VOLUME_ANOMALIES = f"""
WITH days AS ({DAILY_STORE_TICKETS})
SELECT *, CASE WHEN peer_days < 3 THEN 'unknown' WHEN ticket_count < peer_median / 2 THEN 'low'
    WHEN ticket_count > peer_median * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (SELECT d.brand, d.loc_code, d.date_skey, d.ticket_count, count(p.date_skey) AS peer_days,
        median(p.ticket_count)::DOUBLE AS peer_median
      FROM days d
      LEFT JOIN days p ON p.brand = d.brand AND p.loc_code = d.loc_code
          AND p.weekday_no = d.weekday_no AND p.date_skey <> d.date_skey
      GROUP BY ALL)"""
