"""Shared DuckDB SQL fragments for the reference queries.

The reference SQL defines each query's expected result and favors clarity over scalability. It
expects every input table to be registered as a view with the same name.
"""

QTY_PATTERN = "'-?[0-9]{1,9}([.][0-9]{1,4})?'"
TIME_PATTERN = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"

TICKET_KEY = "brand, date_skey, ticket_id"
LINE_KEY = f"{TICKET_KEY}, ticket_seq, ticket_sub_seq"

LINES_CTE = f"""lines AS (
    SELECT * EXCLUDE (qty),
        qty AS raw_qty,
        CASE WHEN regexp_full_match(qty, {QTY_PATTERN}) THEN qty::DECIMAL(18,4) END AS qty,
        coalesce(NOT regexp_full_match(qty, {QTY_PATTERN}), false) AS has_bad_qty,
        strftime(trans_date, '%Y%m%d')::INT AS date_skey,
        item_code AS detail_item_code,
        isodow(trans_date)::INT AS weekday_no,
        CASE WHEN regexp_full_match(trans_time, {TIME_PATTERN})
            THEN epoch(trans_time::TIME)::INT END AS second_of_day
    FROM pos_lines)"""


def deduplicate_lines_sql(lines: str) -> str:
    """Return a query that deduplicates by line key and item, keeping the lowest ``sync_id``."""
    return f"""
    SELECT * FROM {lines}
    QUALIFY row_number() OVER (PARTITION BY {LINE_KEY}, item_code ORDER BY sync_id) = 1"""


def compare_items_sql(deduped_lines: str, warehouse: str = "warehouse_fact") -> str:
    """Return a query that compares candidate and baseline totals per item and day."""
    return f"""
    SELECT brand, date_skey, detail_item_code,
        CASE WHEN c.n IS NULL THEN 'baseline_only' WHEN b.n IS NULL THEN 'candidate_only'
            ELSE 'both' END AS presence,
        b.qty::DECIMAL(28,4) AS baseline_qty,
        c.qty::DECIMAL(28,4) AS candidate_qty,
        (coalesce(c.qty, 0) - coalesce(b.qty, 0))::DECIMAL(28,4) AS diff,
        {status("diff")} AS status
    FROM (SELECT brand, date_skey, detail_item_code, count(*) AS n, coalesce(sum(qty), 0) AS qty
          FROM {deduped_lines} GROUP BY ALL) c
    FULL JOIN (SELECT brand, date_skey, detail_item_code, count(*) AS n, sum(qty) AS qty
               FROM {warehouse} GROUP BY ALL) b USING (brand, date_skey, detail_item_code)"""


def status(difference: str) -> str:
    """Return an expression that is 'match' for a zero difference and 'mismatch' otherwise."""
    return f"CASE WHEN {difference} = 0 THEN 'match' ELSE 'mismatch' END"


def total(value: str, condition: str = "true") -> str:
    """Return an expression for an exact conditional sum, defaulting to 0 if there are no values."""
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(28,4)"


def percent(numerator: str, denominator: str) -> str:
    """Return a percentage expression that is 0 unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE * 100 / ({denominator}) ELSE 0 END"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return a percentage expression rounded half-even to two decimals using integer arithmetic."""
    quotient = f"({numerator} * 10000 // {denominator})"
    twice_remainder = f"2 * ({numerator} * 10000 % {denominator})"
    should_round_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"(CASE WHEN {denominator} > 0 THEN ({quotient} + ({should_round_up})::INT) * 0.01 ELSE 0 END)::DECIMAL(18,2)"


def parse_date_key_sql(key: str) -> str:
    """Return an expression that parses a yyyyMMdd key to a date, or null if it is invalid."""
    return (
        f"CASE WHEN {key} BETWEEN 10000000 AND 99999999 "
        f"THEN try_strptime({key}::VARCHAR, '%Y%m%d')::DATE END"
    )


def latest_per_key_sql(table: str, keys: str, row_id: str) -> str:
    """Return a subquery that selects the row with the highest ID for each key."""
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {row_id} DESC) = 1)"""


def selected_copy_sql(items: str) -> str:
    """Return a subquery for one copy per brand: primary if the row counts match, else baseline."""
    return f"""(SELECT * FROM {items} QUALIFY copy_name = CASE
        WHEN count(*) FILTER (copy_name = 'primary') OVER (PARTITION BY brand)
           = count(*) FILTER (copy_name = 'baseline') OVER (PARTITION BY brand)
        THEN 'primary' ELSE 'baseline' END)"""


def band_covers_sql(band: str, second: str) -> str:
    """Return a predicate that checks whether a time band contains a second of the day."""
    at_or_after_start = f"{second} >= {band}.start_sec"
    before_end = f"{second} < {band}.end_sec"
    return f"""CASE WHEN {band}.start_sec > {band}.end_sec THEN {at_or_after_start} OR {before_end}
        ELSE {at_or_after_start} AND {before_end} END"""


def changed_columns_sql(left: str, right: str, *columns: str) -> str:
    """Return an expression that lists the columns whose values differ between two rows."""
    diff_exprs = (
        f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END"
        for c in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def same_line_sql(left: str, right: str) -> str:
    """Return a null-safe join condition on the line key and item code."""
    join_keys = (*LINE_KEY.split(", "), "detail_item_code")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


DEDUPED_LINES_CTE = f"{LINES_CTE}, kept AS ({deduplicate_lines_sql('lines')})"

COMPARED_CTE = f"{DEDUPED_LINES_CTE}, compared AS ({compare_items_sql('kept')})"

DAY_ITEMS_CTE = f"""{COMPARED_CTE}, day_items AS (
    SELECT brand, date_skey,
        count(*) FILTER (presence <> 'candidate_only') AS baseline_items,
        count(*) FILTER (presence <> 'baseline_only') AS candidate_items,
        count(*) FILTER (diff <> 0) AS diff_item_count
    FROM compared GROUP BY ALL)"""

SIDES_CTE = f"""{DEDUPED_LINES_CTE}, sides AS (
    SELECT *, true AS in_feed FROM kept
    UNION ALL BY NAME SELECT *, false AS in_feed FROM warehouse_fact)"""

CURRENT_VERSIONS = "(SELECT * FROM scd_items WHERE current_flag = 'Y')"
STORES = latest_per_key_sql("store_locations", "loc_code", "loc_skey")
CHANNELS = latest_per_key_sql(
    "sales_channels", "org_sales_channel_code", "channel_skey"
)

JOIN_RATE = f"""LEFT JOIN {latest_per_key_sql("currency_rates", "currency_code, month_key", "rate_skey")} r
    ON r.currency_code = l.currency_code AND r.month_key = l.date_skey // 100"""

DAY_PARTS = f"""(
    SELECT t.*, day_part_no, day_part_desc
    FROM (SELECT DISTINCT weekday_no, second_of_day FROM lines) t
    JOIN day_parts b ON b.weekday_no = t.weekday_no AND {band_covers_sql("b", "second_of_day")}
    QUALIFY row_number() OVER (
        PARTITION BY t.weekday_no, second_of_day ORDER BY day_part_skey DESC) = 1)"""
