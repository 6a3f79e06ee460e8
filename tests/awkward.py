"""Small input tables that cover edge cases and data quality problems.

All values are synthetic, and the malformed ones are intentional. Values are sampled from short
lists, so duplicate keys are common and every nullable column contains some nulls.
"""

from datetime import date
from pathlib import Path
from random import Random

from tests.rows import at, write_tables
from tillproof.schemas import STAGE_COUNTS
from tillproof.scope import day_key, parse_day

# Row count of the one skewed line key, a third of the feed. All other groups are much smaller.
HOT_KEY_ROWS = 600

BRANDS = ["B", "B", "B", "b", "", "少/冰 "]
DAYS = [
    20251025,
    20251031,
    20251101,
    20251102,
    20251108,
    20251110,
    20251115,
    20251122,
    20251129,
]
CODES = [
    "A",
    "a",
    " A",
    "B",
    "C",
    "D",
    "DK100R",
    "",
    None,
    'x,"y"\r\n',
    "é",
    "é",
    "😀",
    "ｚ",
]
STORES = ["S1", "S1", "S2", "s1", "S9", "", None]
CHANNELS = ["20", "020", "K", "", None]
AMOUNTS = ["0", "10", "10", "-10", "0.0001", "33.3333", "-0.005", "7.5", None]
GOOD_QTY = ["1", "2", "2.000", "-1", "0", "0.735", "-0", "007", None]
BAD_QTY = [
    "",
    "1\n",
    " 1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "２",
    "1.00001",
    "1234567890",
    "NaN",
]
TIMES = [
    "00:00:00",
    "01:30:00",
    "05:59:59",
    "06:00:00",
    "12:00:00",
    "12:00:01",
    "23:59:59",
]
BAD_TIMES = ["24:00:00", "9:05:00", "12:00:00\n", "12:60:00", "", None]
SECONDS = [-5, 0, 5400, 21600, 43200, 43201, 86399, 86400, 90000]
LOG_DAYS = [20241230, 20241231, 20250101, 20250102, 20250103, 20250105, 20251018]
INVALID_DAYS = [0, -20251101, 2025111, 20251131, 20250229, 99999999]
DATES = [
    None,
    date(2023, 6, 1),
    date(2025, 11, 1),
    date(2025, 11, 15),
    date(2026, 1, 1),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge case tables to a directory and return its path."""
    random = Random(seed)
    feed = _generate_feed(random)
    return write_tables(
        output_dir,
        pos_lines=feed,
        warehouse_fact=_generate_warehouse(random, feed),
        online_orders=_generate_orders(random, feed),
        **_generate_logs(random),
        **_generate_shared_lookups(random),
        **_generate_item_lookups(random),
    )


def _random_rows(random, n_rows, id_column=None, **choices):
    """Generate rows by sampling each column from its choices, with an optional unique ID column."""
    rows = [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(n_rows)
    ]
    if id_column:
        for row, row_id in zip(rows, random.sample(range(1, n_rows + 1), n_rows)):
            row[id_column] = row_id
    return rows


def _with_duplicates(random, rows):
    all_rows = rows + random.choices(rows, k=len(rows) // 10)
    random.shuffle(all_rows)
    return all_rows


def _generate_feed(random):
    rows = _random_rows(
        random,
        1_400,
        "sync_id",
        brand=BRANDS,
        trans_date=[parse_day(day) for day in DAYS],
        ticket_id=range(4),
        ticket_seq=(1, 2),
        ticket_sub_seq=(-1, 0, 0, 1),
        item_code=CODES,
        qty=GOOD_QTY,
        orig_sales_amt=AMOUNTS,
        disc_amt=AMOUNTS,
        cost_amt=AMOUNTS,
        currency_code=("HKD", "MOP", "mop", None),
        trans_time=TIMES * 3 + BAD_TIMES,
        loc_code=STORES,
        org_sales_channel_code=CHANNELS,
        till_id=(1, 2, None),
        ticket_no=(
            -(2**31),
            -1,
            0,
            1,
            3,
            65_534,
            65_535,
            65_536,
            131_073,
            2**31 - 1,
            None,
        ),
        vip_no=("V1", " ", None),
        d_code=("COMP", None),
        remark=("", "  ", "\t", "😀" * 3_000, None),
    )
    for row in rows:
        day = day_key(row["trans_date"])
        row["ticket_id"] += 3 * DAYS.index(day)
        if random.random() < 0.1:
            row["xref"] = row["ticket_id"] + random.choice([-1] * 6 + [-9, 0, 2])
        row["received_at"] = at(day, random.choice([-1, 0, 13, 13.5, 27.99, 28, 170]))
        if day in (20251102, 20251110) and random.random() < 0.1:
            row["qty"] = random.choice(BAD_QTY)

    hot_rows = rows[: HOT_KEY_ROWS // 2]
    for row in hot_rows:
        row.update(brand="B", trans_date=date(2025, 11, 15), ticket_id=19, ticket_seq=1)
        row.update(ticket_sub_seq=0, qty=random.choice(GOOD_QTY))
    return _with_duplicates(random, rows) + [hot_rows[0]] * len(hot_rows)


def _generate_warehouse(random, feed):
    """Derive warehouse rows from the feed, dropping some and corrupting one value in others."""
    copied_columns = (
        "ticket_id",
        "brand",
        "ticket_seq",
        "ticket_sub_seq",
        "orig_sales_amt",
        "disc_amt",
    )
    corrupt_values = {
        "detail_item_code": CODES,
        "qty": GOOD_QTY,
        "disc_amt": AMOUNTS,
        "loc_code": STORES,
        "org_sales_channel_code": CHANNELS,
        "brand": ["W"],
    }
    date_overrides = {1: INVALID_DAYS[3], 4: 20251101, 25: 20251130}
    rows = []
    for line in {line["sync_id"]: line for line in feed}.values():
        if line["ticket_id"] == 7 or random.random() < 0.05:
            continue
        row = {
            name: line[name]
            for name in (*copied_columns, "loc_code", "org_sales_channel_code")
        }
        row["date_skey"] = date_overrides.get(
            line["ticket_id"], day_key(line["trans_date"])
        )
        row["detail_item_code"] = line["item_code"]
        row["qty"] = line["qty"] if line["qty"] in GOOD_QTY else None
        if random.random() < 0.3:
            name = random.choice(list(corrupt_values))
            row[name] = random.choice(corrupt_values[name])
        rows.append(row)
    invalid_date_rows = [
        {**rows[0], "ticket_id": 99, "date_skey": day} for day in INVALID_DAYS
    ]
    return _with_duplicates(random, rows + invalid_date_rows)


def _generate_orders(random, feed):
    rows = _random_rows(
        random,
        240,
        "update_id",
        order_no=[f"W{number}" for number in range(40)],
        olo_order_mode_desc=("Delivery", "Pick-up", None),
        is_advance_order=("Y", "n", None),
        order_status=("completed", "completed", "Completed", "placed", None),
        order_amt=AMOUNTS,
    )
    for row, line in zip(rows, random.choices(feed, k=len(rows))):
        day = day_key(line["trans_date"])
        row["brand"] = line["brand"]
        row["date_skey"] = random.choice([day] * 40 + INVALID_DAYS)
        row["ticket_id"] = random.choice([line["ticket_id"]] * 6 + [None, 1_000])
        row["updated_at"] = at(day, random.choice([-25, -11, 4, 37, 37.25, 52, 300]))
    return _with_duplicates(random, rows)


def _generate_logs(random):
    runs = _random_rows(
        random, 90, "run_id", brand=BRANDS, date_skey=LOG_DAYS * 3 + INVALID_DAYS[:-1]
    )
    hot_run = {"run_id": 1_000, "brand": "B", "date_skey": LOG_DAYS[-1]}
    item_diffs, summaries = [], []
    for run in [*runs, hot_run]:
        run_diffs = _random_rows(
            random,
            HOT_KEY_ROWS if run is hot_run else random.randrange(7),
            detail_item_code=CODES[:2] * 6 + CODES,
            baseline_qty=("1", None),
            candidate_qty=("1", None),
            diff=("0", "0", "1", "-1", "0.0001", "-7"),
        )
        item_diffs += [{**run, **row} for row in run_diffs]
        if random.random() < 0.8:
            counts = dict(zip(STAGE_COUNTS, [9] * 7 + [7, 2, 2, 2, 2, 9, 8, 8]))
            counts[random.choice(STAGE_COUNTS)] = random.choice([0, 9, 10, None])
            metrics = _random_rows(
                random,
                1,
                baseline_items=(0, 2, 3, 800, None),
                candidate_items=(0, 2, 3),
                diff_item_count=(0, 0, 0, 1, 3, None),
                diff_percent=(0.0, 1 / 3, 1e-9, 250.0, None),
            )
            summaries.append({**run, **counts, **metrics[0]})
    return {"item_diff_log": item_diffs, "summary_log": summaries}


def _generate_shared_lookups(random):
    names = ("one", "two", None)
    return {
        "store_locations": _random_rows(
            random,
            9,
            "loc_skey",
            loc_code=("S1", "S2", "S3", "", None),
            brand=(*BRANDS, None),
            store_name=names,
            open_date=DATES[:-1],
            close_date=(None, *DATES),
        ),
        "sales_channels": _random_rows(
            random,
            7,
            "channel_skey",
            org_sales_channel_code=CHANNELS,
            sales_channel_code=names,
        ),
        "currency_rates": _random_rows(
            random,
            8,
            "rate_skey",
            currency_code=("HKD", "MOP"),
            month_key=(202510, 202511),
            rate=("0.5", "0.954493", "1", "1.01", None),
        ),
        "day_parts": _random_rows(
            random,
            20,
            "day_part_skey",
            weekday_no=(0, 1, 5, 6, 6, 7, 8),
            start_sec=SECONDS,
            end_sec=SECONDS,
            day_part_no=(1, 2, 3, None),
            day_part_desc=names,
        ),
        "hour_ranges": _random_rows(
            random, 5, "hour_range_skey", start_sec=SECONDS, end_sec=SECONDS
        ),
    }


def _generate_item_lookups(random):
    descriptions = ("Iced Tea", "iced tea ", "Rice Bowl", None)
    scd_choices = {
        "scd_item_skey": range(25),
        "pos_item_desc": descriptions,
        "current_flag": ("Y", "Y", "N", "y", None),
        "valid_from": DATES,
        "valid_to": DATES,
    }
    master_choices = {
        "code_food_mlist": ["", None] * 20 + [f"L{number}" for number in range(12)],
        "erp_item_code": ["", None] * 20 + [f"L{number}" for number in range(12)],
        "pos_item_desc": descriptions,
        "item_skey": (*range(9), None),
        "food_type": ("DRINK", "MAIN", None),
        "non_food_type": ("VOUCHER", None),
    }

    def generate_lookup(choices):
        copy_names = ("primary", "baseline") * 4 + ("Primary",)
        rows = _random_rows(
            random,
            90,
            copy_name=copy_names,
            brand=BRANDS[3:],
            pos_fcode=CODES,
            **choices,
        )
        # Brand B's primary and baseline copies have equal row counts and differ only in content.
        for row in _random_rows(random, 25, pos_fcode=CODES, **choices):
            rows.append({**row, "brand": "B", "copy_name": "primary"})
            overrides = random.choice(
                [{}, {"pos_item_desc": "other"}, {"pos_fcode": "Z"}]
            )
            rows.append({**row, **overrides, "brand": "B", "copy_name": "baseline"})
        return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]

    return {
        "scd_items": generate_lookup(scd_choices),
        "item_master": generate_lookup(master_choices),
    }
