"""Grouping and join keys for each grain of the sales data."""

BRAND_DAY_KEY = ("brand", "date_skey")
ITEM_DAY_KEY = (*BRAND_DAY_KEY, "detail_item_code")
RUN_KEY = (*BRAND_DAY_KEY, "run_id")

# ticket_id comes first because Spark sorts fastest when the leading key has high cardinality.
TICKET_KEY = ("ticket_id", *BRAND_DAY_KEY)

# An item or combo ordered on a ticket, together with its components.
POSITION_KEY = (*TICKET_KEY, "ticket_seq")
LINE_KEY = (*POSITION_KEY, "ticket_sub_seq")

# Different items may share a line key, so the item code is also needed to identify a sales line.
LINE_ITEM_KEY = (*LINE_KEY, "detail_item_code")

# The same key columns in report display order.
TICKET_COLUMNS = (*BRAND_DAY_KEY, "ticket_id")
LINE_COLUMNS = (*TICKET_COLUMNS, "ticket_seq", "ticket_sub_seq")
