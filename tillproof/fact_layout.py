"""The fixed schema of the sales fact table and its column mapping from the feed."""

from tillproof.schemas import AMOUNT, ColumnTypes

# The 134 fact columns, in the order and spelling that downstream consumers expect.
FACT_COLUMNS = """
    item_sales_bkey scd_item_skey brand uniqu_ticket_number loc_skey day_part_no main_item_skey
    detail_item_skey date_skey vip_pool_skey storl_vip_no yuu_vip_no vip_type org_sales_channel_code
    sales_channel_code sales_channel_desc loc_code olo_order_mode_desc store_name store_chi_name
    deliver_info_skey long lag food_type main_item_code main_item_desc org_detail_item_code
    detail_item_code detail_item_desc sales_method_group sales_method_sub_group sales_method_type
    main_item_plu_code detail_item_plu_code orig_sales_amt orig_sales_amt_hkd unit_price qty
    disc_amt disc_amt_hkd cost_hkd net_sales_amt_hkd gross_profit_amt_hkd main_item_sales_amt_hkd
    main_item_cost_hkd main_item_disc_amt_hkd main_item_net_sales_amt_hkd
    main_item_gross_profit_amt_hkd main_item_qty detail_item_orig_sales_amt detail_item_sales_amt
    detail_item_net_sales_amt_hkd detail_item_gross_profit_amt_hkd detail_item_qty ticket_id
    ticket_no ticket_group ticket_seq ticket_sub_seq xref dept sub_code level_1 desc1 desc2 cashr
    trans_date trans_time handl_id post remark k1 sync seat is_sales ytd_comp_store_flag
    is_advance_order current_modify_date current_modify_by last_modify_date last_modify_by
    create_date create_by is_groupbuy d_code cti_points cti_oprice cti_rx cti_tax1 cti_tax2 cti_tax3
    cti_t_able cti_d_able cti_sc_able cti_tomain cti_tax_group cti_tn cti_fgroup cti_calcost
    cti_xxref1 cti_ixrewards cti_ixrewardrd cti_irdrequire cti_syncid cti_old cti_bumped cti_nsitem
    cti_nmnp cti_siflag cti_siflag2 cti_ddx cti_pname1 cti_pname2 cti_mapcode cti_pmcode cti_dx1
    cti_dx2 cti_spf cti_mxtt cti_mxeo cti_mxnew cti_txtn cti_txhandleby cti_txtime cti_ooprice
    cti_odx1 cti_odx2 cti_ospf cti_cbc non_food_type Is_Duplicate ratio_amount ratio_discount
    hour_range_skey
""".split()

# The fact column that references the source row in the feed.
SYNC_ID_COLUMN = "cti_syncid"

# Maps renamed fact columns to their source columns in the enriched feed.
FACT_ALIASES = {
    "storl_vip_no": "vip_no",
    "org_detail_item_code": "item_code",
    "main_item_plu_code": "main_erp_item_code",
    "detail_item_plu_code": "detail_erp_item_code",
    "create_date": "received_at",
    SYNC_ID_COLUMN: "sync_id",
}

_TYPE_BY_NAME = {
    "day_part_no": "int",
    "date_skey": "int",
    "long": "double",
    "lag": "double",
    "ticket_id": "bigint",
    "trans_date": "date",
    "Is_Duplicate": "boolean",
    "ratio_amount": "double",
    "ratio_discount": "double",
}
_TYPE_BY_SUFFIX = {
    "skey": "bigint",
    "seq": "int",
    "date": "timestamp_ntz",
    "amt": AMOUNT,
    "hkd": AMOUNT,
    "price": AMOUNT,
    "qty": AMOUNT,
}


def _infer_column_type(name: str) -> str:
    return _TYPE_BY_NAME.get(name) or _TYPE_BY_SUFFIX.get(name.split("_")[-1], "string")


FACT_SCHEMA: ColumnTypes = {name: _infer_column_type(name) for name in FACT_COLUMNS}
