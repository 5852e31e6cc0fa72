"""Declared schemas of the warehouse tables the health jobs read.

A table is read with the schema it is declared with; a missing column or a
different type is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECLARED_SCHEMAS: dict[str, str] = {
    "ledger_lines": (
        "entry_id string, line_no int, account_id bigint, branch_code string, "
        "posting_date date, load_date date, amount double, amount_dec decimal(18,2), "
        "currency string, fx_rate float, qty int, status string, memo string, "
        "`count` int, tags array<string>, "
        "source struct<system:string,file:string,record:bigint>, updated_at timestamp_ntz"
    ),
    "account_master": (
        "account_id bigint, version int, account_code string, holder_name string, "
        "email string, country string, segment string, opened_on date, "
        "credit_limit decimal(12,2), risk_score double, is_current boolean, "
        "is_active boolean, valid_from date, updated_on date"
    ),
    "meter_events": (
        "event_uid string, meter_id bigint, event_ts timestamp_ntz, ingest_ts timestamp_ntz, "
        "kind string, reading double, reading_text string, unit string, payload string, "
        "geo struct<lat:double,lon:double>"
    ),
    "feed_raw": (
        "file_name string, line_no bigint, sku string, unit_price string, qty string, "
        "pack_size string, valid_from string, currency string, received_on date, "
        "raw_line string"
    ),
    "branch_ref": (
        "branch_code string, branch_name string, region string, is_active boolean, "
        "opened_on date, closed_on date"
    ),
    "check_specs": (
        "spec_id bigint, table_name string, key_columns array<string>, lud_column string, "
        "scope_column string, scope_values array<string>, null_pct_limit double, "
        "min_volume_ratio double, baseline_periods int, enabled boolean"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def declared_schema(table: str) -> T.StructType:
    """The declared ``StructType`` of a warehouse table."""
    ddl = DECLARED_SCHEMAS[table]
    parsed = T.DataType.fromDDL(ddl)
    if not isinstance(parsed, T.StructType):
        raise TypeError(f"declared schema of {table!r} is not a struct: {ddl}")
    return parsed
