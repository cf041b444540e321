"""Declared schemas of the accounting tables and of the upload text rows.

Tables are read with these schemas so that a missing or retyped column fails at the
scan, not deep inside a posting run.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 5)
RATE = T.DecimalType(12, 6)
PCT = T.DecimalType(7, 4)
FRACTION = T.DecimalType(9, 6)
EXACT = T.DecimalType(38, 10)
TOTAL = T.DecimalType(28, 5)
LOCAL_EXACT = T.DecimalType(31, 11)
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_FIELDS = (
    ("id", L),
    ("element_id", S),
    ("policy_number", S),
    ("created_at", TS),
    ("processed_flag", I),
    ("processed_at", TS),
    ("error_msg", S),
)

COLLECTION_LINE = _struct(("line_no", I), ("debit", MONEY), ("credit", MONEY), ("policy_number", S))

TABLES: dict[str, T.StructType] = {
    "upload_rows": _struct(
        ("source_file", S), ("row_no", L), ("policy_number", S), ("element_id", S), ("uploaded_at", TS)
    ),
    "staged_policies": _struct(*STAGING_FIELDS),
    "accepted_policies": _struct(*STAGING_FIELDS, ("collection_id", L), ("collection_serial", L)),
    "policies": _struct(
        ("policy_number", S),
        ("policy_id", L),
        ("customer_id", L),
        ("account_customer_id", L),
        ("currency", S),
        ("net_premium", MONEY),
        ("payment_method", I),
        ("branch_id", L),
        ("line_of_business", S),
        ("issue_date", TS),
        ("effective_date", TS),
        ("subject_ids", T.ArrayType(L)),
        ("shares", T.ArrayType(_struct(("role_type", I), ("customer_id", L), ("share_pct", PCT)))),
    ),
    "parties": _struct(
        ("party_id", L),
        ("kind", S),
        ("name", S),
        ("national_id", S),
        ("created_at", TS),
        ("taxes", T.ArrayType(_struct(("account_id", L), ("percentage", PCT)))),
    ),
    "installments": _struct(
        ("installment_id", L),
        ("policy_id", L),
        ("seq", I),
        ("due_date", D),
        ("amount", MONEY),
        ("share_roles", T.ArrayType(I)),
        ("journal_ids", T.ArrayType(L)),
    ),
    "journals": _struct(
        ("journal_id", L),
        ("journal_type", I),
        ("segment_code", S),
        ("source", S),
        ("journal_date", TS),
        ("fiscal_year", I),
        ("branch_id", L),
        ("total", MONEY),
        ("currency", S),
        ("is_posted", I),
        ("due_amount_fc", MONEY),
        ("due_amount_lc", MONEY),
        ("notes", S),
    ),
    "journal_lines": _struct(
        ("journal_id", L),
        ("serial", I),
        ("account_id", L),
        ("side", I),
        ("amount", MONEY),
        ("cost_center_id", L),
        ("agent_id", L),
        ("customer_id", L),
        ("journal_type", I),
        ("is_deleted", I),
        ("policy_number", S),
    ),
    "invoices": _struct(
        ("invoice_serial", L),
        ("journal_id", L),
        ("line_serial", I),
        ("customer_id", L),
        ("journal_type", I),
        ("amount", MONEY),
        ("amount_lc", MONEY),
        ("exrate", RATE),
        ("due_amount", MONEY),
        ("due_amount_fc", MONEY),
        ("due_date", D),
        ("status", I),
        ("status_date", D),
    ),
    "collections": _struct(
        ("collection_id", L),
        ("serial", L),
        ("policy_number", S),
        ("customer_id", L),
        ("branch_id", L),
        ("cashier_id", L),
        ("col_type", I),
        ("source", S),
        ("total_debit", MONEY),
        ("total_credit", MONEY),
        ("status", I),
        ("status_date", TS),
        ("created_at", TS),
        ("calc_flag", I),
        ("receipt_journal_id", L),
        ("lines", T.ArrayType(COLLECTION_LINE)),
    ),
    "commission_rules": _struct(
        ("cost_center_id", L),
        ("account_id", L),
        ("agent_id", L),
        ("comm_type", I),
        ("from_day", I),
        ("to_day", I),
        ("percentage", PCT),
        ("is_taxable", I),
    ),
    "exchange_rates": _struct(("currency", S), ("rate_date", D), ("rate", RATE)),
    "col_history": _struct(("history_id", L), ("collection_id", L), ("status", I), ("created_at", TS)),
    "col_payments": _struct(("payment_id", L), ("collection_id", L), ("payment_method", I), ("amount", MONEY), ("currency", S)),
    "col_entries": _struct(
        ("entry_id", L),
        ("collection_id", L),
        ("kind", S),
        ("amount", MONEY),
        ("journal_id", L),
        ("due_amount", MONEY),
        ("customer_id", L),
        ("agent_id", L),
        ("comm_type", I),
        ("tax", MONEY),
    ),
    "deletion_requests": _struct(("request_id", L), ("collection_id", L), ("requested_at", TS), ("reason", S)),
}

# Text rows of an upload file, as the uploader delivers them.
UPLOAD_ROW = _struct(
    ("source_file", S), ("row_no", L), ("policy_number", S), ("element_id", S), ("uploaded_at", TS)
)

STAGING = _struct(*STAGING_FIELDS)
