"""Small ledgers built by hand for the tests."""

from datetime import date, datetime
from decimal import Decimal


def frame(spark, table, rows):
    """A DataFrame with the declared schema of ``table``; missing fields are NULL."""
    from premia.schemas import TABLES

    schema = TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


D = Decimal


def ledger_frames(spark, **tables):
    """Frames for every table; tables not given are empty."""
    from premia.schemas import TABLES

    return {name: frame(spark, name, tables.get(name, [])) for name in TABLES}


def ledger_folder(spark, folder, **tables):
    """Write a ledger to ``folder``, one Parquet file per table, and return the folder."""
    import pyarrow.parquet as pq

    for name, df in ledger_frames(spark, **tables).items():
        pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")
    return str(folder)


def basic_policy_tables(premium="1000", effective=datetime(2026, 9, 19, 0, 0), agent=500, tax="21.0000", taxable=1):
    """One pending policy 'P-1' with a linked premium journal, one revenue line and a
    60-90 day early-commission band at 3.5 %."""
    return dict(
        staged_policies=[dict(id=1, policy_number="P-1", created_at=datetime(2026, 11, 30, 8), processed_flag=1)],
        policies=[
            dict(
                policy_number="P-1", policy_id=10, customer_id=100, account_customer_id=None, currency="EGP",
                net_premium=None if premium is None else D(premium), payment_method=None, branch_id=1210,
                line_of_business="MOTOR", issue_date=datetime(2026, 9, 1), effective_date=effective, subject_ids=[1],
                shares=[dict(role_type=1, customer_id=100, share_pct=D("100")), dict(role_type=3, customer_id=agent, share_pct=D("0"))]
                if agent is not None else [dict(role_type=1, customer_id=100, share_pct=D("100"))],
            )
        ],
        parties=[
            dict(party_id=100, kind="CUSTOMER", name="Customer One", created_at=datetime(2024, 1, 1)),
            dict(party_id=500, kind="AGENT", name="Agent", created_at=datetime(2024, 1, 1),
                 taxes=[dict(account_id=5000, percentage=D(tax))]),
        ],
        installments=[dict(installment_id=1000, policy_id=10, seq=1, due_date=date(2026, 10, 1), amount=D("1000"),
                           share_roles=[1], journal_ids=[7000])],
        journals=[dict(journal_id=7000, journal_type=6, segment_code="DN-7000", source="POL", journal_date=datetime(2026, 9, 1),
                       fiscal_year=2026, branch_id=1210, total=D("1000"), currency="EGP", is_posted=1,
                       due_amount_fc=D("1000"), due_amount_lc=D("1000"))],
        journal_lines=[
            dict(journal_id=7000, serial=1, account_id=4430, side=1, amount=D("1000"), agent_id=agent, customer_id=100,
                 journal_type=6, is_deleted=0, policy_number="P-1"),
            dict(journal_id=7000, serial=2, account_id=5000, side=2, amount=D("1000"), cost_center_id=105,
                 journal_type=6, is_deleted=0, policy_number="P-1"),
        ],
        invoices=[dict(invoice_serial=9000, journal_id=7000, line_serial=1, customer_id=100, journal_type=6, amount=D("1000"),
                       amount_lc=D("1000"), exrate=D("1"), due_amount=D("1000"), due_amount_fc=D("1000"),
                       due_date=date(2026, 10, 1), status=0, status_date=date(2026, 9, 1))],
        commission_rules=[dict(cost_center_id=105, account_id=5000, agent_id=None, comm_type=1, from_day=60, to_day=90,
                               percentage=D("3.5"), is_taxable=taxable)],
        collections=[dict(collection_id=40, serial=400, policy_number="OLD", customer_id=1, branch_id=1241, cashier_id=1923,
                          col_type=1, source="COL", total_debit=D("1"), total_credit=D("0"), status=5,
                          created_at=datetime(2026, 11, 2, 9))],
    )
