"""Rows of every table that posting one policy writes, in a currency with rate 50.

The premium of 1000 earns 3.5 % early commission: 35, or 1750 in local currency.  The tax
of 21 % on it, 7.35, is withheld unconverted, so the agent is owed 1742.65.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgers import basic_policy_tables, ledger_frames
from premia.config import PostingConfig
from premia.operators import posting as P
from premia.plans.posting_run import PostingRun
from premia.sources.tables import Ledger

NOW = datetime(2026, 12, 1, 10, 0)
TODAY = date(2026, 12, 1)
OWED = D("1742.65")
NOTE = "CN-COL-01-26-12-000001"
RECEIPT = "RV-RCT-01-26-12-000001"


@pytest.fixture(scope="module")
def run(spark):
    tables = basic_policy_tables()
    tables["policies"][0]["currency"] = "USD"
    tables["exchange_rates"] = [
        dict(currency="USD", rate_date=TODAY, rate=D("50")),
        dict(currency="USD", rate_date=date(2026, 11, 30), rate=D("49")),
    ]
    return PostingRun(Ledger(spark, frames=ledger_frames(spark, **tables)), PostingConfig(as_of=NOW))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_policy_context(run):
    found = run.context.select("policy_id", "customer_id", "premium", "currency", "payment_method", "rate", "agent_id", "agent_found", "customer_found")
    assert rows(found) == [(10, 100, 1000, "USD", 4, 50, 500, True, True)]


def test_collection_tables(run):
    posted, cfg = run.posted, run.cfg
    payee = run.context.first()["payee"]
    branch = run.context.first()["branch_id"]
    assert rows(P.finalize_collections(posted, cfg)) == [(41, 1, 5, NOW, 7002)]
    assert rows(P.collection_headers(posted, cfg)) == [
        (41, 401, "P-1", 100, branch, 1923, 1, "COL", 1000, 0, 5, NOW, NOW, 1, 7002)
    ]
    assert rows(P.collection_details(posted)) == [(41, 7000, 1, 9000, 1000, 0, 1000, 1000, 50)]
    assert rows(P.collection_payments(posted, cfg)) == [
        (41, 1, 4, 1000, 50_000, 50, "USD", 1000, payee, 100, 4374, 142, 182)
    ]
    assert rows(P.collection_summary(posted, cfg)) == [(41, 2, 4430, 1000, 50_000, 50, "USD", 100, 500, 7000, 9000)]


def test_commission_tables(run):
    notes, cfg = run.notes, run.cfg
    assert rows(P.commission_accruals(notes, cfg)) == [
        (41, 1, 2, 7000, 100, 500, 4617, 105, 4508, 35, 1750, 1750, 50, "USD", 1, D("0.035"))
    ]
    assert rows(P.commission_accrual_details(notes, cfg)) == [(41, 1, 2, 4, 35, D("0.21"), D("7.35"), 7001)]
    assert rows(P.credit_note_headers(notes, cfg)) == [
        (7001, 7, NOTE, "COL", NOW, 2026, 12, 1750, "EGP", 1, 1241, 1, "P-1", "Early commission, collection 401")
    ]
    assert rows(P.credit_note_invoices(notes, cfg)) == [(9001, 7001, 1, 500, 7, OWED, OWED, 50, OWED, OWED, TODAY, 0, TODAY)]
    assert rows(P.invoice_links(notes)) == [("P-1", 7000, 9000, 7001, 9001)]


def test_receipt_tables(run):
    posted, cfg = run.posted, run.cfg
    assert rows(P.receipt_invoices(posted, cfg)) == [(9002, 7002, 2, 100, 7, 1000, 1000, 50, 1000, 0, TODAY, 0, TODAY)]
    assert rows(P.nettings(posted, cfg)) == [(41, 7000, 1, 7002, 2, 9000, 1000, 1000, 1000, NOW)]
    assert sorted(rows(P.transaction_log(posted, run.notes, cfg))) == [
        (41, 401, "P-1", 7001, "CN", 1, NOTE, 1750),
        (41, 401, "P-1", 7002, "RV", None, RECEIPT, 1000),
    ]
