"""Commission pricing on small hand-built ledgers."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgers import basic_policy_tables, ledger_frames
from premia.config import PostingConfig
from premia.operators.commission import commission_days
from premia.plans.posting_run import PostingRun
from premia.sources.tables import Ledger

AS_OF = datetime(2026, 12, 1, 10, 0)


def run_of(spark, **overrides):
    tables = basic_policy_tables(**overrides)
    return PostingRun(Ledger(spark, frames=ledger_frames(spark, **tables)), PostingConfig(as_of=AS_OF))


def test_worked_example_amount_and_gross(spark):
    # 73 days at 3.5 % of 1,000 with 21 % tax: 35.00 and 42.35.
    run = run_of(spark)
    days = run.days.collect()[0]["days"]
    assert days == 73
    rows = run.amounts.collect()
    assert len(rows) == 1
    assert rows[0]["amount"] == D("35")
    assert rows[0]["gross"] == D("42.35")
    post = run.posting_amounts.collect()[0]
    assert post["comm"] == D("35") and post["comm_lc"] == D("35") and post["tax"] == D("7.35")
    assert post["pct_fraction"] == D("0.035") and post["tax_fraction"] == D("0.21")


def test_untaxed_rule_has_no_tax(spark):
    run = run_of(spark, taxable=None)
    row = run.amounts.collect()[0]
    assert row["is_taxable"] == 0 and row["tax_pct"] == 0 and row["gross"] == row["amount"] == D("35")


def test_days_floor_after_midnight_and_negative(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 11, 30, 0, 0),), (datetime(2026, 11, 30, 9, 0),), (datetime(2026, 12, 3, 0, 0),), (None,)],
        "eff timestamp_ntz",
    )
    got = [r[0] for r in df.select(commission_days(F.col("eff"), F.lit(date(2026, 12, 1)))).collect()]
    assert got == [1, 0, -2, None]


def test_agent_rules_win_over_generic(spark):
    tables = basic_policy_tables()
    tables["commission_rules"] = tables["commission_rules"] + [
        dict(cost_center_id=105, account_id=5000, agent_id=500, comm_type=1, from_day=0, to_day=100,
             percentage=D("5"), is_taxable=0),
        dict(cost_center_id=105, account_id=5000, agent_id=None, comm_type=6, from_day=0, to_day=365,
             percentage=D("1"), is_taxable=0),
        dict(cost_center_id=105, account_id=5000, agent_id=999, comm_type=6, from_day=0, to_day=365,
             percentage=D("9"), is_taxable=0),
    ]
    run = PostingRun(Ledger(spark, frames=ledger_frames(spark, **tables)), PostingConfig(as_of=AS_OF))
    rows = sorted((r["line_no"], r["comm_type"], r["percentage"]) for r in run.rates.collect())
    # Early: the agent's own 5 % replaces the generic 3.5 %; basic: only the generic
    # rule applies because the other agent's rule is not this policy's agent.
    assert rows == [(1, 1, D("5")), (2, 6, D("1"))]


def test_repeated_basis_rows_each_earn_on_full_premium(spark):
    tables = basic_policy_tables()
    tables["installments"].append(dict(installment_id=1001, policy_id=10, seq=2, due_date=date(2026, 11, 1),
                                       amount=D("1000"), share_roles=[2], journal_ids=[7000]))
    run = PostingRun(Ledger(spark, frames=ledger_frames(spark, **tables)), PostingConfig(as_of=AS_OF))
    amounts = sorted(r["amount"] for r in run.amounts.collect())
    assert amounts == [D("35"), D("35")]


def test_no_matching_band_means_no_commission(spark):
    run = run_of(spark, effective=datetime(2026, 11, 20))
    assert run.amounts.count() == 0
    assert run.eligibility.collect()[0]["eligible"] is False
