"""A posting run on small hand-built ledgers: reasons, ids, balance, batch writes."""

import tempfile
import threading
from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgers import basic_policy_tables, frame, ledger_frames
from premia.config import PostingConfig
from premia.operators import commission as C
from premia.operators import enrich as E
from premia.operators import posting as P
from premia.plans import batch as B
from premia.plans.posting_run import KEYS, PostingRun
from premia.plans.versions import COMMIT_MARKER
from premia.sources.tables import Ledger

AS_OF = datetime(2026, 12, 1, 10, 0)


def make_run(spark, tables):
    return PostingRun(Ledger(spark, frames=ledger_frames(spark, **tables)), PostingConfig(as_of=AS_OF))


def two_policy_tables():
    t = basic_policy_tables()
    # A second pending row of the same number, one unknown number and one policy with
    # no customer: made up for the test.
    t["staged_policies"] += [
        dict(id=2, policy_number="P-1", created_at=datetime(2026, 11, 30, 9), processed_flag=1),
        dict(id=3, policy_number="NOPE", created_at=datetime(2026, 11, 30, 7), processed_flag=1),
        dict(id=4, policy_number="P-2", created_at=datetime(2026, 11, 30, 10), processed_flag=1),
        dict(id=5, policy_number="P-3", created_at=datetime(2026, 11, 30, 11), processed_flag=3),
    ]
    p2 = dict(t["policies"][0])
    p2.update(policy_number="P-2", policy_id=11, customer_id=0, account_customer_id=None)
    t["policies"].append(p2)
    return t


def test_reasons_and_outcomes(spark):
    run = make_run(spark, two_policy_tables())
    got = {r["id"]: (r["position"], r["status"], r["reason"]) for r in run.outcomes.collect()}
    assert got == {
        3: (1, "ERROR", "POLICY_NOT_FOUND"),
        1: (2, "SUCCESS", None),
        2: (3, "ERROR", "ALREADY_PROCESSED"),
        4: (4, "ERROR", "CUSTOMER_ID_MISSING"),
    }


def test_ids_continue_from_current_maxima(spark):
    run = make_run(spark, two_policy_tables())
    row = run.outcomes.filter(F.col("status") == "SUCCESS").collect()[0]
    assert (row["collection_id"], row["collection_serial"]) == (41, 401)
    notes = run.notes.collect()
    assert [(n["journal_id"], n["invoice_serial"], n["segment_code"]) for n in notes] == [
        (7001, 9001, "CN-COL-01-26-12-000001")
    ]
    posted = run.posted.collect()[0]
    assert (posted["receipt_journal_id"], posted["receipt_invoice_serial"]) == (7002, 9002)


def test_credit_note_balances_and_withholds_tax(spark):
    run = make_run(spark, basic_policy_tables())
    lines = P.credit_note_lines(run.notes, run.cfg).collect()
    by_serial = {l["serial"]: (l["side"], l["account_id"], l["amount"]) for l in lines}
    assert by_serial == {1: (2, 4508, D("27.65")), 2: (2, 4522, D("7.35")), 3: (1, 4617, D("35"))}
    debit = sum(l["amount"] for l in lines if l["side"] == 1)
    credit = sum(l["amount"] for l in lines if l["side"] == 2)
    assert debit == credit
    rl = P.receipt_lines(run.posted, run.cfg).collect()
    assert sum(l["amount"] for l in rl if l["side"] == 1) == sum(l["amount"] for l in rl if l["side"] == 2) == D("1000")


def test_receivable_line_without_agent_means_no_commission(spark):
    run = make_run(spark, basic_policy_tables(agent=None))
    row = run.outcomes.collect()[0]
    assert (row["status"], row["reason"]) == ("SUCCESS", None)
    assert run.notes.count() == 0 and run.posted.collect()[0]["n_lines"] == 0


def test_no_agent_with_commission_is_rejected(spark):
    t = basic_policy_tables(agent=None)
    t["journal_lines"][0]["agent_id"] = 500
    run = make_run(spark, t)
    row = run.outcomes.collect()[0]
    assert (row["status"], row["reason"]) == ("ERROR", "COMMISSION_AGENT_MISSING")
    assert run.posted.count() == 0


def test_missing_ledger_link_writes_nothing(spark):
    t = basic_policy_tables()
    t["invoices"] = []
    run = make_run(spark, t)
    assert run.outcomes.collect()[0]["reason"] == "LEDGER_LINK_MISSING"
    tables = B.run_tables(run)
    for name in ("collections", "journals", "journal_lines", "invoices", "nettings", "accepted_policies_added"):
        assert tables[name].count() == 0, name


def test_batch_write_is_committed_once(spark):
    run = make_run(spark, basic_policy_tables())
    out = tempfile.mkdtemp(prefix="premia-batch-", dir="/tmp")
    first = {r["table"]: r["rows"] for r in B.write_posting_batch(run, out, "r1").summary().collect()}
    again = {r["table"]: r["rows"] for r in B.write_posting_batch(run, out, "r1").summary().collect()}
    assert first == again
    assert first["collections"] == 1 and first["journals"] == 2 and first["journal_lines"] == 5
    assert B.committed_table(spark, out, "r1", "staged_policies_next").count() == 0


def test_receipt_agent_inherits_newest_note_of_the_run(spark):
    t = two_policy_tables()
    # P-4: a second valid policy without commission (no revenue line); made up for the test.
    p4 = dict(t["policies"][0])
    p4.update(policy_number="P-4", policy_id=12, customer_id=100)
    t["policies"].append(p4)
    t["staged_policies"].append(dict(id=6, policy_number="P-4", created_at=datetime(2026, 11, 30, 12), processed_flag=1))
    t["installments"].append(dict(installment_id=1002, policy_id=12, seq=1, due_date=datetime(2026, 10, 1).date(),
                                  amount=D("5"), share_roles=[3], journal_ids=[7100]))
    t["journals"].append(dict(t["journals"][0], journal_id=7100, segment_code="DN-7100"))
    t["journal_lines"].append(dict(t["journal_lines"][0], journal_id=7100))
    t["invoices"].append(dict(t["invoices"][0], invoice_serial=9100, journal_id=7100))
    run = make_run(spark, t)
    agents = {r["policy_number"]: r["receipt_agent_id"] for r in run.posted.collect()}
    assert agents == {"P-1": 500, "P-4": 500}


def _reason(spark, tables):
    return make_run(spark, tables).outcomes.collect()[0]["reason"]


def test_remaining_rejection_reasons(spark):
    t = basic_policy_tables()
    t["policies"][0]["policy_id"] = 0
    assert _reason(spark, t) == "POLICY_ID_MISSING"
    t = basic_policy_tables()
    t["policies"][0]["customer_id"] = 777
    assert _reason(spark, t) == "CUSTOMER_NOT_FOUND"
    t = basic_policy_tables(agent=888)
    assert _reason(spark, t) == "AGENT_NOT_FOUND"
    t = basic_policy_tables(premium=None)
    assert _reason(spark, t) == "COMMISSION_INPUT_INVALID"
    t = basic_policy_tables(effective=None)
    assert _reason(spark, t) == "COMMISSION_INPUT_INVALID"


def test_posting_survives_a_stopped_commit_and_zeroes_dues(spark):
    import os

    out = tempfile.mkdtemp(prefix="premia-batch-", dir="/tmp")
    # What a stop leaves while the marker is being written.
    os.makedirs(f"{out}/r1/{COMMIT_MARKER}/stopped/_temporary/0")
    run = make_run(spark, basic_policy_tables())
    outcomes = B.post(run, out, "r1").collect()
    assert [(r["policy_number"], r["status"]) for r in outcomes] == [("P-1", "SUCCESS")]
    assert B.committed_table(spark, out, "r1", "collections").count() == 1
    assert [r["due_amount"] for r in B.committed_table(spark, out, "r1", "invoices_next").collect()] == [0]
    dues = B.committed_table(spark, out, "r1", "journals_next").select("due_amount_fc", "due_amount_lc").collect()
    assert [tuple(r) for r in dues] == [(0, 0)]


def test_an_existing_reference_stops_the_run_before_it_writes(spark):
    import os

    import pytest

    out = tempfile.mkdtemp(prefix="premia-batch-", dir="/tmp")
    run = make_run(spark, basic_policy_tables())
    taken = P.receipt_headers(run.posted, run.cfg).first()["segment_code"]
    # Another writer takes the number after this run has read the counters.
    other = frame(spark, "journals", [dict(journal_id=1, segment_code=taken)])
    run.ledger = run.ledger.replace(journals=run.ledger["journals"].unionByName(other))
    with pytest.raises(B.SegmentCodeConflict):
        B.post(run, out, "r1")
    assert os.listdir(out) == []


def test_installments_of_the_ledger_are_read_once(spark):
    """All steps of a run follow the few installments of its own policies."""
    read = []

    class Watched(Ledger):
        def __getitem__(self, name):
            read.append(name)
            return super().__getitem__(name)

    run = PostingRun(Watched(spark, frames=ledger_frames(spark, **basic_policy_tables())), PostingConfig(as_of=AS_OF))
    assert run.settled.count() == 2
    assert read.count("installments") == 1
    assert read.count("policies") == 1


def test_receipt_agent_is_that_of_the_newest_note(spark):
    """A policy without notes of its own takes the agent of the last policy that has some."""
    tables = basic_policy_tables()
    later = [(2, "P-2", 11, 501, 7001), (3, "P-3", 12, 502, 7002)]
    for n, number, policy_id, agent, journal in later:
        tables["staged_policies"].append(dict(tables["staged_policies"][0], id=n, policy_number=number, created_at=datetime(2026, 11, 30, 8 + n)))
        shares = [dict(role_type=3, customer_id=agent, share_pct=D("0")), dict(role_type=3, customer_id=500, share_pct=D("0"))]
        tables["policies"].append(dict(tables["policies"][0], policy_number=number, policy_id=policy_id, shares=shares))
        tables["parties"].append(dict(tables["parties"][1], party_id=agent))
        tables["installments"].append(dict(tables["installments"][0], installment_id=1000 + n, policy_id=policy_id, journal_ids=[journal]))
        tables["journals"].append(dict(tables["journals"][0], journal_id=journal, segment_code=f"DN-{journal}"))
        tables["invoices"].append(dict(tables["invoices"][0], invoice_serial=9000 + n, journal_id=journal))
        tables["journal_lines"] += [dict(line, journal_id=journal, agent_id=agent, policy_number=number) for line in tables["journal_lines"][:2]]
    # The last policy has a receivable line without an agent, so it earns no commission.
    tables["journal_lines"][-2]["agent_id"] = None
    posted = {r["policy_number"]: (r["n_lines"], r["agent_id"], r["receipt_agent_id"]) for r in make_run(spark, tables).posted.collect()}
    assert posted == {"P-1": (1, 500, 500), "P-2": (1, 501, 501), "P-3": (0, 502, 501)}


def test_pricing_leaves_lines_where_their_policy_is(spark):
    """Lines are many; only the basis rows they come from are dealt out, by policy."""
    run = make_run(spark, basic_policy_tables())
    rules = F.broadcast(run.ledger["commission_rules"])
    matched = C.commission_rule_match(run.basis.join(run.days.drop("effective_date"), "policy_number"), rules, KEYS)
    rates = C.commission_rates(C.commission_rule_fallback(matched, KEYS, run.cfg), run.tax, KEYS, run.cfg)
    plan = rates._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("basis_no" in line or "comm_type" in line for line in dealt)


def test_independent_steps_run_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def meeting(step):
        def wait(*args):
            both.wait()
            return step(*args)
        return wait

    monkeypatch.setattr(E, "ledger_link", meeting(E.ledger_link))
    monkeypatch.setattr(C, "commission_basis", meeting(C.commission_basis))
    assert make_run(spark, basic_policy_tables()).posted.count() == 1


def test_ledger_link_deals_out_rows_by_journal_once(spark):
    """Journals named by the policies, premium journals and invoices meet in one place."""
    run = make_run(spark, basic_policy_tables())
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as of large tables
    try:
        link = E.ledger_link(run.context, run.installments, run.ledger["journals"], run.ledger["invoices"], run.cfg)
        plan = link._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange hashpartitioning(journal_id") == 3
    assert [(r["journal_id"], r["linked"]) for r in link.collect()] == [(7000, True)]


def test_equal_rules_are_one_before_they_match(spark):
    """Matched rows are many, the rules few: copies of a rule are dropped among the rules."""
    tables = basic_policy_tables()
    tables["commission_rules"] = tables["commission_rules"] * 3
    run = make_run(spark, tables)
    plan = run.rule_match._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and plan.index("Join") < plan.index("Aggregate")
    assert run.rule_match.count() == 1


def test_lines_of_policies_are_joined_once_and_not_sorted(spark):
    run = make_run(spark, basic_policy_tables())
    earning = run.checked.filter("pre_reason is null and eligible")
    assert [(r["policy_number"], r["has_rule"], r["null_agent_line"]) for r in earning.collect()] == [("P-1", True, False)]
    judged = run.validation
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r["status"], r["reason"]) for r in judged.collect()] == [("SUCCESS", None)]


def test_a_missing_premium_or_percentage_rejects_a_policy(spark):
    """Faults are looked for by themselves and must reach the right policy."""
    for table, column in (("policies", "net_premium"), ("commission_rules", "percentage"), ("policies", None)):
        tables = basic_policy_tables()
        if column:
            tables[table] = [dict(row, **{column: None}) for row in tables[table]]
        reasons = [r["reason"] for r in make_run(spark, tables).validation.collect()]
        assert reasons == (["COMMISSION_INPUT_INVALID"] if column else [None])
