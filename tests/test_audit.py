"""Ledger checks and statements on small hand-made tables."""

from datetime import date, datetime
from decimal import Decimal as D

from ledgers import basic_policy_tables, ledger_folder
from premia.config import PostingConfig
from premia.operators import audit as A
from premia.plans import audit_jobs

CFG = PostingConfig(as_of=datetime(2026, 12, 1))


def test_each_problem_of_a_collection_is_named(spark):
    collections = spark.createDataFrame(
        [(1, "sound", 5, 10, 90, [1]), (2, "lost", 5, 10, None, None), (3, "short", 5, 10, 91, [1]), (4, "early", 1, 10, None, None)],
        "collection_id long, policy_number string, status int, total_debit int, receipt_journal_id long, lines array<int>",
    )
    accepted = spark.createDataFrame([(1,), (1,), (3,)], "collection_id long")
    journals = spark.createDataFrame([(90, 2, 10), (91, 2, None)], "journal_id long, journal_type int, total int")
    children = {
        "col_history": spark.createDataFrame([(1, 1), (1, 5), (3, 1), (4, 1)], "collection_id long, status int"),
        "col_payments": spark.createDataFrame([(4, 4), (4, 6), (8, 1)], "collection_id long, amount int"),
    }
    rows = A.reconcile_collections(collections, accepted, journals, children, CFG).collect()
    assert sorted(tuple(r) for r in rows if r["policy_number"]) == [
        (2, "HISTORY", "lost"), (2, "NOT_ACCEPTED", "lost"), (2, "NO_RECEIPT", "lost"), (2, "PAYMENT", "lost"),
        (3, "HISTORY", "short"), (3, "RECEIPT_TOTAL", "short"),
    ]
    assert [tuple(r) for r in rows if not r["policy_number"]] == [(8, "ORPHAN", None)]


def test_statement_counts_repeated_lines_once_and_leaves_deleted_ones_out(spark):
    journals = spark.createDataFrame(
        [(1, 7, "COL", datetime(2026, 5, 3)), (2, 7, "COL", datetime(2026, 5, 9)), (3, 7, "RCT", datetime(2026, 5, 9))],
        "journal_id long, journal_type int, source string, journal_date timestamp_ntz",
    )
    note = [(1, 1, 2, 4508, D(9), 70, None), (1, 2, 2, 4522, D(1), 70, 0), (1, 3, 1, 5000, D(10), 70, 0), (1, 4, 1, 5000, D(99), 70, 1)]
    lines = spark.createDataFrame(
        note + note[:1], "journal_id long, serial int, side int, account_id long, amount decimal(18,5), agent_id long, is_deleted int"
    )
    invoices = spark.createDataFrame([(1, D(4)), (1, D(5)), (3, D(7))], "journal_id long, due_amount decimal(18,5)")
    parties = spark.createDataFrame([(70, "Agent")], "party_id long, name string")
    got = {r["agent_name"]: r for r in A.agent_commission_statement(journals, lines, invoices, parties, CFG).collect()}
    assert [got["Agent"][c] for c in ("month", "note_count", "gross", "tax", "net", "unpaid")] == [date(2026, 5, 1), 1, 10, 1, 9, 9]
    assert [got[None][c] for c in ("note_count", "gross", "unpaid")] == [1, 0, 0]


def test_receivables_by_age(spark):
    due = [date(2026, 12, 1), date(2026, 11, 30), date(2026, 11, 1), date(2026, 10, 31), date(2026, 9, 2), date(2026, 9, 1)]
    rows = [(None, 6, D(2), D("1.5"), d) for d in due] + [(None, 7, D(2), D(1), due[0]), (5, 5, D(0), D(1), due[0])]
    invoices = spark.createDataFrame(rows, "customer_id long, journal_type int, due_amount decimal(18,5), exrate decimal(12,6), due_date date")
    got = {r["bucket"]: (r["invoice_count"], r["open_due_lc"]) for r in A.open_receivables(invoices, date(2026, 12, 1)).collect()}
    assert got == {"NOT_DUE": (1, 3), "1-30": (2, 6), "31-60": (1, 3), "61-90": (1, 3), "OVER_90": (1, 3)}


def test_trial_balance_joins_old_and_new_entries(spark):
    heads = "journal_id long, fiscal_year int, is_posted int"
    lines = "journal_id long, serial int, account_id long, side int, amount decimal(18,5), is_deleted int"
    old = A.ledger_entries(
        spark.createDataFrame([(1, 2026, 1, "EUR"), (2, 2026, 0, "EUR")], heads + ", currency string"),
        spark.createDataFrame([(1, 1, 44, 1, D(5), None), (1, 1, 44, 1, D(5), None), (1, 2, 44, 2, D(7), 1), (2, 1, 44, 1, D(9), 0)], lines),
    )
    new = A.ledger_entries(
        spark.createDataFrame([(3, 2026, 1)], heads), spark.createDataFrame([(3, 1, 44, 2, D(2), 0, "EUR")], lines + ", currency string")
    )
    rows = A.trial_balance(old.unionByName(new)).collect()
    assert [tuple(r) for r in rows] == [(2026, "EUR", 44, 2, D(5), D(2), D(3))]


def test_statement_runs_per_customer_and_currency(spark):
    days = [datetime(2026, 5, d) for d in (9, 3, 3, 4)]
    journals = spark.createDataFrame(
        [(1, "A", "EGP", days[0], 1), (2, "B", "EGP", days[1], 1), (3, "C", None, days[2], 1), (4, "D", "EGP", days[3], 0)],
        "journal_id long, segment_code string, currency string, journal_date timestamp_ntz, is_posted int",
    )
    entry = lambda journal, serial, side, amount, customer=7, account=4430, deleted=None: (
        journal, serial, account, side, D(amount), customer, deleted,
    )
    rows = [
        entry(1, 1, 2, 5), entry(1, 1, 2, 5), entry(1, 2, 1, 1), entry(1, 3, 1, 9, deleted=1), entry(1, 4, 1, 9, account=5000),
        entry(2, 1, 1, 8), entry(2, 2, 1, 3, customer=None), entry(3, 1, 1, 2), entry(4, 1, 1, 50),
    ]
    lines = spark.createDataFrame(
        rows, "journal_id long, serial int, account_id long, side int, amount decimal(18,5), customer_id long, is_deleted int"
    )
    parties = spark.createDataFrame([(7, " Customer ")], "party_id long, name string")
    got = {tuple(r[c] for c in ("journal_id", "serial", "customer_name", "entry_no", "debit", "credit", "balance"))
           for r in A.customer_account_statement(journals, lines, parties, CFG).collect()}
    assert got == {
        (2, 1, " Customer ", 1, 8, 0, 8), (1, 1, " Customer ", 2, 0, 5, 3), (1, 2, " Customer ", 3, 1, 0, 4),
        (2, 2, None, 1, 3, 0, 3), (3, 1, " Customer ", 1, 2, 0, 2),
    }


def test_commission_is_audited_on_the_day_of_each_collection(spark, tmp_path):
    tables = basic_policy_tables()
    old = dict(tables["collections"][0], policy_number="P-1", calc_flag=1)
    tables["collections"] = [
        dict(old, collection_id=1, created_at=datetime(2026, 11, 30, 23)), dict(old, collection_id=2, created_at=datetime(2026, 10, 1)),
        dict(old, collection_id=3, policy_number="GONE", calc_flag=0), dict(old, collection_id=4, calc_flag=None),
    ]
    tables["policies"][0]["currency"] = "USD"
    tables["exchange_rates"] = [dict(currency="USD", rate_date=date(2026, 11, d), rate=D(r)) for d, r in ((29, 40), (30, 50))]
    tables["journals"].append(dict(tables["journals"][0], journal_id=7001, journal_type=7))
    note = dict(tables["journal_lines"][0], journal_id=7001, amount=D(1700), account_id=4617)
    tables["journal_lines"] += [note, note, dict(note, serial=2, side=2), dict(note, serial=3, is_deleted=1)]
    named = [(1, 7001), (1, 7001), (1, 7000), (2, 7001), (2, None)]
    tables["col_entries"] = [dict(entry_id=i, collection_id=c, journal_id=j, kind="ACCRUAL_DETAIL") for i, (c, j) in enumerate(named)]
    rows = audit_jobs.commission_audit(spark, ledger_folder(spark, tmp_path, **tables)).collect()
    assert {tuple(r) for r in rows} == {(1, "P-1", 1750, 1700, -50), (2, "P-1", 0, 1700, 1700), (3, "GONE", 0, 0, 0)}


def test_deadlines_are_the_days_before_commission_drops(spark, tmp_path):
    tables = basic_policy_tables()
    # The agent's own rule takes the place of the generic one from day 80 to day 85.
    own = dict(tables["commission_rules"][0], agent_id=500, from_day=80, to_day=85, percentage=D(1))
    tables["commission_rules"].append(own)
    tables["policies"].append(dict(tables["policies"][0], policy_number="TAKEN"))
    tables["accepted_policies"] = [dict(id=1, policy_number="TAKEN", created_at=datetime(2026, 11, 1), processed_flag=1)]
    rows = audit_jobs.commission_deadlines(spark, ledger_folder(spark, tmp_path, **tables)).collect()
    assert {tuple(r) for r in rows} == {
        ("P-1", date(2026, 12, 7), 500, 35, 10, 25), ("P-1", date(2026, 12, 18), 500, 35, 0, 35),
    }
