"""Reports and deletion helpers on small hand-built tables, and on the odd tables."""

import os
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgers import frame
from premia.operators import maintenance as M
from premia.operators import reports as R
from premia.operators import staging as S
from premia.sources.tables import read_table


def collections(spark):
    return frame(spark, "collections", [
        dict(collection_id=1, serial=1, policy_number="A", customer_id=7, status=3, created_at=datetime(2026, 11, 2, 9),
             lines=[dict(line_no=2, debit=D("1"), credit=D("0"), policy_number="A"), dict(line_no=1, debit=D("2"), credit=D("0"), policy_number="A")]),
        dict(collection_id=2, serial=2, policy_number="B", customer_id=8, status=5, created_at=datetime(2026, 11, 2, 10), lines=None),
        dict(collection_id=3, serial=3, policy_number="C", customer_id=7, status=None, created_at=datetime(2026, 11, 3, 10), lines=[]),
    ])


def test_dashboard_counts_and_empty_days(spark):
    days = R.day_frame(spark, [date(2026, 11, 2), date(2026, 11, 3), date(2026, 12, 25)])
    got = {r["day"]: (r["total"], r["success"], r["errors"]) for r in R.daily_dashboard(collections(spark), days).collect()}
    assert got == {date(2026, 11, 2): (2, 1, 1), date(2026, 11, 3): (1, 0, 1), date(2026, 12, 25): (0, 0, 0)}
    finished = {r["day"]: r["success"] for r in R.daily_dashboard(collections(spark), days, (5,)).collect()}
    assert finished[date(2026, 11, 2)] == 1


def test_daily_report_ranks_newest_first(spark):
    days = R.day_frame(spark, [date(2026, 11, 2)])
    got = [(r["rank"], r["collection_id"], r["status_label"]) for r in R.daily_report(collections(spark), days).orderBy("rank").collect()]
    assert got == [(1, 2, "PENDING"), (2, 1, "SUCCESS")]


def test_collection_lines_sorted_and_never_null(spark):
    parties = frame(spark, "parties", [dict(party_id=7, kind="CUSTOMER", name="Seven", created_at=datetime(2024, 1, 1))])
    got = {r["collection_id"]: (r["customer_name"], r["line_count"], [l["line_no"] for l in r["lines"]])
           for r in R.collection_with_lines(collections(spark), parties).collect()}
    assert got == {1: ("Seven", 2, [1, 2]), 2: (None, 0, []), 3: ("Seven", 0, [])}


def test_resolve_collection_ids(spark):
    reqs = spark.createDataFrame([("1",), ("001",), ("x1",), ("",), ("-5",), ("0",), ("3",)], "request string")
    got = {r["request"]: r["collection_id"] for r in M.resolve_collection_ids(reqs, collections(spark)).collect()}
    assert got == {"1": 1, "001": 1, "x1": None, "": None, "-5": None, "0": None, "3": 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pending_policies_match_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    staged = read_table(spark, base, "staged_policies")
    accepted = read_table(spark, base, "accepted_policies")
    got = [(r["id"], r["position"]) for r in S.pending_policies(staged, accepted).collect()]
    acc = {r[0] for r in accepted.select("policy_number").collect()}
    rows = sorted((r["created_at"], r["id"]) for r in staged.collect() if r["processed_flag"] == 1 and r["policy_number"] not in acc)
    assert sorted(got) == sorted((i, p) for p, (_, i) in enumerate(rows, start=1))


def test_journal_balance_on_lines_with_copies(spark):
    lines = frame(spark, "journal_lines", [
        dict(journal_id=1, serial=1, account_id=4430, side=1, amount=D("10"), journal_type=6, is_deleted=0),
        dict(journal_id=1, serial=1, account_id=4430, side=1, amount=D("10"), journal_type=6, is_deleted=0),
        dict(journal_id=1, serial=2, account_id=5000, side=2, amount=D("10"), journal_type=6, is_deleted=None),
        dict(journal_id=2, serial=1, account_id=4430, side=1, amount=D("5"), journal_type=6, is_deleted=1),
    ])
    journals = frame(spark, "journals", [dict(journal_id=1, journal_type=6, segment_code="DN-1", source="POL",
                                                journal_date=datetime(2026, 1, 1), fiscal_year=2026, is_posted=1)])
    got = {r["journal_id"]: (r["debit"], r["credit"], r["balanced"], r["segment_code"]) for r in R.journal_balance_check(journals, lines).collect()}
    assert got == {1: (D("10"), D("10"), True, "DN-1"), 2: (D("0"), D("0"), True, None)}
