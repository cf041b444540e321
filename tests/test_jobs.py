"""Jobs around posting on a small ledger; all expected rows were worked out by hand."""

from datetime import datetime as T
from decimal import Decimal as D

import pytest

import odd_ledger
from ledgers import ledger_folder
from premia.plans import intake_jobs, jobs, ledger_jobs

RUN = T(2026, 12, 1, 10)
DUPLICATE = "Duplicate policy number"
NOPE = (3, "e3", "NOPE", T(2026, 11, 28, 8), 1, None, "No GRP policy")
DONE = (4, "e4", "DONE", T(2026, 11, 27, 8), 1, None, None)
STAGED = (6, "new", "P-1", T(2026, 11, 20), 1, None, None)

EXPECTED = {
    jobs.latest_pending: [(3, "NOPE", "e3", T(2026, 11, 28, 8), 1), (1, "P-1", "e1", T(2026, 11, 30, 8), 2)],
    jobs.cleanup_staging: [DONE, NOPE, (1, "e1", "P-1", T(2026, 11, 30, 8), 1, None, None)],
    jobs.already_accepted: [("NOPE", False), ("DONE", True), ("P-1", False)],
    jobs.search_records: [(3, "NOPE", "e3", T(2026, 11, 28, 8), 1, "No GRP policy", 1)],
    jobs.policy_lookup: [("NOPE", False, *[None] * 4), ("DONE", False, *[None] * 4), ("P-1", True, 10, 1, 100, "Customer One")],
    # The second row of P-1 is too late, and NOPE is no policy.
    jobs.process_summary: [(3, 1, 2, 0)],
    jobs.status_history: [(41, 1, 1, RUN), (41, 2, 2, RUN), (41, 3, 3, RUN), (41, 4, 5, RUN)],
    ledger_jobs.discard_failed_collections: [("NOPE", "POLICY_NOT_FOUND", 0, True)],
    ledger_jobs.settle_dues: [("INVOICE", 9000), ("JOURNAL", 7000)],
    ledger_jobs.simple_collections: [
        (41, 401, "P-1", None, 1210, 1923, 1, "COL", D(1000), D(0), 1, RUN, RUN, None, None, [(1, D(1000), D(0), "P-1")]),
    ],
    ledger_jobs.refresh_upload_report: [(2, "OLD", "ERROR", None, "ALREADY_ACCEPTED"), (3, "P-9", "ERROR", None, "POLICY_NOT_FOUND")],
    ledger_jobs.export_report_csv: [("DONE", "2026-11-15 10:00:00", "PENDING", "39", "399")],
    ledger_jobs.read_ledger_table: [(7000, 2, 5000, D(1000), 105, "P-1", "DN-7000", T(2026, 9, 1))],
    intake_jobs.duplicate_policies: [("OLD", True, False, True), ("P-9", False, False, False), ("P-8", False, False, False), ("P-1", False, True, True)],
    intake_jobs.upload_row_errors: [
        ("a.csv", 3, "nan", "BLANK", "row 3: BLANK"),
        ("a.csv", 4, "OLD", "ALREADY_ACCEPTED", "row 4: ALREADY_ACCEPTED"),
        ("b.xlsx", 2, "OLD", "ALREADY_ACCEPTED", "row 2: ALREADY_ACCEPTED"),
    ],
    intake_jobs.upload_job_summary: [
        ("a.csv", "SUCCESS", 3, 1, 2, None), ("b.xlsx", "SUCCESS", 2, 1, 1, None), ("c.txt", "ERROR", 0, 0, 0, "WRONG_EXTENSION"),
    ],
    intake_jobs.stage_policies: [NOPE, DONE, STAGED, (7, "y", "P-9", T(2026, 11, 21), 1, None, None)],
    # Only the workbook marks what it brings again.
    intake_jobs.mark_staged_duplicates: [(6, "x", "OLD", T(2026, 11, 21), 3, T(2026, 11, 21), DUPLICATE)],
    intake_jobs.upload_intake: [
        NOPE, DONE, STAGED, (7, "x", "OLD", T(2026, 11, 21), 3, T(2026, 11, 21), DUPLICATE), (8, "y", "P-9", T(2026, 11, 21), 1, None, None),
    ],
}


def rows(df):
    plain = lambda v: [tuple(x) for x in v] if isinstance(v, list) else v
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return ledger_folder(spark, tmp_path_factory.mktemp("ledger"), **odd_ledger.tables())


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, base, job):
    assert [tuple(r) for r in rows(job(spark, base))] == sorted(map(tuple, normal(EXPECTED[job])), key=repr)


def normal(expected):
    """Whole amounts as the ledger stores them, with five places."""
    money = lambda v: D(v).quantize(D("0.00001")) if isinstance(v, D) else v
    return [tuple([tuple(map(money, x)) for x in v] if isinstance(v, list) else money(v) for v in r) for r in expected]


def test_deletion_resets_the_policy(spark, base):
    requests = spark.createDataFrame([("39",), ("039",), ("x1",)], "request string")
    assert rows(ledger_jobs.delete_collections(spark, base, requests)) == [(39, "DONE")]
    assert rows(ledger_jobs.reset_staging(spark, base, requests)) == [(4, None, "DONE", T(2026, 11, 27, 8), 0, None, None)]


def test_named_policies_are_posted_staged_or_not(spark, base):
    names = spark.createDataFrame([("P-1",), ("DONE",), ("P-1",), (None,), ("NOPE",)], "policy_number string")
    assert rows(ledger_jobs.reprocess_policies(spark, base, names)) == [
        ("DONE", "ERROR", "ALREADY_PROCESSED", None, None), ("NOPE", "ERROR", "POLICY_NOT_FOUND", None, None), ("P-1", "SUCCESS", None, 41, 401),
    ]


def test_recent_successes_leave_out_deleted_collections(spark, base):
    deleted = spark.createDataFrame([(40,)], "collection_id long")
    assert rows(ledger_jobs.recent_successes(spark, base, deleted)) == [(1, "P-1", 41, 401, RUN)]
    assert rows(ledger_jobs.recent_successes(spark, base, deleted.limit(0)))[1] == (2, "OLD", 40, 400, T(2026, 11, 2, 9))
