"""Committed runs, the ledger after them, and jobs of several steps, on hand-built tables."""

import os
from datetime import date, datetime
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgers import basic_policy_tables, frame, ledger_folder
from premia.config import PostingConfig
from premia.plans import audit_jobs, batch, correction_jobs, jobs, versions
from premia.plans.posting_run import PostingRun
from premia.session import stored
from premia.sources.tables import Ledger


def second_policy(tables, number="P-4", policy_id=12, journal=7100, invoice=9100):
    """Add a valid policy with its own premium journal and invoice."""
    tables["policies"].append(dict(tables["policies"][0], policy_number=number, policy_id=policy_id))
    tables["installments"].append(dict(tables["installments"][0], installment_id=policy_id, policy_id=policy_id, journal_ids=[journal]))
    tables["journals"].append(dict(tables["journals"][0], journal_id=journal, segment_code=f"DN-{journal}"))
    tables["journal_lines"] += [dict(line, journal_id=journal, policy_number=number) for line in tables["journal_lines"][:2]]
    tables["invoices"].append(dict(tables["invoices"][0], invoice_serial=invoice, journal_id=journal))
    return tables


def test_a_run_started_again_posts_once(spark, tmp_path):
    base = ledger_folder(spark, tmp_path, **basic_policy_tables())
    folder = f"{spark.conf.get('spark.premia.results.dir')}/posting-runs"
    known = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    first = jobs.post_pending_policies(spark, base).collect()
    assert [(r["policy_number"], r["status"], r["collection_id"]) for r in first] == [("P-1", "SUCCESS", 41)]
    assert jobs.post_pending_policies(spark, base).collect() == first
    (run,) = set(os.listdir(folder)) - known
    assert len([name for name in os.listdir(f"{folder}/{run}") if name.startswith("attempt-")]) == 1
    # The same run, asked for other tables of it.
    assert [r["id"] for r in jobs.accept_policies(spark, base).collect()] == [1]
    (netting,) = jobs.nettings(spark, base).collect()
    assert (netting["collection_id"], netting["invoice_serial"], netting["amount"]) == (41, 9000, 1000)
    log = versions.find(spark, f"{folder}/{run}")["netting_log"].collect()
    assert [(r["collection_id"], r["receipt_journal_id"]) for r in log] == [(41, 7002)]
    # Changed tables are another run.
    pq.write_table(frame(spark, "staged_policies", []).toArrow(), f"{base}/staged_policies.parquet")
    assert jobs.post_pending_policies(spark, base).count() == 0


def test_a_run_that_stopped_between_tables_is_made_anew(spark, tmp_path):
    good = spark.range(3)
    bad = good.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.commit(spark, f"{tmp_path}/run", lambda: {"a": good, "b": bad})
    assert versions.find(spark, f"{tmp_path}/run") is None
    for _ in range(2):
        done = versions.commit(spark, f"{tmp_path}/run", lambda: {"a": good, "b": good})
        assert done.rows == {"a": 3, "b": 3} and done["a"].count() == 3


def test_files_without_settled_records_stay(spark, tmp_path):
    tables = basic_policy_tables()
    base = ledger_folder(spark, tmp_path, **tables)
    other = dict(tables["invoices"][0], invoice_serial=8000, journal_id=1)
    os.rename(f"{base}/invoices.parquet", f"{base}/first.parquet")
    os.mkdir(f"{base}/invoices.parquet")
    os.rename(f"{base}/first.parquet", f"{base}/invoices.parquet/first.parquet")
    pq.write_table(frame(spark, "invoices", [other]).toArrow(), f"{base}/invoices.parquet/second one.parquet")
    run = jobs.run_for(spark, base)
    after = batch.next_ledger(run.ledger, batch.write_posting_batch(run))
    kept = set(after.files("invoices")) & set(run.ledger.files("invoices"))
    assert [name.rpartition("/")[2] for name in kept] == ["second%20one.parquet"]
    dues = {r["invoice_serial"]: r["due_amount"] for r in after["invoices"].collect()}
    assert dues == {8000: 1000, 9000: 0, 9001: D("27.65"), 9002: 1000}
    assert {r["journal_id"]: r["due_amount_lc"] for r in after["journals"].collect()} == {7000: 0, 7001: None, 7002: None}
    assert {r["policy_number"]: r["collection_id"] for r in after["accepted_policies"].collect()} == {"P-1": 41}
    assert after["staged_policies"].count() == 0 and after["collections"].count() == 2 and after["journal_lines"].count() == 7


def test_balance_is_the_same_on_the_tables_a_run_left(spark, tmp_path):
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    base = ledger_folder(spark, tmp_path / "a", **basic_policy_tables())
    rows = {tuple(r) for r in audit_jobs.trial_balance_after_posting(spark, base).collect()}
    assert {(r[1], r[2], r[6]) for r in rows} == {
        ("EGP", 4430, 0), ("EGP", 5000, -1000), ("EGP", 4508, D("-27.65")), ("EGP", 4522, D("-7.35")), ("EGP", 4617, 35), ("EGP", 4825, 1000),
    }
    run = jobs.run_for(spark, base)
    after = batch.next_ledger(run.ledger, batch.write_posting_batch(run))
    for name in after:
        pq.write_table(after[name].toArrow(), f"{tmp_path}/b/{name}.parquet")
    assert {tuple(r) for r in audit_jobs.trial_balance_after_posting(spark, f"{tmp_path}/b").collect()} == rows


def test_corrected_policies_are_posted_again(spark, tmp_path):
    tables = basic_policy_tables()
    old = tables["collections"][0]
    tables["collections"] = [dict(old, collection_id=50, serial=500, policy_number="P-1"), dict(old, collection_id=41)]
    accepted = dict(created_at=datetime(2026, 11, 1), processed_flag=1)
    tables["accepted_policies"] = [
        dict(accepted, id=1, policy_number="P-1", collection_id=50),
        dict(accepted, id=2, policy_number="P-2", collection_id=50),
        dict(accepted, id=3, policy_number="P-2", collection_id=41),
        dict(accepted, id=4, policy_number="GONE", collection_id=50),
    ]
    tables["staged_policies"] = [dict(id=7, policy_number="P-2", element_id="e", created_at=datetime(2026, 11, 1), processed_flag=3)]
    tables["deletion_requests"] = [dict(request_id=i, collection_id=c, requested_at=datetime(2026, 11, 30)) for i, c in enumerate((50, 50, None, 99))]
    tables["col_history"] = [dict(history_id=i, collection_id=c, status=1, created_at=datetime(2026, 11, 1)) for i, c in enumerate((50, 41))]
    base = ledger_folder(spark, tmp_path, **tables)
    got = {tuple(r) for r in correction_jobs.correct_and_repost(spark, base).collect()}
    assert got == {("P-1", 1, "SUCCESS", None, 51), ("P-2", 1, "ERROR", "ALREADY_ACCEPTED", None), ("GONE", 1, "ERROR", "POLICY_NOT_FOUND", None)}
    written = correction_jobs.withdraw_collections(Ledger.open(spark, base), PostingConfig(as_of=jobs.RUN_AS_OF))
    assert [r["collection_id"] for r in written["col_history"].collect()] == [r["collection_id"] for r in written["collections"].collect()] == [41]
    staged = {(r["policy_number"], r["processed_flag"], r["element_id"]) for r in written["staged_policies"].collect()}
    assert staged == {("P-2", 0, None), ("P-1", 1, None), ("GONE", 1, None)}


def test_numbers_start_anew_with_the_year(spark, tmp_path):
    tables = second_policy(basic_policy_tables())
    upload = dict(source_file="jan.csv", uploaded_at=datetime(2026, 12, 30))
    tables["upload_rows"] = [dict(upload, row_no=2, policy_number=" P-4 "), dict(upload, row_no=3, policy_number="P-1")]
    log = correction_jobs.post_across_year_end(spark, ledger_folder(spark, tmp_path, **tables)).collect()
    assert {(r["run_date"], r["policy_number"], r["segment_code"], r["journal_id"], r["collection_id"]) for r in log} == {
        (date(2026, 12, 1), "P-1", "CN-COL-01-26-12-000001", 7101, 41),
        (date(2026, 12, 1), "P-1", "RV-RCT-01-26-12-000001", 7102, 41),
        # 107 days after it took effect no commission is left.
        (date(2027, 1, 4), "P-4", "RV-RCT-01-27-01-000001", 7103, 42),
    }


def test_runs_on_frames_have_a_next_ledger_too(spark, tmp_path):
    from ledgers import ledger_frames

    run = PostingRun(Ledger(spark, frames=ledger_frames(spark, **basic_policy_tables())), PostingConfig(as_of=jobs.RUN_AS_OF))
    after = batch.next_ledger(run.ledger, batch.write_posting_batch(run, str(tmp_path)))
    assert after["collections"].count() == 2 and after["journals"].count() == 3


def test_deleted_collections_are_reversed_once(spark, tmp_path):
    tables = basic_policy_tables()
    old, journal, invoice = (tables[n][0] for n in ("collections", "journals", "invoices"))
    tables["collections"] = [dict(old, collection_id=50, receipt_journal_id=7002), dict(old, collection_id=51, receipt_journal_id=7003)]
    tables["deletion_requests"] = [dict(request_id=i, collection_id=c) for i, c in enumerate((50, 50, None, 99))]
    entry = dict(collection_id=50, kind="ACCRUAL_DETAIL")
    tables["col_entries"] = [
        dict(entry, entry_id=1, journal_id=7001), dict(entry, entry_id=2, journal_id=7001), dict(entry, entry_id=3, journal_id=1),
        dict(entry, entry_id=4, journal_id=7000, kind="DETAIL"), dict(entry, entry_id=5, collection_id=51, journal_id=7003),
    ]
    tables["journals"] += [dict(journal, journal_id=7001, journal_type=7), dict(journal, journal_id=7002, journal_type=2), dict(journal, journal_id=7003)]
    line = dict(serial=1, account_id=4617, side=1, amount=D(35), agent_id=500, journal_id=7001)
    tables["journal_lines"] += [
        line, line, dict(line, serial=2, account_id=4508, side=2), dict(line, serial=3, is_deleted=1),
        dict(line, journal_id=7002, account_id=4825, customer_id=100), dict(line, journal_id=7003),
    ]
    tables["invoices"] = [
        dict(invoice, due_amount=D(0)), dict(invoice, invoice_serial=9001, due_amount=D(3)),
        dict(invoice, invoice_serial=9002, journal_id=7001), dict(invoice, invoice_serial=9003, journal_id=7003),
    ]
    base = ledger_folder(spark, tmp_path, **tables)
    rows = correction_jobs.reverse_deleted_collections(spark, base).collect()
    assert {tuple(r) for r in rows} == {
        (7001, 1, 7004, 4617, 2, 35, None, 500, None), (7001, 2, 7004, 4508, 1, 35, None, 500, None),
        (7002, 1, 7005, 4825, 2, 35, 100, 500, None),
    }
    ledger, cfg = Ledger.open(spark, base), PostingConfig(as_of=jobs.RUN_AS_OF)
    after = batch.next_ledger(ledger, correction_jobs.reverse_collections(ledger, cfg), correction_jobs.REVERSAL_CHANGES)
    assert {r["invoice_serial"]: r["due_amount"] for r in after["invoices"].collect()} == {9000: 1000, 9001: 3, 9002: 0, 9003: 1000}
    assert [r["collection_id"] for r in after["collections"].collect()] == [r["collection_id"] for r in after["col_entries"].collect()] == [51]
    assert after["journals"].count() == 6 and after["journal_lines"].count() == 11
    again = correction_jobs.reverse_collections(after, cfg)
    assert again.rows["journals"] == again.rows["journal_lines"] == 0


def test_steps_and_results_are_written_compactly(spark, tmp_path):
    step = stored(spark.range(3).coalesce(1))
    done = versions.commit(spark, f"{tmp_path}/run", lambda: {"a": step})
    for (file,) in (step.inputFiles(), done.files("a")):
        assert pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"
