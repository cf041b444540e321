"""All rows of one posting run, written and committed together.

A run is named by its input tables and configuration, so that starting it again after a
stop or a lost reply finds the committed batch instead of posting twice (see
:mod:`premia.plans.versions`).  The ledger after a run shares all files that the run leaves
as they are with the ledger before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from premia.operators import maintenance as M
from premia.operators import numbering as N
from premia.operators import posting as P
from premia.operators.staging import STAGING_COLUMNS
from premia.plans import versions as V
from premia.plans.posting_run import PostingRun
from premia.session import checkpoint_dir, shared_folder
from premia.sources.tables import Ledger

# Tables a run reads.
INPUTS = (
    "staged_policies", "accepted_policies", "policies", "parties", "installments", "journals", "journal_lines", "invoices",
    "commission_rules", "exchange_rates", "collections",
)
# Each table of the next ledger that a run adds to or changes, and the written tables it gains.
CHANGES = {
    "collections": ("collections",),
    "journals": ("journals", "journals_next"),
    "journal_lines": ("journal_lines",),
    "invoices": ("invoices", "invoices_next"),
    "accepted_policies": ("accepted_policies_added",),
    "staged_policies": ("staged_policies_next",),
}


class SegmentCodeConflict(RuntimeError):
    """A new journal reference already exists in the ledger; nothing was written."""


def new_folder(spark: SparkSession, what: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{what}/{uuid.uuid4().hex}"


def save_tables(spark: SparkSession, what: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the next version of tables to a fresh folder and read them back."""
    folder = new_folder(spark, what)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in tables}


def run_tables(run: PostingRun) -> dict[str, DataFrame]:
    """Every table a run writes: new rows per ledger table, and under ``*_next`` the rows of
    all files that hold changed ones.  ``untouched_files`` names the other files."""
    cfg = run.cfg
    posted, notes = run.posted, run.notes
    journals = P.credit_note_headers(notes, cfg).unionByName(P.receipt_headers(posted, cfg), allowMissingColumns=True)
    lines = P.credit_note_lines(notes, cfg).unionByName(P.receipt_lines(posted, cfg), allowMissingColumns=True)
    invoices = P.credit_note_invoices(notes, cfg).unionByName(P.receipt_invoices(posted, cfg))
    counters = N.advance_journal_counters(P.journal_numbers(posted, notes, cfg), N.stored_counters(run.ledger["journals"], cfg), cfg)
    accepted_new = P.accepted_rows(posted, cfg)
    (_, invoices_left), (_, journals_left), (_, staged_left) = (run.touched[name] for name in ("invoices", "journals", "staged_policies"))
    next_staging = staged_left.join(posted.select("policy_number"), "policy_number", "left_anti").select(*STAGING_COLUMNS)
    untouched = [(name, file) for name, (files, _) in run.touched.items() for file in files]
    return {
        "collections": P.collection_headers(posted, cfg),
        "collection_details": P.collection_details(posted),
        "collection_payments": P.collection_payments(posted, cfg),
        "collection_summary": P.collection_summary(posted, cfg),
        "collection_history": P.status_history(posted, cfg),
        "commission_accruals": P.commission_accruals(notes, cfg),
        "commission_accrual_details": P.commission_accrual_details(notes, cfg),
        "journals": journals,
        "journal_lines": lines,
        "invoices": invoices,
        "invoice_links": P.invoice_links(notes),
        "nettings": P.nettings(posted, cfg),
        "netting_log": P.netting_log(posted, cfg),
        "transaction_log": P.transaction_log(posted, notes, cfg),
        "journal_counters": counters,
        "settled_records": run.settled,
        "untouched_files": run.ledger.spark.createDataFrame(untouched, "table string, file string"),
        "invoices_next": M.settle_invoices(invoices_left, run.settled),
        "journals_next": M.settle_journals(journals_left, run.settled),
        "outcomes": run.outcomes,
        "accepted_policies_added": accepted_new,
        "staged_policies_next": next_staging,
    }


def check_references(run: PostingRun) -> None:
    """Stop the run before anything is written if a new reference already exists."""
    refs = P.journal_references(run.posted, run.notes, run.cfg)
    clashes = N.segment_code_conflicts(refs, run.ledger["journals"], run.cfg)
    if clashes.limit(1).count() > 0:
        raise SegmentCodeConflict("new journal references already exist in the ledger")


def write_posting_batch(run: PostingRun, out_dir: str | None = None, run_id: str | None = None) -> V.Result:
    """Write every table of ``run`` under ``out_dir/run_id`` and commit them together.

    A committed run id is not written again; its committed tables are returned instead.
    """
    spark, cfg = run.ledger.spark, run.cfg
    out_dir = (out_dir or f"{shared_folder(spark)}/posting-runs").rstrip("/")
    requests = run.requests_fingerprint
    run_id = run_id or f"posting-{cfg.run_date}-{V.fingerprint(run.ledger, INPUTS, cfg, requests)}"

    def make() -> dict[str, DataFrame]:
        check_references(run)
        return run_tables(run)

    return V.commit(spark, f"{out_dir}/{run_id}", make)


def post(run: PostingRun, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write and commit every table of the run, and return its committed outcomes."""
    return write_posting_batch(run, out_dir, run_id)["outcomes"]


def next_ledger(ledger: Ledger, batch: V.Result, changes: Mapping[str, tuple[str, ...]] = CHANGES) -> Ledger:
    """The ledger after a committed run on ``ledger``, or after another job with its own ``changes``."""
    untouched: dict[str, list[str]] = {}
    for row in batch["untouched_files"].collect():  # one row per file
        untouched.setdefault(row["table"], []).append(row["file"])
    files, frames = {}, {}
    for name, written in changes.items():
        rewritten = f"{name}_next" in written
        if ledger.files(name):
            kept = untouched.get(name, []) if rewritten else ledger.files(name)
            files[name] = kept + [file for table in written for file in batch.files(table)]
        else:
            new = [Ledger(ledger.spark, files={name: batch.files(table)})[name] for table in written]
            frames[name] = reduce(DataFrame.unionByName, new if rewritten else [ledger[name], *new])
    return ledger.with_files(**files).replace(**frames)


def committed_table(spark: SparkSession, out_dir: str, run_id: str, table: str) -> DataFrame:
    """Read one table of a committed run."""
    done = V.find(spark, f"{out_dir.rstrip('/')}/{run_id}")
    if done is None:
        raise FileNotFoundError(f"run {run_id} is not committed")
    return done[table]
