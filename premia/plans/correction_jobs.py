"""Jobs of several steps, each of which continues on the tables that the last one left."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import sequence_numbers
from premia.functions.clock import date_literal, ts_literal
from premia.operators import maintenance as M
from premia.operators import reversal as R
from premia.operators.staging import PENDING_FLAG, STAGING_COLUMNS
from premia.plans import batch as B
from premia.plans import versions as V
from premia.plans.intake_jobs import stage_uploads
from premia.plans.jobs import RUN_AS_OF, shape
from premia.plans.posting_run import PostingRun
from premia.session import materialize
from premia.sources.tables import Ledger

CHILDREN = ("col_history", "col_payments", "col_entries")
NEW_YEAR_AS_OF = datetime(2027, 1, 4, 10, 0, 0)
# Tables that a reversal replaces (``*_next``) or adds to.
REVERSAL_CHANGES = {name: (f"{name}_next",) for name in ("collections", "invoices", *CHILDREN)} | {
    "journals": ("journals",), "journal_lines": ("journal_lines",),
}


def withdraw_collections(ledger: Ledger, cfg: PostingConfig) -> V.Result:
    """Delete the collections that the back office asked to delete, with all that hangs on
    them, and stage their policies again.

    Writes the tables without them, the next staging table, and ``affected``: each policy
    number that lost an acceptance, with the collections deleted and whether it was staged.
    """

    def make() -> dict[str, DataFrame]:
        collections, accepted, staged = (ledger[n] for n in ("collections", "accepted_policies", "staged_policies"))
        deleted = materialize(collections.join(ledger["deletion_requests"], "collection_id", "left_semi").select("collection_id"))
        lost = M.delete_collections(deleted, accepted).filter(F.col("policy_number").isNotNull())
        left = M.remaining_accepted(accepted, deleted)
        held = left.select("policy_number").distinct().withColumn("held", F.lit(True))
        affected = lost.groupBy("policy_number").agg(F.count_distinct("collection_id").alias("deleted")).join(held, "policy_number", "left")
        affected = materialize(affected.select("policy_number", "deleted", F.col("held").isNull().alias("staged")))
        free = affected.filter("staged").select("policy_number")
        reset = M.next_staging_after_reset(staged, M.reset_staging(affected, staged))
        last = staged.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last"))  # one row
        fresh = sequence_numbers(free, ["policy_number"], "number").crossJoin(F.broadcast(last)).select(
            (F.col("last") + F.col("number")).alias("id"),
            F.lit(None).cast("string").alias("element_id"),
            "policy_number",
            ts_literal(cfg.as_of).alias("created_at"),
            F.lit(PENDING_FLAG).alias("processed_flag"),
            F.lit(None).cast("timestamp_ntz").alias("processed_at"),
            F.lit(None).cast("string").alias("error_msg"),
        )
        return M.remaining_children({name: ledger[name] for name in CHILDREN}, deleted) | {
            "collections": M.remaining_collections(collections, deleted),
            "accepted_policies": left,
            "staged_policies": reset.join(free, "policy_number", "left_anti").select(*STAGING_COLUMNS).unionByName(fresh),
            "affected": affected,
        }

    names = ("collections", "accepted_policies", "staged_policies", "deletion_requests", *CHILDREN)
    return V.once(ledger, "withdrawn-collections", names, make, cfg)


def correct_and_repost(spark: SparkSession, base: str, cfg: PostingConfig | None = None) -> DataFrame:
    """Delete wrong collections, post their policies again with everything else that is
    pending, and tell how each of them ended.  Old journals and invoices stay."""
    before, cfg = Ledger.open(spark, base), cfg or PostingConfig(as_of=RUN_AS_OF)
    withdrawn = withdraw_collections(before, cfg)
    changed = ("collections", "accepted_policies", "staged_policies", *CHILDREN)
    ledger = before.with_files(**{name: withdrawn.files(name) for name in changed})
    # Ids of deleted collections are not given out again.
    batch = B.write_posting_batch(PostingRun(ledger, cfg, numbered=before["collections"]))
    outcomes = batch["outcomes"].select("policy_number", "status", "reason", "collection_id")
    out = withdrawn["affected"].join(outcomes, "policy_number", "left")
    return shape(
        out.select(
            "policy_number",
            "deleted",
            F.when(F.col("staged"), F.col("status")).otherwise("ERROR").alias("status"),
            F.when(F.col("staged"), F.col("reason")).otherwise("ALREADY_ACCEPTED").alias("reason"),
            F.when(F.col("staged"), F.col("collection_id")).alias("collection_id"),
        ),
        "policy_number string, deleted bigint, status string, reason string, collection_id bigint",
    )


def post_across_year_end(spark: SparkSession, base: str) -> DataFrame:
    """Post at the end of one year, stage the uploaded files, and post early in the next.

    Every posting run is started twice, as after a lost reply; the second start finds the
    committed batch.  Returns the transaction log of both runs.
    """
    ledger, log = Ledger.open(spark, base), None
    for as_of in (RUN_AS_OF, NEW_YEAR_AS_OF):
        if log is not None:
            ledger = ledger.with_files(staged_policies=stage_uploads(ledger).files("staged_policies"))
        batch = [B.write_posting_batch(PostingRun(ledger, PostingConfig(as_of=as_of))) for _ in range(2)][-1]
        rows = batch["transaction_log"].withColumn("run_date", date_literal(as_of.date()))
        log = rows if log is None else log.unionByName(rows)
        ledger = B.next_ledger(ledger, batch)
    return shape(
        log,
        "journal_id bigint, run_date date, collection_id bigint, collection_serial bigint, policy_number string, kind string, "
        "comm_type int, segment_code string, amount decimal(18,5)",
    )


def reverse_collections(ledger: Ledger, cfg: PostingConfig) -> V.Result:
    """Delete the collections that the back office asked to delete and balance the receipts
    and credit notes they posted, so that their premiums are owed again.

    ``batch.next_ledger`` with ``REVERSAL_CHANGES`` gives the ledger after it.
    """

    def make() -> dict[str, DataFrame]:
        collections, entries, journals = ledger["collections"], ledger["col_entries"], ledger["journals"]
        gone = collections.join(ledger["deletion_requests"], "collection_id", "left_semi")
        gone = materialize(gone.select("collection_id", "receipt_journal_id").distinct())
        receipts = gone.filter("receipt_journal_id is not null").select(F.col("receipt_journal_id").alias("journal_id"))
        named = receipts.union(R.entry_journals(entries, gone, "ACCRUAL_DETAIL")).distinct()
        numbers = materialize(R.reversal_numbers(named, journals))
        dues = materialize(R.dues_after_reversal(numbers, R.entry_journals(entries, gone, "DETAIL"), ledger["invoices"]))
        untouched, invoices = V.split_files(ledger, "invoices", dues, "invoice_serial")
        children = M.remaining_children({name: ledger[name] for name in CHILDREN}, gone)
        return {f"{name}_next": rows for name, rows in children.items()} | {
            "collections_next": M.remaining_collections(collections, gone),
            "journals": R.reversing_journals(numbers, journals, cfg),
            "journal_lines": R.reversing_lines(numbers, ledger["journal_lines"]),
            "invoices_next": R.with_new_dues(invoices, dues),
            "untouched_files": ledger.spark.createDataFrame([("invoices", file) for file in untouched], "table string, file string"),
        }

    names = ("collections", "deletion_requests", "journals", "journal_lines", "invoices", *CHILDREN)
    return V.once(ledger, "reversed-collections", names, make, cfg)


def reverse_deleted_collections(spark: SparkSession, base: str) -> DataFrame:
    """Delete wrong collections and reverse their journals; returns the new lines."""
    done = reverse_collections(Ledger.open(spark, base), PostingConfig(as_of=RUN_AS_OF))
    return shape(
        done["journal_lines"],
        "reversed_journal_id bigint, serial int, journal_id bigint, account_id bigint, side int, amount decimal(18,5), "
        "customer_id bigint, agent_id bigint, cost_center_id bigint",
    )
