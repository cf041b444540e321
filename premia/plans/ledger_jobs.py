"""Jobs after and around posting: dues, short path, reprocessing, reports, deletion."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import running_sums, sequence_numbers
from premia.functions.clock import ts_literal
from premia.operators import enrich as E
from premia.operators import intake as I
from premia.operators import maintenance as M
from premia.operators import posting as P
from premia.operators import reports as R
from premia.operators import staging as S
from premia.plans import batch as B
from premia.plans.jobs import RUN_AS_OF, STAGING_DDL, run_for, shape
from premia.plans.posting_run import PostingRun
from premia.session import materialize
from premia.sources.tables import Ledger, read_table, table_path

NOVEMBER = tuple(date(2026, 11, 1) + timedelta(days=i) for i in range(30))
DASHBOARD_DAYS = NOVEMBER + (date(2026, 12, 25),)
EXPORT_DAY = "2026-11-15"


# ------------------------------------------------------------------ posting side
def settle_dues(spark: SparkSession, base: str) -> DataFrame:
    """The records a posting run settles.  Only files of invoices and journals that hold one
    are written again."""
    batch = B.write_posting_batch(run_for(spark, base))
    return shape(batch["settled_records"], "kind string, record_id bigint")


def discard_failed_collections(spark: SparkSession, base: str) -> DataFrame:
    """Per rejected policy number that no other staging row posted: rows it left in the run's collection tables (always
    0, since validation precedes numbering) and whether it is still pending."""
    run = run_for(spark, base)
    tables = B.run_tables(run)
    posted = run.outcomes.filter(F.col("status") == "SUCCESS").select("policy_number")
    failed = run.outcomes.filter(F.col("status") == "ERROR").groupBy("policy_number").agg(F.first("reason").alias("reason"))
    failed = failed.join(posted, "policy_number", "left_anti")
    coll = tables["collections"].select("collection_id", "policy_number")
    rows = None
    for name in ("collection_details", "collection_payments", "collection_summary", "collection_history",
                 "commission_accruals", "commission_accrual_details"):
        keyed = tables[name].select("collection_id").join(coll, "collection_id").select("policy_number")
        rows = keyed if rows is None else rows.unionByName(keyed)
    rows = rows.unionByName(coll.select("policy_number"))
    counts = rows.groupBy("policy_number").agg(F.count(F.lit(1)).alias("collection_rows"))
    waiting = run.ledger["staged_policies"].filter(F.col("processed_flag") == S.PENDING_FLAG).select("policy_number").distinct()
    pending = waiting.join(posted, "policy_number", "left_anti")
    out = failed.join(counts, "policy_number", "left").join(pending.withColumn("still_pending", F.lit(True)), "policy_number", "left")
    return shape(
        out.select(
            "policy_number", "reason", F.coalesce("collection_rows", F.lit(0)).alias("collection_rows"),
            F.coalesce("still_pending", F.lit(False)).alias("still_pending"),
        ),
        "policy_number string, reason string, collection_rows bigint, still_pending boolean",
    )


def write_posting_batch(spark: SparkSession, base: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Post the pending set and write every table of the run under one run id."""
    return B.write_posting_batch(run_for(spark, base), out_dir, run_id).summary()


def simple_collections(spark: SparkSession, base: str, cfg: PostingConfig | None = None) -> DataFrame:
    """Short path: a converted collection with one debit line per pending number found."""
    cfg = cfg or PostingConfig(as_of=RUN_AS_OF)
    L = Ledger.open(spark, base)
    pending = S.pending_policies(L["staged_policies"], L["accepted_policies"])
    firsts = pending.groupBy("policy_number").agg(F.min("position").alias("position"))
    looked = E.policy_lookup(firsts, L["policies"], L["parties"]).filter(F.col("found")).select("policy_number")
    batch = L["policies"].join(firsts.select("policy_number"), "policy_number", "left_semi")
    rows = E.policy_rows(batch).select("policy_number", "net_premium", "currency", "account_customer_id", "branch_id")
    cands = firsts.join(looked, "policy_number", "left_semi").join(rows, "policy_number").filter(F.col("net_premium").isNotNull())
    cands = cands.withColumn(
        "currency",
        F.when(F.col("currency").isNull() | (F.col("currency") == ""), F.lit(cfg.default_currency)).otherwise(F.col("currency")),
    )
    rates = E.exchange_rate_lookup(cands.select("currency"), L["exchange_rates"], cfg.run_date)
    cands = cands.join(rates.select("currency", F.when(F.col("rate") == 0, F.lit(1)).otherwise(F.col("rate")).cast("decimal(12,6)").alias("rate")), "currency", "left")
    numbered = sequence_numbers(cands, ["position"], "seq")
    offsets = L["collections"].agg(
        F.coalesce(F.max("collection_id"), F.lit(0)).cast("long").alias("max_collection_id"),
        F.coalesce(F.max("serial"), F.lit(0)).cast("long").alias("max_collection_serial"),
    )
    out = materialize(R.simple_collection_rows(numbered, offsets, ts_literal(cfg.as_of), cfg))
    B.save_tables(spark, "short-path", {"accepted_policies": L["accepted_policies"].unionByName(short_path_accepted(out), allowMissingColumns=True)})
    return shape(
        out,
        "collection_id bigint, serial bigint, policy_number string, customer_id bigint, branch_id bigint, cashier_id bigint, "
        "col_type int, source string, total_debit decimal(18,5), total_credit decimal(18,5), status int, "
        "status_date timestamp_ntz, created_at timestamp_ntz, calc_flag int, receipt_journal_id bigint, "
        "lines array<struct<line_no:int,debit:decimal(18,5),credit:decimal(18,5),policy_number:string>>",
    )


def short_path_accepted(collections: DataFrame) -> DataFrame:
    """Accepted rows of the short path: one per collection, under the collection's id."""
    return collections.select(
        F.col("collection_id").alias("id"),
        F.col("collection_id").cast("string").alias("element_id"),
        "policy_number",
        "created_at",
        F.lit(2).alias("processed_flag"),
        F.col("created_at").alias("processed_at"),
        "collection_id",
        F.col("serial").alias("collection_serial"),
    )


def reprocess_policies(spark: SparkSession, base: str, names: DataFrame, cfg: PostingConfig | None = None) -> DataFrame:
    """Post the named policy numbers in policy-number order, staged or not; a name
    already accepted is ALREADY_PROCESSED.  One outcome per distinct name."""
    L = Ledger.open(spark, base)
    distinct = names.select("policy_number").filter(F.col("policy_number").isNotNull()).distinct()
    ranked = sequence_numbers(distinct, ["policy_number"], "position")
    accepted = L["accepted_policies"].select("policy_number").distinct().withColumn("pre_accepted", F.lit(True))
    req = ranked.join(accepted, "policy_number", "left").select(
        F.col("position").alias("id"),
        "policy_number",
        "position",
        F.lit(None).cast("string").alias("element_id"),
        F.coalesce(F.col("pre_accepted"), F.lit(False)).alias("pre_accepted"),
    )
    run = PostingRun(L, cfg or PostingConfig(as_of=RUN_AS_OF), requests=req)
    return shape(B.post(run), "policy_number string, status string, reason string, collection_id bigint, collection_serial bigint")


def refresh_upload_report(spark: SparkSession, base: str, cfg: PostingConfig | None = None) -> DataFrame:
    """Reprocess the SUCCESS numbers of the newest upload file and overwrite its report."""
    L = Ledger.open(spark, base)
    rows = L["upload_rows"]
    newest = rows.agg(F.max(F.struct("uploaded_at", "source_file")).alias("_n")).select(F.col("_n.source_file").alias("source_file"))
    classified = I.classify_upload(I.normalize_upload(rows.join(newest, "source_file", "left_semi")), L["accepted_policies"])
    report = materialize(classified.select("row_no", "policy_number", "status", F.col("reason").alias("message")))
    names = report.filter(F.col("status") == "SUCCESS").select("policy_number")
    outcomes = reprocess_policies(spark, base, names, cfg).select(
        "policy_number", F.col("status").alias("_st"), F.col("reason").alias("_reason"), F.col("collection_id").alias("_cid")
    )
    out = report.join(outcomes, "policy_number", "left")
    hit = F.col("_st").isNotNull()
    report = shape(
        out.select(
            "row_no",
            "policy_number",
            F.when(hit, F.col("_st")).otherwise(F.col("status")).alias("status"),
            F.when(hit, F.col("_cid")).alias("collection_id"),
            F.when(hit & (F.col("_st") == "SUCCESS"), F.lit("")).when(hit, F.col("_reason")).otherwise(F.col("message")).alias("message"),
        ),
        "row_no bigint, policy_number string, status string, collection_id bigint, message string",
    )
    report = materialize(report)
    B.save_tables(spark, "upload-report", {"rows": report, "counts": report_counts(report)})
    return report


def report_counts(report: DataFrame) -> DataFrame:
    """Counts of SUCCESS, ERROR and PENDING rows of an upload report."""
    return report.agg(
        F.count_if(F.col("status") == "SUCCESS").alias("success"),
        F.count_if(F.col("status") == "ERROR").alias("error"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
    )


# ----------------------------------------------------------------------- reports
def daily_dashboard(spark: SparkSession, base: str, success_statuses: tuple[int, ...] = (3,)) -> DataFrame:
    L = Ledger.open(spark, base)
    out = R.daily_dashboard(L["collections"], R.day_frame(spark, DASHBOARD_DAYS), success_statuses)
    return shape(out, "day date, total bigint, success bigint, errors bigint")


def daily_report(spark: SparkSession, base: str, success_statuses: tuple[int, ...] = (3,)) -> DataFrame:
    L = Ledger.open(spark, base)
    out = materialize(R.daily_report(L["collections"], R.day_frame(spark, NOVEMBER), success_statuses))
    B.save_tables(spark, "daily-report", {"summary": R.daily_report_summary(out)})
    return shape(
        out, "day date, rank int, collection_id bigint, serial bigint, policy_number string, created_text string, status_label string"
    )


def export_report_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the report of one day to a CSV file and read it back as text."""
    L = Ledger.open(spark, base)
    report = R.daily_report(L["collections"], R.day_frame(spark, [date.fromisoformat(EXPORT_DAY)]))
    path = R.export_report_csv(report, EXPORT_DAY, out_dir or B.new_folder(spark, "exports"))
    return shape(R.read_export(spark, path), "POLICY_NUMBER string, CREATED_AT string, STATUS string, COLLECTION_ID string, SERIAL string")


def collection_with_lines(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(
        R.collection_with_lines(L["collections"], L["parties"]),
        "collection_id bigint, serial bigint, status_date timestamp_ntz, status int, total_debit decimal(18,5), "
        "policy_number string, customer_name string, line_count int, "
        "lines array<struct<line_no:int,debit:decimal(18,5),credit:decimal(18,5)>>",
    )


def journal_balance_check(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(
        R.journal_balance_check(L["journals"], L["journal_lines"]),
        "journal_id bigint, journal_type int, segment_code string, debit decimal(28,5), credit decimal(28,5), "
        "difference decimal(28,5), balanced boolean",
    )


def policy_ledger_trace(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(
        R.policy_ledger_trace(L["policies"], L["installments"], L["journals"], L["journal_lines"], L["invoices"]),
        "policy_id bigint, journal_id bigint, installments bigint, journal_type int, line_count bigint, "
        "debit decimal(28,5), credit decimal(28,5), invoice_count bigint, open_due decimal(28,5)",
    )


def read_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    """Live premium revenue lines of 2026 journals: a filtered, pruned scan joined to
    its headers (the filters reach both Parquet scans)."""
    lines = read_table(
        spark, base, "journal_lines",
        where=(F.col("journal_type") == 6) & (F.col("serial") == 2) & (F.col("is_deleted") == 0),
        columns=["journal_id", "serial", "account_id", "amount", "cost_center_id", "policy_number"],
    )
    heads = read_table(spark, base, "journals", where=F.col("fiscal_year") == 2026, columns=["journal_id", "segment_code", "journal_date"])
    return shape(
        lines.join(heads, "journal_id"),
        "journal_id bigint, serial int, account_id bigint, amount decimal(18,5), cost_center_id bigint, policy_number string, "
        "segment_code string, journal_date timestamp_ntz",
    )


def recent_successes(spark: SparkSession, base: str, deleted: DataFrame) -> DataFrame:
    """The 100 most recent successes: this run's in processing order, then earlier
    finished collections, without ``deleted`` collections."""
    run = run_for(spark, base)
    this_run = run.outcomes.filter(F.col("status") == "SUCCESS").withColumn("processed_at", ts_literal(run.cfg.as_of))
    out = R.recent_successes(this_run, run.ledger["collections"], deleted)
    return shape(out, "rank int, policy_number string, collection_id bigint, serial bigint, processed_at timestamp_ntz")


# ----------------------------------------------------------------- deletion
def resolve_collection_ids(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(M.resolve_collection_ids(requests, L["collections"]), "request string, collection_id bigint, found boolean")


def delete_collections(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    L = Ledger.open(spark, base)
    deleted = materialize(M.deleted_collections(requests, L["collections"]))
    affected = materialize(M.delete_collections(deleted, L["accepted_policies"]))
    children = {name: spark.read.parquet(table_path(base, name)) for name in ("col_history", "col_payments", "col_entries")}
    changed = M.reset_staging(affected, L["staged_policies"])
    tables = M.remaining_children(children, deleted) | {
        "collections": M.remaining_collections(L["collections"], deleted),
        "accepted_policies": M.remaining_accepted(L["accepted_policies"], deleted),
        "staged_policies": M.next_staging_after_reset(L["staged_policies"], changed),
    }
    B.save_tables(spark, "deleted", tables)
    return shape(affected, "collection_id bigint, policy_number string")


def reset_staging(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    L = Ledger.open(spark, base)
    deleted = M.deleted_collections(requests, L["collections"])
    affected = M.delete_collections(deleted, L["accepted_policies"])
    changed = materialize(M.reset_staging(affected, L["staged_policies"]))
    tables = {
        "staged_policies": M.next_staging_after_reset(L["staged_policies"], changed),
        "accepted_policies": M.remaining_accepted(L["accepted_policies"], deleted),
    }
    B.save_tables(spark, "reset", tables)
    return shape(changed, STAGING_DDL)


def collection_history_after_delete(spark: SparkSession, base: str) -> DataFrame:
    """Delete the collections that the back office asked to delete, with all their child
    rows, and list the child rows that are left."""
    read = lambda name: spark.read.parquet(table_path(base, name))
    collections = read("collections")
    requested = read("deletion_requests").select("collection_id").distinct()
    deleted = materialize(collections.join(requested, "collection_id", "left_semi").select("collection_id"))
    children = M.remaining_children({name: read(name) for name in ("col_history", "col_payments", "col_entries")}, deleted)
    tables = B.save_tables(spark, "deleted", children | {"collections": M.remaining_collections(collections, deleted)})
    keys = {"col_history": "history_id", "col_payments": "payment_id", "col_entries": "entry_id"}
    left = None
    for name, key in keys.items():
        rows = tables[name].select(F.lit(name).alias("child_table"), F.col(key).alias("row_id"), "collection_id")
        left = rows if left is None else left.unionByName(rows)
    return shape(left, "child_table string, row_id bigint, collection_id bigint")


def netting_log(spark: SparkSession, base: str) -> DataFrame:
    """Write a run's nettings and their log, and check that they pair one to one."""
    run = run_for(spark, base)
    # A collection is netted once, so its new id also names the netting and its log row.
    named = P.nettings(run.posted, run.cfg).withColumn("netting_id", F.col("collection_id"))
    log = P.netting_log(run.posted, run.cfg).withColumn("log_id", F.col("netting_id"))
    tables = B.save_tables(spark, "nettings", {"nettings": named, "netting_log": log})
    sides = tables["nettings"].select("netting_id", F.lit(1).alias("side")).unionByName(tables["netting_log"].select("netting_id", F.lit(2).alias("side")))
    if not sides.groupBy("netting_id").agg(F.sum("side").alias("both"), F.count("*").alias("n")).filter("both <> 3 or n <> 2").isEmpty():
        raise ValueError("nettings and their log do not pair one to one")
    return shape(tables["netting_log"], "log_id bigint, netting_id bigint, collection_id bigint, receipt_journal_id bigint, created_at timestamp_ntz")
