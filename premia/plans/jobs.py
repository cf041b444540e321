"""Runnable jobs over a folder of accounting tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding one Parquet
dataset per table, and returns a lazy DataFrame with a fixed schema.  Posting jobs use
the daily run clock ``RUN_AS_OF`` unless a configuration is given.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.config import PostingConfig
from premia.functions.clock import date_literal
from premia.operators import commission as C
from premia.operators import enrich as E
from premia.operators import numbering as N
from premia.operators import posting as P
from premia.operators import staging as S
from premia.plans import batch as B
from premia.plans.posting_run import KEYS, PostingRun
from premia.sources.tables import Ledger

RUN_AS_OF = datetime(2026, 12, 1, 10, 0, 0)
QUOTE_DATES = (date(2026, 12, 1), date(2027, 1, 15))


def shape(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of a DDL schema string, in its order."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_for(spark: SparkSession, base: str, cfg: PostingConfig | None = None) -> PostingRun:
    return PostingRun(Ledger.open(spark, base), cfg or PostingConfig(as_of=RUN_AS_OF))


# ------------------------------------------------------------------ staging reads
def pending_policies(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    out = S.pending_policies(L["staged_policies"], L["accepted_policies"])
    return shape(out, "id bigint, policy_number string, element_id string, created_at timestamp_ntz, position bigint")


def latest_pending(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    out = S.latest_pending(L["staged_policies"], L["accepted_policies"])
    return shape(out, "id bigint, policy_number string, element_id string, created_at timestamp_ntz, position bigint")


def cleanup_staging(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(S.cleanup_staging(L["staged_policies"]), STAGING_DDL)


def already_accepted(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    return shape(S.already_accepted(L["staged_policies"], L["accepted_policies"]), "policy_number string, accepted boolean")


def search_records(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    out = S.search_records(L["staged_policies"], (1, 3), datetime(2026, 11, 1), datetime(2026, 12, 1), "grp")
    return shape(
        out,
        "id bigint, policy_number string, element_id string, created_at timestamp_ntz, processed_flag int, error_msg string, rank bigint",
    )


STAGING_DDL = (
    "id bigint, element_id string, policy_number string, created_at timestamp_ntz, processed_flag int, "
    "processed_at timestamp_ntz, error_msg string"
)


# ------------------------------------------------------------------- enrichment
def policy_lookup(spark: SparkSession, base: str) -> DataFrame:
    L = Ledger.open(spark, base)
    out = E.policy_lookup(L["staged_policies"], L["policies"], L["parties"])
    return shape(
        out,
        "policy_number string, found boolean, policy_id bigint, first_subject_id bigint, customer_id bigint, customer_name string",
    )


def policy_context(spark: SparkSession, base: str) -> DataFrame:
    out = run_for(spark, base).context
    return shape(
        out,
        "policy_number string, policy_id bigint, customer_id bigint, premium decimal(18,5), currency string, "
        "payment_method int, rate decimal(12,6), payee string, branch_id bigint, agent_id bigint",
    )


def exchange_rate_lookup(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    out = E.exchange_rate_lookup(run.context.select("currency"), run.ledger["exchange_rates"], run.cfg.run_date)
    return shape(out, "currency string, rate decimal(12,6), has_rate boolean")


def policy_parties(spark: SparkSession, base: str) -> DataFrame:
    out = run_for(spark, base).context
    return shape(out, "policy_number string, customer_id bigint, payee string, branch_id bigint, agent_id bigint, agent_found boolean")


def ledger_link(spark: SparkSession, base: str) -> DataFrame:
    out = run_for(spark, base).link
    return shape(out, "policy_number string, journal_id bigint, invoice_serial bigint, invoice_line int, linked boolean")


def cost_center_lookup(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).cost_centers, "policy_number string, cost_center_id bigint")


def netting_invoice(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).netting, "policy_number string, journal_id bigint, netting_invoice bigint, nets boolean")


# ------------------------------------------------------------------- commission
def commission_basis(spark: SparkSession, base: str) -> DataFrame:
    return shape(
        run_for(spark, base).basis,
        "policy_number string, basis_no int, installment_id bigint, journal_id bigint, cost_center_id bigint, "
        "account_id bigint, effective_date timestamp_ntz",
    )


def commission_days(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).days, "policy_number string, effective_date timestamp_ntz, days int")


RULE_DDL = (
    "policy_number string, basis_no int, kind string, comm_type int, from_day int, to_day int, "
    "percentage decimal(7,4), is_taxable int"
)


def commission_rule_match(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).rule_match, RULE_DDL)


def commission_rule_fallback(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).rule_fallback, RULE_DDL)


def commission_tax_lookup(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).tax, "policy_number string, account_id bigint, agent_id bigint, tax_pct decimal(7,4)")


def commission_rates(spark: SparkSession, base: str) -> DataFrame:
    return shape(
        run_for(spark, base).rates,
        "policy_number string, line_no int, basis_no int, comm_type int, from_day int, to_day int, "
        "percentage decimal(7,4), is_taxable int, tax_pct decimal(7,4)",
    )


AMOUNTS_DDL = (
    "policy_number string, line_no int, comm_type int, percentage decimal(7,4), is_taxable int, tax_pct decimal(7,4), "
    "premium decimal(18,5), amount decimal(38,10), gross decimal(38,10)"
)


def commission_amounts(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).amounts, AMOUNTS_DDL)


def commission_eligibility(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).eligibility, "policy_number string, null_agent_line boolean, has_rule boolean, eligible boolean")


def commission_posting_amounts(spark: SparkSession, base: str) -> DataFrame:
    return shape(
        run_for(spark, base).posting_amounts,
        "policy_number string, line_no int, comm_type int, comm decimal(18,5), comm_lc decimal(18,5), tax decimal(18,5), "
        "pct_fraction decimal(9,6), tax_fraction decimal(9,6), is_taxable int",
    )


def commission_quote(spark: SparkSession, base: str, payment_dates: tuple[date, ...] = QUOTE_DATES) -> DataFrame:
    """Commission each pending policy would earn if paid on each requested date.

    No validation applies; one line per matched rule, priced as in a posting run but
    with the requested payment date.
    """
    run = run_for(spark, base)
    requests = run.numbers.withColumn("payment_date", F.explode(F.array(*[date_literal(d) for d in payment_dates])))
    return shape(
        run.priced_on(requests),
        "policy_number string, payment_date date, line_no int, comm_type int, from_day int, to_day int, "
        "percentage decimal(7,4), is_taxable int, tax_pct decimal(7,4), days int, amount decimal(38,10), gross decimal(38,10)",
    )


# ------------------------------------------------------------------- validation
def validate_policies(spark: SparkSession, base: str) -> DataFrame:
    return shape(run_for(spark, base).validation, "id bigint, policy_number string, position bigint, status string, reason string")


OUTCOME_DDL = (
    "id bigint, policy_number string, position bigint, status string, reason string, collection_id bigint, "
    "collection_serial bigint"
)


def post_pending_policies(spark: SparkSession, base: str) -> DataFrame:
    """Post every pending policy: all tables of the run are written and committed."""
    return shape(B.post(run_for(spark, base)), OUTCOME_DDL)


def process_summary(spark: SparkSession, base: str) -> DataFrame:
    out = run_for(spark, base).outcomes.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        F.count_if(F.col("status") == "ERROR").alias("error_count"),
        F.count_if(F.col("status") == "DUPLICATE").alias("duplicate_count"),
    )
    return shape(out, "total_count bigint, success_count bigint, error_count bigint, duplicate_count bigint")


# ---------------------------------------------------------------- numbering
def assign_collection_ids(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.assign_collection_ids(run.posted, run.notes), "kind string, policy_number string, seq int, new_id bigint, serial bigint")


def journal_numbers(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.journal_numbers(run.posted, run.notes, run.cfg), "journal_id bigint, journal_type int, fiscal_year int, journal_no bigint")


def journal_references(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.journal_references(run.posted, run.notes, run.cfg),
        "journal_id bigint, journal_type int, segment_code string, journal_date timestamp_ntz, fiscal_year int, month int",
    )


def segment_code_conflicts(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    refs = P.journal_references(run.posted, run.notes, run.cfg)
    return shape(N.segment_code_conflicts(refs, run.ledger["journals"], run.cfg), "journal_id bigint, segment_code string, existing_journal_id bigint")


def advance_journal_counters(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    nums = P.journal_numbers(run.posted, run.notes, run.cfg)
    counters = N.stored_counters(run.ledger["journals"], run.cfg)
    return shape(
        N.advance_journal_counters(nums, counters, run.cfg),
        "journal_type int, fiscal_year int, old_counter bigint, posted bigint, new_counter bigint",
    )


# ------------------------------------------------------------------ posted rows
def collection_headers(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.collection_headers(run.posted, run.cfg), COLLECTION_HEADER_DDL)


COLLECTION_HEADER_DDL = (
    "collection_id bigint, serial bigint, policy_number string, customer_id bigint, branch_id bigint, cashier_id bigint, "
    "col_type int, source string, total_debit decimal(18,5), total_credit decimal(18,5), status int, "
    "status_date timestamp_ntz, created_at timestamp_ntz, calc_flag int, receipt_journal_id bigint"
)


def collection_details(spark: SparkSession, base: str) -> DataFrame:
    return shape(
        P.collection_details(run_for(spark, base).posted),
        "collection_id bigint, journal_id bigint, line_serial int, invoice_serial bigint, amount decimal(18,5), "
        "due_amount decimal(18,5), paid_amount decimal(18,5), virtual_due decimal(18,5), rate decimal(12,6)",
    )


def collection_payments(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.collection_payments(run.posted, run.cfg),
        "collection_id bigint, serial int, payment_method int, amount decimal(18,5), local_amount decimal(31,11), "
        "rate decimal(12,6), currency string, due_amount decimal(18,5), payee string, customer_id bigint, "
        "account_id bigint, bank_id bigint, bank_branch_id bigint",
    )


def collection_summary(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.collection_summary(run.posted, run.cfg),
        "collection_id bigint, side int, account_id bigint, amount decimal(18,5), local_amount decimal(31,11), "
        "rate decimal(12,6), currency string, customer_id bigint, agent_id bigint, journal_id bigint, invoice_serial bigint",
    )


def status_history(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.status_history(run.posted, run.cfg), "collection_id bigint, step int, status int, created_at timestamp_ntz")


def commission_accruals(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.commission_accruals(run.notes, run.cfg),
        "collection_id bigint, line_no int, accrual_serial int, parent_journal_id bigint, customer_id bigint, "
        "agent_id bigint, debit_account bigint, cost_center_id bigint, credit_account bigint, amount decimal(18,5), "
        "local_amount decimal(18,5), paid decimal(18,5), rate decimal(12,6), currency string, comm_type int, "
        "fraction decimal(9,6)",
    )


def commission_accrual_details(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.commission_accrual_details(run.notes, run.cfg),
        "collection_id bigint, line_no int, accrual_serial int, payment_method int, amount decimal(18,5), "
        "tax_fraction decimal(9,6), tax decimal(18,5), cn_journal_id bigint",
    )


def credit_note_headers(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.credit_note_headers(run.notes, run.cfg),
        "journal_id bigint, journal_type int, segment_code string, source string, journal_date timestamp_ntz, "
        "fiscal_year int, month int, total decimal(18,5), sub_type int, branch_id bigint, is_posted int, policy_number string",
    )


def credit_note_lines(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.credit_note_lines(run.notes, run.cfg),
        "journal_id bigint, serial int, side int, account_id bigint, amount decimal(18,5), amount_lc decimal(18,5), "
        "currency string, rate decimal(12,6), cost_center_id bigint, customer_id bigint, agent_id bigint, "
        "journal_type int, is_deleted int, policy_number string",
    )


INVOICE_DDL = (
    "invoice_serial bigint, journal_id bigint, line_serial int, customer_id bigint, journal_type int, "
    "amount decimal(18,5), amount_lc decimal(18,5), exrate decimal(12,6), due_amount decimal(18,5), "
    "due_amount_fc decimal(18,5), due_date date, status int, status_date date"
)


def credit_note_invoices(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.credit_note_invoices(run.notes, run.cfg), INVOICE_DDL)


def invoice_links(spark: SparkSession, base: str) -> DataFrame:
    return shape(
        P.invoice_links(run_for(spark, base).notes),
        "policy_number string, premium_journal_id bigint, premium_invoice_serial bigint, cn_journal_id bigint, cn_invoice_serial bigint",
    )


def receipt_agent(spark: SparkSession, base: str) -> DataFrame:
    out = run_for(spark, base).posted.select("policy_number", F.col("receipt_agent_id").alias("agent_id"))
    return shape(out, "policy_number string, agent_id bigint")


def receipt_headers(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.receipt_headers(run.posted, run.cfg),
        "journal_id bigint, journal_type int, segment_code string, source string, journal_date timestamp_ntz, "
        "fiscal_year int, month int, total decimal(18,5), branch_id bigint, cashier_id bigint, is_posted int, policy_number string",
    )


def receipt_lines(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.receipt_lines(run.posted, run.cfg),
        "journal_id bigint, serial int, side int, account_id bigint, amount decimal(18,5), amount_lc decimal(18,5), "
        "currency string, rate decimal(12,6), payment_method int, customer_id bigint, agent_id bigint, branch_id bigint, "
        "deposit_date date, bank_date date, journal_type int, is_deleted int, payee string",
    )


def receipt_invoices(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(P.receipt_invoices(run.posted, run.cfg), INVOICE_DDL)


def nettings(spark: SparkSession, base: str) -> DataFrame:
    """The nettings of a posting run, which also writes their log."""
    return shape(
        B.write_posting_batch(run_for(spark, base))["nettings"],
        "collection_id bigint, premium_journal_id bigint, premium_line int, receipt_journal_id bigint, receipt_line int, "
        "invoice_serial bigint, amount decimal(18,5), amount2 decimal(18,5), amount_lc decimal(18,5), netting_date timestamp_ntz",
    )


def transaction_log(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.transaction_log(run.posted, run.notes, run.cfg),
        "collection_id bigint, collection_serial bigint, policy_number string, journal_id bigint, kind string, "
        "comm_type int, segment_code string, amount decimal(18,5)",
    )


def finalize_collections(spark: SparkSession, base: str) -> DataFrame:
    run = run_for(spark, base)
    return shape(
        P.finalize_collections(run.posted, run.cfg),
        "collection_id bigint, calc_flag int, status int, status_date timestamp_ntz, receipt_journal_id bigint",
    )


def accept_policies(spark: SparkSession, base: str) -> DataFrame:
    """The accepted rows that a posting run adds; it also clears their staging rows."""
    return shape(
        B.write_posting_batch(run_for(spark, base))["accepted_policies_added"],
        "id bigint, policy_number string, element_id string, created_at timestamp_ntz, processed_flag int, "
        "processed_at timestamp_ntz, collection_id bigint, collection_serial bigint",
    )
