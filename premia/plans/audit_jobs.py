"""Jobs that check the ledger and state what agents earned and customers owe."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.operators import audit as A
from premia.operators import enrich as E
from premia.plans import batch as B
from premia.plans.jobs import RUN_AS_OF, run_for, shape
from premia.plans.posting_run import PostingRun
from premia.session import materialize
from premia.sources.tables import Ledger, table_path


def reconcile_collections(spark: SparkSession, base: str) -> DataFrame:
    """Collections that disagree with their receipt, acceptance, history or payments."""
    L = Ledger.open(spark, base)
    children = {name: spark.read.parquet(table_path(base, name)) for name in ("col_history", "col_payments", "col_entries")}
    out = A.reconcile_collections(L["collections"], L["accepted_policies"], L["journals"], children, PostingConfig(as_of=RUN_AS_OF))
    return shape(out, "collection_id bigint, problem string, policy_number string")


def agent_commission_statement(spark: SparkSession, base: str) -> DataFrame:
    """Commission, tax and open amounts per agent and month."""
    L = Ledger.open(spark, base)
    out = A.agent_commission_statement(L["journals"], L["journal_lines"], L["invoices"], L["parties"], PostingConfig(as_of=RUN_AS_OF))
    return shape(
        out,
        "agent_id bigint, month date, agent_name string, note_count bigint, gross decimal(28,5), tax decimal(28,5), "
        "net decimal(28,5), unpaid decimal(28,5)",
    )


def receivables_after_posting(spark: SparkSession, base: str) -> DataFrame:
    """Post all pending policies, then list what customers still owe, by age."""
    run = run_for(spark, base)
    after = B.next_ledger(run.ledger, B.write_posting_batch(run))
    out = A.open_receivables(after["invoices"], run.cfg.run_date)
    return shape(out, "customer_id bigint, bucket string, invoice_count bigint, open_due_lc decimal(38,11), oldest_due date")


def trial_balance_after_posting(spark: SparkSession, base: str) -> DataFrame:
    """Post all pending policies, then balance old and new entries together.

    A run that stops because its references exist already leaves the old ledger's balance.
    """
    run = run_for(spark, base)
    ledger = run.ledger
    try:
        ledger = B.next_ledger(ledger, B.write_posting_batch(run))
    except B.SegmentCodeConflict:
        pass
    entries = A.ledger_entries(ledger["journals"], ledger["journal_lines"])
    return shape(
        A.trial_balance(entries),
        "fiscal_year int, currency string, account_id bigint, line_count bigint, debit decimal(28,5), credit decimal(28,5), "
        "balance decimal(28,5)",
    )


def customer_account_statement(spark: SparkSession, base: str) -> DataFrame:
    """All receivable entries of every customer, in order and with a running balance."""
    L = Ledger.open(spark, base)
    out = A.customer_account_statement(L["journals"], L["journal_lines"], L["parties"], PostingConfig(as_of=RUN_AS_OF))
    return shape(
        out,
        "journal_id bigint, serial int, customer_id bigint, customer_name string, currency string, entry_no bigint, "
        "journal_date timestamp_ntz, segment_code string, debit decimal(18,5), credit decimal(18,5), balance decimal(28,5)",
    )


def run_over(ledger: Ledger, numbers: DataFrame) -> PostingRun:
    """A posting run over the given policy numbers instead of the pending ones."""
    known = numbers.filter("policy_number is not null").select("policy_number").distinct()
    requests = known.select(F.lit(0).cast("long").alias("id"), "policy_number", F.lit(0).cast("long").alias("position"))
    return PostingRun(ledger, PostingConfig(as_of=RUN_AS_OF), requests)


def commission_audit(spark: SparkSession, base: str) -> DataFrame:
    """What earlier collections should have paid in commission by today's rules, next to
    what their credit notes paid."""
    L = Ledger.open(spark, base)
    earlier = L["collections"].filter("calc_flag in (0, 1) and lines is null")
    earlier = earlier.select("collection_id", "policy_number", F.to_date("created_at").alias("payment_date"))
    run = run_over(L, earlier)
    linked = run.facts.filter("pre_reason is null").select("policy_number").join(run.link, "policy_number")
    eligible = E.receivable_without_agent(linked, L["journal_lines"], run.cfg).filter("not null_agent_line")
    requests = earlier.select("policy_number", "payment_date").distinct().join(eligible, "policy_number", "left_semi")
    earned = A.earned_commission(run.priced_on(requests), run.context, L["exchange_rates"])
    credited = A.credited_commission(L["col_entries"], L["journals"], L["journal_lines"], run.cfg)
    out = earlier.join(earned, ["policy_number", "payment_date"], "left").join(credited, "collection_id", "left")
    out = out.fillna(0, ["expected", "credited"]).withColumn("difference", F.col("credited") - F.col("expected"))
    return shape(
        out, "collection_id bigint, policy_number string, expected decimal(28,5), credited decimal(28,5), difference decimal(28,5)"
    )


def commission_deadlines(
    spark: SparkSession, base: str, first: date = date(2026, 12, 1), last: date = date(2027, 3, 1)
) -> DataFrame:
    """The days from ``first`` to ``last`` after which an uncollected policy earns less commission."""
    L = Ledger.open(spark, base)
    run = run_over(L, L["policies"].join(L["accepted_policies"], "policy_number", "left_anti"))
    ends = materialize(A.band_ends(run.basis, run.context, L["commission_rules"], first, last))
    days = ends.select("policy_number", F.explode(F.array("last_day", F.date_add("last_day", 1))).alias("payment_date"))
    drops = A.commission_drops(run.priced_on(days.distinct()), ends)
    return shape(
        drops.join(run.context.select("policy_number", "agent_id"), "policy_number"),
        "policy_number string, last_day date, agent_id bigint, commission decimal(38,10), next_commission decimal(38,10), "
        "loss decimal(38,10)",
    )
