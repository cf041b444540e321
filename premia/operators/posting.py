"""Rows a posting run writes, generated in their final state.

``posted`` has one row per policy that posts and ``notes`` one row per credit note (see
:class:`premia.plans.posting_run.PostingRun`).  Every function here is a projection of
one of them, or a small fixed fan-out of it (journal lines), so the work is narrow and
needs no shuffle beyond the ones that built the two frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import r5
from premia.functions.clock import date_literal, no_date, ts_literal
from premia.operators.numbering import reference_text
from premia.schemas import LOCAL_EXACT, MONEY, RATE

NETTED_STATUS = 5
HISTORY_STATUSES = (1, 2, 3)


def _by_type(comm_type: Column, cfg: PostingConfig, attr: str) -> Column:
    expr = None
    for t in cfg.commission_types:
        value = F.lit(getattr(t, attr))
        expr = F.when(comm_type == t.code, value) if expr is None else expr.when(comm_type == t.code, value)
    return expr


def _money_zero() -> Column:
    return F.lit(0).cast(MONEY)


def _nets() -> Column:
    return F.col("netting_invoice").isNotNull()


def _final_state(cfg: PostingConfig) -> dict[str, Column]:
    """Commission flag, status and receipt link of a collection after netting."""
    return {
        "calc_flag": F.when(F.col("n_lines") > 0, 1).otherwise(0),
        "status": F.when(_nets(), NETTED_STATUS).otherwise(HISTORY_STATUSES[-1]),
        "status_date": ts_literal(cfg.as_of),
        "receipt_journal_id": F.when(_nets(), F.col("receipt_journal_id")),
    }


def finalize_collections(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Commission flag, netted status and receipt link of each new collection."""
    return posted.select("collection_id", *[c.alias(name) for name, c in _final_state(cfg).items()])


def collection_headers(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One collection header per posted policy, final state after netting."""
    final = _final_state(cfg)
    return posted.select(
        "collection_id",
        F.col("collection_serial").alias("serial"),
        "policy_number",
        "customer_id",
        "branch_id",
        F.lit(cfg.collection_cashier).cast("long").alias("cashier_id"),
        F.lit(cfg.collection_type).alias("col_type"),
        F.lit(cfg.collection_source).alias("source"),
        F.col("premium").alias("total_debit"),
        _money_zero().alias("total_credit"),
        final["status"].alias("status"),
        final["status_date"].alias("status_date"),
        ts_literal(cfg.as_of).alias("created_at"),
        final["calc_flag"].alias("calc_flag"),
        final["receipt_journal_id"].alias("receipt_journal_id"),
    )


def collection_details(posted: DataFrame) -> DataFrame:
    """One detail line per collection on the premium journal's line 1 and invoice."""
    return posted.select(
        "collection_id",
        F.col("premium_journal_id").alias("journal_id"),
        F.lit(1).alias("line_serial"),
        F.col("premium_invoice_serial").alias("invoice_serial"),
        F.col("premium").alias("amount"),
        F.when(_nets(), _money_zero()).otherwise(F.col("premium")).alias("due_amount"),
        F.col("premium").alias("paid_amount"),
        F.col("premium").alias("virtual_due"),
        "rate",
    )


def collection_payments(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One payment per collection; the local amount is premium x rate, unrounded."""
    return posted.select(
        "collection_id",
        F.lit(1).alias("serial"),
        "payment_method",
        F.col("premium").alias("amount"),
        (F.col("premium") * F.col("rate")).cast(LOCAL_EXACT).alias("local_amount"),
        "rate",
        "currency",
        F.col("premium").alias("due_amount"),
        "payee",
        "customer_id",
        F.lit(cfg.payment_account).cast("long").alias("account_id"),
        F.lit(cfg.bank_id).cast("long").alias("bank_id"),
        F.lit(cfg.bank_branch_id).cast("long").alias("bank_branch_id"),
    )


def collection_summary(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One receivable credit row per collection (it does not aggregate)."""
    return posted.select(
        "collection_id",
        F.lit(2).alias("side"),
        F.lit(cfg.receivable_account).cast("long").alias("account_id"),
        F.col("premium").alias("amount"),
        (F.col("premium") * F.col("rate")).cast(LOCAL_EXACT).alias("local_amount"),
        "rate",
        "currency",
        "customer_id",
        "agent_id",
        F.col("premium_journal_id").alias("journal_id"),
        F.col("premium_invoice_serial").alias("invoice_serial"),
    )


def status_history(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Created, two intermediate states and netted, for every new collection."""
    statuses = F.array(*[F.lit(s) for s in HISTORY_STATUSES])
    statuses = F.when(_nets(), F.concat(statuses, F.array(F.lit(NETTED_STATUS)))).otherwise(statuses)
    rows = posted.select("collection_id", F.posexplode(statuses).alias("_pos", "status"))
    return rows.select(
        "collection_id", (F.col("_pos") + 1).cast("int").alias("step"), "status", ts_literal(cfg.as_of).alias("created_at")
    )


def commission_accruals(notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One accrual per posting commission line, with the accounts of its type."""
    return notes.select(
        "collection_id",
        "line_no",
        _by_type(F.col("comm_type"), cfg, "accrual_serial").alias("accrual_serial"),
        F.col("premium_journal_id").alias("parent_journal_id"),
        "customer_id",
        F.when(F.col("agent_id").isNotNull(), F.col("agent_id")).otherwise(F.col("customer_id")).alias("agent_id"),
        _by_type(F.col("comm_type"), cfg, "debit_account").cast("long").alias("debit_account"),
        "cost_center_id",
        _by_type(F.col("comm_type"), cfg, "accrual_credit_account").cast("long").alias("credit_account"),
        F.col("comm").alias("amount"),
        F.col("comm_lc").alias("local_amount"),
        F.col("comm_lc").alias("paid"),
        "rate",
        "currency",
        "comm_type",
        F.col("pct_fraction").alias("fraction"),
    )


def commission_accrual_details(notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One detail per accrual, linked to its own credit note."""
    return notes.select(
        "collection_id",
        "line_no",
        _by_type(F.col("comm_type"), cfg, "accrual_serial").alias("accrual_serial"),
        "payment_method",
        F.col("comm").alias("amount"),
        "tax_fraction",
        "tax",
        F.col("journal_id").alias("cn_journal_id"),
    )


def _note_text(kind: Column, serial: Column) -> Column:
    return F.format_string("%s commission, collection %d", kind, serial)


def credit_note_headers(notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One posted credit-note journal per commission line."""
    return notes.select(
        "journal_id",
        F.lit(cfg.credit_note_type).alias("journal_type"),
        "segment_code",
        F.lit(cfg.collection_source).alias("source"),
        ts_literal(cfg.as_of).alias("journal_date"),
        F.lit(cfg.fiscal_year).alias("fiscal_year"),
        F.lit(cfg.as_of.month).alias("month"),
        F.col("comm_lc").alias("total"),
        F.lit(cfg.default_currency).alias("currency"),
        _by_type(F.col("comm_type"), cfg, "cn_sub_type").alias("sub_type"),
        F.lit(cfg.default_branch).cast("long").alias("branch_id"),
        F.lit(1).alias("is_posted"),
        "policy_number",
        _note_text(_by_type(F.col("comm_type"), cfg, "name"), F.col("collection_serial")).alias("notes"),
    )


def _net_commission() -> Column:
    return r5(F.col("comm_lc") - F.col("tax"))


def credit_note_lines(notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Net commission owed to the agent, withheld tax when positive, and the expense
    debit.  A zero or negative tax drops the tax line."""
    def line(serial: int, side: int, account: Column, amount: Column, cc: Column) -> Column:
        return F.struct(
            F.lit(serial).alias("serial"),
            F.lit(side).alias("side"),
            account.cast("long").alias("account_id"),
            amount.cast(MONEY).alias("amount"),
            cc.alias("cost_center_id"),
        )

    lines = F.array(
        line(1, 2, F.lit(cfg.commission_payable_account), _net_commission(), F.lit(None).cast("long")),
        line(2, 2, F.lit(cfg.tax_account), F.col("tax"), F.col("cost_center_id")),
        line(3, 1, _by_type(F.col("comm_type"), cfg, "debit_account"), F.col("comm_lc"), F.col("cost_center_id")),
    )
    kept = F.filter(lines, lambda l: (l["serial"] != 2) | (F.col("tax") > 0))
    rows = notes.select("journal_id", "policy_number", "agent_id", F.inline(kept))
    return rows.select(
        "journal_id",
        F.col("serial").cast("int"),
        F.col("side").cast("int"),
        "account_id",
        "amount",
        F.col("amount").alias("amount_lc"),
        F.lit(cfg.default_currency).alias("currency"),
        F.lit(1).cast(RATE).alias("rate"),
        "cost_center_id",
        F.col("agent_id").alias("customer_id"),
        "agent_id",
        F.lit(cfg.credit_note_type).alias("journal_type"),
        F.lit(0).alias("is_deleted"),
        "policy_number",
    )


def credit_note_invoices(notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One open invoice to the agent per credit note for the net commission."""
    net = _net_commission()
    run_day = date_literal(cfg.run_date)
    return notes.select(
        "invoice_serial",
        "journal_id",
        F.lit(1).alias("line_serial"),
        F.col("agent_id").alias("customer_id"),
        F.lit(cfg.credit_note_type).alias("journal_type"),
        net.alias("amount"),
        net.alias("amount_lc"),
        F.col("rate").alias("exrate"),
        net.alias("due_amount"),
        net.alias("due_amount_fc"),
        run_day.alias("due_date"),
        F.lit(0).alias("status"),
        run_day.alias("status_date"),
    )


def invoice_links(notes: DataFrame) -> DataFrame:
    """Links each credit note and its invoice to the premium journal and invoice."""
    return notes.select(
        "policy_number",
        "premium_journal_id",
        "premium_invoice_serial",
        F.col("journal_id").alias("cn_journal_id"),
        F.col("invoice_serial").alias("cn_invoice_serial"),
    )


def _receipt_reference(cfg: PostingConfig) -> Column:
    return reference_text(F.lit(cfg.receipt_prefix), ts_literal(cfg.as_of), F.col("rv_no"))


def receipt_headers(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One posted receipt journal per collection for the unconverted premium."""
    return posted.select(
        F.col("receipt_journal_id").alias("journal_id"),
        F.lit(cfg.receipt_type).alias("journal_type"),
        _receipt_reference(cfg).alias("segment_code"),
        F.lit(cfg.receipt_source).alias("source"),
        ts_literal(cfg.as_of).alias("journal_date"),
        F.lit(cfg.fiscal_year).alias("fiscal_year"),
        F.lit(cfg.as_of.month).alias("month"),
        F.col("premium").alias("total"),
        "currency",
        "branch_id",
        F.lit(cfg.receipt_cashier).cast("long").alias("cashier_id"),
        F.lit(1).alias("is_posted"),
        "policy_number",
        F.format_string("Receipt, collection %d", F.col("collection_serial")).alias("notes"),
    )


def receipt_lines(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Cash debit and receivable credit of each receipt, for its total."""
    def line(serial: int, side: int, account: int, customer: Column, agent: Column) -> Column:
        return F.struct(
            F.lit(serial).alias("serial"),
            F.lit(side).alias("side"),
            F.lit(account).cast("long").alias("account_id"),
            customer.cast("long").alias("customer_id"),
            agent.cast("long").alias("agent_id"),
        )

    lines = F.array(
        line(1, 1, cfg.cash_account, F.lit(None), F.lit(None)),
        line(2, 2, cfg.receivable_account, F.col("customer_id"), F.col("receipt_agent_id")),
    )
    rows = posted.select(
        F.col("receipt_journal_id").alias("journal_id"), "premium", "currency", "payment_method", "rate", "payee", F.inline(lines)
    )
    return rows.select(
        "journal_id",
        F.col("serial").cast("int"),
        F.col("side").cast("int"),
        "account_id",
        F.col("premium").alias("amount"),
        F.col("premium").alias("amount_lc"),
        "currency",
        F.round(F.col("rate"), 5).cast(RATE).alias("rate"),
        "payment_method",
        "customer_id",
        "agent_id",
        F.lit(cfg.default_branch).cast("long").alias("branch_id"),
        no_date().alias("deposit_date"),
        no_date().alias("bank_date"),
        F.lit(cfg.receipt_type).alias("journal_type"),
        F.lit(0).alias("is_deleted"),
        "payee",
    )


def receipt_invoices(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One open invoice to the customer per receipt, on receipt line 2."""
    run_day = date_literal(cfg.run_date)
    return posted.select(
        F.col("receipt_invoice_serial").alias("invoice_serial"),
        F.col("receipt_journal_id").alias("journal_id"),
        F.lit(2).alias("line_serial"),
        "customer_id",
        F.lit(cfg.credit_note_type).alias("journal_type"),
        F.col("premium").alias("amount"),
        F.col("premium").alias("amount_lc"),
        F.round(F.col("rate"), 5).cast(RATE).alias("exrate"),
        F.col("premium").alias("due_amount"),
        _money_zero().alias("due_amount_fc"),
        run_day.alias("due_date"),
        F.lit(0).alias("status"),
        run_day.alias("status_date"),
    )


def nettings(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Each receipt netted against the premium debit note for the full premium."""
    return posted.filter(_nets()).select(
        "collection_id",
        F.col("premium_journal_id").alias("premium_journal_id"),
        F.lit(1).alias("premium_line"),
        "receipt_journal_id",
        F.lit(2).alias("receipt_line"),
        F.col("netting_invoice").alias("invoice_serial"),
        F.col("premium").alias("amount"),
        F.col("premium").alias("amount2"),
        F.col("premium").alias("amount_lc"),
        ts_literal(cfg.as_of).alias("netting_date"),
    )


def netting_log(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One log row per netting; a netting is identified by its collection."""
    return posted.filter(_nets()).select(
        "collection_id",
        F.col("collection_id").alias("netting_id"),
        "receipt_journal_id",
        ts_literal(cfg.as_of).alias("created_at"),
    )


def transaction_log(posted: DataFrame, notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One audit row per journal posted: credit notes with their type, and receipts."""
    cn = notes.select(
        "collection_id",
        "collection_serial",
        "policy_number",
        "journal_id",
        F.lit("CN").alias("kind"),
        "comm_type",
        "segment_code",
        F.col("comm_lc").alias("amount"),
    )
    rv = posted.select(
        "collection_id",
        "collection_serial",
        "policy_number",
        F.col("receipt_journal_id").alias("journal_id"),
        F.lit("RV").alias("kind"),
        F.lit(None).cast("int").alias("comm_type"),
        _receipt_reference(cfg).alias("segment_code"),
        F.col("premium").alias("amount"),
    )
    return cn.unionByName(rv)


def journal_numbers(posted: DataFrame, notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Number of each journal the run creates, per type and fiscal year."""
    cn = notes.select("journal_id", F.lit(cfg.credit_note_type).alias("journal_type"), F.col("journal_no").cast("long"))
    rv = posted.select(
        F.col("receipt_journal_id").alias("journal_id"), F.lit(cfg.receipt_type).alias("journal_type"), F.col("rv_no").cast("long").alias("journal_no")
    )
    return cn.unionByName(rv).select("journal_id", "journal_type", F.lit(cfg.fiscal_year).alias("fiscal_year"), "journal_no")


def journal_references(posted: DataFrame, notes: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Reference text, date and period of each new journal."""
    cn = notes.select(
        "journal_id",
        F.lit(cfg.credit_note_type).alias("journal_type"),
        "segment_code",
        _note_text(_by_type(F.col("comm_type"), cfg, "name"), F.col("collection_serial")).alias("notes"),
    )
    rv = posted.select(
        F.col("receipt_journal_id").alias("journal_id"),
        F.lit(cfg.receipt_type).alias("journal_type"),
        _receipt_reference(cfg).alias("segment_code"),
        F.format_string("Receipt, collection %d", F.col("collection_serial")).alias("notes"),
    )
    return cn.unionByName(rv).select(
        "journal_id",
        "journal_type",
        "segment_code",
        ts_literal(cfg.as_of).alias("journal_date"),
        F.lit(cfg.fiscal_year).alias("fiscal_year"),
        F.lit(cfg.as_of.month).alias("month"),
        "notes",
    )


def assign_collection_ids(posted: DataFrame, notes: DataFrame) -> DataFrame:
    """Every id the run hands out: collections, journals and invoices."""
    col = posted.select(
        F.lit("COLLECTION").alias("kind"),
        "policy_number",
        F.lit(None).cast("int").alias("seq"),
        F.col("collection_id").alias("new_id"),
        F.col("collection_serial").alias("serial"),
    )
    objs = notes.select("policy_number", F.col("line_no").cast("int").alias("seq"), "journal_id", "invoice_serial").unionByName(
        posted.select(
            "policy_number",
            F.col("receipt_seq").alias("seq"),
            F.col("receipt_journal_id").alias("journal_id"),
            F.col("receipt_invoice_serial").alias("invoice_serial"),
        )
    )
    jr = objs.select(F.lit("JOURNAL").alias("kind"), "policy_number", "seq", F.col("journal_id").alias("new_id"), F.lit(None).cast("long").alias("serial"))
    inv = objs.select(F.lit("INVOICE").alias("kind"), "policy_number", "seq", F.col("invoice_serial").alias("new_id"), F.lit(None).cast("long").alias("serial"))
    return col.unionByName(jr).unionByName(inv)


def accepted_rows(posted: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Accepted rows appended for the posted policies."""
    as_of = ts_literal(cfg.as_of)
    return posted.select(
        F.col("accepted_id").alias("id"),
        "policy_number",
        "element_id",
        as_of.alias("created_at"),
        F.lit(1).alias("processed_flag"),
        as_of.alias("processed_at"),
        "collection_id",
        "collection_serial",
    )
