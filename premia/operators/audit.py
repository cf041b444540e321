"""Checks and statements over the whole ledger: collections that do not agree with their
receipts and child rows, what agents earned, what customers owe, and the trial balance.

Repeated journal lines count once.  All totals use partial aggregation, so one journal or
account with very many lines is combined before it is shuffled.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import first_per_key, r5, running_totals_within
from premia.functions.clock import date_literal
from premia.operators import commission, enrich
from premia.operators.reports import distinct_lines
from premia.schemas import TOTAL

FINISHED = 5
NOT_DELETED = "coalesce(is_deleted, 0) <> 1"


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def reconcile_collections(
    collections: DataFrame, accepted: DataFrame, journals: DataFrame, children: dict[str, DataFrame], cfg: PostingConfig
) -> DataFrame:
    """One row per collection and problem.

    Finished collections need a receipt of their total and an accepted policy; all need a
    history that ends in their status and, without lines, payments of their total.
    ``ORPHAN`` names collections that only child rows (``children``) know.
    """
    receipts = journals.filter(F.col("journal_type") == cfg.receipt_type).select(
        F.col("journal_id").alias("receipt_journal_id"), F.lit(True).alias("has_receipt"), F.col("total").alias("received")
    )
    taken = accepted.select("collection_id", F.lit(True).alias("is_accepted")).distinct()
    history = children["col_history"].groupBy("collection_id").agg(F.max("status").alias("last_status"))
    payments = children["col_payments"].groupBy("collection_id").agg(F.sum("amount").alias("paid"))
    joined = collections.join(receipts, "receipt_journal_id", "left")
    for side in (taken, history, payments):
        joined = joined.join(side, "collection_id", "left")
    finished = F.col("status") == FINISHED
    problems = {
        "NO_RECEIPT": finished & F.col("has_receipt").isNull(),
        "RECEIPT_TOTAL": finished & F.col("has_receipt") & ~F.col("received").eqNullSafe(F.col("total_debit")),
        "NOT_ACCEPTED": finished & F.col("is_accepted").isNull(),
        "HISTORY": F.col("last_status").isNull() | ~F.col("last_status").eqNullSafe(F.col("status")),
        "PAYMENT": F.col("lines").isNull() & (F.coalesce("paid", F.lit(0)) != F.col("total_debit")),
    }
    named = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()]))
    found = joined.select("collection_id", F.explode(named).alias("problem"), "policy_number")
    known = reduce(DataFrame.unionByName, [c.select("collection_id") for c in children.values()]).distinct()
    orphans = known.join(collections.select("collection_id"), "collection_id", "left_anti")
    return found.unionByName(orphans.select("collection_id", F.lit("ORPHAN").alias("problem"), F.lit(None).cast("string").alias("policy_number")))


def agent_commission_statement(
    journals: DataFrame, lines: DataFrame, invoices: DataFrame, parties: DataFrame, cfg: PostingConfig
) -> DataFrame:
    """Per agent and month: commission credited, tax withheld, net amount and what is unpaid.

    A credit note's agent stands on its first line; notes without one form a group.
    """
    notes = journals.filter((F.col("journal_type") == cfg.credit_note_type) & (F.col("source") == cfg.collection_source)).select(
        "journal_id", F.trunc("journal_date", "month").alias("month")
    )
    live = lines.filter(NOT_DELETED).join(notes.select("journal_id"), "journal_id", "left_semi")
    credit, amount = F.col("side") == 2, F.col("amount")
    sums = distinct_lines(live, ["side", "account_id", "amount", "agent_id"]).groupBy("journal_id").agg(
        F.min(F.when(F.col("serial") == 1, F.col("agent_id"))).alias("agent_id"),
        F.sum(F.when(F.col("side") == 1, amount)).alias("gross"),
        F.sum(F.when(credit & (F.col("account_id") == cfg.tax_account), amount)).alias("tax"),
        F.sum(F.when(credit & (F.col("account_id") == cfg.commission_payable_account), amount)).alias("net"),
    )
    dues = invoices.groupBy("journal_id").agg(F.sum("due_amount").alias("unpaid"))
    totals = notes.join(sums, "journal_id", "left").join(dues, "journal_id", "left").groupBy("agent_id", "month").agg(
        F.count("*").alias("note_count"), *[_total(F.col(c)).alias(c) for c in ("gross", "tax", "net", "unpaid")]
    )
    names = parties.select(F.col("party_id").alias("agent_id"), F.col("name").alias("agent_name"))
    return totals.join(names, "agent_id", "left")


def open_receivables(invoices: DataFrame, today: date) -> DataFrame:
    """What each customer owes on premium invoices, by how long it has been due."""
    days = F.date_diff(date_literal(today), F.col("due_date"))
    bucket = F.when(days <= 0, "NOT_DUE").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("OVER_90")
    due = invoices.filter(F.col("journal_type").isin(5, 6) & (F.col("due_amount") != 0))
    return due.groupBy("customer_id", bucket.alias("bucket")).agg(
        F.count("*").alias("invoice_count"),
        F.sum(F.col("due_amount") * F.col("exrate")).alias("open_due_lc"),
        F.min("due_date").alias("oldest_due"),
    )


def ledger_entries(journals: DataFrame, lines: DataFrame) -> DataFrame:
    """Live lines of posted journals with year and currency; the currency is the journal's,
    or the line's where journals carry none."""
    own = ["currency"] if "currency" in lines.columns else []
    heads = journals.filter("is_posted = 1").select("journal_id", "fiscal_year", *([] if own else ["currency"]))
    kept = distinct_lines(lines.filter(NOT_DELETED), ["account_id", "side", "amount", *own])
    return kept.join(heads, "journal_id").select("fiscal_year", "currency", "account_id", "side", "amount")


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits, credits and balance per year, currency and account."""
    sums = entries.groupBy("fiscal_year", "currency", "account_id").agg(
        F.count("*").alias("line_count"),
        _total(F.when(F.col("side") == 1, F.col("amount"))).alias("debit"),
        _total(F.when(F.col("side") == 2, F.col("amount"))).alias("credit"),
    )
    return sums.withColumn("balance", F.col("debit") - F.col("credit"))


def customer_account_statement(journals: DataFrame, lines: DataFrame, parties: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Every receivable entry of posted journals, numbered and with a running balance per
    customer and currency.

    Entries without a customer or currency have accounts of their own, so debits and
    credits add up to those of the ledger.
    """
    heads = journals.filter("is_posted = 1").select("journal_id", "journal_date", "segment_code", "currency")
    names = parties.groupBy(F.col("party_id").alias("customer_id")).agg(F.min("name").alias("customer_name"))
    receivable = lines.filter(NOT_DELETED).filter(F.col("account_id") == cfg.receivable_account)
    entries = distinct_lines(receivable, ["side", "amount", "customer_id"]).join(heads, "journal_id").join(names, "customer_id", "left")
    on_side = lambda side: F.when(F.col("side") == side, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,5)"))
    return running_totals_within(
        entries.withColumns({"debit": on_side(1), "credit": on_side(2)}).drop("side", "amount"),
        ["customer_id", "currency"],
        ["journal_date", "journal_id", "serial"],
        {"entry_no": F.lit(1), "balance": F.col("debit") - F.col("credit")},
    )


def earned_commission(priced: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Commission in local currency per policy and payment date, at that day's exchange rate
    (1 where the day has none), each line rounded as it is when posted."""
    known = first_per_key(rates.filter("rate is not null"), ["currency", "rate_date"], ["rate"], ["rate"])
    dated = priced.join(currencies.select("policy_number", "currency"), "policy_number").join(
        known.withColumnRenamed("rate_date", "payment_date"), ["currency", "payment_date"], "left"
    )
    posted = r5(r5(F.col("amount")) * F.coalesce(F.col("rate"), F.lit(1).cast("decimal(12,6)")))
    return dated.groupBy("policy_number", "payment_date").agg(_total(posted).alias("expected"))


def credited_commission(entries: DataFrame, journals: DataFrame, lines: DataFrame, cfg: PostingConfig) -> DataFrame:
    """What the credit notes of each collection debit; a note named twice counts once."""
    notes = journals.filter(F.col("journal_type") == cfg.credit_note_type).select("journal_id")
    named = entries.filter("kind = 'ACCRUAL_DETAIL'").select("collection_id", "journal_id").distinct().join(notes, "journal_id", "left_semi")
    debits = lines.filter(NOT_DELETED).filter("side = 1").join(named.select("journal_id"), "journal_id", "left_semi")
    sums = distinct_lines(debits, ["amount"]).groupBy("journal_id").agg(F.sum("amount").alias("amount"))
    return named.join(sums, "journal_id").groupBy("collection_id").agg(_total(F.col("amount")).alias("credited"))


def band_ends(basis: DataFrame, effective: DataFrame, rules: DataFrame, first: date, last: date) -> DataFrame:
    """The days from ``first`` on, and before ``last``, after which a policy's commission can
    change: the last day of a rule's band and the day before a band begins.

    Only these few days have to be priced, however long the period is.
    """
    ends = rules.select("cost_center_id", "account_id", F.explode(F.array(F.col("to_day"), F.col("from_day") - 1)).alias("day")).distinct()
    start = commission.commission_days(F.col("effective_date"), date_literal(first))
    begun = effective.select("policy_number", start.alias("start"))
    lines = basis.select("policy_number", "cost_center_id", "account_id").distinct()
    ahead = F.col("day") - F.col("start")
    near = lines.join(begun, "policy_number").join(ends, ["cost_center_id", "account_id"]).filter(
        (F.col("day") >= F.col("start")) & (F.col("day") < F.col("start") + (last - first).days)
    )
    return near.select("policy_number", F.date_add(date_literal(first), ahead).alias("last_day")).distinct()


def commission_drops(priced: DataFrame, ends: DataFrame) -> DataFrame:
    """The ``ends`` after which a policy's commission is smaller, with both amounts."""
    sums = priced.groupBy("policy_number", "payment_date").agg(F.sum("amount").alias("amount"))
    none = F.lit(0).cast("decimal(38,10)")
    day = F.col("payment_date")
    # Each day's commission is one end's own and the next of the day before.
    both = F.array(
        F.struct(day.alias("last_day"), F.col("amount").alias("own"), none.alias("next")),
        F.struct(F.date_sub(day, 1).alias("last_day"), none.alias("own"), F.col("amount").alias("next")),
    )
    paired = sums.select("policy_number", F.inline(both)).groupBy("policy_number", "last_day").agg(
        F.coalesce(F.sum("own"), none).alias("commission"), F.coalesce(F.sum("next"), none).alias("next_commission")
    )
    loss = F.col("commission") - F.col("next_commission")
    return paired.join(ends, ["policy_number", "last_day"], "left_semi").withColumn("loss", loss).filter("loss > 0")


RECONCILE_COLLECTIONS_SQL = """
WITH h AS (SELECT collection_id, max(status) AS s FROM col_history GROUP BY 1),
p AS (SELECT collection_id, sum(amount) AS paid FROM col_payments GROUP BY 1),
r AS (SELECT journal_id, total FROM journals WHERE journal_type = 2),
c AS (SELECT c.*, r.journal_id AS receipt, r.total AS received, h.s AS last_status, coalesce(p.paid, 0) AS paid
      FROM collections c LEFT JOIN r ON r.journal_id = c.receipt_journal_id
      LEFT JOIN h USING (collection_id) LEFT JOIN p USING (collection_id))
SELECT collection_id, 'NO_RECEIPT' AS problem, policy_number FROM c WHERE status = 5 AND receipt IS NULL
UNION ALL SELECT collection_id, 'RECEIPT_TOTAL', policy_number FROM c
  WHERE status = 5 AND receipt IS NOT NULL AND received IS DISTINCT FROM total_debit
UNION ALL SELECT collection_id, 'NOT_ACCEPTED', policy_number FROM c
  WHERE status = 5 AND NOT EXISTS (SELECT 1 FROM accepted_policies a WHERE a.collection_id = c.collection_id)
UNION ALL SELECT collection_id, 'HISTORY', policy_number FROM c WHERE last_status IS NULL OR last_status <> status
UNION ALL SELECT collection_id, 'PAYMENT', policy_number FROM c WHERE lines IS NULL AND paid <> total_debit
UNION ALL SELECT collection_id, 'ORPHAN', NULL FROM
  (SELECT collection_id FROM col_history UNION SELECT collection_id FROM col_payments UNION SELECT collection_id FROM col_entries)
  WHERE collection_id NOT IN (SELECT collection_id FROM collections)
"""

AGENT_COMMISSION_STATEMENT_SQL = """
WITH n AS (SELECT journal_id, date_trunc('month', journal_date)::DATE AS month FROM journals
           WHERE journal_type = 7 AND source = 'COL'),
l AS (SELECT DISTINCT * FROM journal_lines WHERE coalesce(is_deleted, 0) <> 1),
a AS (SELECT n.journal_id, n.month,
        (SELECT min(agent_id) FROM l WHERE l.journal_id = n.journal_id AND serial = 1) AS agent_id,
        (SELECT sum(amount) FROM l WHERE l.journal_id = n.journal_id AND side = 1) AS gross,
        (SELECT sum(amount) FROM l WHERE l.journal_id = n.journal_id AND side = 2 AND account_id = 4522) AS tax,
        (SELECT sum(amount) FROM l WHERE l.journal_id = n.journal_id AND side = 2 AND account_id = 4508) AS net,
        (SELECT sum(due_amount) FROM invoices i WHERE i.journal_id = n.journal_id) AS unpaid FROM n)
SELECT a.agent_id, month, p.name AS agent_name, count(*) AS note_count, coalesce(sum(gross), 0) AS gross,
  coalesce(sum(tax), 0) AS tax, coalesce(sum(net), 0) AS net, coalesce(sum(unpaid), 0) AS unpaid
FROM a LEFT JOIN parties p ON p.party_id = a.agent_id GROUP BY 1, 2, 3
"""

CUSTOMER_ACCOUNT_STATEMENT_SQL = """
WITH e AS (
  SELECT DISTINCT l.journal_id, l.serial, l.customer_id, j.currency, j.journal_date, j.segment_code,
    CASE WHEN side = 1 THEN amount ELSE 0 END AS debit, CASE WHEN side = 2 THEN amount ELSE 0 END AS credit
  FROM journal_lines l JOIN journals j ON j.journal_id = l.journal_id AND is_posted = 1
  WHERE account_id = 4430 AND coalesce(is_deleted, 0) <> 1)
SELECT journal_id, serial, customer_id, (SELECT min(name) FROM parties WHERE party_id = customer_id) AS customer_name, currency,
  row_number() OVER account AS entry_no, journal_date, segment_code, debit, credit, sum(debit - credit) OVER account AS balance
FROM e WINDOW account AS (PARTITION BY customer_id, currency ORDER BY journal_date NULLS FIRST, journal_id, serial)
"""


def _days(first: date, last: date) -> tuple[str, ...]:
    return tuple((first + timedelta(n)).isoformat() for n in range((last - first).days + 1))


# The quotes' SQL prices pending policies; here other policies take the place of those.
COMMISSION_DEADLINES_SQL = f"""
WITH staged_policies AS (SELECT DISTINCT policy_number, 1 AS processed_flag FROM policies),
{commission.priced_lines_sql(_days(date(2026, 12, 1), date(2027, 3, 1)))},
total AS (SELECT r.policy_number, r.payment_date, r.agent_id, coalesce(sum(l.amount), 0) AS amount
          FROM req r LEFT JOIN lines l USING (policy_number, payment_date) GROUP BY 1, 2, 3)
SELECT a.policy_number, a.payment_date AS last_day, a.agent_id, a.amount AS commission, b.amount AS next_commission,
  a.amount - b.amount AS loss
FROM total a JOIN total b ON b.policy_number = a.policy_number AND b.payment_date = a.payment_date + 1
WHERE a.amount > b.amount
"""

COMMISSION_AUDIT_SQL = f"""
WITH audited AS (SELECT collection_id, policy_number, created_at::DATE AS payment_date FROM collections
                 WHERE calc_flag IN (0, 1) AND lines IS NULL),
staged_policies AS (SELECT DISTINCT policy_number, 1 AS processed_flag FROM audited),
accepted_policies AS (SELECT NULL AS policy_number),
{commission.priced_lines_sql(_days(date(2026, 5, 1), date(2026, 11, 30)))},
link AS ({enrich.LEDGER_LINK_SQL}), party AS ({enrich.POLICY_PARTIES_SQL}),
valid AS (
  SELECT c.policy_number, CASE WHEN coalesce(currency, '') = '' THEN 'EGP' ELSE currency END AS currency
  FROM ctx c JOIN link k USING (policy_number) JOIN party p USING (policy_number)
  WHERE c.policy_id <> 0 AND p.customer_id IN (SELECT party_id FROM parties) AND p.agent_found AND k.linked
    AND NOT EXISTS (SELECT 1 FROM journal_lines l WHERE l.journal_id = k.journal_id AND account_id = 4430 AND l.agent_id IS NULL)),
earned AS (
  SELECT l.policy_number, l.payment_date, sum(round(round(amount, 5) * coalesce(
    (SELECT min(rate) FROM exchange_rates x WHERE x.currency = v.currency AND x.rate_date = l.payment_date), 1), 5)) AS expected
  FROM lines l JOIN valid v USING (policy_number) GROUP BY 1, 2),
note AS (SELECT DISTINCT collection_id, journal_id FROM col_entries
         WHERE kind = 'ACCRUAL_DETAIL' AND journal_id IN (SELECT journal_id FROM journals WHERE journal_type = 7)),
debit AS (SELECT DISTINCT journal_id, serial, amount FROM journal_lines WHERE side = 1 AND coalesce(is_deleted, 0) <> 1),
paid AS (SELECT collection_id, sum(amount) AS credited FROM note JOIN debit USING (journal_id) GROUP BY 1)
SELECT a.collection_id, a.policy_number, coalesce(expected, 0) AS expected, coalesce(credited, 0) AS credited,
  coalesce(credited, 0) - coalesce(expected, 0) AS difference
FROM audited a LEFT JOIN earned USING (policy_number, payment_date) LEFT JOIN paid USING (collection_id)
"""
