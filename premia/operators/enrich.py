"""Validation and enrichment lookups for a batch of policy numbers.

Every lookup is reduced to one row per key before it is joined to the batch, so no
join multiplies policy rows, and ties are broken by the lowest key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import first_per_key, r5
from premia.schemas import RATE


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def policy_customer(account_customer_id: Column, customer_id: Column) -> Column:
    """The accounting customer unless NULL or 0, else the policy's customer, else NULL."""
    return F.coalesce(_nonzero(account_customer_id), _nonzero(customer_id))


def policy_rows(policies: DataFrame) -> DataFrame:
    """One policy row per number: the smallest policy id, NULL ids last."""
    values = [c for c in policies.columns if c != "policy_number"]
    return first_per_key(
        policies,
        ["policy_number"],
        [F.col("policy_id").isNull(), F.col("policy_id"), F.col("issue_date"), F.col("effective_date")],
        values,
    )


def policy_lookup(numbers: DataFrame, policies: DataFrame, parties: DataFrame) -> DataFrame:
    """Policy, first insured subject and accounting customer's name of each number.

    A number whose policy row has no subject counts as not found.
    """
    wanted = numbers.select("policy_number").distinct()
    rows = policy_rows(policies.join(wanted, "policy_number", "left_semi")).select(
        "policy_number",
        "policy_id",
        "subject_ids",
        policy_customer(F.col("account_customer_id"), F.col("customer_id")).alias("_customer"),
    )
    names = parties.select(F.col("party_id").alias("_customer"), F.col("name").alias("_name"))
    joined = wanted.join(rows, "policy_number", "left").join(names, "_customer", "left")
    found = F.coalesce(F.size("subject_ids") >= 1, F.lit(False))
    return joined.select(
        "policy_number",
        found.alias("found"),
        F.when(found, F.col("policy_id")).alias("policy_id"),
        F.when(found, F.array_min("subject_ids")).alias("first_subject_id"),
        F.when(found, F.col("_customer")).alias("customer_id"),
        F.when(found, F.col("_name")).alias("customer_name"),
    )


def exchange_rate_lookup(currencies: DataFrame, rates: DataFrame, run_date: date) -> DataFrame:
    """Rate of each currency on exactly ``run_date``; 1 when there is none or it is NULL.

    A stored 0 stays 0.  Earlier days are never used.
    """
    day = rates.filter(F.col("rate_date") == F.lit(run_date)).select("currency", "rate")
    day = first_per_key(day, ["currency"], [F.col("rate").isNull(), F.col("rate")], ["rate"])
    joined = currencies.select("currency").distinct().join(day, "currency", "left")
    return joined.select(
        "currency",
        F.coalesce(F.col("rate"), F.lit(1)).cast(RATE).alias("rate"),
        F.col("rate").isNotNull().alias("has_rate"),
    )


def first_agent(shares: Column, agent_role: int) -> Column:
    """Customer of the first share, in list order, with the agent role."""
    agents = F.filter(shares, lambda s: s["role_type"] == agent_role)
    return F.try_element_at(agents, F.lit(1))["customer_id"]


def policy_parties(base: DataFrame, parties: DataFrame, cfg: PostingConfig, keep: Sequence[str] = ()) -> DataFrame:
    """Payee name, branch and agent of each policy.

    ``base`` has ``policy_number``, ``customer_id``, ``branch_id`` and ``shares``.
    The branch falls back to the default when it is not in the branch register; the
    agent is the first agent-role share; ``agent_found`` is false only for a set
    agent that is not a party.  ``keep`` names further columns of ``base`` to pass on.
    """
    names = parties.select(F.col("party_id").alias("customer_id"), F.col("name").alias("_name"), F.lit(True).alias("_is_party"))
    agents = parties.select(F.col("party_id").alias("agent_id"), F.lit(True).alias("_agent_party"))
    lo, hi = cfg.branch_register
    out = (
        base.withColumn("agent_id", first_agent(F.col("shares"), cfg.agent_role))
        .join(names, "customer_id", "left")
        .join(agents, "agent_id", "left")
    )
    return out.select(
        "policy_number",
        "customer_id",
        F.when(F.col("_is_party"), F.col("_name")).otherwise(F.lit("Unknown")).alias("payee"),
        F.when(F.col("branch_id").between(lo, hi), F.col("branch_id"))
        .otherwise(F.lit(cfg.default_branch))
        .cast("long")
        .alias("branch_id"),
        "agent_id",
        (F.col("agent_id").isNull() | (F.col("agent_id") == 0) | F.coalesce(F.col("_agent_party"), F.lit(False))).alias(
            "agent_found"
        ),
        F.coalesce(F.col("_is_party"), F.lit(False)).alias("customer_found"),
        *keep,
    )


def policy_context(
    numbers: DataFrame, policies: DataFrame, parties: DataFrame, rates: DataFrame, cfg: PostingConfig
) -> DataFrame:
    """The posting context of each number that has a policy row.

    Columns: ids, customer, premium rounded half-up to 5 places (0 when NULL), currency
    (default when NULL or empty, case kept), payment method (default when NULL), the
    run-date exchange rate, payee, branch and agent.  ``agent_found``,
    ``customer_found``, the raw ``net_premium`` and ``effective_date`` are kept for
    validation and pricing.
    """
    wanted = numbers.select("policy_number").distinct()
    currency = F.when(F.col("currency").isNull() | (F.col("currency") == ""), F.lit(cfg.default_currency)).otherwise(F.col("currency"))
    # Only the batch's policy rows are reduced to one per number, not the register, and
    # only the columns used here; of the shares, the first agent's is enough.
    used = policies.select(
        "policy_number", "policy_id", "customer_id", "account_customer_id", "currency", "net_premium", "payment_method",
        "branch_id", "issue_date", "effective_date",
        F.slice(F.filter("shares", lambda s: s["role_type"] == cfg.agent_role), 1, 1).alias("shares"),
    )
    base = policy_rows(used.join(wanted, "policy_number", "left_semi")).select(
        "policy_number",
        "policy_id",
        policy_customer(F.col("account_customer_id"), F.col("customer_id")).alias("customer_id"),
        F.coalesce(r5(F.col("net_premium")), F.lit(0).cast("decimal(18,5)")).alias("premium"),
        currency.alias("currency"),
        F.coalesce(F.col("payment_method"), F.lit(cfg.default_payment_method)).alias("payment_method"),
        "branch_id",
        "shares",
        "net_premium",
        "effective_date",
    )
    # Currencies are few: those of all given policies cost less than finding the batch's.
    rate = exchange_rate_lookup(policies.select(currency.alias("currency")), rates, cfg.run_date)
    kept = ["policy_id", "premium", "currency", "payment_method", "net_premium", "effective_date"]
    return (
        policy_parties(base, parties, cfg, kept)
        .join(rate.select("currency", "rate"), "currency", "left")
        .select(
            "policy_number",
            "policy_id",
            "customer_id",
            "premium",
            "currency",
            "payment_method",
            "rate",
            "payee",
            "branch_id",
            "agent_id",
            "agent_found",
            "customer_found",
            "net_premium",
            "effective_date",
        )
    )


def policy_journals(context: DataFrame, installments: DataFrame) -> DataFrame:
    """(policy_number, journal_id) for every journal named by the policy's installments.

    A journal that several installments name comes several times.
    """
    named = installments.select("policy_id", F.explode("journal_ids").alias("journal_id"))
    return context.select("policy_number", "policy_id").join(named, "policy_id").select("policy_number", "journal_id")


def ledger_link(context: DataFrame, installments: DataFrame, journals: DataFrame, invoices: DataFrame, cfg: PostingConfig) -> DataFrame:
    """The policy's premium debit-note journal (smallest id of type 6) and that
    journal's smallest type-6 invoice; ``linked`` when both exist.

    Invoices join where the journals do, so that rows are dealt out by journal only once.
    """
    premium = journals.filter(F.col("journal_type") == cfg.premium_journal_type).select("journal_id")
    inv = invoices.filter(F.col("journal_type") == cfg.premium_journal_type).groupBy("journal_id").agg(
        F.min_by("line_serial", "invoice_serial").alias("line_serial"), F.min("invoice_serial").alias("invoice_serial")
    )
    named = policy_journals(context, installments).join(premium, "journal_id").join(inv, "journal_id", "left")
    first = named.groupBy("policy_number").agg(
        F.min_by("invoice_serial", "journal_id").alias("invoice_serial"),
        F.min_by("line_serial", "journal_id").alias("line_serial"),
        F.min("journal_id").alias("journal_id"),
    )
    out = context.select("policy_number").join(first, "policy_number", "left")
    return out.select(
        "policy_number",
        "journal_id",
        "invoice_serial",
        F.col("line_serial").alias("invoice_line"),
        (F.col("journal_id").isNotNull() & F.col("invoice_serial").isNotNull()).alias("linked"),
    )


def journal_cost_centers(lines: DataFrame) -> DataFrame:
    """First non-NULL cost centre of each journal by line serial (deleted lines too).

    Lines are combined per journal before they are shuffled, so a journal with very many
    lines is no task's burden.
    """
    named = lines.filter(F.col("cost_center_id").isNotNull())
    return named.groupBy("journal_id").agg(F.min("serial").alias("serial"), F.min_by("cost_center_id", "serial").alias("cost_center_id"))


def cost_center_lookup(context: DataFrame, installments: DataFrame, lines: DataFrame) -> DataFrame:
    """Cost centre each policy posts commission to: the first non-NULL one on any line
    of its journals (smallest journal id, then serial), else 0."""
    pj = policy_journals(context, installments)
    named = pj.join(journal_cost_centers(lines).select("journal_id", "cost_center_id"), "journal_id")
    first = named.groupBy("policy_number").agg(F.min_by("cost_center_id", "journal_id").alias("cost_center_id"))
    return context.select("policy_number").join(first, "policy_number", "left").select(
        "policy_number", F.coalesce(F.col("cost_center_id"), F.lit(0)).cast("long").alias("cost_center_id")
    )


def netting_invoice(link: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice a receipt nets against: the linked invoice, else the highest invoice of
    the premium journal of any type, else none."""
    with_journal = link.filter(F.col("journal_id").isNotNull())
    wanted = invoices.join(with_journal.select("journal_id").distinct(), "journal_id", "left_semi")
    highest = wanted.groupBy("journal_id").agg(F.max("invoice_serial").alias("_highest"))
    out = with_journal.join(highest, "journal_id", "left")
    chosen = F.coalesce(F.col("invoice_serial"), F.col("_highest"))
    return out.select("policy_number", "journal_id", chosen.alias("netting_invoice"), chosen.isNotNull().alias("nets"))


def receivable_without_agent(link: DataFrame, lines: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Per linked journal: whether some receivable line has no agent (deleted or not)."""
    receivable = lines.filter((F.col("account_id") == cfg.receivable_account) & F.col("agent_id").isNull())
    flags = (
        receivable.join(link.select("journal_id").distinct(), "journal_id", "left_semi")
        .select("journal_id")
        .distinct()
        .withColumn("null_agent_line", F.lit(True))
    )
    return link.select("policy_number", "journal_id").join(flags, "journal_id", "left").select(
        "policy_number", F.coalesce(F.col("null_agent_line"), F.lit(False)).alias("null_agent_line")
    )


def latest_credit_note_party(journals: DataFrame, invoices: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One row: the customer of the newest credit-note invoice already in the ledger.

    Credit-note journals are those from the collection source whose reference carries
    the credit-note prefix and that have an invoice; the newest is the highest journal
    id, and its invoice the highest serial.  ``has_note`` is false when none exists.
    """
    notes = journals.filter(
        (F.col("source") == cfg.collection_source) & F.col("segment_code").contains(cfg.credit_note_prefix)
    ).select("journal_id")
    newest = invoices.join(notes, "journal_id", "left_semi").agg(
        F.max(F.struct("journal_id", "invoice_serial", "customer_id")).alias("_n")
    )
    return newest.select(
        F.col("_n").isNotNull().alias("has_note"), F.col("_n")["customer_id"].alias("note_party")
    )


# DuckDB SQL stating the results of the lookups, over tables registered under their names.
# The policy row of a number is its row with the smallest policy id (NULL ids last).
_PENDING_POLICY_ROWS_SQL = """
pending AS (
  SELECT DISTINCT policy_number FROM staged_policies s
  WHERE processed_flag = 1
    AND NOT EXISTS (SELECT 1 FROM accepted_policies a WHERE a.policy_number = s.policy_number)
), policy_row AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.policy_number
                                   ORDER BY p.policy_id NULLS LAST, p.issue_date, p.effective_date) AS rn
    FROM policies p
  ) WHERE rn = 1
), ctx AS (
  SELECT r.* FROM policy_row r JOIN pending USING (policy_number)
), policy_journal AS (
  SELECT DISTINCT c.policy_number, unnest(i.journal_ids) AS journal_id
  FROM ctx c JOIN installments i ON i.policy_id = c.policy_id
)
"""

POLICY_LOOKUP_SQL = """
WITH policy_row AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.policy_number
                                   ORDER BY p.policy_id NULLS LAST, p.issue_date, p.effective_date) AS rn
    FROM policies p
  ) WHERE rn = 1
), numbers AS (SELECT DISTINCT policy_number FROM staged_policies),
joined AS (
  SELECT n.policy_number, r.policy_id, r.subject_ids,
         coalesce(nullif(r.account_customer_id, 0), nullif(r.customer_id, 0)) AS cust,
         coalesce(len(r.subject_ids) >= 1, false) AS found
  FROM numbers n LEFT JOIN policy_row r USING (policy_number)
)
SELECT j.policy_number, j.found,
       CASE WHEN found THEN policy_id END AS policy_id,
       CASE WHEN found THEN list_min(subject_ids) END AS first_subject_id,
       CASE WHEN found THEN cust END AS customer_id,
       CASE WHEN found THEN pa.name END AS customer_name
FROM joined j LEFT JOIN parties pa ON pa.party_id = j.cust
"""

LEDGER_LINK_SQL = f"""
WITH {_PENDING_POLICY_ROWS_SQL},
first_journal AS (
  SELECT pj.policy_number, min(pj.journal_id) AS journal_id
  FROM policy_journal pj JOIN journals j ON j.journal_id = pj.journal_id AND j.journal_type = 6
  GROUP BY pj.policy_number
), first_invoice AS (
  SELECT * FROM (
    SELECT journal_id, invoice_serial, line_serial,
           row_number() OVER (PARTITION BY journal_id ORDER BY invoice_serial) AS rn
    FROM invoices WHERE journal_type = 6
  ) WHERE rn = 1
)
SELECT c.policy_number, f.journal_id, i.invoice_serial, i.line_serial AS invoice_line,
       f.journal_id IS NOT NULL AND i.invoice_serial IS NOT NULL AS linked
FROM ctx c LEFT JOIN first_journal f USING (policy_number) LEFT JOIN first_invoice i ON i.journal_id = f.journal_id
"""

COST_CENTER_SQL = f"""
WITH {_PENDING_POLICY_ROWS_SQL},
candidates AS (
  SELECT pj.policy_number, l.journal_id, l.serial, l.cost_center_id,
         row_number() OVER (PARTITION BY pj.policy_number ORDER BY l.journal_id, l.serial, l.cost_center_id) AS rn
  FROM policy_journal pj JOIN journal_lines l ON l.journal_id = pj.journal_id
  WHERE l.cost_center_id IS NOT NULL
)
SELECT c.policy_number, CAST(coalesce(k.cost_center_id, 0) AS BIGINT) AS cost_center_id
FROM ctx c LEFT JOIN (SELECT * FROM candidates WHERE rn = 1) k USING (policy_number)
"""

POLICY_PARTIES_SQL = f"""
WITH {_PENDING_POLICY_ROWS_SQL},
base AS (
  SELECT policy_number, coalesce(nullif(account_customer_id, 0), nullif(customer_id, 0)) AS customer_id, branch_id,
         (list_filter(shares, lambda s: s.role_type = 3))[1].customer_id AS agent_id
  FROM ctx
)
SELECT b.policy_number, b.customer_id,
       CASE WHEN c.party_id IS NOT NULL THEN c.name ELSE 'Unknown' END AS payee,
       CAST(CASE WHEN b.branch_id BETWEEN 1201 AND 1260 THEN b.branch_id ELSE 1241 END AS BIGINT) AS branch_id,
       b.agent_id,
       b.agent_id IS NULL OR b.agent_id = 0 OR a.party_id IS NOT NULL AS agent_found
FROM base b LEFT JOIN parties c ON c.party_id = b.customer_id LEFT JOIN parties a ON a.party_id = b.agent_id
"""

EXCHANGE_RATE_SQL = f"""
WITH {_PENDING_POLICY_ROWS_SQL},
currencies AS (
  SELECT DISTINCT CASE WHEN currency IS NULL OR currency = '' THEN 'EGP' ELSE currency END AS currency FROM ctx
), day AS (
  SELECT currency, min(rate) AS rate FROM exchange_rates
  WHERE rate_date = DATE '2026-12-01' AND rate IS NOT NULL GROUP BY currency
)
SELECT c.currency, CAST(coalesce(d.rate, 1) AS DECIMAL(12,6)) AS rate, d.rate IS NOT NULL AS has_rate
FROM currencies c LEFT JOIN day d USING (currency)
"""

NETTING_INVOICE_SQL = f"""
WITH link AS ({LEDGER_LINK_SQL}),
highest AS (SELECT journal_id, max(invoice_serial) AS hi FROM invoices GROUP BY journal_id)
SELECT l.policy_number, l.journal_id, coalesce(l.invoice_serial, h.hi) AS netting_invoice,
       coalesce(l.invoice_serial, h.hi) IS NOT NULL AS nets
FROM link l LEFT JOIN highest h USING (journal_id)
WHERE l.journal_id IS NOT NULL
"""
