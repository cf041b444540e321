"""Commission pricing.

Each pending policy earns commission on every premium revenue line of its premium
journals (``commission_basis``).  Each basis line is matched to the day-band rules of
its cost centre and account (``commission_rule_match``); the policy agent's own rules
win over generic ones (``commission_rule_fallback``); taxable lines take the agent's
withholding rate for the revenue account (``commission_tax_lookup``).  Amounts are
exact decimals, rounded once where the ledger rounds.

Frames are keyed by ``keys`` (``policy_number`` or ``policy_number, payment_date`` for
quotes), so the same code prices a run and a what-if quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import first_per_key, number_within, r5
from premia.functions.money import dec
from premia.schemas import EXACT, FRACTION, MONEY, PCT

RULE_COLUMNS = ["comm_type", "from_day", "to_day", "percentage", "is_taxable"]


def commission_days(effective: Column, payment_date: Column) -> Column:
    """Whole days from the effective time to midnight of the payment date, rounded
    down (an effective time after midnight loses a day); NULL for a NULL date."""
    eff_day = F.to_date(effective)
    after_midnight = effective > eff_day.cast("timestamp_ntz")
    return (F.datediff(payment_date, eff_day) - F.when(after_midnight, 1).otherwise(0)).cast("int")


def commission_basis(
    numbers: DataFrame,
    policies: DataFrame,
    installments: DataFrame,
    journals: DataFrame,
    lines: DataFrame,
    cfg: PostingConfig,
) -> DataFrame:
    """Premium revenue lines each policy number earns commission on.

    Every policy row of the number with a policy id; its installments with a
    qualifying share role; each journal they name that exists; each line of it with
    serial 2, not deleted (exactly 0) and of the premium type.  Not deduplicated:
    copies of a line and journals named by two installments each give a row.
    ``basis_no`` numbers a policy's rows by installment, journal.
    """
    rows = (
        policies.filter(F.col("policy_id").isNotNull())
        .select("policy_number", "policy_id", "effective_date")
        .join(numbers.select("policy_number").distinct(), "policy_number", "left_semi")
    )
    roles = F.array(*[F.lit(r) for r in cfg.commission_roles])
    inst = installments.filter(F.coalesce(F.arrays_overlap("share_roles", roles), F.lit(False))).select(
        "installment_id", "policy_id", F.explode("journal_ids").alias("journal_id")
    )
    existing = journals.select("journal_id")
    revenue = lines.filter(
        (F.col("serial") == 2) & (F.col("is_deleted") == 0) & (F.col("journal_type") == cfg.premium_journal_type)
    ).select("journal_id", "cost_center_id", "account_id")
    basis = (
        rows.join(inst, "policy_id")
        .join(existing, "journal_id", "left_semi")
        .join(revenue, "journal_id")
        .select("policy_number", "installment_id", "journal_id", "cost_center_id", "account_id", "effective_date")
    )
    numbered = number_within(
        basis,
        ["policy_number"],
        ["installment_id", "journal_id", "effective_date", "cost_center_id", "account_id"],
        "basis_no",
    )
    return numbered.select(
        "policy_number", "basis_no", "installment_id", "journal_id", "cost_center_id", "account_id", "effective_date"
    )


def _rules_with_kind(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.col("cost_center_id").alias("_cc"),
        F.col("account_id").alias("_acct"),
        F.col("agent_id").alias("_rule_agent"),
        *RULE_COLUMNS,
    )


def _band_join(basis: DataFrame, rules: DataFrame) -> DataFrame:
    """Basis rows joined to rules of their cost centre and account whose inclusive day
    band holds the row's days, agent rules of the row's agent and generic rules."""
    r = _rules_with_kind(rules).repartition("_cc", "_acct").distinct()
    agent_ok = F.col("_rule_agent").isNull() | (F.col("_rule_agent") == F.col("agent_id"))
    in_band = (F.col("from_day") <= F.col("days")) & (F.col("days") <= F.col("to_day"))
    same_line = (F.col("cost_center_id") == F.col("_cc")) & (F.col("account_id") == F.col("_acct"))
    return basis.join(r, same_line).filter(in_band & agent_ok)


def commission_rule_match(basis: DataFrame, rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rules matching each basis row, one row per distinct rule content and kind.

    ``basis`` has ``keys``, ``basis_no``, ``cost_center_id``, ``account_id``, ``days``
    and ``agent_id`` (the policy's agent).  ``kind`` is AGENT for the agent's own rules
    and GENERIC for rules without agent.  NULL keys or days match nothing.  The row's
    ``account_id`` is passed on for the tax lookup.

    Rules that say the same are one before the join, which is far less work than telling
    the matched rows apart.  Rows are dealt out by policy before rules multiply them; all
    later steps of pricing work within a policy and leave them where they are.
    """
    matched = _band_join(basis.repartition("policy_number"), rules)
    kind = F.when(F.col("_rule_agent").isNull(), F.lit("GENERIC")).otherwise(F.lit("AGENT"))
    return matched.select(*keys, "basis_no", "account_id", kind.alias("kind"), *RULE_COLUMNS)


def commission_rule_fallback(matched: DataFrame, keys: Sequence[str], cfg: PostingConfig) -> DataFrame:
    """Per basis row and commission type: the agent's rules when any match, otherwise
    the generic ones.  The group is bounded by the size of the rule table."""
    types = [t.code for t in cfg.commission_types]
    rows = matched.filter(F.col("comm_type").isin(*types))
    group = Window.partitionBy(*keys, "basis_no", "comm_type")
    has_agent = F.max(F.when(F.col("kind") == "AGENT", 1).otherwise(0)).over(group)
    return (
        rows.withColumn("_has_agent", has_agent)
        .filter((F.col("kind") == "AGENT") | (F.col("_has_agent") == 0))
        .drop("_has_agent")
    )


def agent_tax_rates(parties: DataFrame) -> DataFrame:
    """(party_id, account_id) -> percentage of the first element in list order."""
    taxes = parties.select("party_id", F.posexplode("taxes").alias("_pos", "_tax"))
    taxes = taxes.select("party_id", "_pos", F.col("_tax.account_id").alias("account_id"), F.col("_tax.percentage").alias("percentage"))
    return first_per_key(taxes, ["party_id", "account_id"], ["_pos"], ["percentage"])


def commission_tax_lookup(basis: DataFrame, agents: DataFrame, parties: DataFrame) -> DataFrame:
    """Withholding percentage of each policy's agent for each basis revenue account;
    0 when the agent is NULL, unknown, has no rate for the account, or a NULL rate."""
    pairs = basis.select("policy_number", "account_id").distinct().join(agents.select("policy_number", "agent_id"), "policy_number", "left")
    rates = agent_tax_rates(parties).withColumnRenamed("party_id", "agent_id")
    return pairs.join(rates, ["agent_id", "account_id"], "left").select(
        "policy_number",
        "account_id",
        "agent_id",
        F.coalesce(F.col("percentage"), F.lit(0)).cast(PCT).alias("tax_pct"),
    )


def type_order(comm_type: Column, cfg: PostingConfig) -> Column:
    expr = None
    for t in cfg.commission_types:
        expr = (F.when(comm_type == t.code, t.order) if expr is None else expr.when(comm_type == t.code, t.order))
    return expr.otherwise(len(cfg.commission_types) + 1)


def commission_rates(fallback: DataFrame, tax: DataFrame, keys: Sequence[str], cfg: PostingConfig) -> DataFrame:
    """Priced lines: band, percentage, taxable flag (NULL counts as 0), type and tax
    percentage (0 unless taxable), numbered per request in type order early,
    collection, basic, then basis row, from day, percentage, to day."""
    # One row per policy: a join on the account too would deal out all lines anew.
    taxes = tax.groupBy("policy_number").agg(F.collect_list(F.struct("account_id", "tax_pct")).alias("_taxes"))
    of_account = F.filter("_taxes", lambda t: t["account_id"] == F.col("account_id"))
    with_tax = fallback.join(taxes, "policy_number", "left").withColumn("tax_pct", F.try_element_at(of_account, F.lit(1))["tax_pct"])
    taxable = F.when(F.col("is_taxable") == 1, 1).otherwise(0)
    priced = with_tax.select(
        *keys,
        "basis_no",
        "comm_type",
        "from_day",
        "to_day",
        "percentage",
        taxable.alias("is_taxable"),
        F.when(taxable == 1, F.coalesce(F.col("tax_pct"), F.lit(0))).otherwise(F.lit(0)).cast(PCT).alias("tax_pct"),
        type_order(F.col("comm_type"), cfg).alias("_order"),
    )
    numbered = number_within(
        priced, list(keys), ["_order", "basis_no", "from_day", "percentage", "to_day", "is_taxable"], "line_no"
    )
    return numbered.drop("_order")


def line_amounts(premium: Column, percentage: Column, is_taxable: Column, tax_pct: Column) -> tuple[Column, Column]:
    """Exact ``amount = premium x pct / 100`` and ``gross = amount x (1 + tax/100)``
    when taxable, each rounded half-up to 10 decimals.

    ``premium x pct`` is exact in decimal(26,9); rounding it to 8 places and shifting by
    1/100 rounds the amount at 10 places.  The taxed product is exact in
    decimal(35,13) and is rounded at 6 places before the 1/10000 shift.
    """
    base = premium * percentage
    amount = (F.round(base, 8).cast("decimal(28,8)") * dec("0.01")).cast(EXACT)
    taxed = base * (tax_pct + F.lit(100))
    gross_taxed = (F.round(taxed, 6).cast("decimal(28,6)") * dec("0.0001")).cast(EXACT)
    gross = F.when(is_taxable == 1, gross_taxed).otherwise(amount)
    return amount, gross


def commission_amounts(rates: DataFrame, premiums: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Amount and gross of each priced line on the raw premium of its policy.

    Every basis line earns on the full premium.  NULL premium or percentage gives NULL
    amounts; negative premiums give negative amounts.  ``keep`` names further columns of
    ``premiums`` to pass on.
    """
    joined = rates.join(premiums.select("policy_number", F.col("net_premium").alias("premium"), *keep), "policy_number")
    amount, gross = line_amounts(F.col("premium"), F.col("percentage"), F.col("is_taxable"), F.col("tax_pct"))
    return joined.select(
        *keys,
        "line_no",
        "basis_no",
        "comm_type",
        "from_day",
        "to_day",
        "percentage",
        "is_taxable",
        "tax_pct",
        "premium",
        amount.alias("amount"),
        gross.alias("gross"),
        *keep,
    )


def commission_posting_amounts(amounts: DataFrame) -> DataFrame:
    """Posting amounts of priced lines, which also have their policy's exchange ``rate``:
    ``comm = r5(amount)``, ``comm_lc = r5(comm x
    rate)``, withheld ``tax = r5(gross - comm)`` when taxable (not converted), and the
    percentages as fractions."""
    comm = r5(F.col("amount"))
    return amounts.filter(F.col("amount").isNotNull()).select(
        "policy_number",
        "line_no",
        "comm_type",
        comm.alias("comm"),
        r5(comm * F.col("rate")).alias("comm_lc"),
        F.when(F.col("is_taxable") == 1, r5(F.col("gross").cast("decimal(30,10)") - comm))
        .otherwise(F.lit(0))
        .cast(MONEY)
        .alias("tax"),
        (F.col("percentage") * dec("0.01")).cast(FRACTION).alias("pct_fraction"),
        (F.col("tax_pct") * dec("0.01")).cast(FRACTION).alias("tax_fraction"),
        "is_taxable",
    )


# DuckDB SQL stating the results of the basis and day count, over tables registered under
# their names, with the run date 2026-12-01.
_PENDING_NUMBERS_SQL = """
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
), ctx AS (SELECT r.* FROM policy_row r JOIN pending USING (policy_number))
"""

COMMISSION_DAYS_SQL = f"""
WITH {_PENDING_NUMBERS_SQL}
SELECT policy_number, effective_date,
       CAST(floor(epoch(TIMESTAMP '2026-12-01 00:00:00' - effective_date) / 86400) AS INTEGER) AS days
FROM ctx
"""

COMMISSION_BASIS_SQL = f"""
WITH {_PENDING_NUMBERS_SQL},
rows AS (
  SELECT p.policy_number, i.installment_id, j.journal_id, l.cost_center_id, l.account_id, p.effective_date
  FROM policies p
  JOIN (SELECT DISTINCT policy_number FROM ctx) c USING (policy_number)
  JOIN installments i ON i.policy_id = p.policy_id
  CROSS JOIN LATERAL (SELECT unnest(i.journal_ids) AS journal_id) j
  JOIN journal_lines l ON l.journal_id = j.journal_id
  WHERE p.policy_id IS NOT NULL
    AND (list_contains(i.share_roles, 1) OR list_contains(i.share_roles, 2))
    AND j.journal_id IN (SELECT journal_id FROM journals)
    AND l.serial = 2 AND l.is_deleted = 0 AND l.journal_type = 6
)
SELECT policy_number,
       CAST(row_number() OVER (PARTITION BY policy_number
                               ORDER BY installment_id, journal_id, effective_date, cost_center_id, account_id) AS INTEGER) AS basis_no,
       installment_id, journal_id, cost_center_id, account_id, effective_date
FROM rows
"""



def priced_lines_sql(payment_dates: tuple[str, ...]) -> str:
    """CTEs down to ``lines``: every priced line per policy and payment date."""
    dates = " UNION ALL ".join(f"SELECT DATE '{d}' AS payment_date" for d in payment_dates)
    return f"""
{_PENDING_NUMBERS_SQL},
dates AS ({dates}),
req AS (
  SELECT c.policy_number, d.payment_date, c.net_premium,
         (list_filter(c.shares, lambda s: s.role_type = 3))[1].customer_id AS agent_id,
         CAST(floor(epoch(CAST(d.payment_date AS TIMESTAMP) - c.effective_date) / 86400) AS INTEGER) AS days
  FROM ctx c CROSS JOIN dates d
),
basis AS ({COMMISSION_BASIS_SQL}),
matched AS (
  SELECT DISTINCT b.policy_number, r.payment_date, b.basis_no, b.account_id, r.days, r.agent_id, r.net_premium,
         CASE WHEN ru.agent_id IS NULL THEN 'GENERIC' ELSE 'AGENT' END AS kind,
         ru.comm_type, ru.from_day, ru.to_day, ru.percentage, ru.is_taxable
  FROM basis b JOIN req r USING (policy_number)
  JOIN commission_rules ru
    ON ru.cost_center_id = b.cost_center_id AND ru.account_id = b.account_id
   AND ru.from_day <= r.days AND r.days <= ru.to_day
   AND (ru.agent_id IS NULL OR ru.agent_id = r.agent_id)
),
kept AS (
  SELECT * FROM matched m
  WHERE comm_type IN (1, 2, 6) AND (kind = 'AGENT' OR NOT EXISTS (
    SELECT 1 FROM matched a
    WHERE a.policy_number = m.policy_number AND a.payment_date = m.payment_date
      AND a.basis_no = m.basis_no AND a.comm_type = m.comm_type AND a.kind = 'AGENT'))
),
tax_list AS (
  SELECT party_id, unnest(taxes) AS t, generate_subscripts(taxes, 1) AS pos FROM parties
),
tax AS (
  SELECT party_id, account_id, percentage FROM (
    SELECT party_id, t.account_id AS account_id, t.percentage AS percentage,
           row_number() OVER (PARTITION BY party_id, t.account_id ORDER BY pos) AS rn
    FROM tax_list
  ) WHERE rn = 1
),
priced AS (
  SELECT k.*, CASE WHEN k.is_taxable = 1 THEN 1 ELSE 0 END AS taxable,
         CAST(CASE WHEN k.is_taxable = 1 THEN coalesce(t.percentage, 0) ELSE 0 END AS DECIMAL(7,4)) AS tax_pct,
         CASE k.comm_type WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE 3 END AS type_order
  FROM kept k LEFT JOIN tax t ON t.party_id = k.agent_id AND t.account_id = k.account_id
),
lines AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY policy_number, payment_date
              ORDER BY type_order, basis_no, from_day, percentage NULLS FIRST, to_day, taxable) AS INTEGER) AS line_no,
         CAST(CAST(CAST(net_premium AS DECIMAL(38,5)) * percentage AS DECIMAL(38,8)) * 0.01 AS DECIMAL(38,10)) AS amount,
         CASE WHEN taxable = 1
              THEN CAST(CAST(CAST(net_premium AS DECIMAL(38,5)) * percentage * (tax_pct + 100) AS DECIMAL(38,6)) * 0.0001
                        AS DECIMAL(38,10))
              ELSE CAST(CAST(CAST(net_premium AS DECIMAL(38,5)) * percentage AS DECIMAL(38,8)) * 0.01 AS DECIMAL(38,10))
         END AS gross
  FROM priced
)
"""


COMMISSION_QUOTE_SQL = f"""
WITH {priced_lines_sql(("2026-12-01", "2027-01-15"))}
SELECT policy_number, payment_date, line_no, comm_type, from_day, to_day, percentage, taxable AS is_taxable, tax_pct,
       days, amount, gross
FROM lines
"""

COMMISSION_RULE_MATCH_SQL = f"""
WITH {priced_lines_sql(("2026-12-01",))}
SELECT policy_number, basis_no, kind, comm_type, from_day, to_day, percentage, is_taxable FROM matched
"""

COMMISSION_RULE_FALLBACK_SQL = f"""
WITH {priced_lines_sql(("2026-12-01",))}
SELECT policy_number, basis_no, kind, comm_type, from_day, to_day, percentage, is_taxable FROM kept
"""

COMMISSION_RATES_SQL = f"""
WITH {priced_lines_sql(("2026-12-01",))}
SELECT policy_number, line_no, basis_no, comm_type, from_day, to_day, percentage, taxable AS is_taxable, tax_pct FROM lines
"""

COMMISSION_AMOUNTS_SQL = f"""
WITH {priced_lines_sql(("2026-12-01",))}
SELECT policy_number, line_no, comm_type, percentage, taxable AS is_taxable, tax_pct, net_premium AS premium, amount, gross
FROM lines
"""
