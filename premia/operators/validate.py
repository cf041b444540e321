"""Rejection reasons of pending policies, in fixed precedence.

Reasons are decided per policy number from policy-level frames; the first pending row
of a number (by position) is judged, later rows repeat its failure or, when it passed,
are ``ALREADY_PROCESSED``.  Validation happens before anything is numbered or written,
so a rejected policy writes nothing and uses no ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection codes in order of precedence.
REASONS = (
    "ALREADY_PROCESSED",
    "POLICY_NOT_FOUND",
    "POLICY_ID_MISSING",
    "CUSTOMER_ID_MISSING",
    "CUSTOMER_NOT_FOUND",
    "AGENT_NOT_FOUND",
    "LEDGER_LINK_MISSING",
    "COMMISSION_INPUT_INVALID",
    "COMMISSION_AGENT_MISSING",
)

PRE_COMMISSION_LAST = "LEDGER_LINK_MISSING"


def ledger_reason(facts: DataFrame) -> Column:
    """Reasons up to ``LEDGER_LINK_MISSING`` from a per-number facts frame with
    ``pre_accepted``, ``has_policy``, ``policy_id``, ``customer_id``,
    ``customer_found``, ``agent_found`` and ``linked``."""
    return (
        F.when(F.coalesce(F.col("pre_accepted"), F.lit(False)), F.lit("ALREADY_PROCESSED"))
        .when(~F.col("has_policy"), F.lit("POLICY_NOT_FOUND"))
        .when(F.col("policy_id").isNull() | (F.col("policy_id") == 0), F.lit("POLICY_ID_MISSING"))
        .when(F.col("customer_id").isNull(), F.lit("CUSTOMER_ID_MISSING"))
        .when(~F.coalesce(F.col("customer_found"), F.lit(False)), F.lit("CUSTOMER_NOT_FOUND"))
        .when(~F.coalesce(F.col("agent_found"), F.lit(False)), F.lit("AGENT_NOT_FOUND"))
        .when(~F.coalesce(F.col("linked"), F.lit(False)), F.lit("LEDGER_LINK_MISSING"))
    )


def full_reason(pre_reason: Column) -> Column:
    """All reasons, given ``pre_reason`` and the commission facts ``null_agent_line``,
    ``bad_input`` and ``agent_missing``."""
    return F.coalesce(
        pre_reason,
        F.when(
            ~F.coalesce(F.col("null_agent_line"), F.lit(False)) & F.coalesce(F.col("bad_input"), F.lit(False)),
            F.lit("COMMISSION_INPUT_INVALID"),
        ).when(F.coalesce(F.col("agent_missing"), F.lit(False)), F.lit("COMMISSION_AGENT_MISSING")),
    )


def judge_rows(pending: DataFrame, reasons: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Outcome of every pending row from the reason of its number.

    ``pending`` has ``id``, ``policy_number``, ``position``; ``reasons`` one row per
    number with ``reason`` and ``first_position``, that of the number's first row, which
    carries the verdict.  ``keep`` names further columns of either to pass on.
    """
    rows = pending.join(reasons, "policy_number")
    first = F.col("position") == F.col("first_position")
    passed = F.col("reason").isNull()
    status = F.when(passed & first, F.lit("SUCCESS")).otherwise(F.lit("ERROR"))
    reason = F.when(first, F.col("reason")).otherwise(F.coalesce(F.col("reason"), F.lit("ALREADY_PROCESSED")))
    return rows.select("id", "policy_number", "position", status.alias("status"), reason.alias("reason"), *keep)


def _validation_ctes() -> str:
    """CTEs down to ``reasons`` (per number: ``pre_reason`` up to the ledger link, and
    ``reason``) and ``outcomes`` (per pending row)."""
    from premia.operators.commission import priced_lines_sql
    from premia.operators.enrich import LEDGER_LINK_SQL
    from premia.operators.staging import PENDING_POLICIES_SQL

    return f"""
{priced_lines_sql(("2026-12-01",))},
link AS ({LEDGER_LINK_SQL}),
pend AS (SELECT id, policy_number, position FROM ({PENDING_POLICIES_SQL})),
firsts AS (SELECT policy_number, min(position) AS first_pos FROM pend GROUP BY policy_number),
facts AS (
  SELECT f.policy_number, c.policy_number IS NOT NULL AS has_policy, c.policy_id,
         coalesce(nullif(c.account_customer_id, 0), nullif(c.customer_id, 0)) AS cust,
         (list_filter(c.shares, lambda s: s.role_type = 3))[1].customer_id AS agent_id,
         l.linked, l.journal_id
  FROM firsts f LEFT JOIN ctx c USING (policy_number) LEFT JOIN link l USING (policy_number)
),
null_agent AS (SELECT DISTINCT journal_id FROM journal_lines WHERE account_id = 4430 AND agent_id IS NULL),
judged AS (
  SELECT fa.*,
         coalesce(fa.journal_id IN (SELECT journal_id FROM null_agent), false) AS null_agent_line,
         EXISTS (SELECT 1 FROM basis b WHERE b.policy_number = fa.policy_number AND b.effective_date IS NULL) AS bad_eff,
         EXISTS (SELECT 1 FROM lines x WHERE x.policy_number = fa.policy_number
                 AND (x.percentage IS NULL OR x.net_premium IS NULL)) AS bad_rate,
         EXISTS (SELECT 1 FROM lines x WHERE x.policy_number = fa.policy_number) AS has_rule,
         EXISTS (SELECT 1 FROM lines x WHERE x.policy_number = fa.policy_number AND x.amount IS NOT NULL) AS has_amount
  FROM facts fa
),
pre AS (
  SELECT *, CASE
    WHEN NOT has_policy THEN 'POLICY_NOT_FOUND'
    WHEN policy_id IS NULL OR policy_id = 0 THEN 'POLICY_ID_MISSING'
    WHEN cust IS NULL THEN 'CUSTOMER_ID_MISSING'
    WHEN cust NOT IN (SELECT party_id FROM parties) THEN 'CUSTOMER_NOT_FOUND'
    WHEN NOT (agent_id IS NULL OR agent_id = 0 OR agent_id IN (SELECT party_id FROM parties)) THEN 'AGENT_NOT_FOUND'
    WHEN NOT coalesce(linked, false) THEN 'LEDGER_LINK_MISSING'
  END AS pre_reason
  FROM judged
),
reasons AS (
  SELECT *, CASE
    WHEN pre_reason IS NOT NULL THEN pre_reason
    WHEN NOT null_agent_line AND (bad_eff OR bad_rate) THEN 'COMMISSION_INPUT_INVALID'
    WHEN NOT null_agent_line AND has_amount AND (agent_id IS NULL OR agent_id = 0) THEN 'COMMISSION_AGENT_MISSING'
  END AS reason
  FROM pre
),
outcomes AS (
  SELECT p.id, p.policy_number, p.position,
         CASE WHEN p.position = f.first_pos AND r.reason IS NULL THEN 'SUCCESS' ELSE 'ERROR' END AS status,
         CASE WHEN p.position = f.first_pos THEN r.reason ELSE coalesce(r.reason, 'ALREADY_PROCESSED') END AS reason
  FROM pend p JOIN firsts f USING (policy_number) LEFT JOIN reasons r USING (policy_number)
)
"""


# DuckDB SQL stating the outcome of every pending row, over tables registered under
# their names, with the run date 2026-12-01.
VALIDATE_POLICIES_SQL = f"""
WITH {_validation_ctes()}
SELECT id, policy_number, position, status, reason FROM outcomes
"""

# The same outcomes with the collection id and serial of each success, continuing from
# the current largest ones in position order.
POST_PENDING_POLICIES_SQL = f"""
WITH {_validation_ctes()},
mx AS (SELECT coalesce(max(collection_id), 0) AS mid, coalesce(max(serial), 0) AS mser FROM collections),
ranked AS (
  SELECT id, row_number() OVER (ORDER BY position) AS k FROM outcomes WHERE status = 'SUCCESS'
)
SELECT o.id, o.policy_number, o.position, o.status, o.reason,
       CASE WHEN r.k IS NOT NULL THEN mx.mid + r.k END AS collection_id,
       CASE WHEN r.k IS NOT NULL THEN mx.mser + r.k END AS collection_serial
FROM outcomes o LEFT JOIN ranked r USING (id) CROSS JOIN mx
"""

# Posting amounts of lines of policies that pass the ledger checks and earn commission.
COMMISSION_POSTING_AMOUNTS_SQL = f"""
WITH {_validation_ctes()},
rates AS (
  SELECT currency, min(rate) AS rate FROM exchange_rates
  WHERE rate_date = DATE '2026-12-01' AND rate IS NOT NULL GROUP BY currency
),
policy_rate AS (
  SELECT c.policy_number, CAST(coalesce(r.rate, 1) AS DECIMAL(12,6)) AS rate
  FROM ctx c LEFT JOIN rates r
    ON r.currency = CASE WHEN c.currency IS NULL OR c.currency = '' THEN 'EGP' ELSE c.currency END
),
ok AS (SELECT policy_number FROM pre WHERE pre_reason IS NULL AND has_rule AND NOT null_agent_line),
posting AS (
  SELECT l.*, CAST(round(l.amount, 5) AS DECIMAL(18,5)) AS comm, pr.rate
  FROM lines l JOIN ok USING (policy_number) JOIN policy_rate pr USING (policy_number)
  WHERE l.amount IS NOT NULL
)
SELECT policy_number, line_no, comm_type, comm,
       CAST(round(comm * rate, 5) AS DECIMAL(18,5)) AS comm_lc,
       CAST(CASE WHEN taxable = 1 THEN round(gross - comm, 5) ELSE 0 END AS DECIMAL(18,5)) AS tax,
       CAST(percentage * 0.01 AS DECIMAL(9,6)) AS pct_fraction,
       CAST(tax_pct * 0.01 AS DECIMAL(9,6)) AS tax_fraction,
       taxable AS is_taxable
FROM posting
"""


def _ids_ctes() -> str:
    """Validation CTEs plus ``objects``: every journal and invoice a run creates, with
    its policy, position, seq and offset, and ``succ`` with collection numbers."""
    return f"""
{_validation_ctes()},
ok AS (SELECT policy_number FROM pre WHERE pre_reason IS NULL AND has_rule AND NOT null_agent_line),
posting AS (
  SELECT l.policy_number, l.line_no FROM lines l JOIN ok USING (policy_number) WHERE l.amount IS NOT NULL
),
n_lines AS (SELECT policy_number, count(*) AS n FROM posting GROUP BY policy_number),
succ AS (
  SELECT o.policy_number, o.position, coalesce(nl.n, 0) AS n,
         row_number() OVER (ORDER BY o.position) AS k,
         coalesce(sum(coalesce(nl.n, 0) + 1) OVER (ORDER BY o.position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS obj_before
  FROM outcomes o LEFT JOIN n_lines nl USING (policy_number) WHERE o.status = 'SUCCESS'
),
objects AS (
  SELECT s.policy_number, s.position, p.line_no AS seq, s.obj_before + p.line_no AS step, 7 AS journal_type
  FROM succ s JOIN posting p USING (policy_number)
  UNION ALL
  SELECT policy_number, position, n + 1, obj_before + n + 1, 2 FROM succ
),
mx AS (
  SELECT (SELECT coalesce(max(collection_id), 0) FROM collections) AS mcid,
         (SELECT coalesce(max(serial), 0) FROM collections) AS mser,
         (SELECT coalesce(max(journal_id), 0) FROM journals) AS mj,
         (SELECT coalesce(max(invoice_serial), 0) FROM invoices) AS minv
)
"""


# Every id a run hands out: collections, then journals and invoices per policy in
# position order (credit notes by line, then the receipt).
ASSIGN_COLLECTION_IDS_SQL = f"""
WITH {_ids_ctes()}
SELECT 'COLLECTION' AS kind, policy_number, CAST(NULL AS INTEGER) AS seq, mcid + k AS new_id, mser + k AS serial
FROM succ, mx
UNION ALL
SELECT 'JOURNAL', policy_number, CAST(seq AS INTEGER), mj + step, CAST(NULL AS BIGINT) FROM objects, mx
UNION ALL
SELECT 'INVOICE', policy_number, CAST(seq AS INTEGER), minv + step, CAST(NULL AS BIGINT) FROM objects, mx
"""

# Journal numbers: the stored counter of the type for 2026 plus the journal's rank
# among the run's journals of that type.
JOURNAL_NUMBERS_SQL = f"""
WITH {_ids_ctes()},
counters AS (
  SELECT
    coalesce(max(CASE WHEN starts_with(segment_code, 'CN-COL-01-26-')
                      THEN TRY_CAST(split_part(segment_code, '-', -1) AS BIGINT) END), 0) AS cn,
    coalesce(max(CASE WHEN starts_with(segment_code, 'RV-RCT-01-26-')
                      THEN TRY_CAST(split_part(segment_code, '-', -1) AS BIGINT) END), 0) AS rv
  FROM journals
)
SELECT mj + step AS journal_id, journal_type, 2026 AS fiscal_year,
       CASE WHEN journal_type = 7 THEN cn ELSE rv END
         + row_number() OVER (PARTITION BY journal_type ORDER BY position, seq) AS journal_no
FROM objects, mx, counters
"""

# The agent named on each receipt: the party of the newest credit-note invoice at that
# moment (this run's notes of earlier or the same policies, else the ledger's), else
# the policy's customer.
RECEIPT_AGENT_SQL = f"""
WITH {_ids_ctes()},
issuers AS (
  SELECT s.policy_number, s.position, f.agent_id FROM succ s JOIN facts f USING (policy_number) WHERE s.n > 0
),
ledger_note AS (
  SELECT i.customer_id FROM journals j JOIN invoices i ON i.journal_id = j.journal_id
  WHERE j.source = 'COL' AND contains(j.segment_code, 'CN-COL-01')
  ORDER BY j.journal_id DESC, i.invoice_serial DESC LIMIT 1
)
SELECT s.policy_number,
       CASE WHEN EXISTS (SELECT 1 FROM issuers x WHERE x.position <= s.position)
            THEN (SELECT x.agent_id FROM issuers x WHERE x.position <= s.position ORDER BY x.position DESC LIMIT 1)
            WHEN EXISTS (SELECT 1 FROM ledger_note) THEN (SELECT customer_id FROM ledger_note)
            ELSE f.cust END AS agent_id
FROM succ s JOIN facts f USING (policy_number)
"""


def _credit_note_sql() -> str:
    from premia.operators.enrich import COST_CENTER_SQL

    return f"""
WITH {_ids_ctes()},
day_rates AS (
  SELECT currency, min(rate) AS rate FROM exchange_rates
  WHERE rate_date = DATE '2026-12-01' AND rate IS NOT NULL GROUP BY currency
),
policy_rate AS (
  SELECT c.policy_number, CAST(coalesce(r.rate, 1) AS DECIMAL(12,6)) AS rate
  FROM ctx c LEFT JOIN day_rates r
    ON r.currency = CASE WHEN c.currency IS NULL OR c.currency = '' THEN 'EGP' ELSE c.currency END
),
amounts AS (
  SELECT l.policy_number, l.line_no, l.comm_type,
         CAST(round(CAST(round(l.amount, 5) AS DECIMAL(18,5)) * pr.rate, 5) AS DECIMAL(18,5)) AS comm_lc,
         CAST(CASE WHEN l.taxable = 1 THEN round(l.gross - CAST(round(l.amount, 5) AS DECIMAL(18,5)), 5) ELSE 0 END
              AS DECIMAL(18,5)) AS tax
  FROM lines l JOIN ok USING (policy_number) JOIN policy_rate pr USING (policy_number)
  WHERE l.amount IS NOT NULL
),
cc AS ({COST_CENTER_SQL}),
notes AS (
  SELECT a.*, mx.mj + s.obj_before + a.line_no AS journal_id, f.agent_id, c.cost_center_id
  FROM amounts a JOIN succ s USING (policy_number) JOIN facts f USING (policy_number)
  JOIN cc c USING (policy_number) CROSS JOIN mx
),
cn_lines AS (
  SELECT journal_id, 1 AS serial, 2 AS side, 4508 AS account_id, CAST(round(comm_lc - tax, 5) AS DECIMAL(18,5)) AS amount,
         CAST(NULL AS BIGINT) AS cost_center_id, agent_id, policy_number FROM notes
  UNION ALL
  SELECT journal_id, 2, 2, 4522, tax, cost_center_id, agent_id, policy_number FROM notes WHERE tax > 0
  UNION ALL
  SELECT journal_id, 3, 1, CASE comm_type WHEN 1 THEN 4617 WHEN 2 THEN 4618 ELSE 4616 END, comm_lc, cost_center_id,
         agent_id, policy_number FROM notes
)
SELECT journal_id, CAST(serial AS INTEGER) AS serial, CAST(side AS INTEGER) AS side, CAST(account_id AS BIGINT) AS account_id,
       amount, amount AS amount_lc, 'EGP' AS currency, CAST(1 AS DECIMAL(12,6)) AS rate, cost_center_id,
       agent_id AS customer_id, agent_id, 7 AS journal_type, 0 AS is_deleted, policy_number
FROM cn_lines
"""


# The lines of every credit note a run posts.
CREDIT_NOTE_LINES_SQL = _credit_note_sql()

# One collection header per posted policy, in its final state after netting.
COLLECTION_HEADERS_SQL = f"""
WITH {_ids_ctes()}
SELECT mx.mcid + s.k AS collection_id, mx.mser + s.k AS serial, s.policy_number, f.cust AS customer_id,
       CAST(CASE WHEN c.branch_id BETWEEN 1201 AND 1260 THEN c.branch_id ELSE 1241 END AS BIGINT) AS branch_id,
       CAST(1923 AS BIGINT) AS cashier_id, 1 AS col_type, 'COL' AS source,
       CAST(coalesce(round(c.net_premium, 5), 0) AS DECIMAL(18,5)) AS total_debit,
       CAST(0 AS DECIMAL(18,5)) AS total_credit,
       5 AS status, TIMESTAMP '2026-12-01 10:00:00' AS status_date, TIMESTAMP '2026-12-01 10:00:00' AS created_at,
       CASE WHEN s.n > 0 THEN 1 ELSE 0 END AS calc_flag,
       mx.mj + s.obj_before + s.n + 1 AS receipt_journal_id
FROM succ s JOIN facts f USING (policy_number) JOIN ctx c USING (policy_number) CROSS JOIN mx
"""

# Records whose dues a run settles: each posted policy's netted invoice and every
# premium journal its installments name.
SETTLE_DUES_SQL = f"""
WITH {_ids_ctes()}
SELECT DISTINCT 'INVOICE' AS kind, l.invoice_serial AS record_id
FROM succ s JOIN link l USING (policy_number)
UNION
SELECT DISTINCT 'JOURNAL', j.journal_id
FROM succ s JOIN ctx c USING (policy_number) JOIN installments i ON i.policy_id = c.policy_id
CROSS JOIN LATERAL (SELECT unnest(i.journal_ids) AS journal_id) u
JOIN journals j ON j.journal_id = u.journal_id AND j.journal_type = 6
"""

# Four history rows per new collection: created, two intermediate states, netted.
STATUS_HISTORY_SQL = f"""
WITH {_ids_ctes()}
SELECT mx.mcid + s.k AS collection_id, CAST(h.step AS INTEGER) AS step, CAST(h.status AS INTEGER) AS status,
       TIMESTAMP '2026-12-01 10:00:00' AS created_at
FROM succ s CROSS JOIN mx CROSS JOIN (VALUES (1, 1), (2, 2), (3, 3), (4, 5)) h(step, status)
"""

# Journal counters per type for 2026, advanced by the journals the run posts.
ADVANCE_JOURNAL_COUNTERS_SQL = f"""
WITH {_ids_ctes()},
counters AS (
  SELECT
    coalesce(max(CASE WHEN starts_with(segment_code, 'CN-COL-01-26-')
                      THEN TRY_CAST(split_part(segment_code, '-', -1) AS BIGINT) END), 0) AS cn,
    coalesce(max(CASE WHEN starts_with(segment_code, 'RV-RCT-01-26-')
                      THEN TRY_CAST(split_part(segment_code, '-', -1) AS BIGINT) END), 0) AS rv
  FROM journals
),
posted AS (SELECT journal_type, count(*) AS n FROM objects GROUP BY journal_type)
SELECT CAST(p.journal_type AS INTEGER) AS journal_type, 2026 AS fiscal_year,
       CASE WHEN p.journal_type = 7 THEN cn ELSE rv END AS old_counter, p.n AS posted,
       CASE WHEN p.journal_type = 7 THEN cn ELSE rv END + p.n AS new_counter
FROM posted p CROSS JOIN counters
"""

# Outcome counts of a posting run.
PROCESS_SUMMARY_SQL = f"""
WITH {_validation_ctes()}
SELECT count(*) AS total_count, count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       count(*) FILTER (WHERE status = 'ERROR') AS error_count,
       count(*) FILTER (WHERE status = 'DUPLICATE') AS duplicate_count
FROM outcomes
"""

# Each receipt netted against its premium debit note for the full premium.
NETTINGS_SQL = f"""
WITH {_ids_ctes()}
SELECT mx.mcid + s.k AS collection_id, l.journal_id AS premium_journal_id, 1 AS premium_line,
       mx.mj + s.obj_before + s.n + 1 AS receipt_journal_id, 2 AS receipt_line, l.invoice_serial,
       CAST(coalesce(round(c.net_premium, 5), 0) AS DECIMAL(18,5)) AS amount,
       CAST(coalesce(round(c.net_premium, 5), 0) AS DECIMAL(18,5)) AS amount2,
       CAST(coalesce(round(c.net_premium, 5), 0) AS DECIMAL(18,5)) AS amount_lc,
       TIMESTAMP '2026-12-01 10:00:00' AS netting_date
FROM succ s JOIN link l USING (policy_number) JOIN ctx c USING (policy_number) CROSS JOIN mx
"""

# Accepted rows added for the posted policies, ids continuing in processing order.
ACCEPT_POLICIES_SQL = f"""
WITH {_ids_ctes()},
macc AS (SELECT coalesce(max(id), 0) AS m FROM accepted_policies)
SELECT macc.m + s.k AS id, s.policy_number, st.element_id,
       TIMESTAMP '2026-12-01 10:00:00' AS created_at, 1 AS processed_flag, TIMESTAMP '2026-12-01 10:00:00' AS processed_at,
       mx.mcid + s.k AS collection_id, mx.mser + s.k AS collection_serial
FROM succ s JOIN pend p ON p.policy_number = s.policy_number AND p.position = s.position
JOIN staged_policies st ON st.id = p.id CROSS JOIN mx CROSS JOIN macc
"""

# One posted receipt journal per new collection for the unconverted premium.
RECEIPT_HEADERS_SQL = f"""
WITH {_ids_ctes()},
counters AS (
  SELECT coalesce(max(CASE WHEN starts_with(segment_code, 'RV-RCT-01-26-')
                           THEN TRY_CAST(split_part(segment_code, '-', -1) AS BIGINT) END), 0) AS rv
  FROM journals
)
SELECT mx.mj + s.obj_before + s.n + 1 AS journal_id, 2 AS journal_type,
       'RV-RCT-01-26-12-' || CASE WHEN counters.rv + s.k >= 1000000 THEN CAST(counters.rv + s.k AS VARCHAR)
                                  ELSE lpad(CAST(counters.rv + s.k AS VARCHAR), 6, '0') END AS segment_code,
       'RCT' AS source, TIMESTAMP '2026-12-01 10:00:00' AS journal_date, 2026 AS fiscal_year, 12 AS month,
       CAST(coalesce(round(c.net_premium, 5), 0) AS DECIMAL(18,5)) AS total,
       CAST(CASE WHEN c.branch_id BETWEEN 1201 AND 1260 THEN c.branch_id ELSE 1241 END AS BIGINT) AS branch_id,
       CAST(1904 AS BIGINT) AS cashier_id, 1 AS is_posted, s.policy_number
FROM succ s JOIN ctx c USING (policy_number) CROSS JOIN mx CROSS JOIN counters
"""
