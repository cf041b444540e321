"""Staging-area reads: the pending set, latest rows, cleanup, acceptance tests, search.

Policy numbers compare exactly (case and spaces matter) on the staging side; only
uploaded text is cleaned before it reaches staging.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions import exists_flag, last_per_key, sequence_numbers

STAGING_COLUMNS = ["id", "element_id", "policy_number", "created_at", "processed_flag", "processed_at", "error_msg"]
PENDING_FLAG = 1


def pending_policies(staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Pending rows (flag 1) of policies not yet accepted, with their processing order.

    ``position`` ranks rows by ``created_at`` then ``id``; every posting run handles
    policies in this order.  The accepted key is required, so an anti join is exact.
    """
    rows = staged.filter(F.col("processed_flag") == PENDING_FLAG).join(
        accepted.select("policy_number"), "policy_number", "left_anti"
    )
    rows = rows.select("id", "policy_number", "element_id", "created_at")
    return sequence_numbers(rows, ["created_at", "id"], "position")


def latest_pending(staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """The newest pending row of each policy (latest ``created_at``, then highest id),
    listed oldest first."""
    rows = staged.filter(F.col("processed_flag") == PENDING_FLAG).join(
        accepted.select("policy_number"), "policy_number", "left_anti"
    )
    newest = last_per_key(rows, ["policy_number"], ["created_at", "id"], ["id", "element_id", "created_at"])
    newest = newest.select("id", "policy_number", "element_id", "created_at")
    return sequence_numbers(newest, ["created_at", "id"], "position")


def cleanup_staging(staged: DataFrame) -> DataFrame:
    """The next staging table: only the newest row of every policy, whatever its flag."""
    values = [c for c in STAGING_COLUMNS if c != "policy_number"]
    kept = last_per_key(staged, ["policy_number"], ["created_at", "id"], values)
    return kept.select(*STAGING_COLUMNS)


def already_accepted(staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each distinct staged policy number, whether it has been accepted."""
    numbers = staged.select("policy_number").distinct()
    return exists_flag(numbers, accepted, ["policy_number"], "accepted")


def search_records(
    staged: DataFrame,
    flags: Iterable[int],
    created_from: datetime,
    created_to: datetime,
    text: str,
) -> DataFrame:
    """Back-office search: rows with a flag in ``flags``, created in
    ``[created_from, created_to)``, whose number, element id or message contains
    ``text`` ignoring case; ranked newest first."""
    needle = text.lower()
    hit = F.lit(False)
    for c in ("policy_number", "element_id", "error_msg"):
        hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    rows = staged.filter(
        F.col("processed_flag").isin(*list(flags))
        & (F.col("created_at") >= F.lit(created_from).cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit(created_to).cast("timestamp_ntz"))
        & hit
    ).select("id", "policy_number", "element_id", "created_at", "processed_flag", "error_msg")
    return sequence_numbers(rows, [F.col("created_at").desc(), F.col("id").desc()], "rank")


# DuckDB SQL stating the results of the staging reads, over tables registered under their names.
PENDING_POLICIES_SQL = """
SELECT id, policy_number, element_id, created_at,
       row_number() OVER (ORDER BY created_at, id) AS position
FROM staged_policies s
WHERE processed_flag = 1
  AND NOT EXISTS (SELECT 1 FROM accepted_policies a WHERE a.policy_number = s.policy_number)
"""

LATEST_PENDING_SQL = """
WITH pending AS (
  SELECT id, policy_number, element_id, created_at,
         row_number() OVER (PARTITION BY policy_number ORDER BY created_at DESC, id DESC) AS newest
  FROM staged_policies s
  WHERE processed_flag = 1
    AND NOT EXISTS (SELECT 1 FROM accepted_policies a WHERE a.policy_number = s.policy_number)
)
SELECT id, policy_number, element_id, created_at,
       row_number() OVER (ORDER BY created_at, id) AS position
FROM pending WHERE newest = 1
"""

CLEANUP_STAGING_SQL = """
SELECT id, element_id, policy_number, created_at, processed_flag, processed_at, error_msg
FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY created_at DESC, id DESC) AS newest
  FROM staged_policies
) WHERE newest = 1
"""

ALREADY_ACCEPTED_SQL = """
SELECT DISTINCT s.policy_number,
       EXISTS (SELECT 1 FROM accepted_policies a WHERE a.policy_number = s.policy_number) AS accepted
FROM staged_policies s
"""

SEARCH_RECORDS_SQL = """
SELECT id, policy_number, element_id, created_at, processed_flag, error_msg,
       row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank
FROM staged_policies
WHERE processed_flag IN (1, 3)
  AND created_at >= TIMESTAMP '2026-11-01 00:00:00' AND created_at < TIMESTAMP '2026-12-01 00:00:00'
  AND (coalesce(contains(lower(policy_number), 'grp'), false)
       OR coalesce(contains(lower(element_id), 'grp'), false)
       OR coalesce(contains(lower(error_msg), 'grp'), false))
"""
