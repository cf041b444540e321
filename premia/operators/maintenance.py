"""Changes to collection and ledger tables after a run: dues, deletion, resets.

Each function takes current tables and returns either the changed rows or the next
snapshot of a table; nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.operators.staging import STAGING_COLUMNS

# Child tables of a collection, each keyed by ``collection_id``.
COLLECTION_CHILD_TABLES = (
    "collection_history",
    "collection_details",
    "collection_payments",
    "collection_summary",
    "collection_lines",
    "commission_accruals",
    "commission_accrual_details",
)


def requested_id(text: Column) -> Column:
    """The collection id a request text names: its digits read as a number (leading
    zeros dropped, a lone sign allowed); NULL for empty text or text with letters."""
    trimmed = F.trim(text)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("long")).otherwise(trimmed.try_cast("long"))


def resolve_collection_ids(requests: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per distinct request text: the collection it names, or NULL.

    Matching the text exactly, then without leading zeros, then as a number all reduce
    to comparing the number the text spells with the collection id, so one equi-join
    on that number resolves every request.
    """
    req = requests.select(F.col("request").cast("string")).distinct().withColumn("_id", requested_id(F.col("request")))
    ids = collections.select(F.col("collection_id").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    out = req.join(ids, "_id", "left")
    resolved = F.when(F.col("_hit"), F.col("_id"))
    return out.select("request", resolved.alias("collection_id"), resolved.isNotNull().alias("found"))


def deleted_collections(requests: DataFrame, collections: DataFrame) -> DataFrame:
    """Distinct ids of the collections the requests resolve to."""
    resolved = resolve_collection_ids(requests, collections)
    return resolved.filter(F.col("found")).select("collection_id").distinct()


def delete_collections(deleted: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each deleted collection with the policies whose acceptance points at it (NULL
    policy when none does)."""
    acc = accepted.filter(F.col("collection_id").isNotNull()).select("collection_id", "policy_number")
    return deleted.join(acc, "collection_id", "left").select("collection_id", "policy_number")


def remaining_collections(collections: DataFrame, deleted: DataFrame) -> DataFrame:
    """The next collections table: the old one without deleted collections."""
    return collections.join(deleted.select("collection_id"), "collection_id", "left_anti")


def remaining_children(children: Mapping[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """Child tables without the rows of deleted collections."""
    keys = deleted.select("collection_id")
    return {name: df.join(keys, "collection_id", "left_anti") for name, df in children.items()}


def reset_staging(affected: DataFrame, staged: DataFrame) -> DataFrame:
    """Changed staging rows of affected policies: flag 0 (not pending), processing
    time, message and element id cleared."""
    numbers = affected.filter(F.col("policy_number").isNotNull()).select("policy_number").distinct()
    rows = staged.join(numbers, "policy_number", "left_semi")
    return rows.select(
        "id",
        F.lit(None).cast("string").alias("element_id"),
        "policy_number",
        "created_at",
        F.lit(0).alias("processed_flag"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        F.lit(None).cast("string").alias("error_msg"),
    )


def next_staging_after_reset(staged: DataFrame, changed: DataFrame) -> DataFrame:
    """The whole next staging table with the reset rows swapped in."""
    kept = staged.join(changed.select("id"), "id", "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(changed.select(*STAGING_COLUMNS))


def remaining_accepted(accepted: DataFrame, deleted: DataFrame) -> DataFrame:
    """Accepted rows without those of deleted collections."""
    return accepted.join(deleted.select("collection_id"), "collection_id", "left_anti")


def settled_records(posted: DataFrame, installments: DataFrame, journals: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Records whose due amounts a run settles: the netted invoice of each posted
    policy and every premium journal its installments name."""
    inv = posted.filter(F.col("netting_invoice").isNotNull()).select(
        F.lit("INVOICE").alias("kind"), F.col("netting_invoice").alias("record_id")
    )
    named = installments.select("policy_id", F.explode("journal_ids").alias("journal_id"))
    premium = journals.filter(F.col("journal_type") == cfg.premium_journal_type).select("journal_id")
    jr = (
        posted.select("policy_id")
        .join(named, "policy_id")
        .join(premium, "journal_id", "left_semi")
        .select(F.lit("JOURNAL").alias("kind"), F.col("journal_id").alias("record_id"))
    )
    return inv.unionByName(jr).distinct()


def settle_invoices(invoices: DataFrame, settled: DataFrame) -> DataFrame:
    """The next invoices table: settled invoices owe nothing; the foreign-currency due
    is kept."""
    keys = settled.filter(F.col("kind") == "INVOICE").select(F.col("record_id").alias("invoice_serial"), F.lit(True).alias("_s"))
    out = invoices.join(keys, "invoice_serial", "left")
    zero = F.lit(0).cast("decimal(18,5)")
    return out.withColumn("due_amount", F.when(F.col("_s"), zero).otherwise(F.col("due_amount"))).select(*invoices.columns)


def settle_journals(journals: DataFrame, settled: DataFrame) -> DataFrame:
    """The next journals table: both due columns of settled premium journals are 0."""
    keys = settled.filter(F.col("kind") == "JOURNAL").select(F.col("record_id").alias("journal_id"), F.lit(True).alias("_s"))
    out = journals.join(keys, "journal_id", "left")
    zero = F.lit(0).cast("decimal(18,5)")
    for c in ("due_amount_fc", "due_amount_lc"):
        out = out.withColumn(c, F.when(F.col("_s"), zero).otherwise(F.col(c)))
    return out.select(*journals.columns)
