"""Undoing what a collection left in the ledger.

Posted journals are never changed: each is balanced by a new journal with the same lines on
the other side.  Only what invoices still owe is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import first_per_key, sequence_numbers
from premia.functions.clock import ts_literal
from premia.operators.reports import distinct_lines

REVERSAL_SOURCE = "REV"
REVERSAL_PREFIX = "RJ-"
LINE_COLUMNS = ["account_id", "side", "amount", "cost_center_id", "agent_id", "customer_id", "journal_type", "policy_number"]


def entry_journals(entries: DataFrame, deleted: DataFrame, kind: str) -> DataFrame:
    """Distinct journals that entries of one kind name for the deleted collections."""
    named = entries.filter((F.col("kind") == kind) & F.col("journal_id").isNotNull())
    return named.join(deleted, "collection_id", "left_semi").select("journal_id").distinct()


def reversal_numbers(named: DataFrame, journals: DataFrame) -> DataFrame:
    """``reversed_journal_id`` and the new ``journal_id`` of each named journal that exists;
    new ids follow the largest one in use."""
    found = journals.select("journal_id").join(named, "journal_id", "left_semi").distinct()
    last = journals.agg(F.coalesce(F.max("journal_id"), F.lit(0)).alias("last"))  # one row
    numbered = sequence_numbers(found, ["journal_id"], "number").crossJoin(F.broadcast(last))
    return numbered.select(F.col("journal_id").alias("reversed_journal_id"), (F.col("last") + F.col("number")).alias("journal_id"))


def reversing_journals(numbers: DataFrame, journals: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Headers of the new journals, dated with the run; they owe nothing."""
    old = journals.withColumnRenamed("journal_id", "reversed_journal_id")
    named = F.col("reversed_journal_id").cast("string")
    zero = F.lit(0).cast("decimal(18,5)")
    new = {
        "segment_code": F.concat(F.lit(REVERSAL_PREFIX), named),
        "source": F.lit(REVERSAL_SOURCE),
        "journal_date": ts_literal(cfg.as_of),
        "fiscal_year": F.lit(cfg.fiscal_year),
        "due_amount_fc": zero,
        "due_amount_lc": zero,
        "notes": F.concat(F.lit("Reverses journal "), named),
    }
    return old.join(numbers, "reversed_journal_id").withColumns(new).select(journals.columns)


def reversing_lines(numbers: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of reversed journals with debit and credit exchanged.

    Deleted lines have no counterpart, and identical repeated lines one.
    """
    live = lines.filter("coalesce(is_deleted, 0) <> 1").withColumnRenamed("journal_id", "reversed_journal_id")
    wanted = live.join(numbers, "reversed_journal_id")
    other = F.when(F.col("side") == 1, 2).when(F.col("side") == 2, 1).otherwise(F.col("side"))
    return distinct_lines(wanted, ["reversed_journal_id", *LINE_COLUMNS]).withColumns({"side": other, "is_deleted": F.lit(0)})


def dues_after_reversal(numbers: DataFrame, premiums: DataFrame, invoices: DataFrame) -> DataFrame:
    """``invoice_serial`` and ``new_due`` of the invoices that a reversal changes.

    Invoices of reversed journals owe nothing; of each premium journal, the first invoice
    owes its whole amount again.
    """
    of_premiums = invoices.join(premiums, "journal_id", "left_semi")
    owed = first_per_key(of_premiums, ["journal_id"], ["invoice_serial"], ["invoice_serial", "amount"])
    void = invoices.join(numbers.select(F.col("reversed_journal_id").alias("journal_id")), "journal_id", "left_semi")
    both = owed.select("invoice_serial", F.col("amount").alias("new_due")).unionByName(
        void.select("invoice_serial", F.lit(0).cast("decimal(18,5)").alias("new_due"))
    )
    return both.groupBy("invoice_serial").agg(F.max("new_due").alias("new_due"))


def with_new_dues(invoices: DataFrame, dues: DataFrame) -> DataFrame:
    """Invoices with the dues of ``dues`` in place of their own."""
    joined = invoices.join(dues.withColumn("_changed", F.lit(True)), "invoice_serial", "left")
    return joined.withColumn("due_amount", F.when(F.col("_changed"), F.col("new_due")).otherwise(F.col("due_amount"))).select(invoices.columns)
