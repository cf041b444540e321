"""Journal numbers, references and counters.

A journal's number is the stored counter of its type and fiscal year plus its rank
among the run's journals of that type.  The stored counter is read from the ledger's
own references, so it can never fall behind what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig


def journal_prefix(journal_type: Column, cfg: PostingConfig) -> Column:
    return F.when(journal_type == cfg.credit_note_type, F.lit(cfg.credit_note_prefix)).when(
        journal_type == cfg.receipt_type, F.lit(cfg.receipt_prefix)
    )


def stored_counter(journals: DataFrame, prefix: str, fiscal_year: int) -> Column:
    """Aggregate: the largest number after the last '-' of references starting with
    ``prefix-YY-`` for the year; 0 if none."""
    start = f"{prefix}-{fiscal_year % 100:02d}-"
    number = F.substring_index(F.col("segment_code"), "-", -1).try_cast("long")
    return F.coalesce(F.max(F.when(F.col("segment_code").startswith(start), number)), F.lit(0)).cast("long")


def stored_counters(journals: DataFrame, cfg: PostingConfig) -> DataFrame:
    """One row: the credit-note and receipt counters of the run's fiscal year."""
    yy = f"{cfg.fiscal_year % 100:02d}-"
    # Only this year's run references can hold a counter; the prefix filter reaches the
    # Parquet scan, where row-group statistics can skip the rest of the ledger.
    journals = journals.filter(
        F.col("segment_code").startswith(f"{cfg.credit_note_prefix}-{yy}")
        | F.col("segment_code").startswith(f"{cfg.receipt_prefix}-{yy}")
    ).select("segment_code")
    return journals.agg(
        stored_counter(journals, cfg.credit_note_prefix, cfg.fiscal_year).alias("cn_counter"),
        stored_counter(journals, cfg.receipt_prefix, cfg.fiscal_year).alias("rv_counter"),
    )


def reference_text(prefix: Column, as_of_ts: Column, number: Column) -> Column:
    """``{prefix}-{yy}-{MM}-{number padded to 6}``; longer numbers are written whole."""
    return F.format_string("%s-%s-%06d", prefix, F.date_format(as_of_ts, "yy-MM"), number)


def reference_start(prefix: str, cfg: PostingConfig) -> str:
    """What all references of a run with this prefix begin with."""
    return f"{prefix}-{cfg.as_of:%y-%m}-"


def segment_code_conflicts(references: DataFrame, journals: DataFrame, cfg: PostingConfig) -> DataFrame:
    """New references of a run that already exist in the ledger (exact text).

    Only journals whose reference begins like the run's can clash; the others are not shuffled.
    """
    code = F.col("segment_code")
    alike = code.startswith(reference_start(cfg.credit_note_prefix, cfg)) | code.startswith(reference_start(cfg.receipt_prefix, cfg))
    existing = journals.filter(alike).select(F.col("segment_code"), F.col("journal_id").alias("existing_journal_id"))
    return references.select("journal_id", "segment_code").join(existing, "segment_code").select(
        "journal_id", "segment_code", "existing_journal_id"
    )


def advance_journal_counters(numbers: DataFrame, counters: DataFrame, cfg: PostingConfig) -> DataFrame:
    """Per (type, year) of the run's journals: old counter, journals posted, new counter."""
    posted = numbers.groupBy("journal_type", "fiscal_year").agg(F.count(F.lit(1)).alias("posted"))
    old = counters.select(
        F.explode(
            F.array(
                F.struct(F.lit(cfg.credit_note_type).alias("journal_type"), F.col("cn_counter").alias("old_counter")),
                F.struct(F.lit(cfg.receipt_type).alias("journal_type"), F.col("rv_counter").alias("old_counter")),
            )
        ).alias("_c")
    ).select("_c.journal_type", "_c.old_counter")
    out = posted.join(F.broadcast(old), "journal_type", "left")
    return out.select(
        F.col("journal_type").cast("int"),
        F.col("fiscal_year").cast("int"),
        F.coalesce(F.col("old_counter"), F.lit(0)).cast("long").alias("old_counter"),
        F.col("posted").cast("long"),
        (F.coalesce(F.col("old_counter"), F.lit(0)) + F.col("posted")).cast("long").alias("new_counter"),
    )
