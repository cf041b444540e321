"""Invariants of a whole posting run over the smallest table folder."""

import os

import pytest
from pyspark.sql import functions as F

from premia.plans import batch as B
from premia.plans.posting_run import PostingRun
from premia.sources.tables import Ledger


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return PostingRun(Ledger.open(spark, os.path.join(data_dir, "sf0.001")))


def _gapless(values, start):
    return sorted(values) == list(range(start + 1, start + 1 + len(values)))


def test_outcomes_cover_the_pending_set(run):
    outcomes = run.outcomes
    assert outcomes.count() == run.pending.count()
    assert outcomes.select("id").distinct().count() == outcomes.count()
    assert outcomes.filter(F.col("status") == "SUCCESS").count() == run.posted.count()
    assert outcomes.filter((F.col("status") == "SUCCESS") != F.col("reason").isNull()).count() == 0


def test_new_ids_are_gapless_and_continue(run):
    L = run.ledger
    max_col = L["collections"].agg(F.max("collection_id")).first()[0]
    max_jr = L["journals"].agg(F.max("journal_id")).first()[0]
    max_inv = L["invoices"].agg(F.max("invoice_serial")).first()[0]
    tables = B.run_tables(run)
    assert _gapless([r[0] for r in tables["collections"].select("collection_id").collect()], max_col)
    assert _gapless([r[0] for r in tables["journals"].select("journal_id").collect()], max_jr)
    assert _gapless([r[0] for r in tables["invoices"].select("invoice_serial").collect()], max_inv)
    numbers = tables["journal_counters"].collect()
    for row in numbers:
        assert row["new_counter"] == row["old_counter"] + row["posted"]


def test_credit_notes_balance_unless_tax_is_negative(run):
    lines = B.run_tables(run)["journal_lines"].filter(F.col("journal_type") == 7)
    sums = lines.groupBy("journal_id").agg(
        F.sum(F.when(F.col("side") == 1, F.col("amount")).otherwise(0)).alias("d"),
        F.sum(F.when(F.col("side") == 2, F.col("amount")).otherwise(0)).alias("c"),
    )
    notes = run.notes.select("journal_id", "tax")
    bad = sums.join(notes, "journal_id").filter((F.col("tax") >= 0) & (F.col("d") != F.col("c")))
    assert bad.count() == 0


def test_rerun_after_acceptance_finds_nothing_posted_pending(run, spark):
    tables = B.run_tables(run)
    accepted = run.ledger["accepted_policies"].unionByName(tables["accepted_policies_added"], allowMissingColumns=True)
    again = PostingRun(run.ledger.replace(staged_policies=tables["staged_policies_next"], accepted_policies=accepted))
    posted = run.posted.select("policy_number")
    assert again.pending.join(posted, "policy_number", "left_semi").count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")

    def outcome_rows():
        r = PostingRun(Ledger.open(spark, base))
        notes = r.notes.select("policy_number", "line_no", "journal_id", "invoice_serial", "segment_code", "comm_lc")
        return sorted(map(tuple, r.outcomes.collect())), sorted(map(tuple, notes.collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = outcome_rows()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = outcome_rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
