"""Daily reports, collection views, ledger checks and traces.

Every report is an aggregate or a join over whole tables.  Group totals use partial
aggregation, so a hot journal or a busy day is combined on the map side; per-day
ranking spreads a day over range partitions instead of sorting it in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.functions import number_within_spread
from premia.schemas import MONEY, TOTAL

SUCCESS_LABEL = "SUCCESS"
PENDING_LABEL = "PENDING"
EXPORT_HEADER = ("POLICY_NUMBER", "CREATED_AT", "STATUS", "COLLECTION_ID", "SERIAL")


def day_frame(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """A frame with one ``day`` row per requested date."""
    rows = sorted(set(days))
    return spark.createDataFrame([(d,) for d in rows], T.StructType([T.StructField("day", T.DateType())]))


def created_between(collections: DataFrame, days: DataFrame) -> DataFrame:
    """Collections created from the first to the last of ``days``: a filter on the stored
    column, which the scan can apply."""
    first, last = days.agg(F.min("day"), F.max("day")).first()
    created = F.col("created_at")
    return collections.filter((created >= F.lit(first).cast("timestamp_ntz")) & (created < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")))


def daily_dashboard(collections: DataFrame, days: DataFrame, success_statuses: Iterable[int] = (3,)) -> DataFrame:
    """Per requested day: collections created, those with a success status, the rest."""
    statuses = list(success_statuses)
    per_day = (
        created_between(collections, days)
        .select(F.to_date("created_at").alias("day"), "status")
        .join(days.select("day"), "day", "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status").isin(*statuses)).alias("success"))
    )
    out = days.select("day").join(per_day, "day", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    success = F.coalesce(F.col("success"), F.lit(0)).cast("long")
    return out.select("day", total.alias("total"), success.alias("success"), (total - success).alias("errors"))


def daily_report(collections: DataFrame, days: DataFrame, success_statuses: Iterable[int] = (3,)) -> DataFrame:
    """A day's collections newest first, SUCCESS for a success status, else PENDING."""
    statuses = list(success_statuses)
    rows = created_between(collections, days).select(
        F.to_date("created_at").alias("day"), "collection_id", "serial", "policy_number", "created_at", "status"
    ).join(days.select("day"), "day", "left_semi")
    ranked = number_within_spread(rows, ["day"], [F.col("created_at").desc(), F.col("collection_id").desc()], "rank")
    label = F.when(F.coalesce(F.col("status").isin(*statuses), F.lit(False)), F.lit(SUCCESS_LABEL)).otherwise(F.lit(PENDING_LABEL))
    return ranked.select(
        "day",
        F.col("rank").cast("int"),
        "collection_id",
        "serial",
        "policy_number",
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_text"),
        label.alias("status_label"),
    )


def daily_report_summary(report: DataFrame) -> DataFrame:
    """Per day: success and skipped (pending) counts; the error count is always 0."""
    return report.groupBy("day").agg(
        F.count_if(F.col("status_label") == SUCCESS_LABEL).alias("success_count"),
        F.count_if(F.col("status_label") == PENDING_LABEL).alias("skipped_count"),
        F.lit(0).cast("long").alias("error_count"),
    )


def export_rows(report: DataFrame, day_text: str) -> DataFrame:
    """Report rows whose creation text starts with ``day_text``, as export columns."""
    rows = report.filter(F.col("created_text").startswith(day_text))
    return rows.select(
        "rank",
        F.col("policy_number").alias("POLICY_NUMBER"),
        F.col("created_text").alias("CREATED_AT"),
        F.col("status_label").alias("STATUS"),
        F.col("collection_id").cast("string").alias("COLLECTION_ID"),
        F.col("serial").cast("string").alias("SERIAL"),
    )


def export_report_csv(report: DataFrame, day_text: str, path: str) -> str:
    """Write one day's report as a single UTF-8 CSV file with a header, in rank order.

    A day's report is what one user downloads, so it is written by one task; the rows
    are sorted in that task.  Returns the folder written.
    """
    rows = export_rows(report, day_text).repartition(1).sortWithinPartitions("rank").drop("rank")
    (
        rows.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported report read back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_HEADER])
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


def collection_with_lines(collections: DataFrame, parties: DataFrame) -> DataFrame:
    """Each collection with its customer's name and its lines sorted by line number
    (an empty list when it has none)."""
    names = parties.select(F.col("party_id").alias("customer_id"), F.col("name").alias("customer_name"))
    picked = F.transform(
        F.coalesce(F.col("lines"), F.array().cast("array<struct<line_no:int,debit:decimal(18,5),credit:decimal(18,5),policy_number:string>>")),
        lambda l: F.struct(l["line_no"].alias("line_no"), l["debit"].alias("debit"), l["credit"].alias("credit")),
    )
    out = collections.join(names, "customer_id", "left").withColumn("_lines", F.array_sort(picked))
    return out.select(
        "collection_id",
        "serial",
        "status_date",
        "status",
        "total_debit",
        "policy_number",
        "customer_name",
        F.size("_lines").cast("int").alias("line_count"),
        F.col("_lines").alias("lines"),
    )


def distinct_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The needed columns of journal lines, identical repeated rows counted once.

    Repeated rows of one (journal, line serial) are whole copies, so deduplicating
    the pruned columns (which include both keys) equals deduplicating whole rows, and
    only those columns are read and shuffled.  The shuffle key includes the line
    serial, so a journal with a very large number of lines spreads over many tasks.
    """
    return lines.select("journal_id", "serial", *[c for c in columns if c not in ("journal_id", "serial")]).distinct()


def journal_balance_check(journals: DataFrame, lines: DataFrame) -> DataFrame:
    """Debits, credits and balance of every journal that has lines (deleted lines
    left out; NULL counts as not deleted)."""
    # One aggregate over the deduplicated lines: deleted lines still name their journal
    # but add nothing, so no second pass over the lines is needed for the journal list.
    distinct = distinct_lines(lines, ["side", "amount", "is_deleted"])
    live = F.coalesce(F.col("is_deleted"), F.lit(0)) != 1
    zero = F.lit(0).cast(TOTAL)
    sums = distinct.groupBy("journal_id").agg(
        F.sum(F.when(live & (F.col("side") == 1), F.col("amount"))).alias("_d"),
        F.sum(F.when(live & (F.col("side") == 2), F.col("amount"))).alias("_c"),
    )
    out = sums.join(journals.select("journal_id", "journal_type", "segment_code"), "journal_id", "left")
    debit = F.coalesce(F.col("_d").cast(TOTAL), zero)
    credit = F.coalesce(F.col("_c").cast(TOTAL), zero)
    diff = (debit - credit).cast(TOTAL)
    return out.select(
        "journal_id", "journal_type", "segment_code", debit.alias("debit"), credit.alias("credit"), diff.alias("difference"),
        (diff == 0).alias("balanced"),
    )


def policy_ledger_trace(
    policies: DataFrame, installments: DataFrame, journals: DataFrame, lines: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Per (policy, journal) on the ledger path: installments naming the journal, its
    type, distinct line count and side totals, invoice count and open due."""
    ids = policies.filter(F.col("policy_id").isNotNull()).select("policy_id").distinct()
    named = installments.select("policy_id", "installment_id", F.explode("journal_ids").alias("journal_id"))
    path = (
        named.join(ids, "policy_id", "left_semi")
        .join(journals.select("journal_id", "journal_type"), "journal_id")
        .groupBy("policy_id", "journal_id", "journal_type")
        .agg(F.count_distinct("installment_id").alias("installments"))
    )
    zero = F.lit(0).cast(TOTAL)
    line_totals = distinct_lines(lines, ["side", "amount"]).groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(F.col("side") == 1, F.col("amount"))).alias("_d"),
        F.sum(F.when(F.col("side") == 2, F.col("amount"))).alias("_c"),
    )
    inv_totals = invoices.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("due_amount").alias("_due")
    )
    out = path.join(line_totals, "journal_id", "left").join(inv_totals, "journal_id", "left")
    return out.select(
        "policy_id",
        "journal_id",
        F.col("installments").cast("long"),
        "journal_type",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("_d").cast(TOTAL), zero).alias("debit"),
        F.coalesce(F.col("_c").cast(TOTAL), zero).alias("credit"),
        F.coalesce(F.col("invoice_count"), F.lit(0)).cast("long").alias("invoice_count"),
        F.coalesce(F.col("_due").cast(TOTAL), zero).alias("open_due"),
    )


def recent_successes(
    this_run: DataFrame, collections: DataFrame, deleted: DataFrame, limit: int = 100, done_status: int = 5
) -> DataFrame:
    """The most recent successful postings: this run's in processing order, then
    earlier finished collections newest first, without deleted ones; at most
    ``limit`` rows (a top-k list, so the limit is the feature)."""
    run = this_run.select(
        F.lit(0).alias("_grp"),
        F.col("position").cast("long").alias("_pos"),
        F.lit(None).cast("timestamp_ntz").alias("_at"),
        "policy_number",
        "collection_id",
        F.col("collection_serial").alias("serial"),
        "processed_at",
    )
    earlier = collections.filter(F.col("status") == done_status).select(
        F.lit(1).alias("_grp"),
        F.lit(None).cast("long").alias("_pos"),
        F.col("created_at").alias("_at"),
        "policy_number",
        "collection_id",
        "serial",
        F.col("created_at").alias("processed_at"),
    )
    kept = run.unionByName(earlier).join(deleted.select("collection_id"), "collection_id", "left_anti")
    order = [F.col("_grp"), F.col("_pos").asc_nulls_last(), F.col("_at").desc_nulls_last(), F.col("collection_id").desc()]
    top = kept.orderBy(*order).limit(limit)
    # The list holds at most ``limit`` rows, so one ordered window over it is bounded.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "policy_number", "collection_id", "serial", "processed_at"
    )


def simple_collection_rows(found: DataFrame, offsets: DataFrame, as_of_ts, cfg) -> DataFrame:
    """Short-path collections: a converted header with one debit line per posted
    number, ids continuing from the current largest in processing order."""
    total = F.round(F.col("net_premium") * F.col("rate"), 5).cast(MONEY)
    one = F.broadcast(offsets.withColumn("_k", F.lit(0)))  # a single row of current maxima
    return found.withColumn("_k", F.lit(0)).join(one, "_k").select(
        (F.col("max_collection_id") + F.col("seq")).alias("collection_id"),
        (F.col("max_collection_serial") + F.col("seq")).alias("serial"),
        "policy_number",
        F.col("account_customer_id").alias("customer_id"),
        "branch_id",
        F.lit(cfg.collection_cashier).cast("long").alias("cashier_id"),
        F.lit(cfg.collection_type).alias("col_type"),
        F.lit(cfg.collection_source).alias("source"),
        total.alias("total_debit"),
        F.lit(0).cast(MONEY).alias("total_credit"),
        F.lit(1).alias("status"),
        as_of_ts.alias("status_date"),
        as_of_ts.alias("created_at"),
        F.lit(None).cast("int").alias("calc_flag"),
        F.lit(None).cast("long").alias("receipt_journal_id"),
        F.array(
            F.struct(
                F.lit(1).alias("line_no"),
                total.alias("debit"),
                F.lit(0).cast(MONEY).alias("credit"),
                F.col("policy_number").alias("policy_number"),
            )
        ).alias("lines"),
    )


# DuckDB SQL stating the results of the reports, over tables registered under their names.
JOURNAL_BALANCE_SQL = """
WITH live AS (
  SELECT DISTINCT * FROM journal_lines
), sums AS (
  SELECT journal_id,
         sum(CASE WHEN side = 1 AND coalesce(is_deleted, 0) <> 1 THEN amount END) AS d,
         sum(CASE WHEN side = 2 AND coalesce(is_deleted, 0) <> 1 THEN amount END) AS c
  FROM live GROUP BY journal_id
)
SELECT s.journal_id, j.journal_type, j.segment_code,
       CAST(coalesce(d, 0) AS DECIMAL(28,5)) AS debit,
       CAST(coalesce(c, 0) AS DECIMAL(28,5)) AS credit,
       CAST(coalesce(d, 0) - coalesce(c, 0) AS DECIMAL(28,5)) AS difference,
       coalesce(d, 0) - coalesce(c, 0) = 0 AS balanced
FROM sums s LEFT JOIN journals j ON j.journal_id = s.journal_id
"""

POLICY_LEDGER_TRACE_SQL = """
WITH named AS (
  SELECT i.policy_id, i.installment_id, unnest(i.journal_ids) AS journal_id FROM installments i
), path AS (
  SELECT n.policy_id, n.journal_id, j.journal_type, count(DISTINCT n.installment_id) AS installments
  FROM named n JOIN journals j ON j.journal_id = n.journal_id
  WHERE n.policy_id IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)
  GROUP BY 1, 2, 3
), lines AS (
  SELECT journal_id, count(*) AS line_count,
         sum(CASE WHEN side = 1 THEN amount END) AS d, sum(CASE WHEN side = 2 THEN amount END) AS c
  FROM (SELECT DISTINCT * FROM journal_lines) GROUP BY journal_id
), inv AS (
  SELECT journal_id, count(*) AS invoice_count, sum(due_amount) AS due FROM invoices GROUP BY journal_id
)
SELECT p.policy_id, p.journal_id, p.installments, p.journal_type,
       coalesce(l.line_count, 0) AS line_count,
       CAST(coalesce(l.d, 0) AS DECIMAL(28,5)) AS debit,
       CAST(coalesce(l.c, 0) AS DECIMAL(28,5)) AS credit,
       coalesce(v.invoice_count, 0) AS invoice_count,
       CAST(coalesce(v.due, 0) AS DECIMAL(28,5)) AS open_due
FROM path p LEFT JOIN lines l ON l.journal_id = p.journal_id LEFT JOIN inv v ON v.journal_id = p.journal_id
"""

DAILY_DASHBOARD_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-11-01', DATE '2026-11-30', INTERVAL 1 DAY) t(d)
  UNION SELECT DATE '2026-12-25'
)
SELECT days.day, count(c.collection_id) AS total,
       count(CASE WHEN c.status IN (3) THEN 1 END) AS success,
       count(c.collection_id) - count(CASE WHEN c.status IN (3) THEN 1 END) AS errors
FROM days LEFT JOIN collections c ON CAST(c.created_at AS DATE) = days.day
GROUP BY days.day
"""

DAILY_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY CAST(created_at AS DATE) ORDER BY created_at DESC, collection_id DESC) AS INTEGER) AS rank,
       collection_id, serial, policy_number,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       CASE WHEN status IN (3) THEN 'SUCCESS' ELSE 'PENDING' END AS status_label
FROM collections
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
"""
