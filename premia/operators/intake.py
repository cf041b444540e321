"""Upload intake: clean uploaded rows, judge them, and produce the next staging table.

Input rows carry ``source_file``, ``row_no`` (spreadsheet row), ``policy_number``,
``element_id`` and ``uploaded_at`` (upload time of the file), as read by
:mod:`premia.sources.uploads`.  Identical repeated rows (a file delivered twice) count
once.  Within a batch, rows are ordered by ``uploaded_at``, ``source_file``, ``row_no``
and the last row of a policy number wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions import clean_text, exists_flag, file_extension, is_blank_policy, last_per_key, nullif_blank, sequence_numbers
from premia.operators.staging import STAGING_COLUMNS

ARRIVAL_ORDER = ["uploaded_at", "source_file", "row_no"]
DUPLICATE_MESSAGE = "Duplicate policy number"
WORKBOOK_EXTENSIONS = ("xlsx",)
# Extensions an upload may have; legacy workbooks are accepted by name but not decoded.
ALLOWED_EXTENSIONS = ("csv", "xlsx", "xls")
LEGACY_EXTENSIONS = ("xls",)
REQUIRED_COLUMN = "POLICY_NUMBER"


def check_upload_files(files: DataFrame) -> DataFrame:
    """One verdict per file: WRONG_EXTENSION, UNREADABLE, MISSING_COLUMN or OK.

    ``files`` has ``source_file`` and optionally ``readable`` and
    ``has_policy_column`` (what the decoder found; missing means yes).
    """
    for name in ("readable", "has_policy_column"):
        if name not in files.columns:
            files = files.withColumn(name, F.lit(True))
    ext = file_extension("source_file")
    verdict = (
        F.when(~F.coalesce(ext.isin(*ALLOWED_EXTENSIONS), F.lit(False)), F.lit("WRONG_EXTENSION"))
        .when(ext.isin(*LEGACY_EXTENSIONS) | ~F.coalesce(F.col("readable"), F.lit(True)), F.lit("UNREADABLE"))
        .when(~F.coalesce(F.col("has_policy_column"), F.lit(True)), F.lit("MISSING_COLUMN"))
        .otherwise(F.lit("OK"))
    )
    per_file = files.groupBy("source_file").agg(
        F.bool_and(F.coalesce(F.col("readable"), F.lit(True))).alias("readable"),
        F.bool_and(F.coalesce(F.col("has_policy_column"), F.lit(True))).alias("has_policy_column"),
    )
    return per_file.select("source_file", ext.alias("ext"), verdict.alias("verdict"))


def normalize_upload(rows: DataFrame) -> DataFrame:
    """Strip Unicode white space from the policy number and element id; an empty
    element id becomes NULL; flag blank numbers (NULL, empty, ``nan``, ``none``)."""
    distinct = rows.select("source_file", "row_no", "uploaded_at", "policy_number", "element_id").distinct()
    return distinct.select(
        "source_file",
        "row_no",
        "uploaded_at",
        clean_text("policy_number").alias("policy_number"),
        nullif_blank("element_id").alias("element_id"),
    ).withColumn("is_blank", is_blank_policy("policy_number"))


def classify_upload(normalized: DataFrame, accepted: DataFrame) -> DataFrame:
    """Verdict per cleaned row: BLANK and ALREADY_ACCEPTED are errors, the rest succeed
    (repeats of a number included).  Keeps ``element_id``, ``uploaded_at`` for staging."""
    flagged = exists_flag(normalized, accepted, ["policy_number"], "_accepted")
    reason = F.when(F.col("is_blank"), F.lit("BLANK")).when(F.col("_accepted"), F.lit("ALREADY_ACCEPTED"))
    return flagged.select(
        "source_file",
        "row_no",
        "policy_number",
        F.when(reason.isNull(), F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        reason.alias("reason"),
        "element_id",
        "uploaded_at",
    )


def accepted_file_rows(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of files whose verdict is OK, with the file extension attached."""
    ok = verdicts.filter(F.col("verdict") == "OK").select("source_file", "ext")
    return classified.join(ok, "source_file")


def upload_row_errors(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Failed rows of accepted files, by spreadsheet row, with a message for the uploader."""
    rows = accepted_file_rows(classified, verdicts).filter(F.col("status") == "ERROR")
    return rows.select(
        "source_file",
        F.col("row_no").alias("sheet_row"),
        "policy_number",
        "reason",
        F.format_string("row %d: %s", F.col("row_no"), F.col("reason")).alias("message"),
    )


def upload_job_summary(classified: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One status row per file: rejected files are ERROR with their verdict and zero
    counts; readable files are SUCCESS with total, success and error row counts."""
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_rows"),
        F.count_if(F.col("status") == "ERROR").alias("error_rows"),
    )
    joined = verdicts.select("source_file", "verdict").join(counts, "source_file", "left")
    ok = F.col("verdict") == "OK"
    zero = F.lit(0).cast("long")
    return joined.select(
        "source_file",
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(ok, F.coalesce("total_rows", zero)).otherwise(zero).alias("total_rows"),
        F.when(ok, F.coalesce("success_rows", zero)).otherwise(zero).alias("success_rows"),
        F.when(ok, F.coalesce("error_rows", zero)).otherwise(zero).alias("error_rows"),
        F.when(~ok, F.col("verdict")).alias("message"),
    )


def duplicate_policies(normalized: DataFrame, staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each distinct non-blank uploaded number: accepted already, or waiting in
    staging with flag 1."""
    numbers = normalized.filter(~F.col("is_blank")).select("policy_number").distinct()
    out = exists_flag(numbers, accepted, ["policy_number"], "is_accepted")
    out = exists_flag(out, staged.filter(F.col("processed_flag") == 1), ["policy_number"], "is_pending")
    return out.withColumn("is_duplicate", F.col("is_accepted") | F.col("is_pending"))


def _winning_rows(rows: DataFrame) -> DataFrame:
    """The last row of each number in arrival order."""
    return last_per_key(rows, ["policy_number"], ARRIVAL_ORDER, ["uploaded_at", "source_file", "row_no", "element_id"])


def _max_id(staged: DataFrame) -> DataFrame:
    return staged.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_max_id")).withColumn("_k", F.lit(0))


def _number_new_rows(new_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Ids for new staging rows: the largest existing id plus 1, 2, ... in arrival order
    of their winning rows."""
    ranked = sequence_numbers(new_rows, ARRIVAL_ORDER, "_rank")
    with_max = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(_max_id(staged)), "_k")
    return with_max.withColumn("id", (F.col("_max_id") + F.col("_rank")).cast("long"))


def _staging_changes(
    classified: DataFrame,
    verdicts: DataFrame,
    staged: DataFrame,
    duplicate_extensions: Sequence[str],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New pending rows, duplicate-marked existing rows, and added duplicate rows."""
    rows = accepted_file_rows(classified, verdicts)
    success = _winning_rows(rows.filter(F.col("status") == "SUCCESS")).withColumn("_kind", F.lit("NEW"))
    dup_rows = rows.filter((F.col("reason") == "ALREADY_ACCEPTED") & F.col("ext").isin(*duplicate_extensions))
    dups = _winning_rows(dup_rows)
    has_staging = staged.select("policy_number").distinct()
    dup_new = dups.join(has_staging, "policy_number", "left_anti").withColumn("_kind", F.lit("DUP"))
    numbered = _number_new_rows(success.unionByName(dup_new), staged)
    new_rows = numbered.select(
        "id",
        "element_id",
        "policy_number",
        F.col("uploaded_at").alias("created_at"),
        F.when(F.col("_kind") == "NEW", F.lit(1)).otherwise(F.lit(3)).alias("processed_flag"),
        F.when(F.col("_kind") == "DUP", F.col("uploaded_at")).alias("processed_at"),
        F.when(F.col("_kind") == "DUP", F.lit(DUPLICATE_MESSAGE)).alias("error_msg"),
    )
    marked = staged.join(
        dups.select("policy_number", F.col("element_id").alias("_el"), F.col("uploaded_at").alias("_at")),
        "policy_number",
    ).select(
        "id",
        F.col("_el").alias("element_id"),
        "policy_number",
        "created_at",
        F.lit(3).alias("processed_flag"),
        F.col("_at").alias("processed_at"),
        F.lit(DUPLICATE_MESSAGE).alias("error_msg"),
    )
    return new_rows, marked, success.select("policy_number")


def stage_policies(classified: DataFrame, verdicts: DataFrame, staged: DataFrame) -> DataFrame:
    """The next staging table after staging every SUCCESS number of accepted files:
    its old rows go, one fresh pending row comes (the last upload row wins)."""
    rows = accepted_file_rows(classified, verdicts).filter(F.col("status") == "SUCCESS")
    winners = _winning_rows(rows)
    numbered = _number_new_rows(winners, staged)
    new_rows = numbered.select(
        "id",
        "element_id",
        "policy_number",
        F.col("uploaded_at").alias("created_at"),
        F.lit(1).alias("processed_flag"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        F.lit(None).cast("string").alias("error_msg"),
    )
    kept = staged.join(winners.select("policy_number"), "policy_number", "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(new_rows.select(*STAGING_COLUMNS))


def mark_staged_duplicates(classified: DataFrame, verdicts: DataFrame, staged: DataFrame) -> DataFrame:
    """Changed or added staging rows for accepted policies uploaded again in a workbook:
    flag 3 with the winning row's time and element id, or a new row where none exists."""
    rows = accepted_file_rows(classified, verdicts)
    dups = _winning_rows(rows.filter((F.col("reason") == "ALREADY_ACCEPTED") & F.col("ext").isin(*WORKBOOK_EXTENSIONS)))
    has_staging = staged.select("policy_number").distinct()
    numbered = _number_new_rows(dups.join(has_staging, "policy_number", "left_anti"), staged)
    added = numbered.select(
        "id",
        "element_id",
        "policy_number",
        F.col("uploaded_at").alias("created_at"),
        F.lit(3).alias("processed_flag"),
        F.col("uploaded_at").alias("processed_at"),
        F.lit(DUPLICATE_MESSAGE).alias("error_msg"),
    )
    marked = staged.drop("element_id", "processed_flag", "processed_at", "error_msg").join(
        dups.select("policy_number", "element_id", F.col("uploaded_at").alias("processed_at")), "policy_number"
    ).select(
        "id",
        "element_id",
        "policy_number",
        "created_at",
        F.lit(3).alias("processed_flag"),
        "processed_at",
        F.lit(DUPLICATE_MESSAGE).alias("error_msg"),
    )
    return marked.select(*STAGING_COLUMNS).unionByName(added.select(*STAGING_COLUMNS))


def next_staging(
    classified: DataFrame,
    verdicts: DataFrame,
    staged: DataFrame,
    duplicate_extensions: Sequence[str] = WORKBOOK_EXTENSIONS,
) -> DataFrame:
    """The whole next staging table of one intake batch.

    SUCCESS numbers lose all their rows and gain one pending row; accepted numbers
    uploaded again in a workbook are marked duplicate (or gain a duplicate row).  New
    ids continue from the largest existing id in arrival order of the winning rows.
    """
    new_rows, marked, staged_numbers = _staging_changes(classified, verdicts, staged, duplicate_extensions)
    untouched = staged.join(staged_numbers, "policy_number", "left_anti").join(
        marked.select("id"), "id", "left_anti"
    )
    return (
        untouched.select(*STAGING_COLUMNS)
        .unionByName(marked.select(*STAGING_COLUMNS))
        .unionByName(new_rows.select(*STAGING_COLUMNS))
    )


# DuckDB SQL stating the results of the intake reads, over tables registered under their names.
# Edge white space is what Unicode calls white space: tabs, line breaks, spaces of
# every width, no-break and ideographic spaces.
_EDGE_SPACE_SQL = r"'^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$'"

NORMALIZE_UPLOAD_SQL = f"""
SELECT source_file, row_no, uploaded_at, pn AS policy_number,
       CASE WHEN el = '' THEN NULL ELSE el END AS element_id,
       (pn IS NULL OR lower(pn) IN ('', 'nan', 'none')) AS is_blank
FROM (
  SELECT DISTINCT source_file, row_no, uploaded_at,
         regexp_replace(policy_number, {_EDGE_SPACE_SQL}, '', 'g') AS pn,
         regexp_replace(element_id, {_EDGE_SPACE_SQL}, '', 'g') AS el
  FROM (SELECT DISTINCT source_file, row_no, uploaded_at, policy_number, element_id FROM upload_rows)
)
"""

CLASSIFY_UPLOAD_SQL = f"""
WITH n AS ({NORMALIZE_UPLOAD_SQL})
SELECT source_file, row_no, policy_number,
       CASE WHEN is_blank OR policy_number IN (SELECT policy_number FROM accepted_policies) THEN 'ERROR' ELSE 'SUCCESS' END AS status,
       CASE WHEN is_blank THEN 'BLANK'
            WHEN policy_number IN (SELECT policy_number FROM accepted_policies) THEN 'ALREADY_ACCEPTED' END AS reason
FROM n
"""

UPLOAD_JOB_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFY_UPLOAD_SQL}),
files AS (
  SELECT DISTINCT source_file,
         CASE WHEN source_file LIKE '%.%' THEN lower(regexp_extract(source_file, '[^.]*$')) END AS ext
  FROM upload_rows
),
verdicts AS (
  SELECT source_file,
         CASE WHEN ext IS NULL OR ext NOT IN ('csv', 'xlsx', 'xls') THEN 'WRONG_EXTENSION'
              WHEN ext = 'xls' THEN 'UNREADABLE' ELSE 'OK' END AS verdict
  FROM files
),
counts AS (
  SELECT source_file, count(*) AS t, count(*) FILTER (WHERE status = 'SUCCESS') AS s,
         count(*) FILTER (WHERE status = 'ERROR') AS e
  FROM c GROUP BY source_file
)
SELECT v.source_file,
       CASE WHEN verdict = 'OK' THEN 'SUCCESS' ELSE 'ERROR' END AS status,
       CASE WHEN verdict = 'OK' THEN coalesce(t, 0) ELSE 0 END AS total_rows,
       CASE WHEN verdict = 'OK' THEN coalesce(s, 0) ELSE 0 END AS success_rows,
       CASE WHEN verdict = 'OK' THEN coalesce(e, 0) ELSE 0 END AS error_rows,
       CASE WHEN verdict = 'OK' THEN NULL ELSE verdict END AS message
FROM verdicts v LEFT JOIN counts k ON k.source_file = v.source_file
"""

DUPLICATE_POLICIES_SQL = f"""
WITH n AS ({NORMALIZE_UPLOAD_SQL})
SELECT policy_number,
       policy_number IN (SELECT policy_number FROM accepted_policies) AS is_accepted,
       policy_number IN (SELECT policy_number FROM staged_policies WHERE processed_flag = 1) AS is_pending,
       policy_number IN (SELECT policy_number FROM accepted_policies)
         OR policy_number IN (SELECT policy_number FROM staged_policies WHERE processed_flag = 1) AS is_duplicate
FROM (SELECT DISTINCT policy_number FROM n WHERE NOT is_blank)
"""

_JUDGED_SQL = f"""
n AS ({NORMALIZE_UPLOAD_SQL}),
files AS (
  SELECT source_file, ext,
         CASE WHEN ext IS NULL OR ext NOT IN ('csv', 'xlsx', 'xls') THEN 'WRONG_EXTENSION'
              WHEN ext = 'xls' THEN 'UNREADABLE' ELSE 'OK' END AS verdict
  FROM (SELECT DISTINCT source_file,
               CASE WHEN source_file LIKE '%.%' THEN lower(regexp_extract(source_file, '[^.]*$')) END AS ext
        FROM upload_rows)
),
judged AS (
  SELECT n.*, f.ext, f.verdict,
         CASE WHEN n.is_blank THEN 'BLANK'
              WHEN n.policy_number IN (SELECT policy_number FROM accepted_policies) THEN 'ALREADY_ACCEPTED' END AS reason
  FROM n JOIN files f USING (source_file)
),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY uploaded_at DESC, source_file DESC, row_no DESC) AS rn
    FROM judged WHERE verdict = 'OK' AND reason IS NULL
  ) WHERE rn = 1
),
dupw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY uploaded_at DESC, source_file DESC, row_no DESC) AS rn
    FROM judged WHERE verdict = 'OK' AND reason = 'ALREADY_ACCEPTED' AND ext = 'xlsx'
  ) WHERE rn = 1
),
mx AS (SELECT coalesce(max(id), 0) AS m FROM staged_policies)
"""

UPLOAD_ROW_ERRORS_SQL = f"""
WITH {_JUDGED_SQL}
SELECT source_file, row_no AS sheet_row, policy_number, reason, 'row ' || row_no || ': ' || reason AS message
FROM judged WHERE verdict = 'OK' AND reason IS NOT NULL
"""

STAGE_POLICIES_SQL = f"""
WITH {_JUDGED_SQL}
SELECT id, element_id, policy_number, created_at, processed_flag, processed_at, error_msg
FROM staged_policies s WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.policy_number = s.policy_number)
UNION ALL
SELECT mx.m + row_number() OVER (ORDER BY uploaded_at, source_file, row_no), element_id, policy_number,
       uploaded_at, 1, CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR)
FROM win, mx
"""

MARK_STAGED_DUPLICATES_SQL = f"""
WITH {_JUDGED_SQL}
SELECT s.id, d.element_id, s.policy_number, s.created_at, 3 AS processed_flag, d.uploaded_at AS processed_at,
       '{DUPLICATE_MESSAGE}' AS error_msg
FROM staged_policies s JOIN dupw d USING (policy_number)
UNION ALL
SELECT mx.m + row_number() OVER (ORDER BY uploaded_at, source_file, row_no), element_id, policy_number,
       uploaded_at, 3, uploaded_at, '{DUPLICATE_MESSAGE}'
FROM dupw, mx WHERE policy_number NOT IN (SELECT policy_number FROM staged_policies)
"""

UPLOAD_INTAKE_SQL = f"""
WITH {_JUDGED_SQL},
fresh AS (
  SELECT *, 'NEW' AS kind FROM win
  UNION ALL
  SELECT *, 'DUP' AS kind FROM dupw WHERE policy_number NOT IN (SELECT policy_number FROM staged_policies)
)
SELECT id, element_id, policy_number, created_at, processed_flag, processed_at, error_msg
FROM staged_policies s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.policy_number = s.policy_number)
  AND NOT EXISTS (SELECT 1 FROM dupw d WHERE d.policy_number = s.policy_number)
UNION ALL
SELECT s.id, d.element_id, s.policy_number, s.created_at, 3, d.uploaded_at, '{DUPLICATE_MESSAGE}'
FROM staged_policies s JOIN dupw d USING (policy_number)
UNION ALL
SELECT mx.m + row_number() OVER (ORDER BY uploaded_at, source_file, row_no), element_id, policy_number, uploaded_at,
       CASE WHEN kind = 'NEW' THEN 1 ELSE 3 END,
       CASE WHEN kind = 'NEW' THEN NULL ELSE uploaded_at END,
       CASE WHEN kind = 'NEW' THEN NULL ELSE '{DUPLICATE_MESSAGE}' END
FROM fresh, mx
"""
