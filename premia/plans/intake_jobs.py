"""Intake jobs over the uploaded rows already in the ``upload_rows`` table.

The table holds every uploaded file as text rows (file name, sheet row, cells, upload
time), exactly what :mod:`premia.sources.uploads` produces from a folder of files.
Files represented there were decodable and carry the required column, so only their
names decide their verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premia.config import PostingConfig
from premia.operators import intake as I
from premia.plans import batch as B
from premia.plans import versions as V
from premia.plans.jobs import RUN_AS_OF, STAGING_DDL, OUTCOME_DDL, shape
from premia.plans.posting_run import PostingRun
from premia.sources.tables import Ledger


def _uploads(spark: SparkSession, base: str) -> tuple[Ledger, DataFrame, DataFrame, DataFrame]:
    """Ledger, normalized rows, classified rows and file verdicts of the upload table."""
    L = Ledger.open(spark, base)
    rows = L["upload_rows"]
    normalized = I.normalize_upload(rows)
    classified = I.classify_upload(normalized, L["accepted_policies"])
    verdicts = I.check_upload_files(rows.select("source_file"))
    return L, normalized, classified, verdicts


def normalize_upload(spark: SparkSession, base: str) -> DataFrame:
    _, normalized, _, _ = _uploads(spark, base)
    return shape(
        normalized,
        "source_file string, row_no bigint, uploaded_at timestamp_ntz, policy_number string, element_id string, is_blank boolean",
    )


def classify_upload(spark: SparkSession, base: str) -> DataFrame:
    _, _, classified, _ = _uploads(spark, base)
    return shape(classified, "source_file string, row_no bigint, policy_number string, status string, reason string")


def check_upload_files(spark: SparkSession, base: str) -> DataFrame:
    _, _, _, verdicts = _uploads(spark, base)
    return shape(verdicts, "source_file string, ext string, verdict string")


def upload_row_errors(spark: SparkSession, base: str) -> DataFrame:
    _, _, classified, verdicts = _uploads(spark, base)
    return shape(
        I.upload_row_errors(classified, verdicts),
        "source_file string, sheet_row bigint, policy_number string, reason string, message string",
    )


def upload_job_summary(spark: SparkSession, base: str) -> DataFrame:
    _, _, classified, verdicts = _uploads(spark, base)
    return shape(
        I.upload_job_summary(classified, verdicts),
        "source_file string, status string, total_rows bigint, success_rows bigint, error_rows bigint, message string",
    )


def duplicate_policies(spark: SparkSession, base: str) -> DataFrame:
    L, normalized, _, _ = _uploads(spark, base)
    return shape(
        I.duplicate_policies(normalized, L["staged_policies"], L["accepted_policies"]),
        "policy_number string, is_accepted boolean, is_pending boolean, is_duplicate boolean",
    )


def stage_policies(spark: SparkSession, base: str) -> DataFrame:
    L, _, classified, verdicts = _uploads(spark, base)
    return shape(I.stage_policies(classified, verdicts, L["staged_policies"]), STAGING_DDL)


def mark_staged_duplicates(spark: SparkSession, base: str) -> DataFrame:
    L, _, classified, verdicts = _uploads(spark, base)
    return shape(I.mark_staged_duplicates(classified, verdicts, L["staged_policies"]), STAGING_DDL)


def stage_uploads(ledger: Ledger) -> V.Result:
    """Stage every uploaded file: the next staging table and a summary of each file."""

    def make() -> dict[str, DataFrame]:
        rows = ledger["upload_rows"]
        classified = I.classify_upload(I.normalize_upload(rows), ledger["accepted_policies"])
        verdicts = I.check_upload_files(rows.select("source_file"))
        staging = shape(I.next_staging(classified, verdicts, ledger["staged_policies"]), STAGING_DDL)
        return {"staged_policies": staging, "job_summaries": I.upload_job_summary(classified, verdicts)}

    return V.once(ledger, "intake", ("upload_rows", "staged_policies", "accepted_policies"), make)


def upload_intake(spark: SparkSession, base: str) -> DataFrame:
    """The next staging table after staging every uploaded file; a summary of each file is
    written beside it."""
    return shape(stage_uploads(Ledger.open(spark, base))["staged_policies"], STAGING_DDL)


def intake_then_post(spark: SparkSession, base: str, cfg: PostingConfig | None = None) -> DataFrame:
    """Stage all uploaded files, then post every pending policy of the new staging
    table; the outcome of each pending row."""
    L = Ledger.open(spark, base)
    staged = L.with_files(staged_policies=stage_uploads(L).files("staged_policies"))
    return shape(B.post(PostingRun(staged, cfg or PostingConfig(as_of=RUN_AS_OF))), OUTCOME_DDL)
