"""Staging upload files as they arrive in a folder, as a Structured Streaming job.

The folder is read as a ``binaryFile`` stream; each micro-batch decodes its files on
the executors and is judged like a batch intake.  Across batches the job keeps, per
policy number, the winning upload row so far (latest by upload time, file name, sheet
row).  Only numbers whose winner changes touch the staging table, so a re-delivered
file or a file that arrives after a later one changes nothing, and the final staging
table equals one batch intake over all files (ids aside).

Every micro-batch writes what it changes (staging rows, winners, file summaries) to a log
of its own under ``state_dir`` and commits it with a marker written last; a batch that was
already committed is skipped, so a restart from the stream checkpoint never stages twice.
A batch thus writes in proportion to its files.  After ``COMPACT_AFTER`` batches the next
one also folds all logs into a new base, so that readers never have many to merge.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from premia.functions import last_per_key, sequence_numbers
from premia.operators import intake as I
from premia.operators.staging import STAGING_COLUMNS
from premia.schemas import STAGING
from premia.session import materialize, stored
from premia.sources import uploads as U

WINNER = T.StructType(
    [
        T.StructField("policy_number", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("element_id", T.StringType()),
    ]
)
SUMMARY = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("success_rows", T.LongType()),
        T.StructField("error_rows", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)
# Staging rows as logged: those a batch added or changed, and those that are gone.
STATE = T.StructType(
    [
        *STAGING.fields,
        T.StructField("_added", T.BooleanType()),
        T.StructField("_gone", T.BooleanType()),
        T.StructField("_batch", T.LongType()),
    ]
)
COMPACT_AFTER = 20
ARRIVAL = ["uploaded_at", "source_file", "row_no"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_FILE_AGE = "36500d"  # a century: older than any clock a file can carry
# Declared schema of the watched folder's file listing.
FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


class IntakeState:
    """The stream's state under one folder: a base and the logs of the batches since."""

    def __init__(self, spark: SparkSession, state_dir: str, staged: DataFrame, compact_after: int = COMPACT_AFTER):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.initial = staged
        self.compact_after = compact_after

    def latest(self) -> dict | None:
        """The newest complete marker; one whose writing was stopped holds no row."""
        markers = self.spark.read.schema("batch_id long, max_id long, base string, logs array<string>")
        try:
            rows = markers.option("recursiveFileLookup", "true").json(f"{self.dir}/commits")
        except AnalysisException:  # nothing has been committed yet
            return None
        row = rows.orderBy(F.desc("batch_id"), F.array_join("logs", ",")).first()
        return row.asDict() if row else None

    def committed(self, batch_id: int) -> bool:
        """Batches are committed in order, so the newest tells of all before it."""
        last = self.latest()
        return last is not None and batch_id <= last["batch_id"]

    def _logged(self, name: str, schema: T.StructType, base: bool = True) -> DataFrame:
        """Rows of one table in the logs, and in the base if there is one."""
        last = self.latest() or {"base": None, "logs": []}
        folders = [*([last["base"]] if base and last["base"] else []), *last["logs"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{folder}/{name}" for folder in folders))

    def staging(self) -> DataFrame:
        """The staging table now, with ``_added`` marking rows the stream added as duplicates.

        The newest log entry of an id counts; only ids in the logs are looked up in the base.
        """
        last = self.latest()
        if last and last["base"]:
            base = self.spark.read.schema(STATE).parquet(f"{last['base']}/staging")
        else:
            base = self.initial.withColumn("_added", F.lit(False))
        entries = self._logged("staging", STATE, base=False)
        values = F.struct(*[f.name for f in STATE.fields if f.name != "id"])
        newest = entries.groupBy("id").agg(F.max_by(values, "_batch").alias("now"))
        current = newest.select("id", "now.*").filter(~F.col("_gone"))
        columns = [*STAGING_COLUMNS, "_added"]
        return base.join(newest.select("id"), "id", "left_anti").select(*columns).unionByName(current.select(*columns))

    def winners(self) -> DataFrame:
        """The winning upload row of each policy number so far."""
        return last_per_key(self._logged("winners", WINNER), ["policy_number"], ARRIVAL, ["kind", *ARRIVAL, "element_id"])

    def summaries(self) -> DataFrame:
        """One summary per file; that of its last delivery counts."""
        dated = self._logged("summaries", T.StructType([*SUMMARY.fields, T.StructField("_batch", T.LongType())]))
        values = F.struct(*[f.name for f in SUMMARY.fields])
        return dated.groupBy("source_file").agg(F.max_by(values, "_batch").alias("now")).select("now.*")

    def max_id(self) -> DataFrame:
        """One row: the largest staging id ever used."""
        last = self.latest()
        first = self.initial.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_max_id"))
        return first.select(F.greatest(F.col("_max_id"), F.lit(last["max_id"] if last else 0)).alias("_max_id"))

    def _write(self, folder: str, batch_id: int, staging: DataFrame, winners: DataFrame, summaries: DataFrame) -> None:
        stamped = lambda df: df.withColumn("_batch", F.lit(batch_id).cast("long"))
        stamped(staging).write.mode("errorifexists").parquet(f"{folder}/staging")
        winners.select(*[f.name for f in WINNER.fields]).write.mode("errorifexists").parquet(f"{folder}/winners")
        stamped(summaries).write.mode("errorifexists").parquet(f"{folder}/summaries")

    def _mark(self, batch_id: int, max_id: int, base: str | None, logs: list[str]) -> None:
        marker = json.dumps({"batch_id": batch_id, "max_id": max_id, "base": base, "logs": logs})
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.dir}/commits/b={batch_id}/a={uuid.uuid4().hex}"
        )

    def commit(self, batch_id: int, staging: DataFrame, winners: DataFrame, summaries: DataFrame) -> None:
        """Write a batch's log in a fresh folder, then its marker (last)."""
        last = self.latest() or {"max_id": 0, "base": None, "logs": []}
        base, logs = last["base"], last["logs"]
        if len(logs) >= self.compact_after:
            base, folded = f"{self.dir}/base={batch_id}/a={uuid.uuid4().hex}", self.staging().withColumn("_gone", F.lit(False))
            self._write(base, -1, folded, self.winners(), self.summaries())
            logs = []
        log = f"{self.dir}/log={batch_id}/a={uuid.uuid4().hex}"
        self._write(log, batch_id, staging, winners, summaries)
        max_id = self.spark.read.schema(STATE).parquet(f"{log}/staging").agg(F.max("id")).first()[0] or 0
        self._mark(batch_id, max(max_id, last["max_id"]), base, [*logs, log])


def _batch_winners(decoded: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winning rows per number of this batch, and the batch's file summaries."""
    rows = U.upload_rows(decoded)
    verdicts = I.check_upload_files(U.file_facts(decoded).select("source_file", "readable", "has_policy_column"))
    classified = I.classify_upload(I.normalize_upload(rows), accepted)
    ok = I.accepted_file_rows(classified, verdicts)
    again = (F.col("reason") == "ALREADY_ACCEPTED") & F.col("ext").isin(*I.WORKBOOK_EXTENSIONS)
    kind = F.when(F.col("status") == "SUCCESS", "NEW").when(again, "DUP")
    cands = ok.withColumn("kind", kind).filter("kind is not null").select(*[f.name for f in WINNER.fields])
    winners = last_per_key(cands, ["policy_number"], ARRIVAL, ["kind", *ARRIVAL, "element_id"])
    return winners.select(*[f.name for f in WINNER.fields]), I.upload_job_summary(classified, verdicts)


def apply_batch(state: IntakeState, files: DataFrame, accepted: DataFrame, batch_id: int) -> None:
    """Stage one micro-batch of files and commit the next state version."""
    if state.committed(batch_id):
        return
    # Uploads are many small files.  Read back from Parquet, their rows come in few large
    # tasks, where a checkpoint would keep the tasks that decoded them for every later step.
    decoded = stored(U.decode_upload_files(files))
    batch, batch_summary = _batch_winners(decoded, accepted)
    batch = materialize(batch)
    old = state.winners().join(batch.select("policy_number"), "policy_number", "left_semi")
    merged = materialize(last_per_key(old.unionByName(batch), ["policy_number"], ARRIVAL, ["kind", *ARRIVAL, "element_id"]))
    # Numbers whose winner is new in this batch.
    changed = merged.join(
        old.select("policy_number", *[F.col(c).alias(f"_old_{c}") for c in ARRIVAL]), "policy_number", "left"
    ).filter(
        F.col("_old_uploaded_at").isNull()
        | ~(
            F.col("uploaded_at").eqNullSafe(F.col("_old_uploaded_at"))
            & F.col("source_file").eqNullSafe(F.col("_old_source_file"))
            & F.col("row_no").eqNullSafe(F.col("_old_row_no"))
        )
    ).select(*[f.name for f in WINNER.fields])
    changed = materialize(changed)
    # Only rows of these numbers are looked at from here on.
    staging = materialize(state.staging().join(changed.select("policy_number"), "policy_number", "left_semi"))
    dup = changed.filter(F.col("kind") == "DUP")
    originals = staging.filter(~F.col("_added")).join(
        dup.select("policy_number", F.col("element_id").alias("_el"), F.col("uploaded_at").alias("_at")), "policy_number"
    )
    marked = originals.select(
        "id", F.col("_el").alias("element_id"), "policy_number", "created_at", F.lit(3).alias("processed_flag"),
        F.col("_at").alias("processed_at"), F.lit(I.DUPLICATE_MESSAGE).alias("error_msg"), F.lit(False).alias("_added"),
    )
    has_original = staging.filter(~F.col("_added")).select("policy_number").distinct()
    fresh = changed.filter(F.col("kind") == "NEW").unionByName(dup.join(has_original, "policy_number", "left_anti"))
    numbered = sequence_numbers(fresh, ARRIVAL, "_rank").withColumn("_k", F.lit(0))
    base = F.broadcast(state.max_id().withColumn("_k", F.lit(0)))
    is_new = F.col("kind") == "NEW"
    added = numbered.join(base, "_k").select(
        (F.col("_max_id") + F.col("_rank")).cast("long").alias("id"),
        "element_id",
        "policy_number",
        F.col("uploaded_at").alias("created_at"),
        F.when(is_new, 1).otherwise(3).alias("processed_flag"),
        F.when(~is_new, F.col("uploaded_at")).alias("processed_at"),
        F.when(~is_new, F.lit(I.DUPLICATE_MESSAGE)).alias("error_msg"),
        (~is_new).alias("_added"),
    )
    cols = [*STAGING_COLUMNS, "_added"]
    gone = staging.join(marked.select("id"), "id", "left_anti").select(*cols, F.lit(True).alias("_gone"))
    written = marked.select(*cols).unionByName(added.select(*cols)).withColumn("_gone", F.lit(False))
    state.commit(batch_id, written.unionByName(gone), changed, batch_summary.select(*[f.name for f in SUMMARY.fields]))


def start_intake_stream(
    spark: SparkSession,
    folder: str,
    state: IntakeState,
    accepted: Callable[[], DataFrame],
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream over ``folder``; returns the streaming query.

    ``accepted`` opens the accepted policies.  It is called for every micro-batch, so a
    stream that runs for long sees those accepted since it started.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING)
        .option("recursiveFileLookup", "true")
        # Upload times come from the uploader and may be far older than files already
        # seen; the default age cut-off would silently skip such late files.
        .option("maxFileAge", MAX_FILE_AGE)
        .load(folder)
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: apply_batch(state, df, accepted(), batch_id)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # Spark lists each new file of a batch once more, by default in up to 10,000 tasks.  The
    # session's setting counts for as long as the stream runs.
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    return writer.start()


def current_staging(state: IntakeState) -> DataFrame:
    """The staging table of the latest committed version."""
    return state.staging().select(*STAGING_COLUMNS)


def job_summaries(state: IntakeState) -> DataFrame:
    """One summary row per distinct file seen by the stream."""
    return state.summaries()
