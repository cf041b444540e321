"""Results of jobs as committed sets of tables, found again from what they were made from.

Parquet has no transaction across tables.  A job's tables are therefore written to a folder
of their own and committed together by a marker written last.  The folder is named after a
fingerprint of the job's input tables and settings: the same job on the same tables finds
its committed result and writes nothing, also in another session.  A job that was stopped
leaves no marker; the next start writes a new attempt beside the stopped one.

Results lie in the session's ``spark.premia.results.dir``, or else in the shared checkpoint
folder, one folder per job and fingerprint.  Remove one
when no later ledger reads its files and the job won't be started on the same tables again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import premia
from premia.session import COMPRESSION, shared_folder
from premia.sources.tables import Ledger

COMMIT_MARKER = "_commit"
SUMMARY = "table string, rows long, path string"
WRITERS = 4  # tables written at a time; small ones leave most cores idle


def fingerprint(ledger: Ledger, names: Iterable[str], *settings: object) -> str:
    """Tells tables in their present state from all others.

    Files count by path, size and time; tables that aren't files, by their rows.
    """
    spark, facts, files = ledger.spark, [premia.__version__, *map(repr, settings)], []
    for name in sorted(names):
        found = ledger.files(name)
        files += found
        if not found:
            rows = ledger[name].select(F.xxhash64("*").cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
            facts.append(f"{name} {rows[0]} {rows[1]}")
    if files:
        listed = spark.read.format("binaryFile").load([unquote(f) for f in files]).select("path", "modificationTime", "length")
        total = listed.agg(F.count("*"), F.sum(F.xxhash64("path", F.unix_micros("modificationTime"), "length").cast("decimal(38,0)"))).first()
        facts.append(f"files {total[0]} {total[1]}")
    return hashlib.sha256("\n".join(facts).encode()).hexdigest()[:24]


@dataclass(frozen=True)
class Result:
    """The committed tables of one job."""

    spark: SparkSession
    paths: dict[str, str]
    rows: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def files(self, name: str) -> list[str]:
        return self[name].inputFiles()

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame([(n, self.rows[n], p) for n, p in self.paths.items()], SUMMARY)


def find(spark: SparkSession, folder: str) -> Result | None:
    """The committed result in ``folder``.

    A marker whose writing was stopped has no rows.  If two starts at the same time have
    both committed, all readers take the same one.
    """
    reader = spark.read.schema(SUMMARY).option("recursiveFileLookup", "true")
    try:
        marked = reader.json(f"{folder}/{COMMIT_MARKER}").withColumn("_marker", F.input_file_name()).collect()
    except AnalysisException:
        return None
    if not marked:
        return None
    first = min(r["_marker"] for r in marked)
    taken = [r for r in marked if r["_marker"] == first]
    return Result(spark, {r["table"]: r["path"] for r in taken}, {r["table"]: r["rows"] for r in taken})


def commit(spark: SparkSession, folder: str, make: Callable[[], dict[str, DataFrame]]) -> Result:
    """Write the tables that ``make`` gives and commit them, unless ``folder`` has a result."""
    if done := find(spark, folder):
        return done
    attempt = f"{folder}/attempt-{uuid.uuid4().hex}"

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = item
        path = f"{attempt}/{name}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(write, make().items()))
    marker = spark.createDataFrame(written, SUMMARY).coalesce(1)
    marker.write.mode("errorifexists").json(f"{folder}/{COMMIT_MARKER}/{uuid.uuid4().hex}")
    return find(spark, folder)


def once(ledger: Ledger, job: str, names: Iterable[str], make: Callable[[], dict[str, DataFrame]], *settings: object) -> Result:
    """The result of ``job`` on the named tables: found if it was committed, else made."""
    key = fingerprint(ledger, names, job, *settings)
    return commit(ledger.spark, f"{shared_folder(ledger.spark)}/{job}/{key}", make)


def split_files(ledger: Ledger, name: str, keys: DataFrame, key: str) -> tuple[list[str], DataFrame]:
    """The files of a table without any of ``keys``, and the rows of all its other files.

    Only the latter have to be written again when rows with these keys change.
    """
    files = ledger.files(name)
    if not files:
        return [], ledger[name]
    placed = ledger[name].select(key, F.input_file_name().alias("_file"))
    hit = {r["_file"] for r in placed.join(keys.select(key), key, "left_semi").select("_file").distinct().collect()}
    rest = Ledger(ledger.spark, files={name: [f for f in files if f in hit]})[name]
    return [f for f in files if f not in hit], rest
