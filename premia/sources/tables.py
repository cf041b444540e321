"""Scans of the accounting tables.

Each table is one Parquet dataset (or a JDBC table) read with its declared schema.  The
caller's filter is applied as a DataFrame predicate so Catalyst pushes it into the scan
(``PushedFilters``) and prunes unused columns (``ReadSchema``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from premia.schemas import TABLES

LEDGER_TABLES = tuple(TABLES)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    base: str,
    name: str,
    where: Column | str | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one accounting table from ``base`` with its declared schema.

    ``where`` is a filter (Column or SQL text) and ``columns`` an optional projection;
    both reach the Parquet scan.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(base, name))
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read an accounting table from a database in parallel ranges of a numeric key.

    The result is projected onto the declared schema so downstream operators see the
    same columns whatever the source.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", dbtable)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    schema = TABLES[name]
    df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if where is not None:
        df = df.filter(where)
    return df


class Ledger(Mapping[str, DataFrame]):
    """Lazily opened accounting tables: those of one folder, lists of files, or given frames.

    ``Ledger.open(spark, base)`` reads tables on first use; ``replace`` returns a ledger
    with some tables swapped for frames, ``with_files`` one with some read from other files.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        files: Mapping[str, list[str]] | None = None,
    ):
        self.spark = spark
        self.base = base
        self._given = dict(frames or {})
        self._files = dict(files or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, base: str) -> "Ledger":
        return cls(spark, base)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            if name in self._files:
                paths = [unquote(f) for f in self._files[name]]  # Spark names files as URIs
                reader = self.spark.read.schema(TABLES[name])
                self._opened[name] = reader.parquet(*paths) if paths else self.spark.createDataFrame([], TABLES[name])
            elif self.base is None or name not in TABLES:
                raise KeyError(name)
            else:
                self._opened[name] = read_table(self.spark, self.base, name)
        return self._opened[name]

    def __iter__(self):
        names = set(self._given) | set(self._files)
        if self.base is not None:
            names |= set(TABLES)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def files(self, name: str) -> list[str]:
        """The data files of a table; none for a given frame."""
        if name in self._given:
            return []
        return self._files[name] if name in self._files else self[name].inputFiles()

    def replace(self, **frames: DataFrame) -> "Ledger":
        return Ledger(self.spark, self.base, {**self._given, **frames}, self._files)

    def with_files(self, **files: list[str]) -> "Ledger":
        given = {name: df for name, df in self._given.items() if name not in files}
        return Ledger(self.spark, self.base, given, {**self._files, **files})
