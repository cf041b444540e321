"""Lookups that reduce a table to one row per key before joining.

Most ledger lookups take "the first row" of a query that may return several.  We
make that choice deterministic (lowest key wins) and compute it as an aggregate of a
struct, so partial aggregation collapses hot keys on the map side instead of sending a
whole hot group to one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: Sequence[str], fn) -> DataFrame:
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)],
    )
    picked = df.groupBy(*keys).agg(fn(packed).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[f"_v{i}"].alias(v) for i, v in enumerate(values)])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row smallest in ``order`` (NULLs first;
    pass ``isNull()`` ahead of a column to put its NULLs last)."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row largest in ``order``."""
    return _pick(df, keys, order, values, F.max)


def exists_flag(df: DataFrame, other: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether ``other`` has a row with the same ``on`` values."""
    keys = other.select(*on).distinct().withColumn("_hit", F.lit(True))
    return df.join(keys, list(on), "left").withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
