"""Gapless numbering in a total order, without a global window.

A window without ``partitionBy`` moves a whole batch into one task.  Instead the frame
is range-partitioned on the order key and sorted within each partition; a row's index
inside its partition comes from ``monotonically_increasing_id`` (partition index in
the high bits, row index in the low bits), the per-partition row counts (one row per
partition, a proven size bound) become offsets, and the offsets are broadcast back.
Everything stays in built-in expressions, and the result does not depend on how the
input was partitioned.

The partition count is given explicitly, so adaptive execution keeps the range
partitions as planned, and the partitioned frame is computed once (checkpointed) so the
counting pass sees exactly the partitions the numbering pass sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
BUCKET_ROWS = 1 << 16  # rows per bucket of a running sum


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sequence_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "seq_no",
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... gaplessly in ``order`` (columns or sort expressions such
    as ``col.desc()``).

    Rows equal in ``order`` fall in the same range partition and get distinct numbers
    in an arbitrary order among themselves.
    """
    n = _partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS))
    )
    # Range bounds come from sampling, and a second evaluation (the counting branch
    # prunes columns, so its exchange is not reused) could sample different bounds.
    # Computing the partitioned frame once makes counts and indexes agree.
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = ranged.join(F.broadcast(offsets), "_pid")
    return joined.select(*df.columns, (F.col("_off") + F.col("_idx") + 1).cast("long").alias(name))


def running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    weights: dict[str, Column],
    *,
    bucket_rows: int = BUCKET_ROWS,
    num_partitions: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Add, for each ``weights`` entry, the sum of that weight over all rows strictly
    before the row in ``order`` (an exclusive prefix sum), plus the row's 1-based
    rank ``_seq``.

    Rows are ranked gaplessly, cut into buckets of ``bucket_rows`` consecutive ranks,
    and summed per bucket.  The bucket totals (one row per ``bucket_rows`` input rows)
    become running offsets; inside a bucket a window of at most ``bucket_rows`` rows
    finishes the sum.  No task ever holds more than one bucket.

    ``rank`` names a column that already holds distinct positive ranks in ``order``
    (gaps allowed, e.g. positions of a subset); the rows are then not ranked again.
    """
    if rank is None:
        ranked = sequence_numbers(df, order, "_seq", num_partitions=num_partitions)
    else:
        ranked = df.withColumn("_seq", F.col(rank).cast("long"))
    ranked = ranked.withColumn("_bucket", F.floor((F.col("_seq") - 1) / F.lit(bucket_rows)).cast("long"))
    for name, w in weights.items():
        ranked = ranked.withColumn(f"_w_{name}", w.cast("long"))
    totals = ranked.groupBy("_bucket").agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in weights])
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(before_bucket), F.lit(0)).alias(f"_o_{n}") for n in weights]
    )
    inside = Window.partitionBy("_bucket").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    out = ranked.join(offsets, "_bucket")
    return out.select(
        *df.columns,
        "_seq",
        *[
            (F.col(f"_o_{n}") + F.coalesce(F.sum(f"_w_{n}").over(inside), F.lit(0))).cast("long").alias(n)
            for n in weights
        ],
    )


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in ``order``.

    For groups whose size is bounded by the data model (a policy's basis lines are
    bounded by its installments and journals, its priced lines by the rule table), so
    a plain partitioned window is the cheapest plan.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def number_within_spread(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in ``order`` when one group
    may hold a large share of all rows (a busy day, a hot customer).

    The same result as ``row_number()`` over a window partitioned by ``keys``, but no
    group is sorted in one task: rows are ranked gaplessly by ``keys`` then ``order``
    across range partitions, and each group's first rank (a partial aggregate, one row
    per group) is subtracted.
    """
    ranked = sequence_numbers(df, [*keys, *order], "_g", num_partitions=num_partitions)
    firsts = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    firsts = firsts.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_g0")
    joined = ranked.join(firsts, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return joined.select(*df.columns, (F.col("_g") - F.col("_g0") + 1).cast("long").alias(name))


def running_totals_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    totals: dict[str, Column],
    *,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add, for each ``totals`` entry, its sum over the group of ``keys`` up to and
    including the row in ``order``.  NULL is a key value of its own.

    No group is summed in one task: rows are ranked by ``keys`` then ``order`` and cut
    into buckets of consecutive ranks.  A group's share of a bucket is summed there, and
    what the group had in earlier buckets is carried over.  Only groups that reach over
    several buckets carry anything, so at most one row per bucket is joined back.
    """
    ranked = sequence_numbers(df, [*keys, *order], "_seq")
    ranked = ranked.withColumn("_bucket", F.floor((F.col("_seq") - 1) / F.lit(bucket_rows)))
    ranked = ranked.withColumns({f"_w_{n}": w for n, w in totals.items()})
    shares = ranked.groupBy(*keys, "_bucket").agg(F.min("_seq").alias("_head"), *[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in totals])
    earlier = Window.partitionBy(*keys).orderBy("_head").rowsBetween(Window.unboundedPreceding, -1)
    carried = shares.select(
        "_head", F.count("*").over(earlier).alias("_earlier"), *[F.sum(f"_t_{n}").over(earlier).alias(f"_c_{n}") for n in totals]
    ).filter("_earlier > 0")
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranked.withColumns(
        {"_head": F.min("_seq").over(so_far)} | {f"_s_{n}": F.sum(f"_w_{n}").over(so_far) for n in totals}
    )
    zero = F.lit(0)
    sums = [(F.coalesce(F.col(f"_c_{n}"), zero) + F.coalesce(F.col(f"_s_{n}"), zero)).alias(n) for n in totals]
    return inside.join(carried, "_head", "left").select(*df.columns, *sums)
