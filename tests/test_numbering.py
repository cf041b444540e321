"""Gapless numbering and running sums against brute force, under any partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from premia.functions import number_within_spread, running_sums, running_totals_within, sequence_numbers


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=0, max_size=60), st.integers(1, 6))
def test_sequence_and_running_sums_match_brute_force(spark, rows, parts):
    data = [(i, k, w) for i, (k, w) in enumerate(rows)]
    random.Random(len(data)).shuffle(data)
    df = spark.createDataFrame(data, "id long, k int, w int").repartition(parts)
    got = {r["id"]: (r["_seq"], r["before"]) for r in running_sums(df, ["k", "id"], {"before": F.col("w")}, bucket_rows=4).collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    want, acc = {}, 0
    for pos, (i, _, w) in enumerate(ordered, start=1):
        want[i] = (pos, acc)
        acc += w
    assert got == want
    seq = {r["id"]: r["n"] for r in sequence_numbers(df, ["k", "id"], "n", num_partitions=3).collect()}
    assert seq == {i: p for i, (p, _) in want.items()}


def test_number_within_spread_matches_row_number(spark):
    # One hot group holding most rows, and a group with a NULL key.
    data = [(i, "hot" if i % 5 else (None if i % 2 else "cold"), i * 7 % 11) for i in range(200)]
    df = spark.createDataFrame(data, "id long, g string, o int")
    got = {r["id"]: r["n"] for r in number_within_spread(df, ["g"], ["o", "id"], "n", num_partitions=5).collect()}
    want = {}
    for g in {r[1] for r in data}:
        members = sorted((r for r in data if r[1] == g), key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(members, start=1):
            want[r[0]] = pos
    assert got == want


def test_running_sums_over_existing_ranks_with_gaps(spark):
    data = [(i, i * 3 + 1, i % 4) for i in range(50)]
    df = spark.createDataFrame(data, "id long, pos long, w int").repartition(3)
    got = {r["id"]: r["before"] for r in running_sums(df, ["pos"], {"before": F.col("w")}, bucket_rows=7, rank="pos").collect()}
    want, acc = {}, 0
    for i, _, w in sorted(data, key=lambda r: r[1]):
        want[i] = acc
        acc += w
    assert got == want


def test_running_totals_of_a_group_over_many_buckets(spark):
    rows = [(None if i % 3 else "hot", i, i % 7) for i in range(500)] + [("one", 1, 5)]
    df = spark.createDataFrame(rows, "k string, at long, w long").repartition(5)
    got = running_totals_within(df, ["k"], ["at"], {"total": F.col("w"), "no": F.lit(1)}, bucket_rows=16).collect()
    want, seen = {}, {}
    for k, at, w in rows:
        total, no = seen.get(k, (0, 0))
        want[k, at] = seen[k] = (total + w, no + 1)
    assert {(r["k"], r["at"]): (r["total"], r["no"]) for r in got} == want and len(got) == len(rows)
