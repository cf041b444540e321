"""Packing token sequences by shortest-pack-first over their length histogram.

Texts become runs of tokens no longer than a sequence.  Only the number of runs of each
length matters for packing: lengths are placed longest first, each into the packs that hold
least so far, many equal packs at a time.  The result says which ranks of a length go into
which packs, and every run finds its place by its own rank.

Null and empty texts are their closing token alone.  Rows with equal ids are packed each.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.llm.tokens import WordEncoder, kept
from premia.session import materialize

SEQUENCE = 2048
RANK_PARTS = 256
RUNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_runs(docs: DataFrame, path: str, closing: int = 1, sequence: int = SEQUENCE) -> DataFrame:
    """Cut every text's tokens, with a closing token, into runs of at most ``sequence``."""
    last = np.array([closing], "<u4").tobytes()

    def run(batches):
        coder = kept(WordEncoder, path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = coder.packed(text.as_py() or "") + last
                for at in range(0, len(ids), 4 * sequence):
                    part = ids[at : at + 4 * sequence]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RUNS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUNS)


def place_lengths(histogram: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset: from that rank on, runs of that
    length go into consecutive sequences, up to the next row's rank."""
    rows, packs, opened = [], [], 0  # packs: tokens held, first sequence, how many alike
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= sequence:
                held, first, alike = heapq.heappop(packs)
            else:
                held, first, alike = 0, opened, left
                opened += left
            placed = min(left, alike)
            rows.append((length, rank, first, held))
            if placed < alike:
                heapq.heappush(packs, (held, first + placed, alike - placed))
            if held + length < sequence:
                heapq.heappush(packs, (held + length, first, placed))
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(runs: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to runs with the columns of ``RUNS``."""
    parts = runs.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)))
    parts = materialize(parts)
    # At most one count per length and part, whatever the number of runs.
    counts = parts.groupBy("length", "part").agg(F.count("*").alias("held"))
    histogram = {r["length"]: r["held"] for r in counts.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    placed = place_lengths(histogram, sequence)
    keys = (placed[:, 0] << 48) | placed[:, 1]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = parts.withColumn("rank", F.row_number().over(inside) - 1).join(offsets, ["length", "part"])
    columns = [c.split()[0] for c in RUNS.split(", ")]

    def run(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, (length << 48) | rank, side="right") - 1
            new = [pa.array(placed[row, 2] + rank - placed[row, 1]), pa.array(placed[row, 3])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], [*columns, "sequence_id", "offset"])

    chosen = ranked.select(*columns, (F.col("before") + F.col("rank")).cast("long").alias("rank"))
    return chosen.mapInArrow(run, f"{RUNS}, sequence_id long, offset long")
