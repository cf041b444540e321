"""Line deduplication: a line that several documents hold stays only in the first of them.

Lines are compared without surrounding white space and without ASCII case; short ones are
left alone.  All distinct lines go into an index in shards.  Each shard has a minimal
perfect hash, which gives every line its own place in compact arrays of fingerprints,
counts and first documents.  Documents then probe the arrays with 16
bytes a line; no line's text is joined or moved.  A shard with very common lines is given
out in several copies, each of which answers a part of the documents.

Null texts are one empty line.  Rows that share a ``doc_id``, or have none, are documents of
their own; those without come first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.rows import KEY, with_keys
from premia.session import materialize

WHITE = b" \t\n\x0b\x0c\r"
LEAST_CHARS = 10
SHARD_LINES = 100_000
SHARD_PROBES = 1_000_000
LINE = "doc_id long, line int, code long, mark long"


def line_codes(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Two 64-bit hashes of each line long enough: ``doc_id``, ``line``, ``code``, ``mark``."""

    def run(batches):
        for batch in batches:
            ids, places, digests = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                    key = line.strip(WHITE)
                    if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars):
                        ids.append(doc_id)
                        places.append(i)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "code", "mark"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINE)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A different hash of the same keys for every level."""
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash: on each, keys that have a slot alone keep it, and
    the others go on to the next level."""
    levels = []
    while len(keys):
        size = 2 * len(keys) + 1
        slot = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[slot]]
    return levels


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place, from 0 and without gaps; -1 or any place for keys not in the hash."""
    place = np.full(len(keys), -1)
    left, before = np.arange(len(keys)), 0
    for n, alone in enumerate(levels):
        slot = (mixed(keys[left], n) % np.uint64(len(alone))).astype(np.int64)
        rank = np.cumsum(alone)
        hit = alone[slot]
        place[left[hit]] = before + rank[slot[hit]] - 1
        left, before = left[~hit], before + rank[-1]
    return place


INDEX = "shard long, part int, parts int, sizes array<int>, bits binary, marks binary, counts binary, firsts binary"


def build_index(codes: DataFrame, shards: int) -> DataFrame:
    """One row per shard and copy: the hash's levels and the arrays it leads into."""
    distinct = codes.groupBy("code", "mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("held"))

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        # Lines whose codes collide are told apart by their marks.
        keys = (lines["code"].to_numpy() ^ mixed(lines["mark"].to_numpy(), 0).view(np.int64)).view(np.uint64)
        levels = build_hash(keys)
        order = np.argsort(look_up(levels, keys))
        parts = 1 + int(lines["held"].sum()) // SHARD_PROBES
        row = {
            "shard": int(lines["shard"].iloc[0]), "parts": parts, "sizes": [len(x) for x in levels],
            "bits": b"".join(np.packbits(x).tobytes() for x in levels),
            "marks": lines["mark"].to_numpy(np.int64)[order].tobytes(),
            "counts": lines["held"].to_numpy(np.int64)[order].tobytes(),
            "firsts": lines["first"].to_numpy(np.int64)[order].tobytes(),
        }
        return pd.DataFrame([row | {"part": part} for part in range(parts)])[[c.split()[0] for c in INDEX.split(", ")]]

    return distinct.withColumn("shard", F.pmod("code", F.lit(shards))).groupBy("shard").applyInPandas(build, INDEX)


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id`` and ``dropped``: the places of lines that an earlier document holds."""
    codes = materialize(line_codes(docs, least_chars))
    shards = 1 + codes.agg(F.approx_count_distinct("code")).first()[0] // SHARD_LINES
    index = materialize(build_index(codes, shards))
    copies = index.filter("part = 0").select("shard", "parts")

    def probe(key, lines: pa.Table, arrays: pa.Table) -> pa.Table:
        kept = lines.select(["doc_id", "line"])
        if not arrays.num_rows:
            return kept.slice(0, 0)
        row = arrays.to_pylist()[0]
        levels, at = [], 0
        for size in row["sizes"]:
            width = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(row["bits"], np.uint8, width, at), count=size).astype(bool))
            at += width
        marks, firsts, counts = (np.frombuffer(row[c], np.int64) for c in ("marks", "firsts", "counts"))
        code, mark, ids = (lines[c].to_numpy() for c in ("code", "mark", "doc_id"))
        place = look_up(levels, (code ^ mixed(mark, 0).view(np.int64)).view(np.uint64))
        later = (place >= 0) & (marks[place] == mark) & (counts[place] > 1) & (firsts[place] < ids)
        return kept.filter(pa.array(later))

    probes = (
        codes.withColumn("shard", F.pmod("code", F.lit(shards)))
        .join(copies, "shard")
        .select("doc_id", "line", "code", "mark", "shard", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"))
    )
    found = probes.groupBy("shard", "part").cogroup(index.groupBy("shard", "part")).applyInArrow(probe, "doc_id long, line int")
    return found.groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents with their other columns, repeated lines taken out of ``text``, and a
    struct ``lines`` with ``n_lines`` (before) and ``n_dropped``."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone in zip(text, dropped):
            lines = (whole or "").split("\n")
            gone = set() if gone is None else set(gone)
            rows.append((whole if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    keyed = with_keys(docs)
    found = repeated_lines(keyed.select(F.col(KEY).alias("doc_id"), "text"), least_chars)
    found = found.select(F.col("doc_id").alias("_found_in"), F.col("dropped").alias("_dropped"))
    joined = keyed.join(found, F.col(KEY) == F.col("_found_in"), "left").withColumn("_new", without("text", "_dropped"))
    kept = [F.col("_new.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines"]
    return joined.select(*kept, F.struct("_new.n_lines", "_new.n_dropped").alias("lines"))
