"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

A binary trie of the fingerprints is joined with itself: pairs of nodes go down together,
add up the bits in which they differ, and stop once there are too many.  To spread the
work, fingerprints are rotated four times by 16 bits.  Two that differ in at most three
bits agree on one whole 16-bit block, so they meet below the same node in one rotation.
Where very many share a block, the 48 bits after it are rotated by 12 bits in the same way.
Only distinct fingerprints take part; copies cost nothing more.

Texts of fewer words than a shingle are one shingle; null and empty texts have fingerprint
zero and are linked like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.components import components
from premia.session import materialize

SEED = 42
BLOCK = 16
PIECE = 12
CROWDED = 1 << 20  # fingerprints with one block in common that are spread over several tasks
PAIRS = 1 << 20  # node pairs handled at once


def fingerprint(text: str, shingle: int = 3) -> int:
    """A bit is set if it is set in more than half of the text's shingle hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every text."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def merged(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``; every member points at its group's first one."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            return parent
        np.minimum.at(parent, high, low)
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def trie_groups(values: np.ndarray, most: int, depth: int = 0) -> np.ndarray:
    """For sorted distinct 64-bit ``values``, the first member of each one's group.

    Values linked at ``most`` or fewer bits share a group if they agree on the first
    ``depth`` bits.  A node is a range of values with a common prefix.  Close links are
    joined first, so that pairs of nodes already in one group need no further look.
    """
    parent = np.arange(len(values))
    top = values >> np.uint64(64 - depth) if depth else np.zeros(len(values), np.uint64)
    first = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    last = np.append(first[1:], len(values))
    shared = last - first > 1
    for budget in range(1, most + 1):
        changes = np.concatenate(([0], np.cumsum(parent[1:] != parent[:-1])))
        start = (first[shared], last[shared])
        todo = [(depth, *start, *start, np.zeros(shared.sum(), np.int64))]
        while todo:
            level, a, b, c, d, differ = todo.pop()
            if len(a) > PAIRS:
                todo += [(level, *(x[k : k + PAIRS] for x in (a, b, c, d, differ))) for k in range(0, len(a), PAIRS)]
                continue
            done = (parent[a] == parent[c]) & (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1])
            leaf = (b - a == 1) & (d - c == 1)
            x, y = a[leaf & ~done], c[leaf & ~done]
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            parent = merged(parent, x[near], y[near])
            a, b, c, d, differ = (v[~leaf & ~done] for v in (a, b, c, d, differ))
            if not len(a):
                continue
            bit = np.uint64(1) << np.uint64(63 - level)
            middle = lambda lo: np.searchsorted(values, (values[lo] & ~(bit | (bit - np.uint64(1)))) | bit)
            m, n = np.clip(middle(a), a, b), np.clip(middle(c), c, d)
            same = a == c
            pairs = [(a, m, c, n, differ), (m, b, n, d, differ), (a, m, n, d, differ + 1)]
            pairs.append(tuple(v[~same] for v in (m, b, c, n, differ + 1)))
            a, b, c, d, differ = (np.concatenate(v) for v in zip(*pairs))
            keep = (a < b) & (c < d) & (differ <= budget) & ~((a == c) & (b - a == 1))
            todo.append((level + 1, *(v[keep] for v in (a, b, c, d, differ))))
    return parent


def turn_rest(values: np.ndarray, by: int) -> np.ndarray:
    """Rotate the bits after the leading block to the left."""
    width = 64 - BLOCK
    mask = np.uint64((1 << width) - 1)
    rest = values & mask
    return (values & ~mask) | ((rest << np.uint64(by)) & mask) | (rest >> np.uint64(width - by))


def near_links(distinct: DataFrame, bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links between distinct fingerprints (``fingerprint``) that differ in at most
    ``bits`` bits, as stars: enough to connect each group, not one row per pair.

    A block that more than ``crowded`` fingerprints share is split by the pieces after it;
    close fingerprints agree on one of those as well.
    """
    if not 0 <= bits < 64 // BLOCK:
        raise ValueError("at most three bits can differ")

    def run(batches):
        parts = [[b.column(c).to_numpy() for c in ("turn", "piece", "value")] for b in batches]
        if not parts:
            return
        turns, pieces, values = (np.concatenate(x) for x in zip(*parts))
        for turn, piece in sorted(set(zip(turns.tolist(), pieces.tolist()))):
            back = np.uint64(BLOCK * turn)
            chosen = values[(turns == turn) & (pieces == piece)].view(np.uint64)
            ahead = PIECE * max(piece, 0)
            rolled = np.sort(turn_rest(chosen, ahead))
            groups = trie_groups(rolled, bits, BLOCK + (PIECE if piece >= 0 else 0))
            linked = np.flatnonzero(groups != np.arange(len(groups)))
            ends = (turn_rest(v, 64 - BLOCK - ahead) for v in (rolled[linked], rolled[groups[linked]]))
            node, root = (((v >> back) | (v << (np.uint64(64) - back))) if back else v for v in ends)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(root.view(np.int64))], ["node", "root"])

    # A rotation to the left by whole blocks; block 0 then leads.
    turned = [
        F.struct(
            F.lit(k).alias("turn"),
            F.shiftleft("fingerprint", BLOCK * k).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - BLOCK * k) if k else F.lit(0)).alias("value"),
        )
        for k in range(64 // BLOCK)
    ]
    rows = distinct.select(F.inline(F.array(*turned))).withColumn("block", F.shiftrightunsigned("value", 64 - BLOCK))
    counts = rows.groupBy("turn", "block").agg(F.count("*").alias("held"))  # at most 4 x 65536 rows
    split = F.broadcast(counts.filter(F.col("held") > crowded).select("turn", "block", F.lit(True).alias("split")))
    pieces = F.when(F.col("split"), F.array(*map(F.lit, range((64 - BLOCK) // PIECE)))).otherwise(F.array(F.lit(-1)))
    spread = rows.join(split, ["turn", "block"], "left").select("turn", "block", "value", F.explode(pieces).alias("piece"))
    after = F.call_function("shiftrightunsigned", F.col("value"), F.lit(64 - BLOCK - PIECE) - PIECE * F.col("piece"))
    shared = F.when(F.col("piece") >= 0, after.bitwiseAND((1 << PIECE) - 1)).otherwise(0)
    return spread.repartition("turn", "block", "piece", shared).select("turn", "piece", "value").mapInArrow(run, "node long, root long")


def near_groups(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable by links."""
    marked = materialize(fingerprints(docs, shingle))
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(classes.select("fingerprint"), bits))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return marked.join(named, marked["fingerprint"] == named["of"]).select("doc_id", "fingerprint", "component_id")
