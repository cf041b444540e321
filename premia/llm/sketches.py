"""Document fingerprints: threshold-scaled sketches of five-word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  It grows with
its document, sketches of parts merge by union, and the share of one sketch found in
another estimates containment even between a page and a book.  The smallest hash always
stays, so a short text isn't left without any; texts without words have an empty sketch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = 5
FRACTION = 1 / 8
# Odd multipliers, one for each word of a shingle, so that order matters.
FACTORS = [pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WORDS + 1)]


def sketch(text: str, codes: dict[str, int], fraction: float = FRACTION) -> np.ndarray:
    """Sorted hashes of the shingles kept.  ``codes`` remembers the hashes of words."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    for word in set(words).difference(codes):
        codes[word] = xxhash.xxh3_64_intdigest(word)
    each = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes += each[k : k + len(hashes)] * np.uint64(FACTORS[k])
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes[(hashes < np.uint64(int(fraction * 2**64))) | (hashes == hashes.min())]).view(np.int64)


def add_sketches(docs: DataFrame, columns: dict[str, str], fraction: float = FRACTION) -> DataFrame:
    """Put a sketch (array of longs) in place of each text column: ``{text: sketch}``.

    Other columns stay, but for any already named like a sketch.
    """
    others = [f for f in docs.schema.fields if f.name not in columns and f.name not in columns.values()]

    def run(batches):
        codes: dict[str, int] = {}
        for batch in batches:
            if len(codes) > 200_000:
                codes.clear()
            made = [[sketch(t.as_py() or "", codes, fraction) for t in batch.column(c)] for c in columns]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in made]
            names = [f.name for f in others]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *lists], [*names, *columns.values()])

    schema = T.StructType([*others, *(T.StructField(name, T.ArrayType(T.LongType())) for name in columns.values())])
    return docs.select(*(F.col(f"`{f.name}`") for f in others), *columns).mapInArrow(run, schema)


def as_text(sketch: str) -> Column:
    """A sketch as one string: its hashes in order, separated by commas."""
    return F.concat_ws(",", F.col(sketch).cast("array<string>"))


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles in either text that both have; 1 for two empty sketches."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def containment(part: str, whole: str) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; 1 if it has none."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))
