"""BPE encoding and decoding that encodes text shared by documents once.

Texts are cut into chunks where a hash of the eight bytes before a space says so, hence at
the same places in every copy of a passage.  Documents are brought together by their
content, so that copies of a chunk meet in one task and are encoded once there; very common
content is split over several tasks.  Where chunks meet, the tokens around the seam are
encoded again, over ever longer stretches, until they agree with what stands beside them.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.tokens import ByteEncoder, kept

CHUNK_CUTS = 256  # one space in so many ends a chunk
CACHED_IDS = 2_000_000


def chunks(data: bytes) -> list[bytes]:
    """Cut before spaces chosen by the bytes in front of them."""
    if len(data) < 10:
        return [data] if data else []
    values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(values[8:-1] == 32) + 8
    spaces = spaces[values[spaces + 1] > 32]
    before = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(values, 8)[spaces - 8]).view(np.uint64)[:, 0]
    cuts = spaces[(before * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) < (1 << 24) // CHUNK_CUTS].tolist()
    return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]


def joined(coder, left: list[int], right: list[int]) -> list[int]:
    """Append the ids of the chunk that follows to ``left``, in place, as if both were one text.

    Only the tokens around the seam are encoded again, more of them until both ends agree.
    """
    near = 4
    while True:
        a, b = left[-near:], right[:near]
        try:
            window = coder.encode((coder.decode(a) + coder.decode(b)).decode())
        except UnicodeDecodeError:  # it begins or ends inside a character
            near += 1
            continue
        half = near // 2
        begins = len(left) <= near or (near >= 16 and window[:half] == a[:half])
        ends = len(right) <= near or (near >= 16 and window[-half:] == b[-half:])
        if window == a + b or (begins and ends):
            left[-near:] = window + right[near:]
            return left
        near *= 2


def encode_text(coder, text: str, seen: dict[bytes, list[int]]) -> list[int]:
    """The ids of a text; ``seen`` holds the ids of chunks by their hash."""
    ids: list[int] = []
    for chunk in chunks(text.encode()):
        key = xxhash.xxh3_128_digest(chunk)
        if key not in seen:
            seen[key] = coder.encode(chunk.decode())
        ids = joined(coder, ids, seen[key]) if ids else list(seen[key])
    return ids


def encode(docs: DataFrame, path: str, digest) -> DataFrame:
    """``doc_id`` and what ``digest(ids, decoded)`` returns for the ids of each text and the
    bytes they decode to: a dict of column name to value, as its ``schema`` declares.

    ``path`` is a vocabulary file in the format of the ``tokenizers`` library.
    """
    names = [c.split()[0] for c in digest.schema.split(", ")]

    def run(batches):
        coder, seen, held = kept(ByteEncoder, path), {}, 0
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = encode_text(coder, value.as_py() or "", seen)
                held += len(ids)
                if held > CACHED_IDS:
                    seen.clear()
                    held = 0
                rows.append(digest(ids, coder.decode(ids)))
            columns = [pa.array([r[n] for r in rows]) if rows else pa.array([]) for n in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    # The line with the smallest hash: copies have it in common, near copies mostly too.
    content = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    near = docs.select(F.col("doc_id").cast("long"), "text", content.alias("content")).hint("rebalance", "content")
    return near.select("doc_id", "text").mapInArrow(run, f"doc_id long, {digest.schema}")
