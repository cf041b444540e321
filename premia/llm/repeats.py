"""Repeated passages, found in suffix order by prefix-free parsing.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere is removed.

A rolling hash picks triggers: in each stretch of ``LENGTH`` bytes, the place whose next
``GRAM`` bytes hash lowest.  Equal stretches have the same trigger, so repeats can only lie
around triggers that occur more than once, and all else is left out early.  Places between
two triggers form a phrase.  Where whole surroundings are equal, all of a phrase's stretches
repeat.  Where they differ in part, the suffixes of the phrases (the dictionary) and the
texts that follow them (the parse) are each put in order, and both orders combine into that
of the corpus, in which repeated stretches are neighbours.  A trigger with very many
different surroundings would be too much for one task; its stretches are hashed and counted
one by one instead, which finds the same places.

Texts are UTF-8 bytes; null texts are empty.  Matches never cross rows.  Rows that share a
``doc_id``, or have none, are texts of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.rows import KEY, with_keys
from premia.session import materialize

LENGTH = 400
GRAM = 128
SORTED_ROWS = 5_000  # different surroundings of one trigger that are put in order together
FOUND = "doc_id long, start int, run int, code long, mark long"
FOUND_NAMES = [c.split()[0] for c in FOUND.split(", ")]
PHRASE = "doc_id long, start int, run int, at int, gram long, around long"


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; ``size`` is a power of two."""
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def triggers(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The trigger of the stretch that starts at each place, and the hashes of all places."""
    hashes = rolling_hashes(data, gram)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    marked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the first of equals is lowest
    span = length - gram + 1
    rows = np.full(-(-len(marked) // span) * span, np.iinfo(np.uint64).max)
    rows[: len(marked)] = marked
    rows = rows.reshape(-1, span)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    starts = len(data) - length + 1
    return (np.minimum(ahead[:starts], behind[span - 1 : span - 1 + starts]) & low).astype(np.int64), hashes


def phrases(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per phrase: the places ``start`` to ``start + run - 1`` have the trigger at
    ``start + at``, with hash ``gram``; ``around`` is a hash of all their stretches."""

    def run(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                if len(data) < length:
                    continue
                trigger, hashes = triggers(np.frombuffer(data, np.uint8), length, gram)
                first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
                last = np.append(first[1:], len(trigger))
                at = trigger[first] - first
                around = [xxhash.xxh3_64_intdigest(data[a : b + length - 1], k) for a, b, k in zip(first.tolist(), last.tolist(), at.tolist())]
                found.append((np.full(len(first), doc_id), first, last - first, at, hashes[trigger[first]].view(np.int64), np.array(around, np.uint64).view(np.int64)))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)], [c.split()[0] for c in PHRASE.split(", ")])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PHRASE)


def suffix_ranks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all suffixes of the texts, by prefix doubling, and where each text begins.

    Equal suffixes share a rank; each text is followed by an end mark of rank 0.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    ends = np.repeat(begins + sizes - 1, sizes)
    rank = np.zeros(int(sizes.sum()), np.int64)
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    rank[:] = joined.astype(np.int64) + 1
    rank[begins + sizes - 1] = 0
    here, width = np.arange(len(rank)), 1
    while width < sizes.max():
        both = (rank << 32) | rank[np.minimum(here + width, ends)]
        rank = np.unique(both, return_inverse=True)[1]
        width *= 2
    return rank, begins


def common_lengths(texts: list[bytes]) -> list[np.ndarray]:
    """For sorted texts, the length that each has in common with the next, and its minimum
    over 2, 4, 8 ... neighbours."""
    common = []
    for a, b in zip(texts, texts[1:]):
        size = min(len(a), len(b))
        if a[:size] != b[:size]:
            size = int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax())
        common.append(size)
    levels = [np.array(common, np.int64)]
    while (width := 1 << (len(levels) - 1)) * 2 <= len(common):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
    return levels


def repeated_places(befores: list[bytes], afters: list[bytes], runs: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places whose stretch also occurs in another row.

    A row's stretches begin in ``befores`` (at its first ``runs`` places) and go on in
    ``afters``, the text from the trigger on.
    """
    order = sorted(range(len(afters)), key=afters.__getitem__)
    parse = np.empty(len(order), np.int64)
    parse[order] = np.arange(len(order))
    levels = common_lengths([afters[i] for i in order])
    distinct = {text: i for i, text in enumerate(dict.fromkeys(befores))}
    rank, begins = suffix_ranks(list(distinct))
    row = np.repeat(np.arange(len(runs)), runs)
    place = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    suffix = rank[begins[np.array([distinct[b] for b in befores])][row] + place]
    needed = length - (np.array([len(b) for b in befores])[row] - place)
    corpus = np.lexsort((parse[row], suffix))
    a, b = corpus[:-1], corpus[1:]
    same = suffix[a] == suffix[b]
    a, b = a[same], b[same]
    low, high = parse[row[a]], parse[row[b]]
    wide = high - low
    ok = wide > 0  # one row never has the same suffix twice
    a, b, low, high, wide = (x[ok] for x in (a, b, low, high, wide))
    level = np.frexp(wide.astype(float))[1] - 1
    shared = np.empty(len(a), np.int64)
    for k in np.unique(level):
        on = level == k
        shared[on] = np.minimum(levels[k][low[on]], levels[k][high[on] - (1 << int(k))])
    hit = shared >= needed[a]
    found = np.unique(np.concatenate((a[hit], b[hit])))
    return row[found], place[found]


def ordered(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """The repeated places in complete groups of phrases, as runs."""
    rows = pa.Table.from_batches(batches)
    runs = rows["run"].to_numpy().astype(np.int64)
    row, place = repeated_places(rows["before"].to_pylist(), rows["after"].to_pylist(), runs, length)
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)))) if len(row) else np.array([], int)
    size = np.diff(np.append(new, len(row)))
    ids, start = rows["doc_id"].to_numpy()[row[new]], rows["start"].to_numpy()[row[new]] + place[new]
    known = pa.nulls(len(ids), pa.int64())  # these need no counting
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), known, known], FOUND_NAMES)


def stretches(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every stretch of the phrases by itself, with a hash in two halves."""
    runs = rows.column("run").to_numpy().astype(np.int64)
    digests = []
    for before, after, n in zip(rows.column("before").to_pylist(), rows.column("after").to_pylist(), runs.tolist()):
        data = before + after
        digests += [xxhash.xxh3_128_digest(data[k : k + length]) for k in range(n)]
    halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    start = np.repeat(rows.column("start").to_numpy() - np.cumsum(runs) + runs, runs) + np.arange(len(halves))
    ids = np.repeat(rows.column("doc_id").to_numpy(), runs)
    columns = [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(np.ones(len(ids), np.int32)), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
    return pa.RecordBatch.from_arrays(columns, FOUND_NAMES)


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``start``, ``run``: places at which a repeated stretch starts."""
    parsed = phrases(docs, length, gram)
    grams = parsed.groupBy("gram").agg(F.count("*").alias("held"), (F.min("around") < F.max("around")).alias("mixed"))
    # A table of its own, so that the join can split very common triggers over tasks.
    shared = materialize(grams.filter("held > 1").select("gram", "mixed"))
    again = materialize(parsed.join(shared, "gram"))
    classes = again.groupBy("gram", "around").agg(
        F.count("*").alias("held"), F.first("mixed").alias("mixed"), F.min(F.struct("doc_id", "start", "run", "at")).alias("one")
    )
    classes = materialize(classes)
    whole = again.join(classes.filter("held > 1").select("gram", "around"), ["gram", "around"]).select("doc_id", "start", "run")

    # One phrase of each kind stands for all; its text is looked up once.
    kinds = classes.filter("mixed").groupBy("gram").agg((F.count("*") > SORTED_ROWS).alias("many"))
    asked = classes.join(kinds, "gram").select("gram", "many", "one.*").groupBy(F.col("doc_id").alias("_in")).agg(
        F.collect_list(F.struct("gram", "many", "start", "run", "at")).alias("asked")
    )
    texts = docs.select("doc_id", "text").join(asked, F.col("doc_id") == F.col("_in"))
    parts = texts.select("doc_id", F.encode("text", "UTF-8").alias("data"), F.explode("asked").alias("p")).select(
        "doc_id", "p.*",
        F.substring("data", F.col("p.start") + 1, F.col("p.at")).alias("before"),
        F.substring("data", F.col("p.start") + F.col("p.at") + 1, F.col("p.run") - F.col("p.at") + length - 1).alias("after"),
    )

    def compare(batches):
        waiting, held = [], 0
        for batch in batches:
            many = batch.column("many")
            if many.true_count:
                yield stretches(batch.filter(many), length)
                batch = batch.filter(pc.invert(many))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            held += batch.num_rows
            last = batch.column("gram")[-1].as_py()
            if held > SORTED_ROWS and batch.column("gram")[0].as_py() != last:
                # Rows are sorted by trigger: all but those of the last one are complete.
                rest = int(np.argmax(batch.column("gram").to_numpy() == last))
                yield ordered([*waiting[:-1], batch.slice(0, rest)], length)
                waiting, held = [batch.slice(rest)], batch.num_rows - rest
        if held:
            yield ordered(waiting, length)

    spread = F.when(F.col("many"), F.xxhash64("doc_id", "start"))
    found = materialize(parts.repartition("gram", spread).sortWithinPartitions("gram").mapInArrow(compare, FOUND))
    hashed = found.filter("code is not null")
    twice = materialize(hashed.groupBy("code", "mark").agg(F.count("*").alias("held")).filter("held > 1").select("code", "mark"))
    counted = hashed.join(twice, ["code", "mark"])
    places = lambda rows: rows.select("doc_id", "start", "run")
    return whole.unionByName(places(found.filter("code is null"))).unionByName(places(counted))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, as_text: bool = False) -> DataFrame:
    """The documents with ``text`` as kept bytes (binary), and a struct ``repeats`` with
    ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (unbroken removed runs).

    ``as_text`` gives strings instead; parts of characters left at a cut then go too.
    """

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def without(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, found in zip(text, runs):
            data = (whole or "").encode()
            if found is None or not len(found):
                rows.append((data, len(data), 0, 0))
                continue
            edge = np.zeros(len(data) + 1, np.int64)
            for r in found:
                edge[r["start"]] += 1
                edge[r["start"] + r["run"] + length - 1] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
        made = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
        return made.assign(kept=[x.decode(errors="ignore") for x in made["kept"]]) if as_text else made

    keyed = with_keys(docs)
    places = repeated_runs(keyed.select(F.col(KEY).alias("doc_id"), "text"), length, gram)
    found = places.groupBy(F.col("doc_id").alias("_found_in")).agg(F.collect_list(F.struct("start", "run")).alias("_runs"))
    joined = keyed.join(found, F.col(KEY) == F.col("_found_in"), "left").withColumn("_new", without("text", "_runs"))
    kept = [F.col("_new.kept").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "repeats"]
    return joined.select(*kept, F.struct("_new.n_bytes", "_new.n_removed", "_new.n_spans").alias("repeats"))
