"""Runs of repeated word groups, found by recompression.

A text such as "buy now buy now buy now buy now" has a run of period 2.  The words of many
texts are put in a row and compressed in turns: stretches of one symbol become a symbol,
then chosen pairs of neighbours do.  Equal stretches of words are compressed alike but for
their ends, so how far two places agree is found by climbing the levels of this grammar and
coming down again, whatever the length.

A run with period q and at least four periods holds one of every 3q places at which a word
equals the one q further on.  Only these places are looked at for every q.

Words are separated by ASCII white space.  Null texts have no runs and stay null; texts
without words become empty.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIODS = 4  # a run has at least so many
SHORTEST = 6  # words
BYTES = 1 << 20  # of whole texts, handled at once
FEW = 16  # symbols that need no further level
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


class Level:
    """Symbols in a row, and how they are grouped to those of the next level.

    ``first`` has the place of each group's first symbol, ``group`` the group of each
    symbol.  One more symbol, -1, marks the end.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray, alike: bool):
        n = len(symbols)
        self.symbols = np.append(symbols, -1)
        self.first = np.append(first, (n, n + 1))
        self.group = np.zeros(n + 1, np.int64)
        self.group[self.first[1:-1]] = 1
        self.group = np.cumsum(self.group)
        self.alike = alike

    def match(self, at: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols two places share before their groups part, and whether both
        groups end there."""
        left = self.first[groups + 1] - at
        same = self.symbols[at[0]] == self.symbols[at[1]]
        return same * (left.min(0) if self.alike else 1), same & (left[0] == left[1])


class Grammar:
    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        now, new, turn = symbols.astype(np.int64), int(symbols.max(initial=0)) + 1, 0
        while len(now) > FEW:
            turn += 1
            if alike := turn % 2 == 1:
                starts = np.append(True, now[1:] != now[:-1])
            else:
                # Half of the symbols can begin a pair and half can end one.
                begins = ((now + turn) * 0x9E3779B97F4A7C1 >> 40) % 2 == 0
                starts = np.append(True, ~(begins[:-1] & ~begins[1:]))
            if starts.all():
                continue
            first = np.flatnonzero(starts)
            size = np.diff(first, append=len(now))
            many, up = size > 1, now[first]
            with_what = size[many] if alike else now[first[many] + 1]
            kinds, kind = np.unique(up[many] << 32 | with_what, return_inverse=True)
            up[many] = new + kind
            new += len(kinds)
            self.levels.append(Level(now, first, alike))
            now = up
        self.top = np.append(now, -1)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` on; a < b."""
        at, parted = np.stack((a, b)), np.full(len(a), len(self.levels))
        live = np.arange(len(a))
        for k, level in enumerate(self.levels):
            here = at[:, live]
            groups = level.group[here]
            aligned = (level.first[groups] == here).all(0)
            step, even = level.match(here, groups)
            here = here + np.where(aligned, 0, step)
            on = aligned | even
            at[:, live] = np.where(on, level.group[here], here)
            parted[live[~on]] = k
            live = live[on]
        while len(live):
            live = live[self.top[at[0, live]] == self.top[at[1, live]]]
            at[:, live] += 1
        for k in range(len(self.levels) - 1, -1, -1):
            live = np.flatnonzero(parted > k)
            groups = at[:, live]
            here = self.levels[k].first[groups]
            at[:, live] = here + self.levels[k].match(here, groups)[0]
        return at[0] - a


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run in ``words``, by start and period.

    ``longest`` bounds the length of a run.
    """
    n, grid = len(words), []
    for period in range(1, longest // PERIODS + 1):
        step = (PERIODS - 1) * period
        same = np.flatnonzero(words[: n - period : step] == words[period::step]) * step
        grid.append(np.stack((same, np.full(len(same), period))))
    at, period = np.concatenate(grid, 1) if grid else np.empty((2, 0), np.int64)
    if not len(at):
        return np.empty((0, 3), np.int64)
    after = Grammar(words).agree(at, at + period)
    before = Grammar(words[::-1]).agree(n - at - period, n - at)
    start, length = at - before, before + after + period
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    runs = np.unique(np.stack((start, length, period), 1)[long], axis=0)
    # A multiple of a run's period finds the same words again.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: list[bytes | None]) -> tuple[list[bytes | None], list[list[dict]]]:
    """Each text with one period left of every run, words joined by a space, and its runs."""
    codes: dict = defaultdict(count().__next__)
    split = [(t or b"").split() for t in texts]
    # The number of a text ends it; no word equals it, so no run leaves a text.
    joined = chain.from_iterable((*text, i) for i, text in enumerate(split))
    words = np.fromiter(map(codes.__getitem__, joined), np.int64)
    ends = np.cumsum([len(text) + 1 for text in split])
    runs = find_runs(words, max(map(len, split)))
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(depth) > 0
    of = np.searchsorted(ends, runs[:, 0], side="right")
    found: list[list[dict]] = [[] for _ in texts]
    for i, (start, length, period) in zip(of.tolist(), runs.tolist()):
        found[i].append({"start": start - int(ends[i]) + len(split[i]) + 1, "length": length, "period": period})
    kept = []
    for text, part, end in zip(texts, split, ends.tolist()):
        gone = dropped[end - len(part) - 1 : end - 1]
        kept.append(None if text is None else b" ".join(w for w, g in zip(part, gone.tolist()) if not g) if gone.any() else b" ".join(part))
    return kept, found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Leave one period of every run in ``text`` and list the runs in ``runs`` (start,
    length and period in words), in place of any column of that name; other columns stay."""
    others = [f for f in docs.schema.fields if f.name.lower() not in ("text", "runs")]
    schema = T.StructType([*others, T.StructField("text", T.BinaryType()), T.StructField("runs", RUNS)])
    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(len(others))), 0).to_numpy(), dtype=np.int64) // BYTES
            for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if len(at):
                    cut = batch.slice(at[0], len(at))
                    kept, found = collapse(cut.column(len(others)).to_pylist())
                    columns = [*cut.columns[:-1], pa.array(kept, pa.binary()), pa.array(found, runs_type)]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = docs.select(*(F.col(f"`{f.name}`") for f in others), F.col("text").cast("binary"))
    return rows.mapInArrow(run, schema).withColumn("text", F.col("text").cast("string"))
