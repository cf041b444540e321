"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins and has a table with one number per bin; chosen
pairs of features have a table with one number per pair of bins.  Shallow trees, boosted in
turn over one table after another, fill them.  A score is a sum of table entries, so each
can be read and explained.

Null and empty texts have all-zero features and a score like any other.  Without labelled
rows every text scores one half.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("n_bytes", "word_chars", "distinct", "doubled", "capitals", "digits", "symbols", "bangs", "stops", "lines", "above_ascii")
TRAIN_ROWS = 20_000
BINS = 32


def features(text: str) -> tuple[float, ...]:
    """Shares and averages over the whole text, in the order of ``FEATURES``."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, held = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    of = lambda chars: float(held[list(chars)].sum()) / n
    return (
        float(np.log1p(len(data))), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        of(range(65, 91)), of(b"0123456789"), of(b"#*$%&|<>{}[]\\^~_=+@"), of(b"!?"), of(b".,;:"), of(b"\n"), float(held[128:].sum()) / n,
    )


def add_features(docs: DataFrame) -> DataFrame:
    """Add ``features`` (array of doubles) of every text."""

    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return text.map(lambda t: features(t or ""))

    return docs.withColumn("features", measured("text"))


@dataclass
class Model:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)  # of each feature's bins
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        if self.tables:
            bins = self.bins(x)
            for on, table in self.tables.items():
                total += table[tuple(bins[j] for j in on)]
        return 1 / (1 + np.exp(-total))


def tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over a table of bins, as the step it gives each bin."""
    step = np.full(slope.shape, slope.sum() / (weight.sum() + 1.0))
    if depth == 0:
        return step
    best, at = slope.sum() ** 2 / (weight.sum() + 1.0) + 1e-6, None
    for axis in range(slope.ndim):
        rest = tuple(k for k in range(slope.ndim) if k != axis)
        s, w = np.cumsum(slope.sum(rest))[:-1], np.cumsum(weight.sum(rest))[:-1]
        if len(s):
            gain = s**2 / (w + 1.0) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1.0)
            if gain.max() > best:
                best, at = gain.max(), (axis, int(gain.argmax()) + 1)
    if at:
        axis, cut = at
        halves = [tree(a, b, depth - 1) for a, b in zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))]
        step = np.concatenate(halves, axis)
    return step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.3, pairs: int = 5) -> Model:
    """Boost the single tables in turn, then those of the pairs that explain most of the rest."""
    if not len(y):
        return Model()
    share = np.clip(y.mean(), 0.01, 0.99)
    model = Model(float(np.log(share / (1 - share))))
    model.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    bins, total = model.bins(x), np.full(len(y), model.base)

    def summed(on: tuple[int, ...], values: np.ndarray) -> np.ndarray:
        shape = tuple(len(model.edges[j]) + 1 for j in on)
        flat = np.ravel_multi_index(tuple(bins[j] for j in on), shape)
        return np.bincount(flat, values, int(np.prod(shape))).reshape(shape)

    def boost(tables: list[tuple[int, ...]]) -> None:
        nonlocal total
        for _ in range(rounds):
            for on in tables:
                chance = 1 / (1 + np.exp(-total))
                step = rate * tree(summed(on, y - chance), summed(on, chance * (1 - chance)), 2)
                model.tables[on] = model.tables.get(on, 0) + step
                total = total + step[tuple(bins[j] for j in on)]

    boost([(j,) for j in range(x.shape[1])])
    chance = 1 / (1 + np.exp(-total))
    slope, weight = y - chance, chance * (1 - chance)
    gain = {on: float((tree(s := summed(on, slope), summed(on, weight), 2) * s).sum()) for on in combinations(range(x.shape[1]), 2)}
    boost(sorted(gain, key=lambda on: (-gain[on], on))[:pairs])
    return model


def train(measured: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = TRAIN_ROWS) -> Model:
    """Fit on the labelled rows, or on ``most_rows`` of them picked by a hash of their id."""
    named = labels.filter(F.col(label).isNotNull()).select(F.col("doc_id").alias("_of"), F.col(label).cast("double").alias("_label"))
    # Only about as many rows as are wanted leave their tasks, however many have a label.
    share = min(1.0, 1.2 * most_rows / max(1, named.count()))
    picked = named.filter(F.pmod(F.xxhash64("_of"), F.lit(1 << 20)) < int(share * (1 << 20)))
    joined = measured.join(picked, F.col("doc_id") == F.col("_of"))
    rows = joined.orderBy(F.xxhash64("_of"), "_of").limit(most_rows).select("features", "_label").collect()
    return fit(np.array([r[0] for r in rows], float).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float))


def add_scores(measured: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the chance that a text has label 1."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return measured.withColumn("score", scored("features"))
