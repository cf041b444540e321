"""Toxicity classifier: a factorization machine over hashed terms.

Words of a text, and beginnings of words by how often they occur, are hashed to terms, each
with a weight and a short vector.  A text's score adds the weights of its terms and the
products of the vectors of all pairs of them.  A pair can thus be toxic, such as an insult
with the mention of a group, where each word alone is not; weights alone can't express that.

Null texts and texts without words have no terms and score the model's base rate.  Without
labelled rows every text scores one half.  Repeated rows are scored alike; a document with
several labels counts as toxic if one of them says so.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.session import materialize

BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
LEVELS = (1, 2, 4)  # a beginning met so often in a text is a term of its own
FACTORS = 4
TRAIN_ROWS = 1500  # of toxic texts, and twice as many others
LEAST = 3.0  # a term is telling if toxic texts have it more often by so many standard deviations
LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def terms(text: str | None) -> np.ndarray:
    """The terms of a whole text: its distinct words, and beginnings of words by how often
    they occur."""
    data = (text or "").lower().encode(errors="replace") + bytes(8)
    edges = np.flatnonzero(np.diff(LETTER[np.frombuffer(data, np.uint8)], prepend=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.empty(0, np.int32)
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # the eight bytes from each place on
    first = eight[start].astype(np.uint64) & KEPT[np.minimum(size, 8)]
    last = eight[np.maximum(start + size - 8, start)].astype(np.uint64) * (size > 8)
    found = [np.unique(mixed(first) ^ last ^ size.astype(np.uint64))]
    first.sort()
    for k in BEGINNINGS:
        begun = first & KEPT[k]
        at = np.flatnonzero(np.concatenate(([True], begun[1:] != begun[:-1])))
        times = np.diff(at, append=len(begun))
        found += [begun[at[times >= level]] + MARKS[level, k] for level in LEVELS]
    return (mixed(np.concatenate(found)) >> np.uint64(42)).astype(np.int32)


KEPT = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)  # masks of the first k bytes
PRIME = np.uint64(0x9E3779B97F4A7C15)
MARKS = {(level, k): np.uint64((8 * level + k) * int(PRIME) % (1 << 64)) for level in LEVELS for k in BEGINNINGS}


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = codes * PRIME
    return (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Model:
    base: float = 0.0
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))  # sorted; all others have no weight
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 + FACTORS, 0)))  # the weight and vector of each

    def score(self, terms: np.ndarray) -> float:
        """Chance that a text with these terms is toxic."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        weight, *vectors = self.weights[:, np.unique(at[known])]
        pairs = sum(v.sum() ** 2 - (v**2).sum() for v in vectors) / 2
        return float(1 / (1 + np.exp(-np.clip(self.base + weight.sum() + pairs, -30, 30))))


def fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 200, rate: float = 0.1, sparse: float = 0.5) -> Model:
    """Descend along the slope of all texts at once, each class with half of the weight.

    After each step weights and vectors shrink in proportion to how far a term's slope may
    lie from zero by chance, so that terms which tell little don't add up in long texts.
    """
    if not 0 < toxic.sum() < len(toxic):
        return Model() if not len(toxic) else Model(base=4.0 if toxic[0] else -4.0)
    share = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    row, term = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    used, term = np.unique(term, return_inverse=True)
    chance = np.sqrt(np.bincount(term, share[row] ** 2, len(used))) / 2
    rows = lambda x: np.bincount(row, x, len(texts))
    each_term = lambda x: np.bincount(term, x, len(used))
    base, each = 0.0, np.zeros((1 + FACTORS, len(used)))
    each[1:] = np.random.default_rng(7).normal(0, 0.05, (FACTORS, len(used)))
    seen = np.full_like(each, 1e-8)
    for _ in range(steps):
        sums = np.stack([rows(v[term]) for v in each])
        squares = rows((each[1:] ** 2).sum(0)[term])
        margin = base + sums[0] + ((sums[1:] ** 2).sum(0) - squares) / 2
        chances = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        off = share * (chances - toxic)
        plain = each_term(off[row])
        slope = np.stack([plain, *(each_term((off * s)[row]) - v * plain for s, v in zip(sums[1:], each[1:]))])
        seen += slope**2
        pace = rate / np.sqrt(seen)
        each -= pace * slope
        usual = np.sqrt((sums**2).mean(1, keepdims=True))  # a vector's slope is as large as what it is multiplied by
        usual[0] = 1
        each = np.sign(each) * np.maximum(np.abs(each) - sparse * usual * chance * pace, 0)
        base -= off.sum() / (share @ (chances * (1 - chances)) + 0.01)
    some = each.any(0)
    return Model(base, used[some], each[:, some])


def _terms_of() -> Column:
    @F.pandas_udf("array<int>")
    def found(text: pd.Series) -> pd.Series:
        return text.map(terms)

    return found("text")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``most_rows`` toxic texts and twice as many others, picked by a hash of
    their id, and on the terms that toxic ones have more often than chance explains."""
    named = labels.filter(F.col(label).isNotNull()).groupBy(F.col("doc_id").alias("_of")).agg(F.max(F.col(label).cast("int")).alias("_toxic"))
    pick = lambda toxic, most: named.filter(F.col("_toxic") == toxic).orderBy(F.xxhash64("_of"), "_of").limit(most)
    picked = F.broadcast(pick(1, most_rows).unionByName(pick(0, 2 * most_rows)))
    texts = docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("_of"))
    sample = materialize(texts.select("_toxic", _terms_of().alias("terms")))
    count = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    seen = sample.select("_toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("_toxic").alias("toxic"), F.count("*").alias("all"))
    toxic, other = F.col("toxic") / count.get(1, 1), (F.col("all") - F.col("toxic")) / count.get(0, 1)
    chance = F.sqrt(toxic / count.get(1, 1) + other / count.get(0, 1))
    telling = np.array(sorted(r["term"] for r in seen.filter(toxic - other > LEAST * chance).select("term").collect()), np.int32)

    @F.pandas_udf("array<int>")
    def kept(found: pd.Series) -> pd.Series:
        return found.map(lambda x: np.intersect1d(x, telling))

    rows = sample.select("_toxic", kept("terms").alias("terms")).collect()
    return fit([np.array(r["terms"], np.int32) for r in rows], np.array([r["_toxic"] for r in rows], float))


def add_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the chance that ``text`` is toxic, in place of any column of that name."""

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        return text.map(lambda t: model.score(terms(t))).astype(float)

    return docs.withColumn("score", scored("text"))
