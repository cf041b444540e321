"""Periodic runs, toxicity scores and clusters of vectors against plain versions."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from premia.llm import centroids, jobs, periodic, toxicity


def plain_runs(words):
    """Every run, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            shorter = any(run[p:] == run[: len(run) - p] for p in range(1, q))
            if len(run) >= max(6, 4 * q) and not shorter:
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def periodic_texts():
    """Made-up texts of few words, most with repeated groups; some are odd."""
    rng = random.Random(5)
    made = [None, "", " \n", "a", "a " * 5, "a " * 6, "é\tü\n" * 9, "x y " * 3000, "a " * 20 + "a b " * 9]
    for _ in range(300):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        made.append(" ".join([rng.choice("ab") for _ in range(rng.randint(0, 30))] + (part * 9)[: rng.randint(0, 90)] + part[:3]))
    return made + made[5:20]


def test_runs_and_collapsed_texts(documents, periodic_texts):
    got = {r["doc_id"]: r for r in periodic.collapse_runs(documents(periodic_texts)).collect()}
    assert len(got) == len(periodic_texts) and got[0]["lang"] == "en"
    for i, text in enumerate(periodic_texts):
        if text and len(text) > 9000:
            assert [tuple(r) for r in got[i]["runs"]] == [(0, 6000, 2)] and got[i]["text"] == "x y"
            continue
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["text"] == (None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone))


def test_run_summary_names_the_run_with_most_periods(documents):
    rows = {r["doc_id"]: r for r in jobs.summarize_runs(documents(["a b " * 4 + "c " * 9 + "d " * 9, "none", None])).collect()}
    row = rows[0].asDict()
    lines = "0,8,2\n8,9,1\n17,9,1\n"
    assert row == {
        "doc_id": 0, "n_runs": 3, "start": 8, "length": 9, "period": 1, "exponent_milli": 9000,
        "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(), "collapsed_sha256": hashlib.sha256(b"a b c d").hexdigest(),
    }
    assert rows[1]["start"] is None and rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_pairs_are_toxic_where_single_words_are_not():
    """Words 0 and 1 stand for insults, 2 and 3 for groups; only an insult with a group is toxic."""
    rng = random.Random(3)
    rows, toxic = [], []
    for _ in range(600):
        pair = rng.sample(range(4), 2)
        rows.append(np.array(sorted({*pair, *(rng.randrange(4, 40) for _ in range(5))}), np.int32))
        toxic.append(float((pair[0] < 2) != (pair[1] < 2)))
    model = toxicity.fit(rows[:400], np.array(toxic[:400]), steps=400)
    right = [(model.score(row) >= 0.5) == bool(t) for row, t in zip(rows[400:], toxic[400:])]
    assert np.mean(right) > 0.95


def test_toxic_texts_stand_out(documents, spark):
    rng = random.Random(8)
    plain = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n)]
    # "vilegrub" is made up for the test; its endings vary.
    texts = [" ".join(plain(60) + (["vilegrub" + rng.choice("abcdef"), "VILEGRUBS!"] if i % 4 == 0 else [])) for i in range(300)] + [None, "", "퟿"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    docs = documents(texts)
    scored = toxicity.add_scores(docs, toxicity.train(docs, labels)).select("doc_id", "score").collect()
    assert len(scored) == len(texts)
    for i, score in scored:
        assert 0 <= score <= 1 and (score >= 0.5) == (i % 4 == 0 and i < 300)
    unlabelled = toxicity.add_scores(docs, toxicity.train(docs, labels.limit(0)))
    assert [tuple(r) for r in unlabelled.select("score").distinct().collect()] == [(0.5,)]


def test_clusters_are_exact(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(400)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0]), (903, [1.0, math.nan, 0.0]), (904, [math.inf, 0.0, 0.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit("x")).repartition(5)
    placed, middles = centroids.cluster(vectors, -F.col("id"), k=5, rounds=4, size=3)
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    apart = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    now = [points[i] for i in sorted(points, reverse=True)[:5]]
    nearest = lambda p: min(range(5), key=lambda c: (apart(p, now[c]), c))
    for _ in range(4):
        groups = [[p for p in points.values() if nearest(p) == c] for c in range(5)]
        now = [[sum(x) // len(g) for x in zip(*g)] if g else old for g, old in zip(groups, now)]
    assert middles.tolist() == now
    assert {tuple(r) for r in placed.collect()} == {(i, nearest(p), apart(p, now[nearest(p)])) for i, p in points.items()}


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    placed, middles = centroids.cluster(vectors, F.col("id"), size=2)
    assert [tuple(r) for r in placed.collect()] == [(1, 0, 0)] * 2 and middles.tolist() == [[512, 512]] * 2
    placed, middles = centroids.cluster(vectors.limit(0), F.col("id"), size=2)
    assert placed.count() == 0 and len(middles) == 0
