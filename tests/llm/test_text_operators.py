"""Deduplication, encoding, packing, fingerprints and the quality model against plain versions."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from premia.llm import bpe, line_dedup, packing, quality_model, repeats, simhash, sketches
from premia.llm.jobs import token_digest, vocabulary

WHITE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return text.encode().lower().decode()


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "Stone", "river,", "über", "né", "walks", "12", "ship."]) + rng.choice(["", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared lines and passages, and odd ones."""
    rng = random.Random(11)
    lines = ["  A line that MANY hold ", "a line that many hold", "short", "", "é" * 9, "é" * 10]
    passage = prose(rng, 150)
    made = [None, "", " ", "\n", "a", "a" * 1000, "a" * 401, "ab" * 300, "x y\n" * 200, "\0" * 900, "<|endoftext|> a<|startoftext|>b"]
    made += ["ΑΣ Σ\x1ca b  c　 d   e", "don't we'll  \n\n  go \t", "日本語のテキスト" * 90, "é ẛ̣ ﬁ"]
    for _ in range(60):
        parts = [prose(rng, rng.randrange(1, 80)), rng.choice(lines), prose(rng, 20), rng.choice(lines), passage[: rng.randrange(len(passage))]]
        made.append("\n".join(parts[: rng.randrange(1, 6)]))
    near = prose(rng, 400)
    for _ in range(12):
        words = near.split()
        words[rng.randrange(400)] = "other"
        made.append(" ".join(words))
    return made + made[10:40]


def test_repeated_lines(documents, texts):
    key = lambda line: ascii_lower(line.strip(WHITE))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    wanted = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        wanted[i] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    got = line_dedup.drop_repeated_lines(documents(texts)).collect()
    assert {r["doc_id"]: (*r["lines"], r["text"] or "") for r in got} == wanted


def test_very_common_lines_are_answered_in_parts(documents, texts, monkeypatch):
    whole = {tuple(r) for r in line_dedup.drop_repeated_lines(documents(texts)).select("doc_id", "text").collect()}
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 5)
    monkeypatch.setattr(line_dedup, "SHARD_PROBES", 7)
    assert {tuple(r) for r in line_dedup.drop_repeated_lines(documents(texts)).select("doc_id", "text").collect()} == whole


def test_minimal_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000).astype(np.uint64)
    assert sorted(line_dedup.look_up(line_dedup.build_hash(keys), keys)) == list(range(30_000))


def test_ids_equal_the_tokenizers_library(documents, texts):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r.asDict() for r in bpe.encode(documents(texts), path, token_digest).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i] == {"doc_id": i, **token_digest(ids, library.decode(ids, skip_special_tokens=False).encode())}, t


def test_chunk_joins_are_repaired_wherever_the_cut_is():
    path = vocabulary("byte_bpe_50k.json")
    coder, rng = bpe.ByteEncoder(path), random.Random(8)
    for _ in range(300):
        text = prose(rng, 40) + rng.choice(["  \n ", "'ll", "1234", " 　 ", "日本"]) + prose(rng, 40)
        cut = rng.randrange(len(text))
        assert bpe.joined(coder, coder.encode(text[:cut]), coder.encode(text[cut:])) == coder.encode(text)


def test_long_texts_whose_characters_take_several_tokens(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_CUTS", 1)  # cut at every space
    coder, rng = bpe.ByteEncoder(vocabulary("byte_bpe_50k.json")), random.Random(4)
    for _ in range(60):
        words = ["".join(rng.choice("𐌰𐌱𐌲日本語한é🙂\u3000\n") for _ in range(rng.randrange(1, 40))) for _ in range(80)]
        text = " ".join(words)
        assert bpe.encode_text(coder, text, {}) == coder.encode(text)


def test_packing_keeps_every_token_once(documents, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    many = texts + [prose(random.Random(i), 5000) for i in range(3)]
    rows = packing.pack(packing.token_runs(documents(many), path)).collect()
    held = defaultdict(list)
    for r in rows:
        held[r["doc_id"]].append(r)
    for i, t in enumerate(many):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(held[i], key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part)), t
            at += r["length"]
        assert at == len(ids)
    used = defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in used.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sorted(used) == list(range(len(used)))


def test_packing_wastes_little():
    rng = random.Random(0)
    lengths = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    rows = packing.place_lengths(lengths)
    tokens = sum(n * c for n, c in lengths.items())
    last = {}
    for length, rank, first, _ in reversed(rows.tolist()):
        last.setdefault(length, lengths[length])
        last[length], count = rank, last[length] - rank
        last["sequences"] = max(last.get("sequences", 0), first + count)
    assert tokens / (2048 * last["sequences"]) > 0.97


def plain_fingerprint(text):
    words = [w for w in ascii_lower(text or "").translate({ord(c): " " for c in WHITE}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, bits=3):
    group = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_copies(documents, texts):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = smallest_reachable(prints)
    got = simhash.near_groups(documents(texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {i: (prints[i], groups[i]) for i in prints}


def test_long_chains_of_links(spark):
    rng = random.Random(9)
    prints, value = {}, rng.getrandbits(64)
    for i in range(150):
        for _ in range(rng.choice([1, 3, 3, 4])):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    signed = sorted({v - (v >> 63 << 64) for v in prints.values()})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    groups = smallest_reachable(prints)
    root = {i: roots.get(v - (v >> 63 << 64), v - (v >> 63 << 64)) for i, v in prints.items()}
    assert {(root[a] == root[b]) == (groups[a] == groups[b]) for a in prints for b in prints} == {True}


def test_links_within_crowded_blocks(spark):
    rng = random.Random(3)
    common = rng.getrandbits(16) << 48
    prints = {i: common | rng.getrandbits(48) for i in range(150)}
    for i in range(150, 400):
        prints[i] = prints[rng.randrange(i)]
        for _ in range(rng.choice([2, 3, 4])):
            prints[i] ^= 1 << rng.randrange(64)
    signed = sorted({v - (v >> 63 << 64) for v in prints.values()})
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    groups = smallest_reachable(prints)
    for crowded in (2, 50):
        roots = {r["node"]: r["root"] for r in simhash.components(simhash.near_links(frame, crowded=crowded)).collect()}
        root = {i: roots.get(v - (v >> 63 << 64), v - (v >> 63 << 64)) for i, v in prints.items()}
        assert {(root[a] == root[b]) == (groups[a] == groups[b]) for a in prints for b in prints} == {True}


def test_repeated_passages(documents, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(d[p : p + 400] for d in data.values() for p in range(len(d) - 399))
    wanted = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 399):
            if seen[d[p : p + 400]] > 1:
                gone[p : p + 400] = True
        spans = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[0])
        wanted[i] = (len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone[:-1]].tobytes())
    got = repeats.remove_repeats(documents(texts)).collect()
    assert {r["doc_id"]: (*r["repeats"], bytes(r["text"])) for r in got} == wanted


def test_triggers_in_many_surroundings(documents, monkeypatch):
    # Made up: one passage, shorter than a repeat, between words that differ in most texts.
    rng = random.Random(5)
    passage = prose(rng, 120).encode()[:396].decode(errors="ignore")
    made = [f"{prose(rng, 80)} {i % 40} {passage} {i % 30} {prose(rng, 80)}" for i in range(90)]
    rows = lambda: {(r["doc_id"], bytes(r["text"])) for r in repeats.remove_repeats(documents(made)).collect()}
    together = rows()
    assert 0 < sum(text != made[i].encode() for i, text in together)
    monkeypatch.setattr(repeats, "SORTED_ROWS", 3)
    assert rows() == together


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:4000], y[:4000], pairs=2)
    assert (0, 1) in model.tables
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93


def test_quality_of_unseen_texts(spark, documents):
    rng = random.Random(6)
    made = [prose(rng, 100) if i % 2 else rng.choice([prose(rng, 100).upper(), "same " * 90, " | ".join(prose(rng, 90).split())]) for i in range(300)]
    measured = quality_model.add_features(documents([*made, None, ""]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(999, 1), (3, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_model.add_scores(measured, quality_model.train(measured, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(200, 300)]) > 0.95
    assert scores[300] == scores[301] and all(0 <= s <= 1 for s in scores.values())
    untrained = quality_model.add_scores(measured, quality_model.train(measured, labels.limit(0)))
    assert {r["score"] for r in untrained.collect()} == {0.5}


def test_sketches_estimate_overlap(documents):
    rng = random.Random(7)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    docs = documents([" ".join(words), " ".join(words[:10_000]), " ".join(words[:400]), "one two", "one two", None, ""])
    made = sketches.add_sketches(docs, {"text": "sketch"})
    pairs = made.alias("a").join(made.select("doc_id", "sketch").toDF("other", "its"), made["doc_id"] <= 99)
    rows = pairs.select("doc_id", "other", sketches.likeness("sketch", "its").alias("like"), sketches.containment("sketch", "its").alias("held")).collect()
    like = {(r["doc_id"], r["other"]): r["like"] for r in rows}
    held = {(r["doc_id"], r["other"]): r["held"] for r in rows}
    assert abs(like[0, 1] - 0.5) < 0.05 and held[2, 0] > 0.95 and like[0, 2] < 0.05
    assert like[3, 4] == like[5, 6] == 1 and like[3, 5] == 0 and like[0, 3] == 0


@pytest.mark.parametrize("rows", [[], [(None, "a line long enough"), (None, "a line long enough"), (5, None)], [(5, "same text")] * 3])
def test_empty_tables_missing_and_repeated_ids(documents, rows):
    docs = documents(rows)
    assert line_dedup.drop_repeated_lines(docs).count() == len(rows)
    assert simhash.near_groups(docs).count() == len(rows)
    assert repeats.remove_repeats(docs).count() == len(rows)
    assert bpe.encode(docs, vocabulary("byte_bpe_50k.json"), token_digest).count() == len(rows)
    assert packing.pack(packing.token_runs(docs, vocabulary("word_bpe_49k.json"))).count() == len(rows)
    assert sketches.add_sketches(docs, {"text": "sketch"}).count() == len(rows)
