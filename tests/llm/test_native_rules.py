"""Quality rules, license scan and sharding against plain Python versions."""

import random
import re
import zlib
from collections import Counter

import pytest

from premia.llm import license_scan, quality_rules, shards

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = SPACE.findall(text)
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def odd_texts():
    rng = random.Random(5)
    made = [None, "", " ", "\n\n", "one", "a b", "a b c", "a b c a b c", "x " * 5000, "  é b é", "# | <> $", "L\nL\n L\nL"]
    return made + [" ".join(rng.choice("abcde") for _ in range(rng.randrange(90))) for _ in range(40)]


def test_measures_equal_a_plain_count(documents):
    texts = odd_texts()
    got = {r["doc_id"]: tuple(r)[2:] for r in quality_rules.text_measures(documents(texts)).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_rule_order_never_changes_who_is_kept(documents):
    measured = quality_rules.text_measures(documents(odd_texts() + ["Some plain words of text %d here " % i * 3 for i in range(9)]))
    rules = list(quality_rules.RULES)
    kept = [
        {r["doc_id"] for r in quality_rules.apply_rules(measured, order).filter("rejected_by is null").collect()}
        for order in (rules, rules[::-1], quality_rules.order_rules(measured, sample_rows=20))
    ]
    assert kept[0] == kept[1] == kept[2]


def test_rules_are_ordered_by_rejections_for_their_cost(documents):
    measured = quality_rules.text_measures(documents(["WORD " * 60, "few words", "# | " * 60, "few"]))
    orders = [[rule.name for rule in quality_rules.order_rules(measured)] for _ in range(2)]
    # Two rejections each, then one, then one for reading all texts; the last two reject none.
    wanted = ["few_words", "repeated_words", "symbols", "shouting", "long_words", "repeated_lines"]
    assert orders == [wanted, wanted]


def test_rules_reject_junk_and_keep_prose(documents):
    prose = " ".join(f"word{i} then{i} a{i} next{i} one{i}" for i in range(40))
    junk = [prose.upper(), " | ".join(prose.split()), "same " * 300, "\n".join(["one line of text that repeats"] * 40)]
    judged = quality_rules.apply_rules(quality_rules.text_measures(documents([prose, *junk])), list(quality_rules.RULES))
    assert [r["doc_id"] for r in judged.filter("rejected_by is null").collect()] == [0]


def phrase_places(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), len(found), min((i for i, _ in found), default=None), max((i for i, _ in found), default=None), ",".join(sorted({x for _, x in found}))


def test_license_phrases_equal_a_plain_search(documents):
    rng = random.Random(3)
    bits = ["GNU General Public License", "Apache-License", "CC BY", "mit\nlicense", "MIT", "license", "by", "cc", "words", "é", "K", "of the"]
    texts = [None, "", "mit license mit license", "word " * 77 + "MIT License", "MİT License", "x " * 9000 + "cc by"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randrange(200))) for _ in range(60)]
    got = license_scan.license_labels(documents(texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: phrase_places(t) for i, t in enumerate(texts)}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_every_block_over_the_containment_is_found(spark, documents):
    notice = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    words = notice.split()
    rng = random.Random(1)
    texts = []
    for dropped in range(8):
        kept = [w for w in words if w not in set(rng.sample(sorted(set(words)), dropped))]
        texts.append("filler " * rng.randrange(90) + " ".join(kept) + " tail" * 30)
    scanned = [t for t in license_scan.templates() if t.label == "bsd"]
    got = {r["doc_id"] for r in license_scan.scan_licenses(documents(texts), scanned).collect()}
    wanted = {i for i, t in enumerate(texts) if len(set(t.split()) & set(words)) >= scanned[0].needed}
    assert got == wanted and 0 < len(wanted) < 8


def test_shards_are_even_whole_and_gapless(spark, documents):
    rng = random.Random(2)
    texts = [None, "", "é"] + ["x" * rng.randrange(3000) for _ in range(3000)]
    records = shards.slotted(documents(texts))
    sizes = shards.slot_sizes(records)
    rows = shards.assign(records, shards.map_table(spark, shards.first_map(sizes, 8), 1)).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    }
    load = Counter()
    for r in rows:
        load[r["shard"]] += r["size"]
    assert max(load.values()) - min(load.values()) < 3001
    for shard in range(8):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_an_added_shard_only_takes_slots(spark):
    rng = random.Random(4)
    sizes = {s: rng.randrange(1000) for s in range(shards.SLOTS)}
    old = shards.first_map(sizes, 8)
    new = shards.rebalanced(old, sizes, 9)
    moved = {s for s in old if old[s] != new[s]}
    assert {new[s] for s in moved if sizes[s]} == {8} and set(new) == set(old)
    load = Counter()
    for s, shard in new.items():
        load[shard] += sizes[s]
    assert max(load.values()) < 1.01 * sum(sizes.values()) / 9
    stored = shards.map_table(spark, old, 1).unionByName(shards.map_table(spark, new, 2))
    assert {r["virtual_slot"]: r["shard"] for r in shards.latest_map(stored).collect()} == new


def test_stored_maps_are_edited_when_a_shard_is_added(spark, tmp_path):
    path, sizes = str(tmp_path / "maps"), {s: 1 + s % 5 for s in range(shards.SLOTS)}
    assert [shards.edit_maps(spark, path, sizes, count) for count in (8, 9)] == [1, 2]
    rows = spark.read.parquet(path).collect()
    old, new = ({r["virtual_slot"]: r["shard"] for r in rows if r["version"] == v} for v in (1, 2))
    assert old == shards.first_map(sizes, 8) and {new[s] for s in old if old[s] != new[s]} == {8}


@pytest.mark.parametrize("texts", [[], [None, None], [(None, "a"), (None, "a"), (1, None)]])
def test_empty_tables_and_missing_ids(spark, documents, texts):
    docs = documents(texts)
    assert quality_rules.text_measures(docs).count() == len(texts)
    assert license_scan.license_labels(docs).count() == len(texts)
    records = shards.slotted(docs)
    placed = shards.map_table(spark, shards.first_map(shards.slot_sizes(records), 8), 1)
    assert shards.assign(records, placed).count() == len(texts)
