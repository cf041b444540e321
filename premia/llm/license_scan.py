"""License scan: every stretch of text that contains most words of a license template.

An exact set-similarity join.  A template is a set of words with a share of them that must
be found (its containment).  Words are ordered by how many documents hold them, rarest
first, and three filters leave few pairs to compare:

* prefix: a match must share one of the template's few rarest words;
* length: a block with fewer template words than needed cannot match;
* position: the words left after the first shared one must suffice.

Texts are cut into overlapping blocks, each twice as long as the longest template, so a
license text never falls between two.  Phrases are templates whose words must all be
there; a match also needs them one after another, and every place counts.

Null texts have no words.  Rows sharing a ``doc_id`` share their findings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "\u212a"  # the one non-ASCII character whose lower case is an ASCII letter

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of widely used license notices, and the label each one gives.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
}


@dataclass(frozen=True)
class Template:
    words: tuple[str, ...]
    label: str
    needed: int  # distinct words that a block must hold
    phrase: bool  # whether the words must follow one another


def templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = 0.8) -> list[Template]:
    """Phrases need all their words in a row; notices the given share of their distinct words.

    A notice of up to six words needs them all: fewer say nothing about a license.
    """
    made = [Template(tuple(p.split()), label, len(set(p.split())), True) for p, label in phrases.items()]
    for notice, label in notices.items():
        words = tuple(notice.split())
        n = len(set(words))
        made.append(Template(words, label, n if n <= 6 else math.ceil(containment * n), False))
    return made


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    lowered = F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def word_order(words: DataFrame, scanned: list[Template]) -> list[str]:
    """The templates' words by the number of documents that hold them, rarest first.

    One count per template word comes back, so its size depends on the templates alone.
    """
    vocabulary = sorted({w for t in scanned for w in t.words})
    found = words.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan_licenses(docs: DataFrame, scanned: list[Template] | None = None) -> DataFrame:
    """One row per matching block and template: ``doc_id``, ``label``, ``phrase``, ``start``
    (word place, from 0), ``places`` (where a phrase begins) and ``containment``."""
    scanned = scanned or templates()
    spark = docs.sparkSession
    words = docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    order = word_order(words, scanned)
    rank = {w: i for i, w in enumerate(order)}
    stride = max(len(t.words) for t in scanned)

    index = []
    for t in scanned:
        sorted_words = sorted(set(t.words), key=rank.__getitem__)
        for place, word in enumerate(sorted_words[: len(sorted_words) - t.needed + 1]):
            index.append((word, place, sorted_words, list(t.words), t.label, t.needed, t.phrase))
    schema = "word string, at int, wanted array<string>, sequence array<string>, label string, needed int, phrase boolean"
    # A few rows per template: small whatever the corpus holds.
    prefixes = F.broadcast(spark.createDataFrame(index, schema))
    rare = F.array(*map(F.lit, sorted({row[0] for row in index})))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride))
    blocks = (
        words.filter(F.arrays_overlap("words", rare))
        .select("doc_id", "words", F.explode(starts).alias("start"))
        .select("doc_id", "start", F.slice("words", F.col("start") + 1, F.lit(2 * stride)).alias("block"))
        .withColumn("held", F.array_intersect(F.array(*map(F.lit, order)), "block"))
    )
    pairs = (
        blocks.select("*", F.posexplode("held").alias("held_at", "word"))
        .join(prefixes, "word")
        .filter(F.size("held") >= F.col("needed"))
        .filter(F.least(F.size("wanted") - F.col("at"), F.size("held") - F.col("held_at")) >= F.col("needed"))
        # Several shared prefix words lead to one pair; the first of them keeps it.
        .filter(~F.arrays_overlap(F.slice("held", F.lit(1), F.col("held_at")), F.slice("wanted", F.lit(1), F.col("at"))))
        .withColumn("containment", F.size(F.array_intersect("held", "wanted")) / F.size("wanted"))
        .filter(F.round(F.col("containment") * F.size("wanted")) >= F.col("needed"))
    )
    # Blocks overlap by half: a phrase belongs to the block in whose first half it begins.
    here = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(stride), F.size("block")) - 1),
        lambda i: F.slice("block", i + 1, F.size("sequence")) == F.col("sequence"),
    )
    places = F.when(F.col("phrase"), F.transform(here, lambda i: (i + F.col("start")).cast("long")))
    found = pairs.select("doc_id", "label", "phrase", "start", places.alias("places"), "containment")
    return found.filter(~F.col("phrase") | (F.size("places") > 0))


def license_labels(docs: DataFrame, scanned: list[Template] | None = None) -> DataFrame:
    """One row per document: word count, phrase places, labels and the best containment."""
    counted = docs.select("doc_id", F.size(words_of(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"))
    found = scan_licenses(docs, scanned)
    per_doc = found.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0))).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"),
        F.max("containment").alias("score"),
    )
    joined = counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    listed = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        listed("base").alias("base_labels"),
        listed("all").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
