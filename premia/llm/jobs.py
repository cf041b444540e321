"""The text operators applied to a folder of tables.

Each job takes ``(spark, base)``, where ``base`` holds one Parquet dataset per table, and
returns one row per document (packing: per piece) with counts and digests of the results.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm import (
    bpe, centroids, license_scan, line_dedup, packing, periodic, quality_model, quality_rules, repeats, shards, simhash, toxicity,
)
from premia.session import checkpoint_dir, materialize
from premia.sources.tables import table_path

SHARDS = 8


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def apply_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    measured = quality_rules.text_measures(documents(spark, base))
    judged = quality_rules.apply_rules(measured, quality_rules.order_rules(measured))
    failed = F.expr(" or ".join(rule.rejects for rule in quality_rules.BASE_RULES))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )


def find_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan.license_labels(documents(spark, base))


def assign_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and place of every document, shards nearly equal in bytes.

    ``shard_if_grown`` is the document's shard once one more is added: the stored map is
    edited, so that only the new shard gains documents.
    """
    records = materialize(shards.slotted(documents(spark, base)))
    sizes = shards.slot_sizes(records)
    path = f"{checkpoint_dir(spark)}/shard-maps-{uuid.uuid4().hex}"
    now, grown = (shards.edit_maps(spark, path, sizes, count) for count in (SHARDS, SHARDS + 1))
    maps = spark.read.schema(shards.MAP).parquet(path)
    after = maps.filter(F.col("version") == grown).select("virtual_slot", F.col("shard").alias("shard_if_grown"))
    placed = shards.assign(records, maps.filter(F.col("version") == now)).join(F.broadcast(after), "virtual_slot")  # one row per slot
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "shard_if_grown",
    )


def drop_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and the hash of every document's text without repeated lines."""
    cleaned = line_dedup.drop_repeated_lines(documents(spark, base).select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.*", sha256("text").alias("kept_sha256"))


def token_digest(ids: list[int], decoded: bytes) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
        "decoded_sha256": hashlib.sha256(decoded).hexdigest(),
    }


token_digest.schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and hashes of every document's ids and of the text they decode to."""
    return bpe.encode(documents(spark, base), vocabulary("byte_bpe_50k.json"), token_digest)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack(packing.token_runs(documents(spark, base), vocabulary("word_bpe_49k.json")))


def group_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints and the group of every document."""
    return simhash.near_groups(documents(spark, base)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Byte counts and the hash of what is left of every document."""
    cleaned = repeats.remove_repeats(documents(spark, base).select("doc_id", "text"))
    return cleaned.select("doc_id", "repeats.*", F.sha2("text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw a third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    measured = quality_model.add_features(documents(spark, base)).select("doc_id", held_out.alias("held_out"), "features")
    measured = materialize(measured)
    labels = spark.read.parquet(table_path(base, "labels"))
    model = quality_model.train(measured.filter("not held_out"), labels)
    scored = quality_model.add_scores(measured, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words every document has, its run with the most periods,
    and hashes of all runs and of the text with one period left of each."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "text").select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha256("lines").alias("runs_sha256"), sha256("text").alias("collapsed_sha256"),
    )


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity scores of all documents by a model that never saw a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = documents(spark, base), spark.read.parquet(table_path(base, "labels"))
    scored = toxicity.add_scores(docs, toxicity.train(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def cluster_embeddings(spark: SparkSession, base: str, seed: int = 3) -> DataFrame:
    """The cluster of every vector, its squared distance, and how tight the clusters are."""
    vectors = spark.read.parquet(table_path(base, "embeddings"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    placed, middles = centroids.cluster(vectors, first)
    placed = materialize(placed)
    inertia = {r[0]: int(r[1]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles.tolist()]
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    described = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select(  # one row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
