"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)`` and works on what the one before it kept; ``run``
writes every stage's result and reads it back.  Rows that share a ``doc_id``, or have none,
are documents of their own; of equal rows one keeps its text.  Null texts count as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm import line_dedup, packing, quality_model, repeats, simhash
from premia.llm.jobs import documents, vocabulary
from premia.llm.rows import KEY, with_keys
from premia.session import checkpoint_dir
from premia.sources.tables import table_path


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where texts have changed."""
    count = F.length("text").cast("long").alias("n_chars")
    return changed.select(*[count if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labels, holds for junk."""
    labels = spark.read.parquet(table_path(base, "labels"))
    known = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = quality_model.train(quality_model.add_features(known), labels)
    rows = docs.select(F.struct("*").alias("doc"), "text")
    scored = quality_model.add_scores(quality_model.add_features(rows), model)
    return scored.filter("score >= 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them."""
    return _like(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    keyed = with_keys(docs)
    groups = simhash.near_groups(keyed.select(F.col(KEY).alias("doc_id"), "text"), shingle=3, bits=3)
    later = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(later, KEY, "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs more than once."""
    return _like(docs, repeats.remove_repeats(docs, as_text=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the tokens of all documents in sequences for training."""
    return packing.pack(packing.token_runs(docs, vocabulary("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``.

    Results between stages go to a new folder under the session's checkpoint folder, or
    under its warehouse folder if it has none.
    """
    folder = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid.uuid4()}"
    docs = documents(spark, base)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
