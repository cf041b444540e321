"""The pipeline on odd tables, and rows that share an id."""

import os
import random

import pytest

import corpus_pipeline
from premia.llm import line_dedup, repeats, sketches


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [words(rng, 200) for _ in range(4)]


def test_repeated_rows_keep_one_text(spark, documents, texts, tmp_path):
    docs = documents([(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[2]), (None, texts[3]), (5, None), (6, "")])
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.remove_repeated_passages):
        docs = stage(spark, docs, str(tmp_path))
    kept = [(r["doc_id"], r["text"]) for r in docs.collect() if r["text"]]
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (None, texts[3])], key=str)


def test_rows_that_share_an_id_are_texts_of_their_own(documents, texts):
    rows = [(3, texts[0] + "\nonly here, in one row"), (3, "a line that two rows hold\n" + texts[1]), (2, "a line that two rows hold")]
    got = sorted((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(documents(rows)).collect())
    assert got == sorted([rows[0], (3, texts[1]), rows[2]])
    rows = [(3, texts[0]), (3, "short"), (3, texts[1] + texts[2]), (4, texts[2])]
    got = sorted((r["doc_id"], r["text"].decode()) for r in repeats.remove_repeats(documents(rows)).collect())
    assert got == sorted([(3, texts[0]), (3, "short"), (3, texts[1]), (4, "")])


def test_all_stages_on_a_small_and_an_empty_table(spark, documents, texts, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    docs = documents([*texts, texts[0], None, ""])
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/a/labels.parquet")
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    tokens = {r["doc_id"]: r["doc_tokens"] for r in corpus_pipeline.run(spark, f"{tmp_path}/a").collect()}
    # The copy lost its only line; of the three texts that are then empty one is left, with its end mark.
    assert sorted(tokens) == [0, 1, 2, 3, 4] and tokens[4] == 1 and min(tokens[i] for i in range(4)) > 200
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/b/labels.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/b").count() == 0


def test_sketches_as_text(spark):
    made = sketches.add_sketches(spark.createDataFrame([("one two",), ("one two",), (None,)], "text string"), {"text": "sketch"})
    a, b, c = (r[0] for r in made.select(sketches.as_text("sketch")).collect())
    assert isinstance(a, str) and a == b != c == ""
