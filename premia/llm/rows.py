"""Keys that tell the rows of a documents table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions import sequence_numbers

KEY = "_row"


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row's own that rises with ``doc_id``.

    It is the id itself as long as no id is null or occurs twice.  Otherwise rows are
    numbered, null ids first.
    """
    doubtful = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    if doubtful.isEmpty():
        return docs.withColumn(KEY, F.col("doc_id").cast("long"))
    return sequence_numbers(docs, ["doc_id", F.xxhash64("text")], KEY)
