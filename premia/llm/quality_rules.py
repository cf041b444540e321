"""Quality rules for web text, checked as a short-circuit cascade.

Cheap counts are measured for every document.  The rules then run one after another and a
document leaves at the first rule that rejects it, so later rules cost nothing for it.
The order comes from a small sample: how much each rule has to read there and how much it
rejects; the rule with the most rejections for its cost goes first.  The order decides only
the cost: a document is kept if no rule rejects it, whatever the order.

Null and empty texts have no words and fail the length rule.  Rows are judged one by one,
so repeated rows and repeated ids get the same verdict each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the text and its measures; true rejects the document.

    ``cost`` is what checking one document takes, in SQL: 1 for comparing counts that are
    there already, the text's length for every pass over it.
    """

    name: str
    rejects: str
    cost: str = "1"


BASE_RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
)

RULES = BASE_RULES + (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * size(split(text, '\\n'))", cost="1 + length(text)"),
    Rule("shouting", r"2 * regexp_count(text, '\\p{Lu}{3}') > n_words", cost="1 + length(text)"),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the counts the rules read.

    ``n_words`` and ``word_chars``: words between white space and their characters;
    ``n_symbols``: characters typical of markup and tables; ``n_dup_lines``: lines with a
    word that repeat an earlier line; ``n_repeat_words``: words inside a three-word window
    that occurs twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).withColumns(
        {
            "_words": F.array_remove(F.split("text", SPACE), ""),
            "_lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # Low bits of a window's code hold its place, the rest its hash: one sort of
            # plain numbers brings equal windows together and keeps where they were.
            "_bits": F.length(F.bin(F.size("_words").cast("long"))),
        }
    )
    keep_high = lambda x: F.call_function("shiftleft", F.call_function("shiftrightunsigned", x, F.col("_bits")), F.col("_bits"))
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    none = F.array().cast("array<int>")
    places = F.when(F.col("n_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(none)
    coded = counted.withColumn("_codes", F.sort_array(F.transform(places, lambda i: keep_high(window(i)).bitwiseOR(i.cast("long")))))
    # Neighbours that differ in their low bits only are equal windows; both count.
    equal_next = lambda i: F.call_function(
        "shiftrightunsigned", F.get("_codes", i).bitwiseXOR(F.get("_codes", i + 1)), F.col("_bits")
    ) == 0
    firsts = F.when(F.size("_codes") > 1, F.filter(F.sequence(F.lit(0), F.size("_codes") - 2), equal_next)).otherwise(none)
    place = lambda i: F.get("_codes", i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    paired = coded.withColumn("_firsts", firsts)
    likely = paired.withColumn(
        "_likely", F.array_union(F.transform("_firsts", place), F.transform("_firsts", lambda i: place(i + 1)))
    )
    # The longer a text, the fewer hash bits its codes keep; whole hashes decide.
    hashed = F.transform("_likely", lambda at: F.struct(window(at.cast("int")).alias("hash"), at.alias("at")))
    sure = likely.withColumn("_hashed", F.sort_array(hashed))
    hash_at = lambda i: F.get("_hashed", i)["hash"]
    twice = lambda x, i: (x["hash"] == hash_at(i - 1)) | (x["hash"] == hash_at(i + 1))
    starts = sure.withColumn("_starts", F.transform(F.filter("_hashed", twice), lambda x: x["at"]))
    after = lambda k: F.transform("_starts", lambda x: x + k)
    covered = F.array_union(F.array_union(F.col("_starts"), after(1)), after(2))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    measures = F.struct(*names, F.size(covered).cast("long").alias("n_repeat_words"))
    # inline() keeps the optimizer from copying these costly expressions into later filters.
    return starts.select("doc_id", "text", F.inline(F.array(measures)))


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents for their cost, most first.

    Both are summed over the first ``sample_rows`` documents, of which only these numbers
    are fetched; a random sample would read the whole corpus once more.  The same documents
    always give the same order.
    """
    facts = [F.struct(F.expr(rule.rejects).alias("rejects"), F.expr(rule.cost).alias("cost")).alias(rule.name) for rule in rules]
    sample = measured.select(*facts).take(sample_rows)
    gain = {r.name: sum(bool(s[r.name].rejects) for s in sample) / max(1, sum(s[r.name].cost for s in sample)) for r in rules}
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Run the rules in order: ``rejected_by`` is the first that rejects, null for kept rows."""
    cascade = F.lit(None).cast("string")
    for rule in reversed(rules):
        cascade = F.when(F.expr(rule.rejects), rule.name).otherwise(cascade)
    return measured.withColumn("rejected_by", cascade)
