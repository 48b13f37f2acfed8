"""Quality rules for documents, applied as a short-circuit cascade.

Each rule names a reason to reject a document.  The cost of every rule and the
share of documents it rejects are estimated on a sample, and the rules run in
order of rejections per cost: a rejected document skips the rules after it.
The order changes how fast a verdict is reached, never the verdict.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import let, read, store

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
SAMPLE_ROWS = 1000

#: Reason to reject, as a condition on the counts of ``measure`` and on the text.
#: Scripts without case equal their upper case, so capitals must also be most of the letters.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals_only": r"text = upper(text) and 2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "no_letters": r"not text rlike '\\p{L}'",
}


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes, built up from pairs of words.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            again = F.transform(rows, lambda r, k: F.when(
                (r["h"] == F.get(rows, k - 1)["h"]) | (r["h"] == F.get(rows, k + 1)["h"]), r["i"]))
            return F.sort_array(F.filter(again, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(let(placed, starts), start, lambda seen, i: F.struct(
            (i + WINDOW).alias("end"), (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n")), lambda seen: seen["n"])

    def joined(rows: Column, gap: int) -> Column:
        """Hashes of windows twice as long, each from two windows ``gap`` words apart."""
        size = F.size(rows) - gap
        return F.zip_with(F.slice(rows, 1, size), F.slice(rows, gap + 1, size), lambda a, b: F.xxhash64(a, b))

    def repeats(rows: Column) -> Column:
        return F.size(F.array_distinct(rows)) < F.size(rows)

    def count(half: Column) -> Column:
        # Without two equal windows of half the length there are none of the whole.
        return F.when(repeats(half), let(joined(half, WINDOW // 2), lambda rows: F.when(repeats(rows), covered(rows)).otherwise(0))).otherwise(0)

    half = let(joined(words, 1), lambda pairs: joined(pairs, 2))
    return F.when(F.size(words) > WINDOW, let(half, count)).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of ``text``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


#: What rules can refer to besides the text, found from a text and its words.
COUNTS = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: repeated_lines(text),
    "n_repeat_words": lambda text, words: repeated_words(words),
}


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each whole text of ``docs(doc_id, text)``; a null text counts as empty.

    Returns ``doc_id, text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``.  Repeated rows stay, and other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("_words", words_of(F.col("text")))
    return rows.select("doc_id", "text", *[
        count(F.col("text"), F.col("_words")).cast("long").alias(name) for name, count in COUNTS.items()])


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, most rejections per second first, as measured on a sample of ``docs(doc_id, text)``.

    The time of a rule includes finding the counts that it needs, and no others.
    The sample has about ``sample_rows`` rows from anywhere in the table.
    """
    share = sample_rows / max(docs.count(), 1)
    rows = docs.select("doc_id", "text")
    sample = measure(store(rows if share >= 1 else rows.sample(share, 7), "rules_sample"))

    def timed(condition: str) -> tuple[float, int]:
        judged = sample.agg(F.count_if(F.expr(condition)), F.count_if(F.col("text") == ""))
        times = []
        for _ in range(2):  # the first run also compiles the condition
            began = time.perf_counter()
            rejected = judged.first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    idle = timed("text is null")[0]
    found = {name: timed(condition) for name, condition in rules.items()}
    return sorted(rules, key=lambda name: -(found[name][1] + 0.5) / max(found[name][0] - idle, 0.001))


def apply_rules(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add to ``measure(docs)`` the first rule that rejects the document, ``rejected_by``, and ``kept``.

    Where several rules reject a document, ``rejected_by`` depends on their
    measured order and can differ from run to run; ``kept`` never does.
    """
    measured = measure(docs)
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(docs, rules)):
        verdict = F.when(F.expr(rules[name]), name).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())


def accepted(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The rows of ``docs(doc_id, text)`` that no rule rejects, with all their columns.

    These are the rows that ``apply_rules`` keeps.  Each text is split into words
    once, and a count is only found when a rule that needs it is reached.
    """
    def broken(rule: str, text: Column, words: Column) -> Column:
        needed = [name for name in COUNTS if re.search(rf"\b{name}\b", rule)]
        facts = F.struct(text.alias("text"), *[COUNTS[name](text, words).cast("long").alias(name) for name in needed])
        condition = re.sub(rf"\b({'|'.join(['text', *needed])})\b", r"facts.\1", rule)
        return F.get(F.call_function("transform", F.array(facts), F.expr(f"facts -> {condition}")), F.lit(0))

    order = order_rules(docs, rules)

    def passes(text: Column, words: Column) -> Column:
        verdict = F.lit(True)
        for name in reversed(order):
            verdict = F.when(broken(rules[name], text, words), False).otherwise(verdict)
        return verdict

    return docs.where(let(F.coalesce("text", F.lit("")), lambda text: let(words_of(text), lambda words: passes(text, words))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    failed = f"({RULES['too_few_words']}) or ({RULES['repeated_passages']})"
    return apply_rules(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(failed).alias("base_failed"), "kept", "rejected_by")
