"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bit i says that rule i failed.  Policies are sets of
rules, by version; applying one, or asking what each of its rules drops alone,
needs only bitwise operations on the ledger, not the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rules in bit order: name, and the condition on the ledger's measurements under which a document fails.
RULES = [
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("shouting", "10 * n_exclamations > 3 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("few_distinct_words", "n_words >= 50 and 10 * n_distinct_words < n_words"),
]

#: Versioned policies: the rules that a document may not fail.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "symbols", "repeated_lines"],
    "v2": [name for name, _ in RULES],
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a five-word window which the text holds twice or more."""
    window = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return bind(ordered, lambda s: bind(
            F.sort_array(F.array_compact(F.transform(s, lambda e, i: F.when(
                (e.h == F.get(s, i - 1).h) | (e.h == F.get(s, i + 1).h), e.at)))),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n),
        ))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(
        F.slice(window, F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    ))


def occurrences(text: Column, characters: str) -> Column:
    """How many of the given one-byte characters the text holds."""
    left = text
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return F.length(text) - F.length(left)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failures) for every row of ``docs``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    measured = docs.select("doc_id", F.struct(text.alias("text"), words_of(text).alias("words"), lines.alias("lines")).alias("t")).select(
        "doc_id",
        bind(F.col("t"), lambda t: F.struct(
            F.size(t.words).cast("long").alias("n_words"),
            F.length(F.array_join(t.words, "")).cast("long").alias("word_chars"),
            occurrences(t.text, SYMBOLS).cast("long").alias("n_symbols"),
            F.size(t.lines).cast("long").alias("n_lines"),
            (F.size(t.lines) - F.size(F.array_distinct(t.lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(t.words).cast("long").alias("n_repeat_words"),
            occurrences(t.text, "!").cast("long").alias("n_exclamations"),
            F.size(F.array_distinct(t.words)).cast("long").alias("n_distinct_words"),
        )).alias("m"),
    ).select("doc_id", "m.*")
    failures = " | ".join(f"shiftleft(int({condition}), {bit})" for bit, (_, condition) in enumerate(RULES))
    return measured.withColumn("failures", F.expr(failures))


def policy_mask(version: str) -> int:
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[version])


def passes(failures: Column, version: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return failures.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that only it drops."""
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("failures")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if name in POLICIES[version]])
    return counts.select("failures", "count", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("dropped_alone"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the current policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failures"), "base")).alias("base_failed"),
        passes(F.col("failures"), "v2").alias("kept"),
        "failures",
    )
