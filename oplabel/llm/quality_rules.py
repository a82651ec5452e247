"""Heuristic quality rules over whole texts, compiled into one Spark projection.

A rule bounds one measured ratio of a text.  The table of thresholds becomes a single boolean expression, so
every rule is checked in the same pass, on the JVM, without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oplabel.llm.texts import WHITE_SPACE, read_documents, text_or_empty

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as on by be this are was or at "
    "le la les de des du et un une en que qui dans pour par sur est au "
    "der die das und den dem ist nicht von mit zu ein eine im für auf "
    "el los las y se con para del no por su una"
).split()


class Rule(NamedTuple):
    """Keeps a text whose ``measure`` lies between ``low`` and ``high``; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("shouted_word_share", None, 0.5),
)


def _failures(rules: tuple[Rule, ...]) -> Column:
    """The measures out of bounds, in table order."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.measure))

    return F.array_compact(F.array(*[broken(r) for r in rules])) if rules else F.array().cast("array<string>")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and ratios of every whole text.

    ``n_repeat_words`` counts the words covered by three-word windows that stand in the text at least twice.
    Windows are told apart by a 64-bit hash of their words: sorting (hash, position) puts equal ones side by side.
    """
    text = F.col("_text")
    words = docs.select(docs[id_column], text_or_empty(docs, text_column).alias("_text")).select(
        id_column, "_text",
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    at = lambda array, i: F.get(F.col(array), i)
    windows = words.select(
        id_column,
        F.size("_words").cast("long").alias("n_words"),
        _length_without(text, " \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("_n_stop"),
        F.size(F.filter("_words", lambda w: w.rlike(r"^\p{Lu}{2,}[^\p{L}]*$"))).alias("_n_shouted"),
        F.sort_array(F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, at("_words", i + 1), at("_words", i + 2)).alias("h"), i.alias("i")),
        )).alias("_windows"),
    )
    repeated = F.filter("_windows", lambda x, i: (x.h == at("_windows", i - 1).h) | (x.h == at("_windows", i + 1).h))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x.i, x.i + 1, x.i + 2)))
    per_word = lambda count: F.coalesce(F.try_divide(F.col(count), F.col("n_words")), F.lit(0.0))
    return windows.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        per_word("word_chars").alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("_n_stop").alias("stop_word_share"),
        per_word("_n_shouted").alias("shouted_word_share"),
        F.coalesce(F.try_divide("n_dup_lines", "_n_lines"), F.lit(0.0)).alias("repeated_line_share"),
    )


def apply_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Measure every text and decide whether it is kept.

    One row per input row, repeated rows included; other columns are ignored.  A null or empty text has no words,
    fails the length test and isn't kept.  ``base_failed`` marks texts under 50 words and texts more than half
    covered by repeated three-word windows; ``failed_rules`` names the thresholds that a text breaks.
    """
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measure(docs, id_column, text_column)
        .withColumn("base_failed", base)
        .withColumn("failed_rules", _failures(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    verdicts = apply_rules(read_documents(spark, tables_dir, "doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])
