"""Catalog checks: patterns that are empty, invalid or read differently by regex dialects.

Patterns are written in RE2 syntax.  RE2 validity is decided here without an
RE2 engine: a pattern is invalid if Java cannot compile its Java spelling
(``oplabel.functions.patterns.java_pattern``), or if it uses a construct RE2
does not have at all (look-around, back-references, atomic groups, possessive
quantifiers, repetitions over 1000, Java's own escapes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplabel.functions.patterns import LITERAL_BRACE, java_pattern, pattern_elements

# Catalogs up to this many rows are broadcast to every task of the regex join.
MAX_BROADCAST_CATALOG_ROWS = 200_000

_NON_ASCII = r"[^\x00-\x7F]"
# Elements that RE2 lacks: look-around and atomic groups, flags but imsU, back-references, Java's own escapes, and
# repetitions over 1000.
_JAVA_ONLY = (
    r"^(\(\?<?[=!>].*|\(\?[A-Za-z-]*[A-Za-z&&[^imsU]][A-Za-z-]*[:)]|\\[1-9]|\\[ZGRXHhVNkec]"
    r"|\{(\d+,)?(100[1-9]|10[1-9]\d|1[1-9]\d\d|[2-9]\d{3}|\d{5,})(,\d*)?\})$"
)


def _lookaround(r: Column) -> Column:
    return r.contains("(?=") | r.contains("(?!") | r.contains("(?<=") | r.contains("(?<!")


def _backreference(r: Column) -> Column:
    return r.rlike(r"\\[1-9]")


def java_compiles(regexp: Column | str = "regexp") -> Column:
    """True if ``java.util.regex`` accepts the Java spelling of the pattern."""
    r = F.col(regexp) if isinstance(regexp, str) else regexp
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), java_pattern(r)).isNotNull()


def re2_valid(regexp: Column | str = "regexp") -> Column:
    """True if the pattern is valid RE2 syntax (see the module docstring)."""
    r = F.col(regexp) if isinstance(regexp, str) else regexp
    elements = pattern_elements(r)
    java_only = F.exists(elements, lambda e: e.rlike(_JAVA_ONLY))
    # With repetitions as they are, openings as ( and all else as x, it shows where a repetition has nothing to repeat
    # or repeats another; only a question mark may follow one.
    outline = lambda e: (
        F.when(e.rlike(r"^([*+?]|\{\d.*)$"), e).when(e.rlike(r"^\(\?[A-Za-z-]*\)$"), "").when(e.startswith("(") | (e == "|"), "(").otherwise("x")
    )
    repetitions = F.array_join(F.transform(elements, outline), "")
    return java_compiles(r) & ~java_only & ~repetitions.rlike(r"(^|\()[*+?{]|[*+?}](\?[*+?{]|[*+{])")


def pattern_problems(catalog: DataFrame) -> DataFrame:
    """One row per distinct (id, regexp) and problem found in the pattern.

    Problems: ``empty``; ``invalid`` (not RE2 syntax); ``template`` (a ``{`` that
    does not start a counted repetition, as in a ``{name}`` path template);
    ``named_group`` (``(?P<``); ``posix_class`` (``[[:``); ``lookaround``;
    ``backreference`` (a backslash before a digit 1 to 9); and
    ``inline_flag_non_ascii`` (``(?i`` together with non-ASCII text, where
    dialects fold case differently).
    """
    r = F.col("regexp")
    checks = [
        ("empty", r == F.lit("")),
        ("invalid", ~re2_valid(r)),
        ("template", r.rlike(LITERAL_BRACE)),
        ("named_group", r.contains("(?P<")),
        ("posix_class", r.contains("[[:")),
        ("lookaround", _lookaround(r)),
        ("backreference", _backreference(r)),
        ("inline_flag_non_ascii", r.contains("(?i") & r.rlike(_NON_ASCII)),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return (
        catalog.select("id", "regexp").distinct()
        .select("id", "regexp", F.explode(found).alias("problem"))
    )


@dataclass(frozen=True)
class CatalogStats:
    n_rows: int
    n_patterns: int
    #: The patterns as the regex join reads them, if a job that runs it many times has stored them.
    index: DataFrame | None = None

    @property
    def broadcastable(self) -> bool:
        return self.n_rows <= MAX_BROADCAST_CATALOG_ROWS


class InvalidCatalogError(ValueError):
    """A catalog pattern is not valid RE2 syntax, so no labelling may run."""


def validate_catalog(catalog: DataFrame) -> CatalogStats:
    """Fail if any catalog pattern is invalid; return the catalog's size.

    One small aggregate over the catalog.  Its row count also decides whether the
    catalog may be broadcast to the regex join.
    """
    flagged = catalog.select("regexp", (~re2_valid("regexp")).alias("bad"))
    bad = F.when(F.col("bad"), F.col("regexp"))
    row = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("regexp").alias("n_patterns"),
        F.count_distinct(bad).alias("n_invalid"),
        F.slice(F.sort_array(F.collect_set(bad)), 1, 10).alias("examples"),
    ).first()
    if row["n_invalid"]:
        raise InvalidCatalogError(
            f"{row['n_invalid']} catalog pattern(s) are not valid RE2 syntax, e.g. {list(row['examples'])!r}"
        )
    return CatalogStats(n_rows=int(row["n_rows"]), n_patterns=int(row["n_patterns"]))


def catalog_duplicate_patterns(catalog: DataFrame) -> DataFrame:
    """(method, regexp) pairs held by more than one catalog row, with their ids."""
    return (
        catalog.groupBy("method", "regexp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("id").alias("n_ids"),
        )
        .filter(F.col("n") > 1)
        .select("method", "regexp", "ids", "n_ids")
    )


def distinct_patterns(catalog: DataFrame) -> DataFrame:
    """Distinct patterns with the number of catalog rows holding each and its methods."""
    return catalog.groupBy("regexp").agg(
        F.count(F.lit(1)).alias("n_operations"),
        F.sort_array(F.collect_set("method")).alias("methods"),
    )
