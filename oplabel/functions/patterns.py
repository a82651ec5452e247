"""Catalog pattern helpers.

Catalog patterns are regular expressions in RE2 syntax, searched (not fully
matched) in the raw request URI, case-sensitively, with no decoding.  Spark
evaluates them with ``java.util.regex``.  On the patterns a catalog holds the
two agree; the places where they differ are found by
``oplabel.operators.catalog.pattern_problems`` before any labelling runs.

``java_pattern`` cuts a pattern into its elements and spells each for Java where
Java would reject it or read it differently: named groups become plain ones,
since nothing reads their names; a ``{`` that does not start a counted repetition
is a literal brace; POSIX classes and scripts get their Java names; ``\\s`` leaves
out the vertical tab and ``\\v`` is only that; ``(?i)`` folds all letters; ``$``
matches only at the very end; ``.`` leaves out only the line feed; and ``[`` and
``&`` inside a character class are plain characters.

A repeated group that holds an alternation, such as ``((a|b)c)*``, takes a stack
frame in Java for every repetition.  If a catalog has one and URIs of many
thousand characters match it, give the executors' threads a larger stack
(``spark.executor.extraJavaOptions=-Xss16m``).

``literal_prefix`` and ``prefix_level`` feed the prefix-bucketed regex join in
``oplabel.operators.matching``: a pattern anchored with ``^`` can only match URIs
that start with its leading literal text, so URIs and patterns are joined on
equal prefixes before any regular expression runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix lengths used as hash-join buckets.  A pattern goes to the longest level
# not above the length of its literal prefix; a URI gets one bucket per level
# not above its length.
PREFIX_LEVELS = (0, 1, 2, 4, 8, 16, 32, 64)

# A `{` that does not start a counted repetition such as {2}, {1,} or {1,3}.
LITERAL_BRACE = r"(?<!\\)\{(?!\d+(,\d*)?\})"

# The elements of a pattern: quoted text, classes of characters by name or number, escaped characters, character
# classes, what opens a group, counted repetitions, and single characters.
_ESCAPED = r"\\[pP]\{[^}]*\}|\\x\{[^}]*\}|\\."
_CHARACTER_CLASS = r"\[\^?\]?(?:\\.|\[:\^?[a-z]+:\]|[^\]\\])*+\]"
_ELEMENT = (
    rf"(?s)\\Q.*?(?:\\E|$)|{_ESCAPED}|{_CHARACTER_CLASS}|\(\?(?:P?<\w+>|<?[=!>]|[A-Za-z-]*[:)])|\{{\d+(?:,\d*)?\}}|."
)
_IN_CLASS = rf"(?s){_ESCAPED}|\[:\^?[a-z]+:\]|."

# POSIX classes and the Java classes that hold the same characters.
POSIX_CLASSES = {
    "alnum": "Alnum", "alpha": "Alpha", "ascii": "ASCII", "blank": "Blank", "cntrl": "Cntrl", "digit": "Digit",
    "graph": "Graph", "lower": "Lower", "print": "Print", "punct": "Punct", "space": "Space", "upper": "Upper",
    "xdigit": "XDigit",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_bytes(regexp: Column | str = "regexp") -> Column:
    """Pattern length in UTF-8 bytes, the measure of the longest-pattern rule."""
    return F.octet_length(_col(regexp)).cast("int")


def pattern_elements(regexp: Column | str = "regexp") -> Column:
    """The pattern cut into elements, in order."""
    return F.regexp_extract_all(_col(regexp), F.lit(_ELEMENT), F.lit(0))


def _java_escape(element: Column, space: str) -> Column:
    """An escaped element in Java's spelling; ``space`` is how white space is listed where the element stands."""
    script = F.regexp_replace(element, r"^\\([pP])\{(\^?)([A-Z][a-z]\w+)\}$", r"\\$1{$2Is$3}")
    named = F.when(script.startswith(r"\p{^"), F.concat(F.lit(r"\P{"), F.substr(script, F.lit(5)))).otherwise(script)
    return F.when(element == r"\s", space).when(element == r"\S", r"[^\t\n\f\r ]").when(element == r"\v", r"\x0B").otherwise(named)


def _java_member(member: Column) -> Column:
    """One member of a character class in Java's spelling."""
    posix = F.replace(F.replace(member, F.lit("[:word:]"), F.lit(r"\w")), F.lit("[:^word:]"), F.lit(r"\W"))
    for name, java in POSIX_CLASSES.items():
        posix = F.replace(F.replace(posix, F.lit(f"[:{name}:]"), F.lit(rf"\p{{{java}}}")), F.lit(f"[:^{name}:]"), F.lit(rf"\P{{{java}}}"))
    return (
        F.when(member.startswith("[:"), posix).when(member.isin("[", "]", "&"), F.concat(F.lit("\\"), member))
        .when(member.startswith("\\"), _java_escape(member, r"\t\n\f\r ")).otherwise(member)
    )


def _java_element(element: Column, multiline: Column) -> Column:
    """One element of a pattern in Java's spelling."""
    head = F.when(element.startswith("[^"), "[^").otherwise("[")
    members = F.regexp_extract_all(F.substr(element, F.length(head) + 1, F.length(element) - F.length(head) - 1), F.lit(_IN_CLASS), F.lit(0))
    return (
        F.when(element.startswith(r"\Q"), element)
        .when(element.startswith("\\"), _java_escape(element, r"[\t\n\f\r ]"))
        .when(element.startswith("[") & (F.length(element) > 1), F.concat(head, F.array_join(F.transform(members, _java_member), ""), F.lit("]")))
        .when(element.rlike(r"^\(\?P?<\w"), "(")
        .when(element.rlike(r"^\(\?[A-Za-z]*i"), F.regexp_replace(element, "i", "iu"))
        .when(element == "{", r"\{")
        .when((element == "$") & ~multiline, r"\z")
        .otherwise(element)
    )


def java_pattern(regexp: Column | str = "regexp") -> Column:
    """The pattern spelled for ``java.util.regex``."""
    elements = pattern_elements(regexp)
    multiline = F.exists(elements, lambda e: e.rlike(r"^\(\?[A-Za-z]*m"))
    return F.concat(F.lit("(?d)"), F.array_join(F.transform(elements, lambda e: _java_element(e, multiline)), ""))


def uri_matches(uri: Column | str, pattern: Column | str) -> Column:
    """True if ``pattern`` (already in Java spelling) is found anywhere in ``uri``."""
    return F.regexp_like(_col(uri), _col(pattern))


def literal_prefix(regexp: Column | str = "regexp") -> Column:
    """Literal text every match must start with; empty when there is none.

    The prefix is the run of plain characters after a leading ``^``, less its
    last character when ``?``, ``*`` or ``{`` follows.  Unanchored patterns and
    patterns with an alternation anywhere get the empty prefix.
    """
    r = _col(regexp)
    run = F.regexp_extract(r, r"^\^([^\\.\[\](){}*+?|$^]*)", 1)
    after = F.substring(r, F.length(run) + 2, 1)
    shortened = F.substring(run, F.lit(1), F.greatest(F.length(run) - 1, F.lit(0)))
    return (
        F.when(~r.startswith("^") | r.contains("|"), F.lit(""))
        .when(after.isin("?", "*", "{"), shortened)
        .otherwise(run)
    )


def required_literal(regexp: Column | str = "regexp") -> Column:
    """The longest run of plain characters that every match must contain, besides a fixed start; empty when there is none.

    Characters that may be missing don't count, nor does anything between the first and the last bracket of groups.
    Patterns with an alternation or without regard to case get the empty text.
    """
    elements = pattern_elements(regexp)
    plain = lambda e: (
        F.when(e.isin("?", "*") | e.rlike(r"^\{\d"), "\1").when(e.startswith("("), "\2").when(e == ")", "\3")
        .when(e.rlike(r"^\\[^A-Za-z0-9]$"), F.substr(e, F.lit(2))).when(e.rlike(r"(?s)^[^\\\[.+^$|]$"), e).otherwise("\0")
    )
    outline = F.regexp_replace(F.array_join(F.transform(elements, plain), ""), "(?s)\2.*\3", "\0")
    runs = F.split(F.regexp_replace(outline, "(?s)[^\0-\3]?\1", "\0"), "[\0-\3]")
    later = F.when(_col(regexp).startswith("^"), F.slice(runs, F.lit(3), F.size(runs))).otherwise(runs)
    longest = F.array_max(F.transform(later, lambda run: F.struct(F.length(run).alias("length"), run.alias("run"))))["run"]
    free = F.exists(elements, lambda e: (e == "|") | e.rlike(r"^\(\?[A-Za-z]*i"))
    return F.when(free, "").otherwise(F.coalesce(longest, F.lit("")))


def prefix_level(prefix: Column | str) -> Column:
    """The bucket level of a literal prefix: the longest level not above its length."""
    n = F.length(_col(prefix))
    out = F.lit(0)
    for level in PREFIX_LEVELS[1:]:
        out = F.when(n >= level, F.lit(level)).otherwise(out)
    return out


def uri_buckets(uri: Column | str = "request_uri") -> Column:
    """Array of (level, prefix) buckets of a URI, one per level not above its length."""
    u = _col(uri)
    levels = F.array(*[F.lit(level) for level in PREFIX_LEVELS])
    return F.transform(
        F.filter(levels, lambda lv: lv <= F.length(u)),
        lambda lv: F.struct(lv.alias("level"), F.substring(u, F.lit(1), lv).alias("prefix")),
    )
